"""Documents that contain benchmark items, also in other order, by greedy string tiling.

1. Runs of five words of the benchmark fill a Bloom filter of fixed size.  One pass over the documents keeps only
   the passages whose runs hit it, so of clean documents nothing is shuffled.
2. These runs are joined with those of the benchmark, which gives the pairs of a document and an item that share one.
3. Each pair is tiled: running Karp-Rabin hashes find the longest run of words that both have and no earlier tile
   uses, it is marked, and so on down to runs of five.  The share of the item's words under tiles is its coverage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.llm.shared import small, stored, text_slices
from lapwise.llm.words import BASE, shingle_hashes, word_hashes

#: two of these 2**25 bits stand for each run of words: 4 MB, whatever the size of the benchmark
BITS = 25


def _runs(batches: Iterator[pa.RecordBatch], width: int):
    for batch in batches:
        for i, _, data, at in text_slices(batch.column("text")):
            words, counts = word_hashes(data, at)
            runs, number = shingle_hashes(words, counts, width)
            yield batch, i, words, np.cumsum(counts) - counts, counts, runs, np.cumsum(number) - number, number


def _items(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i, words, w0, w, runs, r0, r in _runs(batches, width):
            yield pa.RecordBatch.from_arrays([
                batch.column("item_id").slice(i, len(w)), pa.array([words[a : a + n].tobytes() for a, n in zip(w0, w, strict=True)], pa.binary()),
                pa.array([runs[a : a + n].view(np.int64) for a, n in zip(r0, r, strict=True)], pa.list_(pa.int64()))], ["item_id", "item", "runs"])

    return run


def _passages(width: int, bits):
    """Documents with runs in the filter: those runs, and the words under them with a zero between passages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled, low = bits.value, np.uint64((1 << BITS) - 1)

        def there(x: np.ndarray) -> np.ndarray:
            return (filled[(x >> np.uint64(6)).astype(np.int64)] >> (x & np.uint64(63))) & np.uint64(1) == 1

        for batch, i, words, w0, w, runs, r0, r in _runs(batches, width):
            hit = np.flatnonzero(there(runs & low))
            hit = hit[there((runs[hit] >> np.uint64(32)) & low)]
            if not len(hit):
                continue
            rows = np.searchsorted(r0 + r, hit, "right")
            found, first = np.unique(rows, return_index=True)
            texts, shared = [], []
            for row, mine in zip(found, np.split(hit, first[1:]), strict=True):
                at = mine - r0[row]
                ends = np.flatnonzero(np.append(np.diff(at) > width, True))
                starts = np.append(0, ends[:-1] + 1)
                own = words[w0[row] : w0[row] + w[row]]
                texts.append(b"\0\0\0\0\0\0\0\0".join(own[at[a] : at[b] + width].tobytes() for a, b in zip(starts, ends, strict=True)))
                shared.append(np.unique(runs[mine]).view(np.int64))
            rest = batch.slice(i, len(w)).take(pa.array(found))
            yield pa.RecordBatch.from_arrays([rest.column("doc_id"), rest.column("copy"), pa.array(texts, pa.binary()), pa.array(shared, pa.list_(pa.int64()))],
                                             ["doc_id", "copy", "passages", "runs"])

    return run


def tile(item: np.ndarray, text: np.ndarray, least: int) -> list[int]:
    """Lengths of the greedy tiles between two sequences of word hashes: longest first, none shorter than ``least``."""
    used = [np.zeros(len(x) + 1, np.int64) for x in (item, text)]
    powers = np.multiply.accumulate(np.full(max(len(item), len(text)) + 1, BASE, np.uint64))
    sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(x * powers[: len(x)])]) for x in (item, text)]

    def common(length: int) -> tuple[int, int] | None:
        """Where both have the same ``length`` unused words."""
        at, keys = [], []
        for s, u in zip(sums, used, strict=True):
            free = np.flatnonzero((np.cumsum(u)[length - 1 : -1] - np.cumsum(u)[: len(u) - length] + u[: len(u) - length]) == 0)
            at.append(free)
            keys.append((s[free + length] - s[free]) * powers[len(powers) - 1 - free])
        both = np.flatnonzero(np.isin(keys[0], keys[1]))
        return (int(at[0][both[0]]), int(at[1][np.flatnonzero(keys[1] == keys[0][both[0]])[0]])) if len(both) else None

    tiles: list[int] = []
    most = min(len(item), len(text))
    while most >= least and (found := common(least)):
        low, high = least, most  # a common run of some length has common runs of every smaller one
        while low < high:
            middle = (low + high + 1) // 2
            if there := common(middle):
                low, found = middle, there
            else:
                high = middle - 1
        for u, at in zip(used, found, strict=True):
            u[at : at + low] = 1
        tiles.append(low)
        most = low
    return tiles


def _tiled(width: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            sizes, tiles = [], []
            for item, text in zip(rows.pop("item"), rows.pop("passages"), strict=True):
                item, text = np.frombuffer(item, np.uint64), np.frombuffer(text, np.uint64)
                sizes.append(len(item))
                tiles.append(tile(item, text, min(width, len(item))))
            yield rows.assign(item_words=sizes, tiled_words=[sum(t) for t in tiles], tiles=[len(t) for t in tiles])

    return run


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, *, width: int = 5, coverage: float = 0.8) -> DataFrame:
    """Pairs of a document (doc_id, text, ...) and a benchmark item (item_id, text, ...) that it contains.

    An item is contained if tiles of at least ``width`` words cover the share ``coverage`` of its words; they may lie
    anywhere in the document.  An item with fewer words is found only as a whole text.  Returns doc_id, copy (a hash of
    the text, which tells rows with one doc_id apart), item_id, item_words, tiled_words, tiles and coverage, each pair
    once.  Null and empty texts contain nothing; null ids stay null.
    """
    spark = docs.sparkSession
    items = stored(benchmark.select("item_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _items(width), f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, item binary, runs array<long>"), "items").withColumn("entry", F.xxhash64("item_id", "item"))
    run = F.explode("runs").alias("run")
    bit = F.explode(F.array(F.col("run").bitwiseAND((1 << BITS) - 1), F.shiftrightunsigned("run", 32).bitwiseAND((1 << BITS) - 1))).alias("bit")
    words = items.select(run).select(bit).groupBy(F.shiftright("bit", 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("word")).toArrow()
    bits = np.zeros(1 << BITS - 6, np.uint64)
    bits[words["at"].to_numpy()] = words["word"].to_numpy().view(np.uint64)

    kind = docs.schema["doc_id"].dataType.simpleString()
    text = F.col("text").cast("string")
    found = stored(docs.select("doc_id", F.xxhash64(text).alias("copy"), text.alias("text")).mapInArrow(
        _passages(width, spark.sparkContext.broadcast(bits)), f"doc_id {kind}, copy long, passages binary, runs array<long>").dropDuplicates(["doc_id", "copy"]), "passages")
    row = F.xxhash64("doc_id", "copy").alias("row")
    pairs = found.select(row, run).join(items.select("entry", run), "run").select("row", "entry").distinct()
    pairs = found.drop("runs").withColumn("row", row).join(pairs, "row").join(items.drop("runs"), "entry").drop("row", "entry")
    tiled = pairs.select("doc_id", "copy", "item_id", "item", "passages").mapInPandas(
        _tiled(width), f"doc_id {kind}, copy long, item_id {items.schema['item_id'].dataType.simpleString()}, item_words long, tiled_words long, tiles long")
    return tiled.withColumn("coverage", F.col("tiled_words") / F.col("item_words")).where(F.col("coverage") >= coverage)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, width: int = 5, coverage: float = 0.8) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item; all their columns stay as they are."""
    found = find_benchmark_items(docs, benchmark, width=width, coverage=coverage).select(F.col("doc_id").alias("__doc"), F.col("copy").alias("__copy")).distinct()
    return docs.join(small(stored(found, "contaminated")), F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64(F.col("text").cast("string")) == F.col("__copy")), "left_anti")
