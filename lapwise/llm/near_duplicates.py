"""Near-duplicate documents: tensored MinHash tables find the groups, full shingle sets decide the links.

1. Every text gives its set of distinct word shingles, a 128-bit digest of the set, and a few MinHash
   values.  Texts with one digest have the same set and go on as one node, however many copies there are.
2. Tensoring: two small collections of values are kept, each value joining a few MinHashes.  A table key
   is a pair, one value from either collection, so ``groups`` squared tables cost only twice ``groups``
   values.  Values that one node alone has are dropped before they are paired.
3. In each table the nodes of a key hang on the smallest one; connected components of these edges are the
   candidate groups.  No table ever emits pairs of its members.
4. The full sets of a candidate group meet in one task (in several if the group is large), where an
   inverted index gives exact intersections and a breadth-first walk the exact components.

In a group of several blocks, each block first links its own members.  Any link that this misses joins two
components, so one of its ends lies outside the group's largest component; those nodes are then compared
with all blocks.  Only a large group without structure would make that second step costly; nothing is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.llm.components import connected_components
from lapwise.llm.shared import small, stored, text_slices
from lapwise.llm.words import mix, shingle_hashes, word_hashes

SIGNATURE = "doc_id long, copy long, n_shingles long, digest binary, first array<long>, second array<long>"


def _sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For runs of texts: the first row, all their distinct shingles (sorted by text), and the size of each set."""
    for i, _, data, at in text_slices(column):
        words, counts = word_hashes(data, at)
        shingles, runs = shingle_hashes(words, counts, width)
        parts = [np.unique(x) for x in np.split(shingles, np.cumsum(runs)[:-1])]
        yield i, np.concatenate(parts), np.array([len(x) for x in parts])


def _digests(shingles: np.ndarray, sizes: np.ndarray) -> list[bytes | None]:
    """16 bytes that stand for each set; none for an empty set."""
    full = np.flatnonzero(sizes)
    out: list[bytes | None] = [None] * len(sizes)
    if len(full):
        begin = (np.cumsum(sizes) - sizes)[full]
        halves = [np.add.reduceat(mix(shingles ^ np.uint64(k)), begin) for k in (0x5851F42D, 0x14057B7E)]
        for i, two in zip(full, np.stack(halves, 1).astype(">u8"), strict=True):
            out[i] = two.tobytes()
    return out


def _signatures(width: int, groups: int, rows: int):
    rng = np.random.default_rng(20240229)
    factors = rng.integers(0, 1 << 63, (2 * groups, rows), np.uint64) * np.uint64(2) + np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, shingles, sizes in _sets(batch.column(2), width):
                full = np.flatnonzero(sizes)
                values = np.zeros((len(sizes), 2 * groups), np.int64)
                if len(full):
                    begin = (np.cumsum(sizes) - sizes)[full]
                    for g in range(2 * groups):
                        joined = np.full(len(full), g + 1, np.uint64)
                        for factor in factors[g]:
                            joined = mix(joined + np.minimum.reduceat(shingles * factor, begin))
                        values[full, g] = joined.view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    *(batch.column(k).slice(i, len(sizes)) for k in (0, 1)), pa.array(sizes, pa.int64()), pa.array(_digests(shingles, sizes), pa.binary()),
                    *(pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * groups, pa.int32()), pa.array(part.ravel()))
                      for part in (values[:, :groups], values[:, groups:])),
                ], ["doc_id", "copy", "n_shingles", "digest", "first", "second"])

    return run


def _candidate_edges(nodes: DataFrame) -> DataFrame:
    """Edges (a, b) from each node to the smallest one that shares a table key with it."""
    values = nodes.select("node", F.posexplode(F.array("first", "second")).alias("side", "x")).select("node", "side", F.explode("x").alias("x"))
    shared = values.groupBy("side", "x").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo <> hi")
    kept = values.join(shared.select("side", "x"), ["side", "x"]).groupBy("node").agg(
        *(F.collect_list(F.when(F.col("side") == s, F.col("x"))).alias(f"x{s}") for s in (0, 1)))
    keys = stored(kept.select("node", "x1", F.explode("x0").alias("x")).select("node", "x", F.explode("x1").alias("y"))
                  .select("node", F.xxhash64("x", "y").alias("key")), "tables")
    least = keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("hi")).where("b <> hi").select("key", "b")
    return keys.join(least, "key").where("node <> b").select(F.col("node").alias("a"), "b")


def _full_sets(width: int):
    """(wanted digest, other columns, text) -> the same with the shingle set for the text, if its digest is the wanted one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted, text = batch.column("digest").to_pylist(), batch.column("text")
            for i, shingles, sizes in _sets(text, width):
                right = np.array([d is not None and d == w for d, w in zip(_digests(shingles, sizes), wanted[i:], strict=False)])
                ends = np.cumsum(sizes)
                sets = pa.array([shingles[e - n : e].tobytes() for e, n, ok in zip(ends, sizes, right, strict=True) if ok], pa.binary())
                rest = batch.slice(i, len(sizes)).filter(pa.array(right, pa.bool_()))
                yield pa.RecordBatch.from_arrays([rest.column("digest"), rest.column("grp"), rest.column("part"), sets], ["digest", "grp", "part", "shingles"])

    return run


def _linked(percent: int):
    """A task's nodes with their sets -> (digest, root): exact components inside each group.

    Sets linked by ``100 * intersection >= percent * union`` get one root.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["grp", "digest"]).sort_values(["grp", "digest"], ignore_index=True)
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        size = np.array([len(x) for x in sets])
        group = pd.factorize(rows["grp"])[0]
        low = np.searchsorted(group, group)
        high = np.searchsorted(group, group, "right")
        keys = mix(np.concatenate(sets) ^ mix(np.repeat(group, size).astype(np.uint64)))
        order = np.argsort(keys, kind="stable")
        owner = np.repeat(np.arange(len(sets)), size)[order]
        keys = keys[order]
        new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        run_of = np.empty(len(keys), np.int64)
        run_of[order] = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(keys))))
        length = np.diff(np.append(new, len(keys)))
        begin = np.cumsum(size) - size
        root = np.full(len(sets), -1)
        left = np.bincount(group)
        for seed in range(len(sets)):
            if root[seed] >= 0:
                continue
            root[seed], queue = seed, [seed]
            left[group[seed]] -= 1
            while queue and left[group[seed]]:
                d = queue.pop()
                runs = run_of[begin[d] : begin[d] + size[d]]
                n = length[runs]
                at = np.arange(n.sum()) + np.repeat(new[runs] - (np.cumsum(n) - n), n)
                both = np.bincount(owner[at] - low[d], minlength=high[d] - low[d])
                near = 100 * both >= percent * (size[d] + size[low[d] : high[d]] - both)
                found = low[d] + np.flatnonzero(near & (root[low[d] : high[d]] < 0))
                root[found] = seed
                left[group[seed]] -= len(found)
                queue.extend(found.tolist())
        return pd.DataFrame({"digest": rows["digest"], "grp": rows["grp"], "root": rows["digest"].to_numpy()[root]})

    return run


def _components(docs: DataFrame, width: int, percent: int, groups: int, rows: int, task_shingles: int) -> DataFrame:
    """doc_id, copy (a hash of the text), n_shingles and root (its component's digest, null for an empty set) of every row."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("copy"), F.col("text").cast("string").alias("text"))
    signed = stored(texts.mapInArrow(_signatures(width, groups, rows), SIGNATURE), "signatures")
    node = F.conv(F.substring(F.hex("digest"), 1, 15), 16, 10).cast("long").alias("node")
    nodes = signed.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("first").alias("first"), F.first("second").alias("second")).withColumn("node", node)
    found = connected_components(_candidate_edges(nodes))
    found = found.unionByName(found.select(F.col("root").alias("node"), "root").distinct())
    members = stored(nodes.join(found, "node").select("digest", "doc_id", "n", F.col("root").alias("grp")), "members")

    sizes = members.groupBy("grp").agg(F.sum("n").alias("total"))
    tasks = max(1, -(-(members.agg(F.sum("n")).first()[0] or 0) // task_shingles))
    blocks = members.join(sizes, "grp").withColumn("parts", F.ceil(F.col("total") / task_shingles)).withColumn(
        "part", F.when(F.col("parts") == 1, F.pmod(F.xxhash64("grp"), F.lit(tasks))).otherwise(
            F.xxhash64("grp", F.pmod(F.xxhash64("digest"), "parts"))))
    blocks = stored(blocks.select("digest", "doc_id", "grp", "part", "parts"), "blocks")

    def linked(table: DataFrame) -> DataFrame:
        """Exact links within each (part) of the given (digest, doc_id, grp, part)."""
        wanted = table.withColumnRenamed("doc_id", "id")
        sets = texts.join(small(wanted), F.col("doc_id").eqNullSafe(F.col("id"))).select("digest", "grp", "part", "text").mapInArrow(
            _full_sets(width), "digest binary, grp long, part long, shingles binary")
        return sets.groupBy("part").applyInPandas(_linked(percent), "digest binary, grp long, root binary")

    roots = stored(linked(blocks.drop("parts")), "links")
    large = blocks.where("parts > 1")
    if not large.isEmpty():
        roots = _across_blocks(roots, large, linked)
    return signed.select("doc_id", "copy", "n_shingles", "digest").join(roots.select("digest", "root"), "digest", "left").select(
        "doc_id", "copy", "n_shingles", F.coalesce("root", "digest").alias("root"))


def near_duplicate_groups(docs: DataFrame, *, width: int = 5, percent: int = 80, groups: int = 9, rows: int = 3,
                          task_shingles: int = 1_000_000) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, ...) with its near-duplicate component.

    Returns doc_id, n_shingles, component_id (the smallest doc_id that the document reaches over links, its own
    included) and kept (doc_id = component_id).  Two documents are linked if their sets of ``width``-word shingles
    have at least ``percent`` % of their union in common; a text with fewer words is one shingle.  With three
    MinHashes a value and nine values a collection, two texts just at 85 % share a table in 99.96 % of cases, at
    80 % in 99.7 %, and whole groups are then compared exactly.

    Null and empty texts have no shingles and stand alone.  Repeated rows give equal rows; a null doc_id is never
    the smallest unless nothing else is there, and such a component has component_id null and kept true.
    ``task_shingles`` bounds what one task holds.  An empty table gives an empty result.
    """
    named = _components(docs, width, percent, groups, rows, task_shingles)
    least = named.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return named.join(least, "root", "left").select(
        "doc_id", "n_shingles", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, *, width: int = 5, percent: int = 80, groups: int = 9, rows: int = 3, task_shingles: int = 1_000_000) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, the one with the smallest doc_id; columns as they are.

    Of repeated rows one stays.  Null and empty texts all stay, except for repeated rows.
    """
    named = stored(_components(docs, width, percent, groups, rows, task_shingles).select("doc_id", "copy", "root"), "components")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "copy")
    first = named.where("root is not null").groupBy("root").agg(F.min(order).alias("first"))
    gone = named.join(first, "root").where(order != F.col("first")).select("doc_id", "copy").distinct()
    twice = named.groupBy("doc_id", "copy").count().where("count > 1").select("doc_id", "copy")

    def same(table: DataFrame) -> tuple[DataFrame, Column]:
        table = small(stored(table.toDF("__doc", "__copy"), "rows"))
        return table, F.col("doc_id").eqNullSafe(F.col("__doc")) & (F.xxhash64(F.col("text").cast("string")) == F.col("__copy"))

    left = docs.join(*same(gone), "left_anti")
    repeated, match = same(twice)
    return left.join(repeated, match, "left_anti").unionByName(left.join(repeated, match, "left_semi").dropDuplicates(["doc_id", "text"]))


def _across_blocks(roots: DataFrame, large: DataFrame, linked) -> DataFrame:
    """Roots after the links between blocks of large groups are found too.

    The first pass adds to each block the smallest nodes of its group as common pivots, which joins most blocks.
    The second compares all nodes outside a group's largest component with every block of the group.
    """
    def joined(*links: DataFrame) -> DataFrame:
        edges = roots.select(F.col("digest").alias("a"), F.col("root").alias("b"))
        for x in links:
            edges = edges.unionByName(x.select(F.col("digest").alias("a"), F.col("root").alias("b")))
        found = connected_components(edges)
        return stored(roots.select("digest", "grp").join(found, F.col("digest") == F.col("node"), "left").select(
            "digest", "grp", F.coalesce("root", "digest").alias("root")), "roots")

    parts = large.select("grp", "part").distinct()
    pivots = large.groupBy("grp").agg(F.min(F.struct("digest", "doc_id")).alias("p")).select("grp", "p.*")
    block = large.select("digest", "doc_id", "grp", "part")
    first = stored(linked(block.unionByName(pivots.join(parts, "grp").select(block.columns)).distinct()), "links")
    now = joined(first)
    size = now.join(large.select("grp").distinct(), "grp").groupBy("grp", "root").count()
    largest = size.groupBy("grp").agg(F.max_by("root", F.struct("count", "root")).alias("top"))
    rest = block.join(now.select("digest", "root"), "digest").join(largest, "grp").where("root <> top")
    # each chunk of the rest has about the size of a block and meets every block
    rest = rest.select("digest", "doc_id", "grp", F.col("part").alias("chunk"))
    pairs = rest.select("grp", "chunk").distinct().join(parts, "grp")
    task = F.xxhash64("part", "chunk").alias("part")
    again = block.join(pairs, ["grp", "part"]).select("digest", "doc_id", "grp", task).unionByName(
        rest.join(pairs, ["grp", "chunk"]).select("digest", "doc_id", "grp", task)).distinct()
    return joined(first, stored(linked(again), "links"))
