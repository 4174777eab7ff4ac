"""Hard negatives for embedding anchors, from candidate blocks along a Hilbert curve.

1. Candidates are sorted by label and by their place on a Hilbert curve and cut into blocks, one Parquet row each.
   A block's zone map is the minimum and maximum of every dimension.
2. From a zone map, interval arithmetic gives the least and the largest inner product that an anchor can have with any
   vector of the block.  Only anchors whose score windows meet that interval read the block.
3. An anchor's own block gives a first bound for its positives, blocks of its label then the positives themselves.
   Each positive opens a window of scores below its own, and blocks of other labels fill it with the best negatives.

The anchors are a stated set of queries.  They go to all tasks in passes of bounded size, and results stay exact however
little the zone maps rule out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.llm.shared import small, stored
from lapwise.llm.vectors import packed, unpacked, whole_rows

BLOCK = "block long, label string, lo binary, hi binary, ids binary, vectors binary"
FOUND = "anchor long, window int, other long, score long"
FAR = 1 << 62


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """The place of each row of ``cells`` (whole numbers of ``bits`` bits) on a Hilbert curve, as bytes that sort like it."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):  # undo the turns of the curve, from the largest cube inwards
        low = (1 << bit) - 1
        for i in range(dims):
            turned = (x[i] >> bit) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= flip
    planes = [(row >> bit) & 1 for bit in range(bits - 1, -1, -1) for row in x]
    return np.packbits(np.array(planes, np.uint8).T, axis=1)


def _range(scale: int):
    """vectors -> number of dimensions, and the smallest and largest component of the usable rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, size, usable = whole_rows(batch.column(0), scale)
            x = x[np.repeat(usable, size)]
            if usable.any():
                yield pa.RecordBatch.from_pydict({"dims": [int(size[usable].max())], "lo": [int(x.min(initial=0))], "hi": [int(x.max(initial=0))]})

    return run


def _placed(scale: int, dims: int, lo: int, hi: int, bits: int):
    """vec_id, label, vector -> the usable rows with whole numbers and their key on the curve."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, size, usable = whole_rows(batch.column(2), scale)
            rows = np.zeros((int(usable.sum()), dims), "<i4")
            rows[np.arange(dims) < size[usable][:, None]] = x[np.repeat(usable, size)]
            rest = batch.filter(pa.array(usable))
            keys = hilbert_keys(((rows.astype(np.int64) - lo) << bits) // (hi - lo + 1), bits)
            yield pa.RecordBatch.from_arrays([rest.column(0), rest.column(1), packed(keys), packed(rows)], ["vec_id", "label", "key", "vector"])

    return run


def _blocks(dims: int, most: int):
    """Sorted rows -> a row for each block of up to ``most`` vectors of one label."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        label, ids, rows = None, np.empty(0, np.int64), np.empty((0, dims), "<i4")

        def out(n: int) -> pa.RecordBatch:
            nonlocal number, ids, rows
            parts = [rows[:n].min(0), rows[:n].max(0), ids[:n], rows[:n]]
            record = pa.RecordBatch.from_arrays([pa.array([number]), pa.array([label]), *(pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in parts)],
                                                [x.split()[0] for x in BLOCK.split(", ")])
            number, ids, rows = number + 1, ids[n:], rows[n:]
            return record

        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            new, vectors = batch.column(0).to_numpy(), unpacked(batch.column(3), dims)
            edges = [0, *(np.flatnonzero(labels[1:] != labels[:-1]) + 1), len(labels)]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                if a < b and labels[a] != label:
                    if len(ids):
                        yield out(len(ids))
                    label = labels[a]
                ids, rows = np.concatenate([ids, new[a:b]]), np.concatenate([rows, vectors[a:b]])
                while len(ids) >= most:
                    yield out(most)
        if len(ids):
            yield out(len(ids))

    return run


class _Anchors:
    """Anchors with their labels and windows of scores, [low, high] each, and where they may look."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, where: str):
        most = max(int(np.abs(vectors).max(initial=0)), 1)
        self.ids, self.labels, self.low, self.high, self.where, self.most = ids, labels, low, high, where, most
        self.vectors = vectors

    def reach(self, label: str, lo: np.ndarray, hi: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The anchors with a window that some vector between ``lo`` and ``hi`` could fall into."""
        may = self.labels != label if self.where == "others" else self.labels == label
        if self.where == "home":
            may = may & np.isin(self.ids, ids)
        at = np.flatnonzero(may)
        up, down = np.maximum(self.vectors[at], 0), np.minimum(self.vectors[at], 0)
        least, largest = up @ lo + down @ hi, up @ hi + down @ lo
        return at[((largest[:, None] >= self.low[at]) & (least[:, None] <= self.high[at])).any(1)]


def _wanted(shared, dims: int):
    """block, label, lo, hi, ids -> the blocks that an anchor has to read."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        for batch in batches:
            lo, hi = (unpacked(batch.column(k), dims).astype(np.int64) for k in (2, 3))
            ids = [np.frombuffer(x.as_buffer(), np.int64) for x in batch.column(4)]
            wanted = [len(anchors.reach(*block)) > 0 for block in zip(batch.column(1).to_pylist(), lo, hi, ids, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(wanted, pa.bool_()))], ["wanted"])

    return run


def _scored(shared, dims: int, keep: int):
    """Blocks -> for each anchor and window the ``keep`` best vectors of the block in it, smaller ids first on ties."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value
        for batch in batches:
            for i, label in enumerate(batch.column(1).to_pylist()):
                lo, hi, ids, rows = (np.frombuffer(batch.column(k)[i].as_buffer(), t) for k, t in ((2, "<i4"), (3, "<i4"), (4, np.int64), (5, "<i4")))
                top = dims * anchors.most * max(int(np.abs(lo.astype(np.int64)).max(initial=0)), int(np.abs(hi.astype(np.int64)).max(initial=0)), 1)
                kind = np.float32 if top < 1 << 24 else np.float64 if top < 1 << 53 else np.int64  # whole numbers stay exact
                reached = anchors.reach(label, lo.astype(np.int64), hi.astype(np.int64), ids)
                columns = rows.reshape(-1, dims).T.astype(kind)
                for j in range(0, len(reached), step := max(1, (1 << 20) // len(ids))):
                    who = reached[j : j + step]
                    scores = (anchors.vectors[who].astype(kind) @ columns).astype(np.int64)
                    scores[anchors.ids[who][:, None] == ids] = -FAR
                    for w in range(anchors.low.shape[1]):
                        inside = np.where((scores >= anchors.low[who, w, None]) & (scores <= anchors.high[who, w, None]), scores, -FAR)
                        if len(ids) > keep:
                            least = np.partition(inside, len(ids) - keep, axis=1)[:, len(ids) - keep]
                            inside[inside < least[:, None]] = -FAR
                        a, b = np.nonzero(inside > -FAR)
                        order = np.lexsort((ids[b], -inside[a, b], a))
                        a, b = a[order], b[order]
                        first = np.arange(len(a)) - np.searchsorted(a, a) < keep
                        a, b = a[first], b[first]
                        yield pa.RecordBatch.from_arrays([pa.array(anchors.ids[who][a]), pa.array(np.full(len(a), w, np.int32)), pa.array(ids[b]), pa.array(inside[a, b])],
                                                         [x.split()[0] for x in FOUND.split(", ")])

    return run


def _search(blocks: DataFrame, dims: int, anchors: _Anchors, keep: int) -> DataFrame:
    """anchor, window, other, score and rank: the ``keep`` best vectors in every window over all blocks."""
    shared = blocks.sparkSession.sparkContext.broadcast(anchors)
    zones = blocks.select("block", "label", "lo", "hi", "ids")
    wanted = small(stored(zones.mapInArrow(_wanted(shared, dims), "wanted long"), "wanted-blocks"))
    read = blocks.join(wanted, F.col("block") == F.col("wanted"), "left_semi")
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "other")
    found = read.mapInArrow(_scored(shared, dims, keep), FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return stored(found, "found")


def mine_hard_negatives(vectors: DataFrame, anchors: Column, *, column: str = "embedding", positives: int = 5, negatives: int = 5, least_percent: int = 80,
                        scale: int = 256, block_rows: int = 1024, bits: int = 4, pass_anchors: int = 100_000) -> DataFrame:
    """Hard negatives for the rows of ``vectors`` (vec_id, label, ``column``, ...) that fulfil ``anchors``, a condition on vec_id.

    Component x counts as floor(``scale`` * x), and a row's score is its inner product with the anchor; ties go to the
    smaller vec_id.  An anchor's positives are the best ``positives`` other rows of its label.  For each of them the best
    ``negatives`` rows of other labels count whose score is at most the positive's and at least ``least_percent`` % of it.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score; a positive without such
    rows has none, and a positive with a score below 0 can't have any.  Rows with a null vec_id, label or vector, or with a
    component that is null, not finite or beyond half a million, take no part.  A shorter vector counts as filled up with
    zeros.  Of rows that share a vec_id the one with the smallest label and vector counts.  An empty table gives an empty
    result; other columns are ignored.  ``pass_anchors`` bounds how many anchors a task holds at a time.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col(column).cast("array<double>").alias("vector")).where(
        "vec_id is not null and label is not null and vector is not null")
    dims, lo, hi = rows.select("vector").mapInArrow(_range(scale), "dims long, lo long, hi long").agg(F.max("dims"), F.min("lo"), F.max("hi")).first()
    if not dims:
        return empty
    placed = rows.mapInArrow(_placed(scale, dims, lo, hi, bits), "vec_id long, label string, key binary, vector binary")
    placed = placed.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "key")).alias("r")).select("vec_id", "r.label", "r.key", "r.vector")
    placed = stored(placed, "placed")
    order = ["label", "key", "vec_id"]
    blocks = stored(placed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_blocks(dims, block_rows), BLOCK), "blocks")
    asked = placed.where(anchors).select("vec_id", "label", "vector")
    passes = max(1, -(-asked.count() // pass_anchors))
    out = empty
    for part in range(passes):
        some = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part).toArrow().sort_by("vec_id").combine_chunks()
        if some.num_rows:
            out = out.unionByName(_mined(blocks, dims, some, positives, negatives, least_percent))
    return out


def _mined(blocks: DataFrame, dims: int, asked: pa.Table, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """The hard negatives of one pass of anchors."""
    ids, labels = asked["vec_id"].to_numpy(), asked["label"].to_numpy()
    matrix = unpacked(asked["vector"], dims).astype(np.int64)

    def windows(found: DataFrame) -> np.ndarray:
        """The score of each anchor's positives by rank, or ``-FAR`` for those that are missing."""
        got = found.select("anchor", "rank", "score").toArrow()  # ``positives`` rows for each anchor of the pass
        score = np.full((len(ids), positives), -FAR)
        score[np.searchsorted(ids, got["anchor"].to_numpy()), got["rank"].to_numpy() - 1] = got["score"].to_numpy()
        return score

    open_, top = np.full((len(ids), 1), -FAR + 1), np.full((len(ids), 1), FAR)
    home = windows(_search(blocks, dims, _Anchors(ids, labels, matrix, open_, top, "home"), positives))
    least = np.maximum(home[:, -1:], -FAR + 1)  # the last positive scores at least as much as in the anchor's own block
    found = _search(blocks, dims, _Anchors(ids, labels, matrix, least, top, "same"), positives)
    high = windows(found)
    low = np.where(high >= 0, -(-least_percent * np.maximum(high, 0) // 100), FAR)
    mined = _search(blocks, dims, _Anchors(ids, labels, matrix, low, np.where(high >= 0, high, -FAR), "others"), negatives)
    of = found.select(F.col("anchor").alias("anchor_id"), (F.col("rank") - 1).alias("at"), F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    return mined.join(of, (F.col("anchor") == F.col("anchor_id")) & (F.col("window") == F.col("at"))).select(
        "anchor_id", "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
