"""Clusters, hard negatives and shards against brute force and round trips.  All vectors and texts here are made up for the tests."""

import hashlib
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapwise.llm import centroids, hard_negatives, sharding
from lapwise.llm.shared import folder

VECTORS = "vec_id long, label int, embedding array<float>, vector string, cluster int, rank int, block string"
NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vectors():
    """Vectors of four components with ties, repeated vectors and odd rows."""
    rng = random.Random(7)
    rows = [(i, rng.randrange(3), [rng.randrange(-6, 7) / 8 for _ in range(4)]) for i in range(400)]
    rows += [(1000 + i, label, v) for i, (_, label, v) in enumerate(rows[:60])]
    odd = [(2000, None, [0.5] * 4), (2001, 1, None), (2002, 1, [0.5, None, 0.5, 0.5]), (2003, 2, [0.5, NAN, 0.5, 0.5]), (2004, 2, [INF] * 4), (2005, 0, [1e30] * 4)]
    return rows + odd


def frame(spark, rows):
    """Vectors with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, label, v, "x", 1, 2, "y") for i, label, v in rows], VECTORS)


def whole(v):
    """The vector in whole numbers, or None if it takes no part."""
    if v is None or any(x is None or not np.isfinite(x) or abs(x) > 1e6 for x in v):
        return None
    return np.floor(256 * np.array(v, np.float32).astype(float)).astype(np.int64)


def test_clusters_equal_brute_force(spark, vectors):
    rows = [(i, w) for i, _, v in vectors + [(3000, 1, [0.5] * 3), (3001, 1, [])] if (w := whole(v)) is not None and len(w) == 4]
    first = sorted(rows, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:9]
    centres = np.stack([v for _, v in first])
    matrix = np.stack([v for _, v in rows])
    for left in range(3, -1, -1):
        distance = ((matrix[:, None] - centres) ** 2).sum(2)
        cluster = distance.argmin(1)
        for k in set(cluster) if left else ():
            centres[k] = [sum(x) // len(x) for x in matrix[cluster == k].T.tolist()]
    near = distance.min(1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    expected = sorted((i, int(k), int(d), int(near[cluster == k].sum()), int(near.sum()), digest[k]) for (i, _), k, d in zip(rows, cluster, near, strict=True))
    table = frame(spark, vectors + [(3000, 1, [0.5] * 3), (3001, 1, [])])
    assert sorted(map(tuple, centroids.cluster_vectors(table, dims=4, clusters=9, rounds=3).collect())) == expected
    assert centroids.cluster_vectors(table.limit(0), dims=4).count() == 0
    assert centroids.cluster_vectors(table.where("vec_id < 5"), dims=4).count() == 5  # fewer vectors than clusters


def test_distances_of_far_apart_values_are_exact():
    rows = np.array([[1 << 27, -(1 << 27)], [0, 1]], np.int64)
    cluster, distance = centroids.nearest(rows, np.array([[-(1 << 27), 1 << 27], [0, 0]], np.int64))
    assert cluster.tolist() == [1, 1] and distance.tolist() == [1 << 55, 1]


@pytest.mark.parametrize(("dims", "bits"), [(2, 4), (3, 3), (5, 2)])
def test_neighbours_on_the_curve_are_neighbours_in_space(dims, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dims)))
    keys = [k.tobytes() for k in hard_negatives.hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    along = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(along, axis=0)).sum(1) == 1).all()


@pytest.mark.parametrize(("block_rows", "pass_anchors"), [(1024, 100_000), (16, 9)])
def test_hard_negatives_equal_brute_force(spark, vectors, block_rows, pass_anchors):
    rows = [(i, label, w) for i, label, v in vectors if label is not None and (w := whole(v)) is not None]
    expected = []
    for i, label, v in rows:
        if i % 20 == 0:
            ranked = sorted((-int(v @ w), j, other) for j, other, w in rows if j != i)
            for p, j, _ in [r for r in ranked if r[2] == label][:5]:
                fits = [(k, -n) for n, k, other in ranked if other != label and 80 * -p <= 100 * -n <= 100 * -p][:5]
                expected += [(i, j, rank, k, -p, n) for rank, (k, n) in enumerate(fits, 1)]
    assert len(expected) > 300
    table = frame(spark, vectors)
    got = hard_negatives.mine_hard_negatives(table.union(table.limit(50)), F.col("vec_id") % 20 == 0, block_rows=block_rows, pass_anchors=pass_anchors)
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_no_hard_negatives_without_anchors_or_rows(spark, vectors):
    table = frame(spark, vectors)
    assert hard_negatives.mine_hard_negatives(table, F.col("vec_id") < 0).count() == 0
    assert hard_negatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(table.where("embedding is null"), F.col("vec_id") % 20 == 0).count() == 0


def test_zone_maps_rule_out_far_blocks(spark):
    anchors = hard_negatives._Anchors(np.array([1]), np.array(["a"]), np.array([[1, 0]]), np.array([[5]]), np.array([[9]]), "others")
    reach = lambda lo, hi, label="b": anchors.reach(label, np.array(lo), np.array(hi), np.array([7])).tolist()
    assert reach([0, -9], [4, 9]) == [] and reach([10, -9], [20, 9]) == [] and reach([0, 0], [5, 0]) == [0] and reach([0, 0], [9, 0], "a") == []


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(3)
    rows = [(i, "é" * rng.randrange(1, 200)) for i in range(900)] + [(i, "the same text") for i in range(900, 1400)]
    rows += [(None, "no id"), (None, None), (5000, None), (5001, ""), (5002, "long " * 3000), (7, "again"), (7, "again")]
    return spark.createDataFrame([(i, t, 1, 2, "z") for i, t in rows], "doc_id long, text string, shard int, slot int, record string")


def test_shards_hold_every_record_once_and_evenly(spark, documents):
    path = folder(spark, "shards")
    sharding.write_shards(documents, path, 5, slots=512, file_bytes=20_000)
    got = sharding.read_shards(spark, path)
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(map(tuple, got.select("record.*").collect()), key=key) == sorted(map(tuple, documents.collect()), key=key)
    rows = got.select("shard", "slot", sharding.record_size(F.col("record.text")).alias("size")).collect()
    sizes = []
    for shard in range(5):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
        sizes.append(sum(r.size for r in rows if r.shard == shard))
    assert max(sizes) - min(sizes) < 0.02 * max(sizes)


def test_a_new_shard_takes_records_only_into_itself(spark, documents):
    path = folder(spark, "shards")
    sharding.write_shards(documents, path, 4, slots=512)
    places = lambda: sorted((r.doc_id or -1, r.text or "", r.shard) for r in sharding.read_shards(spark, path).select("record.doc_id", "record.text", "shard").collect())
    before = places()
    assert sharding.rebalance(spark, path, 5) > 0
    after = places()
    assert [r[:2] for r in after] == [r[:2] for r in before]
    moved = [(a[2], b[2]) for a, b in zip(before, after, strict=True) if a != b]
    assert 0.1 * len(before) < len(moved) < 0.3 * len(before) and {b for _, b in moved} == {4}
    assert sharding.rebalance(spark, path, 5) <= 5  # near equal already
    assert sharding.read_map(spark, path, 1).where("shard = 4").count() == 0


def test_an_empty_table_has_empty_shards(spark, documents):
    path = folder(spark, "shards")
    sharding.write_shards(documents.limit(0), path, 3, slots=16)
    assert sharding.read_shards(spark, path).count() == 0
