"""Exact global ranks, splits, running sums and quantiles without one-partition windows.

A window without a partition key (or one keyed on a handful of strata, such as
the two label values) would pull a whole stratum into one task.  Instead rows
are range-partitioned on (stratum, order), sorted within partitions, and the
partition contents are pinned with a reliable ``checkpoint()``; per-partition
counts (one small row per partition and stratum) then give each partition's
offset, and a row's rank is its offset plus its position in the partition.
Only the count table, whose size is bounded by partitions plus strata, is
joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.session import checkpoint_dir


def _cols(cs) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def _sorted_pinned(df: DataFrame, keys: list[Column]) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    s = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    s = s.withColumn("_pid", F.spark_partition_id()).withColumn("_rid", F.monotonically_increasing_id())
    return s.checkpoint(eager=True)


def ranked_within(df: DataFrame, strata: Sequence[str], order: Sequence) -> DataFrame:
    """Add ``_rank`` (1-based, no ties) within each stratum in ``order``, and ``_n`` its size."""
    strata = list(strata)
    keys = _cols(strata) + _cols(order)
    s = _sorted_pinned(df, keys)
    counts = s.groupBy("_pid", *strata).agg(F.count(F.lit(1)).alias("_c"), F.min("_rid").alias("_first"))
    w = Window.partitionBy(*strata).orderBy("_pid")
    counts = counts.withColumn("_offset", F.sum("_c").over(w) - F.col("_c")).withColumn(
        "_n", F.sum("_c").over(Window.partitionBy(*strata))
    )
    j = s.join(counts.select("_pid", *strata, "_offset", "_first", "_n"), ["_pid", *strata])
    return j.withColumn("_rank", F.col("_offset") + (F.col("_rid") - F.col("_first")) + 1).drop(
        "_pid", "_rid", "_offset", "_first"
    )


def seeded_hash(seed: int, *cols: str) -> Column:
    """A pseudo-random 64-bit order determined by the seed and the row key alone."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])


def split_by_shares(df: DataFrame, strata: Sequence[str], key: Sequence[str], names: Sequence[str],
                    shares: Sequence[float], seed: int) -> DataFrame:
    """Assign ``split`` so each stratum's split sizes are within one row of share x size.

    Rows are ordered by a seeded hash of ``key`` (key columns break ties); the
    cumulative cut points are rounded, so every split differs from its share by
    at most one row, and reruns give the same split whatever the partitioning.
    """
    ranked = ranked_within(df.withColumn("_h", seeded_hash(seed, *key)), strata, ["_h", *key])
    total = 0.0
    expr = None
    for name, share in zip(names[:-1], shares[:-1]):
        total += share
        cut = F.floor(F.col("_n") * F.lit(total) + F.lit(0.5))
        step = F.col("_rank") <= cut
        expr = F.when(step, F.lit(name)) if expr is None else expr.when(step, F.lit(name))
    expr = expr.otherwise(F.lit(names[-1])) if expr is not None else F.lit(names[-1])
    return ranked.withColumn("split", expr).drop("_h", "_rank", "_n")


def running_sums(df: DataFrame, order: Sequence, sum_cols: Sequence[str]) -> DataFrame:
    """Cumulative sums of ``sum_cols`` over the whole table in ``order`` (``cum_<col>``)."""
    keys = _cols(order)
    s = _sorted_pinned(df, keys)
    part = s.groupBy("_pid").agg(*[F.sum(c).alias(f"_p_{c}") for c in sum_cols])
    wo = Window.orderBy("_pid")
    for c in sum_cols:
        part = part.withColumn(f"_o_{c}", F.coalesce(F.sum(f"_p_{c}").over(wo) - F.col(f"_p_{c}"), F.lit(0)))
    part = part.select("_pid", *[f"_o_{c}" for c in sum_cols])
    w = Window.partitionBy("_pid").orderBy("_rid").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # one row per partition: a proven size bound for the broadcast
    j = s.join(F.broadcast(part), "_pid")
    for c in sum_cols:
        j = j.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.sum(c).over(w))
    return j.drop("_pid", "_rid", *[f"_o_{c}" for c in sum_cols])


def exact_quantiles(df: DataFrame, strata: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Linear-interpolation quantiles of ``value`` per stratum, from global ranks.

    Position ``p * (n - 1)`` (0-based) interpolates between its two order
    statistics, as ``percentile`` does, but no stratum is held in memory: only
    the rows at the needed ranks reach the final aggregate.
    """
    strata = list(strata)
    r = ranked_within(df.where(F.col(value).isNotNull()), strata, [value])
    needed = None
    aggs = []
    for name, p in probs.items():
        pos = (F.col("_n") - 1) * F.lit(float(p))
        lo, hi = F.floor(pos) + 1, F.ceil(pos) + 1
        hit = (F.col("_rank") == lo) | (F.col("_rank") == hi)
        needed = hit if needed is None else (needed | hit)
        aggs += [
            F.max(F.when(F.col("_rank") == lo, F.col(value))).alias(f"_lo_{name}"),
            F.max(F.when(F.col("_rank") == hi, F.col(value))).alias(f"_hi_{name}"),
            F.max(pos - F.floor(pos)).alias(f"_f_{name}"),
        ]
    agg = r.where(needed).groupBy(*strata).agg(*aggs)
    return agg.select(
        *strata,
        *[(F.col(f"_lo_{n}") + (F.col(f"_hi_{n}") - F.col(f"_lo_{n}")) * F.col(f"_f_{n}")).alias(n) for n in probs],
    )
