"""Nearest-in-time join ("as-of, nearest") composed from window functions.

Spark has no as-of join in SQL or the DataFrame API, so the left and right rows
are unioned per group and two running frames find, for every left row, the
latest right row at or before it and the earliest right row at or after it.
Both frames run from the start of the group to the current row (one ascending,
one descending), so the cost is one sort per direction and linear scans; a
frame from the current row to the end would be quadratic.

Right rows sort before left rows at equal times, so an exact match counts on
both sides.  The closer reading wins and the earlier one on equal distance.
Every left row appears exactly once; a group with no right rows gives NULLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    left_time: str,
    right_time: str,
    right_cols: Sequence[str],
    matched_time_name: str | None = None,
) -> DataFrame:
    """Attach to each ``left`` row the ``right`` row of the same ``by`` group
    nearest in time.

    Returns the left columns, then ``right_cols`` (and the matched right time as
    ``matched_time_name`` when given).
    """
    by = list(by)
    lcols = left.columns
    r_struct = F.struct(F.col(right_time).alias("_t"), *[F.col(c) for c in right_cols])
    l_struct = F.struct(*[F.col(c) for c in lcols])
    lside = left.select(
        *[F.col(b).alias(f"_k{i}") for i, b in enumerate(by)],
        F.col(left_time).cast("bigint").alias("_time"),
        F.lit(1).alias("_side"),
        l_struct.alias("_l"),
        F.lit(None).cast(r_struct_type(right, right_time, right_cols)).alias("_r"),
    )
    rside = right.where(F.col(right_time).isNotNull()).select(
        *[F.col(b).alias(f"_k{i}") for i, b in enumerate(by)],
        F.col(right_time).cast("bigint").alias("_time"),
        F.lit(0).alias("_side"),
        F.lit(None).cast(left.select(l_struct.alias("s")).schema["s"].dataType).alias("_l"),
        r_struct.alias("_r"),
    )
    keys = [f"_k{i}" for i in range(len(by))]
    u = lside.unionByName(rside)
    up = Window.partitionBy(*keys).orderBy(F.col("_time").asc_nulls_first(), "_side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    down = Window.partitionBy(*keys).orderBy(F.col("_time").desc_nulls_last(), "_side").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    u = u.withColumn("_prev", F.last("_r", ignorenulls=True).over(up)).withColumn(
        "_next", F.last("_r", ignorenulls=True).over(down)
    )
    u = u.where(F.col("_side") == 1)
    d_prev = F.col("_time") - F.col("_prev._t")
    d_next = F.col("_next._t") - F.col("_time")
    pick = (
        F.when(F.col("_time").isNull(), F.lit(None))
        .when(F.col("_prev").isNull(), F.col("_next"))
        .when(F.col("_next").isNull(), F.col("_prev"))
        .when(d_prev <= d_next, F.col("_prev"))
        .otherwise(F.col("_next"))
    )
    out = u.select(F.col("_l.*"), pick.alias("_m"))
    extra = [F.col(f"_m.{c}").alias(c) for c in right_cols]
    if matched_time_name:
        extra.append(F.col("_m._t").alias(matched_time_name))
    return out.select(*lcols, *extra)


def r_struct_type(right: DataFrame, right_time: str, right_cols: Sequence[str]):
    s = right.select(F.struct(F.col(right_time).alias("_t"), *[F.col(c) for c in right_cols]).alias("s"))
    return s.schema["s"].dataType
