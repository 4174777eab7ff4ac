"""Lap-level cleaning and derived columns.

All windows are partitioned by ``session_key`` first (then driver or stint or
lap number), so a window never spans sessions and the session-partitioned
typed laps need no further exchange.  Positions inside a stint ("5th lap",
"last five") count surviving rows after filtering, in ``lap_number`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.schemas import DRY_COMPOUNDS

WEATHER_VALUES = ["air_temp", "track_temp", "humidity", "wind_speed"]


def with_lap_seconds(laps: DataFrame) -> DataFrame:
    return laps.withColumn("lap_seconds", F.col("lap_ms") / F.lit(1000.0))


def plausible_laps(typed: DataFrame, lower: float = 70.0, upper: float = 120.0) -> DataFrame:
    """Laps with ``lower < lap_seconds < upper`` (both strict); untimed laps dropped."""
    laps = with_lap_seconds(typed)
    return laps.where((F.col("lap_seconds") > F.lit(float(lower))) & (F.col("lap_seconds") < F.lit(float(upper))))


def valid_laps(typed: DataFrame) -> DataFrame:
    """Laps usable for training: timed, with compound, tyre life and accuracy flag.

    Inaccurate laps (``is_accurate = false``) are kept; compound values are not
    checked here.
    """
    laps = typed.where(
        F.col("lap_ms").isNotNull()
        & F.col("compound").isNotNull()
        & F.col("tyre_life").isNotNull()
        & F.col("is_accurate").isNotNull()
    )
    return with_lap_seconds(laps)


def dry(df: DataFrame, col: str = "compound") -> DataFrame:
    """Rows on dry tyres (exact upper-case SOFT, MEDIUM, HARD)."""
    return df.where(F.col(col).isin(*DRY_COMPOUNDS))


def evaluation_laps(valid: DataFrame, lower: float = 70.0, upper: float = 110.0) -> DataFrame:
    """Dry laps with ``lower <= lap_seconds <= upper``, the lap-model evaluation set."""
    return dry(valid).where(F.col("lap_seconds").between(float(lower), float(upper)))


def iqr_bounds(laps: DataFrame, by: str = "session_key", k: float = 1.5) -> DataFrame:
    """Exact quartiles (linear interpolation) and Tukey fences per group.

    ``percentile`` keeps the values of one group in memory; a group is one
    session, which is bounded in size.  ``approx_iqr_bounds`` is the
    fixed-memory variant.
    """
    q = laps.groupBy(by).agg(F.percentile("lap_seconds", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return q.select(
        by,
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower"),
        (q3 + F.lit(k) * (q3 - q1)).alias("upper"),
    )


def iqr_clean_laps(valid: DataFrame, k: float = 1.5) -> DataFrame:
    """Dry laps within ``k`` interquartile ranges of their session's quartiles (inclusive)."""
    d = dry(valid)
    b = iqr_bounds(d, k=k).select("session_key", "lower", "upper")
    return d.join(b, "session_key").where(F.col("lap_seconds").between(F.col("lower"), F.col("upper")))


def iqr_report(valid: DataFrame, kept: DataFrame) -> DataFrame:
    """Per session: laps before filtering, laps kept and mean kept lap time."""
    before = dry(valid).groupBy("session_key").agg(F.count(F.lit(1)).alias("laps_before"))
    after = kept.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("laps_kept"), F.avg("lap_seconds").alias("mean_kept_seconds")
    )
    return before.join(after, "session_key", "left").fillna({"laps_kept": 0})


def approx_iqr_bounds(valid: DataFrame, accuracy: int = 1000, k: float = 1.5) -> DataFrame:
    """Approximate quartiles and fences of dry laps per session in fixed memory.

    ``percentile_approx`` merges partial sketches map-side, so a session of any
    size costs a bounded sketch; its rank error is at most ``n / accuracy``.
    """
    d = dry(valid)
    q = d.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("n_laps"),
        F.percentile_approx("lap_seconds", [0.25, 0.75], accuracy).alias("_q"),
    )
    q1, q3 = F.col("_q")[0], F.col("_q")[1]
    return q.select(
        "session_key",
        "n_laps",
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - F.lit(k) * (q3 - q1)).alias("lower"),
        (q3 + F.lit(k) * (q3 - q1)).alias("upper"),
    )


def attach_weather(laps: DataFrame, weather: DataFrame, values: list[str] | None = None,
                   matched_time_name: str | None = "weather_time_ms") -> DataFrame:
    """Each lap with its session's weather reading nearest in session time.

    A session has about one reading a minute, so its readings form one small
    sorted array; each lap joins its session's array on ``session_key`` (both
    sides already partitioned by session, so the join adds no exchange and the
    laps keep their partitioning) and ``aggregate`` walks it in time order,
    keeping the strictly closer reading, so the earlier one wins a tie.  Laps
    of sessions without readings get NULLs.  ``lapwise.operators.asof`` has
    the window-based nearest join for right sides without such a bound.
    """
    values = values or WEATHER_VALUES
    reading = F.struct(F.col("time_ms").alias("t"), *[F.col(v) for v in values])
    readings = weather.where(F.col("time_ms").isNotNull()).groupBy("session_key").agg(
        F.array_sort(F.collect_list(reading)).alias("_readings")
    )
    rtype = weather.select(reading.alias("r")).schema["r"].dataType
    j = laps.join(readings, "session_key", "left")
    t = F.col("time_ms")

    def closer(acc, r):
        return F.when(acc.isNull() | (F.abs(r["t"] - t) < F.abs(acc["t"] - t)), r).otherwise(acc)

    nearest = F.when(t.isNotNull(), F.aggregate(F.coalesce(F.col("_readings"), F.array().cast(f"array<{rtype.simpleString()}>")),
                                                F.lit(None).cast(rtype), closer))
    j = j.withColumn("_m", nearest)
    extra = [F.col(f"_m.{v}").alias(v) for v in values]
    if matched_time_name:
        extra.append(F.col("_m.t").alias(matched_time_name))
    return j.select(*laps.columns, *extra)


def processed_laps(typed: DataFrame, weather: DataFrame, lower: float = 70.0, upper: float = 120.0) -> DataFrame:
    """Clean laps with rolling pace, stint baseline, delta, degradation and weather.

    * ``rolling_avg``: mean of this and up to 2 previous kept laps, across stints;
    * ``baseline``: the stint's 5th kept lap time, or its 1st with fewer than 5;
    * ``delta`` = lap time - baseline; ``degradation`` = change of delta from the
      previous kept lap of the stint (NULL on the first);
    * weather from the nearest reading of the session.
    """
    kept = plausible_laps(typed, lower, upper)
    wd = Window.partitionBy("session_key", "driver").orderBy("lap_number")
    ws_all = Window.partitionBy("session_key", "driver", "stint").orderBy("lap_number").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ws = Window.partitionBy("session_key", "driver", "stint").orderBy("lap_number")
    t = F.col("lap_seconds")
    has_stint = F.col("stint").isNotNull()
    base = F.coalesce(F.nth_value(t, 5).over(ws_all), F.first(t).over(ws_all))
    kept = (
        kept.withColumn("rolling_avg", F.avg(t).over(wd.rowsBetween(-2, 0)))
        .withColumn("baseline", F.when(has_stint, base))
        .withColumn("delta", t - F.col("baseline"))
        .withColumn("degradation", F.when(has_stint, F.col("delta") - F.lag("delta").over(ws)))
    )
    cols = [
        "session_key", "driver", "lap_number", "stint", "tyre_life", "compound", "lap_seconds",
        "rolling_avg", "baseline", "delta", "degradation", "time_ms", "lap_ms", "is_accurate", "pit_in_ms",
    ]
    kept = kept.select(*cols)
    out = attach_weather(kept, weather, matched_time_name=None)
    return out


PROCESSED_COLUMNS = [
    "session_key", "driver", "lap_number", "stint", "tyre_life", "compound", "lap_seconds",
    "rolling_avg", "baseline", "delta", "degradation", "air_temp", "track_temp", "humidity", "wind_speed",
]


def race_progress(processed: DataFrame) -> DataFrame:
    """lap_number over the session's highest kept lap number."""
    m = F.max("lap_number").over(Window.partitionBy("session_key"))
    return processed.select("session_key", "driver", "lap_number", (F.col("lap_number") / m).alias("race_progress"))


def rank_gap_columns() -> dict:
    """Pace rank among all drivers on the same lap number, and gaps to the neighbours.

    Ties in lap time go to the smaller driver code, so ranks are 1..n.
    """
    wl = Window.partitionBy("session_key", "lap_number").orderBy("lap_seconds", "driver")
    t = F.col("lap_seconds")
    return {
        "lap_rank": F.row_number().over(wl),
        "gap_ahead": t - F.lag(t).over(wl),
        "gap_behind": F.lead(t).over(wl) - t,
    }


def lap_rank_gaps(processed: DataFrame) -> DataFrame:
    """Pace rank of each lap among all drivers on that lap number, with gaps."""
    cols = rank_gap_columns()
    return processed.select("session_key", "driver", "lap_number", "lap_seconds",
                            *[c.alias(n) for n, c in cols.items()])


def trailing_degradation(processed: DataFrame) -> DataFrame:
    """Pace loss per lap over trailing windows of a driver's kept laps.

    For a window of n laps, loss = (last - first) / n:
    ``deg_last5`` this lap and up to 4 before (0 when n < 2); ``deg_prior5`` up
    to 5 laps before, not this one (0 when n < 3); ``deg_prior5_full`` the 5
    laps before, NULL unless all 5 exist; ``deg_lap_range`` laps numbered
    n-5..n (0 when fewer than 2).
    """
    cols = trailing_columns()
    return processed.select("session_key", "driver", "lap_number", *[c.alias(n) for n, c in cols.items()])


def trailing_columns() -> dict:
    """The four trailing-window loss columns of ``trailing_degradation``."""
    wd = Window.partitionBy("session_key", "driver").orderBy("lap_number")
    t = F.col("lap_seconds")

    def loss(frame, min_n, zero=True):
        n = F.count(t).over(frame)
        val = (F.last(t).over(frame) - F.first(t).over(frame)) / n
        return F.when(n >= min_n, val).otherwise(F.lit(0.0) if zero else F.lit(None))

    last5 = wd.rowsBetween(-4, 0)
    prior5 = wd.rowsBetween(-5, -1)
    lap_range = wd.rangeBetween(-5, 0)
    return {
        "deg_last5": loss(last5, 2),
        "deg_prior5": loss(prior5, 3),
        "deg_prior5_full": loss(prior5, 5, zero=False),
        "deg_lap_range": loss(lap_range, 2),
    }
