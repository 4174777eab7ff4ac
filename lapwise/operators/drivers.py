"""Driver analytics: pace, comparisons, style metrics and snapshots.

Inputs are processed (kept) laps and stint degradation rows.  Everything is
grouped by ``session_key`` first; pairwise results pair the drivers of one
session, whose number is bounded by the grid, never laps with laps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.operators.laps import rank_gap_columns, trailing_columns
from lapwise.schemas import WET_COMPOUNDS

DRIVER_KEYS = ["session_key", "driver"]


def driver_pace(processed: DataFrame) -> DataFrame:
    """Driver rows (stint NULL) and stint rows of mean and best lap and lap counts.

    Laps with a NULL stint count only in the driver row.
    """
    t = F.col("lap_seconds")
    per_driver = processed.groupBy(*DRIVER_KEYS).agg(
        F.avg(t).alias("mean_lap"),
        F.min(t).alias("best_lap"),
        F.count(F.lit(1)).alias("laps"),
        F.count_distinct("stint").alias("stints"),
    ).withColumns({"stint": F.lit(None).cast("int"), "compound": F.lit(None).cast("string")})
    per_stint = processed.where(F.col("stint").isNotNull()).groupBy(*DRIVER_KEYS, "stint").agg(
        F.min_by("compound", "lap_number").alias("compound"),
        F.avg(t).alias("mean_lap"),
        F.min(t).alias("best_lap"),
        F.count(F.lit(1)).alias("laps"),
    ).withColumn("stints", F.lit(None).cast("long"))
    cols = ["session_key", "driver", "stint", "compound", "mean_lap", "best_lap", "laps", "stints"]
    return per_driver.select(*cols).unionByName(per_stint.select(*cols))


def _driver_stats(processed: DataFrame) -> DataFrame:
    t = F.col("lap_seconds")
    return processed.groupBy(*DRIVER_KEYS).agg(
        F.avg(t).alias("mean"), F.min(t).alias("best"), F.count(F.lit(1)).alias("laps")
    )


def head_to_head(processed: DataFrame) -> DataFrame:
    """Every unordered pair of drivers in a session with both sides' pace and the differences."""
    s = _driver_stats(processed)
    a = s.select("session_key", F.col("driver").alias("driver_1"), F.col("mean").alias("mean_1"),
                 F.col("best").alias("best_1"), F.col("laps").alias("laps_1"))
    b = s.select("session_key", F.col("driver").alias("driver_2"), F.col("mean").alias("mean_2"),
                 F.col("best").alias("best_2"), F.col("laps").alias("laps_2"))
    pairs = a.join(b, "session_key").where(F.col("driver_1") < F.col("driver_2"))
    return pairs.select(
        "session_key", "driver_1", "driver_2", "mean_1", "best_1", "laps_1", "mean_2", "best_2", "laps_2",
        (F.col("mean_1") - F.col("mean_2")).alias("mean_diff"),
        (F.col("best_1") - F.col("best_2")).alias("best_diff"),
    )


def driver_pairs(processed: DataFrame) -> DataFrame:
    """(session_key, driver_1, driver_2) for every unordered pair of drivers with kept laps."""
    d = processed.select(*DRIVER_KEYS).distinct()
    return (
        d.withColumnRenamed("driver", "driver_1")
        .join(d.withColumnRenamed("driver", "driver_2"), "session_key")
        .where(F.col("driver_1") < F.col("driver_2"))
    )


def lap_deltas(processed: DataFrame, align: str = "lap_number") -> DataFrame:
    """Lap-by-lap time difference of every driver pair.

    ``align="lap_number"`` matches laps by lap number, so a lap one driver lost
    to filtering leaves a NULL instead of shifting later laps.
    ``align="position"`` pairs each driver's n-th kept lap with the other's n-th
    (``lap_number`` then holds that position).
    """
    pairs = driver_pairs(processed)
    laps = processed.select("session_key", "driver", "lap_number", "lap_seconds")
    if align == "position":
        w = Window.partitionBy("session_key", "driver").orderBy("lap_number")
        laps = laps.withColumn("lap_number", F.row_number().over(w))
    elif align != "lap_number":
        raise ValueError(f"align must be 'lap_number' or 'position', not {align!r}")
    first = pairs.join(laps.withColumnRenamed("driver", "driver_1"), ["session_key", "driver_1"]).select(
        "session_key", "driver_1", "driver_2", "lap_number",
        F.col("lap_seconds").alias("time_1"), F.lit(None).cast("double").alias("time_2"),
    )
    second = pairs.join(laps.withColumnRenamed("driver", "driver_2"), ["session_key", "driver_2"]).select(
        "session_key", "driver_1", "driver_2", "lap_number",
        F.lit(None).cast("double").alias("time_1"), F.col("lap_seconds").alias("time_2"),
    )
    merged = first.unionByName(second).groupBy("session_key", "driver_1", "driver_2", "lap_number").agg(
        F.max("time_1").alias("time_1"), F.max("time_2").alias("time_2")
    )
    return merged.withColumn("delta", F.col("time_1") - F.col("time_2"))


def driving_style(processed: DataFrame, degradation: DataFrame, attack_laps: int = 3,
                  attack_cap: float = 120.0) -> DataFrame:
    """Per driver and session: pace, consistency, degradation, new-tyre attack, stint length.

    New-tyre attack averages, over stints with at least ``attack_laps`` kept
    laps, the mean of their first ``attack_laps`` laps, counting only means
    under ``attack_cap``; without any it falls back to the mean pace.
    """
    t = F.col("lap_seconds")
    ws = Window.partitionBy("session_key", "driver", "stint").orderBy("lap_number")
    laps = processed.withColumn("_rn", F.row_number().over(ws))
    stint_open = (
        laps.where(F.col("stint").isNotNull())
        .groupBy("session_key", "driver", "stint")
        .agg(F.count(F.lit(1)).alias("_n"), F.avg(F.when(F.col("_rn") <= attack_laps, t)).alias("_open"))
        .where((F.col("_n") >= attack_laps) & (F.col("_open") < attack_cap))
        .groupBy(*DRIVER_KEYS)
        .agg(F.avg("_open").alias("_attack"))
    )
    # mean pace from integer milliseconds, so the 3-decimal rounding is exact half-up
    pace = laps.groupBy(*DRIVER_KEYS).agg(
        F.avg(t).alias("_pace"),
        (F.sum("lap_ms") / F.count("lap_ms")).alias("_pace_ms"),
        F.stddev_samp(t).alias("_std"),
    )
    deg = degradation.groupBy(*DRIVER_KEYS).agg(
        F.avg("degradation_per_lap").alias("_deg"),
        F.avg("total_laps").alias("_len"),
        F.count(F.lit(1)).alias("total_stints"),
    )
    out = pace.join(deg, DRIVER_KEYS).join(stint_open, DRIVER_KEYS, "left")
    return out.select(
        *DRIVER_KEYS,
        (F.floor(F.col("_pace_ms") + 0.5) / 1000.0).alias("avg_pace"),
        F.round("_std", 3).alias("pace_consistency"),
        F.round("_deg", 4).alias("avg_degradation"),
        F.round(F.coalesce("_attack", "_pace"), 3).alias("new_tire_attack"),
        F.round("_len", 1).alias("avg_stint_length"),
        "total_stints",
    )


def conservative_baseline(style: DataFrame) -> DataFrame:
    """For each driver, the other driver of the session with the lowest avg_degradation.

    Ties go to the smaller driver code.  Only the two best drivers of each
    session are candidates (the subject may be one of them), so no pairs are
    formed.
    """
    w = Window.partitionBy("session_key").orderBy(F.col("avg_degradation").asc_nulls_last(), "driver")
    top2 = (
        style.select("session_key", "driver", "avg_degradation")
        .withColumn("_rk", F.row_number().over(w))
        .where(F.col("_rk") <= 2)
        .groupBy("session_key")
        .agg(F.sort_array(F.collect_list(F.struct("_rk", "driver", "avg_degradation"))).alias("_top"))
    )
    j = style.select(*DRIVER_KEYS).join(top2, "session_key")
    pick = F.when(F.col("_top")[0]["driver"] != F.col("driver"), F.col("_top")[0]).otherwise(
        F.get(F.col("_top"), 1)
    )
    return (
        j.select(*DRIVER_KEYS, pick.alias("_b"))
        .where(F.col("_b").isNotNull())
        .select(*DRIVER_KEYS, F.col("_b.driver").alias("baseline_driver"),
                F.col("_b.avg_degradation").alias("baseline_degradation"))
    )


def _with_baseline_metrics(style: DataFrame, baseline: DataFrame) -> DataFrame:
    b = style.select(
        "session_key",
        F.col("driver").alias("baseline_driver"),
        *[F.col(c).alias(f"b_{c}") for c in
          ["avg_pace", "avg_degradation", "pace_consistency", "avg_stint_length"]],
    )
    return style.join(baseline.select(*DRIVER_KEYS, "baseline_driver"), DRIVER_KEYS).join(
        b, ["session_key", "baseline_driver"]
    )


def style_comparison(style: DataFrame, baseline: DataFrame) -> DataFrame:
    """Subject-minus-baseline differences of the rounded style metrics."""
    j = _with_baseline_metrics(style, baseline)
    return j.select(
        *DRIVER_KEYS,
        "baseline_driver",
        F.round(F.col("avg_pace") - F.col("b_avg_pace"), 3).alias("pace_diff"),
        F.round(F.col("avg_degradation") - F.col("b_avg_degradation"), 4).alias("degradation_diff"),
        F.round(F.col("pace_consistency") - F.col("b_pace_consistency"), 3).alias("consistency_diff"),
        F.round(F.col("avg_stint_length") - F.col("b_avg_stint_length"), 1).alias("stint_length_diff"),
    )


def style_interpretation(comparison: DataFrame) -> DataFrame:
    """Read a comparison as aggressive, optimal, conservative, struggling or balanced."""
    p, d = F.col("pace_diff"), F.col("degradation_diff")
    label = (
        F.when((p < -0.3) & (d > 0.015), "aggressive")
        .when(p < -0.3, "optimal")
        .when((p > 0.3) & (d < -0.015), "conservative")
        .when((p > 0) & (d > 0), "struggling")
        .otherwise("balanced")
    )
    return comparison.select(*DRIVER_KEYS, "baseline_driver", label.alias("interpretation"))


def strategy_impact(style: DataFrame, baseline: DataFrame, pace_laps: float = 50.0,
                    pit_cost: float = 11.0) -> DataFrame:
    """Race-time effect of a driver's style against the baseline driver.

    ``net_advantage`` keeps the project's sign convention (the extra pit cost
    is subtracted, so it favours the high-wear driver);
    ``net_with_cost_added`` adds the cost instead.
    """
    j = _with_baseline_metrics(style, baseline)
    p = F.col("avg_pace") - F.col("b_avg_pace")
    d = F.col("avg_degradation") - F.col("b_avg_degradation")
    cost = F.when(d > 0, F.lit(pit_cost)).otherwise(F.lit(0.0))
    gain = F.lit(pace_laps) * p
    return j.select(
        *DRIVER_KEYS,
        "baseline_driver",
        F.floor(F.abs(d) * 100).cast("int").alias("stint_shift_laps"),
        F.when(d > 0, "earlier").otherwise("later").alias("shift_direction"),
        F.round(gain, 2).alias("time_from_pace"),
        cost.alias("pit_cost"),
        F.round(gain - cost, 2).alias("net_advantage"),
        F.when(gain - cost < 0, "Aggressive style wins").otherwise("Conservative style wins").alias("verdict"),
        F.round(gain + cost, 2).alias("net_with_cost_added"),
    )


def style_classes(style: DataFrame, baseline: DataFrame, processed: DataFrame,
                  degradation: DataFrame) -> DataFrame:
    """Style label against the baseline driver and against the session field."""
    j = _with_baseline_metrics(style, baseline)
    field = processed.groupBy("session_key").agg(F.avg("lap_seconds").alias("_field_pace")).join(
        degradation.groupBy("session_key").agg(F.avg("degradation_per_lap").alias("_field_deg")),
        "session_key",
        "left",
    )
    j = j.join(field, "session_key", "left")
    p = F.col("avg_pace") - F.col("b_avg_pace")
    d = F.col("avg_degradation") - F.col("b_avg_degradation")
    vs_base = (
        F.when((p < -0.5) & (d > 0.02), "Aggressive (Fast but hard on tires)")
        .when(p < -0.5, "Aggressive (Fast and tire-friendly)")
        .when((p > 0.5) & (d < -0.02), "Conservative (Slow but tire-saving)")
        .when(p > 0.5, "Conservative (Slow pace)")
        .otherwise("Balanced")
    )
    fp = F.col("avg_pace") - F.col("_field_pace")
    fd = F.col("avg_degradation") - F.col("_field_deg")
    vs_field = (
        F.when((fp < -0.5) & (fd > 0.01), "Aggressive")
        .when((fp > 0.5) & (fd < -0.01), "Conservative")
        .otherwise("Balanced")
    )
    return j.select(*DRIVER_KEYS, vs_base.alias("vs_baseline"), vs_field.alias("vs_field"))


def radar_scores(pace: DataFrame) -> DataFrame:
    """Three radar scores per driver from the driver rows of ``driver_pace``."""
    d = pace.where(F.col("stint").isNull())
    scores = d.select(
        *DRIVER_KEYS,
        (F.lit(100.0) - F.col("mean_lap") / 100).alias("Avg Speed"),
        (F.lit(100.0) - F.col("best_lap") / 100).alias("Best Lap"),
        (F.col("laps") / F.col("mean_lap") * 10).alias("Race Pace"),
    )
    return scores.unpivot(DRIVER_KEYS, ["Avg Speed", "Best Lap", "Race Pace"], "metric", "score")


def driver_snapshot(processed: DataFrame) -> DataFrame:
    """Each driver's latest kept lap with pace rank, gaps, recent degradation and tyre state.

    Ranks, trailing degradation and the session's lap count are window columns
    over the session-partitioned laps, so no join and no extra exchange is needed.
    """
    ranks = rank_gap_columns()
    laps = processed.select(
        "*",
        *[c.alias(n) for n, c in ranks.items()],
        trailing_columns()["deg_last5"].alias("deg_last5"),
        F.max("lap_number").over(Window.partitionBy("session_key")).alias("total_laps"),
    )
    last = laps.groupBy(*DRIVER_KEYS).agg(
        F.max_by(
            F.struct("lap_number", "total_laps", "lap_rank", "lap_seconds", "compound", "tyre_life",
                     "track_temp", "air_temp", "deg_last5", "gap_ahead", "gap_behind"),
            "lap_number",
        ).alias("s")
    )
    return last.select(
        *DRIVER_KEYS,
        F.col("s.lap_number").alias("current_lap"),
        F.col("s.total_laps").alias("total_laps"),
        F.col("s.lap_rank").alias("position"),
        F.col("s.lap_seconds").alias("lap_time"),
        F.col("s.compound").alias("compound"),
        F.col("s.tyre_life").alias("tyre_age"),
        F.col("s.track_temp").alias("track_temp"),
        F.col("s.air_temp").alias("air_temp"),
        F.col("s.deg_last5").alias("degradation_rate"),
        F.col("s.gap_ahead").alias("gap_ahead"),
        F.col("s.gap_behind").alias("gap_behind"),
        F.lit("Clear").alias("weather"),
        F.coalesce(F.col("s.compound").isin(*WET_COMPOUNDS), F.lit(False)).alias("wet_warning"),
    )


def lap_history(processed: DataFrame, session_key: str | None = None, drivers=None,
                start_lap: int | None = None, end_lap: int | None = None) -> DataFrame:
    """Kept laps of chosen drivers over an inclusive lap range.

    A bound of 0 or None is not applied; ``None`` for the session or drivers
    means all of them.
    """
    df = processed
    if session_key is not None:
        df = df.where(F.col("session_key") == session_key)
    if drivers is not None:
        df = df.where(F.col("driver").isin(list(drivers)))
    if start_lap:
        df = df.where(F.col("lap_number") >= int(start_lap))
    if end_lap:
        df = df.where(F.col("lap_number") <= int(end_lap))
    return df.select("session_key", "driver", "lap_number", "lap_seconds", "compound", "tyre_life", "stint",
                     "track_temp", "air_temp")


def stint_lookup(degradation: DataFrame, drivers=None, stint: int | None = None) -> DataFrame:
    """Stint degradation rows of chosen drivers, optionally one stint number."""
    df = degradation
    if drivers is not None:
        df = df.where(F.col("driver").isin(list(drivers)))
    if stint is not None:
        df = df.where(F.col("stint") == int(stint))
    return df.select("session_key", "driver", "stint", "compound", "total_laps", "degradation_per_lap", "slope",
                     "start_lap", "end_lap")
