"""Stint-level aggregates: summaries, tyre degradation, pit windows, stops, cliffs.

Each is one grouped aggregate (partial aggregation map-side, final after the
session-keyed exchange), with positional values ("first clean lap", "compound
of the lowest lap") taken by ``min_by``/``max_by`` instead of a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STINT_KEYS = ["session_key", "driver", "stint"]


def stint_summary(typed: DataFrame) -> DataFrame:
    """Per driver stint on unfiltered laps: starting compound, lap range, laps, mean time.

    The mean sums integer milliseconds and divides once, so it does not depend
    on the order rows arrive in.
    """
    return (
        typed.where(F.col("stint").isNotNull())
        .groupBy(*STINT_KEYS)
        .agg(
            F.min_by("compound", "lap_number").alias("compound"),
            F.min("lap_number").alias("start_lap"),
            F.max("lap_number").alias("end_lap"),
            F.count(F.lit(1)).alias("laps_completed"),
            (F.sum("lap_ms") / (F.count("lap_ms") * F.lit(1000.0))).alias("avg_lap_time"),
        )
    )


def stint_degradation(processed: DataFrame, skip_laps: int = 2, min_laps: int = 3) -> DataFrame:
    """Clean-lap pace loss per driver stint.

    Stints need ``min_laps`` kept laps; clean laps are all but the first
    ``skip_laps``.  ``degradation_per_lap`` divides the first-to-last clean
    change by the clean-lap count; ``slope`` is the least-squares slope of lap
    time on tyre life over clean laps (0 with fewer than 2 usable laps or no
    spread in tyre life).
    """
    ws = Window.partitionBy(*STINT_KEYS).orderBy("lap_number")
    laps = processed.where(F.col("stint").isNotNull()).withColumn("_rn", F.row_number().over(ws))
    clean = F.col("_rn") > skip_laps
    t = F.col("lap_seconds")
    x = F.col("tyre_life")
    fit_rows = F.count(F.when(clean & x.isNotNull(), F.lit(1)))
    agg = laps.groupBy(*STINT_KEYS).agg(
        F.min_by("compound", "lap_number").alias("compound"),
        F.count(F.lit(1)).cast("int").alias("total_laps"),
        F.count(F.when(clean, F.lit(1))).cast("int").alias("clean_laps"),
        F.min_by(t, F.when(clean, F.col("lap_number"))).alias("first_clean_time"),
        F.max_by(t, F.when(clean, F.col("lap_number"))).alias("last_clean_time"),
        F.regr_slope(F.when(clean, t), F.when(clean, x)).alias("_slope"),
        F.var_pop(F.when(clean & t.isNotNull(), x)).alias("_xvar"),
        fit_rows.alias("_fit_rows"),
        F.avg("track_temp").alias("avg_track_temp"),
        F.avg("air_temp").alias("avg_air_temp"),
        F.min("lap_number").alias("start_lap"),
        F.max("lap_number").alias("end_lap"),
    )
    total = F.col("last_clean_time") - F.col("first_clean_time")
    slope = F.when((F.col("_fit_rows") >= 2) & (F.col("_xvar") > 0), F.col("_slope")).otherwise(F.lit(0.0))
    return agg.where(F.col("total_laps") >= min_laps).select(
        *STINT_KEYS,
        "compound",
        "total_laps",
        "clean_laps",
        "first_clean_time",
        "last_clean_time",
        total.alias("total_degradation"),
        (total / F.col("clean_laps")).alias("degradation_per_lap"),
        F.coalesce(slope, F.lit(0.0)).alias("slope"),
        "avg_track_temp",
        "avg_air_temp",
        "start_lap",
        "end_lap",
    )


def pit_windows(degradation: DataFrame, threshold: float = 0.15, wear_point: float = 0.7,
                half_width: int = 3) -> DataFrame:
    """Recommended pit window per session and compound.

    A stint losing more than ``threshold`` s per lap has its critical lap at
    ``floor(start_lap + wear_point * total_laps)`` (double arithmetic); the
    window is centred on the floor of the mean critical lap, ``half_width`` laps
    each side, never before lap 1.  A NULL compound forms its own group.
    """
    crit = F.floor(F.col("start_lap").cast("double") + F.lit(float(wear_point)) * F.col("total_laps").cast("double"))
    m = F.floor(F.avg(crit))
    return (
        degradation.where(F.col("degradation_per_lap") > F.lit(float(threshold)))
        .groupBy("session_key", "compound")
        .agg(m.alias("_m"))
        .select(
            "session_key",
            "compound",
            F.greatest(F.lit(1), F.col("_m") - half_width).cast("int").alias("window_start"),
            (F.col("_m") + half_width).cast("int").alias("window_end"),
        )
    )


def actual_pit_stops(typed: DataFrame) -> DataFrame:
    """Per driver stint: most used compound, lap range, length, and whether it ended in the pits.

    The modal compound ignores NULLs and breaks ties toward the alphabetically
    smallest; ``pitted`` reads the pit-entry time of the stint's last lap.
    """
    laps = typed.where(F.col("stint").isNotNull())
    counts = (
        laps.where(F.col("compound").isNotNull())
        .groupBy(*STINT_KEYS, "compound")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*STINT_KEYS)
        .agg(F.min_by("compound", F.struct((-F.col("_n")).alias("n"), F.col("compound").alias("c"))).alias("compound"))
    )
    spans = laps.groupBy(*STINT_KEYS).agg(
        F.min("lap_number").alias("start_lap"),
        F.max("lap_number").alias("end_lap"),
        F.max_by(F.col("pit_in_ms").isNotNull(), "lap_number").alias("pitted"),
    )
    return spans.join(counts, STINT_KEYS, "left").select(
        *STINT_KEYS,
        "compound",
        "start_lap",
        "end_lap",
        (F.col("end_lap") - F.col("start_lap")).alias("stint_laps"),
        "pitted",
    )


def cliff_laps(processed: DataFrame, threshold: float = 0.5) -> DataFrame:
    """First lap of each stint slower than the previous kept lap by more than ``threshold``."""
    ws = Window.partitionBy(*STINT_KEYS).orderBy("lap_number")
    laps = processed.where(F.col("stint").isNotNull()).withColumn(
        "_jump", F.col("lap_seconds") - F.lag("lap_seconds").over(ws)
    )
    hit = F.col("_jump") > F.lit(float(threshold))
    return laps.groupBy(*STINT_KEYS).agg(
        F.min(F.when(hit, F.col("lap_number"))).alias("cliff_lap"),
        F.min_by(F.col("_jump"), F.when(hit, F.col("lap_number"))).alias("cliff_jump"),
    )
