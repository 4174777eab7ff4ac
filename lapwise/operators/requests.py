"""Pit-strategy and undercut requests answered as table operations.

Requests are joined to per-driver summaries (one row per session and driver),
never to raw laps, so a request costs a lookup whatever the race length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.functions.rules import tyre_health
from lapwise.functions.text import position_from_text
from lapwise.schemas import DRY_COMPOUNDS, WET_COMPOUNDS


def _errors(*checks) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def _blank(c: str):
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def _not_positive(c: str):
    return F.col(c).isNull() | (F.col(c) <= 0)


def _negative(c: str):
    return F.col(c).isNull() | (F.col(c) < 0)


def validate_pit_requests(requests: DataFrame) -> DataFrame:
    """Requests with ``errors`` (rules broken, in rule order) and ``valid``."""
    errors = _errors(
        ("driver_missing", _blank("driver")),
        ("current_lap_not_positive", _not_positive("current_lap")),
        ("total_laps_not_positive", _not_positive("total_laps")),
        ("compound_not_dry", ~F.coalesce(F.col("current_compound").isin(*DRY_COMPOUNDS), F.lit(False))),
        ("tire_age_negative", _negative("tire_age")),
        ("track_temp_missing", F.col("track_temp").isNull()),
        ("air_temp_missing", F.col("air_temp").isNull()),
    )
    return requests.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def validate_undercut_requests(requests: DataFrame) -> DataFrame:
    """Undercut requests with ``errors`` and ``valid``."""
    errors = _errors(
        ("driver_missing", _blank("driver")),
        ("driver_ahead_missing", _blank("driver_ahead")),
        ("gap_not_positive", _not_positive("gap_seconds")),
        ("your_tire_age_negative", _negative("your_tire_age")),
        ("their_tire_age_negative", _negative("their_tire_age")),
    )
    return requests.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def request_positions(requests: DataFrame) -> DataFrame:
    """Race position read from the request's free-text context (10 when absent)."""
    return requests.select("request_id", position_from_text(F.col("race_context")).alias("position"))


def tyre_status(requests: DataFrame) -> DataFrame:
    """Tyre health with low-health alert, race progress and wet-tyre warning per request."""
    health = tyre_health(F.col("tire_age"))
    comp = F.upper(F.trim(F.col("current_compound")))
    progress = F.when(F.col("total_laps") != 0, F.col("current_lap") / F.col("total_laps") * 100)
    return requests.select(
        "request_id",
        health.alias("tire_health"),
        (health < 30).alias("health_alert"),
        progress.alias("race_progress_pct"),
        F.when(comp.isNotNull(), comp.isin(*WET_COMPOUNDS)).alias("wet_warning"),
    )


def latest_laps(processed: DataFrame) -> DataFrame:
    """Per session and driver: the kept lap with the highest lap number."""
    return processed.groupBy("session_key", "driver").agg(
        F.max_by(F.struct("lap_number", "lap_seconds", "compound", "tyre_life"), "lap_number").alias("last")
    )


def lap_or_latest(requests: DataFrame, processed: DataFrame) -> DataFrame:
    """The requested lap of the driver, or the driver's latest kept lap when absent."""
    exact = processed.select(
        "session_key", "driver", F.col("lap_number").alias("current_lap"),
        F.struct("lap_number", "lap_seconds", "compound", "tyre_life").alias("hit"),
    )
    r = requests.select("request_id", "session_key", "driver", "current_lap")
    j = r.join(latest_laps(processed), ["session_key", "driver"]).join(
        exact, ["session_key", "driver", "current_lap"], "left"
    )
    use = F.coalesce(F.col("hit"), F.col("last"))
    return j.select(
        "request_id", "session_key", "driver",
        use["lap_number"].alias("lap_number"),
        F.col("hit").isNotNull().alias("matched"),
        use["lap_seconds"].alias("lap_seconds"),
        use["compound"].alias("compound"),
        use["tyre_life"].alias("tyre_life"),
    )


def lap_lists(processed: DataFrame) -> DataFrame:
    """Per session and driver: kept laps as an array of (lap_number, lap_seconds) in lap order."""
    return processed.groupBy("session_key", "driver").agg(
        F.array_sort(F.collect_list(F.struct("lap_number", "lap_seconds"))).alias("laps")
    )


def recent_laps(requests: DataFrame, processed: DataFrame) -> DataFrame:
    """Kept lap times strictly before the requested lap, in lap order (empty when none)."""
    r = requests.select("request_id", "session_key", "driver", "current_lap")
    j = r.join(lap_lists(processed), ["session_key", "driver"], "left")
    before = F.filter(F.coalesce(F.col("laps"), F.array()), lambda x: x["lap_number"] < F.col("current_lap"))
    times = F.transform(before, lambda x: x["lap_seconds"])
    times = F.when(F.col("current_lap").isNull(), F.array().cast("array<double>")).otherwise(times)
    return j.select("request_id", times.cast("array<double>").alias("recent_lap_times")).withColumn(
        "n_laps", F.size("recent_lap_times")
    )


def latest_stint_degradation(degradation: DataFrame) -> DataFrame:
    """Per session and driver: degradation per lap of the highest-numbered stint."""
    return degradation.groupBy("session_key", "driver").agg(
        F.max_by("degradation_per_lap", "stint").alias("latest_degradation")
    )


def undercut_inputs(requests: DataFrame, degradation: DataFrame, pit_loss: float = 22.0) -> DataFrame:
    """Both drivers' latest-stint degradation beside the gap, tyre ages and pit-stop loss."""
    latest = latest_stint_degradation(degradation)
    mine = latest.select("session_key", "driver", F.col("latest_degradation").alias("your_degradation"))
    theirs = latest.select("session_key", F.col("driver").alias("driver_ahead"),
                           F.col("latest_degradation").alias("their_degradation"))
    j = requests.join(mine, ["session_key", "driver"], "left").join(theirs, ["session_key", "driver_ahead"], "left")
    return j.select(
        "request_id", "session_key", "driver", "driver_ahead", "gap_seconds", "your_tire_age", "their_tire_age",
        F.coalesce("your_degradation", F.lit(0.0)).alias("your_degradation"),
        F.coalesce("their_degradation", F.lit(0.0)).alias("their_degradation"),
        F.lit(float(pit_loss)).alias("pit_loss"),
    )

