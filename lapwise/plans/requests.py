"""Pit and undercut request jobs: validation, lookups and tyre status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.operators import requests as Q
from lapwise.operators import stints as S
from lapwise.plans import common
from lapwise.plans.sql_fragments import PROCESSED, STINT_DEGRADATION, TYPED, WEATHER, with_ctes
from lapwise.sources.store import Store
from lapwise.sources.tables import read_table


def pit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit requests with client retries removed (one row per request_id)."""
    return read_table(spark, data_dir, "pit_requests").dropDuplicates(["request_id"])


def undercut_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "undercut_requests").dropDuplicates(["request_id"])


def validate_pit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule check of every pit request; invalid ones are written to the quarantine table."""
    checked = Q.validate_pit_requests(pit_requests(spark, data_dir))
    Store.for_data(spark, data_dir).write_quarantine("pit_requests", checked.where(~F.col("valid")))
    return checked.select("request_id", "valid", "errors")


def valid_pit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pit requests that pass every rule, unchanged."""
    checked = Q.validate_pit_requests(pit_requests(spark, data_dir))
    return checked.where(F.col("valid")).drop("valid", "errors")


DEDUP_PIT = "req AS (SELECT DISTINCT ON (request_id) * FROM pit_requests)"

VALIDATE_PIT_REQUESTS_SQL = "WITH " + DEDUP_PIT + """
SELECT request_id, len(errs) = 0 AS valid, errs AS errors FROM (
  SELECT request_id, list_filter([
    CASE WHEN driver IS NULL OR trim(driver) = '' THEN 'driver_missing' END,
    CASE WHEN current_lap IS NULL OR current_lap <= 0 THEN 'current_lap_not_positive' END,
    CASE WHEN total_laps IS NULL OR total_laps <= 0 THEN 'total_laps_not_positive' END,
    CASE WHEN current_compound IS NULL OR current_compound NOT IN ('SOFT', 'MEDIUM', 'HARD') THEN 'compound_not_dry' END,
    CASE WHEN tire_age IS NULL OR tire_age < 0 THEN 'tire_age_negative' END,
    CASE WHEN track_temp IS NULL THEN 'track_temp_missing' END,
    CASE WHEN air_temp IS NULL THEN 'air_temp_missing' END], lambda x: x IS NOT NULL) AS errs
  FROM req) t"""


def validate_undercut_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule check of every undercut request; invalid ones are written to the quarantine table."""
    checked = Q.validate_undercut_requests(undercut_requests(spark, data_dir))
    Store.for_data(spark, data_dir).write_quarantine("undercut_requests", checked.where(~F.col("valid")))
    return checked.select("request_id", "valid", "errors")


VALIDATE_UNDERCUT_REQUESTS_SQL = """
SELECT request_id, len(errs) = 0 AS valid, errs AS errors FROM (
  SELECT request_id, list_filter([
    CASE WHEN driver IS NULL OR trim(driver) = '' THEN 'driver_missing' END,
    CASE WHEN driver_ahead IS NULL OR trim(driver_ahead) = '' THEN 'driver_ahead_missing' END,
    CASE WHEN gap_seconds IS NULL OR gap_seconds <= 0 THEN 'gap_not_positive' END,
    CASE WHEN your_tire_age IS NULL OR your_tire_age < 0 THEN 'your_tire_age_negative' END,
    CASE WHEN their_tire_age IS NULL OR their_tire_age < 0 THEN 'their_tire_age_negative' END], lambda x: x IS NOT NULL) AS errs
  FROM undercut_requests) t"""


def position_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race position stated as 'P<n>' in each request's context, 10 by default."""
    return Q.request_positions(pit_requests(spark, data_dir))


POSITION_FROM_TEXT_SQL = "WITH " + DEDUP_PIT + r"""
SELECT request_id, coalesce(TRY_CAST(nullif(regexp_extract(race_context, 'P(\d+)', 1), '') AS INTEGER), 10) AS position
FROM req"""


def tyre_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tyre health, low-health alert, race progress and wet-tyre warning per request."""
    return Q.tyre_status(pit_requests(spark, data_dir))


TYRE_STATUS_SQL = "WITH " + DEDUP_PIT + """
SELECT request_id, greatest(0.0, 100 - tire_age / 25.0 * 100) AS tire_health,
       greatest(0.0, 100 - tire_age / 25.0 * 100) < 30 AS health_alert,
       CASE WHEN total_laps <> 0 THEN current_lap / total_laps * 100 END AS race_progress_pct,
       upper(trim(current_compound)) IN ('INTERMEDIATE', 'WET') AS wet_warning
FROM req"""


def lap_or_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requested lap of each pit request's driver, or the driver's latest lap."""
    return Q.lap_or_latest(pit_requests(spark, data_dir), common.processed(spark, data_dir))


BASE = with_ctes(TYPED, WEATHER, PROCESSED)

LAP_OR_LATEST_SQL = BASE + "," + DEDUP_PIT + """,
last AS (SELECT session_key, driver, max(lap_number) AS ml FROM processed GROUP BY session_key, driver),
pick AS (
  SELECT r.request_id, r.session_key, r.driver, e.lap_number IS NOT NULL AS matched,
         coalesce(e.lap_number, l.ml) AS lap_number
  FROM req r JOIN last l ON l.session_key = r.session_key AND l.driver = r.driver
  LEFT JOIN processed e ON e.session_key = r.session_key AND e.driver = r.driver AND e.lap_number = r.current_lap)
SELECT p.request_id, p.session_key, p.driver, p.lap_number, p.matched, x.lap_seconds, x.compound, x.tyre_life
FROM pick p JOIN processed x ON x.session_key = p.session_key AND x.driver = p.driver AND x.lap_number = p.lap_number"""


def recent_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request driver's kept lap times before the requested lap, in lap order."""
    return Q.recent_laps(pit_requests(spark, data_dir), common.processed(spark, data_dir))


RECENT_LAPS_SQL = BASE + "," + DEDUP_PIT + """
SELECT r.request_id,
       coalesce(list(p.lap_seconds ORDER BY p.lap_number) FILTER (WHERE p.lap_number IS NOT NULL), []::DOUBLE[]) AS recent_lap_times,
       CAST(count(p.lap_number) AS INTEGER) AS n_laps
FROM req r LEFT JOIN processed p ON p.session_key = r.session_key AND p.driver = r.driver AND p.lap_number < r.current_lap
GROUP BY r.request_id"""


def undercut_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both drivers' latest-stint degradation beside each undercut request."""
    deg = S.stint_degradation(common.processed(spark, data_dir))
    return Q.undercut_inputs(undercut_requests(spark, data_dir), deg)


UNDERCUT_INPUTS_SQL = with_ctes(TYPED, WEATHER, PROCESSED, STINT_DEGRADATION) + """,
latest AS (SELECT session_key, driver, arg_max(degradation_per_lap, stint) AS d FROM stint_degradation GROUP BY ALL)
SELECT u.request_id, u.session_key, u.driver, u.driver_ahead, u.gap_seconds, u.your_tire_age, u.their_tire_age,
       coalesce(a.d, 0.0) AS your_degradation, coalesce(b.d, 0.0) AS their_degradation, 22.0 AS pit_loss
FROM undercut_requests u
LEFT JOIN latest a ON a.session_key = u.session_key AND a.driver = u.driver
LEFT JOIN latest b ON b.session_key = u.session_key AND b.driver = u.driver_ahead"""
