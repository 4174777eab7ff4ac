"""Lap and stint jobs over a data folder.

Each job takes ``(spark, data_dir)`` and returns a lazy DataFrame; the
``*_SQL`` constants restate the same result in DuckDB SQL over the raw tables
and serve as independent checks in the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.operators import laps as L
from lapwise.operators import stints as S
from lapwise.plans import common
from lapwise.plans.sql_fragments import PROCESSED, STINT_DEGRADATION, TYPED, WEATHER, with_ctes
from lapwise.sources.tables import read_table

PROCESSED_COLS = ", ".join(L.PROCESSED_COLUMNS)


def plausible_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps strictly between 70 and 120 seconds; untimed laps dropped."""
    return L.plausible_laps(common.typed(spark, data_dir)).select(
        "session_key", "driver", "lap_number", "stint", "tyre_life", "compound", "lap_seconds"
    )


PLAUSIBLE_LAPS_SQL = with_ctes(TYPED) + """
SELECT session_key, driver, lap_number, stint, tyre_life, compound, lap_ms / 1000.0 AS lap_seconds
FROM typed WHERE lap_ms / 1000.0 > 70 AND lap_ms / 1000.0 < 120"""


def valid_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timed laps with compound, tyre life and accuracy flag; inaccurate laps kept."""
    return common.valid(spark, data_dir).select(
        "session_key", "driver", "lap_number", "stint", "tyre_life", "compound", "is_accurate", "lap_seconds"
    )


VALID_LAPS_SQL = with_ctes(TYPED) + """
SELECT session_key, driver, lap_number, stint, tyre_life, compound, is_accurate, lap_ms / 1000.0 AS lap_seconds
FROM typed WHERE lap_ms IS NOT NULL AND compound IS NOT NULL AND tyre_life IS NOT NULL AND is_accurate IS NOT NULL"""


def evaluation_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry laps between 70 and 110 seconds inclusive, the lap-model evaluation set."""
    return L.evaluation_laps(common.valid(spark, data_dir)).select(
        "session_key", "driver", "lap_number", "stint", "tyre_life", "compound", "lap_seconds"
    )


EVALUATION_LAPS_SQL = with_ctes(TYPED) + """
SELECT session_key, driver, lap_number, stint, tyre_life, compound, lap_ms / 1000.0 AS lap_seconds
FROM typed WHERE lap_ms IS NOT NULL AND compound IN ('SOFT', 'MEDIUM', 'HARD') AND tyre_life IS NOT NULL
  AND is_accurate IS NOT NULL AND lap_ms / 1000.0 BETWEEN 70 AND 110"""


def iqr_clean_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry valid laps within 1.5 IQR of their session's quartiles."""
    return L.iqr_clean_laps(common.valid(spark, data_dir)).select(
        "session_key", "driver", "lap_number", "compound", "lap_seconds", "lower", "upper"
    )


IQR_CTES = """
dry_valid AS (
  SELECT *, lap_ms / 1000.0 AS lap_seconds FROM typed
  WHERE lap_ms IS NOT NULL AND compound IN ('SOFT', 'MEDIUM', 'HARD') AND tyre_life IS NOT NULL AND is_accurate IS NOT NULL),
quart AS (
  SELECT session_key, quantile_cont(lap_seconds, 0.25) AS q1, quantile_cont(lap_seconds, 0.75) AS q3
  FROM dry_valid GROUP BY session_key),
iqr_clean AS (
  SELECT d.*, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
  FROM dry_valid d JOIN quart q USING (session_key)
  WHERE d.lap_seconds BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1))"""

IQR_CLEAN_LAPS_SQL = with_ctes(TYPED, IQR_CTES) + """
SELECT session_key, driver, lap_number, compound, lap_seconds, lower, upper FROM iqr_clean"""


def iqr_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: dry laps before the IQR filter, laps kept and mean kept time."""
    v = common.valid(spark, data_dir)
    return L.iqr_report(v, L.iqr_clean_laps(v))


def approx_iqr_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and outlier fences of dry laps per session, in fixed memory."""
    return L.approx_iqr_bounds(common.valid(spark, data_dir))


def attach_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every typed lap with its session's weather reading nearest in session time."""
    laps = common.typed(spark, data_dir).select("session_key", "driver", "lap_number", "time_ms")
    return L.attach_weather(laps, common.weather(spark, data_dir)).select(
        "session_key", "driver", "lap_number", "time_ms", "weather_time_ms",
        "air_temp", "track_temp", "humidity", "wind_speed",
    )


ATTACH_WEATHER_SQL = with_ctes(TYPED, WEATHER) + """,
nearest AS (
  SELECT t.session_key, t.driver, t.lap_number, w.time_ms AS weather_time_ms,
         w.air_temp, w.track_temp, w.humidity, w.wind_speed,
         row_number() OVER (PARTITION BY t.session_key, t.driver, t.lap_number
                            ORDER BY abs(w.time_ms - t.time_ms), w.time_ms) AS rk
  FROM typed t JOIN wx w ON w.session_key = t.session_key AND t.time_ms IS NOT NULL)
SELECT t.session_key, t.driver, t.lap_number, t.time_ms, n.weather_time_ms,
       n.air_temp, n.track_temp, n.humidity, n.wind_speed
FROM typed t LEFT JOIN nearest n
  ON n.session_key = t.session_key AND n.driver = t.driver AND n.lap_number = t.lap_number AND n.rk = 1"""


def processed_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept laps with derived pace columns and weather (the process_sessions rows)."""
    return common.processed(spark, data_dir).select(*L.PROCESSED_COLUMNS)


PROCESSED_LAPS_SQL = with_ctes(TYPED, WEATHER, PROCESSED) + f"SELECT {PROCESSED_COLS} FROM processed"


def race_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each kept lap's lap number over the session's highest kept lap number."""
    return L.race_progress(common.processed(spark, data_dir))


KEPT_ONLY = """
kept AS (
  SELECT *, lap_ms / 1000.0 AS lap_seconds FROM typed
  WHERE lap_ms / 1000.0 > 70 AND lap_ms / 1000.0 < 120)"""

RACE_PROGRESS_SQL = with_ctes(TYPED, KEPT_ONLY) + """
SELECT session_key, driver, lap_number,
       lap_number / max(lap_number) OVER (PARTITION BY session_key) AS race_progress
FROM kept"""


def lap_rank_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pace rank of every kept lap among the drivers on that lap number, with gaps."""
    return L.lap_rank_gaps(common.processed(spark, data_dir))


LAP_RANK_GAPS_CTE = """
ranked AS (
  SELECT session_key, driver, lap_number, lap_seconds,
    CAST(row_number() OVER wl AS INTEGER) AS lap_rank,
    lap_seconds - lag(lap_seconds) OVER wl AS gap_ahead,
    lead(lap_seconds) OVER wl - lap_seconds AS gap_behind
  FROM kept WINDOW wl AS (PARTITION BY session_key, lap_number ORDER BY lap_seconds, driver))"""

LAP_RANK_GAPS_SQL = with_ctes(TYPED, KEPT_ONLY, LAP_RANK_GAPS_CTE) + "SELECT * FROM ranked"


def trailing_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent pace loss per lap in the four trailing-window variants."""
    return L.trailing_degradation(common.processed(spark, data_dir))


TRAILING_CTE = """
trail AS (
  SELECT session_key, driver, lap_number,
    CASE WHEN count(*) OVER w5 >= 2 THEN (last_value(lap_seconds) OVER w5 - first_value(lap_seconds) OVER w5) / count(*) OVER w5 ELSE 0.0 END AS deg_last5,
    CASE WHEN count(*) OVER p5 >= 3 THEN (last_value(lap_seconds) OVER p5 - first_value(lap_seconds) OVER p5) / count(*) OVER p5 ELSE 0.0 END AS deg_prior5,
    CASE WHEN count(*) OVER p5 = 5 THEN (last_value(lap_seconds) OVER p5 - first_value(lap_seconds) OVER p5) / 5 END AS deg_prior5_full,
    CASE WHEN count(*) OVER r5 >= 2 THEN (last_value(lap_seconds) OVER r5 - first_value(lap_seconds) OVER r5) / count(*) OVER r5 ELSE 0.0 END AS deg_lap_range
  FROM kept
  WINDOW w5 AS (PARTITION BY session_key, driver ORDER BY lap_number ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         p5 AS (PARTITION BY session_key, driver ORDER BY lap_number ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
         r5 AS (PARTITION BY session_key, driver ORDER BY lap_number RANGE BETWEEN 5 PRECEDING AND CURRENT ROW))"""

TRAILING_DEGRADATION_SQL = with_ctes(TYPED, KEPT_ONLY, TRAILING_CTE) + "SELECT * FROM trail"


def stint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver stint on unfiltered laps: starting compound, lap range, laps, mean time."""
    return S.stint_summary(common.typed(spark, data_dir))


STINT_SUMMARY_CTE = """
summary AS (
  SELECT session_key, driver, stint, first(compound ORDER BY lap_number) AS compound,
         min(lap_number) AS start_lap, max(lap_number) AS end_lap, count(*) AS laps_completed,
         sum(lap_ms) / (count(lap_ms) * 1000.0) AS avg_lap_time
  FROM typed WHERE stint IS NOT NULL GROUP BY session_key, driver, stint)"""

STINT_SUMMARY_SQL = with_ctes(TYPED, STINT_SUMMARY_CTE) + "SELECT * FROM summary"


def stint_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean-lap pace loss per driver stint."""
    return S.stint_degradation(common.processed(spark, data_dir))


STINT_DEGRADATION_SQL = with_ctes(TYPED, WEATHER, PROCESSED, STINT_DEGRADATION) + "SELECT * FROM stint_degradation"


def pit_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended pit-stop lap window per session and compound."""
    return S.pit_windows(S.stint_degradation(common.processed(spark, data_dir)))


PIT_WINDOWS_CTE = """
pit_windows AS (
  SELECT session_key, compound,
         CAST(greatest(1, floor(avg(floor(CAST(start_lap AS DOUBLE) + 0.7 * CAST(total_laps AS DOUBLE)))) - 3) AS INTEGER) AS window_start,
         CAST(floor(avg(floor(CAST(start_lap AS DOUBLE) + 0.7 * CAST(total_laps AS DOUBLE)))) + 3 AS INTEGER) AS window_end
  FROM stint_degradation WHERE degradation_per_lap > 0.15 GROUP BY session_key, compound)"""

PIT_WINDOWS_SQL = with_ctes(TYPED, WEATHER, PROCESSED, STINT_DEGRADATION, PIT_WINDOWS_CTE) + "SELECT * FROM pit_windows"


def actual_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver stint: modal compound, lap range, length and whether it ended in the pits."""
    return S.actual_pit_stops(common.typed(spark, data_dir))


ACTUAL_PIT_STOPS_SQL = with_ctes(TYPED) + """,
modal AS (
  SELECT session_key, driver, stint, compound,
         row_number() OVER (PARTITION BY session_key, driver, stint ORDER BY count(*) DESC, compound) AS rk
  FROM typed WHERE stint IS NOT NULL AND compound IS NOT NULL GROUP BY session_key, driver, stint, compound),
spans AS (
  SELECT session_key, driver, stint, min(lap_number) AS start_lap, max(lap_number) AS end_lap,
         arg_max(pit_in_ms IS NOT NULL, lap_number) AS pitted
  FROM typed WHERE stint IS NOT NULL GROUP BY session_key, driver, stint)
SELECT s.session_key, s.driver, s.stint, m.compound, s.start_lap, s.end_lap,
       s.end_lap - s.start_lap AS stint_laps, s.pitted
FROM spans s LEFT JOIN modal m ON m.session_key = s.session_key AND m.driver = s.driver AND m.stint = s.stint AND m.rk = 1"""


def cliff_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """First lap of each stint more than 0.5 s slower than the previous kept lap."""
    return S.cliff_laps(common.processed(spark, data_dir))


CLIFF_LAPS_SQL = with_ctes(TYPED, KEPT_ONLY) + """,
jumps AS (
  SELECT session_key, driver, stint, lap_number,
         lap_seconds - lag(lap_seconds) OVER (PARTITION BY session_key, driver, stint ORDER BY lap_number) AS jump
  FROM kept WHERE stint IS NOT NULL)
SELECT session_key, driver, stint, min(lap_number) FILTER (WHERE jump > 0.5) AS cliff_lap,
       arg_min(jump, lap_number) FILTER (WHERE jump > 0.5) AS cliff_jump
FROM jumps GROUP BY session_key, driver, stint"""


def session_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted distinct driver codes of every session in the lap export."""
    from lapwise.functions.keys import key_from_path

    raw = read_table(spark, data_dir, "lap_times")
    return (
        raw.select(key_from_path("source_file").alias("session_key"), "driver")
        .groupBy("session_key")
        .agg(F.sort_array(F.collect_set("driver")).alias("drivers"))
        .withColumn("n_drivers", F.size("drivers"))
    )


SESSION_DRIVERS_SQL = with_ctes(TYPED) + """
SELECT session_key, list_sort(list(DISTINCT driver)) AS drivers, CAST(count(DISTINCT driver) AS INTEGER) AS n_drivers
FROM typed GROUP BY session_key"""
