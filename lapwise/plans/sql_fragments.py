"""DuckDB SQL building blocks for the SQL restatements of the lap jobs.

The checks restate each job's definition in plain SQL over the raw tables
(registered as views named after them), independently of the Spark plans.
Later CTEs reference earlier ones, so a check composes the blocks it needs.
"""

from __future__ import annotations

from lapwise.functions.durations import duckdb_duration_ms
from lapwise.functions.keys import SOURCE_FILE_PATTERN

SESSION_FROM_FILE = f"nullif(regexp_extract(source_file, '{SOURCE_FILE_PATTERN}', 1), '')"

# typed laps: one row per (session_key, driver, lap_number)
TYPED = f"""
typed AS (
  SELECT DISTINCT ON (session_key, driver, lap_number) * FROM (
    SELECT {SESSION_FROM_FILE} AS session_key, driver,
           CAST(trunc(lap_number) AS INTEGER) AS lap_number,
           {duckdb_duration_ms('time')} AS time_ms,
           {duckdb_duration_ms('lap_time', False)} AS lap_ms,
           CAST(trunc(stint) AS INTEGER) AS stint,
           CAST(trunc(tyre_life) AS INTEGER) AS tyre_life,
           compound, track_status, is_personal_best, is_accurate,
           {duckdb_duration_ms('pit_in_time')} AS pit_in_ms,
           {duckdb_duration_ms('pit_out_time')} AS pit_out_ms,
           coalesce(compound IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET')
                    AND NOT (lap_time IS NOT NULL AND lap_time <> ''
                             AND {duckdb_duration_ms('lap_time', False)} IS NULL), false) AS valid
    FROM lap_times) t)"""

# typed weather: repeated readings once
WEATHER = f"""
wx AS (
  SELECT DISTINCT ON (session_key, time_ms) * FROM (
    SELECT {SESSION_FROM_FILE} AS session_key, {duckdb_duration_ms('time')} AS time_ms,
           air_temp, track_temp, humidity, pressure, rainfall, wind_direction, wind_speed
    FROM weather) t)"""

# kept laps with rolling pace, baseline, delta, degradation, then nearest weather
PROCESSED = """
kept AS (
  SELECT *, lap_ms / 1000.0 AS lap_seconds FROM typed
  WHERE lap_ms / 1000.0 > 70 AND lap_ms / 1000.0 < 120),
derived AS (
  SELECT *,
    avg(lap_seconds) OVER (PARTITION BY session_key, driver ORDER BY lap_number
                           ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_avg,
    CASE WHEN stint IS NOT NULL THEN coalesce(nth_value(lap_seconds, 5) OVER ws, first_value(lap_seconds) OVER ws) END AS baseline
  FROM kept
  WINDOW ws AS (PARTITION BY session_key, driver, stint ORDER BY lap_number
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
deltas AS (
  SELECT *, lap_seconds - baseline AS delta FROM derived),
degr AS (
  SELECT *, CASE WHEN stint IS NOT NULL THEN delta - lag(delta) OVER (PARTITION BY session_key, driver, stint ORDER BY lap_number) END AS degradation
  FROM deltas),
nearest AS (
  SELECT d.session_key, d.driver, d.lap_number, w.time_ms AS weather_time_ms,
         w.air_temp, w.track_temp, w.humidity, w.wind_speed,
         row_number() OVER (PARTITION BY d.session_key, d.driver, d.lap_number
                            ORDER BY abs(w.time_ms - d.time_ms), w.time_ms) AS rk
  FROM degr d JOIN wx w ON w.session_key = d.session_key AND d.time_ms IS NOT NULL),
processed AS (
  SELECT d.*, n.weather_time_ms, n.air_temp, n.track_temp, n.humidity, n.wind_speed
  FROM degr d LEFT JOIN nearest n
    ON n.session_key = d.session_key AND n.driver = d.driver AND n.lap_number = d.lap_number AND n.rk = 1)"""

STINT_DEGRADATION = """
stint_rows AS (
  SELECT *, row_number() OVER (PARTITION BY session_key, driver, stint ORDER BY lap_number) AS rn
  FROM processed WHERE stint IS NOT NULL),
stint_agg AS (
  SELECT session_key, driver, stint,
    first(compound ORDER BY lap_number) AS compound,
    CAST(count(*) AS INTEGER) AS total_laps,
    CAST(count(*) FILTER (WHERE rn > 2) AS INTEGER) AS clean_laps,
    arg_min(lap_seconds, lap_number) FILTER (WHERE rn > 2) AS first_clean_time,
    arg_max(lap_seconds, lap_number) FILTER (WHERE rn > 2) AS last_clean_time,
    regr_slope(lap_seconds, tyre_life) FILTER (WHERE rn > 2) AS s,
    var_pop(tyre_life) FILTER (WHERE rn > 2) AS xv,
    count(tyre_life) FILTER (WHERE rn > 2) AS nf,
    avg(track_temp) AS avg_track_temp, avg(air_temp) AS avg_air_temp,
    min(lap_number) AS start_lap, max(lap_number) AS end_lap
  FROM stint_rows GROUP BY session_key, driver, stint HAVING count(*) >= 3),
stint_degradation AS (
  SELECT session_key, driver, stint, compound, total_laps, clean_laps, first_clean_time, last_clean_time,
    last_clean_time - first_clean_time AS total_degradation,
    (last_clean_time - first_clean_time) / clean_laps AS degradation_per_lap,
    CASE WHEN nf >= 2 AND xv > 0 THEN s ELSE 0.0 END AS slope,
    avg_track_temp, avg_air_temp, start_lap, end_lap
  FROM stint_agg)"""


def with_ctes(*blocks: str) -> str:
    return "WITH " + ",".join(blocks) + "\n"
