"""Driver comparison and style jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lapwise.operators import drivers as D
from lapwise.operators import stints as S
from lapwise.plans import common
from lapwise.plans.sql_fragments import PROCESSED, STINT_DEGRADATION, TYPED, WEATHER, with_ctes

BASE = with_ctes(TYPED, WEATHER, PROCESSED, STINT_DEGRADATION)


def _style_inputs(spark: SparkSession, data_dir: str):
    processed = common.processed(spark, data_dir)
    degradation = S.stint_degradation(processed)
    style = D.driving_style(processed, degradation)
    return processed, degradation, style


def driver_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and best lap, lap and stint counts per driver, and per stint with its compound."""
    return D.driver_pace(common.processed(spark, data_dir))


DRIVER_PACE_SQL = BASE + """,
pace AS (
  SELECT session_key, driver, CAST(NULL AS INTEGER) AS stint, CAST(NULL AS VARCHAR) AS compound,
         avg(lap_seconds) AS mean_lap, min(lap_seconds) AS best_lap, count(*) AS laps, count(DISTINCT stint) AS stints
  FROM processed GROUP BY session_key, driver
  UNION ALL
  SELECT session_key, driver, stint, first(compound ORDER BY lap_number), avg(lap_seconds), min(lap_seconds),
         count(*), CAST(NULL AS BIGINT)
  FROM processed WHERE stint IS NOT NULL GROUP BY session_key, driver, stint)
SELECT * FROM pace"""


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pace of every driver pair in a session and their differences."""
    return D.head_to_head(common.processed(spark, data_dir))


HEAD_TO_HEAD_SQL = BASE + """,
st AS (SELECT session_key, driver, avg(lap_seconds) AS m, min(lap_seconds) AS b, count(*) AS n
       FROM processed GROUP BY session_key, driver)
SELECT a.session_key, a.driver AS driver_1, b.driver AS driver_2, a.m AS mean_1, a.b AS best_1, a.n AS laps_1,
       b.m AS mean_2, b.b AS best_2, b.n AS laps_2, a.m - b.m AS mean_diff, a.b - b.b AS best_diff
FROM st a JOIN st b ON a.session_key = b.session_key AND a.driver < b.driver"""


def lap_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap-by-lap time difference of every driver pair, matched on lap number."""
    return D.lap_deltas(common.processed(spark, data_dir))


LAP_DELTAS_SQL = BASE + """,
drv AS (SELECT DISTINCT session_key, driver FROM processed),
pairs AS (SELECT a.session_key, a.driver AS driver_1, b.driver AS driver_2
          FROM drv a JOIN drv b ON a.session_key = b.session_key AND a.driver < b.driver),
lapnums AS (
  SELECT p.session_key, p.driver_1, p.driver_2, l.lap_number FROM pairs p
  JOIN processed l ON l.session_key = p.session_key AND (l.driver = p.driver_1 OR l.driver = p.driver_2)
  GROUP BY ALL)
SELECT n.session_key, n.driver_1, n.driver_2, n.lap_number, a.lap_seconds AS time_1, b.lap_seconds AS time_2,
       a.lap_seconds - b.lap_seconds AS delta
FROM lapnums n
LEFT JOIN processed a ON a.session_key = n.session_key AND a.driver = n.driver_1 AND a.lap_number = n.lap_number
LEFT JOIN processed b ON b.session_key = n.session_key AND b.driver = n.driver_2 AND b.lap_number = n.lap_number"""


def driving_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver: pace, consistency, degradation, new-tyre attack, stint length and count."""
    return _style_inputs(spark, data_dir)[2]


STYLE_CTE = """,
opens AS (
  SELECT session_key, driver, stint, count(*) AS n,
         avg(lap_seconds) FILTER (WHERE rn <= 3) AS o
  FROM (SELECT *, row_number() OVER (PARTITION BY session_key, driver, stint ORDER BY lap_number) AS rn
        FROM processed WHERE stint IS NOT NULL) x
  GROUP BY session_key, driver, stint),
attack AS (SELECT session_key, driver, avg(o) AS a FROM opens WHERE n >= 3 AND o < 120 GROUP BY session_key, driver),
pace AS (SELECT session_key, driver, avg(lap_seconds) AS p, sum(lap_ms) / count(lap_ms) AS pm,
                stddev_samp(lap_seconds) AS s
         FROM processed GROUP BY session_key, driver),
degs AS (SELECT session_key, driver, avg(degradation_per_lap) AS d, avg(total_laps) AS l, count(*) AS total_stints
         FROM stint_degradation GROUP BY session_key, driver),
style AS (
  SELECT p.session_key, p.driver, floor(p.pm + 0.5) / 1000.0 AS avg_pace, round(p.s, 3) AS pace_consistency,
         round(g.d, 4) AS avg_degradation, round(coalesce(a.a, p.p), 3) AS new_tire_attack,
         round(g.l, 1) AS avg_stint_length, g.total_stints
  FROM pace p JOIN degs g USING (session_key, driver) LEFT JOIN attack a USING (session_key, driver)),
base AS (
  SELECT s.session_key, s.driver, o.driver AS baseline_driver, o.avg_degradation AS baseline_degradation,
         row_number() OVER (PARTITION BY s.session_key, s.driver ORDER BY o.avg_degradation, o.driver) AS rk
  FROM style s JOIN style o ON o.session_key = s.session_key AND o.driver <> s.driver),
baseline AS (SELECT session_key, driver, baseline_driver, baseline_degradation FROM base WHERE rk = 1),
cmp AS (
  SELECT s.*, b.baseline_driver, o.avg_pace AS b_pace, o.avg_degradation AS b_deg,
         o.pace_consistency AS b_cons, o.avg_stint_length AS b_len
  FROM style s JOIN baseline b USING (session_key, driver)
  JOIN style o ON o.session_key = s.session_key AND o.driver = b.baseline_driver)"""

DRIVING_STYLE_SQL = BASE + STYLE_CTE + " SELECT * FROM style"


def conservative_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each driver, the other driver of the session with the lowest mean stint degradation."""
    return D.conservative_baseline(_style_inputs(spark, data_dir)[2])


CONSERVATIVE_BASELINE_SQL = BASE + STYLE_CTE + " SELECT * FROM baseline"


def style_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Style metric differences of every driver against the baseline driver."""
    style = _style_inputs(spark, data_dir)[2]
    return D.style_comparison(style, D.conservative_baseline(style))


STYLE_COMPARISON_SQL = BASE + STYLE_CTE + """
SELECT session_key, driver, baseline_driver, round(avg_pace - b_pace, 3) AS pace_diff,
       round(avg_degradation - b_deg, 4) AS degradation_diff, round(pace_consistency - b_cons, 3) AS consistency_diff,
       round(avg_stint_length - b_len, 1) AS stint_length_diff
FROM cmp"""


def style_interpretation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver-versus-baseline comparison read as a style label."""
    style = _style_inputs(spark, data_dir)[2]
    return D.style_interpretation(D.style_comparison(style, D.conservative_baseline(style)))


STYLE_INTERPRETATION_SQL = BASE + STYLE_CTE + """,
c2 AS (SELECT session_key, driver, baseline_driver, round(avg_pace - b_pace, 3) AS p, round(avg_degradation - b_deg, 4) AS d FROM cmp)
SELECT session_key, driver, baseline_driver,
  CASE WHEN p < -0.3 AND d > 0.015 THEN 'aggressive' WHEN p < -0.3 THEN 'optimal'
       WHEN p > 0.3 AND d < -0.015 THEN 'conservative' WHEN p > 0 AND d > 0 THEN 'struggling'
       ELSE 'balanced' END AS interpretation
FROM c2"""


def strategy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race-time effect of each driver's style against the baseline driver."""
    style = _style_inputs(spark, data_dir)[2]
    return D.strategy_impact(style, D.conservative_baseline(style))


STRATEGY_IMPACT_SQL = BASE + STYLE_CTE + """,
c2 AS (SELECT session_key, driver, baseline_driver, avg_pace - b_pace AS p, avg_degradation - b_deg AS d,
              CASE WHEN avg_degradation - b_deg > 0 THEN 11.0 ELSE 0.0 END AS cost FROM cmp)
SELECT session_key, driver, baseline_driver, CAST(floor(abs(d) * 100) AS INTEGER) AS stint_shift_laps,
       CASE WHEN d > 0 THEN 'earlier' ELSE 'later' END AS shift_direction, round(50 * p, 2) AS time_from_pace,
       cost AS pit_cost, round(50 * p - cost, 2) AS net_advantage,
       CASE WHEN 50 * p - cost < 0 THEN 'Aggressive style wins' ELSE 'Conservative style wins' END AS verdict,
       round(50 * p + cost, 2) AS net_with_cost_added
FROM c2"""


def style_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Style labels against the baseline driver and against the session field."""
    processed, degradation, style = _style_inputs(spark, data_dir)
    return D.style_classes(style, D.conservative_baseline(style), processed, degradation)


STYLE_CLASSES_SQL = BASE + STYLE_CTE + """,
field AS (SELECT session_key, avg(lap_seconds) AS fp FROM processed GROUP BY session_key),
fdeg AS (SELECT session_key, avg(degradation_per_lap) AS fd FROM stint_degradation GROUP BY session_key),
c2 AS (SELECT c.session_key, c.driver, c.avg_pace - c.b_pace AS p, c.avg_degradation - c.b_deg AS d,
              c.avg_pace - f.fp AS q, c.avg_degradation - g.fd AS e
       FROM cmp c LEFT JOIN field f USING (session_key) LEFT JOIN fdeg g USING (session_key))
SELECT session_key, driver,
  CASE WHEN p < -0.5 AND d > 0.02 THEN 'Aggressive (Fast but hard on tires)'
       WHEN p < -0.5 THEN 'Aggressive (Fast and tire-friendly)'
       WHEN p > 0.5 AND d < -0.02 THEN 'Conservative (Slow but tire-saving)'
       WHEN p > 0.5 THEN 'Conservative (Slow pace)' ELSE 'Balanced' END AS vs_baseline,
  CASE WHEN q < -0.5 AND e > 0.01 THEN 'Aggressive' WHEN q > 0.5 AND e < -0.01 THEN 'Conservative'
       ELSE 'Balanced' END AS vs_field
FROM c2"""


def radar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three radar-chart scores per driver: average speed, best lap and race pace."""
    return D.radar_scores(D.driver_pace(common.processed(spark, data_dir)))


RADAR_SCORES_SQL = BASE + """,
d AS (SELECT session_key, driver, avg(lap_seconds) AS m, min(lap_seconds) AS b, count(*) AS n
      FROM processed GROUP BY session_key, driver)
SELECT session_key, driver, 'Avg Speed' AS metric, 100.0 - m / 100 AS score FROM d
UNION ALL SELECT session_key, driver, 'Best Lap', 100.0 - b / 100 FROM d
UNION ALL SELECT session_key, driver, 'Race Pace', n / m * 10 FROM d"""


def driver_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's latest processed lap with rank, gaps, recent degradation and tyre state."""
    return D.driver_snapshot(common.processed(spark, data_dir))


DRIVER_SNAPSHOT_SQL = BASE + """,
w AS (
  SELECT *, row_number() OVER (PARTITION BY session_key, lap_number ORDER BY lap_seconds, driver) AS lap_rank,
         lap_seconds - lag(lap_seconds) OVER (PARTITION BY session_key, lap_number ORDER BY lap_seconds, driver) AS gap_ahead,
         lead(lap_seconds) OVER (PARTITION BY session_key, lap_number ORDER BY lap_seconds, driver) - lap_seconds AS gap_behind,
         CASE WHEN count(*) OVER w5 >= 2 THEN (last_value(lap_seconds) OVER w5 - first_value(lap_seconds) OVER w5) / count(*) OVER w5 ELSE 0.0 END AS deg5,
         max(lap_number) OVER (PARTITION BY session_key) AS total_laps,
         row_number() OVER (PARTITION BY session_key, driver ORDER BY lap_number DESC) AS last_rk
  FROM processed
  WINDOW w5 AS (PARTITION BY session_key, driver ORDER BY lap_number ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT session_key, driver, lap_number AS current_lap, total_laps, CAST(lap_rank AS INTEGER) AS position,
       lap_seconds AS lap_time, compound, tyre_life AS tyre_age, track_temp, air_temp, deg5 AS degradation_rate,
       gap_ahead, gap_behind, 'Clear' AS weather, coalesce(compound IN ('INTERMEDIATE', 'WET'), false) AS wet_warning
FROM w WHERE last_rk = 1"""


def lap_history(spark: SparkSession, data_dir: str, session_key: str | None = None, drivers=None,
                start_lap: int | None = None, end_lap: int | None = None) -> DataFrame:
    """Processed lap history of chosen drivers over an inclusive lap range (all by default)."""
    return D.lap_history(common.processed(spark, data_dir), session_key, drivers, start_lap, end_lap)


LAP_HISTORY_SQL = BASE + """
SELECT session_key, driver, lap_number, lap_seconds, compound, tyre_life, stint, track_temp, air_temp FROM processed"""


def driver_stint_lookup(spark: SparkSession, data_dir: str, drivers=None, stint: int | None = None) -> DataFrame:
    """Stint degradation rows of chosen drivers, optionally one stint (all by default)."""
    return D.stint_lookup(S.stint_degradation(common.processed(spark, data_dir)), drivers, stint)


DRIVER_STINT_LOOKUP_SQL = BASE + """
SELECT session_key, driver, stint, compound, total_laps, degradation_per_lap, slope, start_lap, end_lap
FROM stint_degradation"""
