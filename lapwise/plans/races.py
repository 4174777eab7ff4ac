"""Race jobs: running order, cost of pit stops, undercuts, stop predictions and the weather beside the pace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.operators import laps as L
from lapwise.operators import races as R
from lapwise.plans import common, laps, longruns
from lapwise.plans.sql_fragments import TYPED, WEATHER, with_ctes
from lapwise.sources.store import Store


def race_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order on the road of every race and sprint lap, with gaps and places gained."""
    return R.race_positions(common.typed(spark, data_dir))


RACE_POSITIONS_SQL = with_ctes(TYPED) + """,
placed AS (
  SELECT session_key, driver, lap_number, time_ms, row_number() OVER o AS position,
         (time_ms - lag(time_ms) OVER o) / 1000.0 AS gap_ahead, (lead(time_ms) OVER o - time_ms) / 1000.0 AS gap_behind
  FROM typed WHERE time_ms IS NOT NULL AND (session_key LIKE '%\\_Race' ESCAPE '\\' OR session_key LIKE '%\\_Sprint' ESCAPE '\\')
  WINDOW o AS (PARTITION BY session_key, lap_number ORDER BY time_ms, driver))
SELECT p.session_key, p.driver, p.lap_number, p.position, (p.time_ms - l.time_ms) / 1000.0 AS gap_to_leader, p.gap_ahead,
       p.gap_behind, b.position - p.position AS places_gained
FROM placed p JOIN placed l ON l.session_key = p.session_key AND l.lap_number = p.lap_number AND l.position = 1
LEFT JOIN placed b ON b.session_key = p.session_key AND b.driver = p.driver AND b.lap_number = p.lap_number - 1"""


def pit_stop_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time that every race pit stop cost, against the 22 seconds that the strategy rules assume.

    Each race's median over the stops without a safety car is stored as ``reports/pit_loss_medians``.
    """
    losses = R.pit_stop_losses(common.typed(spark, data_dir))
    Store.for_data(spark, data_dir).write_table(R.median_losses(losses), "reports/pit_loss_medians")
    return losses


PIT_STOP_LOSSES_SQL = with_ctes(TYPED) + """,
race AS (SELECT * FROM typed WHERE time_ms IS NOT NULL AND session_key LIKE '%\\_Race' ESCAPE '\\'),
took AS (
  SELECT l.session_key, l.driver, l.lap_number, l.pit_in_ms, l.track_status, l.time_ms - b.time_ms AS ms
  FROM race l JOIN race b ON b.session_key = l.session_key AND b.driver = l.driver AND b.lap_number = l.lap_number - 1),
around AS (
  SELECT p.session_key, p.driver, p.lap_number AS pit_lap, count(*) AS laps,
         sum(CASE WHEN l.lap_number IN (p.lap_number, p.lap_number + 1) THEN l.ms ELSE -l.ms END) / 1000.0 AS pit_loss,
         bool_or(regexp_matches(l.track_status, '[46]')) AS neutralised
  FROM took p JOIN took l ON l.session_key = p.session_key AND l.driver = p.driver AND l.lap_number BETWEEN p.lap_number - 1 AND p.lap_number + 2
  WHERE p.pit_in_ms IS NOT NULL GROUP BY ALL)
SELECT session_key, driver, pit_lap, pit_loss, pit_loss - 22.0 AS deviation, abs(round(pit_loss - 22.0, 3)) > 3 AS unusual, neutralised
FROM around a WHERE laps = 4 AND NOT EXISTS (
  SELECT 1 FROM race r WHERE r.session_key = a.session_key AND r.driver = a.driver AND r.pit_in_ms IS NOT NULL
   AND r.lap_number <> a.pit_lap AND r.lap_number BETWEEN a.pit_lap - 2 AND a.pit_lap + 2)"""


def undercut_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every undercut tried in a race, with the gaps before and after and whether it won the place."""
    return R.undercut_outcomes(common.typed(spark, data_dir))


UNDERCUT_OUTCOMES_SQL = with_ctes(TYPED) + """,
race AS (SELECT session_key AS s, driver AS d, lap_number AS n, time_ms AS t, pit_in_ms IS NOT NULL AS pits
         FROM typed WHERE time_ms IS NOT NULL AND session_key LIKE '%\\_Race' ESCAPE '\\'),
tried AS (
  SELECT p.s, p.d, p.n AS pit_lap, r.d AS rival, b.t - r.t AS before_ms,
         (SELECT min(m.n) FROM race m WHERE m.s = p.s AND m.d = r.d AND m.pits AND m.n > p.n) AS m
  FROM race p JOIN race b ON b.s = p.s AND b.d = p.d AND b.n = p.n - 1
  JOIN race r ON r.s = p.s AND r.n = p.n - 1 AND r.d <> p.d AND b.t - r.t > 0 AND b.t - r.t < 20000
  WHERE p.pits AND NOT EXISTS (SELECT 1 FROM race x WHERE x.s = p.s AND x.d = r.d AND x.n = p.n AND x.pits))
SELECT u.s AS session_key, u.d AS driver, pit_lap, rival, m AS rival_pit_lap, before_ms / 1000.0 AS gap_before,
       (a.t - c.t) / 1000.0 AS gap_after, a.t < c.t AS succeeded
FROM tried u LEFT JOIN race a ON a.s = u.s AND a.d = u.d AND a.n = u.m + 1
LEFT JOIN race c ON c.s = u.s AND c.d = u.rival AND c.n = u.m + 1 WHERE m <= pit_lap + 3"""


def pit_timing_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race stops against the stop lap that the driver's practice long run predicted.

    Each race's share of predictions within one lap is stored as ``reports/pit_timing``.
    """
    tested = R.pit_timing_backtest(laps.actual_pit_stops(spark, data_dir), longruns.longest_run(spark, data_dir), longruns.break_even_lap(spark, data_dir))
    summary = tested.groupBy("session_key").agg(F.count("*").alias("stops"), F.count("predicted_laps").alias("predicted"),
                                                F.avg(F.col("within_one").cast("int")).alias("share_within_one"))
    Store.for_data(spark, data_dir).write_table(summary, "reports/pit_timing")
    return tested


PIT_TIMING_BACKTEST_SQL = f"""
WITH stops AS ({laps.ACTUAL_PIT_STOPS_SQL}), runs AS ({longruns.LONGEST_RUN_SQL}), even AS ({longruns.BREAK_EVEN_LAP_SQL}),
p AS (SELECT r.session_key, r.driver, r.compound, e.break_even_lap AS n FROM runs r JOIN even e USING (session_key, driver)
      WHERE e.break_even_lap IS NOT NULL)
SELECT s.session_key, s.driver, s.stint, s.compound, CASE WHEN a.n IS NOT NULL THEN 'FP3' WHEN b.n IS NOT NULL THEN 'FP2' END AS practice_session,
       CASE WHEN a.n IS NOT NULL THEN a.compound ELSE b.compound END AS practice_compound, coalesce(a.n, b.n) AS predicted_laps,
       s.stint_laps AS actual_laps, coalesce(a.n, b.n) - s.stint_laps AS error_laps, abs(coalesce(a.n, b.n) - s.stint_laps) <= 1 AS within_one
FROM stops s LEFT JOIN p a ON a.driver = s.driver AND a.session_key = regexp_replace(s.session_key, '_Race$', '_FP3')
LEFT JOIN p b ON b.driver = s.driver AND b.session_key = regexp_replace(s.session_key, '_Race$', '_FP2')
WHERE s.pitted AND s.session_key LIKE '%\\_Race' ESCAPE '\\'"""


def session_weather_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session, the range of the weather and the share of rain beside the change of pace."""
    return R.weather_and_pace(L.plausible_laps(common.typed(spark, data_dir)), common.weather(spark, data_dir))


SESSION_WEATHER_PROFILE_SQL = with_ctes(TYPED, WEATHER) + """,
kept AS (SELECT session_key, time_ms, lap_ms / 1000.0 AS s FROM typed WHERE lap_ms > 70000 AND lap_ms < 120000),
mid AS (SELECT session_key, (min(time_ms) + max(time_ms)) / 2.0 AS m FROM kept GROUP BY session_key),
pace AS (SELECT session_key, avg(s) FILTER (WHERE time_ms <= m) AS early_pace, avg(s) FILTER (WHERE time_ms > m) AS late_pace
         FROM kept JOIN mid USING (session_key) GROUP BY session_key),
r AS (SELECT session_key, count(*) AS n, min(air_temp) AS a, max(air_temp) AS b, min(track_temp) AS c, max(track_temp) AS d,
             min(humidity) AS e, max(humidity) AS f, min(wind_speed) AS g, max(wind_speed) AS h,
             count(*) FILTER (WHERE rainfall) / nullif(count(rainfall), 0) AS rain FROM wx GROUP BY session_key)
SELECT session_key, coalesce(n, 0) AS readings, a AS min_air_temp, b AS max_air_temp, c AS min_track_temp, d AS max_track_temp,
       e AS min_humidity, f AS max_humidity, g AS min_wind_speed, h AS max_wind_speed, rain AS rain_share, early_pace, late_pace,
       late_pace - early_pace AS pace_change
FROM pace LEFT JOIN r USING (session_key)"""


def race_pace_by_stint_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race and compound, every driver's pace at the start, middle and end of their stints against the field's."""
    return R.race_pace_by_phase(L.plausible_laps(common.typed(spark, data_dir)))


RACE_PACE_BY_STINT_PHASE_SQL = with_ctes(TYPED) + """,
i AS (SELECT session_key, compound, driver, lap_ms / 1000.0 AS s, 3 * (row_number() OVER (PARTITION BY session_key, driver, stint ORDER BY lap_number) - 1) AS i3,
             count(*) OVER (PARTITION BY session_key, driver, stint) AS n
      FROM typed WHERE lap_ms > 70000 AND lap_ms < 120000 AND stint IS NOT NULL AND compound IS NOT NULL AND session_key LIKE '%\\_Race' ESCAPE '\\'),
p AS (SELECT *, CASE WHEN i3 < n THEN 'start' WHEN i3 < 2 * n THEN 'middle' ELSE 'end' END AS phase FROM i),
f AS (SELECT session_key, compound, phase, avg(s) AS field_pace FROM p GROUP BY ALL)
SELECT session_key, compound, driver, phase, count(*) AS laps, avg(s) AS pace, any_value(field_pace) AS field_pace, avg(s) - any_value(field_pace) AS gap_to_field
FROM p JOIN f USING (session_key, compound, phase) GROUP BY session_key, compound, driver, phase"""
