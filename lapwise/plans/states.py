"""Race-state rule jobs and reply parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.functions.text import advice_lap, advice_probability
from lapwise.operators import states as X
from lapwise.operators.races import decision_outcomes
from lapwise.plans import common
from lapwise.plans.requests import DEDUP_PIT, pit_requests
from lapwise.plans.sql_fragments import TYPED
from lapwise.sources.store import Store
from lapwise.sources.tables import read_table


def race_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.distinct_states(read_table(spark, data_dir, "race_states"))


def tyre_assessment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tyre score, cliff risk, fuel and temperature flags and a call per race state."""
    return X.tyre_assessment(race_states(spark, data_dir))


DEDUP_STATES = "st AS (SELECT DISTINCT ON (state_id) * FROM race_states)"

TYRE_ASSESSMENT_SQL = "WITH " + DEDUP_STATES + """,
t AS (
  SELECT state_id, tire_state.compound AS c, tire_state.age AS a,
         CASE WHEN tire_state.age IS NOT NULL THEN greatest(1.0, 10.0 - tire_state.age / 3.0) END AS s,
         fuel_state.laps_remaining_on_fuel AS f,
         greatest(tire_state.temperature.front_left, tire_state.temperature.front_right,
                  tire_state.temperature.rear_left, tire_state.temperature.rear_right) AS hot
  FROM st),
r AS (
  SELECT *, CASE WHEN (c = 'SOFT' AND a > 15) OR (c = 'MEDIUM' AND a > 20) THEN 'High'
                 WHEN c = 'HARD' AND a > 30 THEN 'Medium' ELSE 'Low' END AS cliff FROM t)
SELECT state_id, round(s, 1) AS score, cliff AS cliff_risk, f < 5 AS fuel_critical,
       CASE WHEN coalesce(hot > 110, false) THEN 'Overheating' ELSE 'None' END AS temp_issue,
       CASE WHEN cliff = 'High' OR coalesce(s < 4, false) THEN 'Pit now'
            WHEN cliff = 'Medium' OR coalesce(s < 6, false) THEN 'Monitor closely' ELSE 'Can extend' END AS recommendation
FROM r"""


def race_control_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity, pit-window opening and recommendation from flags per race state."""
    return X.race_control_calls(race_states(spark, data_dir))


RACE_CONTROL_CALLS_SQL = "WITH " + DEDUP_STATES + """,
f AS (SELECT state_id, coalesce(race_control.red_flag, false) AS red, coalesce(race_control.safety_car, false) AS sc,
             coalesce(race_control.virtual_safety_car, false) AS vsc,
             coalesce(len(race_control.yellow_flags) > 0, false) AS y FROM st)
SELECT state_id,
  CASE WHEN red THEN 'Critical' WHEN sc OR vsc THEN 'Significant' WHEN y THEN 'Minor' ELSE 'Normal' END AS severity,
  red OR sc OR vsc AS pit_window_open,
  CASE WHEN red OR sc OR vsc THEN 'Pit now' WHEN y THEN 'Wait for SC' ELSE 'Pit on schedule' END AS recommendation
FROM f"""


def competitor_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main threat, undercut target and undercut risk per race state."""
    return X.competitor_threats(race_states(spark, data_dir))


def pit_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted pit/stay vote of the model, tyre, competitor and race-control calls."""
    return X.pit_votes(race_states(spark, data_dir))


def pit_threshold_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit or stay call from each logged model probability and its tyre threshold."""
    return X.pit_threshold_calls(race_states(spark, data_dir))


PIT_THRESHOLD_CALLS_SQL = "WITH " + DEDUP_STATES + r""",
p AS (
  SELECT state_id, tire_state.compound AS c, tire_state.age AS a, coalesce(tire_state.degradation_rate, 0.05) AS d,
         TRY_CAST(nullif(regexp_extract(model_recommendation, '(?i)probability:\s*(\d+(?:\.\d+)?)\s*(%?)', 1), '') AS DOUBLE)
           / CASE WHEN regexp_extract(model_recommendation, '(?i)probability:\s*(\d+(?:\.\d+)?)\s*(%?)', 2) = '%' THEN 100.0 ELSE 1.0 END AS pr
  FROM st),
t AS (
  SELECT state_id, pr, CASE WHEN c = 'SOFT' THEN CASE WHEN a > 15 THEN 0.25 ELSE 0.35 END
                            WHEN c = 'MEDIUM' THEN CASE WHEN a > 17 THEN CASE WHEN d > 0.07 THEN 0.25 ELSE 0.30 END ELSE 0.40 END
                            WHEN c = 'HARD' THEN CASE WHEN a > 25 THEN 0.35 ELSE 0.40 END ELSE 0.35 END AS thr
  FROM p WHERE pr IS NOT NULL)
SELECT state_id, pr AS pit_probability, thr AS threshold, pr >= thr AS should_pit, greatest(pr, 1 - pr) AS confidence FROM t"""


def parse_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit probability and recommended lap stated in each advice reply."""
    replies = read_table(spark, data_dir, "agent_replies").where(F.col("kind") == "advice")
    return replies.select(
        "reply_id", "request_id",
        advice_probability(F.col("body")).alias("pit_probability"),
        advice_lap(F.col("body")).alias("recommended_lap"),
    )


PARSE_ADVICE_SQL = r"""
SELECT reply_id, request_id,
       TRY_CAST(nullif(regexp_extract(body, '(?i)probability[:\s]+(\d+\.?\d*)', 1), '') AS DOUBLE) / 100 AS pit_probability,
       TRY_CAST(nullif(regexp_extract(body, '(?i)lap[:\s]+(\d+)', 1), '') AS INTEGER) AS recommended_lap
FROM agent_replies WHERE kind = 'advice'"""


def parse_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decision replies parsed as JSON, falling back to the rule-based vote."""
    replies = read_table(spark, data_dir, "agent_replies")
    votes = X.pit_votes(race_states(spark, data_dir))
    return X.parse_decisions(replies, votes).drop("created_at")


def race_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final decision per race state with each sub-call and an ordered message log."""
    replies = read_table(spark, data_dir, "agent_replies")
    return X.race_decisions(race_states(spark, data_dir), replies)


def decision_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reasoning, key factors, risks and alternative behind the final decision of every race state."""
    return X.decision_explanations(race_states(spark, data_dir), read_table(spark, data_dir, "agent_replies"))


def decision_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every final pit decision beside the driver's next stop and the places gained or lost.

    Per decision, the number of calls, the share stopped in time and the mean places gained are stored as
    ``reports/decision_backtest``.
    """
    asked = race_states(spark, data_dir).select("state_id", "session_key", "race_context.driver", "race_context.current_lap")
    tested = decision_outcomes(asked.join(race_decisions(spark, data_dir).select("state_id", "decision", "laps_to_wait"), "state_id"), common.typed(spark, data_dir))
    summary = tested.groupBy("decision").agg(F.count("*").alias("decisions"), F.avg(F.col("stopped_in_time").cast("int")).alias("share_in_time"),
                                             F.avg("places_gained").alias("mean_places_gained"))
    Store.for_data(spark, data_dir).write_table(summary, "reports/decision_backtest")
    return tested


def advice_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pit lap and probability that each advice reply stated, beside the driver's next real stop."""
    return X.advice_outcomes(parse_advice(spark, data_dir), pit_requests(spark, data_dir), common.typed(spark, data_dir))


ADVICE_OUTCOMES_SQL = f"WITH {DEDUP_PIT}, advice AS ({PARSE_ADVICE_SQL}), {TYPED}" + """,
j AS (
  SELECT a.*, p.session_key, p.driver, p.current_lap,
    (SELECT min(lap_number) FROM typed t WHERE t.session_key = p.session_key AND t.driver = p.driver AND t.pit_in_ms IS NOT NULL
      AND t.lap_number >= p.current_lap) AS next_pit_lap,
    EXISTS (SELECT 1 FROM typed t WHERE t.session_key = p.session_key AND t.driver = p.driver) AS drove
  FROM advice a JOIN req p USING (request_id))
SELECT reply_id, request_id, session_key, driver, current_lap, pit_probability, recommended_lap, next_pit_lap,
  recommended_lap - next_pit_lap AS lap_error,
  CASE WHEN drove THEN coalesce(next_pit_lap <= current_lap + 5, false) END AS pitted_soon
FROM j"""


# Reusable CTEs for the rule restatements (all read the de-duplicated states ``st``)

TYRE_CTE = """,
tyre_in AS (
  SELECT state_id, tire_state.compound AS c, tire_state.age AS a,
         CASE WHEN tire_state.age IS NOT NULL THEN greatest(1.0, 10.0 - tire_state.age / 3.0) END AS s
  FROM st),
tyre AS (
  SELECT state_id, CASE WHEN ((c = 'SOFT' AND a > 15) OR (c = 'MEDIUM' AND a > 20)) OR coalesce(s < 4, false) THEN 'Pit now'
                        WHEN (c = 'HARD' AND a > 30) OR coalesce(s < 6, false) THEN 'Monitor closely'
                        ELSE 'Can extend' END AS tyre_rec
  FROM tyre_in)"""

CONTROL_CTE = """,
control AS (
  SELECT state_id, coalesce(race_control.red_flag, false) OR coalesce(race_control.safety_car, false)
                   OR coalesce(race_control.virtual_safety_car, false) AS pit_window_open
  FROM st)"""

THREAT_CTE = """,
rivals AS (
  SELECT state_id, race_context.current_lap AS lap, tire_state.age AS age,
    list_filter(list_transform(competitors, lambda x, i: {'c': x, 'i': i}),
                lambda y: abs(y.c.gap_to_us) < 20 AND y.c.position IS DISTINCT FROM race_context.position) AS rel
  FROM st),
sides AS (
  SELECT *, list_filter(rel, lambda y: y.c.gap_to_us > 0) AS ahead, list_filter(rel, lambda y: y.c.gap_to_us < 0) AS behind
  FROM rivals),
picks AS (
  SELECT *,
    list_sort(list_transform(ahead, lambda y: {'g': y.c.gap_to_us, 'i': y.i, 'd': y.c.driver}))[1].d AS ahead_d,
    list_sort(list_transform(behind, lambda y: {'g': -y.c.gap_to_us, 'i': y.i, 'd': y.c.driver}))[1].d AS behind_d,
    list_filter(ahead, lambda y: y.c.tire_age > age + 5)[1].c AS tgt,
    list_filter(behind, lambda y: y.c.tire_age < age - 5)[1].c AS rsk
  FROM sides),
threats AS (
  SELECT state_id,
    CASE WHEN len(ahead) > 0 THEN ahead_d WHEN len(behind) > 0 THEN behind_d WHEN len(rel) = 0 THEN 'None' END AS main_threat,
    tgt.driver AS undercut_driver,
    CASE WHEN tgt IS NULL THEN 'Low' WHEN tgt.gap_to_us < 15 THEN 'High' ELSE 'Medium' END AS undercut_feasibility,
    CASE WHEN tgt IS NOT NULL THEN lap END AS window_start,
    CASE WHEN tgt IS NOT NULL THEN lap + 3 END AS window_end,
    rsk.driver AS risk_driver,
    CASE WHEN rsk IS NULL THEN 'Low' WHEN abs(rsk.gap_to_us) < 10 THEN 'High' ELSE 'Medium' END AS risk_level,
    CASE WHEN rsk IS NOT NULL THEN lap + 2 END AS expected_pit_lap,
    CASE WHEN tgt IS NOT NULL THEN 'Pit early' ELSE 'Pit on schedule' END AS recommendation
  FROM picks)"""

COMPETITOR_THREATS_SQL = "WITH " + DEDUP_STATES + THREAT_CTE + " SELECT * FROM threats"

PIT_VOTES_SQL = "WITH " + DEDUP_STATES + TYRE_CTE + CONTROL_CTE + THREAT_CTE + """,
votes AS (
  SELECT st.state_id, tire_state.compound AS compound,
    coalesce(contains(lower(model_recommendation), 'pit'), false) AS says_pit, tyre.tyre_rec, threats.recommendation AS comp_rec,
    threats.undercut_feasibility, control.pit_window_open
  FROM st JOIN tyre USING (state_id) JOIN threats USING (state_id) JOIN control USING (state_id)),
counted AS (
  SELECT *,
    (CASE WHEN says_pit THEN 2 ELSE 0 END) + (CASE WHEN tyre_rec = 'Pit now' THEN 1 ELSE 0 END)
      + (CASE WHEN comp_rec = 'Pit early' THEN 1 ELSE 0 END) + (CASE WHEN undercut_feasibility = 'High' THEN 1 ELSE 0 END)
      + (CASE WHEN pit_window_open THEN 3 ELSE 0 END) AS p,
    (CASE WHEN NOT says_pit THEN 2 ELSE 0 END) + (CASE WHEN tyre_rec = 'Can extend' THEN 1 ELSE 0 END) AS s
  FROM votes)
SELECT state_id, CAST(p AS INTEGER) AS pit_votes, CAST(s AS INTEGER) AS stay_votes,
  CASE WHEN p > s THEN 'PIT_NOW' ELSE 'STAY_OUT' END AS decision,
  CASE WHEN p > s THEN CASE WHEN compound = 'MEDIUM' THEN 'HARD' ELSE 'MEDIUM' END ELSE compound END AS target_tire,
  CASE WHEN p > s THEN NULL ELSE 5 END AS laps_to_wait,
  greatest(p, s) / (p + s) AS confidence
FROM counted"""
