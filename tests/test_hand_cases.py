"""Hand-worked cases: small inputs built here, expected values worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from lapwise.functions.durations import clock_ms, lap_ms
from lapwise.functions.rules import heuristic_cliff_lap, heuristic_pit_probability, pit_threshold
from lapwise.operators import features as FE
from lapwise.operators import laps as L
from lapwise.operators import longruns as R
from lapwise.operators import states as X
from lapwise.operators import stints as S

LAP_SCHEMA = ("session_key string, driver string, lap_number int, time_ms bigint, lap_ms bigint, stint int, "
              "tyre_life int, compound string, is_accurate boolean, pit_in_ms bigint")
WEATHER_SCHEMA = "session_key string, time_ms bigint, air_temp double, track_temp double, humidity double, wind_speed double"

SAMPLE_TIMES = [92.0, 91.0, 90.0, 90.2, 90.4, 91.0]


def sample_stint(spark):
    """One driver on SOFT, laps and tyre life 1-6."""
    rows = [("S1", "AAA", i + 1, 100000 * (i + 1), int(round(t * 1000)), 1, i + 1, "SOFT", True, None)
            for i, t in enumerate(SAMPLE_TIMES)]
    return spark.createDataFrame(rows, LAP_SCHEMA)


def no_weather(spark):
    return spark.createDataFrame([], WEATHER_SCHEMA)


def by_lap(df, col):
    return [r[col] for r in df.orderBy("lap_number").collect()]


def close(a, b, tol=1e-9):
    return all((x is None and y is None) or (x is not None and y is not None and abs(x - y) < tol) for x, y in zip(a, b))


def test_durations(spark):
    df = spark.createDataFrame([("0 days 00:01:29.504000",), ("0 days 00:01:30",), ("1:29.504",), ("",), (None,),
                                ("1 days 00:00:01.000000",)], "t string")
    got = df.select(lap_ms("t").alias("lap"), clock_ms("t").alias("clock")).collect()
    assert [r["lap"] for r in got] == [89504, 90000, None, None, None, 1000]
    assert got[5]["clock"] == 86401000


def test_plausible_bounds_are_strict(spark):
    rows = [("S1", "AAA", i + 1, 1, ms, 1, 1, "SOFT", True, None) for i, ms in enumerate([70000, 70001, 119999, 120000, None])]
    kept = L.plausible_laps(spark.createDataFrame(rows, LAP_SCHEMA))
    assert sorted(r["lap_ms"] for r in kept.collect()) == [70001, 119999]


def test_rolling_baseline_and_degradation(spark):
    p = L.processed_laps(sample_stint(spark), no_weather(spark))
    assert close(by_lap(p, "rolling_avg"), [92.0, 91.5, 91.0, 90.4, 90.2, 90.53333333333333])
    assert close(by_lap(p, "baseline"), [90.4] * 6)
    assert close(by_lap(p, "delta"), [1.6, 0.6, -0.4, -0.2, 0.0, 0.6])
    deg = by_lap(p, "degradation")
    assert deg[0] is None and close(deg[1:], [-1.0, -1.0, 0.2, 0.2, 0.6])
    assert all(v is None for v in by_lap(p, "air_temp"))


def test_trailing_last_five(spark):
    p = L.processed_laps(sample_stint(spark), no_weather(spark))
    t = by_lap(L.trailing_degradation(p), "deg_last5")
    assert close([t[5], t[4]], [0.0, -0.32])


def test_stint_degradation_and_window(spark):
    deg = S.stint_degradation(L.processed_laps(sample_stint(spark), no_weather(spark)))
    r = deg.first()
    assert r["clean_laps"] == 4 and r["total_laps"] == 6
    assert abs(r["total_degradation"] - 1.0) < 1e-9 and abs(r["degradation_per_lap"] - 0.25) < 1e-9
    assert abs(r["slope"] - 0.32) < 1e-9
    w = S.pit_windows(deg).first()
    assert (w["window_start"], w["window_end"]) == (2, 8)


def test_pit_window_from_two_stints(spark):
    rows = [("S1", "A", 1, "SOFT", 14, 0.2, 2), ("S1", "B", 1, "SOFT", 8, 0.3, 2)]
    deg = spark.createDataFrame(rows, "session_key string, driver string, stint int, compound string, total_laps int, "
                                      "degradation_per_lap double, start_lap int")
    w = S.pit_windows(deg).first()
    assert (w["window_start"], w["window_end"]) == (6, 12)


def test_one_clean_lap_gives_zero_slope(spark):
    rows = [("S1", "AAA", i + 1, 1, ms, 1, i + 1, "HARD", True, None) for i, ms in enumerate([91000, 90500, 90700])]
    r = S.stint_degradation(L.processed_laps(spark.createDataFrame(rows, LAP_SCHEMA), no_weather(spark))).first()
    assert r["clean_laps"] == 1 and r["total_degradation"] == 0.0 and r["slope"] == 0.0


def test_nearest_weather_earlier_wins_ties(spark):
    laps = spark.createDataFrame([("S1", "A", i + 1, t * 1000) for i, t in enumerate([10, 90, 91, 500])],
                                 "session_key string, driver string, lap_number int, time_ms bigint")
    w = spark.createDataFrame([("S1", 60000, 1.0, 2.0, 3.0, 4.0), ("S1", 120000, 5.0, 6.0, 7.0, 8.0)], WEATHER_SCHEMA)
    got = L.attach_weather(laps, w)
    assert by_lap(got, "weather_time_ms") == [60000, 60000, 120000, 120000]


def test_nearest_weather_keeps_every_lap(spark):
    laps = spark.createDataFrame([("S1", "A", 1, 5000), ("S2", "A", 1, 5000), ("S1", "B", 1, None)],
                                 "session_key string, driver string, lap_number int, time_ms bigint")
    w = spark.createDataFrame([("S1", 5000, 1.0, 2.0, 3.0, 4.0)], WEATHER_SCHEMA)
    got = {(r["session_key"], r["driver"]): r["air_temp"] for r in L.attach_weather(laps, w).collect()}
    assert got == {("S1", "A"): 1.0, ("S2", "A"): None, ("S1", "B"): None}


def test_consecutive_blocks_and_longest(spark):
    rows = [("S1", "AAA", n, n * 100000, 95000, 1, n, "SOFT", True, None) for n in [2, 3, 5, 6, 7, 9]]
    blocks = R.consecutive_runs(spark.createDataFrame(rows, LAP_SCHEMA))
    assert sorted((r["start_lap"], r["end_lap"], r["n_laps"]) for r in blocks.collect()) == [(2, 3, 2), (5, 7, 3), (9, 9, 1)]
    best = R.longest_run(blocks).first()
    assert (best["start_lap"], best["end_lap"]) == (5, 7)


def test_fuel_correction(spark):
    runs = spark.createDataFrame([("S1", "A", n, 95.0) for n in [12, 13, 14]],
                                 "session_key string, driver string, lap_number int, lap_seconds double")
    third = R.fuel_corrected_laps(runs).where("lap_number = 14").first()
    assert abs(third["corrected_seconds"] - 95.16) < 1e-9


def test_break_even_laps(spark):
    fits = spark.createDataFrame([("S1", "A", 0.1), ("S1", "B", 0.02)], "session_key string, driver string, slope double")
    got = {r["driver"]: (r["break_even_lap"], r["loss_at_break_even"]) for r in
           R.break_even_lap(R.loss_curve(fits), fits).collect()}
    assert got["A"][0] == 21 and abs(got["A"][1] - 23.1) < 1e-9
    assert got["B"] == (None, None)
    curve = R.loss_curve(fits).where("driver = 'B' AND n = 40").first()
    assert abs(curve["cumulative_loss"] - 16.4) < 1e-9


def test_pit_labels_and_feature_rows(spark):
    rows = [("R", "A", n, 90.0 + n / 10, "MEDIUM", n if n < 12 else 1, 1 if n < 12 else 2, 30.0, 25.0) for n in range(1, 13)]
    laps = spark.createDataFrame(rows, "race string, driver string, lap_number int, lap_seconds double, compound string, "
                                       "tyre_life int, stint int, track_temp double, air_temp double")
    f = FE.pit_features(laps)
    assert by_lap(f, "lap_number") == [6, 7, 8, 9]
    assert by_lap(f, "should_pit") == [0, 1, 1, 1]


def test_sequence_counts(spark):
    rows = []
    for driver, n in [("A", 10), ("B", 11), ("C", 13)]:
        for lap in range(1, n + 1):
            rows.append(("R", driver, lap, lap, 30.0, 25.0, "SOFT", 90.0, 90.0))
    df = spark.createDataFrame(rows, "race string, driver string, lap_number int, tyre_life int, track_temp double, "
                                     "air_temp double, compound string, lap_seconds double, prev_in_race double")
    seq = FE.lap_sequences(df)
    counts = {r["driver"]: r["count"] for r in seq.groupBy("driver").count().collect()}
    assert counts.get("A", 0) == 0 and counts["B"] == 1 and counts["C"] == 3
    w = seq.where("driver = 'B'").first()["window"]
    assert len(w) == 10 and [x[0] for x in w] == list(range(1, 11))


def test_heuristics(spark):
    df = spark.createDataFrame([("MEDIUM", 23, 30), ("SOFT", 10, 5), ("WET", 40, 7), ("HARD", None, 3)],
                               "c string, a int, l int")
    got = df.select(heuristic_cliff_lap(F.col("c"), F.col("a"), F.col("l")).alias("cliff"),
                    heuristic_pit_probability(F.col("c"), F.col("a")).alias("p")).collect()
    assert (got[0]["cliff"], round(got[0]["p"], 9)) == (32, 0.2)
    assert (got[1]["cliff"], got[1]["p"]) == (13, 0.0)
    assert (got[2]["cliff"], got[2]["p"]) == (7, 0.0)
    assert got[3]["cliff"] is None and got[3]["p"] is None


def test_pit_threshold(spark):
    df = spark.createDataFrame([("MEDIUM", 18, 0.07), ("MEDIUM", 18, 0.071), ("SOFT", 16, 0.0), ("HARD", 25, 0.0),
                                ("WET", 1, 0.0)], "c string, a int, d double")
    got = [r[0] for r in df.select(pit_threshold(F.col("c"), F.col("a"), F.col("d"))).collect()]
    assert got == [0.30, 0.25, 0.25, 0.40, 0.35]


STATE_SCHEMA = (
    "state_id bigint, race_context struct<driver:string,current_lap:int,total_laps:int,position:int,gap_ahead:double,"
    "gap_behind:double,track_name:string,weather:string>, tire_state struct<compound:string,age:int,"
    "degradation_rate:double,predicted_cliff_lap:int,temperature:struct<front_left:double,front_right:double,"
    "rear_left:double,rear_right:double>>, fuel_state struct<current_fuel_kg:double,fuel_per_lap_kg:double,"
    "laps_remaining_on_fuel:int>, competitors array<struct<driver:string,position:int,tire_compound:string,"
    "tire_age:int,gap_to_us:double,last_pit_lap:int,predicted_pit_lap:int>>, race_control struct<safety_car:boolean,"
    "virtual_safety_car:boolean,red_flag:boolean,yellow_flags:array<string>,drs_enabled:boolean,incidents:array<string>>, "
    "model_recommendation string"
)


def state_row(state_id, compound, age, competitors=(), safety_car=False, model="Stay out (probability: 20.0%)",
              position=5, lap=20):
    return (state_id, ("AAA", lap, 50, position, 1.0, 1.0, "T", "Dry"),
            (compound, age, 0.05, None, (90.0, 90.0, 90.0, 90.0)), (50.0, 1.5, 30),
            list(competitors), (safety_car, False, False, [], True, []), model)


def test_tyre_assessment_medium_21(spark):
    s = spark.createDataFrame([state_row(1, "MEDIUM", 21)], STATE_SCHEMA)
    r = X.tyre_assessment(s).first()
    assert (r["score"], r["cliff_risk"], r["recommendation"]) == (3.0, "High", "Pit now")


def test_vote_tie_stays_out(spark):
    s = spark.createDataFrame([state_row(1, "MEDIUM", 3, safety_car=True)], STATE_SCHEMA)
    r = X.pit_votes(s).first()
    assert (r["pit_votes"], r["stay_votes"], r["decision"], r["confidence"]) == (3, 3, "STAY_OUT", 0.5)
    assert r["target_tire"] == "MEDIUM" and r["laps_to_wait"] == 5


def test_competitor_rules(spark):
    rivals = [("B", 4, "SOFT", 20, 12.0, None, None), ("C", 6, "HARD", 2, -8.0, None, None),
              ("D", 3, "SOFT", 30, 5.0, None, None), ("E", 5, "SOFT", 1, 0.0, None, None)]
    s = spark.createDataFrame([state_row(1, "MEDIUM", 10, rivals),
                               state_row(2, "MEDIUM", 10, [("E", 7, "SOFT", 1, 0.0, None, None)]),
                               state_row(3, "MEDIUM", 10, [])], STATE_SCHEMA)
    got = {r["state_id"]: r for r in X.competitor_threats(s).collect()}
    a = got[1]
    assert a["main_threat"] == "D"
    assert (a["undercut_driver"], a["undercut_feasibility"], a["window_start"], a["window_end"]) == ("B", "High", 20, 23)
    assert (a["risk_driver"], a["risk_level"], a["expected_pit_lap"]) == ("C", "High", 22)
    assert a["recommendation"] == "Pit early"
    assert got[2]["main_threat"] is None
    assert got[3]["main_threat"] == "None" and got[3]["undercut_feasibility"] == "Low"


def test_parse_decision_fields(spark):
    # made-up reply bodies for the test: valid JSON, fenced, prose-prefixed, cut off, wrong field types
    bodies = ['{"decision": "PIT_NOW", "laps_to_wait": null, "target_tire": "HARD", "confidence": 0.9}',
              '```json\n{"decision": "PIT_NOW"}\n```', 'Here: {"decision": "STAY_OUT"}', '{"decision": "PIT',
              '  {"decision": 5, "laps_to_wait": 2.5, "target_tire": "SOFT", "confidence": 1}  ']
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    ok, d, w, t, c = X.parsed_decision_fields(F.col("body"))
    got = df.select(ok.alias("ok"), d.alias("d"), w.alias("w"), t.alias("t"), c.alias("c")).collect()
    assert [r["ok"] for r in got] == [True, False, False, False, True]
    assert (got[0]["d"], got[0]["t"], got[0]["c"]) == ("PIT_NOW", "HARD", 0.9)
    assert (got[4]["d"], got[4]["w"], got[4]["t"], got[4]["c"]) == (None, None, "SOFT", 1.0)


def test_lap_deltas_align_by_lap_number_or_position(spark):
    from lapwise.operators.drivers import lap_deltas

    rows = [("S1", "A", 1, 90.0), ("S1", "A", 2, 91.0), ("S1", "A", 3, 92.0),
            ("S1", "B", 1, 89.0), ("S1", "B", 3, 93.0)]
    laps = spark.createDataFrame(rows, "session_key string, driver string, lap_number int, lap_seconds double")
    by_lap = {r["lap_number"]: r["delta"] for r in lap_deltas(laps).collect()}
    assert by_lap[1] == 1.0 and by_lap[2] is None and by_lap[3] == -1.0
    by_pos = {r["lap_number"]: r["delta"] for r in lap_deltas(laps, align="position").collect()}
    assert by_pos[1] == 1.0 and by_pos[2] == -2.0 and by_pos[3] is None
