"""Outcomes of decisions, stopped cars and pace by stint phase on hand-made races."""

from lapwise.operators import races as R

LAPS = "session_key string, driver string, lap_number int, time_ms long, pit_in_ms long, track_status string"


def race(spark, laps, session="2020_X_Race"):
    """``laps``: driver -> (end times in seconds of laps 1, 2, ..., laps with a stop)."""
    rows = [(session, d, i, t * 1000, 1 if i in stops else None, "1") for d, (times, stops) in laps.items() for i, t in enumerate(times, 1)]
    return spark.createDataFrame(rows, LAPS)


def test_decisions_are_judged_by_the_next_stop(spark):
    typed = race(spark, {"AAA": ([90, 180, 270, 360, 450, 540], {4}), "BBB": ([91, 182, 273, 350, 440, 530], {6})})
    schema = "state_id long, session_key string, driver string, current_lap int, decision string, laps_to_wait int"
    asked = [(1, "2020_X_Race", "AAA", 3, "PIT_NOW", None), (2, "2020_X_Race", "AAA", 3, "PIT_LATER", 1), (3, "2020_X_Race", "AAA", 5, "PIT_NOW", None),
             (4, "2020_X_Race", "CCC", 3, "PIT_NOW", 0), (5, "2020_X_Race", "BBB", 1, "STAY_OUT", -2), (6, None, None, None, None, None)]
    got = {r["state_id"]: tuple(r)[6:] for r in R.decision_outcomes(spark.createDataFrame(asked, schema), typed).collect()}
    assert got == {1: (4, False, 1, 2, -1), 2: (4, True, 1, 2, -1), 3: (None, False, 2, 2, 0), 4: (None,) * 5, 5: (6, False, None, 1, None), 6: (None,) * 5}


def test_only_silent_cars_behind_the_leader_have_stopped(spark):
    typed = race(spark, {"AAA": ([90, 180, 270, 360], ()), "BBB": ([95, 170], ()), "CCC": ([95, 180], ()), "DDD": ([1, 2, 3, 4], ())})
    got = {r["driver"]: (r["last_lap"], r["silent_seconds"], r["stopped"]) for r in R.retirements(typed).collect()}
    assert got == {"AAA": (4, 0.0, False), "BBB": (2, 190.0, True), "CCC": (2, 180.0, False), "DDD": (4, 356.0, False)}
    assert R.retirements(race(spark, {"AAA": ([90], ())}, "2020_X_FP1")).count() == 0


def test_stint_phases_split_laps_in_order(spark):
    rows = [("2020_X_Race", d, 1, "SOFT" if n < 4 or d == "AAA" else "HARD", n, 80.0 + n + extra) for d, extra in (("AAA", 0), ("BBB", 2)) for n in range(1, 5)]
    kept = spark.createDataFrame(rows, "session_key string, driver string, stint int, compound string, lap_number int, lap_seconds double")
    got = {(r["driver"], r["compound"], r["phase"]): (r["laps"], r["pace"], r["gap_to_field"]) for r in R.race_pace_by_phase(kept).collect()}
    assert got == {("AAA", "SOFT", "start"): (2, 81.5, -1.0), ("AAA", "SOFT", "middle"): (1, 83.0, -1.0), ("AAA", "SOFT", "end"): (1, 84.0, 0.0),
                   ("BBB", "SOFT", "start"): (2, 83.5, 1.0), ("BBB", "SOFT", "middle"): (1, 85.0, 1.0), ("BBB", "HARD", "end"): (1, 86.0, 0.0)}
