"""Catalog, reports, lookups, forecasts and answers, computed again in plain Python from the tables they rest on."""

import statistics
from collections import defaultdict

import pytest

from lapwise.functions.rules import pit_threshold
from lapwise.models import pit_classifier as PC
from lapwise.operators.features import race_of
from lapwise.plans import common, drivers, laps, models, requests, storage, training
from lapwise.sources.tables import read_table

STINT = ["session_key", "driver", "stint"]


def grouped(rows, *keys):
    out = defaultdict(list)
    for r in rows:
        out[tuple(r[k] for k in keys)].append(r)
    return out


@pytest.fixture(scope="module")
def processed(spark, sf01):
    return common.processed(spark, sf01).collect()


def test_catalog_names_and_counts(spark, sf01, processed):
    names = {f"{r.year}_{r.event_name.replace(' ', '_')}_{r.session_name}": (r.year, r.event_name, r.session_name)
             for r in read_table(spark, sf01, "race_sessions").collect() if r.event_name and r.session_name}
    got = {r.session_key: r for r in storage.session_catalog(spark, sf01).collect()}
    sessions = grouped(processed, "session_key")
    assert set(got) == {k for k, in sessions}
    for (key,), rows in sessions.items():
        r = got[key]
        assert (r.total_laps, r.drivers) == (len(rows), len({x.driver for x in rows}))
        assert (r.year, r.event_name, r.session_name) == names.get(key, (None, None, None))
        assert r.processed_path and r.processed_at


def test_split_profile(spark, sf01):
    dry = [r for r in training.split_training_laps(spark, sf01).collect() if r.compound in ("SOFT", "MEDIUM", "HARD")]
    splits = grouped(dry, "split")
    got = {r.split: r for r in training.split_profile(spark, sf01).collect()}
    assert set(got) == {s for s, in splits}
    for (split,), rows in splits.items():
        r, times, ages = got[split], [x.lap_seconds for x in rows], [x.tyre_life for x in rows if x.tyre_life is not None]
        assert (r.n_laps, r.lap_min, r.lap_max, r.tyre_life_max) == (len(rows), min(times), max(times), max(ages))
        assert (r.lap_mean, r.lap_std, r.tyre_life_mean) == pytest.approx((statistics.fmean(times), statistics.stdev(times), statistics.fmean(ages)))
        assert r.soft_share == pytest.approx(sum(x.compound == "SOFT" for x in rows) / len(rows))
        assert r.races == sorted({x.race for x in rows})


def test_iqr_report(spark, sf01):
    sessions = grouped([r for r in common.valid(spark, sf01).collect() if r.compound in ("SOFT", "MEDIUM", "HARD")], "session_key")
    got = {r.session_key: r for r in laps.iqr_report(spark, sf01).collect()}
    assert set(got) == {k for k, in sessions}
    for (key,), rows in sessions.items():
        times = [r.lap_seconds for r in rows]
        low, _, high = statistics.quantiles(times, n=4, method="inclusive")
        kept = [t for t in times if low - 1.5 * (high - low) <= t <= high + 1.5 * (high - low)]
        assert (got[key].laps_before, got[key].laps_kept) == (len(times), len(kept))
        assert got[key].mean_kept_seconds == pytest.approx(statistics.fmean(kept))


def test_valid_requests_stay_unchanged(spark, sf01):
    passed = {r.request_id for r in requests.validate_pit_requests(spark, sf01).collect() if r.valid}
    raw = {r.request_id: r.asDict() for r in read_table(spark, sf01, "pit_requests").collect()}
    got = [r.asDict() for r in requests.valid_pit_requests(spark, sf01).collect()]
    assert {r["request_id"] for r in got} == passed and len(got) == len(passed) < len(raw)
    assert all(r == {k: raw[r["request_id"]][k] for k in r} for r in got)


def test_lookups_take_drivers_laps_and_stints(spark, sf01, processed):
    key, chosen = processed[0].session_key, sorted({r.driver for r in processed if r.session_key == processed[0].session_key})[:2]
    got = drivers.lap_history(spark, sf01, key, chosen, 5, 9).collect()
    expected = {(r.driver, r.lap_number) for r in processed if r.session_key == key and r.driver in chosen and 5 <= r.lap_number <= 9}
    assert expected and {(r.driver, r.lap_number) for r in got} == expected and {r.session_key for r in got} == {key} and len(got) == len(expected)
    every = drivers.driver_stint_lookup(spark, sf01).collect()
    got = drivers.driver_stint_lookup(spark, sf01, chosen, 2).collect()
    assert got and sorted(map(str, got)) == sorted(str(r) for r in every if r.driver in chosen and r.stint == 2)


def test_next_lap_comes_from_the_last_ten(spark, sf01, processed):
    lm, _, codes, *_ = models.fitted_lap_model(spark, sf01)
    code = {(r.column_name, r.value): r.code for r in codes.collect()}
    names = ["lap_number", "tyre_life", "track_temp", "air_temp", "compound", "driver", "race", "prev_in_race"]
    medians = {r.session_key: r for r in training.median_weather(spark, sf01).collect()}
    got = {(r.session_key, r.driver, r.lap_number): r.predicted_next for r in models.predict_next_lap(spark, sf01).collect()}
    races = grouped([r for r in processed if r.session_key.endswith("_Race")], "session_key", "driver")
    assert len(got) == sum(map(len, races.values()))
    race = {r[0]: r[1] for r in spark.createDataFrame([(k,) for k in medians], "session_key string").select("session_key", race_of("session_key")).collect()}
    (t_mean, t_scale), predicted = lm.stats["target"], 0
    for (key, driver), rows in races.items():
        rows.sort(key=lambda r: r.lap_number)
        features = [[r.lap_number, r.tyre_life or 0, medians[key].track_temp, medians[key].air_temp, code.get(("compound", r.compound), 0), code.get(("driver", driver), 0),
                     code.get(("race", race[key]), 0), rows[max(i - 1, 0)].lap_seconds] for i, r in enumerate(rows)]
        for i, r in enumerate(rows):
            value = got[key, driver, r.lap_number]
            if i < 9:
                assert value is None
                continue
            window = [(x - lm.stats[n][0]) / lm.stats[n][1] for f in features[i - 9 : i + 1] for n, x in zip(names, f, strict=True)]
            assert value == pytest.approx((sum(w * x for w, x in zip(lm.weights, window, strict=True)) + lm.intercept) * t_scale + t_mean)
            predicted += 1
    assert predicted > 100


def test_forecast_summaries_and_comparison(spark, sf01):
    steps = grouped(models.forecast_stints(spark, sf01).collect(), *STINT)
    summaries = {tuple(r[k] for k in STINT): r for r in models.forecast_stint_summaries(spark, sf01).collect()}
    compared = {tuple(r[k] for k in STINT): r for r in models.compare_forecasts(spark, sf01).collect()}
    assert set(steps) == set(summaries) == set(compared)
    for key, rows in steps.items():
        rows.sort(key=lambda r: r.step)
        times, s, c = [r.predicted_time for r in rows], summaries[key], compared[key]
        cliff = next((r.lap_number for a, r in zip(rows, rows[1:]) if r.predicted_time - a.predicted_time > 0.5), None)
        assert s.mean_degradation == pytest.approx((times[-1] - times[0]) / len(times), abs=1e-9)
        assert s.time_loss == pytest.approx(sum(times) - s.baseline * len(times), abs=1e-6)
        assert (c.base_degradation, c.base_loss, c.base_cliff_lap) == (s.mean_degradation, s.time_loss, cliff)
        # the faster stint is measured against its own, lower baseline
        assert c.total_delta == pytest.approx(c.summed_lap_delta + 0.3 * len(times), abs=1e-6)


def test_every_request_with_laps_is_answered(spark, sf01, processed):
    valid = {r.request_id: r for r in requests.valid_pit_requests(spark, sf01).collect()}
    known = {(r.session_key, r.driver) for r in processed}
    recent = {r.request_id: r.recent_lap_times for r in requests.recent_laps(spark, sf01).collect()}
    got = {r.request_id: r for r in models.pit_recommendations(spark, sf01).collect()}
    assert set(got) == {i for i, r in valid.items() if (r.session_key, r.driver) in known}
    for i, r in got.items():
        times, q = recent.get(i) or [], valid[i]
        assert r.forecast_laps == (min(20, q.total_laps - q.current_lap) if len(times) >= 10 else 0)
        if not r.forecast_laps:
            assert r.degradation == pytest.approx((times[-1] - times[-5]) / 5 if len(times) >= 5 else 0)
        assert 0 <= r.pit_probability <= 1 and r.should_pit == (r.pit_probability >= r.threshold)


def test_laps_on_an_unseen_compound_can_be_scored(spark, sf01):
    model = models.fitted_pit_classifier(spark, sf01)[0]
    schema = "tire_age int, tire_compound string, lap_number int, race_progress double, position int, track_temp double, air_temp double, degradation_rate double, lap_time double"
    rows = spark.createDataFrame([(20, c, 30, 0.5, 4, 30.0, 25.0, 0.1, 90.0) for c in ("SOFT", "HYPERSOFT", None)], schema)
    assert [r.tire_compound for r in PC.pit_probability(model, rows).collect()] == ["SOFT"]
    scored = PC.pit_probability(model, rows, keep_unseen=True).withColumn("threshold", pit_threshold(rows.tire_compound, rows.tire_age, rows.degradation_rate)).collect()
    assert len(scored) == 3 and all(0 <= r.pit_probability <= 1 for r in scored) and scored[1].threshold == 0.35
    assert scored[0].pit_probability == PC.pit_probability(model, rows).first().pit_probability
