"""Models: quality floors against simple baselines, save/load round trips, registry appends."""

import json
import math
import re

import pytest
from pyspark.sql import functions as F

from lapwise.models import pit_classifier as PC
from lapwise.models.own_model import score_with_model
from lapwise.models.pit_classifier import PitClassifierParams
from lapwise.operators import metrics as M
from lapwise.plans import models, storage, training
from lapwise.sources.store import Store


def test_pit_classifier_beats_chance_and_heuristic(spark, sf01):
    rows = {r["split"]: r for r in models.train_pit_classifier(spark, sf01).collect()}
    assert set(rows) == {"validation", "test"}
    test = rows["test"]
    assert test["roc_auc"] > 0.5
    assert test["roc_auc"] > models.heuristic_test_auc(spark, sf01)
    assert 0.0 <= test["pr_auc"] <= 1.0 and 0.0 <= test["accuracy"] <= 1.0


def test_saved_classifier_scores_identically(spark, sf01):
    df = models.model_artifacts(spark, sf01)
    assert df.count() > 0
    assert df.where(~F.col("same")).count() == 0


def test_importances_sum_to_one(spark, sf01):
    imp = models.feature_importance(spark, sf01).collect()
    assert len(imp) == 9
    assert math.isclose(sum(r["importance"] for r in imp), 1.0, rel_tol=1e-6)
    assert sorted(r["rank"] for r in imp) == list(range(1, 10))
    assert sum(r["top3"] for r in imp) == 3


def test_many_rows_are_dealt_evenly_and_trained_on_once(spark, monkeypatch):
    rows = spark.range(0, 600, 1, 1).selectExpr(
        "'r' as race", "concat('D', id % 7) as driver", "cast(id as int) as lap_number", "cast(id % 30 as int) as tire_age", "'SOFT' as tire_compound",
        "id / 600 as race_progress", "cast(id % 20 as int) as position", "30.0D as track_temp", "25.0D as air_temp", "0.1D as degradation_rate",
        "80D + id % 11 as lap_time", "cast(id % 30 > 20 or hash(id) % 4 = 0 as int) as should_pit", "if(id % 5 = 0, 'validation', 'train') as split")
    fits, pipeline = [], PC.pipeline

    def recorded(params, **more):
        steps = pipeline(params, **more)
        fit = steps.fit
        steps.fit = lambda train: fits.append((params.max_iter, train)) or fit(train)
        return steps

    monkeypatch.setattr(PC, "pipeline", recorded)
    monkeypatch.setattr(PC, "TASK_ROWS", 100)
    model = PC.fit(rows, 1.0, PitClassifierParams(max_iter=40, patience=2))
    (rounds, train), = fits
    sizes = [r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect()]
    assert rounds == 40 and len(sizes) == PC.fit_tasks(480, spark.sparkContext.defaultParallelism) and max(sizes) < 240
    kept = model.stages[-1].getNumTrees
    assert kept < 40
    shorter = pipeline(PitClassifierParams(max_iter=kept)).fit(train)
    scores = [[r[0] for r in PC.pit_probability(m, rows).orderBy("lap_number").select("pit_probability").collect()] for m in (model, shorter)]
    assert scores[0] == scores[1]


def test_scores_use_threshold_rule(spark, sf01):
    s = models.score_pit_laps(spark, sf01)
    bad = s.where((F.col("should_pit") != (F.col("pit_probability") >= F.col("threshold")))
                  | (F.abs(F.col("pit_probability") + F.col("stay_probability") - 1) > 1e-12))
    assert bad.count() == 0


def test_lap_model_beats_previous_lap(spark, sf01):
    rows = {r["split"]: r for r in models.train_lap_time_model(spark, sf01).collect()}
    lm, split, _, _, _, _ = models.fitted_lap_model(spark, sf01)
    test = split.where(F.col("split") == "test")
    base = test.agg(F.avg(F.abs(F.col("prev_in_race") - F.col("target")))).first()[0]
    assert rows["test"]["n_rows"] == test.count()
    assert rows["test"]["mae"] < base


def test_training_run_appends_registry(spark, sf01):
    reg = models.training_run(spark, sf01, "pit_stop_classifier", "test_run").first()
    assert reg["model_name"] == "pit_stop_classifier" and reg["version"].startswith("v")
    earlier = spark.read.parquet(f"{sf01}/model_runs.parquet").where("model_name = 'pit_stop_classifier'") \
        .dropDuplicates(["model_name", "version"]).count()
    assert int(reg["version"][1:]) >= earlier + 1
    assert "roc_auc" in reg["metrics"]
    again = models.training_run(spark, sf01, "pit_stop_classifier", "test_run").first()
    assert int(again["version"][1:]) == int(reg["version"][1:]) + 1 and again["artifact_path"] != reg["artifact_path"]


def test_class_report_adds_up(spark, sf01):
    quality = {r["split"]: r for r in models.train_pit_classifier(spark, sf01).collect()}
    report = models.pit_class_report(spark, sf01).collect()
    assert sorted((r["split"], r["label"], r["class_name"]) for r in report) == [
        (s, k, name) for s in ("test", "validation") for k, name in enumerate(("Stay Out", "Pit Now"))]
    for s, q in quality.items():
        rows = [r for r in report if r["split"] == s]
        assert sum(r["support"] for r in rows) == sum(r["predicted_rows"] for r in rows) == q["n_rows"]
        assert math.isclose(sum(r["hits"] for r in rows) / q["n_rows"], q["accuracy"])
        assert math.isclose(max(rows, key=lambda r: r["label"])["f1"], q["f1"])


def test_every_driver_is_held_out_once(spark, sf01):
    few = PitClassifierParams(max_iter=3)
    got = {r["driver"]: r for r in models.cross_driver_validation(spark, sf01, params=few).collect()}
    rows = training.pit_features(spark, sf01).groupBy("driver").agg(F.count("*").alias("n"), F.sum("should_pit").alias("pits")).collect()
    assert {d: (r["n_rows"], r["n_pits"]) for d, r in got.items()} == {r["driver"]: (r["n"], r["pits"]) for r in rows}
    sizes = [sum(r["fold"] == k for r in got.values()) for k in (1, 2, 3)]
    assert max(sizes) - min(sizes) <= 1


def test_auc_by_group(spark):
    """Group a: pairs (0.9, 0.5), (0.9, 0.1), (0.5, 0.5), (0.5, 0.1) give 1, 1, 0.5 and 1; group b has one class."""
    rows = [("a", 0.9, 1), ("a", 0.5, 1), ("a", 0.5, 0), ("a", 0.1, 0), ("b", 0.3, 0)]
    got = dict(M.grouped_roc_auc(spark.createDataFrame(rows, "g string, score double, label int"), ["g"]).collect())
    assert got == {"a": 0.875, "b": None}


def test_forecast_errors_are_ordered(spark, sf01):
    rows = models.stint_forecast_errors(spark, sf01).collect()
    assert len({r["step"] for r in rows}) == len(rows) > 0
    assert all(abs(r["mean_error"]) <= r["mean_abs_error"] + 1e-9 <= r["worst_error"] + 2e-9 for r in rows)


def test_briefs_hold_the_forecast(spark, sf01):
    for r in models.strategy_briefs(spark, sf01).collect():
        assert len(r["forecast_times"]) == max(0, r["forecast_laps"])
        assert json.loads(r["brief"])["forecast_times"] == r["forecast_times"]


def test_briefs_never_broadcast_the_requests(spark, sf01):
    briefs = models.strategy_briefs(spark, sf01)
    assert briefs.collect()
    joins = re.findall(r"(\w+Join) \[request_id", briefs._jdf.queryExecution().executedPlan().toString())
    assert joins and set(joins) == {"SortMergeJoin"}


def test_lap_models_are_compared_on_the_same_laps(spark, sf01):
    rows = {r["model"]: r for r in models.lap_model_comparison(spark, sf01).collect()}
    assert set(rows) == {"previous_lap", "linear", "trees"} and len({r["forecast_laps"] for r in rows.values()}) == 1
    assert [m for m, r in rows.items() if r["chosen"]] == [min(rows, key=lambda m: rows[m]["validation_mae"])]
    guess = {r["split"]: r["mae"] for r in training.regression_metrics(spark, sf01).collect()}
    assert math.isclose(rows["previous_lap"]["test_mae"], guess["test"]) and math.isclose(rows["previous_lap"]["validation_mae"], guess["validation"])


def test_driver_codes_see_no_held_out_labels(spark):
    rows = [("r", d, n, int(n % k == 0), "train" if n < 40 else "test") for d, k in (("AAA", 2), ("BBB", 5)) for n in range(60)] + [("r", "CCC", 1, 1, "test")]
    schema = "race string, driver string, lap_number int, should_pit int, split string"

    def rates(data):
        table = spark.createDataFrame(data, schema)
        return {(r["driver"], r["lap_number"]): r["driver_rate"] for r in PC.with_driver_rate(table, PC.driver_codes(table)).collect()}

    before = rates(rows)
    assert before == rates([(*r[:3], 1 - r[3] if r[4] == "test" else r[3], r[4]) for r in rows])
    assert before["BBB", 50] < before["CCC", 1] < before["AAA", 50]
    own = rates([(*r[:3], 1 - r[3] if r[1:3] == ("AAA", 3) else r[3], r[4]) for r in rows])
    assert math.isclose(own["AAA", 3], before["AAA", 3], abs_tol=0.01) and own["AAA", 50] > before["AAA", 50]


def test_search_scores_every_trial(spark, sf01):
    rows = models.tune_pit_classifier(spark, sf01, n_iter=3, folds=2).collect()
    assert [r["trial"] for r in rows] == [1, 2, 3] and all(0 <= r["mean_roc_auc"] <= 1 for r in rows)
    assert [r["best"] for r in rows].count(True) == 1 and max(rows, key=lambda r: r["mean_roc_auc"])["best"]


def test_a_model_from_a_file_scores_like_a_direct_call(spark, tmp_path):
    from pyspark import cloudpickle

    def own(tire_age, tire_compound, lap_number, race_progress, position, track_temp, air_temp, degradation_rate, lap_time):
        return (tire_compound == "SOFT") * 0.5 + tire_age / 100

    (tmp_path / "own.pkl").write_bytes(cloudpickle.dumps(own))
    rows = [("r", "AAA", n, "SOFT" if n % 2 else "HARD", n + 3, 0.1, 1, 30.0, 20.0, 0.0, 90.0) for n in range(40)]
    laps = spark.createDataFrame(rows, "race string, driver string, lap_number int, tire_compound string, tire_age int, race_progress double, position int, "
                                       "track_temp double, air_temp double, degradation_rate double, lap_time double").repartition(3)
    got = {r["lap_number"]: r["pit_probability"] for r in score_with_model(laps, f"{tmp_path}/own.pkl", batch_size=7).collect()}
    assert got == {n: (n % 2) * 0.5 + (n + 3) / 100 for n in range(40)}
    with pytest.raises(ValueError, match="lack position, lap_time"):
        score_with_model(laps.drop("position", "lap_time"), f"{tmp_path}/own.pkl")


def test_training_rows_come_from_the_stored_sessions(spark, sf01, tmp_path):
    store = storage.process(spark, sf01, store=Store(spark, f"{tmp_path}/store"))
    assert models.pit_inputs(spark, sf01, store).count() == training.pit_features(spark, sf01).count() > 0
    races = storage.current_entries(store).where("session_key like '%_Race'")
    storage._append_entries(store, races.withColumns({"dropped": F.lit(True), "entry_id": F.col("entry_id") + 1}).checkpoint())
    assert models.pit_inputs(spark, sf01, store).count() == 0
