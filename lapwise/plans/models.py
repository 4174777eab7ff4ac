"""Model jobs: train, score, explain, save and reload the pit classifier and the lap model.

Fitted models are kept for the life of the Spark application as long as the
exports stay the same, so the scoring jobs reuse one fit instead of retraining;
each fit is saved to the store and registered once.
"""

from __future__ import annotations

import random
import uuid
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.functions.rules import heuristic_pit_probability, pit_threshold
from lapwise.models import lap_model as LM
from lapwise.models import lap_trees as LT
from lapwise.models import pit_classifier as PC
from lapwise.operators import features as FE
from lapwise.operators import laps as L
from lapwise.operators import metrics as M
from lapwise.operators import stints as S
from lapwise.operators.splits import ranked_within, seeded_hash, split_by_shares
from lapwise.plans import common
from lapwise.plans.storage import process, stored_rows
from lapwise.sources import registry
from lapwise.sources.store import Store
from lapwise.sources.tables import read_table, table_stamp

_FITTED: dict = {}


def _event_tag(session_key: str = "session_key"):
    """Event part of a session key (the key without its last ``_<session>`` part)."""
    return F.regexp_replace(F.col(session_key), r"_(Sprint_Qualifying|[^_]+)$", "")


# registry ----------------------------------------------------------------------------------------

def registry_path(spark: SparkSession, data_dir: str) -> str:
    """The store's registry table, seeded once from the exported model runs."""
    store = Store.for_data(spark, data_dir)
    path = store.path("registry")
    if not store.exists(path):
        seed = registry.parse_runs(read_table(spark, data_dir, "model_runs"))
        seed.select("model_name", "version", "experiment_name", "registered_at", "metrics", "artifact_path") \
            .write.mode("append").parquet(path)
    return path


def register(spark, data_dir, model_name, experiment, metrics, artifact_path) -> DataFrame:
    return registry.append_run(spark, registry_path(spark, data_dir), model_name, experiment, metrics, artifact_path)


# pit classifier ----------------------------------------------------------------------------------

def pit_inputs(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    """The pit feature table, pinned for repeated passes."""
    return FE.pit_features(_training(spark, data_dir, store)).checkpoint()


def _pit_inputs(spark: SparkSession, data_dir: str, store: Store | None = None):
    feats = pit_inputs(spark, data_dir, store)
    return feats, PC.split(feats)


def _key(spark: SparkSession, data_dir: str, *what: str) -> tuple:
    """What a fit depends on: the application, the exports as they are now, and its own settings."""
    return (*what, spark.sparkContext.applicationId, data_dir, table_stamp(spark, data_dir, "lap_times", "weather"))


def _split_metrics(scored: DataFrame, splits=("validation", "test")) -> list[dict]:
    out = []
    for s in splits:
        d = scored.where(F.col("split") == s)
        cls = M.classification_metrics(
            d.select(F.col("should_pit").alias("actual"),
                     F.when(F.col("pit_probability") >= 0.5, 1).otherwise(0).alias("predicted"))
        ).first()
        curves = M.roc_pr_curves(d, "pit_probability", "should_pit")
        areas = {r["curve"]: r["area"] for r in curves.select("curve", "area").distinct().collect()}
        out.append({"split": s, "n_rows": int(cls["n"]), "accuracy": float(cls["accuracy"]), "f1": float(cls["f1"]),
                    "roc_auc": areas.get("roc"), "pr_auc": areas.get("pr")})
    return out


def fitted_pit_classifier(spark: SparkSession, data_dir: str, experiment: str = "default",
                          params: PC.PitClassifierParams | None = None, again: bool = False, sessions: Store | None = None):
    """(model, split features, metrics rows, artifact path, registry row), fitted once for the exports unless ``again``.

    The training rows come from the exports, or from the sessions stored in ``sessions``.
    """
    key = _key(spark, data_dir, "pit", experiment)
    if key in _FITTED and not again:
        return _FITTED[key]
    feats, split = _pit_inputs(spark, data_dir, sessions)
    split = split.checkpoint()
    model = PC.fit(split, PC.positive_weight(feats), params)
    scored = PC.pit_probability(model, split)
    metrics = _split_metrics(scored)
    store = Store.for_data(spark, data_dir)
    path = store.path("models", "pit_stop_classifier", uuid.uuid4().hex[:12])
    model.write().overwrite().save(path)
    test = next(m for m in metrics if m["split"] == "test")
    reg = register(spark, data_dir, "pit_stop_classifier", experiment,
                   {k: v for k, v in test.items() if k != "split"}, path)
    _FITTED[key] = (model, split, metrics, path, reg)
    return _FITTED[key]


def train_pit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test quality of the boosted-tree pit classifier."""
    metrics = fitted_pit_classifier(spark, data_dir)[2]
    return spark.createDataFrame(
        [(m["split"], m["n_rows"], m["accuracy"], m["f1"], m["roc_auc"], m["pr_auc"]) for m in metrics],
        "split string, n_rows long, accuracy double, f1 double, roc_auc double, pr_auc double",
    )


def score_pit_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit probability and threshold call for every pit-feature row with a seen compound."""
    model = fitted_pit_classifier(spark, data_dir)[0]
    return PC.score_laps(model, FE.pit_features(_training(spark, data_dir)))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pit classifier's features ranked by importance, top three marked."""
    return PC.importances(fitted_pit_classifier(spark, data_dir)[0], spark)


def model_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the classifier, load it back and compare both models' scores on every row."""
    model, split, _, path, _ = fitted_pit_classifier(spark, data_dir)
    loaded = PipelineModel.load(path)
    feats = split.drop("split")
    before = PC.pit_probability(model, feats).select(*PC.KEY, F.col("pit_probability").alias("p_before"))
    after = PC.pit_probability(loaded, feats).select(*PC.KEY, F.col("pit_probability").alias("p_after"))
    j = before.join(after, PC.KEY, "full")
    return j.withColumn("same", F.coalesce(F.col("p_before") == F.col("p_after"), F.lit(False)))


def pit_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support of the pit classifier for either call, on the held-out rows."""
    model, split, *_ = fitted_pit_classifier(spark, data_dir)
    scored = PC.pit_probability(model, split.where(F.col("split") != "train"))
    called = scored.select("split", F.col("should_pit").alias("actual"), F.when(F.col("pit_probability") >= 0.5, 1).otherwise(0).alias("predicted"))
    return M.class_report(called, ["split"], ["Stay Out", "Pit Now"])


def cross_driver_validation(spark: SparkSession, data_dir: str, folds: int = 3, seed: int = 42,
                            params: PC.PitClassifierParams | None = None) -> DataFrame:
    """Quality of the pit classifier for drivers that it never saw, one row per driver.

    Each fold of drivers is scored by a model whose training, early stopping and class weight saw only the other folds.
    The held-out probability of every row is stored as ``reports/cross_driver_scores``.
    """
    rows = pit_inputs(spark, data_dir)
    drivers = ranked_within(rows.select("driver").distinct(), [], [seeded_hash(seed, "driver"), "driver"])
    rows = rows.join(drivers.select("driver", ((F.col("_rank") - 1) % folds + 1).cast("int").alias("fold")), "driver").checkpoint()

    def held_out(fold: int) -> DataFrame:
        seen = rows.where(F.col("fold") != fold)
        split = split_by_shares(seen, ["should_pit"], PC.KEY, ["train", "validation"], [0.85, 0.15], seed)
        scored = PC.pit_probability(PC.fit(split, PC.positive_weight(seen), params), rows.where(F.col("fold") == fold))
        return scored.select(*PC.KEY, "fold", "should_pit", "pit_probability")

    with ThreadPool(folds) as pool:  # the folds' jobs share the executors
        scored = pool.map(inheritable_thread_target(spark)(held_out), range(1, folds + 1))
    store = Store.for_data(spark, data_dir)
    store.write_table(reduce(DataFrame.unionByName, scored), "reports/cross_driver_scores")
    scores = store.read_table("reports/cross_driver_scores")
    right = (F.col("pit_probability") >= 0.5).cast("int") == F.col("should_pit")
    quality = scores.groupBy("driver", "fold").agg(F.count("*").alias("n_rows"), F.count_if(F.col("should_pit") == 1).alias("n_pits"),
                                                   (F.count_if(right) / F.count("*")).alias("accuracy"))
    return quality.join(M.grouped_roc_auc(scores, ["driver"], "pit_probability", "should_pit"), "driver")


def driver_feature_gain(spark: SparkSession, data_dir: str, params: PC.PitClassifierParams | None = None) -> DataFrame:
    """Test quality of the pit classifier without and with the driver as a tenth feature.

    A driver counts by how often they were about to pit in the training rows.  Both models are saved, with the driver codes.
    """
    feats, split = _pit_inputs(spark, data_dir)
    codes = PC.driver_codes(split).checkpoint()
    rows, weight = PC.with_driver_rate(split, codes).checkpoint(), PC.positive_weight(feats)
    path = Store.for_data(spark, data_dir).path("models", "driver_feature", uuid.uuid4().hex[:12])
    codes.write.parquet(f"{path}/driver_codes")

    def trained(extra: tuple[str, ...]) -> tuple:
        name = "with_driver" if extra else "without_driver"
        model = PC.fit(rows, weight, params, extra)
        model.save(f"{path}/{name}")
        m = _split_metrics(PC.pit_probability(model, rows), ["test"])[0]
        both = rows.where("split = 'test'").select("should_pit").distinct().count() == 2
        return name, m["n_rows"], m["accuracy"], m["f1"], m["roc_auc"] if both else None, m["pr_auc"] if both else None

    return spark.createDataFrame([trained(()), trained(("driver_rate",))],
                                 "features string, n_rows long, accuracy double, f1 double, roc_auc double, pr_auc double")


#: the settings that the search draws from: rounds, depth, learning rate, shares of rows and features, rows a leaf needs, least gain
SEARCH = {"max_iter": [100, 200], "max_depth": [3, 5, 7, 9], "step_size": [0.01, 0.05, 0.1, 0.2], "subsampling_rate": [0.6, 0.8, 1.0],
          "feature_subset": ["0.6", "0.8", "1.0"], "min_rows": [1, 3, 5], "min_gain": [0.0, 0.1, 0.2]}


def tune_pit_classifier(spark: SparkSession, data_dir: str, n_iter: int = 20, folds: int = 3, seed: int = 42, parallel: int = 4) -> DataFrame:
    """Random search with k-fold cross-validation over ``SEARCH``: every trial with its mean ROC-AUC, the best one marked.

    Each trial trains on the other folds and stops once the loss on a seventh of those rows no longer falls.  Folds are
    assigned by a seeded hash of the row key; test rows take no part.  ``parallel`` trials share the executors.
    """
    feats, split = _pit_inputs(spark, data_dir)
    weight = F.when(F.col("should_pit") == 1, F.lit(PC.positive_weight(feats))).otherwise(1.0)
    rows = PC.complete(split.where("split <> 'test'")).select("*", weight.alias("weight"), F.pmod(seeded_hash(seed, *PC.KEY), F.lit(folds)).cast("int").alias("fold"),
                                                              (F.pmod(seeded_hash(seed + 1, *PC.KEY), F.lit(7)) == 0).alias("held"))
    rows = rows.checkpoint().cache()
    rng = random.Random(seed)
    trials: list[dict] = []
    while len(trials) < n_iter:
        trial = {name: rng.choice(values) for name, values in SEARCH.items()}
        trials += [trial] if trial not in trials else []
    quality = BinaryClassificationEvaluator(labelCol="should_pit", metricName="areaUnderROC")

    def score(task: tuple[int, int]) -> float:
        trial, fold = trials[task[0]], task[1]
        known = {k: v for k, v in trial.items() if k not in ("min_rows", "min_gain")}
        steps = PC.pipeline(PC.PitClassifierParams(seed=seed, **known))
        steps.getStages()[-1].setParams(minInstancesPerNode=trial["min_rows"], minInfoGain=trial["min_gain"], validationIndicatorCol="held", validationTol=0.001)
        return quality.evaluate(steps.fit(rows.where(F.col("fold") != fold)).transform(rows.where(F.col("fold") == fold)))

    tasks = [(t, f) for t in range(n_iter) for f in range(folds)]
    with ThreadPool(parallel) as pool:
        scores = dict(zip(tasks, pool.map(inheritable_thread_target(spark)(score), tasks, chunksize=1), strict=True))
    rows.unpersist()
    means = [sum(scores[t, f] for f in range(folds)) / folds for t in range(n_iter)]
    best = max(range(n_iter), key=means.__getitem__)
    kinds = "trial int, max_iter int, max_depth int, step_size double, subsampling_rate double, feature_subset string, min_rows int, min_gain double, mean_roc_auc double, best boolean"
    return spark.createDataFrame([(i + 1, *t.values(), means[i], i == best) for i, t in enumerate(trials)], kinds)


# lap-time model ----------------------------------------------------------------------------------

def _valid_and_weather(spark: SparkSession, data_dir: str, store: Store | None) -> tuple[DataFrame, DataFrame]:
    """Valid laps and weather readings, of the exports or of the sessions in ``store``."""
    if store is None:
        return common.valid(spark, data_dir), common.weather(spark, data_dir)
    return L.valid_laps(stored_rows(store, "typed/laps")), stored_rows(store, "typed/weather")


def _training(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    valid, weather = _valid_and_weather(spark, data_dir, store)
    return FE.training_laps(valid, FE.median_weather(valid, weather))


def _sequence_inputs(spark: SparkSession, data_dir: str, store: Store | None = None):
    valid, weather = _valid_and_weather(spark, data_dir, store)
    clean_prev = FE.previous_lap(L.iqr_clean_laps(valid))
    training = FE.training_laps(valid, FE.median_weather(valid, weather))
    # pinned once: the label codes and the windows both read these rows
    rows = FE.sequence_rows(clean_prev, training).checkpoint()
    codes = FE.label_codes(rows).checkpoint()
    seqs = FE.lap_sequences(rows, codes)
    return FE.ordered_split(seqs), codes, training


def fitted_lap_model(spark: SparkSession, data_dir: str, experiment: str = "default", again: bool = False, sessions: Store | None = None):
    """(LapModel, split sequences, codes, metrics rows, artifact path, registry row), fitted once for the exports unless ``again``.

    The training rows come from the exports, or from the sessions stored in ``sessions``.
    """
    key = _key(spark, data_dir, "lap", experiment)
    if key in _FITTED and not again:
        return _FITTED[key]
    split, codes, training = _sequence_inputs(spark, data_dir, sessions)
    lm = LM.fit(split)
    pred = lm.predict(split.where(F.col("split").isin("validation", "test")))
    metrics = M.regression_metrics(pred.withColumnRenamed("target", "actual"), ["split"]).collect()
    rows = [{"split": r["split"], "n_rows": int(r["n"]), "mae": r["mae"], "rmse": r["rmse"], "r2": r["r2"],
             "mape": r["mape"]} for r in metrics]
    store = Store.for_data(spark, data_dir)
    path = store.path("models", "lap_time_regressor", uuid.uuid4().hex[:12])
    lm.model.write().overwrite().save(f"{path}/model")
    spark.createDataFrame([(k, v[0], v[1]) for k, v in lm.stats.items()], "feature string, mean double, scale double") \
        .write.mode("overwrite").parquet(f"{path}/scaling")
    codes.write.mode("overwrite").parquet(f"{path}/codes")
    spark.createDataFrame(list(enumerate(lm.loss_history)), "round int, loss double") \
        .write.mode("overwrite").parquet(f"{path}/loss_history")
    test = next((m for m in rows if m["split"] == "test"), None) or {}
    reg = register(spark, data_dir, "lap_time_regressor", experiment,
                   {k: v for k, v in test.items() if k != "split" and v is not None}, path)
    _FITTED[key] = (lm, split, codes, rows, path, reg)
    return _FITTED[key]


def train_lap_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of the next-lap-time regressor (validation and test)."""
    rows = fitted_lap_model(spark, data_dir)[3]
    return spark.createDataFrame(
        [(m["split"], m["n_rows"], m["mae"], m["rmse"], m["r2"], m["mape"]) for m in rows],
        "split string, n_rows long, mae double, rmse double, r2 double, mape double",
    )


def predict_next_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-lap prediction for every kept race lap with ten laps up to and including it; an unknown tyre life counts as 0."""
    lm, _, codes, _, _, _ = fitted_lap_model(spark, data_dir)
    p = common.processed(spark, data_dir).where(F.col("session_key").endswith(FE.RACE_SUFFIX))
    valid = common.valid(spark, data_dir)
    med = FE.median_weather(valid, common.weather(spark, data_dir))
    wd = Window.partitionBy("session_key", "driver").orderBy("lap_number")
    p = p.select("session_key", "driver", "lap_number", "tyre_life", "compound", "lap_seconds") \
        .join(med, "session_key", "left") \
        .withColumn("race", FE.race_of("session_key")) \
        .withColumn("prev_in_race", F.coalesce(F.lag("lap_seconds").over(wd), F.col("lap_seconds"))) \
        .withColumn("tyre_life", F.coalesce("tyre_life", F.lit(0)))
    p = FE.encode(p, codes, unseen=0)
    vec = F.array(*[F.col(c).cast("double") for c in FE.SEQUENCE_FEATURES])
    p = p.withColumn("window", F.collect_list(vec).over(wd.rowsBetween(-(LM.WINDOW - 1), 0)))
    scored = lm.predict(p.where(F.size("window") == LM.WINDOW).where(
        F.forall("window", lambda r: F.forall(r, lambda x: x.isNotNull()))
    )).select("session_key", "driver", "lap_number", F.col("predicted").alias("predicted_next"))
    return p.select("session_key", "driver", "lap_number").join(scored, ["session_key", "driver", "lap_number"], "left")


def _stint_scenarios(spark: SparkSession, data_dir: str, codes: DataFrame) -> DataFrame:
    processed = common.processed(spark, data_dir)
    deg = S.stint_degradation(processed)
    base = processed.where(F.col("stint").isNotNull()).groupBy("session_key", "driver", "stint").agg(
        F.first("baseline", ignorenulls=True).alias("baseline")
    )
    sc = deg.join(base, ["session_key", "driver", "stint"]).withColumn("race", _event_tag())
    return FE.encode(sc.select("session_key", "driver", "stint", "compound", "race", "start_lap", "total_laps",
                               "avg_track_temp", "avg_air_temp", "baseline"), codes, unseen=0)


def _forecast(lm, sc: DataFrame, pace_offset: float = 0.0) -> DataFrame:
    b = F.col("baseline") - F.lit(pace_offset)
    arr = LM.forecast_expression(lm, b, F.col("start_lap"), F.col("total_laps"), F.col("avg_track_temp"),
                                 F.col("avg_air_temp"), F.col("compound_code"), F.col("driver_code"),
                                 F.col("race_code"))
    return sc.withColumn("_b", b).withColumn("_times", arr)


def forecast_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lap-by-lap forecast of every observed stint, each prediction fed into the next window."""
    lm, _, codes, _, _, _ = fitted_lap_model(spark, data_dir)
    f = _forecast(lm, _stint_scenarios(spark, data_dir, codes))
    e = f.select("session_key", "driver", "stint", "start_lap", F.posexplode("_times").alias("pos", "t"))
    return e.select(
        "session_key", "driver", "stint", (F.col("pos") + 1).cast("int").alias("step"),
        (F.col("start_lap") + F.col("pos")).cast("int").alias("lap_number"),
        (F.col("pos") + 1).cast("int").alias("tyre_age"),
        F.round("t", 3).alias("predicted_time"),
    )


def stint_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of the stint forecasts against the laps really driven, by forecast step; positive when too slow."""
    driven = common.processed(spark, data_dir).select("session_key", "driver", "stint", "lap_number", "lap_seconds")
    compared = forecast_stints(spark, data_dir).join(driven, ["session_key", "driver", "stint", "lap_number"])
    error = F.col("predicted_time") - F.col("lap_seconds")
    return compared.groupBy("step").agg(F.count("*").alias("n_laps"), F.avg(error).alias("mean_error"), F.avg(F.abs(error)).alias("mean_abs_error"),
                                        F.max(F.abs(error)).alias("worst_error"))


def lap_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous-lap guess, the linear model and boosted trees on single laps and on whole stint forecasts.

    The model with the lowest validation error is saved as ``models/lap_time_choice``.
    """
    lm, split, codes, _, linear_path, _ = fitted_lap_model(spark, data_dir)
    split = split.checkpoint()
    trees = LT.fit(split, lm)
    store = Store.for_data(spark, data_dir)
    path = store.path("models", "lap_time_trees", uuid.uuid4().hex[:12])
    trees.save(path)
    held = split.where("split <> 'train'")
    guesses = {"previous_lap": held.withColumn("predicted", F.col("prev_in_race")), "linear": lm.predict(held), "trees": LT.predict(trees, lm, held)}
    wrong = lambda predicted, actual: F.abs(F.col(predicted) - F.col(actual))
    errors = {name: dict(rows.groupBy("split").agg(F.avg(wrong("predicted", "target"))).collect()) for name, rows in guesses.items()}

    stints = _stint_scenarios(spark, data_dir, codes).checkpoint()
    forecasts = {"previous_lap": stints.withColumn("_times", F.array_repeat("baseline", F.col("total_laps"))), "linear": _forecast(lm, stints),
                 "trees": LT.forecast(LT.Forest.load(spark, path, trees), lm, stints)}
    driven = common.processed(spark, data_dir).select("session_key", "driver", "stint", "lap_number", "lap_seconds").checkpoint()
    steps = reduce(DataFrame.unionByName, (
        f.select(F.lit(name).alias("model"), "session_key", "driver", "stint", "start_lap", F.posexplode("_times").alias("pos", "t")) for name, f in forecasts.items()))
    steps = steps.withColumns({"lap_number": (F.col("start_lap") + F.col("pos")).cast("int"), "t": F.round("t", 3)})
    whole = {r[0]: r[1:] for r in steps.join(driven, ["session_key", "driver", "stint", "lap_number"]).groupBy("model").agg(
        F.count("*"), F.avg(wrong("t", "lap_seconds"))).collect()}
    best = min(errors, key=lambda m: errors[m].get("validation", float("inf")))
    saved = {"previous_lap": None, "linear": linear_path, "trees": path}
    store.write_table(spark.createDataFrame([(best, saved[best])], "model string, artifact_path string"), "models/lap_time_choice")
    return spark.createDataFrame(
        [(m, errors[m].get("validation"), errors[m].get("test"), *whole.get(m, (0, None)), m == best) for m in errors],
        "model string, validation_mae double, test_mae double, forecast_laps long, forecast_mae double, chosen boolean")


def forecast_summary(forecast: DataFrame) -> DataFrame:
    """Per forecast row: mean degradation (last - first) / length and loss against the baseline."""
    r = F.transform(F.col("_times"), lambda t: F.round(t, 3))
    n = F.size("_times")
    return forecast.withColumn("_r", r).withColumns({
        "mean_degradation": F.when(n > 0, (F.try_element_at("_r", F.lit(-1)) - F.try_element_at("_r", F.lit(1))) / n),
        "time_loss": F.aggregate("_r", F.lit(0.0), lambda s, x: s + x) - F.col("_b") * n,
    })


def forecast_stint_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean degradation and time loss of every stint forecast."""
    lm, _, codes, _, _, _ = fitted_lap_model(spark, data_dir)
    s = forecast_summary(_forecast(lm, _stint_scenarios(spark, data_dir, codes)))
    return s.select("session_key", "driver", "stint", "total_laps", "baseline", "mean_degradation", "time_loss")


def _cliff(times: str, threshold: float = 0.5):
    """First step (1-based) slower than the one before by more than ``threshold``."""
    idx = F.filter(F.sequence(F.lit(2), F.greatest(F.size(times), F.lit(2))),
                   lambda i: (F.try_element_at(times, i) - F.try_element_at(times, i - 1)) > threshold)
    return F.get(idx, 0)


def compare_forecasts(spark: SparkSession, data_dir: str, faster_by: float = 0.3) -> DataFrame:
    """Each stint forecast at its own pace and ``faster_by`` seconds quicker, compared."""
    lm, _, codes, _, _, _ = fitted_lap_model(spark, data_dir)
    sc = _stint_scenarios(spark, data_dir, codes)
    base = forecast_summary(_forecast(lm, sc)).select(
        "session_key", "driver", "stint", "start_lap", "total_laps", "baseline",
        F.col("_r").alias("base_times"), F.col("mean_degradation").alias("base_degradation"),
        F.col("time_loss").alias("base_loss"))
    fast = forecast_summary(_forecast(lm, sc, faster_by)).select(
        "session_key", "driver", "stint", F.col("_r").alias("fast_times"),
        F.col("mean_degradation").alias("fast_degradation"), F.col("time_loss").alias("fast_loss"))
    j = base.join(fast, ["session_key", "driver", "stint"])
    lap_delta = F.aggregate(F.arrays_zip("fast_times", "base_times"), F.lit(0.0),
                            lambda s, z: s + z["fast_times"] - z["base_times"])
    base_cliff, fast_cliff = _cliff("base_times"), _cliff("fast_times")
    rel = F.when(F.col("base_degradation") != 0, F.col("fast_degradation") / F.col("base_degradation"))
    return j.select(
        "session_key", "driver", "stint", "total_laps", "baseline",
        (F.col("start_lap") + base_cliff - 1).cast("int").alias("base_cliff_lap"),
        (F.col("start_lap") + fast_cliff - 1).cast("int").alias("fast_cliff_lap"),
        "base_loss", "fast_loss", (F.col("fast_loss") - F.col("base_loss")).alias("total_delta"),
        lap_delta.alias("summed_lap_delta"),
        "base_degradation", "fast_degradation", rel.alias("relative_degradation"),
        F.when(F.col("fast_degradation") > F.col("base_degradation"), "faster pace costs tyre life")
        .otherwise("faster pace holds up").alias("verdict"),
    )


# whole training job ------------------------------------------------------------------------------

def training_run(spark: SparkSession, data_dir: str, model: str = "pit_stop_classifier",
                 experiment: str = "default") -> DataFrame:
    """Process new sessions, then train on the stored ones, evaluate, save and register one run, a new one with every call.

    Returns the new registry row.
    """
    train = {"pit_stop_classifier": fitted_pit_classifier, "lap_time_regressor": fitted_lap_model}
    if model not in train:
        raise ValueError(f"unknown model {model!r}")
    return train[model](spark, data_dir, experiment, again=True, sessions=process(spark, data_dir))[-1]


# request answers ---------------------------------------------------------------------------------

def pit_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model pit probability, tyre threshold and call for every valid pit request."""
    return _answered_requests(spark, data_dir).drop("forecast_times")


def _answered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pit_recommendations`` with the forecast lap times behind each answer."""
    from lapwise.operators import requests as Q
    from lapwise.plans.requests import pit_requests

    store = Store.for_data(spark, data_dir)
    checked = Q.validate_pit_requests(pit_requests(spark, data_dir))
    store.write_quarantine("pit_requests", checked.where(~F.col("valid")))
    req = checked.where(F.col("valid"))
    processed = common.processed(spark, data_dir)
    recent = Q.recent_laps(req, processed)
    has_laps = processed.select("session_key", "driver").distinct()
    req = req.join(has_laps, ["session_key", "driver"], "left_semi")
    lm, _, codes, _, _, _ = fitted_lap_model(spark, data_dir)
    pos = Q.request_positions(req)
    # merged: a row holds up to a race of lap times, too much to broadcast the requests even where they compress well
    r = req.join(recent.hint("merge"), "request_id").join(pos.hint("merge"), "request_id")
    r = r.withColumn("race", _event_tag()).withColumn("compound", F.col("current_compound"))
    r = FE.encode(r, codes, unseen=0)
    n = F.col("n_laps")
    f_laps = F.when(n >= 10, F.least(F.lit(20), F.col("total_laps") - F.col("current_lap"))).otherwise(0)
    r = r.withColumn("forecast_laps", f_laps.cast("int"))
    last = F.try_element_at("recent_lap_times", F.lit(-1))
    times = LM.forecast_expression(lm, last, F.col("current_lap"), F.greatest("forecast_laps", F.lit(0)), F.col("track_temp"),
                                   F.col("air_temp"), F.col("compound_code"), F.col("driver_code"), F.col("race_code"))
    rt = F.transform(times, lambda t: F.round(t, 3))
    fdeg = F.when(F.col("forecast_laps") > 0, (F.try_element_at(rt, F.lit(-1)) - F.try_element_at(rt, F.lit(1))) / F.col("forecast_laps"))
    manual = F.when(n >= 5, (last - F.try_element_at("recent_lap_times", F.lit(-5))) / 5)
    deg = F.when(F.coalesce(fdeg, F.lit(0.0)) != 0, fdeg).otherwise(F.coalesce(manual, F.lit(0.0)))
    r = r.withColumns({"degradation": deg, "forecast_times": rt})
    feats = r.select(
        "request_id", "degradation", "position", "forecast_laps", "forecast_times",
        F.col("tire_age"), F.col("current_compound").alias("tire_compound"), F.col("current_lap").alias("lap_number"),
        (F.col("current_lap") / F.col("total_laps")).alias("race_progress"),
        "track_temp", "air_temp", F.col("degradation").alias("degradation_rate"),
        F.coalesce(last, F.lit(90.0)).alias("lap_time"),
    )
    model = fitted_pit_classifier(spark, data_dir)[0]
    scored = PC.pit_probability(model, feats, keep_unseen=True)
    thr = pit_threshold(F.col("tire_compound"), F.col("tire_age"), F.col("degradation"))
    return scored.select(
        "request_id", "degradation", "position", "pit_probability", thr.alias("threshold"),
        (F.col("pit_probability") >= thr).alias("should_pit"), "forecast_laps", "forecast_times",
    )


def strategy_briefs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One brief per valid pit request: stint history, pit windows, recent laps, forecast and pit score.

    ``brief`` is a JSON document for the advice service; the facts stay
    available as typed columns beside it.
    """
    from lapwise.plans.requests import valid_pit_requests

    processed = common.processed(spark, data_dir)
    deg = S.stint_degradation(processed)
    windows = S.pit_windows(deg)
    stints = deg.groupBy("session_key", "driver").agg(
        F.array_sort(F.collect_list(F.struct("stint", "compound", "total_laps", "degradation_per_lap", "slope",
                                             "start_lap", "end_lap"))).alias("stint_history"))
    win = windows.groupBy("session_key").agg(
        F.array_sort(F.collect_list(F.struct("compound", "window_start", "window_end"))).alias("pit_windows"))
    rec = _answered_requests(spark, data_dir)
    from lapwise.operators import requests as Q
    req = valid_pit_requests(spark, data_dir)
    recent = Q.recent_laps(req, processed)
    b = req.join(rec.hint("merge"), "request_id").join(recent.hint("merge"), "request_id").join(stints, ["session_key", "driver"], "left") \
        .join(win, "session_key", "left")
    b = b.withColumn("stint_history", F.coalesce("stint_history", F.array())) \
        .withColumn("pit_windows", F.coalesce("pit_windows", F.array()))
    brief = F.to_json(F.struct(
        "driver", "current_lap", "total_laps", "current_compound", "tire_age", "track_temp", "air_temp", "position",
        "stint_history", "pit_windows", "recent_lap_times", "forecast_times", "degradation", "pit_probability",
        "threshold", "should_pit",
    ))
    return b.select("request_id", "session_key", "driver", "current_lap", "stint_history", "pit_windows",
                    "recent_lap_times", "forecast_laps", "forecast_times", "degradation", "pit_probability", "threshold", "should_pit",
                    brief.alias("brief"))


def heuristic_test_auc(spark: SparkSession, data_dir: str) -> float:
    """ROC-AUC of the tyre-age heuristic on the classifier's test rows (a quality floor)."""
    split = fitted_pit_classifier(spark, data_dir)[1]
    d = split.where(F.col("split") == "test").withColumn(
        "score", heuristic_pit_probability(F.col("tire_compound"), F.col("tire_age")))
    c = M.roc_pr_curves(d, "score", "should_pit").where(F.col("curve") == "roc").first()
    return float(c["area"]) if c else float("nan")
