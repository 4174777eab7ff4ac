"""Boosted-tree pit-stop classifier on the pit feature table (MLlib).

Pipeline: compound codes by ``StringIndexer`` (alphabetical, so HARD 0,
MEDIUM 1, SOFT 2; rows with an unseen compound are skipped at scoring), a
``VectorAssembler`` of the nine features and a ``GBTClassifier``: 200 rounds,
depth 6, learning rate 0.1, row sampling 0.8, feature sampling 0.8 per node,
positives weighted by the negative/positive ratio, log loss, and a stop once the
loss on the validation split has not fallen for ten rounds.

Training rows never leave the executors; only the fitted trees and the final
metrics reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.functions.rules import pit_threshold
from lapwise.operators.splits import split_by_shares

FEATURES = ["tire_age", "tire_compound_code", "lap_number", "race_progress", "position", "track_temp", "air_temp",
            "degradation_rate", "lap_time"]
FEATURE_NAMES = ["tire_age", "tire_compound", "lap_number", "race_progress", "position", "track_temp", "air_temp",
                 "degradation_rate", "lap_time"]
KEY = ["race", "driver", "lap_number"]
#: train rows that are worth a task of their own, and those that one task takes at most
TASK_ROWS, MOST_TASK_ROWS = 10_000, 1_000_000


@dataclass
class PitClassifierParams:
    max_iter: int = 200
    max_depth: int = 6
    step_size: float = 0.1
    subsampling_rate: float = 0.8
    feature_subset: str = "0.8"
    patience: int = 10
    seed: int = 42


def pipeline(params: PitClassifierParams, weight_col: str | None = "weight", extra: tuple[str, ...] = ()) -> Pipeline:
    indexer = StringIndexer(inputCol="tire_compound", outputCol="tire_compound_code",
                            stringOrderType="alphabetAsc", handleInvalid="skip")
    assembler = VectorAssembler(inputCols=[*FEATURES, *extra], outputCol="features", handleInvalid="keep")
    kw = dict(
        labelCol="should_pit", featuresCol="features", maxIter=params.max_iter, maxDepth=params.max_depth,
        stepSize=params.step_size, subsamplingRate=params.subsampling_rate,
        featureSubsetStrategy=params.feature_subset, lossType="logistic", seed=params.seed,
    )
    if weight_col:
        kw["weightCol"] = weight_col
    return Pipeline(stages=[indexer, assembler, GBTClassifier(**kw)])


def split(features: DataFrame, seed: int = 42) -> DataFrame:
    """70/15/15 split stratified by label, seeded by the row key."""
    return split_by_shares(features, ["should_pit"], KEY, ["train", "validation", "test"], [0.70, 0.15, 0.15], seed)


def positive_weight(features: DataFrame) -> float:
    """Negatives per positive over the feature table (1.0 without positives)."""
    r = features.agg(F.count_if(F.col("should_pit") == 1).alias("p"), F.count_if(F.col("should_pit") == 0).alias("n")).first()
    return float(r["n"]) / r["p"] if r["p"] else 1.0


def fit(split_features: DataFrame, pos_weight: float, params: PitClassifierParams | None = None, extra: tuple[str, ...] = ()) -> PipelineModel:
    """Fit on the train rows up to the round after which the validation loss has not fallen for ``patience`` rounds.

    At most ``max_iter`` rounds.  On few rows, where the loss soon stops falling, the number of rounds tried doubles until
    it holds the stopping point; many rows get all rounds at once.  Trees after the best round are cut off.
    ``extra`` names further numeric features.
    """
    params = params or PitClassifierParams()
    rows = complete(split_features).withColumn("weight", F.when(F.col("should_pit") == 1, F.lit(pos_weight)).otherwise(F.lit(1.0)))
    train, validation = (rows.where(F.col("split") == s) for s in ("train", "validation"))
    tasks = fit_tasks(train.count(), rows.sparkSession.sparkContext.defaultParallelism)
    if tasks > 1:  # each round passes over the rows once for every level of its tree, and waits for the fullest partition
        train, validation = (d.repartition(tasks, *KEY).sortWithinPartitions(*KEY) for d in (train, validation))
    train, validation = train.cache(), validation.cache()
    tried = min(25, params.max_iter) if tasks == 1 else params.max_iter
    while True:
        model = pipeline(replace(params, max_iter=tried), extra=extra).fit(train)
        if validation.isEmpty():
            best, stopped = tried, False
        else:
            losses = model.stages[-1].evaluateEachIteration(PipelineModel(model.stages[:-1]).transform(validation))
            best, stopped = best_round(losses, params.patience)
        if stopped or tried == params.max_iter:
            break
        tried = min(2 * tried, params.max_iter)
    train.unpersist()
    validation.unpersist()
    return PipelineModel([*model.stages[:-1], first_rounds(model.stages[-1], best)]) if best < tried else model


def fit_tasks(rows: int, parallel: int) -> int:
    """How many partitions the train rows are dealt to: as many as can run at once, if each gets ``TASK_ROWS`` rows."""
    return max(1, min(parallel, rows // TASK_ROWS), rows // MOST_TASK_ROWS)


def first_rounds(model: GBTClassificationModel, rounds: int) -> GBTClassificationModel:
    """The model as it was after its first ``rounds`` rounds."""
    context = SparkContext.getOrCreate()
    ml, new_array = context._jvm.org.apache.spark.ml, context._gateway.new_array
    trees, weights = new_array(ml.regression.DecisionTreeRegressionModel, rounds), new_array(context._jvm.double, rounds)
    for i, (tree, weight) in enumerate(zip(model.trees[:rounds], model.treeWeights, strict=False)):
        trees[i], weights[i] = tree._java_obj, weight
    return model._copyValues(GBTClassificationModel(ml.classification.GBTClassificationModel(model.uid, trees, weights)))


def driver_codes(split_features: DataFrame, folds: int = 5, strength: float = 20.0) -> DataFrame:
    """(driver, fold, driver_rate): how often a driver is about to pit, from train rows alone.

    Fold k leaves out the driver's own train rows of that fold, so that no row's label is in its own feature; fold -1 has all
    of them.  ``strength`` rows of the average driver are added to each.
    """
    train = split_features.where("split = 'train'").select("driver", _fold(folds).alias("fold"), "should_pit")
    sums = train.groupBy("driver", "fold").agg(F.count("*").alias("n"), F.sum("should_pit").alias("pits"))
    every = train.agg(F.avg("should_pit").alias("mean"))
    total = sums.groupBy("driver").agg(F.sum("n").alias("all_n"), F.sum("pits").alias("all_pits"))
    without = sums.unionByName(total.select("driver", F.lit(-1).alias("fold"), F.lit(0).alias("n"), F.lit(0).alias("pits")))
    rate = (F.col("all_pits") - F.col("pits") + strength * F.col("mean")) / (F.col("all_n") - F.col("n") + strength)
    return without.join(total, "driver").join(F.broadcast(every)).select("driver", "fold", rate.alias("driver_rate"))


def with_driver_rate(split_features: DataFrame, codes: DataFrame, folds: int = 5) -> DataFrame:
    """The rows with the driver's rate; a driver without train rows gets the mean of the others."""
    unseen = codes.where("fold = -1").agg(F.coalesce(F.avg("driver_rate"), F.lit(0.0)).alias("_unseen"))
    fold = F.when(F.col("split") == "train", _fold(folds)).otherwise(-1)
    rows = split_features.withColumn("fold", fold.cast("int")).join(codes, ["driver", "fold"], "left").join(F.broadcast(unseen))
    return rows.withColumn("driver_rate", F.coalesce("driver_rate", "_unseen")).drop("fold", "_unseen")


def _fold(folds: int) -> F.Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(folds)).cast("int")


def best_round(losses: list[float], patience: int) -> tuple[int, bool]:
    """The number of rounds with the lowest loss before ``patience`` rounds without gain, and whether those came."""
    best = 0
    for i, loss in enumerate(losses):
        if loss < losses[best]:
            best = i
        elif i - best >= patience:
            return best + 1, True
    return best + 1, False


def complete(rows: DataFrame) -> DataFrame:
    """The rows that have every feature."""
    return rows.dropna(subset=[f for f in FEATURES if f != "tire_compound_code"])


def pit_probability(model: PipelineModel, df: DataFrame, keep_unseen: bool = False) -> DataFrame:
    """``pit_probability`` column from the model, null where a feature is.

    Rows whose compound the model has not seen are dropped, or with ``keep_unseen`` scored as none of the known compounds.
    """
    indexer, *others = model.stages
    if keep_unseen:
        indexer = indexer.copy().setHandleInvalid("keep")
    scored = PipelineModel([indexer, *others]).transform(df)
    known = reduce(and_, (F.col(f).isNotNull() for f in FEATURES))
    out = scored.withColumn("pit_probability", F.when(known, vector_to_array("probability")[1]))
    return out.drop("tire_compound_code", "features", "rawPrediction", "probability", "prediction")


def score_laps(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Pit and stay probability, compound/age threshold and the call per feature row."""
    s = pit_probability(model, features)
    thr = pit_threshold(F.col("tire_compound"), F.col("tire_age"), F.col("degradation_rate"))
    return s.select(
        *KEY,
        "pit_probability",
        (1 - F.col("pit_probability")).alias("stay_probability"),
        thr.alias("threshold"),
        (F.col("pit_probability") >= thr).alias("should_pit"),
        F.greatest(F.col("pit_probability"), 1 - F.col("pit_probability")).alias("confidence"),
    )


def importances(model: PipelineModel, spark) -> DataFrame:
    """(feature, importance, rank, top3) from the fitted trees."""
    gbt = model.stages[-1]
    imp = [float(x) for x in gbt.featureImportances.toArray()]
    imp += [0.0] * (len(FEATURE_NAMES) - len(imp))  # the vector may end at the last feature that a tree uses
    rows = sorted(zip(FEATURE_NAMES, imp), key=lambda r: (-r[1], r[0]))
    data = [(name, val, i + 1, i < 3) for i, (name, val) in enumerate(rows)]
    return spark.createDataFrame(data, "feature string, importance double, rank int, top3 boolean")


def compound_labels(model: PipelineModel) -> list[str]:
    """Compounds seen in training, in code order."""
    return list(model.stages[0].labelsArray[0])
