"""Model-quality metrics, histograms, curves and data profiles as aggregates.

Every metric is one grouped aggregate over (label, prediction) or (actual,
predicted) columns; quantiles and curves use the distributed ranks of
``lapwise.operators.splits``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.operators.splits import exact_quantiles, running_sums


def _div(a, b):
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def _group_keys(df: DataFrame, by: Sequence[str]):
    """Group keys, with a constant key standing in for a whole-table group."""
    by = list(by)
    if by:
        return df, by
    return df.withColumn("_all", F.lit(0)), ["_all"]


def regression_metrics(df: DataFrame, by: Sequence[str], actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, MAE, MSE, RMSE, R squared, MAPE and median and 90th-percentile absolute error."""
    df, by = _group_keys(df, by)
    e = F.col(predicted) - F.col(actual)
    d = df.withColumn("_e", e).withColumn("_ae", F.abs(e))
    base = d.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("_ae").alias("mae"),
        F.avg(F.col("_e") * F.col("_e")).alias("mse"),
        F.sum(F.col("_e") * F.col("_e")).alias("_sse"),
        (F.var_pop(actual) * F.count(actual)).alias("_sst"),
        F.avg(F.col("_ae") / F.abs(F.col(actual)) * 100).alias("mape"),
    )
    q = exact_quantiles(d, by, "_ae", {"median_ae": 0.5, "p90_ae": 0.9})
    out = base.join(q, by, "left")
    keep = [c for c in by if c != "_all"]
    return out.select(
        *keep, "n", "mae", "mse", F.sqrt("mse").alias("rmse"),
        F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst")).alias("r2"),
        "mape", "median_ae", "p90_ae",
    )


def prediction_errors(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Signed (predicted - actual), absolute and percentage error per row."""
    e = F.col(predicted) - F.col(actual)
    return df.withColumn("error", e).withColumn("abs_error", F.abs(e)).withColumn(
        "pct_error", F.abs(e) / F.abs(F.col(actual)) * 100
    )


def equal_width_histogram(df: DataFrame, by: Sequence[str], value: str, bins) -> DataFrame:
    """Equal-width bins of ``value`` per group, empty bins included with count 0.

    ``bins`` is an int or a Column (per-group bin count).  The range is the
    group's min and max (``[v - 0.5, v + 0.5]`` when they are equal); bin i
    covers [lo + (i-1)w, lo + iw) and the maximum falls in the last bin.
    """
    df, by = _group_keys(df, by)
    k = F.lit(bins) if isinstance(bins, int) else bins
    d = df.where(F.col(value).isNotNull()).withColumn("_k", k)
    rng = d.groupBy(*by).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"), F.first("_k").alias("_k"))
    rng = rng.select(
        *by, "_k",
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.col("_k"))
    # one row per group; groups are a few splits and features, so values need no shuffle on those hot keys
    j = d.drop("_k").join(F.broadcast(rng), by)
    b = F.least(F.floor((F.col(value) - F.col("_lo")) / F.col("_w")).cast("int") + 1, F.col("_k").cast("int"))
    counts = j.groupBy(*by, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = rng.select(*by, "_lo", "_w", F.explode(F.sequence(F.lit(1), F.col("_k").cast("int"))).alias("bin"))
    out = grid.join(counts, [*by, "bin"], "left")
    return out.select(
        *[c for c in by if c != "_all"], "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_start"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_end"),
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
    )


def classification_metrics(df: DataFrame, label: str = "actual", prediction: str = "predicted") -> DataFrame:
    """Accuracy, confusion counts, binary and support-weighted precision, recall and F1 (0/0 = 0)."""
    y, p = F.col(label), F.col(prediction)
    c = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    tp, fp, tn, fn, n = (F.col(x) for x in ("tp", "fp", "tn", "fn", "n"))
    p1, r1 = _div(tp, tp + fp), _div(tp, tp + fn)
    p0, r0 = _div(tn, tn + fn), _div(tn, tn + fp)
    f1_1 = _div(2 * p1 * r1, p1 + r1)
    f1_0 = _div(2 * p0 * r0, p0 + r0)
    s1, s0 = tp + fn, tn + fp
    return c.select(
        "n", "tp", "fp", "tn", "fn",
        _div(tp + tn, n).alias("accuracy"),
        p1.alias("precision"), r1.alias("recall"), f1_1.alias("f1"),
        _div(p1 * s1 + p0 * s0, n).alias("precision_weighted"),
        _div(r1 * s1 + r0 * s0, n).alias("recall_weighted"),
        _div(f1_1 * s1 + f1_0 * s0, n).alias("f1_weighted"),
    )


def class_report(df: DataFrame, by: Sequence[str], names: Sequence[str], label: str = "actual", prediction: str = "predicted") -> DataFrame:
    """Support, predicted rows, hits, precision, recall and F1 (0/0 = 0) of each class 0, 1, ... of ``names``."""
    y, p = F.col(label), F.col(prediction)
    counted = df.groupBy(*by).agg(F.array(*[F.struct(
        F.lit(k).alias("label"), F.lit(name).alias("class_name"), F.count_if(y == k).alias("support"),
        F.count_if(p == k).alias("predicted_rows"), F.count_if((y == k) & (p == k)).alias("hits")) for k, name in enumerate(names)]).alias("c"))
    rows = counted.select(*by, F.explode("c").alias("c")).select(*by, "c.*").withColumns({
        "precision": _div(F.col("hits"), F.col("predicted_rows")), "recall": _div(F.col("hits"), F.col("support"))})
    return rows.withColumn("f1", _div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))


def grouped_roc_auc(df: DataFrame, by: Sequence[str], score: str = "score", label: str = "label") -> DataFrame:
    """``roc_auc`` of each group: the trapezoid area, or null where a class is missing."""
    per = df.groupBy(*by, score).agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    below = F.sum("neg").over(Window.partitionBy(*by).orderBy(score)) - F.col("neg")
    won = per.withColumn("won", F.col("pos") * (below + F.col("neg") / 2))
    return won.groupBy(*by).agg(F.try_divide(F.sum("won"), F.sum("pos") * F.sum("neg")).alias("roc_auc"))


def roc_pr_curves(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """ROC and precision-recall points per distinct score (descending) with trapezoid areas.

    Scores are first reduced to one row per distinct value (partial counts
    combine map-side).  Running totals over that table come from global ranks,
    and each point meets its predecessor through an equi-join on rank, so no
    step needs the whole curve in one task.
    """
    spark = df.sparkSession
    schema = "curve string, threshold double, x double, y double, area double"
    per = df.groupBy(F.col(score).cast("double").alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg")
    ).withColumn("one", F.lit(1))
    # class totals and curve areas are single numbers; they come to the driver as final metrics do
    totals = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    n_pos, n_neg = int(totals["P"] or 0), int(totals["N"] or 0)
    if n_pos == 0 or n_neg == 0:
        return spark.createDataFrame([], schema)
    cum = running_sums(per, [F.col("threshold").desc()], ["pos", "neg", "one"])
    pts = cum.select(
        F.col("cum_one").alias("rank"), "threshold",
        (F.col("cum_neg") / F.lit(n_neg)).alias("fpr"),
        (F.col("cum_pos") / F.lit(n_pos)).alias("tpr"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("prec"),
    )
    prev = pts.select((F.col("rank") + 1).alias("rank"), F.col("fpr").alias("p_fpr"), F.col("tpr").alias("p_tpr"),
                      F.col("prec").alias("p_prec"))
    seg = pts.join(prev, "rank", "left")
    # PR stops at the first threshold (highest score) where recall reaches 1
    stop = pts.where(F.col("tpr") >= 1.0).agg(F.max("threshold")).first()[0]
    on_pr = F.col("threshold") >= F.lit(stop)
    roc_seg = (F.col("fpr") - F.coalesce("p_fpr", F.lit(0.0))) * (F.col("tpr") + F.coalesce("p_tpr", F.lit(0.0))) / 2
    pr_seg = (F.col("tpr") - F.coalesce("p_tpr", F.lit(0.0))) * (F.col("prec") + F.coalesce("p_prec", F.lit(1.0))) / 2
    areas = seg.agg(F.sum(roc_seg).alias("roc"), F.sum(F.when(on_pr, pr_seg)).alias("pr")).first()
    roc_area, pr_area = float(areas["roc"] or 0.0), float(areas["pr"] or 0.0)
    roc = pts.select(F.lit("roc").alias("curve"), "threshold", F.col("fpr").alias("x"), F.col("tpr").alias("y"),
                     F.lit(roc_area).alias("area"))
    pr = pts.where(on_pr).select(F.lit("pr").alias("curve"), "threshold", F.col("tpr").alias("x"),
                                 F.col("prec").alias("y"), F.lit(pr_area).alias("area"))
    origins = spark.createDataFrame([("roc", None, 0.0, 0.0, roc_area), ("pr", None, 0.0, 1.0, pr_area)], schema)
    return origins.unionByName(roc).unionByName(pr)
