"""The model registry: an append-only table of model runs and their metrics.

Each run appends one row (model name, version, experiment, time, metrics and
artifact path); rows are never rewritten, so concurrent or repeated
registrations cannot lose history.  Metrics arrive as JSON text from older
writers, where values may be numbers, integers, text, lists or a bare ``NaN``
token; only floating-point numbers (written with a decimal point or exponent)
and ``NaN`` count as float metrics.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("experiment_name", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
        T.StructField("artifact_path", T.StringType()),
    ]
)

# a bare NaN value token (not inside a string); replaced by a marker string before parsing
_NAN_TOKEN = r"(?<=[:\[,]\s{0,16})NaN(?=\s*[,}\]])"
_NAN_MARK = "__lapwise_nan_token__"


def _kind(entry):
    return F.schema_of_variant(entry["value"])


def parse_runs(runs: DataFrame) -> DataFrame:
    """Registry rows with ``metrics_json`` parsed to a map of float metrics.

    Repeated registrations count once.  A body that is not a JSON object gives
    an empty map.
    """
    runs = runs.dropDuplicates(["model_name", "version"])
    text = F.regexp_replace(F.col("metrics_json"), _NAN_TOKEN, F.lit(f'"{_NAN_MARK}"'))
    v = F.try_parse_json(F.trim(text))
    obj = F.when(F.schema_of_variant(v).startswith("OBJECT"), v.cast("map<string,variant>"))
    entries = F.map_entries(F.coalesce(obj, F.create_map().cast("map<string,variant>")))
    floats = F.filter(
        entries,
        lambda e: _kind(e).startswith("DECIMAL") | (_kind(e) == "DOUBLE") | (_kind(e) == "FLOAT")
        | ((_kind(e) == "STRING") & (F.try_variant_get(e["value"], "$", "string") == F.lit(_NAN_MARK))),
    )
    as_double = F.transform(
        floats,
        lambda e: F.struct(
            e["key"].alias("key"),
            F.when(_kind(e) == "STRING", F.lit(float("nan"))).otherwise(F.try_variant_get(e["value"], "$", "double")).alias("value"),
        ),
    )
    return runs.withColumn("metrics", F.map_from_entries(as_double))


def float_metric_history(parsed: DataFrame, last_n: int = 10) -> DataFrame:
    """One row per float metric of the ``last_n`` latest runs over all models.

    Ties in registration time go to the larger model name, then version.
    """
    latest = parsed.orderBy(F.col("registered_at").desc(), F.col("model_name").desc(), F.col("version").desc()).limit(
        last_n
    )
    return latest.select(
        "model_name", "version", "experiment_name", "registered_at",
        F.explode("metrics").alias("metric", "value"),
    )


def append_run(spark: SparkSession, path: str, model_name: str, experiment_name: str,
               metrics: dict[str, float], artifact_path: str) -> DataFrame:
    """Append one run to the registry table at ``path`` and return its row.

    The version is ``v`` + (earlier runs of the model + 1).
    """
    try:
        earlier = spark.read.schema(REGISTRY_SCHEMA).parquet(path).where(F.col("model_name") == model_name).count()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        earlier = 0
    row = (
        model_name,
        f"v{earlier + 1}",
        experiment_name,
        datetime.now(timezone.utc).replace(tzinfo=None),
        {k: float(v) for k, v in metrics.items() if v is not None},
        artifact_path,
    )
    df = spark.createDataFrame([row], REGISTRY_SCHEMA)
    df.write.mode("append").parquet(path)
    return df
