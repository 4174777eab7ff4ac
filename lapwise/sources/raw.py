"""Raw lap and weather exports -> typed laps and typed weather.

The exporter writes one folder per session (``raw/<session_key>/...``), with
durations as text and counters as doubles.  Typing turns them into integer
milliseconds and integers, derives ``session_key`` from the path and removes
exported-twice rows.

Partitioning: typed laps and weather are hash-partitioned by ``session_key``
once, here.  Every later lap-level step groups or windows by keys that start
with ``session_key`` (driver, stint, lap number, nearest weather), so that one
exchange serves the whole lap pipeline.  A session is bounded by the sport
(at most a few thousand laps), so no session partition can grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise import schemas
from lapwise.functions.durations import clock_ms, lap_ms
from lapwise.functions.keys import key_from_path


def typed_laps(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed laps: one row per (session_key, driver, lap_number).

    ``valid`` is false when the compound is not a known tyre or a non-empty lap
    time does not parse; such rows stay in the output and are flagged only.
    """
    lt = F.col("lap_time")
    bad_time = lt.isNotNull() & (lt != "") & lap_ms(lt).isNull()
    valid = F.col("compound").isin(*schemas.COMPOUNDS) & ~bad_time
    typed = raw.select(
        key_from_path("source_file").alias("session_key"),
        F.col("driver"),
        F.col("lap_number").cast("int").alias("lap_number"),
        clock_ms("time").alias("time_ms"),
        lap_ms(lt).alias("lap_ms"),
        F.col("stint").cast("int").alias("stint"),
        F.col("tyre_life").cast("int").alias("tyre_life"),
        F.col("compound"),
        F.col("track_status"),
        F.col("is_personal_best"),
        F.col("is_accurate"),
        clock_ms("pit_in_time").alias("pit_in_ms"),
        clock_ms("pit_out_time").alias("pit_out_ms"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
    )
    if dedupe:
        typed = typed.repartition("session_key").dropDuplicates(["session_key", "driver", "lap_number"])
    return typed.select(*schemas.TYPED_LAP_COLUMNS)


def typed_weather(raw: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed weather readings: session_key and time_ms from the export, repeats once."""
    w = raw.select(
        key_from_path("source_file").alias("session_key"),
        clock_ms("time").alias("time_ms"),
        "air_temp", "track_temp", "humidity", "pressure", "rainfall", "wind_direction", "wind_speed",
    )
    if dedupe:
        w = w.repartition("session_key").dropDuplicates(["session_key", "time_ms"])
    return w


def read_lap_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exporter CSV files (``raw/<session>/lap_times.csv``) with the declared schema.

    ``source_file`` is the path each row came from, so ``typed_laps`` derives
    the session from it exactly as for Parquet exports.
    """
    from pyspark.sql import types as T

    fields = [f for f in schemas.RAW_LAPS.fields if f.name != "source_file"]
    csv_schema = T.StructType([T.StructField(h, f.dataType) for h, f in zip(schemas.CSV_LAP_HEADERS, fields)])
    df = spark.read.schema(csv_schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        *[F.col(h).alias(f.name) for h, f in zip(schemas.CSV_LAP_HEADERS, fields)],
    )


def read_weather_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read exporter weather CSV files with the declared schema."""
    from pyspark.sql import types as T

    fields = [f for f in schemas.RAW_WEATHER.fields if f.name != "source_file"]
    csv_schema = T.StructType([T.StructField(h, f.dataType) for h, f in zip(schemas.CSV_WEATHER_HEADERS, fields)])
    df = spark.read.schema(csv_schema).option("header", True).csv(path)
    return df.select(
        F.col("_metadata.file_path").alias("source_file"),
        *[F.col(h).alias(f.name) for h, f in zip(schemas.CSV_WEATHER_HEADERS, fields)],
    )
