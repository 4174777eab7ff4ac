"""Live race jobs on Structured Streaming.

Lap export files arrive in a landing folder in any order and batch size.
Every job reads them with the declared raw schema (no inference), applies the
same column expressions as the batch jobs, and writes through ``foreachBatch``.
The typed laps have a folder for each session; all other tables spread their
sessions over a fixed number of folders (column ``bucket``), so that neither
files nor the driver's work grow with the number of sessions:

* a micro-batch is merged with the stored rows of the folders it touches,
  de-duplicated on the row key, pinned with a reliable checkpoint and written
  back with dynamic partition overwrite, so replaying a batch after a restart
  gives the same table (exactly-once by idempotent writes);
* late and repeated rows converge to what the batch job computes on all input,
  because affected folders are recomputed from their stored rows;
* progress lives in the stream checkpoint, so a restart resumes where the last
  committed batch ended.

``start_driver_state`` keeps the state of each session's drivers with
``applyInPandasWithState`` (at most the laps of the last six lap numbers per
driver) and expires drivers that stay idle past a processing-time timeout.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from lapwise import schemas
from lapwise.functions.rules import heuristic_cliff_lap, heuristic_pit_probability, pit_threshold
from lapwise.operators import laps as L
from lapwise.operators.asof import nearest_join
from lapwise.operators.races import leaderboard, retirements
from lapwise.sources.raw import typed_laps
from lapwise.streaming import state as state_fn

LAP_KEY = ["session_key", "driver", "lap_number"]
#: folders of a live table, whatever the number of its sessions
BUCKETS = 32
LIVE_LAP_COLUMNS = ["session_key", "driver", "lap_number", "time_ms", "lap_ms", "stint", "tyre_life", "compound",
                    "is_accurate", "pit_in_ms", "valid"]


def raw_lap_stream(spark: SparkSession, landing: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw lap rows of the files arriving in ``landing`` (declared schema).

    Each micro-batch rewrites the stored folders that it touches, so a backlog of many files should be read many at a time.
    """
    return (
        spark.readStream.schema(schemas.RAW_LAPS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )


def typed_lap_stream(raw: DataFrame) -> DataFrame:
    """Typed laps of a raw lap stream (de-duplication happens at the sink)."""
    return typed_laps(raw, dedupe=False)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _bucketed(rows: DataFrame) -> DataFrame:
    """The rows of known sessions with the number of the folder that holds their session."""
    return rows.where(F.col("session_key").isNotNull()).withColumn("bucket", F.pmod(F.xxhash64("session_key"), F.lit(BUCKETS)).cast("int"))


def read_buckets(spark: SparkSession, sink: str, buckets: list[int]) -> DataFrame:
    """The rows of some folders of a table that ``merge_sessions`` keeps."""
    return spark.read.parquet(sink).where(F.col("bucket").isin(buckets)).drop("bucket")


def write_buckets(rows: DataFrame, sink: str) -> None:
    """Replace the folders of ``sink`` that the rows fall into; a folder gets one file."""
    (_bucketed(rows).repartition(BUCKETS, "bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(sink))


def _merged(old: DataFrame | None, batch: DataFrame, key: list[str], highest: str | None) -> DataFrame:
    """Stored and new rows, clustered by session and pinned; of rows equal in ``key`` one."""
    new = batch.withColumn("_new", F.lit(1))
    if old is not None:
        new = old.withColumn("_new", F.lit(0)).select(*new.columns).unionByName(new)
    new = new.repartition("session_key")
    if highest:
        w = Window.partitionBy(*key).orderBy(F.col(highest).desc(), F.col("_new").desc())
        new = new.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).drop("_rk")
    else:
        new = new.dropDuplicates(key)
    return new.drop("_new").checkpoint(eager=True)


def merge_sessions(batch: DataFrame, sink: str, key: list[str], highest: str | None = None) -> list[int]:
    """Merge ``batch`` into the table at ``sink``; return the folders touched, at most ``BUCKETS`` numbers.

    Rows equal in ``key`` count once: with ``highest``, the one with the highest value of that column, and of equal ones
    that of the batch.  Rows without a session are left out.
    """
    spark = batch.sparkSession
    rows = _bucketed(batch)
    buckets = [r[0] for r in rows.select("bucket").distinct().collect()]
    if buckets:
        old = read_buckets(spark, sink, buckets) if _exists(spark, sink) else None
        write_buckets(_merged(old, rows.drop("bucket"), key, highest), sink)
    return buckets


def merge_session_folders(batch: DataFrame, sink: str, key: list[str]) -> None:
    """Merge ``batch`` into a table with a folder, and in it one file, for each session; the list of sessions stays on the executors."""
    spark = batch.sparkSession
    rows = batch.where(F.col("session_key").isNotNull())
    if rows.isEmpty():
        return
    old = None
    if _exists(spark, sink):
        old = spark.read.schema(rows.schema).parquet(sink).join(rows.select("session_key").distinct(), "session_key", "left_semi")
    (_merged(old, rows, key, None).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("session_key").parquet(sink))


def start_lap_ingest(stream: DataFrame, sink: str, quarantine: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """Continuously type arriving laps into ``sink``; invalid rows also go to ``quarantine``."""
    typed = typed_lap_stream(stream).select(*LIVE_LAP_COLUMNS)

    def write(batch: DataFrame, batch_id: int):
        batch.persist()
        merge_session_folders(batch, sink, LAP_KEY)
        merge_session_folders(batch.where(~F.col("valid")), quarantine, LAP_KEY)
        batch.unpersist()

    w = typed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def heuristic_columns(laps: DataFrame) -> DataFrame:
    """Rule-of-thumb cliff lap, pit probability and recommended pit lap per lap."""
    comp, age, lap = F.col("compound"), F.col("tyre_life"), F.col("lap_number")
    cliff = heuristic_cliff_lap(comp, age, lap)
    return laps.select(
        "session_key", "driver", "lap_number",
        cliff.cast("int").alias("predicted_cliff_lap"),
        heuristic_pit_probability(comp, age).alias("pit_probability"),
        (cliff - 2).cast("int").alias("recommended_pit_lap"),
    )


def start_heuristics(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Attach the rule-of-thumb tyre calls to every kept lap as laps stream in."""
    kept = L.plausible_laps(typed_lap_stream(stream))
    calls = heuristic_columns(kept)

    def write(batch: DataFrame, batch_id: int):
        batch.persist()
        merge_sessions(batch, sink, LAP_KEY)
        batch.unpersist()

    w = calls.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# driver state ------------------------------------------------------------------------------------

STATE_OUT = T.StructType([
    T.StructField("session_key", T.StringType()), T.StructField("driver", T.StringType()),
    T.StructField("lap_number", T.IntegerType()), T.StructField("compound", T.StringType()),
    T.StructField("tyre_life", T.IntegerType()), T.StructField("lap_seconds", T.DoubleType()),
    T.StructField("time_ms", T.LongType()), T.StructField("degradation", T.DoubleType()),
])
STATE_SCHEMA = state_fn.STATE_SCHEMA
WINDOW_LAPS = state_fn.WINDOW_LAPS


def driver_state_stream(stream: DataFrame) -> DataFrame:
    """Per (session, driver) state rows, updated as kept laps arrive."""
    kept = L.plausible_laps(typed_lap_stream(stream)).select(
        "session_key", "driver", "lap_number", "lap_seconds", "compound", "tyre_life", "time_ms"
    )
    return kept.groupBy("session_key").applyInPandasWithState(
        state_fn.update_driver_state, STATE_OUT, STATE_SCHEMA, "update", GroupStateTimeout.ProcessingTimeTimeout
    )


def start_driver_state(stream: DataFrame, weather: DataFrame, sink: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep each driver's live state (latest lap, tyre, nearest weather, recent degradation) in ``sink``."""
    rows = driver_state_stream(stream)

    def write(batch: DataFrame, batch_id: int):
        batch.persist()
        readings = weather.join(batch.select("session_key").distinct(), "session_key", "left_semi")
        with_w = nearest_join(batch, readings, ["session_key"], "time_ms", "time_ms", ["track_temp", "air_temp"])
        out = with_w.select("session_key", "driver", "lap_number", "compound", "tyre_life", "lap_seconds",
                            "track_temp", "air_temp", "degradation")
        # a late lap of an expired driver starts a new state, which must not replace the row of a later lap
        merge_sessions(out, sink, ["session_key", "driver"], highest="lap_number")
        batch.unpersist()

    w = rows.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    # every partition of the state writes files of its own in each batch, however few sessions it holds
    partitions = {"spark.sql.shuffle.partitions": str(BUCKETS)}
    if not available_now:
        return _start_with(stream.sparkSession, w.trigger(processingTime="10 seconds"), partitions)
    # A catch-up run ends once the input is consumed: without this, pending idle
    # timeouts keep scheduling empty batches.
    return _start_with(stream.sparkSession, w.trigger(availableNow=True), {**partitions, "spark.sql.streaming.noDataMicroBatches.enabled": "false"})


def _start_with(spark: SparkSession, writer: DataStreamWriter, settings: dict[str, str]) -> StreamingQuery:
    """Start a query with some settings of its own: it copies the session's when it starts, so they are restored right after."""
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


# tables derived from all laps of a session --------------------------------------------------------

def start_derived(stream: DataFrame, derive: Callable[[DataFrame], DataFrame], laps_sink: str, sink: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Keep ``derive(laps)`` in ``sink``: each batch stores its laps and derives the folders anew that it touched.

    The result depends on the stored laps alone, not on when or in which batches they came.
    """
    typed = typed_lap_stream(stream).select(*LIVE_LAP_COLUMNS)

    def write(batch: DataFrame, batch_id: int):
        batch.persist()
        if buckets := merge_sessions(batch, laps_sink, LAP_KEY):
            write_buckets(derive(read_buckets(batch.sparkSession, laps_sink, buckets)), sink)
        batch.unpersist()

    w = typed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def start_leaderboard(stream: DataFrame, laps_sink: str, board_sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the race order in ``board_sink`` as laps stream in."""
    return start_derived(stream, leaderboard, laps_sink, board_sink, checkpoint, available_now)


def start_retirements(stream: DataFrame, laps_sink: str, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep in ``sink`` which cars have stopped on track, by the session clock of the laps that have arrived.

    A stop shows while the race still runs, and a further lap, even a late one, takes it back.
    """
    return start_derived(stream, retirements, laps_sink, sink, checkpoint, available_now)


# pit scores --------------------------------------------------------------------------------------

def live_pit_features(laps: DataFrame, medians: DataFrame, every: int = 3) -> DataFrame:
    """Pit features of every ``every``-th dry kept lap from the stored live laps of some sessions."""
    kept = L.plausible_laps(laps)
    t = F.col("lap_seconds")
    rng = Window.partitionBy("session_key", "driver").orderBy("lap_number").rangeBetween(-WINDOW_LAPS, 0)
    n = F.count(t).over(rng)
    deg = F.when(n >= 2, (F.last(t).over(rng) - F.first(t).over(rng)) / n).otherwise(0.0)
    kept = kept.withColumn("degradation", deg).withColumn(
        "race_progress", F.col("lap_number") / F.max("lap_number").over(Window.partitionBy("session_key"))
    )
    d = L.dry(kept)
    d = d.withColumn("position", F.row_number().over(
        Window.partitionBy("session_key", "lap_number").orderBy("lap_seconds", "driver")))
    d = d.where(F.col("lap_number") % every == 0).join(medians, "session_key", "left")
    return d.select(
        "session_key", "driver", "lap_number", "degradation",
        F.col("tyre_life").alias("tire_age"), F.col("compound").alias("tire_compound"), "race_progress", "position",
        F.coalesce("track_temp", F.lit(30.0)).alias("track_temp"), F.coalesce("air_temp", F.lit(25.0)).alias("air_temp"),
        F.col("degradation").alias("degradation_rate"), F.col("lap_seconds").alias("lap_time"),
    )


def start_pit_scores(stream: DataFrame, medians: DataFrame, model, laps_sink: str, scores_sink: str,
                     checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Every third lap of each driver, refresh the model's pit probability and call.

    Each micro-batch stores its laps, then rescores the folders it touched
    from all their stored laps, so late laps and a growing race length are
    reflected in the written scores.
    """
    from lapwise.models.pit_classifier import pit_probability

    typed = typed_lap_stream(stream).select(*LIVE_LAP_COLUMNS)

    def write(batch: DataFrame, batch_id: int):
        spark = batch.sparkSession
        batch.persist()
        buckets = merge_sessions(batch, laps_sink, LAP_KEY)
        batch.unpersist()
        if not buckets:
            return
        laps = read_buckets(spark, laps_sink, buckets)
        feats = live_pit_features(laps, medians)
        scored = pit_probability(model, feats, keep_unseen=True)
        thr = pit_threshold(F.col("tire_compound"), F.col("tire_age"), F.col("degradation"))
        out = scored.select("session_key", "driver", "lap_number", "degradation", "pit_probability",
                            thr.alias("threshold"), (F.col("pit_probability") >= thr).alias("should_pit"))
        write_buckets(out, scores_sink)

    w = typed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()
