"""Storage jobs: process new and corrected sessions, keep the catalog, drop and reload.

One run writes all outputs of its sessions (typed laps and weather, quarantine, stint files, processed laps, degradation and
pit windows) to partitions of its own and at the end appends the sessions' catalog entries in one file.  Readers take each
session from the run that its latest entry names.  A stop between any two writes so shows the old outputs or none, never a
mixture, and the next run processes the session again.

An entry also holds a fingerprint of the session's raw rows.  A session whose export has changed since is processed again;
all others stay untouched.  Nothing is deleted: ``unused_runs`` lists the runs whose files no entry needs any more.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapwise import schemas
from lapwise.functions.keys import key_from_path
from lapwise.functions.keys import session_key as make_key
from lapwise.operators import laps as L
from lapwise.operators import stints as S
from lapwise.sources.exports import window_rows
from lapwise.sources.raw import typed_laps, typed_weather
from lapwise.sources.store import Store
from lapwise.sources.tables import read_table

CATALOG_SCHEMA = T.StructType([
    T.StructField("session_key", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("session_name", T.StringType()),
    T.StructField("total_laps", T.LongType()),
    T.StructField("drivers", T.LongType()),
    T.StructField("processed_path", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("dropped", T.BooleanType()),
    T.StructField("entry_id", T.LongType()),
    T.StructField("run", T.StringType()),
    T.StructField("fingerprint", T.StringType()),
])
CATALOG_COLUMNS = ["session_key", "year", "event_name", "session_name", "total_laps", "drivers", "processed_path",
                   "processed_at"]

STINT_STRUCT = "array<struct<stint_number:int,compound:string,start_lap:int,end_lap:int,laps_completed:bigint,avg_lap_time:double>>"

_SCHEMAS: dict[str, T.StructType] = {}


# stored tables -----------------------------------------------------------------------------------

def _schema(spark: SparkSession, name: str) -> T.StructType:
    """The columns of a stored table, declared by the steps that make it, so that a table without rows can be read too."""
    if not _SCHEMAS:
        laps = typed_laps(spark.createDataFrame([], schemas.RAW_LAPS))
        weather = typed_weather(spark.createDataFrame([], schemas.RAW_WEATHER))
        processed = L.processed_laps(laps, weather).select(*L.PROCESSED_COLUMNS)
        text = T.StructType([T.StructField("session_key", T.StringType()), T.StructField("value", T.StringType())])
        _SCHEMAS.update({
            "typed/laps": laps.schema, "typed/weather": weather.schema, "quarantine/laps": laps.schema, "typed/stints": text,
            "processed/laps": processed.schema, "processed/degradation": S.stint_degradation(processed).schema, "processed/pit_windows": text})
    return _SCHEMAS[name]


def _format(name: str) -> str:
    return "text" if name in ("typed/stints", "processed/pit_windows") else "parquet"


def _write_run(store: Store, rows: DataFrame, name: str, run: str) -> DataFrame:
    """Store one run's rows of a table, a file for each session, and read them back.

    Every task writes a file for each of its sessions, so a session is kept in one task, and the sessions are spread over many.
    """
    tasks = int(store.spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("run", F.lit(run)).repartition(tasks, "run", "session_key")
    rows.write.mode("append").partitionBy("run", "session_key").format(_format(name)).save(store.path(name))
    return _read_runs(store, name).where(F.col("run") == run).drop("run")


def _read_runs(store: Store, name: str) -> DataFrame:
    """The rows of all runs, with the column ``run``."""
    schema = T.StructType([*_schema(store.spark, name).fields, T.StructField("run", T.StringType())])
    if not store.exists(store.path(name)):
        return store.spark.createDataFrame([], schema)
    return store.spark.read.schema(schema).format(_format(name)).load(store.path(name)).select(*schema.names)


def stored_rows(store: Store, name: str) -> DataFrame:
    """A stored table as the catalog shows it: each session from the run of its latest entry."""
    now = current_entries(store).select("session_key", "run")
    return _read_runs(store, name).join(now, ["session_key", "run"], "left_semi").drop("run")


def unused_runs(store: Store) -> list[str]:
    """Runs that no session needs any more; their partitions (``run=...``) may be removed."""
    there = _read_runs(store, "typed/laps").select("run").distinct()
    return sorted(r[0] for r in there.join(current_entries(store).select("run"), "run", "left_anti").collect())


def nested_stints(summary: DataFrame) -> DataFrame:
    """One JSON text row per session: driver -> stints ordered by stint number."""
    per_driver = summary.groupBy("session_key", "driver").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("stint").alias("stint_number"), "compound", "start_lap", "end_lap", "laps_completed", "avg_lap_time",
        ))).alias("stints")
    )
    per_session = per_driver.groupBy("session_key").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("driver", "stints")))).alias("m")
    )
    return per_session.select("session_key", F.to_json("m").alias("value"))


def fingerprints(laps: DataFrame, weather: DataFrame) -> DataFrame:
    """(session_key, fingerprint) of every session with raw laps, from its distinct raw lap and weather rows.

    The order of rows and repeated rows don't matter; any changed value does.
    """
    def marks(raw: DataFrame, name: str) -> DataFrame:
        values = F.xxhash64(*raw.columns, *(F.col(c).isNull() for c in raw.columns))  # the hash itself passes over nulls
        rows = raw.select(key_from_path("source_file").alias("session_key"), values.alias("h")).distinct()
        return rows.groupBy("session_key").agg(F.concat_ws("-", F.count("*"), F.hex(F.bit_xor("h")), F.hex(F.bit_xor(F.xxhash64("h", F.lit(1))))).alias(name))

    both = marks(laps, "l").where("session_key is not null").join(marks(weather, "w"), "session_key", "left")
    return both.select("session_key", F.concat_ws("/", "l", "w").alias("fingerprint"))


def ingest_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed laps as stored by the ingest (one row per session, driver and lap)."""
    return stored_rows(process(spark, data_dir), "typed/laps").select(*schemas.TYPED_LAP_COLUMNS)


# catalog -----------------------------------------------------------------------------------------

def read_catalog_entries(store: Store) -> DataFrame:
    spark = store.spark
    path = store.path("catalog")
    if not store.exists(path):
        return spark.createDataFrame([], CATALOG_SCHEMA)
    return spark.read.schema(CATALOG_SCHEMA).parquet(path)


def current_entries(store: Store) -> DataFrame:
    """The latest entry of every session that has not been dropped, also of those without kept laps."""
    latest = read_catalog_entries(store).groupBy("session_key").agg(F.max_by(F.struct(*CATALOG_SCHEMA.names), "entry_id").alias("e"))
    return latest.select("e.*").where(~F.col("dropped"))


def current_catalog(store: Store) -> DataFrame:
    """One entry for every processed session with kept laps."""
    return current_entries(store).where("total_laps > 0").select(*CATALOG_COLUMNS)


def _append_entries(store: Store, entries: DataFrame):
    """Publish the entries together: they are a row a session and go into one file."""
    entries.select(*CATALOG_SCHEMA.names).coalesce(1).write.mode("append").parquet(store.path("catalog"))


def _schedule_names(spark: SparkSession, data_dir: str) -> DataFrame:
    s = read_table(spark, data_dir, "race_sessions").select("year", "event_name", "session_name").distinct()
    return s.withColumn("session_key", make_key("year", "event_name", "session_name"))


# process -----------------------------------------------------------------------------------------

def process(spark: SparkSession, data_dir: str, force: bool = False, store: Store | None = None) -> Store:
    """Process every session that is new or whose raw export has changed (all of them when forced)."""
    store = store or Store.for_data(spark, data_dir)
    raw_laps, raw_weather = read_table(spark, data_dir, "lap_times"), read_table(spark, data_dir, "weather")
    todo = fingerprints(raw_laps, raw_weather)
    if not force:
        todo = todo.join(current_entries(store).select("session_key", "fingerprint"), ["session_key", "fingerprint"], "left_anti")
    todo = todo.checkpoint()
    if todo.isEmpty():
        return store
    run = f"r{time.time_ns()}-{uuid.uuid4().hex[:6]}"
    mine = key_from_path("source_file") == F.col("_todo")
    wanted = todo.select(F.col("session_key").alias("_todo"))
    laps = _write_run(store, typed_laps(raw_laps.join(wanted, mine, "left_semi")), "typed/laps", run)
    weather = _write_run(store, typed_weather(raw_weather.join(wanted, mine, "left_semi")), "typed/weather", run)
    _write_run(store, laps.where(~F.col("valid")), "quarantine/laps", run)
    _write_run(store, nested_stints(S.stint_summary(laps)), "typed/stints", run)
    processed = _write_run(store, L.processed_laps(laps, weather).select(*L.PROCESSED_COLUMNS), "processed/laps", run)
    degradation = _write_run(store, S.stint_degradation(processed), "processed/degradation", run)
    _write_run(store, pit_window_files(S.pit_windows(degradation), todo.select("session_key")), "processed/pit_windows", run)
    counts = processed.groupBy("session_key").agg(F.count(F.lit(1)).alias("total_laps"), F.count_distinct("driver").alias("drivers"))
    counts = todo.join(counts, "session_key", "left").fillna(0, ["total_laps", "drivers"])
    _append_entries(store, counts.join(_schedule_names(spark, data_dir), "session_key", "left").select(
        "session_key", "year", "event_name", "session_name", "total_laps", "drivers",
        F.concat(F.lit(store.path("processed", "laps") + f"/run={run}/session_key="), F.col("session_key")).alias("processed_path"),
        F.lit(datetime.now(timezone.utc).replace(tzinfo=None)).alias("processed_at"), F.lit(False).alias("dropped"),
        F.lit(int(time.time() * 1e6)).alias("entry_id"), F.lit(run).alias("run"), "fingerprint"))
    return store


def pit_window_files(windows: DataFrame, sessions: DataFrame) -> DataFrame:
    """One JSON text row per processed session: compound -> [window_start, window_end]."""
    per = windows.groupBy("session_key").agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.coalesce("compound", F.lit("null")), F.array("window_start", "window_end")))).alias("m")
    )
    j = sessions.join(per, "session_key", "left")
    return j.select("session_key", F.coalesce(F.to_json("m"), F.lit("{}")).alias("value"))


def processed_sessions(store: Store) -> DataFrame:
    """Stored processed laps of the sessions in the current catalog."""
    return stored_rows(store, "processed/laps").select(*L.PROCESSED_COLUMNS)


def process_sessions(spark: SparkSession, data_dir: str, force: bool = False) -> DataFrame:
    """Clean, derive and attach weather for every new or corrected session; persist and catalog the outputs."""
    return processed_sessions(process(spark, data_dir, force))


def refresh_sessions(spark: SparkSession, data_dir: str, store: Store | None = None) -> DataFrame:
    """Process what is new or corrected and tell what that changed: session_key, changed, laps_before and laps_after.

    One row for every session in the store; a session that was not stored before counts as changed, with 0 laps before.
    """
    store = store or Store.for_data(spark, data_dir)
    before = current_entries(store).select("session_key", F.col("run").alias("before"), F.col("total_laps").alias("laps_before")).checkpoint()
    after = current_entries(process(spark, data_dir, store=store))
    return after.join(before, "session_key", "left").select(
        "session_key", (~F.col("run").eqNullSafe(F.col("before"))).alias("changed"), F.coalesce("laps_before", F.lit(0)).cast("long").alias("laps_before"),
        F.col("total_laps").alias("laps_after"))


def session_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One entry per processed session with schedule names, row counts and storage location."""
    return current_catalog(process(spark, data_dir))


def drop_sessions(spark: SparkSession, data_dir: str, keys=()) -> DataFrame:
    """Take the given sessions and their outputs out of the store; return the rest of the catalog.

    Their catalog entries end, so no reader finds their outputs; the next processing treats them as new.  Unknown keys are
    ignored.
    """
    store = process(spark, data_dir)
    gone = current_entries(store).where(F.col("session_key").isin([k for k in keys if k]))
    if not gone.isEmpty():
        _append_entries(store, gone.withColumns({"dropped": F.lit(True), "entry_id": F.lit(int(time.time() * 1e6))}).checkpoint())
    return current_catalog(store)


# reload ------------------------------------------------------------------------------------------

def reload_stints(store: Store) -> DataFrame:
    """Nested per-session stint files read back as flat rows; the session comes from the folder."""
    raw = stored_rows(store, "typed/stints")
    m = F.from_json("value", f"map<string,{STINT_STRUCT}>")
    e = raw.select("session_key", F.explode(m).alias("driver", "stints"))
    e = e.select("session_key", "driver", F.explode("stints").alias("s"))
    return e.select("session_key", "driver", F.col("s.stint_number").alias("stint"), "s.compound", "s.start_lap",
                    "s.end_lap", "s.laps_completed", "s.avg_lap_time")


def reload_pit_windows(store: Store) -> DataFrame:
    """Pit-window files read back; entries that are not two-number windows are ignored."""
    return window_rows(stored_rows(store, "processed/pit_windows"))


def reload_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit windows read back from the per-session pit-window files."""
    return reload_pit_windows(process(spark, data_dir))


def reload_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stint rows read back from the nested per-session stint files."""
    store = process(spark, data_dir)
    return reload_stints(store)


# SQL restatements for DuckDB --------------------------------------------------------------------

def _restatements():
    from lapwise.plans.laps import PIT_WINDOWS_SQL, PROCESSED_LAPS_SQL, STINT_SUMMARY_SQL
    from lapwise.plans.sql_fragments import TYPED, with_ctes

    cols = ", ".join(schemas.TYPED_LAP_COLUMNS)
    typed = with_ctes(TYPED) + f"SELECT {cols} FROM typed"
    return typed, PROCESSED_LAPS_SQL, STINT_SUMMARY_SQL, PIT_WINDOWS_SQL


INGEST_SESSION_FILES_SQL, PROCESS_SESSIONS_SQL, RELOAD_EXPORTS_SQL, RELOAD_WINDOWS_SQL = _restatements()
