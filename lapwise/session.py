"""Spark session settings and shared storage locations.

Jobs that persist data (processed sessions, training tables, models, the
registry) write below one storage root.  The root is taken from the session
setting ``spark.lapwise.store``; when that is unset the jobs use a fresh folder
below the cluster's shared checkpoint directory (``spark.checkpoint.dir``), or
below the warehouse folder if that is unset too.  Executors on several machines
need one of these on shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.lapwise.store"


def builder(master: str | None = None, app_name: str = "lapwise") -> SparkSession.Builder:
    """A session builder with the settings the jobs are tuned for.

    AQE re-plans joins (broadcast only when the measured side is small) and
    splits skewed shuffle partitions; the session time zone is pinned to UTC so
    timestamps mean the same on every executor.  Lap tables are partitioned by
    session once, and joins keyed by session plus driver or lap may keep that
    partitioning instead of shuffling again.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    return (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        # joins on (session, driver, ...) may reuse the session partitioning of both sides
        .config("spark.sql.requireAllClusterKeysForCoPartition", "false")
        .config("spark.ui.enabled", "false")
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session (the warehouse is the fallback)."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        # fall back to the session's warehouse, the shared table storage of a cluster
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_checkpoints/{spark.sparkContext.applicationId}")
        d = spark.sparkContext.getCheckpointDir()
    return d


def store_root(spark: SparkSession) -> str:
    """Root folder for the persistent outputs of the jobs.

    ``spark.lapwise.store`` wins; otherwise a new folder below the checkpoint
    directory is chosen once per session and remembered in the session conf.
    """
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    root = f"{checkpoint_dir(spark).rstrip('/')}/lapwise-store-{uuid.uuid4().hex[:12]}"
    spark.conf.set(STORE_CONF, root)
    return root
