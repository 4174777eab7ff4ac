"""The job store: typed tables, processed sessions, quarantine, models and registry.

Layout below the store root (see ``lapwise.session.store_root``)::

    typed/laps|weather|stints/run=.../session_key=...
    processed/laps|degradation|pit_windows/run=.../session_key=...
    quarantine/<table>/               rows that failed validation
    catalog/                          append-only entries: which run holds a session
    training/...                      training tables
    models/<name>/<version>/          saved models with encoders and statistics
    registry/                         append-only model registry

``lapwise.plans.storage`` writes and reads the sessions.  Paths go through Hadoop's FileSystem API and work on any cluster
storage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from lapwise.session import store_root


class Store:
    """Typed access to the folders of one store root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")

    @classmethod
    def for_data(cls, spark: SparkSession, data_dir: str) -> "Store":
        """The store of one data folder, so outputs of different folders never mix."""
        digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
        return cls(spark, f"{store_root(spark).rstrip('/')}/data-{digest}")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    # files ---------------------------------------------------------------------------------------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    # tables --------------------------------------------------------------------------------------
    def write_partitioned(self, df: DataFrame, name: str, partition: str = "session_key", fmt: str = "parquet"):
        """Write ``df`` partitioned by ``partition``, replacing only the partitions present."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition)
            .format(fmt)
            .save(self.path(name))
        )

    def write_table(self, df: DataFrame, name: str, mode: str = "overwrite", fmt: str = "parquet"):
        df.write.mode(mode).format(fmt).save(self.path(name))

    def read_table(self, name: str, fmt: str = "parquet", schema=None) -> DataFrame:
        r = self.spark.read
        if schema is not None:
            r = r.schema(schema)
        return r.format(fmt).load(self.path(name))

    def write_quarantine(self, table: str, rows: DataFrame):
        """Overwrite the quarantine copy of ``table``'s invalid rows."""
        self.write_table(rows, f"quarantine/{table}")
