"""Access to the exported tables of a data folder.

A data folder holds one Parquet dataset per table (``<dir>/<name>.parquet``).
Scans are lazy: Catalyst prunes columns and pushes filters into the reader.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from lapwise import schemas

RAW_SCHEMAS = {"lap_times": schemas.RAW_LAPS, "weather": schemas.RAW_WEATHER}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of a data folder.

    Raw lap and weather exports are read with their declared schema; the other
    tables carry their own typed Parquet schema.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(path)


def table_stamp(spark: SparkSession, data_dir: str, *names: str) -> str:
    """A text that changes whenever a file of the tables is added, replaced or removed; no data is read."""
    files = []
    for name in names:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        for f in path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path):
            files.append((f.getPath().getName(), f.getLen(), f.getModificationTime()))
    return hashlib.sha1(repr(sorted(files)).encode()).hexdigest()
