"""Documents in shards of near equal size, by way of a fixed number of virtual slots.

A record hashes to one of some thousand slots for good.  The bytes of each slot are summed, and a small map sends slots
to shards so that the shards get near equal shares.  The map has versions.  A new shard, or shares that have drifted
apart, only need an edit of the map, which moves few slots; all other records stay where they are.

A folder holds the table ``map`` (version, slot, shard, bytes), the table ``records``, one folder for each shard, and their
``schema`` as an empty table.  A record counts where the latest map has its slot, so a move first copies its slots' records and then writes the new map.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.llm.shared import small, stored

MAP = "version int, slot int, shard int, bytes long"


def record_size(text: Column) -> Column:
    """The UTF-8 bytes of a text, none for null, and one that closes the record."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def virtual_slot(slots: int) -> Column:
    """The slot of a record (doc_id, text), whatever else the table holds."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int")


def slot_map(sizes: dict[int, int], shards: int, before: dict[int, int] | None = None) -> dict[int, int]:
    """Slot -> shard with near equal bytes for each shard.

    With an earlier map slots only leave shards that hold more than an equal share.  They go to new shards if there are
    any, so that a new shard takes slots only into itself, and else to those that hold the least.
    """
    loads, out = [0] * shards, {}
    moving = sorted(sizes, key=lambda s: (-sizes[s], s))
    for slot, shard in (before or {}).items():
        loads[shard] += sizes.get(slot, 0)
        out[slot] = shard
    old = max(out.values(), default=-1) + 1
    if before:
        share, over = sum(sizes.values()) / shards, []
        for slot in moving:
            if slot not in out or loads[out[slot]] - sizes[slot] >= share:
                if slot in out:
                    loads[out[slot]] -= sizes[slot]
                over.append(slot)
        moving = over
    takers = [(loads[s], s) for s in range(old if before and shards > old else 0, shards)]
    heapq.heapify(takers)
    for slot in moving:
        load, shard = takers[0]
        out[slot] = shard
        heapq.heapreplace(takers, (load + sizes[slot], shard))
    return out


def _write_map(spark: SparkSession, path: str, version: int, sizes: dict[int, int], where: dict[int, int]) -> None:
    rows = [(version, slot, shard, sizes.get(slot, 0)) for slot, shard in sorted(where.items())]
    spark.createDataFrame(rows, MAP).coalesce(1).write.mode("append").parquet(f"{path}/map")


def read_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """slot, shard and bytes in one version of the map, the latest by default; at most one row for each slot."""
    rows = spark.read.schema(MAP).parquet(f"{path}/map")
    version = rows.agg(F.max("version")).first()[0] if version is None else version
    return rows.where(F.col("version") == version)


def _write_records(records: DataFrame, path: str, sizes: dict[int, int], where: dict[int, int], file_bytes: int) -> None:
    """Write records (record, virtual_slot) to their shards, in files of about ``file_bytes`` that hold whole slots.

    A slot with more bytes is spread over several files.
    """
    spark, files, rows, filled, last = records.sparkSession, 0, [], 0, None
    for slot in sorted(where, key=lambda s: (where[s], s)):
        size = sizes.get(slot, 0)
        if last is not None and (where[slot] != last or filled + size > file_bytes):
            files, filled = files + 1, 0
        parts = max(1, -(-size // file_bytes))
        rows.append((slot, where[slot], files, parts))
        files, filled, last = files + parts - 1, filled + size // parts, where[slot]
    plan = F.broadcast(spark.createDataFrame(rows, "virtual_slot int, shard int, file int, parts int"))  # one row a slot
    placed = records.join(plan, "virtual_slot").withColumn("file", (F.col("file") + F.pmod(F.xxhash64("record.doc_id", "record.text", F.lit(1)), "parts")).cast("int"))
    placed = placed.repartitionById(files + 1, "file").sortWithinPartitions("shard", "virtual_slot")  # a slot is one run of rows in a file
    placed.select("record", "virtual_slot", "shard").write.mode("append").partitionBy("shard").parquet(f"{path}/records")


def write_shards(docs: DataFrame, path: str, shards: int, *, slots: int = 4096, file_bytes: int = 1 << 25) -> None:
    """Write all rows of ``docs`` (doc_id, text, ...) with all their columns to ``shards`` shards below ``path``, a new folder.

    Sizes are as by ``record_size``.  Null texts and ids are values like any other.  Only equal rows share a slot for sure,
    so neither a frequent text nor a frequent id fills a shard.
    """
    slot = virtual_slot(slots)
    sizes = {s: n for s, n in docs.groupBy(slot.alias("slot")).agg(F.sum(record_size(F.col("text")))).collect()}  # at most one row a slot
    where = slot_map(dict.fromkeys(range(slots), 0) | sizes, shards)
    records = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("record"), slot.alias("virtual_slot"))
    records.withColumn("shard", F.lit(0)).limit(0).write.parquet(f"{path}/schema")
    _write_records(records, path, sizes, where, file_bytes)
    _write_map(docs.sparkSession, path, 1, sizes, where)


def rebalance(spark: SparkSession, path: str, shards: int, *, file_bytes: int = 1 << 25) -> int:
    """Even out the shards below ``path``, or spread them over more of them; returns how many slots moved.

    Only the records of those slots are written again.  Until the new version of the map is there, readers see the old
    state; a run that stops before leaves copies that no map counts.
    """
    rows = read_map(spark, path).collect()
    before, sizes = {r.slot: r.shard for r in rows}, {r.slot: r.bytes for r in rows}
    where = slot_map(sizes, shards, before)
    moved = {s: k for s, k in where.items() if before[s] != k}
    if moved:
        records = _current(spark, path).where(F.col("virtual_slot").isin(list(moved))).select("record", "virtual_slot")
        _write_records(records, path, sizes, moved, file_bytes)
        _write_map(spark, path, rows[0].version + 1, sizes, where)
    return len(moved)


def _current(spark: SparkSession, path: str) -> DataFrame:
    now = F.broadcast(read_map(spark, path).select(F.col("slot").alias("virtual_slot"), "shard"))
    schema = spark.read.parquet(f"{path}/schema").schema
    files = spark.read.schema(schema).parquet(f"{path}/records").select("record", "virtual_slot", "shard", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))
    return files.join(now, ["virtual_slot", "shard"])


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Every record below ``path``: record (all its columns), shard, slot (its place there, gapless from 0) and virtual_slot."""
    rows = _current(spark, path)
    runs = rows.groupBy("shard", "file", "virtual_slot").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    before = Window.partitionBy("shard").orderBy("file", "first").rowsBetween(Window.unboundedPreceding, -1)  # a few rows for each slot
    runs = runs.select("file", "virtual_slot", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return rows.join(small(stored(runs, "runs")), ["file", "virtual_slot"]).select("record", "shard", (F.col("at") + F.col("shift")).alias("slot"), "virtual_slot")
