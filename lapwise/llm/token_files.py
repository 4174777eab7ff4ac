"""Token ids as flat binary files with 64-bit document offsets, written by the executors and read by memory map.

A folder holds for each part three little-endian files: ``N.ids``, the ids of its documents one after another
(16 bits wide if the vocabulary allows, else 32); ``N.offsets``, where each document starts and where the last one
ends (64 bits, in ids); ``N.docs``, the doc_ids (64 bits).  Parts follow each other in ascending doc_id order; the
table ``manifest`` has the size of each part and, from prefix sums, the number of ids before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.llm.tokens import encoder

#: stands for a null doc_id in the files; such documents come first
NO_ID = -(1 << 63)


def _writer(spec, end_id: int, path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(spec.value)
        part, attempt = TaskContext.get().partitionId(), TaskContext.get().taskAttemptId()
        store, root = fs.FileSystem.from_uri(path)
        names = {kind: (f"{root}/.{part}.{kind}.{attempt}", f"{root}/{part}.{kind}") for kind in ("ids", "offsets", "docs")}
        out = {kind: store.open_output_stream(before) for kind, (before, _) in names.items()}
        out["offsets"].write(np.zeros(1, "<i8").tobytes())
        total = docs = 0
        for batch in batches:
            ids_of = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8")
            for i, ids, sizes in encode.encode(batch.column(1)):
                ends = np.cumsum(sizes)
                out["ids"].write(np.insert(ids, ends, end_id).tobytes())
                ends = ends + np.arange(1, len(sizes) + 1)
                out["offsets"].write((total + ends).astype("<i8").tobytes())
                out["docs"].write(ids_of[i : i + len(sizes)].tobytes())
                total, docs = total + int(ends[-1]), docs + len(sizes)
        for kind, (before, after) in names.items():
            out[kind].close()
            store.move(before, after)  # a repeated task puts the same file in its place
        if docs:
            yield pa.RecordBatch.from_pydict({"part": [part], "docs": [docs], "tokens": [total], "width": [encode.dtype.itemsize]})

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the whole texts of ``docs`` (doc_id, text, ...) below ``path`` and return the manifest.

    Documents come in ascending doc_id order (nulls first; rows of one doc_id by a hash of their text), each closed by
    ``end_id``; a null text is an empty one.  ``tokenizer`` is the content of a tokenizer file.  ``path`` is a URI or
    path that all executors share.  Other columns are ignored.  An empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    _, root = fs.FileSystem.from_uri(path)
    fs.FileSystem.from_uri(path)[0].create_dir(root)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    spec = spark.sparkContext.broadcast(tokenizer)
    rows.mapInArrow(_writer(spec, end_id, path), "part long, docs long, tokens long, width long").write.parquet(f"{path}/manifest")
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """part, docs, tokens, width, and base: the number of ids in earlier parts.  One row for each part."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    manifest = spark.read.schema("part long, docs long, tokens long, width long").parquet(f"{path}/manifest")
    return manifest.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _reader(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(path)
        local = isinstance(store, fs.LocalFileSystem)

        def flat(name: str, kind: str, count: int) -> np.ndarray:
            if not count:
                return np.empty(0, kind)
            if local:
                return np.memmap(f"{root}/{name}", kind, "r", shape=(count,))
            with store.open_input_file(f"{root}/{name}") as f:
                return np.frombuffer(f.read_buffer(), kind)

        for batch in batches:
            for part in batch.to_pylist():
                name, n = part["part"], part["docs"]
                ids = flat(f"{name}.ids", f"<u{part['width']}", part["tokens"])
                offsets, docs = flat(f"{name}.offsets", "<i8", n + 1), flat(f"{name}.docs", "<i8", n)
                for i in range(0, n, 10_000):
                    at, who = np.array(offsets[i : i + 10_001]), np.array(docs[i : i + 10_000])
                    sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(at[:-1], at[1:], strict=True)]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(who, mask=who == NO_ID), pa.array(at[:-1] + part["base"]), pa.array(np.diff(at)), pa.array(sums, pa.int64()),
                    ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """A row for each document in the files: doc_id, start (ids of all documents before it), n_tokens (with the end id)
    and ids_crc32, the checksum of its ids as little-endian 32-bit numbers."""
    manifest = read_manifest(spark, path)
    parts = manifest.count()
    return manifest.repartition(max(1, parts), "part").mapInArrow(
        _reader(path), "doc_id long, start long, n_tokens long, ids_crc32 long")
