"""A training corpus from raw documents: filtered, without repeats and benchmark items, packed into token sequences.

``run`` applies the stages to the ``documents`` table of a data folder.  Each stage's rows are written to the shared
checkpoint folder and read again, so a lost executor never costs more than the stage at hand.

Documents need doc_id and text; other columns are kept up to the packing, and n_chars follows the text where it is there.
Documents with a null or empty text are rejected by the quality rules; of repeated rows one stays; texts of any length are
read whole; without documents the result is empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm import benchmark_overlap, line_templates, near_duplicates, packing, quality_rules
from lapwise.llm.shared import stored
from lapwise.llm.tokens import read_tokenizer


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that neither the base rule nor a learned rule rejects."""
    return quality_rules.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that an earlier one has; those of which nothing is left go."""
    left = line_templates.drop_recurring_lines(docs).where("n_dropped_lines = 0 or text rlike '[^ \\\\t-\\\\r]'")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def contamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return benchmark_overlap.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as pieces of token sequences."""
    return packing.pack_documents(docs, read_tokenizer(), every=20)


STAGES = [("quality rules", quality), ("line dedup", lines), ("near duplicates", duplicates), ("benchmark decontamination", contamination), ("packing", sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token sequences made from all documents of the folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
