"""The text operators applied to the tables of a data folder: ``(spark, data_dir) -> DataFrame``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html), ``benchmark`` (item_id,
text), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, label, embedding), one Parquet dataset each.  The tokenizer is the byte-level BPE file in the
folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm import benchmark_overlap, centroids, language, line_templates, near_duplicates, packing, page_text, quality_rules, sharding, token_files, url_rules
from lapwise.llm.shared import folder
from lapwise.llm.tokens import read_tokenizer

#: written URL rules: a verdict, and a host with the start of the path
URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_main_text(_table(spark, data_dir, "pages"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    return benchmark_overlap.find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of token sequences next to related documents, for which every 20th document searches them all."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), read_tokenizer(), every=20)


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines whose template an earlier one has."""
    return line_templates.drop_recurring_lines(_table(spark, data_dir, "documents"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, by sets of three-word shingles that share 85 % of their union."""
    return near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"), width=3, percent=85)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return language.identify_languages(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and a quality verdict for every document."""
    return quality_rules.judge_quality(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict on the URL of every page."""
    return url_rules.judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files, and the place of each as read back from them."""
    path = folder(spark, "token-files")
    token_files.write_token_files(_table(spark, data_dir, "documents"), path, read_tokenizer(), end_id=2)
    return token_files.read_token_files(spark, path)


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written to eight shards of near equal size, and the place of each as read back from them."""
    path = folder(spark, "shards")
    sharding.write_shards(_table(spark, data_dir, "documents"), path, 8)
    text = F.col("record.text")
    return sharding.read_shards(spark, path).select(
        "record.doc_id", sharding.record_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding vector among 40, after five rounds."""
    return centroids.cluster_vectors(_table(spark, data_dir, "embeddings"))
