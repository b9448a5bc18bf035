"""Each operator applied to a folder of tables with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import (
    benchmark_overlap, language, line_dedup, main_text, quality, quality_rules, shards, shingle_join, source_mix, vector_links,
    web_archive)
from fleetpulse.sources.tables import read_table
from fleetpulse.workspace import new_work_dir


def near_equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by three-word shingle sets of 90 % similarity or more."""
    return shingle_join.similar_documents(read_table(spark, data_dir, "documents"), width=3, percent=90)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the training mix takes each document, at 150 % of the corpus."""
    return source_mix.mix_sources(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of equal bytes, equal texts together."""
    placed = shards.shard_documents(read_table(spark, data_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files, then list the records read back from them."""
    path = new_work_dir(spark, "warc")
    web_archive.write_archives(read_table(spark, data_dir, "pages"), path)
    return web_archive.read_headers(spark, path)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality.judged_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those whose language is known."""
    return language.document_languages(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that contain a benchmark item, exactly or slightly edited."""
    return benchmark_overlap.contaminated_passages(read_table(spark, data_dir, "documents"),
                                                   read_table(spark, data_dir, "benchmark"))


def near_equal_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of equal label grouped by a cosine of 0.93 or more."""
    return vector_links.near_vectors(read_table(spark, data_dir, "embeddings"))


def line_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every document, and whether an equal or near-equal line comes before it."""
    return line_dedup.repeated_lines(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.main_texts(read_table(spark, data_dir, "pages"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and verdict of every document, with the texts labelled good as the trusted ones."""
    return quality_rules.judge_by_rules(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "labels").where("quality = 1"))
