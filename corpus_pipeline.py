"""Turn a raw document collection into a training corpus, stage by stage.

Each stage takes the documents its predecessor kept, decides about all of them, and
hands on what remains; ``run`` stores the documents after every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.benchmark_overlap import contaminated_passages
from fleetpulse.llm.quality import judged_documents
from fleetpulse.llm.shards import shard_documents
from fleetpulse.llm.shingle_join import similar_documents
from fleetpulse.llm.source_mix import mix_sources
from fleetpulse.llm.storage import small_side, stored
from fleetpulse.sources.tables import read_table


def _without(docs: DataFrame, unwanted: DataFrame, name: str) -> DataFrame:
    """Documents whose id is not among ``unwanted``; documents without an id stay."""
    unwanted = stored(unwanted.select(F.col("doc_id").alias("unwanted_id")).distinct(), name)
    return docs.join(small_side(unwanted), docs["doc_id"] == unwanted["unwanted_id"], "left_anti")


def drop_poor_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    judged = judged_documents(docs, read_table(spark, data_dir, "labels"))
    return _without(docs, judged.where("predicted = 0"), "rejected-documents")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group linked by five-word shingles at 85 % similarity."""
    groups = similar_documents(docs, width=5, percent=85)
    return _without(docs, groups.where("doc_id <> component_id"), "near-copies")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _without(docs, contaminated_passages(docs, read_table(spark, data_dir, "benchmark")), "leaking-documents")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source reaches its target share."""
    taken = mix_sources(docs).where("copies > 0").select(F.col("doc_id").alias("taken_id"), F.col("copies").alias("times"))
    taken = stored(taken.distinct(), "taken-documents")
    each = F.explode(F.sequence(F.lit(1), taken["times"]))
    return docs.join(small_side(taken), docs["doc_id"].eqNullSafe(taken["taken_id"])) \
        .select(*[docs[c] for c in docs.columns], each.alias("copy_no")).select(*docs.columns)


def place_in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Shard and slot of every row of the corpus, in 24 shards of equal bytes."""
    return shard_documents(docs, 24)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; returns the sharded corpus."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
