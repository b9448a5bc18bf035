"""Bounded, repeatable samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, of_each: bool = False) -> DataFrame:
    """Whole text and label of about ``rows`` labelled documents that are not held out, chosen by id alone.

    ``docs`` holds ``doc_id, text``; ``labels`` holds ``doc_id`` and the ``label`` column.
    With ``of_each``, every value of the label gets about ``rows`` documents, or all it has
    if they are fewer. An id that repeats counts once, with its smallest label and text.
    """
    usable = labels.where(F.col(label).isNotNull() & ~held_out()).groupBy(F.col("doc_id").alias("labelled_id")) \
        .agg(F.min(label).alias("label")).withColumn("kind", F.col("label") if of_each else F.lit(0))
    # Ids are taken by a threshold on their hash, so no task has to rank them. A model holds all labels; they are few.
    kinds = F.broadcast(usable.groupBy("kind").agg(F.count(F.lit(1)).alias("members")))
    place = F.pmod(F.xxhash64("labelled_id"), F.lit(1 << 40)) / float(1 << 40)
    chosen = usable.join(kinds, "kind").where(place * F.col("members") < rows).select("labelled_id", "label")
    # The sample is bounded by `rows` (for each label), so its ids and labels fit every executor.
    return docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")) \
        .groupBy("doc_id", "label").agg(F.min("text").alias("text"))
