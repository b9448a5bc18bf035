"""Turn shared signatures into exact links between texts, and the links into groups.

Texts that share a signature are only candidates. Most of them are told apart by small
parity sketches of their shingle sets: each bit in which two sketches differ proves a
differing shingle, so no link is lost, and the texts need not be compared. The members of
a signature are first compared with its smallest and largest member, which joins most true
groups at once; then those that are still apart are compared with each other. So thousands of
copies cost thousands of comparisons, not millions, and no pair that shares a signature
is left undecided.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.storage import small_side, stored
from fleetpulse.llm.text_arrays import slices

BLOCK = 2048           # members of one signature that a task compares with as many others
_U = np.uint64

#: Distinct shingles of each text, as ascending keys ``row << 52 | hash``, and their number per row.
Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def _overlaps(shingler: Shingler):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text_a", "text_b"):
                keys_a, n_a = shingler(batch.column("text_a"))
                keys_b, n_b = shingler(batch.column("text_b"))
                both = np.sort(np.concatenate([keys_a, keys_b]))
                shared = both[1:][both[1:] == both[:-1]]
                common = np.bincount((shared >> _U(52)).astype(np.int64), minlength=batch.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a"), batch.column("b"), pa.array(common), pa.array(n_a + n_b - common)],
                    names=["a", "b", "common", "either"])
    return compare


def _may_link(percent: int, words: int) -> Column:
    """Whether sizes and sketches of ``a`` and ``b`` leave room for a similarity of ``percent``."""
    differing = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(words))
    return ((F.col("size") * 100 >= F.col("size_b") * percent) & (F.col("size_b") * 100 >= F.col("size") * percent)
            & (differing * (100 + percent) <= (F.col("size") + F.col("size_b")) * (100 - percent)))


def _links(pairs: DataFrame, texts_of: Callable[[DataFrame], DataFrame], shingler: Shingler, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose texts have the similarity."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "wanted")
    texts = stored(texts_of(wanted), "candidate-texts")
    text_b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    text_a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    compared = pairs.join(text_b, "b").join(text_a, "a").select("a", "b", "text_a", "text_b") \
        .mapInArrow(_overlaps(shingler), "a long, b long, common long, either long")
    return stored(compared.where(F.col("common") * 100 >= F.col("either") * percent).select("a", "b"), "links")


def _undecided(members: DataFrame) -> DataFrame:
    """Members of signatures that hold pairs not yet decided, and the number of blocks of each such signature.

    Every pair with a signature's smallest member has been compared, so only the others
    count, and only if they belong to different components.
    """
    alike = Window.partitionBy("signature")
    return members.withColumn("pivot", F.min("a").over(alike)).where("a <> pivot") \
        .withColumn("low", F.min("component").over(alike)).withColumn("high", F.max("component").over(alike)) \
        .withColumn("blocks", F.ceil(F.count("*").over(alike) / BLOCK).cast("int")) \
        .where("low < high").select("signature", "a", "component", "blocks")


def _pairs_within(members: DataFrame, possible: Column) -> DataFrame:
    """Pairs of members of one signature that belong to different components and may link.

    Large signatures are cut into blocks, and every two blocks meet in a task of their own.
    """
    members = stored(members.withColumn("block", F.pmod(F.xxhash64("a"), F.col("blocks")).cast("int")), "open-members")
    values = ["signature", "a", "component", "size", "sketch", "block"]
    left = members.select(*values, F.explode(F.sequence("block", F.col("blocks") - 1)).alias("with"))
    right = members.select(*values, F.explode(F.sequence(F.lit(0), "block")).alias("with")) \
        .toDF("signature", "b", "component_b", "size_b", "sketch_b", "block_b", "with_b")
    meet = (left["signature"] == right["signature"]) & (F.col("with") == F.col("block_b")) & (F.col("block") == F.col("with_b"))
    once = (F.col("block") < F.col("block_b")) | (F.col("a") < F.col("b"))
    return left.join(right, meet & once & (F.col("component") != F.col("component_b")) & possible) \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def linked_groups(signed: DataFrame, sketches: DataFrame | Callable[[DataFrame], DataFrame], words: int, texts_of: Callable[[DataFrame], DataFrame],
                  shingler: Shingler, percent: int) -> DataFrame:
    """Groups of texts linked by a Jaccard similarity of ``percent`` or more: ``(id, component)``.

    ``signed`` holds one row ``(signature, a)`` for each signature of text ``a``. It may
    also hold ``need``, the least number of signatures that ``a`` shares with others if it
    has a link at all. ``sketches`` holds ``(id, size, sketch)``, the number of shingles
    and ``words`` longs of ``parity_sketches``; ``texts_of`` returns ``(id, text)`` for a
    table of wanted ``id``. If few texts share a signature, ``sketches`` can be a function
    that makes the sketches from ``(id, text)``; the texts are then fetched once for all
    comparisons. Texts without a link do not appear in the result.
    """
    # The signatures are by far the largest table, so they are shuffled once. A text may sign in several rows.
    alike = Window.partitionBy("signature")
    members = stored(signed.withColumn("first", F.min("a").over(alike)).withColumn("last", F.max("a").over(alike))
                     .where("first < last").select(*signed.columns).distinct(), "shared-signatures")
    if "need" in signed.columns:
        able = stored(members.groupBy("a").agg(F.count("*").alias("shares"), F.min("need").alias("need")).where("shares >= need").select("a"), "able")
        members = stored(members.select("signature", "a").join(small_side(able), "a", "left_semi"), "members")
    else:
        able = stored(members.select("a").distinct(), "able")
    if callable(sketches):
        texts = stored(texts_of(able.withColumnRenamed("a", "id")), "texts")
        sketches = stored(sketches(texts), "sketches")

        def texts_of(wanted: DataFrame) -> DataFrame:
            return texts.join(small_side(wanted), "id", "left_semi")
    else:
        sketches = stored(sketches.join(small_side(able), F.col("id") == F.col("a"), "left_semi").dropDuplicates(["id"]), "sketches")
    of_a = sketches.select(F.col("id").alias("a"), "size", "sketch")
    of_b = sketches.select(F.col("id").alias("b"), F.col("size").alias("size_b"), F.col("sketch").alias("sketch_b"))
    possible = _may_link(percent, words)

    ends = members.withColumn("first", F.min("a").over(alike)).withColumn("last", F.max("a").over(alike))
    pairs = ends.select("a", F.explode(F.array("first", "last")).alias("b")).where("a <> b") \
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = _links(stored(pairs.join(of_a, "a").join(of_b, "b").where(possible).select("a", "b"), "candidates"), texts_of, shingler, percent)
    labels = connected_components(links)
    # The largest members are decided as well; _undecided leaves out the smallest.
    placed = ends.where("a < last").select("signature", "a").join(labels.select(F.col("id").alias("a"), "component"), "a", "left") \
        .withColumn("component", F.coalesce("component", "a"))
    rest = stored(_pairs_within(_undecided(placed).join(of_a, "a"), possible), "rest")
    if rest.isEmpty():
        return labels
    more = _links(rest, texts_of, shingler, percent)
    return labels if more.isEmpty() else connected_components(links.unionAll(more))
