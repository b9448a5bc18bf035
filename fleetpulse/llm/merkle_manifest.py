"""A manifest that proves what every row of a dataset was when it was published.

The rows of each group (a source) form a hash tree in the order of their ids, and the
groups' tops form a tree again, whose top is the ``root`` of the dataset. A row's
``path`` lists the digests beside it on its way to the root: whoever holds the root can
check a single row with it, without the rest of the data.

Every node's digest is spread over the tree by its slot under its parent: one column
for each slot holds what stands there. All columns together hash to the parent; all
but the node's own are its siblings. Six levels are climbed at once within blocks of
729 nodes, so a table of a billion rows takes four steps, and no task needs more of a
group than a block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.storage import small_side, stored

FANOUT = 3
LEVELS = 6
BLOCK = FANOUT ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "array<struct<before: string, after: string>>"


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; null as a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold_path(digest: Column, path: Column) -> Column:
    """The root that a row with this digest leads to."""
    return F.aggregate(path, digest, lambda node, beside: F.sha2(F.concat(beside.before, node, beside.after), 256))


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the row up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside.before, beside.after)), ""), 256)


def _placed(nodes: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Number the nodes of every ``tree`` in ``order`` from 0 (``place``) and count them (``size``); also the largest size.

    Rows are sorted in ranges. Only the counts of (tree, range) are summed up, so a tree may span any number of ranges.
    """
    at = F.monotonically_increasing_id()        # the range in the upper bits, the row within it in the lower 33
    nodes = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).withColumn("at", at), "ordered-nodes")
    nodes = nodes.withColumn("range", F.shiftright("at", 33))
    counts = nodes.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    in_tree = Window.partitionBy("tree").orderBy("range")
    counts = stored(counts.select("tree", "range", (F.sum("n").over(in_tree) - F.col("n") - F.col("first")).alias("shift"),
                                  F.sum("n").over(Window.partitionBy("tree")).alias("size")), "range-sizes")
    placed = nodes.join(small_side(counts), ["tree", "range"]).withColumn("place", F.col("at") + F.col("shift"))
    return placed.drop("range", "at", "shift"), counts.agg(F.max("size")).first()[0] or 0


def _within_blocks(nodes: DataFrame) -> DataFrame:
    """Climb from every node to the top of its block: ``block``, ``top`` (its digest) and ``path``."""
    nodes = nodes.withColumns({"block": F.floor(F.col("place") / BLOCK), "top": F.col("digest"), "path": F.array().cast(_PATH)}) \
        .repartition("tree", "block")
    for level in range(LEVELS):
        width = FANOUT ** level
        slot = F.floor(F.col("place") / width) % FANOUT
        family = Window.partitionBy("tree", "block", F.floor(F.col("place") / (width * FANOUT)))
        slots = {f"slot_{i}": F.max(F.when(slot == i, F.col("top"))).over(family) for i in range(FANOUT)}
        beside = F.struct(F.concat_ws("", *(F.when(slot > i, F.col(c)) for i, c in enumerate(slots))).alias("before"),
                          F.concat_ws("", *(F.when(slot < i, F.col(c)) for i, c in enumerate(slots))).alias("after"))
        grows = F.col("size") > width       # a tree ends where a single node is left
        nodes = nodes.withColumns(slots).withColumns({
            "path": F.when(grows, F.concat("path", F.array(beside))).otherwise(F.col("path")),
            "top": F.when(grows, F.sha2(F.concat_ws("", *slots), 256)).otherwise(F.col("top"))}).drop(*slots)
    return nodes


def _climb(nodes: DataFrame, largest: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Path of every node to the top of its tree and on, as ``crown`` gives it for the top nodes (``tree, digest``).

    What ``crown`` returns besides ``tree`` and ``path`` is added to every node of the tree.
    """
    nodes = _within_blocks(nodes)
    tops = stored(nodes.where(F.col("place") % BLOCK == 0).select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("digest")), "block-tops")
    if largest > BLOCK:
        above = _climb(tops, -(-largest // BLOCK), crown).drop("size", "digest")
    else:
        above = crown(tops.select("tree", "digest")).withColumn("place", F.lit(0).cast("long"))
    above = above.withColumnsRenamed({"place": "block", "path": "onward"})
    return nodes.join(above, ["tree", "block"]).withColumn("path", F.concat("path", "onward")).drop("block", "top", "onward")


def _manifest(rows: DataFrame) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to rows of ``tree, id, digest`` and any other columns."""
    def root(tops: DataFrame) -> DataFrame:
        return tops.select("tree", F.array().cast(_PATH).alias("path"), F.col("digest").alias("root"))

    def subroots(tops: DataFrame) -> DataFrame:
        ordered, groups = _placed(tops.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest"), ["group"])
        return _climb(ordered, groups, root).select(F.col("group").alias("tree"), "path", F.col("digest").alias("subroot"), "root")

    placed, largest = _placed(rows, ["id", "digest"])
    return _climb(placed, largest, subroots)


def _digests(docs: DataFrame, fields: Sequence[str], group: str, key: str) -> DataFrame:
    # Groups sort bytewise with null first, and null equals null in joins.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    return docs.select(tree.alias("tree"), F.col(key).alias("id"), row_digest(fields).alias("digest"))


def dataset_manifest(docs: DataFrame, fields: Sequence[str] = FIELDS, group: str = "source", key: str = "doc_id") -> DataFrame:
    """The manifest of a dataset: ``key, leaf, subroot, root, path`` for every row.

    ``leaf`` is the digest of the row's ``fields``, ``subroot`` the top of its group.
    Groups are ordered bytewise, null first; rows by ``key``, null first, equal keys by
    digest. Repeated rows each have their own leaf. Other columns are ignored, and an
    empty table has an empty manifest.
    """
    return _manifest(stored(_digests(docs, fields, group, key), "row-digests")).select(
        F.col("id").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path")


def check_copy(docs: DataFrame, copy: DataFrame, fields: Sequence[str] = FIELDS, group: str = "source", key: str = "doc_id") -> DataFrame:
    """The manifest of ``docs`` and, for every row, whether ``copy`` still holds it unchanged.

    Adds to the columns of ``dataset_manifest``: ``folded_root``, the root that the
    copy's row leads to (null where the copy lacks the row), and ``verified``, whether
    that is the root. Keys should be unique: of rows of the copy that share one, the
    least digest counts.
    """
    received = _digests(copy, fields, group, key).groupBy(F.col("id").alias("received_id")).agg(F.min("digest").alias("received"))
    rows = _digests(docs, fields, group, key).join(received, F.col("id").eqNullSafe(F.col("received_id")), "left").drop("received_id")
    folded = _manifest(stored(rows, "row-digests")).withColumn("folded_root", fold_path(F.col("received"), F.col("path")))
    return folded.select(F.col("id").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root",
                         F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
