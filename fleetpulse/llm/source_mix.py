"""Mix sources to target weights by pivotal rounding of copy numbers.

A source that should appear 1.4 times gives every document one copy and a 0.4
chance of another. Independent draws would miss the target by chance; pivotal
rounding does not: two documents meet, and a random one of them takes probability
mass from the other until one of the two is settled. The unsettled one meets the
next document. Blocks of documents of similar size settle side by side, and what
each leaves over meets in a reduction tree, so no task ever sees a whole source.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored

ONE = 1 << 40          # probability mass of one copy; whole numbers keep the sum exact
FAN_IN = 32            # documents or left-overs that meet in one block, on average
_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], volume: float, most: float) -> DataFrame:
    """Target size of every source: ``source, source_size, target``.

    Sources in code-point order (null last) take ``weights`` in turn. They share
    ``volume`` times the whole size by weight; what exceeds ``most`` times a
    source's own size is shared among the others. One row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", weight).withColumn("ceiling", F.col("source_size") * most))
    # Sources reach their ceiling in this order; `level` is the size per weight if all before have reached theirs.
    by_ceiling = Window.orderBy(F.col("ceiling") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_ceiling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everything) * volume - F.coalesce(F.sum("ceiling").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    fits = F.when(F.col("level") * F.col("weight") <= F.col("ceiling"), F.col("level"))
    return (sources.withColumn("level", level).withColumn("level", F.max(fits).over(everything))
            .select("source", "source_size",
                    F.coalesce(F.least("ceiling", F.col("level") * F.col("weight")), "ceiling").alias("target")))


def _meet(state: Column, other: Column, seed: int) -> Column:
    """One pivotal step between the unsettled document and the next one."""
    total = state.mass + other.mass
    draw = F.xxhash64(state.id, other.id, F.lit(seed))
    below = total < ONE
    # Below one copy in all, one document takes everything; above, one gets its copy and the other the rest.
    other_wins = F.when(below, F.pmod(draw, F.greatest(total, F.lit(1))) < other.mass) \
        .otherwise(F.pmod(draw, 2 * ONE - total) < ONE - state.mass)
    stays_other = F.when(below, other_wins).otherwise(~other_wins)
    settled = F.when(below, F.array().cast("array<long>")).otherwise(
        F.array(F.when(other_wins, other.id).otherwise(state.id)))
    return F.struct(F.when(stays_other, other.id).otherwise(state.id).alias("id"),
                    F.when(below, total).otherwise(total - ONE).alias("mass"),
                    F.concat(state.won, settled).alias("won"))


def _settle(docs: DataFrame, keys: list[str], order: Column, seed: int) -> DataFrame:
    """Fold each group of unsettled documents into one, with the ids that won a copy on the way."""
    rows = F.array_sort(F.collect_list(F.struct(order.alias("rank"), "id", "mass")))
    start = F.struct(F.element_at("rows", 1).id.alias("id"), F.element_at("rows", 1).mass.alias("mass"),
                     F.array().cast("array<long>").alias("won"))
    folded = F.aggregate(F.slice("rows", 2, F.size("rows")), start, lambda s, x: _meet(s, x, seed))
    return (docs.groupBy(*keys).agg(rows.alias("rows")).select(*keys, folded.alias("state"))
            .select(*keys, "state.*"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), volume: float = 1.5,
                most: float = 2.0, seed: int = 17) -> DataFrame:
    """Number of copies of every document in a mix of ``volume`` times the whole size.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    A document's size is its number of words (null text: 0). Returns one row per
    document: ``doc_id, size, source_size, target`` (its source's target), ``taken``
    (``copies * size``), ``source`` and ``copies``. The same input gives the same mix.
    Rows that share an id, or have none, share their number of copies. An empty
    table gives an empty result.
    """
    sizes = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "source",
                               F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long").alias("size")),
                   "document-sizes")
    targets = stored(source_targets(sizes, weights, volume, most), "source-targets")
    same_source = sizes.source.eqNullSafe(targets.source)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    planned = (sizes.join(targets, same_source)
               .select("doc_id", sizes.source, "size", "source_size", "target", share.alias("share"))
               .withColumn("base", F.floor("share").cast("long")))

    # Classes of like size: mass that moves inside one hardly changes the number of words taken.
    level = 0
    while FAN_IN ** (level + 1) < sizes.count():
        level += 1
    left = planned.where("share > base").select(
        "source", F.floor(F.log2(F.col("size") + 1) * 8).cast("int").alias("class"), F.col("size").alias("rank"),
        F.col("doc_id").alias("id"), F.round((F.col("share") - F.col("base")) * ONE).cast("long").alias("mass"))
    left = left.withColumn("block", F.xxhash64("id", F.lit(seed)))
    won = []
    for depth in range(level, -1, -1):
        block = F.pmod("block", F.lit(FAN_IN ** depth)).alias("block")
        left = stored(_settle(left.select("source", "class", block, "id", "mass", "rank"),
                              ["source", "class", "block"], F.col("rank"), seed + depth), "unsettled")
        won.append(left.select(F.explode("won").alias("id")))
        left = left.select("source", "class", "block", "id", "mass", F.col("class").alias("rank"))
    last = stored(_settle(left, ["source"], -F.col("class"), seed - 1), "unsettled")
    won.append(last.select(F.explode("won").alias("id")))
    won.append(last.where(F.pmod(F.xxhash64("id", F.lit(seed - 2)), F.lit(ONE)) < F.col("mass")).select("id"))
    extra = reduce(DataFrame.unionAll, won).distinct().select("id", F.lit(1).alias("one"))

    copies = F.col("base") + F.coalesce("one", F.lit(0))
    return (planned.join(extra, F.col("doc_id").eqNullSafe(F.col("id")), "left")
            .select("doc_id", "size", "source_size", F.col("target").cast("double").alias("target"),
                    (copies * F.col("size")).alias("taken"), "source", copies.alias("copies")))
