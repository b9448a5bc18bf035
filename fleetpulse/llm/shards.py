"""Spread documents over shards of equal size while linked documents stay together.

Balanced label propagation: every document starts in a random shard; round by
round, linked documents move to the shard where most of their neighbours' bytes
lie, as far as that shard's quota allows. Documents without links, and those that
overfull shards give up, then fill all shards to the same level, large ones first.
What is decided centrally is only a few numbers per shard.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored

BINS = 1024            # steps in which a shard's quota is granted
SLOT_ROWS = 4096       # rows numbered together
ROUNDS = 4


def _loads(placed: DataFrame, shards: int) -> list[int]:
    found = dict(placed.where("shard is not null").groupBy("shard").agg(F.sum("size")).collect())
    return [found.get(s, 0) for s in range(shards)]


def _propagate(linked: DataFrame, quota: float, shards: int) -> DataFrame:
    """Rounds of moves towards the neighbours' shard; ``quota`` is the most a shard may hold."""
    for _ in range(ROUNDS):
        loads = _loads(linked, shards)
        free = F.element_at(F.array(*[F.lit(max(0, int(quota - x))) for x in loads]), F.col("shard") + 1)
        # Bytes of each group of links per shard; a full shard attracts nobody.
        cells = linked.groupBy("link", "shard").agg(F.sum("size").alias("bytes"))
        goals = stored(cells.withColumn("free", free).groupBy("link").agg(
            F.sum("bytes").alias("group_bytes"), F.count(F.lit(1)).alias("apart"),
            F.max(F.when(F.col("free") > 0, F.struct("bytes", F.xxhash64("link", "shard"), "shard"))).shard.alias("goal"))
            .where("apart > 1 and goal is not null").drop("apart"), "goals")
        # A group moves as one, unless it is too large for a shard: then its documents move one by one.
        key = F.when(F.col("group_bytes") * 8 < quota, F.xxhash64("link")).otherwise(F.col("order"))
        wishes = stored(linked.join(goals, "link", "left")
                        .withColumn("bin", F.when(F.col("goal") != F.col("shard"), F.pmod(key, F.lit(BINS)))),
                        "wishes")
        asked = (wishes.where("bin is not null").groupBy("goal", "bin").agg(F.sum("size").alias("bytes"))
                 .orderBy("goal", "bin").collect())      # at most shards * BINS rows
        last, used = [-1] * shards, [0] * shards
        for goal, bin_, size in asked:
            used[goal] += size
            if used[goal] <= quota - loads[goal]:
                last[goal] = bin_
        if max(last) < 0:
            break
        granted = F.col("bin") <= F.element_at(F.array(*map(F.lit, last)), F.col("goal") + 1)
        linked = stored(wishes.select("doc_id", "size", "text_crc32", "link", "order",
                                      F.when(granted, F.col("goal")).otherwise(F.col("shard")).alias("shard")), "linked")
    return linked


def _level(loads: list[int], more: int) -> float:
    """The level to which shards can be filled with ``more`` bytes."""
    rising = sorted(loads)
    for n, filled in enumerate(accumulate(rising), 1):
        level = (filled + more) / n
        if n == len(rising) or level <= rising[n]:
            return level
    return 0.0


def _running_start(rows: DataFrame, keys: list[str], value: Column, chunks: int) -> DataFrame:
    """Adds ``start``: the sum of ``value`` over all earlier rows of ``keys``, in a fixed random order.

    Rows are cut into ``chunks`` by their order, so no task ranks more than one of them.
    """
    rows = rows.withColumn("chunk", F.pmod(F.shiftright("order", 20), F.lit(chunks)))
    sums = rows.groupBy(*keys, "chunk").agg(F.sum(value).alias("chunk_sum"))
    earlier = Window.partitionBy(*keys).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*keys, "chunk", F.coalesce(F.sum("chunk_sum").over(earlier), F.lit(0)).alias("offset"))
    before = (Window.partitionBy(*keys, "chunk").orderBy("order", "doc_id")
              .rowsBetween(Window.unboundedPreceding, -1))
    inside = rows.withColumn("inside", F.coalesce(F.sum(value).over(before), F.lit(0)))
    return inside.join(offsets, [*keys, "chunk"]).withColumn("start", F.col("offset") + F.col("inside")) \
        .drop("chunk", "offset", "inside")


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 5) -> DataFrame:
    """Assign every document to one of ``shards`` shards of nearly equal bytes.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Documents with
    equal texts are linked. Returns one row per input row: ``doc_id``, ``size`` (UTF-8
    bytes of the text plus 8; null has none), ``text_crc32`` (0 for a null text),
    ``shard`` and ``slot``, the row's gapless position in its shard from 0. Repeated
    rows are placed one by one. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.octet_length(text)).alias("link"),
        F.xxhash64("doc_id", F.lit(seed)).alias("order")), "shard-rows")
    count, total = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    quota = total / shards
    groups = stored(rows.groupBy("link").agg(F.count(F.lit(1)).alias("members")).where("members > 1"), "link-groups")
    linked = stored(rows.join(groups, "link", "left").withColumn(
        "shard", F.when(F.col("members") > 1, F.pmod("order", F.lit(shards)).cast("int"))).drop("members"), "linked-rows")
    names = ["doc_id", "size", "text_crc32", "link", "order", "shard"]
    pool = linked.where("shard is null").select(*names)
    held = _propagate(linked.where("shard is not null").select(*names), quota, shards)

    # Overfull shards give up documents in a random order.
    running = _running_start(held, ["shard"], F.col("size"), max(1, count // (shards * SLOT_ROWS)))
    held = stored(running.withColumn("over", F.col("start") + F.col("size") > quota).drop("start"), "held-rows")
    pool = stored(pool.unionByName(held.where("over").withColumn("shard", F.lit(None).cast("int")).select(*names)), "pool")
    placed = [held.where("not over").select(*names)]
    loads = _loads(placed[0], shards)

    # Large documents first: each later pass evens out what the one before left uneven.
    borders = pool.approxQuantile("size", [0.25, 0.5, 0.75, 0.9, 0.98], 0.001) if count else []
    edges = sorted({0.0, *borders, float(1 << 62)}, reverse=True)
    for high, low in zip(edges, edges[1:]):
        part = pool.where((F.col("size") > low) & (F.col("size") <= high))
        number, bytes_ = part.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
        if not number:
            continue
        level = _level(loads, bytes_)
        ends = list(accumulate(max(0.0, level - x) for x in loads))
        middle = F.col("start") + F.col("size") / 2
        shard = F.least(F.aggregate(F.array(*[F.lit(float(e)) for e in ends]), F.lit(0),
                                    lambda n, end: n + (end <= middle).cast("int")), F.lit(shards - 1))
        filled = _running_start(part.withColumn("all", F.lit(0)), ["all"], F.col("size"), number // SLOT_ROWS + 1)
        filled = stored(filled.withColumn("shard", shard).select(*names), "filled")
        placed.append(filled)
        loads = [a + b for a, b in zip(loads, _loads(filled, shards))]

    everything = placed[0]
    for part in placed[1:]:
        everything = everything.unionByName(part)
    slots = _running_start(everything, ["shard"], F.lit(1), max(1, count // (shards * SLOT_ROWS)))
    return slots.select("doc_id", "size", "text_crc32", "shard", F.col("start").cast("long").alias("slot"))
