"""Near-equal vectors by a forest of random-projection trees.

Each tree splits the vectors of a label again and again along random directions,
at the median, with an overlap so that close vectors rarely part. A dense group
lies within that overlap as a whole: splits would only copy it, so its node stays
in one piece. Vectors are compared exactly within leaves, large leaves in blocks.
Several trees make up for the pairs that one tree separates; a pair that meets in
several leaves is counted in one of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.components import connected_components
from fleetpulse.llm.storage import small_side, stored

TREES = 4
LEAF = 2048            # nodes of up to so many vectors are not split
BLOCK = 4096           # larger leaves are compared in blocks of about so many, two blocks a task
OVERLAP = 0.8          # what lies so near to the median goes both ways, in distances of the least similar linked pair
SHARE = 0.7            # two sides with more than this share of a node cost as much to compare as the node
_TILE = 1024           # vectors compared at a time


def _projections(levels: int, seed: int):
    """Unit direction of each vector (null if it has none) and its places along all split directions."""
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, places = [], []
            for values in batch.column("embedding").to_pylist():
                x = np.array([math.nan if v is None else v for v in values or [math.nan]], dtype=np.float64)
                # Scaling by the largest component first keeps the squares in range.
                top = np.abs(x).max(initial=0.0)
                if not np.isfinite(x).all() or top == 0:
                    units.append(None)
                    places.append(None)
                    continue
                x = x / top
                x /= np.sqrt(x @ x)
                units.append(x.tobytes())
                if len(x) not in directions:
                    directions[len(x)] = np.random.default_rng([seed, len(x)]).normal(size=(TREES * levels, len(x)))
                places.append(directions[len(x)] @ x)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(units, pa.binary()),
                 pa.array(places, pa.list_(pa.float64()))], names=["vec_id", "label", "unit", "places"])

    directions: dict[int, np.ndarray] = {}
    return project


def _roots(linked: np.ndarray, a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Smallest of the places 0..n-1 that each is connected to; ``linked[i, j]`` links ``a[i]`` with ``b[j]``."""
    root, row, column = np.full(n, -1), np.full(n, -1), np.full(n, -1)
    row[a], column[b] = np.arange(len(a)), np.arange(len(b))
    alone = np.ones(n, dtype=bool)
    alone[a[linked.any(axis=1)]] = False
    alone[b[linked.any(axis=0)]] = False
    root[alone] = np.flatnonzero(alone)
    for start in np.flatnonzero(~alone):
        reached = np.array([start]) if root[start] < 0 else np.array([], dtype=np.int64)
        while len(reached):
            root[reached] = start
            rows, columns = row[reached], column[reached]
            near = np.concatenate([b[linked[rows[rows >= 0]].any(axis=0)], a[linked[:, columns[columns >= 0]].any(axis=1)]])
            reached = np.unique(near[root[near] < 0])
    return root


def _linked(similarity: float):
    """Two blocks of a leaf, or one with itself: per vector the weight of new links, and the smallest id it is connected to."""
    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id").combine_chunks()
        ids, weight, block = table["vec_id"].to_numpy(), table["copies"].to_numpy().astype(np.float64), table["block"].to_numpy()
        here, leaves = table["leaf"][0].as_py(), table["leaves"].combine_chunks()
        a, b = (np.flatnonzero(block == table[side][0].as_py()) for side in ("low", "high"))
        within = table["low"][0] == table["high"][0]
        x = np.frombuffer(b"".join(table["unit"].to_pylist()), dtype=np.float64).reshape(len(ids), -1)
        # A pair that also shares a leaf with a smaller number is counted there.
        flat = leaves.values.to_numpy()
        owner = np.repeat(np.arange(len(ids)), np.diff(leaves.offsets.to_numpy()))
        names, column = np.unique(flat[flat < here], return_inverse=True)
        met = np.zeros((len(ids), len(names)), dtype=np.float32)
        met[owner[flat < here], column] = 1
        counts, linked = np.zeros(len(ids)), np.zeros((len(a), len(b)), dtype=bool)
        for at in range(0, len(a), _TILE):
            rows, near = a[at:at + _TILE], linked[at:at + _TILE]
            near[:] = x[rows] @ x[b].T >= similarity
            if within:
                np.fill_diagonal(near[:, at:], False)
            new = near & ~(met[rows] @ met[b].T > 0) if len(names) else near
            counts[rows] += new @ weight[b]
            if not within:
                counts[b] += weight[rows] @ new
        root = _roots(linked, a, b, len(ids))
        keep = (counts > 0) | (root != np.arange(len(ids)))
        return pa.table({"vec_id": ids[keep], "links": counts[keep].astype(np.int64), "root": ids[root[keep]]})
    return compare


def near_vectors(vectors: DataFrame, similarity: float = 0.93, seed: int = 11) -> DataFrame:
    """Group vectors of equal label whose cosine reaches ``similarity``.

    ``vectors`` needs ``vec_id`` (unique), ``embedding`` and ``label``; other columns
    are ignored. Returns one row per vector: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest ``vec_id`` reachable over links) and
    ``kept``, true for one vector of each component. Vectors without a label or a
    direction (null, empty or zero, or with a null or non-finite component) link with
    nothing. No pair below ``similarity`` is linked; nearly all pairs above it are found,
    in groups of any size and density.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"))
    largest = rows.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    levels = max(1, math.ceil(math.log(max(largest / LEAF, 1)) / -math.log(SHARE)))
    units = stored(rows.mapInArrow(_projections(levels, seed),
                                   "vec_id long, label string, unit binary, places array<double>"), "unit-vectors")
    usable = units.where("label is not null and unit is not null and vec_id is not null")
    # Equal vectors are compared once; each counts for all its copies.
    copies = stored(usable.groupBy("label", "unit").agg(F.min("vec_id").alias("vec_id"), F.min("places").alias("places"),
                                                        F.count(F.lit(1)).alias("copies")), "distinct-vectors")

    nodes = copies.select("vec_id", "places", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"), "label",
                          F.octet_length("unit").alias("width"))
    nodes = nodes.select("vec_id", "tree", "places", F.xxhash64("label", "width").alias("leaf"))
    # Places of two vectors differ by their distance, times a normal random number.
    margin = OVERLAP * math.sqrt(max(0.0, 2 - 2 * similarity))
    for level in range(levels):
        nodes = stored(nodes.withColumn("place", F.element_at("places", F.col("tree") * levels + level + 1)), "tree-nodes")
        cuts = nodes.groupBy("tree", "leaf").agg(
            F.count(F.lit(1)).alias("members"),
            F.percentile_approx("place", [1 - SHARE, 0.5, SHARE], 10000).alias("cut")).where(
            (F.col("members") > LEAF) & (F.col("cut")[1] - margin > F.col("cut")[0]) & (F.col("cut")[1] + margin < F.col("cut")[2]))
        cuts = stored(cuts.select("tree", "leaf", F.col("cut")[1].alias("cut")), "tree-cuts")
        if cuts.isEmpty():
            break
        sides = F.when(F.col("cut").isNull(), F.array("leaf")).otherwise(F.array_compact(F.array(
            F.when(F.col("place") <= F.col("cut") + margin, F.xxhash64("leaf", "tree", F.lit(0))),
            F.when(F.col("place") > F.col("cut") - margin, F.xxhash64("leaf", "tree", F.lit(1))))))
        nodes = nodes.join(cuts, ["tree", "leaf"], "left").select("vec_id", "tree", "places", F.explode(sides).alias("leaf"))

    # Trees that did not split a label share its leaf.
    leaves = nodes.groupBy("vec_id").agg(F.collect_set("leaf").alias("leaves"))    # a few per tree
    large = stored(nodes.groupBy("tree", "leaf").count().where(F.col("count") > BLOCK)
                   .select("leaf", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")).distinct(), "large-leaves")
    members = copies.select("vec_id", "unit", "copies").join(leaves, "vec_id") \
        .select("vec_id", "unit", "copies", "leaves", F.explode("leaves").alias("leaf")) \
        .join(small_side(large), "leaf", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("vec_id", "unit", "copies", "leaves", "leaf", "block",
                F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = stored(members.groupBy("leaf", "low", "high").applyInArrow(_linked(similarity), "vec_id long, links long, root long"),
                   "leaf-links")
    labels = connected_components(found.where("vec_id <> root").select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = copies.select("label", "unit", "copies", "vec_id").join(links, "vec_id", "left") \
        .join(labels.withColumnRenamed("id", "vec_id"), "vec_id", "left") \
        .select("label", "unit", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"),
                F.coalesce("component", "vec_id").alias("component"))
    return units.select("vec_id", "label", "unit").join(groups, ["label", "unit"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("vec_id"), F.lit(True)).alias("kept"))
