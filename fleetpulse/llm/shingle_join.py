"""Exact similarity join of documents on their word shingles (PartEnum signatures).

Two sets whose Jaccard similarity reaches the threshold differ in a bounded
number of elements. The element domain is therefore cut into groups of
partitions, and every set signs each combination of all but a few partitions of
a group: similar sets agree on at least one signature, whatever their texts.
Sets are banded by size, so that sets of one band share one layout; a set close
to the next band signs for that band as well.

Candidates are then verified on the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from math import exp, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import small_side, stored
from fleetpulse.llm.text_arrays import fixed_lists, mix, parity_sketches, shingle_sets, slices
from fleetpulse.llm.verified_links import linked_groups

_U = np.uint64
_SETS = "doc_id long, n_shingles long, set_a long, set_b long, need int, sketch array<long>, signatures array<long>"
SKETCH_WORDS = 16      # longs in the sketch of a set


class Band(NamedTuple):
    """Layout of the signatures of sets with ``low`` to ``high`` elements."""

    low: int
    high: int
    groups: int
    parts: int
    chosen: int
    blank: int
    need: int


def _blank_groups(size: int, groups: int) -> int:
    """How many spare groups of two partitions cover those that a set of ``size`` elements leaves half empty.

    Were they not covered, the empty partitions of large sets would have to sign, and
    large sets that have nothing in common would meet there.
    """
    blank = 2
    while blank < groups // 2:
        expected = 2 * (groups + blank) * exp(-size / (2 * (groups + blank)))
        if blank >= expected + 3 * sqrt(expected):
            break
        blank += 1
    return blank


def size_bands(percent: int, largest: int) -> list[Band]:
    """Bands up to ``largest`` elements for a similarity of ``percent`` or more.

    Sets of at most ``high`` elements differ in at most ``apart`` of them. Each group
    of partitions tolerates ``parts - chosen`` differing partitions, so two similar
    sets agree on a signature in all but ``apart // 2`` groups. Spare groups make the
    number of agreements telling: ``blank`` of them may be empty and are left out, and
    a set that shares fewer than ``need`` signatures with others is similar to none.
    """
    bands, low = [], 1
    while low <= largest:
        high = max(low, int(low * 1.5))
        apart = 2 * (100 - percent) * high // (100 + percent)
        if apart <= 3:
            high = ((apart + 1) * (100 + percent) - 1) // (2 * (100 - percent))
            bands.append(Band(low, high, 1, apart + 2 if apart else 1, 2 if apart else 1, 0, 1))
        elif apart < 24:
            need = 1 + apart // 8
            bands.append(Band(low, high, apart // 2 + 1 + need, 3, 2, 1, need))
        else:
            need = 1 + apart // 16
            blank = _blank_groups(percent * low // 100, apart // 2 + need)
            bands.append(Band(low, high, apart // 2 + blank + need, 2, 1, blank, need))
        low = high + 1
    return bands


def _sum_by(cell: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Wrapping 64-bit sums of ``values`` per cell (exact in two 32-bit halves)."""
    high = np.bincount(cell, (values >> _U(32)).astype(np.float64), n)
    low = np.bincount(cell, (values & _U(0xFFFFFFFF)).astype(np.float64), n)
    return (high.astype(_U) << _U(32)) + low.astype(_U)


def _band_signatures(keys: np.ndarray, rows: np.ndarray, number: int, band: Band) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the sets in ``rows`` under one band's layout, as (row, signature)."""
    row_of = (keys >> _U(52)).astype(np.int64)
    place = np.full(int(row_of[-1]) + 1, -1)
    place[rows] = np.arange(len(rows))
    taken = place[row_of] >= 0
    element, at = mix((keys[taken] & _U((1 << 52) - 1)) + _U(number << 52)), place[row_of[taken]]
    cells = band.groups * band.parts
    part = ((element >> _U(32)) * _U(cells) >> _U(32)).astype(np.int64)
    sums = _sum_by(at * cells + part, mix(element), len(rows) * cells).reshape(len(rows), band.groups, band.parts)
    picks = [np.array(c) for c in combinations(range(band.parts), band.chosen)]
    picked = np.stack([sums[:, :, c].sum(axis=2, dtype=_U) for c in picks], axis=2)
    empty = picked == 0
    # An empty combination says nothing about a text; only sets with many of them have to be found through them.
    drop = empty & (empty.any(axis=2).sum(axis=1) <= band.blank)[:, None, None]
    place_id = np.arange(band.groups * len(picks), dtype=_U).reshape(1, band.groups, len(picks))
    signed = mix(picked + mix(place_id + _U((number + 1) << 32)))
    keep = ~drop
    return np.repeat(rows, keep.sum(axis=(1, 2))), signed[keep]


def _signed_sets(width: int, percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                keys, counts = shingle_sets(batch.column("text"), width)
                n = batch.num_rows
                need = np.full(n, 1 << 20, dtype=np.int32)
                found_rows, found = [np.zeros(0, np.int64)], [np.zeros(0, _U)]
                for number, band in enumerate(size_bands(percent, int(counts.max()) * 100 // percent + 1)):
                    reach = -(-percent * band.low // 100)
                    rows = np.flatnonzero((counts >= max(1, reach)) & (counts <= band.high))
                    # Where no element may differ, equal sets have already met.
                    if len(rows) and band.parts > 1:
                        need[rows] = np.minimum(need[rows], band.need)
                        r, s = _band_signatures(keys, rows, number, band)
                        found_rows.append(r)
                        found.append(s)
                rows, signatures = np.concatenate(found_rows), np.concatenate(found)
                order = np.argsort(rows, kind="stable")
                ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))]).astype(np.int32)
                at = (keys >> _U(52)).astype(np.int64)
                element = keys & _U((1 << 52) - 1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").cast(pa.int64()), pa.array(counts.astype(np.int64)),
                    pa.array(_sum_by(at, mix(element), n).view(np.int64)),
                    pa.array(_sum_by(at, mix(element ^ _U(0x5BF03635)), n).view(np.int64)),
                    pa.array(need), fixed_lists(parity_sketches(keys, n, SKETCH_WORDS), SKETCH_WORDS),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(signatures[order].view(np.int64))),
                ], names=["doc_id", "n_shingles", "set_a", "set_b", "need", "sketch", "signatures"])
    return sign


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are linked by a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (unique) and ``text``; other columns are ignored.
    Returns one row per document: ``doc_id``, ``n_shingles`` (size of its set of
    ``width``-word shingles) and ``component_id``, the smallest ``doc_id``
    reachable over links. No link is missed. Documents without words, with null
    text or with a null id link with nothing and form their own component.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(texts.mapInArrow(_signed_sets(width, percent), _SETS), "shingle-sets")
    filled = sets.where("n_shingles > 0 and doc_id is not null")

    # Equal sets first: from here on the first document stands for all its copies.
    alike = ["n_shingles", "set_a", "set_b"]
    firsts = stored(filled.groupBy(*alike).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
                    .where("copies > 1").drop("copies"), "set-firsts")
    copies = stored(filled.select("doc_id", *alike).join(firsts, alike).where("doc_id <> first").select("doc_id", "first"),
                    "set-copies")
    signed = (filled.join(small_side(copies.select("doc_id")), "doc_id", "left_anti")
              .select(F.explode("signatures").alias("signature"), F.col("doc_id").alias("a"), "need"))

    def texts_of(wanted: DataFrame) -> DataFrame:
        return texts.withColumnRenamed("doc_id", "id").join(small_side(wanted), "id", "left_semi")

    sketches = filled.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "sketch")
    labels = linked_groups(signed, sketches, SKETCH_WORDS, texts_of, partial(shingle_sets, width=width), percent)
    named = sets.select("doc_id", "n_shingles").join(copies.withColumnRenamed("doc_id", "copy_id"),
                                                     F.col("doc_id") == F.col("copy_id"), "left") \
        .withColumn("first", F.coalesce("first", "doc_id"))
    return named.join(stored(labels, "document-groups"), F.col("first") == F.col("id"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
