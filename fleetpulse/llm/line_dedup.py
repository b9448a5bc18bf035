"""Keep one of all lines that are equal or nearly equal across documents.

One pass over the texts gives every line an id made from its bytes and a MinHash
signature of its character shingles, cut into bands. Lines that agree on a band are
compared exactly, and a distributed union-find turns the links into groups. The first
line of each group stays. Texts are read again only for lines that may have a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import small_side, stored
from fleetpulse.llm.text_arrays import (
    fixed_lists, letter_sets, letter_shingles, mix, parity_sketches, slices, span_hashes, text_bytes, word_spans)
from fleetpulse.llm.verified_links import linked_groups

SHINGLE = 5            # characters
# A pair of similarity 0.8 meets in one of the bands with probability 0.992. Lines of one language share some
# shingles by chance; with six rows in a band hardly any of them meet, however many lines there are.
BANDS, ROWS = 16, 6
SKETCH_WORDS = 32      # longs in the sketch of a line; narrower ones do not tell long lines just below 80 % apart
_PIECE = 1 << 17       # bytes of lines signed at once, which fit the processor's cache
_U = np.uint64
_LINES = "doc_id long, line_no long, id long, bands array<long>"


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All bytes, and start, end, row and id of every line; a blank line has id 0."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    rows = np.concatenate([np.arange(len(texts)), np.searchsorted(offsets, breaks, side="right") - 1])
    starts = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((starts, rows))
    starts, rows = starts[order], rows[order]
    ends = np.append(starts[1:], len(data) + 1) - 1
    last = np.append(rows[1:] != rows[:-1], True)
    ends[last] = offsets[rows[last] + 1]
    filled = starts < ends
    unsure = np.flatnonzero(filled)
    unsure = unsure[data[starts[unsure]] <= 32]      # lines that begin with white space may have nothing else
    words = word_spans(*text_bytes(_texts(data, starts[unsure], ends[unsure])))[2]
    filled[unsure] = np.bincount(words, minlength=len(unsure)) > 0
    ids = np.zeros(len(starts), _U)
    ids[filled] = mix(span_hashes(data, starts[filled], ends[filled]) + (ends - starts)[filled].astype(_U)) | _U(1)
    return data, starts, ends, rows, ids.view(np.int64)


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans, which ascend, as a text column."""
    size = ends - starts
    at = np.arange(size.sum()) + np.repeat(starts - (np.cumsum(size) - size), size)
    offsets = np.concatenate([[0], np.cumsum(size)])
    return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(data[at]))


def _band_keys(hashes: np.ndarray, first: np.ndarray, seed: int) -> np.ndarray:
    """MinHash of every set, ``BANDS`` keys each; a set's hashes begin at ``first`` and may repeat."""
    mixed = np.empty_like(hashes)
    found = np.zeros((BANDS, len(first)), _U)
    draw = np.random.default_rng(seed).integers(0, 1 << 32, (BANDS, ROWS), dtype=np.uint64).astype(np.uint32) | np.uint32(1)
    for band in range(BANDS):
        for times in draw[band]:
            np.multiply(hashes, times, out=mixed)
            found[band] = found[band] * _U(0x9E3779B97F4A7C15) + np.minimum.reduceat(mixed, first)
        found[band] = mix(found[band] + _U(band + 1))
    return found.T


def _signatures(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """The band keys of the given lines, which ascend and are not empty, one line after the other."""
    filled = np.cumsum(ends - starts)
    found, at = [np.zeros(0, np.int64)], 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(filled, (filled[at - 1] if at else 0) + _PIECE)))
        rows, hashes = letter_shingles(_texts(data, starts[at:stop], ends[at:stop]), SHINGLE)
        order = np.argsort(rows, kind="stable") if (rows[1:] < rows[:-1]).any() else slice(None)
        first = np.searchsorted(rows[order], np.arange(len(starts[at:stop])))
        found.append(_band_keys((mix(hashes[order]) >> _U(32)).astype(np.uint32), first, seed).ravel().view(np.int64))
        at = stop
    return np.concatenate(found)


def _sign(batches: Iterator[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """One row per line; of equal lines in a slice of texts only the first carries a signature."""
    for whole in batches:
        for batch in slices(whole, "text"):
            valid = batch.filter(batch.column("text").is_valid())
            data, starts, ends, rows, ids = _lines(valid.column("text"))
            signed, at = np.unique(ids, return_index=True)
            at = np.sort(at[signed != 0])
            place = np.full(len(ids), -1)
            place[at] = np.arange(len(at))
            bands = fixed_lists(_signatures(data, starts[at], ends[at], seed), BANDS)
            yield pa.RecordBatch.from_arrays([
                valid.column("doc_id").take(pa.array(rows)), pa.array(np.arange(len(rows)) - np.searchsorted(rows, rows)),
                pa.array(ids, mask=ids == 0), bands.take(pa.array(place, mask=place < 0))],
                names=["doc_id", "line_no", "id", "bands"])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of shingles and parity sketch of every line."""
    for whole in batches:
        for batch in slices(whole, "text"):
            keys, counts = letter_sets(batch.column("text"), SHINGLE)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(counts.astype(np.int64)),
                fixed_lists(parity_sketches(keys, batch.num_rows, SKETCH_WORDS), SKETCH_WORDS)], names=["id", "size", "sketch"])


def _marks(wanted: DataFrame) -> np.ndarray:
    """A bit table that has the bit of every wanted id set, with 64 bits or more for each id up to 32 MB in all."""
    bits = min(28, max(16, (64 * wanted.count()).bit_length()))
    bit = F.shiftrightunsigned("id", 64 - bits)
    words = wanted.groupBy(F.shiftright(bit, 6).alias("word")) \
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(id, {64 - bits}) & 63 as int))")).alias("marks")).toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[words.column("word").to_numpy()] = words.column("marks").to_numpy()
    return table.view(_U)


def _find(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Id and text of the lines whose bit is marked: all wanted lines and a few others."""
    shift = _U(65 - (64 * len(marks)).bit_length())
    for whole in batches:
        for batch in slices(whole, "text"):
            data, starts, ends, _, ids = _lines(batch.column("text"))
            bit = ids.view(_U) >> shift
            chosen = np.flatnonzero((marks[bit >> _U(6)] >> (bit & _U(63)) & _U(1)).astype(bool) & (ids != 0))
            chosen = np.sort(chosen[np.unique(ids[chosen], return_index=True)[1]])
            yield pa.RecordBatch.from_arrays([pa.array(ids[chosen]), _texts(data, starts[chosen], ends[chosen]).cast(pa.string())],
                                             names=["id", "text"])


def repeated_lines(docs: DataFrame, percent: int = 80, seed: int = 23) -> DataFrame:
    """Decide for every line of every document whether it stays.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per line: ``doc_id, line_no`` (from 0), ``first_doc_id, first_line_no`` (the line of
    its group with the smallest document and number) and ``kept``. Blank lines are
    always kept and form no group. Null texts have no lines, and an empty table gives an
    empty result. Rows that share a ``doc_id`` also share their decisions.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    lines = stored(docs.mapInArrow(partial(_sign, seed=seed), _LINES), "signed-lines")
    places = lines.select("doc_id", "line_no", "id")
    first = F.min(F.struct("doc_id", "line_no")).alias("first")

    def texts_of(wanted: DataFrame) -> DataFrame:
        # Tasks pick the lines out of the texts, so that no whole text is shuffled.
        found = docs.select("text").mapInArrow(partial(_find, marks=_marks(wanted)), "id long, text string")
        return found.dropDuplicates(["id"]).join(small_side(wanted), "id", "left_semi")

    signed = lines.where("bands is not null").select(F.explode("bands").alias("signature"), F.col("id").alias("a"))
    labels = linked_groups(signed, lambda texts: texts.mapInArrow(_sketch, "id long, size long, sketch array<long>"),
                           SKETCH_WORDS, texts_of, partial(letter_sets, width=SHINGLE), percent)
    # Equal lines share their id, nearly equal ones their component.
    firsts = places.where("id is not null").groupBy("id").agg(first, F.count("*").alias("copies")) \
        .join(stored(labels, "line-groups"), "id", "left")
    firsts = stored(firsts.where("copies > 1 or component is not null").withColumn("component", F.coalesce("component", "id")), "first-lines")
    heads = firsts.groupBy("component").agg(F.min("first").alias("head"))
    heads = stored(firsts.join(heads, "component").select("id", "head"), "line-heads")
    own = F.struct("doc_id", "line_no")
    head = F.when(F.col("id").isNotNull(), F.coalesce("head", own))     # a line without others like it heads itself
    return places.join(heads, "id", "left").select(
        "doc_id", "line_no", head.doc_id.alias("first_doc_id"), head.line_no.alias("first_line_no"),
        F.coalesce(head.eqNullSafe(own) | F.col("id").isNull(), F.lit(True)).alias("kept"))


def without_repeated_lines(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """``docs`` with the text of every document reduced to the lines that ``repeated_lines`` keeps."""
    dropped = decisions.where("not kept").groupBy(F.col("doc_id").alias("_id")) \
        .agg(F.collect_set(F.col("line_no").cast("int")).alias("_dropped"))
    lines = F.filter(F.split("text", "\n"), lambda line, i: ~F.coalesce(F.array_contains("_dropped", i), F.lit(False)))
    return docs.join(dropped, docs.doc_id == F.col("_id"), "left") \
        .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))) \
        .select(*docs.columns)
