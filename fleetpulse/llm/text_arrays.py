"""Whole batches of texts as numpy arrays: bytes, words and word shingles.

Python loops over words are far too slow for a corpus, so the operators that
need words inside a task hash all words of a batch at once. Memory stays
bounded because a batch is cut into slices of about ``SLICE_BYTES`` of text; a
single longer text forms its own slice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
MAX_ROWS = 1 << 12

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after the other, and where each starts; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, *text_columns: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about SLICE_BYTES of text each."""
    sizes = sum(np.diff(text_bytes(batch.column(c))[1]) for c in text_columns)
    start = 0
    ends = np.cumsum(sizes)
    while start < batch.num_rows:
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + SLICE_BYTES)))
        stop = min(stop, start + MAX_ROWS, batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = h ^ (h >> _U(30))
    h = h * _U(0xBF58476D1CE4E5B9)
    h = h ^ (h >> _U(27))
    h = h * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes other than white space; no run crosses rows."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    inside = ~_SPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(data))]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(first)
    ends = np.flatnonzero(last) + 1
    rows = np.searchsorted(offsets, starts, side="right") - 1
    return starts, ends, rows


def _powers(base: np.uint64, count: int) -> np.ndarray:
    powers = np.full(count, base)
    powers[:1] = 1
    return np.multiply.accumulate(powers, out=powers)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of every span; spans ascend, do not overlap and are not empty."""
    if not len(starts):
        return np.zeros(0, _U)
    sums = np.zeros(len(data) + 1, _U)
    np.cumsum((data.astype(_U) + _U(1)) * _powers(_BASE, len(data)), out=sums[1:])
    # Divided by the power at its start, the sum of a span does not depend on its place.
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data))[starts])


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (ASCII letters lower-cased) and the row it stands in, in text order."""
    data, offsets = text_bytes(column)
    starts, ends, rows = word_spans(data, offsets)
    return span_hashes(_LOWER[data], starts, ends), rows


def _distinct(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, 52-bit hash) pairs packed in ascending 64-bit keys, and their number per row."""
    keys = np.sort((rows.astype(_U) << _U(52)) | (mix(hashes) >> _U(12)))
    if len(keys):
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    return keys, np.bincount((keys >> _U(52)).astype(np.int64), minlength=n_rows)


def letter_shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of ``width`` characters; a shorter text is one shingle, an empty one has none."""
    data, offsets = text_bytes(column)
    letters = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32).astype(_U) + _U(1)
    offsets = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    size = np.diff(offsets)
    multipliers = mix(np.arange(1, width + 1, dtype=_U)) | _U(1)
    full = np.zeros(max(0, len(letters) - width + 1), _U)
    for i in range(width):
        full += letters[i:i + len(full)] * multipliers[i]
    row_of = np.repeat(np.arange(len(size)), size)
    whole = row_of[:len(full)] == row_of[width - 1:] if len(full) else np.zeros(0, bool)
    rows, hashes = row_of[:len(full)][whole], full[whole]
    short = np.flatnonzero((size > 0) & (size < width))
    if len(short):
        sums = np.zeros(len(short), _U)
        for i in range(width - 1):
            has = size[short] > i
            sums[has] += letters[offsets[short[has]] + i] * multipliers[i]
        rows, hashes = np.concatenate([rows, short]), np.concatenate([hashes, sums])
    return rows, hashes


def letter_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct character shingles per row, in the form of ``shingle_sets``."""
    return _distinct(*letter_shingles(column, width), len(column))


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``width`` words per row, as (row, 52-bit hash) packed in ascending 64-bit keys.

    A text with fewer words has its whole word sequence as one shingle; one
    without words has none. Returns the keys and the number of shingles per row.
    """
    hashes, rows = word_hashes(column)
    n_rows = len(column)
    if not len(hashes):
        return np.zeros(0, _U), np.zeros(n_rows, np.int64)
    words = np.bincount(rows, minlength=n_rows)
    multipliers = mix(np.arange(1, width + 1, dtype=_U)) | _U(1)
    full = np.zeros(max(0, len(hashes) - width + 1), _U)
    for i in range(width):
        full += hashes[i:i + len(full)] * multipliers[i]
    same_row = rows[:len(full)] == rows[width - 1:] if len(full) else np.zeros(0, bool)
    shingles, at = full[same_row], rows[:len(full)][same_row]
    short = np.flatnonzero((words > 0) & (words < width))
    if len(short):
        first = np.cumsum(words) - words
        whole = np.zeros(len(short), _U)
        for i in range(width - 1):
            has = words[short] > i
            whole[has] += hashes[first[short[has]] + i] * multipliers[i]
        shingles = np.concatenate([shingles, whole + words[short].astype(_U)])
        at = np.concatenate([at, short])
    return _distinct(at, shingles, n_rows)


def parity_sketches(keys: np.ndarray, n_rows: int, words: int) -> np.ndarray:
    """Per row of a shingle set, the parity of the number of shingles that fall on each of ``64 * words`` bits.

    Each bit in which two sketches differ proves a shingle that only one of the sets has.
    ``words`` is a power of 2.
    """
    bits = 64 * words
    bit = keys & _U(bits - 1)
    odd = np.bincount((keys >> _U(52)).astype(np.int64) * bits + bit.astype(np.int64), minlength=n_rows * bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def fixed_lists(values: np.ndarray, width: int) -> pa.Array:
    """``values`` as a list column with ``width`` values in each row."""
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(values) + 1, width, dtype=np.int32)), pa.array(values))
