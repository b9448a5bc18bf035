"""Find benchmark items inside documents, even when slightly edited (q-gram lemma).

If a passage contains an item with at most ``e`` edits, it keeps at least
``length - q + 1 - q * e`` of the item's character q-grams, all of them on nearly
the same diagonal (place in the document minus place in the item). Shared q-grams
are counted in overlapping bands of diagonals; only bands that reach this bound are
aligned with the item.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.text_arrays import slices, text_bytes

Q = 8                      # characters (bytes) of a q-gram, so that one fills a 64-bit number
BLOCK_BYTES = 4 << 20      # benchmark text that is held in memory at a time
PAIRS = 1 << 21            # shared q-grams counted together
CELLS = 1 << 19            # bytes of text and benchmark that are aligned together
_FAR = 1 << 29             # more edits than any text has
_FILTER_BITS = 22
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

# ASCII letters lose their case; white space and punctuation become a space.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[c for c in range(128) if not chr(c).isalnum()]] = 32


def plain_text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts without case, punctuation and repeated spaces: bytes, where each starts, and their old places."""
    data, offsets = text_bytes(texts)
    plain = _PLAIN[data]
    # Accented Latin capitals: the byte 0xC3, then 0x80 to 0x9E.
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
    plain[1:][capital] += 32
    space = plain == 32
    keep = ~space
    keep[1:] |= ~space[:-1]
    kept = np.flatnonzero(keep)
    return plain[kept], np.searchsorted(kept, offsets), kept


def q_grams(plain: np.ndarray) -> np.ndarray:
    """Every run of eight bytes as one number."""
    if len(plain) < Q:
        return np.zeros(0, np.uint64)
    x = plain.astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | (x[step:] << np.uint64(8 * step))
    return x


class Index(NamedTuple):
    """q-grams of a block of benchmark items, sorted, with the item of each and its first and last place.

    A q-gram that repeats inside an item has one entry for each stretch as long as a band is wide.
    """

    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    last_place: np.ndarray
    texts: list[np.ndarray]
    ids: list[int]
    edits: np.ndarray
    seen: np.ndarray


def build_index(ids: list[int], texts: list[str], edit_share: float) -> Index:
    """Index items of at least Q characters; shorter ones are no evidence of anything."""
    plain, offsets, _ = plain_text(pa.array(texts, pa.string()))
    items = [plain[a:b] for a, b in zip(offsets, offsets[1:])]
    items = [t[1 if len(t) and t[0] == 32 else 0:len(t) - (1 if len(t) > 1 and t[-1] == 32 else 0)] for t in items]
    chosen = [i for i, t in enumerate(items) if len(t) >= Q]
    items, ids = [items[i] for i in chosen], [ids[i] for i in chosen]
    grams = [q_grams(t) for t in items]
    flat = np.concatenate([*grams, np.zeros(0, np.uint64)])
    order = np.argsort(flat, kind="stable")
    counts = np.array([len(g) for g in grams], dtype=np.int64)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(counts) - counts, counts)
    seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
    seen[(flat * _SPREAD) >> np.uint64(64 - _FILTER_BITS)] = True
    # At least one q-gram has to survive the edits.
    edits = np.array([min(int(len(t) * edit_share), (len(t) - Q) // Q) for t in items], dtype=np.int64)
    item, gram, place = np.repeat(np.arange(len(items)), counts)[order], flat[order], place[order]
    stretch = place // (2 * edits[item] + 1)
    new = (gram[1:] != gram[:-1]) | (item[1:] != item[:-1]) | (stretch[1:] != stretch[:-1])
    first, last = np.flatnonzero(np.append(True, new)[:len(gram)]), np.flatnonzero(np.append(new, True)[:len(gram)])
    return Index(gram[first], item[first], place[first], place[last], items, ids, edits, seen)


def banded_edits(items: list[np.ndarray], regions: list[np.ndarray], start: np.ndarray, most: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each item into a part of its region, and the diagonal on which that part ends.

    Only a band of diagonals is looked at: on diagonal ``d``, byte ``i`` of an item faces byte ``i + d``
    of its region. ``start[k, d]`` is the cost of starting item ``k`` on diagonal ``d``. All items
    advance together, one byte at a time. Results above ``most[k]`` edits only mean "more than that":
    the band shrinks to the diagonals that can still stay within.
    """
    lengths = np.array([len(t) for t in items])
    text = np.zeros((len(items), lengths.max()), np.uint8)
    region = np.zeros((len(items), text.shape[1] + start.shape[1]), np.uint8)
    for k, (t, r) in enumerate(zip(items, regions)):
        text[k, :len(t)], region[k, :len(r)] = t, r
    low, row = 0, start.astype(np.int32)
    steps = np.arange(start.shape[1], dtype=np.int32)
    edits, ends = np.full(len(items), _FAR), np.zeros(len(items), np.int64)
    for i in range(text.shape[1]):
        if i % 32 == 0:
            left = most[:, None] - row
            alive = (left >= 0) & (lengths > i)[:, None]
            if not alive.any():
                break
            here = np.arange(row.shape[1])
            first = max(0, int(np.where(alive, here - left, len(here)).min()))
            last = int(np.where(alive, here + left, 0).max()) + 1
            row, low = row[:, first:last], low + first
            steps = steps[:row.shape[1]]
        new = row + (region[:, i + low:i + low + len(steps)] != text[:, i:i + 1])
        np.minimum(new[:, :-1], row[:, 1:] + 1, out=new[:, :-1])
        new -= steps
        row = np.minimum.accumulate(new, axis=1, out=new)
        row += steps
        done = lengths == i + 1
        if done.any():
            ends[done] = low + row[done].argmin(axis=1)
            edits[done] = row[done].min(axis=1)
    return edits, ends


def align(items: list[np.ndarray], regions: list[np.ndarray], spare: np.ndarray) -> list[tuple[int, int, int] | None]:
    """Where each item lies in its region with at most ``spare`` edits: start, end and edits, or nothing.

    A region is as long as its item and the band of diagonals together.
    """
    found: list[tuple[int, int, int] | None] = [None] * len(items)
    for k, (item, region) in enumerate(zip(items, regions)):
        if (at := region.tobytes().find(item.tobytes())) >= 0:
            found[k] = at, at + len(item), 0
    # Few edits need a narrow band, so small budgets come first.
    for share in (16, 4, 1):
        left = [k for k, place in enumerate(found) if not place]
        if not left:
            break
        budget = spare[left] // share
        widths = np.array([len(regions[k]) - len(items[k]) for k in left])
        start = np.where(np.arange(widths.max()) < widths[:, None], 0, _FAR)
        edits, ends = banded_edits([items[k] for k in left], [regions[k] for k in left], start, budget)
        hits = np.flatnonzero(edits <= budget)
        if not len(hits):
            continue
        # Read backwards from its end, the same alignment shows where the passage starts.
        edits, ends, hits = edits[hits], ends[hits], [left[h] for h in hits]
        most = int(edits.max())
        ends += [len(items[k]) for k in hits]
        away = np.arange(-most, most + 1)
        backwards = [np.concatenate([np.zeros(most, np.uint8), regions[k][:end][::-1][:len(items[k]) + most]])
                     for k, end in zip(hits, ends)]
        _, back = banded_edits([items[k][::-1] for k in hits], backwards,
                               np.tile(np.where(away < 0, _FAR, away), (len(hits), 1)), edits)
        for k, end, diagonal, cost in zip(hits, ends, back, edits):
            found[k] = int(end - len(items[k]) - diagonal + most), int(end), int(cost)
    return found


def _shared_grams(grams: np.ndarray, rows: np.ndarray, at: np.ndarray, index: Index, gap: int) -> tuple[np.ndarray, np.ndarray]:
    """(item, band of diagonals) as one number, and how many places of the texts share a q-gram with it there.

    Diagonals of different texts lie ``gap`` apart, so no band belongs to two of them.
    """
    low = np.searchsorted(index.grams, grams)
    many = np.searchsorted(index.grams, grams, side="right") - low
    pieces = np.searchsorted(np.cumsum(many), np.arange(PAIRS, many.sum(), PAIRS))
    all_keys, all_counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part in np.split(np.arange(len(at)), pieces):
        n = many[part]
        hit = np.repeat(low[part] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        item, place = index.item[hit].astype(np.int64), np.repeat(at[part] + (rows[part] + 1) * gap, n)
        stride = 2 * index.edits[item] + 1
        # A stretch of places touches two bands at most: those of its ends.
        band, other = (place - index.place[hit]) // stride, (place - index.last_place[hit]) // stride
        keys = np.concatenate([item << 40 | band, (item << 40 | other)[band != other]])
        keys, counts = np.unique(keys, return_counts=True)
        all_keys.append(keys)
        all_counts.append(counts)
    keys, owner = np.unique(np.concatenate(all_keys), return_inverse=True)
    return keys, np.bincount(owner, np.concatenate(all_counts), len(keys)).astype(np.int64)


def find_items(texts: pa.Array, index: Index) -> list[tuple[int, int, int, int, int]]:
    """(row, item, first byte, last byte + 1, edits) of every item found in the texts."""
    plain, offsets, old = plain_text(texts)
    grams = q_grams(plain)
    at = np.flatnonzero(index.seen[(grams * _SPREAD) >> np.uint64(64 - _FILTER_BITS)])
    rows = np.searchsorted(offsets, at, side="right") - 1
    inside = at + Q <= offsets[np.minimum(rows + 1, len(offsets) - 1)]
    at, rows = at[inside], rows[inside]
    if not len(at) or not len(index.texts):
        return []
    lengths = np.array([len(t) for t in index.texts])
    gap = int(lengths.max() + 2 * index.edits.max() + 2)
    keys, counts = _shared_grams(grams[at], rows, at, index, gap)
    # Bands are as wide as the diagonals one occurrence can touch, so it lies in one band or in two neighbours.
    following = np.minimum(np.searchsorted(keys, keys + 1), len(keys) - 1)
    together = counts + np.where(keys[following] == keys + 1, counts[following], 0)
    item = keys >> 40
    likely = np.flatnonzero(together >= (lengths - Q + 1 - Q * index.edits)[item])
    item = item[likely]
    likely, item = (v[np.argsort(lengths[item], kind="stable")] for v in (likely, item))
    spare = index.edits[item]
    # From the first diagonal of the two bands to the last, and as far to both sides as the edits can lead.
    first = (keys[likely] & ((1 << 40) - 1)) * (2 * spare + 1)
    row = np.searchsorted(offsets[:-1] + np.arange(1, len(offsets)) * gap, first + gap, side="right") - 1
    begin = first - (row + 1) * gap - spare
    end = begin + lengths[item] + 2 * (2 * spare + 1) + 2 * spare
    sizes = np.cumsum(end - begin)
    found, known = {}, {None: None}
    for chosen in np.split(np.arange(len(likely)), np.searchsorted(sizes, np.arange(CELLS, sizes[-1], CELLS)) if len(sizes) else []):
        names, fresh = [], {}
        for k in chosen:
            # Outside its text a region is blank.
            region = np.zeros(end[k] - begin[k], np.uint8)
            a, b = max(begin[k], offsets[row[k]]), min(end[k], offsets[row[k] + 1])
            if b - a < lengths[item[k]] - spare[k]:
                names.append(None)
                continue
            region[a - begin[k]:b - begin[k]] = plain[a:b]
            names.append((item[k], hashlib.blake2b(region, digest_size=16).digest()))
            if names[-1] not in known:
                fresh[names[-1]] = region
        if fresh:
            which = [i for i, _ in fresh]
            known.update(zip(fresh, align([index.texts[i] for i in which], list(fresh.values()), index.edits[which])))
        for k, name in zip(chosen, names):
            if known[name]:
                start, stop, edits = known[name]
                start, stop = max(begin[k] + start, offsets[row[k]]), min(begin[k] + stop, offsets[row[k] + 1])
                found.setdefault((int(row[k]), int(item[k]), int(stop)), (int(old[start]), int(old[stop - 1]) + 1, edits))
    return [(r, i, *span) for (r, i, _), span in found.items()]


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, edit_share: float = 0.06) -> DataFrame:
    """Every occurrence of a benchmark item in a document with at most ``edit_share`` edits per character.

    ``docs`` needs ``doc_id, text``, ``benchmark`` needs ``item_id, text``. Case,
    punctuation and spacing do not count as edits. Returns ``doc_id, item_id``, the
    passage's character positions ``start`` and ``stop`` in the text, and ``edits``.
    Documents without an occurrence do not appear; null or empty texts match nothing,
    nor do items of fewer than eight characters. The benchmark is searched in blocks
    of bounded size, each against all documents.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    result = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id").collect()
        index = docs.sparkSession.sparkContext.broadcast(
            build_index([x.item_id for x in part], [x.text for x in part], edit_share))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in slices(whole, "text"):
                    found = find_items(batch.column("text"), index.value)
                    if not found:
                        continue
                    data, offsets = text_bytes(batch.column("text"))
                    row, item, start, stop, edits = (np.array(c) for c in zip(*found))
                    letter = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                    first = letter[offsets[row]]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row)),
                         pa.array([index.value.ids[i] for i in item], pa.int64()),
                         pa.array(letter[start] - first), pa.array(letter[stop] - first), pa.array(edits)],
                        names=["doc_id", "item_id", "start", "stop", "edits"])

        found = rows.mapInArrow(search, "doc_id long, item_id long, start long, stop long, edits long")
        result = found if result is None else result.unionAll(found)
    return result
