"""Quality rules for raw text: simple counts, and how much a text resembles trusted ones.

A multinomial over hashed n-grams (single words and word pairs) is counted over
trusted documents, another over the whole raw corpus. A document's score is the
logarithm of the likelihood ratio of the two, divided by its number of n-grams, so
that long and short texts share one threshold. No document is judged by chance:
equal texts always get equal verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.text_arrays import mix, slices, span_hashes, text_bytes, word_spans

BUCKET_BITS = 14       # the two multinomials share 16,384 hashed n-grams
TRUSTED_ROWS = 20_000  # trusted documents that the target is counted on, at most
PRIOR = 4              # n-grams per bucket that the raw corpus adds to the trusted ones
LEAST_SCORE = -0.05    # texts in the manner of the trusted ones score about 0, others less

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word as it is written, and its row."""
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_spans(data, offsets)
    return span_hashes(data, starts, ends), rows


def _buckets(words: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket and row of every word and of every pair of neighbouring words."""
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])
    same = rows[:-1] == rows[1:]
    grams = np.concatenate([words, pairs[same]])
    return (grams >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate([rows, rows[:-1][same]])


def _seen_before(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Marks every (row, hash) that equals an earlier one."""
    order = np.lexsort((hashes, rows))          # stable, so the first of equals stays first
    again = np.zeros(len(rows), dtype=bool)
    again[order[1:]] = (rows[order[1:]] == rows[order[:-1]]) & (hashes[order[1:]] == hashes[order[:-1]])
    return again


def repeated_words(words: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Words per row that lie in a run of three words which the row holds more than once."""
    whole = rows[:-2] == rows[2:]
    at = np.flatnonzero(whole)
    runs = mix(mix(words[at] + np.uint64(1)) * np.uint64(3) + words[at + 1]) * np.uint64(3) + words[at + 2]
    # The later ones of equal runs, found from both ends, are all of them.
    again = _seen_before(rows[at], runs) | _seen_before(rows[at][::-1], runs[::-1])[::-1]
    covered = np.zeros(len(words), dtype=bool)
    for i in range(3):
        covered[at[again] + i] = True
    return np.bincount(rows[covered], minlength=n_rows)


def repeated_lines(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Lines per row that hold a word and equal an earlier line of the row; ``starts`` are those of the words."""
    n_rows = len(offsets) - 1
    breaks = np.flatnonzero(data == 10)
    line_starts = np.union1d(offsets[:-1], breaks + 1)
    line_ends = np.append(line_starts[1:], len(data))
    line_ends -= np.isin(line_ends - 1, breaks)
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    rows = np.searchsorted(offsets, line_starts, side="right") - 1
    again = _seen_before(rows, span_hashes(data, line_starts, line_ends))
    return np.bincount(rows[again], minlength=n_rows)


def _count_rules(texts: pa.Array) -> list[np.ndarray]:
    """The columns of ``_COUNTS`` for each text."""
    data, offsets = text_bytes(texts)
    n = len(texts)
    starts, ends, rows = word_spans(data, offsets)
    letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols = np.concatenate([[0], np.cumsum(_SYMBOL[data])])
    chars = np.bincount(rows, letters[ends] - letters[starts], n).astype(np.int64)
    return [np.bincount(rows, minlength=n), chars, np.diff(symbols[offsets]), repeated_lines(data, offsets, starts),
            repeated_words(span_hashes(data, starts, ends), rows, n)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of each bucket in one partition: in all texts and in the trusted ones."""
    raw, target = np.zeros(1 << BUCKET_BITS, np.int64), np.zeros(1 << BUCKET_BITS, np.int64)
    for whole in batches:
        for batch in slices(whole, "text"):
            buckets, rows = _buckets(*_words(batch.column("text")))
            trusted = batch.column("trusted").to_numpy(zero_copy_only=False).astype(bool)
            raw += np.bincount(buckets, minlength=len(raw))
            target += np.bincount(buckets[trusted[rows]], minlength=len(raw))
    used = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(target[used])],
                                     names=["bucket", "n_raw", "n_target"])


def learn_ratios(docs: DataFrame, trusted: DataFrame, rows: int = TRUSTED_ROWS) -> np.ndarray:
    """Log-likelihood ratio of every bucket: trusted texts against all texts of ``docs``.

    ``trusted`` holds the ``doc_id`` of trusted documents, of which at most ``rows``
    (chosen by hash of the id) count; the raw side counts every text. Without
    trusted documents all ratios are 0.
    """
    ids = trusted.select(F.col("doc_id").cast("long").alias("trusted_id")).where("trusted_id is not null").distinct()
    ids = ids.orderBy(F.xxhash64("trusted_id"), "trusted_id").limit(rows)
    # The chosen ids are bounded by `rows`, so they fit every executor.
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    marked = texts.join(F.broadcast(ids), F.col("doc_id") == F.col("trusted_id"), "left") \
        .select("text", F.col("trusted_id").isNotNull().alias("trusted"))
    counts = marked.mapInArrow(_count_grams, "bucket long, n_raw long, n_target long") \
        .groupBy("bucket").agg(F.sum("n_raw").alias("n_raw"), F.sum("n_target").alias("n_target")).toPandas()
    raw, target = np.ones(1 << BUCKET_BITS), np.zeros(1 << BUCKET_BITS)
    raw[counts.bucket] += counts.n_raw
    target[counts.bucket] += counts.n_target
    # The raw corpus is the prior of the target, so that few trusted texts move the ratios little.
    raw /= raw.sum()
    target += raw * len(raw) * PRIOR
    return np.log(target / target.sum()) - np.log(raw)


def judge_by_rules(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE, least_words: int = 50,
                   most_repeated: int = 50) -> DataFrame:
    """Count, score and judge every whole text.

    Returns per row of ``docs`` (``doc_id, text``; other columns are ignored):
    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, those of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in runs of three that occur more than once;
    ``base_failed``, true below ``least_words`` words or above ``most_repeated``
    percent repeated ones; ``kept``, true if the counts pass and ``score`` reaches
    ``least_score``. A null or empty text has counts and score 0 and is not kept.
    Repeated rows are judged alike; an empty table gives an empty result.
    """
    ratios = learn_ratios(docs, trusted)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                texts = batch.column("text")
                buckets, rows = _buckets(*_words(texts))
                size = np.bincount(rows, minlength=len(texts))
                score = np.bincount(rows, ratios[buckets], len(texts)) / np.maximum(size, 1)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, _count_rules(texts)), pa.array(score)],
                                                 names=["doc_id", *_COUNTS, "score"])

    counted = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(judge, f"doc_id long, {', '.join(f'{c} long' for c in _COUNTS)}, score double")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return counted.select("doc_id", *_COUNTS, failed.alias("base_failed"),
                          (~failed & (F.col("score") >= least_score)).alias("kept"), "score")
