"""Text quality by attention over passages (multiple-instance learning).

Only whole documents carry labels, yet often a single passage makes a document
bad. Every passage of 64 words is encoded from its character make-up and word
repetition; a gated attention layer learns, from document labels alone, which
passages matter; the attention-weighted passage representation gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.labelled_sample import held_out, labelled_sample
from fleetpulse.llm.text_arrays import slices, text_bytes, word_hashes, word_spans

PASSAGE_WORDS = 64
SAMPLE_ROWS = 6000     # labelled documents the model is fitted on, about
STRETCHES = 512        # rows of features that a document can take on Spark's driver
_UNITS, _GATE = 24, 12

# One class for every ASCII mark, one each for digits, capitals, small letters, spaces, line ends, rest.
_CLASS = np.zeros(256, dtype=np.int64)
for _i, _c in enumerate(c for c in range(33, 127) if not chr(c).isalnum()):
    _CLASS[_c] = 6 + _i
_CLASS[48:58], _CLASS[65:91], _CLASS[97:123], _CLASS[32], _CLASS[10] = 1, 2, 3, 4, 5
_CLASSES = int(_CLASS.max()) + 1
FEATURES = _CLASSES + 3


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage and the row it belongs to; a text without words is one blank passage."""
    data, offsets = text_bytes(texts)
    starts, ends, rows = word_spans(data, offsets)
    n = len(texts)
    words = np.bincount(rows, minlength=n)
    pieces = np.maximum(1, -(-words // PASSAGE_WORDS))
    first_piece = np.cumsum(pieces) - pieces
    place = np.arange(len(rows)) - np.repeat(np.cumsum(words) - words, words)
    piece = first_piece[rows] + place // PASSAGE_WORDS
    total = int(pieces.sum())
    x = np.zeros((total, FEATURES), dtype=np.float32)
    if len(rows):
        # Bytes belong to the passage of the last word that started; leading white space is left out.
        of_byte = np.repeat(piece, np.diff(np.append(starts, len(data))))
        counts = np.bincount(of_byte * _CLASSES + _CLASS[data[starts[0]:]], minlength=total * _CLASSES)
        counts = counts.reshape(total, _CLASSES)
        size = np.maximum(counts.sum(axis=1, keepdims=True), 1)
        x[:, :_CLASSES] = np.sqrt(counts / size)
        in_piece = np.maximum(np.bincount(piece, minlength=total), 1)
        hashes, _ = word_hashes(texts)
        keys = np.sort((piece.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=total)
        x[:, -3] = distinct / in_piece
        x[:, -2] = np.log1p(np.bincount(piece, ends - starts, total) / in_piece)
        x[:, -1] = np.log1p(np.bincount(piece, minlength=total)) / 4
    return x, np.repeat(np.arange(n), pieces)


class QualityModel(NamedTuple):
    encode: np.ndarray
    encode_bias: np.ndarray
    attend: np.ndarray
    gate: np.ndarray
    weigh: np.ndarray
    judge: np.ndarray
    bias: np.ndarray

    def forward(self, x: np.ndarray, bags: np.ndarray) -> tuple[np.ndarray, ...]:
        """Scores per bag, with what the gradient needs. ``bags`` is ascending and covers 0..max."""
        first = np.flatnonzero(np.concatenate([[True], bags[1:] != bags[:-1]]))
        h = np.tanh(x @ self.encode + self.encode_bias)
        t, g = np.tanh(h @ self.attend), 1 / (1 + np.exp(-(h @ self.gate)))
        e = np.exp(np.clip((t * g) @ self.weigh, -15, 15))
        a = e / np.add.reduceat(e, first)[bags]
        z = np.add.reduceat(h * a[:, None], first, axis=0)
        return 1 / (1 + np.exp(-(z @ self.judge + self.bias))), z, a, h, t, g, first

    def gradient(self, x: np.ndarray, bags: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        p, z, a, h, t, g, first = self.forward(x, bags)
        d = (p - y) / len(y)
        dz = (d[:, None] * self.judge)[bags]
        da = (dz * h).sum(axis=1)
        ds = a * (da - np.add.reduceat(a * da, first)[bags])
        dt, dg = ds[:, None] * self.weigh * g * (1 - t * t), ds[:, None] * self.weigh * t * g * (1 - g)
        dh = (dz * a[:, None] + dt @ self.attend.T + dg @ self.gate.T) * (1 - h * h)
        return [x.T @ dh, dh.sum(axis=0), h.T @ dt, h.T @ dg, (t * g).T @ ds, z.T @ d, np.array([d.sum()])]


def adam(params: list[np.ndarray], gradients: Iterator[list[np.ndarray]], rate: float) -> None:
    """Update ``params`` in place, one step per list of gradients."""
    m, v = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step, grads in enumerate(gradients, 1):
        for p, g, mi, vi in zip(params, grads, m, v):
            mi += 0.1 * (g - mi)
            vi += 0.001 * (g * g - vi)
            p -= rate * (mi / (1 - 0.9 ** step)) / (np.sqrt(vi / (1 - 0.999 ** step)) + 1e-8)


def fit(x: np.ndarray, bags: np.ndarray, y: np.ndarray, epochs: int = 40, seed: int = 3) -> QualityModel:
    """Learn from bags of passages and one 0/1 label per bag."""
    rng = np.random.default_rng(seed)

    def start(*shape: int) -> np.ndarray:
        return rng.normal(0, 1 / np.sqrt(shape[0]), shape)

    params = [start(FEATURES, _UNITS), np.zeros(_UNITS), start(_UNITS, _GATE), start(_UNITS, _GATE),
              start(_GATE), start(_UNITS), np.zeros(1)]
    model = QualityModel(*params)
    first = np.searchsorted(bags, np.arange(len(y) + 1))

    def gradients() -> Iterator[list[np.ndarray]]:
        for _ in range(epochs):
            for chosen in np.array_split(rng.permutation(len(y)), max(1, len(y) // 64)):
                at = np.concatenate([np.arange(first[b], first[b + 1]) for b in chosen])
                own = np.repeat(np.arange(len(chosen)), first[chosen + 1] - first[chosen])
                yield model.gradient(x[at], own, y[chosen])

    if len(y):
        adam(params, gradients(), 0.004)
    return model


def _stretches(x: np.ndarray) -> np.ndarray:
    """Passages of one document; those of a very long one as the means of STRETCHES equal parts of it."""
    if len(x) <= STRETCHES:
        return x
    first = np.arange(STRETCHES) * len(x) // STRETCHES
    return np.add.reduceat(x, first, axis=0) / np.diff(np.append(first, len(x)))[:, None].astype(np.float32)


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            x, rows = passages(batch.column("text"))
            bags = np.split(x, np.searchsorted(rows, np.arange(1, batch.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array([_stretches(b).tobytes() for b in bags], pa.binary())],
                names=["doc_id", "label", "passages"])


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the model on the whole texts of about ``sample_rows`` labelled documents outside the held-out fifth."""
    sample = labelled_sample(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
                             labels.select("doc_id", F.col("quality").cast("double").alias("quality")),
                             "quality", sample_rows)
    rows = sample.select("doc_id", "label", "text").mapInArrow(_bags, "doc_id long, label double, passages binary") \
        .toPandas().sort_values("doc_id", kind="stable")
    bags = [np.frombuffer(b, dtype=np.float32).reshape(-1, FEATURES) for b in rows.passages]
    return fit(np.concatenate([np.zeros((0, FEATURES), np.float32), *bags]),
               np.repeat(np.arange(len(bags)), [len(b) for b in bags]), rows.label.to_numpy())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score every whole text: ``doc_id, score`` (0 to 1, higher for better text).

    Null, empty and blank texts are scored as one blank passage. Columns other than
    ``doc_id`` and ``text`` are ignored; an empty table gives an empty result.
    """
    model = QualityModel(*(p.astype(np.float32) for p in model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                scores = model.forward(*passages(batch.column("text")))[0]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores.astype(np.float64))],
                                                 names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")) \
        .mapInArrow(score, "doc_id long, score double")


def judged_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """Learn from ``labels`` and judge every document: ``doc_id, held_out, score, predicted``."""
    return score_quality(docs, learn_quality(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))
