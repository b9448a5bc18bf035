"""Language of a text by a convolutional network over its bytes.

Filters of several widths slide over windows of raw UTF-8 bytes, each filter
keeps its strongest response in a window, and a softmax layer turns the responses
into language probabilities. A text gets the mean over all of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.labelled_sample import held_out, labelled_sample
from fleetpulse.llm.quality import adam
from fleetpulse.llm.text_arrays import slices, text_bytes

WINDOW = 128           # bytes
WIDTHS = (2, 3, 4)
FILTERS = 16           # per width
SAMPLE_ROWS = 500      # labelled documents of each language the network is fitted on, about
_BLOCK = 32            # windows whose responses fit the processor's cache together


class LanguageModel(NamedTuple):
    """``filters[i]`` has shape (width, 256, FILTERS): the response of each filter place to each byte."""

    languages: list[str]
    filters: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray, where: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each window, after a ReLU; with ``where``, also its place."""
        best = np.empty((len(windows), len(self.filters) * FILTERS), self.out.dtype)
        places = np.empty(best.shape if where else (0, 0), np.int64)
        for at in range(0, len(windows), _BLOCK):
            block = np.ascontiguousarray(windows[at:at + _BLOCK].T).astype(np.intp)
            for i, kernel in enumerate(self.filters):
                span = len(block) - len(kernel) + 1
                response = np.take(kernel[0], block[:span], axis=0)
                for j in range(1, len(kernel)):
                    response += np.take(kernel[j], block[j:j + span], axis=0)
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                best[at:at + _BLOCK, own] = response.max(axis=0)
                if where:
                    places[at:at + _BLOCK, own] = response.argmax(axis=0)
        return np.maximum(best, 0), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        logits = self.pooled(windows)[0] @ self.out + self.bias
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def windows_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, the last one padded with zero bytes, and each window's row."""
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    pieces = np.maximum(1, -(-sizes // WINDOW))
    rows = np.repeat(np.arange(len(texts)), pieces)
    starts = np.cumsum(pieces) - pieces
    flat = np.zeros(int(pieces.sum()) * WINDOW, dtype=np.uint8)
    shift = np.repeat(starts * WINDOW - offsets[:-1], sizes)
    flat[np.arange(len(data)) + shift] = data
    return flat.reshape(-1, WINDOW), rows


def fit(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 600, seed: int = 9) -> LanguageModel:
    """Train filters and output layer together on labelled windows, in at least ``steps`` steps and one pass over all."""
    rng = np.random.default_rng(seed)
    filters = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    out = rng.normal(0, 0.2, (len(WIDTHS) * FILTERS, max(1, len(languages)))).astype(np.float32)
    model = LanguageModel(languages, filters, out, np.zeros(out.shape[1], np.float32))

    def gradients() -> Iterator[list[np.ndarray]]:
        batches = max(1, len(labels) // 128)
        for _ in range(-(-steps // batches)):
            for chosen in np.array_split(rng.permutation(len(labels)), batches):
                x = windows[chosen]
                h, places = model.pooled(x, where=True)
                p = np.exp((z := h @ model.out + model.bias) - z.max(axis=1, keepdims=True))
                p /= p.sum(axis=1, keepdims=True)
                p[np.arange(len(x)), labels[chosen]] -= 1
                p /= len(x)
                dh = (p @ model.out.T) * (h > 0)
                grads = []
                for i, kernel in enumerate(model.filters):
                    g = np.zeros_like(kernel)
                    own = slice(i * FILTERS, (i + 1) * FILTERS)
                    for j in range(len(kernel)):
                        seen = np.take_along_axis(x, places[:, own] + j, axis=1)
                        np.add.at(g[j], (seen, np.arange(FILTERS)), dh[:, own])
                    grads.append(g)
                yield [*grads, h.T @ p, p.sum(axis=0)]

    if len(labels):
        adam([*filters, model.out, model.bias], gradients(), 0.01)
    return model


def _sample_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            windows, rows = windows_of(batch.column("text"))
            first = np.searchsorted(rows, np.arange(1, batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"),
                 pa.array([own.tobytes() for own in np.split(windows, first)], pa.binary())], names=["doc_id", "label", "windows"])


def learn_languages(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit the network on the whole texts of about ``sample_rows`` documents of each ``lang`` outside the held-out fifth."""
    sample = labelled_sample(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"),
                             docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang"), "lang", sample_rows, of_each=True)
    rows = sample.where(F.col("text").rlike(r"\p{L}")).select("doc_id", "label", "text") \
        .mapInArrow(_sample_windows, "doc_id long, label string, windows binary").toPandas().sort_values("doc_id", kind="stable")
    languages, labels = np.unique(rows.label.to_numpy(dtype=str), return_inverse=True)
    windows = np.frombuffer(b"".join(rows.windows), dtype=np.uint8).reshape(-1, WINDOW)
    return fit(windows, np.repeat(labels, rows.windows.str.len().to_numpy(dtype=np.int64) // WINDOW), [str(x) for x in languages])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every whole text: ``doc_id, lang_pred, score``.

    ``lang_pred`` is a language the model has learned, or ``und`` with score 0 for a
    text that is null or has no letter (and for every text if nothing was learned).
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                windows, rows = windows_of(batch.column("text"))
                p = model.probabilities(windows)
                first = np.searchsorted(rows, np.arange(batch.num_rows))
                mean = np.add.reduceat(p, first, axis=0) / np.bincount(rows)[:, None]
                best = mean.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([model.languages[i] for i in best], pa.string()),
                     pa.array(mean[np.arange(len(best)), best].astype(np.float64)), batch.column("has_letter")],
                    names=["doc_id", "lang_pred", "score", "has_letter"])

    text = F.col("text").cast("string")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"),
                       F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    if not model.languages:
        return rows.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    found = rows.mapInArrow(identify, "doc_id long, lang_pred string, score double, has_letter boolean")
    return found.select("doc_id", F.when(F.col("has_letter"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("has_letter"), F.col("score")).otherwise(0.0).alias("score"))


def document_languages(docs: DataFrame) -> DataFrame:
    """Learn from the documents' own ``lang`` labels and name every document's language."""
    return identify_languages(docs, learn_languages(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
