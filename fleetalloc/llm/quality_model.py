"""A small byte-level convolutional network that tells good from bad text.

The text's bytes are cut into overlapping chunks that cover all of it.  Learned
filters run over each chunk; their mean activations, and the share of repeated
four-byte strings, describe it.  The maximum and the mean over all chunks are
combined into one probability.  Training takes a bounded sample of labelled
texts; scoring reads every text whole.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The code that runs in tasks ships with them, so executors need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK, STEP = 256, 192
WIDTH, STRIDE = 6, 2
EMBEDDING, FILTERS = 6, 12
# Weight of the share of repeated strings beside the filters' activations.
REPETITION = 20
# Share by which the parameters shrink in a step, so that few texts aren't learned by heart.
DECAY = 0.002
# Chunks that go through the filters at once; bounds the memory of a task.
BATCH = 512


class Model(NamedTuple):
    embedding: np.ndarray  # 256 x EMBEDDING
    filters: np.ndarray  # WIDTH * EMBEDDING x FILTERS
    bias: np.ndarray
    weights: np.ndarray  # of the maxima, then of the means
    offset: np.ndarray


def chunks(text: str | None) -> np.ndarray:
    """The UTF-8 bytes in rows of CHUNK that start every STEP bytes; the last row is filled up with zeros."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    rows = 1 + max(0, -(-(len(data) - CHUNK) // STEP))
    padded = np.zeros((rows - 1) * STEP + CHUNK, dtype=np.uint8)
    padded[:len(data)] = data
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STEP]


def repetition(rows: np.ndarray) -> np.ndarray:
    """Share of each row's four-byte strings that the row has already, times ``REPETITION``; zeros that fill it up don't count."""
    wide = rows.astype(np.uint32)
    grams = np.sort(wide[:, :-3] << 24 | wide[:, 1:-2] << 16 | wide[:, 2:-1] << 8 | wide[:, 3:], axis=1)
    again, grams = grams[:, 1:] == grams[:, :-1], np.ascontiguousarray(grams[:, 1:])
    text = grams.view(np.uint8).reshape(*grams.shape, 4).all(axis=2)
    return (REPETITION * (again & text).sum(axis=1) / np.maximum(text.sum(axis=1), 1)).astype(np.float32)


def _windows(rows: np.ndarray, model: Model) -> np.ndarray:
    embedded = model.embedding[rows].reshape(len(rows), CHUNK * EMBEDDING)
    windows = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * EMBEDDING, axis=1)
    return windows[:, ::STRIDE * EMBEDDING]


def describe(rows: np.ndarray, model: Model) -> np.ndarray:
    """A row per chunk: the filters' mean activations and the repetition."""
    found = []
    for at in range(0, len(rows), BATCH):
        part = rows[at:at + BATCH]
        active = np.maximum(_windows(part, model) @ model.filters + model.bias, 0)
        found.append(np.column_stack([active.mean(axis=1), repetition(part)]))
    return np.concatenate(found)


def score(texts: list[str | None], model: Model) -> np.ndarray:
    """The probability of label 1 for each text."""
    scores, part, size = [], [], 0
    for i, text in enumerate(texts):
        part.append(chunks(text))
        size += len(part[-1])
        if size >= BATCH or i == len(texts) - 1:
            starts = np.cumsum([0, *map(len, part[:-1])])
            scores.append(_combine(describe(np.concatenate(part), model), starts, model)[0])
            part, size = [], 0
    return np.concatenate(scores) if scores else np.zeros(0)


def _combine(described: np.ndarray, starts: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray]:
    counts = np.diff([*starts, len(described)])[:, None]
    pooled = np.hstack([np.maximum.reduceat(described, starts), np.add.reduceat(described, starts) / counts])
    return 1 / (1 + np.exp(-np.clip(pooled @ model.weights + model.offset, -30, 30))), pooled


def train(rows: list[np.ndarray], labels: np.ndarray, passes: int = 12, steps: int = 400, seed: int = 0) -> Model:
    """Fit the network to texts, each given as its chunks, by gradient descent (Adam).

    Few texts are passed through more often, until there were ``steps`` steps.
    Both labels weigh the same together, however rare one of them is.
    """
    draw = np.random.default_rng(seed)
    model = Model(
        draw.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
        draw.normal(0, (WIDTH * EMBEDDING) ** -0.5, (WIDTH * EMBEDDING, FILTERS)).astype(np.float32),
        np.zeros(FILTERS, np.float32), np.zeros(2 * (FILTERS + 1), np.float32), np.zeros(1, np.float32))
    if not len(rows):
        return model
    moments, squares, step = [np.zeros_like(p) for p in model], [np.zeros_like(p) for p in model], 0
    share = labels.mean()
    weights = np.where(labels > 0.5, 0.5 / max(share, 1e-9), 0.5 / max(1 - share, 1e-9)) if 0 < share < 1 else np.ones(len(labels))
    batches = max(1, len(rows) // 32)
    for _ in range(max(passes, -(-steps // batches))):
        for batch in np.array_split(draw.permutation(len(rows)), batches):
            step += 1
            gradients = _gradients(model, [rows[i] for i in batch], labels[batch], weights[batch])
            for p, g, m, s in zip(model, gradients, moments, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p *= 1 - DECAY
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return model


def _gradients(model: Model, texts: list[np.ndarray], labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Of the mean weighted cross entropy of these texts, for each part of the model."""
    rows, starts = np.concatenate(texts), np.cumsum([0, *map(len, texts[:-1])])
    windows = _windows(rows, model)
    active = np.maximum(windows @ model.filters + model.bias, 0)
    described = np.column_stack([active.mean(axis=1), repetition(rows)])
    scores, pooled = _combine(described, starts, model)
    error = (weights * (scores - labels) / len(texts)).astype(np.float32)
    owner = np.repeat(np.arange(len(texts)), np.diff([*starts, len(rows)]))
    highest = described == pooled[owner, :FILTERS + 1]
    ties = np.add.reduceat(highest, starts, dtype=np.float32)
    counts = np.bincount(owner)[owner][:, None]
    from_chunks = error[owner, None] * (model.weights[:FILTERS + 1] * highest / ties[owner] + model.weights[FILTERS + 1:] / counts)
    to_active = (active > 0) * (from_chunks[:, None, :FILTERS] / active.shape[1])
    flat = to_active.reshape(-1, FILTERS).astype(np.float32)
    to_windows = (flat @ model.filters.T).reshape(len(rows), -1, WIDTH, EMBEDDING)
    embedding = np.zeros_like(model.embedding)
    places = np.arange(active.shape[1]) * STRIDE
    for at in range(WIDTH):
        seen = rows[:, places + at].ravel()
        for e in range(EMBEDDING):
            embedding[:, e] += np.bincount(seen, to_windows[:, :, at, e].ravel(), 256)
    return [embedding, windows.reshape(-1, WIDTH * EMBEDDING).T @ flat, flat.sum(axis=0), pooled.T @ error, error.sum(keepdims=True)]


def fit(docs: DataFrame, labels: DataFrame, max_texts: int = 2000, max_chunks: int = 12) -> Model:
    """Train on at most ``max_texts`` rows of ``labels`` (``doc_id``, ``label``) and ``max_chunks`` chunks of each text.

    The sample is the rows with the smallest hash of their id; a longer text
    gives chunks spread evenly over its length.  That bounds what the driver
    holds to 6 MB by default.  Null labels are left out.
    """
    chosen = (labels.filter("label IS NOT NULL AND doc_id IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_texts)
              .select(F.col("doc_id").alias("labelled"), F.col("label").cast("int").alias("label")))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).select("doc_id", "text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text in batch.column("text"):
                rows = chunks(text.as_py())
                found.append(rows[np.unique(np.linspace(0, len(rows) - 1, max_chunks).round().astype(int))].tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.string()), batch.column("label"), pa.array(found, pa.binary())],
                                             names=["doc_id", "label", "chunks"])

    sample = sorted(texts.mapInArrow(run, "doc_id string, label int, chunks binary").limit(2 * max_texts).collect())
    return train([np.frombuffer(r.chunks, np.uint8).reshape(-1, CHUNK) for r in sample], np.array([r.label for r in sample], np.float32))


def classify(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row; null and empty texts are scored as one chunk of zeros."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = score(batch.column("text").to_pylist(), model)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.astype(np.float64))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, score double")
