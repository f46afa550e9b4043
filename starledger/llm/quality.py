"""A quality classifier that reads a document as a bag of passages: gated
attention, learnt from document labels alone, weighs the passages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.texts import flat_bytes, text_function, whole_text
from starledger.session import ship_package

# Labelled documents that the classifier is fitted on, chosen by hash.
TRAINING_ROWS = 4_000
PASSAGE_BYTES = 512
BUCKETS = 512  # hashed pairs of neighbouring bytes
HIDDEN = 24

_WEIGHTS = {"embed": (BUCKETS + 2, HIDDEN), "shift": (HIDDEN,), "tanh": (HIDDEN, HIDDEN), "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "score": (HIDDEN,), "bias": (1,)}


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage, and the n + 1 bounds of the texts' passages.

    A passage is described by the frequencies of its hashed byte pairs, how
    many different pairs it has, and its length. An empty text is one passage
    without content.
    """
    content, bounds = flat_bytes(texts)
    counts = np.maximum(1, -(-np.diff(bounds) // PASSAGE_BYTES))
    first = np.concatenate(([0], np.cumsum(counts)))
    text_of = np.repeat(np.arange(len(texts)), np.diff(bounds))
    passage = first[text_of] + (np.arange(len(content)) - bounds[text_of]) // PASSAGE_BYTES
    pair = (content[:-1].astype(np.int64) * 31 + content[1:]) * 2654435761 >> 16
    inside = passage[:-1] == passage[1:]
    cells = passage[:-1][inside] * BUCKETS + pair[inside] % BUCKETS
    seen = np.bincount(cells, minlength=first[-1] * BUCKETS).reshape(first[-1], BUCKETS)
    total = np.maximum(1, seen.sum(axis=1, keepdims=True))
    varied = (seen > 0).sum(axis=1, keepdims=True) / np.sqrt(total) / 8
    return np.hstack((np.sqrt(seen / total), varied, total / PASSAGE_BYTES)).astype(np.float32), first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _forward(w: dict[str, np.ndarray], x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """All steps from passages to document scores; ``bounds`` part the documents."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    h = np.tanh(x @ w["embed"] + w["shift"])
    t, g = np.tanh(h @ w["tanh"]), _sigmoid(h @ w["gate"])
    raw = (t * g) @ w["attend"]
    raw = np.exp(raw - np.maximum.reduceat(raw, bounds[:-1])[owner])
    attention = raw / np.add.reduceat(raw, bounds[:-1])[owner]
    z = np.add.reduceat(attention[:, None] * h, bounds[:-1])
    return {"owner": owner, "h": h, "t": t, "g": g, "attention": attention, "z": z, "p": _sigmoid(z @ w["score"] + w["bias"])}


def _gradients(w: dict, x: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean cross-entropy."""
    f = _forward(w, x, bounds)
    owner, h, t, g, a = (f[k] for k in ("owner", "h", "t", "g", "attention"))
    error = (f["p"] - labels) / len(labels)
    to_z = error[:, None] * w["score"]
    pull = (to_z[owner] * h).sum(axis=1)
    to_raw = a * (pull - np.add.reduceat(a * pull, bounds[:-1])[owner])
    to_t = to_raw[:, None] * w["attend"] * g * (1 - t * t)
    to_g = to_raw[:, None] * w["attend"] * t * g * (1 - g)
    to_h = (a[:, None] * to_z[owner] + to_t @ w["tanh"].T + to_g @ w["gate"].T) * (1 - h * h)
    return {
        "embed": x.T @ to_h, "shift": to_h.sum(axis=0), "tanh": h.T @ to_t, "gate": h.T @ to_g,
        "attend": (t * g).T @ to_raw, "score": f["z"].T @ error, "bias": error.sum(keepdims=True),
    }


def fit(texts: pa.Array, labels: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 0.005, seed: int = 7) -> dict[str, np.ndarray]:
    """Weights learnt from documents with labels 0 and 1, by Adam."""
    random = np.random.default_rng(seed)
    w = {k: random.normal(0, 1 / np.sqrt(shape[0]), shape) if k != "bias" else np.zeros(1) for k, shape in _WEIGHTS.items()}
    if not len(labels):
        return w
    x, bounds = encode_passages(texts)
    mean, square, step = {k: 0.0 for k in w}, {k: 0.0 for k in w}, 0
    for _ in range(epochs):
        shuffled = random.permutation(len(labels))
        for at in range(0, len(labels), batch):
            chosen = shuffled[at : at + batch]
            sizes = bounds[chosen + 1] - bounds[chosen]
            own = np.concatenate(([0], np.cumsum(sizes)))
            rows = np.repeat(bounds[chosen] - own[:-1], sizes) + np.arange(own[-1])
            step += 1
            for k, d in _gradients(w, x[rows], own, labels[chosen]).items():
                mean[k] = 0.9 * mean[k] + 0.1 * d
                square[k] = 0.999 * square[k] + 0.001 * d * d
                w[k] = w[k] - rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return w


class Scorer:
    """Scores of whole texts under fitted weights."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = {k: v.astype(np.float32) for k, v in weights.items()}

    def __call__(self, texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.float64())
        return pa.array(_forward(self.weights, *encode_passages(texts))["p"].astype(np.float64))


def _fit_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = list(batches)
    texts = pa.concat_arrays([pa.array([], pa.string()), *(b["text"] for b in parts)])
    found = fit(texts, np.concatenate([np.zeros(0), *(b["label"].to_numpy() for b in parts)]))
    yield pa.RecordBatch.from_arrays([pa.array(found.keys()), pa.array([v.ravel().tolist() for v in found.values()])], ["name", "weights"])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", max_rows: int = TRAINING_ROWS) -> Scorer:
    """A scorer fitted in one task on at most ``max_rows`` labelled documents.

    The rows with the smallest hashes of ``doc_id`` are taken, so reruns agree.
    Rows of ``labels`` without an id or a label are left out, and a document
    that has both labels counts with their mean. Without any labelled row the
    scorer is untrained.
    """
    ship_package(docs.sparkSession)
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.avg(label).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    # A bounded number of ids and labels: broadcast, so that texts do not move.
    sample = docs.select("doc_id", whole_text().alias("text")).join(F.broadcast(chosen), "doc_id")
    one_task = sample.repartition(1).sortWithinPartitions("doc_id", "text").select("text", "label")
    found = one_task.mapInArrow(_fit_task, "name string, weights array<double>").collect()
    return Scorer({row.name: np.array(row.weights).reshape(_WEIGHTS[row.name]) for row in found})


def score_quality(docs: DataFrame, scorer: Scorer, into: str = "score") -> DataFrame:
    """``docs`` with ``into``: the probability, from 0 to 1, that a text has
    label 1. Whole texts are read, nothing else; a null text scores as the
    empty one, repeated rows score alike, an empty table stays empty, and a
    column already named ``into`` is replaced."""
    return docs.withColumn(into, text_function(docs.sparkSession, scorer, "double")(F.col("text")))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by id, whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))
