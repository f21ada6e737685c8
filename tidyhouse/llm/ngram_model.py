"""Sparse multinomial logistic regression on TF-IDF character n-grams.

The n-grams of one to three characters are hashed into a fixed number of
features, so every text, however long, becomes one short vector. Document
frequencies come from all training rows; the weights are learned from a bounded
sample by the follow-the-regularised-leader rule with an elastic-net penalty,
and a temperature fitted on held-back rows calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 13
BATCH_TEXTS = 64
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_counts(texts: list[str | None], lower: bool) -> np.ndarray:
    """One row of hashed n-gram counts per text; null counts as empty. Case is kept unless ``lower``."""
    padded = [((t or "").lower() if lower else t or "") + "  " for t in texts]
    points = np.frombuffer("".join(padded).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t) - 2 for t in padded])
    starts = np.cumsum(lengths + 2) - lengths - 2
    row = np.repeat(np.arange(len(texts)), lengths)
    at = np.arange(len(row)) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    base, counts = row * FEATURES, np.zeros(len(texts) * FEATURES, np.int64)
    rolled = np.zeros(len(row), np.uint32)
    for k, factor in enumerate(_FACTORS):
        rolled = (rolled ^ (points[at + k] + np.uint32(k + 1))) * factor
        rolled ^= rolled >> np.uint32(15)
        counts += np.bincount(base + (rolled % np.uint32(FEATURES)), minlength=len(counts))
    return counts.reshape(len(texts), FEATURES)


def text_groups(texts: pa.Array, max_bytes: int = 1 << 20) -> Iterator[list[str | None]]:
    """Consecutive texts, at most ``BATCH_TEXTS`` and about ``max_bytes`` at a time."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    first = 0
    while first < len(texts):
        fit = int(np.searchsorted(np.cumsum(sizes[first : first + BATCH_TEXTS]), max_bytes, "right"))
        end = first + max(1, fit)
        yield texts.slice(first, end - first).to_pylist()
        first = end


def _weighted(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    x = np.sqrt(counts, dtype=np.float32) * idf
    return x / np.maximum(np.sqrt((x * x).sum(axis=1, keepdims=True)), 1e-9)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


@dataclass
class NgramModel:
    classes: list
    weights: np.ndarray  # features x classes
    bias: np.ndarray
    idf: np.ndarray
    temperature: float
    lower: bool

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        x = _weighted(ngram_counts(texts, self.lower), self.idf)
        return _softmax((x @ self.weights + self.bias) / self.temperature)


def _follow_the_leader(x, y, taught, classes: int, rng, alpha=2.0, beta=1.0, l1=2e-3, l2=1e-3, epochs=12):
    """Weights after ``epochs`` over the ``taught`` rows in random order, 16 rows a step; the last column of ``x`` is 1."""
    z, n = np.zeros((x.shape[1], classes), np.float32), np.zeros((x.shape[1], classes), np.float32)
    w = np.zeros_like(z)
    for _ in range(epochs):
        order = taught[rng.permutation(len(taught))]
        for at in range(0, len(order), 16):
            rows = order[at : at + 16]
            error = _softmax(x[rows] @ w)
            error[np.arange(len(rows)), y[rows]] -= 1
            g = x[rows].T @ error
            grown = n + g * g
            z += g - (np.sqrt(grown) - np.sqrt(n)) / alpha * w
            n = grown
            w = np.where(np.abs(z) > l1, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2), 0).astype(np.float32)
    return w[:-1], w[-1]


def _document_frequencies(batches: Iterator[pa.RecordBatch], lower: bool) -> Iterator[pa.RecordBatch]:
    total, seen = np.zeros(FEATURES, np.int64), 0
    for batch in batches:
        for texts in text_groups(batch.column(0)):
            total += (ngram_counts(texts, lower) > 0).sum(axis=0)
            seen += len(texts)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, FEATURES)), pa.array(np.r_[seen, total])], ["feature", "n"])


def _sample_features(batches: Iterator[pa.RecordBatch], lower: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in text_groups(batch.column(0)):
            counts = ngram_counts(texts, lower)
            filled = [np.flatnonzero(row) for row in counts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1).slice(at, len(texts)),
                    pa.array([f.astype(np.int32).tobytes() for f in filled], pa.binary()),
                    pa.array([row[f].astype(np.int32).tobytes() for row, f in zip(counts, filled)], pa.binary()),
                ],
                ["label", "feature", "n"],
            )
            at += len(texts)


def fit(
    labelled: DataFrame, lower: bool = True, sample_rows: int = 3000, corpus: DataFrame | None = None
) -> NgramModel | None:
    """Learn to predict ``label`` (a string) from ``labelled(text, label)``; None without any row.

    Rows with a null text or label teach nothing. Document frequencies cover
    all rows, or those of ``corpus(text)`` if given; the weights are fitted on about ``sample_rows`` of them, shared
    equally among the labels and chosen by a hash of the text.
    """
    labelled = labelled.where("text is not null and label is not null").select("text", "label")
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().orderBy("label").collect()}
    if not sizes:
        return None
    kind = labelled.schema["label"].dataType.simpleString()
    found = (
        (labelled if corpus is None else corpus.where("text is not null"))
        .select("text")
        .mapInArrow(lambda b: _document_frequencies(b, lower), "feature long, n long")
        .groupBy("feature")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    df = np.zeros(FEATURES + 1)
    df[[r["feature"] for r in found]] = [r["n"] for r in found]  # the number of documents comes last
    idf = np.log((1 + df[-1]) / (1 + df[:-1])).astype(np.float32) + np.float32(0.1)
    share = F.lit(0.0)
    for label, size in sizes.items():
        share = F.when(F.col("label") == F.lit(label), sample_rows / len(sizes) / size).otherwise(share)
    # A text drawn comes with all its copies, of which one is enough.
    drawn = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)).distinct()
    rows = drawn.mapInArrow(
        lambda b: _sample_features(b, lower), f"label {kind}, feature binary, n binary"
    ).collect()
    rows.sort(key=lambda r: (str(r["label"]), r["feature"], r["n"]))
    classes = sorted({r["label"] for r in rows}) or [max(sizes, key=sizes.get)]
    x, y = np.ones((len(rows), FEATURES + 1), np.float32), np.array([classes.index(r["label"]) for r in rows], np.int64)
    for i, r in enumerate(rows):
        counts = np.zeros((1, FEATURES), np.float32)
        counts[0, np.frombuffer(r["feature"], np.int32)] = np.frombuffer(r["n"], np.int32)
        x[i, :-1] = _weighted(counts, idf)[0]
    rng = np.random.default_rng(7)
    order = rng.permutation(len(x))
    held, taught = order[: len(x) // 5], order[len(x) // 5 :]
    weights, bias = _follow_the_leader(x, y, taught, len(classes), rng)
    scores, temperature = x[held, :-1] @ weights + bias, 1.0
    if len(held):
        loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(held)), y[held]] + 1e-9).mean()
        temperature = float(min(np.geomspace(0.2, 5, 40), key=loss))
    return NgramModel(classes, weights, bias, idf, temperature, lower)


def with_prediction(documents: DataFrame, model: NgramModel, outputs: str, choose) -> DataFrame:
    """All columns of ``documents`` as one struct ``row``, next to what ``choose(probabilities)`` returns as columns."""
    columns = F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row")
    shared = documents.sparkSession.sparkContext.broadcast(model)  # its size depends on FEATURES and the classes only
    text_at = documents.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = batch.column(0)
            found = [choose(shared.value.probabilities(texts)) for texts in text_groups(rows.field(text_at))]
            arrays = [pa.array(np.concatenate(c)) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([rows, *arrays], names=["row", *[o.split()[0] for o in outputs.split(", ")]])

    source = documents.select(columns)
    return source.mapInArrow(predict, f"row {source.schema['row'].dataType.simpleString()}, {outputs}")
