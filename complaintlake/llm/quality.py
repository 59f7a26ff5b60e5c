"""Score documents for quality by the labels of their nearest neighbours.

A document is a vector of hashed byte trigrams, damped and weighted by rarity, and reduced to a few
latent directions. The directions and the labelled neighbours come from a bounded sample of labelled
documents. Every document is compared with all labelled vectors by cosine, block by block, and its
score is the mean label of the nearest ones, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRIGRAMS, DIRECTIONS, NEIGHBOURS = 4096, 64, 15
FEATURES = TRIGRAMS + 1
REPEAT_WEIGHT = 4  # a repeated word counts as much as about as many trigrams as it has
SAMPLE = 4_000  # labelled documents that the model is fitted on
ACCEPTED = 0.7


def text_features(text: str | None) -> np.ndarray:
    """Damped shares of the UTF-8 text's hashed byte trigrams, and of words that repeat the one before."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    counts = np.zeros(FEATURES)
    for start in range(0, len(data) - 2, 1 << 20):  # a very long text takes no more memory at once
        part = data[start : start + (1 << 20) + 2].astype(np.uint32)
        mixed = (part[:-2] * 65_599 + part[1:-1] * 257 + part[2:]) * np.uint32(2_654_435_761)
        counts[:TRIGRAMS] += np.bincount(mixed >> np.uint32(20), minlength=TRIGRAMS)
    words = (text or "").split()
    counts[TRIGRAMS] = REPEAT_WEIGHT * sum(map(eq, words, islice(words, 1, None)))
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float16)


def _rows(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    rows = features.astype(np.float32)
    rows *= weights
    rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-12)[:, None]
    return rows


class NeighbourVote:
    """The latent vectors of labelled documents and how to place others among them."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        present = np.count_nonzero(features, axis=0)
        self.weights = (np.log((len(features) + 1) / (present + 1)) + 0.1).astype(np.float32)
        rows = _rows(features, self.weights)
        size = min(DIRECTIONS, len(rows))
        basis = rows.T @ np.random.default_rng(1).normal(size=(len(rows), size + 16)).astype(np.float32)
        for _ in range(4):  # power iterations towards the leading singular vectors
            basis = rows.T @ (rows @ np.linalg.qr(basis)[0])
        basis = np.linalg.qr(basis)[0]
        _, _, turned = np.linalg.svd(rows @ basis, full_matrices=False)
        self.basis = (basis @ turned.T[:, :size]).astype(np.float32)
        self.labels = labels.astype(np.float32)
        self.vectors = self._latent(rows)

    def _latent(self, rows: np.ndarray) -> np.ndarray:
        latent = rows @ self.basis
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The share of label 1 among the nearest neighbours; that of all labels for an empty text."""
        cosines = self._latent(_rows(features, self.weights)) @ self.vectors.T
        count = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0) ** 8 + 1e-9
        shares = (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)
        return np.where(features.any(axis=1), shares, self.labels.mean()).clip(0, 1).astype(float)


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> NeighbourVote:
    """Fit on at most ``sample`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows without a label are not used.
    """
    known = labels.filter(F.col("quality").isNotNull()).select("doc_id", "quality")
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py()).tobytes() for t in batch["text"]]
            yield pa.record_batch([pa.array(rows, pa.binary()), batch["quality"]], ["features", "quality"])

    labelled = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", F.col("quality").cast("int"))
    rows = labelled.mapInArrow(count, "features binary, quality int").toArrow()
    if not len(rows):
        raise ValueError("none of the documents has a quality label")
    features = np.frombuffer(b"".join(rows["features"].to_pylist()), np.float16).reshape(-1, FEATURES)
    return NeighbourVote(features, rows["quality"].to_numpy())


def _scorer(model) -> Callable:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        found = [np.empty(0)]
        for start in range(0, len(texts), 256):
            found.append(model.value.scores(np.stack([text_features(t.as_py()) for t in texts[start : start + 256]])))
        return pa.array(np.concatenate(found), pa.float64())

    return score


def score_quality(docs: DataFrame, model: NeighbourVote) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``ACCEPTED`` on) to every row.

    Only the text is scored. Null and empty texts get the share of label 1 in the sample. Columns
    named ``score`` or ``predicted`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = docs.withColumn("score", _scorer(shared)(F.col("text")))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
