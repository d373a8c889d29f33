"""Toxicity scores from a sparse linear model.

The features of a text are its words, its pairs of neighbouring words and its
pairs of words with one word between them, hashed into a fixed number of
buckets; each counts once per text. Logistic regression is trained with the
FTRL-proximal rule: every coordinate has its own learning rate, and the L1 term
keeps weights at zero until enough texts speak for them, so the model is a short
list of (bucket, weight) that every task can hold.

NULL and empty texts have no features and get the score of the bias alone.
Training rows whose label is NULL are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.tasks import WordHashes, annotate, broadcast, column, labelled_sample, ship

ship(__name__)

BITS = 22
_LOWER = bytes(range(256)).lower()
LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in _LOWER)


@dataclass
class Model:
    """Weights by bucket (zeros left out) and the bias."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def features(texts: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all texts of a slice and the number of the text each belongs to."""
    words, counts = hashes.of([t.translate(LETTERS).split() for t in texts])
    text = np.repeat(np.arange(len(texts)), counts)
    found, owner = [words >> np.uint64(64 - BITS)], [text]
    for gap, mix in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F)):
        near = text[:-gap] == text[gap:]
        pair = (words[:-gap] * np.uint64(mix)) ^ words[gap:]
        found.append((pair[near] * np.uint64(0x165667B19E3779F9)) >> np.uint64(64 - BITS))
        owner.append(text[gap:][near])
    return np.concatenate(found).astype(np.int64), np.concatenate(owner)


def ftrl(rows: list[tuple[np.ndarray, int]], passes: int, alpha: float, beta: float, l1: float, l2: float) -> Model:
    """Train on (distinct buckets, label) rows in the given order."""
    # The last coordinate is the bias, which is not held at zero.
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    bias = np.array([1 << BITS])

    def weights(at: np.ndarray) -> np.ndarray:
        pull = np.where(at == bias, 0.0, l1)
        return np.where(
            np.abs(z[at]) <= pull, 0.0,
            -(z[at] - np.sign(z[at]) * pull) / ((beta + np.sqrt(n[at])) / alpha + l2),
        )

    for _ in range(passes):
        for buckets, label in rows:
            at = np.append(buckets, bias)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    every = weights(np.arange(len(z)))
    used = np.flatnonzero(every[:-1])
    return Model(used, every[used], float(every[-1]))


def train(
    labelled: DataFrame,
    text: str = "text",
    label: str = "toxic",
    key: str = "doc_id",
    sample_rows: int = 12_000,
    passes: int = 6,
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 8.0,
    l2: float = 1.0,
) -> Model:
    """Fit the model on at most about ``sample_rows`` rows, chosen by the hash of ``key``.

    Features are computed where the rows are; one task then learns from that
    bounded sample, in the order of the hashes.
    """
    rows = labelled.select(
        column(key).alias("key"), column(text).alias("text"), column(label).cast("int").alias("label")
    ).where("label is not null")

    def prepare():
        hashes = WordHashes()

        def work(texts: pa.Array) -> dict[str, pa.Array]:
            found, owner = features([t or b"" for t in texts.to_pylist()], hashes)
            keys = np.unique(owner << BITS | found)
            cuts = np.searchsorted(keys >> BITS, np.arange(1, len(texts)))
            parts = np.split((keys & ((1 << BITS) - 1)).astype("<i4"), cuts)
            return {"buckets": pa.array([p.tobytes() for p in parts], pa.binary())}

        return work

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = []
        for b in batches:
            seen += [
                (np.frombuffer(x, "<i4"), y) for x, y in zip(b["buckets"].to_pylist(), b["label"].to_pylist(), strict=True)
            ]
        m = ftrl(seen, passes, alpha, beta, l1, l2)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(m.buckets, -1)), pa.array(np.append(m.weights, m.bias))], names=["bucket", "weight"]
        )

    hashed = annotate(labelled_sample(rows, "key", sample_rows), "text", prepare, "buckets binary", ["key", "label"])
    learned = (
        hashed.repartition(1)
        .sortWithinPartitions(F.xxhash64("key"), "buckets")
        .select("buckets", "label")
        .mapInArrow(learn, "bucket bigint, weight double")
        .toArrow()
    )
    buckets, weights = learned["bucket"].to_numpy(), learned["weight"].to_numpy()
    return Model(buckets[:-1], weights[:-1], float(weights[-1]))


def score(
    docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic, and ``predicted`` (1 from ``threshold`` on)."""
    shared = broadcast(docs.sparkSession, model)

    def prepare():
        hashes = WordHashes()
        m = shared.value
        weights = np.zeros(1 << BITS)
        weights[m.buckets] = m.weights

        def work(texts: pa.Array) -> dict[str, pa.Array]:
            found, owner = features([t or b"" for t in texts.to_pylist()], hashes)
            counts = weights[found] != 0
            keys = np.unique(owner[counts] << BITS | found[counts])
            total = m.bias + np.bincount(
                keys >> BITS, weights[keys & ((1 << BITS) - 1)], minlength=len(texts)
            )
            scores = 1 / (1 + np.exp(-np.clip(total, -35, 35)))
            return {"score": pa.array(scores), "predicted": pa.array(scores >= threshold).cast(pa.int32())}

        return work

    return annotate(docs, text, prepare, "score double, predicted int", keep)
