"""Language identification that allows for texts in several languages.

Character trigrams of words, counted over labelled texts, give each word a
likelihood in every language. A document is read as a mixture: expectation
maximisation estimates which share of its words each language wrote. Languages
are then taken away one by one, smallest share first, and the set whose
likelihood is best after a penalty for every language is kept.

NULL texts and texts without a letter are undetermined: language ``und``, score
0 and no languages. Repeated rows are judged one by one. Rows without a label
teach nothing; with no labelled text at all every document is undetermined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.tasks import KNOWN_WORDS, annotate, broadcast, column, labelled_sample, ship, slices

ship(__name__)

BITS = 18
_LOWER = bytes(range(256)).lower()
LETTERS = bytes(c if 97 <= c <= 122 or c >= 128 else 32 for c in _LOWER)


@dataclass
class Model:
    """Log-likelihood of each trigram bucket (rows) in each language (columns)."""

    languages: list[str]
    trigrams: np.ndarray


def trigrams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the trigrams around every letter of all words, and the word each belongs to."""
    flat = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    at = np.flatnonzero(flat != 32)
    code = flat[at - 1] << 16 | flat[at] << 8 | flat[at + 1]
    word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS), word


def train(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    sample_rows: int = 50_000,
) -> Model:
    """Count trigrams per language over at most about ``sample_rows`` rows, chosen by the hash of ``key``."""
    rows = labelled.select(
        column(key).alias("key"), column(text).cast("binary").alias("text"), column(label).alias("label")
    ).where("label is not null and text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for part in (part for b in batches for part in slices(b, 0)):
            words: dict[str, list[bytes]] = {}
            for raw, lang in zip(part["text"].to_pylist(), part["label"].to_pylist(), strict=True):
                words.setdefault(lang, []).extend(raw.translate(LETTERS).split())
            for lang, own in words.items():
                total = totals.setdefault(lang, np.zeros(1 << BITS, np.int64))
                total += np.bincount(trigrams(own)[0], minlength=1 << BITS)
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(total[used])],
                names=["lang", "bucket", "n"],
            )

    sample = labelled_sample(rows, "key", sample_rows).select("text", "label")
    counts = sample.mapInArrow(count, "lang string, bucket bigint, n bigint")
    found = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(found["lang"].unique())
    table = np.full((1 << BITS, len(languages)), 0.1)
    for i, lang in enumerate(languages):
        own = found[found["lang"] == lang]
        table[own["bucket"], i] += own["n"]
    return Model(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


class Reader:
    """Estimates the languages of texts and remembers the likelihoods of the words it has met."""

    def __init__(self, model: Model, rounds: int, least_share: float, penalty: float):
        self.model, self.rounds, self.least_share, self.penalty = model, rounds, least_share, penalty
        self.known: dict[bytes, int] = {}
        self.table = np.zeros((0, len(model.languages)))

    def likelihoods(self, split: list[list[bytes]]) -> np.ndarray:
        """Likelihood of every word in each language, relative to its best language."""
        if len(self.known) > KNOWN_WORDS:
            self.known, self.table = {}, self.table[:0]
        new = list(set().union(*split) - self.known.keys())
        if new:
            buckets, word = trigrams(new)
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            logs = np.add.reduceat(self.model.trigrams[buckets].astype(np.float64), starts)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            # No single word may decide a text: its evidence is bounded.
            self.table = np.concatenate([self.table, np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), -12))])
        at = np.fromiter((self.known[w] for words in split for w in words), np.int64, sum(map(len, split)))
        return self.table[at]

    def fit(self, p: np.ndarray, counts: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares of the active languages in each text and the log-likelihood they give it."""
        starts = np.cumsum(counts) - counts
        share = active / active.sum(axis=1, keepdims=True)
        for _ in range(self.rounds):
            joint = p * np.repeat(share, counts, axis=0)
            joint /= joint.sum(axis=1, keepdims=True)
            share = np.add.reduceat(joint, starts) / counts[:, None]
        mixed = (p * np.repeat(share, counts, axis=0)).sum(axis=1)
        return share, np.add.reduceat(np.log(mixed), starts)

    def read(self, split: list[list[bytes]]) -> np.ndarray:
        """Shares of the chosen languages in each text; all zero for a text without words."""
        counts = np.fromiter(map(len, split), np.int64, len(split))
        out = np.zeros((len(split), len(self.model.languages)))
        rows = np.flatnonzero(counts)
        if not len(rows) or not self.model.languages:
            return out
        p, counts = self.likelihoods(split), counts[rows]
        # Every text in one language first, then in all of them and ever fewer.
        alone = np.add.reduceat(np.log(p), np.cumsum(counts) - counts)
        out[rows, alone.argmax(axis=1)] = 1
        best = alone.max(axis=1) - self.penalty * np.log(counts + 1)
        active = np.ones((len(rows), out.shape[1]))
        while len(rows) and active.shape[1] > 1:
            share, fitted = self.fit(p, counts, active)
            value = fitted - self.penalty * active.sum(axis=1) * np.log(counts + 1)
            better = value > best
            out[rows[better]], best = share[better], np.maximum(best, value)
            # Take away the smallest share, and with it all that are negligible.
            ranked = np.where(active > 0, share, np.inf)
            active = active * (ranked > ranked.min(axis=1, keepdims=True)) * (ranked >= self.least_share)
            more = active.sum(axis=1) > 1
            p, rows, best = p[np.repeat(more, counts)], rows[more], best[more]
            active, counts = active[more], counts[more]
        return out


def identify(
    docs: DataFrame,
    model: Model,
    text: str = "text",
    keep: list[str] | None = None,
    rounds: int = 8,
    least_share: float = 0.02,
    penalty: float = 2.0,
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``languages`` (each chosen language with its share of the words).

    ``lang_pred`` is the language with the largest share, ``score`` that share.
    ``penalty`` is the loss of log-likelihood, per language and unit of
    log(words), that a further language has to outweigh.
    """
    shared = broadcast(docs.sparkSession, model)
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def prepare():
        reader = Reader(shared.value, rounds, least_share, penalty)
        names = shared.value.languages

        def work(texts: pa.Array) -> dict[str, pa.Array]:
            raw = [t or b"" for t in texts.to_pylist()]
            lettered = [any(map(str.isalpha, t.decode("utf-8", "replace"))) for t in raw]
            split = [t.translate(LETTERS).split() if ok else [] for t, ok in zip(raw, lettered, strict=True)]
            shares = reader.read(split)
            found = [
                sorted(({"lang": names[i], "share": s[i]} for i in np.flatnonzero(s)), key=lambda x: -x["share"])
                for s in shares
            ]
            return {
                "lang_pred": pa.array([f[0]["lang"] if f else "und" for f in found], pa.string()),
                "score": pa.array([min(1.0, f[0]["share"]) if f else 0.0 for f in found], pa.float64()),
                "languages": pa.array(found, kind),
            }

        return work

    return annotate(
        docs, text, prepare,
        "lang_pred string, score double, languages array<struct<lang: string, share: double>>", keep,
    )
