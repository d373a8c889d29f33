"""The corpus pipeline: from collected documents to token ids.

Every stage takes (spark, docs, sf_dir) and works on all that the stage before it
kept. ``run`` writes the result of each stage as Parquet into a new folder under
the shared folder of the session and reads it again, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm import bpe, decontaminate, language, near_dedup, repetition
from jobmarket.llm.queries import held_out
from jobmarket.storage import read_table, run_dir, write_table


def _kept(
    docs: DataFrame, judge: Callable[[DataFrame, str], DataFrame], condition: Column | str, completed: dict[str, str] | None = None
) -> DataFrame:
    """The rows of ``docs`` that meet ``condition`` on what ``judge`` (rows, text column) adds to them.

    Meanwhile the columns have other names, so that none is taken for an added
    one. ``completed`` names columns whose NULLs take the value of an added one.
    """
    own = {c: f"own_{i}" for i, c in enumerate(docs.columns)}
    text = next(name for c, name in own.items() if c.lower() == "text")
    found = judge(docs.toDF(*own.values()), text).where(condition)
    added = completed or {}
    return found.select(*[F.coalesce(n, added[c]) if c in added else n for c, n in own.items()]).toDF(*own)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str, wanted: list[str] | None = None, least_share: float = 0.5
) -> DataFrame:
    """Keep documents that are mostly in one of the ``wanted`` languages (default: all that labels name).

    A document goes if that language has less than ``least_share`` of its words,
    as in lists of translations, or if it has no letters. Documents without a
    language label take the language found.
    """
    model = language.train(docs.where(~held_out()))
    if not model.languages:
        # Without labels no language is known, which says nothing against a text.
        return docs.where(F.col("text").rlike(r"\p{L}"))
    good = F.col("lang_pred").isin(wanted or model.languages) & (F.col("score") >= least_share)
    return _kept(docs, lambda rows, text: language.identify(rows, model, text), good, {"lang": "lang_pred"})


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or mostly repeat themselves."""
    return _kept(docs, repetition.rate, "kept")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return near_dedup.drop_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut benchmark passages out; drop documents that hold little else."""
    items = read_table(spark, sf_dir, "benchmark")
    cleaned = _kept(docs, lambda rows, text: decontaminate.decontaminate(rows, items, text), "kept")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast("bigint"))
    return cleaned


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the token ids of every text, packed as little-endian unsigned 32-bit integers.

    They and their number replace columns called ``token_ids`` and ``n_tokens``.
    """
    return bpe.encode(docs, bpe.load_vocabulary())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_each),
    ("benchmarks", remove_benchmarks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the tokenized rest."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
