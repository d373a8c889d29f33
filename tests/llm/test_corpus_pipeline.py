"""Stages of the corpus pipeline on tables that lack labels or have columns of their own.

All texts are made up for the tests.
"""

import pytest

import corpus_pipeline
from jobmarket.storage import run_dir


def text(start):
    return " ".join(f"word{i}" for i in range(start, start + 60))


def test_texts_stay_when_no_language_is_labelled(spark):
    rows = [(1, "clean text", None), (2, "été", None), (3, "12 !?", None), (4, "", None), (5, None, None), (6, "漢字", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 2, 6]


def test_texts_in_other_languages_or_in_many_go(spark):
    words = {"xx": "kala mato suki rano tilu", "yy": "brecht stolf drung knapf schern", "zz": "oué aïba éçou ôma ùnea"}
    rows = [(i, f"{words[g]} " * (5 + i % 3), g) for i, g in enumerate(list(words) * 30)]
    fresh = [(900, words["xx"] * 4, None), (901, words["yy"] * 4, None), (902, " ".join(words.values()), None), (903, "12 !?", None)]
    docs = spark.createDataFrame(rows + fresh, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "", wanted=["xx", "zz"])
    assert {r.doc_id: r.lang for r in kept.where("doc_id >= 900").collect()} == {900: "xx"}
    assert {r.lang for r in kept.collect()} == {"xx", "zz"}
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert {r.doc_id: r.lang for r in kept.where("doc_id >= 900").collect()} == {900: "xx", 901: "yy"}
    assert kept.count() == len(rows) + 2


@pytest.mark.parametrize("stage", [s for name, s in corpus_pipeline.STAGES if name != "tokens"])
def test_stages_pass_on_columns_named_like_their_own(spark, stage):
    names = ["score", "languages", "lang_pred", "kept", "n_words", "item_ids", "id", "row", "own_0", "a.b"]
    rows = [(i, text(100 * i), "xx", len(text(100 * i)), *[f"{n} {i}" for n in names]) for i in range(6)]
    ddl = "doc_id bigint, text string, lang string, n_chars bigint, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame(rows, ddl)
    folder = run_dir(spark, "test")
    spark.createDataFrame([(1, "some item")], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = stage(spark, docs, folder)
    assert got.schema.names == docs.schema.names
    assert sorted(map(tuple, got.collect())) == rows
