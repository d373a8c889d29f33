"""Operators that read single texts, against brute force, round trips and held-out rows.

All texts and labels are made up for the tests.
"""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from jobmarket.llm import bpe, decontaminate, language, repetition, toxicity

ODD_TEXTS = [None, "", " \n\t", "a", "###", "x " * 30_000, "Été à l'île 漢字 don't 123", "a" * 5000, "same text", "same text"]
ODD_DDL = "doc_id bigint, text string, score string, `N_words` int, `a.b` int"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeats, and columns named like the operators' own."""
    rows = [(i if i else None, t, "own", 7, None) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, ODD_DDL)


def test_encoding_equals_the_library_and_decodes_back(spark):
    rng = random.Random(5)
    pool = "aaab  \n\t'sdl19!?é　\x1c\u0085漢𝟘՘<|endoftext|>"
    texts = ["".join(rng.choice(pool) for _ in range(rng.randrange(60))) for _ in range(500)]
    texts += [t for t in ODD_TEXTS if t is not None] + ["a<|endoftext|>b", "aaaaaaa" * 40]
    vocab = bpe.load_vocabulary()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = bpe.decode(bpe.encode(docs, vocab), vocab).orderBy("doc_id").collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for row, want in zip(got, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert np.frombuffer(row.token_ids, "<u4").tolist() == want.ids
        assert row.n_tokens == len(want.ids) and row.decoded == row.text


def longest_by_force(words):
    best = [0] * len(words)
    for i in range(len(words)):
        for j in range(len(words)):
            n = 0
            while i != j and max(i, j) + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            best[i] = max(best[i], n)
    return best


def test_longest_repeats_match_brute_force():
    rng = random.Random(2)
    texts = [[rng.choice("abc") for _ in range(rng.randrange(40))] for _ in range(200)] + [["a"] * 30, []]
    words = np.array([ord(w) for t in texts for w in t])
    got = repetition.longest_repeats(words, np.repeat(np.arange(len(texts)), [len(t) for t in texts]))
    assert got.tolist() == [n for t in texts for n in longest_by_force(t)]


def test_quality_counts_and_verdicts(spark):
    unique = " ".join(f"w{i}" for i in range(60))
    passage = " ".join(f"p{i}" for i in range(25))
    docs = spark.createDataFrame(
        [(1, unique), (2, f"{passage}\n{passage}\n{unique[:40]}"), (3, "one # line\none # line\n\n"), (4, None),
         (5, f"{unique} {unique}")],
        "doc_id bigint, text string",
    )
    got = {r.doc_id: r for r in repetition.rate(docs).collect()}
    assert got[1].kept and got[1].n_words == 60 and got[1].n_repeat_words == 0
    assert not got[2].kept and got[2].longest_repeat == 25 and got[2].n_dup_lines == 1
    assert (got[3].n_words, got[3].n_symbols, got[3].word_chars, got[3].n_dup_lines) == (6, 2, 16, 1)
    assert got[4].n_words == 0 and got[4].base_failed
    assert got[5].base_failed and got[5].n_repeat_words == 120


def hits_by_force(words, items, window):
    hit, found = set(), set()
    for item, text in items:
        own = text.split()
        n = min(window, len(own))
        wanted = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in wanted:
                hit.update(range(i, i + n))
                found.add(item)
    return hit, found


def test_benchmark_hits_match_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        window = rng.choice([3, 4])
        items = [(str(k), " ".join(rng.choice("abc") for _ in range(rng.choice([0, 1, 2, 3, 5, 9])))) for k in range(4)]
        words = [rng.choice("abcd") for _ in range(40)]
        spans, found = decontaminate.find([w.encode() for w in words], decontaminate.build(items, window))
        assert ({i for a, b in spans for i in range(a, b)}, found) == hits_by_force(words, items, window)


def test_benchmark_passages_are_cut_out(spark):
    passage = "The quick, brown fox jumps over the lazy dog while twelve owls watch"
    items = spark.createDataFrame([(7, passage), (8, None), (9, "")], "item_id bigint, text string")
    docs = spark.createDataFrame(
        [(1, f"Before it. {passage.upper()}. After it all goes on."), (2, "nothing here"), (3, None), (4, passage)],
        "doc_id bigint, text string",
    )
    got = {r.doc_id: r for r in decontaminate.decontaminate(docs, items).collect()}
    assert got[1].text == "Before it. After it all goes on." and got[1].item_ids == ["7"] and got[1].n_hit == 13
    assert got[2].text == "nothing here" and got[2].kept and got[2].n_hit == 0
    assert got[3].text is None and got[3].n_words == 0
    assert not got[4].kept


def test_benchmark_in_many_blocks_gives_the_same(spark):
    rng = random.Random(7)

    def words(n):
        return " ".join(rng.choice(["a", "b", "c", "É"]) for _ in range(n))

    items = [(k, words(rng.choice([0, 1, 3, 4, 6, 30]) + 3)) for k in range(12)] + [(20, None), (None, words(9)), (21, " ")]
    rows = [(i, words(rng.randrange(60)), "own") for i in range(60)] + [(70, None, None), (71, "", "x")]
    rows += [(80 + i, f"x. {items[i][1]}, y z", "quote") for i in range(12)] * 2
    docs = spark.createDataFrame(rows, "doc_id int, text string, found_before string")
    bench = spark.createDataFrame(items, "item_id int, text string")
    whole, cut = (
        decontaminate.decontaminate(docs, bench, window=5, block_words=n) for n in (1_000_000, 10)
    )
    assert len(list(decontaminate.item_blocks(bench, "item_id", "text", 5, 10))) > 5
    assert whole.columns == cut.columns
    assert sorted(map(repr, cut.collect())) == sorted(map(repr, whole.collect()))


def test_languages_of_held_out_texts(spark):
    words = {"xx": ["kala", "mato", "suki", "rano", "tilu"], "yy": ["brecht", "stolf", "drung", "knapf", "schern"]}
    rng = random.Random(4)

    def text(lang, n=30):
        return " ".join(rng.choice(words[lang]) + rng.choice(words[lang])[:3] for _ in range(n))

    labelled = [(i, text(g), g) for i, g in enumerate(["xx", "yy"] * 40)] + [(None, None, None), (99, "abc", None)]
    model = language.train(spark.createDataFrame(labelled, "doc_id bigint, text string, lang string"))
    fresh = [(i, text(g), g) for i, g in enumerate(["xx", "yy"] * 10)]
    fresh += [(50, None, "und"), (51, "12 !?", "und"), (52, "", "und")]
    docs = spark.createDataFrame(fresh, "doc_id bigint, text string, want string")
    assert all(r.lang_pred == r.want for r in language.identify(docs, model).collect())
    both = spark.createDataFrame([(text("xx", 60) + " " + text("yy", 30),)], "text string")
    found = language.identify(both, model).first()
    assert found.lang_pred == "xx" and {x.lang for x in found.languages} == {"xx", "yy"} and 0.5 < found.score < 0.8


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(6)

    def text(toxic):
        words = [f"w{rng.randrange(300)}" for _ in range(40)]
        return " ".join([*words, *(["grumpf", "zworg"] if toxic else [])])

    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(900)] + [(None, None, 0), (901, "x", None)]
    model = toxicity.train(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    fresh = spark.createDataFrame([(i, text(i % 2), i % 2) for i in range(100)], "doc_id bigint, text string, want int")
    assert sum(r.predicted == r.want for r in toxicity.score(fresh, model).collect()) >= 95
    assert len(model.buckets) < 2000


def test_odd_rows_and_empty_tables(spark, odd_docs):
    items = spark.createDataFrame([(1, "a b c d e f g h i j k")], "item_id bigint, text string")
    labelled = odd_docs.selectExpr("doc_id", "text", "'xx' as lang", "cast(doc_id % 2 as int) as toxic")
    lang, toxic, vocab = language.train(labelled), toxicity.train(labelled), bpe.load_vocabulary()
    for docs, n in ((odd_docs, len(ODD_TEXTS)), (odd_docs.limit(0), 0)):
        for out in (
            bpe.encode(docs, vocab), repetition.rate(docs), decontaminate.decontaminate(docs, items),
            language.identify(docs, lang), toxicity.score(docs, toxic),
        ):
            assert len(out.collect()) == n
            assert len({c.lower() for c in out.columns}) == len(out.columns)
