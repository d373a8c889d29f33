"""Packing into sequences. All lengths and texts are made up for the tests."""

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from jobmarket.llm import packing


def test_patterns_need_as_few_sequences_as_possible():
    # 30 documents of 6 steps, 20 of 5 and 40 of 4, sixteen steps to a sequence.
    demand = np.zeros(16, np.int64)
    demand[[5, 4, 3]] = 30, 20, 40
    patterns = packing.cutting_patterns(demand)
    held = np.zeros(16)
    for p in patterns:
        assert sum(k * n for k, n in p.members) <= 16
        for k, n in p.members:
            held[k - 1] += n * p.wanted
    assert np.allclose(held, demand, rtol=1e-6)
    assert sum(p.wanted for p in patterns) == pytest.approx((30 * 6 + 20 * 5 + 40 * 4) / 16, rel=0.002)
    assert packing.cutting_patterns(demand * 0) == []


def test_best_pattern_matches_brute_force():
    rng = random.Random(1)
    for _ in range(30):
        prices = np.array([rng.random() * (k + 1) for k in range(9)])
        best = [0.0]
        for r in range(1, 10):
            best.append(max([best[-1], *(prices[k] + best[r - k - 1] for k in range(r))]))
        found = packing.best_pattern(prices, 9)
        assert found @ prices == pytest.approx(best[9]) and found @ np.arange(1, 10) <= 9


def test_most_documents_stay_whole():
    rng = np.random.default_rng(2)
    lengths = np.clip(np.exp(rng.normal(5.5, 1, 20_000)).astype(np.int64), 1, 4095)
    patterns = packing.cutting_patterns(np.bincount(-(-lengths // packing.STEP), minlength=257)[1:])
    doc, start, length, seq, offset = packing.fill_sequences(lengths, patterns, 4096)
    assert (np.bincount(doc, length) == lengths).all()
    assert (np.bincount(seq, length)[:-1] == 4096).all()
    assert len(np.unique(doc[length < lengths[doc]])) < 0.03 * len(lengths)


@pytest.mark.parametrize("batch", [packing.BATCH_TOKENS, 500])
def test_sequences_hold_every_token_once(spark, monkeypatch, batch):
    monkeypatch.setattr(packing, "BATCH_TOKENS", batch)
    rng = random.Random(3)
    odd = "aaab  \n\t'sdl19!?é　\x1c\u0085\x0b漢Σςİß÷×éÉ´µª²½_<|endoftext|>"
    texts = ["".join(rng.choice(odd) for _ in range(rng.randrange(80))) for _ in range(1000)]
    texts += [None, "", " ", "word " * 50_000, "x" * 3000, "same", "same"]
    rows = [(i if i else None, t, "own") for i, t in enumerate(texts)] + [(1001, None, "own")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, Length string").repartition(3)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, sequences = defaultdict(list), defaultdict(int)
    for r in packing.pack_texts(docs, packing.load_tokenizer(), size=64).collect():
        found[r.doc_id].append((r.start, bytes(r.piece_ids)))
        sequences[r.sequence_id] += r.length
    for i, t, _ in rows[:-1]:
        want = np.array([*library.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        got = b"".join(ids for _, ids in sorted(found[i]))
        assert got == (want * (2 if i == 1001 else 1))
    assert all(n <= 64 and n & (n - 1) == 0 for n in sequences.values())
    assert packing.pack_texts(docs.limit(0), packing.load_tokenizer()).count() == 0


@pytest.mark.parametrize("merges_known", [True, False])
def test_every_different_word_is_looked_up_once(merges_known):
    looked_up = []

    class Watched(packing.WordIds):
        def __getitem__(self, word):
            looked_up.append(word)
            return super().__getitem__(word)

    tokenizer = packing.load_tokenizer()
    if not merges_known:
        tokenizer.vocab = None
    texts = ["One two,\ttwo don't " * 300, None, "", " \n", "Été ÷ 中文 a|b two, 42nd", "One two,"]
    words = Watched(tokenizer)
    for _ in range(2):
        looked_up.clear()
        found = words.encode(pa.array([t and t.encode() for t in texts], pa.binary()), b"\2\0\0\0")
        assert len(looked_up) == len(set(looked_up)) <= 11
        library = Tokenizer.from_str(tokenizer.spec)
        library.no_truncation()
        library.no_padding()
        for text, ids in zip(texts, found.to_pylist(), strict=True):
            want = library.encode(text or "", add_special_tokens=False).ids + [2]
            assert np.frombuffer(ids, "<u4").tolist() == want
