"""Periodic runs against brute force. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from jobmarket.llm import periodicity


def smallest_period(words):
    return next(q for q in range(1, len(words) + 1) if words[q:] == words[:-q])


def runs_by_force(words):
    found = set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            end = i
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            stretch = words[i:end + q]
            if end > i and len(stretch) >= max(6, 4 * q) and smallest_period(stretch) == q:
                found.add((i, len(stretch), q))
            i = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def random_text(rng):
    words = []
    for _ in range(rng.randrange(6)):
        unit = [rng.choice("abc") for _ in range(rng.choice([1, 2, 3, 5, 8, 13, 21]))]
        words += unit * rng.randrange(1, 7) + unit[:rng.randrange(len(unit) + 1)]
        words += [rng.choice("abcdef") for _ in range(rng.randrange(4))]
    return words


@pytest.mark.parametrize("prime_hit", [False, True])
def test_runs_match_brute_force(prime_hit):
    rng = random.Random(3)
    texts = [random_text(rng) for _ in range(400)] + [[], ["a"] * 100, ["a"] * 5, list("ab" * 64) * 2]
    flat = np.array([ord(w) for t in texts for w in t], np.int64)
    if prime_hit:
        # Numbers that differ but are equal modulo the prime must not be taken for equal words.
        flat[flat == ord("b")] = ord("a") + periodicity.PRIME
    text = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    got = [tuple(r) for r in periodicity.runs(flat, text).tolist()]
    starts = np.cumsum([0, *map(len, texts)])
    want = [(int(s) + a, n, q) for s, t in zip(starts, texts) for a, n, q in runs_by_force(t)]
    assert got == want


def test_transform_is_a_convolution():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, periodicity.PRIME, (2, 3, 8), dtype=np.uint64)
    assert (periodicity.transform(periodicity.transform(a), inverse=True) == a).all()
    got = periodicity.transform(periodicity.transform(a) * periodicity.transform(b) % np.uint64(periodicity.PRIME), inverse=True)
    for row in range(3):
        for k in range(8):
            want = sum(int(a[row, i]) * int(b[row, (k - i) % 8]) for i in range(8)) % periodicity.PRIME
            assert int(got[row, k]) == want


def test_texts_lose_their_repetitions(spark):
    rows = [
        (1, "go  on and on and on and on and on then stop", [(1, 9, 2)], "go on and then stop"),
        (2, "la\nla la la la la\tti ti ti ti ti ti ti", [(0, 6, 1), (6, 7, 1)], "la ti"),
        (3, None, [], ""), (4, " ", [], ""), (None, "a b  c", [], "a b c"),
        (5, "x " * 300_000, [(0, 300_000, 1)], "x"), (5, "x " * 300_000, [(0, 300_000, 1)], "x"),
    ]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t, *_ in rows], "doc_id int, text string, runs string, `a.b` string")
    got = periodicity.find_runs(docs).collect()
    assert [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got] == [(i, runs, c) for i, _, runs, c in rows]
    assert [tuple(r.longest) if r.longest else None for r in got] == [(1, 9, 2), (6, 7, 1), None, None, None, (0, 300_000, 1), (0, 300_000, 1)]
    assert got[0]["a.b"] == "own"
    assert periodicity.find_runs(docs.limit(0)).count() == 0
