"""Quality rules on repetition inside a document.

A suffix array over the words of each document puts equal passages next to each
other. The longest common prefix of two neighbours is an interval of the array
whose suffixes share that passage, so every word knows the longest passage that
starts there and occurs elsewhere in the same document. The union of those
passages is the repeated part of the text. A document is rejected when too much
of it is repeated or when one passage is repeated at great length.

Words are runs of anything but ASCII white space. A NULL or empty text has no
words and is rejected as too short. Repeated rows are judged one by one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobmarket.llm.tasks import annotate, ship

ship(__name__)

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CONTINUATION = bytes(range(0x80, 0xC0))  # second and later bytes of a UTF-8 character
# Two sums modulo these primes tell passages apart: unequal ones agree once in 10**18 comparisons.
PRIMES = (2_147_483_647, 2_147_483_629)
PAIRS = 1 << 20  # passages compared at once


def prefix_sums(words: np.ndarray, prime: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of a base and the sums of all words before each place, weighted by them, modulo ``prime``."""
    base = 1_000_003
    powers = np.ones(1, np.uint32)
    while len(powers) <= len(words):
        more = powers * np.uint64(pow(base, len(powers), prime)) % np.uint64(prime)
        powers = np.concatenate([powers, more.astype(np.uint32)])
    weighted = (words.astype(np.uint64) + np.uint64(1)) * powers[:len(words)] % np.uint64(prime)
    sums = np.cumsum(weighted, out=weighted) % np.uint64(prime)
    return powers, np.concatenate([[0], sums]).astype(np.uint32)


def common_prefixes(words: np.ndarray, left: np.ndarray, right: np.ndarray, last: np.ndarray) -> np.ndarray:
    """How many words from ``left`` and from ``right`` on are equal, at most up to ``last`` of each."""
    tables = [(np.uint64(p), *prefix_sums(words, p)) for p in PRIMES]
    out = np.zeros(len(left), np.int32)
    for i in range(0, len(left), PAIRS):
        a, b = np.minimum(left[i:i + PAIRS], right[i:i + PAIRS]), np.maximum(left[i:i + PAIRS], right[i:i + PAIRS])
        most = np.minimum(last[a] - a, last[b] - b).astype(np.int64)
        common = np.zeros(len(a), np.int64)
        for k in range(int(most.max(initial=0)).bit_length() - 1, -1, -1):
            longer = common + (1 << k)
            same = longer <= most
            longer = np.minimum(longer, most)
            for prime, powers, sums in tables:
                first, second = (
                    (sums[x + longer].astype(np.uint64) + prime - sums[x]) % prime for x in (a, b)
                )
                same &= first * powers[b - a] % prime == second
            common[same] = longer[same]
        out[i:i + PAIRS] = common
    return out


def longest_repeats(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from there that its text holds twice.

    ``words`` are word numbers, ``text`` the number of the text of each (ascending).
    """
    n = len(words)
    if n == 0:
        return np.zeros(0, np.int64)
    # Places fit 32 bits; only sort keys need 64. What a step is done with is given back at once.
    ends = np.searchsorted(text, np.arange(int(text[-1]) + 1), side="right").astype(np.int32)
    last = ends[text]  # end of each word's text
    # Groups of suffixes that agree so far are numbered by their place in the array.
    key = text.astype(np.int64) << 32 | words
    order = np.argsort(key, kind="stable").astype(np.int32)
    fresh = np.diff(key[order], prepend=-1) != 0
    del key
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(fresh, np.arange(n, dtype=np.int32), 0))
    open_ = order[~(fresh & np.append(fresh[1:], True))]
    del order
    step = 1
    while len(open_):
        after = open_ + np.int32(step)
        inside = after < last[open_]
        key = rank[open_].astype(np.int64) << 32
        key |= np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
        del after, inside
        order = np.argsort(key, kind="stable").astype(np.int32)
        key, open_ = key[order], open_[order]
        del order
        fresh = np.diff(key, prepend=-1) != 0
        old = (key >> 32).astype(np.int32)
        del key
        place = np.arange(len(old), dtype=np.int32)
        first = np.maximum.accumulate(np.where(np.diff(old, prepend=-1) != 0, place, 0))
        rank[open_] = old + np.maximum.accumulate(np.where(fresh, place, 0)) - first
        del old, place, first
        open_ = open_[~(fresh & np.append(fresh[1:], True))]
        step *= 2
    suffixes = np.empty(n, np.int32)
    suffixes[rank] = np.arange(n, dtype=np.int32)
    del rank
    left, right = suffixes[:-1], suffixes[1:]
    same = (words[left] == words[right]) & (text[left] == text[right])
    left, right = left[same], right[same]
    common = common_prefixes(words, left, right, last)
    longest = np.zeros(n, np.int32)
    np.maximum.at(longest, left, common)
    np.maximum.at(longest, right, common)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Whether each word lies in a repeated passage of at least ``least`` words."""
    starts = np.flatnonzero(longest >= least)
    change = np.bincount(starts, minlength=len(longest) + 1) - np.bincount(
        starts + longest[starts], minlength=len(longest) + 1
    )
    return np.cumsum(change[:-1]) > 0


def measure(texts: list[bytes], passage: int) -> dict[str, np.ndarray]:
    """Counts per text; see ``rate``."""
    split = [t.split() for t in texts]
    n_words = np.array([len(w) for w in split], np.int64)
    numbers: dict[bytes, int] = {}
    flat = np.fromiter(
        (numbers.setdefault(w, len(numbers)) for words in split for w in words), np.int32, int(n_words.sum())
    )
    del split
    text = np.repeat(np.arange(len(texts), dtype=np.int32), n_words)
    longest = longest_repeats(flat, text)
    lines = [[x for x in t.split(b"\n") if x.strip(SPACE)] for t in texts]

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.bincount(text[flags], minlength=len(texts))

    most = np.zeros(len(texts), np.int64)
    np.maximum.at(most, text, longest)
    return {
        "n_words": n_words,
        "word_chars": np.array([len(t.translate(None, SPACE + CONTINUATION)) for t in texts], np.int64),
        "n_symbols": np.array([len(t) - len(t.translate(None, SYMBOLS)) for t in texts], np.int64),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": per_text(covered(longest, 3)),
        "n_passage_words": per_text(covered(longest, passage)),
        "longest_repeat": most,
    }


def rate(
    docs: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    passage: int = 10,
    max_passage_percent: int = 40,
    max_longest_percent: int = 40,
) -> DataFrame:
    """Add repetition counts and the verdict ``kept`` to each document.

    ``n_repeat_words`` counts the words inside three-word windows that occur
    twice or more, ``n_passage_words`` those inside repeated passages of at
    least ``passage`` words, ``longest_repeat`` the words of the longest one.
    ``base_failed`` marks documents with fewer than ``min_words`` words or with
    more than ``max_repeat_percent`` of their words in repeated windows. ``kept``
    is false for those, and where repeated passages cover more than
    ``max_passage_percent`` of the words or one alone is longer than
    ``max_longest_percent`` of them.
    """

    def prepare():
        def work(texts: pa.Array) -> dict[str, pa.Array]:
            m = measure([t or b"" for t in texts.to_pylist()], passage)
            n = m["n_words"]
            failed = (n < min_words) | (100 * m["n_repeat_words"] > max_repeat_percent * n)
            kept = (
                ~failed
                & (100 * m["n_passage_words"] <= max_passage_percent * n)
                & (100 * m["longest_repeat"] <= max_longest_percent * n)
            )
            return {k: pa.array(v, pa.int64()) for k, v in m.items()} | {
                "base_failed": pa.array(failed), "kept": pa.array(kept),
            }

        return work

    return annotate(
        docs, text, prepare,
        "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
        "n_passage_words bigint, longest_repeat bigint, base_failed boolean, kept boolean",
        keep,
    )
