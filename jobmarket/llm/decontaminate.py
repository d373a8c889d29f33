"""Removal of benchmark passages from training texts.

The benchmark items, reduced to lower-case words, are held in a suffix
automaton, which the driver builds and every task receives. The words of each
document stream through it; the automaton keeps the length of the longest
passage ending at the current word that also stands in an item. A passage of
``window`` words or more is a hit, and so is a whole item shorter than that.

A benchmark of any size is read in blocks of bounded size with an automaton each,
since every task holds one. All documents run through every block, one block after
the other, and what was found in a text is united.

A word is a run of ASCII letters (in either case), digits and non-ASCII
characters. NULL and empty texts have no words and no hits. Items that are NULL
or have no words match nothing; repeated items are reported under each id.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.tasks import annotate, broadcast, column, ship, unused, without
from jobmarket.storage import run_dir, write_table

ship(__name__)

_LOWER = bytes(range(256)).lower()
TO_WORDS = bytes(c if c in b"0123456789abcdefghijklmnopqrstuvwxyz" or c >= 128 else 32 for c in _LOWER)
WORD = re.compile(rb"[^ ]+")


@dataclass
class Passages:
    """Suffix automaton over the words of all items."""

    window: int
    numbers: dict[bytes, int] = field(default_factory=dict)  # word -> number
    follow: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    longest: list[int] = field(default_factory=lambda: [0])
    window_items: dict[int, set[str]] = field(default_factory=dict)  # state of a window -> items
    short_items: dict[int, list[tuple[int, str]]] = field(default_factory=dict)  # state -> (words, item)
    shortest: int = 0  # words of the shortest passage that counts

    def _state(self, longest: int, follow: dict[int, int], link: int) -> int:
        self.longest.append(longest)
        self.follow.append(follow)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, at: int, word: int) -> int:
        """The state of the passages of ``at`` followed by ``word``, set apart from longer ones."""
        old = self.follow[at][word]
        if self.longest[old] == self.longest[at] + 1:
            return old
        copy = self._state(self.longest[at] + 1, dict(self.follow[old]), self.link[old])
        self.link[old] = copy
        while at >= 0 and self.follow[at].get(word) == old:
            self.follow[at][word] = copy
            at = self.link[at]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.follow[last]:
            return self._split(last, word)
        new = self._state(self.longest[last] + 1, {}, 0)
        at = last
        while at >= 0 and word not in self.follow[at]:
            self.follow[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word)
        return new

    def window_state(self, state: int) -> int:
        """The state holding the last ``window`` words of the passages of ``state``."""
        while self.longest[self.link[state]] >= self.window:
            state = self.link[state]
        return state


def build(items: list[tuple[str, str | None]], window: int) -> Passages:
    """The automaton of all (item id, text)."""
    made = Passages(window)
    split = [
        (item, [made.numbers.setdefault(w, len(made.numbers)) for w in (text or "").encode().translate(TO_WORDS).split()])
        for item, text in items
    ]
    for _, words in split:
        last = 0
        for w in words:
            last = made._extend(last, w)
    short: dict[int, list[tuple[int, str]]] = {}
    for item, words in split:
        state = 0
        for n, w in enumerate(words, 1):
            state = made.follow[state][w]
            if n >= window:
                made.window_items.setdefault(made.window_state(state), set()).add(item)
        if 0 < len(words) < window:
            short.setdefault(state, []).append((len(words), item))
    if short:
        for state in sorted(range(1, len(made.link)), key=made.longest.__getitem__):
            found = short.get(state, []) + made.short_items.get(made.link[state], [])
            if found:
                made.short_items[state] = found
    made.shortest = min([window, *(n for found in short.values() for n, _ in found)])
    return made


def find(words: list[bytes], passages: Passages) -> tuple[list[tuple[int, int]], set[str]]:
    """Spans of hit words as (first, after the last), disjoint and ascending, and the items hit."""
    numbers = np.fromiter(map(passages.numbers.get, words, repeat(-1)), np.int64, len(words))
    change = np.flatnonzero(np.diff(numbers >= 0, prepend=False, append=False))
    runs = change.reshape(-1, 2)
    spans: list[tuple[int, int]] = []
    items: set[str] = set()
    follow, link, longest = passages.follow, passages.link, passages.longest
    for start, end in runs[runs[:, 1] - runs[:, 0] >= passages.shortest].tolist():
        state = length = 0
        for i, w in enumerate(numbers[start:end].tolist(), start + 1):
            while w not in follow[state] and state:
                state = link[state]
                length = longest[state]
            if w not in follow[state]:
                continue
            state = follow[state][w]
            length += 1
            hit = 0
            if length >= passages.window:
                hit = length
                items |= passages.window_items[passages.window_state(state)]
            for n, item in passages.short_items.get(state, ()):
                if n <= length:
                    hit = max(hit, n)
                    items.add(item)
            if hit:
                first = i - hit
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, i))
    return spans, items


def item_blocks(items: DataFrame, item: str, text: str, window: int, most: int) -> Iterator[list[tuple[str, str]]]:
    """The (item id, text) of all items in blocks of at most ``most`` words; at least one block.

    Longer items are divided. Neighbouring pieces share ``window`` - 1 words, so
    that each passage of ``window`` words is whole in one of them.
    """
    rows = items.select(column(item).cast("string").alias("item"), column(text).cast("string").alias("text"))
    most = max(most, 2 * window)
    block: list[tuple[str, str]] = []
    size = 0
    for row in rows.where("item is not null and text is not null").toLocalIterator():
        words = row.text.encode().translate(TO_WORDS).split()
        if not words:
            continue
        for start in range(0, max(len(words) - window + 1, 1), most - window + 1):
            piece = words[start:start + most]
            if size + len(piece) > most:
                yield block
                block, size = [], 0
            block.append((row.item, b" ".join(piece).decode()))
            size += len(piece)
    yield block


def united(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in disjoint, ascending spans."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            first, end = out[-1][0], max(out.pop()[1], end)
        out.append((first, end))
    return out


def block_hits(docs: DataFrame, text: str, shared: Broadcast) -> DataFrame:
    """(digest, spans, items) of every distinct text with hits; spans as first, end, first, end and so on."""

    def prepare():
        passages = shared.value

        def work(texts: pa.Array) -> dict[str, pa.Array]:
            found = [find((raw or b"").translate(TO_WORDS).split(), passages) for raw in texts.to_pylist()]
            return {
                "spans": pa.array([[at for span in spans for at in span] for spans, _ in found], pa.list_(pa.int64())),
                "items": pa.array([list(items) for _, items in found], pa.list_(pa.string())),
            }

        return work

    source = docs.select(F.sha2(column(text), 256).alias("digest"), column(text).alias("text"))
    found = annotate(source, "text", prepare, "spans array<bigint>, items array<string>", ["digest"])
    return found.where("size(spans) > 0").dropDuplicates(["digest"])


def clean(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the words of ``spans`` and what follows each up to the next word."""
    starts = [m.start() for m in WORD.finditer(text.translate(TO_WORDS))] + [len(text)]
    out, at = [], 0
    for first, end in spans:
        out.append(text[at:starts[first]])
        at = starts[end]
    return b"".join([*out, text[at:]])


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    keep: list[str] | None = None,
    window: int = 10,
    max_hit_percent: int = 80,
    block_words: int = 500_000,
) -> DataFrame:
    """Cut benchmark passages out of each text and report them.

    ``text`` is returned without the hit passages. Added are ``n_words``,
    ``n_hit`` (words inside passages), ``item_ids`` (ids of the items hit, as
    sorted strings) and ``kept``, false where more than ``max_hit_percent`` of
    the words are hit, so that too little of the document is its own.

    ``docs`` is read once for every ``block_words`` words of the benchmark; the
    automaton of so many takes a task up to about 300 MB.
    """
    spark = docs.sparkSession
    name = next(c for c in docs.columns if c.lower() == text.lower())
    kept = without(docs, [name]) if keep is None else keep
    blocks = item_blocks(items, item, item_text, window, block_words)
    block, done, folder, beside = next(blocks), [], None, None
    for following in blocks:
        folder = folder or run_dir(spark, "benchmark_hits")
        shared = broadcast(spark, build(block, window))
        done.append(f"{folder}/{len(done)}")
        write_table(block_hits(docs, text, shared), done[-1])
        shared.destroy()
        block = following
    if done:
        digest, beside = unused(docs, "text_digest"), unused(docs, "found_before")
        spans, ids = (F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items"))
        found = spark.read.parquet(*done).groupBy("digest").agg(spans, ids)
        found = write_table(found.select(F.col("digest").alias(digest), F.struct("spans", "items").alias(beside)), f"{folder}/all")
        docs = docs.withColumn(digest, F.sha2(column(text), 256)).join(found, digest, "left")
    # The last block, mostly the only one, is searched while the texts are cleaned.
    shared = broadcast(spark, build(block, window))

    def prepare():
        passages = shared.value

        def work(texts: pa.Array, before: pa.Array | None = None) -> dict[str, pa.Array]:
            rows = []
            for raw, earlier in zip(texts.to_pylist(), repeat(None) if before is None else before.to_pylist()):
                words = (raw or b"").translate(TO_WORDS).split()
                spans, found = find(words, passages)
                if earlier:
                    at = earlier["spans"]
                    spans = united([*spans, *zip(at[::2], at[1::2], strict=True)])
                    found.update(earlier["items"])
                hit = sum(end - first for first, end in spans)
                rows.append((
                    clean(raw, spans) if spans else raw, len(words), hit, sorted(found, key=str.encode),
                    100 * hit <= max_hit_percent * len(words),
                ))
            cols = list(zip(*rows, strict=True))
            return {
                name: pa.array(cols[0], pa.binary()).cast(pa.string()),
                "n_words": pa.array(cols[1], pa.int64()),
                "n_hit": pa.array(cols[2], pa.int64()),
                "item_ids": pa.array(cols[3], pa.list_(pa.string())),
                "kept": pa.array(cols[4]),
            }

        return work

    fields = f"`{name}` string, n_words bigint, n_hit bigint, item_ids array<string>, kept boolean"
    return annotate(docs, text, prepare, fields, kept, beside)
