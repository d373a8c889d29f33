"""Byte pair encoding and decoding with a public byte-level vocabulary.

Texts are split into words by the vocabulary's own pattern. The words that a
task has not met yet are merged together: the symbols of all of them lie in one
flat array, every round looks up all neighbouring pairs by binary search over
the sorted pair keys, and each word merges its pair of lowest rank. Ids are
returned packed as little-endian unsigned 32-bit integers, the layout that
training loaders map into memory (``numpy.frombuffer(ids, '<u4')``).

NULL is encoded like the empty text: no ids. Decoding NULL gives the empty text.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from jobmarket.llm.tasks import KNOWN_WORDS, annotate, broadcast, ship

ship(__name__)

SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+"
)

# The same pattern for texts of Latin letters, which most are: about three times as fast.
_LETTER, _NUMBER = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼-¾"
LATIN_SPLIT = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTER}]++| ?[{_NUMBER}]++| ?[^\s{_LETTER}{_NUMBER}]++|\s+(?!\S)|\s+"
)
BEYOND_LATIN = re.compile(r"[^\t-\r -ɏ]")

# First and last code points of the ranges that became letters or numbers after
# Unicode 16, which the vocabulary's pattern treats as other symbols.
LATER_LETTERS = """
558-558 58B-58C 88F-88F C5C-C5C CDC-CDC 208F-208F 209D-209F A7CE-A7CF A7D2-A7D2 A7D4-A7D4
A7DD-A7DD A7E2-A7E2 A7F1-A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE
11B0A-11B0A 11DB0-11DDB 11DE0-11DE9 11DF1-11DF1 1246F-1246F 12475-1247F 12550-12686 16EA0-16EB8
16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2
1B123-1B128 1B168-1B168 1D6A6-1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE
1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E-2B81E 2CEA2-2CEAD
323B0-33479 3D000-3FC3F
"""
LATER = regex.compile(
    "[" + "".join(
        f"{chr(int(a, 16))}-{chr(int(b, 16))}" for a, b in (r.split("-") for r in LATER_LETTERS.split())
    ) + "]"
)


@dataclass
class Vocabulary:
    """Merge table and token texts of a byte-level vocabulary (a few megabytes)."""

    byte_ids: np.ndarray  # id of each single byte
    pair_keys: np.ndarray  # left id << 32 | right id, sorted
    pair_ranks: np.ndarray  # order of the merge, by pair_keys
    pair_ids: np.ndarray  # id of the merged token, by pair_keys
    tokens: list[bytes]  # bytes of each id
    special: dict[str, int]  # texts that are one token wherever they stand
    last_ids: np.ndarray | None = None  # id of each single byte that ends a word, if it has one of its own


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level vocabulary file; by default ``byte_bpe_50k.json`` of $TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # The file writes visible Latin-1 bytes as themselves and the others, in order, from U+0100 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    vocab = spec["model"]["vocab"]
    added = spec["added_tokens"]
    tokens = [b""] * (1 + max([*vocab.values(), *(t["id"] for t in added)]))
    for text, i in vocab.items():
        tokens[i] = bytes(letters[c] for c in text)
    for t in added:
        tokens[t["id"]] = t["content"].encode()
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], dtype=np.int64)
    merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int64)
    order = np.argsort(keys)
    ending = spec["model"].get("end_of_word_suffix") or ""
    by_byte, last = ({b: vocab[c + end] for c, b in letters.items()} for end in ("", ending))
    byte_ids, last_ids = (np.array([of[b] for b in range(256)], dtype=np.int64) for of in (by_byte, last))
    return Vocabulary(
        byte_ids, keys[order], order, merged[order], tokens, {t["content"]: t["id"] for t in added},
        last_ids if ending else None,
    )


def merge_words(words: list[bytes], vocab: Vocabulary) -> list[bytes]:
    """Packed ids of each word (none is empty)."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    text = np.frombuffer(b"".join(words), np.uint8)
    ids = vocab.byte_ids[text]
    if vocab.last_ids is not None:
        last = np.cumsum(lengths) - 1
        ids[last] = vocab.last_ids[text[last]]
    word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
    out: list[bytes] = [b""] * len(words)
    never = len(vocab.pair_keys)

    def merges_at(spots: np.ndarray) -> np.ndarray:
        """Places in the merge table of the pairs that start at ``spots``; -1 where none merges."""
        keys = ids[spots] << 32 | ids[spots + 1]
        at = np.minimum(np.searchsorted(vocab.pair_keys, keys), never - 1)
        known = (vocab.pair_keys[at] == keys) & (word[spots] == word[spots + 1])
        return np.where(known, at, -1)

    ranks = np.append(vocab.pair_ranks, never)  # so that place -1 ranks last
    place = np.append(merges_at(np.arange(len(ids) - 1)), -1)
    while len(ids):
        rank = ranks[place]
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        sizes = np.diff(starts, append=len(word))
        best = np.minimum.reduceat(rank, starts)
        done = best == never
        if done.any():
            packed = ids.astype("<u4").tobytes()
            first, last = 4 * starts[done], 4 * (starts + sizes)[done]
            for w, i, j in zip(word[starts[done]].tolist(), first.tolist(), last.tolist(), strict=True):
                out[w] = packed[i:j]
        best = np.repeat(best, sizes)
        going = best < never
        spots = np.flatnonzero((rank == best) & going)
        # In a run of one repeated symbol every second pair merges, from the left.
        order = np.arange(len(spots))
        new_run = np.diff(spots, prepend=-2) != 1
        spots = spots[(order - np.maximum.accumulate(np.where(new_run, order, 0))) % 2 == 0]
        ids[spots] = vocab.pair_ids[place[spots]]
        going[spots + 1] = False
        moved = np.cumsum(going) - 1
        ids, word, place = ids[going], word[going], place[going]
        # Only the pairs on either side of a merged symbol are new.
        merged = moved[spots]
        again = np.concatenate([merged, merged[merged > 0] - 1])
        again = again[again < len(ids) - 1]
        place[merged] = -1
        place[again] = merges_at(again)
    return out


def split_words(text: str) -> list[str]:
    """The words of ``text`` within which symbols may merge; joined they give ``text``."""
    if not BEYOND_LATIN.search(text):
        return LATIN_SPLIT.findall(text)
    if LATER.search(text):
        return [text[m.start():m.end()] for m in SPLIT.finditer(LATER.sub("¤", text))]
    return SPLIT.findall(text)


class Encoder:
    """Encodes texts and remembers the ids of the words it has met."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.known: dict[str, bytes] = {}
        contents = sorted(vocab.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, contents))) if contents else None
        self.special_ids = {t: i.to_bytes(4, "little") for t, i in vocab.special.items()}

    def pieces(self, text: str) -> list[str]:
        if not any(s in text for s in self.special_ids):
            return split_words(text)
        out, at = [], 0
        for m in self.special.finditer(text):
            out += split_words(text[at:m.start()]) + [m.group()]
            at = m.end()
        return out + split_words(text[at:])

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text."""
        split = [self.pieces(t) for t in texts]
        new = set().union(*split) - self.known.keys()
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known = {}
            new = set().union(*split)
        if new - self.special_ids.keys():
            words = list(new - self.special_ids.keys())
            self.known.update(zip(words, merge_words([w.encode() for w in words], self.vocab), strict=True))
        self.known.update(self.special_ids)
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def encode(
    docs: DataFrame, vocab: Vocabulary, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``token_ids`` (packed) and ``n_tokens`` for the whole of each text."""
    shared = broadcast(docs.sparkSession, vocab)

    def prepare():
        encoder = Encoder(shared.value)

        def work(texts: pa.Array) -> dict[str, pa.Array]:
            ids = encoder.encode([(t or b"").decode("utf-8", "replace") for t in texts.to_pylist()])
            counts = pa.array([len(i) // 4 for i in ids], pa.int64())
            return {"token_ids": pa.array(ids, pa.binary()), "n_tokens": counts}

        return work

    return annotate(docs, text, prepare, "token_ids binary, n_tokens bigint", keep)


def decode(
    docs: DataFrame, vocab: Vocabulary, ids: str = "token_ids", keep: list[str] | None = None
) -> DataFrame:
    """Add ``decoded``, the text that packed ids stand for; bytes that are no UTF-8 give U+FFFD."""
    shared = broadcast(docs.sparkSession, vocab)

    def prepare():
        tokens = shared.value.tokens

        def work(packed: pa.Array) -> dict[str, pa.Array]:
            texts = [
                b"".join(map(tokens.__getitem__, np.frombuffer(p or b"", "<u4").tolist())).decode("utf-8", "replace")
                for p in packed.to_pylist()
            ]
            return {"decoded": pa.array(texts, pa.string())}

        return work

    return annotate(docs, ids, prepare, "decoded string", keep)
