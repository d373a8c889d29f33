"""Training sequences of equal length, packed from documents with next to no padding.

A cutting-stock problem, read backwards: sequences are the stock, documents the
pieces. Documents are counted by length in steps of ``STEP`` tokens, at most 256
classes however many there are. A linear program over patterns (how many
documents of each class share a sequence) minimises the sequences needed; new
patterns come from a knapsack over the program's prices until none improves it.

Only that histogram and the patterns pass through the driver. Each task then
takes batches of documents, ranks them within their class and deals them out to
whole numbers of sequences of each pattern. What a batch has beyond that is cut
to fill the space left in its sequences, so all of them are full. The rest of a
task's last batch goes into ever shorter sequences whose lengths are powers of
two, which need no padding either.

Documents longer than a sequence fill some alone; their ends are packed like
documents. NULL and empty texts are the one token that ends a document. Rows are
packed one by one, repeated ones too.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from jobmarket.llm.bpe import Vocabulary, load_vocabulary, merge_words
from jobmarket.llm.tasks import annotate, broadcast, column, ship, slices, without
from jobmarket.storage import run_dir, write_table

ship(__name__)

STEP = 16  # tokens between two length classes
MOST_WORDS = 1_000_000  # words a task remembers the ids of, some 150 MB
BATCH_TOKENS = 4 << 20  # tokens a task packs at once, 16 MB
PIECES = 1024  # pieces it returns at once, at most 16 MB

PIECE = "start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, piece_ids binary"


# How the tokenizer divides a text after lowering its letters, and the same for Latin characters.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The patterns below read many words at once, one a line.
BEYOND_LATIN = re.compile("^.*[^!-{}~À-ÖØ-öø-ÿ\n].*$", re.MULTILINE)  # the bar is beyond: all special tokens have it
PARTS = re.compile("\n|'(?:[stmd]|re|ve|ll)|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9\n]+")
LINE_END = b"\xff" * 4  # no token has this id


@dataclass
class Tokenization:
    """A tokenizer file and, if it divides texts by ``WORD_PATTERN``, its merge table."""

    spec: str
    vocab: Vocabulary | None


def load_tokenizer(path: str | None = None) -> Tokenization:
    """Read a tokenizer file; by default ``word_bpe_49k.json`` of $TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as f:
        spec = f.read()
    content = json.loads(spec)
    known = json.dumps(WORD_PATTERN) in json.dumps(content["pre_tokenizer"]) and all(
        "|" in t["content"] for t in content["added_tokens"]
    )
    return Tokenization(spec, load_vocabulary(path) if known else None)


class WordIds(dict):
    """Packed ids of words without white space, remembered while a task runs.

    Words of Latin letters, digits and ASCII symbols, which most are, are merged
    many at a time; the tokenizers library encodes the others.
    """

    def __init__(self, tokenizer: Tokenization):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.vocab = tokenizer.vocab
        self.model = Tokenizer.from_str(tokenizer.spec)
        self.model.no_truncation()
        self.model.no_padding()
        self.pieces: dict[str, bytes] = {}

    def encode(self, texts: pa.Array, end: bytes) -> pa.Array:
        """Packed ids of each text (UTF-8 bytes), then ``end``; every different word is looked up once."""
        split = pc.ascii_split_whitespace(pc.fill_null(texts, b"").view(pa.string()))
        found = split.values.view(pa.binary()).dictionary_encode()
        different = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.learn(different)
        ids = pa.array([*map(self.__getitem__, different)], pa.binary()).take(found.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), b"")
        return pc.binary_join_element_wise(joined, end, b"")

    def learn(self, words: list[bytes]) -> None:
        """Encode those of ``words``, all different, that are new."""
        new = [w for w in words if w not in self]
        if len(self) + len(new) > MOST_WORDS:
            self.clear()
            self.pieces.clear()
            new = words
        if not new:
            return
        lines = b"\n".join(new).decode("utf-8", "replace")
        texts = lines.split("\n")
        beyond = set(BEYOND_LATIN.findall(lines) if self.vocab else texts)
        if beyond:
            other = [t in beyond for t in texts]
            found = self.model.encode_batch_fast([*compress(texts, other)], add_special_tokens=False)
            self.update(zip(compress(new, other), (np.array(e.ids, "<u4").tobytes() for e in found), strict=True))
            latin = [not o for o in other]
            new, lines = [*compress(new, latin)], "\n".join(compress(texts, latin))
        if new:
            self.update(zip(new, self.merge_lines(lines.lower() + "\n"), strict=True))

    def merge_lines(self, lines: str) -> list[bytes]:
        """Packed ids of each line, a word of lower-case Latin characters."""
        split = PARTS.findall(lines)
        if fresh := list(set(split) - self.pieces.keys() - {"\n"}):
            self.pieces.update(zip(fresh, merge_words([p.encode() for p in fresh], self.vocab), strict=True))
        self.pieces["\n"] = LINE_END
        packed = b"".join(map(self.pieces.__getitem__, split))
        ends = 4 * np.flatnonzero(np.frombuffer(packed, "<u4") == 0xFFFFFFFF)
        return [packed[i:j] for i, j in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist(), strict=True)]


def encode(docs: DataFrame, tokenizer: Tokenization, end_id: int = 2, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` (packed 32-bit integers) of each whole text, followed by ``end_id``.

    For tokenizers that never join what white space separates: every word is
    encoded once a task and remembered.
    """
    shared = broadcast(docs.sparkSession, tokenizer)

    def prepare():
        words = WordIds(shared.value)
        end = end_id.to_bytes(4, "little")

        def work(texts: pa.Array) -> dict[str, pa.Array]:
            return {"token_ids": words.encode(texts, end)}

        return work

    return annotate(docs, text, prepare, "token_ids binary", keep)


# ---- patterns -------------------------------------------------------------------------


@dataclass
class Pattern:
    """Documents that share a sequence: (class, how many), and the sequences of that kind wanted."""

    members: list[tuple[int, int]]
    wanted: float


def best_pattern(prices: np.ndarray, room: int) -> np.ndarray:
    """How many of each class (class k takes k steps, from 1) to put into ``room`` for the greatest price."""
    value = np.zeros(room + 1)
    taken = np.zeros(room + 1, np.int64)
    for r in range(1, room + 1):
        options = prices[:r] + value[r - 1::-1][:r]
        k = int(options.argmax())
        value[r], taken[r] = max((options[k], k + 1), (value[r - 1], 0))
    counts = np.zeros(len(prices), np.int64)
    while room:
        if taken[room]:
            counts[taken[room] - 1] += 1
        room -= max(int(taken[room]), 1)
    return counts


def cutting_patterns(demand: np.ndarray, gap: float = 0.001) -> list[Pattern]:
    """Patterns whose sequences hold ``demand[k - 1]`` documents of every class k.

    Column generation with the simplex method. It ends when the number of
    sequences is proven to be within ``gap`` of the least one.
    """
    room = len(demand)
    classes = np.flatnonzero(demand)
    if not len(classes):
        return []
    sizes = classes + 1
    need = demand[classes].astype(np.float64)
    # Slightly uneven demands keep the simplex method from standing still among ties.
    need *= 1 + 1e-7 * np.arange(1, len(need) + 1) / len(need)
    # To start with, every class has sequences of its own.
    columns = np.diag(room // sizes).astype(np.float64)
    prices = np.full(room, -1.0)
    while True:
        amounts = np.linalg.solve(columns, need)
        prices[classes] = np.linalg.solve(columns.T, np.ones(len(classes)))
        new = best_pattern(prices, room)[classes].astype(np.float64)
        # The prices, divided by the worth of the best pattern, bound the least number from below.
        if 1 - 1 / max(float(prices[classes] @ new), 1.0) <= gap:
            break
        change = np.linalg.solve(columns, new)
        ratios = np.where(change > 1e-9, np.maximum(amounts, 0) / np.maximum(change, 1e-9), np.inf)
        columns[:, int(ratios.argmin())] = new
    order = np.argsort(-amounts, kind="stable")
    return [
        Pattern([(int(classes[k]) + 1, int(columns[k, j])) for k in np.flatnonzero(columns[:, j])], float(amounts[j]))
        for j in order if amounts[j] > 1e-9
    ]


# ---- sequences -------------------------------------------------------------------------


def fill_sequences(lengths: np.ndarray, patterns: list[Pattern], size: int) -> tuple[np.ndarray, ...]:
    """Deal documents of ``lengths`` (1 to ``size``) out to full sequences, cutting some of them.

    Returns the pieces (document, start, length, sequence, offset), sequences
    numbered from 0. All but the last have ``size`` tokens.
    """
    kind = -(-lengths // STEP)
    ranked = np.argsort(kind, kind="stable")
    first = np.searchsorted(kind[ranked], np.arange(size // STEP + 2))
    free = np.diff(first)  # documents of each class not dealt out yet
    used = np.zeros(len(free), np.int64)
    most = int(lengths.sum()) // size  # full sequences there are tokens for
    share = most / max(sum(p.wanted for p in patterns), 1e-9)
    whole_doc, whole_seq, made = [], [], 0
    # Every pattern by its share first, then as often as the documents left allow.
    for p, wish in [(p, int(p.wanted * share + 0.5)) for p in patterns] + [(p, most) for p in patterns]:
        times = min([wish, most - made, *(int(free[k]) // n for k, n in p.members)])
        if times <= 0:
            continue
        for k, n in p.members:
            at = first[k] + used[k]
            whole_doc.append(ranked[at:at + times * n])
            whole_seq.append(made + np.arange(times * n) // n)
            used[k] += times * n
            free[k] -= times * n
        made += times
    none = np.zeros(0, np.int64)
    doc, seq = np.concatenate([none, *whole_doc]), np.concatenate([none, *whole_seq])
    order = np.argsort(seq, kind="stable")
    doc, seq = doc[order], seq[order]
    length = lengths[doc]
    ends = np.cumsum(length)
    held = np.bincount(seq, length, made).astype(np.int64)
    offset = ends - length - (np.cumsum(held) - held)[seq]

    # The rest is laid end to end and cut where the space left in a sequence ends.
    rest = np.setdiff1d(np.arange(len(lengths)), doc)
    rest_ends = np.cumsum(lengths[rest])
    total = int(rest_ends[-1]) if len(rest) else 0
    space = size - held
    more = max(total - int(space.sum()), 0)
    space = np.concatenate([space, np.full(-(-more // size), size)])
    space_ends = np.cumsum(space)
    borders = np.union1d(np.concatenate([[0], rest_ends]), space_ends[space_ends < total])
    at, end = borders[:-1], borders[1:]
    i, s = np.searchsorted(rest_ends, at, "right"), np.searchsorted(space_ends, at, "right")
    start = at - (rest_ends[i] - lengths[rest[i]])
    before = np.concatenate([held, np.zeros(len(space) - made, np.int64)])
    inside = before[s] + at - (space_ends[s] - space[s])
    return (
        np.concatenate([doc, rest[i]]), np.concatenate([np.zeros(len(doc), np.int64), start]),
        np.concatenate([length, end - at]), np.concatenate([seq, s]), np.concatenate([offset, inside]),
    )


def cut_to_powers(length: int) -> list[int]:
    """``length`` as a sum of different powers of two, the greatest first."""
    return [1 << b for b in range(length.bit_length() - 1, -1, -1) if length >> b & 1]


class Packer:
    """Packs the documents of one task, batch by batch."""

    def __init__(self, patterns: list[Pattern], size: int, first_id: int):
        self.patterns, self.size, self.next_id = patterns, size, first_id
        self.carried: list[tuple[int, int, bytes]] = []  # (row, start, ids) of the unfinished last sequence

    def pack(self, texts: list[tuple[int, bytes]], last: bool) -> Iterator[tuple[int, int, int, int, bytes]]:
        """Pieces (row, start, sequence, offset, ids) of ``texts`` (row, ids) and of what was carried over."""
        size, full = self.size, 4 * self.size
        parts = self.carried
        for row, ids in texts:
            end = len(ids) // full * full
            for at in range(0, end, full):
                yield row, at // 4, self.next_id, 0, ids[at:at + full]
                self.next_id += 1
            if end < len(ids):
                parts.append((row, end // 4, ids[end:]))
        self.carried = []
        if not parts:
            return
        lengths = np.array([len(ids) // 4 for _, _, ids in parts], np.int64)
        pieces = fill_sequences(lengths, self.patterns, size)
        made = int(pieces[3].max()) + 1
        rest = int(lengths.sum()) % size  # tokens of the last sequence, unless it is full
        tail = []
        for doc, start, length, seq, offset in zip(*(p.tolist() for p in pieces), strict=True):
            row, begin, ids = parts[doc]
            piece = ids[4 * start:4 * (start + length)]
            if rest and seq == made - 1:
                tail.append((offset, row, begin + start, piece))
            else:
                yield row, begin + start, self.next_id + seq, offset, piece
        self.next_id += made - bool(rest)
        tail.sort(key=lambda t: t[0])
        if not last:
            self.carried = [t[1:] for t in tail]
            return
        at, sizes = 0, cut_to_powers(rest)
        for _, row, start, ids in tail:
            while ids:
                piece = ids[:4 * (sizes[0] - at)]
                yield row, start, self.next_id, at, piece
                ids, start, at = ids[len(piece):], start + len(piece) // 4, at + len(piece) // 4
                if at == sizes[0]:
                    sizes, at = sizes[1:], 0
                    self.next_id += 1


def length_histogram(encoded: DataFrame, ids: str, size: int) -> np.ndarray:
    """Documents (or ends of longer ones) of each length class, from class 1 on."""
    rest = F.octet_length(column(ids)) / 4 % size
    counted = encoded.groupBy(F.ceil(rest / STEP).cast("int").alias("k")).agg(F.count(F.lit(1)).alias("n")).where("k > 0")
    demand = np.zeros(size // STEP, np.int64)
    for k, n in counted.collect():
        demand[k - 1] = n
    return demand


def pack(encoded: DataFrame, ids: str = "token_ids", size: int = 4096, keep: list[str] | None = None) -> DataFrame:
    """The pieces that ``encoded`` documents are cut into, one row each.

    ``start`` counts the document's tokens before the piece, ``length`` those in
    it, ``doc_tokens`` all of the document. ``sequence_id`` names the sequence and
    ``offset`` the place in it; ``piece_ids`` holds the packed ids. Columns
    ``keep`` (by default all but ``ids``) are passed on, except those so named.

    ``size`` is a multiple of 16. ``encoded`` is read twice and should be a
    written table: rows without ids (NULL) are documents without tokens and give
    no piece.
    """
    added = T.StructType.fromDDL(PIECE)
    kept = [
        c for c in without(encoded, [*added.names, ids]) if keep is None or c.lower() in {k.lower() for k in keep}
    ]
    spark = encoded.sparkSession
    patterns = broadcast(spark, cutting_patterns(length_histogram(encoded, ids, size)))
    inner = encoded.select(column(ids).alias("ids"), *[column(c).alias(f"kept_{i}") for i, c in enumerate(kept)])
    schema = T.StructType(inner.schema.fields[1:] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(patterns.value, size, TaskContext.get().partitionId() << 40)
        held: list[tuple[int, bytes]] = []  # documents to pack next: number and ids
        totals: list[int] = []  # tokens of each document
        beside: list[pa.Table] = []  # their other columns

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal held, totals, beside
            rows = pa.concat_tables(beside) if beside else None
            found = packer.pack(held, last)
            while some := list(islice(found, PIECES)):
                row, start, seq, offset, piece = zip(*some, strict=True)
                columns = [
                    pa.array(start, pa.int64()), pa.array([len(p) // 4 for p in piece], pa.int64()),
                    pa.array([totals[r] for r in row], pa.int64()), pa.array(seq, pa.int64()),
                    pa.array(offset, pa.int64()), pa.array(piece, pa.binary()),
                ]
                others = [c.combine_chunks() for c in rows.take(pa.array(row)).columns]
                yield pa.RecordBatch.from_arrays(others + columns, names=schema.names)
            # Only documents in the unfinished sequence are needed again.
            still = sorted({row for row, _, _ in packer.carried})
            place = {row: i for i, row in enumerate(still)}
            packer.carried = [(place[row], start, piece) for row, start, piece in packer.carried]
            beside = [rows.take(pa.array(still)).combine_chunks()] if still else []
            held, totals = [], [totals[r] for r in still]

        tokens = 0
        for batch in batches:
            for part in slices(batch, 0, 4 * BATCH_TOKENS):
                beside.append(pa.Table.from_arrays(part.columns[1:], names=part.schema.names[1:]))
                ids_of = [x or b"" for x in part.column(0).to_pylist()]
                held += enumerate(ids_of, len(totals))
                totals += [len(x) // 4 for x in ids_of]
                tokens += sum(map(len, ids_of)) // 4
                if tokens >= BATCH_TOKENS:
                    yield from packed(last=False)
                    tokens = 0
        yield from packed(last=True)

    return inner.mapInArrow(run, schema).toDF(*kept, *added.names)


def pack_texts(docs: DataFrame, tokenizer: Tokenization, end_id: int = 2, size: int = 4096, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``pack`` for texts: encodes them into a table in the shared folder first."""
    folder = run_dir(docs.sparkSession, "packing")
    encoded = write_table(encode(docs, tokenizer, end_id, text, keep), f"{folder}/ids", "zstd")
    return pack(encoded, size=size)
