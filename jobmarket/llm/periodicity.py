"""Runs: stretches of a text in which a sequence of words repeats over and over.

A run of period q is found at the dyadic scale B with B <= q < 2 B. The text is
divided into blocks of B words. A run of four periods or more holds two whole
neighbouring blocks that both come again q words later. For each block, the sum
of squared differences to every place of the following window is computed at
once, by convolution in exact integers (a number-theoretic transform): where the
sum is zero, the block occurs again. Distances that two neighbouring blocks have
in common are the seeds, which are then extended word by word to both ends.

Two kinds of blocks need no convolution. A word of the block may have no equal
word within 2 B: then no run holds it. Or a run of a smaller period already
covers block and window: by the theorem of Fine and Wilf no run with a longer
smallest period can then start there. Natural text leaves few blocks to compare,
and highly repetitive text hardly more.

Words are runs of anything but ASCII white space. NULL and empty texts have none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobmarket.llm.tasks import annotate, ship

ship(__name__)

# A prime of the form k * 2**27 + 1 with 31 as a primitive root: transforms of up to 2**27 words.
PRIME, ROOT = 2_013_265_921, 31
# Words compared or transformed at once, some 50 MB.
ROOM = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` (a power of two) powers of ``base``."""
    out = np.ones(1, np.uint64)
    while len(out) < count:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), PRIME)) % np.uint64(PRIME)])
    return out


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """Number-theoretic transform of each row; the length is a power of two."""
    n = rows.shape[1]
    root = pow(ROOT, (PRIME - 1) // n, PRIME)
    powers = _powers(pow(root, -1, PRIME) if inverse else root, n)
    prime = np.uint64(PRIME)
    # Row i of ``out`` holds, for every residue, the transform of the words i apart by ``half``.
    out = rows.reshape(len(rows), 1, n)
    width = 1
    while width < n:
        left, right = out[:, :, :out.shape[2] // 2], out[:, :, out.shape[2] // 2:]
        twiddled = right * powers[::n // (2 * width)][:width, None] % prime
        out = np.concatenate([(left + twiddled) % prime, (left + (prime - twiddled)) % prime], axis=1)
        width *= 2
    out = out.reshape(len(rows), n)
    return out * np.uint64(pow(n, -1, PRIME)) % prime if inverse else out


def occurrences(words: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of blocks that occur again ``block`` to ``2 * block - 1`` words later."""
    at, distance = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    prime = np.uint64(PRIME)
    for i in range(0, len(starts), max(ROOM // (2 * block), 1)):
        some = starts[i:i + max(ROOM // (2 * block), 1)]
        own = words[some[:, None] + np.arange(block)]
        later = words[some[:, None] + np.arange(block, 3 * block)]
        # The block reversed and padded, so that the product of transforms slides it over the window.
        padded = np.concatenate([own[:, :1], np.zeros_like(own), own[:, :0:-1]], axis=1)
        products = transform(transform(padded) * transform(later) % prime, inverse=True)[:, :block]
        squares = np.cumsum(later * later % prime, axis=1)
        squares = np.concatenate([squares[:, block - 1:block], squares[:, block:2 * block - 1] - squares[:, :block - 1]], axis=1)
        differences = ((own * own % prime).sum(axis=1)[:, None] + squares + 2 * (prime - products)) % prime
        row, shift = np.nonzero(differences == 0)
        at.append(some[row])
        distance.append(shift + block)
    return np.concatenate(at), np.concatenate(distance)


def _reach(words: np.ndarray, at: np.ndarray, distance: np.ndarray, most: np.ndarray | int, step: int) -> np.ndarray:
    """How many words from ``at`` on (``step`` 1 or -1) equal those ``distance`` later, ``most`` at most."""
    most = np.broadcast_to(most, len(at))
    reach = np.zeros(len(at), np.int64)
    for i in range(0, len(at), ROOM // 4):
        going, width = np.arange(i, min(i + ROOM // 4, len(at))), 4
        while len(going):
            offsets = reach[going, None] + np.arange(width)
            here = at[going, None] + step * offsets
            there = here + distance[going, None]
            inside = (here >= 0) & (there < len(words)) & (offsets < most[going, None])
            same = inside & (words[np.where(inside, here, 0)] == words[np.where(inside, there, 0)])
            run = np.where(same.all(axis=1), width, same.argmin(axis=1))
            reach[going] += run
            going = going[run == width]
            width = min(2 * width, max(ROOM // max(len(going), 1), 4))
    return reach


def _neighbours(at: np.ndarray, distance: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Whether the block before and the block after each one stand next to it with the same distance."""
    joined = (np.diff(at) == block) & (np.diff(distance) == 0)
    return np.concatenate([[False], joined])[:len(at)], np.concatenate([joined, [False]])[:len(at)]


def runs(words: np.ndarray, text: np.ndarray, least_length: int = 6, least_periods: int = 4) -> np.ndarray:
    """All runs as rows (start, length, period), ascending by start, then period.

    ``words`` are word numbers, ``text`` the number of the text of each
    (ascending); runs never cross from one text into the next. ``least_periods``
    is 4 or more.
    """
    size, texts = len(words), int(text[-1]) + 1 if len(text) else 0
    none = np.zeros((0, 3), np.int64)
    if not size:
        return none
    # A word of its own ends every text.
    place = np.arange(size) + text
    longest = int(np.bincount(text).max())
    padded = np.full(size + texts, -1, np.int64)
    padded[place] = words
    ends = np.flatnonzero(padded < 0)
    padded[ends] = int(words.max()) + 1 + np.arange(len(ends))
    order = np.argsort(padded, kind="stable")
    again = np.full(len(padded), len(padded), np.int64)  # distance to the next equal word
    equal = padded[order[1:]] == padded[order[:-1]]
    again[order[:-1][equal]] = np.diff(order)[equal]
    # Past the end stand words that nothing equals and that no block starts at.
    reduced = np.concatenate([padded, np.zeros(longest, np.int64)]).astype(np.uint64) % np.uint64(PRIME)

    found = none
    block = 1
    while least_periods * block <= longest:
        whole = len(padded) // block
        near = (again[:whole * block] < 2 * block).reshape(whole, block).all(axis=1)
        starts = np.flatnonzero(near) * block
        # Blocks whose window a run of a smaller period covers.
        if len(found):
            behind = np.maximum.accumulate(found[:, 0] + found[:, 1])
            last = np.searchsorted(found[:, 0], starts, side="right") - 1
            starts = starts[(last < 0) | (behind[last] < starts + 3 * block)]
        at, distance = occurrences(reduced, starts, block)
        # Seeds: distances that the next block has too; neighbouring ones make one stretch.
        order = np.lexsort((at, distance))
        at, distance = at[order], distance[order]
        before, after = _neighbours(at, distance, block)
        at, distance = at[before | after], distance[before | after]
        # A sum that is zero modulo the prime nearly always is zero; the words decide.
        exact = _reach(padded, at, distance, block, 1) == block
        at, distance = at[exact], distance[exact]
        before, after = _neighbours(at, distance, block)
        begin, end, distance = at[after & ~before], at[before & ~after] + block, distance[after & ~before]
        left = _reach(padded, begin - 1, distance, block, -1)
        right = _reach(padded, end, distance, block, 1)
        # A stretch that goes on for a block more has a smaller period, found before.
        ended = (left < block) & (right < block)
        start = (begin - left)[ended]
        length = (end + right + distance)[ended] - start
        period = distance[ended]
        enough = length >= np.maximum(least_length, least_periods * period)
        new = np.stack([start, length, period], axis=1)[enough]
        found = np.concatenate([found, new])
        # Multiples of a period cover the same words as the period itself.
        found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
        fresh = np.ones(len(found), bool)
        fresh[1:] = (np.diff(found[:, 0]) != 0) | (np.diff(found[:, 1]) != 0)
        found = found[fresh]
        block *= 2
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    found[:, 0] -= np.searchsorted(ends, found[:, 0])
    return found


def find_runs(
    docs: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    least_length: int = 6,
    least_periods: int = 4,
) -> DataFrame:
    """Add the runs of each whole text and the text without their repetitions.

    A run is a stretch of at least ``least_length`` words and ``least_periods``
    (4 or more) times its smallest period that cannot be extended. ``runs`` lists
    (start, length, period) in words, by start, then period; ``n_runs`` counts
    them and ``longest`` is the one with most periods (ties: the first), NULL
    without runs. ``collapsed`` has every word that is not inside a run or is in
    its first period only, joined by single spaces.
    """
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def prepare():
        def work(texts: pa.Array) -> dict[str, pa.Array]:
            split = [(t or b"").split() for t in texts.to_pylist()]
            counts = np.fromiter(map(len, split), np.int64, len(split))
            numbers: dict[bytes, int] = {}
            flat = np.fromiter(
                (numbers.setdefault(w, len(numbers)) for words in split for w in words), np.int64, int(counts.sum())
            )
            ends = np.cumsum(counts)
            found = runs(flat, np.repeat(np.arange(len(split)), counts), least_length, least_periods)
            owner = np.searchsorted(ends, found[:, 0], side="right")
            per_text: list[list[dict]] = [[] for _ in split]
            longest: list[dict | None] = [None] * len(split)
            for i, (start, length, period) in zip(owner.tolist(), found.tolist(), strict=True):
                run = {"start": start - int(ends[i] - counts[i]), "length": length, "period": period}
                per_text[i].append(run)
                if longest[i] is None or length * longest[i]["period"] > longest[i]["length"] * period:
                    longest[i] = run
                first = run["start"] + period
                split[i][first:run["start"] + length] = [None] * (length - period)
            collapsed = [
                b" ".join(w for w in words if w is not None) if per_text[i] else b" ".join(words)
                for i, words in enumerate(split)
            ]
            return {
                "n_runs": pa.array(map(len, per_text), pa.int64()),
                "longest": pa.array(longest, kind),
                "runs": pa.array(per_text, pa.list_(kind)),
                "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string()),
            }

        return work

    run = "struct<start: bigint, length: bigint, period: bigint>"
    return annotate(docs, text, prepare, f"n_runs bigint, longest {run}, runs array<{run}>, collapsed string", keep)
