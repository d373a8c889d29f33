"""Allow and block rules for page addresses.

A rule names a host and the start of a path, such as ``example.net/en/``. It
fits the host and its subdomains; the longest fitting rule decides. Rules are
kept in one file: their 64-bit hashes in ascending order, then where each text
starts, then the texts. Every executor receives the file once and maps it into
memory, so the tasks of an executor share one copy. All host and path prefixes
of an address that could be a rule are looked up together by binary search, and
each hit is confirmed against the stored text.

An address that is NULL or has no ``://`` has an empty host and path. Addresses
without a fitting rule get the default verdict.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from jobmarket.llm.tasks import annotate, ship
from jobmarket.storage import run_dir

ship(__name__)

_UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


@dataclass
class RuleFile:
    """Where the rules are found on an executor, and what lengths they have."""

    name: str
    count: int
    labels: int  # most dot-separated labels in a rule's host
    path_lengths: list[int]


def split_url(url: str | None) -> tuple[str, str]:
    """Host (ASCII lower case) and path of an address, both without query and fragment."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    for mark in "?#":
        rest = rest.partition(mark)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_UPPER), slash + path


def pack_rules(rules: list[tuple[str, str]]) -> bytes:
    """The rule file of (verdict, host and path); the last verdict of a repeated rule holds."""
    texts = {rule: f"{verdict} {rule}".encode() for verdict, rule in rules}
    keyed = sorted((xxhash.xxh64_intdigest(rule.encode()), text) for rule, text in texts.items())
    ends = np.cumsum([0] + [len(t) for _, t in keyed], dtype="<u8")
    return np.array([k for k, _ in keyed], "<u8").tobytes() + ends.tobytes() + b"".join(t for _, t in keyed)


def share_rules(spark: SparkSession, rules: list[tuple[str, str]]) -> RuleFile:
    """Write the rule file to the shared folder and have every executor fetch it."""
    name = f"rules-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{run_dir(spark, 'url_rules')}/{name}")
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(pack_rules(rules)))
    out.close()
    spark.sparkContext.addFile(path.toString())
    split = [rule.partition("/") for _, rule in rules]
    labels = max((host.count(".") + 1 for host, _, _ in split), default=0)
    lengths = sorted({len(slash + path) for _, slash, path in split})
    return RuleFile(name, len(set(split)), labels, lengths)


class Rules:
    """A rule file mapped into memory."""

    def __init__(self, path: str, count: int):
        self.bytes = np.memmap(path, np.uint8, "r") if count else np.zeros(8, np.uint8)
        self.keys = self.bytes[: 8 * count].view("<u8")
        self.ends = self.bytes[8 * count : 8 * (2 * count + 1)].view("<u8")
        self.texts = self.bytes[8 * (2 * count + 1) :]

    def find(self, texts: list[str]) -> list[tuple[str, str] | None]:
        """(rule, verdict) for every text that is a rule."""
        wanted = np.fromiter((xxhash.xxh64_intdigest(t.encode()) for t in texts), np.uint64, len(texts))
        out: list[tuple[str, str] | None] = [None] * len(texts)
        at = np.searchsorted(self.keys, wanted)
        inside = np.flatnonzero(at < len(self.keys))
        for i in inside[self.keys[at[inside]] == wanted[inside]].tolist():
            k = int(at[i])
            while k < len(self.keys) and self.keys[k] == wanted[i]:
                stored = self.texts[int(self.ends[k]) : int(self.ends[k + 1])].tobytes().decode()
                verdict, _, rule = stored.partition(" ")
                if rule == texts[i]:
                    out[i] = (rule, verdict)
                k += 1
        return out


def candidates(host: str, path: str, rules: RuleFile) -> list[str]:
    """All rules that would fit, the longest first."""
    labels = host.split(".")
    hosts = [".".join(labels[-n:]) for n in range(1, min(rules.labels, len(labels)) + 1)]
    paths = [path[:n] for n in rules.path_lengths if n <= len(path)]
    return sorted((h + p for h in hosts for p in paths if h), key=len, reverse=True)


def judge(
    pages: DataFrame,
    rules: list[tuple[str, str]],
    url: str = "url",
    keep: list[str] | None = None,
    default: str = "allow",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (NULL without one) and ``verdict``.

    ``rules`` are (``allow`` or ``block``, host followed by the start of a path).
    """
    shared = share_rules(pages.sparkSession, rules)

    def prepare():
        known = Rules(SparkFiles.get(shared.name), shared.count)
        seen: dict[str, tuple[str, str] | None] = {}

        def work(urls: pa.Array) -> dict[str, pa.Array]:
            split = [split_url(u.decode("utf-8", "replace") if u else None) for u in urls.to_pylist()]
            options = [candidates(host, path, shared) for host, path in split]
            if len(seen) > 1_000_000:
                seen.clear()
            new = list({c for o in options for c in o} - seen.keys())
            seen.update(zip(new, known.find(new), strict=True))
            hits = [next((seen[c] for c in o if seen[c]), (None, default)) for o in options]
            return {
                "host": pa.array([h for h, _ in split], pa.string()),
                "path": pa.array([p for _, p in split], pa.string()),
                "rule": pa.array([r for r, _ in hits], pa.string()),
                "verdict": pa.array([v for _, v in hits], pa.string()),
            }

        return work

    return annotate(pages, url, prepare, "host string, path string, rule string, verdict string", keep)
