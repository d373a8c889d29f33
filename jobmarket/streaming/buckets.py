"""A stored table that an incremental load changes in place of writing it anew.

Rows lie in buckets by the hash of their key. A load reads and writes only the
buckets that its keys fall into; every other bucket keeps its files. What a load
writes goes into a folder of its own, and one commit row then names the current
folder of every bucket. A load that stops before its commit leaves a folder
nobody reads; the next one covers the same input again. Nothing is overwritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.schemas import ddl
from jobmarket.storage import read_if_present

BUCKET = "_bucket"


@dataclass
class Commit:
    """The state after a load: the last micro-batch it covered and where each bucket's rows are."""

    epoch: int = -1
    folder: str | None = None
    buckets: dict[int, str] = field(default_factory=dict)


class BucketedTable:
    """Table ``layout`` under ``root``, in ``count`` buckets of the columns ``key`` (NULLs count as values).

    ``count`` is fixed with the first commit. Choose it so that a bucket stays
    below about a gigabyte: more buckets mean less to rewrite, but more files.
    """

    def __init__(self, spark: SparkSession, root: str, layout: list[tuple[str, str]], key: list[str], count: int = 64):
        self.spark, self.root, self.layout, self.key, self.count = spark, root.rstrip("/"), layout, key, count

    def last(self) -> Commit | None:
        """The newest commit, or None before the first."""
        commits = read_if_present(self.spark, f"{self.root}/commits")
        if commits is None:
            return None
        newest = commits.orderBy(F.desc("epoch"), F.desc("committed_at")).first()
        self.count = newest.count_of_buckets
        return Commit(newest.epoch, newest.folder, dict(newest.buckets))

    def commit(self, state: Commit) -> None:
        """Make ``state`` the current one; a single file, so it is there whole or not at all."""
        row = self.spark.createDataFrame(
            [(state.epoch, state.folder, self.count, state.buckets)],
            "epoch bigint, folder string, count_of_buckets int, buckets map<int, string>",
        ).withColumn("committed_at", F.current_timestamp())
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def new_folder(self) -> str:
        return f"{self.root}/{uuid.uuid4().hex}"

    def read(self, buckets: dict[int, str]) -> DataFrame:
        """The rows of the named buckets."""
        if not buckets:
            return self.spark.createDataFrame([], ddl(self.layout))
        return self.spark.read.schema(ddl(self.layout)).parquet(*[buckets[b] for b in sorted(buckets)])

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.count)).cast("int").alias(BUCKET)

    def _write(self, rows: DataFrame, folder: str) -> dict[int, str]:
        """Write rows by bucket; returns the folder of each bucket that has any."""
        columns = [n for n, _ in self.layout]
        placed = rows.select(*columns, self._bucket()).repartition(self.count, BUCKET)
        placed.write.partitionBy(BUCKET).parquet(folder)
        # Only the names of the folders are read, at most one per bucket.
        schema = f"{ddl(self.layout)}, {BUCKET} int"
        found = self.spark.read.schema(schema).parquet(folder).select(BUCKET).distinct().collect()
        return {b: f"{folder}/{BUCKET}={b}" for (b,) in found}

    def start(self, rows: DataFrame) -> Commit:
        """Commit a table that was not kept in buckets before."""
        folder = self.new_folder()
        state = Commit(buckets=self._write(rows, f"{folder}/table"))
        self.commit(state)
        return state

    def replace(self, state: Commit, rows: DataFrame, folder: str) -> Commit:
        """``state`` with all stored rows that share a key with ``rows`` replaced by them, written to ``folder``."""
        new = self._write(rows, f"{folder}/new_rows")
        if not new:
            return state
        batch = self.read(new)
        keys = batch.select(*[F.col(k).alias(f"_{k}") for k in self.key]).distinct()
        touched = self.read({b: state.buckets[b] for b in new if b in state.buckets})
        same = [touched[k].eqNullSafe(keys[f"_{k}"]) for k in self.key]
        kept = touched.join(keys, same, "left_anti")
        return Commit(state.epoch, state.folder, state.buckets | self._write(kept.unionByName(batch), f"{folder}/table"))
