"""Helpers for work that runs in Python on the executors.

``annotate`` streams a DataFrame through a function that computes new columns
from one text column. The rows keep their partitioning, a task holds one slice
of about a megabyte at a time, and nothing is kept between tasks, so a lost
executor only repeats its own partitions.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 20
# Words a task remembers results of before it starts afresh, some tens of megabytes.
KNOWN_WORDS = 250_000


def ship(module: str) -> None:
    """Send the functions of ``module`` with the task, so executors need no installed copy."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


ship(__name__)


class _ByValue:
    """Pickled as the value it holds, with the classes of shipped modules inside."""

    def __init__(self, value: Any):
        self.held = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.held),)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Send ``value`` to every executor once; tasks read it without an installed copy of its class."""
    return spark.sparkContext.broadcast(_ByValue(value))


class WordHashes(dict):
    """64-bit hashes of words, remembered while a task runs (about ``KNOWN_WORDS`` at most)."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, split: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words of a slice in one array, and the number of words of each text."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        counts = np.fromiter(map(len, split), np.int64, len(split))
        words = (h for text in split for h in map(self.__getitem__, text))
        return np.fromiter(words, np.uint64, int(counts.sum())), counts


def labelled_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if it has no more, always the same for the same rows.

    Rows are chosen by the hash of ``key``; a NULL key counts as a key of its own.
    """
    total = df.count()
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(column(key)), F.lit(1 << 20)) < (1 << 20) * rows // total)


def column(name: str) -> Column:
    """The column called exactly ``name``, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def without(df: DataFrame, names: list[str]) -> list[str]:
    """The column names of ``df`` that clash with none of ``names`` (case is ignored, as in Spark)."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def unused(df: DataFrame, stem: str) -> str:
    """A column name starting with ``stem`` that ``df`` does not have."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def slices(batch: pa.RecordBatch, index: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``limit`` bytes of column ``index``, or one row."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(index)), 0).to_numpy(zero_copy_only=False)
    block = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(block, prepend=-1)).tolist()
    for start, end in zip(starts, starts[1:] + [batch.num_rows], strict=True):
        if end > start:
            yield batch.slice(start, end - start)


def annotate(
    df: DataFrame,
    source: str,
    prepare: Callable[[], Callable[..., dict[str, pa.Array]]],
    fields: str,
    keep: list[str] | None = None,
    beside: str | None = None,
) -> DataFrame:
    """Add the columns ``fields`` (DDL), computed in Python from column ``source``.

    ``prepare`` runs once per task and returns the function that turns one slice
    of ``source`` (UTF-8 bytes, or bytes of a binary column) into the new
    columns. ``keep`` names the input columns to pass on, all by default; one
    whose name a new column takes is replaced by it. The function receives the
    column ``beside``, if given, as a second argument.
    """
    added = T.StructType.fromDDL(fields)
    kept = [
        c for c in without(df, added.names) if keep is None or c.lower() in {k.lower() for k in keep}
    ]
    columns = [column(c).alias(f"kept_{i}") for i, c in enumerate(kept)]
    kind = df.select(column(source)).schema[0].dataType
    place = next((i for i, c in enumerate(kept) if c.lower() == source.lower()), len(kept))
    # A text that is passed on anyway is not sent a second time.
    if place == len(kept) or not isinstance(kind, T.StringType | T.BinaryType):
        place = len(kept)
        text = column(source) if isinstance(kind, T.BinaryType) else column(source).cast("string").cast("binary")
        columns.append(text.alias("source"))
    more = []
    if beside is not None:
        more = [len(columns)]
        columns.append(column(beside).alias("beside"))
    inner = df.select(*columns)
    schema = T.StructType(inner.schema.fields[:len(kept)] + added.fields)
    names = added.names

    def run(batches):
        work = prepare()
        for batch in batches:
            for part in slices(batch, place):
                new = work(part.column(place).cast(pa.binary()), *map(part.column, more))
                yield pa.RecordBatch.from_arrays(
                    part.columns[:len(kept)] + [new[n] for n in names], names=schema.names
                )
        # The process goes on to other tasks; what this one used is given back.
        pa.default_memory_pool().release_unused()

    return inner.mapInArrow(run, schema).toDF(*kept, *names)
