"""Replace-by-key loads: last arrival per key, then whole-row replacement.

Both steps are grouped aggregates or an anti-join, so the result does not
depend on storage order or partitioning, and a key that holds a large share of
rows is combined map-side before the shuffle instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per key: the row whose ``order`` columns are greatest (the last arrival)."""
    keys = [key] if isinstance(key, str) else list(key)
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*rest), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, "_best.*").select(*df.columns)


def replace_by_key(stored: DataFrame, batch: DataFrame, key: str | list[str]) -> DataFrame:
    """Stored rows whose key is not in the batch, plus every batch row.

    The batch replaces rows whole, NULLs included; rows absent from the batch stay.
    Adaptive execution broadcasts the batch's keys when they turn out small.
    """
    keys = [key] if isinstance(key, str) else list(key)
    batch = batch.select(*stored.columns)
    kept = stored.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch)
