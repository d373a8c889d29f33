"""Load of landed statistics responses into the stored statistics table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.operators.layout import conform
from jobmarket.operators.stats import checked_stats, newest_records, replace_requests, stage_stats, stat_records
from jobmarket.schemas import RAW_STATS
from jobmarket.storage import write_counts, write_table

STAGED_VIEW = "stg_stat_acces_emploi"


@dataclass
class StatsLoad:
    table: DataFrame
    rejected: DataFrame
    staged: DataFrame
    counts: DataFrame  # one row: table_name, received, valid, rejected, stored


def load_stats(
    responses: DataFrame,
    stored: DataFrame | None,
    as_of: Column,
    out_dir: str,
    backfill_keys: bool = False,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> StatsLoad:
    """Responses to statistics records; the newest delivery of each request replaces its rows.

    Rejected records are written apart with their reason. The staged view is
    registered as ``stg_stat_acces_emploi``. ``merge`` puts the new rows into a
    table kept elsewhere and returns that.
    """
    spark = responses.sparkSession
    checked = write_table(checked_stats(stat_records(responses)), f"{out_dir}/records")
    valid = checked.where("valid")
    rejected = write_table(checked.where("not valid"), f"{out_dir}/rejected")
    if merge:
        table = merge(newest_records(valid))
    else:
        new = replace_requests(conform(stored, RAW_STATS, spark), valid)
        table = write_table(new, f"{out_dir}/raw_stat_acces_emploi")
    staged = stage_stats(table, as_of, backfill_keys)
    staged.createOrReplaceTempView(STAGED_VIEW)
    counts = write_counts("raw_stat_acces_emploi", checked, F.col("valid"), table, f"{out_dir}/counts")
    return StatsLoad(table=table, rejected=rejected, staged=staged, counts=counts)
