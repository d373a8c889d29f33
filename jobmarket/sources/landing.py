"""Landed responses and pages, with repeated landings resolved."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Statuses whose page text is kept.
PAGE_OK_STATUSES = (200, 202)


def resolve_repeated_pages(responses: DataFrame) -> DataFrame:
    """One row per (batch_id, sector, range_start) of landed search pages.

    Equal rows count once; among different rows with the same keys the latest
    ``fetched_at`` wins, then the greatest body (NULL lowest). Resolved with a
    grouped ``max_by`` so repeated copies are combined before the shuffle.
    """
    keys = ["batch_id", "sector", "range_start"]
    cols = [c for c in responses.columns if c not in keys]
    ordering = F.struct("fetched_at", "body", "status")
    best = F.max_by(F.struct(*cols), ordering).alias("best")
    return responses.groupBy(*keys).agg(best).select(*keys, "best.*")


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column count once."""
    return df.dropDuplicates()


def scan_pages(pages: DataFrame) -> DataFrame:
    """Crawled page rows; the page text is kept only for status 200 or 202."""
    return pages.select(
        "batch_id",
        "page_id",
        "status",
        F.when(F.col("status").isin(*PAGE_OK_STATUSES), F.col("html")).alias("html"),
        "fetched_at",
    )
