"""Load of crawled offer pages: JSON-lines log, stored web offers and export."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.operators.layout import conform
from jobmarket.operators.pages import page_outcome_counts, read_pages, routed_pages
from jobmarket.operators.upsert import latest_per_key, replace_by_key
from jobmarket.operators.weblog import append_lines, checked_lines, offer_lines, upsert_web_offers
from jobmarket.schemas import WEB_OFFRES
from jobmarket.sources.jsonl import log_frame
from jobmarket.storage import write_counts, write_table


@dataclass
class WebLoad:
    table: DataFrame | None  # new stored web offers
    lines: DataFrame | None  # log lines appended by this run
    outcomes: DataFrame | None  # page outcome counts per delivery
    rejected: DataFrame | None = None  # log lines left out: batch_id, line, reason
    export: DataFrame | None = None
    counts: DataFrame | None = None  # one row: table_name, received, valid, rejected, stored


def in_range(pages: DataFrame, page_range: tuple[int, int] | None) -> DataFrame:
    """Rows whose page_id lies in the inclusive range (all rows without one)."""
    if page_range is None:
        return pages
    lo, hi = page_range
    return pages.where(F.col("page_id").between(lo, hi))


def parsed_offers(pages: DataFrame) -> DataFrame:
    """Routed page rows with outcome, status, the digest of the page text and the web offer fields."""
    return routed_pages(read_pages(pages)).select(
        "batch_id", "page_id", "status", "fetched_at", "outcome", "page_digest", "offer"
    )


def winning_offers(routed: DataFrame, pages: DataFrame) -> DataFrame:
    """The offer each page id keeps: highest batch_id, latest fetched_at, then greatest page text.

    Page text is read again only for parsed rows that tie on both and differ in it.
    """
    arrival = ["page_id", "batch_id", "fetched_at"]
    parsed = routed.where(F.col("outcome") == "parsed").select(*arrival, "page_digest", "offer")
    ties = parsed.groupBy(*arrival).agg(F.collect_set("page_digest").alias("digests")).where(F.size("digests") > 1)
    texts = pages.select(*arrival, "html").join(ties, arrival).where(
        F.array_contains("digests", F.sha2("html", 256))
    )
    greatest = texts.groupBy(*arrival).agg(F.sha2(F.max("html"), 256).alias("greatest"))
    ranked = parsed.join(greatest, arrival, "left").withColumn(
        "is_greatest", F.coalesce(F.col("page_digest") == F.col("greatest"), F.lit(False))
    ).drop("greatest")
    return latest_per_key(ranked, "page_id", ["batch_id", "fetched_at", "is_greatest"]).select("offer.*")


def log_lines(routed: DataFrame) -> DataFrame:
    """JSON lines of the parsed rows: (batch_id, page_id, line)."""
    parsed = routed.where(F.col("outcome") == "parsed").select("batch_id", "page_id", "offer.*")
    return parsed.select("batch_id", "page_id", offer_lines(parsed, F.col("batch_id")).alias("line"))


def new_lines(lines: DataFrame, log_dir: str) -> DataFrame:
    """Lines whose (batch_id, page_id) is not in the log yet, for resumed runs."""
    spark = lines.sparkSession
    try:
        done = log_frame(spark, log_dir)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        return lines
    done_keys = done.select(
        "batch_id", F.get_json_object("line", "$.id").cast("bigint").alias("page_id")
    ).distinct()
    return lines.join(done_keys, ["batch_id", "page_id"], "left_anti")


def load_web_offers(
    pages: DataFrame,
    stored: DataFrame | None,
    as_of: Column,
    out_dir: str,
    log_dir: str,
    page_range: tuple[int, int] | None = None,
    resume: bool = False,
    export_dir: str | None = None,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> WebLoad:
    """Crawled pages to the offer log and the stored web offer table.

    Only rows routed ``parsed`` give an offer. Each id takes its parsed row with
    the highest batch_id, then latest fetched_at, then greatest page text; it
    replaces the stored row whole with ``inserted_at = as_of``. With ``resume``
    the log only receives lines of page rows it does not hold yet. ``merge`` puts
    the new rows into a table kept elsewhere and returns that.
    """
    spark = pages.sparkSession
    pages = in_range(pages, page_range)
    routed = write_table(parsed_offers(pages), f"{out_dir}/routed")
    lines = log_lines(routed)
    if resume:
        lines = new_lines(lines, log_dir)
    append_lines(lines, log_dir)
    batch = winning_offers(routed, pages).withColumn("inserted_at", as_of.cast("timestamp_ntz"))
    if merge:
        table = merge(batch)
    else:
        table = write_table(replace_by_key(conform(stored, WEB_OFFRES, spark), batch, "id"), f"{out_dir}/web_offres")
    export = write_table(table.drop("inserted_at"), export_dir, "zstd") if export_dir else None
    outcomes = write_table(page_outcome_counts(routed), f"{out_dir}/outcomes")
    counts = write_counts("web_offres", routed, F.col("outcome") == "parsed", table, f"{out_dir}/counts")
    return WebLoad(table=table, lines=lines, outcomes=outcomes, export=export, counts=counts)


def log_web_offers(pages: DataFrame, log_dir: str) -> DataFrame:
    """First half alone: append the lines of parsed page rows to the log folder."""
    lines = log_lines(parsed_offers(pages))
    append_lines(lines, log_dir)
    return lines


def load_logged_offers(
    log: DataFrame, stored: DataFrame | None, as_of: Column, out_dir: str, export_dir: str | None = None
) -> WebLoad:
    """Second half alone: the whole log, typed, replaces stored web offers by id."""
    spark = log.sparkSession
    checked = write_table(checked_lines(log), f"{out_dir}/lines")
    rejected = write_table(
        checked.where(F.col("reason").isNotNull()).select("batch_id", "line", "reason"), f"{out_dir}/rejected"
    )
    table = write_table(upsert_web_offers(conform(stored, WEB_OFFRES, spark), checked, as_of), f"{out_dir}/web_offres")
    export = write_table(table.drop("inserted_at"), export_dir, "zstd") if export_dir else None
    counts = write_counts("web_offres", checked, F.col("reason").isNull(), table, f"{out_dir}/counts")
    return WebLoad(table=table, lines=None, outcomes=None, rejected=rejected, export=export, counts=counts)
