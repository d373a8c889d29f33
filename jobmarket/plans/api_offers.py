"""Load of landed offer-search pages into the stored offer table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.operators.layout import conform
from jobmarket.operators.offers import (
    ELEMENT_KEYS,
    MANUFACTURING_DIVISIONS,
    NORMALIZED_COLUMNS,
    checked_offers,
    filter_manufacturing,
    kept_pages,
    normalize_offers,
    offer_elements,
)
from jobmarket.operators.upsert import latest_per_key, replace_by_key
from jobmarket.schemas import OFFRES, names
from jobmarket.storage import write_counts, write_table


@dataclass
class OfferLoad:
    table: DataFrame  # the new stored offer table, read back from its new version
    rejected: DataFrame  # elements that failed validation, with their reason
    counts: DataFrame  # one row: table_name, received, valid, rejected, stored
    export: DataFrame | None  # the exported Parquet, read back


def latest_offers(valid: DataFrame) -> DataFrame:
    """Last arrival of each id, in the order batch_id, sector, range_start, pos."""
    return latest_per_key(valid.select(*ELEMENT_KEYS, *NORMALIZED_COLUMNS), "id", ELEMENT_KEYS)


def new_offers(normalized: DataFrame) -> DataFrame:
    """The rows that a load puts in the place of stored offers with the same id."""
    return latest_offers(normalized).select(*names(OFFRES))


def upsert_offers(stored: DataFrame, normalized: DataFrame) -> DataFrame:
    """Stored offers with each id of the load replaced whole by its latest arrival."""
    return replace_by_key(conform(stored, OFFRES), new_offers(normalized), "id")


def load_api_offers(
    responses: DataFrame,
    stored: DataFrame | None,
    out_dir: str,
    export_dir: str | None = None,
    divisions=MANUFACTURING_DIVISIONS,
    merge: Callable[[DataFrame], DataFrame] | None = None,
) -> OfferLoad:
    """Manufacturing pages to the stored offer table, written as a new version.

    Steps: restrict to the divisions, truncate runs, flatten, validate (rejected
    elements are written apart with their reason), normalise, keep the last
    arrival per id, replace whole rows of the migrated stored table, write the
    new version, then export it. Any failing step raises. ``merge`` puts the new
    rows into a table kept elsewhere and returns that, in place of a new version.
    """
    spark = responses.sparkSession
    checked = checked_offers(offer_elements(filter_manufacturing(responses, divisions)))
    staged = write_table(checked.drop("offer", "_created_text"), f"{out_dir}/elements")
    valid = staged.where("valid")
    rejected = write_table(
        staged.where("not valid").select(*ELEMENT_KEYS, "id", "reason"), f"{out_dir}/rejected"
    )
    if merge:
        table = merge(new_offers(valid))
    else:
        table = write_table(upsert_offers(conform(stored, OFFRES, spark), valid), f"{out_dir}/offres")
    export = write_table(table, export_dir) if export_dir else None
    counts = write_counts("offres", staged, F.col("valid"), table, f"{out_dir}/counts")
    return OfferLoad(table=table, rejected=rejected, counts=counts, export=export)


def ingest_counts(responses: DataFrame) -> DataFrame:
    """Per delivery: pages kept, offers received, valid, rejected and distinct valid ids."""
    elements = kept_pages(responses).select(
        "batch_id", "sector", "range_start", F.posexplode_outer("_elements").alias("pos", "offer")
    )
    checked = checked_offers(elements)
    # A page without offers still gives one row, which has no position.
    is_offer = F.col("pos").isNotNull()
    counts = {
        "pages": F.count_if(F.coalesce("pos", F.lit(0)) == 0),
        "received": F.count_if(is_offer),
        "valid": F.count_if(is_offer & F.col("valid")),
        "rejected": F.count_if(is_offer & ~F.col("valid")),
        "distinct_valid_ids": F.countDistinct(F.when(is_offer & F.col("valid"), F.col("id"))),
    }
    return checked.groupBy("batch_id").agg(*[c.cast("bigint").alias(n) for n, c in counts.items()])


def offer_history(responses: DataFrame) -> DataFrame:
    """Every version of each offer, with the deliveries it was seen in.

    The last arrival of an id in a delivery counts. A version ends when another
    stored column than the modification time or the source record changes;
    content that comes back is a new version.
    """
    content = [c for c in NORMALIZED_COLUMNS if c not in ("id", "date_modification", "raw_data")]
    seen = latest_per_key(
        normalize_offers(offer_elements(responses)), ["id", "batch_id"], ["sector", "range_start", "pos"]
    ).select("id", "batch_id", F.struct(*content).alias("content"))
    by_delivery = Window.partitionBy("id").orderBy("batch_id")
    changed = ~F.lag("content").over(by_delivery).eqNullSafe(F.col("content"))
    versions = seen.withColumn("changed", changed.cast("int")).withColumn(
        "version", F.sum("changed").over(by_delivery).cast("int")
    )
    spans = versions.groupBy("id", "version").agg(
        F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id"),
        F.count(F.lit(1)).alias("n_deliveries"), F.any_value("content").alias("content"),
    )
    later = F.lead("version").over(Window.partitionBy("id").orderBy("version"))
    return spans.withColumn("is_current", later.isNull()).select(
        "id", "version", "first_batch_id", "last_batch_id", "n_deliveries", "is_current", "content.*"
    )


def distinct_offers_per_delivery_approx(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per delivery, an HyperLogLog estimate of distinct valid offer ids."""
    checked = checked_offers(offer_elements(responses))
    per = checked.groupBy("batch_id").agg(
        F.approx_count_distinct(F.when(F.col("valid"), F.col("id")), rsd).cast("double").alias("approx_offers")
    )
    batches = responses.select("batch_id").distinct()
    return batches.join(per, "batch_id", "left").select(
        "batch_id", F.coalesce("approx_offers", F.lit(0.0)).alias("approx_offers")
    )
