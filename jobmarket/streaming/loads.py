"""Incremental versions of the three loads.

A stream over the landing folder (``trigger(availableNow=True)``, with a
checkpoint) notes which files are new. When it has caught up, all new
deliveries are loaded at once by the same function as in a batch load, against
the table that the last finished run committed. The result therefore does not
depend on how files were dealt over micro-batches. The table is kept in buckets,
and a run only rewrites those that its keys fall into. Deliveries have to land
whole between two runs.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.operators.layout import conform
from jobmarket.operators.stats import REQUEST_KEY
from jobmarket.plans.api_offers import load_api_offers
from jobmarket.plans.stats import load_stats
from jobmarket.plans.web_offers import load_web_offers
from jobmarket.schemas import OFFER_PAGES, OFFER_RESPONSES, OFFRES, RAW_STATS, STAT_RESPONSES, WEB_OFFRES, ddl
from jobmarket.session import configure
from jobmarket.storage import read_if_present
from jobmarket.streaming.buckets import BucketedTable, Commit


def _note_new_files(spark: SparkSession, landing: str, schema: str, state: str, max_files: int | None) -> None:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))

    def note(files: DataFrame, epoch: int) -> None:
        # A repeated micro-batch notes its files again; readers take them once.
        files.distinct().withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("append").parquet(f"{state}/landed")

    query = (
        reader.parquet(landing)
        .select(F.col("_metadata.file_path").alias("file"))
        .writeStream.foreachBatch(note)
        .option("checkpointLocation", f"{state}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _load_new(
    table: BucketedTable,
    landing: str,
    layout: list[tuple[str, str]],
    stored: DataFrame,
    state: str,
    load: Callable[[DataFrame, Callable[[DataFrame], DataFrame], str], object],
    max_files: int | None,
) -> DataFrame:
    """Load all files noted since the last commit.

    ``load`` receives their rows, a function that merges rows into ``table`` and
    returns it, and the run's folder.
    """
    spark = table.spark
    _note_new_files(spark, landing, ddl(layout), state, max_files)
    last = table.last() or table.start(stored)
    landed = read_if_present(spark, f"{state}/landed")
    if landed is None:
        return table.read(last.buckets)
    new = landed.where(F.col("epoch") > last.epoch).groupBy("file").agg(F.max("epoch").alias("epoch")).collect()
    if not new:
        return table.read(last.buckets)
    rows = spark.read.schema(ddl(layout)).option("basePath", landing).parquet(*[unquote(r.file) for r in new])
    folder = table.new_folder()
    after = Commit(max(r.epoch for r in new), folder)

    def merge(batch: DataFrame) -> DataFrame:
        after.buckets = table.replace(last, batch, folder).buckets
        return table.read(after.buckets)

    load(rows, merge, folder)
    table.commit(after)
    return table.read(after.buckets)


def _now() -> Column:
    return F.lit(datetime.now(timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")


def stream_api_offers(
    spark: SparkSession, landing: str, stored: DataFrame | None, state: str, max_files: int | None = None, buckets: int = 64
) -> DataFrame:
    """Load newly landed offer-search deliveries; returns the offer table after them.

    The folder of each run also keeps its loaded and rejected offers and its counts.
    """
    configure(spark)
    table = BucketedTable(spark, f"{state}/runs", OFFRES, ["id"], buckets)

    def load(rows: DataFrame, merge: Callable[[DataFrame], DataFrame], folder: str) -> None:
        load_api_offers(rows, None, folder, merge=merge)

    return _load_new(table, landing, OFFER_RESPONSES, conform(stored, OFFRES, spark), state, load, max_files)


def stream_offer_pages(
    spark: SparkSession, landing: str, stored: DataFrame | None, state: str, max_files: int | None = None, buckets: int = 64
) -> DataFrame:
    """Load newly crawled pages; returns the web offer table after them.

    ``inserted_at`` is the time of the run. Its log lines are in ``log`` in the run's folder.
    """
    configure(spark)
    table = BucketedTable(spark, f"{state}/runs", WEB_OFFRES, ["id"], buckets)

    def load(rows: DataFrame, merge: Callable[[DataFrame], DataFrame], folder: str) -> None:
        load_web_offers(rows, None, _now(), folder, log_dir=f"{folder}/log", merge=merge)

    return _load_new(table, landing, OFFER_PAGES, conform(stored, WEB_OFFRES, spark), state, load, max_files)


def stream_stat_responses(
    spark: SparkSession, landing: str, stored: DataFrame | None, state: str, max_files: int | None = None, buckets: int = 64
) -> DataFrame:
    """Load newly landed statistics deliveries; returns the statistics table after them."""
    configure(spark)
    table = BucketedTable(spark, f"{state}/runs", RAW_STATS, REQUEST_KEY, buckets)

    def load(rows: DataFrame, merge: Callable[[DataFrame], DataFrame], folder: str) -> None:
        load_stats(rows, None, _now(), folder, merge=merge)

    return _load_new(table, landing, STAT_RESPONSES, conform(stored, RAW_STATS, spark), state, load, max_files)
