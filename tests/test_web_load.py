"""The web page load: range, resume, winners per id and the two halves alone."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from jobmarket.plans import web_offers
from jobmarket.schemas import OFFER_PAGES, ddl
from jobmarket.sources.jsonl import log_frame
from jobmarket.storage import run_dir

T0 = datetime(2026, 8, 1, tzinfo=timezone.utc)
T1 = datetime(2026, 8, 2, tzinfo=timezone.utc)
STAMP = datetime(2027, 1, 1)


def offer_page(title):
    # A made-up offer page.
    return f'<html><body class="paged-o"><h1 class="offer-details__title">{title}</h1></body></html>'


def test_load_range_resume_and_winners(spark):
    rows = [
        (1, 5, 200, offer_page("first"), T0), (2, 5, 200, offer_page("second"), T0),
        (2, 5, 200, offer_page("later fetch"), T1), (3, 5, 404, None, T1),
        (1, 6, 200, offer_page("six"), T0), (1, 9, 200, offer_page("out of range"), T0),
        (1, 6, 200, offer_page("six"), T0), (2, 5, 200, offer_page("earlier in the alphabet"), T1),
    ]
    crawled = spark.createDataFrame(rows, ddl(OFFER_PAGES))
    out = run_dir(spark, "test_web_load")
    stamp = F.lit(STAMP).cast("timestamp_ntz")
    load = web_offers.load_web_offers(crawled, None, stamp, f"{out}/a", f"{out}/log", page_range=(5, 6))
    got = {r.id: (r.titre, r.inserted_at) for r in load.table.collect()}
    assert got == {"5": ("later fetch", STAMP), "6": ("six", STAMP)}
    assert log_frame(spark, f"{out}/log").count() == 6
    report = load.counts.first()
    assert (report.received, report.valid, report.rejected, report.stored) == (7, 6, 1, 2)
    again = web_offers.load_web_offers(
        crawled, load.table, stamp, f"{out}/b", f"{out}/log", page_range=(5, 6), resume=True
    )
    assert log_frame(spark, f"{out}/log").count() == 6
    assert sorted(map(tuple, again.table.collect())) == sorted(map(tuple, load.table.collect()))


def test_halves_alone_agree(spark):
    rows = [(1, 5, 200, offer_page("a"), T0), (2, 5, 200, offer_page("b"), T0), (1, 7, 200, offer_page("c"), T0)]
    crawled = spark.createDataFrame(rows, ddl(OFFER_PAGES))
    out = run_dir(spark, "test_web_halves")
    web_offers.log_web_offers(crawled, f"{out}/log")
    stamp = F.lit(STAMP).cast("timestamp_ntz")
    second = web_offers.load_logged_offers(log_frame(spark, f"{out}/log"), None, stamp, f"{out}/t")
    whole = web_offers.load_web_offers(crawled, None, stamp, f"{out}/w", f"{out}/log2")
    assert sorted(map(tuple, second.table.collect())) == sorted(map(tuple, whole.table.collect()))
