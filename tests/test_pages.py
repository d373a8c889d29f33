"""Rules for crawled pages, one small made-up page for each."""

import json
from datetime import date, datetime, timezone

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobmarket.operators import pages
from jobmarket.schemas import OFFER_PAGES, ddl
from jobmarket.session import BATCH_BYTES, configure
from jobmarket.sources.html import slices

SEEN = datetime(2026, 9, 9, tzinfo=timezone.utc)


def page(inner, kind="paged-3"):
    return f"<body class='{kind}'>{inner}</body>"


def linked(data):
    return f"<script type='application/ld+json'>{data if isinstance(data, str) else json.dumps(data)}</script>"


def read(spark, *htmls, status=200, **selectors):
    rows = [(5, n, status, html, SEEN) for n, html in enumerate(htmls)]
    frame = spark.createDataFrame(rows, ddl(OFFER_PAGES))
    return pages.read_pages(frame, selectors) if selectors else pages.read_pages(frame)


def offer(spark, inner):
    return pages.extract_web_offers(read(spark, page("<h1 class='offer-details__title'>T</h1>" + inner))).first()


def test_large_batches_are_read_piece_by_piece():
    batch = pa.RecordBatch.from_pydict({"n": list(range(6)), "html": ["x" * 60, None, "x" * 60, "x" * 500, "", "x"]})
    pieces = list(slices(batch, "html", limit=100))
    assert [p.column("n").to_pylist() for p in pieces] == [[0, 1, 2], [3], [4, 5]]
    assert list(slices(batch.slice(6), "html")) == []


def test_python_gets_few_large_pages_at_once(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    large = configure(spark).range(0, 24, 1, 1).select(F.repeat(F.lit("x"), 1 << 20).alias("html"))
    found = [r.size for r in large.mapInArrow(sizes, "size bigint").collect()]
    assert sum(found) >= 24 << 20
    assert max(found) <= 2 * BATCH_BYTES


def test_kinds_of_pages(spark):
    parts = read(spark, page(""), page("", "error404"), page("", ""), "<html>", None)
    assert [r.page_type for r in pages.classify_pages(parts).orderBy("page_id").collect()] == ["offer", "404", "waf", "waf", None]


@pytest.mark.parametrize("noise", ["<![foo[ x ]]>", "<!doctype x [ <!ENTITY a 'b'> ]>", "<b><i></b>", "<!weird>", "</p>"])
def test_odd_markup_is_no_error(spark, noise):
    parts = read(spark, page(noise + "<h1 class='offer-details__title'>T</h1>"))
    assert pages.route_pages(parts).first().outcome == "parsed"


def test_outcomes_and_their_counts(spark):
    titled = page("<h1 class='offer-details__title'>Ajusteuse</h1>")
    parts = read(spark, titled, page("no title"), page("", "error404"), page("", "other"))
    outcomes = [r.outcome for r in pages.route_pages(parts).orderBy("page_id").collect()]
    assert outcomes == ["parsed", "not_found", "not_found", "blocked"]
    counts = pages.page_outcome_counts(pages.routed_pages(parts)).first()
    assert (counts.fetched, counts.parsed, counts.not_found, counts.blocked, counts.errors) == (4, 1, 2, 1, 0)
    assert pages.route_pages(read(spark, titled, status=503)).first().outcome == "not_found"


@pytest.mark.parametrize(("scripts", "title"), [
    (["{oops", {"@type": "JobPosting", "title": "A"}], "A"),
    (['{"@type":"JobPosting","title":"cut"};', {"@type": "jobPosting", "title": "B"}], "B"),
    ([{"@type": "Person"}, [{"@type": "JobPosting", "title": "C"}]], "C"),
    ([{"@type": "Person"}], None),
])
def test_first_readable_posting_wins(spark, scripts, title):
    got = pages.extract_job_posting(read(spark, page("".join(map(linked, scripts))))).first().job_posting
    assert json.loads(got).get("title") == title


def test_place_with_a_postcode(spark):
    got = offer(spark, "<p class='offer-details__where'>2A - Ajaccio (20090)</p>")
    assert (got.lieu_travail_libelle, got.code_departement) == ("Ajaccio (20090)", "20")


def test_later_empty_fact_replaces_the_earlier(spark):
    def fact(kind, value):
        return f"<div class='offer-datas'><i class='uimm-icon {kind}'></i><div>{value}</div></div>"

    got = offer(spark, fact("contrat", "CDI") + fact("time", "Nuit") + fact("time", " "))
    assert (got.type_contrat, got.alternance, got.nature_contrat) == ("CDI", False, None)


def test_reference_and_date(spark):
    inner = "<p class='offer-details__metas'><b class='ref'>ref: Z 9</b></p>"
    got = offer(spark, inner + linked({"@type": "JobPosting", "datePosted": "2026-02-03"}))
    assert (got.reference_interne, got.date_publication) == ("Z 9", date(2026, 2, 3))


def test_selected_texts(spark):
    parts = read(spark, page("<ul class='x'><li>one  two</li></ul><a href='h'>t</a>"), item=(".x li", None), link=("a", "href"))
    assert pages.select_text(parts, "item").first().value == "one two"
    assert pages.select_text(parts, "link").first().value == "h"


def test_meta_tags_by_name_before_property(spark):
    both = "<meta property='description' content='by property'><meta name='description' content=' by\u00a0 name '>"
    metas = [both, "<meta property='description' content='only'>", "<meta name='description' content=' '>", "<p>none</p>"]
    got = pages.extract_meta(read(spark, *map(page, metas))).orderBy("page_id").collect()
    assert [r.value for r in got] == ["by name", "only", None, None]


def test_salary_labels_that_say_nothing_are_skipped(spark):
    def item(label):
        return f"<div class='offer-card__datas-item'><i class='uimm-icon salaire'></i>{label}</div>"

    shown = [item("Selon profil") + item("2 100 \u20ac brut"), item(" "), item("selon profil"), item("12 \u20ac / h") + item("13 \u20ac")]
    got = pages.extract_salary_label(read(spark, *map(page, shown))).orderBy("page_id").collect()
    assert [r.salaire_libelle for r in got] == ["2 100 \u20ac brut", None, None, "12 \u20ac / h"]
