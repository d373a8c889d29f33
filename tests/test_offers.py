"""API offer pages: run truncation, validation, normalisation and upsert on made-up pages."""

import json
from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from jobmarket.operators import offers
from jobmarket.plans.api_offers import latest_offers, upsert_offers
from jobmarket.schemas import OFFER_RESPONSES, OFFRES, ddl

T0 = datetime(2026, 8, 1, tzinfo=timezone.utc)


def offer(i, **extra):
    base = {"id": f"O{i}", "intitule": f"Poste {i}"}
    base.update(extra)
    return base


def page(batch, sector, start, status, items=None, body=None, at=T0):
    if body is None and items is not None:
        body = json.dumps({"resultats": items})
    return (batch, sector, start, status, body, at)


def frame(spark, rows):
    return spark.createDataFrame(rows, ddl(OFFER_RESPONSES))


def test_runs_end_at_first_terminal_page(spark):
    full = [offer(i) for i in range(150)]
    rows = [
        page(1, "25", 0, 206, full), page(1, "25", 150, 206, [offer(1000 + i) for i in range(20)]),
        page(1, "25", 300, 206, full),
        page(1, "10", 0, 204, body=None), page(1, "10", 150, 206, full),
        page(2, "33", 0, 206, full), page(2, "33", 300, 500, body="<html>error</html>"),
    ]
    kept = offers.truncate_page_runs(frame(spark, rows)).collect()
    got = sorted((r.batch_id, r.sector, r.range_start, r.n_offers, r.terminal) for r in kept)
    assert got == [
        (1, "10", 0, 0, True), (1, "25", 0, 150, False), (1, "25", 150, 20, True),
        (2, "33", 0, 150, False), (2, "33", 300, 0, True),
    ]
    elements = offers.flatten_offer_responses(frame(spark, rows))
    assert elements.where((F.col("batch_id") == 1) & (F.col("sector") == "25")).count() == 170


def test_repeated_page_keeps_latest_fetch(spark):
    later = datetime(2026, 8, 2, tzinfo=timezone.utc)
    rows = [page(1, "25", 0, 200, [offer(1)]), page(1, "25", 0, 200, [offer(2)], at=later),
            page(1, "25", 0, 200, [offer(1)])]
    got = [json.loads(r.offer)["id"] for r in offers.flatten_offer_responses(frame(spark, rows)).collect()]
    assert got == ["O2"]


def test_validation_rules(spark):
    items = [
        offer(1, offresManqueCandidats=True), offer(2, offresManqueCandidats=False), offer(3),
        offer(4, offresManqueCandidats=None), {"id": "O5"}, {"id": 6, "intitule": "x"},
        offer(7, nombrePostes=2.5), offer(8, nombrePostes="2"), offer(9, nombrePostes=2.0),
        offer(10, accessibleTH="oui"), offer(11, accessibleTH="Yes"), offer(12, lieuTravail="Lyon"),
        "not an object", offer(13, intitule=""),
    ]
    df = frame(spark, [page(1, "25", 0, 200, items)])
    elements = offers.offer_elements(df)
    checked = {r.pos: r for r in offers.checked_offers(elements).collect()}
    valid = {p: r.valid for p, r in checked.items()}
    assert [valid[p] for p in range(14)] == [
        True, True, True, True, False, False, False, True, True, False, True, False, False, True,
    ]
    assert [checked[p].offres_manque_candidats for p in range(4)] == [True, False, False, None]
    assert checked[7].nombre_postes == 2 and checked[8].nombre_postes == 2
    assert checked[10].accessible_th is True
    assert checked[5].id is None and checked[4].id == "O5"
    assert all(checked[p].reason for p in (4, 5, 6, 9, 11, 12))


def test_normalised_dates(spark):
    items = [
        offer(1, dateCreation="2025-03-04T23:30:00-02:00"),
        offer(2, dateCreation="2025-03-04T09:15:00Z", dateActualisation="prose"),
        offer(3),
    ]
    rows = {r.id: r for r in offers.normalize_offers(offers.offer_elements(frame(spark, [page(1, "25", 0, 200, items)]))).collect()}
    assert rows["O1"].date_publication == date(2025, 3, 4)
    assert rows["O1"].date_creation == datetime(2025, 3, 5, 1, 30)
    assert rows["O2"].date_modification == datetime(2025, 3, 4, 9, 15)
    assert (rows["O3"].date_publication, rows["O3"].date_creation, rows["O3"].date_modification) == (None, None, None)
    assert rows["O1"].source == "france_travail"


def test_latest_arrival_wins_and_null_overwrites(spark):
    first = [offer(1, description="old", romeCode="H1")]
    second = [offer(1, romeCode=None)]
    rows = [page(1, "25", 0, 200, first), page(2, "10", 0, 200, second)]
    normalized = offers.normalize_offers(offers.offer_elements(frame(spark, rows)))
    latest = latest_offers(normalized).collect()
    assert len(latest) == 1 and latest[0].batch_id == 2 and latest[0].code_rome is None
    stored = spark.createDataFrame([("O1", "x")], "id string, titre string")
    stored = spark.createDataFrame([], ddl(OFFRES)).unionByName(stored, allowMissingColumns=True)
    stored = stored.unionByName(
        spark.createDataFrame([("O9",)], "id string"), allowMissingColumns=True
    )
    once = upsert_offers(stored, normalized)
    twice = upsert_offers(once, normalized)
    assert sorted(r.id for r in once.collect()) == ["O1", "O9"]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert [r.description for r in once.where("id = 'O1'").collect()] == [None]


def test_empty_load_leaves_table(spark):
    stored = spark.createDataFrame([("O1",)], "id string").unionByName(
        spark.createDataFrame([], ddl(OFFRES)), allowMissingColumns=True
    )
    empty = offers.normalize_offers(offers.offer_elements(frame(spark, [page(1, "25", 0, 204, body=None)])))
    assert [r.id for r in upsert_offers(stored, empty).collect()] == ["O1"]
