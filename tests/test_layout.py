"""Offer layouts, payloads and counts per delivery, with made-up rows and results written by hand."""

import json
import tempfile
from datetime import date, datetime

import pytest

from jobmarket.functions.json import raw_payload
from jobmarket.operators.layout import apply_offer_defaults, conform, evolve_table
from jobmarket.operators.offers import checked_offers, offer_elements
from jobmarket.plans.api_offers import distinct_offers_per_delivery_approx, ingest_counts
from jobmarket.schemas import OFFER_RESPONSES, OFFRES, ddl, names

DAY = date(2026, 8, 3)


def test_only_absent_columns_get_defaults(spark):
    partial = spark.createDataFrame(
        [("1", None, 2, DAY)], "id string, titre string, nombre_postes int, date_publication date"
    )
    got = apply_offer_defaults(partial)
    assert got.columns == names(OFFRES)
    row = got.first().asDict()
    assert json.loads(row.pop("raw_data")) == {
        "id": "1", "titre": None, "nombre_postes": 2, "date_publication": "2026-08-03"
    }
    own = {"id": "1", "titre": None, "nombre_postes": 2, "date_publication": DAY}
    fixed = {
        "source": "france_travail", "accessible_th": False, "offres_manque_candidats": False,
        "date_creation": None, "date_modification": None,
    }
    assert row == dict.fromkeys(row, "") | fixed | own


def test_payload_is_the_source_record_or_the_row(spark):
    rows = spark.createDataFrame(
        [("1", True, datetime(2026, 8, 3, 9, 5), '{"own": 1}'), ("2", True, datetime(2026, 8, 3, 9, 5), None)],
        "id string, accessible_th boolean, date_creation timestamp_ntz, raw_data string",
    )
    got = conform(rows, OFFRES).select("id", raw_payload("raw_data", OFFRES).alias("payload")).orderBy("id").collect()
    assert json.loads(got[0].payload) == {"own": 1}
    flat = json.loads(got[1].payload)
    assert datetime.fromisoformat(flat.pop("date_creation")) == datetime(2026, 8, 3, 9, 5)
    assert flat == dict.fromkeys(flat) | {"id": "2", "accessible_th": True}
    assert len(flat) == len(OFFRES) - 1


def test_older_tables_gain_columns_and_keep_their_own(spark):
    folder = tempfile.mkdtemp(prefix="layout-", dir="/tmp")
    spark.createDataFrame([("1", "x", 7)], "id string, titre string, note int").write.parquet(f"{folder}/old")
    got = evolve_table(spark, f"{folder}/old")
    assert got.columns == [*names(OFFRES), "note"]
    row = got.first().asDict()
    assert row == dict.fromkeys(row) | {"id": "1", "titre": "x", "note": 7}
    assert conform(got, OFFRES).schema == got.schema and conform(got, OFFRES).collect() == got.collect()
    created = evolve_table(spark, f"{folder}/new")
    assert created.columns == names(OFFRES) and created.count() == 0


def landed(spark, *pages):
    rows = [(d, "25", start, status, json.dumps({"resultats": offers}), datetime(2026, 8, 1))
            for d, start, status, offers in pages]
    return spark.createDataFrame(rows, ddl(OFFER_RESPONSES))


@pytest.mark.parametrize(
    ("company", "name"),
    [({"nom": " Acme  "}, " Acme  "), ({"nom": ""}, ""), ({"nom": None}, None), ({}, None), (None, None)],
)
def test_employer_is_read_as_it_stands(spark, company, name):
    offer = {"id": "1", "intitule": "x", "entreprise": company}
    checked = checked_offers(offer_elements(landed(spark, (1, 0, 200, [offer])))).first()
    assert checked.valid and checked.nom_acheteur == name


def test_counts_per_delivery(spark):
    full = [{"id": str(i % 149), "intitule": "x"} for i in range(150)]
    pages = landed(
        spark, (1, 0, 206, full), (1, 150, 206, [{"id": "a", "intitule": "x"}, {"id": "b"}]), (1, 300, 206, full),
        (2, 0, 204, []),
    )
    got = {r.batch_id: tuple(r)[1:] for r in ingest_counts(pages).collect()}
    # The third page comes after the end of its run; one title is missing.
    assert got == {1: (2, 152, 151, 1, 150), 2: (1, 0, 0, 0, 0)}
    about = {r.batch_id: r.approx_offers for r in distinct_offers_per_delivery_approx(pages).collect()}
    assert about[1] == pytest.approx(150, rel=0.05) and about[2] == 0
