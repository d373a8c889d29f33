"""The JSON-lines offer log: tolerant reading, typing, round trip and replacement."""

import json
from datetime import date, datetime

from pyspark.sql import functions as F

from jobmarket.operators import weblog
from jobmarket.schemas import WEB_OFFER_FIELDS, WEB_OFFRES, ddl, names
from jobmarket.sources import jsonl

STAMP = datetime(2027, 1, 1)


def line(**fields):
    base = {n: None for n in names(WEB_OFFER_FIELDS)}
    base.update(fields)
    return json.dumps(base, ensure_ascii=False)


def log(spark, rows):
    return spark.createDataFrame(rows, "batch_id bigint, line string")


def test_read_tolerates_bad_lines(spark):
    # Made-up log lines, some deliberately broken.
    rows = [
        (1, line(id="1", titre="Soudeur", nombre_postes=2, raw_data={"a": 1})),
        (1, '{"id": "2", "titre": "trunc'), (1, ""), (1, "junk"), (1, "[1]"), (1, "null"),
        (1, "﻿" + line(id="3")), (2, "  " + line(id="4", titre="Tourneuré") + " "),
        (2, '{"id": "5", "titre": "\\u00e9", "id": "6"}'),
    ]
    got = {r.id: r for r in jsonl.read_jsonl(log(spark, rows)).collect()}
    assert sorted(got) == ["1", "4", "6"]
    assert got["1"].nombre_postes == "2" and json.loads(got["1"].raw_data) == {"a": 1}
    assert got["6"].titre == "é"
    dropped = {r.batch_id: r.dropped for r in jsonl.dropped_lines(jsonl.parsed_lines(log(spark, rows))).collect()}
    assert dropped == {1: 6, 2: 0}


def test_cast_rules(spark):
    rows = [
        (1, line(id="1", nombre_postes="3", alternance="TRUE", date_publication="2026-08-31")),
        (1, line(id="2", nombre_postes="plusieurs")),
        (1, line(id="3", accessible_th="yes")),
        (1, line(id="4", date_creation="2026-02-30", date_modification="31/08/2026", nombre_postes="99999999999")),
        (1, line(id="5", nombre_postes="-2", alternance="0")),
    ]
    checked = {r.id: r for r in weblog.checked_log_rows(jsonl.read_jsonl(log(spark, rows))).collect()}
    assert checked["1"].reason is None and checked["1"].nombre_postes == 3 and checked["1"].alternance is True
    assert checked["1"].date_publication == date(2026, 8, 31)
    assert checked["2"].reason == "nombre_postes" and checked["3"].reason == "accessible_th"
    assert checked["4"].reason == "nombre_postes" and checked["4"].date_creation is None
    assert checked["5"].nombre_postes == -2 and checked["5"].alternance is False


def stored_rows(spark):
    rows = [
        ("1", "old", 2, True, date(2026, 1, 2), '{"k": [1, 2]}', STAMP),
        ("2", None, None, None, None, "not json", STAMP),
    ]
    part = spark.createDataFrame(
        rows, "id string, titre string, nombre_postes int, alternance boolean, date_creation date, "
        "raw_data string, inserted_at timestamp_ntz",
    )
    return spark.createDataFrame([], ddl(WEB_OFFRES)).unionByName(part, allowMissingColumns=True)


def as_json_values(rows):
    """raw_data compared as a JSON value rather than as text."""
    out = []
    for r in rows:
        raw = r[-1]
        if raw is not None and raw.startswith(("{", "[")):
            raw = json.loads(raw)
        out.append(r[:-1] + (raw,))
    return out


def test_lines_round_trip(spark):
    web = stored_rows(spark).drop("inserted_at")
    lines = web.select(weblog.offer_lines(web, F.lit(7)).alias("line"), F.lit(7).cast("bigint").alias("batch_id"))
    first = json.loads(lines.orderBy("line").first().line)
    assert "description" in first and first["description"] is None and first["batch_id"] == 7
    back = weblog.cast_web_offers(jsonl.read_jsonl(lines.select("batch_id", "line")))
    got = sorted(tuple(r) for r in back.drop("batch_id").select(*names(WEB_OFFER_FIELDS)).collect())
    want = sorted(tuple(r) for r in web.select(*names(WEB_OFFER_FIELDS)).collect())
    assert as_json_values(got) == as_json_values(want)


def test_log_replaces_by_id(spark):
    rows = [
        (1, line(id="1", titre="first")), (3, line(id="1", titre="third")), (2, line(id="1", titre="second")),
        (3, line(id="9", titre="new")), (3, line(id="9", titre="new")), (4, line(id="2", nombre_postes="x")),
    ]
    checked = weblog.checked_lines(log(spark, rows + [(5, '{"id": "2"'), (5, line(titre="no key"))]))
    table = weblog.upsert_web_offers(stored_rows(spark), checked, F.lit(STAMP))
    got = {r.id: r for r in table.collect()}
    assert sorted(got) == ["1", "2", "9"]
    assert got["1"].titre == "third" and got["1"].inserted_at == STAMP and got["1"].nombre_postes is None
    assert got["2"].raw_data == "not json"
    reasons = sorted(r.reason for r in checked.where("reason is not null").collect())
    assert reasons == ["id", "nombre_postes", "unreadable"]
