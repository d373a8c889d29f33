"""Statistics responses: envelopes, validation, replacement and staging on made-up bodies."""

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from jobmarket.operators import stats
from jobmarket.schemas import RAW_STATS, STAT_RESPONSES, ddl

T0 = datetime(2026, 8, 3, tzinfo=timezone.utc)


def responses(spark, bodies, batch=1):
    rows = [(batch, "H2101", "38", 200 if b != "ERR" else 500, b, T0) for b in bodies]
    return spark.createDataFrame(rows, ddl(STAT_RESPONSES))


def test_envelopes(spark):
    bodies = [
        json.dumps([{"codeRome": "H2101"}, 7, {"annee": 2024}]),
        json.dumps({"resultats": []}), json.dumps({"resultats": None}),
        json.dumps({"annee": 2024, "_rome_query": "OWN"}),
        json.dumps({"resultats": [{"tauxAccesEmploi": "42.5"}]}), "not json", None, "ERR",
    ]
    recs = stats.stat_records(responses(spark, bodies)).collect()
    parsed = [(r.pos, json.loads(r.record).get("codeRome"), json.loads(r.record)["_rome_query"]) for r in recs]
    assert len(recs) == 4
    assert (0, "H2101", "H2101") in parsed and (0, None, "OWN") in parsed
    assert all(json.loads(r.record)["_duree_mois"] == 6 for r in recs)
    assert sorted(r.pos for r in recs) == [0, 0, 0, 2]


def test_validation(spark):
    bodies = [json.dumps([
        {}, {"tauxAccesEmploi": "42,5"}, {"taux_acces_emploi": 41.0, "code_rome": "X"},
        {"annee": "2024", "nbDemandeurs": "beaucoup"}, {"annee": True},
    ])]
    checked = {r.pos: r for r in stats.checked_stats(stats.stat_records(responses(spark, bodies))).collect()}
    assert [checked[p].valid for p in range(5)] == [True, False, True, False, True]
    assert checked[2].taux_acces_emploi == 41.0 and checked[2].code_rome == "X"
    assert checked[0].duree_mois == 6 and checked[0].rome_query == "H2101"
    assert checked[1].code_rome is None and checked[1].reason
    assert checked[4].annee == 1


def test_newest_delivery_replaces_request(spark):
    stored = spark.createDataFrame(
        [("A", "old", "H2101", "38", 6), ("B", "keep", "H9999", "38", 6), ("C", "nullkey", None, None, 6)],
        "code_rome string, libelle_rome string, rome_query string, dept_query string, duree_mois int",
    )
    stored = spark.createDataFrame([], ddl(RAW_STATS)).unionByName(stored, allowMissingColumns=True)
    new = stats.checked_stats(stats.stat_records(
        responses(spark, [json.dumps([{"codeRome": "N1"}, {"codeRome": "N2"}])], batch=2).unionByName(
            responses(spark, [json.dumps([{"codeRome": "OLDER"}])], batch=1)
        )
    )).where("valid")
    table = stats.replace_requests(stored, new)
    assert sorted(r.code_rome for r in table.collect()) == ["B", "C", "N1", "N2"]
    again = stats.replace_requests(table, new)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, table.collect()), key=repr)


def test_stage_backfill(spark):
    raw = spark.createDataFrame(
        [(None, "38", 40.0, "H2101", "38", 6, None), ("H1", "38", None, "H1", "38", 6, 3)],
        "code_rome string, code_departement string, taux_acces_emploi double, rome_query string, "
        "dept_query string, duree_mois int, duree_acces_emploi int",
    )
    raw = spark.createDataFrame([], ddl(RAW_STATS)).unionByName(raw, allowMissingColumns=True)
    stamp = F.lit(T0).cast("timestamp")
    assert stats.stage_stats(raw, stamp).count() == 0
    rows = stats.stage_stats(raw, stamp, backfill_keys=True).collect()
    assert [(r.code_rome, r.duree_acces_emploi_mois) for r in rows] == [("H2101", 6)]


def test_request_grid(spark):
    codes = spark.createDataFrame([("H2101",), ("I1304",)], "code_rome string")
    grid = stats.stat_request_grid(codes).collect()
    assert len(grid) == 2 * 99
    one = next(r for r in grid if r.code_territoire == "971" and r.code_rome == "H2101")
    assert one.type_territoire == "REG" and json.loads(one.request) == {
        "codeTypeTerritoire": "REG", "codeTerritoire": "971", "codeTypeActivite": "ROME",
        "codeActivite": "H2101", "codeTypePeriode": "TRIMESTRE", "codeTypeNomenclature": "DUREEEMP",
    }
