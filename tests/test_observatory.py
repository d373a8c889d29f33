"""Reports across tables, on rows made up for the tests, with results written by hand."""

import json
from datetime import date, datetime

from jobmarket import enrich, observatory
from jobmarket.schemas import OFFER_RESPONSES, RAW_STATS, ddl
from jobmarket.storage import write_table

SKILLS = [("C1", "Souder"), ("C2", "Lire un plan"), ("C3", "Python")]


def test_offers_close_with_the_next_whole_search(spark):
    def page(delivery, sector, start, status, *ids):
        body = json.dumps({"resultats": [{"id": i} for i in ids]}) if status in (200, 206) else "<error>"
        return (delivery, sector, start, status, body, datetime(2026, 8, 1))

    rows = [
        page(1, "25", 0, 200, "a", "b", "c"), page(1, "28", 0, 200, "b", 7),
        page(2, "25", 0, 500), page(3, "25", 150, 200, "x"),  # a failed search, and one without its first page
        page(4, "25", 0, 200, "a"), page(4, "28", 0, 500), page(5, "28", 0, 204), page(5, "99", 0, 200, "c"),
    ]
    got = observatory.open_offers(spark.createDataFrame(rows + rows[:1], ddl(OFFER_RESPONSES))).collect()
    assert {tuple(r) for r in got} == {
        ("a", 1, 4, None, True), ("b", 1, 1, 4, False), ("c", 1, 5, None, True), ("x", 3, 3, 4, False),
    }


OFFERS = "id string, code_rome string, description string, offres_manque_candidats boolean"


def test_bridges_between_occupations(spark):
    offers = spark.createDataFrame([
        ("1", "R1", "souder", False), ("2", "R1", "souder, lire un plan", False), ("3", "R2", "souder", False),
        ("4", "R2", "python", True), ("5", "R3", "jardin", True), ("6", None, "python souder", True),
    ], OFFERS)
    ref = spark.createDataFrame(SKILLS, "code_competence string, libelle string")
    got = {(r.code_rome_depart, r.code_rome_cible): r for r in observatory.occupation_bridges(offers, ref).collect()}
    assert set(got) == {("R1", "R2"), ("R2", "R1")}
    # Shares: R1 has 1 and 1/2, R2 has 1/2 and 1/2; common is only the first skill.
    assert all(r.n_communes == 1 and r.proximite == 0.5 / 2 for r in got.values())
    assert got["R1", "R2"].a_acquerir == ["C3"] and got["R2", "R1"].a_acquerir == []


def test_only_the_dictionary_and_totals_are_broadcast(spark, tmp_path, capsys):
    offers = write_table(spark.createDataFrame([("1", "R1", "souder", True)], OFFERS), f"{tmp_path}/offers")
    ref = write_table(spark.createDataFrame(SKILLS, "code_competence string, libelle string"), f"{tmp_path}/skills")
    enrich.missing_skills(offers, ref).explain()
    plan = capsys.readouterr().out
    assert plan.count("BroadcastHashJoin") == 2 and plan.count("SortMergeJoin") == 2


def test_observatory_counts_merged_vacancies_once(spark, tmp_path):
    layout = "id string, source string, titre string, nom_acheteur string, code_departement string, date_publication date, " \
        "description string, code_rome string, code_naf string, offres_manque_candidats boolean"
    day = date(2026, 8, 10)
    api = spark.createDataFrame([
        ("1", "api", "Soudeur", "ACME", "38", day, "Souder", "R1", None, True),
        ("2", "api", "Soudeur tig", "ACME", "38", day, "Rien", "R1", None, None),
        ("3", "api", "Soudeur", "ACME", None, day, "Souder", "R1", None, True),
    ], layout)
    web = spark.createDataFrame([("w", "web", "Soudeur", "Acme", "38", day, "autre", None, None, None)], layout)
    register = spark.createDataFrame([(9, "ACME SAS", "38", "25.11")], "siren long, denomination string, code_departement string, code_naf string")
    ref = spark.createDataFrame(SKILLS, "code_competence string, libelle string")
    stat = {"code_rome": "R1", "code_departement": "38", "annee": 2026, "taux_acces_emploi": 40.0}
    stats = spark.createDataFrame([tuple(stat.get(n) for n, _ in RAW_STATS)], ddl(RAW_STATS))
    [row] = observatory.skills_observatory(api, web, register, ref, stats, str(tmp_path)).collect()
    assert tuple(row) == ("R1", "38", 2, 1, 1, 40.0, 0.8, ["C1"])
    base = spark.read.parquet(f"{tmp_path}/base")
    assert {(r.id_api, r.id_web, r.siren, r.code_naf) for r in base.collect()} == {("1", "w", 9, "25.11"), ("2", None, 9, "25.11"), ("3", None, 9, "25.11")}
