"""Enrichment jobs on small tables made up for the tests, with results written by hand."""

from datetime import date, datetime, timezone

from jobmarket import enrich
from jobmarket.schemas import OFFER_PAGES, ddl
from jobmarket.storage import write_table

T0 = datetime(2026, 8, 1, tzinfo=timezone.utc)


SKILLS = [("C1", "Souder des tubes inox"), ("C2", "Lire un plan"), ("C3", "Soudure"), ("C4", "Peindre des pièces"), ("C5", "Python")]


def test_skills_are_found_word_for_word(spark):
    ref = spark.createDataFrame(SKILLS, "code_competence string, libelle string")
    offres = spark.createDataFrame(
        [("A", "SOUDER des\u00a0tubes  inox, lire le plan"), ("B", "Soudure et Python exigés"), ("C", None),
         ("D", "Contrôle des pièces, pythons"), ("E", "peindre des pieces; Lire un plan")],
        "id string, description string",
    )
    got = {(r.offre_id, r.code_competence) for r in enrich.extract_skills(offres, ref).collect()}
    assert got == {("A", "C1"), ("B", "C3"), ("B", "C5"), ("E", "C4"), ("E", "C2")}


def test_missing_skills_compare_shares_exactly(spark):
    ref = spark.createDataFrame(SKILLS, "code_competence string, libelle string")
    offres = spark.createDataFrame(
        [("1", "R1", "Soudure", True), ("2", "R1", "Python", None), ("3", "R1", "Python, soudure", True), ("4", "R1", None, False),
         ("5", None, "Python", True)],
        "id string, code_rome string, description string, offres_manque_candidats boolean",
    )
    got = {r.code_competence: (r.n_offers, r.n_forte, r.part_metier, r.manquante) for r in enrich.missing_skills(offres, ref).collect()}
    assert got == {"C3": (2, 2, 0.5, True), "C5": (2, 1, 0.5, False)}


def test_occupation_can_come_from_the_description_alone(spark):
    labelled = spark.createDataFrame(
        [("Soudeur", "cordon tig", "H1"), ("Soudeur", "acier tig", "H1"), ("Fraiseur", "usinage", "H2"), ("Vague", "usinage", None)],
        "titre string, description string, code_rome string",
    )
    web = spark.createDataFrame(
        [("a", "Poste à pourvoir", "usinage de pièces"), ("b", "Soudeur", None), ("c", None, None), ("d", "Cuisinier", "cuisine")],
        "id string, titre string, description string",
    )
    got = {r.id: r.code_rome for r in enrich.assign_rome(web, enrich.keyword_votes(labelled)).collect()}
    assert got == {"a": "H2", "b": "H1", "c": None, "d": None}


def test_pending_inputs_brute_force(spark):
    page = '<html><body class="paged-o"><h1 class="offer-details__title">T</h1></body></html>'
    rows = [
        (1, 10, 200, page, T0), (1, 11, 404, None, T0), (1, 13, 429, None, T0),
        (2, 13, 200, '<html><body class="error404"></body></html>', T0), (1, 15, 200, "<html></html>", T0),
        (1, 17, 410, None, T0), (2, 15, 503, None, T0),
    ]
    crawled = spark.createDataFrame(rows, ddl(OFFER_PAGES))
    got = sorted(r.page_id for r in enrich.pending_inputs(spark, crawled).collect())
    assert got == [12, 14, 15, 16]
    got = sorted(r.page_id for r in enrich.pending_inputs(spark, crawled, (9, 12)).collect())
    assert got == [9, 12]


OFFER = "id string, source string, titre string, nom_acheteur string, code_departement string, date_publication date"


def test_only_vacancies_of_both_sources_collapse(spark):
    day = date(2026, 8, 10)
    api = spark.createDataFrame(
        [("1", "api", "Technicien niveau 2", "ACME", "971", day), ("2", "api", "Technicien niveau 2", "ACME", "971", day),
         ("3", "api", "Technicien niveau 3", "ACME", "971", day), ("4", "api", None, "ACME", "38", day)], OFFER)
    web = spark.createDataFrame(
        [("7", "web", "Technicien niveau 2", "ACME", "97", date(2026, 8, 9)), ("8", "web", "technicien, niveau 2", "Acme", "97", day),
         ("81", "web", "Technicien niveau 2", "ACME", "97", date(2026, 8, 17)), ("9", "web", "Technicien niveau 2", "ACME", "97", date(2026, 8, 18)),
         ("10", "web", None, "ACME", "38", day), ("11", "web", "Technicien niveau 3", "ACME", "97", None)], OFFER)
    got = {(r.id_api, r.id_web) for r in enrich.dedupe_offer_sources(api, web).collect()}
    assert got == {("1", "8"), ("2", None), ("3", None), ("4", None), (None, "7"), (None, "9"), (None, "10"), (None, "11")}


def test_growing_tables_never_pass_through_the_driver(spark, tmp_path, capsys):
    layout = OFFER + ", description string, code_rome string, code_naf string"
    offers = spark.createDataFrame([("1", "api", "Soudeur", "ACME", "38", date(2026, 8, 10), "Souder", "R1", None)], layout)
    register = spark.createDataFrame([(9, "ACME", "38", None)], "siren bigint, denomination string, code_departement string, code_naf string")
    offers, register = write_table(offers, f"{tmp_path}/offers"), write_table(register, f"{tmp_path}/register")
    enrich.build_offer_base(offers, offers, register).explain()
    plan = capsys.readouterr().out
    # Only the number of occupations, a single row, is broadcast.
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_companies_are_named_only_when_certain(spark):
    register = spark.createDataFrame(
        [(1, "TOLERIE ALPHA SAS", "38", "25A"), (2, "BETA SARL", "38", "25B"), (3, "Beta SA", "69", None),
         (4, "GAMMA", "38", None), (5, "Gamma SA", "38", "25C"), (6, "SAS", None, None), (7, "Gamma", "01", "25D")],
        "siren bigint, denomination string, code_departement string, code_naf string")
    offers = spark.createDataFrame(
        [("a", "Tôlerie Alpha", None, None), ("b", "Beta", "69", "own"), ("c", "Beta", "75", None), ("d", "Gamma", "38", None),
         ("e", "sas", None, None), ("f", None, "38", None), ("g", "***", "38", None), ("h", "GAMMA SARL", "01", None)],
        "id string, nom_acheteur string, code_departement string, code_naf string")
    got = {r.id: (r.siren, r.code_naf) for r in enrich.add_companies(offers, register).collect()}
    assert got == {"a": (1, "25A"), "b": (3, "own"), "c": (None, None), "d": (None, None), "e": (6, None),
                   "f": (None, None), "g": (None, None), "h": (7, "25D")}


def test_repeated_statistics_do_not_change_the_tension(spark):
    offres = spark.createDataFrame(
        [("H1", "38", True), ("H1", "38", None), ("H2", "38", False)],
        "code_rome string, code_departement string, offres_manque_candidats boolean",
    )
    newest = ("H1", "l", "38", "d", 2026, 12, 40.0, 50, "emploi", "H1", "38", 12)
    rows = [newest, newest, ("H1", "l", "38", "d", 2025, 12, 90.0, 999, "emploi", "H1", "38", 12)]
    stats = spark.createDataFrame(
        rows,
        "code_rome string, libelle_rome string, code_departement string, libelle_departement string, annee int, "
        "duree_acces_emploi int, taux_acces_emploi double, nb_demandeurs int, type_sortie string, rome_query string, "
        "dept_query string, duree_mois int",
    )
    got = {r.code_rome: (r.n_offers, r.n_shortage, r.n_job_seekers, r.tension_score)
           for r in enrich.tension_by_occupation_territory(offres, stats).collect()}
    # 2 offers for 50 job seekers, of whom 60 % find no work.
    assert got == {"H1": (2, 1, 50, 2.4), "H2": (1, 0, None, None)}
