"""Column layouts of the stored tables, as (name, Spark SQL type) pairs."""

from __future__ import annotations

from pyspark.sql import types as T

# Stored API offers, in table order.
OFFRES = [
    ("id", "string"), ("source", "string"), ("titre", "string"), ("secteur", "string"),
    ("code_naf", "string"), ("code_rome", "string"), ("rome_libelle", "string"),
    ("appellation_libelle", "string"), ("type_contrat", "string"),
    ("type_contrat_libelle", "string"), ("nature_contrat", "string"),
    ("experience_exige", "string"), ("experience_libelle", "string"),
    ("nom_acheteur", "string"), ("code_departement", "string"), ("nombre_postes", "int"),
    ("accessible_th", "boolean"), ("offres_manque_candidats", "boolean"),
    ("description", "string"), ("date_publication", "date"),
    ("date_creation", "timestamp_ntz"), ("date_modification", "timestamp_ntz"),
    ("raw_data", "string"),
]

# The 28 fields of an extracted web offer, as logged and stored.
WEB_OFFER_FIELDS = [
    ("id", "string"), ("source", "string"), ("titre", "string"), ("description", "string"),
    ("type_contrat", "string"), ("type_contrat_libelle", "string"),
    ("nature_contrat", "string"), ("experience_exige", "string"),
    ("experience_libelle", "string"), ("qualification_libelle", "string"),
    ("code_departement", "string"), ("lieu_travail_libelle", "string"), ("region", "string"),
    ("nom_acheteur", "string"), ("secteur", "string"), ("code_naf", "string"),
    ("code_rome", "string"), ("rome_libelle", "string"), ("appellation_libelle", "string"),
    ("nombre_postes", "int"), ("alternance", "boolean"), ("accessible_th", "boolean"),
    ("salaire_libelle", "string"), ("date_publication", "date"), ("date_creation", "date"),
    ("date_modification", "date"), ("reference_interne", "string"), ("raw_data", "string"),
]

# Stored web offers: the 28 fields plus the stamp of the load that wrote the row.
WEB_OFFRES = WEB_OFFER_FIELDS + [("inserted_at", "timestamp_ntz")]

# Stored employment-access statistics (no key).
RAW_STATS = [
    ("code_rome", "string"), ("libelle_rome", "string"), ("code_departement", "string"),
    ("libelle_departement", "string"), ("annee", "int"), ("duree_acces_emploi", "int"),
    ("taux_acces_emploi", "double"), ("nb_demandeurs", "int"), ("type_sortie", "string"),
    ("rome_query", "string"), ("dept_query", "string"), ("duree_mois", "int"),
]

# Landed pages of the offer search API.
OFFER_RESPONSES = [
    ("batch_id", "bigint"), ("sector", "string"), ("range_start", "int"), ("status", "int"),
    ("body", "string"), ("fetched_at", "timestamp"),
]

# Landed statistics responses.
STAT_RESPONSES = [
    ("batch_id", "bigint"), ("rome_query", "string"), ("dept_query", "string"),
    ("status", "int"), ("body", "string"), ("fetched_at", "timestamp"),
]

# Crawled offer pages.
OFFER_PAGES = [
    ("batch_id", "bigint"), ("page_id", "bigint"), ("status", "int"), ("html", "string"),
    ("fetched_at", "timestamp"),
]

# Lines of the extracted web-offer log.
WEB_OFFER_LOG = [("batch_id", "bigint"), ("line", "string")]

# Extracted skills.
COMPETENCES_EXTRAITES = [
    ("offre_id", "string"), ("code_competence", "string"), ("score_confiance", "float"),
    ("methode_extraction", "string"), ("date_extraction", "timestamp"),
]


def names(layout: list[tuple[str, str]]) -> list[str]:
    return [n for n, _ in layout]


def ddl(layout: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in layout)


def struct_type(layout: list[tuple[str, str]]) -> T.StructType:
    return T.StructType.fromDDL(ddl(layout))
