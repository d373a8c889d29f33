"""API offer pages: run truncation, flattening, validation and normalisation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.functions import json as J
from jobmarket.functions.codes import department_from_label, sector_label
from jobmarket.functions.dates import parse_timestamp
from jobmarket.operators.validation import Field, checked_fields
from jobmarket.session import configure
from jobmarket.sources.landing import resolve_repeated_pages

PAGE_SIZE = 150
ELEMENT_KEYS = ["batch_id", "sector", "range_start", "pos"]

# Manufacturing industry divisions, as two-digit text.
MANUFACTURING_DIVISIONS = tuple(f"{d:02d}" for d in range(10, 34))

# The offer model: JSON key, declared kind, output name.
OFFER_FIELDS = [
    Field("id", "string", "id", required=True),
    Field("intitule", "string", "titre", required=True),
    Field("description", "string", "description"),
    Field("romeCode", "string", "code_rome"),
    Field("romeLibelle", "string", "rome_libelle"),
    Field("appellationLibelle", "string", "appellation_libelle"),
    Field("codeNAF", "string", "code_naf"),
    Field("secteurActivite", "string", "_secteur_code"),
    Field("secteurActiviteLibelle", "string", "_secteur_libelle"),
    Field("typeContrat", "string", "type_contrat"),
    Field("typeContratLibelle", "string", "type_contrat_libelle"),
    Field("natureContrat", "string", "nature_contrat"),
    Field("experienceExige", "string", "experience_exige"),
    Field("experienceLibelle", "string", "experience_libelle"),
    Field("dateCreation", "string", "_date_creation_text"),
    Field("dateActualisation", "string", "_date_actualisation_text"),
    Field("deplacementCode", "string", "_deplacement_code"),
    Field("deplacementLibelle", "string", "_deplacement_libelle"),
    Field("qualificationCode", "string", "_qualification_code"),
    Field("qualificationLibelle", "string", "_qualification_libelle"),
    Field("lieuTravail", "object", "_lieu_travail"),
    Field("entreprise", "object", "_entreprise"),
    Field("nombrePostes", "int", "nombre_postes"),
    Field("offresManqueCandidats", "flag", "_manque_candidats"),
    Field("accessibleTH", "flag", "_accessible_th"),
    Field("alternance", "flag", "_alternance"),
]

NORMALIZED_COLUMNS = [
    "id", "source", "titre", "secteur", "code_naf", "code_rome", "rome_libelle",
    "appellation_libelle", "type_contrat", "type_contrat_libelle", "nature_contrat",
    "experience_exige", "experience_libelle", "nom_acheteur", "code_departement",
    "nombre_postes", "accessible_th", "offres_manque_candidats", "description",
    "date_publication", "date_creation", "date_modification", "raw_data",
]


def filter_manufacturing(responses: DataFrame, divisions=MANUFACTURING_DIVISIONS) -> DataFrame:
    """Rows whose sector is exactly one of the divisions (pushed down to the scan)."""
    return responses.where(F.col("sector").isin(*divisions))


def page_facts(responses: DataFrame) -> DataFrame:
    """Resolved pages with their parsed body, offer count and terminal flag.

    A page is terminal when its status is not 206, its body is not JSON, or it
    is a 206 with fewer than a full page of offers.
    """
    configure(responses.sparkSession)
    pages = resolve_repeated_pages(responses)
    readable = F.col("status").isin(200, 206)
    body = J.parse(F.col("body"))
    with_body = pages.select(
        "batch_id", "sector", "range_start", "status",
        body.alias("_doc"),
    )
    elements = F.try_variant_get(F.col("_doc"), '$["resultats"]', "array<variant>")
    return with_body.select(
        "batch_id", "sector", "range_start", "status",
        F.when(readable, elements).alias("_elements"),
        F.col("_doc").isNotNull().alias("_parses"),
    ).select(
        "*",
        F.coalesce(F.array_size("_elements"), F.lit(0)).cast("int").alias("n_offers"),
    ).withColumn(
        "terminal",
        (F.col("status") != 206)
        | ~F.col("_parses")
        | ((F.col("status") == 206) & (F.col("n_offers") < PAGE_SIZE)),
    )


def kept_pages(responses: DataFrame) -> DataFrame:
    """Pages up to and including the first terminal page of each (batch_id, sector) run."""
    facts = page_facts(responses)
    run = Window.partitionBy("batch_id", "sector")
    first_terminal = F.min(F.when(F.col("terminal"), F.col("range_start"))).over(run)
    return facts.withColumn("_cut", first_terminal).where(
        F.col("_cut").isNull() | (F.col("range_start") <= F.col("_cut"))
    ).drop("_cut")


def truncate_page_runs(responses: DataFrame) -> DataFrame:
    return kept_pages(responses).select(
        "batch_id", "sector", "range_start", "status", "n_offers", "terminal"
    )


def offer_elements(responses: DataFrame) -> DataFrame:
    """One row per element of each kept page, the element as a variant ``offer``."""
    return kept_pages(responses).select(
        "batch_id", "sector", "range_start",
        F.posexplode("_elements").alias("pos", "offer"),
    )


def flatten_offer_responses(responses: DataFrame) -> DataFrame:
    return offer_elements(responses).select(
        *ELEMENT_KEYS, F.to_json("offer").alias("offer")
    )


def checked_offers(elements: DataFrame) -> DataFrame:
    """Each element with its validity, reason and normalised offer columns."""
    typed = checked_fields(elements.select(*ELEMENT_KEYS, "offer"), "offer", OFFER_FIELDS)
    created = parse_timestamp(F.col("_date_creation_text"))
    label = J.as_text(J.get(F.col("_lieu_travail"), "libelle"))
    return typed.select(
        *ELEMENT_KEYS,
        F.col("reason").isNull().alias("valid"),
        "reason",
        "id",
        F.lit("france_travail").alias("source"),
        "titre",
        sector_label("_secteur_libelle", "_secteur_code", "code_naf").alias("secteur"),
        "code_naf", "code_rome", "rome_libelle", "appellation_libelle", "type_contrat",
        "type_contrat_libelle", "nature_contrat", "experience_exige", "experience_libelle",
        J.employer_name(F.col("offer")).alias("nom_acheteur"),
        department_from_label(label).alias("code_departement"),
        "nombre_postes",
        F.when(F.col("given._accessible_th").isNull(), F.lit(False)).otherwise(F.col("_accessible_th"))
        .alias("accessible_th"),
        F.when(F.col("given._manque_candidats").isNull(), F.lit(False)).otherwise(F.col("_manque_candidats"))
        .alias("offres_manque_candidats"),
        "description",
        F.when(created.isNotNull(), F.substring("_date_creation_text", 1, 10).cast("date"))
        .alias("date_publication"),
        created.alias("date_creation"),
        F.coalesce(parse_timestamp(F.col("_date_actualisation_text")), created)
        .alias("date_modification"),
        F.to_json("offer").alias("raw_data"),
        F.col("_date_creation_text").alias("_created_text"),
    )


def validate_offers(elements: DataFrame) -> DataFrame:
    """Validity and reason per element; ``id`` is the element's id when a JSON string."""
    return checked_offers(elements).select(*ELEMENT_KEYS, "id", "valid", "reason")


def normalize_offers(elements: DataFrame) -> DataFrame:
    """The 23 stored offer columns for each valid element, with its arrival keys."""
    return checked_offers(elements).where("valid").select(*ELEMENT_KEYS, *NORMALIZED_COLUMNS)


def payload_profile(responses: DataFrame) -> DataFrame:
    """Which fields the offers arrive with, of which JSON types, how often and in which deliveries.

    ``is_known`` tells fields of the offer model from others, so that a renamed
    or retyped field shows before validation rejects offers for it.
    """
    objects = offer_elements(responses).where(J.is_object(F.col("offer")))
    fields = objects.select("batch_id", F.inline(J.paths(F.col("offer"))))
    known = [key for f in OFFER_FIELDS for key in (f.key, f.alias) if key]
    return fields.groupBy("path", "json_type").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id"),
    ).withColumn("is_known", F.substring_index("path", ".", 1).isin(known))
