"""Employment-access statistics: unwrapping, validation, replacement and staging."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions import json as J
from jobmarket.functions.codes import territory_type
from jobmarket.operators.validation import Field, checked_fields
from jobmarket.schemas import RAW_STATS, names
from jobmarket.session import configure
from jobmarket.sources.landing import distinct_rows

# Duration label, in months, tagged onto records that carry none.
DEFAULT_DURATION_MONTHS = 6

# Departments asked for by default: '01' to '95' and the overseas '971' to '974'.
DEFAULT_DEPARTMENTS = tuple(f"{d:02d}" for d in range(1, 96)) + ("971", "972", "973", "974")

# Fixed request parameters.
ACTIVITY_TYPE = "ROME"
PERIOD_TYPE = "TRIMESTRE"
NOMENCLATURE_TYPE = "DUREEEMP"

# The statistics model: API name, column name, kind.
STAT_FIELDS = [
    Field("codeRome", "string", "code_rome", alias="code_rome"),
    Field("libelleRome", "string", "libelle_rome", alias="libelle_rome"),
    Field("codeDepartement", "string", "code_departement", alias="code_departement"),
    Field("libelleDepartement", "string", "libelle_departement", alias="libelle_departement"),
    Field("annee", "int", "annee"),
    Field("dureeAccesEmploi", "int", "duree_acces_emploi", alias="duree_acces_emploi"),
    Field("tauxAccesEmploi", "float", "taux_acces_emploi", alias="taux_acces_emploi"),
    Field("nbDemandeurs", "int", "nb_demandeurs", alias="nb_demandeurs"),
    Field("typeSortie", "string", "type_sortie", alias="type_sortie"),
    Field("_rome_query", "string", "rome_query", alias="rome_query"),
    Field("_dept_query", "string", "dept_query", alias="dept_query"),
    Field("_duree_mois", "int", "duree_mois", alias="duree_mois"),
]

REQUEST_KEY = ["rome_query", "dept_query", "duree_mois"]


def stat_records(responses: DataFrame, duration_months: int = DEFAULT_DURATION_MONTHS) -> DataFrame:
    """One row per statistics record, tagged with its request, as JSON text.

    Only status 200 with a JSON body gives records: a list gives its elements,
    an object with ``resultats`` the elements of that list, any other object
    itself. Non-object elements are skipped alone. Request tags are added only
    where the record lacks the key.
    """
    configure(responses.sparkSession)
    rows = distinct_rows(responses)
    doc = F.when(F.col("status") == 200, J.parse(F.col("body")))
    with_doc = rows.select("batch_id", "rome_query", "dept_query", doc.alias("_doc"))
    d = F.col("_doc")
    listed = F.try_variant_get(d, "$", "array<variant>")
    wrapped = F.try_variant_get(d, '$["resultats"]', "array<variant>")
    elements = (
        F.when(J.is_array(d), listed)
        .when(J.is_object(d) & J.get(d, "resultats").isNotNull(), wrapped)
        .when(J.is_object(d), F.array(d))
    )
    exploded = with_doc.select(
        "batch_id", "rome_query", "dept_query", F.posexplode(elements).alias("pos", "_rec")
    ).where(J.is_object(F.col("_rec")))
    as_map = F.try_variant_get(F.col("_rec"), "$", "map<string,variant>")
    tags = F.create_map(
        F.lit("_rome_query"), F.col("rome_query").cast("variant"),
        F.lit("_dept_query"), F.col("dept_query").cast("variant"),
        F.lit("_duree_mois"), F.lit(duration_months).cast("variant"),
    )
    missing = F.map_filter(tags, lambda k, v: ~F.map_contains_key(as_map, k))
    return exploded.select(
        "batch_id", "rome_query", "dept_query", "pos",
        F.to_json(F.map_concat(as_map, missing)).alias("record"),
    )


def checked_stats(records: DataFrame) -> DataFrame:
    """Each record typed into the twelve fields, with validity and reason."""
    configure(records.sparkSession)
    requested = records.select(
        "batch_id",
        F.col("rome_query").alias("rome_query_in"),
        F.col("dept_query").alias("dept_query_in"),
        "pos", J.parse(F.col("record")).alias("_rec"),
    )
    typed = checked_fields(requested, "_rec", STAT_FIELDS)
    ok = F.col("reason").isNull()
    return typed.select(
        "batch_id", "rome_query_in", "dept_query_in", "pos",
        *[F.when(ok, F.col(n)).cast(t).alias(n) for n, t in RAW_STATS],
        ok.alias("valid"), "reason",
    )


def newest_records(valid: DataFrame) -> DataFrame:
    """The records of each request's newest delivery. Keys compare NULL-safely."""
    newest = valid.groupBy(*REQUEST_KEY).agg(F.max("batch_id").alias("_newest"))
    cond = [valid[k].eqNullSafe(newest[k]) for k in REQUEST_KEY] + [valid["batch_id"] == newest["_newest"]]
    return valid.join(newest, cond, "left_semi").select(*names(RAW_STATS))


def replace_requests(stored: DataFrame, valid: DataFrame) -> DataFrame:
    """New table: for each request key, its newest delivery replaces all stored rows.

    Keys compare NULL-safely. Keys without new records keep their stored rows.
    """
    keys = valid.select(*REQUEST_KEY).distinct()
    kept_cond = [stored[k].eqNullSafe(keys[k]) for k in REQUEST_KEY]
    kept = stored.join(keys, kept_cond, "left_anti").select(*names(RAW_STATS))
    return kept.unionByName(newest_records(valid))


def stage_stats(raw: DataFrame, as_of: Column, backfill_keys: bool = False) -> DataFrame:
    """Cleaned statistics: a rate, occupation and department; keys backfilled; load stamp."""
    code_rome = F.coalesce("code_rome", "rome_query")
    code_dept = F.coalesce("code_departement", "dept_query")
    if backfill_keys:
        keep = F.col("taux_acces_emploi").isNotNull() & code_rome.isNotNull() & code_dept.isNotNull()
    else:
        keep = (
            F.col("taux_acces_emploi").isNotNull()
            & F.col("code_rome").isNotNull()
            & F.col("code_departement").isNotNull()
        )
    return raw.where(keep).select(
        code_rome.alias("code_rome"),
        "libelle_rome",
        code_dept.alias("code_departement"),
        "libelle_departement",
        F.col("annee").cast("int"),
        F.coalesce("duree_acces_emploi", "duree_mois").cast("int").alias("duree_acces_emploi_mois"),
        F.col("taux_acces_emploi").cast("double"),
        F.col("nb_demandeurs").cast("int"),
        "type_sortie",
        as_of.cast("timestamp").alias("_loaded_at"),
    )


def stat_request_grid(codes: DataFrame, departments=DEFAULT_DEPARTMENTS, duration_months: int = DEFAULT_DURATION_MONTHS) -> DataFrame:
    """One request per occupation code and department, with its territory type and body.

    ``codes`` has one column ``code_rome``. The department list is a small fixed
    literal, so each code row is expanded in place; no join is needed.
    """
    depts = F.array(*[F.lit(d) for d in departments])
    grid = codes.select("code_rome", F.explode(depts).alias("code_territoire"))
    kind = territory_type(F.col("code_territoire"))
    request = J.json_object([
        ("codeTypeTerritoire", kind),
        ("codeTerritoire", F.col("code_territoire")),
        ("codeTypeActivite", F.lit(ACTIVITY_TYPE)),
        ("codeActivite", F.col("code_rome")),
        ("codeTypePeriode", F.lit(PERIOD_TYPE)),
        ("codeTypeNomenclature", F.lit(NOMENCLATURE_TYPE)),
    ])
    return grid.select(
        "code_rome", "code_territoire", kind.alias("type_territoire"),
        F.lit(duration_months).alias("duree_mois"), request.alias("request"),
    )
