"""Job entry points: each reads the tables under ``root`` and returns a DataFrame.

``root`` is a folder holding one ``<table>.parquet`` per table. Jobs that write
(loads, exports, logs) write into a fresh folder under the shared folder named
by ``spark.checkpoint.dir`` and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket import enrich, observatory
from jobmarket.functions import json as J
from jobmarket.functions.codes import (
    contract_code as contract_code_of,
    department_from_postcode as department_from_postcode_of,
    is_work_study as is_work_study_of,
    territory_type as territory_type_of,
)
from jobmarket.functions.dates import parse_timestamp as parse_timestamp_of
from jobmarket.functions.text import clean_text as clean_text_of
from jobmarket.functions.text import min_salary as min_salary_of
from jobmarket.operators import marts, offers, pages, quality, reports, sinks, weblog
from jobmarket.operators import stats as stat_ops
from jobmarket.plans import api_offers, stats as stat_plans, web_offers
from jobmarket.schemas import OFFRES
from jobmarket.session import configure
from jobmarket.sources import jsonl, landing
from jobmarket.storage import read_table, run_dir, write_table

# Load time stamped on rows by jobs run without an explicit one, so that
# re-running a job gives the same table.
DEFAULT_AS_OF = datetime(2027, 1, 1, 0, 0, 0)

# Delivery number written into log lines by the append job when none is given.
DEFAULT_LOG_BATCH = 0


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, root, name)


def _as_of(as_of: datetime | None = None):
    return F.lit(as_of or DEFAULT_AS_OF).cast("timestamp_ntz")


def _valid_elements(spark: SparkSession, root: str) -> DataFrame:
    return offers.checked_offers(offers.offer_elements(_t(spark, root, "offer_responses"))).where("valid")


# ---- API offer pages -----------------------------------------------------------


def flatten_offer_responses(spark: SparkSession, root: str) -> DataFrame:
    return offers.flatten_offer_responses(_t(spark, root, "offer_responses"))


def truncate_page_runs(spark: SparkSession, root: str) -> DataFrame:
    return offers.truncate_page_runs(_t(spark, root, "offer_responses"))


def filter_manufacturing(spark: SparkSession, root: str) -> DataFrame:
    return offers.filter_manufacturing(_t(spark, root, "offer_responses"))


def validate_offers(spark: SparkSession, root: str) -> DataFrame:
    return offers.validate_offers(offers.offer_elements(_t(spark, root, "offer_responses")))


def normalize_offers(spark: SparkSession, root: str) -> DataFrame:
    return offers.normalize_offers(offers.offer_elements(_t(spark, root, "offer_responses")))


def latest_per_key(spark: SparkSession, root: str) -> DataFrame:
    return api_offers.latest_offers(normalize_offers(spark, root))


def upsert_offers(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "upsert_offers")
    # The load is written once, so the anti-join keys and the new rows read it
    # instead of parsing the landed pages twice.
    staged = write_table(normalize_offers(spark, root), f"{out}/normalized")
    new = api_offers.upsert_offers(_t(spark, root, "offres"), staged)
    return write_table(new, f"{out}/offres")


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    return api_offers.ingest_counts(_t(spark, root, "offer_responses"))


def distinct_offers_per_delivery_approx(spark: SparkSession, root: str) -> DataFrame:
    return api_offers.distinct_offers_per_delivery_approx(_t(spark, root, "offer_responses"))


def parse_timestamp(spark: SparkSession, root: str) -> DataFrame:
    valid = _valid_elements(spark, root)
    return valid.select(
        *offers.ELEMENT_KEYS,
        F.col("_created_text").alias("raw"),
        parse_timestamp_of(F.col("_created_text")).alias("created"),
    )


def department_from_label(spark: SparkSession, root: str) -> DataFrame:
    return _valid_elements(spark, root).select(*offers.ELEMENT_KEYS, "code_departement")


def sector_label(spark: SparkSession, root: str) -> DataFrame:
    return _valid_elements(spark, root).select(*offers.ELEMENT_KEYS, "secteur")


def employer_name(spark: SparkSession, root: str) -> DataFrame:
    return _valid_elements(spark, root).select(*offers.ELEMENT_KEYS, "nom_acheteur")


def ingest_api_offers(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "ingest_api_offers")
    load = api_offers.load_api_offers(
        _t(spark, root, "offer_responses"), _t(spark, root, "offres"), out, export_dir=f"{out}/export"
    )
    return load.table


def payload_profile(spark: SparkSession, root: str) -> DataFrame:
    return offers.payload_profile(_t(spark, root, "offer_responses"))


def offer_history(spark: SparkSession, root: str) -> DataFrame:
    return api_offers.offer_history(_t(spark, root, "offer_responses"))


# ---- stored API offers ------------------------------------------------------------


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "offres").select("id", clean_text_of("description").alias("description_clean"))


def raw_payload(spark: SparkSession, root: str) -> DataFrame:
    offres = _t(spark, root, "offres")
    return offres.select("id", J.raw_payload("raw_data", OFFRES).alias("payload"))


def offer_tension(spark: SparkSession, root: str) -> DataFrame:
    return marts.offer_tension(_t(spark, root, "offres"))


def export_offres(spark: SparkSession, root: str) -> DataFrame:
    return sinks.export_parquet(_t(spark, root, "offres"), f"{run_dir(spark, 'export_offres')}/offres")


def stage_offers(spark: SparkSession, root: str) -> DataFrame:
    offres = _t(spark, root, "offres")
    offres.createOrReplaceTempView("stg_offres")
    return spark.table("stg_offres")


def preview(spark: SparkSession, root: str) -> DataFrame:
    return reports.preview(_t(spark, root, "offres"))


def shortage_share_by_rome(spark: SparkSession, root: str) -> DataFrame:
    return reports.shortage_share_by_rome(_t(spark, root, "offres"))


# ---- crawled pages ----------------------------------------------------------------


def _parts(spark: SparkSession, root: str, extra: dict | None = None) -> DataFrame:
    return pages.read_pages(_t(spark, root, "offer_pages"), extra)


def scan_pages(spark: SparkSession, root: str) -> DataFrame:
    return landing.scan_pages(_t(spark, root, "offer_pages"))


def classify_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.classify_pages(_parts(spark, root))


def select_text(spark: SparkSession, root: str, selector: str = "h1", attribute: str | None = None) -> DataFrame:
    return pages.select_text(_parts(spark, root, {"_requested": (selector, attribute)}), "_requested")


def extract_meta(spark: SparkSession, root: str, meta_name: str = "description") -> DataFrame:
    return pages.extract_meta(_parts(spark, root), meta_name)


def extract_job_posting(spark: SparkSession, root: str) -> DataFrame:
    return pages.extract_job_posting(_parts(spark, root))


def extract_offer_facts(spark: SparkSession, root: str) -> DataFrame:
    return pages.extract_offer_facts(_parts(spark, root))


def extract_salary_label(spark: SparkSession, root: str) -> DataFrame:
    return pages.extract_salary_label(_parts(spark, root))


def extract_location(spark: SparkSession, root: str) -> DataFrame:
    return pages.extract_location(_parts(spark, root))


def internal_reference(spark: SparkSession, root: str) -> DataFrame:
    return pages.internal_references(_parts(spark, root))


def posting_date(spark: SparkSession, root: str) -> DataFrame:
    return pages.posting_dates(_parts(spark, root))


def extract_web_offers(spark: SparkSession, root: str) -> DataFrame:
    return pages.extract_web_offers(_parts(spark, root))


def route_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.route_pages(_parts(spark, root))


def page_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    return pages.page_outcome_counts(pages.routed_pages(_parts(spark, root)))


def pending_inputs(spark: SparkSession, root: str, page_range: tuple[int, int] | None = None) -> DataFrame:
    crawled = _t(spark, root, "offer_pages")
    return enrich.pending_inputs(spark, crawled, page_range)


def log_web_offers(spark: SparkSession, root: str) -> DataFrame:
    log_dir = f"{run_dir(spark, 'log_web_offers')}/log"
    web_offers.log_web_offers(_t(spark, root, "offer_pages"), log_dir)
    return _appended(spark, log_dir)


def _appended(spark: SparkSession, log_dir: str) -> DataFrame:
    lines = jsonl.log_frame(spark, log_dir)
    return lines.select("batch_id", F.get_json_object("line", "$.id").cast("bigint").alias("page_id"), "line")


def ingest_web_offers(spark: SparkSession, root: str, page_range: tuple[int, int] | None = None, resume: bool = False) -> DataFrame:
    out = run_dir(spark, "ingest_web_offers")
    load = web_offers.load_web_offers(
        _t(spark, root, "offer_pages"), _t(spark, root, "web_offres"), _as_of(), out,
        log_dir=f"{out}/log", page_range=page_range, resume=resume, export_dir=f"{out}/export",
    )
    return load.table


# ---- offer log and stored web offers -----------------------------------------------


def read_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Readable lines of the offer log; the run's folder keeps the count of dropped lines per delivery."""
    out = run_dir(spark, "read_jsonl")
    lines = write_table(jsonl.parsed_lines(_t(spark, root, "web_offer_log")), f"{out}/lines")
    write_table(jsonl.dropped_lines(lines), f"{out}/dropped")
    return lines.where("readable").drop("readable", "line")


def cast_web_offers(spark: SparkSession, root: str) -> DataFrame:
    """Typed log rows; the run's folder keeps the rejected ones with the fields that failed."""
    out = run_dir(spark, "cast_web_offers")
    rows = write_table(weblog.checked_log_rows(jsonl.read_jsonl(_t(spark, root, "web_offer_log"))), f"{out}/rows")
    write_table(rows.where("reason is not null"), f"{out}/rejected")
    return rows.where("reason is null").drop("reason")


def upsert_web_offers(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "upsert_web_offers")
    load = web_offers.load_logged_offers(
        _t(spark, root, "web_offer_log"), _t(spark, root, "web_offres"), _as_of(), out,
        export_dir=f"{out}/export",
    )
    return load.table


def append_jsonl(spark: SparkSession, root: str, batch_id: int = DEFAULT_LOG_BATCH) -> DataFrame:
    web = _t(spark, root, "web_offres").drop("inserted_at")
    lines = web.select("id", weblog.offer_lines(web, F.lit(batch_id)).alias("line"))
    log_dir = f"{run_dir(spark, 'append_jsonl')}/log"
    weblog.append_lines(lines.withColumn("batch_id", F.lit(batch_id).cast("bigint")), log_dir)
    return jsonl.log_frame(spark, log_dir).select(F.get_json_object("line", "$.id").alias("id"), "line")


def export_web_offers(spark: SparkSession, root: str) -> DataFrame:
    return sinks.export_web_offers(_t(spark, root, "web_offres"), f"{run_dir(spark, 'export_web_offers')}/web_offres")


def department_from_postcode(spark: SparkSession, root: str) -> DataFrame:
    web = _t(spark, root, "web_offres")
    return web.select("id", department_from_postcode_of("lieu_travail_libelle").alias("code"))


def contract_code(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "web_offres").select("id", contract_code_of("type_contrat_libelle").alias("code"))


def is_work_study(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "web_offres").select("id", is_work_study_of("type_contrat_libelle").alias("work_study"))


def min_salary(spark: SparkSession, root: str) -> DataFrame:
    return _t(spark, root, "web_offres").select("id", min_salary_of("salaire_libelle").alias("min_salary"))


def contract_share(spark: SparkSession, root: str) -> DataFrame:
    return reports.contract_share(_t(spark, root, "web_offres"))


def experience_by_qualification(spark: SparkSession, root: str) -> DataFrame:
    return reports.experience_by_qualification(_t(spark, root, "web_offres"))


def daily_offer_counts(spark: SparkSession, root: str) -> DataFrame:
    return reports.daily_offer_counts(_t(spark, root, "web_offres"))


def salary_histogram(spark: SparkSession, root: str) -> DataFrame:
    return reports.salary_histogram(_t(spark, root, "web_offres"))


def drop_incomplete(spark: SparkSession, root: str) -> DataFrame:
    return reports.drop_incomplete(_t(spark, root, "web_offres"))


# ---- statistics ---------------------------------------------------------------------


def flatten_stat_responses(spark: SparkSession, root: str) -> DataFrame:
    return stat_ops.stat_records(_t(spark, root, "stat_responses"))


def validate_stats(spark: SparkSession, root: str) -> DataFrame:
    return stat_ops.checked_stats(stat_ops.stat_records(_t(spark, root, "stat_responses")))


def stage_stats(spark: SparkSession, root: str, backfill_keys: bool = False) -> DataFrame:
    return stat_ops.stage_stats(_t(spark, root, "raw_stat_acces_emploi"), _as_of().cast("timestamp"), backfill_keys)


def stat_request_grid(spark: SparkSession, root: str) -> DataFrame:
    codes = _t(spark, root, "stat_responses").where(F.col("rome_query").isNotNull())
    return stat_ops.stat_request_grid(codes.select(F.col("rome_query").alias("code_rome")).distinct())


def territory_type(spark: SparkSession, root: str, explicit: str | None = None) -> DataFrame:
    responses = _t(spark, root, "stat_responses")
    return responses.select("batch_id", "dept_query", territory_type_of("dept_query", explicit).alias("type_territoire"))


def ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "ingest_stats")
    load = stat_plans.load_stats(
        _t(spark, root, "stat_responses"), _t(spark, root, "raw_stat_acces_emploi"),
        _as_of().cast("timestamp"), out,
    )
    return load.table


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Run the three loads and report what each received, accepted, left out and now holds."""
    out = run_dir(spark, "load_report")
    loads = [
        api_offers.load_api_offers(_t(spark, root, "offer_responses"), _t(spark, root, "offres"), f"{out}/api"),
        web_offers.load_web_offers(
            _t(spark, root, "offer_pages"), _t(spark, root, "web_offres"), _as_of(), f"{out}/web", log_dir=f"{out}/log"
        ),
        stat_plans.load_stats(
            _t(spark, root, "stat_responses"), _t(spark, root, "raw_stat_acces_emploi"), _as_of().cast("timestamp"),
            f"{out}/stats",
        ),
    ]
    return loads[0].counts.union(loads[1].counts).union(loads[2].counts)


# ---- constraints and skills ----------------------------------------------------------


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_constraints(
        _t(spark, root, "offres"), _t(spark, root, "competences_referentiel"), _t(spark, root, "competences_extraites")
    )


def enforce_references(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_skills(_t(spark, root, "competences_extraites"), _t(spark, root, "offres"))


def cascade_skill_deletes(spark: SparkSession, root: str) -> DataFrame:
    kept = quality.cascade_skill_deletes(_t(spark, root, "competences_extraites"), _t(spark, root, "offres"))
    return write_table(kept, f"{run_dir(spark, 'cascade_skill_deletes')}/competences_extraites")


def skill_demand(spark: SparkSession, root: str) -> DataFrame:
    return reports.skill_demand(
        _t(spark, root, "competences_referentiel"), _t(spark, root, "competences_extraites"), _t(spark, root, "offres")
    )


# ---- enrichment ------------------------------------------------------------------------


def dedupe_offer_sources(spark: SparkSession, root: str) -> DataFrame:
    return enrich.dedupe_offer_sources(_t(spark, root, "offres"), _t(spark, root, "web_offres"))


def build_offer_base(spark: SparkSession, root: str) -> DataFrame:
    """Postings of both sources without duplicates, with occupation, company and industry codes."""
    base = enrich.build_offer_base(
        _t(spark, root, "annonces_api"), _t(spark, root, "annonces_web"), _t(spark, root, "registre_entreprises")
    )
    return write_table(base, f"{run_dir(spark, 'build_offer_base')}/offers")


def tension_by_occupation_territory(spark: SparkSession, root: str) -> DataFrame:
    return enrich.tension_by_occupation_territory(_t(spark, root, "offres"), _t(spark, root, "raw_stat_acces_emploi"))


def extract_skills(spark: SparkSession, root: str) -> DataFrame:
    """Skills named in the descriptions of all API offers: the stored ones and the postings kept beside them."""
    offers = [_t(spark, root, name).select("id", "description") for name in ("offres", "annonces_api")]
    return enrich.extract_skills(offers[0].union(offers[1]), _t(spark, root, "competences_referentiel"))


def missing_skills(spark: SparkSession, root: str) -> DataFrame:
    return enrich.missing_skills(_t(spark, root, "annonces_api"), _t(spark, root, "competences_referentiel"))


def detect_rome(spark: SparkSession, root: str) -> DataFrame:
    return enrich.detect_rome(_t(spark, root, "web_offres"), _t(spark, root, "offres"))



def open_offers(spark: SparkSession, root: str) -> DataFrame:
    return observatory.open_offers(_t(spark, root, "offer_responses"))


def occupation_bridges(spark: SparkSession, root: str) -> DataFrame:
    return observatory.occupation_bridges(_t(spark, root, "annonces_api"), _t(spark, root, "competences_referentiel"))


def skills_observatory(spark: SparkSession, root: str) -> DataFrame:
    tables = ("annonces_api", "annonces_web", "registre_entreprises", "competences_referentiel", "raw_stat_acces_emploi")
    return observatory.skills_observatory(*[_t(spark, root, t) for t in tables], run_dir(spark, "skills_observatory"))
