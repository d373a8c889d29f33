"""Crawled offer pages: classification, element text, linked data and the web offer.

All rules here are Column expressions over the parts read by the single
tokenising pass in :mod:`jobmarket.sources.html`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions import json as J
from jobmarket.functions.codes import contract_code, department_from_postcode, is_work_study
from jobmarket.functions.dates import posting_date
from jobmarket.functions.text import clean_text, internal_reference
from jobmarket.schemas import WEB_OFFER_FIELDS
from jobmarket.session import configure
from jobmarket.sources.html import page_parts
from jobmarket.sources.landing import scan_pages

# Body class prefix of an offer page and class of a not-found page.
OFFER_CLASS_PREFIX = "paged-"
NOT_FOUND_CLASS = "error404"
# Accepted '@type' values of a job posting.
POSTING_TYPES = ("JobPosting", "jobPosting")
# Icon classes of fact blocks, in the order they are tested.
FACT_KINDS = ("contrat", "experience", "etudes", "time")
WEB_SOURCE = "lindustrie_recrute"
# Salary text that carries no salary.
NO_SALARY = "selon profil"

# Page elements the web offer reads, by name: (selector, attribute).
OFFER_SELECTORS = {
    "title_h1": ("h1.offer-details__title", None),
    "h1": ("h1", None),
    "content": (".offer-detail_content", None),
    "where": (".offer-details__where", None),
    "company": (".offer-details__where .company", None),
    "ref": (".offer-details__metas .ref", None),
}

PAGE_KEYS = ["batch_id", "page_id"]


def read_pages(pages: DataFrame, extra_selectors: dict | None = None) -> DataFrame:
    """Scanned pages with the digest of their text and their tokenised ``parts`` (NULL without markup)."""
    configure(pages.sparkSession)
    selectors = dict(OFFER_SELECTORS)
    selectors.update(extra_selectors or {})
    scanned = scan_pages(pages).withColumn("page_digest", F.sha2("html", 256))
    return page_parts(scanned, selectors).withColumn(
        "has_html", F.col("parts").isNotNull()
    )


def selected(name: str) -> Column:
    return F.try_element_at(F.col("parts.selected"), F.lit(name))


def page_type() -> Column:
    classes = F.col("parts.body_classes")
    is_offer = F.exists(classes, lambda c: c.startswith(OFFER_CLASS_PREFIX))
    return (
        F.when(F.col("parts").isNull(), F.lit(None).cast("string"))
        .when(F.coalesce(is_offer, F.lit(False)), F.lit("offer"))
        .when(F.coalesce(F.array_contains(classes, NOT_FOUND_CLASS), F.lit(False)), F.lit("404"))
        .otherwise(F.lit("waf"))
    )


def with_posting(parts: DataFrame) -> DataFrame:
    """Add ``posting``: the first linked-data candidate typed as a job posting, as a variant."""
    docs = F.transform(F.col("parts.ld_scripts"), J.parse)
    candidates = F.transform(
        docs,
        lambda v: F.when(J.is_object(v), v).when(J.is_array(v), F.try_variant_get(v, "$[0]", "variant")),
    )
    postings = F.filter(
        candidates,
        lambda v: F.coalesce(
            J.is_object(v) & J.as_text(J.get(v, "@type")).isin(*POSTING_TYPES), F.lit(False)
        ),
    )
    return J.computed_once(parts, F.get(postings, 0).alias("posting"))


def ld_text(ld: Column, *keys: str) -> Column:
    return clean_text(J.as_text(J.get(ld, *keys)))


def fact_values() -> dict[str, Column]:
    blocks = F.transform(
        F.col("parts.facts"),
        lambda b: F.struct(
            F.coalesce(
                *[F.when(F.array_contains(b["icon_classes"], k), F.lit(k)) for k in FACT_KINDS]
            ).alias("kind"),
            clean_text(b["value"]).alias("value"),
        ),
    )
    def last_of(kind: str) -> Column:
        of_kind = F.filter(blocks, lambda b: b["kind"] == F.lit(kind))
        return F.try_element_at(of_kind, F.lit(-1))["value"]

    return {k: last_of(k) for k in FACT_KINDS}


def salary_label() -> Column:
    cleaned = F.transform(F.col("parts.salary_items"), lambda s: clean_text(s))
    usable = F.filter(cleaned, lambda s: s.isNotNull() & (F.lower(s) != NO_SALARY))
    return F.get(usable, 0)


def location(ld: Column) -> dict[str, Column]:
    addr = J.get(ld, "jobLocation", "address")
    addr = F.when(J.is_object(addr), addr)
    locality = J.as_text(J.get(addr, "addressLocality"))
    postcode = J.as_text(J.get(addr, "postalCode"))
    where = clean_text(selected("where"))
    tail = F.when(
        where.contains(" - "),
        F.substr(where, F.instr(where, " - ") + 3, F.length(where)),
    ).otherwise(where)
    from_ld = F.when(
        locality.isNotNull() & postcode.isNotNull(),
        F.concat(locality, F.lit(" ("), postcode, F.lit(")")),
    ).otherwise(locality)
    return {
        "lieu_travail_libelle": F.when(where.isNotNull(), clean_text(tail)).otherwise(clean_text(from_ld)),
        "code_departement": F.coalesce(
            department_from_postcode(where),
            F.nullif(F.substring(clean_text(postcode), 1, 2), F.lit("")),
        ),
        "region": clean_text(J.as_text(J.get(addr, "addressRegion"))),
    }


def web_offer_columns() -> list[Column]:
    """The 28 web offer fields for an offer page with its ``posting``, in stored order."""
    ld = F.col("posting")
    facts = fact_values()
    place = location(ld)
    contract_label = F.coalesce(facts["contrat"], ld_text(ld, "employmentType"))
    posted = posting_date(J.as_text(J.get(ld, "datePosted")))
    values = {
        "id": F.col("page_id").cast("string"),
        "source": F.lit(WEB_SOURCE),
        "titre": F.coalesce(
            ld_text(ld, "title"), ld_text(ld, "name"),
            clean_text(selected("title_h1")), clean_text(selected("h1")),
        ),
        "description": F.coalesce(ld_text(ld, "description"), clean_text(selected("content"))),
        "type_contrat": contract_code(contract_label),
        "type_contrat_libelle": contract_label,
        "nature_contrat": facts["time"],
        "experience_libelle": F.coalesce(facts["experience"], ld_text(ld, "experienceRequirements")),
        "qualification_libelle": F.coalesce(facts["etudes"], ld_text(ld, "educationRequirements")),
        "nom_acheteur": F.coalesce(ld_text(ld, "hiringOrganization", "name"), clean_text(selected("company"))),
        "alternance": is_work_study(contract_label),
        "accessible_th": F.lit(False),
        "salaire_libelle": salary_label(),
        "date_publication": posted,
        "date_creation": posted,
        "date_modification": posted,
        "reference_interne": F.coalesce(
            internal_reference(selected("ref")), ld_text(ld, "identifier", "name")
        ),
        "raw_data": F.coalesce(F.to_json(ld), F.lit("{}")),
        **place,
    }
    return [
        (values[name] if name in values else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in WEB_OFFER_FIELDS
    ]


# ---- queries over the parts --------------------------------------------------


def classify_pages(parts: DataFrame) -> DataFrame:
    return parts.select(*PAGE_KEYS, page_type().alias("page_type"))


def select_text(parts: DataFrame, name: str) -> DataFrame:
    """Cleaned value of the selector registered as ``name`` when the pages were read."""
    return parts.where("has_html").select(*PAGE_KEYS, clean_text(selected(name)).alias("value"))


def extract_meta(parts: DataFrame, meta_name: str = "description") -> DataFrame:
    metas = F.col("parts.metas")
    by_name = F.get(F.filter(metas, lambda m: m["name"] == meta_name), 0)
    by_property = F.get(F.filter(metas, lambda m: m["property"] == meta_name), 0)
    content = F.when(by_name.isNotNull(), by_name["content"]).otherwise(by_property["content"])
    return parts.where("has_html").select(*PAGE_KEYS, clean_text(content).alias("value"))


def extract_job_posting(parts: DataFrame) -> DataFrame:
    posting = F.coalesce(F.to_json("posting"), F.lit("{}"))
    return with_posting(parts.where("has_html")).select(*PAGE_KEYS, posting.alias("job_posting"))


def extract_offer_facts(parts: DataFrame) -> DataFrame:
    facts = fact_values()
    return parts.where("has_html").select(*PAGE_KEYS, *[facts[k].alias(k) for k in FACT_KINDS])


def extract_salary_label(parts: DataFrame) -> DataFrame:
    return parts.where("has_html").select(*PAGE_KEYS, salary_label().alias("salaire_libelle"))


def extract_location(parts: DataFrame) -> DataFrame:
    place = location(F.col("posting"))
    return with_posting(parts.where("has_html")).select(*PAGE_KEYS, *[c.alias(n) for n, c in place.items()])


def internal_references(parts: DataFrame) -> DataFrame:
    return parts.where("has_html").select(
        *PAGE_KEYS, internal_reference(selected("ref")).alias("reference_interne")
    )


def posting_dates(parts: DataFrame) -> DataFrame:
    posted = posting_date(J.as_text(J.get(F.col("posting"), "datePosted")))
    return with_posting(parts.where("has_html")).select(*PAGE_KEYS, posted.alias("posted"))


def extract_web_offers(parts: DataFrame) -> DataFrame:
    """The 28-column web offer of every row classified as an offer page."""
    return with_posting(parts.where(page_type() == "offer")).select(*PAGE_KEYS, *web_offer_columns())


def routed_pages(parts: DataFrame) -> DataFrame:
    """Every page row with its outcome and, for parsed rows, the web offer fields."""
    typed = J.computed_once(with_posting(parts), page_type().alias("page_type"))
    offer = F.when(F.col("page_type") == "offer", F.struct(*web_offer_columns()))
    with_offer = J.computed_once(typed, offer.alias("offer"))
    outcome = (
        F.when(F.col("parts").isNull(), F.lit("not_found"))
        .when(~F.col("parts.markup_ok"), F.lit("error"))
        .when(F.col("page_type") == "404", F.lit("not_found"))
        .when(F.col("page_type") == "waf", F.lit("blocked"))
        .when(F.col("offer.titre").isNull(), F.lit("not_found"))
        .otherwise(F.lit("parsed"))
    )
    return with_offer.withColumn("outcome", outcome)


def route_pages(parts: DataFrame) -> DataFrame:
    return routed_pages(parts).select(*PAGE_KEYS, "status", "outcome")


def page_outcome_counts(routed: DataFrame) -> DataFrame:
    """Per delivery: rows fetched, per outcome, and throttled (status 429 or 503)."""
    def count_of(cond: Column) -> Column:
        return F.count_if(cond).cast("bigint")

    return routed.groupBy("batch_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("fetched"),
        count_of(F.col("outcome") == "parsed").alias("parsed"),
        count_of(F.col("outcome") == "not_found").alias("not_found"),
        count_of(F.col("outcome") == "blocked").alias("blocked"),
        count_of(F.col("outcome") == "error").alias("errors"),
        count_of(F.col("status").isin(429, 503)).alias("throttled"),
    )
