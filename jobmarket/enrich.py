"""Crawl progress and enrichment jobs: pending pages, merged sources, tension, skills, occupations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions.text import clean_text
from jobmarket.operators.pages import read_pages, routed_pages
from jobmarket.operators.stats import stage_stats

# Words ignored when matching text: French articles, prepositions and the
# gender marks of job titles.
STOPWORDS = (
    "a", "à", "au", "aux", "d", "de", "des", "du", "en", "et", "f", "h", "l", "la", "le", "les",
    "ou", "par", "pour", "sur", "un", "une", "avec", "dans",
)
SKILL_METHOD = "phrase"
# Accented letters of French texts and the letters they are compared as.
ACCENTS = ("àâäéèêëîïôöùûüÿç", "aaaeeeeiioouuuyc")


def all_words(text: Column) -> Column:
    """Lower-cased words of letters and digits, accents taken off."""
    plain = F.translate(F.lower(clean_text(text)), *ACCENTS)
    return F.filter(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def words(text: Column) -> Column:
    """The words of a text without stopwords."""
    return F.filter(all_words(text), lambda w: ~w.isin(*{w.translate(str.maketrans(*ACCENTS)) for w in STOPWORDS}))


# ---- crawl progress -----------------------------------------------------------------


def pending_inputs(spark: SparkSession, crawled: DataFrame, page_range: tuple[int, int] | None = None) -> DataFrame:
    """Page ids of the inclusive range that are not done yet.

    A page id is done once some row of it was parsed, answered 404 or 410, or
    was a not-found page. Done ids stay done whatever their place in the range.
    """
    if page_range is None:
        lo, hi = crawled.agg(F.min("page_id"), F.max("page_id")).first()
        if lo is None:
            return spark.createDataFrame([], "page_id bigint")
    else:
        lo, hi = page_range
    routed = routed_pages(read_pages(crawled.where(F.col("page_id").between(lo, hi))))
    done = routed.where(
        (F.col("outcome") == "parsed") | F.col("status").isin(404, 410) | (F.col("page_type") == "404")
    ).select("page_id").distinct()
    ids = spark.range(lo, hi + 1).select(F.col("id").alias("page_id"))
    return ids.join(done, "page_id", "left_anti")


# ---- merged offer sources -----------------------------------------------------------


# A vacancy shows up on the web at most this many days after the API carried it.
MAX_DAYS_LATER = 7
# Legal forms that may end a company name.
LEGAL_FORMS = ("sa", "sas", "sarl")
# Columns that only web offers have.
WEB_ONLY = ("qualification_libelle", "lieu_travail_libelle", "region", "alternance", "salaire_libelle", "reference_interne")


def joined_words(parts: Column) -> Column:
    """Words as one text to compare by; NULL without words."""
    return F.nullif(F.array_join(parts, " "), F.lit(""))


def match_key(titre: Column, employer: Column, dept: Column) -> Column:
    """Words of title and employer, and the department; NULL when any is unknown.

    Web offers name overseas departments by two digits, so only those are compared.
    """
    parts = [joined_words(words(titre)), joined_words(all_words(employer)), F.substring(clean_text(dept), 1, 2)]
    return F.when(
        parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull(),
        F.concat_ws("|", *parts),
    )


def dedupe_offer_sources(offres: DataFrame, web: DataFrame) -> DataFrame:
    """API and web offers in one table, a vacancy that both sources carry only once.

    A web offer is the vacancy of an API offer with the same title, employer and
    department that was published on the same day or up to a week before; of
    several the latest one, then the smallest id. The row keeps both ids and the
    API offer's values, completed from the web. A vacancy posted several times
    on the web keeps the first web id. API offers never collapse with each
    other, nor do web offers that no API offer matches.
    """
    key = match_key(F.col("titre"), F.col("nom_acheteur"), F.col("code_departement")).alias("_key")
    site = web.select("*", key)
    # One row per key and day, met by equality on one of the eight days before.
    days = offres.select("id", "date_publication", key).where(F.col("_key").isNotNull()).groupBy(
        "_key", F.col("date_publication").alias("_day")
    ).agg(F.min("id").alias("id_api"))
    back = F.explode(F.transform(F.sequence(F.lit(0), F.lit(MAX_DAYS_LATER)), lambda n: F.date_sub("date_publication", n)))
    found = site.select(F.col("id").alias("id_web"), "_key", back.alias("_day")).join(days.hint("merge"), ["_key", "_day"]).groupBy(
        "id_web"
    ).agg(F.max_by("id_api", "_day").alias("id_api"))
    first = found.groupBy("id_api").agg(F.min("id_web").alias("id_web"))

    shared = [c for c in offres.columns if c != "id" and c in web.columns]
    types = {f.name: f.dataType for f in offres.schema.fields}
    extra = [c for c in WEB_ONLY if c in web.columns]
    partner = web.join(first.hint("merge"), web["id"] == first["id_web"]).select(
        "id_api", "id_web", F.struct(*shared, *extra).alias("_web")
    )
    order = [c for c in offres.columns if c != "id"]
    api = offres.withColumnRenamed("id", "id_api").join(partner.hint("merge"), "id_api", "left").select(
        "id_api", "id_web",
        *[F.coalesce(F.col(c), F.col(f"_web.{c}").cast(types[c])).alias(c) if c in shared else F.col(c) for c in order],
        *[F.col(f"_web.{c}").alias(c) for c in extra],
    )
    alone = web.join(found.select(F.col("id_web").alias("id")).hint("merge"), "id", "left_anti").select(
        F.lit(None).cast("string").alias("id_api"), F.col("id").alias("id_web"),
        *[(F.col(c) if c in shared else F.lit(None)).cast(types[c]).alias(c) for c in order], *extra,
    )
    return api.unionByName(alone)


def company_name(name: Column) -> Column:
    """The words of a company name without a legal form at the end, unless that is all of it."""
    w = all_words(name)
    formal = (F.size(w) > 1) & F.element_at(w, -1).isin(*LEGAL_FORMS)
    return F.when(F.size(w) > 0, joined_words(F.when(formal, F.slice(w, F.lit(1), F.size(w) - 1)).otherwise(w)))


def add_companies(offers: DataFrame, register: DataFrame) -> DataFrame:
    """Add ``siren`` from the company register and complete ``code_naf`` from it.

    A name that one company bears gives it. Where several bear it, the only one
    in the offer's department counts; otherwise no company is named.
    """
    companies = register.select(
        company_name(F.col("denomination")).alias("_name"), F.col("code_departement").alias("_dept"),
        F.struct("siren", F.col("code_naf").alias("naf")).alias("company"),
    ).where(F.col("_name").isNotNull())

    def only(*keys: str, out: str) -> DataFrame:
        groups = companies.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.any_value("company").alias(out))
        return groups.where(F.col("_n") == 1).drop("_n").hint("merge")

    named = offers.withColumn("_name", company_name(F.col("nom_acheteur"))).withColumn("_dept", F.col("code_departement"))
    found = named.join(only("_name", out="_alone"), "_name", "left").join(
        only("_name", "_dept", out="_local"), ["_name", "_dept"], "left"
    ).withColumn("_company", F.coalesce("_alone", "_local"))
    return found.withColumn("code_naf", F.coalesce("code_naf", "_company.naf")).select(
        *offers.columns, F.col("_company.siren").alias("siren")
    )


def build_offer_base(offres: DataFrame, web: DataFrame, register: DataFrame) -> DataFrame:
    """Both sources merged, with occupations detected for web offers and companies from the register."""
    merged = dedupe_offer_sources(offres, web)
    detected = detect_rome(web, offres).select(F.col("id").alias("_id"), "code_rome_detected")
    # API offers without a web id find nothing, but by their own id they spread over all tasks.
    own = (F.coalesce("id_web", "id_api") == F.col("_id")) & F.col("id_web").isNotNull()
    coded = merged.join(detected.hint("merge"), own, "left").withColumn("code_rome", F.coalesce("code_rome", "code_rome_detected"))
    return add_companies(coded.select(*merged.columns), register)


# ---- tension per occupation and territory ---------------------------------------------


def tension_by_occupation_territory(offres: DataFrame, raw_stats: DataFrame) -> DataFrame:
    """Per occupation and department: offer volume, access rate and a tension score.

    ``tension_score`` is offers per hundred job seekers, weighted by the share of
    job seekers who do not find work (100 minus the access rate). It is NULL
    where one of the two sources is missing. Of the statistics of an occupation
    and department one record counts: newest year, longest duration, then the
    greatest exit type and figures, however often it was delivered.
    """
    flagged = F.coalesce(F.col("offres_manque_candidats"), F.lit(False))
    volume = offres.where(F.col("code_rome").isNotNull() & F.col("code_departement").isNotNull()).groupBy(
        "code_rome", "code_departement"
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_offers"),
        F.count_if(flagged).cast("bigint").alias("n_shortage"),
    )
    staged = stage_stats(raw_stats, F.lit(None).cast("timestamp"))
    record = F.max(F.struct("annee", "duree_acces_emploi_mois", "type_sortie", "taux_acces_emploi", "nb_demandeurs"))
    access = staged.groupBy("code_rome", "code_departement").agg(record.alias("_r")).select(
        "code_rome", "code_departement", F.col("_r.taux_acces_emploi").alias("access_rate"),
        F.col("_r.nb_demandeurs").cast("bigint").alias("n_job_seekers"),
    )
    joined = volume.join(access, ["code_rome", "code_departement"], "full")
    pressure = F.col("n_offers") * 100.0 / F.col("n_job_seekers")
    score = F.when(F.col("n_job_seekers") > 0, pressure * (100.0 - F.col("access_rate")) / 100.0)
    return joined.select(
        "code_rome", "code_departement",
        F.coalesce("n_offers", F.lit(0)).cast("bigint").alias("n_offers"),
        F.coalesce("n_shortage", F.lit(0)).cast("bigint").alias("n_shortage"),
        F.round("access_rate", 4).alias("access_rate"),
        "n_job_seekers",
        F.round(score, 6).alias("tension_score"),
    )


# ---- skills found in descriptions ---------------------------------------------------


def extract_skills(offres: DataFrame, referentiel: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Dictionary skills that offer descriptions name, word for word.

    All words of the label have to stand next to each other, the verb included;
    case, accents and spacing do not matter. A text becomes its stretches of as
    many words as some label has, and those meet the labels by equality, so the
    work grows with the text. Every task gets the dictionary, never the texts. A
    whole label found is certain: its score is 1.
    """
    labels = referentiel.select("code_competence", all_words(F.col("libelle")).alias("w")).where(F.size("w") > 0)
    # A handful of numbers: labels have few words.
    lengths = sorted(n for (n,) in labels.select(F.size("w")).distinct().collect())
    labels = labels.select("code_competence", F.array_join("w", " ").alias("stretch"))

    def stretches(n: int) -> Column:
        if n == 1:
            return F.col("w")
        return F.transform("w", lambda _, i: F.array_join(F.slice("w", i + 1, n), " "))

    every = F.flatten(F.array(*[stretches(n) for n in lengths])) if lengths else F.array().cast("array<string>")
    texts = offres.select(F.col("id").alias("offre_id"), all_words(F.col("description")).alias("w"))
    stamp = F.lit(as_of or datetime(2027, 1, 1)).cast("timestamp")
    return texts.select("offre_id", F.explode(every).alias("stretch")).join(F.broadcast(labels), "stretch").select(
        "offre_id", "code_competence", F.lit(1).cast("float").alias("score_confiance"),
        F.lit(SKILL_METHOD).alias("methode_extraction"), stamp.alias("date_extraction"),
    ).distinct()


def missing_skills(offres: DataFrame, referentiel: DataFrame) -> DataFrame:
    """Skills asked for more often in an occupation's hard-to-fill offers than in all its offers."""
    offers = offres.where("code_rome is not null").select(
        F.col("id").alias("offre_id"), "code_rome", F.coalesce("offres_manque_candidats", F.lit(False)).alias("hard")
    )
    total = offers.groupBy("code_rome").agg(F.count(F.lit(1)).alias("_n"), F.count_if("hard").alias("_hard"))
    found = extract_skills(offres, referentiel).select("offre_id", "code_competence").join(offers.hint("merge"), "offre_id")
    per_skill = found.groupBy("code_rome", "code_competence").agg(
        F.count(F.lit(1)).alias("n_offers"), F.count_if("hard").alias("n_forte")
    )
    exact = [F.col(c).cast("decimal(19,0)") for c in ("n_forte", "_n", "_hard", "n_offers")]
    named = per_skill.join(referentiel.select("code_competence", "libelle").hint("merge"), "code_competence")
    # One row per occupation, however many offers there are.
    return named.join(F.broadcast(total), "code_rome").select(
        "code_rome", "code_competence", "libelle", "n_offers", "n_forte",
        (F.col("n_forte") / F.col("n_offers")).alias("part_forte"), (F.col("_hard") / F.col("_n")).alias("part_metier"),
        (exact[0] * exact[1] > exact[2] * exact[3]).alias("manquante"),
    )


# ---- occupation of web offers -----------------------------------------------------------


def offer_words(offers: DataFrame, *keep: str) -> DataFrame:
    """The distinct words of each offer's title and description."""
    text = F.concat_ws(" ", "titre", "description")
    return offers.select(*keep, F.explode(F.array_distinct(words(text))).alias("word"))


def keyword_votes(labelled: DataFrame) -> DataFrame:
    """How strongly each word of labelled offers speaks for each occupation.

    The weight is the share of the word's offers that carry the occupation,
    times how specific the word is (inverse frequency over occupations).
    """
    known = labelled.where("code_rome is not null")
    per = offer_words(known, "code_rome").groupBy("word", "code_rome").agg(F.count(F.lit(1)).alias("n"))
    per_word = per.groupBy("word").agg(F.sum("n").alias("n_word"), F.count(F.lit(1)).alias("n_romes"))
    every = known.agg(F.countDistinct("code_rome").alias("_every"))
    weight = F.col("n") / F.col("n_word") * F.log((F.col("_every") + 1) / F.col("n_romes"))
    return per.join(per_word.hint("merge"), "word").crossJoin(F.broadcast(every)).select("word", "code_rome", weight.alias("weight"))


def assign_rome(offers: DataFrame, votes: DataFrame, id_col: str = "id") -> DataFrame:
    """Occupation with the greatest summed weight per offer (ties: smallest code)."""
    scored = offer_words(offers, id_col).join(votes.hint("merge"), "word").groupBy(id_col, "code_rome").agg(
        F.round(F.sum("weight"), 9).alias("score")
    )
    best = scored.groupBy(id_col).agg(
        F.min_by("code_rome", F.struct(-F.col("score"), "code_rome")).alias("code_rome"), F.max("score").alias("score")
    )
    return offers.select(id_col).distinct().join(best.hint("merge"), id_col, "left")


def detect_rome(web: DataFrame, offres: DataFrame) -> DataFrame:
    """An occupation code for each web offer from its title and description, learnt from API offers."""
    found = assign_rome(web, keyword_votes(offres))
    return found.select("id", F.col("code_rome").alias("code_rome_detected"), F.round("score", 6).alias("score"))
