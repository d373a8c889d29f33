"""Reports across offers, skills and statistics: open vacancies, bridges between occupations, missing skills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.enrich import build_offer_base, extract_skills, missing_skills, tension_by_occupation_territory
from jobmarket.functions import json as J
from jobmarket.operators.offers import PAGE_SIZE, kept_pages
from jobmarket.storage import write_table


def open_offers(responses: DataFrame) -> DataFrame:
    """When each API offer was first and last seen, and the delivery that shows it is gone.

    An offer is closed by the first later delivery whose search of its sector is
    whole and no longer has it. Searches that failed or were cut short say
    nothing. The sectors are those of the offer's last delivery.
    """
    pages = kept_pages(responses)
    last = F.max_by(F.struct("status", "terminal", "_parses"), "range_start")
    searches = pages.groupBy("batch_id", "sector").agg(
        last.alias("last"), F.count(F.lit(1)).alias("n"), F.min("range_start").alias("low"), F.max("range_start").alias("high"),
        F.count_if(F.col("range_start") % PAGE_SIZE != 0).alias("off"),
    )
    ended = F.col("last.terminal") & (
        (F.col("last.status") == 204) | (F.col("last.status").isin(200, 206) & F.col("last._parses"))
    )
    gapless = (F.col("low") == 0) & (F.col("off") == 0) & (F.col("high") == PAGE_SIZE * (F.col("n") - 1))
    later = Window.partitionBy("sector").orderBy("batch_id").rowsBetween(1, Window.unboundedFollowing)
    following = searches.select(
        "batch_id", "sector", F.min(F.when(ended & gapless, F.col("batch_id"))).over(later).alias("next_search")
    )
    offer = pages.select("batch_id", "sector", F.explode("_elements").alias("offer"))
    ident = J.get(F.col("offer"), "id")
    seen = offer.where(J.is_object(F.col("offer")) & (J.kind(ident) == "STRING")).select(
        J.as_text(ident).alias("id"), "batch_id", "sector"
    ).distinct()
    per_delivery = seen.join(following, ["batch_id", "sector"]).groupBy("id", "batch_id").agg(
        F.min("next_search").alias("next_search")
    )
    return per_delivery.groupBy("id").agg(
        F.min("batch_id").alias("first_batch_id"), F.max("batch_id").alias("last_batch_id"),
        F.max_by("next_search", "batch_id").alias("closed_batch_id"),
    ).withColumn("is_open", F.col("closed_batch_id").isNull())


def occupation_bridges(offres: DataFrame, referentiel: DataFrame) -> DataFrame:
    """For every two occupations with a skill in common, how alike they are and what to learn for the change.

    ``proximite`` compares the shares of offers that ask for each skill: the sum
    of the smaller ones over the sum of the larger. ``a_acquerir`` lists the
    skills that are missing and typical in the occupation aimed at, but not
    typical in the one left.
    """
    offers = offres.where("code_rome is not null").select(F.col("id").alias("offre_id"), "code_rome")
    found = extract_skills(offres, referentiel).select("offre_id", "code_competence").join(offers.hint("merge"), "offre_id")
    sizes = offers.groupBy("code_rome").agg(F.count(F.lit(1)).alias("size"))
    asked = found.groupBy("code_rome", "code_competence").agg(F.count(F.lit(1)).alias("n"))
    everywhere = asked.groupBy("code_competence").agg(F.sum("n").alias("n_all"))
    total = sizes.agg(F.sum("size").alias("total"))
    n, n_all, size, every = (F.col(c).cast("decimal(19,0)") for c in ("n", "n_all", "size", "total"))
    shares = asked.join(F.broadcast(sizes), "code_rome").join(everywhere.hint("merge"), "code_competence").crossJoin(F.broadcast(total)).select(
        "code_rome", "code_competence", (F.col("n") / F.col("size")).alias("share"), (n * every > n_all * size).alias("typical")
    )
    lacking = missing_skills(offres, referentiel).where("manquante").select("code_rome", "code_competence", F.lit(True).alias("lacking"))
    # At most as many entries as the dictionary has skills.
    per_rome = shares.join(lacking.hint("merge"), ["code_rome", "code_competence"], "left").groupBy("code_rome").agg(
        F.sum("share").alias("all_shares"),
        F.collect_set(F.when(F.col("typical"), F.col("code_competence"))).alias("typical"),
        F.collect_set(F.when(F.col("typical") & F.col("lacking"), F.col("code_competence"))).alias("wanted"),
    )
    a, b = (shares.select("code_competence", F.col("code_rome").alias(r), F.col("share").alias(f"s_{r}")) for r in "ab")
    common = a.join(b.hint("merge"), "code_competence").where("a < b").groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n_communes"), F.sum(F.least("s_a", "s_b")).alias("smaller")
    )
    one, two = (per_rome.select(F.col("code_rome").alias(r), F.struct("*").alias(f"of_{r}")) for r in "ab")
    pairs = common.join(one, "a").join(two, "b").withColumn(
        "proximite", F.col("smaller") / (F.col("of_a.all_shares") + F.col("of_b.all_shares") - F.col("smaller"))
    )

    def towards(start: str, goal: str) -> DataFrame:
        return pairs.select(
            F.col(start).alias("code_rome_depart"), F.col(goal).alias("code_rome_cible"), "n_communes", "proximite",
            F.array_sort(F.array_except(f"of_{goal}.wanted", f"of_{start}.typical")).alias("a_acquerir"),
        )

    return towards("a", "b").union(towards("b", "a"))


def skills_observatory(
    offres: DataFrame, web: DataFrame, register: DataFrame, referentiel: DataFrame, raw_stats: DataFrame, out_dir: str
) -> DataFrame:
    """Vacancies, tension and missing skills per occupation and department, from both offer sources.

    ``out_dir`` receives the merged offers (``base``), the skills found in them
    (``skills``) and the report (``report``), which is returned.
    """
    base = build_offer_base(offres, web, register)
    base = write_table(base.withColumn("id", F.concat_ws("|", F.coalesce("id_api", F.lit("")), "id_web")), f"{out_dir}/base")
    skills = write_table(extract_skills(base, referentiel), f"{out_dir}/skills")
    pair = ["code_rome", "code_departement"]
    coded = base.where("code_rome is not null and code_departement is not null")
    counts = coded.groupBy(*pair).agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.count_if(F.coalesce("offres_manque_candidats", F.lit(False))).alias("n_forte"),
        F.countDistinct("siren").alias("n_companies"),
    )
    lacking = missing_skills(offres, referentiel).where("manquante").select("code_rome", "code_competence")
    named = coded.select(F.col("id").alias("offre_id"), *pair).join(skills.select("offre_id", "code_competence").hint("merge"), "offre_id")
    wanted = named.join(lacking.hint("merge"), ["code_rome", "code_competence"]).groupBy(*pair).agg(
        F.array_sort(F.collect_set("code_competence")).alias("competences_manquantes")
    )
    rates = tension_by_occupation_territory(offres, raw_stats).select(*pair, F.col("access_rate").alias("taux_acces_emploi"))
    report = counts.join(rates.hint("merge"), pair, "left").join(wanted.hint("merge"), pair, "left").select(
        *pair, "n_offers", "n_forte", "n_companies", "taux_acces_emploi",
        (F.col("n_offers") * F.col("taux_acces_emploi") / 100).alias("tension_index"),
        F.coalesce("competences_manquantes", F.array().cast("array<string>")).alias("competences_manquantes"),
    )
    return write_table(report, f"{out_dir}/report")
