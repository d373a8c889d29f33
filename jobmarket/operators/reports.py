"""Reports over the stored tables, computed over whole tables.

Grand totals and bin ranges are single-row aggregates joined back on a
constant key with a broadcast hint: that side is exactly one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.functions.text import min_salary
from jobmarket.operators.marts import TENSION_HIGH, offer_tension

HISTOGRAM_BINS = 10


def _with_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a single-row frame to every row of ``df``."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one"
    ).drop("_one")


def contract_share(web: DataFrame) -> DataFrame:
    """Rows and share of all rows per contract label (NULL is a label)."""
    counts = web.groupBy("type_contrat_libelle").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    total = web.agg(F.count(F.lit(1)).cast("bigint").alias("_total"))
    pct = F.round(
        F.col("n").cast("decimal(38,0)") * F.lit(100) / F.col("_total").cast("decimal(38,0)"), 2
    ).cast("double")
    return _with_one_row(counts, total).select("type_contrat_libelle", "n", pct.alias("pct"))


def experience_by_qualification(web: DataFrame) -> DataFrame:
    both = web.na.drop(subset=["qualification_libelle", "experience_libelle"])
    return both.groupBy("qualification_libelle", "experience_libelle").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )


def daily_offer_counts(web: DataFrame) -> DataFrame:
    return (
        web.where(F.col("date_publication").isNotNull())
        .groupBy("date_publication")
        .agg(F.count(F.lit(1)).cast("bigint").alias("nb_offres"))
        .orderBy("date_publication")
    )


def salary_histogram(web: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Rows per equal-width bin of minimum salary and contract label."""
    values = web.select("type_contrat_libelle", min_salary("salaire_libelle").alias("v")).where(
        F.col("v").isNotNull()
    )
    bounds = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    v, lo, hi = (f"cast({c} as decimal(20,0))" for c in ("v", "lo", "hi"))
    raw_bin = F.expr(f"(({v} - {lo}) * {int(bins)}) div nullif({hi} - {lo}, 0)") + 1
    bin_no = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.least(raw_bin, F.lit(bins)))
    width = (F.col("hi").cast("double") - F.col("lo").cast("double")) / bins
    binned = _with_one_row(values, bounds).select(
        "type_contrat_libelle", bin_no.cast("int").alias("bin"), "lo", width.alias("width")
    )
    counted = binned.groupBy("bin", "type_contrat_libelle", "lo", "width").agg(
        F.count(F.lit(1)).cast("bigint").alias("n")
    )
    low = F.col("lo").cast("double") + (F.col("bin") - 1) * F.col("width")
    return counted.select(
        "bin", low.alias("bin_low"), (low + F.col("width")).alias("bin_high"),
        "type_contrat_libelle", "n",
    )


def preview(offres: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest id, so the same table always shows the same rows."""
    return offres.orderBy("id").limit(n)


def drop_incomplete(df: DataFrame, columns: list[str] | tuple[str, ...] = ("qualification_libelle", "experience_libelle")) -> DataFrame:
    if not columns:
        return df
    return df.na.drop(how="any", subset=list(columns))


def shortage_share_by_rome(offres: DataFrame) -> DataFrame:
    tension = offer_tension(offres)
    forte = F.col("tension_segment") == TENSION_HIGH[1]
    return tension.groupBy("code_rome").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_offers"),
        F.count_if(forte).cast("bigint").alias("n_forte"),
    ).select("code_rome", "n_offers", "n_forte", (F.col("n_forte") / F.col("n_offers")).alias("share_forte"))


def skill_demand(referentiel: DataFrame, extraites: DataFrame, offres: DataFrame) -> DataFrame:
    """Per dictionary skill: distinct existing offers it was found in, and matching rows."""
    ids = offres.select(F.col("id").alias("offre_id"))
    found = extraites.join(ids, "offre_id", "left_semi")
    per_skill = found.groupBy("code_competence").agg(
        F.countDistinct("offre_id").cast("bigint").alias("n_offers"),
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
    )
    return referentiel.join(per_skill, "code_competence", "left").select(
        "code_competence", "libelle", "categorie",
        F.coalesce("n_offers", F.lit(0)).cast("bigint").alias("n_offers"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
    )

