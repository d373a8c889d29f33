"""Declared constraints of the stored tables: reports and referential clean-up."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key_checks(df: DataFrame, table: str, keys: list[str], required: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a NULL in the key, keys found on several rows, and NULLs in ``required`` columns.

    The table is read and grouped once; repeated keys are combined before the shuffle.
    """
    groups = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c).isNull()).alias(f"_{c}") for c in required]
    )
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    counts = {
        "null_key": F.sum(F.when(null_key, F.col("_n"))),
        "duplicate_key": F.count_if(~null_key & (F.col("_n") > 1)),
        **{f"null_{c}": F.sum(f"_{c}") for c in required},
    }
    zero = F.lit(0).cast("bigint")
    rows = groups.agg(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.coalesce(n.cast("bigint"), zero).alias("violations"))
        for name, n in counts.items()
    ]).alias("checks"))
    return rows.select(F.lit(table).alias("table_name"), F.inline("checks"))


def check_constraints(offres: DataFrame, referentiel: DataFrame, extraites: DataFrame) -> DataFrame:
    """Seven rows: NULL and duplicate keys of the three tables, NULL skill labels."""
    return reduce(DataFrame.unionByName, [
        _key_checks(offres, "offres", ["id"]),
        _key_checks(referentiel, "competences_referentiel", ["code_competence"], ("libelle",)),
        _key_checks(extraites, "competences_extraites", ["offre_id", "code_competence"]),
    ])


def orphan_skills(extraites: DataFrame, offres: DataFrame) -> DataFrame:
    """Extracted-skill rows whose non-NULL offre_id matches no stored offer id."""
    ids = offres.select(F.col("id").alias("offre_id"))
    return extraites.where(F.col("offre_id").isNotNull()).join(ids, "offre_id", "left_anti").select(
        *extraites.columns
    )


def cascade_skill_deletes(extraites: DataFrame, offres: DataFrame) -> DataFrame:
    """Rows to keep after a cascading delete: offre_id matches a stored id, or is NULL."""
    ids = offres.select(F.col("id").alias("offre_id"))
    matched = extraites.join(ids, "offre_id", "left_semi").select(*extraites.columns)
    return matched.unionByName(extraites.where(F.col("offre_id").isNull()))
