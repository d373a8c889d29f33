"""Per-offer marts over the stored offer table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmarket.functions import json as J
from jobmarket.session import configure

# Hiring-tension index and segment for shortage-flagged offers and for all others.
TENSION_HIGH = (100, "forte")
TENSION_LOW = (30, "moderee")


def offer_tension(offres: DataFrame) -> DataFrame:
    """Per stored offer: sector fields from its source record and a tension index."""
    configure(offres.sparkSession)
    raw = J.parse(F.col("raw_data"))
    flagged = F.coalesce(F.col("offres_manque_candidats"), F.lit(False))
    return offres.select(
        "id", "titre", "code_rome", "code_naf",
        J.as_text(J.get(raw, "secteurActivite")).alias("secteur_activite"),
        J.as_text(J.get(raw, "secteurActiviteLibelle")).alias("secteur_libelle"),
        "offres_manque_candidats",
        F.col("date_creation").alias("date_parution"),
        F.when(flagged, F.lit(TENSION_HIGH[0])).otherwise(F.lit(TENSION_LOW[0])).alias("tension_index"),
        F.when(flagged, F.lit(TENSION_HIGH[1])).otherwise(F.lit(TENSION_LOW[1])).alias("tension_segment"),
    )
