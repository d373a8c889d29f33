"""Typing of logged web offers, log lines, and replacement of stored web offers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.functions import json as J
from jobmarket.operators.upsert import latest_per_key, replace_by_key
from jobmarket.schemas import WEB_OFFER_FIELDS, WEB_OFFRES, names
from jobmarket.sources.jsonl import parsed_lines

FLAG_TRUE = ("true", "t", "1")
FLAG_FALSE = ("false", "f", "0")
INT_TEXT = r"^[+-]?[0-9]+\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _flag(c: Column) -> Column:
    low = F.lower(c)
    return F.when(low.isin(*FLAG_TRUE), F.lit(True)).when(low.isin(*FLAG_FALSE), F.lit(False))


def checked_log_rows(rows: DataFrame) -> DataFrame:
    """Log rows with typed fields and a ``reason`` naming the fields that fail their cast."""
    count = F.when(F.col("nombre_postes").rlike(INT_TEXT), F.col("nombre_postes").try_cast("int"))
    fails = [
        F.when(F.col("nombre_postes").isNotNull() & count.isNull(), F.lit("nombre_postes")),
        F.when(F.col("alternance").isNotNull() & _flag(F.col("alternance")).isNull(), F.lit("alternance")),
        F.when(F.col("accessible_th").isNotNull() & _flag(F.col("accessible_th")).isNull(), F.lit("accessible_th")),
    ]
    typed = {
        "nombre_postes": count,
        "alternance": _flag(F.col("alternance")),
        "accessible_th": _flag(F.col("accessible_th")),
    }
    for d in ("date_publication", "date_creation", "date_modification"):
        typed[d] = F.when(F.col(d).rlike(DATE_TEXT), F.col(d).try_cast("date"))
    extra = [c for c in rows.columns if c not in set(names(WEB_OFFER_FIELDS)) | {"batch_id"}]
    cols = [
        (typed[n] if n in typed else F.col(n)).cast(t).alias(n) for n, t in WEB_OFFER_FIELDS
    ]
    reason = F.nullif(F.concat_ws(", ", F.array_compact(F.array(*fails))), F.lit(""))
    return rows.select("batch_id", *cols, *extra, reason.alias("reason"))


def cast_web_offers(rows: DataFrame) -> DataFrame:
    """Accepted log rows with typed count, flags and dates."""
    return checked_log_rows(rows).where(F.col("reason").isNull()).drop("reason")


def offer_lines(offers: DataFrame, batch_id: Column) -> Column:
    """One JSON object per web offer: the 28 fields and batch_id, NULLs kept, raw_data nested."""
    parts = []
    for name, dtype in WEB_OFFER_FIELDS:
        c = F.col(name)
        if dtype == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        elif name == "raw_data":
            c = F.coalesce(J.parse(c), c.cast("variant"))
        parts.append((name, c))
    parts.append(("batch_id", batch_id.cast("bigint")))
    return J.json_object(parts)


def append_lines(lines: DataFrame, folder: str) -> None:
    """Append (batch_id, line) rows to a JSON-lines log folder; earlier files stay."""
    lines.select("batch_id", "line").write.mode("append").partitionBy("batch_id").text(folder)


def checked_lines(log: DataFrame) -> DataFrame:
    """Every log line, typed, with a ``reason`` when it cannot be loaded.

    The reason is ``unreadable``, the fields that fail their cast, or ``id``
    where the table's key is missing.
    """
    checked = checked_log_rows(parsed_lines(log))
    reason = F.when(~F.col("readable"), F.lit("unreadable")).otherwise(
        F.coalesce("reason", F.when(F.col("id").isNull(), F.lit("id")))
    )
    return checked.withColumn("reason", reason).drop("readable")


def upsert_web_offers(stored: DataFrame, checked: DataFrame, as_of: Column) -> DataFrame:
    """Replace stored web offers by id with the winning line of each id of :func:`checked_lines`.

    The line with the highest ``batch_id`` wins, ties to the greatest line text.
    """
    accepted = checked.where(F.col("reason").isNull()).drop("reason")
    winners = latest_per_key(accepted, "id", ["batch_id", "line"])
    batch = winners.select(*names(WEB_OFFER_FIELDS), as_of.cast("timestamp_ntz").alias("inserted_at"))
    return replace_by_key(stored.select(*names(WEB_OFFRES)), batch, "id")
