"""The JSON-lines web offer log: tolerant reading with a fixed field list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions import json as J
from jobmarket.functions.text import strip_space
from jobmarket.schemas import WEB_OFFER_FIELDS, names
from jobmarket.session import configure

LOG_FIELDS = names(WEB_OFFER_FIELDS)


def parsed_lines(log: DataFrame) -> DataFrame:
    """Every line with the 28 fields as text and whether it is ``readable``.

    A line is readable when, without surrounding whitespace, it is exactly one
    JSON object. Strings give their text, other values their JSON text. The
    fields of an unreadable line are NULL.
    """
    configure(log.sparkSession)
    lines = log.select("batch_id", "line")
    docs = J.computed_once(lines, J.keys_of(J.parse(strip_space(F.col("line"))), LOG_FIELDS).alias("_doc"))
    fields = [J.as_text_or_json(F.col(f"_doc.{f}")).alias(f) for f in LOG_FIELDS]
    return J.computed_once(docs, *fields, F.col("_doc").isNotNull().alias("readable")).drop("_doc")


def read_log_lines(log: DataFrame) -> DataFrame:
    """Readable lines with the 28 fields as text, keeping the source ``line``."""
    return parsed_lines(log).where("readable").select("batch_id", *LOG_FIELDS, "line")


def read_jsonl(log: DataFrame) -> DataFrame:
    """Readable log lines as rows of the 28 fields (all text), repeats kept."""
    return read_log_lines(log).drop("line")


def dropped_lines(parsed: DataFrame) -> DataFrame:
    """Count of unreadable lines per batch_id, from the lines of :func:`parsed_lines`."""
    return parsed.groupBy("batch_id").agg(F.count_if(~F.col("readable")).cast("bigint").alias("dropped"))


def log_frame(spark: SparkSession, folder: str) -> DataFrame:
    """A log folder written by :func:`jobmarket.operators.weblog.append_lines` as (batch_id, line)."""
    return spark.read.text(folder).select(
        F.col("batch_id").cast("bigint").alias("batch_id"), F.col("value").alias("line")
    )
