"""Session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession


# Rows sent to Python at once. A worker holds two such batches, whatever the size of their pages.
BATCH_BYTES = 4 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings every job assumes.

    JSON objects with a repeated key keep the last value (as common JSON readers
    do) instead of failing to parse, and times are shown in UTC. Rows go to Python
    in batches of a few megabytes, or one row, instead of up to 10,000 rows.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark


def build_session(master: str | None = None, app_name: str = "jobmarket") -> SparkSession:
    """A session for command-line runs; clusters pass their own settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    return configure(builder.getOrCreate())
