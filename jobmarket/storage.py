"""Where jobs write: new table versions, logs and exports under a shared folder.

Loads never overwrite a table they read. Each run writes into a fresh folder
under the shared folder the session names in ``spark.checkpoint.dir``; that
written table also cuts the lineage, so a lost executor only recomputes work
since the last write.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output, from the session's checkpoint setting."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return value.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the job called ``name``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/jobmarket/{name}/{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a folder of its own and return the table read back."""
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table in a folder, or None when the folder does not exist yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return None


def write_counts(name: str, received: DataFrame, valid: Column, table: DataFrame, path: str) -> DataFrame:
    """Write and return the one-row report of a load: rows received, valid, rejected and stored."""
    counts = received.agg(F.count(F.lit(1)).alias("received"), F.count_if(valid).alias("valid"))
    return write_table(counts.select(
        F.lit(name).alias("table_name"), "received", "valid",
        (F.col("received") - F.col("valid")).alias("rejected"), F.lit(table.count()).cast("bigint").alias("stored"),
    ), path)
