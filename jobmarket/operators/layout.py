"""Table layouts: migration of older tables and defaults for partial rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.functions.json import row_json
from jobmarket.schemas import OFFRES, ddl, struct_type

# Defaults for offer columns a caller left out: text is empty, except the source.
OFFER_TEXT_DEFAULT = ""
OFFER_SOURCE_DEFAULT = "france_travail"


def conform(df: DataFrame | None, layout: list[tuple[str, str]], spark: SparkSession | None = None) -> DataFrame:
    """Rows of ``df`` in ``layout`` order and types, missing columns NULL, extras kept after.

    With no table, an empty table of the layout. Applying it twice changes nothing.
    """
    if df is None:
        if spark is None:
            raise ValueError("a session is needed to create an empty table")
        return spark.createDataFrame([], struct_type(layout))
    present = set(df.columns)
    cols = [
        (F.col(n).cast(t) if n in present else F.lit(None).cast(t)).alias(n)
        for n, t in layout
    ]
    names = {n for n, _ in layout}
    extras = [F.col(c) for c in df.columns if c not in names]
    return df.select(*cols, *extras)


def evolve_table(spark: SparkSession, path: str, layout: list[tuple[str, str]] = OFFRES) -> DataFrame:
    """Create the table at ``path`` when missing, else read it in the current layout.

    Columns the files lack are read as NULL through the read schema, so existing
    files are never rewritten. Columns beyond the layout are kept after it.
    """
    try:
        found = spark.read.parquet(path)
    except Exception as exc:  # a missing folder is the only expected failure
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        empty = spark.createDataFrame([], struct_type(layout))
        empty.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)
    names = {n for n, _ in layout}
    extras = [f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema if f.name not in names]
    schema = ", ".join([ddl(layout)] + extras)
    return spark.read.schema(schema).parquet(path)


def apply_offer_defaults(df: DataFrame, layout: list[tuple[str, str]] = OFFRES) -> DataFrame:
    """All offer columns in table order; absent columns get the load's defaults.

    Present columns keep their values, NULLs included. An absent ``raw_data``
    becomes the row's present columns as a JSON object.
    """
    present = set(df.columns)
    types = dict(layout)
    payload = row_json([(n, t) for n, t in layout if n in present and n != "raw_data"])
    out = []
    for name, dtype in layout:
        if name in present:
            out.append(F.col(name).cast(dtype).alias(name))
        elif name == "raw_data":
            out.append(payload.alias(name))
        elif name == "source":
            out.append(F.lit(OFFER_SOURCE_DEFAULT).alias(name))
        elif dtype == "string":
            out.append(F.lit(OFFER_TEXT_DEFAULT).alias(name))
        elif dtype == "boolean":
            out.append(F.lit(False).alias(name))
        else:
            out.append(F.lit(None).cast(types[name]).alias(name))
    return df.select(*out)
