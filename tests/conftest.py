import os
import tempfile
from datetime import datetime, timezone

import duckdb
import pytest
from pyspark.sql import SparkSession

from jobmarket.session import configure

TABLES = [
    "offer_responses", "stat_responses", "offer_pages", "web_offer_log", "offres", "web_offres",
    "raw_stat_acces_emploi", "competences_referentiel", "competences_extraites",
]


def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="jobmarket-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", f"{scratch}/shared")
    session.sparkContext.setLogLevel("ERROR")
    configure(session)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return f"{data_dir()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    return f"{data_dir()}/odd"


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def normal(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def as_rows(rows) -> list[tuple]:
    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return as_rows(tuple(r) for r in df.collect())


def duck_rows(root: str, sql: str) -> list[tuple]:
    return as_rows(duck(root).execute(sql).fetchall())
