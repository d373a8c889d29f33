"""Exports and the external relational sink."""

from __future__ import annotations

from pyspark.sql import DataFrame

from jobmarket.storage import write_table


def export_parquet(df: DataFrame, folder: str, compression: str | None = None) -> DataFrame:
    """Overwrite ``folder`` with the whole table and return it read back."""
    return write_table(df, folder, compression)


def export_web_offers(web: DataFrame, folder: str) -> DataFrame:
    """zstd Parquet of the stored web offers without the load stamp."""
    return write_table(web.drop("inserted_at"), folder, "zstd")


def upsert_external(
    df: DataFrame,
    url: str,
    table: str,
    key: str = "id",
    properties: dict | None = None,
    batch_size: int = 200,
) -> int:
    """Upsert rows into an external relational table by key, in JDBC batches.

    Rows are first written to a staging table (``<table>_staging``) with JDBC
    batches of ``batch_size``; one database-side MERGE then replaces matching
    keys and inserts the rest. A failure raises instead of skipping a batch.
    Returns the number of rows sent.
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    (
        df.write.mode("overwrite")
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, staging, properties=props)
    )
    cols = df.columns
    set_list = ", ".join(f"{c} = s.{c}" for c in cols if c != key)
    col_list = ", ".join(cols)
    val_list = ", ".join(f"s.{c}" for c in cols)
    merge = (
        f"MERGE INTO {table} t USING {staging} s ON t.{key} = s.{key} "
        f"WHEN MATCHED THEN UPDATE SET {set_list} "
        f"WHEN NOT MATCHED THEN INSERT ({col_list}) VALUES ({val_list})"
    )
    jvm = df.sparkSession.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url, _java_props(jvm, props))
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(merge)
        stmt.close()
    finally:
        conn.close()
    return df.count()


def _java_props(jvm, props: dict):
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    return jprops
