"""Jobs that write files or run whole loads, against the tables they start from."""

import json

import duckdb

from jobmarket import jobs

from .conftest import duck, duck_rows, spark_rows


def test_log_lines_hold_the_stored_web_offers(spark, odd):
    got = {r.id: json.loads(r.line) for r in jobs.append_jsonl(spark, odd, batch_id=7).collect()}
    stored = duck(odd).execute("SELECT id, titre, nombre_postes, alternance, raw_data, date_publication FROM web_offres").fetchall()
    assert len(got) == len(stored)
    for ident, titre, posts, alternance, raw, published in stored:
        line = got[ident]
        assert (line["titre"], line["nombre_postes"], line["alternance"], line["batch_id"]) == (titre, posts, alternance, 7)
        assert line["date_publication"] == (published and published.isoformat())
        assert isinstance(line["raw_data"], dict) or raw is None or not raw.startswith("{")


def test_exported_web_offers_lack_only_the_load_stamp(spark, odd):
    exported = jobs.export_web_offers(spark, odd)
    assert spark_rows(exported) == duck_rows(odd, "SELECT * EXCLUDE (inserted_at) FROM web_offres")
    [file, *_] = exported.inputFiles()
    path = file.removeprefix("file:")
    codecs = duckdb.sql(f"SELECT DISTINCT compression FROM parquet_metadata('{path}')").fetchall()
    assert codecs == [("ZSTD",)]


def test_load_report_adds_up(spark, odd):
    got = {r.table_name: r for r in jobs.load_report(spark, odd).collect()}
    loads = {
        "offres": jobs.ingest_api_offers(spark, odd).count(),
        "web_offres": jobs.ingest_web_offers(spark, odd).count(),
        "raw_stat_acces_emploi": None,
    }
    assert set(got) == set(loads)
    elements = jobs.validate_offers(spark, odd).where("cast(sector as int) between 10 and 33").groupBy("valid").count().collect()
    by_verdict = {r.valid: r["count"] for r in elements}
    assert (got["offres"].valid, got["offres"].rejected) == (by_verdict[True], by_verdict[False])
    for name, stored in loads.items():
        assert got[name].received == got[name].valid + got[name].rejected > 0
        assert stored is None or got[name].stored == stored
