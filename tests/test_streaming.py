"""Incremental loads over deliveries landed in groups equal the batch load of everything."""

import json
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from jobmarket.operators.stats import checked_stats, replace_requests, stat_records
from jobmarket.plans.api_offers import offer_history, upsert_offers
from jobmarket.operators.offers import checked_offers, filter_manufacturing, offer_elements
from jobmarket.schemas import OFFER_RESPONSES, ddl
from jobmarket.plans.web_offers import load_web_offers
from jobmarket.streaming import loads
from jobmarket.streaming.buckets import BucketedTable


def land_and_stream(spark, rows, run, groups=2):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    batches = sorted(r[0] for r in rows.select("batch_id").distinct().collect())
    size = max(1, -(-len(batches) // groups))
    result = None
    for start in range(0, len(batches), size):
        part = rows.where(F.col("batch_id").isin(batches[start:start + size]))
        part.write.mode("append").partitionBy("batch_id").parquet(f"{base}/landing")
        result = run(f"{base}/landing", f"{base}/state")
    return result


def as_set(df, json_cols=()):
    out = []
    for r in df.collect():
        d = r.asDict()
        for c in json_cols:
            if d[c] is not None:
                d[c] = json.dumps(json.loads(d[c]), sort_keys=True)
        out.append(tuple(sorted(d.items(), key=lambda kv: kv[0])))
    return sorted(out, key=repr)


def test_api_offer_stream_equals_batch(spark, sf001):
    responses = spark.read.parquet(f"{sf001}/offer_responses.parquet")
    stored = spark.read.parquet(f"{sf001}/offres.parquet")
    streamed = land_and_stream(
        spark, responses, lambda landing, state: loads.stream_api_offers(spark, landing, stored, state), groups=2
    )
    valid = checked_offers(offer_elements(filter_manufacturing(responses))).where("valid")
    batch = upsert_offers(stored, valid)
    assert as_set(streamed, ["raw_data"]) == as_set(batch, ["raw_data"])


def test_stat_stream_equals_batch(spark, sf001):
    responses = spark.read.parquet(f"{sf001}/stat_responses.parquet")
    stored = spark.read.parquet(f"{sf001}/raw_stat_acces_emploi.parquet")
    streamed = land_and_stream(
        spark, responses, lambda landing, state: loads.stream_stat_responses(spark, landing, stored, state), groups=3
    )
    batch = replace_requests(stored, checked_stats(stat_records(responses)).where("valid"))
    assert as_set(streamed) == as_set(batch)


def test_result_does_not_depend_on_the_trigger_size(spark):
    # Made-up deliveries: the second page comes after the end of its run and must not be loaded.
    def page(delivery, start, *ids):
        offers = [{"id": i, "intitule": f"{i} of {delivery}"} for i in ids]
        return (delivery, "25", start, 200, json.dumps({"resultats": offers}), datetime(2026, 8, 1))

    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    for pages in ([page(1, 0, "a", "b"), page(1, 150, "late")], [page(2, 0, "b")]):
        for row in pages:
            spark.createDataFrame([row], ddl(OFFER_RESPONSES)).coalesce(1).write.mode("append").parquet(f"{base}/landing")
        table = loads.stream_api_offers(spark, f"{base}/landing", None, f"{base}/state", max_files=1)
    assert {(r.id, r.titre) for r in table.collect()} == {("a", "a of 1"), ("b", "b of 2")}
    runs = spark.read.parquet(f"{base}/state/runs/commits").where("folder is not null").orderBy("epoch").collect()
    assert [spark.read.parquet(f"{r.folder}/counts").first().received for r in runs] == [2, 1]


def test_a_run_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    layout = [("a", "int"), ("b", "string"), ("v", "string")]
    columns = "a int, b string, v string"
    table = BucketedTable(spark, str(tmp_path), layout, ["a", "b"], 16)
    stored = [(i, None if i % 3 else "x", f"old {n}") for i in range(60) for n in range(2)]
    first = table.start(spark.createDataFrame(stored, columns))
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    new = [(1, None, "new"), (1, None, "new"), (3, "x", "new"), (None, None, "fresh")]
    after = table.replace(first, spark.createDataFrame(new, columns), table.new_folder())
    table.commit(after)
    want = [r for r in stored if r[:2] not in {n[:2] for n in new}] + new
    assert sorted(map(repr, map(tuple, table.read(table.last().buckets).collect()))) == sorted(map(repr, want))
    changed = {b for b in after.buckets if after.buckets[b] != first.buckets.get(b)}
    assert 1 <= len(changed) <= 3 and len(after.buckets) > 10
    assert all(p.stat().st_mtime_ns == t for p, t in files.items())
    assert table.replace(after, spark.createDataFrame([], columns), table.new_folder()).buckets == after.buckets


def test_web_pages_stream_equals_batch(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/offer_pages.parquet")
    stored = spark.read.parquet(f"{sf001}/web_offres.parquet")
    streamed = land_and_stream(
        spark, pages, lambda landing, state: loads.stream_offer_pages(spark, landing, stored, state)
    )
    out = tempfile.mkdtemp(prefix="batch-", dir="/tmp")
    batch = load_web_offers(pages, stored, F.lit("2027-01-01"), f"{out}/table", f"{out}/log").table
    same = [df.drop("inserted_at") for df in (streamed, batch)]
    assert as_set(same[0], ["raw_data"]) == as_set(same[1], ["raw_data"])


def test_versions_of_an_offer(spark):
    # Made-up deliveries of one offer whose title changes and comes back.
    titles = {1: "A", 2: "A", 4: "B", 5: "A"}
    rows = [(d, "25", 0, 200, json.dumps({"resultats": [{"id": "x", "intitule": t, "extra": d}]}), datetime(2026, 8, 1))
            for d, t in titles.items()]
    got = offer_history(spark.createDataFrame(rows, ddl(OFFER_RESPONSES))).orderBy("version").collect()
    assert [(r.version, r.first_batch_id, r.last_batch_id, r.n_deliveries, r.is_current, r.titre) for r in got] == [
        (1, 1, 2, 2, False, "A"), (2, 4, 4, 1, False, "B"), (3, 5, 5, 1, True, "A")]
