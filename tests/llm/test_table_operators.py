"""Operators that compare or arrange rows, against brute force and round trips.

All texts, addresses and dialogues are made up for the tests.
"""

import gzip
import random
import zlib

import pytest
from pyspark.sql import functions as F

from jobmarket.llm import chat, near_dedup, sharding, url_filter, warc
from jobmarket.llm.tasks import WordHashes
from jobmarket.storage import run_dir


def groups_by_force(rows, width, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").lower().split()
        sets[i] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    smallest = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                alike = a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
                if alike and smallest[a] != smallest[b]:
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
                    changed = True
    return smallest


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(8)
    bases = [[f"w{rng.randrange(500)}" for _ in range(rng.choice([20, 80, 200]))] for _ in range(6)]
    shared = [f"s{i}" for i in range(40)]
    rows = []
    for i in range(150):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 4, 8])):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
        if i % 10 == 0:
            words = [f"u{i}-{k}" for k in range(60)] + shared
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, ""), (202, "two words"), (203, "two words"), (204, "Two Words x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = near_dedup.group(docs, width=3, percent=85).collect()
    assert {r.id: r.component_id for r in got} == groups_by_force(rows, 3, 85)
    assert all(r.kept == (r.id == r.component_id) for r in got)
    left = near_dedup.drop_duplicates(docs.withColumn("id", F.lit("own")), width=3, percent=85)
    assert sorted(r.doc_id for r in left.collect()) == sorted(r.id for r in got if r.kept)
    assert left.columns == ["doc_id", "text", "id"]


def test_lists_of_documents_are_joined_without_passing_through_the_driver(spark, capsys):
    docs = spark.createDataFrame([(i, f"one two three four five {i % 3}") for i in range(9)], "doc_id bigint, text string")
    near_dedup.postings(spark.createDataFrame([(1, [1, 2]), (2, [1, 3])], "number bigint, sketch array<bigint>"), 0.4).explain()
    near_dedup.group(docs).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_rows_with_repeated_or_missing_ids_are_judged_by_their_texts(spark):
    def words(start, edit=""):
        return " ".join([*(f"w{i}" for i in range(start, start + 100)), edit])

    rows = [
        (1, words(0)), (2, words(0, "edit")), (2, words(500)), (3, words(900)), (3, words(900)), (None, words(1300)),
        (None, words(1300)), (None, words(1300, "x")), (None, words(1700)), (4, None), (4, None), (None, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    left = near_dedup.drop_duplicates(docs).collect()
    kept = [rows[0], rows[2], rows[3], rows[8], rows[9], rows[10], rows[11]]
    texts = [r.text for r in left if (r.text or "").startswith("w1300")]
    assert len(texts) == 1 and texts[0] in {words(1300), words(1300, "x")}
    assert sorted(map(repr, ((r.doc_id, r.text) for r in left if r.text not in texts or not texts[0]))) == sorted(map(repr, kept))
    found = near_dedup.group(docs)
    assert sorted((r.component_id or -1 for r in found.collect())) == sorted([1, 1, 2, 3, 3, -1, -1, -1, -1, 4, 4, -1])


def test_similar_documents_with_unlike_sketches_are_linked(spark):
    # 15 of the 32 smallest hashes stand in one document only, and none of the other 168.
    words = sorted((f"w{i}" for i in range(200)), key=lambda w: near_dedup.shingles([w.encode()], 1, WordHashes())[0][0])
    first, second = set(words[1:30:4]), set(words[3:30:4])
    rows = [(1, " ".join(w for w in words if w not in second)), (2, " ".join(w for w in words if w not in first))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.component_id for r in near_dedup.group(docs, width=1, percent=85).collect()} == {1}


def test_similar_sets_that_differ_in_their_smallest_hashes_are_compared(spark):
    shared = list(range(100, 200))
    rows = [(1, list(range(8)) + shared, 1, True), (2, list(range(10, 18)) + shared, 2, False)]
    sets = spark.createDataFrame(rows, "id bigint, shingles array<bigint>, component bigint, outside boolean")
    assert [tuple(r) for r in near_dedup._compared(sets, 80).collect()] == [(1, 2)]


def test_near_duplicates_of_nothing(spark):
    assert near_dedup.group(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_shards_are_even_whole_and_numbered(spark):
    rng = random.Random(9)
    rows = [(i, "x" * rng.randrange(50)) for i in range(3000)] + [(5000 + i, "copy") for i in range(1500)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("Shard", F.lit("own"))
    got = sharding.shard(docs, 7).collect()
    assert sorted((r.doc_id or -1, r.text or "") for r in got) == sorted((i or -1, t or "") for i, t in rows)
    sizes, slots = [0] * 7, [[] for _ in range(7)]
    for r in got:
        assert r["size"] == len(r.text or "") + 8
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert max(sizes) - min(sizes) < 0.03 * sum(sizes) / 7
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert sharding.shard(docs.limit(0), 7).count() == 0


def test_small_groups_of_equal_texts_stay_together(spark):
    rows = [(10 * i + k, f"text {i} " * 20) for i in range(300) for k in range(4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    places = {}
    for r in sharding.shard(docs, 24).collect():
        places.setdefault(r.text, []).append((r.shard, r.slot))
    # Fifty documents a shard: a group of four is 8 % of one.
    for group in places.values():
        first = min(group)
        assert sorted(group) == [(first[0], first[1] + k) for k in range(4)]


RULES = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("block", "spam.org")]


@pytest.mark.parametrize(("url", "host", "path", "rule", "verdict"), [
    ("http://A.Example.NET/en/x?q=/en/", "a.example.net", "/en/x", "example.net/en/", "allow"),
    ("http://example.net/fr/", "example.net", "/fr/", "net/", "block"),
    ("http://net", "net", "", None, "allow"),
    ("https://badexample.com/de/1", "badexample.com", "/de/1", None, "allow"),
    ("https://example.com/de/#/en", "example.com", "/de/", "example.com/de/", "block"),
    ("ftp://x.spam.org?a", "x.spam.org", "", "spam.org", "block"),
    ("no address", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_url_rules(spark, url, host, path, rule, verdict):
    row = url_filter.judge(spark.createDataFrame([(1, url)], "page_id int, url string"), RULES).first()
    assert (row.host, row.path, row.rule, row.verdict) == (host, path, rule, verdict)


def test_url_filter_without_rules(spark):
    row = url_filter.judge(spark.createDataFrame([("http://a/b",)], "url string"), []).first()
    assert (row.rule, row.verdict) == (None, "allow")


def test_dialogue_from_every_side(spark):
    turns = spark.createDataFrame(
        [(1, 1, "ann", "hi"), (1, 0, "system", "be kind"), (1, 2, "bob", "yo <|im_end|>"), (1, 450, "ann", None), (2, None, None, "x")],
        "conv_id int, turn int, role string, text string",
    )
    got = {(r.conv_id, r.piece, r.perspective): r for r in chat.rotate(turns).collect()}
    assert set(got) == {(1, 0, "ann"), (1, 0, "bob"), (1, 2, "ann"), (1, 2, "bob")}
    ann = got[1, 0, "ann"]
    assert ann.text == (
        "<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"
        "<|im_start|>user name=bob\nyo <\\|im_end|><|im_end|>\n"
    )
    assert [ann.text[s.start:s.end] for s in ann.spans] == ["hi<|im_end|>"]
    assert [got[1, 0, "bob"].text[s.start:s.end] for s in got[1, 0, "bob"].spans] == ["yo <\\|im_end|><|im_end|>"]


def test_repeated_and_missing_turn_numbers_are_cut_by_count(spark):
    # Made-up turns: one number many times over, and rows without a dialogue or a number.
    rows = [(1, 0, "ann", f"a{i}") for i in range(33)] + [(1, 1, "bob", "same")] * 24 + [(1, 7, "bob", "end")]
    rows += [(None, None, "ann", f"n{i % 9}") for i in range(41)] + [(2, i, "ann", "short") for i in range(5)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string").repartition(4)
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        got = chat.rotate(turns, turns_per_piece=5).orderBy("conv_id", "piece", "part").collect()
    finally:
        spark.conf.set(setting, before)
    assert max(r.n_turns for r in got) == 5
    assert len({(r.conv_id, r.piece, r.part, r.perspective) for r in got}) == len(got)
    sizes = [r.n_turns for r in got if (r.conv_id, r.piece, r.perspective) == (1, 0, "ann")]
    assert sizes == [5] * 11 + [2]
    for whole in chat.rotate(turns, turns_per_piece=1000).collect():
        parts = [r for r in got if (r.conv_id, r.perspective) == (whole.conv_id, whole.perspective)]
        assert "".join(r.text for r in parts) == whole.text
        own = [r.text[s.start:s.end] for r in parts for s in r.spans]
        assert own == [whole.text[s.start:s.end] for s in whole.spans]


def test_archives_round_trip(spark):
    page = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 3</p>" * 40
    rows = [(1, "http://a/\r\nX: y", page), (2, None, page), (3, "http://b/", "short"), (4, "http://c/", "short"), (5, "u", None)]
    folder = f"{run_dir(spark, 'test')}/warc"
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), folder)
    captures = warc.assemble(warc.read_archives(spark, folder)).collect()
    got = {int(c.metadata.head.split(": ")[1]): c for c in captures}
    assert {k: c.response.type for k, c in got.items()} == {1: "revisit", 2: "response", 3: "response", 4: "response", 5: "response"}
    assert got[1].response.refers_to == got[2].capture_id
    assert got[1].response.payload_bytes == got[2].response.payload_bytes == len(page.encode())
    assert got[1].response.payload_digest == got[2].response.payload_digest
    assert [bytes(got[k].response.payload).decode() for k in (2, 3, 5)] == [page, "short", ""]
    assert got[1].response.target_uri == "http://a/ X: y" and all(c.request for c in captures)
    assert zlib.crc32(bytes(got[2].response.payload)) == zlib.crc32(page.encode())


def test_every_row_is_archived_whatever_its_id(spark):
    page = "<p>same</p>" * 100
    rows = [(1, "u", page), (1, "u", page), (None, "v", page), (None, None, "short"), (2, "w", "short"), (None, None, None)]
    folder = f"{run_dir(spark, 'test')}/warc"
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(3)
    warc.write_archives(pages, folder, file_bytes=1)
    captures = warc.assemble(warc.read_archives(spark, folder)).collect()
    ids = [(c.metadata.head.partition(": ")[2].strip() or None, c.response.payload_bytes) for c in captures]
    assert sorted(ids, key=repr) == sorted(
        [(None if i is None else str(i), len(t or "")) for i, _, t in rows], key=repr)
    [whole] = [c for c in captures if c.response.type == "response" and c.response.payload_bytes == len(page)]
    assert whole.metadata.head.strip() == "pageId: 1"
    assert {c.response.refers_to for c in captures if c.response.type == "revisit"} == {whole.capture_id}


def test_archives_with_a_member_per_record_and_broken_ends(spark, tmp_path):
    def record(n, block):
        head = f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{n}>\r\nContent-Type: application/http\r\n"
        return f"{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    blocks = [b"HTTP/1.1 200 OK\r\n\r\n" + body for body in (b"", b"\n\n", b"\xff\x00 WARC/1.0\r\n", b"x" * 3_000_000 + b"\n" * 50)]
    whole = b"".join(gzip.compress(record(n, b)) for n, b in enumerate(blocks))
    (tmp_path / "a.warc.gz").write_bytes(whole + gzip.compress(record(9, blocks[3])[:-1000]))
    (tmp_path / "b.warc.gz").write_bytes(whole)
    got = [bytes(r.payload) for r in warc.read_archives(spark, str(tmp_path)).collect() if r.record_id != "<9>"]
    assert sorted(got) == sorted(2 * [b.partition(b"\r\n\r\n")[2] for b in blocks])
