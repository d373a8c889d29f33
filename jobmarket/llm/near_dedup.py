"""Groups of near-duplicate documents.

Every document becomes the set of its word shingles, hashed with one function;
its sketch holds the smallest hashes. Documents with equal sets are one from
then on. An inverted list per retained hash says which documents share it, and
overlaps come from those lists alone:

- Two similar sketches share at least ``least`` hashes, so they also meet in one
  of their rarest hashes. A document is listed only under those, and one that
  has too few shared hashes is not listed at all. Passages that many otherwise
  different documents quote therefore bring nobody together.
- Within a list, everybody is first compared with its smallest member. Whoever
  is not linked to the largest group of the list by then is compared with all
  members of other groups. A list that is one group is done after the first
  step, so thousands of near copies cost one comparison each.

The similarity estimated from the union of both sketches drops most pairs; the
others are decided on their full sets. Links are joined into components with
repeated grouping, never on the driver. Whatever grows with the documents is
joined by sorting both sides: Spark guesses sizes from packed columns, and would
send lists many times that size through the driver.

Rows are told apart by id and text together, and every distinct set gets a number
of its own, so that repeated and NULL ids mix nothing up. NULL and empty texts
have no shingles and are linked with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmarket.llm.tasks import WordHashes, annotate, column, ship
from jobmarket.storage import run_dir, write_table

ship(__name__)

SKETCH = 32
# Hashes under which the full sets that remain are compared: two sets of similarity
# 0.8 miss each other with a probability of 0.2 ** FEW.
FEW = 10
# How far the sketches of two similar documents may fall short of the wanted similarity.
SLACK = 0.45
BLOCK = 1000
FILTER_BITS = 1 << 22


def shingles(texts: list[bytes], width: int, hashes: WordHashes) -> list[np.ndarray]:
    """Sorted distinct 63-bit hashes of each text's shingles; a shorter text is one shingle."""
    words, counts = hashes.of([t.lower().split() for t in texts])
    # Long enough that every text's own words, and none of the next, make its shingles.
    total = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(total)]
    total ^= total >> np.uint64(29)
    total = (total * np.uint64(0xBF58476D1CE4E5B9)) >> np.uint64(1)
    out, end = [], 0
    for n in counts.tolist():
        start, end = end, end + n
        if n >= width:
            out.append(np.unique(total[start:end - width + 1]).astype(np.int64))
        elif n:
            whole = xxhash.xxh3_64_intdigest(words[start:end].tobytes()) >> 1
            out.append(np.array([whole], np.int64))
        else:
            out.append(np.zeros(0, np.int64))
    return out


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.zeros(0, np.int64)])))


def _key(id_col: str, text: str) -> Column:
    """The id of a row together with a digest of its text; NULL ids come last."""
    own = column(id_col)
    return F.struct(own.isNull().alias("unknown"), own.alias("id"), F.unhex(F.md5(column(text))).alias("text"))


def sketches(rows: DataFrame, width: int) -> DataFrame:
    """(id, n_shingles, digest, sketch) of every document; the digest names its full set."""

    def prepare():
        hashes = WordHashes()

        def work(texts: pa.Array) -> dict[str, pa.Array]:
            sets = shingles([t or b"" for t in texts.to_pylist()], width, hashes)
            return {
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "digest": pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                "sketch": _lists([s[:SKETCH] for s in sets]),
            }

        return work

    return annotate(rows, "text", prepare, "n_shingles bigint, digest binary, sketch array<bigint>", ["id"])


def full_sets(rows: DataFrame, width: int) -> DataFrame:
    """(id, shingles) with the whole set of each document."""

    def prepare():
        hashes = WordHashes()

        def work(texts: pa.Array) -> dict[str, pa.Array]:
            return {"shingles": _lists(shingles([t or b"" for t in texts.to_pylist()], width, hashes))}

        return work

    return annotate(rows, "text", prepare, "shingles array<bigint>", ["id"])


def postings(sets: DataFrame, least: float) -> DataFrame:
    """(value, id): the rarest hashes of each sketch among which similar sketches must meet.

    ``least`` is the share of a sketch that two similar documents have in common.
    """
    listed = sets.select(F.col("number").alias("id"), F.size("sketch").alias("kept"), F.explode("sketch").alias("value"))
    shared = listed.groupBy("value").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    per_doc = (
        listed.join(shared.hint("merge"), "value")
        .groupBy("id", "kept")
        .agg(F.array_sort(F.collect_list(F.struct("holders", "value"))).alias("values"))
    )
    # Hashes that nobody else holds are the rarest and need no list.
    room = F.size("values") - F.ceil(F.col("kept") * least).cast("int") + 1
    return per_doc.where(room > 0).select("id", F.explode(F.slice("values", 1, room)).alias("v")).select("v.value", "id")


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """One contraction step: hang neighbours (larger or smaller ones) on the smallest."""
    if large:
        links = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    hung = links.join(least.hint("merge"), "a")
    if large:
        return hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    return hung.select("b", "low").union(least.select("a", "low")).toDF("a", "b").where("a > b").distinct()


def components(links: DataFrame, folder: str) -> DataFrame:
    """(id, component) of every linked id, the component being its smallest id.

    ``links`` are pairs (a, b). Each round halves the depth of the trees and is
    written to ``folder``, so that neither plan nor recovery grows with the rounds.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    for n in range(1000):
        links = write_table(_stars(_stars(links, True), False), f"{folder}/{n}")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )


def _marked(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with ``marked``: false for rows whose id surely is not in ``ids``.

    A map of ``FILTER_BITS`` bits, one or more ids to a bit and in words of 32,
    goes to every task and tells most rows apart where they are read, so that
    their texts need not be shuffled for an exact join.
    """
    bit = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    mask = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(id), {FILTER_BITS}) % 32 as int))")
    held = ids.groupBy(F.shiftright(bit, 5).alias("word")).agg(F.bit_or(mask).alias("bits"))
    marked = F.coalesce(F.col("bits").bitwiseAND(mask) != 0, F.lit(False))
    return docs.join(F.broadcast(held), F.shiftright(bit, 5) == F.col("word"), "left").withColumn("marked", marked).drop("word", "bits")


def _among(rows: DataFrame, sets: DataFrame) -> DataFrame:
    """(id, text) for all numbered ``sets`` (number, key): the number and a text that has the set."""
    texts = _marked(rows, sets.select(F.col("key").alias("id"))).where("marked")
    # Rows with the same id and text are one before they are shuffled.
    return texts.groupBy("id").agg(F.first("text").alias("text")).join(
        sets.select("number", F.col("key").alias("id")).hint("merge"), "id"
    ).select(F.col("number").alias("id"), "text")


def _confirmed(pairs: DataFrame, sets: DataFrame, rows: DataFrame, folder: str, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are at least ``percent`` similar."""
    side = sets.select("number", "n_shingles", "sketch").hint("merge")
    a, b = side.toDF("a", "n_a", "s_a"), side.toDF("b", "n_b", "s_b")
    union = F.slice(F.array_sort(F.array_union("s_a", "s_b")), 1, SKETCH)
    estimate = F.size(F.array_intersect(union, F.array_intersect("s_a", "s_b"))) / F.size(union)
    likely = write_table(
        pairs.distinct().join(a, "a").join(b, "b")
        .where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        .where(estimate >= percent / 100 - SLACK)
        .select("a", "b"),
        f"{folder}/likely",
    )
    ends = likely.select(F.col("a").alias("number")).union(likely.select("b"))
    needed = sets.join(ends.hint("merge"), "number", "left_semi")
    whole = write_table(full_sets(_among(rows, needed), width), f"{folder}/sets").hint("merge")
    both = likely.join(whole.toDF("a", "x"), "a").join(whole.toDF("b", "y"), "b")
    common = F.size(F.array_intersect("x", "y"))
    return write_table(
        both.where(100 * common >= percent * (F.size("x") + F.size("y") - common)).select("a", "b"), f"{folder}/links"
    )


def _compared(rows: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between rows that are ``outside`` and all rows of other components.

    Two similar sets share one of their ``FEW`` smallest hashes, so that rows
    are compared under those; a hash with many holders is cut into blocks, each
    a bounded piece of work. Shingles that no other row has bound the similarity
    of a row with any other, which settles most pairs by two numbers. Where even the
    least such number under a hash leaves a row too different, it is not compared
    there at all: pages of one template with a part of their own each meet nobody.
    Only pairs that are similar leave the join.
    """
    single = rows.select("id", F.explode("shingles").alias("s")).groupBy("s").agg(F.min("id").alias("id"), F.count("id").alias("n"))
    own = single.where("n = 1").groupBy("id").agg(F.count("n").cast("int").alias("alone"))
    rows = rows.join(own.hint("merge"), "id", "left").withColumn("alone", F.coalesce("alone", F.lit(0)))
    # A row with too many shingles of its own is similar to no other.
    rows = rows.withColumn("size", F.size("shingles")).where(100 * (F.col("size") - F.col("alone")) >= percent * F.col("size"))
    keyed = rows.withColumn("few", F.slice("shingles", 1, FEW)).withColumn("value", F.explode("few"))
    blocks = (
        keyed.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("n"), F.max("outside").alias("open"), F.min("component").alias("low"),
            F.max("component").alias("high"), F.min("alone").alias("least_alone"),
        )
        .where("open and low != high")
        .select("value", "least_alone", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    )
    alike = 100 * (F.col("size") - F.col("alone")) >= percent * (F.col("size") + F.col("least_alone"))
    keyed = keyed.join(blocks.hint("merge"), "value").where(alike)
    every = keyed.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).alias("y")
    outside = keyed.where("outside").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).alias("x")
    common = F.size(F.array_intersect("x.shingles", "y.shingles"))
    n_x, n_y, own_x, own_y = (F.col(c) for c in ("x.size", "y.size", "x.alone", "y.alone"))
    return outside.join(
        every.hint("merge"),
        (F.col("x.value") == F.col("y.value"))
        & (F.col("x.block") == F.col("y.block"))
        & (F.col("x.component") != F.col("y.component"))
        & (~F.col("y.outside") | (F.col("y.id") < F.col("x.id")))
        & (100 * (n_x - own_x) >= percent * (n_x + own_y))
        & (100 * (n_y - own_y) >= percent * (n_y + own_x))
        & (F.element_at(F.array_intersect("x.few", "y.few"), 1) == F.col("x.value"))
        & (100 * common >= percent * (n_x + n_y - common)),
    ).select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))


def group(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
) -> DataFrame:
    """(id, n_shingles, component_id, kept) of every document.

    Documents whose sets of ``width``-word shingles are at least ``percent``
    similar are linked, directly or through others; ``component_id`` is the
    smallest id of the group and ``kept`` marks that document.
    """
    rows = docs.select(_key(id_col, text).alias("id"), column(text).alias("text"))
    found = _grouped(rows, run_dir(docs.sparkSession, "near_duplicates"), width, percent)
    component = F.col("component.id")
    return found.select(
        "id.id", "n_shingles", component.alias("component_id"), F.col("id.id").eqNullSafe(component).alias("kept")
    )


def _grouped(rows: DataFrame, folder: str, width: int, percent: int) -> DataFrame:
    """(id, n_shingles, component) of all ``rows``, the component being the smallest ``id`` in it."""
    every = write_table(sketches(rows, width), f"{folder}/sketches")
    # Numbered in the order of their ids, so that others are compared with the first of them, which
    # copies mostly stem from. They are written with their numbers, which therefore stay as they are.
    sets = write_table(
        every.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("id").alias("key"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
        .orderBy("key")
        .withColumn("number", F.monotonically_increasing_id()),
        f"{folder}/distinct",
    )
    lists = write_table(postings(sets, percent / 100 - SLACK), f"{folder}/lists")

    hubs = lists.groupBy("value").agg(F.min("id").alias("b"))
    first = lists.withColumnRenamed("id", "a").join(hubs.hint("merge"), "value").where("a > b").select("a", "b")
    links = _confirmed(first, sets, rows, f"{folder}/first", width, percent)
    grouped = components(links, f"{folder}/first/components")

    members = lists.join(grouped.hint("merge"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    members = write_table(members, f"{folder}/members")
    split = (
        members.groupBy("value", "component")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("value")
        .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.sum("n").alias("n"), F.count(F.lit(1)).alias("parts"))
        .where("parts > 1 and n > 2")
    )
    left = members.join(split.hint("merge"), "value").groupBy("id", "component").agg(F.max(F.expr("component != main")).alias("outside"))
    left = write_table(left, f"{folder}/left")
    open_sets = sets.join(left.select(F.col("id").alias("number")).hint("merge"), "number", "left_semi")
    whole = write_table(full_sets(_among(rows, open_sets), width), f"{folder}/left_sets")
    more = write_table(_compared(whole.join(left.hint("merge"), "id"), percent), f"{folder}/rest")
    grouped = components(links.union(more), f"{folder}/components")

    linked = sets.select("digest", "key", F.col("number").alias("id")).join(grouped.hint("merge"), "id")
    least = linked.groupBy("component").agg(F.min("key").alias("least"))
    named = linked.join(least.hint("merge"), "component").select("digest", "least")
    found = sets.select("digest", "key").join(named.hint("merge"), "digest", "left").select("digest", F.coalesce("least", "key").alias("component"))
    return every.join(found.hint("merge"), "digest", "left").select("id", "n_shingles", F.coalesce("component", "id").alias("component"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest id.

    Rows are judged by id and text: another text under the same id stays, and of
    rows that repeat both one stays. Only rows that may have to go are shuffled.
    """
    folder = run_dir(docs.sparkSession, "near_duplicates")
    key = _key(id_col, text).alias("id")
    grouped = _grouped(docs.select(key, column(text).alias("text")), folder, width, percent)
    found = write_table(grouped.where("n_shingles > 0"), f"{folder}/found")
    gone = found.where("id != component").select("id")
    repeated = found.where("id = component").groupBy("id").count().where("count > 1").select("id")
    touched = write_table(
        gone.withColumn("stays", F.lit(False)).distinct().union(repeated.withColumn("stays", F.lit(True))), f"{folder}/touched"
    )
    row = F.struct(*[column(c) for c in docs.columns]).alias("row")
    marked = _marked(docs.select(key, row), touched)
    some = marked.where("marked").join(touched.hint("merge"), "id", "left")
    one = some.where("stays").groupBy("id").agg(F.first("row").alias("row"))
    stay = marked.where("not marked").select("row").union(some.where("stays is null").select("row")).union(one.select("row"))
    return stay.select("row.*")
