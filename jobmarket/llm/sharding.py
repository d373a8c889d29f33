"""Shards of nearly equal size, found by histogram sort.

Documents are ordered by a 63-bit key: a hash of the text, then a hash of the
id. Equal texts are therefore neighbours and stay in one shard, unless their
group is more than a tenth of a shard and a cut falls into it. The cuts between
shards are found by counting: bytes are summed per range of keys, and only the
ranges that hold a wanted cut and are still too coarse are counted again in finer
steps. The driver so receives some ten thousand ranges at most, whatever the
number of rows. Places in a shard are numbered on a table of keys alone; the
documents move once, to their key.

A row's size is the UTF-8 length of its text (NULL: none) plus 8 bytes. Cuts are
exact to ``tolerance`` of a shard or to one row, whichever is more; rows that
repeat both text and id share a key and stay together.
"""

from __future__ import annotations

from bisect import bisect_left
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.llm.tasks import column, unused
from jobmarket.storage import run_dir, write_table

# Bits of the key that each step of refinement adds: 40 for the text, 23 for the id.
STEPS = (13, 9, 9, 9, 8, 8, 7)
BITS = sum(STEPS)
TEXT_BITS = 40
TEXT_STEPS = 4  # steps that cover the bits of the text


@dataclass(order=True)
class Range:
    """Keys whose first ``depth`` steps equal ``prefix``, and what they hold."""

    start: int
    depth: int
    prefix: int
    size: int
    rows: int


def order_key(text: Column, row_id: Column) -> Column:
    """The 63-bit sort key of a row."""
    id_bits = BITS - TEXT_BITS
    by_text = F.shiftrightunsigned(F.xxhash64(text), 64 - TEXT_BITS)
    return F.shiftleft(by_text, id_bits) + F.shiftrightunsigned(F.xxhash64(row_id, text), 64 - id_bits)


def _count(rows: DataFrame, depth: int, within: list[int] | None) -> list[Range]:
    """Sizes of the ranges of ``depth`` steps, all or those below the prefixes ``within``."""
    shift = BITS - sum(STEPS[:depth])
    if within is not None:
        rows = rows.where(F.shiftright("key", shift + STEPS[depth - 1]).isin(within))
    found = rows.groupBy(F.shiftright("key", shift).alias("prefix")).agg(F.sum("size"), F.count("size")).collect()
    return [Range(p << shift, depth, p, size, n) for p, size, n in found]


def histogram(rows: DataFrame, shards: int, tolerance: float, group_tolerance: float) -> list[Range]:
    """Ranges of (key, size) rows in ascending order, fine enough to cut at their borders.

    Every round counts at most a few hundred ranges for each one refined; a range
    is refined while a wanted cut falls inside it and it is larger than
    ``tolerance`` of a shard, or ``group_tolerance`` if it is one group of equal texts.
    """
    ranges = sorted(_count(rows, 1, None))
    total = sum(r.size for r in ranges)
    for depth in range(1, len(STEPS)):
        below, coarse = 0, []
        for r in ranges:
            # Numbers of the cuts before and after this range differ if one lies inside.
            cut = below * shards // total != (below + r.size - 1) * shards // total
            least = tolerance if depth < TEXT_STEPS else group_tolerance
            if r.depth == depth and r.rows > 1 and cut and r.size * shards > least * total:
                coarse.append(r)
            below += r.size
        if not coarse:
            break
        fine = _count(rows, depth + 1, [r.prefix for r in coarse])
        gone = {r.start for r in coarse}
        ranges = sorted([r for r in ranges if r.depth != depth or r.start not in gone] + fine)
    return ranges


def shard(
    docs: DataFrame,
    shards: int,
    id_col: str = "doc_id",
    text: str = "text",
    tolerance: float = 0.01,
    group_tolerance: float = 0.1,
) -> DataFrame:
    """Add ``shard`` (from 0), ``slot`` (place in the shard, from 0 without gaps) and ``size``.

    Columns of those names are replaced. Other columns are passed on.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.octet_length(column(text).cast("string")), F.lit(0)).cast("bigint") + 8
    key, start = unused(docs, "order_key"), unused(docs, "first_slot")
    keyed = docs.drop("shard", "slot", "size").withColumns({"size": size, key: order_key(column(text), column(id_col))})
    small = write_table(keyed.select(F.col(key).alias("key"), "size"), f"{run_dir(spark, 'shards')}/keys")
    ranges = histogram(small, shards, tolerance, group_tolerance)

    # Each wanted cut moves to the nearest border between two ranges.
    borders = [0]
    for r in ranges:
        borders.append(borders[-1] + r.size)
    total, cuts = borders[-1], []
    for n in range(1, shards):
        at = bisect_left(borders, total * n / shards)
        if at and total * n / shards - borders[at - 1] < borders[at] - total * n / shards:
            at -= 1
        cuts.append(at)
    places, number, slot = [], 0, 0
    for i, r in enumerate(ranges):
        while number < shards - 1 and cuts[number] <= i:
            number, slot = number + 1, 0
        places.append((r.depth, r.prefix, r.start, number, slot))
        slot += r.rows
    if not places:
        return keyed.drop(key).withColumns({"shard": F.lit(None).cast("int"), "slot": F.lit(None).cast("bigint")})
    table = spark.createDataFrame(places, "depth int, prefix bigint, start bigint, shard int, first bigint")
    keys, found = small.groupBy("key").agg(F.count("size").alias("rows")), []
    for depth in sorted({p[0] for p in places}):
        shift = BITS - sum(STEPS[:depth])
        at_depth = table.where(F.col("depth") == depth).select("prefix", F.struct("start", "shard", "first").alias(f"at_{depth}"))
        keys = keys.withColumn("prefix", F.shiftright("key", shift)).join(F.broadcast(at_depth), "prefix", "left").drop("prefix")
        found.append(f"at_{depth}")
    # Places of each key, counted within its range on keys alone.
    before = Window.partitionBy("range.start").orderBy("key")
    keys = keys.select("key", "rows", F.coalesce(*found).alias("range"))
    numbered = keys.select(
        F.col("key").alias(key), F.col("range.shard").alias("shard"),
        (F.col("range.first") + F.sum("rows").over(before) - F.col("rows")).alias(start),
    )
    # Rows share a key only if they repeat both text and id.
    same = Window.partitionBy(key).orderBy(column(id_col))
    return (
        keyed.join(numbered, key)
        .withColumn("slot", F.col(start) + F.row_number().over(same) - 1)
        .drop(key, start)
    )
