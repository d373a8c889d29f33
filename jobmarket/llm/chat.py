"""Dialogues rendered for training, once from the side of every speaker.

For each participant the dialogue is written out with that speaker as the
assistant and all others as named users; only the assistant's words are marked
for training. System turns keep their place and are nobody's perspective.

A dialogue is rendered in pieces of ``turns_per_piece`` consecutive turn
numbers, so that a very long one is spread over rows. Where numbers repeat or are
missing, a piece may hold more turns than that; it is then cut into parts of
``turns_per_piece`` turns. Pieces and their parts in order give the whole. Turns
are ordered by number, then role and text, and repeated rows are repeated turns.
Turns without a number come first, in a piece of their own (-1). A NULL text is an empty turn, a turn without a role has an unnamed user,
and turns without a dialogue id form one dialogue with a NULL id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobmarket.llm.tasks import column
from jobmarket.storage import run_dir, write_table

START, END = "<|im_start|>", "<|im_end|>"


def _parts(turns: Column, perspective: Column, system: str) -> Column:
    """(head, body, own) of every turn; markers inside a text are written with a backslash."""

    def part(t: Column) -> Column:
        speaker = F.regexp_replace(t["role"], r"[^\p{L}\p{N}_.-]", "_")
        label = (
            F.when(t["role"] == system, F.lit("system"))
            .when(t["role"] == perspective, F.lit("assistant"))
            .otherwise(F.concat(F.lit("user"), F.coalesce(F.concat(F.lit(" name="), speaker), F.lit(""))))
        )
        words = F.replace(F.coalesce(t["text"], F.lit("")), F.lit("<|im_"), F.lit("<\\|im_"))
        return F.struct(
            F.concat(F.lit(START), label, F.lit("\n")).alias("head"),
            F.concat(words, F.lit(END)).alias("body"),
            F.coalesce(t["role"] == perspective, F.lit(False)).alias("own"),
        )

    return F.transform(turns, part)


def _spans(parts: Column) -> Column:
    """Where the bodies of own turns stand in the rendered text (in characters, end excluded)."""

    def add(state: Column, p: Column) -> Column:
        begin = state["at"] + F.length(p["head"])
        end = begin + F.length(p["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(
            (end + 1).alias("at"), F.when(p["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans")
        )

    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return F.aggregate(parts, first, add, lambda state: state["spans"])


def _parts_of_pieces(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` (dialogue, piece, t) with ``part``, of which none holds more than ``most`` turns.

    Only pieces with more turns are sorted, all together and over all tasks, so
    that a single one may be of any size. Places in a piece follow from the place
    in a task's share and the turns that earlier shares hold of that piece.
    """
    folder = run_dir(rows.sparkSession, "dialogues")
    crowded = rows.groupBy("dialogue", "piece").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
    crowded = write_table(crowded.select(F.col("dialogue").alias("of"), F.col("piece").alias("in")), f"{folder}/crowded")
    if crowded.isEmpty():
        return rows.withColumn("part", F.lit(0).cast("bigint"))
    same = F.col("dialogue").eqNullSafe(F.col("of")) & (F.col("piece") == F.col("in"))

    # Equal turns differ in ``row``, so that they too are spread over tasks.
    order = ["dialogue", "piece", "t", "row"]
    large = rows.withColumn("row", F.monotonically_increasing_id()).join(crowded, same, "left_semi")
    large = large.repartitionByRange(*order).sortWithinPartitions(*order)
    large = write_table(
        large.select("dialogue", "piece", "t", F.spark_partition_id().alias("share"), F.monotonically_increasing_id().alias("at")),
        f"{folder}/sorted",
    )
    earlier = Window.partitionBy("of", "in").orderBy("held_by").rowsBetween(Window.unboundedPreceding, -1)
    shares = (
        large.groupBy(F.col("dialogue").alias("of"), F.col("piece").alias("in"), F.col("share").alias("held_by"))
        .agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    )
    shares = write_table(shares, f"{folder}/shares")
    place = F.col("at") - F.col("first") + F.col("before")
    cut = large.join(shares, same & (F.col("share") == F.col("held_by"))).select(
        "dialogue", "piece", "t", F.floor(place / most).alias("part")
    )
    return rows.join(crowded, same, "left_anti").withColumn("part", F.lit(0).cast("bigint")).union(cut)


def rotate(
    turns: DataFrame,
    dialogue: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    system: str = "system",
    turns_per_piece: int = 200,
) -> DataFrame:
    """(dialogue, piece, part, perspective, n_turns, text, spans): one row per part and participant.

    ``spans`` are the trained parts of ``text``: what the speaker named by
    ``perspective`` says, with the marker that ends each turn.
    """
    rows = turns.select(
        column(dialogue).alias("dialogue"),
        F.coalesce(F.floor(column(turn) / turns_per_piece), F.lit(-1)).cast("bigint").alias("piece"),
        F.struct(
            column(turn).alias("turn"), column(role).cast("string").alias("role"), column(text).cast("string").alias("text")
        ).alias("t"),
    )
    pieces = _parts_of_pieces(rows, turns_per_piece).groupBy("dialogue", "piece", "part").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    speakers = (
        rows.select(F.col("dialogue").alias("of"), F.col("t.role").alias("perspective"))
        .where(F.col("perspective") != system)
        .distinct()
    )
    views = pieces.join(speakers, F.col("dialogue").eqNullSafe(F.col("of")))
    views = views.withColumn("parts", _parts(F.col("turns"), F.col("perspective"), system))
    line = F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit("\n")))
    return views.select(
        F.col("dialogue").alias(dialogue), "piece", "part", "perspective", F.size("turns").alias("n_turns"),
        F.array_join(line, "").alias("text"), _spans(F.col("parts")).alias("spans"),
    )
