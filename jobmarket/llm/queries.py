"""The corpus operators applied to tables stored as ``<root>/<table>.parquet``.

Each function takes (spark, root) and returns one row per document, page or
piece of a dialogue: the operator's verdict with digests of what it produced, so
that two runs can be compared without moving the texts. ``whitened_vectors`` and
``periodic_documents`` take the rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm import (
    bpe,
    chat,
    decontaminate,
    language,
    near_dedup,
    packing,
    periodicity,
    repetition,
    sharding,
    toxicity,
    url_filter,
    warc,
    whitening,
)
from jobmarket.storage import read_table, run_dir, write_table

# Which pages to keep: verdict, host and start of the path.
PAGE_RULES = [
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
]
SHARDS = 24
# Components of embeddings to keep, and tokens of a training sequence.
COMPONENTS = 32
SEQUENCE = 4096


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, a third of all by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents quote benchmark items, and how many of their words do."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontaminate.decontaminate(docs, read_table(spark, root, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text they decode to."""
    vocab = bpe.load_vocabulary()
    ids = bpe.encode(read_table(spark, root, "documents").select("doc_id", "text"), vocab, keep=["doc_id"])
    ids = ids.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return bpe.decode(ids, vocab, keep=["doc_id", "n_tokens", "ids_sha256"]).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def rated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts of all documents and whether they are worth training on."""
    return repetition.rate(read_table(spark, root, "documents").select("doc_id", "text"), keep=["doc_id"])


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be used, by their address."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return url_filter.judge(pages, PAGE_RULES, keep=["page_id"])


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """The shard of nearly equal bytes and the place in it of every document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return sharding.shard(docs, SHARDS).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, 85 % alike."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return near_dedup.group(docs, width=3, percent=85).withColumnRenamed("id", "doc_id")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How toxic every document is, learned from the labelled ones that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").select("doc_id", "toxic").where(~held_out())
    model = toxicity.train(docs.join(labels, "doc_id"))
    return toxicity.score(docs, model, keep=["doc_id"]).select("doc_id", held_out().alias("held_out"), "score", "predicted")


def rendered_dialogues(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as training text, once from the side of each speaker."""
    return chat.rotate(read_table(spark, root, "conversations"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Payload digests and record types of all pages, after writing and reading web archives."""
    folder = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), f"{folder}/warc")
    captures = warc.assemble(warc.read_archives(spark, f"{folder}/warc", payloads=False)).select(
        F.regexp_extract("metadata.head", r"pageId: (-?\d+)", 1).try_cast("bigint").alias("page_id"),
        "capture_id", F.col("response.type").alias("record_type"),
        # Responses refer to nothing; a key of their own spreads them over the tasks of the join.
        F.coalesce("response.refers_to", F.concat(F.lit("none "), "capture_id")).alias("refers_to_id"),
        F.col("response.payload_bytes").alias("payload_bytes"), F.col("response.payload_digest").alias("payload_digest"),
    )
    captures = write_table(captures, f"{folder}/captures")
    originals = captures.where("record_type = 'response'").select(
        F.col("capture_id").alias("refers_to_id"), F.col("page_id").alias("refers_to")
    )
    return captures.join(originals, "refers_to_id", "left").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, root, "documents")
    model = language.train(docs.select("doc_id", "text", "lang").where(~held_out()))
    found = language.identify(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


def whitened_vectors(vectors: DataFrame) -> DataFrame:
    """One row per embedding (vec_id, vector) and whitened component, with the fit's quality beside it."""
    model = whitening.fit(vectors, "vector", COMPONENTS)
    shares = F.lit((model.variances / (model.total_variance or 1.0)).tolist()).cast("array<double>")
    return whitening.whiten(vectors, model, "vector", keep=["vec_id"]).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.rows).cast("bigint").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def periodic_documents(docs: DataFrame) -> DataFrame:
    """The runs of repeated words in each text of (doc_id, text), with a digest of the text without them."""
    line = F.transform("runs", lambda r: F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")))
    longest = F.col("longest")
    return periodicity.find_runs(docs, keep=["doc_id"]).select(
        "doc_id", "n_runs", longest.start.alias("start"), longest.length.alias("length"), longest.period.alias("period"),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(line, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where the tokens of every document stand in training sequences of equal length."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    pieces = packing.pack_texts(docs, packing.load_tokenizer(), size=SEQUENCE, keep=["doc_id"])
    return pieces.select(
        "doc_id", "start", "length", F.crc32("piece_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
