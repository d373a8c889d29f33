"""Web archives: pages written as WARC records and read back as captures.

Every page becomes a transaction of three records: the request, the response and
metadata. Request and metadata name the response they belong to in
``WARC-Concurrent-To``. A page whose payload another page already holds is
written as a revisit, which refers to that response and has no payload.

Records are text, so Spark's own text writer makes the archives, with the blank
lines that end a record as line separator. Files are gzip-compressed, hold about
``file_bytes`` of payload and are committed like any other Spark output. Archives
of any size are read as a stream of lines, one record in memory at a time, and
reading follows the declared lengths, whatever a payload contains.

A NULL payload is empty; NULL addresses and page ids are left out of the records.
Every row is a capture of its own, also where page ids are NULL or repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmarket.llm.tasks import column, ship
from jobmarket.storage import run_dir, write_table

ship(__name__)

RECORDS = """
    type string, record_id string, concurrent_to string, refers_to string, target_uri string, date string,
    head string, payload binary, payload_bytes bigint, payload_digest string
"""


def _lines(*fields: tuple[str, Column | str]) -> Column:
    """Header lines of the named values; NULL values are left out, line breaks inside them too."""
    values = [(name, F.lit(v) if isinstance(v, str) else v.cast("string")) for name, v in fields]
    return F.array_join(
        F.array_compact(F.array(*[
            F.concat(F.lit(f"{name}: "), F.regexp_replace(v, r"[\r\n]+", " "), F.lit("\r\n")) for name, v in values
        ])),
        "",
    )


def _record(kind: Column | str, ident: Column, content_type: str, block: Column, *fields: tuple[str, Column | str]) -> Column:
    head = _lines(
        ("WARC-Type", kind), ("WARC-Record-ID", ident), *fields,
        ("Content-Type", content_type), ("Content-Length", F.octet_length(block)),
    )
    return F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n"), block)


def _record_id(kind: str, run: str, row: Column) -> Column:
    """The record id of a row in the archives of one run."""
    digest = F.md5(F.concat(F.lit(f"{kind}:{run}:"), row.cast("string")))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def revisits(rows: DataFrame, least_bytes: int) -> DataFrame:
    """(row, original) of rows whose payload of at least ``least_bytes`` another row is to hold.

    Of equal payloads that is the row with the largest page id.
    """
    held = rows.select("row", "page", "digest", "n").where(F.col("n") >= least_bytes)
    last = held.groupBy("digest", "n").agg(
        F.max(F.struct("page", "row")).alias("last"), F.count(F.lit(1)).alias("rows")
    ).where("rows > 1").select("digest", "n", F.col("last.row").alias("original"))
    return held.join(last, ["digest", "n"]).where("row != original").select("row", "original")


def write_archives(
    pages: DataFrame,
    folder: str,
    page: str = "page_id",
    url: str = "url",
    html: str = "html",
    date: str = "2027-01-01T00:00:00Z",
    least_revisit_bytes: int = 1000,
    file_bytes: int = 256 << 20,
) -> None:
    """Write ``pages`` as gzip-compressed archives into the new folder ``folder``."""
    spark = pages.sparkSession
    text = F.coalesce(column(html), F.lit(""))
    # Numbered rows are written first, so that they keep their numbers whatever is computed again.
    rows = write_table(pages.select(
        F.monotonically_increasing_id().alias("row"), column(page).alias("page"), column(url).alias("url"),
        text.alias("html"), F.sha1(text).alias("digest"), F.octet_length(text).alias("n"),
    ), f"{run_dir(spark, 'archive_rows')}/rows", "zstd")
    mean = rows.agg(F.avg("n")).first()[0] or 0
    rows = rows.join(revisits(rows, least_revisit_bytes), "row", "left")
    capture = _record_id("capture", folder, F.col("row"))
    seen = F.col("original").isNotNull()
    status = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("n").cast("string"), F.lit("\r\n\r\n"),
    )
    shared = [("WARC-Date", date), ("WARC-Target-URI", F.col("url"))]
    records = F.array(
        _record(
            "request", _record_id("request", folder, F.col("row")), "application/http;msgtype=request",
            F.concat(F.lit("GET / HTTP/1.1\r\n"), _lines(("Referer", F.col("url"))), F.lit("\r\n")),
            *shared, ("WARC-Concurrent-To", capture),
        ),
        _record(
            F.when(seen, "revisit").otherwise("response"), capture, "application/http;msgtype=response",
            F.when(seen, status).otherwise(F.concat(status, "html")),
            *shared, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            ("WARC-Refers-To", F.when(seen, _record_id("capture", folder, F.col("original")))),
        ),
        _record(
            "metadata", _record_id("metadata", folder, F.col("row")), "application/warc-fields",
            _lines(("pageId", F.col("page"))), *shared, ("WARC-Concurrent-To", capture),
        ),
    )
    (
        rows.select(F.explode(records).alias("value")).write
        .option("lineSep", "\r\n\r\n").option("compression", "gzip")
        .option("maxRecordsPerFile", 3 * max(1, int(file_bytes / (mean + 1000))))
        .text(folder)
    )


class Lines:
    """Lines that end in a line feed, read like a file."""

    def __init__(self, lines: Iterator[bytes]):
        self.lines, self.rest = lines, b""

    def readline(self) -> bytes:
        line, self.rest = self.rest or next(self.lines, b""), b""
        return line

    def read(self, size: int) -> bytes:
        parts = []
        while size and (line := self.readline()):
            parts.append(line[:size])
            self.rest = line[size:]
            size -= len(parts[-1])
        return b"".join(parts)


def parse(stream: Lines) -> Iterator[dict]:
    """The records of one uncompressed archive stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        head, payload = block.decode("utf-8", "replace"), None
        size, digest = None, fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if fields.get("content-type", "").startswith("application/http"):
            top, _, payload = block.partition(b"\r\n\r\n")
            head = top.decode("utf-8", "replace")
        if fields["warc-type"] == "response":
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        elif fields["warc-type"] == "revisit":
            declared = [x.partition(":")[2] for x in head.lower().split("\r\n") if x.startswith("content-length:")]
            size, payload = int(declared[0]) if declared else None, None
        yield {
            "type": fields["warc-type"], "record_id": fields["warc-record-id"],
            "concurrent_to": fields.get("warc-concurrent-to"), "refers_to": fields.get("warc-refers-to"),
            "target_uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
            "head": head, "payload": payload, "payload_bytes": size, "payload_digest": digest,
        }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the gzip-compressed archives in ``folder``.

    ``head`` is the HTTP header, or the whole block of other records.
    ``payload_bytes`` and ``payload_digest`` (SHA-1) are taken from the payload,
    for revisits from what the record declares. ``payloads=False`` leaves the
    payloads behind once they are measured.
    """
    kinds = {"payload": pa.binary(), "payload_bytes": pa.int64()}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORDS.split(",")]

        def batch(found: list[dict]) -> pa.RecordBatch:
            columns = [pa.array([r[n] for r in found], kinds.get(n, pa.string())) for n in names]
            return pa.RecordBatch.from_arrays(columns, names=names)

        lines = (
            (file, line + b"\n")
            for b in batches for file, line in zip(b["file"].to_pylist(), b["line"].to_pylist(), strict=True)
        )
        for _, own in groupby(lines, key=itemgetter(0)):
            held, size = [], 0
            for record in parse(Lines(map(itemgetter(1), own))):
                if not payloads:
                    record["payload"] = None
                held.append(record)
                size += len(record["head"]) + len(record["payload"] or b"")
                if size > 4 << 20:
                    yield batch(held)
                    held, size = [], 0
            yield batch(held)

    # Compressed files are not divided, so that a task reads the lines of each one in their order.
    lines = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.gz").text(folder)
    named = lines.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("line"))
    return named.mapInArrow(rows, RECORDS)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: (capture_id, request, response, metadata), the records nested.

    ``response`` holds the response or the revisit. Records of a kind that a
    transaction lacks are NULL.
    """
    whole = F.struct(*[F.col(c) for c in records.columns])

    def of(*kinds: str) -> Column:
        return F.first(F.when(F.col("type").isin(*kinds), whole), ignorenulls=True)

    return records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        of("request").alias("request"), of("response", "revisit").alias("response"), of("metadata").alias("metadata")
    )
