"""Web archives: writing pages as WARC records and assembling the records into captures again.

A capture is three records: the request, the response (or a revisit, when an earlier response
has the same payload) and metadata.  The request and the metadata name the response in their
``WARC-Concurrent-To`` header, which is what joins them when an archive is read.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Every WARC record ends with two line breaks; Spark's text writer puts them after each row.
RECORD_END = "\r\n\r\n"
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 30_000
BATCH_BYTES = 8 << 20

RECORD_SCHEMA = (
    "record_type string, record_id string, concurrent_to string, refers_to string, target_uri string, date string, "
    "payload_digest string, payload_bytes long, fields map<string,string>, payload string"
)


def _record_id(kind: str) -> Column:
    """A name-based UUID of the capture and the record's kind."""
    digest = F.md5(F.concat(F.lit(kind + " "), F.col("capture")))
    parts = [F.substring(digest, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _record(kind: Column | str, record_id: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """The text of one record but for its end; headers with a null value are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Date", F.col("date")), *headers,
             ("Content-Length", F.octet_length(block).cast("string"))]
    head = F.concat_ws("\r\n", F.lit("WARC/1.1"), *(F.concat(F.lit(name + ": "), value) for name, value in lines))
    return F.concat(head, F.lit("\r\n\r\n"), block)


def write_archive(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write every page as request, response and metadata records into gzipped files in the new
    folder ``path``.

    The payload is the page's text in UTF-8; null counts as empty.  Of pages with equal payloads
    of at least 100 bytes the one with the smallest id gets the response; the others become
    revisits that name it and store no payload.  Rows that repeat an id, address and text are
    one capture.  A page with a null id never stands for others.  Other columns are ignored.
    """
    rows = pages.select(
        F.col(id_col).cast("string").alias("page"), F.col(id_col).alias("id"),
        F.regexp_replace(F.col(url_col), r"[\r\n]", "%0A").alias("url"), F.coalesce(html_col, F.lit("")).alias("html"),
    ).withColumns({"digest": F.sha2("html", 256), "bytes": F.octet_length("html").cast("long")})
    first = (
        rows.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1 and first_id is not null")
        .select("digest", "first_id")
    )
    marked = rows.join(first, "digest", "left").withColumns({
        "capture": F.concat_ws(" ", F.coalesce("page", F.lit("-")), "digest", "url"),
        "date": F.lit(date),
        "original": F.when(F.col("first_id") != F.coalesce("id", F.lit(None)), F.col("first_id").cast("string")),
    }).withColumn("original", F.when(F.col("id").isNull(), F.col("first_id").cast("string")).otherwise(F.col("original")))
    response_id = _record_id("response")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "),
        F.col("bytes").cast("string"), F.lit("\r\n\r\n"),
    )
    uri = ("WARC-Target-URI", F.col("url"))
    request = _record("request", _record_id("request"), [
        uri, ("WARC-Concurrent-To", response_id), ("Content-Type", F.lit("application/http; msgtype=request")),
    ], F.lit("GET / HTTP/1.1\r\n\r\n"))
    response = _record(
        F.when(F.col("original").isNull(), "response").otherwise("revisit"), response_id, [
            uri, ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
            ("WARC-Profile", F.when(F.col("original").isNotNull(), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            ("Content-Type", F.lit("application/http; msgtype=response")),
        ], F.when(F.col("original").isNull(), F.concat(http, "html")).otherwise(http))
    metadata = _record("metadata", _record_id("metadata"), [
        uri, ("WARC-Concurrent-To", response_id), ("Content-Type", F.lit("application/warc-fields")),
    ], F.concat_ws("\r\n", F.concat(F.lit("page: "), "page"), F.concat(F.lit("original-page: "), "original")))
    (
        marked.select(F.explode(F.array(request, response, metadata)).alias("value"))
        .write.option("lineSep", RECORD_END).option("compression", "gzip")
        .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)
    )


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an uncompressed archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, stream.read(int(headers.get("content-length", 0)))


def _fields(text: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in text.decode("utf-8", "replace").splitlines() if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _row(headers: dict[str, str], block: bytes, with_payload: bool) -> dict:
    """The record as a row of ``RECORD_SCHEMA``; digest and size are those of the full payload."""
    kind = headers.get("warc-type")
    row = {
        "record_type": kind, "record_id": headers.get("warc-record-id"),
        "concurrent_to": headers.get("warc-concurrent-to"), "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"), "date": headers.get("warc-date"),
    }
    if kind in ("response", "revisit"):
        head, _, payload = block.partition(b"\r\n\r\n")
        fields = _fields(head)
        row["fields"] = list(fields.items())
        if kind == "response":
            row |= {"payload_digest": hashlib.sha256(payload).hexdigest(), "payload_bytes": len(payload)}
            row["payload"] = payload.decode("utf-8", "replace") if with_payload else None
        else:
            row["payload_digest"] = headers.get("warc-payload-digest", "").removeprefix("sha256:") or None
            row["payload_bytes"] = int(fields["content-length"]) if "content-length" in fields else None
    else:
        row["fields"] = list(_fields(block).items())
    return row


def read_records(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the gzipped or plain archives in ``path`` (see ``RECORD_SCHEMA``).

    A file is read by one task and record by record, so files should be of moderate size.
    """
    strings = ("record_type", "record_id", "concurrent_to", "refers_to", "target_uri", "date", "payload_digest")
    schema = pa.schema(
        [(name, pa.string()) for name in strings]
        + [("payload_bytes", pa.int64()), ("fields", pa.map_(pa.string(), pa.string())), ("payload", pa.string())]
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = io.BytesIO(content.as_py())
                stream = gzip.GzipFile(fileobj=raw) if raw.getbuffer()[:2] == b"\x1f\x8b" else raw
                rows, size = [], 0
                for headers, block in parse_records(io.BufferedReader(stream, 1 << 20)):
                    rows.append(_row(headers, block, with_payload))
                    size += len(block) if with_payload else 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: ``capture_id``, ``request``, ``response`` and ``metadata``.

    Request and metadata records belong to the response or revisit that they are concurrent to.
    A part without its record is null, records without any id are left out, and records that
    repeat an id and kind count once.
    """
    def part(*kinds: str) -> Column:
        columns = [c for c in records.columns if c != "fields"]
        values = F.struct(*columns, F.array_sort(F.map_entries("fields")).alias("fields"))
        return F.max(F.when(F.col("record_type").isin(*kinds), values))

    return (
        records.withColumn("capture_id", F.coalesce("concurrent_to", "record_id"))
        .where(F.col("capture_id").isNotNull() & F.col("record_type").isin("request", "response", "revisit", "metadata"))
        .groupBy("capture_id")
        .agg(part("request").alias("request"), part("response", "revisit").alias("response"), part("metadata").alias("metadata"))
    )


def field(part: str, name: str) -> Column:
    """The value of a named field of a capture's part, else null."""
    return F.element_at(F.map_from_entries(F.col(part)["fields"]), name)
