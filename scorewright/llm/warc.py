"""WARC archives that store every repeated payload once.

Record headers, never payloads, are grouped by payload digest. The newest
record of each group keeps its payload as a ``response``; the others become
``revisit`` records that refer to it. Archives are plain WARC/1.1 files.
"""

from __future__ import annotations

import hashlib
import re
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewright.llm.batches import stored

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
RECORDS_PER_FILE = 2000
SCHEMA = ("record_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
          "url string, payload binary")


def resolve_revisits(headers: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to`` to headers (record_id, payload_bytes, payload_digest).

    Among equal payloads of at least ``min_bytes`` the record with the
    largest id is the original (null there); the others refer to it. The
    originals are found by an aggregate that combines within tasks first, so
    a payload that a third of all records share stays cheap.
    """
    originals = (headers.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
                 .agg(F.max("record_id").alias("original"), F.count("*").alias("copies"))
                 .where("copies > 1").drop("copies"))
    refers = F.when((F.col("payload_bytes") >= min_bytes) & (F.col("original") != F.col("record_id")), F.col("original"))
    return headers.join(originals, "payload_digest", "left").withColumn("refers_to", refers).drop("original")


def _line(name: str, value: Column) -> Column:
    """A header line; nothing if the value is null. Line breaks inside a value become blanks."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def _record_name(record_id: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(record_id.cast("string"), F.lit("none")), F.lit(">"))


def write_archives(pages: DataFrame, path: str, min_bytes: int = 1000, written_at: datetime | None = None) -> None:
    """Write one record per row of ``pages`` (page_id, url, html).

    The payload is the html in UTF-8, empty if null. Null urls leave out the
    target line. A null page_id is written as ``none`` and never becomes an
    original. Other columns are not read.
    """
    records = pages.select(F.col("page_id").alias("record_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    records = records.withColumns({"payload_bytes": F.octet_length("html").cast("long"), "payload_digest": F.sha1("html")})
    headers = records.where("record_id is not null").select("record_id", "payload_bytes", "payload_digest")
    revisits = stored(resolve_revisits(headers, min_bytes).where("refers_to is not null").select(
        "record_id", "payload_digest", "refers_to"), "revisits").distinct()
    # An id may repeat with another payload, which must be written.
    records = records.join(revisits, ["record_id", "payload_digest"], "left")

    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    _line("Content-Length", F.col("payload_bytes")), F.lit("\r\n"))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    record = F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_name(F.col("record_id"))), _line("WARC-Date", F.lit(date)),
        _line("WARC-Target-URI", F.col("url")), _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _line("WARC-Refers-To", F.when(revisit, _record_name(F.col("refers_to")))),
        _line("WARC-Profile", F.when(revisit, F.lit(PROFILE))), F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _line("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)
    # Spark closes every row with the line separator, which here is the end of a WARC record.
    (records.select(record.alias("record")).write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(data: bytes):
    """Headers (a dict) and block of every record, found by their lengths."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        at = end + 4 + int(headers["Content-Length"])
        yield headers, data[end + 4:at]
        at += len(RECORD_END)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the archives below ``path``, with the digest and size of
    each payload as stored (revisits: as their headers state them)."""
    def parse(batches):
        import gzip

        def number(name):
            found = re.fullmatch(r"<urn:record:(-?\d+)>", name or "")
            return int(found[1]) if found else None

        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in parse_records(gzip.decompress(content.as_buffer())):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    revisit = headers["WARC-Type"] == "revisit"
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest()
                    rows.append((number(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"],
                                 number(headers.get("WARC-Refers-To")), headers.get("WARC-Target-URI"), payload))
                    if len(rows) == 500:
                        yield _batch(rows)
                        rows = []
                if rows:
                    yield _batch(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
