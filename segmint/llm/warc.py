"""Write pages to web archives (WARC) and read them back in chunks.

Archives are written and read by Spark's text source, so they can lie in any
store that Spark reaches and a lost task is simply run again.  Payloads pass
through as chunks: a long page is written line by line, and reading gives rows
of record, chunk number and digest so far, never a whole record at once.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.sources.workspace import new_folder

#: Longer records are written line by line; chunks read back have at most this many bytes.
CHUNK_BYTES = 1 << 20
CRLF = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text in UTF-8 as 32 upper-case base-32 characters."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    """A header line; values lose control characters, and null values their line."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\x00-\x1f\x7f]", "%20"), F.lit(CRLF))


def write_archive(pages: DataFrame, path: str, captured: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` (page_id, url, html) to gzipped archives under ``path``.

    Of pages with equal payloads the one with the largest id is a response; the
    others revisit it and keep only their headers.  Null payloads count as
    empty, pages without a url get no target header.  Rows that repeat the
    largest id are all responses.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), base32_sha1(html).alias("digest"), F.octet_length(html).alias("bytes"))
    groups = pages.groupBy("digest").agg(F.max("page_id").alias("kept_id"), F.count("*").alias("pages")).where("pages > 1")
    pages = pages.join(groups.select("digest", "kept_id"), "digest", "left")
    revisit = F.coalesce(F.col("page_id") < F.col("kept_id"), F.lit(False))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "), F.col("bytes"), F.lit(CRLF * 2))
    block = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))
    optional = (
        _header("WARC-Target-URI", F.col("url")),
        F.when(revisit, _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("kept_id"), F.lit(">")))),
        F.when(revisit, F.lit(f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest{CRLF}")),
    )
    head = F.concat(
        F.lit(f"WARC/1.1{CRLF}WARC-Type: "),
        F.when(revisit, "revisit").otherwise("response"),
        F.concat(F.lit(f"{CRLF}WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(f">{CRLF}WARC-Date: {captured}{CRLF}")),
        *(F.coalesce(line, F.lit("")) for line in optional),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest"), F.lit(f"{CRLF}Content-Type: application/http; msgtype=response{CRLF}Content-Length: ")),
        block.cast("string"),
        F.lit(CRLF * 2),
        http,
    )
    record = F.concat(head, F.when(revisit, "").otherwise(F.col("html")), F.lit("\r\n\r"))  # the writer ends each row with \n
    lines = F.when(F.octet_length(record) > CHUNK_BYTES, F.split(record, "\n", -1)).otherwise(F.array(record))
    pages.select(F.explode(lines)).write.option("lineSep", "\n").option("compression", "gzip").text(path)


def _number(value: str | None) -> int | None:
    """The page id in a record id."""
    digits = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


class _Record:
    """State of the record that is being read: its headers, and the payload as far as it came."""

    def __init__(self):
        self.warc: dict[str, str] = {}
        self.http: dict[str, str] = {}
        self.part = "warc"
        self.left = 0
        self.number = 0
        self.seen = 0
        self.sha1 = hashlib.sha1()
        self.held = bytearray()

    def take(self, line: bytes) -> Iterator[tuple]:
        """Read the next line with its line end; give the chunks that it completes."""
        if self.part == "warc":
            if line == b"\r\n" and self.warc:
                self.part, self.left = "http", int(self.warc["content-length"])
            elif b":" in line:
                name, _, value = line.decode().partition(":")
                self.warc[name.lower()] = value.strip()
            return
        own, self.left = line[: self.left], max(0, self.left - len(line))
        if self.part == "http":
            if own == b"\r\n":
                self.part = "payload"
            elif b":" in own:
                name, _, value = own.decode().partition(":")
                self.http[name.lower()] = value.strip()
        else:
            self.held += own
        while len(self.held) > CHUNK_BYTES:
            yield self._chunk(self.held[:CHUNK_BYTES], False)
            del self.held[:CHUNK_BYTES]
        if not self.left:
            yield self._chunk(self.held, True)
            self.part = "over"

    def _chunk(self, data: bytearray, last: bool) -> tuple:
        self.sha1.update(data)
        self.seen += len(data)
        self.number += 1
        revisit = self.warc["warc-type"] == "revisit"
        digest = self.warc["warc-payload-digest"].removeprefix("sha1:") if revisit else base64.b32encode(self.sha1.digest()).decode()
        size = int(self.http.get("content-length", 0)) if revisit else self.seen
        refers = _number(self.warc.get("warc-refers-to"))
        return _number(self.warc["warc-record-id"]), self.number - 1, bytes(data), size, digest, last, self.warc["warc-type"], refers


CHUNK_SCHEMA = "page_id long, chunk int, data binary, payload_bytes long, payload_digest string, last boolean, record_type string, refers_to long"
_ARROW = (pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.string(), pa.bool_(), pa.string(), pa.int64())


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read archives as a table of chunks.

    Each row has the record's page id, chunk number, data, and length and digest
    of the payload up to and with this chunk; the row flagged ``last`` has those of the
    whole payload.  Revisits have one chunk without data and the length and
    digest of the payload they refer to.  ``payloads=False`` gives only last
    chunks, without data.
    """

    def scan(batches):
        record, rows, held = _Record(), [], 0
        for batch in batches:
            for line in batch.column(0).cast(pa.binary()):
                line = line.as_py() + b"\n"
                if record.part == "over" and line.startswith(b"WARC/"):
                    record = _Record()
                if record.part == "over":
                    continue
                for row in record.take(line):
                    if payloads or row[5]:
                        rows.append(row if payloads else (*row[:2], None, *row[3:]))
                        held += len(row[2]) if payloads else 0
                if len(rows) >= 5_000 or held > 8 * CHUNK_BYTES:
                    yield _rows(rows)
                    rows, held = [], 0
        if rows:
            yield _rows(rows)

    def _rows(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ARROW)], names=[c.split()[0] for c in CHUNK_SCHEMA.split(", ")])

    # Gzipped files are never split, so a task sees every record of a file whole and in order.
    return spark.read.option("lineSep", "\n").text(path).mapInArrow(scan, CHUNK_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every record."""
    path = new_folder(spark)
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)
    records = read_archive(spark, path, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
