"""Web captures written to and read from WARC archives.

A capture is a transaction of several records: the request, the response (or a
revisit record, if the same payload was captured before) and metadata.  They
name each other as concurrent, wherever in the archives they stand, and are put
together by these names.
"""

from __future__ import annotations

import hashlib
import io
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import scratch_path

# A payload is stored once if it has this many bytes.
LEAST_REVISITED_BYTES = 100
BYTES_PER_FILE = 64_000_000

_LINE = "\r\n"
_MAIN = ("response", "revisit")
_RECORDS = (
    "type string, record_id string, concurrent_to array<string>, refers_to string, url string, date string, digest string, "
    "head string, payload binary, payload_bytes long, payload_digest string"
)


def _id(prefix: str, page_id: Column, digest: Column) -> Column:
    """A record id that follows from the page, so a repeated task writes the same."""
    name = F.md5(F.concat_ws("|", F.lit(prefix), F.coalesce(page_id.cast("string"), F.lit("none")), digest).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(name, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(headers: dict[str, Column], block: Column) -> Column:
    """The text of a record; headers that are null are left out."""
    length = F.octet_length(block).cast("string")
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in {**headers, "Content-Length": length}.items()]
    return F.concat(F.concat_ws(_LINE, F.lit("WARC/1.1"), *lines), F.lit(_LINE * 2), block)


def _one_line(value: Column) -> Column:
    """An address fit for a header: white space and control characters escaped."""
    return F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "\r", "%0D"), "\n", "%0A"), r"[\x00-\x20\x7F]", "%20")


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z") -> None:
    """Writes each page (page_id, url, html) as a capture, in compressed archives
    below ``path``.

    Of captures with equal payloads of 100 bytes or more, the one with the
    smallest page_id is stored; the others refer to it.  A null html is an empty
    payload, a null url is left out, and a null page_id comes after all others.
    """
    html = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha2(html.cast("binary"), 256).alias("digest"), F.octet_length(html).alias("bytes"))
    size = digests.agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")).first()
    # Written, so that Spark knows how few they are before it decides to move pages.
    repeated = scratch_path(pages.sparkSession, "repeated-payloads")
    digests.where(F.col("bytes") >= LEAST_REVISITED_BYTES).groupBy(F.col("digest").alias("stored_digest")).agg(
        F.min("page_id").alias("stored_id"), F.count("*").alias("n")
    ).where("n > 1").drop("n").write.parquet(repeated)
    repeated = pages.sparkSession.read.parquet(repeated)

    rows = pages.select("page_id", "url", html.alias("html")).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    rows = rows.join(repeated, F.col("digest") == F.col("stored_digest"), "left")
    page_id, digest, url = F.col("page_id"), F.col("digest"), _one_line(F.col("url"))
    capture = _id("response", page_id, digest)
    revisit = F.col("stored_id").isNotNull() & ~page_id.eqNullSafe(F.col("stored_id"))
    common = {"WARC-Date": F.lit(date), "WARC-Target-URI": url}
    payload = {"WARC-Payload-Digest": F.concat(F.lit("sha256:"), digest)}
    http = {"Content-Type": F.lit("application/http; msgtype=response")}
    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "), F.octet_length("html").cast("string"), F.lit(_LINE * 2)
    )
    response = _record({"WARC-Type": F.lit("response"), "WARC-Record-ID": capture, **common, **payload, **http}, F.concat(head, "html"))
    again = _record(
        {
            "WARC-Type": F.lit("revisit"), "WARC-Record-ID": capture, **common, **payload, **http,
            "WARC-Refers-To": _id("response", F.col("stored_id"), digest),
            "WARC-Profile": F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        },
        head,
    )
    host = F.regexp_extract(url, "://([^/?#]*)", 1)
    target = F.coalesce(F.nullif(F.regexp_extract(url, "://[^/?#]*([^#]*)", 1), F.lit("")), F.lit("/"))
    request = _record(
        {
            "WARC-Type": F.lit("request"), "WARC-Record-ID": _id("request", page_id, digest), "WARC-Concurrent-To": capture, **common,
            "Content-Type": F.lit("application/http; msgtype=request"),
        },
        F.concat(F.lit("GET "), F.coalesce(target, F.lit("/")), F.lit(f" HTTP/1.1{_LINE}Host: "), F.coalesce(host, F.lit("")), F.lit(_LINE * 2)),
    )
    metadata = _record(
        {
            "WARC-Type": F.lit("metadata"), "WARC-Record-ID": _id("metadata", page_id, digest), "WARC-Concurrent-To": capture, **common,
            "Content-Type": F.lit("application/warc-fields"),
        },
        F.concat(F.lit("page-id: "), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(_LINE)),
    )
    records = F.concat_ws(_LINE * 2, request, F.when(revisit, again).otherwise(response), metadata)
    per_file = max(1, int(BYTES_PER_FILE * size.n / max(size.bytes or 0, 1))) if size.n else 1
    rows.select(records.alias("value")).write.options(lineSep=_LINE * 2, compression="gzip", maxRecordsPerFile=per_file).text(path)


class _Unzipped(io.RawIOBase):
    """The contents of gzip members one after another, a little at a time."""

    def __init__(self, data: bytes) -> None:
        self.data, self.position, self.member = memoryview(data), 0, None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while True:
            if self.member is None or self.member.eof:
                if self.member is not None:
                    self.position -= len(self.member.unused_data)
                if self.position >= len(self.data):
                    return 0
                self.member, self.rest = zlib.decompressobj(31), b""
            if not self.rest:
                self.rest = bytes(self.data[self.position : self.position + 65536])
                self.position += len(self.rest)
                if not self.rest:
                    raise ValueError("the archive ends within a compressed member")
            out = self.member.decompress(self.rest, len(buffer))
            self.rest = self.member.unconsumed_tail
            if out:
                buffer[: len(out)] = out
                return len(out)


def _records(archive: BinaryIO) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """The headers and block of each record; a file cut short is an error."""
    while line := archive.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers: list[tuple[str, str]] = []
        while (line := archive.readline()).strip():
            text = line.decode("utf-8", "replace").rstrip("\r\n")
            if text[0] in " \t" and headers:
                headers[-1] = (headers[-1][0], f"{headers[-1][1]} {text.strip()}")
            else:
                name, _, value = text.partition(":")
                headers.append((name.strip().lower(), value.strip()))
        length = int(dict(headers).get("content-length", "-1"))
        block = archive.read(length) if length >= 0 else b""
        if length < 0 or len(block) < length:
            raise ValueError("the archive ends within a record")
        yield headers, block


def _row(headers: list[tuple[str, str]], block: bytes, with_payloads: bool) -> tuple:
    """A record as a row; ``head`` is its HTTP head or, for metadata, its fields."""
    fields = dict(headers)
    kind, head, payload = fields.get("warc-type", ""), None, block
    if fields.get("content-type", "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        head = head.decode("utf-8", "replace")
    elif kind == "metadata":
        head = block.decode("utf-8", "replace")
    stored = kind == "response"
    declared = fields.get("warc-payload-digest", "").partition(":")[2].lower() or None
    return (
        kind, fields.get("warc-record-id"), [value for name, value in headers if name == "warc-concurrent-to"], fields.get("warc-refers-to"),
        fields.get("warc-target-uri"), fields.get("warc-date"), declared, head, payload if with_payloads and stored else None,
        len(payload) if stored else None, hashlib.sha256(payload).hexdigest() if stored else None,
    )


def read_records(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """All records of the archives below ``path``, plain or compressed.

    A file is read by one task and must be smaller than 2 GB, as Spark holds it in
    one value; the records in it are read one at a time.
    """
    names = [field.split()[0] for field in _RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.string(), pa.list_(pa.string()), *[pa.string()] * 5, pa.binary(), pa.int64(), pa.string()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types, strict=True)], names=names)

        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1), strict=True):
                data, rows, size = content.as_py(), [], 0
                archive = io.BufferedReader(_Unzipped(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
                try:
                    for headers, block in _records(archive):
                        rows.append(_row(headers, block, with_payloads))
                        size += 500 + (len(block) if with_payloads else 0)
                        if size > 16_000_000:
                            yield batch_of(rows)
                            rows, size = [], 0
                except (ValueError, zlib.error) as error:
                    raise ValueError(f"{name.as_py()}: {error}") from error
                if rows:
                    yield batch_of(rows)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(read, _RECORDS)


def read_captures(spark: SparkSession, path: str, with_payloads: bool = True) -> DataFrame:
    """One row for each capture in the archives below ``path``.

    ``capture_id``, ``record_type`` (response or revisit), ``url``, ``date`` and the
    structs ``request``, ``response`` and ``metadata``; a record that is missing is
    null.  The response holds the payload's size and digest, for a revisit those of
    the payload it refers to, in ``refers_to``.  A record may name several others,
    and either side may do so.  Records with one id are one record.
    """
    # Written once, as several joins read it, and archives are slow to take apart.
    stored = scratch_path(spark, "archive-records")
    read_records(spark, path, with_payloads).write.parquet(stored)
    records = spark.read.parquet(stored)
    main = records.where(F.col("type").isin(*_MAIN)).dropDuplicates(["record_id"])
    others = records.where(F.col("type").isin("request", "metadata"))
    named = others.select(F.explode("concurrent_to").alias("capture_id"), F.struct("record_id", "type", "head").alias("other"))
    naming = (
        main.select(F.col("record_id").alias("capture_id"), F.explode("concurrent_to").alias("other_id"))
        .join(others, F.col("other_id") == F.col("record_id"))
        .select("capture_id", F.struct("record_id", "type", "head").alias("other"))
    )
    parts = named.unionByName(naming).groupBy("capture_id").agg(
        F.min(F.when(F.col("other.type") == "request", F.struct("other.record_id", F.col("other.head").alias("http_head")))).alias("request"),
        F.min(F.when(F.col("other.type") == "metadata", F.struct("other.record_id", F.col("other.head").alias("fields")))).alias("metadata"),
    )
    # A stored payload may have any number of revisits: its row is small, and Spark splits theirs.
    referred = main.where(F.col("type") == "response").select(
        F.col("record_id").alias("referred_id"), F.col("payload_bytes").alias("referred_bytes"), F.col("payload_digest").alias("referred_digest")
    ).join(main.select(F.col("refers_to").alias("referred_id")).distinct(), "referred_id", "left_semi")
    whole = main.join(parts, F.col("record_id") == F.col("capture_id"), "left").join(referred, F.col("refers_to") == F.col("referred_id"), "left")
    return whole.select(
        F.col("record_id").alias("capture_id"), F.col("type").alias("record_type"), "url", "date", "refers_to", "request",
        F.struct(
            F.col("head").alias("http_head"), "payload", F.coalesce("payload_bytes", "referred_bytes").alias("payload_bytes"),
            F.coalesce("payload_digest", "referred_digest", "digest").alias("payload_digest"),
        ).alias("response"),
        "metadata",
    )


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archives the pages below ``path``, reads the archives back, and says of each
    page how it is stored: page_id, payload_bytes, payload_digest, record_type, and
    in ``refers_to`` the page whose response a revisit repeats.

    Rows that agree in page_id and html are one capture, so they give one row; an
    empty table gives none.  Further columns are ignored.
    """
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    captures = read_captures(pages.sparkSession, path, with_payloads=False).select(
        "capture_id", "record_type", F.col("refers_to").alias("stored_as"), "response.payload_bytes", "response.payload_digest",
        F.nullif(F.regexp_extract("metadata.fields", "^page-id: ([^\r\n]*)", 1), F.lit("")).cast(kind).alias("page_id"),
    )
    stored = scratch_path(pages.sparkSession, "captures")
    captures.write.parquet(stored)
    captures = pages.sparkSession.read.parquet(stored)
    referred = captures.join(captures.select(F.col("stored_as").alias("capture_id")).distinct(), "capture_id", "left_semi")
    referred = referred.select(F.col("capture_id").alias("stored_as"), F.col("page_id").alias("refers_to"))
    return captures.join(referred, "stored_as", "left").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
