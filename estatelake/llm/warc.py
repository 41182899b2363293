"""Web archives: write pages as WARC records, normalise compressed archives, read them back.

Spark's text writer produces each archive as one gzip stream, which can only be
read from its start.  The normaliser inflates such a file once and rewrites
every record as a gzip member of its own, with an index of offsets beside it,
so that any record can then be read alone.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.session import ship_package, work_dir
from estatelake.sources.tables import table_path

# Payloads below this size are stored in full even when they repeat.
MIN_REVISIT_BYTES = 1000

CRLF = "\r\n"
RECORD_END = "\r\n\r\n"
CHUNK = 1 << 20

INDEX_SCHEMA = "archive string, offset long, length long, type string, record_id string"
READ_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
               "refers_to long")


def mark_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Add ``payload``, ``payload_bytes``, ``payload_digest`` and ``refers_to`` to pages.

    Of pages with equal payloads of at least ``min_bytes`` the one with the
    largest ``page_id`` keeps the payload; ``refers_to`` of the others is its
    id.  Only ids and digests are compared, never payloads.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    full = pages.select("page_id", "url", payload.alias("payload"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"),
                        F.sha1(payload).alias("payload_digest"))
    narrow = full.select("page_id", "payload_bytes", "payload_digest") \
        .filter(F.col("payload_bytes") >= min_bytes)
    kept = (narrow.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"),
                                                 F.count("*").alias("n"))
            .filter("n > 1").drop("n"))
    revisits = (narrow.join(kept, "payload_digest").filter("page_id < refers_to")
                .select("page_id", "refers_to").distinct())
    return full.join(revisits, "page_id", "left")


def record_text(date: str) -> F.Column:
    """The WARC record of a row of ``mark_revisits``, without the blank lines that end it.

    The record holds an HTTP response; a revisit keeps only its header, whose
    Content-Length still tells the size of the full payload.
    """
    revisit = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK" + CRLF + "Content-Type: text/html; charset=utf-8" + CRLF
                          + "Content-Length: "), F.col("payload_bytes"), F.lit(CRLF + CRLF))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]+", "%0A")
    return F.concat(
        F.lit("WARC/1.1" + CRLF + "WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(CRLF + "WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
        F.lit(">" + CRLF + "WARC-Date: " + date + CRLF + "WARC-Target-URI: "), uri,
        F.lit(CRLF + "WARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(revisit, F.concat(F.lit(CRLF + "WARC-Refers-To: <urn:page:"), "refers_to", F.lit(">")))
        .otherwise(""),
        F.lit(CRLF + "Content-Type: application/http;msgtype=response" + CRLF + "Content-Length: "),
        F.octet_length(block), F.lit(CRLF + CRLF), block)


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url``, ``html`` as gzipped WARC files, one gzip stream per file."""
    (mark_revisits(pages).select(record_text(date).alias("value")).write
     .option("compression", "gzip").option("lineSep", RECORD_END).text(folder))


def header_fields(head: bytes) -> dict[str, str]:
    """Header lines below the first one, by lower-case name."""
    lines = head.decode("utf-8", "replace").split(CRLF)[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}


class Normaliser:
    """Turns one inflated archive, fed in chunks, into one gzip member per record."""

    def __init__(self, sink, archive: str, level: int = 4):
        self.sink, self.archive, self.level = sink, archive, level
        self.index: list[dict] = []
        self.buffer, self.left, self.offset = b"", 0, 0
        self.member, self.fields, self.written = None, {}, 0

    def feed(self, data: bytes) -> None:
        self.buffer += data
        while self.buffer:
            if self.member is None:
                end = self.buffer.find(b"\r\n\r\n")
                if end < 0:
                    return
                self.fields = header_fields(self.buffer[:end])
                self.left = end + 4 + int(self.fields["content-length"]) + len(RECORD_END)
                self.member, self.written = zlib.compressobj(self.level, zlib.DEFLATED, 31), 0
            part = self.buffer[:self.left]
            self.buffer = self.buffer[len(part):]
            self.left -= len(part)
            self._write(self.member.compress(part))
            if self.left == 0:
                self._write(self.member.flush())
                self.index.append({"archive": self.archive, "offset": self.offset,
                                   "length": self.written, "type": self.fields["warc-type"],
                                   "record_id": self.fields["warc-record-id"]})
                self.offset += self.written
                self.member = None

    def _write(self, data: bytes) -> None:
        self.sink.write(data)
        self.written += len(data)

    def close(self) -> None:
        if self.member is not None or self.buffer:
            raise ValueError(f"{self.archive}: the last record is incomplete")


def inflate(stream) -> Iterator[bytes]:
    """Inflate a gzip file of one or more members in chunks of bounded size."""
    inflater = zlib.decompressobj(31)
    while data := stream.read(CHUNK):
        while data:
            if inflater.eof:
                inflater = zlib.decompressobj(31)
            yield inflater.decompress(data, CHUNK)
            data = inflater.unused_data if inflater.eof else inflater.unconsumed_tail
    if not inflater.eof:
        yield inflater.flush()
        if not inflater.eof:
            raise ValueError("the gzip stream is cut off")


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite gzipped WARC files record by record; returns the offset index.

    For each file of ``source``, ``target`` gets an archive of one gzip member
    per record and ``<archive>.index``, a JSON line per record.  Executors
    stream: neither a file nor a record is held whole.  Files appear under
    their final names only when complete, and a task that runs again writes
    the same bytes.  Executors reach both folders through Arrow's file systems.
    """
    ship_package(spark)

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, inside = fs.FileSystem.from_uri(path)
                out_system, folder = fs.FileSystem.from_uri(target)
                out_system.create_dir(folder, recursive=True)
                name = re.sub(r"(\.txt)?\.gz$", "", os.path.basename(path)) + ".warc.gz"
                draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
                with system.open_input_stream(inside, compression=None) as stream, \
                        out_system.open_output_stream(draft, compression=None) as sink:
                    work = Normaliser(sink, name)
                    for chunk in inflate(stream):
                        work.feed(chunk)
                    work.close()
                with out_system.open_output_stream(draft + ".index", compression=None) as sink:
                    for entry in work.index:
                        sink.write(json.dumps(entry).encode() + b"\n")
                out_system.move(draft, f"{folder}/{name}")
                out_system.move(draft + ".index", f"{folder}/{name}.index")
                yield pa.RecordBatch.from_arrays([pa.array([name])], names=["archive"])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source)
             .select("path"))
    files.mapInArrow(process, "archive string").write.format("noop").mode("overwrite").save()
    return spark.read.schema(INDEX_SCHEMA).option("pathGlobFilter", "*.index").json(target)


def page_number(urn: str | None) -> int | None:
    digits = re.search(r"urn:page:(-?\d+)", urn or "")
    return int(digits[1]) if digits else None


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read archived pages through their index: size, SHA-1 digest and kind of each payload.

    Size and digest of a response are computed from what is stored; a revisit
    has no payload, so they come from its header.
    """
    import hashlib
    ship_package(index.sparkSession)

    def process(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inside = fs.FileSystem.from_uri(folder)
        opened, source = None, None
        for batch in batches:
            rows = []
            for entry in batch.to_pylist():
                if entry["archive"] != opened:
                    if source is not None:
                        source.close()
                    opened = entry["archive"]
                    source = system.open_input_file(f"{inside}/{opened}")
                source.seek(entry["offset"])
                record = zlib.decompress(source.read(entry["length"]), 31)
                head, _, rest = record.partition(b"\r\n\r\n")
                fields = header_fields(head)
                http, _, payload = rest[:int(fields["content-length"])].partition(b"\r\n\r\n")
                if fields["warc-type"] == "response":
                    size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                else:
                    size = int(header_fields(http)["content-length"])
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                rows.append((page_number(fields["warc-record-id"]), size, digest, fields["warc-type"],
                             page_number(fields.get("warc-refers-to"))))
            if rows:
                page, size, digest, kind, refers = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(page, pa.int64()), pa.array(size, pa.int64()), pa.array(digest, pa.string()),
                     pa.array(kind, pa.string()), pa.array(refers, pa.int64())],
                    names=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    return index.select("archive", "offset", "length").mapInArrow(process, READ_SCHEMA)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, normalise the archives, and report what they then hold."""
    out = work_dir(spark, "archives")
    write_archives(spark.read.parquet(table_path(root, "pages")), f"{out}/streams")
    index = normalise_archives(spark, f"{out}/streams", f"{out}/records")
    return read_records(index, f"{out}/records")
