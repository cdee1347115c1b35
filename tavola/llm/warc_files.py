"""Web pages as WARC archives in which every record can be read by itself.

Pages are written as WARC 1.1 records, each file one gzip stream.  Such a file can
only be read from its start, as can many archives from elsewhere.  The normaliser
inflates each file's stream once, writes every record as a gzip member of its own
and lists where each member lies in an index beside the archives, so readers can
fetch any record alone and share one large archive between many tasks.

Only the archives that the index names count.  Each try of a task writes under names
of its own and the index is committed by Spark, so what a lost executor leaves behind
is never read.
"""

from __future__ import annotations

import gzip
import posixpath
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tavola.llm.texts import read_table, removing_shuffles
from tavola.session import new_run_dir

RECORD_END = "\r\n\r\n"
ARCHIVE_BYTES = 1 << 30
BYTES_PER_TASK = 1 << 24
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "source string, archive string, offset long, length long, complete boolean"
RECORD = "archive string, offset long, headers map<string,string>, http_headers map<string,string>, payload binary"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base 32: five hexadecimal digits are four digits to base 32."""
    digest = F.sha1(payload)
    digits = F.concat(*(F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def record_id(*parts: Column) -> Column:
    """A record's name, the same in every run for the same page and copy."""
    digits = F.md5(F.concat_ws("|", *(F.coalesce(p.cast("string"), F.lit("-")) for p in parts)))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _line(name: str, value: Column) -> Column:
    """A header line; null, and so left out, where the value is null.  Line breaks in a value would end it and are escaped."""
    value = F.replace(F.replace(value.cast("string"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit(f"{name}: "), value)


def _record(kind: str, date: str, page_id: Column, url: Column, name: Column, digest: Column, size: Column, payload: Column, *more: Column) -> Column:
    http = F.concat_ws("\r\n", F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"), _line("Content-Length", size))
    block = F.concat(http, F.lit(RECORD_END), payload)
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.lit(f"WARC-Type: {kind}"), _line("WARC-Record-ID", name), F.lit(f"WARC-Date: {date}"), _line("WARC-Target-URI", url),
        _line("Page-ID", page_id), _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), digest)), *more,
        F.lit("Content-Type: application/http; msgtype=response"), _line("Content-Length", F.octet_length(block)))
    return F.concat(head, F.lit(RECORD_END), block)


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """One WARC record, in ``value``, for every row of ``pages`` (page_id, url, html; a null html counts as empty).

    Of pages with the same content of at least ``least_bytes`` bytes, one with the
    largest ``page_id`` is a response, and all others are revisits that refer to it
    and hold no content.  Of rows that repeat in id and content too, one is the response.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce("html", F.lit(""))
    full = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), base32_sha1(html.cast("binary")).alias("digest"),
                        F.octet_length(html).alias("size"))
    latest = F.max(F.struct("page_id", "url"))
    # Copies are reduced to one before the shuffle; content moves once, and only once per different page.
    shared = full.where(F.col("size") >= least_bytes)
    kept = shared.groupBy("digest").agg(latest.alias("page"), F.first("html").alias("html"), F.first("size").alias("size"))
    response = _record("response", date, F.col("page.page_id"), F.col("page.url"), record_id(F.col("digest"), F.lit(0)), F.col("digest"), F.col("size"), F.col("html"))
    records = kept.select(response.alias("value"))
    if least_bytes > 0:
        name = record_id(F.uuid())
        records = records.union(full.where(F.col("size") < least_bytes).select(
            _record("response", date, F.col("page_id"), F.col("url"), name, F.col("digest"), F.col("size"), F.col("html"))))
    copies = shared.groupBy("digest", "size", "page_id", "url").agg(F.count("*").alias("n"))
    first = copies.groupBy("digest").agg(latest.alias("page"), F.sum("n").alias("all")).where(F.col("all") > 1).drop("all")
    itself = F.struct("page_id", "url").eqNullSafe(F.col("page"))
    revisits = copies.join(first, "digest").withColumn("n", F.col("n") - itself.cast("int")).where("n > 0").withColumn("copy", F.explode(F.expr("sequence(1, n)")))
    revisit = _record(
        "revisit", date, F.col("page_id"), F.col("url"), record_id(*map(F.col, ("digest", "copy", "page_id", "url"))), F.col("digest"), F.col("size"), F.lit(""),
        F.lit(f"WARC-Profile: {IDENTICAL_PAYLOAD}"), _line("WARC-Refers-To", record_id(F.col("digest"), F.lit(0))),
        _line("WARC-Refers-To-Target-URI", F.col("page.url")), _line("Refers-To-Page-ID", F.col("page.page_id")))
    return records.union(revisits.select(revisit))


def write_archives(records: DataFrame, folder: str) -> None:
    """Write records as archives of one gzip stream each."""
    with removing_shuffles(records.sparkSession):
        records.write.option("compression", "gzip").option("lineSep", RECORD_END).text(folder)


def storage(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def header_fields(head: bytes) -> list[tuple[str, str]]:
    """The named fields of a header block, names in lower case, without its first line."""
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return [(name.strip().lower(), value.strip()) for name, _, value in fields]


def records_of(pieces: Iterator[tuple[str, bytes]]) -> Iterator[tuple[str, bytes, bool]]:
    """Put records together from what lies between empty lines: source file, record, and whether it is complete.

    A record whose file ends too early comes out as far as it goes.
    """
    source, head, block, missing = None, b"", [], 0
    for file, piece in pieces:
        if head and file != source:
            yield source, RECORD_END.encode().join([head, *block]), False
            head = b""
        if not head:
            if not piece:
                continue
            source, head, block = file, piece, []
            missing = int(dict(header_fields(head)).get("content-length", 0)) + len(RECORD_END)
            continue
        block.append(piece)
        missing -= len(piece) + len(RECORD_END)
        if missing <= 0:
            yield source, RECORD_END.encode().join([head, *block]), True
            head = b""
    if head:
        yield source, RECORD_END.encode().join([head, *block]), False


def normalise_archives(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Rewrite all gzip archives of ``source`` with a member per record under ``folder``, and return the written index.

    The index tells each record's ``archive``, ``offset`` and ``length`` there, the file
    it comes from and whether that held all of it.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((file, piece) for batch in batches for file, piece in zip(batch["file"].to_pylist(), batch["piece"].to_pylist()))
        system, top = storage(folder)
        system.create_dir(posixpath.join(top, "archives"), recursive=True)
        records = records_of(pieces)
        record = next(records, None)
        while record:
            name, offset, rows = f"archives/{uuid.uuid4().hex}.warc.gz", 0, []
            with system.open_output_stream(posixpath.join(top, name), compression=None) as out:
                while record and offset < ARCHIVE_BYTES:
                    source, content, complete = record
                    member = gzip.compress(content + RECORD_END.encode(), mtime=0)
                    out.write(member)
                    rows.append((source, name, offset, len(member), complete))
                    offset += len(member)
                    record = next(records, None)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["source", "archive", "offset", "length", "complete"])

    pieces = spark.read.option("lineSep", RECORD_END).text(source).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece"))
    pieces.mapInArrow(rewrite, INDEX).write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records that ``index`` lists: where each lies, its header fields, and its payload behind the HTTP header.

    Field names are in lower case.  A record without an HTTP header has its whole block as payload.
    """

    fields = pa.map_(pa.string(), pa.string())
    schema = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("headers", fields), ("http_headers", fields), ("payload", pa.binary())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = storage(folder)
        rows, held, name, archive = [], 0, None, None
        for wanted, offset, length in (place for batch in batches for place in zip(*(c.to_pylist() for c in batch.columns))):
            if wanted != name:
                name, archive = wanted, system.open_input_file(posixpath.join(top, wanted))
            archive.seek(offset)
            record = gzip.decompress(archive.read(length)).removesuffix(RECORD_END.encode())
            head, _, payload = record.partition(RECORD_END.encode())
            http: list[tuple[str, str]] = []
            if payload.startswith(b"HTTP/"):
                http_head, _, payload = payload.partition(RECORD_END.encode())
                http = header_fields(http_head)
            rows.append((name, offset, header_fields(head), http, payload))
            held += len(payload)
            if held > BYTES_PER_TASK:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    parts = (index.agg(F.sum("length")).first()[0] or 0) // BYTES_PER_TASK + 1
    near = index.repartition(parts, "archive", F.floor(F.col("offset") / BYTES_PER_TASK)).sortWithinPartitions("archive", "offset")
    return near.select("archive", "offset", "length").mapInArrow(fetch, RECORD)


def archive_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write pages as archives with a member per record and describe every record as read back from them.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` of the page's full
    content, ``record_type``, the page that a revisit ``refers_to``, and ``folder``,
    ``archive`` and ``offset`` of the record.
    """
    spark = pages.sparkSession
    streams, folder = new_run_dir(spark, "warc-streams"), new_run_dir(spark, "warc")
    write_archives(page_records(pages, least_bytes), streams)
    records = read_records(normalise_archives(spark, streams, folder), folder)
    own = F.col("headers")["warc-type"] == "response"
    return records.select(
        F.col("headers")["page-id"].cast("long").alias("page_id"),
        F.when(own, F.octet_length("payload").cast("long")).otherwise(F.col("http_headers")["content-length"].cast("long")).alias("payload_bytes"),
        F.when(own, base32_sha1(F.col("payload"))).otherwise(F.split_part(F.col("headers")["warc-payload-digest"], F.lit(":"), F.lit(2))).alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"), F.col("headers")["refers-to-page-id"].cast("long").alias("refers_to"),
        F.lit(folder).alias("folder"), "archive", "offset")


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archives of all pages, checked by reading them back."""
    return archive_pages(read_table(spark, folder, "pages"))
