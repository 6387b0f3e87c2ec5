"""Web captures as WARC archives: writing pages, reading records, assembling transactions.

Every page becomes three records: the request, a metadata record and the response, or
a revisit where an earlier page has the same payload. Request and metadata name the
response they belong to (WARC-Concurrent-To). Reading joins the records through these
identifiers again, wherever they lie, and gives one nested row per capture.

Archives are gzip files under a folder that executors share, each of at most
`RECORDS_PER_FILE` records. One task reads a file, record by record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salarium.llm.tables import corpus_table, let
from salarium.plans import stage
from salarium.plans.stage import work_folder

RECORDS_PER_FILE = 15_000
#: Payload that a reading task gathers before it hands its records on.
BATCH_BYTES = 16_000_000
_BREAK = "\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

RECORD = (
    "record_id string, type string, concurrent_to string, refers_to string, url string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def base32_sha1(value: Column) -> Column:
    """The SHA-1 of a string's bytes in upper-case base32 (32 characters)."""

    def letters(digest: Column) -> Column:
        out = []
        for i in range(8):  # 5 hexadecimal digits are 4 letters
            bits = F.conv(F.substring(digest, 5 * i + 1, 5), 16, 10).cast("int")
            out += [F.substring(F.lit(_BASE32), F.shiftright(bits, s) % 32 + 1, F.lit(1)) for s in (15, 10, 5, 0)]
        return F.concat(*out)

    return let(F.sha1(value), letters)


def _record(kind: str, headers: dict[str, Column], block: Column) -> Column:
    lines = [F.lit(f"WARC/1.1{_BREAK}WARC-Type: {kind}{_BREAK}")]
    for name, value in headers.items():  # a null value leaves its header out
        clean = F.regexp_replace(value, "[\r\n]+", " ")
        lines.append(F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(_BREAK)), F.lit("")))
    length = F.octet_length(block).cast("string")
    return F.concat(*lines, F.lit("Content-Length: "), length, F.lit(_BREAK * 2), block)


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write `pages` (``page_id, url, html``) as WARC files in `folder`.

    Of pages with the same payload, the one with the smallest id is the response and
    the others revisit it. Equal rows are all responses. A null html is an empty
    payload; a null id counts as the largest.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html")))
    rank = F.struct(F.col("page_id").isNull().alias("none"), "page_id", F.coalesce("url", F.lit("")).alias("url"))
    firsts = pages.groupBy("digest").agg(F.min(rank).alias("first"), F.count("digest").alias("n"))
    # Stored first, so that Spark knows its size when it picks the join.
    shared = stage(firsts.where("n > 1").select("digest", "first"), "shared-payloads")

    def identity(page_id: Column, url: Column, digest: Column) -> Column:
        name = F.md5(F.concat_ws("|", F.coalesce(page_id.cast("string"), F.lit("-")), digest, url))
        parts = [F.substring(name, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
        return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))

    own = identity(F.col("page_id"), rank["url"], F.col("digest"))
    first = F.col("first")
    target = identity(first["page_id"], first["url"], F.col("digest"))
    pages = pages.join(shared, "digest", "left").withColumns(
        {"id": own, "original": F.when(first.isNotNull() & (target != own), target)}
    )
    written = F.date_format(F.to_utc_timestamp(F.now(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    page = {"WARC-Date": written, "WARC-Target-URI": F.col("url")}
    answer = page | {
        "WARC-Record-ID": F.col("id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    revisit = answer | {"WARC-Refers-To": F.col("original"), "WARC-Profile": F.lit(_SAME_PAYLOAD)}
    http = f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK * 2}"

    def beside(kind: str, content: str) -> dict[str, Column]:
        return page | {
            "WARC-Record-ID": F.regexp_replace("id", ">$", f"#{kind}>"),
            "WARC-Concurrent-To": F.col("id"),
            "Content-Type": F.lit(content),
        }

    fields = F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(_BREAK)), F.lit(""))
    records = F.array(
        _record("request", beside("request", "application/http; msgtype=request"), F.lit(f"GET / HTTP/1.1{_BREAK * 2}")),
        F.when(
            F.col("original").isNull(), _record("response", answer, F.concat(F.lit(http), F.col("html")))
        ).otherwise(_record("revisit", revisit, F.lit(http))),
        _record("metadata", beside("metadata", "application/warc-fields"), fields),
    )
    # Two line breaks end a record, which the text writer puts after each row.
    pages.select(F.explode(records)).write.option("lineSep", _BREAK * 2).option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(folder, compression="gzip")


def parse_records(archive: BinaryIO) -> Iterator[dict]:
    """The records of an unpacked archive, each as its headers and payload.

    The payload of an HTTP record is what follows its headers; nothing where they don't end.
    """
    while first := archive.readline():
        if not first.strip():  # the empty lines between records
            continue
        headers = {}
        while (line := archive.readline()).strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        block = archive.read(int(headers.get("content-length", 0)))
        if headers.get("content-type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        yield {"headers": headers, "payload": block}


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the gzip archives in `folder`, one row each, with the schema ``RECORD``.

    Digests are recomputed from the payload, but for revisits, which have none of their own.
    """
    names = [c.split()[0] for c in RECORD.split(", ")]
    types = [pa.string()] * 6 + [pa.int64(), pa.binary()]

    def row(headers: dict, payload: bytes) -> tuple:
        revisit = headers.get("warc-type") == "revisit"
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        return (
            headers.get("warc-record-id"),
            headers.get("warc-type"),
            headers.get("warc-concurrent-to"),
            headers.get("warc-refers-to"),
            headers.get("warc-target-uri"),
            headers.get("warc-payload-digest", "").removeprefix("sha1:") or None if revisit else digest,
            None if revisit else len(payload),
            payload,
        )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, held = [], 0
                for record in parse_records(gzip.open(io.BytesIO(content.as_py()))):
                    rows.append(row(**record))
                    held += len(record["payload"])
                    if len(rows) == 1000 or held > BATCH_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
                yield batch_of(rows)

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, type=t) for c, t in zip(columns, types)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``record_id`` and the nested records ``response, request, metadata``.

    The response may be a revisit. Request and metadata are null where no record
    names the response. Repeated captures keep a row each.
    """
    nested = F.struct("record_id", "type", "refers_to", "url", "payload_digest", "payload_bytes", "payload")
    answers = records.where("type IN ('response', 'revisit')").select("record_id", nested.alias("response"))

    def beside(kind: str) -> Column:
        return F.first(F.when(F.col("type") == kind, nested), ignorenulls=True).alias(kind)

    others = records.where("type IN ('request', 'metadata')").groupBy(F.col("concurrent_to").alias("record_id"))
    return answers.join(others.agg(beside("request"), beside("metadata")), "record_id", "left")


def capture_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and tell for each page how it was recorded."""
    pages = corpus_table(spark, tables_dir, "pages")
    folder = f"{work_folder(pages)}/salarium/archives/{uuid.uuid4().hex}"
    write_archives(pages, folder)
    records = stage(read_records(spark, folder).withColumn("payload", F.expr("if(type = 'metadata', payload, NULL)")), "records")
    captures = assemble_captures(records).select(
        F.regexp_extract(F.col("metadata.payload").cast("string"), r"page-id: (-?\d+)", 1).alias("page"),
        "response.*",
    )
    captures = captures.select(F.expr("try_cast(page AS long)").alias("page_id"), *captures.columns[1:])
    revisited = captures.where("type = 'revisit'").select(F.col("refers_to").alias("record_id")).distinct()
    originals = captures.join(revisited, "record_id", "left_semi").groupBy(F.col("record_id").alias("refers_to"))
    # Responses refer to nothing; their own ids keep them from meeting in one task.
    captures = captures.withColumn("refers_to", F.coalesce("refers_to", "record_id"))
    originals = originals.agg(F.min("page_id").alias("original_page"), F.min("payload_bytes").alias("original_bytes"))
    return captures.join(originals, "refers_to", "left").select(
        "page_id",
        F.coalesce("payload_bytes", "original_bytes").alias("payload_bytes"),
        "payload_digest",
        F.col("type").alias("record_type"),
        F.expr("if(type = 'revisit', original_page, NULL)").alias("refers_to"),
    )
