"""Web archives: write pages as WARC records and assemble captures from archives.

A capture is a transaction of three records: the request, the response (or a
revisit, if an equal payload is stored elsewhere) and metadata. Request and
metadata name the response in ``WARC-Concurrent-To``. Reading joins the three
on that identifier and gives one nested row per capture.

Archives are written by Spark's text writer to any storage that Spark reaches,
as gzipped files of at most ``RECORDS_PER_FILE`` records. Reading goes by each
record's ``Content-Length``, so payloads may hold anything, record headers
included.

Defined results: a NULL page counts as empty; among equal payloads the
greatest ``page_id`` is the response; a NULL address is written without a
target; line breaks in an address are percent-encoded.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.storage import stored

RECORDS_PER_FILE = 60_000
END = "\r\n"
NAMESPACE = uuid.UUID("5a1f3c0e-6b0d-4b8e-9a53-1c2f7f0c7d11")
HTTP_OK = f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}"
RECORD_FIELDS = ("record_id string, record_type string, concurrent_to string, refers_to string, "
                 "target_uri string, payload_digest string, payload_bytes long, fields string")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(page_id, kind: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{kind}:{page_id}')}>"


def _record(kind: str, record_id: str, block: str, media: str, date: str, **headers) -> str:
    lines = [f"WARC/1.1{END}WARC-Type: {kind}", f"WARC-Record-ID: {record_id}",
             f"WARC-Date: {date}"]
    lines += [f"{name.replace('_', '-')}: {value}" for name, value in headers.items()
              if value is not None]
    lines += [f"Content-Type: {media}", f"Content-Length: {len(block.encode())}", "", block]
    return END.join(lines) + END  # the writer's line separator ends the record


def page_records(page_id, url: str | None, html: str | None, original, date: str) -> list[str]:
    """Request, response or revisit, and metadata of one page; ``original`` is the page revisited."""
    uri = None if url is None else url.replace("\r", "%0D").replace("\n", "%0A")
    main, html = _record_id(page_id, "response"), html or ""
    digest = f"sha1:{payload_digest(html.encode())}"
    request = _record("request", _record_id(page_id, "request"),
                      f"GET {uri or '/'} HTTP/1.1{END}{END}", "application/http;msgtype=request",
                      date, WARC_Target_URI=uri, WARC_Concurrent_To=main)
    revisit = original is not None
    response = _record(
        "revisit" if revisit else "response", main, HTTP_OK + ("" if revisit else html),
        "application/http;msgtype=response", date, WARC_Target_URI=uri,
        WARC_Payload_Digest=digest,
        WARC_Refers_To=_record_id(original, "response") if revisit else None,
        WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        if revisit else None)
    metadata = _record("metadata", _record_id(page_id, "metadata"), f"page-id: {page_id}{END}",
                       "application/warc-fields", date, WARC_Target_URI=uri,
                       WARC_Concurrent_To=main)
    return [request, response, metadata]


def find_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id`` and ``original`` of pages whose payload a page with a greater id repeats."""
    digests = stored(pages.select("page_id", F.sha2(F.coalesce("html", F.lit("")), 256)
                                  .alias("digest"), F.octet_length(F.coalesce("html", F.lit("")))
                                  .alias("size")).where(F.col("size") >= least_bytes),
                     "warc-digests")
    shared = stored(digests.groupBy("digest").agg(F.max("page_id").alias("original"),
                                                  F.count(F.lit(1)).alias("n"))
                    .where("n > 1").drop("n"), "warc-repeated")
    return stored(digests.join(shared, "digest").where("page_id != original")
                  .select(F.col("page_id").alias("revisit"), "original"), "warc-revisits")


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z",
                   least_bytes: int = 0) -> None:
    """Write every page as three records under ``path``."""
    revisits = find_revisits(pages, least_bytes)

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                out = [r for row in zip(*(c.to_pylist() for c in part.columns))
                       for r in page_records(*row, date)]
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], names=["value"])

    (pages.join(revisits, pages["page_id"] == revisits["revisit"], "left")
     .select("page_id", "url", "html", "original").mapInArrow(records, "value string")
     .write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of every record of one archive file."""
    if content[:2] == b"\x1f\x8b":
        parts = []
        while content:  # one or many gzip members
            member = zlib.decompressobj(31)
            parts.append(member.decompress(content))
            content = member.unused_data
        content = b"".join(parts)
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, v in (x.split(":", 1) for x in lines)}
        start = end + 4
        at = start + int(headers["content-length"])
        yield headers, content[start:at]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record; for responses the size and digest of the payload as stored."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORD_FIELDS.split(", ")]
        types = [pa.int64() if n == "payload_bytes" else pa.string() for n in names]
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for headers, block in parse_records(content.as_py()):
                    kind, size, fields = headers["warc-type"], None, None
                    digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    if kind == "response":
                        payload = block[block.index(b"\r\n\r\n") + 4:]
                        size, digest = len(payload), payload_digest(payload)
                    elif kind == "metadata":
                        fields = block.decode("utf-8")
                    rows.append((headers["warc-record-id"], kind,
                                 headers.get("warc-concurrent-to"), headers.get("warc-refers-to"),
                                 headers.get("warc-target-uri"), digest, size, fields))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
            .select("content").mapInArrow(parse, RECORD_FIELDS))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: the response or revisit with its request and metadata."""
    main = records.where("record_type in ('response', 'revisit')")
    request = (records.where("record_type = 'request'")
               .groupBy(F.col("concurrent_to").alias("record_id"))
               .agg(F.max(F.struct(F.col("record_id").alias("id"), "target_uri"))
                    .alias("request")))
    metadata = (records.where("record_type = 'metadata'")
                .groupBy(F.col("concurrent_to").alias("record_id"))
                .agg(F.sort_array(F.collect_list("fields")).alias("metadata")))
    return (main.join(request, "record_id", "left").join(metadata, "record_id", "left")
            .select("record_id", F.struct("record_type", "target_uri", "payload_digest",
                                          "payload_bytes", "refers_to").alias("response"),
                    "request", "metadata"))


def capture_report(captures: DataFrame) -> DataFrame:
    """Per page its payload's size and digest, and the page that a revisit refers to."""
    flat = stored(captures.select(
        "record_id", "response.*",
        F.regexp_extract(F.array_join("metadata", ""), r"page-id: (-?\d+)", 1).cast("long")
        .alias("page_id")), "warc-captures")
    originals = flat.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"),
        F.col("payload_bytes").alias("original_bytes"))
    revisits = (flat.where("record_type = 'revisit'").join(originals, "refers_to", "left")
                .select("page_id", F.col("original_bytes").alias("payload_bytes"),
                        "payload_digest", "record_type", F.col("original").alias("refers_to")))
    return (flat.where("record_type = 'response'")
            .select("page_id", "payload_bytes", "payload_digest", "record_type",
                    F.lit(None).cast("long").alias("refers_to"))
            .unionByName(revisits))
