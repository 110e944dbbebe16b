"""Web pages in WARC archives: written by tasks, read back and put together.

``write_archives`` stores pages as gzip archives in the WARC 1.1 format. A page
is an HTTP response whose body is framed in chunks, as servers send pages whose
length they don't know yet. Blocks longer than ``SEGMENT`` go into several
records: the response and its continuations, which name their origin. Payloads
of ``REVISIT`` bytes or more that several pages share are stored once, with the
page of the largest id; the other pages are revisits that refer to it.

``read_archives`` reads such archives, also those of others, a record at a time.
Continuations are grouped by the record they continue, put in the order of
their numbers and checked against the length that the last one states; then the
chunks are taken out of their frames. A record that lacks a part or whose
payload doesn't fit its digest is returned with ``intact`` false.

Null html counts as empty and a null url is left out. Rows with null or
repeated page ids are stored like all others, each as a record of its own;
equal rows are equal records, and an archive that holds a record several times
gives it as often.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.common import stored, text_or_empty

# Bytes of a record's block from which on it is continued in another record, and of a chunk within it.
SEGMENT = 16_384
CHUNK = 4_096
# Shorter payloads are stored each time.
REVISIT = 1_000

# What each record starts with, up to the minor version.
VERSION = b"WARC/1."
END = b"\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FIELDS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "url": "WARC-Target-URI", "page_id": "Page-ID", "refers_to": "WARC-Refers-To",
          "digest": "WARC-Payload-Digest", "origin": "WARC-Segment-Origin-ID", "segment": "WARC-Segment-Number", "total": "WARC-Segment-Total-Length"}
NUMBERS = ("page_id", "segment", "total")
RECORD = pa.schema([(name, pa.int64() if name in NUMBERS else pa.string()) for name in FIELDS] + [("length", pa.int64()), ("block", pa.binary())])
RECORD_DDL = ", ".join(f"{name} {'long' if name in NUMBERS else 'string'}" for name in FIELDS) + ", length long, block binary"


def digest_of(payload: bytes) -> str:
    """The SHA-1 of a payload as archives state it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[k : k + CHUNK] for k in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(part), part) for part in [*parts, b""])


def unchunked(body: bytes) -> bytes | None:
    """The payload within chunked transfer framing; None if the framing is broken."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return None
        at = end + 2 + size + 2
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : at - 2])
    return None


def record(block: bytes, **fields: object) -> bytes:
    """One WARC record without the blank lines that end it; fields without a value are left out."""
    head = "".join(f"{FIELDS[name]}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n%bContent-Length: %d%b%b" % (head.encode(), len(block), END, block)


def page_record_id(page_id: int | None, url: str | None, digest: str) -> str:
    """The same for the same page each time, so that a task that runs again writes the same record."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {url}').urn}>"


def response_records(payload: bytes, record_id: str, **fields: object) -> Iterator[bytes]:
    """The response record of a page and, if it is long, its continuations."""
    block = HTTP_HEAD + END + chunked(payload)
    if len(block) <= SEGMENT:
        yield record(block, record_type="response", record_id=record_id, **fields)
        return
    yield record(block[:SEGMENT], record_type="response", record_id=record_id, segment=1, **fields)
    for number, at in enumerate(range(SEGMENT, len(block), SEGMENT), 2):
        yield record(block[at : at + SEGMENT], record_type="continuation", record_id=f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_id}{number}').urn}>",
                     origin=record_id, segment=number, total=len(block) if at + SEGMENT >= len(block) else None)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to gzip archives in the new folder ``path``."""
    payload = text_or_empty("html").cast("binary")
    # Control characters would end a header line; urls have none unless they are damaged.
    rows = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("url"), payload.alias("payload"),
                        F.when(F.octet_length(payload) >= REVISIT, F.concat(F.sha1(payload), F.hex(F.xxhash64(payload)))).alias("same"))
    shared = rows.where("same is not null").groupBy("same").agg(F.max(F.struct("page_id", "url")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for page_id, url, payload, first in zip(*map(pa.Array.to_pylist, batch.columns), strict=True):
                fields = {"page_id": page_id, "url": url, "digest": digest_of(payload)}
                fields["record_id"] = page_record_id(**fields)
                if first in (None, {"page_id": page_id, "url": url}):
                    out += response_records(payload, **fields)
                else:
                    out.append(record(b"", record_type="revisit", refers_to=page_record_id(digest=fields["digest"], **first), **fields))
            yield pa.record_batch([pa.array(out, pa.binary())], ["record"])

    rows = rows.join(shared, "same", "left").select("page_id", "url", "payload", "first")
    # Spark writes strings as the bytes they hold, and the end of a record after each.
    rows.mapInArrow(render, "record binary").select(F.col("record").cast("string")).write.option("lineSep", END.decode()).option("compression", "gzip").text(path)


def whole_records(pieces: Iterable[tuple[str, bytes]]) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """Headers, stated length and block of each record, from (file, what stands between two version marks).

    Where a payload holds such a mark itself, the record goes on until it has its length.
    """
    def finished() -> Iterator[tuple[dict[str, str], int, bytes]]:
        if headers:
            yield headers, length, b"".join(parts)[:length]

    file, headers, length, parts, missing = None, {}, 0, [], 0
    for name, piece in pieces:
        if name == file and missing > 0:
            parts += [VERSION, piece]
            missing -= len(VERSION) + len(piece)
            continue
        yield from finished()
        head, _, block = piece.partition(END)
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        headers = {key.strip().lower(): value.strip() for key, _, value in lines}
        length = int(headers.get("content-length", 0))
        file, parts, missing = name, [block], length - len(block)
    yield from finished()


def _records(spark: SparkSession, path: str) -> DataFrame:
    """The single records of the archives in ``path``. A gzip file is read by one task from start to end."""
    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((name.as_py(), piece.as_py()) for batch in batches for name, piece in zip(*batch.columns, strict=True))
        for group in batched(whole_records(pieces), 64):
            rows = [{name: headers.get(field.lower()) for name, field in FIELDS.items()} | {"length": length, "block": block} for headers, length, block in group]
            for row in rows:
                row.update((name, int(row[name])) for name in NUMBERS if row[name])
            yield pa.RecordBatch.from_pylist(rows, RECORD)

    files = spark.read.option("lineSep", VERSION.decode()).option("pathGlobFilter", "*.gz").text(path)
    return files.select("_metadata.file_path", F.col("value").cast("binary").alias("piece")).mapInArrow(parse, RECORD_DDL)


def _message(blocks: Column, total: Column, digest: Column) -> Column:
    """The payload of an HTTP message in blocks, and whether its length and digest are as stated."""
    @F.arrow_udf("struct<payload: binary, whole: boolean>")
    def opened(blocks: pa.Array, total: pa.Array, digest: pa.Array) -> pa.Array:
        out = []
        for parts, length, stated in zip(blocks, total, digest, strict=True):
            message = b"".join(parts.as_py())
            head, _, body = message.partition(END)
            payload = unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body
            whole = len(message) == length.as_py() and payload is not None and stated.as_py() in (None, digest_of(payload))
            out.append({"payload": payload if whole else None, "whole": whole})
        return pa.array(out, pa.struct([("payload", pa.binary()), ("whole", pa.bool_())]))

    return opened(blocks, total, digest)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The responses and revisits in the gzip archives of the folder ``path``, one row each.

    Returns record_id, record_type, url, page_id, refers_to (the record that
    holds a revisit's payload), digest, payload (null for revisits) and intact.
    """
    kept = ["record_id", "record_type", "url", "page_id", "refers_to", "digest"]
    records = _records(spark, path).where(F.col("record_type").isin("response", "revisit", "continuation"))
    single = records.where("segment is null").select(*kept, F.array("block").alias("blocks"), F.col("length").alias("total"))
    # Most records are whole; only the parts of long ones are shuffled.
    parts = records.where("segment is not null").groupBy(F.coalesce("origin", "record_id").alias("of")).agg(
        F.min_by(F.struct(*kept), "segment").alias("start"), F.sort_array(F.collect_set(F.struct("segment", "block"))).alias("parts"), F.max("total").alias("total"),
        F.greatest(F.count_if(F.col("segment") == 1), F.lit(1)).alias("times")).withColumn("time", F.explode(F.sequence(F.lit(1).cast("long"), "times")))
    joined = single.unionByName(parts.select("start.*", F.col("parts.block").alias("blocks"), "total"))
    opened = joined.withColumn("message", F.when(F.col("record_type") != "revisit", _message(F.col("blocks"), F.col("total"), F.col("digest"))))
    return opened.select(*kept, "message.payload", F.coalesce("message.whole", F.lit(True)).alias("intact"))


def payload_facts(records: DataFrame) -> DataFrame:
    """page_id, payload_bytes, payload_digest (SHA-1 in hex), record_type, refers_to (a page_id) and intact of each of ``records``.

    Revisits get the facts of the payload that they refer to, nulls if its record is missing.
    """
    facts = stored(records.select("record_id", "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha1("payload").alias("payload_digest"),
                                  "record_type", "refers_to", "intact"), "web_archives/facts")
    responses = facts.where("record_type != 'revisit'")
    originals = responses.select(F.col("record_id").alias("refers_to"), F.col("page_id").alias("original"), "payload_bytes", "payload_digest", "intact").dropDuplicates(["refers_to"])
    revisits = facts.where("record_type = 'revisit'").select("page_id", "record_type", "refers_to").join(originals, "refers_to", "left")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type"]
    return responses.select(*columns, F.lit(None).cast("long").alias("refers_to"), "intact").unionByName(
        revisits.select(*columns, F.col("original").alias("refers_to"), F.coalesce("intact", F.lit(False)).alias("intact")))
