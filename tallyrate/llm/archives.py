"""Web pages as WARC archives: writing, and reading them back whole.

A page becomes an HTTP response in chunked transfer framing. Blocks above a size are
written in segments: a first record and continuation records that name it as their
origin, count up and may lie in any file. This bounds every record, and so every
archive. Of pages with equal payloads one is written in full; the others are revisit
records that refer to it.

Archives are written with Spark's text writer, whose line separator is the blank lines
that end a WARC record, and read as binary files. Both work in any store that Spark
reaches.
"""

from __future__ import annotations

import base64
import datetime as dt
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrate.session import checkpoint_dir
from tallyrate.tables import read_table

from .stage import per_batch, staged

# Shorter payloads are always written in full.
MIN_REVISIT_BYTES = 1000
SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
RECORDS_PER_FILE = 20_000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_RECORD = (
    "page_id long, url string, record_type string, refers_to long, digest string, "
    "origin string, number int, total long, block binary"
)


def _record(fields: dict[str, object], block: bytes) -> bytes:
    """One record without the blank lines that end it."""
    lines = [f"{k}: {v}" for k, v in fields.items() if v is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    return head.encode() + block


def _chunked(payload: bytes, size: int) -> bytes:
    parts = [payload[a : a + size] for a in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def _unchunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[line + 2 : line + 2 + size])
        if len(out[-1]) != size:
            raise ValueError("a chunk ends early")
        at = line + size + 4


def payload_of(block: bytes) -> bytes:
    """The body of an HTTP response, without transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    return _unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _written(date: str, segment: int, chunk: int):
    def records(page: dict) -> Iterator[bytes]:
        own = f"<urn:uuid:{uuid.uuid4()}>"
        fields = {
            "WARC-Type": "response",
            "WARC-Record-ID": own,
            "WARC-Date": date,
            "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in page["url"] or ""),
            "WARC-Page-ID": page["page_id"],
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(page["digest"])).decode(),
            "Content-Type": "application/http; msgtype=response",
        }
        if page["refers_to"] is not None:
            fields |= {"WARC-Type": "revisit", "WARC-Profile": _PROFILE, "WARC-Refers-To-Page-ID": page["refers_to"]}
            yield _record(fields, _HTTP)
            return
        block = _HTTP + _chunked(page["payload"], chunk)
        if len(block) <= segment:
            yield _record(fields, block)
            return
        yield _record(fields | {"WARC-Segment-Number": 1}, block[:segment])
        for number, at in enumerate(range(segment, len(block), segment), 2):
            more = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
                "WARC-Date": date,
                "WARC-Segment-Origin-ID": own,
                "WARC-Segment-Number": number,
                "WARC-Segment-Total-Length": len(block) if at + segment >= len(block) else None,
            }
            yield _record(more, block[at : at + segment])

    def run(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for a in range(0, batch.num_rows, 500):
            lot = [r for page in batch.slice(a, 500).to_pylist() for r in records(page)]
            yield pa.RecordBatch.from_arrays([pa.array(lot, pa.binary())], names=["record"])

    return run


def write_archives(
    pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES, segment_bytes: int = SEGMENT_BYTES
) -> None:
    """Write ``pages`` (page_id, url, html) as gzip-compressed WARC files to ``path``.

    The html in UTF-8 is the payload; null is empty. Of pages with equal payloads of at
    least ``min_revisit_bytes`` the one with the largest page_id is a response and the
    others revisit it; rows that repeat it stay responses. A page without page_id has a
    record without one, and is never referred to. An empty table makes an empty archive;
    other columns are ignored.
    """
    payload = F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8")
    read = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    read = read.withColumn("digest", F.sha1("payload"))
    copies = (
        read.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
        .where("n > 1 and last is not null")
        .select("digest", "last")
    )
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("last")), F.col("last")).alias("refers_to")
    # Payloads that are found elsewhere don't travel.
    kept = F.when(refers.isNull(), F.col("payload")).alias("payload")
    rows = read.join(copies, "digest", "left").select("page_id", "url", "digest", refers, kept)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = rows.mapInArrow(per_batch(_written(date, segment_bytes, CHUNK_BYTES)), "record binary")
    records.select(F.col("record").cast("string")).write.options(
        lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE
    ).text(path)


def _records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of a compressed archive."""
    unzip, held = zlib.decompressobj(wbits=31), bytearray()
    source = memoryview(data)
    at, feed = 0, 1 << 20

    def more() -> bool:
        nonlocal at, unzip
        if at >= len(source):
            return False
        held.extend(unzip.decompress(source[at : at + feed]))
        at += feed
        while unzip.eof and unzip.unused_data:
            rest, unzip = unzip.unused_data, zlib.decompressobj(wbits=31)
            held.extend(unzip.decompress(rest))
        return True

    start = 0
    while True:
        while (end := held.find(b"\r\n\r\n", start)) < 0:
            if not more():
                return
        lines = held[start:end].decode().split("\r\n")
        fields = {k.lower(): v for k, v in (x.split(": ", 1) for x in lines[1:])}
        stop = end + 4 + int(fields["content-length"])
        while len(held) < stop + 4:
            if not more():
                raise ValueError("an archive ends inside a record")
        yield fields, bytes(held[end + 4 : stop])
        start = stop + 4
        if start > feed:
            del held[:start]
            start = 0


def _read(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("digest", pa.string())]
        + [("origin", pa.string()), ("number", pa.int32()), ("total", pa.int64()), ("block", pa.binary())]
    )
    number = lambda x: None if x is None else int(x)
    for content in batch.column("content"):
        rows = []
        for f, block in _records(content.as_py()):
            digest = f.get("warc-payload-digest")
            segment = number(f.get("warc-segment-number"))
            rows.append(
                {
                    "page_id": number(f.get("warc-page-id")),
                    "url": f.get("warc-target-uri"),
                    "record_type": f["warc-type"],
                    "refers_to": number(f.get("warc-refers-to-page-id")),
                    "digest": digest and base64.b32decode(digest.removeprefix("sha1:")).hex(),
                    "origin": segment and f.get("warc-segment-origin-id", f["warc-record-id"]),
                    "number": segment,
                    "total": number(f.get("warc-segment-total-length")),
                    "block": block if segment or f["warc-type"] == "revisit" else payload_of(block),
                }
            )
            if len(rows) == 500:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def _decoded(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    payloads = []
    for parts, total in zip(batch.column("parts"), batch.column("total").to_pylist()):
        block = b"".join(p["block"].as_py() for p in parts)
        if len(block) != total:
            raise ValueError(f"segments of {len(block)} bytes make up a record of {total}")
        payloads.append(payload_of(block))
    payloads = pa.array(payloads, pa.binary())
    names = ["page_id", "url", "record_type", "refers_to", "digest"]
    yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), payloads], names=[*names, "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the gzip-compressed WARC files in ``path``: page_id, url, record_type
    (response or revisit), refers_to, digest (SHA-1 as written, in hex) and payload (null
    for revisits).

    Segments are put together by origin and number. A record whose segments don't have
    the total length that the last one states, or of which one is missing, ends the job
    with an error.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    records = files.mapInArrow(per_batch(_read), _RECORD)
    columns = ["page_id", "url", "record_type", "refers_to", "digest"]
    whole = records.where("origin is null").select(
        *columns, F.when(F.col("record_type") == "response", F.col("block")).alias("payload")
    )
    first = "filter(parts, p -> p.number = 1)[0]"
    joined = (
        records.where("origin is not null")
        .groupBy("origin")
        .agg(F.array_sort(F.collect_list(F.struct("number", "block", *columns))).alias("parts"), F.max("total").alias("total"))
        .select(*[F.expr(f"{first}.{c}").alias(c) for c in columns], "parts", "total")
        .mapInArrow(per_batch(_decoded), "page_id long, url string, record_type string, refers_to long, digest string, payload binary")
    )
    return whole.union(joined)


def run_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write the folder's ``pages`` as archives below the shared checkpoint folder, read
    them back and report each page's record and full payload."""
    path = f"{checkpoint_dir(spark)}/tallyrate/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, folder, "pages"), path)
    found = read_archives(spark, path)
    found = found.select(
        "page_id",
        F.length("payload").cast("long").alias("own_bytes"),
        F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
    found = staged(found, "records")
    responses = found.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("own_bytes").alias("full_bytes"))
    return found.join(responses.distinct(), ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("own_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to"
    )
