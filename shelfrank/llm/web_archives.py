"""Web pages as WARC archives, written and read by Spark.

A page is an HTTP response in chunked transfer coding.  Long responses are
written in segments: a first record and continuations that name it as their
origin.  Of pages with the same payload one is stored, and the others are
revisit records that refer to it.

Archives are text files to Spark: a record ends in two line breaks, which is
what the writer puts between rows.  They go to any folder that Spark can write
to, and a lost task leaves no half archive behind.  A reader decompresses a file
as a stream and checks lengths, segment numbers and payload digests.
"""

from __future__ import annotations

import datetime as dt
import gzip
import io
import string
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from itertools import chain
from urllib.parse import quote
from uuid import uuid4

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.scratch import Scratch

SEGMENT_BYTES = 1 << 20
CHUNK_BYTES = 1 << 16
BATCH_BYTES = 4 << 20
LINE = b"\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

PAGES = ("record_id string, record_type string, target_uri string, fields map<string,string>, "
         "payload_bytes bigint, payload_digest string, payload binary")
_PAGE_TYPES = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
    ("fields", pa.map_(pa.string(), pa.string())), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("payload", pa.binary())])
SEGMENTS = "origin string, number int, fields map<string,string>, block binary"
_SEGMENT_TYPES = pa.schema([("origin", pa.string()), ("number", pa.int32()),
                            ("fields", pa.map_(pa.string(), pa.string())), ("block", pa.binary())])


def payload_digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """The payload in HTTP's chunked transfer coding."""
    parts = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in [*parts, b""])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer coding; ValueError if it is cut off or malformed."""
    parts, at = [], 0
    while True:
        end = body.index(LINE, at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2 + size
        if body[at:at + 2] != LINE:
            raise ValueError("a chunk does not end where its length says")
        parts.append(body[end + 2:at])
        at += 2


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of a few megabytes; the last column of ``schema`` holds most of a row."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"") + 1000
        if size >= BATCH_BYTES:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _header(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None), "", ""]
    return "\r\n".join(lines).encode()


def page_records(page: dict, date: str, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page, without the line breaks that end each of them."""
    payload = (page["html"] or "").encode()
    name = lambda: f"<urn:uuid:{uuid4()}>"
    uri = lambda text: None if text is None else quote(text, safe=string.punctuation)
    fields = {"WARC-Record-ID": name(), "WARC-Date": date, "WARC-Target-URI": uri(page["url"]),
              "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}", "Page-ID": page["page_id"],
              "Content-Type": "application/http;msgtype=response"}
    http = {"Content-Type": "text/html; charset=utf-8"}
    if page["first_id"] is not None and page["first_id"] != page["page_id"]:
        block = _header("HTTP/1.1 200 OK", http | {"Content-Length": len(payload)})
        yield _header("WARC/1.1", {"WARC-Type": "revisit", **fields, "WARC-Profile": SAME_PAYLOAD,
                                   "WARC-Refers-To-Target-URI": uri(page["first_url"]),
                                   "Refers-To-Page-ID": page["first_id"], "Content-Length": len(block)}) + block
        return
    block = _header("HTTP/1.1 200 OK", http | {"Transfer-Encoding": "chunked"}) + chunked(payload)
    parts = [block[i:i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for number, part in enumerate(parts, 1):
        own = {"WARC-Type": "response", **fields}
        if number > 1:
            own = {"WARC-Type": "continuation", "WARC-Record-ID": name(), "WARC-Date": date,
                   "WARC-Target-URI": fields["WARC-Target-URI"],
                   "WARC-Segment-Origin-ID": fields["WARC-Record-ID"]}
        if len(parts) > 1:
            own["WARC-Segment-Number"] = number
        if number == len(parts) > 1:
            own["WARC-Segment-Total-Length"] = len(block)
        yield _header("WARC/1.1", own | {"Content-Length": len(part)}) + part


def write_archives(pages: DataFrame, path: str, date: dt.datetime | None = None,
                   segment_bytes: int = SEGMENT_BYTES, compression: str = "gzip") -> None:
    """Write ``pages`` (``page_id, url, html``; others are ignored) as archives in the folder ``path``.

    A null html is an empty payload.  Of pages with equal payloads the one with
    the largest page_id is stored, and so is every row that repeats its page_id.
    Pages without an id refer to it too; if none of them has one, all are stored.
    An empty table gives an empty folder.
    """
    own = pages.select(F.col("page_id").cast("bigint"), "url", "html").withColumn(
        "payload", F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256))
    # Written first, so that Spark sees its size and can split the join where one payload is frequent.
    first = Scratch(pages.sparkSession).table(
        own.groupBy("payload").agg(F.max(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("payload", F.col("first.page_id").alias("first_id"),
                               F.col("first.url").alias("first_url")), "payloads")
    rows = own.join(first, "payload", "left")
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
        yield from _batches(((record,) for row in rows for record in page_records(row, stamp, segment_bytes)),
                            pa.schema([("record", pa.binary())]))

    (rows.select("page_id", "url", "html", "first_id", "first_url").mapInArrow(scan, "record binary")
     .select(F.col("record").cast("string")).write.option("lineSep", "\r\n\r\n")
     .option("compression", compression).text(path))


def records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, named in lower case, and block of each record of a plain or gzipped archive."""
    file = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        file = gzip.GzipFile(fileobj=file)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record begins with {line[:40]!r}")
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        length = int(fields["content-length"])
        block = file.read(length)
        if len(block) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def page(fields: dict[str, str], block: bytes, payloads: bool) -> tuple:
    """A row of ``PAGES`` from a whole record."""
    head, _, body = block.partition(LINE + LINE)
    http = {}
    for line in head.split(LINE)[1:]:
        name, _, value = line.decode("latin-1").partition(":")
        http[name.strip().lower()] = value.strip()
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    row = fields.get("warc-record-id"), fields["warc-type"], fields.get("warc-target-uri"), list(fields.items())
    if fields["warc-type"] == "revisit":
        return *row, int(http["content-length"]) if "content-length" in http else None, stated, None
    if http.get("transfer-encoding", "").lower() == "chunked":
        body = unchunked(body)
    found = payload_digest(body)
    if stated and len(stated) == len(found) and stated != found:
        raise ValueError(f"the payload of {row[0]} has digest {found}, not {stated}")
    return *row, len(body), found, body if payloads else None


def joined(segments: pd.DataFrame) -> tuple[dict[str, str], bytes]:
    """The first record's fields and the whole block of a response in segments."""
    segments = segments.sort_values("number")
    numbers, last = segments["number"].tolist(), dict(segments["fields"].iloc[-1])
    block = b"".join(segments["block"])
    total = last.get("warc-segment-total-length")
    if numbers != list(range(1, len(numbers) + 1)) or total is None or int(total) != len(block):
        raise ValueError(f"segments {numbers} of {segments['origin'].iloc[0]} with {len(block)} bytes "
                         f"are not the whole record of {total}")
    return dict(segments["fields"].iloc[0]), block


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Responses and revisits of all archives in ``path``, with the columns of ``PAGES``.

    ``fields`` holds the header fields, named in lower case.  Lengths and digests
    are those of the payload without its transfer coding; a revisit states those
    of the page it refers to and has no payload of its own.  ``payloads=False``
    leaves payloads out of the result.  Only segments are shuffled, to meet at
    their origin.  A segment that is missing, a record that is cut off and a
    payload unlike its digest raise an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
        return chain.from_iterable(records(archive.as_py()) for batch in batches for archive in batch.column("content"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((page(fields, block, payloads) for fields, block in found(batches)
                         if fields["warc-type"] in ("response", "revisit") and "warc-segment-number" not in fields),
                        _PAGE_TYPES)

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((fields.get("warc-segment-origin-id", fields["warc-record-id"]),
                          int(fields["warc-segment-number"]), list(fields.items()), block)
                         for fields, block in found(batches) if "warc-segment-number" in fields), _SEGMENT_TYPES)

    def join(segments: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_batches(iter([page(*joined(segments.to_pandas()), payloads)]), _PAGE_TYPES))

    return files.mapInArrow(whole, PAGES).unionByName(
        files.mapInArrow(parts, SEGMENTS).groupBy("origin").applyInArrow(join, PAGES))
