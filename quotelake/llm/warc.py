"""WARC archives: a writer, and a reader that salvages damaged files.

Records are gzip members of their own, as crawlers write them.  The reader
checks every record; after a failed check it searches for the next member or
version line that holds a valid record, goes on from there, and reports the
bytes in between as a gap.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32decode, b32encode
from collections.abc import Iterator
from hashlib import sha1
from itertools import chain

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotelake.llm.common import dealt, read
from quotelake.session import new_run_dir

MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/"
START = re.compile(b"\x1f\x8b\x08|WARC/[01]\\.\\d+\r\n")
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = pa.schema([
    ("archive", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("error", pa.string()),
    ("record_type", pa.string()), ("page_id", pa.int64()), ("url", pa.string()), ("refers_to", pa.int64()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])


class Damaged(ValueError):
    """What failed in a record."""


def record(page_id: int, url: str | None, payload: bytes, date: str, refers_to: int | None = None) -> bytes:
    """One WARC record of a fetched page; with ``refers_to`` a revisit without payload."""
    digest = b32encode(sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>",
              "WARC-Date": date, "WARC-Target-URI": re.sub(r"\s", "%20", url or "about:blank"),
              "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
              "Content-Length": len(block)}
    if refers_to is not None:
        fields |= {"WARC-Profile": SAME_PAYLOAD, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parsed(data: bytes, start: int) -> tuple[dict, int]:
    """The plain record at ``start`` and its end; raises Damaged."""
    split = data.find(b"\r\n\r\n", start)
    if not START.match(data, start) or split < 0:
        raise Damaged("no header")
    lines = data[start:split].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdecimal():
        raise Damaged("no length")
    end = split + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("wrong length")
    http, payload = b"", data[split + 4:end]
    usual = "application/http" if fields.get("warc-type") in ("request", "response", "revisit") else ""
    if fields.get("content-type", usual).lower().startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
    number = lambda name: int(m[1]) if (m := re.search(r"urn:page:(-?\d+)", fields.get(name, ""))) else None
    size = re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)
    found = {"record_type": fields.get("warc-type"), "page_id": number("warc-record-id"), "url": fields.get("warc-target-uri"),
             "refers_to": number("warc-refers-to"), "payload_bytes": int(size[1]) if size else len(payload),
             "payload_digest": None, "payload": payload}
    stated = fields.get("warc-payload-digest", "")
    if stated.startswith("sha1:"):
        try:
            found["payload_digest"] = b32decode(stated[5:]).hex()
        except ValueError:
            raise Damaged("bad digest") from None
    if found["record_type"] != "revisit":
        digest = sha1(payload).hexdigest()
        if found["payload_digest"] not in (None, digest):
            raise Damaged("wrong digest")
        found |= {"payload_digest": digest, "payload_bytes": len(payload)}
    return found, end + 4


def valid(data: bytes, start: int, packed: bool = True) -> tuple[Iterator[dict], int]:
    """What is at ``start``, and its end: a plain record, or if ``packed`` all records
    and gaps of a gzip member; raises Damaged if no record is valid."""
    if not (packed and data.startswith(MEMBER, start)):
        found, end = parsed(data, start)
        return iter([found | {"start": start, "end": end}]), end
    unpack, parts, at = zlib.decompressobj(31), [], start
    try:
        while not unpack.eof and at < len(data):
            parts.append(unpack.decompress(data[at:at + (1 << 16)]))
            at += 1 << 16
    except zlib.error:
        raise Damaged("bad member") from None
    if not unpack.eof:
        raise Damaged("cut off")
    end, inside, first = min(at, len(data)) - len(unpack.unused_data), salvage(b"".join(parts), packed=False), []
    for found in inside:
        first.append(found)
        if "error" not in found:
            return (x | {"start": start, "end": end} for x in chain(first, inside)), end
    raise Damaged(first[0]["error"] if first else "no header")


def salvage(data: bytes, packed: bool = True) -> Iterator[dict]:
    """All valid records of an archive and the gaps between them, in order.

    Each has ``start`` and ``end``, those of its gzip member if it is in one; a
    gap has the ``error`` found at its start.  Gzip members count if ``packed``.
    """
    at = 0
    while at < len(data):
        try:
            found, end = valid(data, at, packed)
            yield from found
            at = end
            continue
        except Damaged as e:
            error, gap = str(e), at
        if not data[at:at + 64].strip(b"\0\r\n") and not data[at:].strip(b"\0\r\n"):
            return  # padding
        while m := START.search(data, at + 1):
            at = m.start()
            try:
                valid(data, at, packed)
                break
            except Damaged:
                continue
        else:
            at = len(data)
        yield {"start": gap, "end": at, "error": error}


def write_archives(pages: DataFrame, path: str, date: str = "2025-01-01T00:00:00Z", least_bytes: int = 1000) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as gzipped WARC files.

    Of pages with equal payloads of ``least_bytes`` or more, that with the largest
    id is a response and the others revisit it.  A null html is empty.  Spark's
    text writer puts a zero byte after every value: that is the last byte of a
    gzip member, the high byte of its length; after longer members than 16 MiB
    it is padding, which gzip readers skip.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    latest = (pages.where(F.octet_length("html") >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # Never null, as pandas would turn ids beside nulls into floats and lose digits.
    joined = pages.join(dealt(latest), "digest", "left").withColumn("latest", F.coalesce("latest", "page_id"))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            members = []
            for page_id, url, html, other in batch.itertuples(index=False):
                zipper = zlib.compressobj(5, zlib.DEFLATED, 31)
                refers_to = None if other == page_id or pd.isna(other) else int(other)
                plain = record(page_id, url, html.encode("utf-8", "surrogatepass"), date, refers_to)
                member = zipper.compress(plain) + zipper.flush()
                members.append(member.removesuffix(b"\0"))
            yield pd.DataFrame({"member": members})

    packed = joined.select("page_id", "url", "html", "latest").mapInPandas(pack, "member binary")
    packed.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of all WARC files in a folder, plain or gzipped.

    A gap has an ``error`` and no record fields.  A task holds one archive at a
    time.  Without ``payloads`` they are checked but not returned.
    """
    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive, data in zip(*(batch.column(c) for c in ("path", "content")), strict=True):
                rows, size = [], 0
                for found in salvage(data.as_py()):
                    size += 1000 + (len(found.get("payload", b"")) if payloads else 0)
                    rows.append(found | {"archive": archive.as_py()} | ({} if payloads else {"payload": None}))
                    if size > 1 << 24:
                        yield pa.RecordBatch.from_pylist(rows, RECORD)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, RECORD)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(load, from_arrow_schema(RECORD))


def run_page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what they hold."""
    path = new_run_dir(spark, "archives")
    write_archives(read(spark, folder, "pages"), path)
    return read_archives(spark, path, payloads=False).where("error IS NULL").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
