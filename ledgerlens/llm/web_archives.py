"""Web pages as WARC archives: written in parallel, read back in splits.

Every record is a gzip member of its own, so a reader may start anywhere: it
looks for the gzip magic number, takes a place for a record only if the member
there decodes to a WARC header, and then follows the members one after the
other. A task owns the records that start inside its byte range and reads past
its end to finish the last one.

Files are opened through Arrow's file systems, which take the same URIs as Spark
for local, HDFS and object storage.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.session import materialize, run_folder

SPLIT_BYTES = 4 << 20
CHUNK = 1 << 16
MAGIC = b"\x1f\x8b\x08"
_ID = re.compile(rb"<urn:page:(-?\d+)>")


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of ``payload`` in base 32, as archives state it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """One compressed record: a response, or a revisit that leaves out a payload stored elsewhere."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {captured}",
            f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head[2:2] = ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                     f"WARC-Refers-To: <urn:page:{refers_to}>"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, captured: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages`` as archives below ``folder`` and return their ``path`` and ``size``.

    ``pages`` needs ``page_id`` (long), ``url`` and ``html``; other columns are
    ignored, a null ``html`` is an empty payload, and rows without a
    ``page_id`` are left out. Of pages with equal payloads the one with the
    largest ``page_id`` holds it; the others are revisits of that one. Each
    task attempt writes a file of its own, and only the files of attempts that
    ended well are listed, so a lost executor leaves no half-written archive in
    the result.
    """
    given = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).where(
        "page_id is not null").withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    holders = materialize(given.groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
                          .where("n > 1").select("digest", "holder"), f"{folder}/holders")
    archives = f"{folder}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(archives)
        store.create_dir(path, recursive=True)
        name, size = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for page, url, html, holder in zip(*(batch.column(c) for c in ("page_id", "url", "html", "holder"))):
                    holder, page = holder.as_py(), page.as_py()
                    size += out.write(record(page, url.as_py(), html.as_py().encode(),
                                             None if holder in (None, page) else holder, captured))
        yield pa.RecordBatch.from_pydict({"path": [f"{archives}/{name}"], "size": pa.array([size], pa.int64())})

    listed = given.join(holders, "digest", "left").select("page_id", "url", "html", "holder")
    return materialize(listed.mapInArrow(write, "path string, size long").where("size > 0"), f"{folder}/listing")


def _member(file, start: int) -> tuple[bytes, int] | None:
    """The record that starts at ``start`` and where it ends, or None if no record starts there."""
    unpack, parts, at = zlib.decompressobj(31), [], start
    try:
        while not unpack.eof:
            data = file.read_at(CHUNK, at)
            if not data:
                return None
            parts.append(unpack.decompress(data))
            at += len(data)
            if len(parts) == 1 and not parts[0].startswith(b"WARC/1."):
                return None
    except zlib.error:
        return None
    return b"".join(parts), at - len(unpack.unused_data)


def records_from(file, start: int, end: int) -> Iterator[bytes]:
    """The records that start at ``start`` or later and before ``end``."""
    at, known, size = start, False, file.size()
    while at < min(end, size):
        if not known:
            data = file.read_at(CHUNK + 2, at)
            found = data.find(MAGIC)
            if found < 0:
                at += CHUNK
                continue
            at += found
            if at >= end:
                return
        member = _member(file, at)
        known = member is not None
        if member is None:
            at += 1
        else:
            yield member[0]
            at = member[1]


def parsed(data: bytes, with_payload: bool) -> dict:
    """The fields of a record; digest and length of a stored payload are taken from its bytes."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
    http, _, payload = rest[:int(fields[b"Content-Length"])].partition(b"\r\n\r\n")
    kind, refers = fields[b"WARC-Type"].decode(), _ID.match(fields.get(b"WARC-Refers-To", b""))
    stored = kind == "response"
    return {
        "page_id": int(_ID.match(fields[b"WARC-Record-ID"])[1]),
        "payload_bytes": len(payload) if stored else int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": payload_digest(payload) if stored else fields[b"WARC-Payload-Digest"].decode().removeprefix("sha1:"),
        "record_type": kind, "refers_to": int(refers[1]) if refers else None,
        "url": fields[b"WARC-Target-URI"].decode(), "payload": payload if with_payload and stored else None}


def read_archives(listing: DataFrame, with_payload: bool = True, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the archives in ``listing`` (``path``, ``size``), in byte ranges of ``split_bytes``.

    One row per record: ``page_id, payload_bytes, payload_digest, record_type,
    refers_to, url, payload``. A revisit has the length and digest of the full
    payload but no ``payload``; nor has any row without ``with_payload``.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))
    splits = listing.where("size > 0").select("path", F.explode(starts).alias("start"))
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                        ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for split in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(split["path"])
                rows = []
                with store.open_input_file(path) as file:
                    for data in records_from(file, split["start"], split["start"] + split_bytes):
                        rows.append(parsed(data, with_payload))
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.repartitionByRange(max(1, splits.count()), "path", "start").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
              "url string, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in ``folder`` and read the records back."""
    listing = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), run_folder(spark, "web-archives"))
    return read_archives(listing, with_payload=False).drop("payload")
