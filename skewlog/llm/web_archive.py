"""WARC archives with a two-level capture index.

``write_archive`` writes one record per page, each its own gzip member, so any
record can be read by its byte range.  Pages with equal payloads keep one response
record, that of the smallest ``page_id``; the others are revisit records that
refer to it.

The index has two levels.  Captures are sorted by URL key, host reversed
(``org,example,www)/path``), and written as compressed blocks of ``BLOCK_LINES``
lines.  A sparse directory has one row per block with its first and last key.  A
lookup sorts the wanted keys, binary-searches the directory rows of its own key
range, reads the blocks found, and then reads the records in file order.

Archives lie in a folder that all executors share; they are opened through
Arrow's file systems (local paths, HDFS, S3 and others).  Each write attempt has
files of its own, and only those that finished tasks report are ever read.

Defined results: a null html is an empty payload; a null URL has the empty key;
repeated rows are all archived; without pages the archive is empty.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.dataset as pads
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewlog.session import materialize, scratch_dir

BLOCK_LINES = 3000
# Compressed records that one task reads back, in bytes.
READ_BYTES = 16 << 20
PLACE = {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
CAPTURE = {"key": pa.string(), "page_id": pa.int64(), **PLACE}
DIRECTORY = {"first_key": pa.string(), "last_key": pa.string(), **PLACE}
RECORD = {
    "page_id": pa.int64(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URL_SAFE = "%:/?#[]@!$&'()*+,;=~"


def url_key(url: str | None) -> str:
    """Host labels in reverse order, a port other than the scheme's own, path and query; text that is no URL is its own key."""
    try:
        parts = urlsplit(url or "")
        host, port = parts.hostname, parts.port
    except ValueError:
        host = port = None
    if not host:
        return url or ""
    query = f"?{parts.query}" if parts.query else ""
    named = "" if port in (None, {"http": 80, "https": 443}.get(parts.scheme)) else f":{port}"
    return f"{','.join(reversed(host.split('.')))}{named}){parts.path or '/'}{query}"


def _record(page_id: int | None, url: str | None, payload: bytes, first_id: int | None, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    revisit = first_id is not None and page_id != first_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=URL_SAFE),
        "WARC-Payload-Digest": f"sha1:{digest}",
    }
    if revisit:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<urn:page:{first_id}>"}
    headers |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items())
    return gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def read_record(member: bytes) -> dict:
    """Headers and payload of one record, with its payload's length and digest.

    A response's digest is computed from the payload read; a revisit has no
    payload, so both values come from its headers.
    """
    head, rest = gzip.decompress(member).split(b"\r\n\r\n", 1)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(headers["Content-Length"])].split(b"\r\n\r\n", 1)
    page = lambda name: int(headers[name][10:-1]) if len(headers.get(name, "")) > 11 else None
    record = {"record_type": headers["WARC-Type"], "page_id": page("WARC-Record-ID"), "refers_to": page("WARC-Refers-To")}
    if headers["WARC-Type"] == "revisit":
        length = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
        return record | {"payload": None, "payload_bytes": length, "payload_digest": headers["WARC-Payload-Digest"][5:]}
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return record | {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


def _schema(columns: dict[str, pa.DataType]) -> str:
    return ", ".join(f"{name} {'long' if kind == pa.int64() else kind}" for name, kind in columns.items())


def _batch(rows: list[tuple], columns: dict[str, pa.DataType]) -> pa.RecordBatch:
    values = zip(*rows) if rows else [()] * len(columns)
    return pa.RecordBatch.from_arrays([pa.array(v, kind) for v, kind in zip(values, columns.values())], list(columns))


def _rows(batch: pa.RecordBatch) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in batch.columns]))


def write_archive(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> str:
    """Archive ``pages (page_id, url, html)`` with its index and return the folder."""
    folder = folder or scratch_dir(pages.sparkSession, "archive")
    payloads = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    repeated = payloads.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    repeated = materialize(repeated.drop("n"), "repeated_payloads")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        file, offset = f"{path}/records-{uuid.uuid4().hex}.warc.gz", 0
        with system.open_output_stream(file, compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, html, first_id in _rows(batch):
                    member = _record(page_id, url, html.encode(), first_id, date)
                    out.write(member)
                    rows.append((url_key(url), page_id, file, offset, len(member)))
                    offset += len(member)
                yield _batch(rows, CAPTURE)

    def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        file, offset, held = f"{path}/index-{uuid.uuid4().hex}.cdxj", 0, []
        with system.open_output_stream(file, compression=None) as out:
            for batch in chain(batches, [None]):
                held += _rows(batch) if batch else []
                rows = []
                while len(held) >= BLOCK_LINES or (batch is None and held):
                    lines, held = held[:BLOCK_LINES], held[BLOCK_LINES:]
                    block = zlib.compress(json.dumps(lines).encode())
                    out.write(block)
                    rows.append((lines[0][0], lines[-1][0], file, offset, len(block)))
                    offset += len(block)
                yield _batch(rows, DIRECTORY)

    archived = payloads.join(repeated, "digest", "left").select("page_id", "url", "html", "first_id")
    captures = materialize(archived.mapInArrow(write, _schema(CAPTURE)), "captures")
    directory = captures.orderBy("key", "file", "offset").mapInArrow(write_blocks, _schema(DIRECTORY))
    directory.write.parquet(f"{folder}/directory")
    return folder


def find_captures(folder: str, urls: DataFrame) -> DataFrame:
    """The index lines of every capture of the given ``urls (url)``."""

    def to_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([(key,) for key in {url_key(url) for url in batch.column(0).to_pylist()}], {"key": pa.string()})

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(folder)
        directory = pads.dataset(f"{path}/directory", filesystem=system, format="parquet", schema=pa.schema(DIRECTORY.items()))
        for batch in batches:
            keys = batch.column(0).to_pylist()
            if not keys:
                continue
            near = (pads.field("first_key") <= keys[-1]) & (pads.field("last_key") >= keys[0])
            blocks = sorted(_rows(directory.to_table(filter=near).combine_chunks()))
            last_keys, wanted = [block[1] for block in blocks], set()
            for key in keys:
                i = bisect_left(last_keys, key)
                while i < len(blocks) and blocks[i][0] <= key:
                    wanted.add(i)
                    i += 1
            asked = set(keys)
            for i in sorted(wanted):
                _, _, file, offset, length = blocks[i]
                with system.open_input_file(file) as index:
                    lines = json.loads(zlib.decompress(index.read_at(length, offset)))
                yield _batch([line for line in lines if line[0] in asked], CAPTURE)

    keys = urls.select("url").mapInArrow(to_keys, "key string").distinct()
    return keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(look_up, _schema(CAPTURE))


def read_captures(folder: str, captures: DataFrame, with_payload: bool = False) -> DataFrame:
    """Read the records of ``captures`` by byte range, each file from front to back."""
    columns = RECORD | ({"payload": pa.binary()} if with_payload else {})

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = fs.FileSystem.from_uri(folder)
        name, archive = None, None
        for batch in batches:
            rows = []
            for file, offset, length in _rows(batch):
                if file != name:
                    name, archive = file, system.open_input_file(file)
                record = read_record(archive.read_at(length, offset))
                rows.append(tuple(record[column] for column in columns))
            yield _batch(rows, columns)

    places = materialize(captures.select(*PLACE), "wanted_records")
    # Tasks follow from the size of the records, not from that of their places.
    n_tasks = (places.agg(F.sum("length")).first()[0] or 0) // READ_BYTES + 1
    places = places.repartitionByRange(n_tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, _schema(columns))
