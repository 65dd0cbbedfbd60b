"""Write pages as WARC archives and read archives back as tables of chunks.

A record is never held whole beyond the row it comes from: payloads are written
and read in chunks, and each chunk's row carries the number of bytes and the
SHA-1 digest of the payload up to its end.  Equal payloads are stored once; the
other records revisit the first.  Archives are files of one gzip member per
record on any file system that pyarrow can open.  A table lists the files of
finished tasks, so what a lost task left behind is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, functions as F

from opinio.session import materialize

CHUNK = 1 << 20
FILE_BYTES = 1 << 30
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = (
    "record_id string, record_type string, refers_to string, chunk_no long, data binary, payload_bytes long, payload_digest string, last boolean"
)


def mark_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``refers_to`` to ``pages`` (page_id, html): the page that holds the same payload, if another one does.

    Of equal payloads of at least ``least_bytes``, that with the largest ``page_id``
    is stored.  Pages without an id are always stored.
    """
    pages = pages.drop("refers_to").withColumn("_digest", F.when(F.octet_length("html") >= least_bytes, F.sha1("html")))
    stored = (
        pages.where("_digest is not null").groupBy("_digest")
        .agg(F.max("page_id").alias("_stored"), F.count("*").alias("_copies")).where("_copies > 1").drop("_copies")
    )
    other = F.when(F.col("page_id") != F.col("_stored"), F.col("_stored"))
    return pages.join(stored, "_digest", "left").withColumn("refers_to", other).drop("_digest", "_stored")


def _header(name: str, value) -> str:
    return "" if value is None else f"{name}: {re.sub(r'[\x00-\x20\x7f]', lambda m: f'%{ord(m[0]):02X}', str(value))}\r\n"


def _write_record(out, record_id, url, payload: memoryview, refers_to, date: str) -> None:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = payload if refers_to is None else payload[:0]
    head = "WARC/1.1\r\nWARC-Type: " + ("response" if refers_to is None else "revisit") + "\r\n"
    head += _header("WARC-Record-ID", None if record_id is None else f"<urn:page:{record_id}>") + _header("WARC-Target-URI", url)
    if refers_to is not None:
        head += _header("WARC-Refers-To", f"<urn:page:{refers_to}>") + _header("WARC-Profile", REVISIT)
    head += f"WARC-Date: {date}\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
    head += f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(http) + len(body)}\r\n\r\n"
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=4, mtime=0) as member:
        member.write(head.encode() + http)
        for at in range(0, len(body), CHUNK):
            member.write(body[at : at + CHUNK])
        member.write(b"\r\n\r\n")


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html, refers_to) below ``folder``.

    Returns the written files: ``path, n_records``.  A NULL html is an empty
    payload.  ``folder`` must be reachable by all executors.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, path, n = None, "", 0
        done = lambda: pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64())], ["path", "n_records"])
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                if out is None:
                    path, n = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                payload = memoryview(html.as_buffer()) if html.is_valid else memoryview(b"")
                _write_record(out, page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date)
                n += 1
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
                    yield done()
        if out is not None:
            out.close()
            yield done()

    return materialize(pages.select("page_id", "url", "html", "refers_to").mapInArrow(run, "path string, n_records long"), "archives")


def _fields(stream) -> dict[str, str]:
    fields = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _read_records(stream, with_data: bool) -> Iterator[tuple]:
    bare = lambda x: None if x is None else x.removeprefix("<urn:page:").removesuffix(">")
    while first := stream.readline():
        if not first.strip():
            continue
        fields = _fields(stream)
        left = int(fields.get("content-length", 0))
        names = bare(fields.get("warc-record-id")), fields.get("warc-type"), bare(fields.get("warc-refers-to"))
        http = {}
        if "application/http" in fields.get("content-type", ""):
            start = stream.tell()
            stream.readline()
            http = _fields(stream)
            left -= stream.tell() - start
        if names[1] == "revisit":
            digest = base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex()
            yield *names, 0, b"" if with_data else None, int(http.get("content-length", 0)), digest, True
            continue
        digest, size, number = hashlib.sha1(), 0, 0
        while True:
            data = stream.read(min(CHUNK, left))
            if len(data) < min(CHUNK, left):
                raise ValueError(f"record {names[0]} ends early")
            digest.update(data)
            left, size = left - len(data), size + len(data)
            yield *names, number, data if with_data else None, size, digest.hexdigest(), left == 0
            number += 1
            if not left:
                break


def read_archives(files: DataFrame, folder: str, with_data: bool = True) -> DataFrame:
    """Read the archives ``files`` (path) below ``folder`` as rows of chunks.

    Each row has ``record_id, record_type, refers_to, chunk_no``, the chunk's
    ``data`` (NULL unless ``with_data``), and ``payload_bytes`` and ``payload_digest`` of
    the payload up to the chunk's end; ``last`` marks the row with the full ones.
    """
    names = [f.split()[0] for f in CHUNKS.split(", ")]
    types = [pa.string()] * 3 + [pa.int64(), pa.binary(), pa.int64(), pa.string(), pa.bool_()]
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with store.open_input_stream(f"{root}/{path}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for row in _read_records(stream, with_data):
                        rows.append(row)
                        if len(rows) >= (16 if with_data else 4096):
                            yield batch_of(rows)
                            rows = []
                if rows:
                    yield batch_of(rows)

    n_files = max(1, files.count())
    return files.select("path").repartition(n_files, "path").mapInArrow(run, CHUNKS)
