"""WARC archives of web pages, written and read in parallel.

Every record is a gzip member of its own. Writing returns an index with the file,
offset and length of each record, and reading takes any selection of that index: sorted
by place, so that neighbouring records are fetched in one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollkit.llm.staging import staged
from enrollkit.session import fresh_dir

#: A new archive is begun after so many bytes.
ARCHIVE_BYTES = 1 << 30
#: Records with at most this gap between them are read at once, up to so many bytes.
GAP_BYTES, READ_BYTES = 1 << 16, 8 << 20
#: About so many bytes of records are read by one task.
TASK_BYTES = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_INDEX = "page_id {id}, url string, payload_digest string, file string, offset long, length long"
_RECORD = "page_id {id}, record_type string, refers_to {id}, payload_bytes long, payload_digest string, payload binary"


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path[5:]
    return fs.FileSystem.from_uri(path)


def record(page_id: object, url: str | None, payload: bytes, refers_to: object, date: str) -> tuple[bytes, str]:
    """One WARC record, not compressed, and its payload digest. A revisit has no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        headers.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", digest


def parsed(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    named = lambda lines: dict(line.split(": ", 1) for line in lines.decode().split("\r\n")[1:])
    headers = named(head)
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, named(http), payload


def _write(folder: str, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        out, name, at = None, "", 0
        try:
            for batch in batches:
                rows = []
                for page_id, url, html, refers_to in zip(*(column.to_pylist() for column in batch.columns)):
                    if out is None or at >= ARCHIVE_BYTES:
                        if out:
                            out.close()
                        name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    data, digest = record(page_id, url, (html or "").encode(), refers_to, date)
                    member = gzip.compress(data, 4)
                    out.write(member)
                    rows.append((page_id, url, digest, name, at, len(member)))
                    at += len(member)
                fields = ["page_id", "url", "payload_digest", "file", "offset", "length"]
                kinds = [batch.schema.field(0).type, pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64()]
                columns = zip(*rows) if rows else [[]] * len(fields)
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds)], fields)
        finally:
            if out:
                out.close()

    return write


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Write a record per row of ``pages (page_id, url, html)`` and return the index.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the one with the largest
    ``page_id`` is stored whole and the others refer to it. A null ``html`` is an empty
    payload; rows without ``page_id`` are stored whole. Each attempt of a task writes
    files of its own and only finished ones are in the index, so lost tasks leave no
    wrong entries. ``folder`` must be one that all executors reach; other columns are ignored.
    """
    kind = pages.schema["page_id"].dataType.simpleString()
    store, root = _file_system(folder)
    store.create_dir(root, recursive=True)
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "html", F.sha1(F.encode(payload, "UTF-8")).alias("digest"))
    copies = pages.where(F.octet_length(payload) >= least_revisit_bytes).groupBy(F.col("digest").alias("copied"))
    copies = copies.agg(F.max("page_id").alias("stored_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(F.col("page_id") < F.col("stored_id"), F.col("stored_id"))
    rows = pages.join(staged(copies, "page_copies"), F.col("digest") == F.col("copied"), "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    index = rows.select("page_id", "url", "html", refers_to.alias("refers_to"))
    return staged(index.mapInArrow(_write(folder, date), _INDEX.format(id=kind)), "warc_index")


def _ranges(rows: list[tuple]) -> Iterator[list[tuple]]:
    """Successive records that one read fetches."""
    group: list[tuple] = []
    for row in rows:
        _, file, offset, length = row
        if group and (
            file != group[0][1]
            or not 0 <= offset - group[-1][2] - group[-1][3] <= GAP_BYTES
            or offset + length - group[0][2] > READ_BYTES
        ):
            yield group
            group = []
        group.append(row)
    if group:
        yield group


def _read(folder: str, with_payload: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _file_system(folder)
        for batch in batches:
            kind = batch.schema.field(0).type
            number = int if pa.types.is_integer(kind) else str
            rows = list(zip(*(column.to_pylist() for column in batch.columns)))
            for group in _ranges(rows):
                with store.open_input_file(f"{root}/{group[0][1]}") as source:
                    start = group[0][2]
                    data = source.read_at(group[-1][2] + group[-1][3] - start, start)
                out = []
                for page_id, _, offset, length in group:
                    member = zlib.decompress(data[offset - start : offset - start + length], wbits=31)
                    headers, http, payload = parsed(member)
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    whole = headers["WARC-Type"] == "response"
                    if whole and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"damaged record at {offset} of {group[0][1]}")
                    refers_to = None if whole else number(headers["WARC-Refers-To"][len("<urn:page:") : -1])
                    size = len(payload) if whole else int(http["Content-Length"])
                    out.append((page_id, headers["WARC-Type"], refers_to, size, digest, payload if whole and with_payload else None))
                kinds = [kind, pa.string(), kind, pa.int64(), pa.string(), pa.binary()]
                names = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
                yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)], names)

    return read


def read_archives(spark: SparkSession, index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of ``index``, or of any selection of its rows, from the archives in ``folder``.

    ``payload`` is null for revisits, and for all records unless ``with_payload``; its size and digest
    are always those of the full payload. A record that does not match its digest raises an error.
    """
    kind = index.schema["page_id"].dataType.simpleString()
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    places = index.select("page_id", "file", "offset", "length").repartitionByRange(tasks, "file", "offset")
    return places.sortWithinPartitions("file", "offset").mapInArrow(
        _read(folder, with_payload), _RECORD.format(id=kind)
    )


def archived(pages: DataFrame, with_payload: bool = False) -> DataFrame:
    """Archive ``pages`` in a new shared folder and read all records back."""
    spark = pages.sparkSession
    folder = fresh_dir(spark, "warc")
    return read_archives(spark, write_archives(pages, folder), folder, with_payload)
