"""Web pages in WARC archives that are read by their index.

Writing returns the index first of all: where each record lies, with its address and digest. Reading takes
the wanted rows of the index, sorts them by place, and fetches neighbouring records in one request each, so
a selection costs about as much as it holds, not as much as the archives do.

The archives' folder must be one that every executor reaches through ``pyarrow.fs``: a shared mount, an
object store or HDFS.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import written

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id string, url string, digest string, record_type string, refers_to string, file string, offset bigint, length bigint"
RECORD = "page_id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
#: Bytes between two wanted records that are read along rather than asked for anew, and the most read at once.
GAP, REQUEST = 1 << 16, 1 << 23
#: Bytes that one task reads, about.
READ_PER_TASK = 1 << 25


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record, compressed on its own: a response, or a revisit that leaves the payload to ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page_id or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse(data: bytes) -> dict:
    """Read a compressed record; a revisit has no payload, but the length and digest of the one it refers to."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    is_response = fields["WARC-Type"] == "response"
    target = fields.get("WARC-Refers-To")
    return {
        "page_id": fields["WARC-Record-ID"][10:-1] or None,
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": target and target[10:-1],
        "payload_bytes": len(payload) if is_response else int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": payload_digest(payload) if is_response else fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload": payload if is_response else None,
    }


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0) -> DataFrame:
    """Write every row of ``pages`` (page_id, url, html) to archives in ``folder`` and return their index.

    Of the rows with equal payloads of at least ``least_revisit`` bytes, the smallest page_id is a response and
    the others revisit it. A null html is an empty payload. Rows that repeat a page_id with one payload are
    records of one type. A null page_id is never referred to, so without any other id all are responses.

    Each task writes a file of its own. Only those of finished tasks are in the index, so a lost executor
    leaves at most a file that nothing names.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    page_id = F.col("page_id").cast("string").alias("page_id")
    names = pages.select("page_id", F.sha1(payload).alias("sha"), F.octet_length(payload).alias("bytes")).where(F.col("bytes") >= least_revisit)
    firsts = names.groupBy("sha").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) & F.col("first").isNotNull())
    copies = names.join(firsts, "sha").where(~F.col("page_id").eqNullSafe(F.col("first")))
    copies = copies.select(F.col("page_id").alias("_id"), F.col("sha").alias("_sha"), F.col("first").cast("string").alias("refers_to")).distinct()
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha"))
    rows = rows.join(copies, F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("sha") == F.col("_sha")), "left")
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, out, offset = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if out is None:
                store.create_dir(base, recursive=True)
                out = store.open_output_stream(f"{base}/{name}", compression=None)
            index = []
            for i, url, payload, target in zip(*(column for column in batch.columns)):
                data = record(i.as_py(), url.as_py(), payload.as_py(), target.as_py(), date)
                out.write(data)
                kind = "response" if target.as_py() is None else "revisit"
                index.append((i.as_py(), url.as_py(), payload_digest(payload.as_py()), kind, target.as_py(), name, offset, len(data)))
                offset += len(data)
            if index:
                yield _batch(index, INDEX)
        if out is not None:
            out.close()

    return written(rows.select(page_id, "url", "payload", "refers_to").mapInArrow(write, INDEX), "warc-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` names, all or a selection, from the archives in ``folder``.

    Returns page_id and refers_to as text, url, record_type, payload (null for a revisit), and
    ``payload_bytes`` and ``payload_digest`` of the full payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            places = list(zip(*(column.to_pylist() for column in batch.columns)))
            while places:
                file, begin, length = places[0]
                end, n = begin + length, 1
                while n < len(places) and places[n][0] == file and places[n][1] <= end + GAP and places[n][1] + places[n][2] - begin <= REQUEST:
                    end, n = max(end, places[n][1] + places[n][2]), n + 1
                with store.open_input_file(f"{base}/{file}") as source:
                    data = source.read_at(end - begin, begin)
                yield _batch([tuple(parse(data[at - begin : at - begin + size]).values()) for _, at, size in places[:n]], RECORD)
                places = places[n:]

    places = index.select("file", "offset", "length")
    # The index is small where the archives are not, so the number of tasks follows from what they read.
    tasks = (places.agg(F.sum("length")).first()[0] or 0) // READ_PER_TASK + 1
    places = places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, RECORD)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, (_, kind) in zip(zip(*rows), fields)], [name for name, _ in fields])
