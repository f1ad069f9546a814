"""Web archives that are written with their index and read by byte ranges.

Each task writes its pages as gzip members of a WARC file in shared storage and
hands on one index row per record: file, offset, length, URL and payload digest.
Records are then read from the index alone.  The rows of a file are sorted by
offset, and neighbouring ranges are fetched in one read.

Pages with the same payload are stored once: the one with the largest page id is
a ``response``, the others are ``revisit`` records that refer to it.  Null
payloads are empty.  A page row that repeats a response's id and payload is a
response as well.  If a task is run again it writes a new file; only files named
by the index are read.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.common import scratch_folder, staged, table

#: A task starts a new archive when the current one has grown to this size.
ARCHIVE_BYTES = 64_000_000
#: Ranges are read together while the gap between them and the sum stay below.
GAP_BYTES, READ_BYTES = 65_536, 8_000_000

INDEX = "page_id bigint, url string, digest string, file string, offset bigint, length bigint"
RECORDS = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def record(page_id: int | None, url: str | None, payload: bytes, response_id: int | None, date: str) -> tuple[bytes, str]:
    """One gzip member holding a record, and its payload's digest."""
    digest, revisit = payload_digest(payload), page_id != response_id
    block = HTTP.format(len(payload)).encode() + (b"" if revisit else payload)
    head = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _name(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        **({"WARC-Refers-To": _name(response_id), "WARC-Profile": PROFILE} if revisit else {}),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush(), digest


def parse(member: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Header fields, HTTP head and payload of one gzip member."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, http, payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per page below ``folder``; return the index."""
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("bigint"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("html"))
    pages = pages.withColumn("sha1", F.sha1("html"))
    responses = pages.groupBy("sha1").agg(F.max("page_id").alias("response_id"))
    date = spark.sql("select date_format(current_timestamp(), \"yyyy-MM-dd'T'HH:mm:ss'Z'\")").first()[0]
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("file", pa.string()),
                        ("offset", pa.int64()), ("length", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        out, at, name = None, 0, ""
        for batch in batches:
            rows = []
            for page_id, url, html, response_id in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at > ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                member, digest = record(page_id, url, html, response_id, date)
                out.write(member)
                rows.append((page_id, url, digest, name, at, len(member)))
                at += len(member)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        if out is not None:
            out.close()

    marked = pages.join(responses, "sha1").select("page_id", "url", "html", "response_id")
    return staged(marked.mapInArrow(write, INDEX), "warc-index")


def ranges(rows: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join sorted (offset, length) pairs into (start, end) reads."""
    reads: list[tuple[int, int]] = []
    for offset, length in rows:
        if reads and offset - reads[-1][1] <= GAP_BYTES and offset + length - reads[-1][0] <= READ_BYTES:
            reads[-1] = reads[-1][0], max(reads[-1][1], offset + length)
        else:
            reads.append((offset, offset + length))
    return reads


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``index`` names, each checked against its digest."""
    names = RECORDS.replace(",", "").split()[::2]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            by_file: dict[str, list[tuple[int, int]]] = {}
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                by_file.setdefault(name, []).append((offset, length))
            out = []
            for name, wanted in by_file.items():
                with store.open_input_file(f"{root}/{name}") as file:
                    reads = iter(ranges(wanted))
                    start, end = next(reads)
                    data = file.read_at(end - start, start)
                    for offset, length in wanted:
                        if offset + length > end or offset < start:
                            start, end = next(reads)
                            data = file.read_at(end - start, start)
                        out.append(_row(data[offset - start:offset - start + length]))
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    selected = index.select("file", "offset", "length").repartition("file").sortWithinPartitions("file", "offset")
    return selected.mapInArrow(read, RECORDS)


def _row(member: bytes) -> tuple:
    fields, http, payload = parse(member)
    number = lambda name: int(name[len("<urn:page:"):-1]) if name and name != _name(None) else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(http.rpartition(b"Content-Length: ")[2])
    if fields["WARC-Type"] == "response" and (len(payload), payload_digest(payload)) != (size, digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} doesn't match its digest")
    return (number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"] or None, size, digest, fields["WARC-Type"],
            number(fields.get("WARC-Refers-To", "")))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and read all records back."""
    folder = scratch_folder(spark, "warc")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    return read_records(write_archives(table(spark, data_dir, "pages"), folder), folder)
