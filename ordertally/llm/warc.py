"""Write pages as WARC archives that come out the same on every run, and read them back.

Records are dealt by ranges of their key, sorted within each range and rolled
over to a new file by compressed size.  Headers and digests are made anew from
the payload.  Each file is written under a temporary name and renamed when
complete; only files that the manifest lists are part of the archive, so a task
that is lost or runs twice leaves no trace in it.

Tasks write with ``pyarrow.fs``, so the folder is a path or URI that it can open
on every executor (a shared mount, ``hdfs://``, ``s3://`` or ``gs://``).
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertally.session import run_folder

#: Compressed bytes after which a file is full, and width of the key range that is sorted together.
FILE_BYTES, RANGE_KEYS = 16 << 20, 4096
WRITTEN_AT = datetime(2024, 1, 1, tzinfo=timezone.utc)
MANIFEST = "manifest"
FILE_SCHEMA = "file string, records long, bytes long, sha256 string"
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def digest(data: bytes) -> str:
    """Upper-case base32 SHA-1, as archives name their payloads."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, written_at: datetime) -> bytes:
    """One record, with the HTTP headers that describe the payload; a revisit has no payload."""
    sha = digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": written_at.strftime("%Y-%m-%dT%H:%M:%SZ"), "WARC-Target-URI": target,
        "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": f"sha1:{sha}",
        "WARC-Block-Digest": f"sha1:{digest(block)}"}
    if refers_to is not None:
        headers |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "".join(f"{k}: {v}\r\n" for k, v in (headers | {"Content-Length": len(block)}).items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def zipped(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


class RollingFile:
    """Files of one key range, each complete before it gets its name."""

    def __init__(self, folder: str, name: str, most_bytes: int):
        self.system, self.folder = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        self.name, self.most_bytes, self.number, self.out = name, most_bytes, 0, None

    def write(self, data: bytes) -> Iterator[tuple[str, int, int, str]]:
        if self.out and self.size + len(data) > self.most_bytes:
            yield self.close()
        if not self.out:
            self.temporary = f"{self.folder}/_writing-{uuid.uuid4().hex}"
            self.out, self.size, self.records, self.sha = self.system.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha256()
        self.out.write(data)
        self.sha.update(data)
        self.size, self.records = self.size + len(data), self.records + 1

    def close(self) -> tuple[str, int, int, str]:
        self.out.close()
        name = f"{self.name}-{self.number:05d}.warc.gz"
        self.system.move(self.temporary, f"{self.folder}/{name}")
        self.out, self.number = None, self.number + 1
        return name, self.records, self.size, self.sha.hexdigest()


def _write(folder: str, most_bytes: int, written_at: datetime):
    def listed(files: list[tuple[str, int, int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*files)], ["file", "records", "bytes", "sha256"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, span, known = None, None, (None, None)
        for batch in batches:
            for row in batch.to_pylist():
                if row["first_id"] is not None:
                    known = (row["digest"], row["page_id"]), row["first_id"]
                    continue
                if out is None or row["span"] != span:
                    if out and out.out:
                        yield listed([out.close()])
                    span = row["span"]
                    out = RollingFile(folder, "pages-" + ("null" if span is None else f"{span:+020d}"), most_bytes)
                refers_to = known[1] if known[0] == (row["digest"], row["page_id"]) else None
                data = zipped(record(row["page_id"], row["url"], (row["html"] or "").encode(), refers_to, written_at))
                if done := list(out.write(data)):
                    yield listed(done)
        if out and out.out:
            yield listed([out.close()])
    return run


def write_warc(pages: DataFrame, folder: str, least_bytes: int = 0, file_bytes: int = FILE_BYTES, range_keys: int = RANGE_KEYS,
               written_at: datetime = WRITTEN_AT) -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) to ``folder`` and return the manifest.

    The folder must be new.  Of rows with equal payloads of at least
    ``least_bytes`` bytes, that with the smallest page_id is a response and the
    others revisit it.  NULL html is an empty payload; rows that repeat the
    smallest page_id are all responses.  ``range_keys`` bounds how many ids are
    sorted together; with sparse ids choose it larger.
    """
    spark = pages.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path):
        raise OSError(f"cannot make {folder}")
    text = F.coalesce("html", F.lit(""))
    span = F.floor(F.col("page_id") / range_keys).alias("span")
    keyed = pages.select(span, F.col("page_id").cast("long").alias("page_id"), F.sha1(text.cast("binary")).alias("digest"), "url", "html")
    payloads = pages.where(F.octet_length(text) >= least_bytes) \
        .select(span, F.col("page_id").cast("long").alias("page_id"), F.sha1(text.cast("binary")).alias("digest"))
    first = payloads.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = payloads.join(first, "digest").where("page_id > first_id").distinct()
    rows = revisits.select("span", "page_id", "digest", "first_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html")) \
        .union(keyed.select("span", "page_id", "digest", F.lit(None).cast("long"), "url", "html"))
    files = rows.repartition("span").sortWithinPartitions("span", "page_id", "digest", F.col("first_id").desc_nulls_last(), "url") \
        .mapInArrow(_write(folder, file_bytes, written_at), FILE_SCHEMA)
    files.write.json(f"{folder}/{MANIFEST}")
    return spark.read.schema(FILE_SCHEMA).json(f"{folder}/{MANIFEST}")


def parse(data: bytes) -> Iterator[dict]:
    """The records of one archive file, one after the other."""
    while data:
        opener = zlib.decompressobj(31)
        raw = opener.decompress(data)
        data = opener.unused_data
        head, _, rest = raw.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
        page = lambda name: int(x) if (x := headers.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
        yield {"page_id": page("WARC-Record-ID"), "url": headers["WARC-Target-URI"], "record_type": headers["WARC-Type"],
               "refers_to": page("WARC-Refers-To"), "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
               "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
               "payload": payload if headers["WARC-Type"] == "response" else None}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    for batch in batches:
        for content in batch.column("content"):
            rows, size = [], 0
            for row in parse(content.as_py()):
                rows.append(row)
                size += len(row["payload"] or b"")
                if size > FILE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the files that the manifest of ``folder`` lists; a revisit has no payload of its own."""
    listed = spark.read.schema(FILE_SCHEMA).json(f"{folder}/{MANIFEST}").select("file").distinct()
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder) \
        .select(F.element_at(F.split("path", "/"), -1).alias("file"), "content")
    return files.join(listed, "file", "left_semi").select("content").mapInArrow(_read, RECORD_SCHEMA)


def archive_report(pages: DataFrame) -> DataFrame:
    """Archive all pages in a new shared folder and return what the archives say of each."""
    folder = run_folder(pages.sparkSession, "warc")
    write_warc(pages, folder)
    return read_warc(pages.sparkSession, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
