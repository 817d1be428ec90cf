"""Web archives packaged as ZIP files: writing pages to them, and reading records without extraction.

A package stores a gzipped WARC file and its index as uncompressed ZIP members.  So a record can be read with one
range request: the ZIP's central directory, in its 64-bit form where needed, gives the place of the members, and the
index gives the place of each record.  Files are opened where the tasks run, by any path that pyarrow
reads: a shared mount, ``hdfs://``, ``s3://`` or ``gs://``.

Pages with the same payload are stored once.  The one with the smallest page_id is the response, and
the others are revisit records that refer to it.  A null payload is an empty one.  Rows that repeat the first
page_id are all responses.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lineage import cut, ensure_checkpoint_dir
from .text import read

DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl.gz"
#: A package is closed once its records take this many bytes.
PACKAGE_BYTES = 256 << 20
#: Bytes that a task reads at once; records that follow each other share a request.
READ_BYTES = 4 << 20


def open_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``path`` and the path inside it."""
    local = re.sub(r"^file:/+", "/", path)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(path)


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A gzipped response record, or a revisit record if ``refers_to`` names an earlier page."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda m: f'%{ord(m[0]):02X}', url or '')}",
        f"WARC-Payload-Digest: sha1:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


class PackageWriter:
    """Writes one package as a stream, with its index after the records."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        system, inside = open_system(self.path)
        self.file = system.open_output_stream(inside)
        self.zip = zipfile.ZipFile(self.file, "w", zipfile.ZIP_STORED)
        self.data = self.zip.open(zipfile.ZipInfo(DATA), "w", force_zip64=True)
        self.size, self.index = 0, []

    def add(self, record: bytes) -> None:
        self.data.write(record)
        self.index.append((self.size, len(record)))
        self.size += len(record)

    def close(self) -> tuple[str, int]:
        self.data.close()
        lines = "".join(json.dumps({"offset": o, "length": n}) + "\n" for o, n in self.index)
        self.zip.writestr(zipfile.ZipInfo(INDEX), gzip.compress(lines.encode(), mtime=0))
        self.zip.close()
        self.file.close()
        return self.path, len(self.index)


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write (page_id, url, html) to packages in ``folder``; return (path, records) of each package.

    A task that is repeated writes new files, and only those of its last attempt are returned.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, done = None, []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns):
                writer = writer or PackageWriter(folder)
                payload = (html.as_py() or "").encode()
                writer.add(warc_record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date))
                if writer.size >= PACKAGE_BYTES:
                    done.append(writer.close())
                    writer = None
        if writer:
            done.append(writer.close())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], ["path", "records"])

    system, inside = open_system(folder)
    system.create_dir(inside, recursive=True)
    digest = F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8"))
    keyed = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", digest.alias("digest"))
    firsts = keyed.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    refers_to = F.when(F.col("first") != F.coalesce("page_id", F.col("first") - 1), F.col("first"))
    return cut(keyed.join(firsts, "digest", "left").select("page_id", "url", "html", refers_to).mapInArrow(run, "path string, records long"))


def stored_members(file: pa.NativeFile) -> dict[str, tuple[int, int]]:
    """(offset, size) of the data of every uncompressed member, from the central directory."""
    size = file.size()
    tail_at = max(0, size - 65_557)
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end record")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        record = file.read_at(56, struct.unpack_from("<Q", tail, end - 12)[0])
        length, start = struct.unpack_from("<QQ", record, 40)
    directory, at, found = file.read_at(length, start), 0, {}
    while at < length:
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, names, extras, comment = struct.unpack_from("<IIHHH", directory, at + 20)
        offset, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46 : at + 46 + names].decode("utf-8", "replace")
        extra = directory[at + 46 + names : at + 46 + names + extras]
        at += 46 + names + extras + comment
        # Values that do not fit in 32 bits follow in the ZIP64 field, in this order.
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + n :]
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", file.read_at(4, offset + 26))
            found[name] = (offset + 30 + own_name + own_extra, packed)
    return found


def locate_records(packages: DataFrame) -> DataFrame:
    """(path, offset, length) of every record, from the index inside each package at ``path``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, inside = open_system(path)
                with system.open_input_file(inside) as file:
                    members = stored_members(file)
                    at, size = members[INDEX]
                    entries = [json.loads(line) for line in gzip.decompress(file.read_at(size, at)).splitlines()]
                start = members[DATA][0]
                columns = [[path] * len(entries), [start + e["offset"] for e in entries], [e["length"] for e in entries]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()))], ["path", "offset", "length"])

    return packages.select("path").mapInArrow(run, "path string, offset long, length long")


RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def parse_record(data: bytes, with_payload: bool) -> tuple:
    """The values of RECORDS from one gzipped record; a response's payload must match its digest."""
    head, block = gzip.decompress(data).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda name: int(m[1]) if (m := re.search(r":(-?\d+)>$", fields.get(name, ""))) else None
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} does not match its digest")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    kept = payload if with_payload and fields["WARC-Type"] == "response" else None
    return page("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], page("WARC-Refers-To"), size, digest, kept


def read_packages(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the packages at ``path``, read by ranges, as RECORDS; revisits have a null payload."""
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, file, start, held = None, None, 0, b""
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                for path, offset, length in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                    if path != now:
                        system, inside = open_system(path)
                        now, file, start, held = path, system.open_input_file(inside), 0, b""
                    if not start <= offset <= offset + length <= start + len(held):
                        start, held = offset, file.read_at(max(length, READ_BYTES), offset)
                    rows.append(parse_record(held[offset - start : offset - start + length], with_payload))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    # Neighbouring records go to the same task; a large package is shared by several.
    stretch = F.floor(F.col("offset") / (8 * READ_BYTES))
    located = locate_records(packages).repartition("path", stretch).sortWithinPartitions("path", "offset")
    return located.mapInArrow(run, RECORDS)


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages and read the records back, as a proof that the packages hold every page."""
    folder = f"{ensure_checkpoint_dir(spark)}/packages-{uuid.uuid4().hex}"
    packages = write_packages(read(spark, base_dir, "pages"), folder)
    records = cut(read_packages(packages, with_payload=False).drop("payload", "url"))
    system, inside = open_system(folder)
    system.delete_dir(inside)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
