"""WARC web archives as a Spark data source, for reading and writing.

Reading plans one partition per archive file. Each record's headers are read
first; filters on header columns (``record_type``, ``target_uri`` and the
others) are applied there, and the payload of a record that is not wanted is
skipped: by seeking in plain files and in compressed files written here, whose
members state their own length.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
    StringStartsWith, WriterCommitMessage,
)

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEAD_BYTES = 4096
_BATCH_BYTES = 16 << 20
# Gzip members written here carry an extra field "SL" with their length.
_MEMBER = "<4sIBBHccHI"
_MEMBER_BYTES = struct.calcsize(_MEMBER)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def payload_digest(payload: bytes) -> str:
    """The digest WARC headers state: SHA-1 in upper-case base 32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@dataclass
class Committed(WriterCommitMessage):
    name: str | None


@dataclass
class ArchiveFile(InputPartition):
    path: str


class WarcDataSource(DataSource):
    """``format("warc")``; ``path`` is a folder, or one file to read. ``payload=false`` leaves payloads out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("archives are only added to a folder; use mode('append')")
        return WarcWriter(self.options["path"])


# --- writing -------------------------------------------------------------------------

def record_bytes(row: dict, date: str) -> bytes:
    """One record: WARC headers, HTTP headers, and the payload unless the record is a revisit."""
    payload = row["payload"] or b""
    revisit = row["record_type"] == "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": date,
        "WARC-Target-URI": row["target_uri"] and re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", row["target_uri"]),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<{row['refers_to']}>" if row["refers_to"] else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def gzip_member(record: bytes, level: int = 6) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush() + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    return struct.pack(_MEMBER, b"\x1f\x8b\x08\x04", 0, 0, 255, 8, b"S", b"L", 4, _MEMBER_BYTES + len(body)) + body


class WarcWriter(DataSourceArrowWriter):
    """Writes one compressed file per task; a list written at the end names the files that count."""

    def __init__(self, path: str):
        self.path = path
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Committed:
        store, folder = open_store(self.path)
        store.create_dir(folder, recursive=True)
        name, out = f"records-{uuid.uuid4().hex}.warc.gz", None
        for batch in iterator:
            for at in range(0, batch.num_rows, 64):
                for row in batch.slice(at, 64).to_pylist():
                    out = out or store.open_output_stream(f"{folder}/{name}", compression=None)
                    out.write(gzip_member(record_bytes(row, self.date)))
        if out:
            out.close()
        return Committed(name if out else None)

    def commit(self, messages: list[Committed | None]) -> None:
        store, folder = open_store(self.path)
        store.create_dir(folder, recursive=True)
        with store.open_output_stream(f"{folder}/_files-{uuid.uuid4().hex}") as out:
            out.write("\n".join(m.name for m in messages if m and m.name).encode())

    def abort(self, messages: list[Committed | None]) -> None:
        """Files of a failed write stay unlisted, so no reader sees them."""


# --- reading -------------------------------------------------------------------------

class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.tests: list[tuple[str, str, object]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take the filters that the headers alone decide."""
        kinds = {EqualTo: "equal", In: "in", StringStartsWith: "starts", IsNotNull: "present"}
        for f in filters:
            if type(f) in kinds and f.attribute[0] not in ("payload", "payload_bytes"):
                self.tests.append((f.attribute[0], kinds[type(f)], getattr(f, "value", None)))
            else:
                yield f

    def wanted(self, row: dict) -> bool:
        checks: dict[str, Callable] = {
            "equal": lambda own, value: own == value, "in": lambda own, value: own in value,
            "starts": lambda own, value: own.startswith(value), "present": lambda own, value: True}
        return all(row[c] is not None and checks[kind](row[c], value) for c, kind, value in self.tests)

    def partitions(self) -> list[ArchiveFile]:
        store, path = open_store(self.path)
        if store.get_file_info(path).type == fs.FileType.File:
            return [ArchiveFile(path)]
        names = {f.base_name for f in store.get_file_info(fs.FileSelector(path))}
        lists = [n for n in names if n.startswith("_files-")]
        if lists:
            names = {n for x in lists for n in store.open_input_stream(f"{path}/{x}").readall().decode().split("\n")}
        return [ArchiveFile(f"{path}/{n}") for n in sorted(names) if n.endswith((".warc", ".warc.gz"))]

    def read(self, partition: ArchiveFile | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # an empty folder
            return
        store, _ = open_store(self.path)
        fields = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload"]
        schema = pa.schema([(f, pa.int64() if f == "payload_bytes" else pa.binary() if f == "payload" else pa.string()) for f in fields])
        rows, size = [], 0
        with store.open_input_file(partition.path) as file:
            for row in archive_records(file, partition.path.endswith(".gz"), self.wanted, self.with_payload):
                rows.append(row)
                size += 500 + len(row["payload"] or b"")
                if size > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def archive_records(file, compressed: bool, wanted: Callable[[dict], bool], with_payload: bool) -> Iterator[dict]:
    """The records of an open archive whose headers pass ``wanted``."""
    if compressed:
        first = file.read(_MEMBER_BYTES)
        file.seek(0)
        if len(first) == _MEMBER_BYTES and first[3] == 4 and first[12:14] == b"SL":
            yield from _indexed_records(file, wanted, with_payload)
            return
        file = gzip.GzipFile(fileobj=file)
    while line := file.readline() if compressed else _line(file):
        if not line.strip():
            continue
        head = [line]
        while (line := file.readline() if compressed else _line(file)).strip():
            head.append(line)
        row, length = _headers(b"".join(head))
        # The HTTP headers stand at the start of the block.
        block = file.read(length if with_payload and wanted(row) else min(length, _HEAD_BYTES))
        file.seek(length - len(block), 1)
        if wanted(row):
            yield _with_block(row, block, length, with_payload)


def _line(file) -> bytes:
    """The next line of a file that has no readline of its own."""
    start, line = file.tell(), b""
    while b"\n" not in line and (more := file.read(512)):
        line += more
    line = line[:line.index(b"\n") + 1] if b"\n" in line else line
    file.seek(start + len(line))
    return line


def _indexed_records(file, wanted: Callable[[dict], bool], with_payload: bool) -> Iterator[dict]:
    """Records of one gzip member each, whose lengths are known without inflating them."""
    at = 0
    while len(start := file.read(_MEMBER_BYTES)) == _MEMBER_BYTES:
        length = struct.unpack(_MEMBER, start)[-1]
        inflate = zlib.decompressobj(-15)
        text = inflate.decompress(file.read(min(_HEAD_BYTES, length - len(start))))
        while text.count(b"\r\n\r\n") < 2 and file.tell() < at + length:
            text += inflate.decompress(file.read(min(_HEAD_BYTES, at + length - file.tell())))
        head, _, block = text.partition(b"\r\n\r\n")
        row, size = _headers(head)
        if wanted(row):
            if with_payload:
                block += inflate.decompress(file.read(at + length - file.tell()))
            yield _with_block(row, block[:size], size, with_payload)
        at += length
        file.seek(at)


def _headers(head: bytes) -> tuple[dict, int]:
    """Header columns of a record and the length of its block."""
    found = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode("utf-8", "replace").splitlines()[1:])}
    plain = lambda name: found[name].strip("<>") if name in found else None
    digest = found.get("warc-payload-digest")
    return {"record_id": plain("warc-record-id"), "record_type": found.get("warc-type"), "target_uri": plain("warc-target-uri"),
            "refers_to": plain("warc-refers-to"), "payload_digest": digest and digest.rpartition(":")[2]}, int(found.get("content-length", 0))


def _with_block(row: dict, block: bytes, length: int, with_payload: bool) -> dict:
    """Add the payload and its full length, which a revisit states in its HTTP headers.

    Of a payload that is read, length and digest are its own and not what the headers say.
    """
    http, payload = b"", block
    if block.startswith(b"HTTP/"):
        http, _, payload = block.partition(b"\r\n\r\n")
        length -= len(http) + 4
    stated = re.search(rb"(?i)\ncontent-length:\s*(\d+)", http)
    revisit = row["record_type"] == "revisit"
    if with_payload and not revisit:
        return row | {"payload_bytes": len(payload), "payload_digest": payload_digest(payload), "payload": payload}
    return row | {"payload_bytes": int(stated[1]) if revisit and stated else length, "payload": None}


# --- as DataFrames -------------------------------------------------------------------

def write_warc(records: DataFrame, path: str) -> None:
    """Append ``records`` (columns ``record_id, record_type, target_uri, refers_to, payload``) to the folder ``path``."""
    records.sparkSession.dataSource.register(WarcDataSource)
    records.select("record_id", "record_type", "target_uri", "refers_to", "payload").write.format("warc").mode("append").save(path)


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Records of the archives under ``path``; see ``SCHEMA``. Without payloads only headers are decoded."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(with_payload).lower()).load(path)


def page_records(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """A WARC record per row of ``pages(page_id, url, html)``; a null ``html`` is an empty payload.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one
    with the largest ``page_id`` carries the payload and the others refer to it.
    Rows that repeat the largest ``page_id`` all carry it. Other columns are ignored.
    """
    uri: Callable[[str], Column] = lambda c: F.concat(F.lit("urn:page:"), F.col(c).cast("string"))
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    own = own.withColumn("same", F.sha2("payload", 256))
    last = own.filter(F.octet_length("payload") >= min_revisit_bytes).groupBy("same").agg(F.max("page_id").alias("last_id"))
    first = F.col("last_id").isNull() | (F.col("page_id") == F.col("last_id"))
    return own.join(last, "same", "left").select(
        uri("page_id").alias("record_id"), F.when(first, "response").otherwise("revisit").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(~first, uri("last_id")).alias("refers_to"), "payload")
