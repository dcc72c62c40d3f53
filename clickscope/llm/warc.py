"""WARC archives as a Spark data source, and archives of crawled pages in which repeats are stored once.

Each record is a gzip member of its own whose header also tells its compressed length. A reader therefore
inflates only the record's headers, checks them against the filters Spark pushed down, and jumps over payloads
that nobody asked for. Members without that length, also those that hold many records, and plain archives are read too.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    IsNotNull,
    LessThan,
    LessThanOrEqual,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from clickscope.sources.storage import job_dir
from clickscope.sources.tables import read_table

FILE_BYTES = 64 << 20
BATCH_BYTES = 4 << 20
CHUNK = 1 << 16
MIN_SHARED_BYTES = 100
COMMITTED = "_committed"

SCHEMA = ("record_id string, record_type string, target_uri string, payload_digest string, payload_length long, "
          "refers_to string, payload binary")
HEADERS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest", "payload_length": "WARC-Payload-Length", "refers_to": "WARC-Refers-To",
}
COMPARE = {
    EqualTo: lambda a, b: a == b, In: lambda a, b: a in b, GreaterThan: lambda a, b: a > b,
    GreaterThanOrEqual: lambda a, b: a >= b, LessThan: lambda a, b: a < b, LessThanOrEqual: lambda a, b: a <= b,
    StringStartsWith: lambda a, b: a.startswith(b), IsNotNull: lambda a, b: True,
}


def gzip_member(record: bytes) -> bytes:
    """One gzip member whose extra field ``sl`` holds the compressed and the full length."""
    squeeze = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = squeeze.compress(record) + squeeze.flush()
    size = len(record) & 0xFFFFFFFF
    extra = b"sl" + struct.pack("<HII", 8, len(body) if len(body) < 1 << 32 else 0, size)
    return b"\x1f\x8b\x08\x04" + bytes(6) + struct.pack("<H", len(extra)) + extra + body + struct.pack(
        "<II", zlib.crc32(record), size)


def record_bytes(row: dict) -> bytes:
    """A WARC record of the given fields; its length header is that of the stored payload."""
    payload = row.get("payload") or b""
    lines = ["WARC/1.1"]
    for field, header in HEADERS.items():
        if row.get(field) is not None:
            value = str(row[field]).replace("\r", " ").replace("\n", " ")
            lines.append(f"{header}: {f'sha256:{value}' if field == 'payload_digest' else value}")
    lines += ["WARC-Date: 1970-01-01T00:00:00Z", f"Content-Length: {len(payload)}", "", ""]
    return "\r\n".join(lines).encode() + payload + b"\r\n\r\n"


class _Member:
    """The content of one gzip member, inflated only as far as it is read."""

    def __init__(self, file):
        self.file, self.start = file, file.tell()
        flags = file.read(10)[3]
        self.body = 0
        if flags & 4:
            extra = file.read(struct.unpack("<H", file.read(2))[0])
            while len(extra) >= 4:
                size = struct.unpack("<H", extra[2:4])[0]
                if extra[:2] == b"sl" and size >= 4:
                    self.body = struct.unpack("<I", extra[4:8])[0]
                extra = extra[4 + size:]
        for flag in (8, 16):
            while flags & flag and file.read(1) not in (b"\0", b""):
                pass
        file.read(2 if flags & 2 else 0)
        self.start = file.tell()
        self.inflate = zlib.decompressobj(-15)

    def read(self) -> bytes:
        """The next piece of content, empty at the end."""
        while not self.inflate.eof:
            piece = self.inflate.decompress(self.inflate.unconsumed_tail or self.file.read(CHUNK), CHUNK)
            if piece:
                return piece
            if not self.inflate.unconsumed_tail and self.file.tell() >= self.file.size():
                break
        return b""

    def skip(self, size: int) -> bytes:
        """Moves ``size`` bytes on and returns what was read beyond them."""
        while size > 0 and (piece := self.read()):
            if len(piece) > size:
                return piece[size:]
            size -= len(piece)
        return b""

    def close(self) -> None:
        """Moves the file behind this member, without inflating the rest if its length is known."""
        if self.body:
            self.file.seek(self.start + self.body + 8)
            return
        while self.read():
            pass
        self.file.seek(self.file.tell() - len(self.inflate.unused_data) + 8)


class _Plain:
    """The content of an archive that is not compressed, from the file's place on."""

    body = 0

    def __init__(self, file):
        self.file = file

    def read(self) -> bytes:
        return self.file.read(CHUNK)

    def skip(self, size: int) -> bytes:
        self.file.seek(min(self.file.tell() + size, self.file.size()))
        return b""

    def close(self) -> None:
        pass


def _next_head(part: _Member | _Plain, rest: bytes) -> tuple[bytes, bytes]:
    """The next record's headers, empty at the end of ``part``, and what was read beyond them."""
    rest = rest.lstrip(b"\r\n")
    while b"\r\n\r\n" not in rest and (more := part.read()):
        rest = (rest + more).lstrip(b"\r\n")
    head, _, rest = rest.partition(b"\r\n\r\n")
    return head, rest


def read_records(file, wanted, with_payload: bool) -> Iterator[dict]:
    """Records whose headers pass ``wanted``. Headers are parsed first; other payloads are never assembled."""
    compressed = file.read(2) == b"\x1f\x8b"
    file.seek(0)
    while file.tell() < file.size():
        part = _Member(file) if compressed else _Plain(file)
        head, rest = _next_head(part, b"")
        while head:
            lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
            named = {name.strip().lower(): value.strip() for name, colon, value in lines if colon}
            row = {field: named.get(header.lower()) for field, header in HEADERS.items()}
            length = int(named.get("content-length", 0))
            if row["payload_digest"]:
                row["payload_digest"] = row["payload_digest"].removeprefix("sha256:")
            row["payload_length"] = int(row["payload_length"] or length)
            found = wanted(row)
            if found and with_payload:
                pieces, have = [rest], len(rest)
                while have < length and (more := part.read()):
                    pieces.append(more)
                    have += len(more)
                content = b"".join(pieces)
                row["payload"], rest = content[:length], content[length:]
            elif not part.body:
                rest = rest[length:] if len(rest) >= length else part.skip(length - len(rest))
            if found:
                yield row
            if part.body:
                # A member that tells its length holds one record.
                break
            head, rest = _next_head(part, rest)
        part.close()


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder; ``s3a`` is what Hadoop calls ``s3``."""
    return fs.FileSystem.from_uri("s3" + uri.removeprefix("s3a") if uri.startswith("s3a://") else uri)


@dataclass
class Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    """Plans partitions of whole files and hands matching records to Spark in Arrow batches."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.schema, self.filters = path, schema, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if type(f) in COMPARE and f.attribute[0] in HEADERS:
                self.filters.append((f.attribute[0], type(f).__name__, getattr(f, "value", None)))
            else:
                yield f

    def partitions(self) -> list[Files]:
        """Files in groups of about ``FILE_BYTES``. If the folder lists committed files, only those count."""
        store, path = _store(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        lists = [f.path for f in found if COMMITTED in f.path and f.is_file]
        committed = {name for p in lists for name in json.loads(store.open_input_stream(p).read())}
        groups, room = [], 0
        for f in sorted(found, key=lambda f: f.path):
            if f.is_file and f.path.endswith((".warc", ".warc.gz")) and (not lists or f.base_name in committed):
                if room < f.size or not groups:
                    groups.append(Files([]))
                    room = FILE_BYTES
                groups[-1].paths.append(f.path)
                room -= f.size
        return groups or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        compare = {kind.__name__: test for kind, test in COMPARE.items()}

        def wanted(row: dict) -> bool:
            return all(row[field] is not None and compare[kind](row[field], value)
                       for field, kind, value in self.filters)

        store, _ = _store(self.path)
        names = self.schema.names
        types = [pa.binary() if n == "payload" else pa.int64() if n == "payload_length" else pa.string() for n in names]
        rows, size = [], 0

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], t) for n, t in zip(names, types)], names)

        for path in partition.paths:
            with store.open_input_file(path) as file:
                for row in read_records(file, wanted, "payload" in names):
                    rows.append(row)
                    size += 500 + len(row.get("payload") or b"")
                    if size >= BATCH_BYTES:
                        yield batch()
                        rows, size = [], 0
        if rows:
            yield batch()


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    """Writes archives of about ``FILE_BYTES``. Files count once their names are committed, so those of failed
    or repeated tasks are never read."""

    def __init__(self, path: str):
        self.path = path

    def write(self, batches: Iterator[pa.RecordBatch]) -> Written:
        store, path = _store(self.path)
        store.create_dir(path)
        files, out = [], None
        for batch in batches:
            for k in range(len(batch)):
                if out is None:
                    files.append(f"{uuid.uuid4().hex}.warc.gz")
                    out = store.open_output_stream(f"{path}/{files[-1]}", compression=None)
                out.write(gzip_member(record_bytes(batch.slice(k, 1).to_pylist()[0])))
                if out.tell() >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        store, path = _store(self.path)
        store.create_dir(f"{path}/{COMMITTED}")
        names = [name for m in messages if m for name in m.files]
        with store.open_output_stream(f"{path}/{COMMITTED}/{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps(names).encode())


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(path)`` and ``df.write.format("warc").mode("append").save(path)``.

    Columns are those of ``SCHEMA``. Reading with a schema that leaves out ``payload`` never inflates payloads.
    Record types and other headers are filtered while reading when ``spark.sql.python.filterPushdown.enabled``
    is true, which reading requires.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def use_warc(spark: SparkSession) -> None:
    """Makes the format ``warc`` known to the session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def page_records(pages: DataFrame) -> DataFrame:
    """A record per page (``page_id, url, html``) in the columns of ``SCHEMA``.

    Of pages with equal payloads of 100 bytes or more, the one with the smallest id is a response and the others
    revisit it without a payload. A null page has an empty payload. Other columns are ignored.
    """
    full = pages.select(
        pages["page_id"].alias("page_id"), pages["url"].alias("target_uri"),
        F.encode(F.coalesce(pages["html"], F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("payload_digest", F.sha2("payload", 256)).withColumn("payload_length", F.octet_length("payload"))
    first = full.where(F.col("payload_length") >= MIN_SHARED_BYTES).groupBy("payload_digest").agg(
        F.min("page_id").alias("first_page"))
    revisit = F.col("first_page").isNotNull() & (F.col("first_page") != F.col("page_id"))
    return full.join(first, "payload_digest", "left").select(
        F.concat(F.lit("urn:page:"), "page_id").alias("record_id"),
        F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri", "payload_digest",
        F.col("payload_length").cast("long").alias("payload_length"),
        F.when(revisit, F.concat(F.lit("urn:page:"), "first_page")).alias("refers_to"),
        F.when(~revisit, F.col("payload")).alias("payload"))


def archive_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Writes all pages into archives, reads them back and describes each record by what was read."""
    use_warc(spark)
    path = f"{job_dir(spark, 'page_archive')}/records"
    page_records(read_table(spark, table_dir, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)
    stored = F.col("record_type") == "response"

    def page(column: str):
        return F.substring_index(column, ":", -1).cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
