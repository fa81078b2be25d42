"""WARC archives as a PySpark data source.

``spark.dataSource.register(WarcDataSource)`` makes the format ``warc`` known.  Each task
writes one gzip file with a member per record; the commit lists the finished files, so
what a lost or repeated task left behind is never read.  A read plans one partition per
file.  Equality and ``IN`` filters on header columns are decided from the headers of a
record, before its payload is looked at, and with the option ``payload`` set to ``false``
no payload is decoded at all.  Members carry their packed length in the gzip header, by
which a reader seeks past what it doesn't want; archives from elsewhere are unpacked instead.

Columns: ``record_id``, ``record_type``, ``target_uri``, ``refers_to``, ``payload_digest``
(bare base32 SHA-1), ``payload_bytes`` and ``payload``.  A revisit record keeps the digest
and length of the payload it repeats, but not the payload, which reads as null.  Null
header values are left out of the record and read back as null.  An archive without records
is an empty table.  A payload is held in memory whole, one at a time.
"""

from __future__ import annotations

import gzip
import io
import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    WriterCommitMessage,
)

from engagelens.llm.texts import join_groups, read_table
from engagelens.session import checkpoint_dir, materialize

SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")
HEADERS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
           "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
CHUNK = 1 << 16
EXTRA = 4  # the gzip flag for an extra field
LENGTH_FIELD = b"sl"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


@dataclass
class FileCommit(WriterCommitMessage):
    name: str
    records: int


@dataclass
class FilePartition(InputPartition):
    name: str


def _member(headers: dict[str, str | None], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    head = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])
    packed = gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=5, mtime=0)
    field = struct.pack("<H2sHQ", 12, LENGTH_FIELD, 8, len(packed) + 14)  # an extra field of the gzip header
    return packed[:3] + bytes([packed[3] | EXTRA]) + packed[4:10] + field + packed[10:]


def _member_length(head: bytes) -> int:
    """The packed length that a gzip member names in its header, or 0."""
    if len(head) < 24 or not head[3] & EXTRA or head[12:14] != LENGTH_FIELD:
        return 0
    return struct.unpack_from("<Q", head, 16)[0]


class Member(io.RawIOBase):
    """One gzip member of known length, unpacked as far as it is read."""

    def __init__(self, source, start: int, length: int):
        self.source, self.end = source, start + length
        self.unpacker = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        found = b""
        while not found and not self.unpacker.eof:
            packed = self.unpacker.unconsumed_tail or self.source.read(min(CHUNK, self.end - self.source.tell()))
            if not packed:
                raise EOFError("a member ends before its payload")
            found = self.unpacker.decompress(packed, len(buffer))
        buffer[:len(found)] = found
        return len(found)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the path in it; Hadoop's ``s3a`` is ``s3`` here."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _one_line(value: str | None) -> str | None:
    """A header value; line breaks and other controls are percent-encoded."""
    return value if value is None or value.isprintable() else "".join(
        c if c.isprintable() else quote(c) for c in value)


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str):
        self.path = path
        self.date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def record(self, row: dict) -> bytes:
        payload = row["payload"] or b""
        revisit = row["record_type"] == "revisit"
        http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
                f"Content-Length: {row['payload_bytes']}\r\n\r\n").encode()
        headers = {name: _one_line(row[column]) for column, name in HEADERS.items()}
        if row["payload_digest"] is not None:
            headers["WARC-Payload-Digest"] = f"sha1:{row['payload_digest']}"
        headers |= {"WARC-Date": self.date, "Content-Type": "application/http; msgtype=response",
                    "WARC-Profile": REVISIT_PROFILE if revisit else None}
        return _member(headers, http if revisit else http + payload)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> FileCommit:
        name = f"part-{uuid.uuid4().hex}.warc.gz"
        store, root = _store(self.path)
        store.create_dir(root, recursive=True)
        records = 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            info = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": self.date,
                    "WARC-Filename": name, "Content-Type": "application/warc-fields"}
            out.write(_member(info, b"format: WARC File Format 1.1\r\n"))
            for batch in iterator:
                for row in range(batch.num_rows):
                    out.write(self.record({c: batch.column(c)[row].as_py() for c in batch.schema.names}))
                records += batch.num_rows
        return FileCommit(name, records)

    def commit(self, messages: list[FileCommit | None]) -> None:
        store, root = _store(self.path)
        files = [{"name": m.name, "records": m.records} for m in messages if m]
        with store.open_output_stream(f"{root}/commit-{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps(files).encode())

    def abort(self, messages: list[FileCommit | None]) -> None:
        """Nothing to undo: files without a commit are never read."""


class WarcReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.wanted: list[tuple[str, frozenset]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for item in filters:
            column = item.attribute[0] if isinstance(item, EqualTo | In) and len(item.attribute) == 1 else None
            if column in HEADERS:
                self.wanted.append((column, frozenset(item.value if isinstance(item, In) else [item.value])))
            else:
                yield item

    def partitions(self) -> list[FilePartition]:
        store, root = _store(self.path)
        found = store.get_file_info(fs.FileSelector(root))
        commits = [f.path for f in found if f.base_name.startswith("commit-")]
        if not commits:  # archives from elsewhere
            return [FilePartition(f.base_name) for f in found if f.base_name.endswith((".warc", ".warc.gz"))]
        names = []
        for path in commits:
            with store.open_input_stream(path) as listed:
                names += [f["name"] for f in json.loads(listed.read()) if f["records"]]
        return [FilePartition(name) for name in sorted(names)]

    def records(self, name: str) -> Iterator[dict]:
        """The wanted records of a file; others are passed over after their headers."""
        store, root = _store(self.path)
        with store.open_input_file(f"{root}/{name}") as source:
            start, size = 0, source.size()
            while start < size:
                source.seek(start)
                length = _member_length(source.read(24))
                source.seek(start)
                if not length:  # plain, or packed by others: one stream to the end of the file
                    yield from self.stream_records(io.BufferedReader(
                        gzip.open(source) if name.endswith(".gz") else source, CHUNK), not name.endswith(".gz"))
                    return
                yield from self.stream_records(io.BufferedReader(Member(source, start, length), CHUNK), None)
                start += length

    def stream_records(self, stream: io.BufferedReader, seekable: bool | None) -> Iterator[dict]:
        """The wanted records of a stream; ``seekable`` is None if it holds just one."""
        while line := stream.readline():
            if not line.strip():
                continue
            headers = _headers(stream)
            length = int(headers["content-length"])
            row = {column: headers.get(header.lower()) for column, header in HEADERS.items()}
            row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
            wanted = all(row[column] is not None and row[column] in values for column, values in self.wanted)
            if wanted:
                row |= {"payload_bytes": length, "payload": None}
                if "application/http" in headers.get("content-type", ""):
                    http = _headers(stream, stream.readline())
                    length -= http[""]
                    row["payload_bytes"] = int(http.get("content-length", length))
                if self.with_payload and row["record_type"] != "revisit":
                    row["payload"] = stream.read(length)
                    length = 0
                yield row
            if seekable is None:
                return
            _skip(stream, length, seekable)

    def read(self, partition: FilePartition | None) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(c, pa.int64() if c == "payload_bytes" else pa.binary() if c == "payload" else pa.string())
                            for c in (*HEADERS, "payload_bytes", "payload")])
        rows, held = [], 0
        for row in self.records(partition.name) if partition else ():  # without files, Spark reads no partition
            rows.append(row)
            held += 500 + len(row["payload"] or b"")
            if held >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)


def _headers(stream: io.BufferedReader, first: bytes = b"") -> dict:
    """Header fields by lower-case name up to the empty line; their bytes under ``""``."""
    found, size = {}, len(first)
    while line := stream.readline():
        size += len(line)
        if not line.strip():
            break
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found | {"": size}


def _skip(stream: io.BufferedReader, length: int, seekable: bool) -> None:
    if seekable:
        stream.seek(length, io.SEEK_CUR)
        return
    while length > 0 and (passed := stream.read(min(length, CHUNK))):
        length -= len(passed)


class WarcDataSource(DataSource):
    """Options: ``path``, and ``payload`` (default ``true``) for reading."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true")

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("an archive is only added to; write to a new path instead")
        return WarcWriter(self.options["path"])


def base32_sha1(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a binary column; 40 bits become 8 letters at a time."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """A WARC record for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Of rows with the same payload of at least ``least_bytes``, that with the smallest
    ``page_id`` is a response and the others revisit it; rows that repeat that smallest id
    are responses too, and so is every row when no row has an id.  A null page is empty.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captured = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_digest": base32_sha1(F.col("payload")), "payload_bytes": F.length("payload").cast("long")})
    first = materialize(captured.groupBy("payload_digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("pages")), "payloads")
    revisit = (F.col("payload_bytes") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))

    def name(page: str) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    return join_groups(captured, first, "payload_digest", "pages").select(
        name("page_id").alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.when(revisit, name("first_id")).alias("refers_to"), "payload_digest",
        "payload_bytes", F.when(~revisit, F.col("payload")).alias("payload"))


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def write_archive(records: DataFrame, path: str) -> None:
    records.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)


def archived_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and report what the archives hold.

    Length and digest of a response are those of the payload read back; a revisit has only its headers.
    """
    path = f"{checkpoint_dir(spark).rstrip('/')}/engagelens-warc/{uuid.uuid4().hex}"
    write_archive(page_records(read_table(spark, folder, "pages")), path)
    records = read_archive(spark, path).where(F.col("record_type").isin("response", "revisit"))
    is_response = F.col("record_type") == "response"

    def page(record: str) -> Column:
        return F.nullif(F.regexp_extract(record, r"^<urn:page:(-?\d*)>$", 1), F.lit("")).cast("long")

    return records.select(
        page("record_id").alias("page_id"),
        F.when(is_response, F.length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(is_response, base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
