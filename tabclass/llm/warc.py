"""Read and write web archives (WARC) as a Spark data source named ``warc``.

Reading plans one partition per file.  Equality and IN filters on the record type and the
other header columns are taken over by the source: a record's headers are parsed first, and
the payload of a record that no filter keeps is skipped without being read.  With the option
``payload`` set to ``false`` no payload is read at all.  Files ending in ``.gz`` are
decompressed on the way.

Writing stores a payload once: ``with_revisits`` turns further records with an equal payload
into revisits that refer to it.  Each task writes files of its own, which get their final
names only when the whole job has succeeded.

A null payload is empty.  Null headers are left out.  Line breaks in headers become spaces.
Repeated rows give repeated records.  An empty table gives an archive without records.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, WriterCommitMessage
from pyspark.sql.types import StructType

from tabclass.llm.text import saved
from tabclass.operators.joins import broadcast_if_small

#: Columns that come from a header of the record.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"
#: Payload bytes gathered before they are handed to Spark, and bytes after which a file is closed.
BATCH_BYTES, FILE_BYTES = 8 << 20, 256 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if ":/" in path else f"file://{path}")


def _read_headers(file, end: int | None = None) -> dict[str, str] | None:
    """Header lines up to the empty one, by lower-case name; None at ``end`` or the end of the file."""
    found: dict[str, str] = {}
    while line := file.readline() if end is None else file.readline(max(end - file.tell(), 0)):
        line = line.strip()
        if line:
            name, colon, value = line.decode("utf-8", "replace").partition(":")
            found[name.strip().lower()] = value.strip() if colon else ""
        elif found:
            return found
    return found or None


def records(file, wanted: dict[str, set], payloads: bool) -> Iterator[dict]:
    """The records whose header columns have one of the ``wanted`` values."""
    while (headers := _read_headers(file)) is not None:
        end = file.tell() + int(headers.get("content-length", 0))
        row = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
        if all(row[column] in values for column, values in wanted.items()):
            # Other content, such as the DNS answers in public crawls, is all payload.
            http = _read_headers(file, end) if headers.get("content-type", "").lower().startswith("application/http") else None
            length = (http or {}).get("content-length", "")
            revisit = row["record_type"] == "revisit"
            # A revisit stores no payload, so its size is the one that it declares.
            row["payload_bytes"] = int(length) if revisit and length.isdigit() else end - file.tell()
            row["payload"] = file.read(end - file.tell()) if payloads and not revisit else None
            yield row
        file.seek(end)


class WarcReader(DataSourceReader):
    def __init__(self, schema: StructType, options: dict):
        self.path, self.payloads = options["path"], options.get("payload", "true").lower() != "false"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In)) and len(f.attribute) == 1 else None
            if column in HEADERS:
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values - {None}
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        system, path = _open(self.path)
        files = system.get_file_info(fs.FileSelector(path, recursive=True)) if system.get_file_info(path).type == fs.FileType.Directory else [system.get_file_info(path)]
        return [InputPartition(f.path) for f in files if f.is_file and f.path.endswith((".warc", ".warc.gz"))]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition is None or partition.value is None:
            return
        schema = pa.schema([*[(c, pa.string()) for c in HEADERS], ("payload_bytes", pa.int64()), ("payload", pa.binary())])
        system, _ = _open(self.path)
        if partition.value.endswith(".gz"):
            file = gzip.GzipFile(fileobj=system.open_input_file(partition.value))
        else:
            file = io.BufferedReader(system.open_input_file(partition.value), 1 << 16)
        with file:
            rows, held = [], 0
            for row in records(file, self.wanted, self.payloads):
                rows.append(row)
                held += len(row["payload"] or b"") + 500
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


@dataclass
class Written(WriterCommitMessage):
    files: list[str]


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, options: dict):
        self.path = options["path"]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, folder = _open(self.path)
        system.create_dir(folder, recursive=True)
        files, out = [], None
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None or out.tell() > FILE_BYTES:
                    if out:
                        out.close()
                    files.append(f"{folder}/{uuid.uuid4().hex}.pending")
                    out = system.open_output_stream(files[-1])
                out.write(_record(row))
        if out:
            out.close()
        return Written(files)

    def commit(self, messages: list[Written | None]) -> None:
        system, _ = _open(self.path)
        for file in (f for m in messages if m for f in m.files):
            system.move(file, file.removesuffix("pending") + "warc")

    def abort(self, messages: list[Written | None]) -> None:
        system, _ = _open(self.path)
        for file in (f for m in messages if m for f in m.files):
            system.delete_file(file)


def _record(row: dict) -> bytes:
    payload = row["payload"] or b""
    length = row["payload_bytes"] if row["payload_bytes"] is not None else len(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode() + payload
    lines = [f"{name}: {' '.join(row[column].split())}" for column, name in HEADERS.items() if row[column] is not None]
    return "\r\n".join(["WARC/1.1", *lines, "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(schema, self.options)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("warc archives are only appended to")
        return WarcWriter(self.options)


def register(spark: SparkSession) -> None:
    """Make the format known to the session and let it take over filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def with_revisits(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 1000) -> DataFrame:
    """Records for ``pages``: of equal payloads of at least ``least_bytes``, the one with the largest id is stored.

    The digests of repeated payloads are sent to the pages, so payloads stay where they are,
    unless more than a million payloads are repeated."""
    payload = F.coalesce(pages[html].cast("string"), F.lit("")).cast("binary")
    rows = pages.select(pages[page_id].alias("id"), pages[url].alias("target_uri"), payload.alias("payload")).select(
        "*", F.sha1("payload").alias("digest"), F.length("payload").cast("long").alias("payload_bytes")
    )
    stored = rows.filter(F.col("payload_bytes") >= least_bytes).groupBy("digest").agg(F.max("id").alias("stored"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    stored = broadcast_if_small(saved(stored.select("digest", "stored")))
    revisit = F.col("stored").isNotNull() & ~F.col("stored").eqNullSafe(F.col("id"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    return rows.join(stored, "digest", "left").select(
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        name(F.col("id")).alias("record_id"),
        "target_uri",
        F.when(revisit, name(F.col("stored"))).alias("refers_to"),
        F.concat(F.lit("sha1:"), "digest").alias("payload_digest"),
        "payload_bytes",
        F.when(~revisit, F.col("payload")).alias("payload"),
    )
