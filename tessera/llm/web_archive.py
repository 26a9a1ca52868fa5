"""WARC archives: a writer with revisit records, and a data source that reads them.

The reader plans one partition per archive, evaluates filters on record type and headers
before it looks at a payload, and skips payload bytes nobody asked for. Paths may name any
store that Arrow's file systems reach (local or shared folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

from tessera.llm.tables import load
from tessera.session import scratch_path

RECORD_FIELDS = {
    "record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To", "record_date": "WARC-Date",
}
SCHEMA = ", ".join(f"{name} string" for name in RECORD_FIELDS) + ", payload_bytes long, payload binary"

#: Date of records whose capture time is unknown.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives state it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(record_id: str, uri: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip member: a response record, or a revisit record without payload if ``refers_to`` is given.

    The archived HTTP header states the full payload's length in both.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to else http + payload
    header = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>",
              f"WARC-Date: {UNKNOWN_DATE}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}"]
    if uri:
        header.append("WARC-Target-URI: " + "".join(uri.split()))
    if refers_to:
        header += [f"WARC-Refers-To: <{refers_to}>", f"WARC-Profile: {PROFILE}"]
    header += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return gzip.compress("\r\n".join(header).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", compresslevel=3, mtime=0)


def _header(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the blank one, with lower-case names; empty at the end of the stream."""
    fields = {}
    while (line := stream.readline()) not in (b"", b"\r\n", b"\n"):
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if colon:
            fields[name.strip().lower()] = value.strip()
    return fields


def read_records(stream: io.BufferedIOBase, wanted: dict[str, set[str]], with_payload: bool) -> Iterator[tuple]:
    """Records of an uncompressed WARC stream whose header fields have one of the ``wanted`` values."""
    while True:
        start = stream.readline()
        if start == b"":
            return
        if not start.startswith(b"WARC/"):
            continue
        fields = _header(stream)
        left = int(fields.get("content-length", 0))
        row = {name: fields.get(header.lower()) for name, header in RECORD_FIELDS.items()}
        for name in ("record_id", "refers_to"):
            row[name] = row[name] and row[name].strip("<>").removeprefix("urn:page:")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha1:")
        if all(row[name] in values for name, values in wanted.items()):
            end = stream.tell() + left
            size, payload = left, None
            if "application/http" in fields.get("content-type", ""):
                stream.readline()
                size = int(_header(stream).get("content-length", end - stream.tell()))
            if with_payload and row["record_type"] != "revisit":
                payload = stream.read(end - stream.tell())
            yield (*row.values(), size, payload)
            left = end - stream.tell()
        stream.seek(left, io.SEEK_CUR)


class _Archive(InputPartition):
    def __init__(self, path: str):
        self.path = path


class _Reader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.with_payload = options.get("payload", "true").lower() == "true"
        self.wanted: dict[str, set[str]] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take equality and membership tests on header fields; leave the rest to Spark."""
        for f in filters:
            name = f.attribute[0] if len(getattr(f, "attribute", ())) == 1 else None
            if name in RECORD_FIELDS and isinstance(f, (EqualTo, In)):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[name] = self.wanted.get(name, values) & values
            elif not (isinstance(f, IsNotNull) and name in self.wanted):
                yield f

    def partitions(self) -> list[InputPartition]:
        store, path = fs.FileSystem.from_uri(self.path)
        found = store.get_file_info(fs.FileSelector(path, recursive=True))
        return [_Archive(f.path) for f in found if f.is_file and f.base_name.endswith((".warc", ".warc.gz"))] or [_Archive("")]

    def read(self, partition: _Archive) -> Iterator[tuple]:
        if not partition.path:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.path) as raw:
            stream = gzip.GzipFile(fileobj=raw) if partition.path.endswith(".gz") else io.BufferedReader(raw)
            yield from read_records(stream, self.wanted, self.with_payload)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``; option ``payload=false`` skips payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options)


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """Records of all ``.warc`` and ``.warc.gz`` files below ``folder``."""
    spark.dataSource.register(WarcDataSource)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    return spark.read.format("warc").option("payload", str(payload).lower()).load(folder)


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> DataFrame:
    """Archive every page below ``folder``, one file per task, and return the files with their record counts.

    ``pages`` has ``page_id``, ``url`` and ``html`` (null: empty payload). Of pages with
    equal payloads of at least ``least_revisit_bytes`` bytes, the one with the largest
    page_id is stored; the others become revisit records that refer to it. Files appear
    under their final name only when complete, named by partition, so a task that is run
    again replaces its own file.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    keyed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"))
    stored = keyed.groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count("*").alias("copies"))
    revisits = stored.where("copies > 1").select(F.col("digest").alias("of_digest"), "stored_id")
    refers = (F.col("stored_id") != F.col("page_id")) & (F.octet_length("html") >= least_revisit_bytes)
    records = keyed.join(revisits, F.col("digest") == F.col("of_digest"), "left").select(
        "page_id", "url", "html", F.when(refers, F.col("stored_id")).alias("refers_to"), F.spark_partition_id().alias("part"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, count, name = None, 0, None
        for batch in batches:
            for page in batch.to_pylist():
                if out is None:
                    store.create_dir(root, recursive=True)
                    name = f"{root}/pages-{page['part']:06d}.warc.gz"
                    partial = f"{name}.{uuid.uuid4().hex}.partial"
                    out = store.open_output_stream(partial, compression=None)
                refers_to = None if page["refers_to"] is None else f"urn:page:{page['refers_to']}"
                out.write(format_record(f"urn:page:{page['page_id']}", page["url"], page["html"].encode(), refers_to))
                count += 1
        if out is not None:
            out.close()
            store.move(partial, name)
            yield pa.RecordBatch.from_pydict({"file": [name], "records": [count]})

    return records.mapInArrow(write, "file string, records long")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table, read the archives back and list what each record holds."""
    folder = scratch_path(spark, "archives")
    if "://" not in folder:
        folder = "file://" + folder.removeprefix("file:")
    written = write_archives(load(spark, data_dir, "pages"), folder)
    written.agg(F.sum("records")).collect()
    return read_archives(spark, folder, payload=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "target_uri")
