"""Web archives (WARC 1.1) as a Spark data source, ``format("warc")``.

Writing: every task writes archives of its own, one gzip member a record; an index of the archives
and of record starts within them is written when all tasks have succeeded, and appending adds an index.
Reading: the indexes split the archives into stretches of whole records; a folder without any is read
archive by archive. A record's headers are read first; filters on its type
and headers are applied to them, and the payloads of other records are passed over undecoded.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    IsNotNull,
    StringStartsWith,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from aerocast.llm.files import open_folder
from aerocast.session import cut_lineage, new_scratch_path

INDEX = "_index-"
SPLIT_BYTES = 16 * 1024 * 1024
SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, "
          "payload_bytes long, payload_digest string, payload string")
COLUMNS = [c.split()[0] for c in SCHEMA.split(", ")]
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as archives write it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(row: dict) -> bytes:
    """One archive record; a revisit names the record with its payload and leaves the payload out."""
    payload = (row["payload"] or "").encode()
    revisit = row["record_type"] == "revisit"
    block = HTTP % len(payload) + (b"" if revisit else payload)
    headers = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
        "WARC-Target-URI": row.get("target_uri"), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<{row['refers_to']}>" if revisit else None, "WARC-Profile": SAME_PAYLOAD if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    # A header is one line: line breaks within a value are percent-encoded.
    lines = [f"{k}: {str(v).replace(chr(13), '%0D').replace(chr(10), '%0A')}" for k, v in headers.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


@dataclass
class Written(WriterCommitMessage):
    """An archive of one task and where its stretches of records start."""

    archive: str | None
    starts: list[int]


class WarcWriter(DataSourceArrowWriter):
    """Writes rows of ``record_id``, ``record_type``, ``target_uri``, ``refers_to`` and ``payload``."""

    def __init__(self, path: str):
        self.path = path

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        system, inside = open_folder(self.path)
        name, out, at, starts = f"{uuid.uuid4().hex}.warc.gz", None, 0, [0]
        for batch in iterator:
            for row in batch.to_pylist():
                if out is None:
                    system.create_dir(inside, recursive=True)
                    out = system.open_output_stream(f"{inside}/{name}", compression=None)
                member = zlib.compressobj(4, zlib.DEFLATED, 31)
                data = member.compress(format_record(row)) + member.flush()
                if at - starts[-1] >= SPLIT_BYTES:
                    starts.append(at)
                out.write(data)
                at += len(data)
        if out is None:
            return Written(None, [])
        out.close()
        return Written(name, [*starts, at])

    def commit(self, messages: list[Written | None]) -> None:
        system, inside = open_folder(self.path)
        system.create_dir(inside, recursive=True)
        with system.open_output_stream(f"{inside}/{INDEX}{uuid.uuid4().hex}.json") as out:
            out.write(json.dumps({m.archive: m.starts for m in messages if m and m.archive}).encode())


@dataclass
class Stretch(InputPartition):
    """Bytes ``start`` to ``end`` of an archive, which hold whole records; ``end`` None: to its end."""

    archive: str | None
    start: int
    end: int | None


class WarcReader(DataSourceReader):
    """Reads records; ``payload``: ``text``, ``digest`` (measured, not decoded) or ``none`` (headers only)."""

    def __init__(self, path: str, payload: str):
        self.path, self.payload, self.tests = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over filters on columns that come from headers; Spark applies the others."""
        from_headers = {"record_id", "record_type", "target_uri", "refers_to"}
        for f in filters:
            if isinstance(f, EqualTo | In | StringStartsWith | IsNotNull) and f.attribute[0] in from_headers:
                self.tests.append(f)
            else:
                yield f

    def partitions(self) -> list[Stretch]:
        system, inside = open_folder(self.path)
        from pyarrow import fs

        files = sorted(f.base_name for f in system.get_file_info(fs.FileSelector(inside)))
        archives = {a: [0, None] for a in files if a.endswith((".warc", ".warc.gz"))}
        indexes = [f for f in files if f.startswith(INDEX)]
        if indexes:
            archives = {}
        for name in indexes:
            with system.open_input_stream(f"{inside}/{name}") as index:
                archives |= json.loads(index.read())
        found = [Stretch(a, s, e) for a, starts in archives.items() for s, e in zip(starts, starts[1:])]
        return found or [Stretch(None, 0, 0)]  # Spark asks for one part at least

    def wanted(self, row: dict) -> bool:
        """Whether a record passes the filters, judged by its headers."""
        def holds(f: Filter) -> bool:
            value = row[f.attribute[0]]
            if value is None:
                return False
            if isinstance(f, In):
                return value in f.value
            return isinstance(f, IsNotNull) or (value.startswith(f.value) if isinstance(f, StringStartsWith) else value == f.value)

        return all(map(holds, self.tests))

    def read(self, partition: Stretch) -> Iterator[tuple]:
        if partition.archive is None:
            return
        system, inside = open_folder(self.path)
        with system.open_input_file(f"{inside}/{partition.archive}") as file:
            file.seek(partition.start)
            packed = partition.archive.endswith(".gz")
            stream = gzip.GzipFile(fileobj=_Window(file, partition.end)) if packed else io.BufferedReader(file)
            for row in read_records(stream, self.payload, self.wanted):
                yield tuple(row[c] for c in COLUMNS)


class _Window:
    """A file up to ``end``."""

    def __init__(self, file, end: int | None):
        self.file, self.end = file, end

    def read(self, n: int = -1) -> bytes:
        left = None if self.end is None else self.end - self.file.tell()
        return self.file.read(left if n < 0 else n if left is None else min(n, left))


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(stream, payload: str, wanted) -> Iterator[dict]:
    """The records of an uncompressed stream that are ``wanted`` by their headers."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        h = _headers(stream)
        length = int(h.get("content-length", 0))
        name = lambda key: h[key].strip("<>") if key in h else None
        row = dict.fromkeys(COLUMNS) | {
            "record_id": name("warc-record-id"), "record_type": h.get("warc-type"), "target_uri": h.get("warc-target-uri"),
            "refers_to": name("warc-refers-to"), "payload_digest": h.get("warc-payload-digest", "").removeprefix("sha1:") or None}
        if not wanted(row):
            stream.seek(length, 1)
            continue
        start = stream.tell()
        size = length
        if h.get("content-type", "").startswith("application/http"):
            size = int(_headers(stream).get("content-length", -1))
        rest = length - (stream.tell() - start)
        row["payload_bytes"] = size if size >= 0 else rest
        if payload == "none" or row["record_type"] == "revisit":
            stream.seek(rest, 1)
        else:
            data = stream.read(rest)
            row |= {"payload_bytes": len(data), "payload_digest": payload_digest(data)}
            if payload == "text":
                row["payload"] = data.decode("utf-8", "replace")
        yield row


class WarcDataSource(DataSource):
    """Options: ``path``, a folder of archives, and ``payload`` (see ``WarcReader``)."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payload", "text"))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make ``format("warc")`` known to the session and let it take over filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> None:
    """Write a record per page, each payload once.

    Of pages with equal payloads of at least ``min_bytes``, the one with the largest id is a
    response and the others revisit it; so do pages without an id. Null payloads are empty. Pages
    that repeat both id and payload are all written alike.
    """
    register(pages.sparkSession)
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("record_id"), F.col(id_col).alias("_id"), F.col(url_col).alias("target_uri"),
                        html.alias("payload"), F.sha1(html.cast("binary")).alias("_digest"))
    equal = rows.filter(F.octet_length("payload") >= min_bytes).groupBy("_digest").agg(F.max("_id").alias("_first"), F.count("*").alias("_n"))
    equal = cut_lineage(equal.filter("_n > 1 AND _first IS NOT NULL").drop("_n"), "equal-payloads")
    again = F.col("_first").isNotNull() & ~F.col("_first").eqNullSafe(F.col("_id"))
    urn = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(c, F.lit("")))
    rows.join(equal, "_digest", "left").select(
        urn(F.col("record_id")).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        "target_uri", F.when(again, urn(F.col("_first").cast("string"))).alias("refers_to"), "payload",
    ).write.format("warc").mode("append").save(path)


def read_archives(spark: SparkSession, path: str, payload: str = "text") -> DataFrame:
    """The records of all archives in a folder."""
    register(spark)
    return spark.read.format("warc").option("payload", payload).load(path)


def archived_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, equal payloads once, and list what the archives hold."""
    path = new_scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), path)

    def page(c: str) -> F.Column:
        return F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long")

    return read_archives(spark, path, payload="digest").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
