"""WARC archives: written as text by Spark, read by a data source that parses headers first."""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, IsNull
from pyspark.sql.types import StructType

REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n"
PARTITION_BYTES = 64 * 1024 * 1024
BATCH_BYTES = 4 * 1024 * 1024

#: The columns of a record; all but the payload come from its headers.
SCHEMA = (
    "record_id string, record_type string, target_uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long"
)
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
    "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
}


def base32(hexadecimal: Column) -> Column:
    """The upper-case base32 form of a 160-bit digest in hexadecimal."""
    letters = F.lit("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")

    def letter(i: Column) -> Column:  # five hex digits hold four letters
        block = F.conv(F.substring(hexadecimal, F.floor(i / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
        value = F.floor(block / F.element_at(F.array(*map(F.lit, (32768, 1024, 32, 1))), i % 4 + 1)).cast("int") % 32
        return F.substring(letters, value + 1, F.lit(1))

    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), letter), "")


def write_archives(
    pages: DataFrame, path: str, id_column: str = "page_id", url: str = "url", html: str = "html",
    least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one record per row to gzip-compressed WARC files in the folder ``path``.

    The payload is the HTML in UTF-8, empty for null.  Of the records with equal payloads of
    ``least_bytes`` or more, the one with the largest id is a response and
    the others revisit it without a payload of their own; rows that repeat it,
    id and all, are responses too.  A null id is smaller than all others.
    Line breaks in URLs are percent-encoded.  An empty table gives an archive without records.
    """
    payload = F.coalesce(html, F.lit(""))
    rows = pages.select(
        F.col(id_column).cast("long").alias("id"),
        F.replace(F.replace(F.coalesce(url, F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
        payload.alias("payload"), F.octet_length(payload).alias("bytes"), F.sha1(payload.cast("binary")).alias("digest"),
    )
    newest = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.max("id").alias("newest"), F.count("*").alias("rows"))
    newest = newest.where("rows > 1").drop("rows")
    revisit = F.col("newest").isNotNull() & ~F.col("newest").eqNullSafe(F.col("id"))
    record_id = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "),
        F.col("bytes").cast("string"), F.lit(END + END),
    )
    kept = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    record = F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
        F.lit(f"{END}WARC-Record-ID: "), record_id("id"),
        F.lit(f"{END}WARC-Date: {date}{END}WARC-Target-URI: "), F.col("url"),
        F.lit(f"{END}WARC-Payload-Digest: sha1:"), base32(F.col("digest")),
        F.when(revisit, F.concat(F.lit(f"{END}WARC-Profile: {REVISIT}{END}WARC-Refers-To: "), record_id("newest"))).otherwise(F.lit("")),
        F.lit(f"{END}Content-Type: application/http; msgtype=response{END}Content-Length: "),
        (F.octet_length(head) + F.octet_length(kept)).cast("string"), F.lit(END + END), head, kept,
    )
    archive = rows.join(newest, "digest", "left").select(record.alias("value"))
    archive.write.option("lineSep", END + END).option("compression", "gzip").text(path)


@dataclass
class Files(InputPartition):
    """Archives that one task reads."""

    paths: list[str]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, and the path there."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)


class WarcReader(DataSourceReader):
    """Reads the records whose headers satisfy the pushed filters."""

    def __init__(self, path: str, payload: bool) -> None:
        self.path, self.payload, self.wanted = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality, membership and null tests of header columns."""
        for test in filters:
            column = test.attribute[0] if isinstance(test, (EqualTo, In, IsNull, IsNotNull)) else None
            if column not in HEADERS:
                yield test
            elif isinstance(test, EqualTo):
                self.wanted.append((column, {test.value}))
            elif isinstance(test, In):
                self.wanted.append((column, set(test.value) - {None}))
            else:
                self.wanted.append((column, isinstance(test, IsNotNull)))

    def partitions(self) -> list[Files]:
        """Files in groups of about ``PARTITION_BYTES``; a larger file has a task of its own."""
        system, path = _open(self.path)
        infos = [system.get_file_info(path)]
        if infos[0].type == fs.FileType.Directory:
            infos = system.get_file_info(fs.FileSelector(path, recursive=True))
        groups, size = [], PARTITION_BYTES
        for info in sorted(infos, key=lambda i: i.path):
            if info.type == fs.FileType.File and not info.base_name.startswith((".", "_")):
                if size + info.size > PARTITION_BYTES:
                    groups.append(Files([]))
                    size = 0
                groups[-1].paths.append(info.path)
                size += info.size
        return groups or [Files([])]

    def accepts(self, record: dict) -> bool:
        return all(
            (record[column] is not None) == test if isinstance(test, bool) else record[column] in test
            for column, test in self.wanted
        )

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        system, names = _open(self.path)[0], [*HEADERS, "payload_bytes", *["payload"] * self.payload]
        types = [pa.string()] * len(HEADERS) + [pa.int64(), pa.binary()]
        batch, size = [], 0
        for path in partition.paths:
            with system.open_input_stream(path, compression=None) as raw:
                for record in self.records(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else io.BufferedReader(raw)):
                    batch.append(record)
                    size += 500 + len(record.get("payload") or b"")
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in batch], t) for n, t in zip(names, types)], names)
                        batch, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in batch], t) for n, t in zip(names, types)], names)

    def records(self, stream: io.BufferedIOBase) -> Iterator[dict]:
        """The accepted records of an archive; the blocks of others are passed over unread."""
        while line := stream.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"a record should start here, not {line[:60]!r}")
            headers = _headers(stream)
            left = int(headers["content-length"])
            record = {column: headers.get(name) for column, name in HEADERS.items()}
            if self.accepts(record):
                record["payload_bytes"] = left
                if headers.get("content-type", "").startswith("application/http"):
                    start = stream.tell()
                    stream.readline()
                    inner = _headers(stream)
                    left -= stream.tell() - start
                    record["payload_bytes"] = int(inner.get("content-length", left))
                if self.payload:
                    whole = record["record_type"] != "revisit"
                    record["payload"], left = (stream.read(left), 0) if whole else (None, left)
                yield record
            while left:
                left -= len(stream.read(min(left, 1 << 20))) or left


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


class WarcDataSource(DataSource):
    """``spark.read.format("warc")``: the records of an archive or of a folder of archives.

    With the option ``payload`` set to true, rows also have the ``payload``, null for revisits.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def wants_payload(self) -> bool:
        return str(self.options.get("payload", "false")).lower() == "true"

    def schema(self) -> str:
        return SCHEMA + ", payload binary" * self.wants_payload()

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], self.wants_payload())


def read_archives(spark: SparkSession, path: str, payload: bool = False) -> DataFrame:
    """The records of the archives at ``path``; filters on header columns are applied before payloads are read."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)
