"""WARC archives as a Spark data source: ``format("warc")``.

Each record is a gzip member of its own. An extra field of the member's header
holds its length, and the record's headers end a block of the compressed data.
A reader therefore inflates the headers alone, tests them, and jumps over a
record it doesn't want, or whose payload it doesn't want, without decoding it.
Other gzip and WARC tools read the files as usual.

A write puts the names of its files in a list when all tasks have ended; a
read plans one partition per listed file, so what failed attempts leave behind
is never read.

Reading, these options are pushed down: ``types`` (comma list of record types),
``payload`` (false: headers only; payload is null) and ``header.NAME`` (the
value a header must have). With ``filters`` (true; set by ``read_archive`` where the
session pushes filters to Python sources), equality filters on record_type and
target_uri are pushed down as well.

Defined cases: a null url is written as an empty address and read as null; line
breaks in a url are percent-encoded; a null page_id is kept; repeated rows are
written once each; an empty table gives an archive without records.
"""

from __future__ import annotations

import json
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from struct import pack, unpack

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, DataSourceWriter, EqualTo, InputPartition,
                                    WriterCommitMessage)

RECORD = ("record_id string, record_type string, target_uri string, payload_digest string, payload_length long, "
          "refers_to string, payload binary")
FILE_BYTES = 64_000_000
LIST = "records.json"
LEAST_REVISIT = 100
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A gzip member with an extra field; "sl" holds the lengths of the compressed and plain data.
MEMBER = b"\x1f\x8b\x08\x04" + bytes(4) + b"\x00\xff" + pack("<H", 20) + b"sl" + pack("<H", 16)
HEADER_BYTES = len(MEMBER) + 16
FIELDS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "target_uri": "WARC-Target-URI",
          "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}


def record_bytes(row, date: str) -> bytes:
    """A whole record; one that refers to another carries no payload."""
    payload = b"" if row.refers_to else bytes(row.payload or b"")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_length}\r\n\r\n".encode()
    fields = {"WARC-Type": row.record_type, "WARC-Record-ID": f"<{row.record_id}>", "WARC-Date": date,
              "WARC-Target-URI": re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", row.target_uri or ""),
              "WARC-Payload-Digest": f"sha256:{row.payload_digest}", "Content-Type": "application/http;msgtype=response",
              "Content-Length": len(http) + len(payload)}
    if row.refers_to:
        fields |= {"WARC-Refers-To": f"<{row.refers_to}>", "WARC-Profile": IDENTICAL}
    head = ("WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n").encode() + http
    deflate = zlib.compressobj(6, zlib.DEFLATED, -15)
    data = deflate.compress(head) + deflate.flush(zlib.Z_FULL_FLUSH) + deflate.compress(payload + b"\r\n\r\n") + deflate.flush()
    size = len(head) + len(payload) + 4
    check = zlib.crc32(b"\r\n\r\n", zlib.crc32(payload, zlib.crc32(head)))
    return MEMBER + pack("<QQ", len(data), size) + data + pack("<II", check, size & 0xFFFFFFFF)


def parse_headers(text: bytes) -> dict[str, str]:
    """WARC and HTTP headers of a record; the payload's length is ``Payload-Length``."""
    warc, http = text.split(b"\r\n\r\n")[:2]
    fields = dict(line.split(": ", 1) for line in warc.decode().split("\r\n")[1:])
    length = next(line for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    return fields | {"Payload-Length": length.partition(": ")[2]}


def inflate_headers(f, length: int) -> tuple[bytes, "zlib._Decompress", int]:
    """The headers at the start of ``length`` compressed bytes, the state to go
    on from and how many of the bytes are still unread. Steps grow with what is
    there already, so long headers take few."""
    inflate, text, left = zlib.decompressobj(-15), b"", length
    while text.count(b"\r\n\r\n") < 2:
        data = inflate.unconsumed_tail or f.read(min(left, max(4096, len(text))))
        left -= 0 if inflate.unconsumed_tail else len(data)
        more = inflate.decompress(data, max(512, len(text)))
        if not data and not more:
            raise zlib.error("the record ends within its headers")
        text += more
    return text, inflate, left


class WarcFile(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)


class WarcReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.types = [t for t in options.get("types", "").split(",") if t]
        self.payload = options.get("payload", "true").lower() == "true"
        self.wanted = {k[len("header."):].lower(): v for k, v in options.items() if k.startswith("header.")}

    def partitions(self) -> list[WarcFile]:
        store, root = fs.FileSystem.from_uri(self.path)
        with store.open_input_stream(f"{root}/{LIST}") as f:
            return [WarcFile(f"{root}/{name}") for name in json.loads(f.read())] or [WarcFile("")]

    def read(self, partition: WarcFile) -> Iterator[tuple]:
        if not partition.value:
            return
        store, _ = fs.FileSystem.from_uri(self.path)
        with store.open_input_file(partition.value) as f:
            at, end = 0, f.size()
            while at < end:
                f.seek(at)
                length, size = unpack("<QQ", f.read(HEADER_BYTES)[-16:])
                at += HEADER_BYTES + length + 8
                try:
                    # The rest is read only if wanted.
                    text, inflate, left = inflate_headers(f, length)
                except zlib.error as e:
                    raise ValueError(f"{partition.value}: damaged record before byte {at}") from e
                fields = parse_headers(text)
                lower = {k.lower(): v for k, v in fields.items()}
                if (self.types and fields["WARC-Type"] not in self.types) or any(lower.get(k) != v for k, v in self.wanted.items()):
                    continue
                payload = None
                if self.payload and "WARC-Refers-To" not in fields:
                    rest = inflate.decompress(inflate.unconsumed_tail + f.read(left))
                    whole = text + rest
                    payload = whole[size - 4 - int(fields["Payload-Length"]):size - 4]
                plain = {k: fields.get(v) or None for k, v in FIELDS.items()}
                yield (plain["record_id"].strip("<>"), plain["record_type"], plain["target_uri"],
                       plain["payload_digest"].removeprefix("sha256:"), int(fields["Payload-Length"]),
                       plain["refers_to"] and plain["refers_to"].strip("<>"), payload)


class FilteringWarcReader(WarcReader):
    def pushFilters(self, filters: list) -> Iterator:
        for f in filters:
            if isinstance(f, EqualTo) and f.attribute == ("record_type",):
                self.types = [f.value] if not self.types or f.value in self.types else ["-"]
            elif isinstance(f, EqualTo) and f.attribute == ("target_uri",):
                self.wanted["warc-target-uri"] = f.value
            else:
                yield f


class Written(WriterCommitMessage):
    def __init__(self, names: list[str]):
        self.names = names


class WarcWriter(DataSourceWriter):
    def __init__(self, options: dict[str, str]):
        self.path = options["path"]
        self.date = options.get("date") or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator: Iterator) -> Written:
        store, root = fs.FileSystem.from_uri(self.path)
        names, out, size = [], None, 0
        try:
            for row in iterator:
                if out is None:
                    names.append(f"{uuid.uuid4().hex}.warc.gz")
                    store.create_dir(root)
                    out, size = store.open_output_stream(f"{root}/{names[-1]}", compression=None), 0
                data = record_bytes(row, self.date)
                out.write(data)
                size += len(data)
                if size >= FILE_BYTES:
                    out.close()
                    out = None
        finally:
            if out is not None:
                out.close()
        return Written(names)

    def commit(self, messages: list) -> None:
        store, root = fs.FileSystem.from_uri(self.path)
        store.create_dir(root)
        with store.open_output_stream(f"{root}/{LIST}", compression=None) as f:
            f.write(json.dumps([n for m in messages if m for n in m.names]).encode())


class WarcDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return RECORD

    def reader(self, schema) -> WarcReader:
        kind = FilteringWarcReader if self.options.get("filters") == "true" else WarcReader
        return kind(dict(self.options))

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("an archive is written once; use mode append and a new path")
        return WarcWriter(dict(self.options))


def write_archive(pages: DataFrame, path: str) -> None:
    """Writes a record per row of ``pages`` (page_id, url, html) to the new
    folder ``path``. Of pages with equal payloads of at least 100 bytes the one
    with the smallest page_id is written whole, the others refer to it."""
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    first = (pages.filter(F.length("payload") >= LEAST_REVISIT).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).filter("n > 1")
             .select("digest", "first_id").hint("rebalance"))  # dealt anew, so that a payload with very many copies can be split
    address = lambda i: F.concat(F.lit("urn:page:"), F.coalesce(i.cast("string"), F.lit("")))
    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    records = pages.join(first, "digest", "left").select(
        address(F.col("page_id")).alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.col("digest").alias("payload_digest"), F.length("payload").cast("long").alias("payload_length"),
        F.when(again, address(F.col("first_id"))).alias("refers_to"), F.when(~again, F.col("payload")).alias("payload"))
    pages.sparkSession.dataSource.register(WarcDataSource)
    records.write.format("warc").mode("append").save(path)


def read_archive(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """The records of an archive; ``options`` are pushed down to the reader."""
    spark.dataSource.register(WarcDataSource)
    filters = spark.conf.get("spark.sql.python.filterPushdown.enabled")
    return spark.read.format("warc").options(filters=filters, **options).load(path)


def archive_report(pages: DataFrame, path: str) -> DataFrame:
    """Writes ``pages`` to an archive and tells what it holds of each: a whole
    payload is measured as read back, a reference by what its headers say."""
    write_archive(pages, path)
    number = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return read_archive(pages.sparkSession, path).select(
        number(F.col("record_id")).alias("page_id"), F.coalesce(F.length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"), "record_type", number(F.col("refers_to")).alias("refers_to"))
