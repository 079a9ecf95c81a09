"""WARC archives compressed with a dictionary made from their own records.

``pages.write.format("warc").save(folder)`` writes archives that standard tools read:
a leading skippable frame holds the Zstandard dictionary, and every record is a frame
of its own, so one can be read without the others. Tasks write under their own names,
and only the files of a finished write get their final names.
"""

from __future__ import annotations

import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from riverbed.llm.heavy_keys import join_totals
from riverbed.session import work_path

# The skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
ENDING = ".warc.zst"
READ_BYTES = 1 << 20

RECORDS = "page_id bigint, url string, html string, payload_digest string, refers_to bigint"
READ_SCHEMA = "page_id bigint, url string, record_type string, payload binary, payload_bytes bigint, payload_digest string, refers_to bigint"
READ_ARROW = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])


def record(kind: str, block: bytes, **fields: str | int | None) -> bytes:
    """One WARC record. Fields that are None are left out; ``_`` in their names stands for ``-``."""
    head = {"WARC-Type": kind, **{name.replace("_", "-"): value for name, value in fields.items()}, "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None, date: str) -> bytes:
    """A page as a ``response``, or as a ``revisit`` of the page that has the same payload."""
    payload = (html or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    return record(
        "revisit" if revisit else "response", http if revisit else http + payload,
        WARC_Record_ID=f"<urn:uuid:{uuid.uuid4()}>", WARC_Date=date,
        # An address may not break its line; marks that addresses use stay as they are.
        WARC_Target_URI=None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        Content_Type="application/http; msgtype=response", WARC_Payload_Digest=f"sha256:{digest}",
        WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        Page_ID=page_id, Refers_To_Page_ID=refers_to)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """The fields of a record, with names in lower case, and its block."""
    head, _, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    return fields, rest[:int(fields["content-length"])]


def file_system(path: str) -> tuple[pa.fs.FileSystem, str]:
    """The store that holds a path or URI, and the path in it."""
    return pa.fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (pa.fs.LocalFileSystem(), path)


@dataclass
class Written(WriterCommitMessage):
    file: str | None


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, dictionary: bytes, level: int):
        self.path, self.dictionary, self.level = path, dictionary, level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        import zstandard

        store, folder = file_system(self.path)
        name = f"part-{uuid.uuid4().hex}"
        trained = zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        compressor = zstandard.ZstdCompressor(level=self.level, dict_data=trained)
        date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        store.create_dir(folder)
        with store.open_output_stream(f"{folder}/_{name}", compression=None) as out:
            if self.dictionary:
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(self.dictionary)) + self.dictionary)
            out.write(compressor.compress(record("warcinfo", b"software: riverbed\r\n", WARC_Record_ID=f"<urn:uuid:{uuid.uuid4()}>", WARC_Date=date,
                                                 Content_Type="application/warc-fields")))
            for batch in iterator:
                for i in range(batch.num_rows):
                    out.write(compressor.compress(page_record(*(column[i].as_py() for column in batch.columns), date)))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, folder = file_system(self.path)
        for message in messages:
            if message:
                store.move(f"{folder}/_{message.file}", f"{folder}/{message.file}{ENDING}")

    def abort(self, messages: list[Written | None]) -> None:
        store, folder = file_system(self.path)
        for message in messages:
            if message:
                store.delete_file(f"{folder}/_{message.file}")


@dataclass
class Archive(InputPartition):
    file: str


class WarcReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[Archive]:
        store, folder = file_system(self.path)
        return [Archive(f.path) for f in store.get_file_info(pa.fs.FileSelector(folder)) if f.path.endswith(ENDING)]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        store, _ = file_system(self.path)
        with store.open_input_stream(partition.file, compression=None) as source:
            rows, size = [], 0
            for data in archived_records(source):
                fields, block = parse_record(data)
                if fields["warc-type"] not in ("response", "revisit"):
                    continue
                http, _, payload = block.partition(b"\r\n\r\n")
                number = lambda name: int(fields[name]) if name in fields else None
                rows.append({"page_id": number("page-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
                             "payload": payload if fields["warc-type"] == "response" else None,
                             "payload_bytes": int(http.lower().partition(b"content-length:")[2].split()[0]),
                             "payload_digest": fields["warc-payload-digest"].partition(":")[2], "refers_to": number("refers-to-page-id")})
                size += len(block)
                if size > READ_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=READ_ARROW)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=READ_ARROW)


def archived_records(source: io.RawIOBase | pa.NativeFile) -> Iterator[bytes]:
    """Every record of an archive, one frame at a time."""
    import zstandard

    held, dictionary = source.read(8), None
    if len(held) == 8 and struct.unpack("<II", held)[0] == DICTIONARY_FRAME:
        dictionary, held = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", held)[1])), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary) if dictionary else zstandard.ZstdDecompressor()
    frame, parts = decompressor.decompressobj(), []
    while held or (held := source.read(READ_BYTES)):
        parts.append(frame.decompress(held))
        held = frame.unused_data if frame.eof else b""
        if frame.eof:
            yield b"".join(parts)
            frame, parts = decompressor.decompressobj(), []
    if any(parts):
        raise ValueError("the archive ends within a record")


class WarcSource(DataSource):
    """``format("warc")``: pages of ``RECORDS`` go in, records of ``READ_SCHEMA`` come out."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return READ_SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"])

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("archives are only ever added: use mode('append')")
        return WarcWriter(self.options["path"], bytes.fromhex(self.options.get("dictionary", "")), int(self.options.get("level", "3")))


def train_dictionary(pages: DataFrame, sample_pages: int = 1000, longest_chars: int = 100_000, dictionary_bytes: int = 65_536) -> bytes:
    """A Zstandard dictionary from the records of at most ``sample_pages`` pages, each within ``longest_chars``.

    Too few pages to train on give an empty dictionary, and records stand alone.
    """
    import zstandard

    share = min(1.0, 2 * sample_pages / max(1, pages.count()))
    rows = (pages.where((F.pmod(F.xxhash64("page_id", "url"), F.lit(1_000_003)) <= share * 1_000_003) & (F.length("html") <= longest_chars))
            .select("page_id", "url", "html").limit(sample_pages).collect())
    samples = [page_record(r.page_id, r.url, r.html, hashlib.sha256(r.html.encode()).hexdigest(), None, "2000-01-01T00:00:00Z") for r in rows]
    try:
        return zstandard.train_dictionary(dictionary_bytes, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def with_first_copies(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Pages as ``RECORDS``: ``refers_to`` is the smallest ``page_id`` with the same payload of at least ``least_bytes``, if that is another page."""
    spark = pages.sparkSession
    keyed = pages.select(F.col("page_id").cast("bigint"), "url", "html", F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256).alias("payload_digest"))
    copied = F.octet_length(F.coalesce("html", F.lit(""))) >= least_bytes
    path = work_path(spark, "payload-digests")
    keyed.where(copied).groupBy("payload_digest").agg(F.min("page_id").alias("first"), F.count("*").alias("pages")).write.parquet(path)
    repeated = spark.read.parquet(path).where("pages > 1")
    # Only the ids of revisits travel to the pages; the pages themselves are not sorted by payload.
    revisits = join_totals(keyed.where(copied).select("page_id", "payload_digest"), repeated, ["payload_digest"], "pages")
    revisits = revisits.where("page_id <> first").select("page_id", "payload_digest", F.col("first").alias("refers_to")).distinct()
    return keyed.join(revisits, ["page_id", "payload_digest"], "left").select("page_id", "url", "html", "payload_digest", "refers_to")


def write_archives(pages: DataFrame, path: str, level: int = 3, **sampling) -> None:
    """Write ``page_id, url, html`` to new archives in ``path``.

    Of pages with equal payloads, that with the smallest ``page_id`` holds it and the
    others are revisits of it, except for payloads too small to save anything.

    White space and letters that addresses can't hold are percent-encoded. A null
    ``html`` is an empty payload. Pages without ``page_id`` are responses of their
    own. Rows that share a ``page_id`` are each written. An empty table writes archives
    without pages. Other columns are ignored.
    """
    dictionary = train_dictionary(pages, **sampling)
    pages.sparkSession.dataSource.register(WarcSource)
    with_first_copies(pages).write.format("warc").option("dictionary", dictionary.hex()).option("level", level).mode("append").save(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every page record of the archives in ``path``; the payload of a revisit is null."""
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").load(path)
