"""WARC archives of single-record Zstandard frames with a dictionary of their own.

Each archive starts with a skippable frame that holds a dictionary trained on
its first records; every record after it is a frame compressed with that
dictionary, so records can be read one by one. Payloads that occur more than
once are stored once and referred to.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Magic number of the dictionary's skippable frame.
DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES, TRAINING_BYTES, LEVEL = 65_536, 4_000_000, 3
#: Record bytes after which a task begins another archive.
ARCHIVE_BYTES = 256_000_000
ARCHIVES = "path string, records long, stored_bytes long"
RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def page_uri(page_id: int | None) -> str:
    return f"<urn:page:{page_id}>" if page_id is not None else f"<{uuid.uuid4().urn}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit record without the payload. The HTTP
    header has the payload's length either way."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", page_uri(page_id)),
        ("WARC-Date", "1970-01-01T00:00:00Z"),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", page_uri(refers_to)), ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def train(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of the records' common strings; none for too few records."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8)
    except zstandard.ZstdError:
        return None


class Archive:
    """Writes records; those up to TRAINING_BYTES wait for the dictionary made from them."""

    def __init__(self, folder: str):
        files, root = FileSystem.from_uri(folder)
        self.path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
        self.out = files.open_output_stream(f"{root}/{self.path.rpartition('/')[2]}", compression=None)
        self.waiting, self.size, self.records, self.stored, self.compressor = [], 0, 0, 0, None

    def add(self, one: bytes) -> None:
        self.records += 1
        self.size += len(one)
        if self.compressor:
            self._write(self.compressor.compress(one))
            return
        self.waiting.append(one)
        if self.size >= TRAINING_BYTES:
            self._begin()

    def _write(self, data: bytes) -> None:
        self.out.write(data)
        self.stored += len(data)

    def _begin(self) -> None:
        made = train(self.waiting)
        content = made.as_bytes() if made else b""
        self._write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
        self.compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=made)
        for one in self.waiting:
            self._write(self.compressor.compress(one))
        self.waiting = []

    def close(self) -> dict:
        if not self.compressor:
            self._begin()
        self.out.close()
        return {"path": self.path, "records": self.records, "stored_bytes": self.stored}


def write_archives(pages: DataFrame, folder: str, least: int = 1000) -> DataFrame:
    """Write a WARC record for each page below `folder` and list the archives.

    pages has page_id, url and html; other columns are ignored. The payload is
    the html in UTF-8, null is empty. Of pages with equal payloads of at least
    `least` bytes, that with the largest page_id gets a response record and the
    others revisit it; pages that share this id, or have none in a group
    without ids, are responses too. `folder` is a URI that all executors can
    write to. Archives are written when the returned DataFrame is evaluated,
    so write it to a table; files of failed attempts aren't listed in it.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    copies = pages.where(F.octet_length("payload") >= least).groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
    pages = pages.join(copies.where("n > 1").select("digest", "first"), "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = None
        schema = pa.schema([("path", pa.string()), ("records", pa.int64()), ("stored_bytes", pa.int64())])
        for batch in batches:
            for row in zip(*(batch[k] for k in ("page_id", "url", "payload", "refers_to")), strict=True):
                archive = archive or Archive(folder)
                archive.add(record(*(x.as_py() for x in row)))
                if archive.size >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_pylist([archive.close()], schema)
                    archive = None
        if archive:
            yield pa.RecordBatch.from_pylist([archive.close()], schema)

    files, root = FileSystem.from_uri(folder)
    files.create_dir(root, recursive=True)
    return pages.select("page_id", "url", "payload", refers_to.alias("refers_to")).mapInArrow(run, ARCHIVES)


def records_of(file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive."""
    magic, size = struct.unpack("<II", file.read(8))
    if magic != DICTIONARY_FRAME:
        raise ValueError("not an archive with a leading dictionary")
    dictionary = zstandard.ZstdCompressionDict(file.read(size)) if size else None
    with zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(file, read_across_frames=True) as stream:
        text = io.BufferedReader(stream)
        while line := text.readline():
            fields = {}
            while (line := text.readline()) != b"\r\n":
                name, _, value = line.decode().rstrip("\r\n").partition(": ")
                fields[name] = value
            block = text.read(int(fields["Content-Length"]))
            text.read(4)
            yield fields, block


def page_of(uri: str | None) -> int | None:
    return int(uri[10:-1]) if uri and uri.startswith("<urn:page:") else None


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of listed archives, one row each; a revisit has no payload of its own.

    payload_bytes and payload_digest (SHA-1 in hexadecimal) are the full
    payload's: computed from it for responses, and as recorded for revisits.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to")
        schema = pa.schema(list(zip(names, (pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)))
        for batch in batches:
            for path in batch["path"].to_pylist():
                files, root = FileSystem.from_uri(path)
                rows, size = [], 0
                with files.open_input_stream(root, compression=None) as file:
                    for fields, block in records_of(file):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        revisit = fields["WARC-Type"] == "revisit"
                        digest = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex() if revisit else hashlib.sha1(payload).hexdigest()
                        length = int(http.rpartition(b" ")[2]) if revisit else len(payload)
                        url = fields.get("WARC-Target-URI")
                        url = url and url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
                        rows.append((page_of(fields["WARC-Record-ID"]), url, payload if with_payload and not revisit else None, length, digest, fields["WARC-Type"], page_of(fields.get("WARC-Refers-To"))))
                        size += len(payload) + 500
                        if size > 4_000_000:
                            yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in rows], schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in rows], schema)

    return archives.select("path").mapInArrow(run, RECORDS)
