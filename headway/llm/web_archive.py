"""Web archives: pages written as WARC records, one gzip member each, and read back record by record.

The reader holds one record's header and a small buffer.  It inflates each member
as its bytes arrive, frames the record by its content length and checks the payload
against the stated digest, if there is one, so archives of any size and origin can be
read in one pass.  An HTTP payload is the body as it was stored.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from itertools import chain
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.files import shared_folder

READ_BYTES = 1 << 16
#: An HTTP header is looked for in so many bytes of a record.
HEADER_BYTES = 1 << 20
#: What a page without id is archived under.
NO_PAGE = "<urn:no-page>"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class BrokenArchive(ValueError):
    """An archive whose bytes do not form whole records with the stated lengths and digests."""


@dataclass
class Record:
    """A record as read back: its headers, the headers of the stored response, and the payload's size and digest."""

    headers: dict[str, str]
    http: dict[str, str] = field(default_factory=dict)
    payload_bytes: int = 0
    payload_digest: str = ""


def _headers(lines: list[str]) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


class StatedDigest:
    """A digest as archives state it, ``algorithm:value`` in hexadecimal or base 32; unknown algorithms fit anything."""

    def __init__(self, stated: str):
        name, _, self.value = stated.partition(":")
        name = name.lower().replace("-", "")
        self.check = hashlib.new(name) if name in ("md5", "sha1", "sha256", "sha512") else None

    def update(self, piece: bytes) -> None:
        if self.check:
            self.check.update(piece)

    def fits(self) -> bool:
        if self.check is None:
            return True
        return self.value.lower().rstrip("=") in (self.check.hexdigest(), b32encode(self.check.digest()).decode().lower().rstrip("="))


def record_bytes(page_id: str | None, url: str, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """One gzip member.  A revisit keeps the response's headers and leaves out the payload that another record holds."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {NO_PAGE if page_id is None else f'<urn:page:{page_id}>'}", "WARC-Date: 1970-01-01T00:00:00Z",
             f"WARC-Target-URI: {' '.join(url.split())}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is None:
        block += payload
    else:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=4, mtime=0)


class _Member:
    """The inflated bytes of one gzip member, produced as they are asked for."""

    def __init__(self, source: BinaryIO, ahead: bytes):
        self.source, self.ahead, self.buffer = source, ahead, b""
        self.inflate = zlib.decompressobj(wbits=31)

    def _more(self) -> bool:
        if self.inflate.eof:
            return False
        given = self.inflate.unconsumed_tail or self.ahead or self.source.read(READ_BYTES)
        self.ahead = b""
        if not given:
            raise BrokenArchive("the archive ends inside a record")
        try:
            self.buffer += self.inflate.decompress(given, READ_BYTES)
        except zlib.error as error:
            raise BrokenArchive(f"a record can't be inflated: {error}") from error
        return True

    def line(self) -> str:
        while b"\r\n" not in self.buffer:
            if not self._more():
                raise BrokenArchive("a header has no end")
        line, _, self.buffer = self.buffer.partition(b"\r\n")
        return line.decode("utf-8", "replace")

    def header_lines(self) -> list[str]:
        return list(iter(self.line, ""))

    def take(self, length: int) -> Iterator[bytes]:
        """Exactly ``length`` bytes, in pieces."""
        while length:
            if not self.buffer and not self._more():
                raise BrokenArchive("a record is shorter than its stated length")
            piece, self.buffer = self.buffer[:length], self.buffer[length:]
            length -= len(piece)
            yield piece

    def rest(self) -> bytes:
        """Inflate to the end of the member; returns what follows the stated block."""
        while self._more():
            pass
        return self.buffer


def _http_parts(pieces: Iterator[bytes]) -> tuple[dict[str, str], Iterator[bytes]]:
    """The header of a stored HTTP message and the pieces of its body; without a header all is body."""
    held = b""
    for piece in pieces:
        held += piece
        head, end, body = held.partition(b"\r\n\r\n")
        if end:
            return _headers(head.decode("utf-8", "replace").split("\r\n")[1:]), chain([body], pieces)
        if len(held) > HEADER_BYTES:
            break
    return {}, chain([held], pieces)


def read_records(source: BinaryIO) -> Iterator[Record]:
    """The records of an open archive in order, each verified; raises ``BrokenArchive`` at the first fault.

    Records of any type are read.  Only those that hold HTTP messages have ``http``
    headers.  A revisit's payload is that of the record it refers to.
    """
    ahead = source.read(READ_BYTES)
    while ahead:
        member = _Member(source, ahead)
        if not member.line().startswith("WARC/"):
            raise BrokenArchive("a record does not start with its version")
        record = Record(_headers(member.header_lines()))
        length = record.headers.get("content-length", "")
        if not length.isdecimal():
            raise BrokenArchive("a record does not state its length")
        body = member.take(int(length))
        if record.headers.get("content-type", "").lower().startswith("application/http"):
            record.http, body = _http_parts(body)
        stated, check = StatedDigest(record.headers.get("warc-payload-digest", "")), sha256()
        for piece in body:
            check.update(piece)
            stated.update(piece)
            record.payload_bytes += len(piece)
        record.payload_digest = check.hexdigest()
        if record.headers.get("warc-type") == "revisit":
            record.payload_bytes, record.payload_digest = int(record.http.get("content-length") or 0), stated.value
        elif not stated.fits():
            raise BrokenArchive(f"the payload of {record.headers.get('warc-record-id')} does not match its digest")
        if member.rest() != b"\r\n\r\n":
            raise BrokenArchive("a record is longer than its stated length")
        yield record
        ahead = member.inflate.unused_data or source.read(READ_BYTES)


def with_revisits(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """Add ``digest`` and ``refers_to``: the smallest ``page_id`` with an equal payload of ``least_bytes`` or more, unless it is the row's own."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"), payload.alias("html"),
                        F.sha2(payload, 256).alias("digest"))
    first = rows.where(F.octet_length("html") >= least_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1").select(F.col("digest").alias("_digest"), "first")
    return rows.join(first, F.col("digest") == F.col("_digest"), "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("first") < F.col("page_id"), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100) -> DataFrame:
    """Write ``pages (page_id, url, html)`` as archives in ``folder``, one per task; returns ``(path, records)`` of those that count.

    The list is stored beside the archives.  A repeated or lost task leaves a file
    that is not on the list, so each page is on it once.  Null pages have an empty payload.
    """
    spark = pages.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, path, output, records = None, "", None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if output is None:
                    target, place = fs.FileSystem.from_uri(folder)
                    target.create_dir(place, recursive=True)
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    path, output = f"{folder}/{name}", target.open_output_stream(f"{place}/{name}", compression=None)
                output.write(record_bytes(None if row["page_id"] is None else str(row["page_id"]), row["url"], row["html"].encode(), row["digest"],
                                          None if row["refers_to"] is None else str(row["refers_to"])))
                records += 1
        if output is not None:
            output.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([records], pa.int64())], ["path", "records"])

    listed = f"{folder}-list"
    with_revisits(pages, least_bytes).mapInArrow(write, "path string, records long").write.parquet(listed)
    return spark.read.schema("path string, records long").parquet(listed)


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the archives in column ``path`` sequentially, each in one task, and describe every record.

    Returns ``page_id`` (text), ``payload_bytes``, ``payload_digest``, ``record_type``
    and ``refers_to`` (text, null for responses).
    """
    number = lambda value: None if value in (None, NO_PAGE) else value.removeprefix("<urn:page:").removesuffix(">")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]

        def packed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, place = fs.FileSystem.from_uri(path)
                rows = []
                with system.open_input_stream(place, compression=None) as source:
                    for record in read_records(source):
                        rows.append((number(record.headers.get("warc-record-id")), record.payload_bytes, record.payload_digest,
                                     record.headers.get("warc-type"), number(record.headers.get("warc-refers-to"))))
                        if len(rows) == 5000:
                            yield packed(rows)
                            rows = []
                if rows:
                    yield packed(rows)

    return archives.select("path").repartitionByRange(max(1, archives.count()), "path").mapInArrow(
        read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write every page to archives in the shared folder, read them back and describe each record.

    ``page_id`` and ``refers_to`` keep the type of ``pages.page_id``.  A page without id
    is archived and read back with a null id.
    """
    folder = shared_folder(pages.sparkSession, "archives")
    kind = pages.schema["page_id"].dataType
    found = read_archives(write_archives(pages, folder))
    return found.select(F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind))
