"""Write pages to WARC archives and read archives back.

Archives hold one gzip member per record. The reader goes through an archive in
order: it decompresses step by step, takes each block by its Content-Length and
checks the digests, so its memory does not depend on the archive's size. Of
records with equal payloads only one holds the payload; the others are revisit
records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curata.llm.common import parts_of, show_package, stored
from curata.session import run_dir

ARCHIVE_BYTES = 256 << 20  # an archive that has reached this size is closed
BLOCK = 1 << 20
PAGE = "urn:x-page:"  # begins the record IDs of rows that have an ID
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = pa.schema([("record_id", pa.string()), ("uri", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
RECORD_DDL = "record_id string, uri string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def sha1_text(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def member(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header, which names the payload's length, and leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
        "WARC-Target-URI": None if uri is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri),
        "WARC-Refers-To": refers_to and f"<{refers_to}>", "WARC-Profile": refers_to and REVISIT,
        "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{sha1_text(hashlib.sha1(block).digest())}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(4, wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, id_column: str = "page_id", uri_column: str = "url", payload_column: str = "html",
                   least_bytes: int = 0, folder: str | None = None) -> DataFrame:
    """Write one record per row and return a table of the archives: path, records, bytes.

    A record's ID is ``urn:x-page:`` and the row's ID. Text payloads are written
    in UTF-8, a null one as an empty payload. Of equal payloads of at least
    ``least_bytes`` bytes, the row with the largest ID gets the response record.
    Rows should have distinct IDs; a row that repeats that ID with an equal
    payload is a response too. A row with a null ID becomes a response record
    with a generated ``urn:uuid:`` ID.

    ``folder`` is shared storage that ``pyarrow.fs`` can open; by default a new
    folder under the session's output root. Tasks write files of new names, and
    the returned table lists those of finished tasks only, so what a lost task
    leaves behind is never read.
    """
    spark = pages.sparkSession
    folder = folder or run_dir(spark, "archives")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col(id_column).alias("id"), F.col(uri_column).alias("uri"),
                        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    shared = (rows.where(F.length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max("id").alias("holder"), F.count("*").alias("n")).where("n > 1").select("digest", "holder"))
    decided = rows.join(shared, "digest", "left").select("id", "uri", "payload", "digest", "holder")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
        files.create_dir(base, recursive=True)
        done: list[tuple[str, int, int]] = []
        out, name, records, size = None, "", 0, 0
        for batch in batches:
            for part in parts_of(batch):
                for identifier, uri, payload, digest, holder in zip(*(c.to_pylist() for c in part.columns), strict=True):
                    if out is None:
                        name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                        out = files.open_output_stream(f"{base}/{name}", compression=None)
                    refers_to = None if identifier is None or holder is None or holder == identifier else f"{PAGE}{holder}"
                    data = member(uuid.uuid4().urn if identifier is None else f"{PAGE}{identifier}", uri, payload, sha1_text(digest), refers_to, date)
                    out.write(data)
                    records, size = records + 1, size + len(data)
                    if size >= ARCHIVE_BYTES:
                        out.close()
                        done.append((f"{folder}/{name}", records, size))
                        out = None
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", records, size))
        yield pa.RecordBatch.from_pylist([dict(zip(("path", "records", "bytes"), x, strict=True)) for x in done],
                                         schema=pa.schema([("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    show_package(pages)
    return stored(decided.mapInArrow(run, "path string, records long, bytes long"), "archive-list")


class Members:
    """Bytes of an archive, decompressed as they are asked for."""

    def __init__(self, source: BinaryIO):
        self.source, self.unpack, self.raw, self.ready = source, zlib.decompressobj(wbits=31), b"", b""

    def more(self) -> bool:
        """Add to ``ready``; false at the end of the member."""
        while not self.unpack.eof:
            self.raw = self.raw or self.source.read(BLOCK)
            if not self.raw:
                raise ValueError("the archive ends within a record")
            new, self.raw = self.unpack.decompress(self.raw, BLOCK), self.unpack.unconsumed_tail or self.unpack.unused_data
            if new:
                self.ready += new
                return True
        return False

    def next(self) -> bool:
        """Go to the next member; false at the end of the archive."""
        if self.unpack.eof:
            self.unpack = zlib.decompressobj(wbits=31)
        self.ready, self.raw = b"", self.raw or self.source.read(BLOCK)
        return bool(self.raw)

    def line_block(self) -> bytes:
        """Everything up to and with the next empty line."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.more():
                raise ValueError("a record's header has no end")
        head, self.ready = self.ready[:end + 4], self.ready[end + 4:]
        return head

    def take(self, length: int) -> Iterator[bytes]:
        """The next ``length`` bytes, in pieces."""
        while length:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its Content-Length")
            piece, self.ready = self.ready[:length], self.ready[length:]
            length -= len(piece)
            yield piece


def fields_of(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = (x.partition(":") for x in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in lines if k}


def read_records(source: BinaryIO, with_payload: bool = False) -> Iterator[dict]:
    """Records of one archive in order; raises ValueError where framing or a digest is wrong."""
    members = Members(source)
    while members.next():
        head = fields_of(members.line_block())
        left, block, payload = int(head["content-length"]), hashlib.sha1(), hashlib.sha1()
        http, kept, length = b"", [], 0
        in_http = head.get("content-type", "").startswith("application/http")
        for piece in members.take(left):
            block.update(piece)
            if in_http:
                http += piece
                if (end := http.find(b"\r\n\r\n")) < 0:
                    continue
                http, piece, in_http = http[:end + 4], http[end + 4:], False
            payload.update(piece)
            length += len(piece)
            if with_payload:
                kept.append(piece)
        if b"".join(members.take(4)) != b"\r\n\r\n" or members.more():
            raise ValueError(f"record {head.get('warc-record-id')} does not end where its Content-Length says")
        revisit, digest = head["warc-type"] == "revisit", sha1_text(payload.digest())
        named = head.get("warc-payload-digest", f"sha1:{digest}").removeprefix("sha1:")
        for what, is_now, said in (("block", sha1_text(block.digest()), head.get("warc-block-digest")), ("payload", digest, None if revisit else f"sha1:{named}")):
            if said is not None and said != f"sha1:{is_now}":
                raise ValueError(f"record {head.get('warc-record-id')}: the {what} digest is wrong")
        yield {"record_id": head["warc-record-id"].strip("<>"), "uri": head.get("warc-target-uri"), "record_type": head["warc-type"],
               "refers_to": head["warc-refers-to"].strip("<>") if "warc-refers-to" in head else None,
               "payload_bytes": int(fields_of(http).get("content-length", length)) if revisit else length, "payload_digest": named,
               **({"payload": b"".join(kept)} if with_payload else {})}


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Return one row per record of the archives that the column ``path`` names.

    ``payload_bytes`` and ``payload_digest`` (bare base32 SHA-1) describe the
    full payload, for revisits as their record states it. With ``with_payload``
    the payload follows; it is empty for revisits. Each archive is read by one
    task. A damaged archive raises an error.
    """
    schema = RECORD.append(pa.field("payload", pa.binary())) if with_payload else RECORD

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                files, name = fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)
                with files.open_input_stream(name, compression=None) as source:
                    rows, size = [], 0
                    for record in read_records(source, with_payload):
                        rows.append(record)
                        size += 200 + len(record.get("payload", b""))
                        if size >= 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema=schema)

    show_package(archives)
    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(run, RECORD_DDL + ", payload binary" * with_payload)
