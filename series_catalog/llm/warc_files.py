"""WARC archives of web pages: a writer that stores equal payloads once, and a reader that survives damage.

Every record is a gzip member of its own.  The reader checks each one in full: that it unpacks, begins with a
version line, is as long as its header says and matches its digest.  After a failed check it searches for the next
member or version line from which a valid record can be read, goes on there, and reports the bytes between as
a gap.  One damaged record so costs no other.
"""

from __future__ import annotations

import base64
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from series_catalog.llm.text_arrays import give_back_memory, map_batches
from series_catalog.session import freeze

VERSION = b"WARC/1."
MEMBER = b"\x1f\x8b\x08"
END = b"\r\n\r\n"
CHUNK = 1 << 14
BUFFER_BYTES = 1 << 20
FILE_BYTES = 256 << 20
FEW_ROWS = 500_000
ROWS_BYTES = 4 << 20


class Record(NamedTuple):
    """Place of a record in its file, its header fields by lower-case name, and its block."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """Bytes of a file in which no valid record was found, and why the one at its start wasn't."""

    start: int
    end: int
    reason: str


class Damaged(Exception):
    """The bytes at a place are no valid record."""


def digest(data: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _line(value: object) -> str:
    """A header value on one line: control characters and spaces at its ends would change it."""
    return "".join(f"%{ord(c):02X}" if ord(c) < 32 or ord(c) == 127 else c for c in str(value)).strip()


def record_bytes(kind: str, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One compressed record.  A revisit holds the response's HTTP header with its length, but not the payload again."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>", "WARC-Payload-Digest": f"sha1:{digest(payload)}"}
    if url is not None:
        fields["WARC-Target-URI"] = _line(url)
    if kind == "revisit":
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
    else:
        block += payload
    fields |= {"WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + END) + packer.flush()


def _checked(data: bytes, start: int, end: int | None) -> Record:
    """The record that `data` begins with; `end` is None where it isn't packed and ends as its header says."""
    if not data.startswith(VERSION):
        raise Damaged("no version line")
    head, found, rest = data.partition(END)
    if not found:
        raise Damaged("no end of header")
    fields = {}
    for line in head.decode("utf-8", "replace").split("\r\n")[1:]:
        name, colon, value = line.partition(":")
        name = name.strip().lower()
        if not colon or (name in fields and name != "warc-concurrent-to"):
            raise Damaged("damaged header")  # as where the end of one header is lost and another follows
        fields[name] = value.strip()
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit()) or rest[int(length) : int(length) + 4] != END or (end is not None and len(rest) != int(length) + 4):
        raise Damaged("wrong length")
    block = rest[: int(length)]
    stated = fields.get("warc-block-digest", "")
    if stated.startswith("sha1:") and stated[5:] != digest(block):
        raise Damaged("wrong digest")
    return Record(start, end or start + len(head) + len(block) + 8, fields, block)


def _read_at(file: BinaryIO, at: int, size: int) -> Record:
    """The valid record that begins at a place of a file of `size` bytes."""
    file.seek(at)
    data = file.read(CHUNK)
    if data.startswith(MEMBER):
        unpacker, parts, end = zlib.decompressobj(wbits=31), [], at
        try:
            while data and not unpacker.eof:
                parts.append(unpacker.decompress(data))
                if len(parts) == 1 and not parts[0].startswith(VERSION[: len(parts[0])]):
                    raise Damaged("no version line")
                end += len(data) - len(unpacker.unused_data)
                data = b"" if unpacker.eof else file.read(CHUNK)
        except zlib.error:
            raise Damaged("damaged member") from None
        if not unpacker.eof:
            raise Damaged("cut off")
        return _checked(b"".join(parts), at, end)
    if not data.startswith(VERSION):
        raise Damaged("no version line")
    head = data.partition(END)[0]
    for line in head.split(b"\r\n"):
        name, _, value = line.partition(b":")
        if name.strip().lower() == b"content-length" and value.strip().isdigit():
            length = len(head) + int(value) + 8
            if at + length > size:
                raise Damaged("cut off")
            return _checked(data[:length] + file.read(max(0, length - len(data))), at, None)
    raise Damaged("wrong length")


def _next_start(file: BinaryIO, at: int, size: int) -> int:
    """The next place from `at` on where a member or a version line begins, or the file's end."""
    while at < size:
        file.seek(at)
        data = file.read(CHUNK)
        places = [place for place in (data.find(MEMBER), data.find(VERSION)) if place >= 0]
        if places:
            return at + min(places)
        at += max(1, len(data) - len(VERSION) + 1)
    return size


def salvage(file: BinaryIO, size: int) -> Iterator[Record | Gap]:
    """All valid records of a file of `size` bytes in order, and the gaps between them."""
    at, gap = 0, None
    while at < size:
        try:
            record = _read_at(file, at, size)
        except Damaged as damage:
            gap = gap or (at, str(damage))
            at = _next_start(file, at + 1, size)
            continue
        if gap:
            yield Gap(gap[0], at, gap[1])
            gap = None
        yield record
        at = record.end
    if gap:
        yield Gap(gap[0], size, gap[1])


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record for each page (page_id, url, html) to archives in `folder`; `path` and `n_bytes` of each file.

    Of pages with the same payload that with the largest page_id is the response and the others revisit it.
    Rows that share this page_id are responses all, and so is a page without a page_id if no copy has one.
    A null html is an empty payload.
    """
    key = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    repeated = pages.groupBy(key.alias("payload_key")).agg(F.max("page_id").cast("long").alias("response"), F.count("*").alias("n"))
    repeated = freeze(repeated.where("n > 1").drop("n"))
    if repeated.count() <= FEW_ROWS:
        repeated = F.broadcast(repeated)
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", key.alias("payload_key")).join(repeated, "payload_key", "left")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        out, name, size = None, "", 0

        def close() -> pa.RecordBatch:
            out.close()
            give_back_memory()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_bytes": pa.array([size], pa.int64())})

        for batch in batches:
            for page_id, url, html, response in zip(*(batch.column(c) for c in ("page_id", "url", "html", "response")), strict=True):
                if out is None:
                    name, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                number, first = page_id.as_py(), response.as_py()
                revisit = first is not None and number != first
                data = record_bytes("revisit" if revisit else "response", number, url.as_py(), (html.as_py() or "").encode(), first)
                out.write(data)
                size += len(data)
                if size >= FILE_BYTES:
                    yield close()
                    out = None
        if out:
            yield close()

    # Only finished tasks enter the list: what a lost or repeated one wrote is never read.
    schema = "path string, n_bytes long"
    rows.select("page_id", "url", "html", "response").mapInArrow(write, schema).write.parquet(f"{folder}/files")
    return pages.sparkSession.read.schema(schema).parquet(f"{folder}/files")


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number.removeprefix("-").isdigit() else None


def read_archives(files: DataFrame) -> DataFrame:
    """All records and gaps of the archives in `files` (path, n_bytes), each file read by one task.

    `kind` is the record's type or 'gap'.  Records have page_id, url, payload_bytes and payload_digest (of the full
    payload, for revisits too), refers_to, and html for responses; gaps have `reason`.  All have path, start and stop.
    """

    def read(batch: pa.RecordBatch) -> Iterator[dict]:
        for path, size in zip(batch.column("path").to_pylist(), batch.column("n_bytes").to_pylist(), strict=True):
            store, place = fs.FileSystem.from_uri(path)
            rows: list[tuple] = []
            held = 0
            with io.BufferedReader(store.open_input_file(place), BUFFER_BYTES) as file:
                for item in salvage(file, size):
                    if isinstance(item, Gap):
                        rows.append((path, item.start, item.end, "gap", item.reason, *[None] * 6))
                        continue
                    head, _, payload = item.block.partition(END)
                    kind, fields = item.fields.get("warc-type"), item.fields
                    length = next((line.split(b":")[1] for line in head.split(b"\r\n") if line.lower().startswith(b"content-length:")), b"0")
                    html = None if kind == "revisit" else payload.decode("utf-8", "replace")
                    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
                    found = (_page(fields.get("warc-record-id")), fields.get("warc-target-uri"), int(length), stated, _page(fields.get("warc-refers-to")), html)
                    rows.append((path, item.start, item.end, kind, None, *found))
                    held += len(item.block)
                    if held > ROWS_BYTES:
                        yield dict(zip(names, zip(*rows, strict=True), strict=True))
                        rows, held = [], 0
            if rows:
                yield dict(zip(names, zip(*rows, strict=True), strict=True))

    columns = "path string, start long, stop long, kind string, reason string, page_id long, url string, payload_bytes long, payload_digest string, refers_to long, html string"
    names = [part.split()[0] for part in columns.split(", ")]
    return map_batches(files.repartition(max(1, files.count())), read, columns)
