"""WARC archives of web pages: a writer, and a reader that recovers what damage leaves.

The writer makes each record a gzip member of its own.  The reader also takes
members with several records, as in archives that were compressed whole.  Where a
member, a header, a length or a digest fails its check, the reader looks for the
next place where a valid member or an uncompressed version line starts, goes on
from there, and reports the bytes between as quarantined.  Files are opened through pyarrow's file
systems, so they may lie in any store that these reach.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.session import checkpointed, fresh_folder, ship_package

#: A writer starts a new file after so many bytes; a reader holds one file and one unpacked member in memory.
ARCHIVE_BYTES = 64 << 20
_FEED = 1 << 16
_STATUS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_START = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Damaged(ValueError):
    """A record that fails a check."""


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, without a prefix."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _digest(label: str) -> tuple[str, bytes] | None:
    """Algorithm and value of a digest field; None if its algorithm or encoding isn't known.

    Writers use base32 or hexadecimal digits, in either case; without an algorithm it is SHA-1.
    """
    algorithm, _, value = label.rpartition(":")
    name = algorithm.lower().replace("-", "") or "sha1"
    if name not in ("md5", "sha1", "sha256", "sha512"):
        return None
    size = hashlib.new(name).digest_size
    try:
        if len(value) == 2 * size:
            return name, bytes.fromhex(value)
        digits = value.rstrip("=").upper()
        found = base64.b32decode(digits + "=" * (-len(digits) % 8))
    except ValueError:
        return None
    return (name, found) if len(found) == size else None


def _differs(label: str, content: bytes) -> bool:
    known = _digest(label)
    return known is not None and hashlib.new(known[0], content).digest() != known[1]


def _bare_digest(label: str) -> str | None:
    """A SHA-1 digest field as ``payload_digest`` writes it; others as they are."""
    known = _digest(label)
    return base64.b32encode(known[1]).decode() if known and known[0] == "sha1" else label or None


def _payload(fields: dict[str, str], block: bytes) -> bytes:
    """What follows the HTTP header; the whole block of a response without one."""
    http = fields.get("content-type", "application/http").lower().startswith("application/http")
    return block.partition(b"\r\n\r\n")[2] if http else block


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record or, with ``refers_to``, a revisit record that leaves the payload out."""
    body = _STATUS if refers_to is not None else _STATUS + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "%20", url or ""),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "X-Payload-Length": len(payload),
        "X-Page-ID": "" if page_id is None else page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "X-Refers-To-Page-ID": refers_to}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + body + b"\r\n\r\n"


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at``, and where it ends."""
    reader, parts, view = zlib.decompressobj(31), [], memoryview(data)
    while not reader.eof:
        if at >= len(data):
            raise Damaged("the member has no end")
        part = view[at:at + _FEED]
        try:
            parts.append(reader.decompress(part))
        except zlib.error as error:
            raise Damaged(str(error)) from None
        at += len(part) - len(reader.unused_data)
    return b"".join(parts), at


def _parse(data: bytes, at: int) -> tuple[dict[str, str], bytes, int]:
    """Fields and block of the uncompressed record at ``at``, and where it ends."""
    if not data.startswith(b"WARC/1.", at):
        raise Damaged("no version line")
    stop = data.find(b"\r\n\r\n", at)
    lines = data[at:stop].decode("utf-8", "replace").split("\r\n")[1:] if stop >= 0 else []
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    length = fields.get("content-length", "")
    if not length.isdecimal():
        raise Damaged("no header with a length")
    end = stop + 4 + int(length)
    if data[end:end + 4] != b"\r\n\r\n":
        raise Damaged("the block has another length")
    block = data[stop + 4:end]
    if _differs(fields.get("warc-block-digest", ""), block):
        raise Damaged("the block has another digest")
    # Some writers take the digest of a payload before, others after its transfer encoding: no sign of damage.
    encoded = re.search(rb"(?im)^transfer-encoding:", block.partition(b"\r\n\r\n")[0])
    if fields.get("warc-type") == "response" and not encoded:
        if _differs(fields.get("warc-payload-digest", ""), _payload(fields, block)):
            raise Damaged("the payload has another digest")
    return fields, block, end + 4


def _unpacked(content: bytes) -> Iterator[tuple[dict[str, str] | None, bytes, str]]:
    """Records and gaps of a member's content; content without any record is damage of the member."""
    for start, end, fields, block, reason in salvage(content, packed=False):
        if fields is None:
            if end - start == len(content):
                raise Damaged(reason)
            reason = f"bytes {start} to {end} of the unpacked member: {reason}"
        yield fields, block, reason


def salvage(data: bytes, packed: bool = True) -> Iterator[tuple[int, int, dict[str, str] | None, bytes, str]]:
    """(start, end, fields, block, reason) of each record, and of each gap, where ``fields`` is None.

    Records and gaps within a gzip member have the start and end of the member.
    With ``packed`` false, no gzip members are looked for.
    """
    at, lost, reason = 0, None, ""
    while at < len(data):
        try:
            if packed and data.startswith(b"\x1f\x8b", at):
                content, end = _member(data, at)
                found = _unpacked(content)
            else:
                fields, block, end = _parse(data, at)
                found = iter([(fields, block, "")])
            first = next(found, None)
        except Damaged as error:
            if lost is None:
                lost, reason = at, str(error)
            following = (_START if packed else _VERSION).search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if lost is not None:
            yield lost, at, None, b"", reason
            lost = None
        if first:
            yield at, end, *first
            for each in found:
                yield at, end, *each
        at = end
    if lost is not None:
        yield lost, len(data), None, b"", reason


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write each page as a record; returns a row (path, records, bytes) per file.

    The payload is the html in UTF-8; null is an empty one.  Of the pages with
    equal payloads of at least ``least_bytes``, that with the least id keeps its
    payload and the others become revisits of it.  Rows that repeat that id with
    that payload are responses too, and so are rows without an id.  Files get new
    names in the shared checkpoint folder; those of lost tasks aren't listed.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = fresh_folder(spark, "warc")
    named = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                         F.coalesce(html_col, F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    first = (named.where(F.octet_length("html") >= least_bytes).groupBy("digest")
             .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last"))
    again = (named.select("id", "digest").join(first, "digest").where("id <> first")
             .distinct())
    ready = named.join(again, ["id", "digest"], "left").select("id", "url", "html", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, out, records, size = "", None, 0, 0
        rows = []
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    path, records, size = f"pages-{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(f"{root}/{path}", compression=None)
                packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                plain = record(page_id, url, html.encode("utf-8", "surrogatepass"), refers_to, date)
                data = packer.compress(plain) + packer.flush()
                out.write(data)
                records, size = records + 1, size + len(data)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    rows.append((f"{folder}/{path}", records, size))
        if out is not None:
            out.close()
            rows.append((f"{folder}/{path}", records, size))
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in
                                          enumerate((pa.string(), pa.int64(), pa.int64()))],
                                         ["path", "records", "bytes"])

    return checkpointed(ready.mapInArrow(write, "path string, records long, bytes long"))


def read_archives(files: DataFrame) -> DataFrame:
    """Read the files in column ``path``: a row per record and per quarantined gap.

    Columns: ``path``, ``start`` and ``end`` (bytes in the file; of the whole member for its records), ``problem`` (null
    for a record), ``page_id``, ``url``, ``record_type``, ``payload`` (null for
    revisits), ``payload_bytes``, ``payload_digest`` and ``refers_to``; for gaps the
    last seven are null.  An empty file gives no row.
    """
    spark = files.sparkSession
    ship_package(spark)
    schema = ("path string, start long, end long, problem string, page_id long, url string, record_type string, "
              "payload binary, payload_bytes long, payload_digest string, refers_to long")

    def number(text: str | None) -> int | None:
        return int(text) if text and text.lstrip("-").isdecimal() else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_stream(name, compression=None) as stream:
                    data = stream.read()
                rows, held = [], 0
                for start, end, fields, block, problem in salvage(data):
                    if fields is None:
                        rows.append({"path": path, "start": start, "end": end, "problem": problem})
                        continue
                    payload = _payload(fields, block) if fields.get("warc-type") == "response" else None
                    known = number(fields.get("x-payload-length"))
                    rows.append({
                        "path": path, "start": start, "end": end, "page_id": number(fields.get("x-page-id")),
                        "url": fields.get("warc-target-uri"), "record_type": fields.get("warc-type"),
                        "payload": payload, "payload_bytes": known if payload is None else len(payload),
                        "payload_digest": _bare_digest(fields.get("warc-payload-digest", "")),
                        "refers_to": number(fields.get("x-refers-to-page-id"))})
                    held += len(block)
                    if held >= 1 << 23:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, kinds)

    text, long = pa.string(), pa.int64()
    kinds = pa.schema([("path", text), ("start", long), ("end", long), ("problem", text), ("page_id", long),
                       ("url", text), ("record_type", text), ("payload", pa.binary()), ("payload_bytes", long),
                       ("payload_digest", text), ("refers_to", long)])
    return files.select("path").mapInArrow(read, schema)
