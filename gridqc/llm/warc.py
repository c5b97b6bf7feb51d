"""WARC archives: writing pages as records, and a reader that goes on after damage.

An archive is a row of gzip members with one record each; the reader also takes
records that are not compressed, and members with several.  When a member or record fails
its checks, the reader looks for the next member or version line that holds a whole
record, also among the unpacked bytes of a damaged member, goes on from there, and
reports the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from typing import NamedTuple

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridqc.llm.store import RunTables, read_table

ARCHIVE_BYTES = 64 << 20
_READ = 1 << 20
_MEMBER = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/\d\.\d\r?\n")
_VERSION_LINE = re.compile(rb"\nWARC/\d\.\d\r?\n")
_START = re.compile(rb"\x1f\x8b\x08|WARC/\d\.\d\r?\n")
_HEADER_END = re.compile(rb"\r?\n\r?\n")
_LONGEST_MARK = 16


class Damaged(Exception):
    """A member or record that fails its checks."""


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def open_files(root: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, and the folder's path in it."""
    return fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", re.sub("^s3[an]:", "s3:", root)))


def write_record(headers: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member."""
    lines = [f"{name}: {value}" for name, value in {**headers, "Content-Length": str(len(block))}.items()]
    record = "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def parse_record(data: bytes, at: int = 0) -> tuple[Record, int]:
    """The record that starts at ``at``, checked, and where it ends."""
    version = _VERSION.match(data, at)
    head_end = _HEADER_END.search(data, at)
    if not version or not head_end:
        raise Damaged("no record header")
    headers = {}
    for line in data[version.end():head_end.start()].decode("utf-8", "replace").splitlines():
        name, colon, value = line.partition(":")
        if not colon:
            raise Damaged("a header line without a colon")
        headers[name.strip().lower()] = value.strip()
    length = headers.get("content-length", "")
    if not length.isdecimal() or "warc-type" not in headers or "warc-record-id" not in headers:
        raise Damaged("a required header is missing")
    end = head_end.end() + int(length)
    block, tail = bytes(data[head_end.end():end]), _HEADER_END.match(data, end)
    if len(block) < int(length) or not tail:
        raise Damaged("the record does not end where it says")
    said = headers.get("warc-block-digest", "")
    if said.startswith("sha1:") and said[5:] != digest(block):
        raise Damaged("the block does not match its digest")
    return Record(headers, block), tail.end()


class _Window:
    """Bytes of an open file from a moving position on, read as they are needed."""

    def __init__(self, file):
        self.file, self.start, self.data = file, 0, bytearray()

    def more(self) -> bool:
        new = self.file.read(_READ)
        self.data += new
        return bool(new)

    def move_to(self, position: int) -> None:
        del self.data[:position - self.start]
        self.start = position


def _unpack(window: _Window) -> tuple[bytes, int, str]:
    """What can be unpacked of the gzip member that the window starts with, its length, and any damage."""
    unpacker, parts, fed = zlib.decompressobj(31), [], 0
    while not unpacker.eof:
        if fed == len(window.data) and not window.more():
            return b"".join(parts), fed, "the member is cut short"
        piece, before = window.data[fed:fed + _READ], unpacker.copy()
        try:
            parts.append(unpacker.decompress(piece))
        except zlib.error:
            # Byte by byte, everything in front of the fault comes out.
            with suppress(zlib.error):
                for i in range(len(piece)):
                    parts.append(before.decompress(piece[i:i + 1]))
            return b"".join(parts), fed, "the member cannot be unpacked"
        fed += len(piece)
    return b"".join(parts), fed - len(unpacker.unused_data), ""


def _member(window: _Window) -> tuple[list[Record | str], int, str]:
    """Records of the gzip member that the window starts with, reasons of gaps between them, its length, and damage.

    The length of a damaged member reaches to its last whole record.  If it cannot be
    unpacked, wrong bytes may stand anywhere in it, so only records with a digest count as whole.
    """
    data, length, damage = _unpack(window)
    found, at, whole_to = [], 0, 0
    while at < len(data):
        try:
            record, end = parse_record(data, at)
            if damage == "the member cannot be unpacked" and "warc-block-digest" not in record.headers:
                raise Damaged("nothing shows that the record is whole")
            found.append(record)
            at = whole_to = end
        except Damaged as fault:
            if not found or isinstance(found[-1], Record):
                found.append(str(fault))
            following = _VERSION.search(data, at + 1)
            at = following.start() if following else len(data)
    if not whole_to:
        raise Damaged(damage or (found[0] if found else "the member is empty"))
    if damage:
        if isinstance(found[-1], str):
            found.pop()
        again = zlib.decompressobj(31)
        again.decompress(window.data, whole_to - 1)
        # The unpacker may have read a few bytes ahead, where the next member can start.
        length = max(1, len(window.data) - len(again.unconsumed_tail) - 8)
    return found, length, damage


def _plain(window: _Window) -> tuple[list[Record], int]:
    """The record that is not compressed and that the window starts with, and its length."""
    searched = 0
    while not (head_end := _HEADER_END.search(window.data, searched)):
        # No header holds a version line, so the next one ends the search.
        following = _VERSION_LINE.search(window.data, searched)
        searched = max(0, len(window.data) - _LONGEST_MARK)
        if following or not window.more():
            raise Damaged("the header does not end")
    length = re.search(rb"(?im)^content-length:[ \t]*(\d+)[ \t]*\r?$", window.data[:head_end.start()])
    wanted = head_end.end() + int(length[1]) + 4 if length else 0
    while len(window.data) < wanted and window.more():
        pass
    record, end = parse_record(window.data)
    return [record], end


def read_records(file) -> Iterator[tuple[int, int, Record | str]]:
    """(start, end, record) of each whole record, and (start, end, reason) of each gap between them."""
    window, gap, reason = _Window(file), None, ""
    while window.data or window.more():
        while len(window.data) < _LONGEST_MARK and window.more():
            pass
        position, damage = window.start, ""
        try:
            if window.data.startswith(_MEMBER):
                records, length, damage = _member(window)
            elif _VERSION.match(window.data):
                records, length = _plain(window)
            else:
                raise Damaged("neither a member nor a version line")
        except Damaged as fault:
            gap, reason = (position, str(fault)) if gap is None else (gap, reason)
            found = _START.search(window.data, 1)
            while not found:
                window.move_to(max(window.start, window.start + len(window.data) - _LONGEST_MARK))
                if not window.more():
                    window.move_to(window.start + len(window.data))
                    break
                found = _START.search(window.data, 1)
            if found:
                window.move_to(window.start + found.start())
            continue
        if gap is not None:
            yield gap, position, reason
            gap = None
        for record in records:
            yield position, position + length, record
        window.move_to(position + length)
        if damage:
            gap, reason = window.start, damage
    if gap is not None:
        yield gap, window.start, reason


def _page_record(page, html: bytes) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n"
    revisit = pd.notna(page.refers_to)
    block = http.encode() + (b"" if revisit else html)
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{int(page.page_id)}>" if pd.notna(page.page_id) else uuid.uuid4().urn,
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": f"sha1:{digest(html)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
    }
    if page.url:
        headers["WARC-Target-URI"] = re.sub(r"\s+", "%20", page.url.strip())
    if revisit:
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        headers["WARC-Refers-To"] = f"<urn:page:{int(page.refers_to)}>"
    return write_record(headers, block)


def _write_archives(root: str, archive_bytes: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = open_files(root)
        out, name, size = None, "", 0
        for batch in batches:
            done = []
            for page in batch.itertuples():
                if out is None:
                    # A repeated task writes new files; only those of the task that ended are listed.
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{folder}/{name}", compression=None)
                record = _page_record(page, (page.html or "").encode())
                out.write(record)
                size += len(record)
                if size >= archive_bytes:
                    out.close()
                    done.append((name, size))
                    out = None
            if done:
                yield pd.DataFrame(done, columns=["archive", "bytes"])
        if out is not None:
            out.close()
            yield pd.DataFrame([(name, size)], columns=["archive", "bytes"])
    return run


def write_pages(pages: DataFrame, root: str, least_bytes: int = 0,
                archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives into the shared folder ``root``.

    Among pages with equal payloads of at least ``least_bytes``, the one with the
    largest ``page_id`` is written in full and the others refer to it.  A NULL
    ``html`` is an empty payload; a page with a NULL ``page_id`` is written in full.

    Returns the written files: ``archive`` (name in ``root``) and ``bytes``.  Run it once,
    by writing the result to a table: every run writes the archives anew.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    hashed = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    repeated = (hashed.where(F.octet_length("html") >= least_bytes).groupBy("sha1")
                .agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1")
                .select(F.col("sha1").alias("_sha1"), "last"))
    marked = (hashed.join(repeated, F.col("sha1") == F.col("_sha1"), "left")
              .withColumn("refers_to", F.expr("CASE WHEN page_id < last THEN last END")))
    return (marked.select("page_id", "url", "html", "refers_to")
            .mapInPandas(_write_archives(root, archive_bytes), "archive string, bytes long"))


def _read_archives(root: str, payloads: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, folder = open_files(root)
        columns = ["archive", "start", "end", "gap", "record_type", "record_id", "refers_to", "target_uri",
                   "payload_bytes", "payload_digest", "payload"]
        for name in (name for batch in batches for name in batch["archive"]):
            rows, held = [], 0
            with files.open_input_file(f"{folder}/{name}") as file:
                for start, end, record in read_records(file):
                    if isinstance(record, str):
                        rows.append((name, start, end, record, *[None] * 7))
                        continue
                    headers, (http, _, payload) = record.headers, record.block.partition(b"\r\n\r\n")
                    if not headers.get("content-type", "").startswith("application/http"):
                        http, payload = b"", record.block
                    kind, size, said = headers["warc-type"], len(payload), digest(payload)
                    if kind == "revisit":
                        length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
                        size = int(length[1]) if length else None
                        said = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
                    rows.append((name, start, end, None, kind, headers["warc-record-id"],
                                 headers.get("warc-refers-to"), headers.get("warc-target-uri"), size, said,
                                 payload if payloads and kind != "revisit" else None))
                    held += len(payload) if payloads else 0
                    if held > _READ * 8 or len(rows) >= 10_000:
                        yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64"})
    return run


def read_archives(archives: DataFrame, root: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of the files named in ``archives`` (``archive``) in the shared folder ``root``.

    Damaged or foreign bytes cost only the records they lie in.  A gap is a row with
    ``start``, ``end`` and the reason in ``gap``; in rows of records that column
    is NULL.  A revisit has the size and digest of the payload it refers to,
    but no ``payload``.  An empty file has no rows.
    """
    schema = ("archive string, start long, end long, gap string, record_type string, record_id string, "
              "refers_to string, target_uri string, payload_bytes long, payload_digest string, payload binary")
    return (archives.select("archive").repartition(max(1, archives.count()))
            .mapInPandas(_read_archives(root, payloads), schema))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``pages`` as archives, read them back, and list the payload of each page."""
    tables = RunTables(spark, "archives")
    root = tables.path("files")
    files, folder = open_files(root)
    files.create_dir(folder)
    written = tables.keep(write_pages(read_table(spark, data_dir, "pages"), root), "written")
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return (read_archives(written, root, payloads=False).where("gap IS NULL")
            .select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                    page("refers_to").alias("refers_to")))
