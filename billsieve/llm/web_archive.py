"""Web pages as WARC records in ZIP-packaged archives, written by tasks and read back by byte ranges."""

from __future__ import annotations

import base64
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha1

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billsieve.llm.common import read_table, stored
from billsieve.session import fresh_dir

RECORDS = "archive/pages.warc.gz"
INDEX = "indexes/pages.idx"
#: An archive is closed once it holds so many bytes.
ARCHIVE_BYTES = 256 << 20
#: Neighbouring records are read together up to so many bytes.
READ_BYTES = 4 << 20
GZIP = 31
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# ---- ZIP directories ---------------------------------------------------------------------------

END = struct.Struct("<4s4H2LH")
END64_LOCATOR = struct.Struct("<4sLQL")
END64 = struct.Struct("<4sQ2H2L4Q")
ENTRY = struct.Struct("<4s6H3L5H2L")
LOCAL = struct.Struct("<4s5H3L2H")
MAX16, MAX32 = 0xFFFF, 0xFFFFFFFF


@dataclass(frozen=True)
class Member:
    """A file stored in an archive: where its bytes lie."""

    name: str
    start: int
    size: int


def members(read: Callable[[int, int], bytes], length: int) -> dict[str, Member]:
    """The stored members of a ZIP archive of ``length`` bytes, by name.

    ``read(start, size)`` reads a byte range.  Only the end record, the central
    directory (ZIP64 where used) and each member's short header are read.
    Compressed members are left out, as ranges of theirs cannot be read.
    """
    tail_at = max(0, length - END.size - MAX16)
    tail = read(tail_at, length - tail_at)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no end of central directory: not a ZIP archive")
    _, _, _, _, count, size, start, _ = END.unpack_from(tail, at)
    if count == MAX16 or size == MAX32 or start == MAX32:
        place = tail_at + at - END64_LOCATOR.size
        mark, _, end64, _ = END64_LOCATOR.unpack(read(place, END64_LOCATOR.size))
        if mark == b"PK\x06\x07":
            *_, count, size, start = END64.unpack(read(end64, END64.size))
    directory = read(start, size)
    found, at = {}, 0
    for _ in range(count):
        e = ENTRY.unpack_from(directory, at)
        method, packed, full, offset = e[4], e[8], e[9], e[16]
        name_at = at + ENTRY.size
        name = directory[name_at : name_at + e[10]].decode("utf-8")
        extra = directory[name_at + e[10] : name_at + e[10] + e[11]]
        at = name_at + e[10] + e[11] + e[12]
        wide = iter(_zip64_values(extra))
        full = next(wide) if full == MAX32 else full
        packed = next(wide) if packed == MAX32 else packed
        offset = next(wide) if offset == MAX32 else offset
        if method == zipfile.ZIP_STORED:
            header = LOCAL.unpack(read(offset, LOCAL.size))
            found[name] = Member(name, offset + LOCAL.size + header[9] + header[10], packed)
    return found


def _zip64_values(extra: bytes) -> tuple[int, ...]:
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            return struct.unpack_from(f"<{size // 8}Q", extra, at + 4)
        at += 4 + size
    return ()


# ---- records -----------------------------------------------------------------------------------


def record_bytes(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A WARC record: a response with its payload, or a revisit of the page that holds the same one."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


@dataclass(frozen=True)
class Record:
    """A record as read: its headers, those of the HTTP response, and the payload (empty for revisits)."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def parse_record(data: bytes) -> Record:
    """Reads an uncompressed record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = _headers(head)
    http, _, payload = rest[: int(headers["content-length"])].partition(b"\r\n\r\n")
    return Record(headers, _headers(http), payload)


def _headers(block: bytes) -> dict[str, str]:
    lines = block.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


# ---- writing and reading archives --------------------------------------------------------------


def with_first_page(pages: DataFrame, revisit_bytes: int = 0) -> DataFrame:
    """``(page_id, url, payload, first_id)``: ``first_id`` is the smallest page with the same payload.

    Payloads under ``revisit_bytes`` are never shared.  Payloads are matched on
    rows of digests; pages themselves move once, by their own id, so a payload
    that many pages share makes no task larger.
    """
    full = pages.select(
        F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    ).withColumn("sha", F.sha1("payload"))
    narrow = full.where(F.length("payload") >= revisit_bytes).select("page_id", "sha").distinct()
    firsts = narrow.groupBy("sha").agg(F.min("page_id").alias("first_id"))
    shared = narrow.join(firsts, "sha").where("page_id > first_id")
    return full.join(shared, ["page_id", "sha"], "left").select("page_id", "url", "payload", "first_id")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages (page_id, url, payload, first_id)`` as archives under ``folder``; returns their paths (``archive``).

    A page with a ``first_id`` becomes a revisit of that page.  Each archive
    has its records, compressed one by one, and an index of their ranges as
    stored members.  The result lists only files of tasks that finished, each
    under a name of its own, so repeated tasks do no harm.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        files, target = [], None
        row = next(rows, None)
        while row is not None:
            path = f"{folder}/pages-{uuid.uuid4().hex}.zip"
            system, place = pafs.FileSystem.from_uri(path)
            system.create_dir(place.rpartition("/")[0], recursive=True)
            index, at = [], 0
            with system.open_output_stream(place) as target, zipfile.ZipFile(target, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as out:
                    while row is not None and at < ARCHIVE_BYTES:
                        page_id, url, payload, first = row
                        digest = base64.b32encode(sha1(payload).digest()).decode()
                        packer = zlib.compressobj(1, wbits=GZIP)
                        data = packer.compress(record_bytes(page_id, url, payload, digest, first)) + packer.flush()
                        out.write(data)
                        index.append(f"{at} {len(data)}\n")
                        at += len(data)
                        row = next(rows, None)
                archive.writestr(INDEX, "".join(index))
            files.append(path)
        yield pa.RecordBatch.from_arrays([pa.array(files, pa.string())], ["archive"])

    return stored(pages.select("page_id", "url", "payload", "first_id").mapInArrow(run, "archive string"), "archives")


def archive_records(path: str) -> Iterator[Record]:
    """The records of an archive in a shared file system, located by its index and read by ranges."""
    system, place = pafs.FileSystem.from_uri(path)
    with system.open_input_file(place) as source:
        read = lambda start, size: source.read_at(size, start)
        found = members(read, source.size())
        index, data = found[INDEX], found[RECORDS]
        ranges = [tuple(map(int, line.split())) for line in read(index.start, index.size).decode().splitlines()]
        held, held_at = b"", 0
        for at, size in ranges:
            if at < held_at or at + size > held_at + len(held):
                held, held_at = read(data.start + at, min(max(size, READ_BYTES), data.size - at)), at
            yield parse_record(zlib.decompress(held[at - held_at : at - held_at + size], GZIP))


def read_archives(archives: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of every record of ``archives (archive)``.

    Size and digest are those of the full payload, for revisits too.  A
    response whose payload does not match its digest raises an error.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def number(urn: str | None) -> int | None:
        text = (urn or "").strip("<>").rpartition(":")[2]
        return None if text in ("", "None") else int(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b.column("archive").to_pylist()):
            rows = []
            for r in archive_records(path):
                kind, digest = r.headers["warc-type"], r.headers["warc-payload-digest"].partition(":")[2]
                if kind == "response" and base64.b32encode(sha1(r.payload).digest()).decode() != digest:
                    raise ValueError(f"damaged record {r.headers['warc-record-id']} in {path}")
                rows.append(
                    (number(r.headers["warc-record-id"]), int(r.http["content-length"]), digest, kind, number(r.headers.get("warc-refers-to")))
                )
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    # A given number of partitions keeps a task for each archive; their few small rows would otherwise go to one.
    return archives.repartition(max(1, archives.count())).mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to archives in the session's shared folder and read back; null pages have an empty payload."""
    pages = with_first_page(read_table(spark, tables_dir, "pages"))
    return read_archives(write_archives(pages, fresh_dir(spark, "web-archives")))
