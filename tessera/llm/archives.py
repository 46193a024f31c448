"""Web archives packed in ZIP files: writing them, and reading records in place.

A package is a ZIP file that stores, uncompressed, ``archive/data.warc.gz`` (each
record its own gzip member) and ``indexes/index.cdxj`` (where each record lies).
The reader never unpacks a file: it parses the ZIP directory, also the ZIP64 one,
finds where the archive's bytes start, cuts them at record boundaries into ranges
of similar size, and lets tasks read those ranges.

Packages are opened with ``pyarrow.fs``, so they may lie in any store it knows.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import fresh_folder

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"

#: A package is closed after so many bytes or records; bounds the index in memory.
PACKAGE_BYTES, PACKAGE_RECORDS = 1 << 30, 250_000

#: Bytes of an archive that a task reads at a time.
RANGE_BYTES = 8 << 20

_RECORD_ID = "urn:record:"


# -- writing -----------------------------------------------------------------


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(
    record_id: str, url: str | None, payload: bytes, refers_to: str | None, date: str
) -> bytes:
    """One record; with ``refers_to`` a revisit, which keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_RECORD_ID}{quote(record_id)}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        lines.append("WARC-Target-URI: " + re.sub(r"\s", lambda m: quote(m[0]), url))
    if refers_to is not None:
        lines.append(f"WARC-Refers-To: <{_RECORD_ID}{quote(refers_to)}>")
        lines.append(
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_package(path: str, records: Iterator[tuple[str | None, bytes]]) -> tuple[int, bool]:
    """Write (url, record) pairs until the package is full or they end.

    Returns the number of records and whether they have ended.
    """
    store, place = pafs.FileSystem.from_uri(path)
    index, offset, ended = [], 0, True
    with store.open_output_stream(place) as out, zipfile.ZipFile(out, "w") as package:
        with package.open(zipfile.ZipInfo(ARCHIVE), "w", force_zip64=True) as archive:
            for url, record in records:
                packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                member = packer.compress(record) + packer.flush()
                archive.write(member)
                place = {"url": url, "offset": offset, "length": len(member), "filename": "data.warc.gz"}
                index.append(json.dumps(place).encode())
                offset += len(member)
                if offset >= PACKAGE_BYTES or len(index) >= PACKAGE_RECORDS:
                    ended = False
                    break
        with package.open(zipfile.ZipInfo(INDEX), "w", force_zip64=True) as lines:
            lines.writelines(line + b"\n" for line in index)
    return len(index), ended


def write_archives(
    pages: DataFrame,
    folder: str,
    record_id: str,
    url: str,
    payload: str,
    least_revisit_bytes: int = 0,
) -> DataFrame:
    """Write a record for every row and return the packages: ``path``, ``records``.

    Of rows with equal payloads of at least ``least_revisit_bytes`` bytes, the one
    with the smallest id becomes a response and the others revisit it; smaller
    payloads are all responses.  Null payloads are empty.  Repeated rows give
    repeated records; null ids are written as empty and count as the largest.

    Only packages of tasks that succeeded are listed, so a task that ran twice
    leaves no record twice.  An empty table gives no packages.
    """
    text = F.coalesce(F.col(f"`{payload}`").cast("string"), F.lit(""))
    rows = pages.select(
        F.col(f"`{record_id}`").alias("id"), F.col(f"`{url}`").alias("url"), text.alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    first = rows.groupBy("digest").agg(F.min("id").alias("first"))
    revisits = (F.octet_length("payload") >= least_revisit_bytes) & ~F.col("id").eqNullSafe(F.col("first"))
    marked = rows.join(first, "digest").select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"),
        "url",
        "payload",
        F.when(revisits, F.col("first").cast("string")).alias("refers_to"),
    )
    store, place = pafs.FileSystem.from_uri(folder)
    store.create_dir(place)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records():
            for batch in batches:
                for i, u, p, r in zip(*batch.columns):
                    yield u.as_py(), warc_record(i.as_py(), u.as_py(), p.as_buffer().to_pybytes(), r.as_py(), date)

        left, ended = records(), False
        while not ended:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            count, ended = write_package(path, left)
            if count:
                yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    written = marked.mapInArrow(run, "path string, records long")
    # The list is kept, since running the plan again would write again.
    written.write.parquet(f"{folder}/packages")
    return pages.sparkSession.read.schema("path string, records long").parquet(f"{folder}/packages")


# -- reading -----------------------------------------------------------------


def zip_members(file: pa.NativeFile) -> dict[str, tuple[int, int, int]]:
    """Per member of a ZIP file: method (0: stored), first byte, bytes in the file."""
    size = file.size()
    tail_at = max(0, size - 65_557)  # the end record and its longest comment
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        file.seek(tail_at + end - 20)
        mark, _, at, _ = struct.unpack("<4sIQI", file.read(20))
        if mark != b"PK\6\7":
            raise ValueError("the ZIP64 directory is missing")
        file.seek(at)
        length, start = struct.unpack("<40xQQ", file.read(56))
    file.seek(start)
    directory, at, found = file.read(length), 0, {}
    while directory[at : at + 4] == b"PK\1\2":
        flags, method, packed, full, n, m, k, local = struct.unpack(
            "<8xHH8xIIHHH8xI", directory[at : at + 46]
        )
        name = directory[at + 46 : at + 46 + n].decode("utf-8" if flags & 0x800 else "cp437")
        extra, where = directory[at + 46 + n : at + 46 + n + m], 0
        while where + 4 <= len(extra):
            kind, long = struct.unpack_from("<HH", extra, where)
            if kind == 1:  # 64-bit values of the fields that did not fit, in this order
                values = iter(struct.unpack_from(f"<{long // 8}Q", extra, where + 4))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                local = next(values) if local == 0xFFFFFFFF else local
            where += 4 + long
        file.seek(local)
        name_length, extra_length = struct.unpack("<26xHH", file.read(30))
        found[name] = (method, local + 30 + name_length + extra_length, packed)
        at += 46 + n + m + k
    return found


def archive_ranges(path: str, range_bytes: int = RANGE_BYTES) -> Iterator[tuple[int, int]]:
    """Byte ranges of a package that hold whole records.

    An archive that the index does not cover is one range.
    """
    store, place = pafs.FileSystem.from_uri(path)
    with store.open_input_file(place) as file:
        members = zip_members(file)
        lengths: dict[str, list[tuple[int, int]]] = {}
        for name, (method, start, packed) in members.items():
            if name.startswith("indexes/") and re.search(r"\.cdxj?(\.gz)?$", name):
                file.seek(start)
                data = file.read(packed)
                data = zlib.decompress(data, -15) if method == 8 else data
                data = zlib.decompress(data, 31) if name.endswith(".gz") else data
                for line in data.splitlines():
                    if (at := line.find(b"{")) >= 0:
                        entry = json.loads(line[at:])
                        lengths.setdefault(entry["filename"], []).append(
                            (int(entry["offset"]), int(entry["length"]))
                        )
        for name, (method, start, packed) in members.items():
            if not re.match(r"archive/.*\.warc(\.gz)?$", name):
                continue
            if method:
                raise ValueError(f"{name} is compressed in its package; records can't be read in place")
            begin = 0
            for offset, length in sorted(lengths.get(name.removeprefix("archive/"), [])):
                if offset + length - begin >= range_bytes:
                    yield start + begin, start + offset + length
                    begin = offset + length
            if begin < packed:
                yield start + begin, start + packed


def read_records(path: str, start: int, end: int) -> Iterator[bytes]:
    """The records between two bytes of a package, one at a time."""
    store, place = pafs.FileSystem.from_uri(path)
    with store.open_input_file(place) as file:
        file.seek(start)
        left, data = end - start, b""
        zipped = None
        while left or data:
            if not data:
                data = file.read(min(left, 1 << 16))
                left -= len(data)
                if not data:
                    raise ValueError(f"{path} ends inside a record")
            if zipped is None:
                if not data.startswith(b"\x1f"):
                    yield from _plain_records(data + file.read(left))
                    return
                zipped, parts = zlib.decompressobj(31), []
            parts.append(zipped.decompress(data))
            data = zipped.unused_data
            if zipped.eof:
                yield b"".join(parts)
                zipped = None


def _plain_records(data: bytes) -> Iterator[bytes]:
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at) + 4
        length = int(re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", data[at:head])[1])
        yield data[at : head + length]
        at = head + length + 4


def parse_record(record: bytes) -> dict | None:
    """Fields of a response or revisit; null for other kinds of record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {
        k.strip().lower(): v.strip()
        for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    }
    if fields.get("warc-type") not in ("response", "revisit"):
        return None
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    named = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", http)
    plain = lambda value: value and unquote(value.strip("<>").removeprefix(_RECORD_ID))
    return {
        "record_id": plain(fields.get("warc-record-id")),
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "refers_to": plain(fields.get("warc-refers-to")),
        "payload_bytes": (int(named[1]) if named else None) if revisit else len(payload),
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        if revisit
        else payload_digest(payload),
        "payload": None if revisit else payload,
    }


_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def read_archives(packages: DataFrame, payloads: bool = True) -> DataFrame:
    """The responses and revisits in the packages whose ``path`` is given.

    A response's size and SHA-1 digest (base32) come from its bytes, those of a
    revisit from its headers; a revisit has no payload of its own.  Without
    ``payloads`` that column is left out.  Other kinds of record are skipped.
    """
    names = [n for n in _SCHEMA.names if payloads or n != "payload"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in filter(None, batch.column(0).to_pylist()):
                found = list(archive_ranges(path))
                yield pa.RecordBatch.from_pydict(
                    {"path": [path] * len(found), "start": [a for a, _ in found], "end": [b for _, b in found]},
                    pa.schema({"path": pa.string(), "start": pa.int64(), "end": pa.int64()}),
                )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([_SCHEMA.field(n) for n in names])
        for batch in batches:
            for path, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                rows, size = [], 0
                for record in read_records(path, start, end):
                    if row := parse_record(record):
                        rows.append({n: row[n] for n in names})
                        size += len(record)
                    if size >= RANGE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    ranges = packages.select("path").mapInArrow(cut, "path string, start long, end long")
    kinds = {"payload_bytes": "long", "payload": "binary"}
    # A stated number of tasks, since the ranges themselves are too small a table for Spark
    # to give it more than one.
    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(tasks, "path", "start").mapInArrow(
        read, ", ".join(f"{n} {kinds.get(n, 'string')}" for n in names)
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in packages and list what they hold, page by page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    packages = write_archives(pages, fresh_folder(spark, "archives"), "page_id", "url", "html")
    return read_archives(packages, payloads=False).select(
        F.col("record_id").try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").try_cast("long").alias("refers_to"),
        "url",
    )
