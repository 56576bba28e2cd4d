"""Web archives: WARC records packaged in ZIP files, written and read by byte range.

An archive holds its records as one stored member and an index of their places
as another. The reader finds both through the ZIP directory at the end of the
file (ZIP64 for large ones) and fetches the records' own bytes alone; nothing is
extracted. Files are opened through ``pyarrow.fs``, so the folder can be any
store that it knows by URI.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.common import stored
from starmart.session import run_folder

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
ARCHIVE_BYTES = 1 << 30  # a new archive begins beyond this size
RANGE_BYTES = 8 << 20  # neighbouring records are fetched together up to this size
RECORD_DATE = "1970-01-01T00:00:00Z"  # pages carry no capture time
_CONTROL = re.compile(r"[\x00-\x1f\x7f]")  # would end a header line


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(key: str | None) -> str:
    return f"<urn:page:{'' if key is None else quote(key, safe='')}>"


def _record_key(record_id: str | None) -> str | None:
    return unquote(record_id[len("<urn:page:"):-1]) or None if record_id else None


def warc_record(key: str | None, url: str | None, payload: bytes, first: str | None) -> bytes:
    """A gzipped record: a response, or a revisit of the response with key ``first``, which carries no payload."""
    body = b"" if first is not None else payload
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: {_record_id(key)}",
            f"WARC-Date: {RECORD_DATE}", f"WARC-Target-URI: {_CONTROL.sub(lambda c: quote(c[0]), url or '')}",
            f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(http) + len(body)}"]
    if first is not None:
        head += [f"WARC-Refers-To: {_record_id(first)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + http + body + b"\r\n\r\n", 6, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """A gzipped record's headers and payload (of a revisit: empty)."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, block[:int(headers["Content-Length"])].partition(b"\r\n\r\n")[2]


def write_archives(spark: SparkSession, pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """Write a record per page to archives in ``folder``; returns one row (path) per archive.

    Of pages with equal payloads of ``least_bytes`` and more, the one with the
    smallest id is a response and the others revisit it. A null payload is an
    empty one. Each task writes files of its own under new names, and only those
    of tasks that finished are in the returned table.
    """
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"),
                          F.coalesce(F.col(html_col).cast("binary"), F.lit(b"")).alias("html"))
    source = source.withColumn("digest", F.sha1("html"))
    shared = (source.where(F.octet_length("html") >= least_bytes).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first"))
    rows = source.join(shared, "digest", "left").select(
        F.col("id").cast("string"), "url", "html", F.when(F.col("id") != F.col("first"), F.col("first")).cast("string"))

    def write(batches):
        store, base = fs.FileSystem.from_uri(folder)
        todo = (tuple(x.as_py() for x in row) for batch in batches for row in zip(*batch.columns))
        row = next(todo, None)
        while row is not None:
            name = f"{uuid.uuid4().hex}.wacz"
            index = []
            with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as pack:
                with pack.open(RECORDS, "w", force_zip64=True) as member:
                    at = 0
                    while row is not None and at < ARCHIVE_BYTES:
                        data = warc_record(*row)
                        member.write(data)
                        index.append(json.dumps({"offset": at, "length": len(data)}))
                        at += len(data)
                        row = next(todo, None)
                with pack.open(INDEX, "w", force_zip64=True) as member:
                    for line in index:
                        member.write(line.encode() + b"\n")
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    return stored(spark, rows.mapInArrow(write, "path string"), "archive-list")


def stored_members(file) -> dict[str, tuple[int, int]]:
    """Name to (first byte, size) of every uncompressed member, from the ZIP directory of a seekable file."""
    def read(at, size):
        file.seek(at)
        return file.read(size)

    total = file.seek(0, 2)
    tail_at = max(0, total - 65557)  # the end record and its longest comment
    tail = read(tail_at, total - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory")
    count, size, start = struct.unpack("<H2L", tail[end + 10:end + 20])
    locator = read(tail_at + end - 20, 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        large = read(struct.unpack("<Q", locator[8:16])[0], 56)
        count, size, start = struct.unpack("<3Q", large[32:56])
    directory, at, out = read(start, size), 0, {}
    for _ in range(count):
        (method,) = struct.unpack("<H", directory[at + 10:at + 12])
        packed, plain, name_size, extra_size, note_size = struct.unpack("<2L3H", directory[at + 20:at + 34])
        (header,) = struct.unpack("<L", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size:at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, length = struct.unpack("<2H", extra[:4])
            if kind == 1:  # 64-bit values, for the fields that are full
                wide = iter(struct.unpack(f"<{length // 8}Q", extra[4:4 + length // 8 * 8]))
                plain, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, header))
            extra = extra[4 + length:]
        if method == 0:
            own_name, own_extra = struct.unpack("<2H", read(header + 26, 4))
            out[name] = header + 30 + own_name + own_extra, packed
        at += 46 + name_size + extra_size + note_size
    return out


def _record_ranges(archives: DataFrame) -> DataFrame:
    """(path, start, sizes): runs of neighbouring records, from the archives' indexes."""
    def ranges(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    members = stored_members(file)
                    first = members[RECORDS][0]
                    at, size = members[INDEX]
                    file.seek(at)
                    start, sizes, rest = 0, [], b""
                    while size:
                        part = file.read(min(size, RANGE_BYTES))
                        size -= len(part)
                        *lines, rest = (rest + part).split(b"\n")
                        for entry in map(json.loads, lines):
                            if sizes and sum(sizes) + entry["length"] > RANGE_BYTES:
                                yield run(path, first + start, sizes)
                                sizes = []
                            start = start if sizes else entry["offset"]
                            sizes.append(entry["length"])
                    if sizes:
                        yield run(path, first + start, sizes)

    def run(path, start, sizes):
        return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([start], pa.int64()),
                                           pa.array([sizes], pa.list_(pa.int64()))], names=["path", "start", "sizes"])

    return archives.select("path").mapInArrow(ranges, "path string, start long, sizes array<long>")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives listed in column ``path``.

    Returns (id, url, record_type, refers_to, payload_bytes, payload_digest,
    payload), ids as text. A revisit has its response's digest, and neither size
    nor payload. ``with_payload=False`` leaves the last column null. A payload
    that does not match its digest stops the job.
    """
    def read(batches):
        for batch in batches:
            for path, start, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    data, rows, at = file.read_at(sum(sizes), start), [], 0
                for size in sizes:
                    headers, payload = parse_record(data[at:at + size])
                    at += size
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    full = headers["WARC-Type"] == "response"
                    if full and payload_digest(payload) != digest:
                        raise ValueError(f"damaged record {headers['WARC-Record-ID']} in {path}")
                    rows.append((_record_key(headers["WARC-Record-ID"]), headers["WARC-Target-URI"],
                                 headers["WARC-Type"], _record_key(headers.get("WARC-Refers-To")),
                                 len(payload) if full else None, digest, payload if full and with_payload else None))
                text, long = pa.string(), pa.int64()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*rows), (text, text, text, text, long, text, pa.binary()))],
                    names=["id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    ranges = _record_ranges(archives)
    spread = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(spread, "path", "start").mapInArrow(
        read, "id string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, "
              "payload binary")


def archive_round_trip(spark: SparkSession, pages: DataFrame, id_col: str = "page_id", **columns) -> DataFrame:
    """Archive every page and read the archives back.

    Returns (id, payload_bytes, payload_digest, record_type, refers_to), where a
    revisit has its response's size. Repeated rows of one page are each a
    response, or each a revisit. An empty table gives no rows.
    """
    archives = write_archives(spark, pages, f"{run_folder(spark, 'web-archives')}/archives", id_col, **columns)
    records = stored(spark, read_archives(archives, with_payload=False).drop("payload", "url"), "archive-records")
    whole = (records.where("record_type = 'response'").groupBy(F.col("id").alias("response"))
             .agg(F.first("payload_bytes").alias("whole_bytes")))
    kind = pages.schema[id_col].dataType
    return (records.join(whole, records["refers_to"] == whole["response"], "left")
            .select(F.col("id").cast(kind).alias(id_col), F.coalesce("payload_bytes", "whole_bytes").alias("payload_bytes"),
                    "payload_digest", "record_type", F.col("refers_to").cast(kind).alias("refers_to")))
