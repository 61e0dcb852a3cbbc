"""Web archives packed in ZIP files: writing them, and reading records back by byte range.

Each ZIP file holds, uncompressed, a member of gzipped WARC records and an index of where each
record lies in it. A reader parses the ZIP directory (with its 64-bit parts), finds the members
and reads only the ranges it wants; nothing is unpacked. Files are opened through Arrow's file
systems, so a folder may be local, on HDFS or in an object store.

Pages with a null or empty payload are records of an empty one. Pages without an id or URL and
repeated pages have a record each. An empty table gives no archives, and these no records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORDS = "archive/data.warc.gz"
INDEX = "indexes/records.idx"
RANGE_BYTES = 4 << 20      # a read task takes about so much of an archive at a time
TASK_BYTES = 64 << 20      # and about so much in all, once every core has something to read
ARCHIVE_BYTES = 1 << 30    # a new archive begins beyond so many bytes
_PAGE = "urn:x-page:"
_HEADERS = {"WARC-Type": "record_type", "WARC-Target-URI": "url", "WARC-Payload-Digest": "payload_digest"}


def arrow_uri(folder: str) -> str:
    """The folder as Arrow's file systems know it; Spark has names of its own for some stores."""
    if folder.startswith("dbfs:"):
        return "/dbfs/" + folder.removeprefix("dbfs:").lstrip("/")
    return re.sub("^s3[an]://", "s3://", folder)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A gzipped response record, or a revisit record without payload if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<{_PAGE}{'' if page is None else page}>"), ("WARC-Date", date)]
    if url is not None:
        head.append(("WARC-Target-URI", quote(url, safe="".join(map(chr, range(33, 127))))))
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<{_PAGE}{refers_to}>"),
                 ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    block = http + (payload if refers_to is None else b"")
    head += [("WARC-Payload-Digest", "sha1:" + payload_digest(payload)),
             ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    return gzip.compress(text.encode() + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def _with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages (id, url, payload) with refers_to: the largest id with the same payload, or null."""
    # Only ids and digests meet by digest; payloads stay where they are or are spread by id.
    digests = pages.select("id", F.octet_length("payload").alias("size"), F.sha1("payload").alias("digest")).where(F.col("size") >= least_bytes)
    shared = digests.groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = digests.join(shared, "digest").where("id <> original").select("id", "digest", F.col("original").alias("refers_to")).distinct()
    return (pages.withColumn("digest", F.sha1("payload")).join(revisits, ["id", "digest"], "left")
            .select("id", "url", "payload", "refers_to"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", least_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write each page as a record into archives under ``folder``; gives their path, n_records and bytes.

    Of pages with equal payloads of ``least_bytes`` or more, that with the largest id is a
    response and the others revisit it. A null payload is empty. The archives of failed or
    repeated task attempts have names of their own and are not in the result, so materialise it
    once and read only what it lists.
    """
    pages = _with_originals(pages.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col).cast("string"), F.lit("")).alias("payload")), least_bytes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        row = next(rows, None)
        system, root = FileSystem.from_uri(arrow_uri(folder))
        system.create_dir(root, recursive=True)
        while row is not None:
            name = f"{root}/{uuid.uuid4().hex}.zip"
            places, at = [], 0
            with system.open_output_stream(name) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(RECORDS, "w", force_zip64=True) as member:
                    while row is not None and at < ARCHIVE_BYTES:
                        page, url, payload, refers_to = row
                        record = _record(page, url, payload.encode(), refers_to, date)
                        member.write(record)
                        places.append(struct.pack("<QQ", at, len(record)))
                        at += len(record)
                        row = next(rows, None)
                archive.writestr(INDEX, b"".join(places))
            yield pa.RecordBatch.from_pydict({"path": [name], "n_records": [len(places)], "bytes": [at]})

    return pages.mapInArrow(run, "path string, n_records bigint, bytes bigint")


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of each uncompressed member, from the ZIP directory at the file's end."""
    def read(at: int, length: int) -> bytes:
        file.seek(at)
        return file.read(length)

    tail_at = max(0, size - 65_557)  # the end record and the longest comment after it
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end-of-directory record")
    count, length, at = struct.unpack_from("<HII", tail, end + 10)
    if count == 0xFFFF or 0xFFFFFFFF in (length, at):
        locator = read(tail_at + end - 20, 20)
        if locator[:4] != b"PK\x06\x07":
            raise ValueError("ZIP64 locator missing")
        length, at = struct.unpack_from("<QQ", read(struct.unpack_from("<Q", locator, 8)[0], 56), 40)
    directory, members, i = read(at, length), {}, 0
    while directory[i:i + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", directory, i + 10)
        packed, unpacked, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, i + 20)
        header, = struct.unpack_from("<I", directory, i + 42)
        name = directory[i + 46:i + 46 + name_size].decode()
        extra, k = directory[i + 46 + name_size:i + 46 + name_size + extra_size], 0
        while k + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, k)
            if kind == 1:  # 64-bit values, in this order, for those fields that are full
                wide = list(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                unpacked = wide.pop(0) if unpacked == 0xFFFFFFFF else unpacked
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                header = wide.pop(0) if header == 0xFFFFFFFF else header
            k += 4 + n
        if method == 0:
            sizes = struct.unpack("<HH", read(header + 26, 4))
            members[name] = header + 30 + sum(sizes), packed
        i += 46 + name_size + extra_size + comment_size
    return members


def _ranges(folder: str):
    """For archive paths, runs of neighbouring records of about RANGE_BYTES."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = FileSystem.from_uri(arrow_uri(folder))
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with system.open_input_file(path) as file:
                    members = stored_members(file, file.size())
                    start, length = members[INDEX]
                    file.seek(start)
                    places = list(struct.iter_unpack("<QQ", file.read(length)))
                rows, first = [], 0
                for i, (at, n) in enumerate(places):
                    if i == len(places) - 1 or at + n - places[first][0] >= RANGE_BYTES:
                        rows.append((path, members[RECORDS][0] + places[first][0], [p[1] for p in places[first:i + 1]]))
                        first = i + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.int64(), pa.list_(pa.int64())))],
                    ["path", "start", "lengths"])

    return run


def _parse(record: bytes) -> dict:
    head, _, block = gzip.decompress(record).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    row = {name: fields.get(header) for header, name in _HEADERS.items()}
    number = {k: fields.get(k, "").strip("<>").removeprefix(_PAGE) for k in ("WARC-Record-ID", "WARC-Refers-To")}
    row["page_id"], row["refers_to"] = (int(v) if v else None for v in number.values())
    row["payload_bytes"] = int(http.decode().rpartition("Content-Length: ")[2])
    row["payload_digest"] = row["payload_digest"].removeprefix("sha1:")
    row["payload"] = payload.decode() if row["record_type"] == "response" else None
    if row["payload"] is not None and payload_digest(payload) != row["payload_digest"]:
        raise ValueError(f"payload of page {row['page_id']} doesn't match its digest")
    return row


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """All records of the archives listed in ``archives`` (path, bytes), checked against their digests.

    Columns: page_id, url, record_type, refers_to, payload_bytes and payload_digest (both of the
    full payload, for revisits too) and payload (null for revisits).
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = FileSystem.from_uri(arrow_uri(folder))
        for batch in batches:
            for path, start, lengths in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with system.open_input_file(path) as file:
                    file.seek(start)
                    data = file.read(sum(lengths))
                rows, at = [], 0
                for n in lengths:
                    rows.append(_parse(data[at:at + n]))
                    at += n
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    ranges = archives.select("path").mapInArrow(_ranges(folder), "path string, start bigint, lengths array<bigint>")
    # Ranges are small rows, so their number of tasks follows from what they stand for.
    total = archives.agg(F.sum("bytes")).first()[0] or 0
    cores = archives.sparkSession.sparkContext.defaultParallelism
    tasks = max(-(-total // TASK_BYTES), min(-(-total // RANGE_BYTES), cores), 1)
    return ranges.repartition(tasks, "path", "start").mapInArrow(
        run, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload string")
