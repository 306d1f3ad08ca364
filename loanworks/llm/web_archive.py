"""Web archives in ZIP packages: pages are stored as WARC records, and read by place without unpacking.

A package holds ``archive/*.warc.gz`` members, in which every record is compressed
on its own, and for each an index of where its records are. Members are stored
in the ZIP as they are, so a record's place in the member is also a place in the
package. The reader finds the members in the package's directory at the end of
the file, and then reads ranges: a large package is read by many tasks.
"""

from __future__ import annotations

import base64
import hashlib
import io
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote, urlparse

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanworks.session import work_dir

PACKAGE_BYTES = 1 << 30  # a package is closed when its archive has grown to this size
RANGE_BYTES = 128 << 20  # records that one task reads
COMPRESSION = 3
HOT_SHARE = 2_000  # payloads that more than one page in so many has; there can be no more of them than this
NO_DATE = "1970-01-01T00:00:00Z"
END_RECORD, LOCATOR, END_RECORD_64, ENTRY = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06", b"PK\x01\x02"
FULL_16, FULL_32 = 0xFFFF, 0xFFFFFFFF  # a value that did not fit and is in a ZIP64 field
RANGES = "path string, start long, lengths array<long>"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


class Member(NamedTuple):
    """A file in a package: where its bytes are, and whether they are stored as they are."""

    name: str
    start: int
    size: int
    stored: bool


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path there."""
    return FileSystem.from_uri(unquote(urlparse(uri).path) if uri.startswith("file:") else uri)


# Writing ---------------------------------------------------------------------

def _record(page_id: int | None, url: str | None, payload: bytes | None, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record. A revisit keeps the answer's header, which tells the payload's size."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"" if refers_to is None else b"")
    header = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    header += [f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>"]
    if url is not None:
        header += [f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}"]
    if refers_to is not None:
        header += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    header += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    pack = zlib.compressobj(COMPRESSION, wbits=31)
    return pack.compress("\r\n".join(header).encode() + block + b"\r\n\r\n") + pack.flush()


def _written(folder: str, package_bytes: int, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Packages of one task. A repeated attempt writes files of its own; only those reported are read."""
        files, root = _file_system(folder)
        files.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in batch.to_pylist())
        row, k = next(rows, None), 0
        while row is not None:
            name = f"pages-{TaskContext.get().taskAttemptId()}-{k}.zip"
            index, at = [], 0
            with files.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open("archive/data.warc.gz", "w", force_zip64=True) as archive:
                    while row is not None and at < package_bytes:
                        digest = base64.b32encode(row["digest"]).decode()
                        record = _record(row["page_id"], row["url"], row["payload"], row["size"], digest, row["refers_to"], date)
                        archive.write(record)
                        index.append(json.dumps({"digest": digest, "filename": "data.warc.gz", "offset": at, "length": len(record)}))
                        at += len(record)
                        row = next(rows, None)
                package.writestr("indexes/index.jsonl", "\n".join(index))
            k += 1
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "n_records": [len(index)]})

    return run


def write_archives(
    spark: SparkSession, pages: DataFrame, folder: str, min_bytes: int = 0, package_bytes: int = PACKAGE_BYTES, date: str = NO_DATE
) -> DataFrame:
    """Write every page as a record of a web archive, and return the packages: ``path`` and ``n_records``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Of pages with
    the same payload of at least ``min_bytes``, that with the largest ``page_id`` becomes a
    response, and the others revisits that refer to it and hold no payload. ``folder`` must be
    one that all executors reach, and of a kind that Arrow can write. ``date`` is the records' date.

    A null ``html`` is an empty payload. A null ``url`` is left out of the record, and
    a page without an id is always a response. Repeated rows are records of their
    own. No pages give no packages.
    """
    base = work_dir(spark, "web-archive")
    payload = F.coalesce(F.col("html").cast("string").cast("binary"), F.lit(b""))
    given = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    given = given.withColumns({"digest": F.unhex(F.sha1("payload")), "size": F.length("payload").cast("long")})
    same = given.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("last_id"), F.count("*").alias("n"))
    same.where("n > 1 and last_id is not null").write.parquet(f"{base}/same")
    same = spark.read.schema("digest binary, last_id long, n long").parquet(f"{base}/same")

    # Payloads that very many pages have are few; the others are joined as Spark sees fit for their number.
    hot = F.col("n") > pages.count() / HOT_SHARE
    few = F.broadcast(same.where(hot).select("digest", F.col("last_id").alias("hot_id")))
    rest = same.where(~hot).select(F.col("digest").alias("key"), "last_id")
    # Longer than a digest, so it joins with nothing; and not the same for all pages, so they stay spread.
    spread = F.concat("digest", F.col("page_id").cast("string").cast("binary"))
    key = F.when(F.col("hot_id").isNull(), F.col("digest")).otherwise(spread)
    found = given.join(few, "digest", "left").withColumn("own_key", key).join(rest, F.col("own_key") == F.col("key"), "left")
    last = F.coalesce("hot_id", "last_id")
    found = found.withColumn("refers_to", F.when(F.col("page_id") < last, last))
    rows = found.select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"), "size", "digest", "refers_to")
    rows.mapInArrow(_written(folder, package_bytes, date), "path string, n_records long").write.parquet(f"{base}/packages")
    return spark.read.schema("path string, n_records long").parquet(f"{base}/packages")


# Reading ---------------------------------------------------------------------

def package_members(file) -> list[Member]:
    """The files in a ZIP package, from the directory at its end; ``file`` can be read at any place."""
    def read(start: int, size: int) -> bytes:
        file.seek(start)
        return file.read(size)

    length = file.seek(0, io.SEEK_END)
    start = max(0, length - 22 - FULL_16)
    tail = read(start, length - start)
    at = tail.rfind(END_RECORD)
    while at >= 0 and at + 22 + int.from_bytes(tail[at + 20 : at + 22], "little") != len(tail):
        at = tail.rfind(END_RECORD, 0, at)  # those bytes were part of the comment
    if at < 0:
        raise ValueError("not a ZIP package: no directory at its end")
    size, offset = struct.unpack("<II", tail[at + 12 : at + 20])
    pointer = read(start + at - 20, 20) if start + at >= 20 else b""
    if pointer.startswith(LOCATOR):
        record = read(int.from_bytes(pointer[8:16], "little"), 56)
        if not record.startswith(END_RECORD_64):
            raise ValueError("damaged ZIP package: its ZIP64 directory record is missing")
        size, offset = struct.unpack("<QQ", record[40:56])

    directory, found, at = read(offset, size), [], 0
    while directory[at : at + 4] == ENTRY:
        flags, method = struct.unpack("<HH", directory[at + 8 : at + 12])
        packed, full, name_size, extra_size, comment_size = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        local = int.from_bytes(directory[at + 42 : at + 46], "little")
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, width = struct.unpack("<HH", extra[:4])
            if kind == 1:
                large = iter(struct.unpack(f"<{width // 8}Q", extra[4 : 4 + width // 8 * 8]))
                full = next(large) if full == FULL_32 else full
                packed = next(large) if packed == FULL_32 else packed
                local = next(large) if local == FULL_32 else local
            extra = extra[4 + width :]
        found.append((name, local, packed, method == 0))
        at += 46 + name_size + extra_size + comment_size

    members = []
    for name, local, packed, stored in found:
        name_size, extra_size = struct.unpack("<HH", read(local + 26, 4))
        members.append(Member(name, local + 30 + name_size + extra_size, packed, stored))
    return members


def _ranges(range_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of neighbouring records, from the packages' indexes."""
        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, local = _file_system(path)
                with files.open_input_file(local) as file:
                    members = {m.name: m for m in package_members(file)}
                    places = []
                    for name, member in members.items():
                        if not name.startswith("indexes/"):
                            continue
                        file.seek(member.start)
                        for line in file.read(member.size).splitlines() if member.stored else ():
                            entry = json.loads(line)
                            archive = members[f"archive/{entry['filename']}"]
                            if not archive.stored:
                                raise ValueError(f"{archive.name} in {path} is compressed as a whole, so its records cannot be read by place")
                            places.append((archive.start + int(entry["offset"]), int(entry["length"])))
                start, lengths, size = 0, [], 0
                for at, length in sorted(places):
                    if lengths and (at != start + size or size >= range_bytes):
                        yield _range(path, start, lengths)
                        lengths, size = [], 0
                    start = start if lengths else at
                    lengths.append(length)
                    size += length
                if lengths:
                    yield _range(path, start, lengths)

    return run


def _range(path: str, start: int, lengths: list[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([path]), pa.array([start]), pa.array([lengths], pa.list_(pa.int64()))], ["path", "start", "lengths"])


def parse_record(data: bytes, payloads: bool = True) -> tuple:
    """The values of RECORDS in one compressed record. Fails if the payload is not what its digest says."""
    data = zlib.decompress(data, wbits=31)
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    url = fields.get("WARC-Target-URI")
    if fields["WARC-Type"] == "revisit":
        size, payload = int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)[1]), None
    else:
        size = len(payload)
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is damaged")
    return page("WARC-Record-ID"), url, fields["WARC-Type"], size, digest, page("WARC-Refers-To"), payload if payloads else None


def _parsed(payloads: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        names = [c.split()[0] for c in RECORDS.split(", ")]
        batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        for batch in batches:
            for item in batch.to_pylist():
                files, local = _file_system(item["path"])
                rows, size = [], 0
                with files.open_input_file(local) as file:
                    file.seek(item["start"])
                    for length in item["lengths"]:
                        rows.append(parse_record(file.read(length), payloads))
                        size += rows[-1][3] if payloads else 100
                        if size > 16 << 20:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    return run


def read_archives(spark: SparkSession, packages: DataFrame, payloads: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the records of web archive packages.

    ``packages`` has the ``path`` of each. Returns ``page_id``, ``url``, ``record_type`` (response
    or revisit), ``payload_bytes``, ``payload_digest`` (SHA-1 in base32), ``refers_to`` (for revisits,
    the page whose record has the payload) and ``payload``, which is null for revisits, and for all
    records without ``payloads``. Sizes and digests of responses are taken from
    the payload itself. URLs have characters outside ASCII percent-encoded. Null paths are ignored; no packages give no records.
    """
    base = work_dir(spark, "archive-ranges")
    packages.where("path is not null").select("path").mapInArrow(_ranges(range_bytes), RANGES).write.parquet(base)
    ranges = spark.read.schema(RANGES).parquet(base)
    # The rows are small, but each stands for many records: one task for each, whatever their size in the shuffle.
    return ranges.repartition(max(1, ranges.count()), "path", "start").mapInArrow(_parsed(payloads), RECORDS)
