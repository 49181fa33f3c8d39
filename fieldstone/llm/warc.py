"""Web archives packaged as ZIP files: writing them from a table, and reading records in place.

A package holds one WARC file, each record compressed on its own, and an index with the place of
every record. Both are stored members, so their bytes lie in the package as they are: the reader
takes their places from the ZIP directory and cuts each record out by its range.

The line feed that ends each written file is declared as the ZIP comment.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import fieldstone
from fieldstone.llm.shared import map_batches, read_files, write_files
from fieldstone.session import checkpoint_dir, ship_package
from fieldstone.sources.tables import read_table

PACKAGE_BYTES = 8 << 20
ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
#: Stands for a missing URL, which a response must have.
NO_URL = "urn:page:without-url"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def zip_package(members: dict[str, bytes], comment: bytes = b"", zip64: bool = False) -> bytes:
    """A ZIP file of stored members. ``zip64`` writes places and sizes in their 64-bit form, as large files need."""
    out, directory = bytearray(), bytearray()
    for name, data in members.items():
        raw, at, crc = name.encode(), len(out), zlib.crc32(data)
        wide = zip64 or len(data) >= 0xFFFFFFFF or at >= 0xFFFFFFFF
        sizes = (0xFFFFFFFF,) * 2 if wide else (len(data),) * 2
        both = struct.pack("<HHQQ", 1, 16, len(data), len(data)) if wide else b""
        out += struct.pack("<IHHHHHIIIHH", 0x04034B50, 45, 0x800, 0, 0, 0x21, crc, *sizes, len(raw), len(both)) + raw + both + data
        extra = struct.pack("<HHQQQ", 1, 24, len(data), len(data), at) if wide else b""
        directory += struct.pack("<IHHHHHHIIIHHHHHII", 0x02014B50, 45, 45, 0x800, 0, 0, 0x21, crc, *sizes, len(raw), len(extra), 0, 0, 0, 0,
                                 0xFFFFFFFF if wide else at) + raw + extra
    begin, count = len(out), len(members)
    out += directory
    if zip64 or begin >= 0xFFFFFFFF:
        end = len(out)
        out += struct.pack("<IQHHIIQQQQ", 0x06064B50, 44, 45, 45, 0, 0, count, count, len(directory), begin)
        out += struct.pack("<IIQI", 0x07064B50, 0, end, 1)
        begin, count = 0xFFFFFFFF, 0xFFFF
    out += struct.pack("<IHHHHIIH", 0x06054B50, 0, 0, count, count, min(len(directory), 0xFFFFFFFF), begin, len(comment))
    return bytes(out + comment)


def zip_members(package: memoryview) -> dict[str, tuple[int, int]]:
    """Where the bytes of each stored member lie, ``name: (begin, end)``, by the ZIP or ZIP64 directory."""
    tail = bytes(package[-(22 + 0xFFFF):])
    at = tail.rfind(b"PK\5\6")
    while at >= 0 and at + 22 + struct.unpack_from("<H", tail, at + 20)[0] != len(tail):
        at = tail.rfind(b"PK\5\6", 0, at)
    if at < 0:
        raise ValueError("no ZIP directory")
    count, _, begin = struct.unpack_from("<HII", tail, at + 10)
    if begin == 0xFFFFFFFF or count == 0xFFFF:
        place = struct.unpack_from("<Q", tail, at - 12)[0]
        count, _, begin = struct.unpack_from("<QQQ", package, place + 32)
    found = {}
    for _ in range(count):
        method, = struct.unpack_from("<H", package, begin + 10)
        packed, size, name_len, extra_len, comment_len = struct.unpack_from("<IIHHH", package, begin + 20)
        start, = struct.unpack_from("<I", package, begin + 42)
        name = bytes(package[begin + 46:begin + 46 + name_len]).decode()
        field, stop = begin + 46 + name_len, begin + 46 + name_len + extra_len
        while field < stop:
            kind, length = struct.unpack_from("<HH", package, field)
            if kind == 1:  # holds those of the three that don't fit, in this order
                wide = iter(struct.unpack_from(f"<{length // 8}Q", package, field + 4))
                size, packed, start = (next(wide) if x == 0xFFFFFFFF else x for x in (size, packed, start))
            field += 4 + length
        if method == 0:
            head = start + 30 + sum(struct.unpack_from("<HH", package, start + 26))
            found[name] = (head, head + packed)
        begin = stop + comment_len
    return found


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    revisit = refers_to is not None
    block = HTTP_HEAD + (b"" if revisit else payload)
    fields = {"WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
              "WARC-Date": date, "WARC-Target-URI": NO_URL if url is None else json.dumps(url)[1:-1], "WARC-Payload-Digest": f"sha1:{digest}",
              "WARC-Refers-To": f"<urn:page:{refers_to}>" if revisit else None,
              "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
              "Payload-Length": len(payload), "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``page_id, url, html, refers_to, date`` as packages of about PACKAGE_BYTES each."""
    archive, index = bytearray(), []

    def package() -> pa.RecordBatch:
        data = zip_package({ARCHIVE: bytes(archive), INDEX: "".join(index).encode()}, b"\n")[:-1]
        archive.clear()
        index.clear()
        return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["package"])

    for batch in batches:
        for page_id, url, html, refers_to, date in zip(*batch.columns, strict=True):
            payload = (html.as_py() or "").encode()
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            record = gzip.compress(_record(page_id.as_py(), url.as_py(), payload, digest, refers_to.as_py(), date.as_py()), 3, mtime=0)
            index.append(json.dumps({"offset": len(archive), "length": len(record)}) + "\n")
            archive += record
            if len(archive) >= PACKAGE_BYTES:
                yield package()
    if index:
        yield package()


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write ``pages (page_id, url, html)`` to packages in the new folder ``path``.

    Of records with equal payloads, that with the largest page id holds it and the others revisit it;
    payloads below ``min_revisit_bytes`` are always held. Null html is an empty payload. Repeated rows
    of the largest id all hold it; rows without an id revisit it too, but are never revisited. Records are
    dated when they are written. An empty table gives no packages.
    """
    ship_package(pages.sparkSession, fieldstone)
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    keyed = pages.withColumn("digest", F.sha1(F.encode("html", "UTF-8")))
    holders = keyed.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(F.max("page_id").alias("holder"))
    linked = keyed.join(holders, "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    packed = linked.select("page_id", "url", "html", refers_to.alias("refers_to"), date.alias("date")).mapInArrow(_packages, "package binary")
    write_files(packed, path)


def _read_record(raw: bytes) -> tuple:
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = block[len(HTTP_HEAD):int(fields["Content-Length"])]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    held = fields["WARC-Type"] == "response"
    if held and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload does not match its digest")
    number = lambda name: int(x) if (x := fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")) else None
    url = fields["WARC-Target-URI"]
    return (number("WARC-Record-ID"), None if url == NO_URL else json.loads(f'"{url}"'), payload if held else None,
            int(fields["Payload-Length"]), digest, fields["WARC-Type"], number("WARC-Refers-To"))


def _read_packages(with_payload: bool):
    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for package in batch.column(0):
            package = memoryview(package.as_buffer())
            places = zip_members(package)
            begin, (index_begin, index_end) = places[ARCHIVE][0], places[INDEX]
            rows = []
            for line in bytes(package[index_begin:index_end]).splitlines():
                at = json.loads(line)
                row = _read_record(gzip.decompress(package[begin + at["offset"]:begin + at["offset"] + at["length"]]))
                rows.append(row if with_payload else (*row[:2], None, *row[3:]))
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             [c.split()[0] for c in RECORDS.split(", ")])

    return convert


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all packages in the folder ``path``; revisits have no payload of their own."""
    return map_batches(read_files(spark, path), _read_packages(with_payload), RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write ``pages`` to web archives and list their records as read back."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return read_archives(spark, path, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
