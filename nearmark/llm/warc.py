"""Writing web pages as WARC archives, and a reader that recovers what it can from damaged ones."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = b"\x1f\x8b\x08"
VERSION = re.compile(rb"WARC/1\.[01]\r\n")
NEXT = re.compile(rb"\x1f\x8b\x08|WARC/1\.[01]\r\n")
RECORDS = "file string, offset long, length long, problem string, fields map<string,string>, payload binary, payload_digest string"


def digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(page_id: object, url: str | None, payload: bytes, first: object, date: str) -> bytes:
    """One gzip member with a response, or with a revisit of the page ``first`` if that is another one."""
    repeat = first is not None and first != page_id
    block = HTTP if repeat else HTTP + payload
    fields = {
        "WARC-Type": "revisit" if repeat else "response",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Refers-To": f"<urn:page:{first}>" if repeat else None,
        "WARC-Profile": SAME_PAYLOAD if repeat else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Payload-Length": str(len(payload)),
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def write_archives(pages: DataFrame, path: str, key: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", file_bytes: int = 32 << 20) -> None:
    """Write one record for each row to gzip-compressed WARC files in the new folder ``path``.

    Of the pages with the same payload of at least ``least_bytes`` bytes, the one
    with the smallest key is written as a response; the others refer to it and
    leave the payload out.  A null page has an empty payload.  A file ends with the record
    that brings it to ``file_bytes``.  Rows that share a key are all written.
    """
    payload = F.coalesce(F.encode(html, "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), payload.alias("payload")).withColumn("same", F.sha1("payload"))
    firsts = rows.where(F.length("payload") >= least_bytes).groupBy("same").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = firsts.where("n > 1").select("same", "first")

    def archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def archive(members: list[bytes]) -> pa.RecordBatch:
            if members[-1][-1]:  # of a record of 16 MB or more; an empty member after it ends in a zero byte again
                members.append(gzip.compress(b"", mtime=0))
            members[-1] = members[-1][:-1]
            return pa.RecordBatch.from_arrays([pa.array([b"".join(members)], pa.binary())], ["archive"])

        members, size = [], 0
        for batch in batches:
            for row in zip(*batch.columns):
                members.append(_record(*(value.as_py() for value in row), date))
                size += len(members[-1])
                if size >= file_bytes:
                    yield archive(members)
                    members, size = [], 0
        if members:
            yield archive(members)

    # The text writer puts each archive's raw bytes into a file of its own, with the line separator in place of the last zero byte.
    written = rows.join(repeated, "same", "left").select("page_id", "url", "payload", "first").mapInArrow(archives, "archive binary")
    written.select(F.col("archive").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", 1).text(path)


def _plain(data: bytes, start: int) -> tuple[int, dict[str, str], bytes] | str:
    """The record at ``start``: (end, fields, payload), or what is wrong with it."""
    version = VERSION.match(data, start)
    if not version:
        return "no version line"
    head_end = data.find(b"\r\n\r\n", version.end() - 2)
    if head_end < 0:
        return "header without an end"
    if VERSION.search(data, version.end(), head_end):
        return "header runs into the next record"
    lines = data[version.end() : head_end].decode("utf-8", "replace").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, colon, value in (line.partition(":") for line in lines) if colon}
    if not fields.get("content-length", "").isascii() or not fields.get("content-length", "").isdigit():
        return "no content length"
    begin = head_end + 4
    end = begin + int(fields["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        return "content length doesn't fit"
    block = data[begin:end]
    if (said := fields.get("warc-block-digest", "")).startswith("sha1:") and said[5:] != digest(block):
        return "block digest differs"
    http = fields.get("content-type", "").startswith("application/http")
    return end + 4, fields, block.partition(b"\r\n\r\n")[2] if http else block


def _member(data: bytes, start: int, step: int = 1 << 14) -> tuple[bytes, int | None]:
    """The content of the gzip member at ``start`` and where it ends, None if the data ends first.

    The data goes in a little at a time, as what follows the member is copied.
    """
    inflate, parts, at, view = zlib.decompressobj(31), [], start, memoryview(data)
    while not inflate.eof and at < len(data):
        parts.append(inflate.decompress(view[at : at + step]))
        at = min(at + step, len(data))
    return b"".join(parts), at - len(inflate.unused_data) if inflate.eof else None


def salvage(data: bytes) -> Iterator[tuple[int, int, str | None, dict[str, str] | None, bytes | None]]:
    """(offset, length, problem, fields, payload) of each record, and of each gap, which has a problem and no payload.

    Records may be plain or in gzip members.  After a failed check the search
    goes on at the next member or version line, and a gap ends where the next
    record or sound member begins.  Records of one member share its offset and length.
    """
    at, gap, problem = 0, None, ""
    while at < len(data):
        found, end = [], None
        if data.startswith(GZIP, at):
            try:
                inner, past = _member(data, at)
                if past is not None:
                    end = past
                    found = [(at, end - at, said and f"in member: {said}", fields, payload) for _, _, said, fields, payload in salvage(inner)]
                else:
                    said = "member without an end"
            except zlib.error as error:
                said = f"bad member: {error}"
        elif isinstance(record := _plain(data, at), str):
            said = record
        else:
            end = record[0]
            found = [(at, end - at, None, *record[1:])]
        if end is None:
            if gap is None:
                gap, problem = at, said
            following = NEXT.search(data, at + 1)
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield gap, at - gap, problem, None, None
            gap = None
        yield from found
        at = end
    if gap is not None:
        yield gap, len(data) - gap, problem, None, None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and quarantined gaps of the archives under ``path``.

    A gap has a problem and neither fields nor payload.  Field names are in lower
    case.  Spark reads each archive as one row, so an archive can't exceed 2 GB.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary(), pa.string()]
        names = ["file", "offset", "length", "problem", "fields", "payload", "payload_digest"]
        for batch in batches:
            for file, content in zip(batch.column(0), batch.column(1)):
                rows = []
                for offset, length, problem, fields, payload in salvage(content.as_py()):
                    rows.append((file.as_py(), offset, length, problem, None if fields is None else list(fields.items()), payload, None if payload is None else digest(payload)))
                    if len(rows) == 1_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, RECORDS)
