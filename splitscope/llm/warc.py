"""Web archives (WARC): a distributed writer and a splittable reader.

Every record is a gzip member of its own, as the format asks.  The reader cuts
archives into byte ranges; a task scans its range for the gzip magic number,
accepts a candidate only if it decodes to a WARC header, and owns exactly the
records that start inside its range, reading past the end to finish the last.

Tasks write under names of their own, and only the files that finished tasks
report are read, so a lost executor or a repeated task never doubles a record.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from splitscope.llm.shared import stored

GZIP_MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 16 << 20
READ_BYTES = 1 << 20
RECORD_URN = "urn:page:"
ARCHIVE_DATE = "1970-01-01T00:00:00Z"
"""Pages carry no fetch time; a fixed one keeps archives reproducible."""


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the response holding it.

    A revisit keeps the HTTP header, whose Content-Length tells the payload's size.
    """
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    header = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
              f"WARC-Record-ID: <{RECORD_URN}{page_id}>", f"WARC-Date: {ARCHIVE_DATE}",
              f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
              f"Content-Length: {len(block)}"]
    if url is not None:
        header.append(f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~')}")
    if refers_to is not None:
        header += [f"WARC-Refers-To: <{RECORD_URN}{refers_to}>",
                   "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    member = zlib.compressobj(level=4, wbits=31)
    return member.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + member.flush()


def decode_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and the payload of a decompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    fields["payload-length"] = next(x[16:] for x in http.decode().split("\r\n") if x.startswith("Content-Length: "))
    return fields, payload


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: of pages with equal html the smallest ``page_id``, for all others of them; else NULL.

    Digests are grouped, not pages, and only repeated pages are joined back, by
    their own id: a payload shared by a third of all pages makes no large task.
    """
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("digest"))
    digests = pages.select("page_id", "digest")
    first = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(first, "digest").where("page_id > refers_to")
    return pages.join(revisits.drop("n").distinct(), ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record for each page; returns the finished files as ``file`` and ``size``.

    A NULL html is an empty payload, a NULL url is left out.  Each page needs an id.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        path, size = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        files.create_dir(root, recursive=True)
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(batch.page_id, batch.url, batch.html, batch.refers_to):
                    payload = html.encode() if isinstance(html, str) else b""
                    size += out.write(encode_record(int(page_id), url if isinstance(url, str) else None, payload,
                                                    payload_digest(payload), None if pd.isna(refers_to) else int(refers_to)))
        yield pd.DataFrame({"file": [path], "size": [size]})

    written = mark_revisits(pages.where("page_id IS NOT NULL")).mapInPandas(write, "file string, size long")
    return stored(written, "archive-files").where("size > 0")


class Window:
    """A file's bytes from a position on, read as needed and dropped once passed."""

    def __init__(self, source, position: int):
        self.source, self.start, self.data = source, position, b""
        source.seek(position)

    def more(self) -> bool:
        read = self.source.read(READ_BYTES)
        self.data += read
        return bool(read)

    def drop_before(self, position: int) -> None:
        self.data, self.start = self.data[position - self.start :], position


def _member(window: Window, at: int) -> tuple[bytes, int] | None:
    """The record whose gzip member starts at ``at``, and where the member ends; None if none starts there.

    Once a WARC header is decoded the record is real, and damage further on is an error.
    """
    decoder, parts, checked, done = zlib.decompressobj(wbits=31), [], False, at - window.start
    head = b""
    while not decoder.eof:
        try:
            if done == len(window.data) and not window.more():
                raise zlib.error("the archive ends inside a record")
            parts.append(decoder.decompress(window.data[done:]))
        except zlib.error:
            if checked:
                raise
            return None
        done = len(window.data)
        if not checked:
            head += parts[-1][:5]
            checked = len(head) >= 5
            if checked and not head.startswith(b"WARC/"):
                return None
    return b"".join(parts), window.start + done - len(decoder.unused_data)


def read_range(source, begin: int, end: int) -> Iterator[bytes]:
    """Records whose gzip members start in ``[begin, end)`` of an open file."""
    window, at = Window(source, begin), begin
    while at < end:
        found = window.data.find(GZIP_MAGIC, at - window.start)
        if found < 0:
            at = max(at, window.start + len(window.data) - len(GZIP_MAGIC) + 1)
            window.drop_before(at)
            if not window.more():
                return
            continue
        at = window.start + found
        if at >= end:
            return
        member = _member(window, at)
        if member is None:
            at += 1
        else:
            yield member[0]
            at = member[1]
        window.drop_before(at)


def read_archives(archives: DataFrame, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read the ``file``s of a folder, by ranges of ``range_bytes``: one row per record.

    Payload bytes and digest are those of the full payload, for revisits as their
    headers give them; a response whose payload doesn't match its digest fails the job.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = pyarrow.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file, begin, end in zip(batch.file, batch.begin, batch.end):
                rows = []
                with files.open_input_file(file) as source:
                    for record in read_range(source, int(begin), int(end)):
                        fields, payload = decode_record(record)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        kind = fields["WARC-Type"]
                        if kind == "response" and payload_digest(payload) != digest:
                            raise ValueError(f"damaged payload: {fields['WARC-Record-ID']} in {file}")
                        page, refers_to = (
                            int(fields[f][len(RECORD_URN) + 1 : -1]) if f in fields else None
                            for f in ("WARC-Record-ID", "WARC-Refers-To"))
                        rows.append((page, int(fields["payload-length"]), digest, kind, refers_to,
                                     fields.get("WARC-Target-URI"), payload.decode() if kind == "response" else None))
                if rows:
                    yield pd.DataFrame(rows, columns=RECORD_COLUMNS).astype({"refers_to": "Int64"})

    ranges = archives.select("file", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))).alias("begin"))
    ranges = ranges.withColumn("end", F.col("begin") + range_bytes)
    tasks = archives.sparkSession.sparkContext.defaultParallelism
    return ranges.repartition(max(tasks, ranges.count())).mapInPandas(read, RECORD_SCHEMA)


RECORD_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
                 "url string, html string")
RECORD_COLUMNS = [column.split()[0] for column in RECORD_SCHEMA.split(", ")]
