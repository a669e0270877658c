"""Writes web pages to WARC archives and reads archives back, damaged or not.

Every record is a gzip member of its own. The reader checks each record (the
member's CRC, the version line, the stated length, the payload's digest).
When a check fails it searches on for the next member, or version line in an
uncompressed archive, that passes, and logs the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.storage import create, random_access, staged

VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
PAGE_URN = "urn:page:"
CHUNK = 1 << 20
PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                date: str) -> bytes:
    """A response record, or with ``refers_to`` a revisit that leaves the payload out."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe=PRINTABLE),
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<{PAGE_URN}{refers_to}>",
        "WARC-Profile": None if refers_to is None else
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v is not None)
    return VERSION + lines.encode() + b"\r\n" + block + END


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); return the archives.

    Among equal payloads of at least ``min_revisit_bytes`` the page with the
    largest id holds the payload and the others revisit it. A null html is an
    empty payload and a null url is left out. Rows that repeat that largest
    id, and pages without any id to refer to, all hold their payload. The
    result lists path and n_records of each archive; an empty table gives none.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"),
                        F.sha1(payload).alias("digest"))
    # Stored before the pages join it, so that Spark can split those of a very common payload.
    holders = staged(rows.where(F.octet_length("payload") >= min_revisit_bytes)
                     .groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
                     .where("n > 1").drop("n"), f"{folder}/holders")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        batch = next(batches, None)
        if batch is None:
            return
        path = f"{folder}/data/{TaskContext.get().partitionId():06}-{uuid.uuid4().hex}.warc.gz"
        n = 0
        with create(path) as out:
            while batch is not None:
                batch = batch.astype(object).where(batch.notna(), None)
                for page_id, url, body, holder in batch.itertuples(index=False):
                    revisits = None if holder == page_id else holder
                    out.write(gzip.compress(make_record(page_id, url, bytes(body), revisits, date),
                                            compresslevel=6, mtime=0))
                n += len(batch)
                batch = next(batches, None)
        yield pd.DataFrame({"path": [path], "n_records": n})

    ids = [F.col(c).cast("string").alias(c) for c in ("page_id", "holder")]  # exact with nulls
    joined = rows.join(holders, "digest", "left").select(ids[0], "url", "payload", ids[1])
    return staged(joined.mapInPandas(write, "path string, n_records long"), f"{folder}/archives")


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """What follows the HTTP header."""
        return self.block.partition(END)[2]


class Span(NamedTuple):
    """Bytes ``start`` to ``end`` of an archive: a record, or a gap and why."""

    start: int
    end: int
    record: Record | None
    reason: str | None


def parse_record(data: bytes) -> Record:
    """Check and take apart one whole record; ValueError says what is wrong."""
    head, found, rest = data.partition(END)
    lines = head.decode("utf-8", "replace").split("\r\n")
    if not re.fullmatch(r"WARC/\d+\.\d+", lines[0]) or not found:
        raise ValueError("no version line")
    if re.search(r"[\x00-\x08\x0b-\x1f]", "".join(lines)):
        raise ValueError("damaged header")
    headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    length = headers.get("content-length", "")
    if not length.isdecimal() or rest[int(length):] != END:
        raise ValueError("wrong length")
    record = Record(headers, rest[:int(length)])
    algorithm, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers.get("warc-type") == "response" and algorithm == "sha1" and digest != _digest(record.payload):
        raise ValueError("wrong payload digest")
    return record


def _member(file, start: int) -> tuple[bytes, int]:
    """Unzip the gzip member at ``start``; return its data and where it ends."""
    unzip, parts, at = zlib.decompressobj(31), [], start
    file.seek(start)
    while not unzip.eof:
        chunk = file.read(CHUNK if parts else CHUNK >> 4)
        if not chunk:
            raise ValueError("cut short")
        at += len(chunk)
        try:
            parts.append(unzip.decompress(chunk))
        except zlib.error:
            raise ValueError("damaged gzip member") from None
        if not b"".join(parts[:1]).startswith(b"WARC/"[:len(parts[0])]):
            raise ValueError("no version line")
    return b"".join(parts), at - len(unzip.unused_data)


def _plain(file, start: int) -> tuple[bytes, int]:
    """The uncompressed record at ``start`` by its stated length, and where it ends."""
    body = _find(file, END, start) - start + len(END)
    file.seek(start)
    head = file.read(body)
    length = re.search(rb"\r\ncontent-length:\s*(\d+)\s*\r\n", head, re.IGNORECASE)
    if not head.startswith(b"WARC/") or not length:
        raise ValueError("no version line")
    end = start + body + int(length[1]) + len(END)
    if end > file.size():
        raise ValueError("cut short")
    file.seek(start)
    return file.read(end - start), end


def _find(file, mark: bytes, start: int) -> int:
    """Where ``mark`` next occurs from ``start`` on; the file's end if nowhere."""
    while start < file.size():
        file.seek(start)
        chunk = file.read(CHUNK + len(mark) - 1)
        if (at := chunk.find(mark)) >= 0:
            return start + at
        start += CHUNK
    return file.size()


def salvage(file) -> Iterator[Span]:
    """Every sound record of an archive, and the gaps between them, in order."""
    file.seek(0)
    zipped = _find(file, b"\x1f\x8b\x08", 0) < _find(file, b"WARC/", 0)
    mark, read = (b"\x1f\x8b\x08", _member) if zipped else (b"WARC/", _plain)
    at, lost, reason = 0, None, None
    while at < file.size():
        try:
            data, end = read(file, at)
            record = parse_record(data)
        except ValueError as error:
            if lost is None:
                lost, reason = at, str(error)
            at = _find(file, mark, at + 1)
            continue
        if lost is not None:
            yield Span(lost, at, None, reason)
            lost = None
        yield Span(at, end, record, None)
        at = end
    if lost is not None:
        yield Span(lost, at, None, reason)


def read_archives(archives: DataFrame) -> DataFrame:
    """Records and gaps of the archives named in column ``path``.

    A record has record_id, record_type, refers_to, target_uri and the
    payload's bytes and digest; for a revisit these describe the payload it
    leaves out. A gap has gap_reason and nulls there. Both have start and end.
    """
    columns = ("path string, start long, end long, record_id string, record_type string, "
               "refers_to string, target_uri string, payload_bytes long, payload_digest string, "
               "gap_reason string")

    def describe(path: str, span: Span) -> tuple:
        if span.record is None:
            return (path, span.start, span.end, *[None] * 6, span.reason)
        headers, http = span.record.headers, span.record.block.partition(END)[0]
        kind = headers.get("warc-type")
        if kind == "revisit":
            stated = re.search(rb"\r\ncontent-length:\s*(\d+)", http, re.IGNORECASE)
            n_bytes = int(stated[1]) if stated else None
            digest = headers.get("warc-payload-digest", "").partition(":")[2]
        else:
            n_bytes, digest = len(span.record.payload), _digest(span.record.payload)
        ids = (headers[h].strip("<>") if h in headers else None
               for h in ("warc-record-id", "warc-refers-to"))
        record_id, refers_to = ids
        return (path, span.start, span.end, record_id, kind, refers_to,
                headers.get("warc-target-uri"), n_bytes, digest, None)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in columns.split(", ")]
        for path in (p for batch in batches for p in batch["path"]):
            rows = []
            with random_access(path) as file:
                for span in salvage(file):
                    rows.append(describe(path, span))
                    if len(rows) == 5000:
                        yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})
                        rows = []
            yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    return archives.repartition(max(1, archives.count()), "path").mapInPandas(read, columns)


def page_of(urn: str):
    """Column: the page id in the record URN of column ``urn``; null if it has none."""
    return F.col(urn).substr(len(PAGE_URN) + 1, 20).try_cast("long")
