"""Web archives (WARC 1.1): writing pages, and a reader that salvages damaged files.

Each record is a gzip member of its own.  The reader also takes uncompressed records.  When a
record fails a check (gzip checksum, headers, length or payload digest), it looks for the next
member or version line that starts a valid record, and logs the bytes in between as a gap.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.session import checkpoint_dir

LEAST_REVISIT = 1000  # bytes from which an equal payload is stored once
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_START = re.compile(rb"\x1f\x8b\x08|" + _VERSION.pattern)
_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
            "payload_digest string, payload binary, archive string, start long, end long, error string")


@dataclass
class Record:
    headers: dict[str, str]  # names in lower case
    http: dict[str, str]
    payload: bytes


def build(kind: str, page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record; a revisit leaves the payload out."""
    lines = ["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {len(payload)}", "", ""]
    block = "\r\n".join(lines).encode() + (payload if kind == "response" else b"")
    names = {"WARC-Type": kind, "WARC-Record-ID": f"<{_PAGE}{'' if page is None else page}>", "WARC-Date": date,
             "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if url:
        names["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if kind == "revisit":
        names |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<{_PAGE}{refers_to}>"}
    names |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in names.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse(data: bytes, at: int = 0) -> tuple[Record, int]:
    """The record at ``at`` and where it ends; ValueError says which check failed."""
    head = data.find(b"\r\n\r\n", at) if _VERSION.match(data, at) else -1
    if head < 0:
        raise ValueError("no record header")
    headers = _fields(data[at:head])
    if not headers.get("content-length", "").isdigit():
        raise ValueError("no content length")
    end = head + 4 + int(headers["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("wrong content length")
    block, http = data[head + 4:end], {}
    if headers.get("content-type", "").startswith("application/http"):
        lines, _, block = block.partition(b"\r\n\r\n")
        http = _fields(lines)
    method, _, digest = headers.get("warc-payload-digest", "").partition(":")
    if headers.get("warc-type") != "revisit" and method == "sha1" and base64.b32encode(hashlib.sha1(block).digest()).decode() != digest:
        raise ValueError("wrong payload digest")
    return Record(headers, http, block), end + 4


def _member(data: bytes, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at`` and where it ends."""
    reader, parts = zlib.decompressobj(31), []
    try:
        while not reader.eof:
            if at >= len(data):
                raise ValueError("cut gzip member")
            parts.append(reader.decompress(data[at:at + 65536]))
            at = min(len(data), at + 65536)
    except zlib.error as error:
        raise ValueError("damaged gzip member") from error
    return b"".join(parts), at - len(reader.unused_data)


def salvage(data: bytes) -> Iterator[tuple[int, int, Record | str]]:
    """(start, end, record) of every valid record, and (start, end, reason) of every gap between them."""
    at, gap, reason = 0, None, ""
    while at < len(data):
        if gap is None and data[at] == 0:  # padding between members
            at += 1
            continue
        try:
            if data.startswith(b"\x1f\x8b\x08", at):
                content, end = _member(data, at)
                record, used = parse(content)
                if used != len(content):
                    raise ValueError("more than one record in a gzip member")
            else:
                record, end = parse(data, at)
        except ValueError as error:
            if gap is None:
                gap, reason = at, str(error)
            found = _START.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap is not None:
            yield gap, at, reason
            gap = None
        yield at, end, record
        at = end
    if gap is not None:
        yield gap, len(data), reason


def write(pages: DataFrame, folder: str, date: str = "2025-01-01T00:00:00Z", per_file: int = 20_000) -> None:
    """Write ``pages`` (page_id, url, html) as archives of up to ``per_file`` records to a new ``folder``.

    Of equal payloads of at least ``LEAST_REVISIT`` bytes, the page with the largest id is a
    response and the others revisit it.  All smaller payloads, null ones as empty, are responses.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("html"),
                        F.sha1(html).alias("digest"))
    large = rows.filter(F.octet_length("html") >= LEAST_REVISIT)
    first = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).filter("pages > 1")
    rows = rows.join(first.drop("pages"), "digest", "left")

    @F.pandas_udf("binary")
    def packed(page: pd.Series, url: pd.Series, html: pd.Series, digest: pd.Series, refers_to: pd.Series) -> pd.Series:
        out = []
        for p, u, h, d, r in zip(page, url, html, digest, refers_to):
            p, r = (None if pd.isna(x) else int(x) for x in (p, r))
            kind = "response" if r is None or r == p else "revisit"
            out.append(zlib.compress(build(kind, p, u, h.encode(), d, r, date), 6, 31))
        return pd.Series(out)

    # As text, because Spark writes text to any file system; ids as text keep all their digits in pandas.
    # Each line ends in a zero byte, which gzip readers skip as padding.
    ids = [F.col(c).cast("string") for c in ("page_id", "refers_to")]
    rows.select(packed(ids[0], "url", "html", "digest", ids[1]).cast("string").alias("value")).write.option(
        "maxRecordsPerFile", per_file).text(folder, lineSep="\0")


def read(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Records and gaps of the archives in ``folder``, with where they lie (``archive``, ``start``, ``end``).

    A gap has an ``error`` and nothing else.  For a revisit, ``payload`` is null, and its digest and
    length are those of the full payload.  ``payloads=False`` checks payloads but returns none.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [x.split()[0] for x in _RECORDS.split(", ")]
        for batch in batches:
            for path, data in zip(batch["path"], batch["content"]):
                rows = []
                for start, end, found in salvage(bytes(data)):
                    rows.append([*(_row(found, payloads) if isinstance(found, Record) else [None] * 7), path, start, end,
                                 None if isinstance(found, Record) else found])
                    if len(rows) == 1000:
                        yield pd.DataFrame(rows, columns=names, dtype=object)
                        rows = []
                yield pd.DataFrame(rows, columns=names, dtype=object)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInPandas(run, _RECORDS)


def _row(record: Record, payloads: bool) -> list:
    page = lambda name: int(m[1]) if (m := re.search(rf"{_PAGE}(-?\d+)>", record.headers.get(name, ""))) else None
    kind = record.headers.get("warc-type")
    full = kind != "revisit"
    digest = record.headers.get("warc-payload-digest", "").partition(":")[2]
    return [page("warc-record-id"), record.headers.get("warc-target-uri"), kind, page("warc-refers-to"),
            len(record.payload) if full else int(record.http.get("content-length", 0)),
            base64.b32decode(digest).hex() if digest else hashlib.sha1(record.payload).hexdigest(),
            record.payload if full and payloads else None]


def round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to a new folder beside the session's checkpoints and read them back, without payloads."""
    spark = pages.sparkSession
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4()}"
    write(pages, folder)
    return read(spark, folder, payloads=False)
