"""Web archives (WARC 1.1): writing pages with revisit records for repeated
payloads, and a reader that salvages what damage has left.

Every record is a gzip member of its own.  The reader checks each member and
record: gzip's checksum, the version line, the stated length, the line breaks at
the end and the payload's digest.  Where a check fails, it searches for the next
member or version line that starts a valid record and goes on there.  The bytes
between are reported as a gap.
"""

from __future__ import annotations

import hashlib
import re
import urllib.parse
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm.storage import stored
from stockpulse.llm.texts import slices, text_column

#: Payloads of fewer bytes are always written in full.
LEAST_REVISIT = 1000
#: About the payload bytes of one archive; readers load a file as a whole.
ARCHIVE_BYTES = 128 << 20
VERSION = b"WARC/1."
MEMBER = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SAFE = "!#$%&'()*+,/:;=?@[]~"
_END = b"\r\n\r\n"


class Record(NamedTuple):
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """The record of one page; with ``refers_to`` a revisit, which leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": urllib.parse.quote(url, safe=_SAFE) if url else "about:blank",
        "WARC-Payload-Digest": f"sha1:{hashlib.sha1(payload).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        headers |= {"WARC-Refers-To": record_id(refers_to), "WARC-Profile": _PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + _END


def gzip_member(data: bytes) -> bytes:
    """``data`` compressed, ending in a zero byte."""
    packer = zlib.compressobj(wbits=31)
    member = packer.compress(data) + packer.flush()
    # the last byte is the highest of the length; an empty member may follow
    return member if member[-1] == 0 else member + gzip_member(b"")


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(b":") for line in lines.split(b"\r\n"))
    return {name.decode("utf-8", "replace").strip(): value.decode("utf-8", "replace").strip() for name, colon, value in pairs if colon}


def parse_record(data: bytes, at: int) -> tuple[Record, int] | str:
    """The record whose version line is at ``at`` and where it ends, or why it isn't valid."""
    if not data.startswith(VERSION, at):
        return "no version line"
    head = data.find(_END, at)
    if head < 0:
        return "headers cut off"
    headers = _fields(data[data.find(b"\r\n", at) + 2 : head])
    length = next((value for name, value in headers.items() if name.lower() == "content-length"), "")
    if not re.fullmatch("[0-9]{1,18}", length):
        return "no length"
    start = head + len(_END)
    end = start + int(length)
    if data[end : end + len(_END)] != _END:
        return "wrong length"
    http, payload = b"", data[start:end]
    if headers.get("Content-Type", "").startswith("application/http"):
        http, _, payload = payload.partition(_END)
    stated = headers.get("WARC-Payload-Digest", "")
    if headers.get("WARC-Type") == "response" and re.fullmatch("sha1:[0-9a-f]{40}", stated) and stated[5:] != hashlib.sha1(payload).hexdigest():
        return "wrong digest"
    return Record(headers, _fields(http), payload), end + len(_END)


def read_member(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """The readable content of the gzip member at ``at``, where it ends, and what is wrong with it."""
    unpacker, parts, position = zlib.decompressobj(wbits=31), [], at
    try:
        while not unpacker.eof and position < len(data):
            parts.append(unpacker.decompress(data[position : position + (1 << 16)]))
            position = min(position + (1 << 16), len(data))
    except zlib.error:
        return b"".join(parts), position, "damaged member"
    return b"".join(parts), position - len(unpacker.unused_data), None if unpacker.eof else "member cut off"


def salvage(data: bytes, starts: re.Pattern = re.compile(re.escape(MEMBER) + b"|" + re.escape(VERSION))) -> Iterator[tuple[int, int, Record | str]]:
    """Everything in an archive, in order: ``start``, ``end`` and a record, or for
    bytes that hold none the check that failed first.

    ``starts`` matches what a search looks for.  Records in the readable part of
    a damaged member count.  The gap then begins where the member can't be read on,
    and is empty if the file ends there.
    """
    at, gap, problem = 0, None, None
    while at < len(data):
        if data.startswith(MEMBER, at):
            content, end, failed = read_member(data, at)
            inside = [(at, end, found) for _, _, found in salvage(content, re.compile(re.escape(VERSION)))]
            if failed:
                inside = [row for row in inside if isinstance(row[2], Record)]
        else:
            found = parse_record(data, at)
            failed = found if isinstance(found, str) else None
            inside, end = ([], at) if failed else ([(at, found[1], found[0])], found[1])
        if gap is not None and (inside or not failed):
            yield gap, at, problem
            gap = None
        yield from inside
        if failed:
            at = end if inside else at
            gap, problem = (at, failed) if gap is None else (gap, problem)
            following = starts.search(data, at if inside else at + 1)
            end = following.start() if following else len(data)
        at = end
    if gap is not None:
        yield gap, at, problem


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per page to archives below ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, the one with
    the largest id is written in full and the others as revisits of it.  A null
    payload is empty.  Rows that repeat the largest id are written in full, and so
    are rows without an id.  An empty table gives no records; other columns are
    ignored.
    """
    rows = pages.select(F.col(id_col).cast("bigint").alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    payloads = stored(rows.select("id", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("bytes")), "payloads")
    originals = payloads.filter(F.col("bytes") >= LEAST_REVISIT).groupBy("digest").agg(F.max("id").alias("refers_to"), F.min("id").alias("least")).filter("least < refers_to")
    revisits = payloads.join(originals.drop("least"), "digest").filter("id < refers_to").select("id", "digest", "refers_to").distinct()
    total = payloads.agg(F.sum("bytes")).first()[0] or 0
    # few pages go to smaller files, so that every task has some
    files = 1 + max(total // ARCHIVE_BYTES, min(total // (ARCHIVE_BYTES // 32), int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    date = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    dealt = rows.withColumn("digest", F.sha1("payload")).repartition(files, "id", "digest").join(revisits, ["id", "digest"], "left")
    dealt = dealt.select("id", "url", "payload", "refers_to", date.alias("date"))

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "payload"):
            ids, urls, refers_to, dates = (batch.column(i).to_pylist() for i in (0, 1, 3, 4))
            records = map(page_record, ids, urls, text_column(batch, "payload"), refers_to, dates)
            yield pa.RecordBatch.from_arrays([pa.array([gzip_member(r)[:-1] for r in records], pa.binary())], names=["member"])

    # every member ends in a zero byte, which the writer adds as the end of its line
    dealt.mapInArrow(members, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records and gaps of the archives in a folder: ``file``, ``start``, ``end``
    (bytes), ``problem`` (null for records, else the check that failed where the gap
    starts), ``headers``, ``http`` (headers of the response) and ``payload`` (null for gaps).

    Archives are gzip members or plain records.  Each must fit into the memory of
    a task, at most 2 GB.  Empty files give nothing.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                rows, size = [], 0
                for start, end, found in salvage(batch.column(1)[i].as_py()):
                    gap = isinstance(found, str)
                    rows.append({"file": batch.column(0)[i].as_py(), "start": start, "end": end, "problem": found if gap else None,
                                 "headers": None if gap else list(found.headers.items()), "http": None if gap else list(found.http.items()), "payload": None if gap else found.payload})
                    size += 0 if gap else len(found.payload)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("file", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("problem", pa.string()), ("headers", pa.map_(pa.string(), pa.string())), ("http", pa.map_(pa.string(), pa.string())), ("payload", pa.binary())])
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(records, "file string, start bigint, end bigint, problem string, headers map<string,string>, http map<string,string>, payload binary")
