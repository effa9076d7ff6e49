"""Web archives (WARC): written by Spark tasks, read back record by record.

Each record is a gzip member of its own, so an archive is a plain series of members that any WARC
reader takes. Spark's own writer puts the members into files, hence on any store that Spark reaches,
and only the output of tasks that finished appears.

The reader walks through an archive from front to back. It inflates one member piece by piece, takes
the header block up to the empty line, then exactly as many bytes as Content-Length says, and
compares the payload with its digest.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.stored import bound_batches
from rollbook.llm.words import text_groups

#: An archive holds at most so many records, as a reader task gets whole archives.
ARCHIVE_RECORDS = 10_000
COMPRESSION_LEVEL = 3
INFLATED_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_NAME = "urn:record:"

RECORD_TYPE = (
    "id long, url string, record_type string, payload_bytes long, payload_digest string, "
    "refers_to long, payload binary"
)


class DamagedArchive(ValueError):
    """A record breaks off, has no length, or does not match its digest."""


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _head(fields: dict[str, object]) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return lines.encode() + b"\r\n"


def record_member(
    number: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool, written_at: str
) -> bytes:
    """One gzip member with the record of one page; a revisit leaves out the payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _head(
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    )
    block = http if is_revisit else http + payload
    head = b"WARC/1.1\r\n" + _head({
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{RECORD_NAME}{'' if number is None else number}>",
        "WARC-Date": written_at,
        "WARC-Target-URI": None if url is None else quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": f"<{RECORD_NAME}{refers_to}>" if is_revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    })
    member = gzip.compress(head + block + b"\r\n\r\n", COMPRESSION_LEVEL, mtime=0)
    # A member ends in its length; Spark's writer ends each row by a zero byte, which is the last
    # byte of that length below 16 MiB. A longer record is followed by an empty member.
    return member if member[-1] == 0 else member + gzip.compress(b"", mtime=0)


def _inflated(archive: memoryview) -> Iterator[Iterator[bytes]]:
    """For each gzip member, its inflated bytes in small parts."""
    at = 0

    def parts() -> Iterator[bytes]:
        nonlocal at
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            given = archive[at : at + INFLATED_BYTES]
            if not given:
                raise DamagedArchive("the archive ends within a record")
            at += len(given)
            yield member.decompress(given, INFLATED_BYTES)
            while member.unconsumed_tail and not member.eof:
                yield member.decompress(member.unconsumed_tail, INFLATED_BYTES)
        at -= len(member.unused_data)

    while at < len(archive):
        yield parts()


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def read_records(archive: bytes | memoryview) -> Iterator[dict]:
    """The records of one archive, in order; raises DamagedArchive where one is not whole."""
    for parts in _inflated(memoryview(archive)):
        data = bytearray()
        while (end := data.find(b"\r\n\r\n")) < 0:
            part = next(parts, None)
            if part is None:
                break
            data += part
        if not data:
            continue
        head = _fields(bytes(data[: max(end, 0)]).split(b"\r\n")[1:])
        if end < 0 or not data.startswith(b"WARC/") or not head.get("content-length", "").isdigit():
            raise DamagedArchive("a record has no header block with a length")
        del data[: end + 4]
        length = int(head["content-length"])
        for part in parts:
            data += part
        if bytes(data[length:]) != b"\r\n\r\n":
            raise DamagedArchive("a record is not as long as its header says")
        http, _, payload = bytes(data[:length]).partition(b"\r\n\r\n")
        is_revisit = head["warc-type"] == "revisit"
        digest = head["warc-payload-digest"].removeprefix("sha1:")
        if not is_revisit and payload_digest(payload) != digest:
            raise DamagedArchive("a payload does not match its digest")
        number, refers_to = (
            int(n) if (n := head.get(name, "").strip("<>").removeprefix(RECORD_NAME)) else None
            for name in ("warc-record-id", "warc-refers-to")
        )
        yield {
            "id": number,
            "url": head.get("warc-target-uri"),
            "record_type": head["warc-type"],
            "payload_bytes": int(_fields(http.split(b"\r\n")[1:])["content-length"]),
            "payload_digest": digest,
            "refers_to": refers_to,
            "payload": None if is_revisit else payload,
        }


def _members(written_at: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in text_groups(batches):
            members = [
                record_member(r["id"], r["url"], (r["text"] or "").encode(), r["first_id"], r["is_revisit"], written_at)
                for r in group.to_pylist()
            ]
            yield pa.RecordBatch.from_pydict({"member": pa.array(members, pa.binary())})

    return write


def _records(with_payload: bool):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
        ])
        for batch in batches:
            for archive in batch.column("content"):
                rows, size = [], 0
                for record in read_records(memoryview(archive.as_buffer())):
                    size += len(record["payload"] or b"") if with_payload else 200
                    rows.append(record if with_payload else record | {"payload": None})
                    if size > 1 << 22:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return read


def write_archives(
    pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url",
    payload_column: str = "html", least_revisit_bytes: int = 0,
) -> None:
    """Write a record per page to new archives under `path`.

    Of pages with equal payloads of at least `least_revisit_bytes`, that with the smallest id is a
    response and the others revisit it; rows that repeat the smallest id are responses too. A null
    payload is empty. A page without an id is a response that none revisits.
    """
    bound_batches(pages.sparkSession)
    given = pages.select(
        F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"),
        F.coalesce(F.col(payload_column), F.lit("")).alias("text"),
    ).withColumn("digest", F.sha1(F.col("text").cast("binary")))
    again = (
        given.where((F.octet_length("text") >= least_revisit_bytes) & F.col("id").isNotNull())
        .groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where("first_id < last_id").select("digest", "first_id")
    )
    members = given.join(again, "digest", "left").select(
        "id", "url", "text", "first_id", F.coalesce(F.col("id") > F.col("first_id"), F.lit(False)).alias("is_revisit")
    ).mapInArrow(_members(dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")), "member binary")
    body = F.expr("substring(member, 1, length(member) - 1)").cast("string")
    members.select(body).write.option("lineSep", "\0").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives under `path`; revisits have the length and digest of the whole payload."""
    bound_batches(spark)
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_records(with_payload), RECORD_TYPE)
