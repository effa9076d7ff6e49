"""Archives written and read back, and damaged ones. The pages are made up for the test."""

import base64
import gzip
import hashlib

import pytest

from rollbook.llm import queries
from rollbook.llm.web_archives import DamagedArchive, read_archives, read_records, record_member, write_archives
from tests.llm.support import table_rows


def test_round_trip_of_odd_pages(spark, tmp_path):
    pages = [(1, "http://a/ü b", "<p>é</p>\r\n\r\nmore\0"), (2, None, None), (3, "http://c", ""), (4, "http://d", "x" * 3_000_000),
             (5, "http://e\r\nfake: 1", "<p>é</p>\r\n\r\nmore\0"), (None, "http://f", "alone"), (7, "http://g", "x" * 3_000_000)]
    frame = spark.createDataFrame([(h, i, u, "z") for i, u, h in pages], "html string, page_id long, url string, digest string")
    write_archives(frame, str(tmp_path / "archives"))
    got = {r["id"]: r for r in read_archives(spark, str(tmp_path / "archives")).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 2), 4: ("response", None), 5: ("revisit", 1),
        None: ("response", None), 7: ("revisit", 4)}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert got[i]["payload_bytes"] == len(payload)
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if got[i]["record_type"] == "response":
            assert bytes(got[i]["payload"]) == payload


def test_archived_pages_of_the_table(spark, sf001):
    first: dict[bytes, int] = {}
    expected = {}
    for i, html in sorted(table_rows("pages", "page_id", "html")):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        to = first.setdefault(payload, i)
        expected[i] = (len(payload), digest, "response" if to == i else "revisit", None if to == i else to)
    got = queries.archived_pages(spark, sf001).collect()
    assert {r["page_id"]: tuple(r[1:5]) for r in got} == expected


def test_empty_table_gives_no_records(spark, tmp_path):
    frame = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(frame, str(tmp_path / "none"))
    assert read_archives(spark, str(tmp_path / "none")).collect() == []


def test_damaged_archives_are_told():
    member = record_member(1, "http://a", b"some payload", None, False, "2024-01-01T00:00:00Z")
    assert [r["payload"] for r in read_records(member * 2)] == [b"some payload"] * 2
    changed = gzip.compress(gzip.decompress(member).replace(b"some", b"same"))
    longer = gzip.compress(gzip.decompress(member).replace(b"payload\r\n", b"payload more\r\n"))
    for archive in (member[:-12], changed, longer, gzip.compress(b"no record\r\n\r\n")):
        with pytest.raises(DamagedArchive):
            list(read_records(archive))
