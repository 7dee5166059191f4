"""Web archives: exact round trips, and salvage of archives that the tests damage."""

import gzip
import hashlib
import random

import pytest

from stockpulse.llm import warc
from stockpulse.llm.storage import new_folder

PAGES = [(i, f"http://example.org/{i}", f"<p>page {i} é</p>" * (i % 90)) for i in range(300)]


def records(n=12):
    return [warc.page_record(i, url, html.encode() + bytes([i]) * 500, None, "2025-01-01T00:00:00Z") for i, url, html in PAGES[:n]]


def ids(found):
    return [int(r.headers["WARC-Record-ID"][10:-1]) for _, _, r in found if isinstance(r, warc.Record)]


def gaps(found):
    return [row for row in found if isinstance(row[2], str)]


@pytest.mark.parametrize("pack", [bytes, warc.gzip_member])
def test_damage_costs_only_the_damaged_record(pack):
    # deliberately corrupted archives
    parts = [pack(r) for r in records()]
    start, size = sum(map(len, parts[:4])), len(parts[4])
    whole = b"".join(parts)
    assert ids(warc.salvage(whole)) == list(range(12)) and not gaps(warc.salvage(whole))
    middle = start + size // 2
    for damaged, end in (
        (whole[:middle] + b"\xff\x00\xff" + whole[middle + 3 :], start + size),
        (whole[:middle] + whole[middle + 40 :], start + size - 40),
        (whole[:middle] + b"noise " * 9 + whole[start + size :], middle + 54),
    ):
        found = list(warc.salvage(damaged))
        assert ids(found) == [0, 1, 2, 3, *range(5, 12)]
        assert [row[:2] for row in gaps(found)] == [(start, end)]
    found = list(warc.salvage(b"junk" + whole[:-60]))
    assert ids(found) == list(range(11))
    assert [row[:2] for row in gaps(found)] == [(0, 4), (len(whole) - len(parts[-1]) + 4, len(whole) - 56)]


def test_every_byte_belongs_to_a_record_or_a_gap():
    r = random.Random(5)
    for pack in (bytes, warc.gzip_member):
        data = bytearray(b"".join(pack(x) for x in records()))
        for _ in range(6):  # deliberately corrupted
            at = r.randrange(len(data) - 50)
            data[at : at + r.randrange(50)] = r.randbytes(r.randrange(50))
        at = 0
        for start, end, _ in warc.salvage(bytes(data)):
            assert start == at and end >= start
            at = end
        assert at == len(data)


def test_readable_part_of_one_large_member_is_kept():
    r = random.Random(6)
    many = [warc.page_record(i, None, r.randbytes(40_000), None, "2025-01-01T00:00:00Z") for i in range(12)]
    data = gzip.compress(b"".join(many))
    assert ids(warc.salvage(data)) == list(range(12))
    found = list(warc.salvage(data[:300_000]))  # deliberately cut off
    assert ids(found) == list(range(7)) and gaps(found) == [(300_000, 300_000, "member cut off")]


def test_long_members_end_in_a_zero_byte():
    data = b"a" * (17 << 20)
    assert warc.gzip_member(data)[-1] == 0 and gzip.decompress(warc.gzip_member(data)) == data


def test_pages_round_trip(spark):
    copies = [(1000 + i, None, PAGES[88][2]) for i in range(40)]
    odd = [(2000, "bad url\r\nX: 1", None), (2001, "", ""), PAGES[50], PAGES[88], (None, "http://example.org/", PAGES[88][2]), (2002, "u", "WARC/1.1\r\n\r\n\0\x1f" * 300), copies[-1]]
    rows = [*PAGES, *copies, *odd]
    path = new_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([(*row, "x", 1) for row in rows], "page_id bigint, url string, html string, payload string, id int"), path)
    got = warc.read_archives(spark, path).collect()
    assert {r.problem for r in got} == {None} and len(got) == len(rows)
    largest = {}
    for page_id, _, html in rows:
        largest[html] = max(largest.get(html, -1), page_id if page_id is not None else -1)
    expected = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        full = len(data) < 1000 or page_id in (None, largest[html])
        expected.append((warc.record_id(page_id), "response" if full else "revisit", data if full else b"", str(len(data)), "sha1:" + hashlib.sha1(data).hexdigest(), None if full else warc.record_id(largest[html])))
    read = [(h["WARC-Record-ID"], h["WARC-Type"], bytes(r.payload), r.http["Content-Length"], h["WARC-Payload-Digest"], h.get("WARC-Refers-To")) for r in got for h in [r.headers]]
    assert sorted(read, key=repr) == sorted(expected, key=repr) and any(e[5] for e in expected)
    assert not any("X" in r.headers for r in got)


def test_no_pages(spark):
    path = new_folder(spark, "test-archives")
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0
