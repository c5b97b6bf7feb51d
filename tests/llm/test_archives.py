from __future__ import annotations

import gzip
import io
import random

from gridqc.llm import warc
from gridqc.llm.store import RunTables


def record(i: int, body: bytes) -> bytes:
    return warc.write_record({"WARC-Type": "resource", "WARC-Record-ID": f"<urn:page:{i}>",
                              "WARC-Block-Digest": f"sha1:{warc.digest(body)}"}, body)


RECORDS = [record(i, bytes([65 + i]) * (i * 50_000 + 10)) for i in range(6)]


def read(data: bytes):
    """Ids of the records read, with (start, end) for each gap."""
    return [(a, b) if isinstance(r, str) else int(r.headers["warc-record-id"][10:-1])
            for a, b, r in warc.read_records(io.BytesIO(data))]


def test_whole_archives_round_trip():
    assert read(b"".join(RECORDS)) == [0, 1, 2, 3, 4, 5]
    assert read(b"".join(map(gzip.decompress, RECORDS))) == [0, 1, 2, 3, 4, 5]
    assert read(b"") == []


def test_damage_costs_only_the_records_it_hits():
    """The archive is deliberately corrupted: foreign bytes, a flipped byte and a cut member."""
    flipped = bytearray(RECORDS[2])
    flipped[len(flipped) // 2] ^= 0xFF
    parts = [b"junk", RECORDS[0], b"xx", bytes(flipped), RECORDS[3], RECORDS[4][:60], RECORDS[5], RECORDS[1][:9]]
    ends = [sum(map(len, parts[:i])) for i in range(9)]
    assert read(b"".join(parts)) == [(0, 4), 0, (ends[2], ends[4]), 3, (ends[5], ends[6]), 5, (ends[7], ends[8])]


def test_plain_records_after_a_cut_one():
    """A plain record is deliberately cut short, so that it swallows the start of the next."""
    plain = [gzip.decompress(r) for r in RECORDS]
    data = plain[0] + plain[1][:-900] + plain[2] + b"zz\n" + plain[3]
    cut = len(plain[0]), len(plain[0]) + len(plain[1]) - 900
    assert read(data) == [0, cut, 2, (cut[1] + len(plain[2]), cut[1] + len(plain[2]) + 3), 3]


def test_whole_records_of_a_damaged_member():
    """Six records in one member, deliberately corrupted: a flipped byte, and a cut end with another member behind."""
    pick = random.Random(3)
    packed = gzip.compress(b"".join(gzip.decompress(record(i, pick.randbytes(40_000))) for i in range(6)))
    assert read(packed) == [0, 1, 2, 3, 4, 5]
    flipped = bytearray(packed)
    flipped[100_000] ^= 0xFF
    got = read(bytes(flipped))
    assert [i for i in got if isinstance(i, int)] == [0, 1, 3, 4, 5] and isinstance(got[2], tuple)
    for tail in (b"", RECORDS[5]):
        got = read(packed[:100_000] + tail)
        assert got[:2] == [0, 1] and got[2][1] == 100_000 and got[3:] == ([5] if tail else [])


def test_headers_of_any_length():
    long = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:page:9>", "WARC-Target-URI": "data:," + "x" * 100_000}
    packed = warc.write_record(long, b"a" * 3_000_000)
    assert read(RECORDS[0] + packed + RECORDS[1]) == [0, 9, 1]
    assert read(gzip.decompress(RECORDS[0] + packed + RECORDS[1])) == [0, 9, 1]


def test_a_header_without_end_costs_only_its_record():
    """A header is deliberately cut off in front of the next record."""
    plain = [gzip.decompress(r) for r in RECORDS]
    cut = b"WARC/1.1\r\nWARC-Type: resource\r\n"
    assert read(plain[0] + cut + plain[2]) == [0, (len(plain[0]), len(plain[0]) + len(cut)), 2]


def test_pages_round_trip(spark):
    html = ["<p>a</p>", "<p>a</p>", None, "", "é\r\n\r\nWARC/1.1\r\n", "x" * 3_000_000, "<p>a</p>"]
    rows = [(i, None if i == 2 else f"http://example.com/{i} ?\n", h, "extra") for i, h in enumerate(html)]
    pages = spark.createDataFrame([*rows, (None, None, "no id", "extra")],
                                  "page_id long, url string, html string, archive string")
    tables = RunTables(spark, "test_archives")
    root = tables.path("files")
    files, folder = warc.open_files(root)
    files.create_dir(folder)
    written = tables.keep(warc.write_pages(pages, root, archive_bytes=2000), "written")
    got = {r.record_id: r for r in warc.read_archives(written, root).collect()}
    assert len(got) == 8 and not any(r.gap for r in got.values())
    last = {(h or ""): i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        payload, r = (h or "").encode(), got[f"<urn:page:{i}>"]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), warc.digest(payload))
        if last[h or ""] == i:
            assert r.record_type == "response" and bytes(r.payload) == payload and r.refers_to is None
        else:
            assert r.record_type == "revisit" and r.refers_to == f"<urn:page:{last[h or '']}>"
