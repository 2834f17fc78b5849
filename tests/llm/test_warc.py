"""Exact round trip of made-up pages."""

import hashlib
import random

import zstandard

from ticketlake.llm.warc import read_archives, write_archives
from ticketlake.plans.storage import materialize


def test_round_trip(spark, scratch_dir):
    rng = random.Random(9)
    page = lambda n: "<html>" + " ".join(rng.choice(["<p>", "sea", "é", "lion\r\n\r\n", "WARC/1.1\r\n"]) for _ in range(n))
    rows = [(i, f"http://x/{i}%0A", page(rng.randrange(900))) for i in range(800)]
    rows += [(1000 + i, "http://copy\n", rows[5 + i % 3][2] + "long" * 300) for i in range(30)]
    rows += [(2000, None, None), (2001, "u", ""), (2002, "u", ""), (2003, "u", "a" * 999), (2004, "u", "a" * 999), (2005, "u", "a" * 1000), (2006, "u", "é" * 500), (2007, "u", "a" * 1000), (2008, "u", "b" * 3_000_000)]
    folder = f"file://{scratch_dir}/archives"
    archives = materialize(write_archives(spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, first int"), folder))
    got = {r.page_id: r for r in read_archives(archives).collect()}
    assert len(got) == len(rows)
    payloads = {i: (html or "").encode() for i, _, html in rows}
    for i, url, _ in rows:
        same = max(k for k, x in payloads.items() if x == payloads[i])
        response = len(payloads[i]) < 1000 or same == i
        r = got[i]
        assert (r.url, r.payload_bytes, r.payload_digest) == (url, len(payloads[i]), hashlib.sha1(payloads[i]).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if response else ("revisit", same))
        assert r.payload == (payloads[i] if response else None)


def test_leading_frame_holds_a_dictionary(spark, scratch_dir):
    pages = spark.range(500).selectExpr("id page_id", "'u' url", "concat('<html><head>common head of all pages</head>', repeat(cast(id as string), 50)) html").coalesce(1)
    archives = materialize(write_archives(pages, f"file://{scratch_dir}/one"))
    [row] = archives.collect()
    with open(row.path.removeprefix("file://"), "rb") as f:
        data = f.read()
    assert data[:4] == bytes.fromhex("5d2a4d18") and zstandard.ZstdCompressionDict(data[8 : 8 + int.from_bytes(data[4:8], "little")]).dict_id()


def test_odd_rows(spark, scratch_dir):
    schema = "page_id long, url string, html string"
    assert read_archives(materialize(write_archives(spark.createDataFrame([], schema), f"file://{scratch_dir}/none"))).count() == 0
    same = "x" * 2000
    rows = [(None, "u", same), (None, "u", same), (3, "u", same), (3, "u", same)]
    got = read_archives(materialize(write_archives(spark.createDataFrame(rows, schema), f"file://{scratch_dir}/odd"))).collect()
    assert sorted((r.record_type, r.refers_to) for r in got if r.page_id is None) == [("revisit", 3)] * 2
    assert [r.record_type for r in got if r.page_id == 3] == ["response"] * 2
