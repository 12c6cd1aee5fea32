"""Archives of made-up pages: what is written comes back, whatever the byte ranges."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest

from enrichflow.llm.web_archives import page_archives, read_archives, write_archives
from enrichflow.session import work_dir
from enrichflow.sources.tables import read_table

SCHEMA = "page_id long, url string, html string, archive string, payload int"


def digest(text):
    return base64.b32encode(hashlib.sha1((text or "").encode()).digest()).decode()


def expected(pages, least=0):
    latest = defaultdict(set)
    for page_id, html in pages:
        latest[html or ""].add(page_id)
    out = Counter()
    for page_id, html in pages:
        size, ids = len((html or "").encode()), {i for i in latest[html or ""] if i is not None}
        first = max(ids) if ids and size >= least else page_id
        out[page_id, size, digest(html), "response" if page_id == first else "revisit", None if page_id == first else first] += 1
    return out


def test_pages_come_back_from_their_archives(spark, odd_dir):
    pages = [(r.page_id, r.html) for r in read_table(spark, odd_dir, "pages").collect()]
    assert Counter(map(tuple, page_archives(spark, odd_dir).collect())) == expected(pages)


@pytest.fixture(scope="module")
def folder(spark):
    rng = random.Random(3)
    noise = "".join(chr(rng.randrange(32, 0x800)) for _ in range(60_000))
    pages = [(1, "http://a/ b\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (None, "u", "alone"), (None, "u", "<p>é</p>"),
             (5, "u", noise), (6, "u", "WARC/1.1\r\n\r\n" + noise), (6, "u", "two\r\n\r\npages"), (7, "u", "long " * 3_500_000), (8, "u", "last")]
    path = work_dir(spark, "pages")
    write_archives(spark.createDataFrame([(*p, "x", 1) for p in pages], SCHEMA).coalesce(2), path, least_revisit_bytes=5)
    return path


def test_every_range_size_finds_each_record_once(spark, folder):
    whole = read_archives(spark, folder).collect()
    assert all(r.intact for r in whole)
    rows = {(r.record_id, r.payload_digest): r for r in whole if r.type != "warcinfo"}
    assert len(rows) == 11
    revisits = {r.record_id: r for r in rows.values() if r.type == "revisit"}
    assert {r.refers_to for r in revisits.values()} == {"urn:page:2"} and len(revisits) == 2  # empty payloads are below the limit
    assert revisits["urn:page:1"].payload is None and revisits["urn:page:1"].payload_bytes == 9
    assert revisits["urn:page:1"].url == "http://a/%20b%0D%0AX:%20y"
    assert rows["urn:page:7", digest("long " * 3_500_000)].payload == b"long " * 3_500_000
    for size in (1000, 70_001):
        assert Counter((r.archive, r.position) for r in read_archives(spark, folder, size).collect()) == Counter((r.archive, r.position) for r in whole)


def test_damaged_records_do_not_hide_the_next(spark, folder, tmp_path):
    local = folder.removeprefix("file:")
    data = b"".join(open(os.path.join(local, name), "rb").read() for name in sorted(os.listdir(local)) if name.startswith("part"))
    assert b"last" in gzip.decompress(data)  # any reader of gzip files can unpack an archive
    at = data.index(b"\x1f\x8b\x08", 1) + 400 if data.count(b"\x1f\x8b\x08") > 1 else 400
    whole = read_archives(spark, folder).count()
    (tmp_path / "cut.warc.gz").write_bytes(data[:at] + b"\xff" * 40 + data[at + 40:-30])
    rows = read_archives(spark, str(tmp_path)).collect()
    assert whole - 1 <= len(rows) <= whole and 1 <= sum(not r.intact for r in rows) <= 2


def test_no_pages_give_no_records(spark):
    path = work_dir(spark, "pages")
    write_archives(spark.createDataFrame([], SCHEMA), path)
    assert read_archives(spark, path).count() == 0
