"""Column functions: payload decoding, parity, paths, templates and UTC time parts."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from enrichflow.functions import (is_even, is_odd, matches_any, matches_name_glob, message_template,
                                  origin_path, payload_text, seconds_between, utc_date, utc_hour)


def test_payload_text_edge_cases(spark):
    df = spark.createDataFrame([(None,), (b"",), (b"\xff\x00",), ("żółw😀".encode(),)], "b binary")
    got = [r.t for r in df.select(payload_text("b").alias("t")).collect()]
    assert got == [None, "", "�\x00", "żółw😀"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.binary(max_size=12), min_size=1, max_size=30))
def test_payload_text_matches_unicode_replacement(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, b binary")
    for row in df.select("i", payload_text("b").alias("t")).collect():
        assert row.t == bodies[row.i].decode("utf-8", "replace")


def test_signed_remainder_parity(spark):
    df = spark.createDataFrame([(-3,), (-2,), (0,), (1,), (None,)], "n int")
    rows = df.select("n", is_even("n").alias("e"), is_odd("n").alias("o")).collect()
    assert [(r.n, r.e, r.o) for r in rows] == [(-3, False, False), (-2, True, False),
                                             (0, True, False), (1, False, True),
                                             (None, None, None)]


def test_feed_file_names_and_origins(spark):
    paths = ["landing/person/dt=2026-10-01/personrec-000-00001-1k.snappy.avro",
             "landing/person/dt=2026-10-01/personrec-000-00001-r1-1k.snappy.avro",
             "landing/person/dt=2026-10-01/personrec-000-00002-1k.snappy.avro.tmp",
             "landing/person/dt=2026-10-01/personrec-000-00003-sample.snappy.avro",
             "x/personrec-1k.snappy.avro/other.avro"]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    rows = df.select(matches_name_glob("p").alias("feed"), origin_path("p").alias("o")).collect()
    assert [r.feed for r in rows] == [True, True, False, False, False]
    assert rows[1].o == paths[0]
    assert [r.o for r in rows[2:]] == paths[2:]


def test_message_template_masks_digit_runs_only(spark):
    df = spark.createDataFrame([("task 397.0 in 24259 ms",), ("line\n\tat x12y",), (None,),
                                ("٣ arabic digit",)], "m string")
    got = [r.t for r in df.select(message_template("m").alias("t")).collect()]
    assert got == ["task #.# in # ms", "line\n\tat x#y", None, "٣ arabic digit"]


def test_matches_any_is_unanchored_and_case_sensitive(spark):
    df = spark.createDataFrame([("com.acme.X",), ("io.netty.org",), ("Com.x",), ("akka.y",)],
                               "l string")
    got = [r.m for r in df.select(matches_any("l", ["com.*", "org.*"]).alias("m")).collect()]
    assert got == [True, True, False, False]


def test_utc_parts_ignore_session_time_zone(spark):
    ts = dt.datetime(2026, 10, 1, 23, 30, 15, 250000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, ts + dt.timedelta(seconds=90.5))], "a timestamp, b timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        row = df.select(utc_date("a").alias("d"), F.unix_micros(utc_hour("a")).alias("h"),
                        seconds_between("b", "a").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert row.d == dt.date(2026, 10, 1)
    assert row.h == int(dt.datetime(2026, 10, 1, 23, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert row.s == 90.5


NAME_CHARS = st.sampled_from(list("personrc-1k.snapyvot0r9/_*?[] ") + ["é"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(NAME_CHARS, max_size=40), min_size=1, max_size=20))
def test_name_glob_and_origin_match_python(spark, paths):
    import fnmatch
    import re
    df = spark.createDataFrame([(i, p) for i, p in enumerate(paths)], "i int, p string")
    rows = df.select("i", matches_name_glob("p").alias("feed"), origin_path("p").alias("o")).collect()
    for r in rows:
        path = paths[r.i]
        last = path.rsplit("/", 1)[-1]
        assert r.feed == fnmatch.fnmatchcase(last, "personrec-*1k.snappy.avro"), path
        assert r.o == re.sub(r"-r[0-9]+(?=-1k\.snappy\.avro)", "", path), path
