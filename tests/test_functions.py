"""Column helpers on small hand-made inputs, including odd values."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F
from commitlake.functions.identity import author_identity
from commitlake.functions.tags import normalized_label, pre_release, version_part
from commitlake.functions.text import declared_type, strip_one_cr, tokens
from commitlake.functions.timecols import utc_date, utc_hour, utc_month, whole_seconds_between


def test_time_buckets_ignore_session_time_zone(spark):
    ts = dt.datetime(2021, 3, 31, 23, 30, 5, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, -120, 90)], "ts timestamp, behind int, ahead int")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = df.select(utc_date("ts").alias("d"), utc_month("ts").alias("m"),
                      F.date_format(utc_hour("ts"), "yyyy-MM-dd HH:mm").alias("h"),
                      utc_date("ts", F.col("ahead")).alias("ahead"),
                      utc_date("ts", F.col("behind")).alias("behind")).first()
        hour_local = r.h
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert r.d == dt.date(2021, 3, 31)
    assert r.m == dt.date(2021, 3, 1)
    assert r.ahead == dt.date(2021, 4, 1)
    assert r.behind == dt.date(2021, 3, 31)
    # The hour bucket is an instant; shown in Los Angeles time it is 16:00.
    assert hour_local == "2021-03-31 16:00"


def test_whole_seconds_truncate_toward_zero(spark):
    a = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    b = a + dt.timedelta(seconds=2, microseconds=900_000)
    r = spark.createDataFrame([(a, b)], "a timestamp, b timestamp").select(
        whole_seconds_between("a", "b").alias("fwd"), whole_seconds_between("b", "a").alias("back")
    ).first()
    assert (r.fwd, r.back) == (2, -2)


def test_identity_spellings_merge(spark):
    emails = [" Ann@Mail.Example", "ann@mail.example\t", "ANN@MAIL.EXAMPLE", "   ", None, ""]
    df = spark.createDataFrame([(e,) for e in emails], "e string")
    got = [r.i for r in df.select(author_identity("e").alias("i")).collect()]
    assert got == ["ann@mail.example"] * 3 + [None] * 3


def test_tag_parts(spark):
    labels = ["v1.0.3", "V2.10", "3", "1.x.7", "4.5.6-rc", "99999999999.1.2", "2.0.0-beta-2", "-1"]
    df = spark.createDataFrame([(x,) for x in labels], "raw string").withColumn(
        "label", normalized_label(F.col("raw")))
    got = [tuple(r) for r in df.select(
        "label", version_part(F.col("label"), 0), version_part(F.col("label"), 1),
        version_part(F.col("label"), 2), pre_release(F.col("label"))).collect()]
    assert got == [
        ("1.0.3", 1, 0, 3, None), ("2.10", 2, 10, None, None), ("3", 3, None, None, None),
        ("1.x.7", 1, None, None, None), ("4.5.6-rc", 4, 5, 6, "rc"),
        ("99999999999.1.2", None, 1, 2, None), ("2.0.0-beta-2", 2, 0, 0, "beta-2"),
        ("-1", None, None, None, "1"),
    ]


def test_line_expressions(spark):
    rows = ["  public Int\r", "\tpublic  string  ", "publicity int", "public int x", "Public int",
            "Hello_World 测试abc x1", "a\r", "a\r\r"]
    df = spark.createDataFrame([(x,) for x in rows], "t string")
    got = df.select(declared_type(F.col("t")).alias("d"), tokens(F.col("t")).alias("k"),
                    strip_one_cr(F.col("t")).alias("s")).collect()
    assert [r.d for r in got] == ["int", "string", None, None, None, None, None, None]
    assert got[5].k == ["hello_world", "测试abc", "x1"]
    assert [r.s for r in got][6:] == ["a", "a\r"]


def test_lower_case_keeps_the_number_of_characters(spark):
    from commitlake.functions.text import simple_lower
    row = spark.createDataFrame([("İSTANBUL ΟΔΟΣ",)], "t string").select(simple_lower("t")).first()
    assert row[0] == "istanbul οδοσ"


def test_leading_integers_stop_at_another_part(spark):
    from commitlake.functions.tags import version_part
    from pyspark.sql import functions as F
    row = spark.createDataFrame([("1.x.7",)], "t string").select(
        *(version_part(F.col("t"), i) for i in range(3))).first()
    assert tuple(row) == (1, None, None)


def test_hash_pattern_rejects_a_final_newline(spark):
    from commitlake.plans.ingest import HASH_PATTERN
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([("a" * 40,), ("a" * 40 + "\n",)], "h string")
    assert [r[0] for r in rows.select(F.col("h").rlike(HASH_PATTERN)).collect()] == [True, False]
