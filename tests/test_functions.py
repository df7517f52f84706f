"""Column helpers against plain-Python definitions."""

from __future__ import annotations

import datetime as dt
import re
import urllib.parse

from pyspark.sql import functions as F

from chartsmith.functions import (collapse_spaces, composite_key, percent_encode, status_class,
                                  trim_lower, utc_date, utc_hour, utc_wall_clock)

# Made-up names exercising characters that break naive query strings.
NAMES = ["Sa & Jabouxtain", "#1 Fan", "  padded\tname ", "ハヤスロ", "Wól Léart", "a+b*c~d",
         "quote\"s", "percent%20", "", "emoji 🎵 band", "Beyoncé"]


def test_percent_encode_matches_rfc3986(spark):
    rows = spark.createDataFrame([(n,) for n in NAMES], "name string").select(
        "name", percent_encode(F.col("name")).alias("enc")).collect()
    for r in rows:
        assert r.enc == urllib.parse.quote(r.name, safe="")
        assert urllib.parse.unquote(r.enc) == r.name


def test_space_normalisation(spark):
    rows = spark.createDataFrame([(n,) for n in NAMES] + [(None,)], "name string").select(
        "name", collapse_spaces(F.col("name")).alias("c"), trim_lower(F.col("name")).alias("t")).collect()
    for r in rows:
        if r.name is None:
            assert r.c is None and r.t is None
            continue
        assert r.c == re.sub(r"\s+", " ", r.name.strip()).lower()
        assert r.t == r.name.strip().lower()


def test_utc_helpers_ignore_session_time_zone(spark):
    instants = [dt.datetime(2024, 3, 10, 23, 59, 59, 999999, tzinfo=dt.timezone.utc),
                dt.datetime(2024, 3, 11, 0, 0, 0, 1, tzinfo=dt.timezone.utc),
                dt.datetime(2023, 12, 31, 23, 30, tzinfo=dt.timezone.utc)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([(t,) for t in instants], "ts timestamp")
        rows = df.select(utc_date(F.col("ts")).alias("d"),
                         F.unix_micros(utc_hour(F.col("ts"))).alias("h"),
                         utc_wall_clock(F.col("ts")).alias("w")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    for t, r in zip(instants, rows):
        assert r.d == t.date()
        assert r.h == int(t.replace(minute=0, second=0, microsecond=0).timestamp()) * 1_000_000
        assert r.w == t.replace(tzinfo=None)


def test_composite_key_and_status_class(spark):
    rows = spark.createDataFrame([("t1", "AR", 200), (None, "AR", 429), ("t2", "US", None),
                                  ("t3", "BR", 503), ("t4", "MX", 302)],
                                 "id string, cc string, status int").select(
        composite_key(F.col("id"), F.col("cc")).alias("k"),
        composite_key(F.col("id"), F.col("cc"), sep="|").alias("k2"),
        status_class(F.col("status")).alias("s")).collect()
    assert [r.k for r in rows] == ["t1AR", None, "t2US", "t3BR", "t4MX"]
    assert rows[0].k2 == "t1|AR"
    assert [r.s for r in rows] == ["ok", "client", "timeout", "server", "other"]
