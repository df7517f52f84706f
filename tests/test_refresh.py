"""The run from seed names to the loaded snapshot, with made-up answers."""

from __future__ import annotations

import datetime as dt
import json
import sys
import urllib.parse

import pytest
import responses_fixture
from pyspark import cloudpickle

from chartsmith.contract import SNAPSHOT_NAMES
from chartsmith.operators.quality import GateError
from chartsmith.plans.loads import quarantine_path
from chartsmith.plans.refresh import api_caller, refresh_snapshot
from responses_fixture import body, track

# Tasks cannot import the test modules, so the transports travel to them whole.
for module in (sys.modules[__name__], responses_fixture):
    cloudpickle.register_pickle_by_value(module)

RUN = dt.datetime(2025, 1, 1, 6, 30)


def answer(url: str):
    """Made-up API: knows every artist but "Nobody"; the market BR always fails."""
    parts = urllib.parse.urlparse(url)
    query = urllib.parse.parse_qs(parts.query)
    if parts.path.endswith("/search"):
        name = query["q"][0]
        items = [] if name == "Nobody" else [{"id": f"id-{name}", "name": name}]
        return 200, json.dumps({"artists": {"items": items}})
    if query["market"] == ["BR"]:
        return None, None
    artist = parts.path.split("/")[-2]
    return 200, body([track(f"{artist}-{i}") for i in range(3)] + [track("shared"), track("x", drop=("album",))])


def refuse(url: str):
    raise AssertionError(f"called again: {url}")


def run(spark, folder, transport, names=("Ana", "Bo & Co"), **options):
    seeds = spark.createDataFrame([(i, n, None) for i, n in enumerate([*names, None])],
                                  "artist_pos bigint, name string, added_at timestamp")
    markets = spark.createDataFrame([(1, "US"), (2, "BR"), (3, "us"), (4, "US"), (5, None)],
                                    "market_pos int, country_code string")
    call = api_caller(transport, 2)
    return refresh_snapshot(spark, seeds, markets, call, call, folder, RUN, **options)


def test_a_run_loads_valid_tracks_and_can_be_repeated(spark, scratch):
    first = [tuple(r) for r in run(spark, scratch, answer).select(*SNAPSHOT_NAMES).collect()]
    assert {(r[2], r[9], r[10]) for r in first} == {
        (f"id-{a}-{i}", "US", RUN) for a in ("Ana", "Bo & Co") for i in range(3)}
    rejected = spark.read.parquet(quarantine_path(f"{scratch}/snapshot")).collect()
    assert sorted(r.reason for r in rejected) == ["duplicate"] * 2 + ["null"] * 2 + ["status"] * 2
    again = [tuple(r) for r in run(spark, scratch, refuse).select(*SNAPSHOT_NAMES).collect()]
    assert sorted(again) == sorted(first)


def test_unresolved_names_are_listed_and_stop_a_strict_run(spark, scratch):
    with pytest.raises(GateError, match="1 unresolved artist names.*Nobody"):
        run(spark, scratch, answer, names=("Ana", "Nobody"), strict=True)
    folder = f"{scratch}/runs/20250101T063000000000"
    assert [r.name for r in spark.read.parquet(f"{folder}/artists_unresolved").collect()] == ["Nobody"]
    with pytest.raises(Exception, match="tracks"):  # no track call was made
        spark.read.parquet(f"{folder}/tracks")
    assert run(spark, scratch, answer, names=("Ana", "Nobody")).count() == 4
