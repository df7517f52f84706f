"""Distinct tracks from daily summaries; all responses here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import compare
from chartsmith.plans import reach, sql
from chartsmith.plans.profiles import landing_schema_drift
from chartsmith.sinks.targets import read_target
from conftest import data_root
from responses_fixture import body, frame, response, track

DAY = dt.datetime(2024, 1, 1, 3)


def _rolling(spark, path) -> dict:
    rows = reach.rolling_tracks(read_target(spark, path, reach.SUMMARY_DDL)).collect()
    return {(r.country_code, r.process_date.day if r.process_date.month == 1 else 99): r.tracks for r in rows}


def test_new_days_and_late_rows_need_only_themselves(spark, scratch):
    first = [response(1, "A", "AR", DAY, body([track("a"), track("b"), track(None)])),
             response(2, "A", "BR", DAY, body([track(None)])), response(3, "A", "US", DAY, body([])),
             response(4, "A", "US", DAY, "{"), response(5, "A", "US", DAY, body([track("x")]), status=500)]
    reach.add_to_summaries(spark, frame(spark, first), scratch)
    assert _rolling(spark, scratch) == {("AR", 1): 2, ("BR", 1): 0}
    later = [response(6, "A", "AR", DAY + dt.timedelta(27), body([track("b"), track("c")])),
             response(7, "A", "AR", DAY + dt.timedelta(31), body([track("d")])),
             response(8, "A", "AR", DAY, body([track("late")]), landed=DAY + dt.timedelta(40))]
    for _ in range(2):  # a repeated run changes nothing
        reach.add_to_summaries(spark, frame(spark, later), scratch)
        assert _rolling(spark, scratch) == {("AR", 1): 3, ("BR", 1): 0, ("AR", 28): 4, ("AR", 99): 3}


def test_estimates_of_many_tracks(spark, scratch):
    rows = [response(i, "A", "US", DAY, body([{"id": f"t{i}-{j}"} for j in range(1000)])) for i in range(60)]
    reach.add_to_summaries(spark, frame(spark, rows), scratch)
    assert abs(_rolling(spark, scratch)["US", 1] - 60_000) < 0.05 * 60_000


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_rolling_counts_within_tolerance(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    got = {(r.country_code, r.process_date): r.tracks for r in reach.rolling_distinct_tracks(spark, data_dir).collect()}
    exact = {r[:2]: r[2] for r in compare.duck_rows(data_dir, sql.load("exact_rolling_distinct_tracks"),
                                                    ["country_code", "process_date", "tracks"])}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= (0.05 * n if n > 100 else 0) for k, n in exact.items())


def test_a_market_without_ids_and_texts_that_look_like_objects(spark, scratch):
    rows = [response(1, "A", "AR", DAY, '{"tracks":["{\\"a\\":1}", {"b":1,"a":{"c":2}}, [1], null, 5]}'),
            response(2, "A", "AR", DAY, '{"tracks":[{"a":"x","b":null}]}'), response(2, "A", "AR", DAY, '{"tracks":[{"a":"x","b":null}]}')]
    frame(spark, rows).write.parquet(f"{scratch}/track_responses.parquet")
    assert [(r.fields, r.entries) for r in landing_schema_drift(spark, scratch).collect()] == [(["a", "b"], 2)]
    assert [tuple(r) for r in reach.approx_distinct_tracks_per_market(spark, scratch).collect()] == [("AR", 0)]
