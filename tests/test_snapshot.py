"""The daily snapshot: response choice, entry validation, market labels and loads."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from chartsmith.operators.quality import GateError
from chartsmith.plans import responses as R
from chartsmith.plans.loads import (backfill_snapshot, deal_by_market, load_snapshot, quarantine_path,
                                    read_snapshot, staged_rows)
from responses_fixture import body, frame, response, track

DAY = dt.datetime(2024, 1, 1, 3, 0)


def test_market_travels_with_each_response(spark):
    # A short first response must not shift the market of any later row.
    rows = [response(1, "A", "AR", DAY, body([track(f"a{i}") for i in range(9)])),
            response(2, "B", "AR", DAY, body([track(f"b{i}") for i in range(10)])),
            response(3, "A", "BR", DAY, body([track(f"a{i}") for i in range(10)])),
            response(4, "B", "BR", DAY, body([track(f"b{i}") for i in range(11)]))]
    snap = R.build_snapshot(frame(spark, rows)).collect()
    assert len(snap) == 9 + 10 + 10 + 11
    by_key = {r.alternate_key: r.country_code for r in snap}
    assert by_key["a0AR"] == "AR" and by_key["a0BR"] == "BR" and by_key["b10BR"] == "BR"


def test_latest_usable_response_wins_and_copies_collapse(spark):
    rows = [response(1, "A", "AR", DAY, body([track("old")])),
            response(2, "A", "AR", DAY + dt.timedelta(hours=2), body([track("new")])),
            response(2, "A", "AR", DAY + dt.timedelta(hours=2), body([track("new")])),
            response(3, "A", "AR", DAY + dt.timedelta(hours=5), '{"error":{"status":500}}', status=500),
            response(4, "A", "AR", DAY + dt.timedelta(hours=6), '{"tracks": [', status=200)]
    snap = R.build_snapshot(frame(spark, rows)).collect()
    assert [(r.id_song, r.timestamp_) for r in snap] == [("new", DAY + dt.timedelta(hours=2))]


def test_every_rejection_has_its_reason(spark):
    long_album = "x" * 151
    rows = [response(1, "A", "AR", DAY, body([
                track("ok1", album="y" * 150),
                track("nodur", duration=None),
                track("quoted", popularity="7"),
                track("huge", popularity=3000000000),
                track("noalbum", drop=("album",)),
                track("long", album=long_album),
                track("shared", featured=("B",)),
            ])),
            response(2, "B", "AR", DAY, body([track("shared", artist="A", featured=("B",))])),
            response(3, "C", "AR", DAY, '{"error":{"status":401}}', status=401),
            response(4, "D", "AR", DAY, None, status=None),
            response(5, "E", "AR", DAY, '<html>oops</html>'),
            response(5, "E", "AR", DAY, '<html>oops</html>')]
    staged = staged_rows(R.parse_track_responses(frame(spark, rows)))
    got = {(r.response_id, r.track_pos): r.reason for r in staged.collect()}
    assert got == {(1, 0): None, (1, 1): "null", (1, 2): "type", (1, 3): "type", (1, 4): "null",
                   (1, 5): "length", (1, 6): "duplicate", (2, 0): "duplicate",
                   (3, None): "status", (4, None): "status", (5, None): "body"}


@pytest.mark.parametrize(("odd_code", "shuffles"), [("XUS", 1), ("S", 1), ("", 2)])
def test_responses_dealt_by_market_are_shuffled_once(spark, odd_code, shuffles):
    # Made up so that two markets, one with an odd code, share the key aXUS.
    shared = "aXUS".removesuffix(odd_code)
    rows = [response(1, "A", "US", DAY, body([track("aX"), track("b")])),
            response(2, "B", odd_code, DAY, body([track(shared), track("c")])),
            response(3, "A", "US", DAY - dt.timedelta(hours=1), body([track("old")])),
            response(4, "A", "US", DAY, "{}", status=500)]
    dealt, columns = deal_by_market(R.parse_track_responses(frame(spark, rows)))
    staged = staged_rows(dealt, columns)
    assert {(r.response_id, r.track_pos): r.reason for r in staged.collect()} == {
        (1, 0): "duplicate", (1, 1): None, (2, 0): "duplicate", (2, 1): None, (4, None): "status"}
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        staged_rows(dealt, columns).explain()
    assert out.getvalue().count("Exchange ") == shuffles


def _day(i, offset_hours=0):
    return DAY + dt.timedelta(days=i, hours=offset_hours)


def _rows(version):
    return [response(10 * d + version, "A", "AR", _day(d, version), body([track(f"t{d}v{version}")]))
            for d in range(3)]


def _table(spark, target):
    return sorted(tuple(r) for r in read_snapshot(spark, target).collect())


def test_rerun_changes_nothing_and_quarantine_sits_next_to_target(spark, scratch):
    rows = _rows(0) + [response(99, "Z", "AR", DAY, "{}", status=503)]
    load_snapshot(spark, frame(spark, rows), scratch)
    first = _table(spark, scratch)
    load_snapshot(spark, frame(spark, rows), scratch)
    assert _table(spark, scratch) == first and len(first) == 3
    quarantine = spark.read.parquet(quarantine_path(scratch)).collect()
    assert [(q.response_id, q.reason) for q in quarantine] == [(99, "status")]


def test_backfill_replaces_only_its_range(spark, scratch):
    load_snapshot(spark, frame(spark, _rows(0)), scratch)
    backfill_snapshot(spark, frame(spark, _rows(0) + _rows(1)), scratch,
                      dt.date(2024, 1, 2), dt.date(2024, 1, 2))
    ids = {r.process_date: r.id_song for r in read_snapshot(spark, scratch).collect()}
    assert ids == {dt.date(2024, 1, 1): "t0v0", dt.date(2024, 1, 2): "t1v1", dt.date(2024, 1, 3): "t2v0"}


def test_nothing_loadable_fails_before_any_write(spark, scratch):
    load_snapshot(spark, frame(spark, _rows(0)), scratch)
    before = _table(spark, scratch)
    bad = [response(7, "A", "AR", _day(0, 9), "{}", status=500)]
    with pytest.raises(GateError):
        load_snapshot(spark, frame(spark, bad), scratch)
    assert _table(spark, scratch) == before


def test_snapshot_plan_runs_without_python(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        R.build_snapshot(frame(spark, _rows(0))).explain("formatted")
    plan = out.getvalue()
    python_nodes = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"]
    assert "Window" in plan and not any(node in plan for node in python_nodes)


def test_entries_keep_order_and_duplicates(spark):
    rows = [response(1, "A", "AR", DAY, body([track("x"), track("y"), track("x")]))]
    entries = R.response_entries(frame(spark, rows)).orderBy("track_pos").collect()
    assert [(e.track_pos, e.id_song) for e in entries] == [(0, "x"), (1, "y"), (2, "x")]
    assert R.response_entries(frame(spark, [response(2, "A", "AR", DAY, body([]))])).count() == 0
    one = R.response_entries(frame(spark, rows)).where(F.col("track_pos") == 0).first()
    assert one.artist_ids == ["id-Lead"]


def test_unresolved_names_fail_after_side_table(spark, scratch):
    from chartsmith.plans.search import require_resolved
    resolution = spark.createDataFrame(
        [(0, "Known", "id0", "Known", True), (1, "Nobody", None, None, False)],
        "artist_pos long, name string, artist_id string, hit_name string, resolved boolean")
    with pytest.raises(GateError, match="Nobody"):
        require_resolved(spark, resolution, scratch)
    assert [r.name for r in spark.read.parquet(scratch).collect()] == ["Known"]


def test_credit_changes_between_fetches(spark, scratch):
    from chartsmith.plans.network import track_credit_changes
    # Made-up responses: the same track re-credited between two fetches.
    rows = [response(1, "A", "AR", DAY, body([track("t", featured=("B",))])),
            response(2, "A", "BR", DAY + dt.timedelta(hours=1), body([track("t", featured=("B",))])),
            response(3, "A", "AR", DAY + dt.timedelta(days=1), body([track("t", featured=("C",))]))]
    frame(spark, rows).write.parquet(scratch + "/track_responses.parquet")
    got = [(r.id_song, r.added, r.removed) for r in track_credit_changes(spark, scratch).collect()]
    assert got == [("t", ["id-C"], ["id-B"])]
