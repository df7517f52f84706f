"""Streams resume from their checkpoint without losing or repeating rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from chartsmith.plans.loads import quarantine_path, read_snapshot
from chartsmith.streaming import snapshots
from chartsmith.streaming.jobs import ingest_responses
from chartsmith.streaming.landing import read_landing, response_stream
from chartsmith.streaming.snapshots import run_snapshot_stream
from responses_fixture import body, frame, response, track

DAY = dt.datetime(2024, 2, 1, 3, 0)


def _drop(spark, rows, folder, name):
    frame(spark, rows).coalesce(1).write.parquet(f"{folder}/{name}")


def test_ingest_resumes_without_duplicates(spark, scratch):
    source, landing = scratch + "/source", scratch + "/landing"
    first = [response(i, "A", "AR", DAY + dt.timedelta(hours=i), body([track(f"t{i}")])) for i in range(4)]
    _drop(spark, first + [first[1]], source, "a")
    ingest_responses(spark, source + "/*", landing, scratch + "/ck")
    late = [response(9, "A", "AR", DAY + dt.timedelta(hours=1, minutes=5), "{}", status=429)]
    _drop(spark, late + [first[2]], source, "b")
    ingest_responses(spark, source + "/*", landing, scratch + "/ck")
    ids = sorted(r.response_id for r in read_landing(spark, landing).collect())
    assert ids == [0, 1, 2, 3, 9]


def test_incremental_rebuild_follows_late_rows(spark, scratch, monkeypatch):
    source, target = scratch + "/source", scratch + "/target"

    def run():
        run_snapshot_stream(spark, response_stream(spark, source + "/*"), target).awaitTermination()
        return sorted((r.id_song, r.country_code) for r in read_snapshot(spark, target).collect())

    _drop(spark, [response(1, "A", "AR", DAY, body([track("early")])), response(2, "A", "BR", DAY, body([track("other")])),
                  response(3, "A", "US", DAY, body([track("next day")]), landed=DAY)], source, "a")
    assert run() == [("early", "AR"), ("next day", "US"), ("other", "BR")]
    # A response fetched later the same day lands late and replaces its request's tracks; one
    # fetched before it, a rejected one and a copy change nothing.
    late = [response(5, "A", "AR", DAY + dt.timedelta(hours=3), body([track("later"), track("more")])),
            response(4, "A", "AR", DAY + dt.timedelta(hours=1), body([track("between")])),
            response(6, "A", "BR", DAY + dt.timedelta(hours=4), None, status=429),
            response(2, "A", "BR", DAY, body([track("other")]))]
    _drop(spark, late, source, "b")
    # The run stops after the state was written, before the date is loaded.
    with monkeypatch.context() as broken:
        broken.setattr(snapshots, "load_parsed", lambda *args, **options: 1 / 0)
        with pytest.raises(StreamingQueryException):
            run()
    expected = [("later", "AR"), ("more", "AR"), ("next day", "US"), ("other", "BR")]
    assert run() == expected == run()
    rejected = spark.read.parquet(quarantine_path(target)).collect()
    assert [(r.response_id, r.reason) for r in rejected] == [(6, "status")]
    # An empty answer takes a request's tracks away.
    _drop(spark, [response(7, "A", "AR", DAY + dt.timedelta(hours=9), body([]))], source, "c")
    assert run() == expected[2:]


def test_watermark_drops_rows_later_than_a_day(spark, scratch):
    from chartsmith.streaming.jobs import windowed_fetch_counts
    source, sink = scratch + "/source", scratch + "/sink"

    def run():
        counts = windowed_fetch_counts(response_stream(spark, source + "/*"))
        (counts.writeStream.outputMode("append").format("parquet").option("path", sink)
         .option("checkpointLocation", sink + "_checkpoint").trigger(availableNow=True)
         .start().awaitTermination())
    _drop(spark, [response(1, "A", "AR", DAY, "{}"), response(2, "A", "AR", DAY + dt.timedelta(days=3), "{}")],
          source, "a")
    run()
    # Fetched long before the watermark: dropped.  Fetched after it: counted.
    _drop(spark, [response(3, "A", "AR", DAY + dt.timedelta(hours=1), "{}"),
                  response(4, "A", "AR", DAY + dt.timedelta(days=5), "{}")], source, "b")
    run()
    _drop(spark, [response(5, "A", "AR", DAY + dt.timedelta(days=9), "{}")], source, "c")
    run()
    windows = sorted((r.window_start, r.responses) for r in spark.read.parquet(sink).collect())
    assert windows == [(DAY, 1), (DAY + dt.timedelta(days=3), 1), (DAY + dt.timedelta(days=5), 1)]
