"""Inputs at the edges: part folders, emptied dates, long chains, odd text in files."""

from __future__ import annotations

import datetime as dt

import pytest

from chartsmith.operators.graph import connected_components, pagerank
from chartsmith.plans.loads import load_snapshot, read_snapshot
from chartsmith.sinks.csv import export_bulk_csv, read_bulk_csv
from chartsmith.streaming.jobs import response_stream_ingest
from responses_fixture import body, frame, response, track

DAY = dt.datetime(2024, 2, 1, 3, 0)


@pytest.mark.parametrize("files", [1, 3])
def test_stream_reads_a_folder_of_part_files(spark, scratch, files):
    rows = [response(i, "A", "AR", DAY, body([track(f"t{i}")])) for i in range(6)]
    frame(spark, rows).repartition(files).write.parquet(f"{scratch}/track_responses.parquet")
    assert response_stream_ingest(spark, scratch).count() == 6


def test_rebuild_empties_a_date_left_without_rows(spark, scratch):
    target = scratch + "/target"
    first = response(1, "A", " br", DAY, body([track("x")]))
    load_snapshot(spark, frame(spark, [first]), target)
    assert read_snapshot(spark, target).count() == 1  # a market of odd length blocks nothing
    newer = response(2, "A", " br", DAY + dt.timedelta(hours=1), body([]))
    load_snapshot(spark, frame(spark, [first, newer]), target, allow_empty=True)
    assert read_snapshot(spark, target).count() == 0


def test_components_of_a_long_chain(spark):
    n = 400
    nodes = spark.createDataFrame([(i,) for i in range(n + 1)], "id long")
    chain = [(i, i + 1) for i in range(1, n - 1)] + [(n - 1, 0)]
    found = connected_components(nodes, spark.createDataFrame(chain, "src long, dst long")).collect()
    assert {r.label for r in found if r.id < n} == {0}
    assert [r.label for r in found if r.id == n] == [n]


def test_pagerank_without_edges_or_nodes(spark):
    nodes, edges = spark.createDataFrame([(1,), (2,)], "id long"), spark.createDataFrame([], "src long, dst long, weight double")
    assert {r.rank for r in pagerank(nodes, edges).collect()} == {0.5}
    assert pagerank(nodes.limit(0), edges).count() == 0


def test_csv_keeps_carriage_returns_and_control_characters(spark, scratch):
    texts = ["a\r\nb", "c\rd", "\u0001", "", None]
    export_bulk_csv(spark.createDataFrame(list(enumerate(texts)), "n int, s string"), scratch + "/csv", ["n", "s"])
    found = {r.n: r.s for r in read_bulk_csv(spark, scratch + "/csv", "n int, s string").collect()}
    assert found == dict(enumerate(texts))
