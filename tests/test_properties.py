"""Properties that must hold whatever the partitioning or the data size."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import random

from pyspark.sql import functions as F

from chartsmith.operators.ordering import with_row_index
from chartsmith.plans import responses as R
from chartsmith.plans.snapshot_reports import positional_market_labels
from responses_fixture import body, frame, response, track

DAY = dt.datetime(2024, 3, 1, 2, 0)


def _made_up_responses(seed: int, full: bool):
    rng = random.Random(seed)
    rows, rid = [], 0
    for market in ["US", "GB", "AR"]:
        for artist in ["A1", "A2", "A3", "A4"]:
            size = 10 if full else rng.choice([9, 10, 11])
            tracks = [track(f"{artist}-{market}-{i}", popularity=rng.randint(0, 100)) for i in range(size)]
            rid += 1
            rows.append(response(rid, artist, market, DAY + dt.timedelta(minutes=rid), body(tracks)))
    return rows


def test_snapshot_does_not_depend_on_partitioning(spark):
    rows = _made_up_responses(1, full=False)
    results = []
    for partitions in (1, 3, 7):
        df = frame(spark, rows).repartition(partitions)
        results.append(sorted(tuple(r) for r in R.build_snapshot(df).collect()))
    assert results[0] == results[1] == results[2] and len(results[0]) > 0


def _write_tables(spark, folder, rows):
    frame(spark, rows).write.parquet(f"{folder}/track_responses.parquet")
    spark.createDataFrame([(0, "US"), (1, "GB"), (2, "AR")], "market_pos int, country_code string") \
        .write.parquet(f"{folder}/market_codes.parquet")


def test_positional_labels_agree_only_on_full_responses(spark, scratch):
    _write_tables(spark, scratch + "/full", _made_up_responses(2, full=True))
    full = positional_market_labels(spark, scratch + "/full").collect()
    assert len(full) == 120 and not any(r.mismatch for r in full)
    # One short response in the first market shifts every later positional label.
    short = _made_up_responses(3, full=True)
    first = short[0]
    short[0] = first[:-1] + (body([track(f"s{i}") for i in range(9)]),)
    _write_tables(spark, scratch + "/short", short)
    labels = sorted(positional_market_labels(spark, scratch + "/short").collect(), key=lambda r: r.row_idx)
    assert [r.row_idx for r in labels] == list(range(1, 120))
    assert [r.row_idx for r in labels if r.mismatch] == [40, 80]
    assert (labels[39].carried_code, labels[39].positional_code) == ("GB", "US")


def test_row_index_only_orders_the_sizes_of_ranges_in_one_task(spark):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        with_row_index(spark.range(1000), ["id"]).explain()
    plan = out.getvalue()
    assert plan.count("SinglePartition") == 1 and plan.count("hashpartitioning(_range") == 1
