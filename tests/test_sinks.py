"""Writers read back what they wrote; table swaps and merges are repeatable."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from chartsmith.contract import WAREHOUSE_DDL, WAREHOUSE_NAMES
from chartsmith.plans.catalog import DIMENSION_NAMES, merge_dimension
from chartsmith.plans.loads import MERGED_NAMES, merge_history
from chartsmith.sinks.clustered import write_clustered
from chartsmith.sinks.csv import export_bulk_csv, read_bulk_csv
from chartsmith.sinks.jdbc import warehouse_column_types
from chartsmith.sinks.targets import replace_table

TS = dt.datetime(2024, 1, 1, 3, 4, 5, 123456)

# Made-up history rows with text that a careless CSV writer would damage.
TRICKY = [
    ("t1", ' padded, "quoted" ', "Lead", "Album", 50, None, "https://x/1", "AR", TS, "t1AR"),
    ("t2", "line\nbreak", "", "Album", 0, 1, "https://x/2", "BR", TS, "t2BR"),
    ("t3", "back\\slash", "Ärtist", "", 100, 2, "https://x/3", "US", TS, "t3US"),
    ("t3", "back\\slash", "Ärtist", "", 100, 2, "https://x/3", "US", TS, "t3US"),
]


def test_bulk_csv_round_trip(spark, scratch):
    df = spark.createDataFrame(TRICKY, WAREHOUSE_DDL)
    export_bulk_csv(df, scratch, WAREHOUSE_NAMES)
    back = read_bulk_csv(spark, scratch, WAREHOUSE_DDL).collect()
    assert sorted(tuple(r) for r in back) == sorted(TRICKY)
    local = scratch.removeprefix("file:")
    text = "".join(open(p).read() for p in glob.glob(local + "/part-*"))
    assert '"line\nbreak"' in text and '""quoted""' in text and "Lead" in text


def test_clustered_table_keeps_rows_and_layout(spark, scratch):
    df = spark.createDataFrame(TRICKY, WAREHOUSE_DDL)
    back = write_clustered(spark, df, "clustered_test", scratch, "artist", ["timestamp_", "country_code"], 4)
    assert sorted(tuple(r) for r in back.select(*WAREHOUSE_NAMES).collect()) == sorted(TRICKY)
    info = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED clustered_test").collect()}
    assert info["Bucket Columns"] == "[`artist`]"
    assert info["Sort Columns"] == "[`timestamp_`, `country_code`]"


def test_a_popular_key_is_written_as_several_sorted_files(spark, scratch):
    rows = spark.range(6000).selectExpr("if(id % 3 = 0, 'hot', concat('a', id % 50)) as artist", "(id * 7919) % 6000 as at")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small ranges would be joined
    try:
        back = write_clustered(spark, rows, "hot_test", scratch, "artist", ["at"], rows_per_bucket=500)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rows.collect()))
    info = {r.col_name: r.data_type for r in spark.sql("DESCRIBE TABLE EXTENDED hot_test").collect()}
    assert info["Num Buckets"] == "12"
    spans = []
    for path in glob.glob(scratch.removeprefix("file:") + "/part-*"):
        read = [tuple(r) for r in spark.read.parquet(path).collect()]
        assert [at for _, at in read] == sorted(at for _, at in read)
        spans += [(min(own), max(own), len(own)) for own in [[at for name, at in read if name == "hot"]] if own]
    assert len(spans) > 1 and max(n for *_, n in spans) < 2000
    assert all(a[1] < b[0] for a, b in zip(sorted(spans), sorted(spans)[1:]))


def test_replace_table_swaps_versions(spark, scratch):
    one = spark.createDataFrame([(1, "a")], "k int, v string")
    two = spark.createDataFrame([(1, "b"), (2, "c")], "k int, v string")
    assert replace_table(spark, one, "swap_test", scratch).count() == 1
    assert sorted(tuple(r) for r in replace_table(spark, two, "swap_test", scratch).collect()) == [(1, "b"), (2, "c")]


def test_merge_history_newest_load_wins(spark):
    day = dt.date(2024, 1, 1)

    def row(pop, name, ts):
        return ("kAR", day, "k", name, "A", "Al", pop, 1, "l", "AR", ts)
    current = spark.createDataFrame([row(10, "a", TS), row(20, "b", TS)], _merged_ddl())
    batch = spark.createDataFrame([row(5, "z", TS.replace(hour=9))], _merged_ddl())
    assert merge_history(current, current.limit(0)).first().song_name == "b"
    merged = merge_history(current, batch).collect()
    assert [(r.song_name, r.popularity) for r in merged] == [("z", 5)]


def _merged_ddl():
    types = {"load_date": "DATE", "popularity": "INT", "duration_ms": "INT", "timestamp_": "TIMESTAMP_NTZ"}
    return ", ".join(f"{n} {types.get(n, 'STRING')}" for n in MERGED_NAMES)


def test_dimension_merge_is_repeatable(spark, scratch):
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    ddl = ("artist_id STRING, name STRING, genres ARRAY<STRING>, followers BIGINT, popularity INT, "
           "updated_at TIMESTAMP, n_versions INT")
    first = spark.createDataFrame([("a", "Old", [], 1, 1, t0, 1)], ddl)
    newer = spark.createDataFrame([("a", "New", None, None, 2, t0 + dt.timedelta(days=1), 2),
                                   ("b", "Bee", ["pop"], 3, 3, t0, 1)], ddl)
    merge_dimension(spark, first, "dim_test", scratch)
    once = sorted(tuple(r) for r in merge_dimension(spark, newer, "dim_test", scratch).collect())
    twice = sorted(tuple(r) for r in merge_dimension(spark, newer, "dim_test", scratch)
                   .select(*DIMENSION_NAMES).collect())
    assert once == twice and [r[1] for r in once] == ["New", "Bee"]


def test_jdbc_target_types():
    types = warehouse_column_types()
    assert "album VARCHAR(150)" in types and "country_code VARCHAR(2)" in types
    assert "popularity INTEGER" in types and "timestamp_ TIMESTAMP" in types


def test_day_merge_rewrites_only_its_partition(spark, scratch):
    from chartsmith.plans.loads import merge_day_into
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)

    def row(key, day, pop, ts):
        return (key, day, "k", "name", "A", "Al", pop, 1, "l", "AR", ts)
    history = spark.createDataFrame([row("kAR", d1, 10, TS), row("kAR", d2, 20, TS.replace(day=2))],
                                    _merged_ddl())
    replace_table(spark, merge_history(history, history.limit(0)), "merge_test", scratch, ["load_date"])
    other = spark.sql("DESCRIBE FORMATTED merge_test PARTITION (load_date='2024-01-02')").collect()
    batch = spark.createDataFrame([row("kAR", d1, 55, TS.replace(hour=9)), row("nAR", d1, 1, TS)], _merged_ddl())
    once = sorted((r.alternate_key, r.load_date, r.popularity) for r in merge_day_into(spark, "merge_test", scratch, batch).collect())
    twice = sorted((r.alternate_key, r.load_date, r.popularity) for r in merge_day_into(spark, "merge_test", scratch, batch).collect())
    assert once == twice == [("kAR", d1, 55), ("kAR", d2, 20), ("nAR", d1, 1)]
    assert spark.sql("DESCRIBE FORMATTED merge_test PARTITION (load_date='2024-01-02')").collect() == other


def test_empty_day_merge_changes_nothing(spark, scratch):
    from chartsmith.plans.loads import merge_day_into
    history = spark.createDataFrame([("kAR", dt.date(2024, 1, 2), "k", "n", "A", "Al", 20, 1, "l", "AR", TS)],
                                    _merged_ddl())
    replace_table(spark, history, "merge_empty_test", scratch, ["load_date"])
    out = merge_day_into(spark, "merge_empty_test", scratch, history.limit(0))
    assert [r.popularity for r in out.collect()] == [20]
