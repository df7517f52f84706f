"""Generic operators against brute-force versions on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chartsmith.operators.fuzzy import edit_distance_join, rare_segments
from chartsmith.operators.graph import connected_components, pagerank
from chartsmith.operators.nested import with_elements
from chartsmith.operators.ordering import (competition_rank, repeat_rows, top_k_per_group, with_row_index,
                                           zip_by_position)
from chartsmith.operators.quality import (GateError, column_violations, distinct_count, key_conflicts,
                                          require_non_empty, require_unique, row_count)
from chartsmith.operators.runs import consecutive_day_runs, sessionize
from chartsmith.contract import TRACK_ENTRY


def levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.integers(0, 40), min_size=0, max_size=60, unique=True), st.integers(1, 7))
def test_row_index_is_gap_free_in_order(spark, keys, partitions):
    df = spark.createDataFrame([(k, k % 5) for k in keys], "k int, g int").repartition(partitions)
    rows = with_row_index(df, ["k"]).collect()
    assert sorted((r.row_idx, r.k) for r in rows) == list(enumerate(sorted(keys), 1))


def test_row_index_splits_a_value_that_most_rows_share(spark):
    df = spark.range(20_000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(77).alias("hot"),
                                    F.hash("id").alias("tie"), "id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small ranges would be joined
    try:
        numbered = with_row_index(df, ["hot", F.col("tie").desc(), "id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows = numbered.select("row_idx", "hot", "tie", "id").collect()
    expected = sorted(rows, key=lambda r: (r.hot, -r.tie, r.id))
    assert [r.row_idx for r in expected] == list(range(1, 20_001))
    # The hot value alone would fill one range; sampled splitters keep the ranges alike.
    sizes = [spark.read.parquet(path).count() for path in set(numbered.inputFiles())]
    assert len(sizes) > 1 and max(sizes) < 10_000


def test_zip_cuts_the_longer_side(spark):
    left = spark.createDataFrame([(p, f"a{p}") for p in [5, 1, 9, 3]], "p long, name string")
    right = spark.createDataFrame([(0, "AR"), (1, "BR")], "q int, cc string")
    out = zip_by_position(left, right, ["p"], ["q"]).orderBy("idx").collect()
    assert [(r.idx, r.p, r.cc) for r in out] == [(1, 1, "AR"), (2, 3, "BR")]


@pytest.mark.parametrize("n", [-1, 0, 1, 3])
def test_repeat_rows_blocks(spark, n):
    df = spark.createDataFrame([(2, "BR"), (0, "AR")], "pos int, cc string")
    out = repeat_rows(df, ["pos"], n).orderBy("ordinal").collect()
    expected = [(i + 1, c) for i, c in enumerate(["AR"] * max(n, 0) + ["BR"] * max(n, 0))]
    assert [(r.ordinal, r.cc) for r in out] == expected


def test_top_k_per_group_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("a", "t1", 5), ("a", "t2", 5), ("a", "t3", 9), ("b", "t4", 1)],
                               "g string, id string, pop int")
    out = top_k_per_group(df, ["g"], [F.col("pop").desc(), F.col("id")], 2).collect()
    assert sorted((r.g, r.rank, r.id) for r in out) == [("a", 1, "t3"), ("a", 2, "t1"), ("b", 1, "t4")]


def test_sessionize_matches_brute_force(spark):
    rng = random.Random(7)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up event times: dense bursts that cross hour boundaries, plus isolated events.
    times, t = [], 0
    for _ in range(300):
        t += rng.choice([1, 30, 200, 590, 600, 601, 1500, 4000])
        times.append(base + dt.timedelta(seconds=t))
    df = spark.createDataFrame([(i, ts, "k" if i % 3 else "j") for i, ts in enumerate(times)],
                               "id int, ts timestamp, key string")
    for keys, bucket in (([], 3_600_000_000), (["key"], 3_600_000_000), ([], 240_000_000),
                         (["key"], 60_000_000)):
        tagged = sessionize(df, "ts", 600, keys, bucket_micros=bucket)
        got = {r.id: r.s for r in tagged.select("id", F.unix_micros("session_start").alias("s")).collect()}
        groups: dict = {}
        for i, ts in enumerate(times):
            groups.setdefault("k" if (i % 3 and keys) else ("j" if keys else "all"), []).append((ts, i))
        for events in groups.values():
            events.sort()
            start, prev = None, None
            for ts, i in events:
                if prev is None or (ts - prev).total_seconds() > 600:
                    start = ts
                assert got[i] == int(start.timestamp()) * 1_000_000 + start.microsecond
                prev = ts


def test_consecutive_day_runs(spark):
    days = [dt.date(2024, 1, d) for d in [1, 2, 3, 5, 6, 9]]
    df = spark.createDataFrame([("k", d) for d in days], "key string, day date")
    got = {r.day: r.run_start for r in consecutive_day_runs(df, ["key"], "day").collect()}
    assert got == {days[0]: days[0], days[1]: days[0], days[2]: days[0],
                   days[3]: days[3], days[4]: days[3], days[5]: days[5]}


def test_edit_distance_join_finds_every_close_pair(spark):
    rng = random.Random(3)
    alphabet = "abcé "
    words = ["", "a", "ab", "ba", "abc", "abc"] + ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9)))
                                                 for _ in range(60)]
    # Longer texts, each with a few edits of another one.
    for base in ["".join(rng.choice(alphabet) for _ in range(rng.randint(9, 30))) for _ in range(12)]:
        for edits in (0, 1, 2, 3):
            word = list(base)
            for _ in range(edits):
                at = rng.randrange(len(word))
                word[at:at + rng.randint(0, 1)] = rng.choices(alphabet, k=rng.randint(0, 1))
            words.append("".join(word))
    left = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "li int, l string")
    right = spark.createDataFrame([(i, w) for i, w in enumerate(words)], "ri int, r string")
    got = {(r.li, r.ri, r.distance) for r in edit_distance_join(left, right, "l", "r", 2).collect()}
    expected = {(i, j, levenshtein(a, b)) for i, a in enumerate(words) for j, b in enumerate(words)
                if levenshtein(a, b) <= 2}
    assert got == expected


def test_texts_that_begin_alike_do_not_meet_in_one_key(spark):
    rng = random.Random(6)
    ends = {"".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(3000)}
    names = [f"various artists - {e}" for e in ends]
    keys = rare_segments(spark.createDataFrame([(n,) for n in names], "r string"), "r", 2)
    assert keys.groupBy("_l", "_i", "_seg").count().agg(F.max("count")).first()[0] < 30
    typed = [n[:5] + "x" + n[6:-1] for n in names[:40]]
    found = edit_distance_join(spark.createDataFrame([(n,) for n in typed], "l string"),
                               spark.createDataFrame([(n,) for n in names], "r string"), "l", "r", 2)
    assert {(r.l, r.r) for r in found.collect()} == {(t, n) for t in typed for n in names if n[-9:-7] in t and levenshtein(t, n) <= 2}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:02d}" for i in range(40)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(30)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    got = {r.id: r.label for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    members: dict = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    assert got == {n: min(members[find(n)]) for n in nodes}


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(5)
    n = 12
    edges = {(rng.randrange(n), rng.randrange(n)) for _ in range(25)}
    edges = [(a, b, float(rng.randint(1, 3))) for a, b in edges if a != b]
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[a, b] = x
    out = w.sum(1)
    r = np.full(n, 1 / n)
    for _ in range(3000):
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * ((r[out > 0] / out[out > 0]) @ w[out > 0] + dangling / n)
    got = {row.id: row.rank for row in pagerank(
        spark.createDataFrame([(i,) for i in range(n)], "id int"),
        spark.createDataFrame(edges, "src int, dst int, weight double")).collect()}
    assert max(abs(got[i] - r[i]) for i in range(n)) < 1e-8
    assert abs(sum(got.values()) - 1) < 1e-9


def test_quality_gates(spark):
    df = spark.createDataFrame([("k1", "x" * 3), ("k1", None), ("k2", "y")], "key string, v string")
    with pytest.raises(GateError, match="k1"):
        require_unique(df, ["key"])
    require_unique(df.where("key = 'k2'"), ["key"])
    with pytest.raises(GateError):
        require_non_empty(df.where("false"))
    got = {r.column_name: (r.null_count, r.over_length)
           for r in column_violations(df, [("v", 2, False), ("key", None, False)]).collect()}
    assert got == {"v": (1, 1), "key": (0, 0)}


# Made-up response bodies covering each way a payload can fail.
BODIES = {
    '{"tracks":[{"id":"a","popularity":5}]}': "ok",
    '{"tracks":[]}': "ok",
    '{"tracks":[{"id":"a","popularity":"7"}]}': "bad_value",
    '{"tracks":[{"id":"a","popularity":3000000000}]}': "bad_value",
    '{"tracks":[{"id":"a","popularity":5}': "malformed",
    '<html><body>502 Bad Gateway</body></html>': "malformed",
    '{"error":{"status":429}}': "no_array",
    '{"tracks":"none"}': "no_array",
    '[1, 2]': "no_array",
    '42': "no_array",
    'null': "no_array",
    '{"tracks":["x"]}': "bad_value",
    '{"tracks":[]} and more': "malformed",
    '{"tracks":[]}} x': "malformed",
    '{"tracks":[]},"x":1': "malformed",
    '{"tracks":[]}]': "malformed",
    '{"tracks":[]}]}': "malformed",
    '{"tracks":[]}],"x":[1': "malformed",
    '{"tracks":[]},{"tracks":[]}': "malformed",
    '{"tracks":[]}, ': "malformed",
    '"tracks"] x': "malformed",
    "{'tracks':[]}": "malformed",
    '': "malformed",
}


def test_payload_outcomes(spark):
    df = spark.createDataFrame([(b,) for b in BODIES] + [(None,)], "body string")
    read = with_elements(df, "body", "tracks", TRACK_ENTRY, "tracks", "outcome")
    assert {r.body: r.outcome for r in read.collect()} == {**BODIES, None: "malformed"}


def test_an_odd_element_costs_only_itself(spark):
    text = '{"tracks":["x", {"id":"a","popularity":5}, [1], {"id":"b","popularity":5.0}, null]}'  # made up
    df = spark.createDataFrame([(text,)], "body string")
    row = with_elements(df, "body", "tracks", TRACK_ENTRY, "tracks", "outcome").first()
    assert row.outcome == "bad_value"
    assert [(t and t.id, t and t.popularity) for t in row.tracks] == [
        (None, None), ("a", 5), (None, None), ("b", None), (None, None)]


def test_competition_rank_shares_places_and_keeps_nulls(spark):
    df = spark.createDataFrame([("m", 5), ("m", 9), ("m", 9), ("m", None), (None, 1), (None, 1)], "k string, v int")
    got = sorted((str(r.k), str(r.v), r["rank"]) for r in competition_rank(df, ["k"], "v").collect())
    assert got == [("None", "1", 1), ("None", "1", 1), ("m", "5", 3), ("m", "9", 1), ("m", "9", 1), ("m", "None", 4)]


def test_row_and_key_counts(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 1), (None, None)], "k string, n int")
    assert row_count(df) == 4 and distinct_count(df, ["k"]) == 2 and distinct_count(df, ["k", "n"]) == 3
    batch = spark.createDataFrame([("a",), ("b",)], "k string")
    assert [r.k for r in key_conflicts(batch, df, ["k"]).collect()] == ["a"]


def test_schema_conforming_and_status_split(spark):
    from chartsmith.operators.nested import conform_schema
    from chartsmith.operators.quality import split_by_status
    raw = spark.createDataFrame([("t1", "7", 200), ("t2", "x", 500), ("t3", None, None)],
                                "a string, b string, c int")
    typed = conform_schema(raw, "id_song string, popularity int, status int")
    assert typed.columns == ["id_song", "popularity", "status"]
    ok, bad = split_by_status(typed)
    assert [r.id_song for r in ok.collect()] == ["t1"]
    assert sorted(r.id_song for r in bad.collect()) == ["t2", "t3"]


def test_first_hit_union_and_load_stamp(spark):
    from chartsmith.functions import load_timestamp
    from chartsmith.operators.dedupe import first_hit, union_batches
    hits = spark.createDataFrame([("q", 2, "b"), ("q", 1, "a"), ("r", 5, "c")], "key string, pos int, id string")
    got = {r.key: r.hit for r in first_hit(hits, "key", [F.col("pos")], F.col("id")).collect()}
    assert got == {"q": "a", "r": "c"}
    assert union_batches(hits, hits).count() == 6
    run = dt.datetime(2024, 1, 1, 3, 4, 5, 123456, tzinfo=dt.timezone.utc)
    stamped = hits.select(load_timestamp(run).alias("ts")).distinct().collect()
    assert [r.ts for r in stamped] == [run.replace(tzinfo=None)]


def test_period_turnover_counts(spark):
    from chartsmith.operators.sets import period_turnover
    rows = [("g", 1, "a"), ("g", 1, "b"), ("g", 1, "b"), ("g", 3, "b"), ("g", 3, "c"), ("h", 2, "x")]
    out = period_turnover(spark.createDataFrame(rows, "g string, p int, m string"), ["g"], "p", "m").collect()
    assert [(r.g, r.p, r.prev_period, r.added, r.dropped, r.kept) for r in out] == [("g", 3, 1, 1, 1, 1)]
    assert abs(out[0].turnover - 2 / 3) < 1e-12
