"""Jobs without reference SQL, against answers worked out in plain Python from the same tables."""

from __future__ import annotations

import datetime as dt
import json
import urllib.parse
from collections import defaultdict

import duckdb
import numpy as np

from chartsmith.plans import network, publishing, search, seeds
from test_operators import levenshtein


def table(data_dir: str, name: str, columns: str) -> list[tuple]:
    return duckdb.sql(f"SELECT DISTINCT {columns} FROM '{data_dir}/{name}.parquet'").fetchall()


def norm(text: str) -> str:
    return " ".join(text.split()).lower()


def credit_lists(data_dir: str) -> list[tuple]:
    """(track id, credited artist ids) of every landed track."""
    found = set()
    for status, text in table(data_dir, "track_responses", "status, body"):
        try:
            tracks = json.loads(text)["tracks"] if status == 200 else []
        except (TypeError, ValueError, KeyError):
            continue
        found |= {(t.get("id"), tuple(a["id"] for a in t.get("artists") or [] if a.get("id"))) for t in tracks}
    return sorted(found, key=repr)


def test_search_addresses(spark, sf001):
    got = {(r.artist_pos, r.url.split("?q=")[1].split("&type")[0]) for r in seeds.search_request_urls(spark, sf001).collect()}
    assert got == {(pos, urllib.parse.quote(name, safe="")) for pos, name in
                   table(sf001, "seed_artists", "artist_pos, name") if name is not None}


def test_search_hit_quality(spark, sf001):
    expected = set()
    for sid, name, status, text in table(sf001, "search_responses", "search_id, query_name, status, body"):
        try:
            items = json.loads(text)["artists"]["items"] if status == 200 else []
        except (TypeError, ValueError, KeyError):
            continue
        if items:
            hit = items[0]["name"]
            quality = "exact" if hit == name else "normalised" if norm(hit) == norm(name) else "different"
            expected.add((sid, quality, levenshtein(norm(name), norm(hit))))
    got = search.search_hit_quality(spark, sf001).select("search_id", "quality", "distance").collect()
    assert {tuple(r) for r in got} == expected and expected


def test_catalog_lookup(spark, sf001):
    latest = {}
    for aid, name, at in table(sf001, "catalog_artists", "artist_id, name, updated_at"):
        if aid not in latest or at > latest[aid][0]:
            latest[aid] = (at, name.strip().lower())
    expected = {}
    for pos, name in table(sf001, "seed_artists", "artist_pos, name"):
        if name is not None:
            near = min((levenshtein(name.strip().lower(), n), aid) for aid, (_, n) in latest.items())
            expected[pos] = (near[1], near[0]) if near[0] <= 2 else (None, None)
    got = search.artist_name_lookup_catalog(spark, sf001).collect()
    assert {r.artist_pos: (r.artist_id, r.distance) for r in got} == expected


def test_collaboration_components(spark, sf001):
    parent: dict = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for _, ids in credit_lists(sf001):
        for other in ids:
            a, b = sorted((root(ids[0]), root(other)))
            parent[b] = a
    members = defaultdict(set)
    for artist in parent:
        members[root(artist)].add(artist)
    got = {(r.artist_id, r.component, r["size"]) for r in network.collaboration_components(spark, sf001).collect()}
    assert got == {(a, c, len(group)) for c, group in members.items() for a in group}


def test_forecast_beats_the_last_value_and_ignores_what_it_forecasts(spark, sf001):
    rows = duckdb.sql(f"""
        SELECT DISTINCT alternate_key, id_song, timestamp_, popularity FROM '{sf001}/song_history.parquet'
        QUALIFY timestamp_ = max(timestamp_) OVER (PARTITION BY alternate_key, timestamp_::DATE)""").fetchall()
    start = dt.datetime(2023, 12, 1)
    last = {}
    for key, song, at, popularity in sorted(rows, key=lambda r: (r[2], r[0])):
        if at < start:
            last[song] = popularity
    songs = {(key, at.date()): song for key, song, at, _ in rows if at >= start}
    got = publishing.popularity_forecast(spark, sf001).collect()
    assert {(r.alternate_key, r.day) for r in got} == set(songs) and len(got) == len(songs)
    known = [(r.popularity, r.predicted, last[songs[r.alternate_key, r.day]]) for r in got
             if songs[r.alternate_key, r.day] in last]
    actual, predicted, repeated = np.array(known, dtype=float).T
    assert np.abs(actual - predicted).mean() < np.abs(actual - repeated).mean()


def test_forecast_falls_back_from_track_to_artist_to_market(spark):
    schema = "id_song string, artist string, country_code string, day date, popularity int"
    day, start = dt.date(2023, 11, 30), dt.date(2023, 12, 1)
    known = spark.createDataFrame([("s", "a", "US", day, 10), ("t", "b", "BR", day, 40)], schema)
    wanted = spark.createDataFrame([("new", "a", "BR", start, 1), ("new", "new", "BR", start, 2),
                                    ("new", None, None, start, None)], schema)
    got = publishing.forecast_popularity(known, wanted, start).collect()
    assert {r.popularity: r.predicted for r in got} == {1: 10.0, 2: 40.0, None: 25.0}
    empty = publishing.forecast_popularity(known.limit(0), wanted, start).collect()
    assert [r.predicted for r in empty] == [0.0] * 3
