"""Builders for small made-up top-tracks responses used by the tests."""

from __future__ import annotations

import datetime as dt
import json

from chartsmith.contract import TABLE_DDL

UTC = dt.timezone.utc


def track(tid, name="Song", artist="Lead", album="Album", popularity=50, duration=200000,
          link=None, featured=(), drop=()):
    """A made-up track object; ``drop`` lists fields to leave out."""
    obj = {"album": {"name": album, "album_type": "album"},
           "artists": [{"id": f"id-{artist}", "name": artist}] + [{"id": f"id-{f}", "name": f} for f in featured],
           "duration_ms": duration, "external_urls": {"web": link or f"https://tracks.example/{tid}"},
           "id": tid, "name": name, "popularity": popularity, "explicit": False}
    for field in drop:
        obj.pop(field, None)
    return obj


def body(tracks):
    return json.dumps({"href": "https://api.tracks.example/top", "tracks": tracks})


def response(rid, artist_id, cc, fetched, payload, status=200, landed=None):
    fetched = fetched if fetched.tzinfo else fetched.replace(tzinfo=UTC)
    return (rid, artist_id, cc, fetched, landed or fetched + dt.timedelta(minutes=1), status, payload)


def frame(spark, rows):
    return spark.createDataFrame(rows, TABLE_DDL["track_responses"])
