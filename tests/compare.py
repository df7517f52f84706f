"""Compare a Spark result with a DuckDB reference query as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["market_codes", "seed_artists", "catalog_artists", "search_responses",
          "track_responses", "song_history"]


def duck_rows(data_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) q")
    return rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def diff(spark_rows: list[tuple], duck: list[tuple], limit: int = 5) -> str:
    """Empty string when equal as multisets, else a short description."""
    a = Counter(tuple(_norm(x) for x in r) for r in spark_rows)
    b = Counter(tuple(_norm(x) for x in r) for r in duck)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark {sum(a.values())} rows, reference {sum(b.values())} rows\n"
            f"only in spark: {only_a}\nonly in reference: {only_b}")
