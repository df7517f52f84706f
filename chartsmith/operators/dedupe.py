"""Pick one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key group under ``order`` (pass descending columns).

    Planned as a window ``row_number() = 1``; Spark adds a partial group limit before
    the shuffle, so each task ships at most one candidate per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows equal in ``keys`` are identical copies."""
    return df.dropDuplicates(list(keys))


def first_hit(hits: DataFrame, key: str, order: Sequence[Column], value: Column,
              out: str = "hit") -> DataFrame:
    """Per ``key``, ``value`` of the first row under ``order`` (ascending columns).

    A grouped ``min_by`` over a struct of the ordering columns, combined map-side.
    """
    return hits.groupBy(key).agg(F.min_by(value, F.struct(*order)).alias(out))


def union_batches(*batches: DataFrame) -> DataFrame:
    """Stack batches with the same columns (matched by name), keeping duplicates."""
    result = batches[0]
    for batch in batches[1:]:
        result = result.unionByName(batch)
    return result
