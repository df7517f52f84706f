"""Quality gates: counts, uniqueness, column rules and key conflicts.

Gates are computed as one aggregate each and collect only counts and a bounded
sample of offenders to the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class GateError(RuntimeError):
    """A snapshot failed a check and must not be loaded."""


def row_count(df: DataFrame) -> int:
    return df.agg(F.count(F.lit(1)).alias("n")).first()["n"]


def distinct_count(df: DataFrame, keys: Sequence[str]) -> int:
    """Exact number of distinct key tuples; a NULL key counts as one value."""
    return df.agg(F.count_distinct(F.struct(*keys)).alias("n")).first()["n"]


def require_non_empty(df: DataFrame, what: str = "snapshot") -> None:
    if df.isEmpty():
        raise GateError(f"the {what} is empty")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key tuples occurring more than once, with their count."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1")


def require_unique(df: DataFrame, keys: Sequence[str], sample: int = 20) -> None:
    """Raise naming up to ``sample`` offending keys unless every key tuple is unique."""
    offenders = duplicate_keys(df, keys).limit(sample).collect()
    if offenders:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in offenders)
        raise GateError(f"keys {list(keys)} are not unique, for example: {shown}")


def column_violations(df: DataFrame, rules: Sequence[tuple[str, int | None, bool]],
                      group_cols: Sequence[str] = ()) -> DataFrame:
    """Count, per group and column, NULLs in required columns and over-long strings.

    ``rules`` holds ``(column, max_length or None, nullable)``.  Everything is one
    aggregate with map-side partial aggregation; the result is unpivoted to
    ``(group..., column_name, null_count, over_length)``.
    """
    aggs = []
    for name, max_len, _nullable in rules:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"{name}__null"))
        over = F.count_if(F.length(name) > max_len) if max_len else F.lit(0).cast("bigint")
        aggs.append(over.alias(f"{name}__over"))
    wide = df.groupBy(*group_cols).agg(*aggs)
    stacked = ", ".join(f"'{name}', `{name}__null`, `{name}__over`" for name, _, _ in rules)
    return wide.selectExpr(*group_cols, f"stack({len(rules)}, {stacked}) "
                                        "AS (column_name, null_count, over_length)")


def split_by_status(df: DataFrame, status_col: str = "status",
                    accepted: int = 200) -> tuple[DataFrame, DataFrame]:
    """Split responses into accepted (status exactly ``accepted``) and rejected (anything
    else, NULL included)."""
    ok = F.col(status_col).eqNullSafe(accepted)
    return df.where(ok), df.where(~ok)


def key_conflicts(batch: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key already exists in the target."""
    return batch.join(target.select(*keys).distinct(), list(keys), "left_semi")
