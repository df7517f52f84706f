"""Runs of consecutive days and gap-based sessions.

Both are gaps-and-islands problems.  Runs are computed per key with one window.
Sessions over a time line use two levels so that no task sorts the whole line:
sessions are first found inside coarse time buckets, then only the bucket
boundaries (two summary rows per bucket) are stitched in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartsmith.functions.time import MICROS_PER_HOUR, MICROS_PER_SECOND


def consecutive_day_runs(df: DataFrame, keys: Sequence[str], day_col: str,
                         run_col: str = "run_start") -> DataFrame:
    """Tag each row (distinct days per key) with the first day of its run of consecutive days.

    ``day - row_number`` is constant along a run of consecutive calendar days.
    """
    w = Window.partitionBy(*keys).orderBy(day_col)
    anchor = F.date_sub(F.col(day_col), F.row_number().over(w).cast("int"))
    tagged = df.withColumn("_anchor", anchor)
    start = F.min(day_col).over(Window.partitionBy(*keys, "_anchor"))
    return tagged.withColumn(run_col, start).drop("_anchor")


def previous_value(col: str | Column, keys: Sequence[str], order: Sequence[Column]) -> Column:
    """The value of ``col`` on the previous row of the same key group."""
    return F.lag(col).over(Window.partitionBy(*keys).orderBy(*order))


def sessionize(df: DataFrame, ts_col: str, gap_seconds: int, keys: Sequence[str] = (),
               session_col: str = "session_start",
               bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Assign each event the start instant of its session.

    Events of one key group belong to one session while each next event comes at
    most ``gap_seconds`` after the previous one.  Level one finds sessions inside
    each coarse time bucket; level two stitches the first session of a bucket to
    the last session of the previous bucket when they are close enough, following
    chains of single-session buckets.
    """
    gap = gap_seconds * MICROS_PER_SECOND
    micros = F.unix_micros(F.col(ts_col))
    ev = df.withColumn("_t", micros).withColumn("_bkt", F.floor(F.col("_t") / bucket_micros))

    local_w = Window.partitionBy(*keys, "_bkt").orderBy("_t")
    prev_t = F.lag("_t").over(local_w)
    starts = F.when(prev_t.isNull() | (F.col("_t") - prev_t > gap), 1).otherwise(0)
    ev = ev.withColumn("_new", starts)
    ev = ev.withColumn("_local", F.sum("_new").over(local_w.rowsBetween(Window.unboundedPreceding, 0)))

    local = ev.groupBy(*keys, "_bkt", "_local").agg(F.min("_t").alias("_s"), F.max("_t").alias("_e"))
    bounds = local.groupBy(*keys, "_bkt").agg(
        F.min_by("_s", "_local").alias("_first_s"),
        F.max_by("_e", "_local").alias("_last_e"),
        F.max_by("_s", "_local").alias("_last_s"),
        F.max("_local").alias("_n"))
    chain_w = Window.partitionBy(*keys).orderBy("_bkt")
    prev_last_e = F.lag("_last_e").over(chain_w)
    prev_last_s = F.lag("_last_s").over(chain_w)
    prev_n = F.lag("_n").over(chain_w)
    merged = prev_last_e.isNotNull() & (F.col("_first_s") - prev_last_e <= gap)
    anchor = (F.when(~merged, F.col("_first_s"))
              .when(prev_n > 1, prev_last_s))
    bounds = bounds.withColumn("_anchor", anchor)
    bounds = bounds.withColumn(
        "_first_global",
        F.last("_anchor", ignorenulls=True).over(chain_w.rowsBetween(Window.unboundedPreceding, 0)))

    out = ev.join(bounds.select(*keys, "_bkt", "_first_global"), [*keys, "_bkt"])
    local_start = F.min("_t").over(Window.partitionBy(*keys, "_bkt", "_local"))
    start = F.when(F.col("_local") == 1, F.col("_first_global")).otherwise(local_start)
    return (out.withColumn(session_col, F.timestamp_micros(start))
            .drop("_t", "_bkt", "_new", "_local", "_first_global"))
