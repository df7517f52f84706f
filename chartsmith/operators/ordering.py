"""Row numbering, positional pairing, block repetition, per-group top-k and previews.

A gap-free global row number needs a total order, and a window ordered over the
whole table would send every row to one task.  ``with_row_index`` instead splits the
rows into ranges of about equal size, at splitters that Spark samples from the whole
ordering key.  Each range is sorted and numbered by one task, and only the sizes of the
ranges are summed up in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartsmith.session import fresh_dir

# ``monotonically_increasing_id`` holds the partition above these bits, the row in it below.
_ROW_BITS = 33


def with_row_index(df: DataFrame, order: Sequence[str | Column], idx_col: str = "row_idx") -> DataFrame:
    """Add a 1-based, gap-free row number following ``order``.

    ``order`` must tell rows apart: rows equal in all of it are numbered in any order, and
    all by one task.  A value of the leading column that many rows share is split by the
    columns after it.  The numbered rows are written to the shared folder once, so that all
    later reads see the same numbers; an empty frame stays empty.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "row-index")
    (df.repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(path))
    placed = spark.read.parquet(path).withColumn("_range", F.shiftright("_at", _ROW_BITS))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range, of which there are at most as many as shuffle partitions.
    offsets = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1)
    return (placed.join(F.broadcast(offsets), "_range")
            .withColumn(idx_col, F.col("_offset") + within + 1).select(*df.columns, idx_col))


def zip_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[str | Column],
                    right_order: Sequence[str | Column], idx_col: str = "idx") -> DataFrame:
    """Pair the i-th row of each side; the longer side is cut to the shorter length."""
    a = with_row_index(left, left_order, idx_col)
    return a.join(with_row_index(right, right_order, idx_col), idx_col, "inner")


def repeat_rows(df: DataFrame, order: Sequence[str | Column], n: int, ordinal_col: str = "ordinal") -> DataFrame:
    """Repeat each row ``n`` times in blocks (A, B -> A x n, B x n).

    ``ordinal`` = position_in_list * n + copy + 1 with a 0-based position in ``order``.
    ``n`` of 0 or less gives no rows.
    """
    numbered = with_row_index(df, order, "_pos")
    copies = F.array_repeat(F.lit(0), F.lit(max(n, 0)))
    return (numbered.select("*", F.posexplode(copies).alias("_copy", "_zero"))
            .withColumn(ordinal_col, ((F.col("_pos") - 1) * n + F.col("_copy") + 1).cast("bigint"))
            .drop("_pos", "_copy", "_zero"))


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each key group by ``order`` (ties broken by the order itself).

    A ``row_number() <= k`` filter lets Spark limit each group inside every task
    before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                rank_col: str = "rank") -> DataFrame:
    """Number every row 1..n within its key group by ``order``."""
    return df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def competition_rank(df: DataFrame, keys: Sequence[str], value: str, rank_col: str = "rank") -> DataFrame:
    """1 + the number of rows of the key group with a greater ``value``; equal values share it.

    Rows are counted per value first, so only the distinct values of a group are sorted.
    NULL keys form a group, and a NULL value ranks last.
    """
    group = [*keys, value]
    above = (Window.partitionBy(*keys).orderBy(F.col(value).desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    ranks = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).select(
        *[F.col(c).alias(f"_{c}") for c in group],
        (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("int").alias(rank_col))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group]
    return df.join(ranks, same).select(*df.columns, rank_col)


def preview(df: DataFrame, order: Sequence[Column], n: int = 20,
            position_col: str = "position") -> DataFrame:
    """The first ``n`` rows in a fixed order, numbered from 1.

    Planned as a distributed top-n: every task keeps its own best ``n`` rows and only
    those are merged.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))
