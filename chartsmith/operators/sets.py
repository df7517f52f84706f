"""Compare a group's member set in each period with its set in the previous period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def period_turnover(df: DataFrame, groups: Sequence[str], period: str, member: str,
                    prev_col: str = "prev_period") -> DataFrame:
    """Per group and period (after the group's first): members added, dropped and kept
    against the group's previous period with members, and the turnover share.

    Output columns: ``groups..., period, prev_col, added, dropped, kept, turnover`` where
    turnover = 1 - kept / (added + dropped + kept).  Every exchange is keyed by group and
    period (and member), so no task sees more than one group's periods at a time.
    """
    sets = df.select(*groups, period, member).distinct()
    pairs = (sets.select(*groups, period).distinct()
             .withColumn(prev_col, F.lag(period).over(Window.partitionBy(*groups).orderBy(period)))
             .where(F.col(prev_col).isNotNull()))
    now = sets.join(pairs, [*groups, period]).select(
        *groups, period, prev_col, member, F.lit(1).alias("_now"), F.lit(0).alias("_before"))
    before = (sets.withColumnRenamed(period, prev_col).join(pairs, [*groups, prev_col])
              .select(*groups, period, prev_col, member, F.lit(0).alias("_now"), F.lit(1).alias("_before")))
    per_member = now.unionByName(before).groupBy(*groups, period, prev_col, member).agg(
        F.max("_now").alias("_now"), F.max("_before").alias("_before"))
    counts = per_member.groupBy(*groups, period, prev_col).agg(
        F.count_if((F.col("_now") == 1) & (F.col("_before") == 0)).cast("int").alias("added"),
        F.count_if((F.col("_now") == 0) & (F.col("_before") == 1)).cast("int").alias("dropped"),
        F.count_if((F.col("_now") == 1) & (F.col("_before") == 1)).cast("int").alias("kept"))
    total = F.col("added") + F.col("dropped") + F.col("kept")
    return counts.withColumn("turnover", 1 - F.col("kept") / total)
