"""Exact edit-distance join without comparing every pair.

Each right-hand text is cut into segments of about ``SEGMENT`` characters.  Edits within
distance ``k`` touch at most ``k`` of them, so among any ``k + 1`` segments one appears
unchanged in the left-hand text, shifted by at most ``k`` places.  Which ``k + 1`` segments
are indexed is free to choose: the rarest ones, so that texts that begin or end alike do not
meet in one key.  Left-hand texts look up all segments a partner may have, and the candidates
are then verified with ``levenshtein``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEGMENT = 3
# A segment is common from one in so many of all segments; there cannot be more common ones.
COMMON = 1000


def _parts(length: Column, k: int) -> Column:
    return F.greatest(F.lit(k + 1), F.floor(length / SEGMENT).cast("int"))


def _segment(length: Column, i: Column, parts: Column) -> tuple[Column, Column]:
    """0-based start and length of segment ``i`` when ``length`` chars split into ``parts``."""
    base = F.floor(length / parts).cast("int")
    longer_from = parts - length % parts
    return i * base + F.greatest(F.lit(0), i - longer_from), base + (i >= longer_from).cast("int")


def rare_segments(texts: DataFrame, text: str, k: int) -> DataFrame:
    """The ``k + 1`` rarest segments of each distinct text: ``_l`` (its length), ``_i``, ``_seg``.

    A segment is as frequent as its place, text and the text's length together; empty ones,
    which every text has, count as the most frequent.
    """
    length, parts = F.col("_l"), _parts(F.col("_l"), k)
    start, size = _segment(length, F.col("_i"), parts)
    segments = (texts.select(text).distinct().withColumn("_l", F.length(text))
                .select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("_i"))
                .withColumn("_seg", F.col(text).substr(start + 1, size)))
    key = ["_l", "_i", "_seg"]
    counts = segments.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    common = counts.where(F.col("_n") * COMMON >= counts.agg(F.sum("_n")).scalar())
    rarest = Window.partitionBy(text).orderBy(F.col("_seg") == "", F.coalesce("_n", F.lit(0)), "_i")
    return (segments.join(F.broadcast(common), key, "left").withColumn("_rank", F.row_number().over(rarest))
            .where(F.col("_rank") <= k + 1).select(text, *key))


def edit_distance_join(left: DataFrame, right: DataFrame, left_text: str, right_text: str,
                       max_distance: int, distance_col: str = "distance") -> DataFrame:
    """All (left row, right row) pairs whose texts are within ``max_distance`` edits.

    Distances count single code-point insertions, deletions and substitutions.  Each distinct
    text is compared once, however many rows hold it; rows without a text find none.
    Column names of the two sides must not overlap.
    """
    k = max_distance
    mine = F.length(left_text)
    probes = (left.select(left_text).where(F.col(left_text).isNotNull()).distinct()
              .select("*", F.explode(F.sequence(F.greatest(F.lit(0), mine - k), mine + k)).alias("_l")))
    probes = probes.select("*", F.explode(F.sequence(F.lit(0), _parts(F.col("_l"), k) - 1)).alias("_i"))
    start, size = _segment(F.col("_l"), F.col("_i"), _parts(F.col("_l"), k))
    probes = (probes.select("*", size.alias("_size"), F.explode(F.sequence(start - k, start + k)).alias("_at"))
              .where((F.col("_at") >= 0) & (F.col("_at") + F.col("_size") <= mine))
              .withColumn("_seg", F.col(left_text).substr(F.col("_at") + 1, F.col("_size"))))

    candidates = (probes.join(rare_segments(right.where(F.col(right_text).isNotNull()), right_text, k), ["_l", "_i", "_seg"])
                  .select(left_text, right_text).distinct())
    near = candidates.withColumn(distance_col, F.levenshtein(F.col(left_text), F.col(right_text), k)).where(
        F.col(distance_col) >= 0)
    return left.join(near, left_text).join(right, right_text).select(*left.columns, *right.columns, distance_col)
