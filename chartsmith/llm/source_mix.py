"""Mix sources of a corpus to target weights, exactly and repeatably.

Every document gets a hash-random key.  Documents are put into ranges of that key within
their source, sizes are summed per range, and running totals over ranges give each document
its place in the source's random order.  A source is then cut at its budget; a budget above
the source's size starts another pass over the same order.  Ranges keep a source with many
documents spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartsmith.session import shared_dir

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_EPOCHS = 2.0


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS,
                   total_share: float = TOTAL_SHARE, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``source, source_size, target`` from ``source, size`` rows.

    Sources in code-point order (null last) take the weights in turn and share
    ``total_share`` of all sizes.  No target exceeds ``max_epochs`` times its source's size;
    what that leaves over goes to the other sources by weight.  With the sources sorted by
    how soon they reach their limit, the first one that stays below it fixes the common
    level of all that follow.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (per_source.withColumn("_turn", F.row_number().over(turn))
              .withColumn("_weight", F.element_at(cycle, (F.col("_turn") - 1) % len(weights) + 1))
              .withColumn("_limit", max_epochs * F.col("source_size")))
    by_limit = Window.orderBy(F.col("_limit") / F.col("_weight"), "_turn")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (ranked
              .withColumn("_left", total_share * F.sum("source_size").over(everything)
                          - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
              .withColumn("_open", F.sum("_weight").over(everything)
                          - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
              .withColumn("_level", F.col("_left") / F.col("_open")))
    below = F.col("_level") * F.col("_weight") <= F.col("_limit")
    # The level at the first source that stays below its limit; levels only rise before it.
    level = F.min_by(F.when(below, F.col("_level")), F.when(below, F.col("_limit") / F.col("_weight"))).over(everything)
    return levels.select("source", "source_size",
                         F.least(F.col("_limit"), F.coalesce(level * F.col("_weight"), F.col("_limit"))).alias("target"))


def mix_sources(docs: DataFrame, size: Column, doc_id: str = "doc_id", source: str = "source",
                weights: Sequence[float] = WEIGHTS, total_share: float = TOTAL_SHARE,
                max_epochs: float = MAX_EPOCHS, seed: int = 20) -> DataFrame:
    """How much of every document the mix takes.

    Returns ``doc_id, size, source_size, target, taken``.  ``taken`` adds up to the rounded
    target in each source: whole passes over the source, then documents in random order
    until the budget is spent, the last one in part.  Documents of size 0 take nothing;
    a null source is a source of its own; rows that repeat an id are documents of their own.
    """
    session = docs.sparkSession
    shared_dir(session)
    ranges = 4 * int(session.conf.get("spark.sql.shuffle.partitions"))
    key = F.xxhash64(F.col(doc_id), F.lit(seed))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), size.alias("size"),
                       key.alias("_key"),
                       F.shiftright(F.shiftrightunsigned(key, 32) * ranges, 32).cast("int").alias("_range"))
    # The text is read once: everything below works on this narrow table.
    rows = rows.checkpoint()
    totals = rows.groupBy("source", "_range").agg(F.sum("size").alias("_size"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("_start", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
               .select(F.col("source").alias("_source"), F.col("_range").alias("_of"), "_start"))
    targets = source_targets(totals.select("source", F.col("_size").alias("size")), weights, total_share, max_epochs)
    offsets = offsets.join(targets, F.col("_source").eqNullSafe(F.col("source"))).drop("source")
    placed = rows.join(offsets, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_of")))
    order = (Window.partitionBy("source", "_range").orderBy("_key", "doc_id", "size")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    left = budget - passes * F.col("source_size") - (F.col("_start") + F.sum("size").over(order) - F.col("size"))
    return placed.select("doc_id", "size", "source_size", "target",
                         (passes * F.col("size") + F.greatest(F.lit(0), F.least(left, F.col("size")))).alias("taken"))
