"""Distinct tracks per market from mergeable daily summaries.

A summary is a sketch of the distinct track ids one market showed on one day.  Sketches of
any days merge into a sketch of the whole period, so a period's count never needs the days'
responses again.  Up to ``2 ** SKETCH_LOG_SIZE`` distinct ids the count is exact; beyond, its
standard error is below 1%.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartsmith.plans import responses as R
from chartsmith.session import fresh_dir
from chartsmith.sinks.targets import ensure_target, overwrite_partitions, read_target, stage
from chartsmith.sources.tables import read_table

SKETCH_LOG_SIZE = 14
SUMMARY_DDL = "country_code STRING, tracks BINARY, process_date DATE"
ROLLING_DAYS = 28


def merged(sketches: str) -> Column:
    """Aggregate: one sketch of everything the given sketches have seen."""
    return F.theta_union_agg(sketches, SKETCH_LOG_SIZE)


def summarise_tracks(responses: DataFrame, keys: list[str]) -> DataFrame:
    """A sketch ``tracks`` of the distinct track ids per ``keys``; responses landed twice change
    nothing.  Every task sends one sketch per group, however many tracks it has seen."""
    entries = R.response_entries(responses, distinct=False)
    return entries.groupBy(*keys).agg(F.theta_sketch_agg("id_song", SKETCH_LOG_SIZE).alias("tracks"))


def add_to_summaries(spark: SparkSession, responses: DataFrame, summaries: str) -> None:
    """Merge newly landed ``responses`` into the daily summaries stored at ``summaries``.

    Reads only the new responses and the summaries of their process dates, and rewrites only
    those dates.  Late responses join the day they belong to; adding a response again, as
    after a failed run, changes nothing.
    """
    ensure_target(spark, summaries, SUMMARY_DDL, ["process_date"])
    fresh = stage(spark, summarise_tracks(responses, ["country_code", "process_date"]), fresh_dir(spark, "new-summaries"))
    days = [r[0] for r in fresh.select("process_date").distinct().collect()]
    stored = read_target(spark, summaries, SUMMARY_DDL).where(F.col("process_date").isin(days))
    both = (stored.unionByName(fresh).groupBy("country_code", "process_date").agg(merged("tracks").alias("tracks")))
    overwrite_partitions(stage(spark, both, fresh_dir(spark, "merged-summaries")), summaries, ["process_date"])


def rolling_tracks(summaries: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Distinct tracks of each market in the ``days`` that end with each of its summarised days.

    Days without a summary add nothing but still count.
    """
    period = Window.partitionBy("country_code").orderBy(F.unix_date("process_date")).rangeBetween(1 - days, 0)
    return summaries.select("country_code", "process_date",
                            F.theta_sketch_estimate(merged("tracks").over(period)).alias("tracks"))


def rolling_distinct_tracks(spark: SparkSession, data_dir: str, summaries: str | None = None) -> DataFrame:
    """Add the landed responses to the daily summaries and follow each market's last 28 days."""
    summaries = summaries or fresh_dir(spark, "track-summaries")
    add_to_summaries(spark, read_table(spark, data_dir, "track_responses"), summaries)
    return rolling_tracks(read_target(spark, summaries, SUMMARY_DDL))


def approx_distinct_tracks_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct track ids per market over all responses, estimated from sketches."""
    sketches = summarise_tracks(read_table(spark, data_dir, "track_responses"), ["country_code"])
    return sketches.select("country_code", F.theta_sketch_estimate("tracks").alias("tracks"))
