"""Health of the catalog API as seen in the landed top-tracks calls.

Identical landed copies of a call (same ``response_id``) count once.  Time
buckets are UTC and computed from epoch microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartsmith.functions.keys import status_class
from chartsmith.functions.time import (MICROS_PER_HOUR, MICROS_PER_SECOND, utc_date, utc_hour,
                                       whole_seconds_between)
from chartsmith.operators.runs import sessionize
from chartsmith.plans.responses import USABLE, parse_track_responses
from chartsmith.sources.tables import read_table

CALL_COLS = ["response_id", "artist_id", "country_code", "fetched_at", "landed_at", "status"]


def distinct_calls(spark: SparkSession, data_dir: str, where: F.Column | None = None) -> DataFrame:
    """Landed calls without their bodies, each call once.

    ``where`` is applied before the deduplication: landed copies of a call are
    identical, so filtering first gives the same rows, and the filter reaches the
    Parquet scan instead of running after a shuffle of every call.
    """
    calls = read_table(spark, data_dir, "track_responses").select(*CALL_COLS)
    if where is not None:
        calls = calls.where(where)
    return calls.dropDuplicates(["response_id"])


def response_status_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls rejected for their HTTP status, with the status class."""
    rejected = distinct_calls(spark, data_dir, F.col("status").isNull() | (F.col("status") != 200))
    return rejected.select("response_id", "artist_id", "country_code", "fetched_at", "status",
                           status_class(F.col("status")).alias("status_class"))


def api_error_rate_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC hour: calls, successes, client and server errors, timeouts, error rate."""
    cls = status_class(F.col("status"))
    calls = distinct_calls(spark, data_dir).withColumn("hour", utc_hour(F.col("fetched_at")))
    agg = calls.groupBy("hour").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(cls == "ok").alias("ok"),
        F.count_if(cls == "client").alias("client"),
        F.count_if(cls == "server").alias("server"),
        F.count_if(cls == "timeout").alias("timeouts"))
    return agg.withColumn("error_rate", (F.col("calls") - F.col("ok")) / F.col("calls"))


RATE_LIMIT_GAP_SECONDS = 600


def rate_limit_sessions(spark: SparkSession, data_dir: str,
                        gap_seconds: int = RATE_LIMIT_GAP_SECONDS) -> DataFrame:
    """Bursts of rate-limit rejections: each next 429 at most ``gap_seconds`` after the last."""
    rejections = distinct_calls(spark, data_dir, F.col("status") == 429)
    # Buckets as long as the gap: a burst hour is split across tasks, and bursts longer
    # than a bucket are stitched from bucket boundaries.
    tagged = sessionize(rejections, "fetched_at", gap_seconds,
                        bucket_micros=gap_seconds * MICROS_PER_SECOND)
    return tagged.groupBy(F.col("session_start").alias("burst_start")).agg(
        F.max("fetched_at").alias("burst_end"),
        F.count(F.lit(1)).alias("rejections"),
        F.count_distinct("artist_id").alias("artists"))


def retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each failed call, the first later successful call of the same request that day."""
    calls = distinct_calls(spark, data_dir).withColumn("_t", F.unix_micros("fetched_at"))
    ok = F.when(F.col("status") == 200, F.struct(F.col("_t").alias("t"), F.col("response_id").alias("id")))
    later = (Window.partitionBy("artist_id", "country_code", utc_date(F.col("fetched_at")))
             .orderBy(F.col("_t").desc()).rangeBetween(Window.unboundedPreceding, -1))
    nxt = calls.withColumn("_next", F.min(ok).over(later))
    failed = nxt.where(F.col("status").isNull() | (F.col("status") != 200))
    delay = F.floor((F.col("_next.t") - F.col("_t")) / 1_000_000).cast("bigint")
    return failed.select("response_id", "status", F.col("_next.id").alias("recovered_id"),
                         delay.alias("delay_s"))


def late_landing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per process date: how many calls landed more than an hour, a day, or a date late."""
    calls = distinct_calls(spark, data_dir)
    delay = F.unix_micros("landed_at") - F.unix_micros("fetched_at")
    return calls.groupBy(utc_date(F.col("fetched_at")).alias("process_date")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(delay > MICROS_PER_HOUR).alias("late"),
        F.count_if(delay > 24 * MICROS_PER_HOUR).alias("very_late"),
        F.max(whole_seconds_between(F.col("fetched_at"), F.col("landed_at"))).alias("max_delay_s"),
        F.count_if(utc_date(F.col("landed_at")) > utc_date(F.col("fetched_at"))).alias("after_day"))


def missing_snapshot_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (artist, market): days with a usable response between the first and the last,
    days missing in between and the longest run of missing days."""
    parsed = parse_track_responses(read_table(spark, data_dir, "track_responses"))
    days = (parsed.where(F.col("outcome").isin(*USABLE))
            .select("artist_id", "country_code", "process_date").distinct())
    w = Window.partitionBy("artist_id", "country_code").orderBy("process_date")
    gaps = days.withColumn("_gap", F.datediff("process_date", F.lag("process_date").over(w)) - 1)
    agg = gaps.groupBy("artist_id", "country_code").agg(
        F.min("process_date").alias("first_day"),
        F.max("process_date").alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days_present"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap"))
    missing = (F.datediff("last_day", "first_day") + 1 - F.col("days_present")).cast("int")
    return agg.select("artist_id", "country_code", "first_day", "last_day", "days_present",
                      missing.alias("days_missing"), "longest_gap")


STALE_AFTER_HOURS = 48


def snapshot_freshness(spark: SparkSession, data_dir: str,
                       stale_after_hours: int = STALE_AFTER_HOURS) -> DataFrame:
    """Per (artist, market): the latest call and latest usable response, and how far the
    usable capture lags behind the newest call in the whole landing, to alert on stalls.

    The newest call is a scalar subquery planned once; pairs that never had a usable
    response report a NULL lag and count as stale.
    """
    responses = read_table(spark, data_dir, "track_responses")
    parsed = parse_track_responses(responses)
    newest = responses.select(F.max("fetched_at")).scalar()
    usable_at = F.when(F.col("outcome").isin(*USABLE), F.col("fetched_at"))
    per_pair = parsed.groupBy("artist_id", "country_code").agg(
        F.max("fetched_at").alias("last_call"), F.max(usable_at).alias("last_usable"))
    lag = (F.unix_micros(F.lit(newest)) - F.unix_micros("last_usable")) / float(MICROS_PER_HOUR)
    return per_pair.select("artist_id", "country_code", "last_call", "last_usable",
                           lag.alias("lag_hours"),
                           F.coalesce(lag > stale_after_hours, F.lit(True)).alias("stale"))
