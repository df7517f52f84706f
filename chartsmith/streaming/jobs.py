"""Streaming jobs: response ingestion, incremental snapshot rebuilds, windowed counts.

Each job function runs its stream until the available input is consumed
(``availableNow``) and returns the resulting table; in production the same
queries run with a processing-time trigger.  Progress lives in a checkpoint
folder under the session's shared folder, so a restarted query resumes where it
stopped without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsmith.plans.loads import read_snapshot
from chartsmith.session import fresh_dir
from chartsmith.sources.tables import table_path
from chartsmith.streaming.landing import RESPONSE_NAMES, read_landing, response_stream, run_landing_stream
from chartsmith.streaming.snapshots import run_snapshot_stream


def ingest_responses(spark: SparkSession, source: str, landing: str, checkpoint: str) -> None:
    """Land every response available under ``source`` once, then stop."""
    query = run_landing_stream(spark, response_stream(spark, source), landing, checkpoint)
    query.awaitTermination()


def response_stream_ingest(spark: SparkSession, data_dir: str, landing: str | None = None) -> DataFrame:
    """Land the responses as a stream; return the landing table (each response once)."""
    landing = landing or fresh_dir(spark, "landing")
    ingest_responses(spark, table_path(data_dir, "track_responses"), landing, landing + "_checkpoint")
    return read_landing(spark, landing).select(*RESPONSE_NAMES, "process_date")


def snapshot_incremental_stream(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Keep the snapshot target current from the response stream; return the target."""
    target = target or fresh_dir(spark, "snapshot-target")
    stream = response_stream(spark, table_path(data_dir, "track_responses"))
    run_snapshot_stream(spark, stream, target).awaitTermination()
    return read_snapshot(spark, target)


WATERMARK = "1 day"
WINDOW = "1 hour"


def windowed_fetch_counts(stream: DataFrame, watermark: str = WATERMARK, window: str = WINDOW) -> DataFrame:
    """Responses per market in event-time windows; rows later than the watermark are dropped.

    A response that lands again within the watermark counts once.
    """
    return (stream.withWatermark("fetched_at", watermark).dropDuplicatesWithinWatermark(["response_id"])
            .groupBy(F.window("fetched_at", window).alias("w"), "country_code")
            .agg(F.count(F.lit(1)).alias("responses"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "country_code", "responses"))


def watermarked_fetch_counts(spark: SparkSession, data_dir: str, sink: str | None = None) -> DataFrame:
    """Run the windowed count in append mode into a Parquet sink; return the sink.

    Append mode emits a window once the watermark has passed its end, so windows
    within the last day of event time stay open until newer responses arrive.
    """
    sink = sink or fresh_dir(spark, "fetch-counts")
    counts = windowed_fetch_counts(response_stream(spark, table_path(data_dir, "track_responses")))
    query = (counts.writeStream.outputMode("append").format("parquet")
             .option("path", sink).option("checkpointLocation", sink + "_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema("window_start TIMESTAMP, window_end TIMESTAMP, country_code STRING, "
                             "responses BIGINT").parquet(sink)
