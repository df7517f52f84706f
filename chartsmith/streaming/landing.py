"""Land raw top-tracks responses from a stream into a typed landing table.

The stream reads files with the declared schema (no inference).  Each micro-batch
is written by ``foreachBatch`` into partitions ``(process_date, batch_id)`` with
dynamic partition overwrite, so a batch replayed after a failure rewrites exactly
its own files.  Rows landing twice are dropped within the batch and against the
rows already landed for the same process dates (identical copies share
``fetched_at`` and therefore the process date), which keeps the deduplication
exact without holding every id in streaming state.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsmith.contract import TABLE_DDL
from chartsmith.functions.time import utc_date
from chartsmith.sinks.targets import ensure_target, overwrite_partitions

RESPONSE_NAMES = ["response_id", "artist_id", "country_code", "fetched_at", "landed_at", "status",
                  "body"]
LANDING_DDL = TABLE_DDL["track_responses"] + ", process_date DATE, batch_id BIGINT"


FILES_PER_TRIGGER = 1000


def response_stream(spark: SparkSession, source: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A stream of landed responses from ``source``, read with the declared schema.

    ``source`` is a Parquet file, a folder of part files or a pattern; a micro-batch takes
    at most ``files_per_trigger`` files.
    """
    # The file source takes a single file only as the match of a pattern.
    source = source.rstrip("/")
    source = f"{source[:-1]}[{source[-1]}]" if source[-1].isalnum() else source
    return (spark.readStream.schema(TABLE_DDL["track_responses"])
            .option("maxFilesPerTrigger", files_per_trigger).parquet(source))


def read_landing(spark: SparkSession, landing: str) -> DataFrame:
    return spark.read.schema(LANDING_DDL).parquet(landing)


def land_batch(spark: SparkSession, batch: DataFrame, batch_id: int, landing: str) -> None:
    """Write one micro-batch's new responses."""
    # The batch is used twice (its dates, then the write); a micro-batch is bounded by
    # the trigger settings, so it is kept for the duration of this step.
    rows = (batch.dropDuplicates(["response_id"])
            .withColumn("process_date", utc_date(F.col("fetched_at")))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        dates = [r["process_date"] for r in rows.select("process_date").distinct().collect()]
        if not dates:
            return
        earlier = (read_landing(spark, landing)
                   .where(F.col("process_date").isin(dates) & (F.col("batch_id") != batch_id))
                   .select("response_id"))
        fresh = rows.join(earlier, "response_id", "left_anti")
        overwrite_partitions(fresh.select(*RESPONSE_NAMES, "process_date", "batch_id"), landing,
                             ["process_date", "batch_id"])
    finally:
        rows.unpersist()


def run_landing_stream(spark: SparkSession, stream: DataFrame, landing: str, checkpoint: str,
                       available_now: bool = True):
    """Start the query that lands the stream's responses."""
    ensure_target(spark, landing, LANDING_DDL, ["process_date", "batch_id"])
    writer = (stream.writeStream.foreachBatch(lambda batch, batch_id: land_batch(spark, batch, batch_id, landing))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
