"""Keep the daily snapshot current from a stream of landed responses.

The stream keeps every response decoded, with only those parts of its tracks that a snapshot row
takes.  A micro-batch decodes its own responses and adds them to this state; then the process
dates it touched are built from the state.  So a late response costs its date's typed rows, never
their bodies again.  Which response counts for a request is decided there, once.

The state lies next to the target, in partitions ``(process_date, batch_id)``.  A batch that is
repeated after a failure rewrites exactly its own partitions and loads the same dates again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartsmith.contract import TABLE_DDL
from chartsmith.plans import responses as R
from chartsmith.plans.loads import deal_by_market, load_parsed
from chartsmith.sinks.targets import overwrite_partitions

STATE_COLS = [*R.REQUEST_COLS, "outcome", "tracks", "mistyped", "process_date"]


def state_path(target: str) -> str:
    return target.rstrip("/") + "_requests"


def _loaded_parts(track: Column) -> Column:
    """``track`` with its first artist's name only and without the release date."""
    nothing = F.lit(None).cast("string")
    first = F.transform(F.slice(track.getField("artists"), 1, 1), lambda artist: artist.withField("id", nothing))
    return track.withField("artists", first).withField("album.release_date", nothing)


def decoded_requests(responses: DataFrame) -> DataFrame:
    """Decode ``responses`` as far as the snapshot needs them."""
    parsed = R.parse_track_responses(responses)
    return parsed.withColumn("tracks", F.transform("tracks", _loaded_parts)).select(*STATE_COLS)


def read_state(spark: SparkSession, target: str) -> DataFrame:
    """The state: a row for every response landed so far."""
    nothing = spark.createDataFrame([], TABLE_DDL["track_responses"])
    schema = T.StructType([*decoded_requests(nothing).schema.fields, T.StructField("batch_id", T.LongType())])
    return spark.read.schema(schema).parquet(state_path(target))


def update_snapshot(spark: SparkSession, batch: DataFrame, batch_id: int, target: str) -> None:
    """Add one micro-batch to the state and rebuild the process dates it touched.

    Every check runs before a date is written; rejected responses and entries go to the
    quarantine next to the target.
    """
    fresh = decoded_requests(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    overwrite_partitions(fresh, state_path(target), ["process_date", "batch_id"])
    state = read_state(spark, target)
    dates = [r[0] for r in state.where(F.col("batch_id") == batch_id).select("process_date").distinct().collect()]
    if dates:
        rows, dealt_by = deal_by_market(state.where(F.col("process_date").isin(dates)))
        load_parsed(spark, rows, target, dates, allow_empty=True, dealt_by=dealt_by)


def run_snapshot_stream(spark: SparkSession, stream: DataFrame, target: str, available_now: bool = True):
    """Start the query that keeps ``target`` current; its progress lies next to the target."""
    writer = (stream.writeStream.foreachBatch(lambda batch, batch_id: update_snapshot(spark, batch, batch_id, target))
              .option("checkpointLocation", target.rstrip("/") + "_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()
