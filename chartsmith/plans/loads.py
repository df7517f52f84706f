"""Loading snapshots into the history target.

``load_snapshot`` is the daily job: landed responses in, validated snapshot rows
out, written to a Parquet target partitioned by process date.

1. The responses are parsed once and the classified entries are staged in the
   shared folder, which also cuts lineage before the checks.
2. Every check runs on the staged rows before anything is written: each process
   date with rows has unique keys and columns within the warehouse rules.
3. Rejected responses and entries go to the quarantine table next to the target,
   each with its reason.
4. Only the process dates present are overwritten, so a rerun changes nothing and a
   date without loadable rows is never replaced by an empty partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chartsmith.contract import (SNAPSHOT_DDL, SNAPSHOT_NAMES, WAREHOUSE_COLUMNS, WAREHOUSE_DDL,
                                 WAREHOUSE_NAMES)
from chartsmith.functions.time import utc_date
from chartsmith.operators.dedupe import latest_per_key
from chartsmith.operators.quality import GateError
from chartsmith.plans import responses as R
from chartsmith.session import fresh_dir
from chartsmith.sinks.clustered import write_clustered
from chartsmith.sinks.csv import export_bulk_csv, read_bulk_csv
from chartsmith.sinks.targets import (append_rows, ensure_target, read_target, replace_partitions,
                                      replace_table, replace_whole_partitions, stage)
from chartsmith.sources.tables import read_table

QUARANTINE_DDL = ("process_date DATE, response_id BIGINT, track_pos INT, reason STRING, "
                  "artist_id STRING, country_code STRING, fetched_at TIMESTAMP")


def quarantine_path(target: str) -> str:
    """The quarantine table lives next to the target it protects."""
    return target.rstrip("/") + "_quarantine"


STAGED_COLS = ["process_date", "response_id", "track_pos", "reason", "artist_id", "country_code",
               "fetched_at", "alternate_key", "key_rows", "id_song", "song_name", "artist", "album",
               "popularity", "duration_ms", "song_link"]


def staged_rows(parsed: DataFrame, dealt_by: Sequence[str] = ()) -> DataFrame:
    """Entries of chosen responses and rejected responses, classified in one pass.

    One window ranks all responses; chosen ones explode into their entries and
    rejected ones into a single row with a NULL ``track_pos`` and reason ``status``
    or ``body``.  Keeping it one branch means the bodies are scanned and decoded
    once, and the only other exchange is the key-collision window.  Rows that
    ``deal_by_market`` has dealt need neither.
    """
    ranked = R.rank_responses(parsed, dealt_by).where(F.col("role").isin("chosen", "rejected"))
    chosen = F.col("role") == "chosen"
    placeholder = F.array(F.lit(None).cast(parsed.schema["tracks"].dataType.elementType))
    rows = ranked.withColumn("tracks", F.when(chosen, F.col("tracks")).otherwise(placeholder))
    entries = R.track_entries(rows, keep=R.REQUEST_COLS + ["process_date", "role", "outcome", *dealt_by])
    entries = entries.withColumn("track_pos", F.when(chosen, F.col("track_pos")))
    rejection = F.when(F.col("outcome") == "status", "status").otherwise("body")
    classified = R.classify_entries(entries, rejected=~chosen, rejection=rejection, dealt_by=dealt_by)
    return classified.select(*STAGED_COLS)


def deal_by_market(parsed: DataFrame) -> tuple[DataFrame, list[str]]:
    """Deal decoded responses to tasks by process date and market, once for all steps of a load.

    Also returns the names of the columns it added and dealt by, next to the date.  A key ends
    with its market code, so equal keys agree in as many last letters as the shortest code has,
    even if their codes differ in length.  With an empty code among them keys of a date have
    nothing in common: then the rows stay as they are, and no column is named.
    """
    shortest = parsed.agg(F.min(F.length("country_code"))).first()[0]
    if not shortest:
        return parsed, []
    ending = F.right(F.col("country_code"), F.lit(shortest))
    return parsed.withColumn("market_ending", ending).repartitionByRange("process_date", "market_ending"), ["market_ending"]


def check_snapshot(staged: DataFrame, allow_empty: bool = False) -> list[dt.date]:
    """Run the load checks on the loadable staged rows in one aggregate; return the process
    dates to write.  The rows per key were counted for staging, so no key is shuffled again.

    Raises ``GateError`` when there is nothing to load (unless ``allow_empty``), when
    a key repeats within a date, or when a column breaks the warehouse rules.
    """
    # A market is loaded as requested; the column report tells codes of odd length.
    free = ("country_code", "alternate_key")
    rules = [(n, m, nullable) for n, _, m, nullable in WAREHOUSE_COLUMNS if n not in free]
    required = [n for n, _, _, nullable in WAREHOUSE_COLUMNS if not nullable]
    loadable = staged.where(F.col("track_pos").isNotNull() & F.col("reason").isNull())
    per_date = loadable.withColumnRenamed("fetched_at", "timestamp_").groupBy("process_date").agg(
        F.count_if(F.col("key_rows") > 1).alias("repeated_keys"),
        *[F.count_if(F.col(n).isNull()).alias(f"null_{n}") for n in required],
        *[F.count_if(F.length(n) > m).alias(f"long_{n}") for n, m, _ in rules if m],
    ).collect()
    if not per_date:
        if allow_empty:
            return []
        raise GateError("the snapshot is empty")
    bad = []
    for row in per_date:
        d = row.asDict()
        if found := {k: v for k, v in d.items() if v and k != "process_date"}:
            bad.append((d["process_date"], found))
    if bad:
        raise GateError(f"snapshot checks failed for {len(bad)} process dates, e.g. {bad[:5]}")
    return sorted(r["process_date"] for r in per_date)


def load_snapshot(spark: SparkSession, responses: DataFrame, target: str,
                  staging: str | None = None, allow_empty: bool = False) -> list[dt.date]:
    """Validate and load the snapshot of every process date present in ``responses``.

    Returns the process dates written.  Nothing reaches the target unless all
    checks pass.  With ``allow_empty`` a batch without loadable rows only updates
    the quarantine instead of failing (incremental runs see such batches), and a date
    left without rows is emptied in the target too.
    """
    processed = [r[0] for r in responses.select(utc_date(F.col("fetched_at"))).distinct().collect()]
    return load_parsed(spark, R.parse_track_responses(responses), target, processed, staging, allow_empty)


def load_parsed(spark: SparkSession, parsed: DataFrame, target: str, processed: list[dt.date],
                staging: str | None = None, allow_empty: bool = False,
                dealt_by: Sequence[str] = ()) -> list[dt.date]:
    """``load_snapshot`` for responses that are decoded already; ``processed`` are their dates.

    ``dealt_by`` is what ``deal_by_market`` returned with them, if they come from it.
    """
    staging = staging or fresh_dir(spark, "snapshot-staging")
    staged = stage(spark, staged_rows(parsed, dealt_by), f"{staging}/rows")
    gathered = bool(dealt_by)  # each staged file then holds a few dates in a row

    snapshot = R.snapshot_rows(staged.where(F.col("track_pos").isNotNull()))
    dates = check_snapshot(staged, allow_empty)

    quarantine = staged.where(F.col("reason").isNotNull()).select(
        "process_date", "response_id", "track_pos", "reason", "artist_id", "country_code",
        "fetched_at")
    replace_whole_partitions(quarantine, quarantine_path(target), "process_date", processed, gathered)
    ensure_target(spark, target, SNAPSHOT_DDL, ["process_date"])
    replace_whole_partitions(snapshot.select(*SNAPSHOT_NAMES), target, "process_date",
                             processed if allow_empty else dates, gathered)
    return dates


def read_snapshot(spark: SparkSession, target: str) -> DataFrame:
    return read_target(spark, target, SNAPSHOT_DDL).select(*SNAPSHOT_NAMES)


def daily_top_tracks_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load every landed process date into a partitioned snapshot target; read it back."""
    target = target or fresh_dir(spark, "snapshot-target")
    load_snapshot(spark, read_table(spark, data_dir, "track_responses"), target)
    return read_snapshot(spark, target)


def fetched_between(responses: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Responses whose UTC process date lies in [first, last], as a scan-level filter."""
    lo = dt.datetime.combine(first, dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), tzinfo=dt.timezone.utc)
    return responses.where((F.col("fetched_at") >= F.lit(lo)) & (F.col("fetched_at") < F.lit(hi)))


def backfill_snapshot(spark: SparkSession, responses: DataFrame, target: str,
                      first: dt.date, last: dt.date) -> list[dt.date]:
    """Rebuild the process dates in [first, last] from all landed responses.

    Late-landed rows count because the whole landing is read; dates outside the
    range are filtered at the scan and never rewritten.
    """
    return load_snapshot(spark, fetched_between(responses, first, last), target, allow_empty=True)


BACKFILL_FIRST = dt.date(2024, 1, 1)
BACKFILL_LAST = dt.date(2024, 3, 31)


def snapshot_backfill(spark: SparkSession, data_dir: str, target: str | None = None,
                      first: dt.date = BACKFILL_FIRST, last: dt.date = BACKFILL_LAST) -> DataFrame:
    """Backfill a range of process dates and return that range read back."""
    target = target or fresh_dir(spark, "snapshot-target")
    backfill_snapshot(spark, read_table(spark, data_dir, "track_responses"), target, first, last)
    return read_snapshot(spark, target).where(F.col("process_date").between(first, last))


def day_snapshot(spark: SparkSession, data_dir: str, day: dt.date) -> DataFrame:
    """The loadable snapshot of one process date in the warehouse layout."""
    responses = fetched_between(read_table(spark, data_dir, "track_responses"), day, day)
    return R.build_snapshot(responses).select(*WAREHOUSE_NAMES)


def history_accumulate(spark: SparkSession, data_dir: str, target: str | None = None,
                       day: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Append one day's snapshot to the history, creating the target when missing.

    Stored rows are never rewritten and repeats are kept: this is the plain append
    of the warehouse load, matched by column name.
    """
    target = target or fresh_dir(spark, "history")
    history = read_table(spark, data_dir, "song_history")
    try:
        spark.read.parquet(target)
    except AnalysisException:  # a new target starts with the stored history
        append_rows(history, target, WAREHOUSE_NAMES)
    append_rows(day_snapshot(spark, data_dir, day), target, WAREHOUSE_NAMES)
    return read_target(spark, target, WAREHOUSE_DDL).select(*WAREHOUSE_NAMES)


MERGED_NAMES = ["alternate_key", "load_date", "id_song", "song_name", "artist", "album",
                "popularity", "duration_ms", "song_link", "country_code", "timestamp_"]


def merge_history(current: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per (alternate_key, load_date): the latest ``timestamp_`` wins, then the
    greater popularity, then the greater song name."""
    both = current.select(*MERGED_NAMES).unionByName(batch.select(*MERGED_NAMES))
    return latest_per_key(both, ["alternate_key", "load_date"],
                          [F.col("timestamp_").desc(), F.col("popularity").desc(),
                           F.col("song_name").desc()])


def merge_day_into(spark: SparkSession, table: str, root: str, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into the ``load_date``-partitioned ``table``.

    Only the load dates present in the batch are read (partition pruning), merged and
    rewritten; each is then swapped in with one catalog pointer change, so a day's
    merge costs that day's data, not the whole history.  Merging the same batch
    again yields the same rows.
    """
    dates = [r[0] for r in batch.select("load_date").distinct().collect()]
    current = spark.table(table).where(F.col("load_date").isin(dates))
    replace_partitions(spark, merge_history(current, batch), table, root, "load_date")
    return spark.table(table)


def history_merge_upsert(spark: SparkSession, data_dir: str, table: str | None = None,
                         day: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Merge one day's snapshot into the history keyed by (alternate_key, load_date)."""
    root = fresh_dir(spark, "history-merged")
    table = table or "history_merged_" + root.rsplit("-", 1)[-1]
    history = read_table(spark, data_dir, "song_history").withColumn("load_date", F.to_date("timestamp_"))
    replace_table(spark, merge_history(history, history.limit(0)), table, root, ["load_date"])
    batch = day_snapshot(spark, data_dir, day).withColumn("load_date", F.lit(day))
    return merge_day_into(spark, table, root, batch).select(*MERGED_NAMES)


def history_clustered_write(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Store the history bucketed by artist and sorted by load time and market."""
    path = fresh_dir(spark, "history-clustered")
    table = table or "history_clustered_" + path.rsplit("-", 1)[-1]
    history = read_table(spark, data_dir, "song_history")
    return write_clustered(spark, history, table, path, "artist", ["timestamp_", "country_code"]).select(*WAREHOUSE_NAMES)


def bulk_csv_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the history as headerless bulk-load CSV and read the files back."""
    path = path or fresh_dir(spark, "history-csv")
    export_bulk_csv(read_table(spark, data_dir, "song_history"), path, WAREHOUSE_NAMES)
    return read_bulk_csv(spark, path, WAREHOUSE_DDL)


def warehouse_batch(spark: SparkSession, data_dir: str, day: dt.date = dt.date(2023, 12, 31)) -> DataFrame:
    """History rows loaded on ``day``: the batch a warehouse append would carry."""
    return (read_table(spark, data_dir, "song_history")
            .where(F.to_date("timestamp_") == F.lit(day)).select(*WAREHOUSE_NAMES))
