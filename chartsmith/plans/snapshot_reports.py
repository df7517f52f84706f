"""Reports on the snapshot job's inputs and gates, per process date.

They reuse the stages of ``chartsmith.plans.responses`` so each report measures
exactly what the load does: which responses are usable, which one is chosen per
(artist, market, day), which entries are valid and which keys collide.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartsmith.functions.keys import composite_key
from chartsmith.operators.dedupe import latest_per_key
from chartsmith.operators.ordering import with_row_index
from chartsmith.operators.quality import column_violations
from chartsmith.plans import responses as R
from chartsmith.plans.loads import fetched_between, staged_rows
from chartsmith.session import fresh_dir
from chartsmith.sinks.targets import overwrite_partitions, stage
from chartsmith.sources.tables import read_table

INVALID = ("null", "type", "length")


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_track_responses(read_table(spark, data_dir, "track_responses"))


def _staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed responses without their bodies, written once for jobs that read them more
    than once, so that each body is decoded once."""
    parsed = _parsed(spark, data_dir).select(*R.REQUEST_COLS, "process_date", "outcome", "tracks", "mistyped")
    return stage(spark, parsed, fresh_dir(spark, "parsed-responses"))


def _chosen_entries(parsed: DataFrame) -> DataFrame:
    return R.classify_entries(R.track_entries(R.choose_responses(parsed)))


def track_payload_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of decoding each status-200 body: ok, bad_value, no_tracks or malformed."""
    parsed = _parsed(spark, data_dir).where(F.col("status") == 200)
    outcome = F.when(F.col("outcome") == "no_array", "no_tracks").otherwise(F.col("outcome"))
    return parsed.select("response_id", outcome.alias("outcome"),
                         F.when(F.col("outcome").isin(*R.USABLE), F.size("tracks")).cast("int")
                         .alias("n_tracks")).dropDuplicates(["response_id"])


def flatten_track_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every track element of every usable response as a typed record."""
    entries = R.response_entries(read_table(spark, data_dir, "track_responses"))
    return entries.select("response_id", "track_pos", "artist_id", "country_code", "fetched_at",
                          "id_song", "song_name", "artist", "album", "popularity", "duration_ms",
                          "song_link")


def flattened_row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A gap-free index over all entries ordered by fetch time, call id and position.

    The entries are staged first, because the order is sampled before they are sorted.
    """
    entries = R.response_entries(read_table(spark, data_dir, "track_responses")).select(
        "fetched_at", "response_id", "track_pos", "id_song")
    entries = stage(spark, entries, fresh_dir(spark, "numbered-entries"))
    numbered = with_row_index(entries, ["fetched_at", "response_id", "track_pos"])
    return numbered.select("row_idx", "response_id", "track_pos", "id_song")


SNAPSHOT_COLUMN_RULES = [
    ("id_song", 250, False), ("song_name", 250, False), ("artist", 250, False),
    ("album", 150, False), ("popularity", None, False), ("duration_ms", None, False),
    ("song_link", 250, False), ("country_code", 2, False),
]


def snapshot_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per process date and column: NULLs and over-long values among chosen entries."""
    entries = R.track_entries(R.choose_responses(_parsed(spark, data_dir)))
    return column_violations(entries, SNAPSHOT_COLUMN_RULES, ["process_date"])


def snapshot_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated among valid entries of one process date, with the artists behind them."""
    valid = _chosen_entries(_parsed(spark, data_dir)).where(
        F.col("reason").isNull() | (F.col("reason") == "duplicate"))
    return (valid.groupBy("process_date", "alternate_key")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sort_array(F.collect_set("artist_id")).alias("artist_ids"))
            .where("n_rows > 1"))


def snapshot_gate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each process date would pass the all-or-nothing load gates, with counts."""
    parsed = _staged(spark, data_dir)
    latest = latest_per_key(parsed, ["artist_id", "country_code", "process_date"],
                            [F.col("fetched_at").desc(), F.col("response_id").desc()])
    per_date = latest.groupBy("process_date").agg(
        F.count_if(F.col("outcome") == "status").alias("bad_status"),
        F.count_if(F.col("outcome").isin("no_array", "malformed")).alias("bad_body"))
    entries = R.track_entries(R.usable(latest)).select(
        "process_date", R.invalid_reason().alias("reason"),
        composite_key(F.col("id_song"), F.col("country_code")).alias("alternate_key"))
    entry_counts = entries.groupBy("process_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("reason").alias("bad_rows"))
    dups = (entries.where(F.col("alternate_key").isNotNull())
            .groupBy("process_date", "alternate_key").agg(F.count(F.lit(1)).alias("n"))
            .where("n > 1").groupBy("process_date").agg(F.count(F.lit(1)).alias("dup_keys")))
    out = per_date.join(entry_counts, "process_date", "left").join(dups, "process_date", "left")
    out = out.fillna(0, ["rows", "bad_rows", "dup_keys"])
    passes = ((F.col("rows") > 0) & (F.col("bad_status") == 0) & (F.col("bad_body") == 0)
              & (F.col("bad_rows") == 0) & (F.col("dup_keys") == 0))
    return out.select("process_date", "bad_status", "bad_body", "rows", "bad_rows", "dup_keys",
                      passes.alias("passes"))


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Rejected responses (any call) and rejected entries of the chosen responses,
    exactly as the load stages them."""
    return staged_rows(parsed).where(F.col("reason").isNotNull()).select(
        "process_date", "response_id", "track_pos", "reason")


def record_quarantine(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the quarantine of the snapshot job partitioned by date; read it back."""
    path = path or fresh_dir(spark, "snapshot-target") + "_quarantine"
    rows = quarantine_rows(_parsed(spark, data_dir))
    overwrite_partitions(rows, path, ["process_date"])
    return spark.read.parquet(path).select("response_id", "track_pos", "reason")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per process date: landed, usable and chosen responses, entries, valid, collided, loaded."""
    parsed = _staged(spark, data_dir)
    calls = parsed.select("response_id", "process_date", "outcome").dropDuplicates(["response_id"]).groupBy("process_date").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("outcome").isin(*R.USABLE)).alias("usable"))
    chosen = R.choose_responses(parsed)
    chosen_counts = chosen.groupBy("process_date").agg(F.count(F.lit(1)).alias("chosen"))
    entries = R.classify_entries(R.track_entries(chosen)).groupBy("process_date").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(~F.col("reason").isin(*INVALID) | F.col("reason").isNull()).alias("valid"),
        F.count_if(F.col("reason") == "duplicate").alias("collided"))
    out = (calls.join(chosen_counts, "process_date", "left").join(entries, "process_date", "left")
           .fillna(0, ["chosen", "entries", "valid", "collided"]))
    return out.select("process_date", "responses", "usable", "chosen", "entries", "valid",
                      "collided", (F.col("valid") - F.col("collided")).alias("loaded"))


CONFLICT_DAY = dt.date(2024, 1, 1)


def history_key_conflicts(spark: SparkSession, data_dir: str, day: dt.date = CONFLICT_DAY) -> DataFrame:
    """Keys of one day's snapshot batch that the loaded history already holds."""
    responses = fetched_between(read_table(spark, data_dir, "track_responses"), day, day)
    entries = R.track_entries(R.choose_responses(R.parse_track_responses(responses)))
    keys = (entries.where(F.col("id_song").isNotNull())
            .select(F.concat("id_song", "country_code").alias("alternate_key")).distinct())
    history = read_table(spark, data_dir, "song_history")
    return (history.join(keys, "alternate_key", "left_semi").groupBy("alternate_key")
            .agg(F.count(F.lit(1)).alias("history_rows"), F.max("timestamp_").alias("last_loaded")))


POSITIONAL_DAY = dt.date(2024, 3, 1)
TRACKS_PER_RESPONSE = 10


def positional_market_labels(spark: SparkSession, data_dir: str,
                             day: dt.date = POSITIONAL_DAY) -> DataFrame:
    """Label one day's entries by row position and compare with the market each
    response carries, to show what position-based labelling gets wrong.

    Position ``i`` (from 1) gets market number ``(i - 1) div (artists * 10)``, which
    is right only when every response holds exactly ten tracks.
    """
    responses = fetched_between(read_table(spark, data_dir, "track_responses"), day, day)
    chosen = R.choose_responses(R.parse_track_responses(responses))
    seed_pos = (read_table(spark, data_dir, "market_codes")
                .groupBy("country_code").agg(F.min("market_pos").alias("_mpos")))
    markets = chosen.select("country_code").distinct().join(seed_pos, "country_code", "left")
    markets = markets.withColumn("m_idx", F.row_number().over(
        Window.orderBy(F.col("_mpos").asc_nulls_last(), F.col("country_code"))) - 1)
    n_artists = chosen.select(F.count_distinct("artist_id")).scalar()

    entries = R.track_entries(chosen).join(markets.select("country_code", "m_idx"), "country_code")
    numbered = with_row_index(entries, ["m_idx", "artist_id", "track_pos"])
    slot = F.floor((F.col("row_idx") - 1) / (n_artists * TRACKS_PER_RESPONSE))
    labelled = numbered.withColumn("_slot", slot).join(
        markets.select(F.col("m_idx").alias("_slot"), F.col("country_code").alias("positional_code")),
        "_slot", "left")
    mismatch = F.col("positional_code").isNull() | (F.col("positional_code") != F.col("country_code"))
    return labelled.select("row_idx", "response_id", F.col("country_code").alias("carried_code"),
                           "positional_code", mismatch.alias("mismatch"))
