"""Chart analytics over the loaded history.

Most reports start from *chart rows*: the history with ``day`` = the date of
``timestamp_``, keeping per (alternate_key, day) only the rows of the latest load
that day, each once.  Reruns and double appends are thereby removed without
trusting the never-enforced warehouse key.

Shuffle notes: chart rows are one window keyed by (alternate_key, day), which is
never hot; per-track and per-market aggregates use partial (map-side) aggregation,
so the popular artist and its tracks do not pile up in one task.  Windows keyed by
(artist, market) only run on already-aggregated day lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartsmith.functions.text import collapse_spaces
from chartsmith.functions.time import ntz_epoch_micros
from chartsmith.operators.dedupe import latest_per_key
from chartsmith.operators.ordering import preview, rank_within
from chartsmith.operators.runs import consecutive_day_runs
from chartsmith.operators.sets import period_turnover
from chartsmith.plans.responses import response_entries
from chartsmith.session import fresh_dir
from chartsmith.sinks.targets import overwrite_partitions
from chartsmith.sources.tables import read_table

CHART_NAMES = ["alternate_key", "day", "id_song", "song_name", "artist", "album", "popularity",
               "duration_ms", "song_link", "country_code", "timestamp_"]


def chart_rows(history: DataFrame) -> DataFrame:
    """One row per (alternate_key, day): the latest load of that day."""
    with_day = history.withColumn("day", F.to_date("timestamp_"))
    return latest_per_key(with_day, ["alternate_key", "day"], [F.col("timestamp_").desc()])


def _chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return chart_rows(read_table(spark, data_dir, "song_history"))


def history_dedupe(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write the cleaned history partitioned by day and read it back."""
    target = target or fresh_dir(spark, "history-clean")
    overwrite_partitions(_chart(spark, data_dir).select(*CHART_NAMES), target, ["day"])
    return spark.read.parquet(target).select(*CHART_NAMES)


def album_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist, market and day: chart size, distinct albums and the top album's share."""
    per_album = (_chart(spark, data_dir)
                 .groupBy("artist", "country_code", "day", "album").agg(F.count(F.lit(1)).alias("n")))
    return per_album.groupBy("artist", "country_code", "day").agg(
        F.sum("n").cast("int").alias("tracks"),
        F.count(F.lit(1)).cast("int").alias("albums"),
        (F.max("n") / F.sum("n")).alias("top_share"))


def artist_market_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's footprint: markets, days, distinct tracks, first/last day, chart rows."""
    return _chart(spark, data_dir).groupBy("artist").agg(
        F.count_distinct("country_code").cast("int").alias("markets"),
        F.count_distinct("day").cast("int").alias("days"),
        F.count_distinct("id_song").cast("int").alias("tracks"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("rows"))


def _chart_days(chart: DataFrame) -> DataFrame:
    """Distinct chart days per (artist, market) with the previous and next such day."""
    w = Window.partitionBy("artist", "country_code").orderBy("day")
    return (chart.select("artist", "country_code", "day").distinct()
            .withColumn("prev_day", F.lag("day").over(w))
            .withColumn("next_day", F.lead("day").over(w)))


def chart_entries_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracks entering or leaving an artist's chart in a market between consecutive days."""
    chart = _chart(spark, data_dir).select("artist", "country_code", "day", "id_song").distinct()
    days = _chart_days(chart)
    rows = chart.join(days, ["artist", "country_code", "day"])
    entered = (rows.where(F.col("prev_day").isNotNull())
               .join(chart.withColumnRenamed("day", "prev_day"),
                     ["artist", "country_code", "prev_day", "id_song"], "left_anti")
               .select("artist", "country_code", "day", "id_song", "prev_day",
                       F.lit("entered").alias("change")))
    exited = (rows.where(F.col("next_day").isNotNull())
              .join(chart.withColumnRenamed("day", "next_day"),
                    ["artist", "country_code", "next_day", "id_song"], "left_anti")
              .select("artist", "country_code", F.col("next_day").alias("day"), "id_song",
                      F.col("day").alias("prev_day"), F.lit("exited").alias("change")))
    return entered.unionByName(exited)


def chart_presence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive chart days per alternate_key."""
    runs = consecutive_day_runs(_chart(spark, data_dir).select("alternate_key", "day", "popularity"),
                                ["alternate_key"], "day")
    return runs.groupBy("alternate_key", F.col("run_start").alias("first_day")).agg(
        F.max("day").alias("last_day"),
        (F.datediff(F.max("day"), F.min("day")) + 1).cast("int").alias("days"),
        F.max("popularity").alias("max_popularity"))


def longest_chart_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each key's longest run of consecutive chart days (earliest on ties) and total days."""
    runs = consecutive_day_runs(_chart(spark, data_dir).select("alternate_key", "day"),
                                ["alternate_key"], "day")
    per_run = runs.groupBy("alternate_key", "run_start").agg(F.count(F.lit(1)).alias("len"))
    best = F.struct(F.col("len"), (-F.unix_date("run_start")).alias("neg_start"))
    return per_run.groupBy("alternate_key").agg(
        F.max("len").cast("int").alias("longest"),
        F.max_by("run_start", best).alias("streak_start"),
        F.sum("len").cast("int").alias("total_days"))


def chart_rollup_by_market_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart activity by (market, month), per market and overall, in one grouping-sets pass."""
    chart = _chart(spark, data_dir).withColumn("month", F.trunc("day", "month"))
    rolled = chart.rollup("country_code", "month").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id_song").alias("tracks"),
        F.count_distinct("artist").alias("artists"),
        F.avg("popularity").alias("avg_popularity"))
    level = (F.when(F.col("_gid") == 0, "market_month")
             .when(F.col("_gid") == 1, "market").otherwise("all"))
    return rolled.select(level.alias("level"), "country_code", "month", "rows", "tracks",
                         "artists", "avg_popularity")


HEAVY_HITTER_SHARE = 0.005


def heavy_hitter_tracks(spark: SparkSession, data_dir: str,
                        share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Tracks filling more than ``share`` of all chart rows, with their row counts.

    Counts are exact: a grouped count with map-side partial aggregation costs one
    small shuffle, and the total is a scalar subquery planned once.
    """
    chart = _chart(spark, data_dir)
    total = chart.select(F.count(F.lit(1))).scalar()
    counts = chart.groupBy("id_song").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= total * F.lit(share))


def latest_chart_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's chart on its latest loaded day, ranked within artist."""
    chart = _chart(spark, data_dir)
    latest = chart.groupBy("country_code").agg(F.max("day").alias("day"))
    rows = chart.join(latest, ["country_code", "day"], "left_semi")
    ranked = rank_within(rows, ["artist", "country_code", "day"],
                         [F.col("popularity").desc(), F.col("id_song")])
    return ranked.select("country_code", "day", "artist", F.col("rank").cast("int"), "id_song",
                         "song_name", "popularity")


def market_overlap_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the overlap of every two markets' track sets (shared count and Jaccard).

    Pairs are pairs of markets, a small fixed dimension: the per-track fan-out is at
    most the number of markets a track charts in, never the data size.
    """
    sets = _chart(spark, data_dir).select("day", "country_code", "id_song").distinct()
    sizes = sets.groupBy("day", "country_code").agg(F.count(F.lit(1)).alias("n"))
    a, b = sets.alias("a"), sets.alias("b")
    shared = (a.join(b, (F.col("a.day") == F.col("b.day")) & (F.col("a.id_song") == F.col("b.id_song"))
                     & (F.col("a.country_code") < F.col("b.country_code")))
              .groupBy(F.col("a.day").alias("day"), F.col("a.country_code").alias("market_a"),
                       F.col("b.country_code").alias("market_b"))
              .agg(F.count(F.lit(1)).alias("shared")))
    sa, sb = sizes.alias("sa"), sizes.alias("sb")
    pairs = sa.join(sb, (F.col("sa.day") == F.col("sb.day"))
                    & (F.col("sa.country_code") < F.col("sb.country_code"))).select(
        F.col("sa.day").alias("day"), F.col("sa.country_code").alias("market_a"),
        F.col("sb.country_code").alias("market_b"), F.col("sa.n").alias("na"), F.col("sb.n").alias("nb"))
    out = pairs.join(shared, ["day", "market_a", "market_b"], "left").fillna(0, ["shared"])
    return out.select("day", "market_a", "market_b", F.col("shared").cast("int").alias("shared"),
                      (F.col("shared") / (F.col("na") + F.col("nb") - F.col("shared"))).alias("jaccard"))


MOST_CHARTED_LIMIT = 100


def most_charted_tracks(spark: SparkSession, data_dir: str, limit: int = MOST_CHARTED_LIMIT) -> DataFrame:
    """The tracks with the most chart rows (exact), with markets and days, placed 1..limit."""
    per_track = _chart(spark, data_dir).groupBy("id_song").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("country_code").cast("int").alias("markets"),
        F.count_distinct("day").cast("int").alias("days"))
    top = preview(per_track, [F.col("rows").desc(), F.col("id_song")], limit, "place")
    return top.select(F.col("place").cast("int"), "id_song", "rows", "markets", "days")


def popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity in ten buckets per market, with each bucket's share of the market."""
    bucket = F.least(F.floor(F.col("popularity") / 10), F.lit(9)).cast("int")
    counts = (_chart(spark, data_dir).withColumn("bucket", bucket)
              .groupBy("country_code", "bucket").agg(F.count(F.lit(1)).alias("rows")))
    market_total = F.sum("rows").over(Window.partitionBy("country_code"))
    return counts.withColumn("share", F.col("rows") / market_total)


JUMP_THRESHOLD = 20


def popularity_jumps(spark: SparkSession, data_dir: str, threshold: int = JUMP_THRESHOLD) -> DataFrame:
    """Popularity swings of at least ``threshold`` between a key's consecutive chart days."""
    w = Window.partitionBy("alternate_key").orderBy("day")
    chart = (_chart(spark, data_dir).select("alternate_key", "day", "popularity")
             .withColumn("prev_day", F.lag("day").over(w))
             .withColumn("prev_popularity", F.lag("popularity").over(w)))
    change = F.col("popularity") - F.col("prev_popularity")
    return (chart.where(F.col("prev_day").isNotNull() & (F.abs(change) >= threshold))
            .select("alternate_key", "day", "prev_day", "popularity", "prev_popularity",
                    change.alias("change")))


def popularity_moving_average_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing seven-calendar-day mean popularity per key (missing days skipped)."""
    w = (Window.partitionBy("alternate_key").orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    return _chart(spark, data_dir).select(
        "alternate_key", "day",
        F.avg("popularity").over(w).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("n_days"))


def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day rank change of each track within its artist's chart per market."""
    chart = _chart(spark, data_dir)
    ranked = rank_within(chart, ["artist", "country_code", "day"],
                         [F.col("popularity").desc(), F.col("id_song")])
    ranked = ranked.select("artist", "country_code", "day", "id_song", "rank")
    # Days come from the ranked rows themselves, so both branches share one scan and shuffle.
    days = _chart_days(ranked).select("artist", "country_code", "day", "prev_day")
    prev = ranked.select("artist", "country_code", F.col("day").alias("prev_day"), "id_song",
                         F.col("rank").alias("prev_rank"))
    out = (ranked.join(days, ["artist", "country_code", "day"])
           .join(prev, ["artist", "country_code", "prev_day", "id_song"], "left"))
    return out.select("artist", "country_code", "day", "id_song", F.col("rank").cast("int"),
                      F.col("prev_rank").cast("int"),
                      (F.col("prev_rank") - F.col("rank")).cast("int").alias("movement"))


def track_market_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per track and day: number of markets it charted in and its mean popularity."""
    return _chart(spark, data_dir).groupBy("id_song", "day").agg(
        F.count_distinct("country_code").cast("int").alias("markets"),
        F.avg("popularity").alias("avg_popularity"),
        F.min_by("song_name", "country_code").alias("song_name"))


def duplicate_track_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same artist and title (case and spacing ignored) released under several track ids."""
    titles = (read_table(spark, data_dir, "song_history")
              .select(collapse_spaces(F.col("artist")).alias("artist_norm"),
                      collapse_spaces(F.col("song_name")).alias("title_norm"), "id_song")
              .distinct())
    grouped = titles.groupBy("artist_norm", "title_norm").agg(
        F.count("id_song").cast("int").alias("n_ids"),
        F.sort_array(F.collect_list("id_song")).alias("ids"))
    return grouped.where("n_ids > 1")


def track_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per track: attributes of its latest load (smallest market on
    ties), first and last load time, and the number of markets it was loaded for."""
    history = read_table(spark, data_dir, "song_history")
    latest_first = F.struct((-ntz_epoch_micros(F.col("timestamp_"))).alias("t"), F.col("country_code"))
    attrs = F.struct("song_name", "artist", "album", "duration_ms", "song_link")
    dim = history.groupBy("id_song").agg(
        F.min_by(attrs, latest_first).alias("a"),
        F.min("timestamp_").alias("first_loaded"),
        F.max("timestamp_").alias("last_loaded"),
        F.count_distinct("country_code").cast("int").alias("markets"))
    return dim.select("id_song", "a.song_name", "a.artist", "a.album", "a.duration_ms",
                      "a.song_link", "first_loaded", "last_loaded", "markets")


PREVIEW_ROWS = 20


def snapshot_preview(spark: SparkSession, data_dir: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` history rows in a fixed order, for a human check."""
    history = read_table(spark, data_dir, "song_history")
    order = [F.col(c).asc_nulls_first() for c in
             ["timestamp_", "alternate_key", "id_song", "song_name", "artist", "album",
              "popularity", "duration_ms", "song_link", "country_code"]]
    head = preview(history, order, n)
    return head.select(F.col("position").cast("int"), "alternate_key", "timestamp_", "id_song",
                       "song_name", "popularity", "country_code")


def chart_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly chart turnover per market against the market's previous charted week.

    Weeks start on Monday.  ``entered`` tracks chart this week but not the previous
    one, ``exited`` the reverse, ``stayed`` both; ``turnover`` = 1 - stayed / (all
    three).  A market's first charted week has no previous week and is not reported.
    """
    weekly = _chart(spark, data_dir).select(
        "country_code", F.date_trunc("week", "day").cast("date").alias("week"), "id_song")
    out = period_turnover(weekly, ["country_code"], "week", "id_song", "prev_week")
    return out.select("country_code", "week", "prev_week", F.col("added").alias("entered"),
                      F.col("dropped").alias("exited"), F.col("kept").alias("stayed"), "turnover")


def artist_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets each artist gained, lost and kept between its consecutive charted months."""
    monthly = _chart(spark, data_dir).select("artist", F.trunc("day", "month").alias("month"),
                                             "country_code")
    out = period_turnover(monthly, ["artist"], "month", "country_code", "prev_month")
    return out.select("artist", "month", "prev_month", F.col("added").alias("gained"),
                      F.col("dropped").alias("lost"), "kept", "turnover")


def release_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each track's album release to its first chart day in the history.

    The release date comes from the track's latest landed entry (greatest
    ``fetched_at``, then ``response_id``) whose album carries a full ``yyyy-MM-dd``
    date; tracks without one, or never charted, are left out.  Both sides are reduced
    to one row per track before they meet.
    """
    entries = response_entries(read_table(spark, data_dir, "track_responses"), distinct=False)
    dated = entries.where(F.col("id_song").isNotNull()).withColumn(
        "released", F.try_to_date(F.col("release_date"), "yyyy-MM-dd"))
    released = (dated.where(F.col("released").isNotNull()).groupBy("id_song")
                .agg(F.max_by("released", F.struct("fetched_at", "response_id")).alias("released")))
    first_chart = _chart(spark, data_dir).groupBy("id_song").agg(F.min("day").alias("first_chart_day"))
    joined = released.join(first_chart, "id_song")
    return joined.select("id_song", "released", "first_chart_day",
                         F.datediff("first_chart_day", "released").alias("lag_days"))


def market_entry_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each track, the order in which markets first charted it (ties by market code).

    First days are aggregated per (track, market) before ranking, so the ranking
    window sees at most one row per market of a track.
    """
    firsts = _chart(spark, data_dir).groupBy("id_song", "country_code").agg(F.min("day").alias("first_day"))
    ranked = rank_within(firsts, ["id_song"], [F.col("first_day"), F.col("country_code")], "entry_rank")
    return ranked.select("id_song", "country_code", "first_day", F.col("entry_rank").cast("int"))


def artist_chart_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each artist's share of a market's chart rows per day.

    Counted per (market, day, artist) with map-side partial aggregation first; the
    market-day total is a window over those counts, one row per artist.
    """
    counts = (_chart(spark, data_dir).groupBy("country_code", "day", "artist")
              .agg(F.count(F.lit(1)).alias("rows")))
    total = F.sum("rows").over(Window.partitionBy("country_code", "day"))
    return counts.withColumn("share", F.col("rows") / total)
