"""Tables published from the loaded history: weekly charts, cycles, trends and forecasts.

All of them start from chart rows: one row per (alternate_key, day), of that day's last load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartsmith.functions.time import ntz_epoch_micros
from chartsmith.operators.ordering import competition_rank
from chartsmith.plans.catalog import version_intervals
from chartsmith.plans.charts import chart_rows
from chartsmith.plans.responses import response_entries
from chartsmith.session import fresh_dir
from chartsmith.sinks.targets import overwrite_partitions
from chartsmith.sources.tables import read_table


def weekday_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart rows and their mean popularity per market and weekday (1 is Monday)."""
    chart = chart_rows(read_table(spark, data_dir, "song_history"))
    return (chart.groupBy("country_code", (F.weekday("day") + 1).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("popularity").alias("avg_popularity")))


def weekly_market_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's songs per week by summed popularity, with last week's position, the best
    position so far and the weeks on chart so far.

    Positions are counted from the number of songs per score, so a large market's week is
    never sorted by one task; the look back runs over the weeks of one song in one market.
    """
    chart = chart_rows(read_table(spark, data_dir, "song_history"))
    week = F.date_sub(F.next_day("day", "Mon"), 7)
    newest = F.struct(-ntz_epoch_micros(F.col("timestamp_")), F.col("alternate_key"))
    songs = chart.groupBy("country_code", week.alias("week"), "id_song").agg(
        F.min_by(F.struct("song_name", "artist"), newest).alias("named"),
        F.sum("popularity").alias("points"))
    ranked = competition_rank(songs, ["country_code", "week"], "points", "position")
    weeks = Window.partitionBy("country_code", "id_song").orderBy("week")
    so_far = weeks.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    follows = F.lag("week").over(weeks) == F.date_sub("week", 7)
    return ranked.select(
        "country_code", "week", "id_song", "named.song_name", "named.artist", "points", "position",
        F.when(follows, F.lag("position").over(weeks)).alias("prev_position"),
        F.min("position").over(so_far).alias("peak_position"),
        F.row_number().over(weeks).alias("weeks_on_chart"))


def chart_reporting_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the chart history with its artists, release dates, and the genres and followers
    that the catalog held at each load; read it back.

    Track details come from the latest landed entry of the track, reduced to one row per
    track before the join.  Each artist's catalog versions cover intervals without overlap,
    so a chart row meets at most one of them.
    """
    path = path or fresh_dir(spark, "chart-reporting")
    entries = response_entries(read_table(spark, data_dir, "track_responses"), distinct=False)
    details = (entries.where(F.col("id_song").isNotNull()).groupBy("id_song").agg(
        F.max_by(F.struct(F.get("artist_ids", F.lit(0)).alias("artist_id"), "release_date"),
                 F.struct("fetched_at", "response_id", -F.col("track_pos"))).alias("d"))
        .select("id_song", "d.artist_id", "d.release_date"))
    versions = version_intervals(read_table(spark, data_dir, "catalog_artists")).select(
        F.col("artist_id").alias("_artist"), F.unix_micros("valid_from").alias("_from"),
        F.unix_micros("valid_to").alias("_to"), "genres", "followers")
    chart = (chart_rows(read_table(spark, data_dir, "song_history"))
             .select("alternate_key", "day", "id_song", "country_code", "popularity",
                     ntz_epoch_micros(F.col("timestamp_")).alias("_at"))
             .join(details, "id_song", "left"))
    current = ((F.col("artist_id") == F.col("_artist")) & (F.col("_at") >= F.col("_from"))
               & (F.col("_to").isNull() | (F.col("_at") < F.col("_to"))))
    table = chart.join(versions, current, "left").select(
        "alternate_key", "day", "id_song", "country_code", "popularity", "artist_id", "release_date",
        "genres", "followers")
    overwrite_partitions(table, path, ["day"])
    return spark.read.schema(table.schema).parquet(path).select(*table.columns)


FORECAST_FROM = dt.date(2023, 12, 1)
HALF_LIFE_DAYS = 60
PRIOR_WEIGHT = 0.5


def forecast_popularity(known: DataFrame, wanted: DataFrame, start: dt.date) -> DataFrame:
    """Add ``predicted`` to ``wanted``, learned from the chart rows ``known`` before ``start``.

    A track's forecast is the mean of its known popularity, a row's weight halving every
    ``HALF_LIFE_DAYS`` days before ``start``, drawn towards its artist's mean by
    ``PRIOR_WEIGHT`` rows.  A new track gets its artist's mean, a new artist the market's, a new
    market the mean of all rows, and 0 if nothing is known.
    """
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(start), "day") / HALF_LIFE_DAYS)
    rows = known.where(F.col("popularity").isNotNull()).withColumn("_w", weight)
    tracks = rows.groupBy("id_song").agg(
        F.sum("_w").alias("_weight"), F.sum(F.col("_w") * F.col("popularity")).alias("_sum"))
    artists = rows.groupBy("artist").agg(F.avg("popularity").alias("_artist"))
    markets = rows.groupBy("country_code").agg(F.avg("popularity").alias("_market"))
    overall = F.coalesce(rows.select(F.avg("popularity")).scalar(), F.lit(0.0))
    joined = (wanted.join(tracks, "id_song", "left").join(artists, "artist", "left")
              .join(markets, "country_code", "left"))
    prior = F.coalesce("_artist", "_market", overall)
    predicted = ((F.coalesce("_sum", F.lit(0.0)) + PRIOR_WEIGHT * prior)
                 / (F.coalesce("_weight", F.lit(0.0)) + PRIOR_WEIGHT))
    return joined.withColumn("predicted", predicted).select(*wanted.columns, "predicted")


def popularity_forecast(spark: SparkSession, data_dir: str, start: dt.date = FORECAST_FROM) -> DataFrame:
    """Forecast the popularity of every chart row from ``start`` on from the rows before it."""
    chart = chart_rows(read_table(spark, data_dir, "song_history"))
    before = F.col("day") < F.lit(start)
    return forecast_popularity(chart.where(before), chart.where(~before), start).select(
        "alternate_key", "day", "popularity", "predicted")
