"""The catalog artist dimension: current records, version history and follower growth.

The export holds one row per artist version, and some versions were exported
twice as identical rows; every job counts a version once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartsmith.operators.dedupe import latest_per_key
from chartsmith.session import fresh_dir
from chartsmith.sinks.targets import replace_table, table_exists
from chartsmith.sources.tables import read_table

DIMENSION_NAMES = ["artist_id", "name", "genres", "followers", "popularity", "updated_at",
                   "n_versions"]


def latest_versions(catalog: DataFrame) -> DataFrame:
    """One row per artist_id: its latest version plus the number of distinct versions.

    A grouped ``max_by`` is combined map-side, so an artist with many versions costs
    one row per task in the shuffle.
    """
    cols = F.struct("name", "genres", "followers", "popularity", "updated_at")
    agg = catalog.groupBy("artist_id").agg(
        F.max_by(cols, "updated_at").alias("v"),
        F.count_distinct("updated_at").cast("int").alias("n_versions"))
    return agg.select("artist_id", "v.name", "v.genres", "v.followers", "v.popularity",
                      "v.updated_at", "n_versions")


def merge_dimension(spark: SparkSession, updates: DataFrame, table: str, root: str) -> DataFrame:
    """Upsert ``updates`` into the dimension ``table`` keyed by artist_id.

    The newer version of each artist wins; the merged table replaces the old one
    atomically.  Merging the same updates again yields the same rows.
    """
    merged = updates.select(*DIMENSION_NAMES)
    if table_exists(spark, table):
        merged = spark.table(table).select(*DIMENSION_NAMES).unionByName(merged)
    merged = latest_per_key(merged, ["artist_id"],
                            [F.col("updated_at").desc(), F.col("n_versions").desc()])
    return replace_table(spark, merged, table, root)


def catalog_artist_latest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the current record of every catalog artist into the dimension table."""
    root = fresh_dir(spark, "artist-dimension")
    table = table or "artist_dimension_" + root.rsplit("-", 1)[-1]
    latest = latest_versions(read_table(spark, data_dir, "catalog_artists"))
    return merge_dimension(spark, latest, table, root).select(*DIMENSION_NAMES)


def version_intervals(catalog: DataFrame) -> DataFrame:
    """Each distinct version with ``valid_from`` and ``valid_to`` (NULL for the current one)
    and ``previous_name``; the intervals of an artist do not overlap."""
    w = Window.partitionBy("artist_id").orderBy("updated_at")
    return (catalog.dropDuplicates(["artist_id", "updated_at"])
            .withColumn("valid_to", F.lead("updated_at").over(w))
            .withColumn("previous_name", F.lag("name").over(w))
            .withColumnRenamed("updated_at", "valid_from"))


def catalog_artist_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slowly changing history: each version with its validity interval and name change."""
    return version_intervals(read_table(spark, data_dir, "catalog_artists")).select(
        "artist_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
        "name", "followers", "popularity",
        F.coalesce(F.col("previous_name") != F.col("name"), F.lit(False)).alias("name_changed"))


def artist_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth between each artist's first and last known follower counts."""
    known = read_table(spark, data_dir, "catalog_artists").where(F.col("followers").isNotNull())
    agg = known.groupBy("artist_id").agg(
        F.min_by("followers", "updated_at").alias("first_followers"),
        F.max_by("followers", "updated_at").alias("last_followers"),
        F.min("updated_at").alias("_first"), F.max("updated_at").alias("_last"))
    span = F.floor((F.unix_micros("_last") - F.unix_micros("_first")) / 86_400_000_000).cast("int")
    growth = F.when(F.col("first_followers") != 0,
                    F.col("last_followers") / F.col("first_followers"))
    return agg.select("artist_id", "first_followers", "last_followers",
                      growth.cast("double").alias("growth"), span.alias("span_days"))


def artist_genre_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres added and dropped by each catalog version against the artist's previous one.

    Versions are counted once; a NULL genre list counts as empty.  The first version
    of an artist has nothing to compare with and is not reported.  Lists are sorted
    and without repeats.
    """
    versions = read_table(spark, data_dir, "catalog_artists").dropDuplicates(["artist_id", "updated_at"])
    genres = F.array_distinct(F.coalesce(F.col("genres"), F.array().cast("array<string>")))
    w = Window.partitionBy("artist_id").orderBy("updated_at")
    paired = (versions.withColumn("_g", genres)
              .withColumn("_prev", F.lag("_g").over(w))
              .where(F.col("_prev").isNotNull()))
    added = F.array_sort(F.array_except("_g", "_prev"))
    dropped = F.array_sort(F.array_except("_prev", "_g"))
    return paired.select("artist_id", "updated_at", added.alias("added"), dropped.alias("dropped"),
                         F.size(added).cast("int").alias("n_added"),
                         F.size(dropped).cast("int").alias("n_dropped"))
