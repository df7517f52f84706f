"""Collaboration networks of artists, from the credits of landed track entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartsmith.operators.graph import connected_components, pagerank
from chartsmith.plans import responses as R
from chartsmith.plans.catalog import latest_versions
from chartsmith.sources.tables import read_table


def _credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (track id, credited artist ids) of every entry; non-NULL ids only."""
    entries = R.response_entries(read_table(spark, data_dir, "track_responses"), distinct=False)
    ids = F.filter("artist_ids", lambda x: x.isNotNull())
    return entries.select("id_song", ids.alias("ids")).distinct()


def collaboration_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tracks crediting each pair of artists together.

    A credit list is deduplicated per track before pairing, and pairs are formed
    inside one credit list only, whose length the catalog bounds.
    """
    credits = _credits(spark, data_dir).where(F.col("id_song").isNotNull())
    ids = F.array_sort(F.array_distinct("ids"))
    pairs = F.flatten(F.transform(ids, lambda a, i: F.transform(
        F.slice(ids, i + 2, F.greatest(F.size(ids) - i - 1, F.lit(0))),
        lambda b: F.struct(a.alias("artist_a"), b.alias("artist_b")))))
    exploded = credits.select("id_song", F.explode(pairs).alias("p")).select(
        "id_song", "p.artist_a", "p.artist_b").distinct()
    return exploded.groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("tracks"))


def watchlist_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Artists credited on fetched tracks that were never requested themselves, with their
    distinct tracks, and the markets and requested artists they appeared under.

    Credits are made distinct within each task before the counts, so an artist credited on a
    very popular track costs few rows.
    """
    responses = read_table(spark, data_dir, "track_responses")
    credits = (R.response_entries(responses, distinct=False)
               .select(F.explode("artist_ids").alias("credited"), "id_song", "country_code",
                       F.col("artist_id").alias("watched"))
               .where(F.col("credited").isNotNull()).distinct())
    requested = responses.select(F.col("artist_id").alias("credited")).distinct()
    found = credits.join(requested, "credited", "left_anti").groupBy("credited").agg(
        F.count_distinct("id_song").alias("tracks"),
        F.count_distinct("country_code").alias("markets"),
        F.count_distinct("watched").alias("watched_artists"))
    names = latest_versions(read_table(spark, data_dir, "catalog_artists")).select(
        F.col("artist_id").alias("credited"), "name")
    return found.join(names, "credited", "left").select(
        F.col("credited").alias("artist_id"), "name", "tracks", "markets", "watched_artists")


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected communities of artists linked by shared credits, with their sizes.

    Each credit list is linked as a star around its smallest id, which connects the
    same artists as linking every pair.
    """
    credits = _credits(spark, data_dir)
    ids = F.array_sort(F.array_distinct("ids"))
    nodes = credits.select(F.explode(ids).alias("id")).distinct()
    hub = F.get(ids, 0)
    edges = (credits.select(hub.alias("src"), F.explode(F.slice(ids, 2, 1 << 30)).alias("dst"))
             .distinct())
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("id").alias("artist_id"),
                                              F.col("label").alias("component"), "size")


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of artists where each featured artist points to the track's lead artist."""
    entries = R.response_entries(read_table(spark, data_dir, "track_responses"), distinct=False)
    latest = (entries.where(F.col("id_song").isNotNull())
              .groupBy("id_song").agg(F.max_by("artist_ids", F.struct("fetched_at", "response_id"))
                                      .alias("ids")))
    nodes = latest.select(F.explode("ids").alias("id")).where(F.col("id").isNotNull()).distinct()
    lead = F.get("ids", 0)
    featured = F.explode(F.array_distinct(F.slice("ids", 2, 1 << 30)))
    edges = (latest.select("id_song", lead.alias("dst"), featured.alias("src"))
             .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
             .distinct()
             .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    ranks = pagerank(nodes, edges)
    return ranks.select(F.col("id").alias("artist_id"), "rank")


def track_credit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct credit list of a track after its first, in order of first appearance,
    with the artists added and removed against the previous list.

    Entries collapse to one row per (track, credit set) with its first sighting before
    any ordering, so a track seen in thousands of responses reaches the window as a
    handful of rows.
    """
    entries = R.response_entries(read_table(spark, data_dir, "track_responses"), distinct=False)
    credit_set = F.array_sort(F.array_distinct(F.filter("artist_ids", lambda x: x.isNotNull())))
    sets = (entries.where(F.col("id_song").isNotNull())
            .groupBy("id_song", credit_set.alias("credits"))
            .agg(F.min(F.struct("fetched_at", "response_id")).alias("_first")))
    w = Window.partitionBy("id_song").orderBy("_first")
    changes = sets.withColumn("_prev", F.lag("credits").over(w)).where(F.col("_prev").isNotNull())
    return changes.select(
        "id_song", F.col("_first.fetched_at").alias("first_seen"), "credits",
        F.array_sort(F.array_except("credits", "_prev")).alias("added"),
        F.array_sort(F.array_except("_prev", "credits")).alias("removed"))
