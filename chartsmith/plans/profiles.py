"""Profiles of the track entries found in the landed responses.

Entries are the elements of the ``tracks`` array of every usable response (status
200, body a JSON object with a tracks array).  Jobs that count entries collapse
identical landed copies of a response first; jobs that only take minima, maxima or
distinct values do not need to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartsmith.operators.nested import with_document
from chartsmith.operators.ordering import top_k_per_group
from chartsmith.plans import responses as R
from chartsmith.plans.catalog import latest_versions
from chartsmith.sources.tables import read_table


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries of every usable response; those of a response landed twice appear twice."""
    return R.response_entries(read_table(spark, data_dir, "track_responses"), distinct=False)


def _distinct_calls(spark: SparkSession, data_dir: str, reduced: Column, name: str) -> DataFrame:
    """Usable responses, each once, with only ``reduced`` of what their track list holds, so
    that removing the copies does not shuffle the lists."""
    calls = R.usable(R.parse_track_responses(read_table(spark, data_dir, "track_responses")))
    return calls.select("response_id", "artist_id", "country_code", reduced.alias(name)).dropDuplicates(
        ["response_id"])


QUANTILE_ACCURACY = 10_000


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market: number of durations and their approximate 50th, 90th and 99th percentiles.

    ``percentile_approx`` keeps a mergeable quantile summary per task (rank error
    at most n / accuracy) and returns values that occur in the data.
    """
    calls = _distinct_calls(spark, data_dir, F.transform("tracks", lambda t: t.getField("duration_ms")),
                            "durations")
    durations = calls.select("country_code", F.explode("durations").alias("duration_ms")).where(
        F.col("duration_ms").isNotNull())
    agg = durations.groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"))
    return agg.select("country_code", "n", F.col("q")[0].cast("int").alias("p50"),
                      F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def first_seen_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each track first appeared, in which market, and how widely since."""
    entries = _entries(spark, data_dir).where(F.col("id_song").isNotNull())
    agg = entries.groupBy("id_song").agg(
        F.min(F.struct("fetched_at", "country_code")).alias("first"),
        F.count_distinct("response_id").alias("responses"),
        F.count_distinct("country_code").alias("markets"))
    return agg.select("id_song", F.col("first.fetched_at").alias("first_seen"),
                      F.col("first.country_code").alias("first_market"), "responses", "markets")


def _tracks_of(element: T.DataType) -> T.StructType:
    return T.StructType([T.StructField("tracks", T.ArrayType(element))])


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each set of top-level field names among landed track objects.

    Each response is reduced to the field names of its tracks before copies are removed.
    Lists with an entry that is no object are read again as variants, which tell an object
    from a string that looks like one.
    """
    calls = read_table(spark, data_dir, "track_responses").where("status = 200")
    objects = T.MapType(T.StringType(), T.StringType())
    calls = with_document(calls, "body", _tracks_of(objects), "_document")
    calls = calls.withColumn("_odd", F.when(F.col("_misfit") & F.col("_document.tracks").isNull(), F.col("body")))
    calls = with_document(calls, "_odd", _tracks_of(T.VariantType()), "_variants")
    single = F.transform("_variants.tracks", lambda e: F.map_keys(F.try_variant_get(e, "$", "map<string, variant>")))
    names = F.coalesce(F.transform("_document.tracks", F.map_keys), single)
    shapes = (calls.select("response_id", "fetched_at", names.alias("shapes"))
              .dropDuplicates(["response_id"])
              .select("fetched_at", F.explode("shapes").alias("fields")).where(F.col("fields").isNotNull()))
    return shapes.groupBy(F.array_sort(F.array_distinct("fields")).alias("fields")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"))


def genre_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each genre among a market's entries, via the requested artist's genres.

    Entries are first counted per (artist, market), so the join with the artist
    dimension sees one row per pair instead of one per entry.
    """
    per_pair = (_distinct_calls(spark, data_dir, F.size("tracks"), "n_tracks").where("n_tracks > 0")
                .groupBy("artist_id", "country_code").agg(F.sum("n_tracks").alias("n")))
    genres = latest_versions(read_table(spark, data_dir, "catalog_artists")).select("artist_id", "genres")
    tagged = per_pair.join(genres, "artist_id", "left")
    listed = F.when(F.size(F.coalesce("genres", F.array())) > 0, F.array_distinct("genres"))
    genre = F.explode(F.coalesce(listed, F.array(F.lit("unknown"))))
    counts = (tagged.select("country_code", genre.alias("genre"), "n")
              .groupBy("country_code", "genre").agg(F.sum("n").alias("entries")))
    totals = per_pair.groupBy("country_code").agg(F.sum("n").alias("_total"))
    return (counts.join(totals, "country_code")
            .select("country_code", "genre", "entries", (F.col("entries") / F.col("_total")).alias("share")))


TOP_K = 10


def top_k_tracks_per_artist_market(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Each (artist, market)'s top ``k`` tracks by their latest popularity, from the entries."""
    valid = _entries(spark, data_dir).where(
        F.col("id_song").isNotNull() & F.col("song_name").isNotNull() & F.col("popularity").isNotNull())
    latest = valid.groupBy("artist_id", "country_code", "id_song").agg(
        F.max_by("popularity", F.struct("fetched_at", "response_id")).alias("popularity"))
    top = top_k_per_group(latest, ["artist_id", "country_code"],
                          [F.col("popularity").desc(), F.col("id_song")], k)
    return top.select("artist_id", "country_code", F.col("rank").cast("int"), "id_song", "popularity")
