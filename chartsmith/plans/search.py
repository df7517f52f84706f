"""Name search: from typed seed names to catalog artist ids.

Two sources can resolve a name: the landed search responses (what the API
answered, first hit in relevance order) and the catalog export itself (exact
normalised match first, then the closest spelling within two edits).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsmith.contract import SEARCH_BODY, TOP_TRACKS_URL
from chartsmith.functions.text import collapse_spaces, first_element, trim_lower
from chartsmith.operators.dedupe import latest_per_key
from chartsmith.operators.fuzzy import edit_distance_join
from chartsmith.operators.nested import parse_json, with_decoded
from chartsmith.operators.quality import GateError, row_count
from chartsmith.plans.catalog import latest_versions
from chartsmith.plans.seeds import VALID_MARKET
from chartsmith.session import fresh_dir
from chartsmith.sources.tables import read_table


def parse_searches(searches: DataFrame) -> DataFrame:
    """Successful searches whose body holds an ``artists.items`` array, with ``items``."""
    ok = searches.where(F.col("status") == 200)
    decoded = with_decoded(ok, parse_json(F.col("body"), SEARCH_BODY), "_p")
    items = F.col("_p").getField("artists").getField("items")
    return decoded.withColumn("items", items).drop("_p").where(F.col("items").isNotNull())


def _searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_searches(read_table(spark, data_dir, "search_responses"))


def search_first_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first item of each successful search (relevance order), NULL when empty."""
    hits = _searches(spark, data_dir).dropDuplicates(["search_id"])
    hit = first_element(F.col("items"))
    return hits.select("search_id", "query_name", hit.getField("id").alias("hit_id"),
                       hit.getField("name").alias("hit_name"),
                       hit.getField("popularity").alias("hit_popularity"),
                       F.size("items").cast("int").alias("n_items"))


def search_hit_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each first hit's name matches the name searched for."""
    hits = (_searches(spark, data_dir).dropDuplicates(["search_id"])
            .where(F.size("items") > 0)
            .withColumn("hit_name", first_element(F.col("items"), "name")))
    q, h = collapse_spaces(F.col("query_name")), collapse_spaces(F.col("hit_name"))
    quality = (F.when(F.col("query_name") == F.col("hit_name"), "exact")
               .when(q == h, "normalised").otherwise("different"))
    return hits.select("search_id", "query_name", "hit_name", quality.alias("quality"),
                       F.levenshtein(q, h).cast("int").alias("distance"))


def latest_search_per_name(searches: DataFrame, require_hit: bool) -> DataFrame:
    """The latest parsable search per query name (optionally only those with a hit)."""
    if require_hit:
        searches = searches.where(F.size("items") > 0)
    return latest_per_key(searches, ["query_name"],
                          [F.col("requested_at").desc(), F.col("search_id").desc()])


def resolve_seed_names(seeds: DataFrame, searches: DataFrame) -> DataFrame:
    """Each non-NULL seed name with the first hit of its latest parsable search."""
    latest = latest_search_per_name(searches, require_hit=False).select(
        F.col("query_name").alias("name"),
        first_element(F.col("items"), "id").alias("artist_id"),
        first_element(F.col("items"), "name").alias("hit_name"))
    named = seeds.where(F.col("name").isNotNull()).select("artist_pos", "name")
    out = named.join(latest, "name", "left")
    return out.select("artist_pos", "name", "artist_id", "hit_name",
                      F.col("artist_id").isNotNull().alias("resolved"))


def artist_id_resolution(spark: SparkSession, data_dir: str, side_table: str | None = None,
                         strict: bool = False) -> DataFrame:
    """Resolve every seed name to a catalog id through the landed searches.

    The resolved names are written to ``side_table``; with ``strict`` the job then fails if
    any name is unresolved.
    """
    found = resolve_seed_names(read_table(spark, data_dir, "seed_artists"), _searches(spark, data_dir))
    side_table = side_table or fresh_dir(spark, "resolved-artists")
    (require_resolved if strict else write_resolution)(spark, found, side_table)
    return found


def write_resolution(spark: SparkSession, resolution: DataFrame, side_table: str) -> DataFrame:
    """Write the resolved names to ``side_table`` (a folder) and the distinct unresolved ones
    beside it, to ``<side_table>_unresolved``; return the latter."""
    resolution.where("resolved").write.mode("overwrite").parquet(side_table)
    missing = f"{side_table.rstrip('/')}_unresolved"
    resolution.where(~F.col("resolved")).select("name").distinct().write.mode("overwrite").parquet(missing)
    return spark.read.parquet(missing)


def require_resolved(spark: SparkSession, resolution: DataFrame, side_table: str) -> None:
    """Write both lists, then fail with the number and place of the unresolved names, if any."""
    listed = write_resolution(spark, resolution, side_table)
    if n := row_count(listed):
        some = ", ".join(repr(r["name"]) for r in listed.orderBy("name").limit(20).collect())
        raise GateError(f"{n} unresolved artist names, all listed in {side_table}_unresolved: {some}")


def unresolved_artist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct seed names no search ever found a hit for, with how often they are listed."""
    seeds = read_table(spark, data_dir, "seed_artists")
    hits = (_searches(spark, data_dir).where(F.size("items") > 0)
            .select(F.col("query_name").alias("name")).distinct())
    per_name = seeds.groupBy("name").agg(F.count(F.lit(1)).alias("n_positions"),
                                         F.min("artist_pos").alias("first_pos"))
    return per_name.join(hits, "name", "left_anti")


def valid_markets(markets: DataFrame) -> DataFrame:
    """Distinct codes typed as exactly two upper-case letters, at their first position."""
    return (markets.where(F.col("country_code").rlike(VALID_MARKET))
            .groupBy("country_code").agg(F.min("market_pos").alias("market_pos")))


def request_grid(artists: DataFrame, markets: DataFrame) -> DataFrame:
    """Every artist crossed with every valid market, with the top-tracks address.

    Valid market codes are two upper-case letters, so there are at most 676 of them:
    the list is folded into one array by a scalar subquery and each artist row is
    exploded over it, with no join at all.
    """
    market_list = markets.select(
        F.sort_array(F.collect_list(F.struct("market_pos", "country_code")))).scalar()
    grid = artists.select("artist_id", F.explode(market_list).alias("m"))
    url = F.replace(F.replace(F.lit(TOP_TRACKS_URL), F.lit("{artist_id}"), F.col("artist_id")),
                    F.lit("{market}"), F.col("m.country_code"))
    return grid.select("artist_id", F.col("m.country_code").alias("country_code"),
                       F.col("m.market_pos").alias("market_pos"), url.alias("url"))


def track_request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-tracks request table: resolved artists x valid markets."""
    seeds = read_table(spark, data_dir, "seed_artists").where(F.col("name").isNotNull())
    latest = latest_search_per_name(_searches(spark, data_dir), require_hit=True)
    artists = (latest.join(seeds.select(F.col("name").alias("query_name")).distinct(),
                           "query_name", "left_semi")
               .select(first_element(F.col("items"), "id").alias("artist_id"))
               .where(F.col("artist_id").isNotNull()).distinct())
    return request_grid(artists, valid_markets(read_table(spark, data_dir, "market_codes")))


FUZZY_MAX_DISTANCE = 2


def lookup_names(seeds: DataFrame, catalog: DataFrame, max_distance: int = FUZZY_MAX_DISTANCE) -> DataFrame:
    """Match seed names to catalog artists: exact on trimmed, lower-cased text, else the
    closest spelling within ``max_distance`` edits (smaller artist_id on ties)."""
    current = latest_versions(catalog).select("artist_id", trim_lower(F.col("name")).alias("cat_norm"))
    named = seeds.where(F.col("name").isNotNull()).withColumn("norm", trim_lower(F.col("name")))
    names = named.select("norm").distinct()

    exact = (current.groupBy("cat_norm").agg(F.min("artist_id").alias("exact_id"))
             .withColumnRenamed("cat_norm", "norm"))
    names = names.join(exact, "norm", "left")
    misses = names.where(F.col("exact_id").isNull()).select("norm")
    close = edit_distance_join(misses, current, "norm", "cat_norm", max_distance)
    best = close.groupBy("norm").agg(
        F.min(F.struct("distance", "artist_id")).alias("b"))
    names = names.join(best.select("norm", F.col("b.artist_id").alias("fuzzy_id"),
                                   F.col("b.distance").alias("fuzzy_distance")), "norm", "left")

    out = named.join(names, "norm", "left")
    match = (F.when(F.col("exact_id").isNotNull(), "exact")
             .when(F.col("fuzzy_id").isNotNull(), "fuzzy").otherwise("none"))
    return out.select(
        "artist_pos", "name", F.coalesce("exact_id", "fuzzy_id").alias("artist_id"),
        F.when(F.col("exact_id").isNotNull(), 0).otherwise(F.col("fuzzy_distance")).cast("int")
        .alias("distance"),
        match.alias("match"))


def artist_name_lookup_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve seed names against the catalog export instead of the search API."""
    return lookup_names(read_table(spark, data_dir, "seed_artists"),
                        read_table(spark, data_dir, "catalog_artists"))
