"""Seed lists: artist names and market codes as typed by people.

Clean them, encode search addresses, and build the positional lists the
snapshot job historically used to label rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartsmith.contract import SEARCH_URL_PREFIX, SEARCH_URL_SUFFIX
from chartsmith.functions.text import collapse_spaces, percent_encode, trim_spaces
from chartsmith.operators.ordering import repeat_rows, zip_by_position
from chartsmith.sources.tables import read_table


def first_position(df: DataFrame, key: str, pos: str, out: str) -> DataFrame:
    """Add the smallest ``pos`` among rows sharing ``key`` (NULL keys never match).

    Grouped first (combined map-side, so one name listed many times is cheap),
    then joined back; a skewed key is split by adaptive skew-join handling.
    """
    firsts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(pos).alias(out))
    return df.join(firsts, key, "left")


def seed_artist_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised seed names with the first position of each name and a repeat flag."""
    norm = collapse_spaces(F.col("name"))
    seeds = read_table(spark, data_dir, "seed_artists").withColumn(
        "norm_name", F.when(norm != "", norm))
    out = first_position(seeds, "norm_name", "artist_pos", "first_pos")
    return out.select("artist_pos", "name", "norm_name", "first_pos",
                      F.coalesce(F.col("artist_pos") > F.col("first_pos"), F.lit(False)).alias("is_repeat"))


VALID_MARKET = r"^[A-Z]{2}\z"


def clean_market_code(code) -> F.Column:
    return F.upper(trim_spaces(code))


def market_code_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each typed market code with its clean form and status: ok, repeat or invalid."""
    codes = read_table(spark, data_dir, "market_codes").withColumn(
        "clean_code", clean_market_code(F.col("country_code")))
    valid = F.col("clean_code").rlike(VALID_MARKET)
    codes = codes.withColumn("_valid_code", F.when(valid, F.col("clean_code")))
    out = first_position(codes, "_valid_code", "market_pos", "_first")
    status = (F.when(~valid, "invalid")
              .when(F.col("market_pos") > F.col("_first"), "repeat").otherwise("ok"))
    return out.select("market_pos", "country_code", "clean_code", status.alias("status"),
                      (F.col("clean_code") != F.col("country_code")).alias("changed"))


def search_url(name) -> F.Column:
    return F.concat(F.lit(SEARCH_URL_PREFIX), percent_encode(name), F.lit(SEARCH_URL_SUFFIX))


def search_request_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One search address per seed name, the name percent-encoded exactly as typed."""
    seeds = read_table(spark, data_dir, "seed_artists").where(F.col("name").isNotNull())
    return seeds.select("artist_pos", "name", search_url(F.col("name")).alias("url"))


def zip_seeds_with_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the i-th seed artist with the i-th market code, cutting the longer list."""
    seeds = read_table(spark, data_dir, "seed_artists").select("artist_pos", "name")
    markets = read_table(spark, data_dir, "market_codes").select("market_pos", "country_code")
    zipped = zip_by_position(seeds, markets, ["artist_pos"], ["market_pos"])
    return zipped.select("idx", "artist_pos", "name", "country_code")


MARKET_REPEATS = 50


def repeat_market_codes(spark: SparkSession, data_dir: str, n: int = MARKET_REPEATS) -> DataFrame:
    """Market codes in list order, each repeated ``n`` times in a block."""
    markets = read_table(spark, data_dir, "market_codes")
    out = repeat_rows(markets, ["market_pos"], n)
    return out.select("ordinal", "market_pos", "country_code")
