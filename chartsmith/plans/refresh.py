"""One run from typed seed names to the loaded snapshot: search, fetch, parse, check, load.

The web API is reached through *callers*.  A caller takes a table of requests and returns it
with the columns ``status`` and ``body``.  ``api_caller`` makes one from any transport;
``replay_searches`` and ``replay_tracks`` answer from calls that landed earlier, to rebuild a
snapshot without calling the API again.

Every answer is landed under the run's own folder before anything reads it.  Repeating a run
with the same run time finds its answers there, calls nothing twice and loads the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from chartsmith.contract import WAREHOUSE_NAMES
from chartsmith.functions.time import utc_date
from chartsmith.operators.dedupe import latest_per_key
from chartsmith.operators.ordering import top_k_per_group
from chartsmith.plans.loads import load_snapshot, read_snapshot
from chartsmith.plans.responses import parse_track_responses, usable
from chartsmith.plans.search import (latest_search_per_name, parse_searches, request_grid,
                                     require_resolved, resolve_seed_names, valid_markets,
                                     write_resolution)
from chartsmith.plans.seeds import search_url
from chartsmith.session import fresh_dir
from chartsmith.sources.fetch import Transport, fetch_responses, land_responses
from chartsmith.sources.retries import RetryPolicy, fetch_with_retries
from chartsmith.sources.tables import read_table

Caller = Callable[[DataFrame], DataFrame]


def api_caller(transport: Transport, parallelism: int) -> Caller:
    """Call the API once per request with at most ``parallelism`` open connections."""
    return lambda requests: fetch_responses(requests, "url", transport, parallelism)


def replay_searches(searches: DataFrame) -> Caller:
    """Answer a name search with the latest landed one that found an artist."""
    def call(requests: DataFrame) -> DataFrame:
        found = latest_search_per_name(parse_searches(searches), require_hit=True)
        return requests.join(found.select("query_name", "status", "body"), "query_name", "left")
    return call


def replay_tracks(responses: DataFrame) -> Caller:
    """Answer a top-tracks call with the latest usable landed response of its artist and market."""
    def call(requests: DataFrame) -> DataFrame:
        pair = ["artist_id", "country_code"]
        latest = latest_per_key(usable(parse_track_responses(responses)), pair,
                                [F.col("fetched_at").desc(), F.col("response_id").desc()])
        return requests.join(latest.select(*pair, "status", "body"), pair, "left")
    return call


def land_calls(spark: SparkSession, requests: DataFrame, caller: Caller, path: str,
               key: Sequence[str] = ("call_id",), answer: Sequence[str] = ("status", "body")) -> DataFrame:
    """Land the answer to every request that ``path`` does not hold yet; read them all back.

    ``key`` tells requests apart; each answer also gets its landing time.
    """
    columns = [*requests.columns, *answer]
    try:
        requests = requests.join(spark.read.parquet(path).select(*key), [*key], "left_anti")
    except AnalysisException:  # the first attempt of this run
        pass
    answers = caller(requests).select(*columns, F.current_timestamp().alias("landed_at"))
    land_responses(answers, path)
    return spark.read.parquet(path)


def _call_id(run_time: dt.datetime) -> Column:
    return F.xxhash64(F.lit(run_time.isoformat()), F.col("url")).alias("call_id")


def search_artists(spark: SparkSession, seeds: DataFrame, caller: Caller, path: str,
                   run_time: dt.datetime) -> DataFrame:
    """Search each distinct seed name once; the answers as landed at ``path``."""
    names = seeds.where(F.col("name").isNotNull()).select(F.col("name").alias("query_name")).distinct()
    requests = names.withColumn("url", search_url(F.col("query_name"))).select("*", _call_id(run_time))
    return land_calls(spark, requests, caller, path)


def found_artists(searches: DataFrame) -> DataFrame:
    """Landed answers to searches in the form of the search table, with their artists read."""
    return parse_searches(searches.select(
        "query_name", "status", "body", F.col("call_id").alias("search_id"),
        F.col("landed_at").alias("requested_at")))


def call_top_tracks(spark: SparkSession, artists: DataFrame, markets: DataFrame, caller: Caller,
                    path: str, run_time: dt.datetime) -> DataFrame:
    """Ask for the top tracks of each artist in each valid market; the answers as landed."""
    known = artists.where(F.col("artist_id").isNotNull())
    requests = request_grid(known, valid_markets(markets)).select("*", _call_id(run_time))
    return land_calls(spark, requests, caller, path)


def refresh_snapshot(spark: SparkSession, seeds: DataFrame, markets: DataFrame, search: Caller,
                     top_tracks: Caller, folder: str, run_time: dt.datetime, strict: bool = False,
                     allow_empty: bool = False) -> DataFrame:
    """Load the current top tracks of every seed artist in every valid market.

    ``run_time`` (UTC) stamps every row and names the run.  ``folder`` gets the landed
    answers and the resolved and unresolved names of the run, and the snapshot target with
    its quarantine.  With ``strict`` an unresolved name stops the run before any track call.
    """
    run = f"{folder.rstrip('/')}/runs/{run_time:%Y%m%dT%H%M%S%f}"
    searches = search_artists(spark, seeds, search, f"{run}/searches", run_time)
    resolved = resolve_seed_names(seeds, found_artists(searches))
    (require_resolved if strict else write_resolution)(spark, resolved, f"{run}/artists")

    artists = spark.read.parquet(f"{run}/artists").select("artist_id").distinct()
    answers = call_top_tracks(spark, artists, markets, top_tracks, f"{run}/tracks", run_time)
    responses = answers.select(
        F.col("call_id").alias("response_id"), "artist_id", "country_code",
        F.lit(run_time.replace(tzinfo=dt.timezone.utc)).alias("fetched_at"), "landed_at", "status", "body")
    target = f"{folder.rstrip('/')}/snapshot"
    load_snapshot(spark, responses, target, allow_empty=allow_empty)
    return read_snapshot(spark, target).where(F.col("process_date") == F.lit(run_time.date()))


RUN_TIME = dt.datetime(2025, 1, 1)


def seeds_to_snapshot_load(spark: SparkSession, data_dir: str, folder: str | None = None,
                           run_time: dt.datetime = RUN_TIME) -> DataFrame:
    """The whole run for the stored seed lists, its calls answered from the landed responses."""
    loaded = refresh_snapshot(
        spark, read_table(spark, data_dir, "seed_artists"), read_table(spark, data_dir, "market_codes"),
        replay_searches(read_table(spark, data_dir, "search_responses")),
        replay_tracks(read_table(spark, data_dir, "track_responses")),
        folder or fresh_dir(spark, "refresh"), run_time, allow_empty=True)
    return loaded.select(*WAREHOUSE_NAMES)


REQUEST_KEY = ["process_date", "artist_id", "country_code"]


def recorded_calls(responses: DataFrame, max_calls: int) -> DataFrame:
    """Each request of the landed ``responses`` with the answers it got that day, in order.

    Only as many answers are kept as a request may be called.
    """
    calls = responses.withColumn("process_date", utc_date(F.col("fetched_at"))).dropDuplicates(["response_id"])
    first = top_k_per_group(calls, REQUEST_KEY, [F.col("fetched_at"), F.col("response_id")], max_calls, "nth")
    answers = F.array_sort(F.collect_list(F.struct("nth", "response_id", "status", "body")))
    return first.groupBy(*REQUEST_KEY).agg(answers.alias("recorded"))


def answer_as_recorded(request: dict, calls: int) -> tuple:
    """The answer the request got at this call, or its last one when it was called less often."""
    recorded = request["recorded"]
    answer = recorded[min(calls, len(recorded) - 1)]
    return answer["status"], answer["response_id"], answer["body"]


def top_tracks_fetch_with_retries(spark: SparkSession, data_dir: str, path: str | None = None, parallelism: int = 8,
                                  policy: RetryPolicy = RetryPolicy(first_wait=0)) -> DataFrame:
    """Fetch every artist's top tracks per market and day through rejections and timeouts.

    The landed responses answer in place of the API, so that retries can be rehearsed on real
    rejections.  Answers land at ``path`` once; a run repeated after a crash calls only for
    those still missing.
    """
    requests = recorded_calls(read_table(spark, data_dir, "track_responses"), policy.max_calls)

    def caller(missing: DataFrame) -> DataFrame:
        return fetch_with_retries(missing, answer_as_recorded, parallelism, policy,
                                  "status INT, response_id BIGINT, body STRING")

    answers = ["attempts", "response_id", "status", "body"]
    landed = land_calls(spark, requests, caller, path or fresh_dir(spark, "retried-tracks"), REQUEST_KEY, answers)
    return landed.select(*REQUEST_KEY, *answers)
