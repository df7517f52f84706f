"""Each job against the reference SQL that states what it returns, on the shared tables."""

from __future__ import annotations

import os

import pytest

import compare
from conftest import data_root
from chartsmith.plans import catalog, charts, loads, monitoring, network, profiles, reach, publishing
from chartsmith.plans import refresh, search, seeds
from chartsmith.plans import snapshot_reports as reports
from chartsmith.plans import sql
from chartsmith.streaming import jobs as streams

CASES = [
    (catalog.catalog_artist_latest, "catalog_artist_latest"),
    (catalog.catalog_artist_scd2, "catalog_artist_scd2"),
    (catalog.artist_follower_growth, "artist_follower_growth"),
    (profiles.genre_market_share, "genre_market_share"),
    (seeds.seed_artist_normalization, "seed_artist_normalization"),
    (seeds.market_code_validation, "market_code_validation"),
    (charts.duplicate_track_titles, "duplicate_track_titles"),
    (charts.track_dimension, "track_dimension"),
    (charts.album_concentration, "album_concentration"),
    (monitoring.response_status_split, "response_status_split"),
    (reports.track_payload_parse, "track_payload_parse"),
    (reports.flatten_track_records, "flatten_track_records"),
    (reports.snapshot_column_check, "snapshot_column_check"),
    (reports.snapshot_key_uniqueness, "snapshot_key_uniqueness"),
    (reports.snapshot_gate_report, "snapshot_gate_report"),
    (reports.record_quarantine, "record_quarantine"),
    (reports.history_key_conflicts, "history_key_conflicts"),
    (search.unresolved_artist_names, "unresolved_artist_names"),
    (reports.load_reconciliation, "load_reconciliation"),
    (charts.history_dedupe, "chart_rows"),
    (charts.latest_chart_per_market, "latest_chart_per_market"),
    (charts.chart_presence_intervals, "chart_presence_intervals"),
    (charts.chart_entries_exits, "chart_entries_exits"),
    (charts.rank_movement, "rank_movement"),
    (charts.longest_chart_streak, "longest_chart_streak"),
    (charts.popularity_moving_average_7d, "popularity_moving_average_7d"),
    (charts.market_overlap_jaccard, "market_overlap_jaccard"),
    (charts.track_market_reach, "track_market_reach"),
    (charts.artist_market_coverage, "artist_market_coverage"),
    (charts.heavy_hitter_tracks, "heavy_hitter_tracks"),
    (charts.most_charted_tracks, "most_charted_tracks"),
    (charts.popularity_histogram, "popularity_histogram"),
    (charts.chart_rollup_by_market_month, "chart_rollup_by_market_month"),
    (loads.history_clustered_write, "history_rows"),
    (loads.history_accumulate, "history_accumulate"),
    (search.search_first_hit, "search_first_hit"),
    (search.track_request_grid, "track_request_grid"),
    (reports.positional_market_labels, "positional_market_labels"),
    (reports.flattened_row_index, "flattened_row_index"),
    (seeds.zip_seeds_with_markets, "zip_by_position"),
    (seeds.repeat_market_codes, "repeat_market_codes"),
    (profiles.top_k_tracks_per_artist_market, "top_k_tracks_per_artist_market"),
    (charts.snapshot_preview, "snapshot_preview"),
    (monitoring.api_error_rate_hourly, "api_error_rate_hourly"),
    (monitoring.rate_limit_sessions, "rate_limit_sessions"),
    (monitoring.retry_recovery, "retry_recovery"),
    (monitoring.late_landing_report, "late_landing_report"),
    (profiles.landing_schema_drift, "landing_schema_drift"),
    (monitoring.missing_snapshot_days, "missing_snapshot_days"),
    (charts.popularity_jumps, "popularity_jumps"),
    (profiles.first_seen_tracks, "first_seen_tracks"),
    (network.collaboration_pairs, "collaboration_pairs"),
    (loads.daily_top_tracks_load, "daily_snapshot"),
    (loads.snapshot_backfill, "snapshot_backfill"),
    (streams.snapshot_incremental_stream, "daily_snapshot"),
    (streams.response_stream_ingest, "landed_responses"),
    (search.artist_id_resolution, "artist_id_resolution"),
    (loads.history_merge_upsert, "history_merge_upsert"),
    (loads.bulk_csv_export, "history_rows"),
    (loads.warehouse_batch, "warehouse_batch"),
    (monitoring.snapshot_freshness, "snapshot_freshness"),
    (charts.chart_volatility, "chart_volatility"),
    (charts.artist_churn, "artist_churn"),
    (charts.release_lag, "release_lag"),
    (charts.market_entry_order, "market_entry_order"),
    (catalog.artist_genre_drift, "artist_genre_drift"),
    (network.track_credit_changes, "track_credit_changes"),
    (charts.artist_chart_share, "artist_chart_share"),
    (publishing.weekday_popularity, "weekday_popularity"),
    (publishing.weekly_market_chart, "weekly_market_chart"),
    (publishing.chart_reporting_table, "chart_reporting_table"),
    (network.watchlist_candidates, "watchlist_candidates"),
    (refresh.seeds_to_snapshot_load, "seeds_to_snapshot_load"),
    (refresh.top_tracks_fetch_with_retries, "top_tracks_fetch_with_retries"),
]

# The odd copy of the tables holds NULLs, repeated rows and repeated keys.
ODD_CASES = [c for c in CASES if c[1] in {
    "daily_snapshot", "record_quarantine", "snapshot_gate_report", "load_reconciliation",
    "chart_rows", "rank_movement", "seed_artist_normalization", "market_code_validation",
    "unresolved_artist_names", "artist_id_resolution", "track_payload_parse", "retry_recovery",
    "collaboration_pairs", "catalog_artist_latest", "history_merge_upsert",
    "weekday_popularity", "weekly_market_chart", "chart_reporting_table", "watchlist_candidates",
    "seeds_to_snapshot_load", "top_tracks_fetch_with_retries", "landing_schema_drift", "genre_market_share"}]


def _check(spark, data_dir, job, sql_name):
    df = job(spark, data_dir)
    rows = [tuple(r) for r in df.collect()]
    difference = compare.diff(rows, compare.duck_rows(data_dir, sql.load(sql_name), df.columns))
    assert not difference, difference


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_estimates_within_tolerance(spark, scale):
    data_dir = os.path.join(data_root(), scale)
    got = {r.country_code: r.tracks for r in reach.approx_distinct_tracks_per_market(spark, data_dir).collect()}
    exact = dict(compare.duck_rows(data_dir, sql.load("exact_distinct_tracks_per_market"),
                                   ["country_code", "tracks"]))
    assert got.keys() == exact.keys()
    for market, n in exact.items():
        if n <= 100:
            assert got[market] == n, market
        else:
            assert abs(got[market] - n) <= 0.05 * n, market


def test_duration_quantiles_within_rank_tolerance(spark, sf001):
    from chartsmith.plans import responses as R
    from chartsmith.sources.tables import read_table
    got = {r.country_code: r for r in profiles.approx_duration_quantiles(spark, sf001).collect()}
    values: dict = {}
    entries = R.response_entries(read_table(spark, sf001, "track_responses"), distinct=True)
    for r in entries.where("duration_ms IS NOT NULL").select("country_code", "duration_ms").collect():
        values.setdefault(r.country_code, []).append(r.duration_ms)
    assert got.keys() == values.keys()
    for market, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[market].n == n
        for q, v in ((0.5, got[market].p50), (0.9, got[market].p90), (0.99, got[market].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(rank - q * n) <= 0.01 * n + 1 for rank in ranks), (market, q)
