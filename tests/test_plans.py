"""Physical plans keep filters and projections at the scan and avoid single-task steps."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from chartsmith.plans import charts, loads, monitoring
from chartsmith.plans import responses as R
from chartsmith.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_backfill_range_reaches_the_scan(spark, sf001):
    responses = read_table(spark, sf001, "track_responses")
    plan = _plan(R.build_snapshot(loads.fetched_between(responses, dt.date(2024, 1, 1), dt.date(2024, 1, 31))))
    assert "GreaterThanOrEqual(fetched_at" in plan and "LessThan(fetched_at" in plan


def test_status_filter_reaches_the_scan_and_bodies_are_not_read(spark, sf001):
    plan = _plan(monitoring.rate_limit_sessions(spark, sf001))
    assert "EqualTo(status,429)" in plan
    read_schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schemas and not any("body" in line for line in read_schemas)


def test_latest_choices_limit_groups_before_the_shuffle(spark, sf001):
    chart_plan = _plan(charts.rank_movement(spark, sf001))
    snapshot_plan = _plan(R.build_snapshot(read_table(spark, sf001, "track_responses")))
    for plan in (chart_plan, snapshot_plan):
        assert "WindowGroupLimit" in plan
    assert "SinglePartition" not in snapshot_plan


def test_snapshot_decodes_each_body_once(spark, sf001):
    plan = _plan(R.build_snapshot(read_table(spark, sf001, "track_responses")))
    # Odd bodies are read again in a CASE that others never enter.
    assert plan.count("explode(array(from_json(") == 1
