"""Fetching through rejections; the transports and their answers are made up for the tests."""

from __future__ import annotations

import sys
import time

from pyspark import cloudpickle

from chartsmith.plans.refresh import land_calls
from chartsmith.sources.retries import RetryPolicy, by_address, call_until_final, fetch_with_retries

# Tasks cannot import the test modules, so the transports travel to them whole.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def scripted(request: dict, calls: int) -> tuple:
    """Answers with the statuses listed in the request, 0 standing for a timeout."""
    status = int(request["statuses"].split()[calls])
    return status or None, f"{request['id']}/{calls}"


def test_calls_until_an_answer_is_final():
    wanted = {"200": 1, "429 200": 2, "0 503 401 404": 4, "500 500 500 500 500": 5, "400": 1}
    requests = [{"id": i, "statuses": s} for i, s in enumerate(wanted)]
    found = call_until_final(requests, scripted, RetryPolicy(first_wait=0))
    assert [a[0] for a in found] == list(wanted.values())
    assert [a[2] for a in found] == [f"{i}/{n - 1}" for i, n in enumerate(wanted.values())]
    assert call_until_final([], scripted, RetryPolicy()) == []


def test_waits_grow_and_do_not_hold_up_others():
    times: list[tuple[int, float]] = []

    def call(request: dict, calls: int) -> tuple:
        times.append((request["id"], time.monotonic()))
        return scripted(request, calls)

    call_until_final([{"id": 0, "statuses": "429 429 429 200"}, {"id": 1, "statuses": "200"}], call, RetryPolicy(first_wait=0.05))
    assert [i for i, _ in times] == [0, 1, 0, 0, 0]
    own = [t for i, t in times if i == 0]
    assert own[1] - own[0] >= 0.05 and own[2] - own[1] >= 0.1 and own[3] - own[2] >= 0.2


def test_all_tasks_together_keep_the_rate(spark):
    requests = spark.range(24).selectExpr("cast(id as string) as url")
    timed = by_address(lambda url: (200, repr(time.time())))
    found = fetch_with_retries(requests, timed, 3, RetryPolicy(calls_per_second=20)).collect()
    times = sorted(float(r.body) for r in found)
    # Three tasks of eight calls each; in any second at most 20 calls, and one more for each task.
    assert all(sum(t <= x < t + 1 for x in times) <= 23 for t in times) and len(times) == 24
    assert times[-1] - times[0] >= 7 * 3 / 20


def test_a_repeated_run_lands_each_answer_once(spark, scratch):
    requests = spark.createDataFrame([(i, "429 200" if i % 2 else "500 0 0 0 0") for i in range(9)], "id long, statuses string")

    def caller(missing):
        return fetch_with_retries(missing, scripted, 2, RetryPolicy(first_wait=0))

    land_calls(spark, requests.where("id < 4"), caller, scratch, ["id"], ["attempts", "status", "body"])  # stopped half-way
    landed = land_calls(spark, requests, caller, scratch, ["id"], ["attempts", "status", "body"]).collect()
    assert sorted((r.id, r.attempts, r.status) for r in landed) == [(i, 2, 200) if i % 2 else (i, 5, None) for i in range(9)]

    def refusing(missing):
        assert missing.count() == 0
        return caller(missing)

    assert land_calls(spark, requests, refusing, scratch, ["id"], ["attempts", "status", "body"]).count() == 9
