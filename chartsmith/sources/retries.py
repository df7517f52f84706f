"""Call a web API through rejections and timeouts, at a limited pace.

Every task works through its share of the requests.  A call that failed goes back to the
queue and waits, longer each time, while others are called; so one request's failures never
hold up or change another's answer.  There are as many tasks as allowed connections, and each
keeps to its part of the common rate, so all calls together stay under it.  Keep speculative
execution off while fetching: a second copy of a task would call at its own pace.
"""

from __future__ import annotations

import heapq
import random
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from chartsmith.sources.fetch import Transport

# Takes a request and how often it was called before; gives the values of the answer columns,
# the HTTP status first (None for a timeout).
Call = Callable[[dict, int], tuple]


@dataclass(frozen=True)
class RetryPolicy:
    """How often and how fast to call; waits are in seconds."""

    max_calls: int = 5
    first_wait: float = 1.0
    longest_wait: float = 300.0
    calls_per_second: float | None = None

    def wait_after(self, calls: int) -> float:
        """Twice as long after each failed call, a little spread so that tasks don't call together."""
        return min(self.first_wait * 2 ** (calls - 1), self.longest_wait) * random.uniform(1, 1.2)


def is_final(status: int | None) -> bool:
    """Whether calling again is no use: not for a timeout, an expired token, a rejection for
    calling too often, or an error of the server."""
    return status is not None and status not in (401, 429) and status < 500


def by_address(transport: Transport, url_col: str = "url") -> Call:
    """Call the address in a column of the request."""
    return lambda request, _: transport(request[url_col])


def call_until_final(requests: list[dict], call: Call, policy: RetryPolicy, pause: float = 0.0) -> list[tuple]:
    """``(calls, *answer)`` of each request, with at least ``pause`` seconds between any calls."""
    queue, answers, free_at = [(0.0, i, 0) for i in range(len(requests))], [()] * len(requests), 0.0
    while queue:
        due, i, calls = heapq.heappop(queue)
        time.sleep(max(0.0, max(due, free_at) - time.monotonic()))
        free_at = time.monotonic() + pause
        answer = call(requests[i], calls)
        calls += 1
        answers[i] = calls, *answer
        if calls < policy.max_calls and not is_final(answer[0]):
            heapq.heappush(queue, (time.monotonic() + policy.wait_after(calls), i, calls))
    return answers


def fetch_with_retries(requests: DataFrame, call: Call, parallelism: int, policy: RetryPolicy = RetryPolicy(),
                       answer: str = "status INT, body STRING") -> DataFrame:
    """Add ``attempts`` and the ``answer`` columns of each request's last call.

    A request is called until its answer is final, at most ``policy.max_calls`` times.  Land
    the result before using it: every action on it calls again.
    """
    added = T.StructType.fromDDL(f"attempts INT, {answer}")
    pause = parallelism / policy.calls_per_second if policy.calls_per_second else 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            answers = call_until_final(batch.to_dict("records"), call, policy, pause)
            columns = zip(added.names, zip(*answers)) if answers else ((name, []) for name in added.names)
            yield batch.assign(**{name: pd.Series(values, batch.index, object) for name, values in columns})

    return requests.repartition(parallelism).mapInPandas(run, T.StructType(requests.schema.fields + added.fields))
