"""Call a web API once per request row, on the executors, and land what came back.

``fetch_responses`` spreads the request table over ``parallelism`` partitions; each
task calls the injected ``transport`` for its rows, so ``parallelism`` bounds the
number of concurrent connections to the API.  Responses are returned as
``status`` (NULL on timeout), ``body`` and ``fetched_at`` next to the request
columns.  Land them right away with ``land_responses``: every later action would
otherwise call the API again, and validation and loading must see the same
answers.  A retried task repeats its calls, but only the rows of its successful attempt land.
``chartsmith.plans.refresh`` does both for a whole run and gives every call an id.
"""

from __future__ import annotations

import http.client
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Transport = Callable[[str], "tuple[int | None, str | None]"]


def http_transport(headers: dict[str, str] | None = None, timeout: float = 10.0) -> Transport:
    """A transport doing one HTTP GET per address; NULL status and body on timeout.

    Credentials travel in ``headers`` and never become DataFrame columns.
    """
    fixed = dict(headers or {})

    def get(url: str) -> tuple[int | None, str | None]:
        request = urllib.request.Request(url, headers=fixed)
        try:
            with urllib.request.urlopen(request, timeout=timeout) as reply:
                return reply.status, reply.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (OSError, http.client.HTTPException):  # also a connection dropped half-way
            return None, None

    return get


def fetch_responses(requests: DataFrame, url_col: str, transport: Transport,
                    parallelism: int) -> DataFrame:
    """Add ``status``, ``body`` and ``fetched_at`` by calling ``transport`` for each row."""
    schema = T.StructType(requests.schema.fields + [
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ])

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for url in pdf[url_col]:
                status, body = transport(url)
                statuses.append(status)
                bodies.append(body)
                times.append(pd.Timestamp.now(tz="UTC"))
            yield pdf.assign(status=pd.array(statuses, dtype="Int32"), body=bodies,
                             fetched_at=pd.to_datetime(times, utc=True))

    return requests.repartition(parallelism).mapInPandas(call, schema)


def land_responses(responses: DataFrame, path: str) -> None:
    """Write fetched responses once, so every later step reads the same answers."""
    responses.write.mode("append").parquet(path)
