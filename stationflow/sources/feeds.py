"""Fetching network documents from the feed API on executors.

``fetch_feeds`` takes a DataFrame of networks to fetch and returns one landed
fetch per row: the raw body, the HTTP status and the error, if any. Fetches
run inside ``mapInPandas`` on the executors, spread over ``partitions``
tasks, so a run's wall time is bounded by the slowest task rather than the
sum of all networks. A failed network never stops the others: its error is
landed instead of a body.

Each request has a timeout; connection errors and timeouts are retried with
exponential backoff (2 s, 4 s, ... capped at 10 s), HTTP errors are not.
The transport is a plain function ``(url, timeout) -> (status, body)`` that
raises ``ConnectionError`` or ``TimeoutError`` for transport failures.
``connect`` gives the one for each request, so that another service, or an
answer recorded in the request's own row, can stand in for the feed.
"""

from __future__ import annotations

import datetime as _dt
import socket
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LANDED = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("network", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
])

Transport = Callable[[str, float], tuple[int, str]]


def http_transport(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url``; HTTP errors return their status and body, transport failures raise."""
    req = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as e:
        return e.code, e.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, socket.timeout, TimeoutError, ConnectionError) as e:
        reason = getattr(e, "reason", e)
        if isinstance(reason, (socket.timeout, TimeoutError)):
            raise TimeoutError(str(reason)) from e
        raise ConnectionError(str(reason)) from e


def network_url(base_url: str, network: str, page: int | None) -> str:
    url = f"{base_url.rstrip('/')}/v2/networks/{network}"
    return url if not page else f"{url}?page={page}"


def fetch_one(url: str, transport: Transport, timeout: float, attempts: int, min_wait: float,
              max_wait: float, sleep=time.sleep) -> tuple[int | None, str | None, str | None, int]:
    """(status, body, error, attempts) for one document, retrying transport failures."""
    last = None
    for attempt in range(attempts):
        try:
            status, body = transport(url, timeout)
        except (ConnectionError, TimeoutError) as e:
            last = f"{type(e).__name__}: {e}"
            if attempt + 1 < attempts:
                sleep(min(max_wait, min_wait * (2 ** attempt)))
            continue
        error = None if status == 200 else f"HTTPError: {status}"
        return status, body, error, attempt + 1
    return None, None, last, attempts


def requests(spark: SparkSession, networks: Sequence[str], run_at: _dt.datetime) -> DataFrame:
    """What one run asks for: each network's first page, in order, under an id that no other run uses."""
    first = int(run_at.timestamp()) * 1_000_000
    rows = [(first + k, run_at, network, k, 0) for k, network in enumerate(dict.fromkeys(networks))]
    return spark.createDataFrame(rows, "fetch_id long, run_at timestamp, network string, ordinal int, page int")


def fetch_feeds(asked: DataFrame, base_url: str, connect: Callable[[NamedTuple], Transport] = lambda request: http_transport,
                timeout: float = 10.0, attempts: int = 3, min_wait: float = 2.0, max_wait: float = 10.0,
                partitions: int | None = None) -> DataFrame:
    """Fetch the detail document of each request on the executors.

    ``asked`` has fetch_id, run_at, network, ordinal (its place in the run's
    list) and page; ``connect`` sees these and any other columns.
    ``base_url`` is the feed API root, under which ``/v2/networks/<id>``
    serves a network's document. Returns the landed fetches.

    Fetching is not repeatable: a task that is retried fetches again. Write
    the result once (for example with ``write.parquet``) and read the written
    table for every later step.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for row in b.itertuples(index=False):
                status, body, error, tried = fetch_one(network_url(base_url, row.network, int(row.page)), connect(row), timeout,
                                                       attempts, min_wait, max_wait)
                out.append((row.fetch_id, row.run_at, row.network, row.ordinal, row.page, _dt.datetime.now(_dt.timezone.utc), status,
                            error, body, tried))
            frame = pd.DataFrame(out, columns=[f.name for f in LANDED.fields])
            frame["http_status"] = frame["http_status"].astype("Int32")
            yield frame

    return (asked.repartition(partitions) if partitions else asked).mapInPandas(run, LANDED)
