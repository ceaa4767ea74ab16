"""The polling job against a made-up feed, served from the test's own functions."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest

from stationflow.plans import ingest as I
from stationflow.plans import polling
from stationflow.sources import feeds

RUN = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def document(city, *names):
    """A made-up network document; names longer than 255 characters are refused by the station table."""
    stations = [{"id": str(k), "name": n, "latitude": 1.0, "longitude": 2.0, "timestamp": "2024-03-01T11:00:00Z", "free_bikes": 3, "empty_slots": 4} for k, n in enumerate(names)]
    place = {"city": city, "country": "XX", "latitude": 1.0, "longitude": 2.0}
    return json.dumps({"network": {"id": city, "name": city, "href": "/x", "company": "c", "location": place, "stations": stations}})


def feed(answers):
    """Transports that answer by network id: a status and body, or a timeout if there is none."""
    def connect(request):
        def answer(url, timeout):
            assert url.endswith(f"/v2/networks/{request.network}")
            if request.network not in answers:
                raise TimeoutError("slow")
            return answers[request.network]

        return answer

    return connect


def poll(spark, root, answers, **options):
    found = polling.poll(spark, "made-up://feed", I.IngestPaths.under(f"{root}/tables"), f"{root}/landing", connect=feed(answers), min_wait=0.0, run_at=RUN, **options)
    return {r.network: (r.attempts, r.outcome, r.stored) for r in found.collect()}


def test_failures_stop_no_other_network_and_reruns_store_nothing(spark):
    root = tempfile.mkdtemp(prefix="poll-")
    answers = {"a": (200, document("A", "one", "two")), "b": (503, "<html>"), "c": (200, "{}"), "e": (200, document("A", "one", "two", "three"))}
    failed = {"b": (1, "http_error", 0), "c": (1, "invalid", 0), "d": (3, "timeout", 0)}
    assert poll(spark, root, answers, networks="abcde") == failed | {"a": (1, "ok", 2), "e": (1, "ok", 1)}
    assert poll(spark, root, answers, networks="abcde") == failed | {"a": (1, "ok", 0), "e": (1, "ok", 0)}
    assert spark.read.schema(feeds.LANDED).parquet(f"{root}/landing").count() == 10
    assert I.read_stations(spark, f"{root}/tables/stations").count() == 3


def test_the_default_networks_are_asked_for(spark):
    found = poll(spark, tempfile.mkdtemp(prefix="poll-"), {})
    assert found == dict.fromkeys(I.DEFAULT_NETWORKS, (3, "timeout", 0))


@pytest.mark.parametrize("strict, stored", [(False, 1), (True, 0)])
def test_strict_runs_store_all_or_nothing(spark, strict, stored):
    root = tempfile.mkdtemp(prefix="poll-")
    assert poll(spark, root, {"a": (200, document("A", "one", "n" * 256))}, networks=["a"], strict=strict) == {"a": (1, "ok", stored)}
    assert spark.read.parquet(f"{root}/tables/quarantine").count() == 1


def test_retries_wait_longer_each_time():
    waits, calls = [], []

    def transport(url, timeout):
        calls.append(timeout)
        if len(calls) < 5:
            raise ConnectionError("down")
        return 200, "ok"

    assert feeds.fetch_one("u", transport, 7.0, 6, 2.0, 10.0, waits.append) == (200, "ok", None, 5)
    assert waits == [2.0, 4.0, 8.0, 10.0] and set(calls) == {7.0}
