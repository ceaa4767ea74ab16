"""Missed runs, worked off with and without interruptions."""

from __future__ import annotations

import collections
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import dataset
from stationflow.plans import catching_up as C
from stationflow.plans import ingest as I
from stationflow.plans import staging as S
from stationflow.sources import tables


def start(spark, d):
    to = C.Deployment(tempfile.mkdtemp(prefix="catching-up-"))
    stations = tables.read_station_table(spark, d)
    I.append_stations(stations, to.ingest.station_table)
    S.seed_staging(spark, stations, to.staging)
    return to


def stored(spark, to):
    """All rows of the three tables, repeats counted."""
    read = {"stations": I.read_stations(spark, to.ingest.station_table), "lake": C.read_or_empty(spark, to.lake, C.LAKE), "staging": S.read_staging(spark, to.staging)}
    return {name: collections.Counter(map(repr, table.select([c for c in table.columns if c != "load_id"]).collect())) for name, table in read.items()}


def test_runs_are_worked_off_in_order_and_resumed(spark, monkeypatch):
    d = dataset("odd")
    fetches = tables.read_feed_fetches(spark, d)
    third = sorted({r.run_at for r in fetches.collect()})[2]
    fetches = fetches.where(F.col("run_at") <= third)
    before = tables.read_station_table(spark, d)
    keys, mark = {(r.city, r.station_id, r.timestamp) for r in before.collect()}, max(r.timestamp for r in before.collect())
    checked = {r.fetch_id: r.valid for r in I.validate_feed_payloads(fetches).collect()}
    accepted, _ = I.check_snapshots(I.flatten_assessed(I.assess_fetches(fetches)))
    rows = accepted.select("run_at", *I.KEY).collect()
    want = {}
    for run in sorted({r.run_at for r in fetches.collect()}):
        valid = [checked[i] for i in {r.fetch_id for r in fetches.collect() if r.run_at == run}]
        new = {(r.city, r.station_id, r.timestamp) for r in rows if r.run_at == run} - keys
        staged = [k for k in new if k[2] > mark]
        want[run] = (sum(valid), len(valid) - sum(valid), len(new), len(staged), len(new) - len(staged))
        keys |= new
        mark = max([mark, *(k[2] for k in staged)])

    def report(df):
        got = {r.run_at: tuple(r)[1:] for r in df.collect()}
        assert len(got) == df.count()
        return got

    straight = start(spark, d)
    assert report(C.catch_up(spark, fetches, straight)) == want
    tables_then = stored(spark, straight)
    assert {k: v.total() for k, v in tables_then.items()} == {
        "stations": len(keys), "lake": sum(w[2] for w in want.values()), "staging": before.count() + sum(w[3] for w in want.values())}
    assert report(C.catch_up(spark, fetches, straight)) == want
    assert stored(spark, straight) == tables_then

    # Every write fails once, right after it was made.
    broken = start(spark, d)
    for module, name in ((C, "_note"), (I, "append_stations"), (C, "write_day_folders"), (S, "append_staging")):
        write = getattr(module, name)

        def fail_after(*args, write=write, **options):
            write(*args, **options)
            raise OSError("made up for the test")

        with monkeypatch.context() as patch:
            patch.setattr(module, name, fail_after)
            with pytest.raises(OSError, match="made up"):
                C.catch_up(spark, fetches, broken)
    assert report(C.catch_up(spark, fetches, broken)) == want
    assert stored(spark, broken) == tables_then


def test_fetches_of_all_runs_are_checked_together(spark, monkeypatch):
    d = dataset("odd")
    fetches = tables.read_feed_fetches(spark, d)
    assess, calls = I.assess_fetches, []
    monkeypatch.setattr(I, "assess_fetches", lambda rows: calls.append(1) or assess(rows))
    first = [r.run_at for r in fetches.select("run_at").distinct().orderBy("run_at").limit(2).collect()]
    assert C.catch_up(spark, fetches.where(F.col("run_at") <= first[1]), start(spark, d)).count() == 2
    assert len(calls) == 1
