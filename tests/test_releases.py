"""Releases of marts: complete or not at all, switched together, compared by key."""

from __future__ import annotations

import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from helpers import dataset, rows_of_spark
from stationflow.plans import jobs as J
from stationflow.plans import marts as M
from stationflow.plans import staging as S
from stationflow.sources import releases as R


@pytest.fixture
def database(spark):
    name = f"marts_{uuid.uuid4().hex[:8]}"
    J.create_database(spark, name, tempfile.mkdtemp(prefix="db-"))
    return name


def release(spark, database, **tables):
    name = R.new_release()
    for table, rows in tables.items():
        R.store(spark, database, name, table, rows)
    R.complete(spark, database, name, list(tables))
    R.serve(spark, database, name)
    return name


def test_a_failed_rebuild_leaves_the_old_marts(spark, database, monkeypatch):
    staged = S.staged_lake(spark, dataset("sf0.001"))
    J.release_marts(spark, staged, database, M.AS_OF)
    before = {n: rows_of_spark(spark.table(f"{database}.{n}")) for n in M.MART_NAMES}
    personas = M.station_personas
    monkeypatch.setattr(M, "station_personas", lambda velocity: personas(velocity).withColumn("persona", F.expr("cast(raise_error('disk full') as string)")))
    with pytest.raises(Exception, match="disk full"):
        J.release_marts(spark, staged.limit(100), database, M.AS_OF)
    for name in M.MART_NAMES:
        assert rows_of_spark(spark.table(f"{database}.{name}")) == before[name]


def test_tables_switch_together_and_back(spark, database):
    spark.range(2).write.saveAsTable(f"{database}.b")
    first = release(spark, database, a=spark.range(3), b=spark.range(4))
    assert [spark.table(f"{database}.{n}").count() for n in "ab"] == [3, 4]
    second = release(spark, database, a=spark.range(5))
    assert R.served(spark, database) == {"a": second, "b": first}
    assert [spark.table(f"{database}.{n}").count() for n in "ab"] == [5, 4]
    R.serve(spark, database, first)
    assert spark.table(f"{database}.a").count() == 3
    assert sorted(t.name.split("_before_")[0] for t in spark.catalog.listTables(database)) == ["a", "b", "b", "served_releases"]
    unfinished = R.new_release()
    R.store(spark, database, unfinished, "a", spark.range(9))
    with pytest.raises(ValueError, match="no complete release"):
        R.serve(spark, database, unfinished)
    assert spark.table(f"{database}.a").count() == 3


def test_changes_by_key(spark):
    schema = "k string, j int, x double, t string"
    old = [("a", 1, 1.0, "x"), ("b", None, 2.0, None), ("c", 1, float("nan"), "x"), ("d", 1, None, "x"), (None, None, 3.0, "x"), ("gone", 1, 1.0, "x")]
    new = [("a", 1, 1.0 + 1e-12, "x"), ("b", None, 2.0, ""), ("c", 1, float("nan"), "x"), ("d", 1, 0.0, "x"), (None, None, 3.1, "x"), ("new", 1, 1.0, "x"), ("new", 2, 1.0, "x")]
    before, after = (spark.createDataFrame(rows, schema) for rows in (old, new))
    assert tuple(R.changes(before, after, ["k", "j"]).first()) == (6, 7, 2, 1, 3)
    assert tuple(R.changes(after, after, ["k", "j"]).first()) == (7, 7, 0, 0, 0)
    assert tuple(R.changes(before.limit(0), before.limit(0), ["k", "j"]).first()) == (0, 0, 0, 0, 0)


def test_what_the_last_day_changes(spark):
    found = J.release_marts_job(spark, dataset("sf0.001")).collect()
    assert {r.mart for r in found} == set(M.MART_NAMES) and len(found) == 10
    for r in found:
        assert r.rows_after == r.rows_before + r.added - r.removed
    assert {r.mart: r.added for r in found}["daily_city_metrics"] > 0
