"""Sequence and latest-row operators against pandas on generated rows.

The rows put most of their weight on one hot key spread over many days, with
ties in the first order column and NULL values, so every carry path between
buckets is exercised.
"""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow.operators.latest import last_per_key
from stationflow.operators.sequence import collapse_copies, neighbours, running_last, running_sum

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("t", T.TimestampType()),
                       T.StructField("seq", T.LongType()), T.StructField("v", T.IntegerType())])


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    base = dt.datetime(2024, 3, 1)
    out = []
    for i in range(3000):
        k = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 9)}"
        t = base + dt.timedelta(minutes=rnd.choice([0, 30, 60]) + 90 * rnd.randint(0, 400))
        v = None if rnd.random() < 0.1 else rnd.randint(-1, 20)
        out.append((k, t, i, v))
    return out


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def _pandas(rows):
    p = pd.DataFrame(rows, columns=["k", "t", "seq", "v"]).sort_values(["k", "t", "seq"]).reset_index(drop=True)
    p["v"] = p["v"].astype("Int64")
    return p


def day(c="t"):
    return F.date_trunc("day", F.col(c))


def test_neighbours(frame, rows):
    got = neighbours(frame, ["k"], ["t", "seq"], day(), previous=["v", "seq"], following=["v"]).toPandas()
    got = got.sort_values("seq").set_index("seq")
    p = _pandas(rows)
    p["prev_v"] = p.groupby("k")["v"].shift(1)
    p["prev_seq"] = p.groupby("k")["seq"].shift(1)
    p["next_v"] = p.groupby("k")["v"].shift(-1)
    p = p.set_index("seq").sort_index()
    assert (got["prev_seq"].fillna(-1).astype(int) == p["prev_seq"].fillna(-1).astype(int)).all()
    assert (got["prev_v"].astype("Int64").fillna(-99) == p["prev_v"].fillna(-99)).all()
    assert (got["next_v"].astype("Int64").fillna(-99) == p["next_v"].fillna(-99)).all()
    assert (got["has_prev"] == p["prev_seq"].notna()).all()


def test_running_sum(frame, rows):
    d = frame.withColumn("one", F.when(F.col("v") > 10, 1).otherwise(0))
    got = running_sum(d, ["k"], ["t", "seq"], "one", day(), "run").toPandas().set_index("seq").sort_index()
    p = _pandas(rows)
    p["one"] = (p["v"].fillna(0) > 10).astype(int)
    p["run"] = p.groupby("k")["one"].cumsum()
    p = p.set_index("seq").sort_index()
    assert (got["run"].astype(int) == p["run"]).all()


@pytest.mark.parametrize("include_current", [True, False])
def test_running_last(frame, rows, include_current):
    got = running_last(frame, ["k"], ["t", "seq"], "v", day(), "last", include_current=include_current)
    got = got.toPandas().set_index("seq").sort_index()
    p = _pandas(rows)
    filled = p.groupby("k")["v"].ffill()
    p["last"] = filled if include_current else p.assign(f=filled).groupby("k")["f"].shift(1)
    p = p.set_index("seq").sort_index()
    assert (got["last"].astype("Int64").fillna(-99) == p["last"].astype("Int64").fillna(-99)).all()


def test_last_per_key(frame, rows):
    got = {r.k: (r.seq, r.v) for r in last_per_key(frame, ["k"], ["t", "seq"], ["seq", "v"]).collect()}
    p = _pandas(rows).groupby("k").tail(1)
    assert got == {r.k: (r.seq, None if pd.isna(r.v) else int(r.v)) for r in p.itertuples()}
    first = {r.k: r.seq for r in last_per_key(frame, ["k"], ["t", "seq"], ["seq"], first=True).collect()}
    assert first == {r.k: r.seq for r in _pandas(rows).groupby("k").head(1).itertuples()}


def test_collapse_copies(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", None), ("a", None), ("b", 2)], "k string, v int")
    got = sorted(((r.k, r.v, r.copies_) for r in collapse_copies(df, ["k", "v"]).collect()), key=repr)
    assert got == sorted([("a", 1, 2), ("a", None, 2), ("b", 2, 1)], key=repr)
