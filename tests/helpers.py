"""Helpers to find the test tables and to compare results."""

from __future__ import annotations

import math
import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def dataset(scale: str) -> str:
    return os.path.join(data_root(), scale)


def _norm(v):
    import datetime as dt

    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duckdb(sql: str, scale_dir: str, tables=("lake_snapshots", "station_rows", "feed_fetches",
                                                     "change_records", "network_catalog")):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{scale_dir}/{t}.parquet')")
    cur = con.execute(sql)
    rows = cur.fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def assert_same_rows(got, want):
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
