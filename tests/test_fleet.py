"""Fleet reports against DuckDB statements and plain-Python readings of the rules."""

from __future__ import annotations

import collections
import datetime as dt
import json

import pytest

from helpers import assert_same_rows, dataset, rows_of_duckdb, rows_of_spark
from stationflow import schemas
from stationflow.plans import fleet
from stationflow.plans.staging import staged_lake
from stationflow.sources import tables
from test_analytics import haversine


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", [
    (fleet.city_capacity_changes_job, fleet.CITY_CAPACITY_CHANGES_SQL),
    (fleet.city_bikes_timeline_job, fleet.CITY_BIKES_TIMELINE_SQL),
])
def test_report_matches_its_duckdb_statement(spark, scale, job, sql):
    got, want = rows_of_spark(job(spark, dataset(scale))), rows_of_duckdb(sql, dataset(scale), ("lake_snapshots", "station_days"))
    assert want
    assert_same_rows(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_network_coverage_against_a_walk_through_the_documents(spark, scale):
    listed = collections.defaultdict(set)
    for r in tables.read_table(spark, dataset(scale), "network_documents").collect():
        listed[r.network] |= set()
        try:
            net = json.loads(r.body)["network"]
        except ValueError:
            continue
        city = net["location"].get("city")
        listed[r.network] |= {(city, s["id"]) for s in net["stations"] if isinstance(s.get("id"), str) and isinstance(city, str)}
    rows = tables.read_station_table(spark, dataset(scale)).collect()
    since = max(r.ingestion_timestamp for r in rows) - dt.timedelta(hours=24)
    seen = {(r.city, r.station_id) for r in rows if r.ingestion_timestamp > since}
    want = {n: (len(own), len(own & seen), sorted({i for _, i in own - seen})) for n, own in listed.items()}
    got = {r.network: (r.listed_stations, r.seen_stations, r.dropped_stations)
           for r in fleet.network_coverage_job(spark, dataset(scale)).collect()}
    assert got == want


def nearest_by_all_pairs(rows):
    def order(r):
        values = (r.timestamp, r.ingestion_timestamp, r.free_bikes, r.empty_slots, r.latitude, r.longitude)
        return [(v is not None, v) if v is not None else (False,) for v in values]

    now, place = {}, {}
    for r in sorted(rows, key=order):
        now[r.city, r.station_id] = r
        if r.latitude is not None and r.longitude is not None:
            place[r.city, r.station_id] = (r.latitude, r.longitude)
    want = {}
    for (city, sid), r in now.items():
        status = "Empty" if r.free_bikes == 0 else "Full" if r.empty_slots == 0 else None
        if status:
            count = "free_bikes" if status == "Empty" else "empty_slots"
            found = [(haversine(place[city, sid], place[k]), k[1]) for k, o in now.items()
                     if k[0] == city and k in place and (city, sid) in place and (getattr(o, count) or 0) > 0]
            want[city, sid] = (status, min(found)[0] if found else None)
    return want


def assert_nearest(rows, staged):
    want = nearest_by_all_pairs(rows)
    got = {(r.city, r.station_id): (r.status, r.distance_m) for r in fleet.nearest_available_station(staged).collect()}
    assert got.keys() == want.keys()
    for key, (status, metres) in want.items():
        assert got[key] == (status, metres if metres is None else pytest.approx(metres, abs=1e-3)), key


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_nearest_available_station_against_all_pairs(spark, scale):
    staged = staged_lake(spark, dataset(scale))
    assert_nearest(staged.collect(), staged)


def test_nearest_station_across_the_date_line_without_position_and_without_choice(spark):
    t = dt.datetime(2024, 3, 1)
    rows = [("a", 0.0, 179.9999, 0, 5), ("b", 0.0, -179.9999, 3, 5), ("c", 0.0, 179.99, 3, 5), ("d", None, None, 0, 5),
            ("e", 89.999, 10.0, 4, 0), ("f", 0.0, 179.9999, 0, 5)]
    rows = [(i, i, lat, lon, bikes, free, 9, t, t, "X") for i, lat, lon, bikes, free in rows]
    rows.append(("g", "g", 1.0, 1.0, 0, 1, 9, t, t, "Y"))
    staged = spark.createDataFrame(rows, schemas.STAGED)
    assert_nearest(staged.collect(), staged)
    near = {r.station_id: r.nearest_station_id for r in fleet.nearest_available_station(staged).collect()}
    assert near["a"] == near["f"] == "b"
    assert near["d"] is near["g"] is None
