"""Lost rentals and trips against a DuckDB statement and plain-Python readings of the rules."""

from __future__ import annotations

import collections
import datetime as dt

import numpy as np
import pytest

from helpers import assert_same_rows, dataset, rows_of_duckdb, rows_of_spark
from stationflow import schemas
from stationflow.plans import demand
from stationflow.plans.staging import staged_lake
from test_analytics import haversine


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lost_rentals_match_their_duckdb_statement(spark, scale):
    want = rows_of_duckdb(demand.LOST_RENTALS_SQL, dataset(scale), ("lake_snapshots",))
    assert sum(r[4] for r in want) > 0
    assert_same_rows(rows_of_spark(demand.lost_rentals_job(spark, dataset(scale))), want)


def staged(spark, counts, place=(1.0, 1.0)):
    rows = [(i, i, *place, bikes, 1, 9, t, t, "X") for i, t, bikes in counts]
    return spark.createDataFrame(rows, schemas.STAGED)


def test_lost_rentals_over_days_with_corrections_and_single_reports(spark):
    day = dt.datetime(2024, 3, 1)
    hours = dt.timedelta(hours=1)
    rows = staged(spark, [("a", day, 6), ("a", day + 2 * hours, 9), ("a", day + 2 * hours, 0), ("a", day + 50 * hours, 4), ("b", day, 0), ("c", day, None), ("c", day, -1)])
    got = {r.station_id: (r.empty_hours, r.rentals, r.lost_rentals) for r in demand.lost_rentals(rows).collect()}
    # Six bikes go in the hours 0 and 1; both come up twice while the station is empty.
    assert got == {"a": (48.0, 6, pytest.approx(12.0)), "b": (0.0, 0, 0.0)}


def great_circle_km(a, b):
    return haversine(a, b) / 1000


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trips_add_up_and_follow_distance(spark, scale):
    rows = staged_lake(spark, dataset(scale)).collect()
    counts, places = collections.defaultdict(dict), {}
    for r in rows:
        if r.free_bikes is not None and r.free_bikes >= 0:
            seen = counts[r.city, r.station_id]
            seen[r.timestamp] = min(seen.get(r.timestamp, r.free_bikes), r.free_bikes)
        if r.latitude is not None and r.longitude is not None:
            order = [(v is not None, v or 0) for v in (r.timestamp, r.ingestion_timestamp, r.free_bikes, r.empty_slots, r.latitude, r.longitude)]
            places[r.city, r.station_id] = max(places.get((r.city, r.station_id), (order, r)), (order, r), key=lambda x: x[0])
    rentals, returns = collections.Counter(), collections.Counter()
    for station, seen in counts.items():
        if station in places:
            r = places[station][1]
            cell = (station[0], *(np.copysign(np.floor(abs(x * 100) + 0.5), x) / 100 for x in (r.latitude, r.longitude)))
            bikes = [n for _, n in sorted(seen.items())]
            rentals[cell] += sum(max(a - b, 0) for a, b in zip(bikes, bikes[1:]))
            returns[cell] += sum(max(b - a, 0) for a, b in zip(bikes, bikes[1:]))
    got = {((r.city, r.from_lat, r.from_lon), (r.city, r.to_lat, r.to_lon)): r.trips for r in demand.neighborhood_trip_flows_job(spark, dataset(scale)).collect()}
    assert set(got) == {(a, b) for a in +rentals for b in +returns if a[0] == b[0]}
    leaving, reaching, per_city, back = (collections.Counter() for _ in range(4))
    for (a, b), trips in got.items():
        leaving[a] += trips
        reaching[b] += trips
    for total, cells in ((per_city, rentals), (back, returns)):
        for cell, n in cells.items():
            total[cell[0]] += n
    assert leaving == {a: pytest.approx(n) for a, n in rentals.items() if a in leaving}
    assert reaching == {b: pytest.approx(n * per_city[b[0]] / back[b[0]]) for b, n in returns.items() if b in reaching}
    # Without the effect of distance, trips are a product of one factor for each end.
    plain = {(a, b): trips * (1 + great_circle_km(a[1:], b[1:])) ** 2 for (a, b), trips in got.items()}
    for (a, b), value in list(plain.items())[::7]:
        c, d = next((c, d) for c, d in plain if c[0] == a[0])
        assert value * plain[c, d] == pytest.approx(plain[a, d] * plain[c, b], rel=1e-6)


def test_trips_of_places_far_apart():
    """A station with a wrong position must not keep the balance from being found."""
    ease = (1 + np.array([[0.0, 1, 9000], [1, 0, 9000], [9000, 9000, 0]])) ** -2
    trips = demand.balanced_trips(np.array([10.0, 5, 1]), np.array([8.0, 6, 2]), ease)
    assert trips.sum(0) == pytest.approx([8, 6, 2])
    assert trips.sum(1) == pytest.approx([10, 5, 1])
