"""The marts on a small hand-worked input, with the boundary cases of each rule."""

from __future__ import annotations

import datetime as dt

import pytest

from stationflow import schemas
from stationflow.plans import marts as M

AS_OF = dt.date(2024, 1, 8)


def _t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


def staged_rows(spark, rows):
    """rows: (station_id, city, lat, lon, slots, time, free_bikes, empty_slots); name = id,
    ingestion five minutes after the report."""
    data = [(sid, sid, lat, lon, fb, es, slots, _t(ts), _t(ts) + dt.timedelta(minutes=5), city)
            for sid, city, lat, lon, slots, ts, fb, es in rows]
    return spark.createDataFrame(data, schemas.STAGED)


EXAMPLE = [
    ("A", "X", 50.111, 8.681, 10, "2024-01-05 07:00:00", 8, 2),
    ("A", "X", 50.111, 8.681, 10, "2024-01-05 08:00:00", 2, 8),
    ("A", "X", 50.111, 8.681, 10, "2024-01-05 09:59:59", 3, 7),
    ("A", "X", 50.111, 8.681, 10, "2024-01-05 10:00:00", 10, 0),
    ("A", "X", 50.111, 8.681, 10, "2024-01-06 08:00:00", 4, 6),
    ("A", "X", 50.111, 8.681, 10, "2024-01-07 08:00:00", 3, 7),
    ("A", "X", 50.111, 8.681, 10, "2024-01-08 08:00:00", 0, 10),
    ("B", "X", 50.114, 8.684, 5, "2024-01-06 07:00:00", 1, 4),
    ("B", "X", 50.114, 8.684, 5, "2024-01-06 08:00:00", 5, 0),
    ("B", "X", 50.114, 8.684, 5, "2024-01-08 08:00:00", 5, 0),
    ("C", "Y", 1.005, 2.0, 0, "2024-01-05 08:00:00", 0, 0),
    ("C", "Y", 1.005, 2.0, 0, "2024-01-05 08:30:00", 0, 0),
    ("D", "Y", 3.0, 4.0, 8, "2023-12-31 23:59:59", 3, 5),
]


@pytest.fixture(scope="module")
def example(spark):
    return staged_rows(spark, EXAMPLE)


def _day(s):
    return dt.datetime.fromisoformat(s)


def test_daily_city_metrics(example):
    rows = M.daily_city_metrics(example).collect()
    assert len(rows) == 6
    x6 = [r for r in rows if r.city == "X" and r.date == _day("2024-01-06")][0]
    assert x6.total_stations == 2 and x6.max_free_bikes == 5
    assert x6.avg_free_bikes == pytest.approx(10 / 3) and x6.avg_empty_slots == pytest.approx(10 / 3)
    assert [r.date for r in rows] == sorted([r.date for r in rows], reverse=True)


def test_city_hourly_trends(example):
    got = {(r.city, r.day_of_week, r.hour_of_day): (r.avg_free_bikes, r.avg_empty_slots)
           for r in M.city_hourly_trends(example).collect()}
    assert got[("X", 6, 8)] == (4.5, 3.0)
    assert got[("X", 0, 8)] == (3.0, 7.0)


def test_station_health_latest(example):
    got = {r.station_id: r.status for r in M.station_health_latest(example).collect()}
    assert got == {"A": "Empty", "B": "Full", "C": "Empty", "D": "Healthy"}


def test_station_velocity(example):
    got = {(r.station_id, r.date.date().isoformat()): (r.estimated_rentals, r.estimated_returns)
           for r in M.station_velocity(example).collect()}
    assert got == {
        ("A", "2024-01-05"): (6, 8), ("A", "2024-01-06"): (6, 0), ("A", "2024-01-07"): (1, 0),
        ("A", "2024-01-08"): (3, 0), ("B", "2024-01-06"): (0, 4), ("B", "2024-01-08"): (0, 0),
        ("C", "2024-01-05"): (0, 0),
    }


def test_commuter_flow(example):
    got = {r.station_id: (r.total_morning_rentals, r.total_morning_returns, r.flow_category)
           for r in M.commuter_flow(example).collect()}
    assert got == {"A": (6, 1, "Morning Source (Residential)"), "B": (0, 4, "Morning Sink (Commercial)"),
                   "C": (0, 0, "Neutral")}


def test_fleet_size_daily(example):
    rows = M.fleet_size_daily(example).collect()
    assert len(rows) == 6
    x6 = [r for r in rows if r.city == "X" and r.date == _day("2024-01-06")][0]
    assert (x6.total_city_fleet_capacity, x6.active_stations) == (15, 2)


def test_rebalancing_needs(example):
    got = {r.station_id: (r.total_snapshots, r.empty_snapshots, r.full_snapshots)
           for r in M.rebalancing_needs(example, AS_OF).collect()}
    assert got == {"A": (7, 1, 1), "B": (3, 0, 2), "C": (2, 2, 2)}


def test_station_anomalies(example):
    latest = M.station_health_latest(example)
    rows = M.station_anomalies(example, latest, AS_OF).collect()
    assert [(r.station_id, r.historical_avg_for_hour, r.stddev_bikes, r.z_score) for r in rows] == \
        [("A", 3.0, 1.0, 3.0)]


def test_station_personas(example):
    got = {r.station_id: (r.avg_weekday_activity, r.avg_weekend_activity, r.persona)
           for r in M.station_personas(M.station_velocity(example)).collect()}
    assert got == {"A": (8.5, 3.5, "Commuter"), "B": (0.0, 4.0, "Tourist/Recreational"), "C": (0.0, 0.0, "Balanced")}


def test_neighborhood_density(example):
    got = {(r.city, r.grid_lat, r.grid_lon): (r.total_stations, r.current_free_bikes, r.current_capacity,
                                               r.percent_bikes_available)
           for r in M.neighborhood_density(M.station_health_latest(example)).collect()}
    assert got[("X", 50.11, 8.68)][:3] == (2, 5, 15)
    assert got[("X", 50.11, 8.68)][3] == pytest.approx(100 / 3)
    assert got[("Y", 1.0, 2.0)][3] is None
    assert got[("Y", 3.0, 4.0)][3] == 37.5


def test_z_score_of_exactly_two_is_not_reported(spark):
    rows = [("E", "Z", 1.0, 1.0, 9, f"2024-01-0{d} 08:00:00", fb, 9 - fb) for d, fb in ((1, 1), (2, 2), (3, 3))]
    rows.append(("E", "Z", 1.0, 1.0, 9, "2024-01-08 08:00:00", 4, 5))
    staged = staged_rows(spark, rows)
    assert M.station_anomalies(staged, M.station_health_latest(staged), AS_OF).count() == 0


def test_ratio_of_exactly_one_and_a_half_is_neutral(spark):
    # 5 -> 2 is three rentals, 2 -> 4 two returns.
    rows = [("F", "Z", 1.0, 1.0, 9, ts, fb, 9 - fb)
            for ts, fb in (("2024-01-05 07:00:00", 5), ("2024-01-05 07:30:00", 2), ("2024-01-05 08:00:00", 4))]
    got = M.commuter_flow(staged_rows(spark, rows)).collect()
    assert [(r.total_morning_rentals, r.total_morning_returns, r.flow_category) for r in got] == [(3, 2, "Neutral")]


def test_null_count_pairs(spark):
    rows = [("G", "Z", 1.0, 1.0, 9, ts, fb, None)
            for ts, fb in (("2024-01-05 07:00:00", 5), ("2024-01-05 08:00:00", None), ("2024-01-05 09:00:00", 3))]
    got = M.station_velocity(staged_rows(spark, rows)).collect()
    assert [(r.estimated_rentals, r.estimated_returns) for r in got] == [(0, 0)]


def test_copies_form_pairs_of_their_own(spark):
    rows = [("H", "Z", 1.0, 1.0, 9, "2024-01-05 07:00:00", 5, 4)] * 2
    got = M.station_velocity(staged_rows(spark, rows)).collect()
    assert [(r.estimated_rentals, r.estimated_returns, r.total_velocity) for r in got] == [(0, 0, 0)]


def test_one_id_in_two_cities(spark):
    rows = [("7", "P", 1.0, 1.0, 9, "2024-01-05 07:00:00", 5, 4), ("7", "Q", 2.0, 2.0, 9, "2024-01-05 07:00:00", 1, 8)]
    staged = staged_rows(spark, rows)
    assert M.station_health_latest(staged).count() == 1
    assert M.station_health_latest(staged, station_key=("city", "station_id")).count() == 2


def test_results_do_not_depend_on_partitioning(example):
    from helpers import rows_of_spark

    for build in (M.station_velocity, M.commuter_flow, M.station_health_latest, M.daily_city_metrics):
        assert rows_of_spark(build(example)) == rows_of_spark(build(example.repartition(7))) \
            == rows_of_spark(build(example.coalesce(1)))


def test_returns_minus_rentals_is_last_minus_first(example):
    """Per station with no NULL count, the net of all pairs telescopes."""
    import collections

    net = collections.Counter()
    for r in M.station_velocity(example).collect():
        net[r.station_id] += r.estimated_returns - r.estimated_rentals
    seqs = collections.defaultdict(list)
    for sid, _, _, _, _, ts, fb, _ in sorted(EXAMPLE, key=lambda r: (r[0], r[5])):
        seqs[sid].append(fb)
    for sid, seq in seqs.items():
        if len(seq) > 1:
            assert net[sid] == seq[-1] - seq[0]


def test_results_do_not_depend_on_the_session_zone(spark, example):
    from pyspark.sql import functions as F

    def as_epochs(df):
        cols = [F.unix_micros(c.name).alias(c.name) if c.dataType.typeName() == "timestamp" else F.col(c.name)
                for c in df.schema.fields]
        return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)

    builds = [M.daily_city_metrics, M.city_hourly_trends, M.station_velocity, M.commuter_flow,
              lambda s: M.rebalancing_needs(s, AS_OF),
              lambda s: M.station_anomalies(s, M.station_health_latest(s), AS_OF)]
    before = [as_epochs(b(example)) for b in builds]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after = [as_epochs(b(example)) for b in builds]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert after == before
