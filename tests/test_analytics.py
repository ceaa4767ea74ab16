"""Analytics without a DuckDB statement, checked by brute force, by bounds or by held-out error."""

from __future__ import annotations

import collections
import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from helpers import dataset
from stationflow import schemas
from stationflow.functions.times import instant_at, utc_midnight_micros
from stationflow.plans import analytics as A
from stationflow.plans import marts as M
from stationflow.plans.staging import staged_lake


@pytest.fixture(scope="module")
def staged(spark):
    return staged_lake(spark, dataset("odd")).cache()


def haversine(a, b):
    la1, lo1, la2, lo2 = map(math.radians, (a[0], a[1], b[0], b[1]))
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * 6_371_000.0 * math.asin(math.sqrt(min(h, 1.0)))


def test_colocation_clusters_against_all_pairs(spark, staged):
    pos = {(r.city, r.station_id): (r.latitude, r.longitude) for r in A.station_positions(staged).collect()}
    parent = {s: s for s in pos}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    items = sorted(pos)
    for i, a in enumerate(items):
        for b in items[i + 1:]:
            if a[0] == b[0] and haversine(pos[a], pos[b]) <= 50.0:
                parent[find(a)] = find(b)
    groups = collections.defaultdict(list)
    for s in items:
        groups[find(s)].append(s)
    want = {}
    for members in groups.values():
        cid = min(m[1] for m in members)
        for m in members:
            want[m] = (cid, len(members))
    got = {(r.city, r.station_id): (r.cluster_id, r.cluster_size)
           for r in A.station_colocation_clusters(staged).collect()}
    assert got == want


def test_clusters_follow_chains(spark):
    from stationflow import schemas

    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    # Three stations 40 m apart in a line: the ends are 80 m apart but chained.
    step = 40.0 / 111_195.0
    rows = [(sid, sid, 50.0 + i * step, 8.0, 1, 1, 2, t, t, "X") for i, sid in enumerate(["b", "a", "c"])]
    rows.append(("z", "z", 51.0, 8.0, 1, 1, 2, t, t, "X"))
    got = {r.station_id: (r.cluster_id, r.cluster_size)
           for r in A.station_colocation_clusters(spark.createDataFrame(rows, schemas.STAGED)).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "z": ("z", 1)}


def test_anomaly_history_against_daily_marts(spark, staged):
    got = collections.defaultdict(set)
    for r in A.anomaly_history(staged, "2024-03-20", "2024-03-28").collect():
        got[r.as_of].add((r.station_id, r.current_bikes, round(r.z_score, 9)))
    for i in range(9):
        day = dt.date(2024, 3, 20) + dt.timedelta(days=i)
        visible = staged.where(F.col("timestamp") < instant_at(utc_midnight_micros(day + dt.timedelta(days=1))))
        mart = M.station_anomalies(visible, M.station_health_latest(visible), day).collect()
        assert got[day] == {(r.station_id, r.current_bikes, round(r.z_score, 9)) for r in mart}, day


def test_sketch_counts_within_bound(spark, staged):
    exact = {(r.city, r.date): r.n for r in staged.groupBy("city", M.utc_midnight("timestamp").alias("date"))
             .agg(F.count_distinct("station_id").alias("n")).collect()}
    got = {(r.city, r.date): r.estimated_stations for r in A.approx_daily_active_stations(staged).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= max(0.05 * n, 0.0 if n >= 100 else 1e-9) or n < 100 and got[k] == n, k
    merged = {r.city: r.estimated_stations for r in A.merge_station_sketches(A.daily_station_sketches(staged)).collect()}
    whole = {r.city: r.n for r in staged.groupBy("city").agg(F.count_distinct("station_id").alias("n")).collect()}
    for c, n in whole.items():
        assert abs(merged[c] - n) <= 0.05 * n


def test_quantiles_within_rank_bound(spark, staged):
    values = collections.defaultdict(list)
    for r in staged.where("free_bikes IS NOT NULL").select("city", M.utc_hour("timestamp").alias("h"),
                                                            "free_bikes").collect():
        values[(r.city, r.h)].append(r.free_bikes)
    for r in A.approx_hourly_bike_quantiles(staged).collect():
        vs = sorted(values[(r.city, r.hour_of_day)])
        n = len(vs)
        assert r.snapshots == n
        for q, got in ((0.5, r.p50_free_bikes), (0.9, r.p90_free_bikes)):
            lo = sum(v < got for v in vs)
            hi = sum(v <= got for v in vs)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_sample_is_repeatable(spark, staged):
    a = sorted(tuple(r) for r in A.sampled_city_metrics(staged).collect())
    b = sorted(tuple(r) for r in A.sampled_city_metrics(staged.repartition(13)).collect())
    assert a == b
    assert all(r[2] == r[1] * 100 for r in a)


def test_forecast_beats_last_value(spark):
    staged = staged_lake(spark, dataset("sf0.01"))
    pred = A.free_bikes_forecast(staged, "2024-03-27")
    known = staged.where("free_bikes IS NOT NULL")
    actual = known.groupBy("city", "station_id", "timestamp").agg(F.avg("free_bikes").alias("actual"))
    cut = instant_at(utc_midnight_micros("2024-03-27"))
    rows = {(r.city, r.station_id, r.timestamp): r.actual for r in actual.where(F.col("timestamp") >= cut).collect()}
    hist = collections.defaultdict(list)
    for r in known.select("city", "station_id", "timestamp", "free_bikes").collect():
        hist[(r.city, r.station_id)].append((r.timestamp, r.free_bikes))
    for v in hist.values():
        v.sort()
    base_err, model_err, n = 0.0, 0.0, 0
    got = {(r.city, r.station_id, r.timestamp): r.predicted_free_bikes for r in pred.collect()}
    for key, act in rows.items():
        earlier = [fb for t, fb in hist[key[:2]] if t <= key[2] - dt.timedelta(minutes=60)]
        if not earlier:
            assert key not in got
            continue
        assert key in got
        base_err += abs(earlier[-1] - act)
        model_err += abs(got[key] - act)
        n += 1
    assert n == len(got) and n > 0
    assert model_err <= base_err


def test_transfer_plan_respects_surplus_and_deficit(spark, staged):
    plan = A.rebalancing_transfer_plan(staged).collect()
    latest = {(r.city, r.station_id): r for r in A.last_per_key(staged, A.STATION, A.ORDER + A.TIEBREAK,
                                                                 ["free_bikes", "slots"]).collect()}
    gaps = {k: r.free_bikes - round(r.slots * 0.5 + 1e-12) for k, r in latest.items()
            if r.free_bikes is not None and r.slots}
    out = collections.Counter()
    into = collections.Counter()
    for m in plan:
        assert m.bikes > 0 and m.from_station_id != m.to_station_id
        out[(m.city, m.from_station_id)] += m.bikes
        into[(m.city, m.to_station_id)] += m.bikes
    for k, v in out.items():
        assert v <= gaps[k]
    for k, v in into.items():
        assert v <= -gaps[k]
    by_city = collections.defaultdict(lambda: [0, 0, 0])
    for (city, _), g in gaps.items():
        by_city[city][0 if g > 0 else 1] += abs(g)
    for m in plan:
        by_city[m.city][2] += m.bikes
    for city, (surplus, deficit, moved) in by_city.items():
        assert moved == min(surplus, deficit), city


def test_scorecard_keeps_cities_apart(spark, staged):
    card = A.station_scorecard(staged, "2024-03-28")
    n = staged.select("city", "station_id").distinct().count()
    assert card.count() == n
    assert card.where("percent_empty_7d > 100 OR percent_full_7d > 100").count() == 0


def test_persona_clusters_cover_every_station(spark, staged):
    got = A.station_persona_clusters(staged)
    rows = got.collect()
    with_capacity = staged.where("slots > 0 AND free_bikes IS NOT NULL").select("city", "station_id").distinct().count()
    assert len(rows) == with_capacity
    assert {r.persona for r in rows} <= {"Leisure", "Commuter origin", "Commuter destination", "Steady"}


def test_weekly_sketches_within_bound(spark, staged):
    from stationflow.functions.times import utc_unix_date

    days = utc_unix_date("timestamp")
    week = F.date_from_unix_date(days - F.pmod(days + F.lit(3), F.lit(7)))
    exact = {(r.city, r.w): r.n for r in staged.groupBy("city", week.alias("w"))
             .agg(F.count_distinct("station_id").alias("n")).collect()}
    got = {(r.city, r.week_start): r.estimated_stations for r in A.weekly_active_stations(staged).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, k
    assert all(w.weekday() == 0 for _, w in got)


def test_scorecard_against_row_walk(spark, staged):
    from stationflow.functions.station import CITY_STATION_ORDER

    rows = staged.collect()
    by = collections.defaultdict(list)
    for r in rows:
        by[(r.city, r.station_id)].append(r)
    cut = dt.datetime(2024, 3, 21)

    def key(r):
        return tuple((getattr(r, c) is not None, getattr(r, c)) for c in CITY_STATION_ORDER)

    got = {(r.city, r.station_id): r for r in A.station_scorecard(staged, "2024-03-28").collect()}
    assert set(got) == set(by)
    for k, seq in by.items():
        seq.sort(key=key)
        last = seq[-1]
        status = "Empty" if last.free_bikes == 0 else "Full" if last.empty_slots == 0 else "Healthy"
        week = [r for r in seq if r.timestamp >= cut]
        g = got[k]
        assert (g.latest_status, g.last_updated) == (status, last.timestamp)
        assert g.snapshots_7d == len(week)
        if week:
            assert g.percent_empty_7d == pytest.approx(100 * sum(r.free_bikes == 0 for r in week) / len(week))
        daily = collections.Counter()
        for prev, cur in zip(seq, seq[1:]):
            if prev.free_bikes is not None:
                daily[cur.timestamp.date()] += abs(cur.free_bikes - prev.free_bikes) if cur.free_bikes is not None else 0
                daily.setdefault(cur.timestamp.date(), 0)
        if daily:
            assert g.avg_daily_velocity == pytest.approx(sum(daily.values()) / len(daily))
        else:
            assert g.avg_daily_velocity is None


def test_clusters_far_north_and_east(spark):
    """Near 70 N and 179.9 E a degree of longitude is short; 45 m apart east-west
    must still link, 60 m must not."""
    from stationflow import schemas

    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    lat = 70.0
    per_deg = 6_371_000.0 * math.pi / 180 * math.cos(math.radians(lat))
    rows = [("p", "p", lat, 179.9, 1, 1, 2, t, t, "N"), ("q", "q", lat, 179.9 + 45 / per_deg, 1, 1, 2, t, t, "N"),
            ("r", "r", lat, 179.9 - 60 / per_deg, 1, 1, 2, t, t, "N")]
    got = {r.station_id: (r.cluster_id, r.cluster_size)
           for r in A.station_colocation_clusters(spark.createDataFrame(rows, schemas.STAGED)).collect()}
    assert got == {"p": ("p", 2), "q": ("p", 2), "r": ("r", 1)}


def test_clusters_with_many_stations_on_one_spot(spark):
    from stationflow import schemas

    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(f"s{i:03d}", "n", 0.0, 0.0, 1, 1, 2, t, t, "Z") for i in range(300)]
    rows.append(("t", "t", 0.0003, 0.0, 1, 1, 2, t, t, "Z"))
    got = A.station_colocation_clusters(spark.createDataFrame(rows, schemas.STAGED)).collect()
    assert {(r.cluster_id, r.cluster_size) for r in got} == {("s000", 301)}


def test_a_chain_of_stations_is_one_cluster(spark, staged):
    """180 stations, each 40 m from the next."""
    row = staged.where("latitude is not null and longitude is not null").orderBy("city", "station_id", "timestamp").limit(1)
    chain = row.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(179)))) \
        .withColumn("station_id", F.format_string("s%03d", "k")).withColumn("latitude", F.lit(50.0) + F.col("k") * 0.00036).drop("k")
    got = A.station_colocation_clusters(spark.createDataFrame(chain.collect(), staged.schema)).collect()
    assert {(r.cluster_id, r.cluster_size) for r in got} == {("s000", 180)}


def test_neighbours_across_the_date_line_are_one_cluster(spark):
    at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, i, lat, lon, 1, 2, 3, at, at, "X") for i, lat, lon in (("a", 0.0, 179.9999), ("b", 0.0, -179.9999), ("c", 0.0, 179.9), ("d", 89.99999, 0.0), ("e", 89.99999, 180.0))]
    got = {r.station_id: r.cluster_id for r in A.station_colocation_clusters(spark.createDataFrame(rows, schemas.STAGED)).collect()}
    assert got == {"a": "a", "b": "a", "c": "c", "d": "d", "e": "d"}


def test_copies_are_sampled_one_by_one(spark):
    at = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(i, i, 1.0, 2.0, 1, 2, 3, at, at, "X") for i in "ab" for _ in range(1000)]
    (got,) = A.sampled_city_metrics(spark.createDataFrame(rows, schemas.STAGED), fraction=0.5).collect()
    assert 900 < got.sampled_rows < 1100 and got.est_rows == 2 * got.sampled_rows
