"""Recovery jobs against plain-Python readings of their rules, on tables with odd rows."""

from __future__ import annotations

import datetime as dt
import json
import re
import tempfile
from collections import defaultdict

import pytest

from helpers import dataset
from stationflow import schemas
from stationflow.plans import ingest as I
from stationflow.plans import marts as M
from stationflow.plans import recovery as R
from stationflow.plans import staging as S
from stationflow.sources import tables, versioned

KEY = ["city", "station_id", "timestamp"]


def instant(text):
    try:
        return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except (AttributeError, ValueError):
        return None


def by_key(rows):
    found = {tuple(r[c] for c in KEY): tuple(r[c] for c in schemas.STATION_COLUMNS) for r in rows}
    assert len(found) == len(rows)
    return found


def nulls_first(*values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


def lake_rows(lake):
    rows = [r.asDict() for r in lake.collect()]
    for r in rows:
        r["timestamp"], r["ingestion_timestamp"] = instant(r["timestamp"]), instant(r["ingestion_timestamp"])
    return rows


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_restored_table(spark, scale):
    d = dataset(scale)
    lake, records = tables.read_lake_table(spark, d), tables.read_change_records(spark, d)
    want = {}
    order = lambda r: (r["lake_folder"], *nulls_first(r["ingestion_timestamp"], None if r["free_bikes"] is None else -r["free_bikes"],
                                                      *(r[c] for c in ("name", "latitude", "longitude", "empty_slots", "slots", "extra"))))
    for r in sorted(lake_rows(lake), key=order):
        want[tuple(r[c] for c in KEY)] = r
    for r in sorted(records.collect(), key=lambda r: (r.partition, r.offset)):
        key = json.loads(r.key)["payload"]
        key = key["city"], key["station_id"], instant(key["timestamp"])
        change = json.loads(r.value)["payload"] if r.value else {"op": "d"}
        want.pop(key, None)
        if change["op"] in ("r", "c", "u"):
            row = change["after"]
            want[key] = row | {"timestamp": instant(row["timestamp"]), "ingestion_timestamp": instant(row["ingestion_timestamp"])}
    root = tempfile.mkdtemp(prefix="restored-")
    for _ in range(2):
        got = R.restore_stations(spark, lake.union(lake.limit(50)), records, root)
        assert by_key(got.collect()) == by_key(want.values())
    assert I.read_stations(spark, versioned.current_version(spark, root)).count() == len(want)


def test_a_failed_restore_keeps_the_table(spark):
    root = tempfile.mkdtemp(prefix="restored-")
    rows = tables.read_station_table(spark, dataset("odd"))
    R.replace_stations(spark, rows, root)
    with pytest.raises(Exception, match="lost"):
        R.replace_stations(spark, rows.selectExpr("* except (name)", "cast(raise_error('lost') as string) as name"), root)
    assert I.read_stations(spark, versioned.current_version(spark, root)).count() == rows.count()


def test_late_rows_come_back_once(spark):
    lake = tables.read_lake_table(spark, dataset("odd"))
    folders = defaultdict(list)
    for r in lake_rows(lake):
        folders[r["lake_folder"]].append(r)
    loaded, skipped, mark = [], [], dt.datetime.min
    for _, rows in sorted(folders.items()):
        for r in rows:
            (loaded if r["timestamp"] is None or r["timestamp"] > mark else skipped).append(r)
        mark = max([mark, *(r["timestamp"] for r in rows if r["timestamp"])])
    has, recovered = {tuple(r[c] for c in KEY) for r in loaded}, {}
    for r in sorted(skipped, key=lambda r: (r["lake_folder"], *nulls_first(r["ingestion_timestamp"], r["free_bikes"])), reverse=True):
        if tuple(r[c] for c in KEY) not in has:
            recovered[tuple(r[c] for c in KEY)] = r

    def metrics(rows, city, day):
        own = [r for r in rows if r["city"] == city and r["timestamp"] and r["timestamp"].date() == day]
        bikes = [r["free_bikes"] for r in own if r["free_bikes"] is not None]
        return len({r["station_id"] for r in own}), round(sum(bikes) / len(bikes), 6) if bikes else None

    days = defaultdict(int)
    for r in recovered.values():
        days[r["city"], r["timestamp"].date()] += 1
    want = {(city, day): (n, *metrics(loaded, city, day), *metrics([*loaded, *recovered.values()], city, day)) for (city, day), n in days.items()}
    assert want
    work = tempfile.mkdtemp(prefix="late-")
    typed = R.with_lateness(R.typed_lake(lake)).where("not late").select(*schemas.STAGED_COLUMNS)
    S.append_staging(typed, f"{work}/staging", "daily")
    R.store_day_parts(R.day_parts(typed), f"{work}/days")
    got = R.recover_late_rows(spark, lake, f"{work}/staging", f"{work}/days").collect()
    rounded = lambda x: None if x is None else round(x, 6)
    assert {(r.city, r.date.date()): (r.recovered_rows, r.stations_before, rounded(r.avg_free_bikes_before), r.stations_after, rounded(r.avg_free_bikes_after)) for r in got} == want
    assert R.recover_late_rows(spark, lake, f"{work}/staging", f"{work}/days").collect() == []
    staged = S.read_staging(spark, f"{work}/staging")
    assert staged.count() == len(loaded) + len(recovered)
    assert_same_days(R.city_days(spark.read.parquet(f"{work}/days")), M.daily_city_metrics(staged))


def assert_same_days(got, want):
    columns = ["city", "date", "total_stations", "avg_free_bikes", "avg_empty_slots", "max_free_bikes"]
    rows = [sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in r) for r in df.where("date is not null").select(columns).collect()) for df in (got, want)]
    assert [repr(r) for r in rows[0]] == [repr(r) for r in rows[1]]


def test_good_stations_of_rejected_documents(spark):
    d = dataset("odd")
    fetches = tables.read_feed_fetches(spark, d)
    paths = I.seed_station_table(spark, d, tempfile.mkdtemp(prefix="salvage-"))
    I.ingest(spark, fetches, paths)
    before = {tuple(r[c] for c in KEY) for r in I.read_stations(spark, paths.station_table).collect()}
    rejected = {r.fetch_id for r in I.validate_feed_payloads(fetches).collect() if not r.valid}
    number = lambda x: isinstance(x, (int, float)) and not isinstance(x, bool)
    whole = lambda x: number(x) and x % 1 == 0 or isinstance(x, str) and re.fullmatch(r"\s*[+-]?\d+\s*", x)

    def good(s):
        extra = s.get("extra")
        return (all(isinstance(s.get(k), str) for k in ("id", "name", "timestamp")) and number(s.get("latitude")) and number(s.get("longitude"))
                and whole(s.get("free_bikes")) and (s.get("empty_slots") is None or whole(s["empty_slots"]))
                and (extra is None or isinstance(extra.get("uid"), (str, type(None)))))

    want, bad = set(), 0
    for r in {f.fetch_id: f for f in fetches.collect() if f.fetch_id in rejected and f.http_status == 200}.values():
        try:
            network = json.loads(r.body or "")["network"]
        except (ValueError, KeyError):
            continue
        bad += sum(not good(s) for s in network["stations"])
        for s in filter(good, network["stations"]):
            if len(s["name"]) <= 255:
                want.add((network["location"]["city"], s["id"], instant(s["timestamp"].replace("+00:00Z", "Z"))))
    got = R.salvage_stations(spark, fetches, paths).collect()
    assert got and {tuple(r[c] for c in KEY) for r in got} == want - before
    logged = spark.read.json(f"{paths.failure_log}_stations")
    assert logged.select("fetch_id", "position").distinct().count() == bad > 0
    assert R.salvage_stations(spark, fetches, paths).collect() == []


def test_pruning_removes_only_what_the_lake_holds(spark):
    d, root = dataset("odd"), tempfile.mkdtemp(prefix="pruned-")
    stations, lake = tables.read_station_table(spark, d), tables.read_lake_table(spark, d)
    rows = [tuple(r) for r in stations.collect()]
    at = schemas.STATION_COLUMNS.index
    held = {tuple(r[c] for c in schemas.STATION_COLUMNS) for r in lake_rows(lake)}
    newest, latest = max(r[at("ingestion_timestamp")] for r in rows), {}
    for r in rows:
        station = r[at("city")], r[at("station_id")]
        latest[station] = max(latest.get(station, r[at("ingestion_timestamp")]), r[at("ingestion_timestamp")])
    expired = [r for r in rows if r[at("ingestion_timestamp")] < newest - dt.timedelta(hours=72)]
    gone = {r for r in expired if r in held and r[at("ingestion_timestamp")] != latest[r[at("city")], r[at("station_id")]]}
    assert gone
    left, lacking = R.prune_stations(spark, stations, lake, root)
    assert sorted(map(repr, map(tuple, left.collect()))) == sorted(repr(r) for r in rows if r not in gone)
    assert sorted(map(repr, map(tuple, lacking.collect()))) == sorted(repr(r) for r in expired if r not in held)
    assert R.prune_stations(spark, left, lake, root)[0].count() == len(rows) - len(gone)
