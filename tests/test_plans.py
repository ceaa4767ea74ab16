"""Physical plans: JVM-only marts, pruned scans, partitioned windows."""

from __future__ import annotations

import re

import pytest

from helpers import dataset
from stationflow.plans import analytics as A
from stationflow.plans import ingest as I
from stationflow.plans import marts as M
from stationflow.plans.staging import staged_lake
from stationflow.sources import tables


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


MARTS = {
    "daily_city_metrics": M.daily_city_metrics, "city_hourly_trends": M.city_hourly_trends,
    "station_health_latest": M.station_health_latest, "station_velocity": M.station_velocity,
    "commuter_flow": M.commuter_flow, "fleet_size_daily": M.fleet_size_daily,
    "rebalancing_needs": M.rebalancing_needs,
    "station_anomalies": lambda s: M.station_anomalies(s, M.station_health_latest(s)),
    "station_personas": lambda s: M.station_personas(M.station_velocity(s)),
    "neighborhood_density": lambda s: M.neighborhood_density(M.station_health_latest(s)),
    "time_weighted_availability": A.time_weighted_availability, "empty_full_episodes": A.empty_full_episodes,
    "station_history": A.station_history, "anomaly_history": lambda s: A.anomaly_history(s, "2024-03-08", "2024-03-28"),
}


@pytest.mark.parametrize("name", sorted(MARTS))
def test_no_python_and_no_global_window(spark, name):
    plan = plan_of(MARTS[name](staged_lake(spark, dataset("sf0.001"))))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert m.group(1).strip(), f"unpartitioned window in {name}"


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(M.fleet_size_daily(staged_lake(spark, dataset("sf0.001"))))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert sorted(f.split(":")[0] for f in schema.split(",")) == ["city", "slots", "station_id", "timestamp"]


def test_allow_list_filter_reaches_the_scan(spark):
    plan = plan_of(I.select_networks(tables.read_feed_fetches(spark, dataset("sf0.001")), ["a", "b"]))
    assert re.search(r"PushedFilters: \[.*In\(network", plan)


def test_latest_row_is_an_aggregate_not_a_window(spark):
    """The newest row per station is a map-side combined aggregate (struct
    buffers run as a sort-based aggregate), never a window over the station."""
    plan = plan_of(M.station_health_latest(staged_lake(spark, dataset("sf0.001"))))
    assert "Window" not in plan
    assert re.search(r"(Sort|Hash)Aggregate\(key=\[station_id#\d+\], functions=\[partial_max", plan)


def test_archive_date_bound_prunes_folders(spark, tmp_path):
    import datetime as dt

    from stationflow import schemas
    from stationflow.sources import lake
    from stationflow.streaming.capture import with_record_day

    rows = tables.read_station_table(spark, dataset("sf0.001"))
    root = str(tmp_path / "archive")
    with_record_day(rows, "ingestion_timestamp").write.partitionBy("year", "month", "day").parquet(root)
    since = dt.date(2024, 3, 27)
    df = lake.read_archive_since(spark, root, since)
    plan = plan_of(df)
    assert re.search(r"PartitionFilters: \[[^\]]+\]", plan)
    want = rows.where(rows.ingestion_timestamp >= dt.datetime(2024, 3, 27, tzinfo=dt.timezone.utc)).count()
    assert df.count() == want
    assert set(df.columns) >= set(schemas.STATION_COLUMNS)


def final_plan_of(df) -> str:
    """The plan that ran, after adaptive execution."""
    df.collect()
    return plan_of(df).partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("mart", [M.station_velocity, M.commuter_flow, A.empty_full_episodes])
def test_neighbours_share_one_scan(spark, mart):
    assert final_plan_of(mart(staged_lake(spark, dataset("sf0.001")))).count("FileScan") == 1


def test_a_body_is_parsed_once(spark):
    plan = final_plan_of(I.flatten_feed_stations(tables.read_feed_fetches(spark, dataset("sf0.001"))))
    assert len(re.findall("parse_json|parseJson", plan)) == 1
