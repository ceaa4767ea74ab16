"""Each query against its DuckDB statement, on the sf0.01 tables and the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, dataset, rows_of_duckdb, rows_of_spark
from stationflow.plans import analytics as A
from stationflow.plans import changes as C
from stationflow.plans import lake_audit as L
from stationflow.plans import marts as M
from stationflow.plans import staging as S
from stationflow.sources import tables
from stationflow.sources.lake import write_day_folders
from stationflow.streaming import capture as K


def stage_increment(spark, d):
    """The lake in day folders, staged over the station table's rows."""
    root = tempfile.mkdtemp(prefix="staging-")
    days = {name: F.split("lake_folder", "/")[k].cast("int") for k, name in enumerate(("year", "month", "day"))}
    write_day_folders(tables.read_lake_table(spark, d).withColumns(days).drop("lake_folder"), f"{root}/lake")
    S.seed_staging(spark, tables.read_station_table(spark, d), f"{root}/staged")
    return S.stage_day_folders(spark, f"{root}/lake", f"{root}/staged")


PAIRS = {
    "daily_city_metrics": (M.daily_city_metrics_job, M.DAILY_CITY_METRICS_SQL),
    "city_hourly_trends": (M.city_hourly_trends_job, M.CITY_HOURLY_TRENDS_SQL),
    "station_health_latest": (M.station_health_latest_job, M.STATION_HEALTH_LATEST_SQL),
    "station_velocity": (M.station_velocity_job, M.STATION_VELOCITY_SQL),
    "commuter_flow": (M.commuter_flow_job, M.COMMUTER_FLOW_SQL),
    "fleet_size_daily": (M.fleet_size_daily_job, M.FLEET_SIZE_DAILY_SQL),
    "rebalancing_needs": (M.rebalancing_needs_job, M.REBALANCING_NEEDS_SQL),
    "station_anomalies": (M.station_anomalies_job, M.STATION_ANOMALIES_SQL),
    "station_personas": (M.station_personas_job, M.STATION_PERSONAS_SQL),
    "neighborhood_density": (M.neighborhood_density_job, M.NEIGHBORHOOD_DENSITY_SQL),
    "stage_lake_rows": (S.stage_lake_rows, S.STAGE_SQL),
    "stage_lake_incremental": (stage_increment, S.STAGE_INCREMENTAL_SQL),
    "lake_late_rows_audit": (L.lake_late_rows_audit_job, L.LAKE_LATE_ROWS_AUDIT_SQL),
    "lake_duplicate_audit": (L.lake_duplicate_audit_job, L.LAKE_DUPLICATE_AUDIT_SQL),
    "lake_table_reconciliation": (L.lake_table_reconciliation_job, L.LAKE_TABLE_RECONCILIATION_SQL),
    "change_records_dedup": (C.change_records_dedup_job, C.DEDUP_SQL),
    "unwrap_change_events": (C.unwrap_change_events_job, C.UNWRAP_SQL),
    "change_topic_lag": (C.change_topic_lag_job, C.CAPTURE_LAG_SQL),
    "top_velocity_stations": (A.top_velocity_stations_job, A.TOP_VELOCITY_STATIONS_SQL),
    "empty_full_episodes": (A.empty_full_episodes_job, A.EMPTY_FULL_EPISODES_SQL),
    "city_daily_dashboard": (A.city_daily_dashboard_job, A.CITY_DAILY_DASHBOARD_SQL),
    "station_history": (A.station_history_job, A.STATION_HISTORY_SQL),
    "station_daily_rollup": (A.station_daily_rollup_job, A.STATION_DAILY_ROLLUP_SQL),
    "feed_freshness": (A.feed_freshness_job, A.FEED_FRESHNESS_SQL),
    "stale_stations": (A.stale_stations_job, A.STALE_STATIONS_SQL),
    "ebike_availability": (A.ebike_availability_job, A.EBIKE_AVAILABILITY_SQL),
    "station_id_collisions": (A.station_id_collisions_job, A.STATION_ID_COLLISIONS_SQL),
    "availability_alerts": (lambda s, d: A.availability_alerts(S.staged_lake(s, d)), A.AVAILABILITY_ALERTS_SQL),
    "hourly_city_windows": (lambda s, d: A.hourly_city_windows(S.staged_lake(s, d)), A.HOURLY_CITY_WINDOWS_SQL),
    "station_report_gaps": (A.station_report_gaps_job, A.STATION_REPORT_GAPS_SQL),
    "capture_station_changes": (K.capture_station_changes, K.CAPTURED_ROWS_SQL),
    "archive_change_topic": (K.archive_change_topic, K.ARCHIVED_ROWS_SQL),
    "replica": (lambda s, d: C.replicate(C.decode_change_records_job(s, d)), C.REPLICA_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_its_duckdb_statement(spark, name, scale):
    job, sql = PAIRS[name]
    d = dataset(scale)
    assert_same_rows(rows_of_spark(job(spark, d)), rows_of_duckdb(sql, d))


def test_time_weighted_availability_against_row_walk(spark):
    """Per station, walk the ordered rows in plain Python and split each state's
    interval at midnights."""
    import collections
    import datetime as dt

    d = dataset("odd")
    staged = S.staged_lake(spark, d)
    got = {(r.city, r.station_id, r.date): (r.covered_seconds, r.empty_seconds, r.full_seconds)
           for r in A.time_weighted_availability(staged).collect()}
    rows = sorted(staged.collect(), key=lambda r: (r.city, r.station_id, r.timestamp, r.ingestion_timestamp,
                                                   (r.free_bikes is not None, r.free_bikes or 0)))
    want = collections.defaultdict(lambda: [0.0, 0.0, 0.0])
    by_station = collections.defaultdict(list)
    for r in rows:
        by_station[(r.city, r.station_id)].append(r)
        want[(r.city, r.station_id, dt.datetime.combine(r.timestamp.date(), dt.time()))]
    for (city, sid), seq in by_station.items():
        for cur, nxt in zip(seq, seq[1:]):
            a, b = cur.timestamp, nxt.timestamp
            while a < b:
                midnight = dt.datetime.combine(a.date(), dt.time()) + dt.timedelta(days=1)
                end = min(b, midnight)
                secs = (end - a).total_seconds()
                cell = want[(city, sid, dt.datetime.combine(a.date(), dt.time()))]
                cell[0] += secs
                cell[1] += secs if cur.free_bikes == 0 else 0.0
                cell[2] += secs if cur.empty_slots == 0 else 0.0
                a = end
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(tuple(v), abs=1e-6), k
