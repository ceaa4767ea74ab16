"""Whole jobs: incremental staging, refresh, publish, compaction and the full cycle."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

import pyarrow.parquet as pq

from helpers import dataset, rows_of_spark
from stationflow import schemas
from stationflow.plans import ingest as I
from stationflow.plans import jobs as J
from stationflow.plans import lake_audit as L
from stationflow.plans import marts as M
from stationflow.plans import staging as S
from stationflow.sources import tables, versioned


def _staged(spark, times):
    rows = [(f"s{i}", "n", 1.0, 2.0, 1, 2, 3, t, t, "X") for i, t in enumerate(times)]
    return spark.createDataFrame(rows, schemas.STAGED)


def _utc(h, m=0):
    return dt.datetime(2024, 1, 5, h, m, tzinfo=dt.timezone.utc)


def test_incremental_staging_mark(spark):
    work = tempfile.mkdtemp(prefix="stg-")
    table = os.path.join(work, "stg")
    S.append_staging(_staged(spark, [_utc(10)]), table, "seed")
    added = S.load_incremental(spark, _staged(spark, [_utc(9), _utc(10), _utc(10, 1)]), table)
    assert [r.timestamp for r in added.collect()] == [dt.datetime(2024, 1, 5, 10, 1)]
    again = S.load_incremental(spark, _staged(spark, [_utc(9), _utc(10), _utc(10, 1)]), table)
    assert again.count() == 0


def test_empty_staging_table_loads_everything(spark):
    work = tempfile.mkdtemp(prefix="stg-")
    table = os.path.join(work, "stg")
    S.append_staging(_staged(spark, []), table, "seed")
    assert S.load_incremental(spark, _staged(spark, [_utc(9), _utc(10)]), table).count() == 2


def test_missing_staging_table_is_a_first_run(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="stg-"), "absent")
    assert S.load_incremental(spark, _staged(spark, [_utc(9)]), table).count() == 1


def test_refresh_twice_gives_the_same_tables(spark):
    d = dataset("sf0.001")
    db = f"analytics_{uuid.uuid4().hex[:8]}"
    loc = tempfile.mkdtemp(prefix="db-")
    lake = tables.read_lake_table(spark, d)
    first = sorted(tuple(r) for r in J.refresh(spark, lake, db, M.AS_OF, loc).collect())
    snapshot = {n: rows_of_spark(spark.table(f"{db}.{n}")) for n in M.MART_NAMES}
    second = sorted(tuple(r) for r in J.refresh(spark, lake, db, M.AS_OF, loc).collect())
    assert first == second
    for n in M.MART_NAMES:
        assert rows_of_spark(spark.table(f"{db}.{n}")) == snapshot[n]
    staged = S.staged_lake(spark, d)
    counts = dict(first)
    assert counts["station_health_latest"] == M.station_health_latest(staged).count()
    assert counts["station_velocity"] == M.station_velocity(staged).count()


def test_publish_skips_staging_and_replaces_views(spark):
    d = dataset("sf0.001")
    src = f"analytics_{uuid.uuid4().hex[:8]}"
    dst = f"serving_{uuid.uuid4().hex[:8]}"
    J.refresh(spark, tables.read_lake_table(spark, d), src, M.AS_OF, tempfile.mkdtemp(prefix="db-"))
    J.create_database(spark, dst, tempfile.mkdtemp(prefix="db-"))
    spark.sql(f"CREATE VIEW {dst}.daily_city_metrics AS SELECT 1 AS x")
    spark.range(3).write.format("parquet").saveAsTable(f"{dst}.keep_me")
    out = {r.table_name: r.rows for r in J.publish(spark, src, dst).collect()}
    assert set(out) == set(M.MART_NAMES)
    names = {t.name for t in spark.catalog.listTables(dst)}
    assert "stg_stations" not in names and "keep_me" in names
    assert spark.table(f"{dst}.daily_city_metrics").count() == out["daily_city_metrics"]
    again = {r.table_name: r.rows for r in J.publish(spark, src, dst).collect()}
    assert again == out


def test_compaction_swaps_whole_versions(spark):
    d = dataset("sf0.001")
    root = tempfile.mkdtemp(prefix="lake-")
    lake = tables.read_lake_table(spark, d)
    small = L.write_lake_version(spark, lake, root, max_records_per_file=100)
    before = rows_of_spark(L.read_lake_version(spark, root))
    big = L.compact_lake(spark, root)
    assert versioned.current_version(spark, root) == big != small
    after = rows_of_spark(L.read_lake_version(spark, root))
    assert after == before == rows_of_spark(lake)

    def files(path):
        return [os.path.join(a, f) for a, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]

    assert len(files(big)) < len(files(small))
    assert len(files(big)) <= len({r.lake_folder for r in lake.select("lake_folder").distinct().collect()})
    assert sum(pq.read_metadata(f).num_rows for f in files(small)) == lake.count()


def test_end_to_end_cycle(spark):
    d = dataset("sf0.001")
    work = tempfile.mkdtemp(prefix="cycle-")
    seed = tables.read_station_table(spark, d)
    health = J.end_to_end(spark, tables.read_feed_fetches(spark, d), work, station_table_seed=seed)
    grown = spark.read.schema(schemas.STATION_TABLE).parquet(I.IngestPaths.under(f"{work}/ingest").station_table)
    assert grown.count() >= seed.count()
    want = M.station_health_latest(grown.select(*schemas.STAGED_COLUMNS))
    assert rows_of_spark(health) == rows_of_spark(want)


def test_day_folders_in_both_layouts(spark):
    """Plain YYYY/MM/DD folders and year=/month=/day= folders read the same way;
    folder names never become columns."""
    from stationflow.sources import lake

    root = tempfile.mkdtemp(prefix="days-")
    cols = schemas.SNAPSHOT_TEXT.fieldNames()
    part = tables.read_lake_table(spark, dataset("sf0.001")).select(*cols).limit(50).coalesce(1)
    part.write.parquet(os.path.join(root, "2024", "03", "05"))
    part.write.parquet(os.path.join(root, "year=2024", "month=3", "day=6"))
    df = lake.read_day_folders(spark, root)
    assert df.columns == cols + ["lake_folder"]
    folders = sorted(r.lake_folder for r in df.select("lake_folder").distinct().collect())
    assert folders == ["2024/03/05", "2024/03/06"] and df.count() == 100
    staged = S.stage_day_folders(spark, root, os.path.join(root + "-stg", "stg"))
    assert staged.count() == 100


def test_staging_opens_only_new_lake_files(spark, monkeypatch):
    from stationflow.sources import lake

    root = tempfile.mkdtemp(prefix="days-")
    rows = tables.read_lake_table(spark, dataset("sf0.001")).select(*schemas.SNAPSHOT_TEXT.fieldNames())
    opened = []
    read = lake.read_day_folders
    monkeypatch.setattr(S, "read_day_folders", lambda spark, *roots: opened.append(roots) or read(spark, *roots))
    early, late = (rows.where(f"timestamp {sign} '2024-03-15'") for sign in ("<", ">="))
    early.write.parquet(os.path.join(root, "2024", "03", "14"))
    assert S.stage_day_folders(spark, root, f"{root}-stg/stg").count() == early.count()
    late.write.parquet(os.path.join(root, "2024", "03", "28"))
    assert S.stage_day_folders(spark, root, f"{root}-stg/stg").count() == late.count()
    assert S.stage_day_folders(spark, root, f"{root}-stg/stg").count() == 0
    files = [paths for paths in opened if paths != (root,)]
    assert len(files) == 2 and all("/03/28/" in path for path in files[1])


def test_compacted_files_keep_to_the_target(spark):
    root = tempfile.mkdtemp(prefix="lake-")
    lake = tables.read_lake_table(spark, dataset("sf0.001"))
    L.write_lake_version(spark, lake.repartition(3), root, gather=False)
    path = L.compact_lake(spark, root, target_rows_per_file=40)
    sizes = [pq.read_metadata(os.path.join(a, f)).num_rows for a, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]
    assert max(sizes) == 40 and sum(sizes) == lake.count()
