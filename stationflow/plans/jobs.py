"""Whole jobs: refresh the marts, publish them, and one full ingest-to-mart cycle.

Marts are views of one database's served release. A refresh stages the lake
incrementally into the database's staging table, recomputes every mart in
full over the whole staging table, and then switches all of them at once.
The two marts other marts read (station_health_latest, station_velocity) are
stored first and read back, so the second-level marts reuse them.
"""

from __future__ import annotations

import datetime as _dt
import functools
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow import schemas
from stationflow.functions.times import utc_date
from stationflow.plans import marts as M
from stationflow.plans.staging import new_since_mark, stage
from stationflow.session import in_parallel
from stationflow.sources import releases, tables

STAGING_TABLE = "stg_stations"
FIRST_LEVEL = ["station_health_latest", "station_velocity"]


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def stage_into_table(spark: SparkSession, raw: DataFrame, database: str) -> DataFrame:
    """Incrementally load staged lake rows into ``<database>.stg_stations``.

    First run (table missing or empty): everything. Later runs: rows strictly
    newer than the table's latest ``timestamp``. Rows are tagged with the
    load that wrote them and partitioned by UTC event date. Returns the rows
    of this load as stored.
    """
    from stationflow.plans.staging import staging_mark

    name = f"`{database}`.`{STAGING_TABLE}`"
    mark = None
    if table_exists(spark, f"{database}.{STAGING_TABLE}"):
        location = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").first()[1]
        mark = staging_mark(spark, location)
    load_id = uuid.uuid4().hex
    batch = new_since_mark(stage(raw), mark)
    (batch.withColumn("load_id", F.lit(load_id)).withColumn("event_date", utc_date("timestamp"))
     .hint("rebalance", "event_date")
     .write.mode("append").format("parquet").partitionBy("event_date").saveAsTable(name))
    return spark.table(name).where(F.col("load_id") == load_id).select(*schemas.STAGED_COLUMNS)


def release_marts(spark: SparkSession, staged: DataFrame, database: str,
                  as_of: _dt.date | str | None = None, workers: int = 4) -> str:
    """Recompute every mart of ``database`` in full, then serve all of them at once; returns the release.

    station_health_latest and station_velocity are stored first; the marts
    built on them read the stored tables. Marts that do not depend on each
    other are stored by ``workers`` concurrent Spark jobs. If one fails, the
    database goes on showing the marts it had.
    """
    release = releases.new_release()

    def store(name: str, df: DataFrame) -> None:
        releases.store(spark, database, release, name, df)

    in_parallel([lambda: store("station_health_latest", M.station_health_latest(staged)),
                 lambda: store("station_velocity", M.station_velocity(staged))], workers)
    latest, velocity = (releases.stored(spark, database, release, name) for name in FIRST_LEVEL)
    built = M.build_marts(staged, as_of, latest=latest, velocity=velocity)
    in_parallel([(lambda n=name: store(n, built[n])) for name in M.MART_NAMES if name not in FIRST_LEVEL], workers)
    releases.complete(spark, database, release, M.MART_NAMES)
    releases.serve(spark, database, release)
    return release


def mart_changes(spark: SparkSession, database: str, before: str, after: str) -> DataFrame:
    """One row per mart: its rows in two releases, and how many were added, removed or changed between them."""
    parts = [releases.changes(*(releases.stored(spark, database, r, name) for r in (before, after)), M.MART_KEYS[name])
             .select(F.lit(name).alias("mart"), "*") for name in M.MART_NAMES]
    return functools.reduce(DataFrame.unionByName, parts)


def row_counts(spark: SparkSession, database: str, names: list[str], label: str = "mart") -> DataFrame:
    """One row per table: its name and row count, computed in one Spark job."""
    parts = [spark.table(f"`{database}`.`{n}`").agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias(label), "rows") for n in names]
    return functools.reduce(DataFrame.unionByName, parts)


def refresh(spark: SparkSession, raw_lake: DataFrame, database: str, as_of: _dt.date | str | None = None,
            location: str | None = None) -> DataFrame:
    """Stage the lake incrementally, rebuild all ten marts and report their row counts."""
    create_database(spark, database, location)
    stage_into_table(spark, raw_lake, database)
    staged = spark.table(f"`{database}`.`{STAGING_TABLE}`").select(*schemas.STAGED_COLUMNS)
    release_marts(spark, staged, database, as_of)
    return row_counts(spark, database, M.MART_NAMES)


def publish(spark: SparkSession, source_db: str, target_db: str, location: str | None = None,
            skip: tuple[str, ...] = (STAGING_TABLE,), workers: int = 4) -> DataFrame:
    """Copy every table and view of ``source_db`` except staging to ``target_db``.

    The target database is created if missing. A same-named table or view
    there is replaced once all copies are complete; other tables stay.
    """
    create_database(spark, target_db, location)
    names = sorted(t.name for t in spark.catalog.listTables(source_db) if t.name not in (*skip, releases.SERVED))
    release = releases.new_release()
    in_parallel([(lambda n=n: releases.store(spark, target_db, release, n, spark.table(f"`{source_db}`.`{n}`")))
                 for n in names], workers)
    releases.complete(spark, target_db, release, names)
    releases.serve(spark, target_db, release)
    return row_counts(spark, target_db, names, label="table_name")


def _run_database(spark: SparkSession, name: str) -> tuple[str, str]:
    from stationflow.session import fresh_work_dir

    location = fresh_work_dir(spark, name)
    return f"{name}_{os.path.basename(location).rsplit('-', 1)[-1][:12]}", location


def refresh_marts_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Refresh all marts from the dataset's lake into a database of this run."""
    db, location = _run_database(spark, "analytics")
    return refresh(spark, tables.read_lake_table(spark, dataset_dir), db, M.AS_OF, location)


def publish_marts_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Refresh the marts into an analytics database, then publish them to a serving one."""
    db, location = _run_database(spark, "analytics")
    refresh(spark, tables.read_lake_table(spark, dataset_dir), db, M.AS_OF, location)
    serving, serving_location = _run_database(spark, "serving")
    return publish(spark, db, serving, serving_location)


def release_marts_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Release the marts of the lake as it was before its last day, then those of the whole lake, and compare them."""
    db, location = _run_database(spark, "analytics")
    create_database(spark, db, location)
    lake = tables.read_lake_table(spark, dataset_dir)
    earlier = lake.where(F.col("lake_folder") < f"{M.AS_OF:%Y/%m/%d}")
    before, after = (release_marts(spark, stage(rows), db, M.AS_OF) for rows in (earlier, lake))
    return mart_changes(spark, db, before, after)


def end_to_end(spark: SparkSession, fetches: DataFrame, work: str, as_of: _dt.date | str | None = None,
               station_table_seed: DataFrame | None = None) -> DataFrame:
    """One full cycle under ``work``: ingest landed fetches into the station table
    (with failure log, quarantine and run summary), capture the table to a
    day-folder lake, stage the lake into an analytics database, rebuild and
    store the ten marts, publish them, and return station_health_latest."""
    from stationflow.plans import ingest as I
    from stationflow.sources import lake as lake_io
    from stationflow.streaming import capture

    paths = I.IngestPaths.under(f"{work}/ingest")
    if station_table_seed is not None:
        I.append_stations(station_table_seed, paths.station_table)
    I.ingest(spark, fetches, paths)

    stream = spark.readStream.schema(schemas.STORED_STATIONS).parquet(paths.station_table)
    capture.capture_table(stream, f"{work}/lake", f"{work}/capture-checkpoint").awaitTermination()
    archived = lake_io.read_archive(spark, f"{work}/lake")

    db = f"analytics_{os.path.basename(work).rsplit('-', 1)[-1][:12]}"
    refresh(spark, archived, db, as_of, f"{work}/analytics.db")
    publish(spark, db, f"serving_{db[len('analytics_'):]}", f"{work}/serving.db")
    return spark.table(f"`{db}`.`station_health_latest`")


def end_to_end_refresh_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The full cycle over the dataset's landed fetches and a copy of its station table."""
    from stationflow.session import fresh_work_dir

    work = fresh_work_dir(spark, "cycle")
    return end_to_end(spark, tables.read_feed_fetches(spark, dataset_dir), work, M.AS_OF,
                      station_table_seed=tables.read_station_table(spark, dataset_dir))


def _row_counts_sql(label: str) -> str:
    parts = [f"SELECT '{n}' AS {label}, count(*) AS rows FROM ({getattr(M, n.upper() + '_SQL')})"
             for n in M.MART_NAMES]
    return "\nUNION ALL\n".join(parts)


# DuckDB: one row per mart with the row count of its DuckDB statement.
MART_ROW_COUNTS_SQL = _row_counts_sql("mart")
PUBLISHED_ROW_COUNTS_SQL = _row_counts_sql("table_name")
