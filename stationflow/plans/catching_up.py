"""Catching up after an outage: missed runs are worked off in order, and an interrupted run is finished first.

The fetches of all missed runs are checked together. Before any of their rows
reach a table, they are landed by run, and a journal gets an entry for each
run with the mark that staging will have by then. Then run after run is
brought into the tables. A run that was interrupted is finished from the
journal: each table takes the rows that it lacks. What a run stored is noted
last, so a run with a note is never worked on again.
"""

from __future__ import annotations

import datetime as _dt
import functools
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow import schemas
from stationflow.functions.times import epoch_micros
from stationflow.operators.partitions import read_or_empty
from stationflow.plans import ingest as I
from stationflow.plans import staging as S
from stationflow.session import fresh_work_dir, in_parallel
from stationflow.sources import tables
from stationflow.sources.lake import DAY_PARTITION_COLUMNS, write_day_folders

_COUNTS = ["ok_fetches", "failed_fetches", "appended", "staged", "late"]
REPORT = T.StructType([T.StructField("run_at", T.TimestampType()), *(T.StructField(c, T.LongType()) for c in _COUNTS)])
JOURNAL = T.StructType([*REPORT.fields, T.StructField("run", T.LongType()), T.StructField("rows", T.StringType()), T.StructField("mark", T.TimestampType())])
LANDED = T.StructType([*schemas.STATION_TABLE.fields, T.StructField("run", T.LongType())])
LAKE = T.StructType(schemas.STATION_TABLE.fields + [T.StructField(c, T.IntegerType()) for c in DAY_PARTITION_COLUMNS])


class Deployment:
    """Where the station table, the lake, the staging table and the notes on runs lie."""

    def __init__(self, root: str):
        self.ingest = I.IngestPaths.under(root)
        self.lake, self.staging, self.journal, self.report = (os.path.join(root, n) for n in ("lake", "staging", "journal", "report"))


def _lacking(rows: DataFrame, stored: DataFrame) -> DataFrame:
    return rows.join(stored.select(*I.KEY), I.KEY, "left_anti")


def _note(notes: DataFrame, path: str) -> None:
    notes.coalesce(1).write.mode("append").parquet(path)


def _open_entries(spark: SparkSession, to: Deployment) -> list[T.Row]:
    """Journal entries of the runs that aren't done, in order; one for each run of an outage."""
    done = read_or_empty(spark, to.report, REPORT).select("run_at")
    return read_or_empty(spark, to.journal, JOURNAL).join(done, "run_at", "left_anti").orderBy("run").collect()


def _plan(spark: SparkSession, fetches: DataFrame, to: Deployment) -> None:
    """Land the new rows of all runs in ``fetches`` apart from all tables and put the runs in the journal."""
    path = I.land_new_snapshots(spark, fetches, to.ingest, by_run=True)
    rows = read_or_empty(spark, path, LANDED)
    newest = rows.groupBy("run").agg(F.max("timestamp").alias("newest"))
    # One row for each run, so a single window can order them.
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    mark = F.greatest(F.lit(S.staging_mark(spark, to.staging)).cast("timestamp"), F.max("newest").over(earlier))
    runs = fetches.select("run_at", epoch_micros("run_at").alias("run")).distinct().join(newest, "run", "left").select("run_at", "run", mark.alias("mark"))
    is_newer = F.col("mark").isNull() | (F.col("timestamp") > F.col("mark"))
    stored = rows.join(F.broadcast(runs), "run").groupBy("run").agg(F.count("*").alias("appended"), F.count_if(is_newer).alias("staged"))
    checked = read_or_empty(spark, to.ingest.summary, I.FETCH_SUMMARY).groupBy("run_at").agg(
        *(F.count_distinct(F.when(F.col(c) > 0, F.col("fetch_id"))).alias(n) for c, n in (("networks_ok", "ok_fetches"), ("networks_failed", "failed_fetches"))))
    entries = runs.join(stored, "run", "left").join(checked, "run_at", "left").fillna(0, _COUNTS[:4])
    _note(entries.withColumns({"late": F.col("appended") - F.col("staged"), "rows": F.lit(path)}).select(*JOURNAL.names), to.journal)


def _store(spark: SparkSession, entry: T.Row, to: Deployment, interrupted: bool) -> None:
    """Bring the rows of a journal entry into all tables, then note the run as done.

    After an interruption, tables may hold them already and take only what they lack.
    """
    rows = read_or_empty(spark, f"{entry.rows}/run={entry.run}", schemas.STATION_TABLE)
    newer = S.new_since_mark(rows.select(*schemas.STAGED_COLUMNS), entry.mark)

    def to_station_table() -> None:
        new = _lacking(rows, I.on_dates_of(I.read_stations(spark, to.ingest.station_table), rows)) if interrupted else rows
        I.append_stations(new, to.ingest.station_table)

    def to_lake() -> None:
        # All rows of a run are filed under its own day.
        day = _dt.datetime.fromtimestamp(entry.run // 1_000_000, _dt.timezone.utc)
        filed = {c: F.lit(getattr(day, c)) for c in DAY_PARTITION_COLUMNS}
        new = rows
        if interrupted:
            new = _lacking(rows, functools.reduce(lambda lake, c: lake.where(F.col(c) == filed[c]), filed, read_or_empty(spark, to.lake, LAKE)))
        write_day_folders(new.withColumns(filed), to.lake)

    def to_staging() -> None:
        load, new = f"run-{entry.run}", newer
        if interrupted:
            new = _lacking(newer, I.on_dates_of(read_or_empty(spark, to.staging, schemas.STAGING_TABLE), newer).where(F.col("load_id") == load))
        S.append_staging(new, to.staging, load)

    in_parallel([to_station_table, to_lake, to_staging], workers=3)
    _note(spark.createDataFrame([tuple(entry[c] for c in REPORT.names)], REPORT), to.report)


def catch_up(spark: SparkSession, fetches: DataFrame, to: Deployment) -> DataFrame:
    """Work off the runs in ``fetches`` that aren't done, by ascending run_at; returns the report on all runs.

    The fetches of all runs are ingested first. Then each run is completed
    before the next: its new rows join the station table, are archived in the
    lake, and those newer than all that staging held before are staged. The
    report has, for each run, its valid and rejected fetches (copies count
    once) and the rows appended, staged, and too late for staging. Start it
    again after an interruption at any point; a start with nothing left to do
    stores nothing.
    """
    for place, entry in enumerate(_open_entries(spark, to)):
        _store(spark, entry, to, interrupted=place == 0)
    missed = fetches.join(F.broadcast(read_or_empty(spark, to.report, REPORT).select("run_at")), "run_at", "left_anti")
    if not missed.isEmpty():
        _plan(spark, missed, to)
        for entry in _open_entries(spark, to):
            _store(spark, entry, to, interrupted=False)
    return read_or_empty(spark, to.report, REPORT)


def catch_up_runs(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Work off all landed runs over a copy of the dataset's station table, which also fills staging."""
    to = Deployment(fresh_work_dir(spark, "catching-up"))
    stations = tables.read_station_table(spark, dataset_dir)
    I.append_stations(stations, to.ingest.station_table)
    S.seed_staging(spark, stations, to.staging)
    return catch_up(spark, tables.read_feed_fetches(spark, dataset_dir), to)
