"""Staging: lake rows to typed snapshots, in full or incrementally.

``stage`` keeps the ten analytical columns, drops ``extra`` and the folder,
and turns both ISO-8601 times into instants. ``new_since_mark`` is the
incremental load: rows strictly newer than the staging table's latest
``timestamp``, or everything on a first run.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from stationflow import schemas
from stationflow.functions.times import parse_instant, utc_date
from stationflow.operators.partitions import read_or_empty
from stationflow.sources import tables
from stationflow.sources.lake import read_day_folders

STAGE_SQL = """
SELECT station_id, name, latitude, longitude, free_bikes, empty_slots, slots,
       CAST(replace("timestamp", 'Z', '') AS TIMESTAMP) AS "timestamp",
       CAST(replace(ingestion_timestamp, 'Z', '') AS TIMESTAMP) AS ingestion_timestamp,
       city
FROM lake_snapshots
"""

# DuckDB: the incremental batch over the station table as the existing target.
STAGE_INCREMENTAL_SQL = """
WITH staged AS (""" + STAGE_SQL + """),
mark AS (SELECT max(timezone('UTC', "timestamp")) AS m FROM station_rows)
SELECT s.* FROM staged s, mark
WHERE mark.m IS NULL OR s."timestamp" > mark.m
"""


#: Lake files that incremental staging has read.
LOADED_FILES = "path string"


def stage(raw: DataFrame) -> DataFrame:
    """Ten staged columns with typed times; text is left untouched."""
    return raw.select(
        "station_id", "name", "latitude", "longitude", "free_bikes", "empty_slots", "slots",
        parse_instant("timestamp").alias("timestamp"),
        parse_instant("ingestion_timestamp").alias("ingestion_timestamp"),
        "city",
    )


def staged_lake(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Staged rows of a dataset folder's lake table, copies included."""
    return stage(tables.read_lake_table(spark, dataset_dir))


def stage_lake_rows(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Every lake row of the dataset, staged."""
    return staged_lake(spark, dataset_dir)


def high_water_mark(target: DataFrame | None):
    """The greatest ``timestamp`` of a staged DataFrame, or None when it is empty."""
    if target is None:
        return None
    return target.agg(F.max("timestamp").alias("m")).first()["m"]


def dated_partitions(spark: SparkSession, table_dir: str, column: str = "event_date") -> list[str]:
    """The values of ``column=value`` folders under ``table_dir``, newest first (file listing only).

    The folder of rows without a date is not among them.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    names = [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]
    values = (n.split("=", 1)[1] for n in names if n.startswith(f"{column}="))
    return sorted((v for v in values if v != "__HIVE_DEFAULT_PARTITION__"), reverse=True)


def staging_mark(spark: SparkSession, table_dir: str):
    """The staging table's latest ``timestamp``, read from its newest event-date
    folder that has rows: a row's event date is the UTC date of its timestamp,
    so the greatest one lies there. None when the table is missing or empty."""
    for day in dated_partitions(spark, table_dir):
        mark = high_water_mark(spark.read.schema(schemas.STAGED).parquet(f"{table_dir.rstrip('/')}/event_date={day}"))
        if mark is not None:
            return mark
    return None


def new_since_mark(staged: DataFrame, mark) -> DataFrame:
    """Staged rows strictly newer than ``mark``; all rows when there is no mark.

    Rows at or before the mark are skipped even if they were never loaded, and
    copies within the batch stay.
    """
    if mark is None:
        return staged
    return staged.where(F.col("timestamp") > F.lit(mark).cast("timestamp"))


def append_staging(batch: DataFrame, staging_dir: str, load_id: str) -> None:
    """Append rows to the staging table, partitioned by their UTC event date.

    Each load tags its rows with ``load_id`` so the rows of one load can be
    read back exactly.
    """
    (batch.withColumn("load_id", F.lit(load_id))
     .withColumn("event_date", utc_date("timestamp"))
     .hint("rebalance", "event_date")
     .write.mode("append").partitionBy("event_date").parquet(staging_dir))


def read_staging(spark: SparkSession, staging_dir: str) -> DataFrame | None:
    """The staging table, or None when it does not exist yet."""
    try:
        return spark.read.schema(schemas.STAGING_TABLE).parquet(staging_dir)
    except AnalysisException:
        return None


def load_incremental(spark: SparkSession, staged: DataFrame, staging_dir: str) -> DataFrame:
    """Append the rows newer than the staging table's mark and return them.

    The mark is recomputed from the table itself on every run, so it advances
    only once a write has committed; a failed run leaves it where it was. An
    existing but empty table counts as a first run.
    """
    mark = staging_mark(spark, staging_dir)
    batch = new_since_mark(staged, mark)
    load_id = uuid.uuid4().hex
    append_staging(batch, staging_dir, load_id)
    written = spark.read.schema(schemas.STAGING_TABLE).parquet(staging_dir)
    return written.where(F.col("load_id") == load_id).select(*schemas.STAGED_COLUMNS)


def stage_day_folders(spark: SparkSession, lake_root: str, staging_dir: str) -> DataFrame:
    """Incrementally stage a day-folder lake into the staging table at ``staging_dir``; returns the rows this run added.

    Files that an earlier run has read are not opened again. That loses
    nothing: all of their rows newer than the mark were loaded then. What was
    read is recorded after the load, so a run that fails is made up for.
    """
    record = f"{staging_dir.rstrip('/')}_files"
    read = {r[0] for r in read_or_empty(spark, record, LOADED_FILES).select("path").collect()} if dated_partitions(spark, staging_dir) else set()
    new = sorted(set(read_day_folders(spark, lake_root).inputFiles()) - read)
    rows = stage(read_day_folders(spark, *new)) if new else spark.createDataFrame([], schemas.STAGED)
    added = load_incremental(spark, rows, staging_dir)
    if new:
        spark.createDataFrame([(path,) for path in new], LOADED_FILES).coalesce(1).write.mode("append").parquet(record)
    return added


def seed_staging(spark: SparkSession, rows: DataFrame, staging_dir: str) -> None:
    """Start a staging table from already staged rows (for example the station table)."""
    append_staging(rows.select(*schemas.STAGED_COLUMNS), staging_dir, "seed")
