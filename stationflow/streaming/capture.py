"""Capture streams: the station table and its change topic into the day-folder lake.

Both are checkpointed Structured Streaming queries writing Parquet with the
file sink, which commits each micro-batch to its ``_spark_metadata`` log:
a restart from the checkpoint neither loses nor repeats rows. Rows are filed
under ``year=/month=/day=`` folders of the record time (the row's
``ingestion_timestamp`` for the station table, the record timestamp for the
topic), and files roll at ``max_records`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationflow import schemas
from stationflow.functions.times import parse_instant, utc_date
from stationflow.plans.changes import UPSERT_OPS, decode_changes, typed_image
from stationflow.sources import streams

MAX_RECORDS_PER_FILE = 100
DAY_COLUMNS = ["year", "month", "day"]


def with_record_day(df: DataFrame, record_time: str) -> DataFrame:
    """Add ``year, month, day``: the UTC calendar date of ``record_time``."""
    d = utc_date(record_time)
    return df.withColumns({"year": F.year(d), "month": F.month(d), "day": F.dayofmonth(d)})


def _write_day_folders(df: DataFrame, lake_root: str, checkpoint: str, max_records: int,
                       available_now: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").partitionBy(*DAY_COLUMNS)
              .option("path", lake_root).option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", max_records).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def capture_table(stream: DataFrame, lake_root: str, checkpoint: str, max_records: int = MAX_RECORDS_PER_FILE,
                  available_now: bool = True) -> StreamingQuery:
    """Archive a stream of station-table rows by the UTC day of their ingestion time."""
    rows = with_record_day(stream.select(*schemas.STATION_COLUMNS), "ingestion_timestamp")
    return _write_day_folders(rows, lake_root, checkpoint, max_records, available_now)


ARCHIVE_COLUMNS = ["partition", "offset", *schemas.STATION_COLUMNS, *DAY_COLUMNS]


def archive_rows(records: DataFrame) -> DataFrame:
    """Lake rows from change records: new row images of r/c/u records with their
    partition and offset, filed by the UTC day of the record time. Deletes and
    tombstones give nothing."""
    decoded = decode_changes(records).where(~F.col("tombstone") & F.col("op").isin(*UPSERT_OPS))
    image = [F.col(c) for c in typed_image(decoded.select("after.*")).columns]
    typed = decoded.select("partition", "offset", "record_time", "after.*") \
        .withColumns({c: parse_instant(c) for c in ("timestamp", "ingestion_timestamp")})
    return with_record_day(typed.select("partition", "offset", "record_time", *image), "record_time") \
        .select(*ARCHIVE_COLUMNS)


def archive_topic(records: DataFrame, lake_root: str, checkpoint: str, max_records: int = MAX_RECORDS_PER_FILE,
                  available_now: bool = True) -> StreamingQuery:
    """Archive a change-record stream (Kafka-shaped columns) into day folders."""
    return _write_day_folders(archive_rows(records), lake_root, checkpoint, max_records, available_now)


def read_archive(spark: SparkSession, lake_root: str, columns: list[str]) -> DataFrame:
    """Read what a capture stream committed (the file sink's log lists only committed files)."""
    return spark.read.parquet(lake_root).select(*columns)


# --------------------------------------------------------------------------- jobs

def capture_station_changes(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stream the dataset's station table into a fresh day-folder lake and read it back."""
    from stationflow.session import fresh_work_dir

    work = fresh_work_dir(spark, "capture")
    stream = streams.table_stream(spark, dataset_dir, "station_rows")
    q = capture_table(stream, f"{work}/lake", f"{work}/checkpoint")
    q.awaitTermination()
    return read_archive(spark, f"{work}/lake", [*schemas.STATION_COLUMNS, *DAY_COLUMNS])


def archive_change_topic(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stream the dataset's change records into a fresh day-folder lake and read it back."""
    from stationflow.session import fresh_work_dir

    work = fresh_work_dir(spark, "archive")
    stream = streams.table_stream(spark, dataset_dir, "change_records")
    q = archive_topic(stream, f"{work}/lake", f"{work}/checkpoint")
    q.awaitTermination()
    return read_archive(spark, f"{work}/lake", ARCHIVE_COLUMNS)


# DuckDB statements of the two capture results.
CAPTURED_ROWS_SQL = """
SELECT station_id, name, latitude, longitude, free_bikes, empty_slots, slots,
       timezone('UTC', "timestamp") AS "timestamp", timezone('UTC', ingestion_timestamp) AS ingestion_timestamp,
       city, extra,
       CAST(year(timezone('UTC', ingestion_timestamp)) AS INTEGER) AS "year",
       CAST(month(timezone('UTC', ingestion_timestamp)) AS INTEGER) AS "month",
       CAST(day(timezone('UTC', ingestion_timestamp)) AS INTEGER) AS "day"
FROM station_rows
"""

ARCHIVED_ROWS_SQL = """
WITH d AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS record_time,
         json_extract(decode("value"), '$.payload') AS p
  FROM change_records WHERE "value" IS NOT NULL)
SELECT "partition", "offset",
       json_extract_string(p, '$.after.station_id') AS station_id, json_extract_string(p, '$.after.name') AS name,
       CAST(json_extract_string(p, '$.after.latitude') AS DOUBLE) AS latitude,
       CAST(json_extract_string(p, '$.after.longitude') AS DOUBLE) AS longitude,
       CAST(json_extract_string(p, '$.after.free_bikes') AS INTEGER) AS free_bikes,
       CAST(json_extract_string(p, '$.after.empty_slots') AS INTEGER) AS empty_slots,
       CAST(json_extract_string(p, '$.after.slots') AS INTEGER) AS slots,
       CAST(replace(json_extract_string(p, '$.after.timestamp'), 'Z', '') AS TIMESTAMP) AS "timestamp",
       CAST(replace(json_extract_string(p, '$.after.ingestion_timestamp'), 'Z', '') AS TIMESTAMP)
         AS ingestion_timestamp,
       json_extract_string(p, '$.after.city') AS city, json_extract_string(p, '$.after.extra') AS extra,
       CAST(year(record_time) AS INTEGER) AS "year", CAST(month(record_time) AS INTEGER) AS "month",
       CAST(day(record_time) AS INTEGER) AS "day"
FROM d WHERE json_extract_string(p, '$.op') IN ('r', 'c', 'u')
"""
