"""The change topic of the station table: decoding, unwrapping, audits, replica.

Change records arrive as a Kafka source returns them: binary ``key`` and
``value`` holding JSON ``{schema, payload}`` messages. The payload schema is
fixed, so messages are decoded with ``from_json`` against an explicit schema
(JVM-side, no inference). Every function here works on a batch DataFrame and,
unless it aggregates over the whole topic, on a streaming one too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow import schemas
from stationflow.functions.times import parse_instant, seconds_between, utc_date
from stationflow.operators.latest import last_per_key
from stationflow.sources import tables

ROW_IMAGE = schemas.SNAPSHOT_TEXT
ROW_FIELDS = [f.name for f in ROW_IMAGE.fields]

ENVELOPE = T.StructType([T.StructField("payload", T.StructType([
    T.StructField("before", ROW_IMAGE),
    T.StructField("after", ROW_IMAGE),
    T.StructField("source", T.StructType([T.StructField("ts_ms", T.LongType())])),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
]))])

KEY_ENVELOPE = T.StructType([T.StructField("payload", T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("timestamp", T.StringType()),
]))])

DECODED_COLUMNS = ["partition", "offset", "record_time", "tombstone", "op", "ts_ms", "source_ts_ms",
                   "before", "after", "key_city", "key_station_id", "key_timestamp"]

# Operations that carry a new row image: snapshot read, insert, update.
UPSERT_OPS = ["r", "c", "u"]


def decode_changes(records: DataFrame) -> DataFrame:
    """Typed envelope columns of each change record, keeping its record time."""
    value = F.from_json(F.col("value").cast("string"), ENVELOPE)["payload"]
    key = F.from_json(F.col("key").cast("string"), KEY_ENVELOPE)["payload"]
    tomb = F.col("value").isNull()
    return records.select(
        "partition", "offset", F.col("timestamp").alias("record_time"), tomb.alias("tombstone"),
        value["op"].alias("op"), value["ts_ms"].alias("ts_ms"), value["source"]["ts_ms"].alias("source_ts_ms"),
        value["before"].alias("before"), value["after"].alias("after"),
        key["city"].alias("key_city"), key["station_id"].alias("key_station_id"),
        key["timestamp"].alias("key_timestamp"),
    )


UNWRAPPED_COLUMNS = ["partition", "offset", "record_time", "tombstone", *ROW_FIELDS]


def unwrap_changes(decoded: DataFrame) -> DataFrame:
    """The new row image of each insert or update; deletes dropped, tombstones flagged.

    A tombstone keeps the key's city, station_id and timestamp; its other
    fields are NULL.
    """
    kept = decoded.where(F.col("tombstone") | F.col("op").isin(*UPSERT_OPS))
    tomb = F.col("tombstone")
    from_key = {"city": "key_city", "station_id": "key_station_id", "timestamp": "key_timestamp"}
    cols = [
        (F.when(tomb, F.col(from_key[c])).otherwise(F.col("after")[c]) if c in from_key
         else F.when(~tomb, F.col("after")[c])).alias(c)
        for c in ROW_FIELDS
    ]
    return kept.select("partition", "offset", "record_time", "tombstone", *cols)


def redelivered_records(records: DataFrame) -> DataFrame:
    """Groups of records with equal topic, key bytes and value bytes.

    One row per group: its first record by (partition, offset) and the number
    of records in it. Grouping on raw bytes combines on the map side, so a
    burst of redeliveries costs one partial count per task.
    """
    first = F.min(F.struct("partition", "offset"))
    return (records.groupBy("topic", "key", "value")
            .agg(first.alias("first"), F.count(F.lit(1)).alias("copies"))
            .select("topic", F.col("first.partition").alias("partition"), F.col("first.offset").alias("offset"),
                    "copies"))


def capture_lag(decoded: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Daily delay between a row's ingestion and its insert reaching the topic.

    The lower median is ``percentile_disc(0.5)``: the value at position
    ceil(n/2) in ascending order. It keeps one count per distinct lag value
    of a day, merged across tasks.
    """
    inserts = decoded.where(F.col("op") == "c").withColumn(
        "lag", seconds_between(F.col("record_time"), parse_instant(F.col("after")["ingestion_timestamp"])))
    return (inserts.groupBy(utc_date("record_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("inserts"), F.max("lag").alias("max_lag_seconds"),
                 F.count_if(F.col("lag") > late_seconds).alias("late_inserts"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").alias("median_lag_seconds")))


def typed_image(rows: DataFrame) -> DataFrame:
    """Row images with both times parsed to instants and extra kept as text."""
    return rows.select(*[parse_instant(c).alias(c) if c in ("timestamp", "ingestion_timestamp") else F.col(c)
                         for c in ROW_FIELDS])


def last_change_per_key(decoded: DataFrame) -> DataFrame:
    """The last record of each replica key by (partition, offset), with a ``deleted`` flag.

    Picked by an aggregation, so redeliveries and hot keys combine on the map
    side.
    """
    keyed = decoded.select(
        "key_city", "key_station_id", "key_timestamp", "partition", "offset",
        (F.col("tombstone") | ~F.coalesce(F.col("op").isin(*UPSERT_OPS), F.lit(False))).alias("deleted"),
        "after",
    )
    return last_per_key(keyed, ["key_city", "key_station_id", "key_timestamp"], ["partition", "offset"],
                        ["partition", "offset", "deleted", "after"])


def replica_rows(last: DataFrame) -> DataFrame:
    """Live replica rows from last-change-per-key rows: deletes removed, times typed."""
    live = last.where(~F.col("deleted")).select("after.*")
    return typed_image(live).select(*schemas.STATION_COLUMNS)


def replicate(decoded: DataFrame) -> DataFrame:
    """The station table as the change topic describes it: upserts by key, deletes removed."""
    return replica_rows(last_change_per_key(decoded))


# --------------------------------------------------------------------------- jobs

def _records(spark, dataset_dir):
    return tables.read_change_records(spark, dataset_dir)


def decode_change_records_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return decode_changes(_records(spark, dataset_dir))


def unwrap_change_events_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return unwrap_changes(decode_changes(_records(spark, dataset_dir)))


def change_records_dedup_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return redelivered_records(_records(spark, dataset_dir))


def change_topic_lag_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return capture_lag(decode_changes(_records(spark, dataset_dir)))


DEDUP_SQL = """
SELECT topic, min_by("partition", ("partition", "offset")) AS "partition",
       min_by("offset", ("partition", "offset")) AS "offset", count(*) AS copies
FROM change_records GROUP BY topic, "key", "value"
"""


# DuckDB statements of the change-topic queries over the raw records.
_VALUE = "json_extract(decode(\"value\"), '$.payload')"
_AFTER_FIELDS = ", ".join(
    f"CAST(json_extract_string({_VALUE}, '$.after.{c}') AS {t}) AS {c}"
    for c, t in [("station_id", "VARCHAR"), ("name", "VARCHAR"), ("latitude", "DOUBLE"), ("longitude", "DOUBLE"),
                 ("free_bikes", "INTEGER"), ("empty_slots", "INTEGER"), ("slots", "INTEGER"),
                 ("timestamp", "VARCHAR"), ("ingestion_timestamp", "VARCHAR"), ("city", "VARCHAR"),
                 ("extra", "VARCHAR")])

UNWRAP_SQL = f"""
WITH d AS (
  SELECT "partition", "offset", timezone('UTC', "timestamp") AS record_time, "value" IS NULL AS tombstone,
         json_extract_string({_VALUE}, '$.op') AS op, {_AFTER_FIELDS},
         json_extract_string(decode("key"), '$.payload.city') AS key_city,
         json_extract_string(decode("key"), '$.payload.station_id') AS key_station_id,
         json_extract_string(decode("key"), '$.payload.timestamp') AS key_timestamp
  FROM change_records)
SELECT "partition", "offset", record_time, tombstone,
       CASE WHEN tombstone THEN key_station_id ELSE station_id END AS station_id, name, latitude, longitude,
       free_bikes, empty_slots, slots,
       CASE WHEN tombstone THEN key_timestamp ELSE "timestamp" END AS "timestamp", ingestion_timestamp,
       CASE WHEN tombstone THEN key_city ELSE city END AS city, extra
FROM d WHERE tombstone OR op IN ('r', 'c', 'u')
"""

CAPTURE_LAG_SQL = f"""
WITH c AS (
  SELECT timezone('UTC', "timestamp") AS record_time,
         CAST(replace(json_extract_string({_VALUE}, '$.after.ingestion_timestamp'), 'Z', '') AS TIMESTAMP) AS its
  FROM change_records WHERE json_extract_string({_VALUE}, '$.op') = 'c'),
l AS (SELECT CAST(record_time AS DATE) AS day, epoch_us(record_time - its) / 1e6 AS lag FROM c)
SELECT day, count(*) AS inserts, max(lag) AS max_lag_seconds, count(*) FILTER (WHERE lag > 3600) AS late_inserts,
       quantile_disc(lag, 0.5) AS median_lag_seconds
FROM l GROUP BY day
"""

REPLICA_SQL = f"""
WITH d AS (
  SELECT "partition", "offset", "value" IS NULL AS tombstone, json_extract_string({_VALUE}, '$.op') AS op,
         {_AFTER_FIELDS},
         json_extract_string(decode("key"), '$.payload.city') AS key_city,
         json_extract_string(decode("key"), '$.payload.station_id') AS key_station_id,
         json_extract_string(decode("key"), '$.payload.timestamp') AS key_timestamp
  FROM change_records),
r AS (SELECT *, row_number() OVER (PARTITION BY key_city, key_station_id, key_timestamp
                                   ORDER BY "partition" DESC, "offset" DESC) AS rn FROM d)
SELECT station_id, name, latitude, longitude, free_bikes, empty_slots, slots,
       CAST(replace("timestamp", 'Z', '') AS TIMESTAMP) AS "timestamp",
       CAST(replace(ingestion_timestamp, 'Z', '') AS TIMESTAMP) AS ingestion_timestamp, city, extra
FROM r WHERE rn = 1 AND NOT tombstone AND op IN ('r', 'c', 'u')
"""
