"""Getting rows back, and letting them go: jobs for when something was lost, late or rejected.

* ``restore_stations``     rebuilds the station table from the lake and the change topic
* ``recover_late_rows``    loads what staging skipped and restates the days it belongs to
* ``salvage_stations``     stores the good stations of rejected documents
* ``prune_stations``       removes old rows that the lake provably holds

Jobs that replace the station table write a new version beside it and then
move one pointer, so a failed job leaves the table as it was.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow import schemas
from stationflow.functions import payloads as P
from stationflow.functions.times import MICROS_PER_DAY, utc_date, utc_midnight
from stationflow.operators.latest import last_per_key
from stationflow.operators.partitions import overwrite_partitions, read_or_empty
from stationflow.plans import changes as C
from stationflow.plans import ingest as I
from stationflow.plans.lake_audit import typed_lake, with_lateness
from stationflow.plans.staging import append_staging, read_staging
from stationflow.session import fresh_work_dir
from stationflow.sources import tables, versioned


def replace_stations(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    """Make ``rows`` the station table of the versioned folder ``root`` once they are all written.

    ``versioned.current_version(spark, root)`` is the table that ingest can go on appending to.
    """
    path = versioned.new_version_path(root)
    I.append_stations(rows, path)
    versioned.publish_version(spark, root, path)
    return I.read_stations(spark, path).select(*schemas.STATION_COLUMNS)


# --------------------------------------------------------------------------- restoring the table

def restored_stations(lake: DataFrame, records: DataFrame) -> DataFrame:
    """The station table that the archived lake and the change topic describe.

    The topic decides about every key that it still holds: its last record
    gives the row, or removes it although the lake has it. Other keys take
    their newest version from the lake; corrections lower the bike count.
    """
    changed = C.decode_changes(records).withColumn("key_timestamp", F.col("key_timestamp").try_cast("timestamp"))
    last = C.last_change_per_key(changed)
    order = ["lake_folder", "ingestion_timestamp", "lowered", "name", "latitude", "longitude", "empty_slots", "slots", "extra"]
    payload = [c for c in schemas.STATION_COLUMNS if c not in I.KEY]
    archived = last_per_key(typed_lake(lake).withColumn("lowered", -F.col("free_bikes")), I.KEY, order, payload)
    keys = last.select(*(F.col(f"key_{c}").alias(c) for c in I.KEY))
    return C.replica_rows(last).unionByName(archived.join(keys, I.KEY, "left_anti").select(*schemas.STATION_COLUMNS))


def restore_stations(spark: SparkSession, lake: DataFrame, records: DataFrame, root: str) -> DataFrame:
    """Restore the station table of ``root`` from the lake and the change topic, and return it."""
    return replace_stations(spark, restored_stations(lake, records), root)


# --------------------------------------------------------------------------- late rows

#: What a station contributes to a city's day. Parts of several loads add up.
DAY_PARTS = T.StructType([T.StructField("city", T.StringType()), T.StructField("station_id", T.StringType()),
                          T.StructField("bikes", T.LongType()), T.StructField("bike_counts", T.LongType()),
                          T.StructField("docks", T.LongType()), T.StructField("dock_counts", T.LongType()),
                          T.StructField("most_bikes", T.IntegerType()), T.StructField("event_date", T.DateType())])
_ADDED_PARTS = ["bikes", "bike_counts", "docks", "dock_counts"]


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy("event_date", "city", "station_id").agg(*(F.sum(c).alias(c) for c in _ADDED_PARTS), F.max("most_bikes").alias("most_bikes"))


def day_parts(staged: DataFrame) -> DataFrame:
    """Sums and counts of each station and UTC day, from which the daily city metrics follow."""
    return _summed(staged.select(utc_date("timestamp").alias("event_date"), "city", "station_id",
                                 F.coalesce("free_bikes", F.lit(0)).cast("long").alias("bikes"), F.col("free_bikes").isNotNull().cast("long").alias("bike_counts"),
                                 F.coalesce("empty_slots", F.lit(0)).cast("long").alias("docks"), F.col("empty_slots").isNotNull().cast("long").alias("dock_counts"),
                                 F.col("free_bikes").alias("most_bikes")))


def store_day_parts(parts: DataFrame, path: str) -> None:
    """Replace the stored days that ``parts`` has rows for."""
    overwrite_partitions(parts, path, ["event_date"])


def city_days(parts: DataFrame) -> DataFrame:
    """The daily city metrics, from stored parts."""
    mean = lambda total, n: F.try_divide(F.sum(total).cast("double"), F.sum(n))
    midnight = F.timestamp_micros(F.unix_date("event_date").cast("long") * F.lit(MICROS_PER_DAY))
    return parts.groupBy("city", midnight.alias("date")).agg(
        F.count(F.lit(1)).alias("total_stations"), mean("bikes", "bike_counts").alias("avg_free_bikes"),
        mean("docks", "dock_counts").alias("avg_empty_slots"), F.max("most_bikes").alias("max_free_bikes"))


def late_rows(lake: DataFrame, staged: DataFrame) -> DataFrame:
    """Lake rows that staging skipped as late and whose key it has from no other row, the first of each key.

    Only the event dates of late rows are read from ``staged``.
    """
    skipped = with_lateness(typed_lake(lake)).where("late")
    order = ["lake_folder", "ingestion_timestamp", "free_bikes", "name", "latitude", "longitude", "empty_slots", "slots"]
    first = last_per_key(skipped, I.KEY, order, [c for c in schemas.STAGED_COLUMNS if c not in I.KEY], first=True)
    return first.join(I.on_dates_of(staged, skipped).select(*I.KEY), I.KEY, "left_anti").select(*schemas.STAGED_COLUMNS)


def recover_late_rows(spark: SparkSession, lake: DataFrame, staging_dir: str, parts_dir: str) -> DataFrame:
    """Append late rows to the staging table, restate the stored days that they belong to, and report what changed.

    One row per city and day that got rows back: recovered_rows, and the
    reporting stations and mean bikes before and after. A further run finds
    nothing. Days are restated from the parts stored for them, without
    reading their rows again.
    """
    found, changed = fresh_work_dir(spark, "late-rows"), fresh_work_dir(spark, "restated-days")
    late_rows(lake, read_staging(spark, staging_dir)).write.parquet(found)
    recovered = read_or_empty(spark, found, schemas.STAGED)
    append_staging(recovered, staging_dir, uuid.uuid4().hex)
    dates = [r[0] for r in recovered.select(utc_date("timestamp")).distinct().collect()]
    before = read_or_empty(spark, parts_dir, DAY_PARTS).where(F.col("event_date").isin(dates))
    # Written once, so that no stored day is read while it is being replaced.
    new = day_parts(recovered)
    before.withColumn("state", F.lit("before")).unionByName(_summed(before.unionByName(new)).withColumn("state", F.lit("after"))).write.parquet(changed)
    days = spark.read.parquet(changed)
    store_day_parts(days.where("state = 'after'").drop("state"), parts_dir)
    counts = recovered.groupBy("city", utc_midnight("timestamp").alias("date")).agg(F.count(F.lit(1)).alias("recovered_rows"))
    then, now = (city_days(days.where(F.col("state") == state)).select("city", "date", F.col("total_stations").alias(f"stations_{state}"), F.col("avg_free_bikes").alias(f"avg_free_bikes_{state}"))
                 for state in ("before", "after"))
    return counts.join(now, ["city", "date"]).join(then, ["city", "date"], "left").select(
        "city", "date", "recovered_rows", F.coalesce("stations_before", F.lit(0)).alias("stations_before"), "stations_after", "avg_free_bikes_before", "avg_free_bikes_after")


# --------------------------------------------------------------------------- rejected documents

BAD_STATIONS = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("position", T.IntegerType()),
                             T.StructField("network", T.StringType()), T.StructField("station", T.StringType())])


def salvageable_stations(fetches: DataFrame) -> DataFrame:
    """Station entries, each with its own verdict ``good``, of fetches that were rejected only for a station or vehicle."""
    only_inside = ~F.col("valid") & (F.col("http_status") == 200) & P.is_object(F.col("net")) & P.header_problem(F.col("net")).isNull()
    return I.listed_stations(I.assess_fetches(fetches), only_inside).withColumn("good", F.coalesce(P.station_is_valid(F.col("s")), F.lit(False)))


def salvage_stations(spark: SparkSession, fetches: DataFrame, paths: I.IngestPaths) -> DataFrame:
    """Append the good stations of rejected documents to the station table, and return what was appended.

    Bad stations are logged beside the failure log, each once; rows that the
    station table refuses are left out. Run it after ``ingest``: keys that are
    stored already stay as they are, so a rerun appends nothing.
    """
    listed = salvageable_stations(fetches)
    bad = listed.where(~F.col("good")).select("fetch_id", "position", "network", F.to_json("s").alias("station"))
    I.append_unseen(spark, bad, f"{paths.failure_log}_stations", ["fetch_id", "position"], BAD_STATIONS, "json")
    accepted, _ = I.check_snapshots(I.normalized(listed.where("good")))
    batch = accepted.select(*schemas.STATION_COLUMNS, *I.BATCH_ORDER)
    run_dir = os.path.join(paths.runs, uuid.uuid4().hex)
    I.new_snapshots(batch, I.on_dates_of(I.read_stations(spark, paths.station_table), batch)).write.parquet(run_dir)
    appended = read_or_empty(spark, run_dir, schemas.STATION_TABLE)
    I.append_stations(appended, paths.station_table)
    return appended


# --------------------------------------------------------------------------- pruning

#: Hours that a row stays in the station table, counted from the newest one.
KEPT_HOURS = 72


def expired_stations(stations: DataFrame, lake: DataFrame, hours: int = KEPT_HOURS) -> DataFrame:
    """Rows fetched more than ``hours`` before the newest, with ``archived`` (the lake has an equal row) and ``last`` (its station's newest)."""
    newest = F.lit(stations.agg(F.max("ingestion_timestamp")).first()[0]).cast("timestamp")
    old = stations.where(F.col("ingestion_timestamp") < newest - F.expr(f"INTERVAL {hours} HOURS"))
    latest = stations.groupBy("city", "station_id").agg(F.max("ingestion_timestamp").alias("latest"))
    copies = typed_lake(lake).select(*(F.col(c).alias(f"lake_{c}") for c in schemas.STATION_COLUMNS)).distinct()
    equal = [F.col(c).eqNullSafe(F.col(f"lake_{c}")) for c in schemas.STATION_COLUMNS]
    return (old.join(latest, ["city", "station_id"]).join(copies, equal, "left")
            .select(*schemas.STATION_COLUMNS, F.col("lake_city").isNotNull().alias("archived"), (F.col("ingestion_timestamp") == F.col("latest")).alias("last")))


def prune_stations(spark: SparkSession, stations: DataFrame, lake: DataFrame, root: str, hours: int = KEPT_HOURS) -> tuple[DataFrame, DataFrame]:
    """Remove expired rows that the lake holds from the station table of ``root``.

    Returns the new table, and the expired rows that the lake lacks; these
    stay. So does each station's newest row, as the feed repeats it until the
    station reports again and ingest would store it anew.
    """
    path = fresh_work_dir(spark, "expired-stations")
    expired_stations(stations, lake, hours).write.parquet(path)
    expired = spark.read.parquet(path)
    gone = expired.where("archived and not last").select(*I.KEY)
    return replace_stations(spark, stations.join(gone, I.KEY, "left_anti"), root), expired.where(~F.col("archived")).select(*schemas.STATION_COLUMNS)


# --------------------------------------------------------------------------- jobs

def restore_station_table(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The dataset's station table, restored from its lake and change topic alone."""
    lake, records = tables.read_lake_table(spark, dataset_dir), tables.read_change_records(spark, dataset_dir)
    return restore_stations(spark, lake, records, fresh_work_dir(spark, "restored"))


def recover_late_rows_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Stage the dataset's lake day by day, then recover what that skipped."""
    lake, work = tables.read_lake_table(spark, dataset_dir), fresh_work_dir(spark, "late")
    loaded = with_lateness(typed_lake(lake)).where(~F.col("late")).select(*schemas.STAGED_COLUMNS)
    append_staging(loaded, f"{work}/staging", "daily")
    store_day_parts(day_parts(read_staging(spark, f"{work}/staging")), f"{work}/days")
    return recover_late_rows(spark, lake, f"{work}/staging", f"{work}/days")


def salvage_rejected_feeds(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Ingest the dataset's fetches, then store the good stations of those that were rejected."""
    paths = I.seed_station_table(spark, dataset_dir, fresh_work_dir(spark, "salvage"))
    fetches = tables.read_feed_fetches(spark, dataset_dir)
    I.ingest(spark, fetches, paths)
    return salvage_stations(spark, fetches, paths)


def prune_station_table(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The dataset's station table without old rows that its lake holds."""
    stations, lake = tables.read_station_table(spark, dataset_dir), tables.read_lake_table(spark, dataset_dir)
    return prune_stations(spark, stations, lake, fresh_work_dir(spark, "pruned"))[0]
