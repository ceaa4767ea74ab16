"""Live marts: Structured Streaming jobs that keep stored tables current.

Every job reads a stream (lake rows, landed fetches or change records),
processes each micro-batch with ``foreachBatch`` and keeps its results in
Parquet tables under one root folder. Offsets live in the query's
checkpoint; every write is keyed by the micro-batch id or by the partitions
the batch recomputes, so a batch that is repeated after a failure rewrites
the same files and nothing is lost or counted twice. No job keeps unbounded
state in the stream itself: late rows are handled by recomputing the dates
they touch from the stored rows.

The layout under a job's root:

* ``rows``      staged rows, partitioned by (event_date, batch_id)
* ``day_last``  the last row of each sequence per event_date, for sequence marts
* ``mart``      the maintained result, partitioned by event_date (or bucket)
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow import schemas
from stationflow.functions.station import SNAPSHOT_ORDER, SNAPSHOT_TIEBREAK, status
from stationflow.functions.times import utc_date
from stationflow.operators.latest import last_per_key
from stationflow.operators.partitions import (
    materialize, overwrite_partitions, read_or_empty, with_placeholders, without_placeholders,
)
from stationflow.plans import analytics as A
from stationflow.plans import changes as C
from stationflow.plans import ingest as I
from stationflow.plans import marts as M
from stationflow.plans.staging import stage
from stationflow.sources import streams, tables, versioned

ROWS_SCHEMA = T.StructType(schemas.STAGED.fields + [T.StructField("event_date", T.DateType()),
                                                    T.StructField("batch_id", T.LongType())])


# --------------------------------------------------------------------------- plumbing

def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True, processing_time: str = "1 minute"):
    """Start a ``foreachBatch`` query; with ``available_now`` it drains what is
    there and stops."""
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    return w.start()


def store_rows(batch: DataFrame, rows_dir: str, batch_id: int) -> list[_dt.date]:
    """Write a batch's staged rows under (event_date, batch_id) and return its dates.

    The list of dates is collected: at most one entry per calendar day. Rows
    without a readable time are stored but belong to no date.
    """
    tagged = batch.select(*schemas.STAGED_COLUMNS).withColumn("event_date", utc_date("timestamp")) \
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
    tagged.persist()
    try:
        dates = sorted(r[0] for r in tagged.where("event_date is not null").select("event_date").distinct().collect())
        if dates:
            overwrite_partitions(tagged, rows_dir, ["event_date", "batch_id"])
    finally:
        tagged.unpersist()
    return dates


def read_rows(spark: SparkSession, rows_dir: str) -> DataFrame:
    return read_or_empty(spark, rows_dir, ROWS_SCHEMA)


def sequence_window(spark: SparkSession, root: str, dates: list[_dt.date], keys: Sequence[str],
                    order: Sequence[str]) -> DataFrame:
    """Rows a sequence mart must see to recompute every date from the earliest
    touched one on: the stored rows of those dates plus, per sequence, its last
    row before them (from the ``day_last`` summary)."""
    start = dates[0]
    rows = read_rows(spark, f"{root}/rows")
    day_last_dir = f"{root}/day_last"
    touched = rows.where(F.col("event_date").isin(dates))
    payload = [c for c in schemas.STAGED_COLUMNS if c not in keys]
    summary = last_per_key(touched, [*keys, "event_date"], order, payload)
    overwrite_partitions(summary, day_last_dir, ["event_date"])
    summary_schema = T.StructType([f for f in ROWS_SCHEMA.fields if f.name != "batch_id"])
    before = read_or_empty(spark, day_last_dir, summary_schema).where(F.col("event_date") < F.lit(start))
    carry = last_per_key(before, list(keys), order, payload)
    recent = rows.where(F.col("event_date") >= F.lit(start)).select(*schemas.STAGED_COLUMNS)
    return recent.unionByName(carry.select(*schemas.STAGED_COLUMNS))


def recompute_dates(spark: SparkSession, root: str, dates: list[_dt.date], result: DataFrame,
                    date_col: str, placeholders: bool) -> None:
    """Overwrite the mart partitions of every date from the earliest touched one on."""
    start = dates[0]
    out = result.withColumn("event_date", utc_date(date_col)).where(F.col("event_date") >= F.lit(start))
    if placeholders:
        covered = read_rows(spark, f"{root}/rows").where(F.col("event_date") >= F.lit(start)) \
            .select("event_date").distinct()
        out = with_placeholders(out, covered)
    out = materialize(out, f"{root}/scratch")
    overwrite_partitions(out, f"{root}/mart", ["event_date"])


def read_mart(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame | None:
    """The maintained mart under ``root``; None before the first batch wrote it."""
    from pyspark.errors import AnalysisException

    try:
        df = spark.read.parquet(f"{root}/mart")
    except AnalysisException:
        return None
    return without_placeholders(df).select(*columns)


def lake_stream(spark: SparkSession, dataset_dir: str, max_files_per_trigger: int | None = None,
                path: str | None = None) -> DataFrame:
    """Staged lake rows as a stream."""
    return stage(streams.table_stream(spark, dataset_dir, "lake_snapshots", max_files_per_trigger, path))


# --------------------------------------------------------------------------- date-local marts

def _date_local(compute: Callable[[DataFrame], DataFrame], date_col: str):
    def handler_for(root: str):
        def handle(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            dates = store_rows(batch, f"{root}/rows", batch_id)
            if not dates:
                return
            rows = read_rows(spark, f"{root}/rows").where(F.col("event_date").isin(dates))
            out = compute(rows.select(*schemas.STAGED_COLUMNS)).withColumn("event_date", utc_date(date_col))
            out = materialize(out, f"{root}/scratch")
            overwrite_partitions(out, f"{root}/mart", ["event_date"])
        return handle
    return handler_for


def _unordered_daily_metrics(staged: DataFrame) -> DataFrame:
    from stationflow.functions.times import utc_midnight

    return (staged.groupBy("city", utc_midnight("timestamp").alias("date"))
            .agg(F.count_distinct("station_id").alias("total_stations"), F.avg("free_bikes").alias("avg_free_bikes"),
                 F.avg("empty_slots").alias("avg_empty_slots"), F.max("free_bikes").alias("max_free_bikes")))


daily_metrics_handler = _date_local(_unordered_daily_metrics, "date")
hourly_windows_handler = _date_local(A.hourly_city_windows, "window_start")


def maintain_daily_city_metrics(stream: DataFrame, root: str, available_now: bool = True):
    """Keep daily city metrics current; a late row recomputes its own past day."""
    return run_stream(stream, daily_metrics_handler(root), f"{root}/checkpoint", available_now)


def maintain_hourly_city_windows(stream: DataFrame, root: str, available_now: bool = True):
    """Keep one-hour UTC city windows current, late rows included."""
    return run_stream(stream, hourly_windows_handler(root), f"{root}/checkpoint", available_now)


# --------------------------------------------------------------------------- sequence marts

def _sequence_handler(root: str, keys: Sequence[str], order: Sequence[str],
                      compute: Callable[[DataFrame], DataFrame], date_col: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dates = store_rows(batch, f"{root}/rows", batch_id)
        if not dates:
            return
        window = sequence_window(spark, root, dates, keys, order)
        recompute_dates(spark, root, dates, compute(window), date_col, placeholders=True)
    return handle


def maintain_station_velocity(stream: DataFrame, root: str, available_now: bool = True):
    """Keep station_velocity current. A late snapshot splits an earlier pair, so
    every date from the batch's earliest on is recomputed from stored rows."""
    order = [c for c in SNAPSHOT_ORDER + SNAPSHOT_TIEBREAK if c != "station_id"]
    handler = _sequence_handler(root, ["station_id"], order, M.station_velocity, "date")
    return run_stream(stream, handler, f"{root}/checkpoint", available_now)


def maintain_availability_alerts(stream: DataFrame, root: str, available_now: bool = True):
    """Keep the set of empty and full alerts current; late rows create or cancel alerts."""
    order = A.ORDER + A.TIEBREAK
    handler = _sequence_handler(root, A.STATION, order, A.availability_alerts, "timestamp")
    return run_stream(stream, handler, f"{root}/checkpoint", available_now)


# --------------------------------------------------------------------------- latest status

HEALTH_ORDER = SNAPSHOT_ORDER + SNAPSHOT_TIEBREAK


def maintain_station_health(stream: DataFrame, root: str, available_now: bool = True):
    """Keep each station's latest row and status current.

    The state is one row per station_id; each batch merges its rows into the
    state of the previous batch with a max-by-order aggregation and publishes
    a new version named by its batch id. A repeated batch starts from the
    same previous version and writes the same version again.
    """
    order = [c for c in HEALTH_ORDER if c != "station_id"]
    payload = [c for c in schemas.STAGED_COLUMNS if c != "station_id"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state_root = f"{root}/state"
        rows = batch.select(*schemas.STAGED_COLUMNS)
        previous = [v for v in _versions(spark, state_root) if v < batch_id]
        if previous:
            prior = spark.read.schema(schemas.STAGED).parquet(f"{state_root}/v-batch-{previous[-1]}")
            rows = rows.unionByName(prior)
        latest = last_per_key(rows, ["station_id"], order, payload).select(*schemas.STAGED_COLUMNS)
        path = f"{state_root}/v-batch-{batch_id}"
        latest.write.mode("overwrite").parquet(path)
        versioned.publish_version(spark, state_root, path)

    return run_stream(stream, handle, f"{root}/checkpoint", available_now)


def _versions(spark: SparkSession, state_root: str) -> list[int]:
    """Batch ids of the state versions written so far."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(state_root)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v-batch-"):
            out.append(int(name[len("v-batch-"):]))
    return sorted(out)


def read_station_health(spark: SparkSession, root: str) -> DataFrame:
    current = versioned.current_version(spark, f"{root}/state")
    state = spark.read.schema(schemas.STAGED).parquet(current)
    return state.select("station_id", "name", "city", "latitude", "longitude", "free_bikes", "empty_slots", "slots",
                        F.col("timestamp").alias("last_updated"), status().alias("status"))


# --------------------------------------------------------------------------- exact dedup

LAKE_TEXT_COLUMNS = schemas.LAKE_COLUMNS
#: Tasks, at most, that compare and write the rows of one day folder.
FOLDER_TASKS = 16


def maintain_exact_dedup(stream: DataFrame, root: str, available_now: bool = True):
    """Pass each distinct lake row once; a row equal to an earlier one in all
    columns is dropped.

    Equal rows share their day folder, so each batch is compared only with
    the stored rows of the folders it touches. One shuffle by folder and row
    brings equal rows together and places the new ones for writing. The
    batch's own partition is left out of the comparison, so a repeated batch
    rewrites the same rows.
    """
    cols = LAKE_TEXT_COLUMNS
    out_dir = f"{root}/mart"
    schema = T.StructType(schemas.LAKE_TABLE.fields + [T.StructField("folder", T.StringType()),
                                                         T.StructField("batch_id", T.LongType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = F.regexp_replace("lake_folder", "/", "-")
        folders = [r[0] for r in batch.select(folder).distinct().collect()]
        if not folders:
            return
        stored = read_or_empty(spark, out_dir, schema).where(
            F.col("folder").isin(folders) & (F.col("batch_id") != F.lit(batch_id)))
        rows = batch.select(*cols, F.lit(False).alias("seen")).unionByName(stored.select(*cols, F.lit(True).alias("seen")))
        rows = rows.withColumn("task", F.pmod(F.xxhash64(*cols), F.lit(FOLDER_TASKS))).repartition("lake_folder", "task")
        fresh = rows.groupBy("task", *cols).agg(F.max("seen").alias("seen")).where("not seen") \
            .select(*cols, folder.alias("folder"), F.lit(batch_id).cast("long").alias("batch_id"))
        overwrite_partitions(fresh, out_dir, ["folder", "batch_id"], gathered=True)

    return run_stream(stream, handle, f"{root}/checkpoint", available_now)


def read_exact_dedup(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/mart").select(*LAKE_TEXT_COLUMNS)


# --------------------------------------------------------------------------- incremental staging

def maintain_incremental_staging(stream: DataFrame, root: str, seed: DataFrame | None = None,
                                 available_now: bool = True):
    """Stage lake rows continuously with a per-batch high-water mark.

    The mark of batch N is the one recorded after batch N - 1 (or the seed
    table's latest timestamp); batch N appends its rows strictly newer than
    that mark under load_id N and then records its own mark. A repeated batch
    reads the same mark and rewrites the same partition.
    """
    staging_dir, marks_dir = f"{root}/staging", f"{root}/marks"
    marks_schema = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("mark", T.TimestampType())])
    if seed is not None:
        seed.select(*schemas.STAGED_COLUMNS).withColumn("load_id", F.lit(-1).cast("long")) \
            .withColumn("event_date", utc_date("timestamp")) \
            .write.mode("overwrite").partitionBy("event_date", "load_id").parquet(staging_dir)
        seed.agg(F.max("timestamp").alias("mark")).select(F.lit(-1).cast("long").alias("batch_id"), "mark") \
            .write.mode("overwrite").parquet(f"{marks_dir}/batch=-1")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks = read_or_empty(spark, f"{marks_dir}/*", marks_schema).where(F.col("batch_id") < batch_id)
        mark = marks.agg(F.max("mark")).first()[0]
        rows = batch.select(*schemas.STAGED_COLUMNS)
        if mark is not None:
            rows = rows.where(F.col("timestamp") > F.lit(mark))
        rows = materialize(rows.withColumn("load_id", F.lit(batch_id).cast("long"))
                           .withColumn("event_date", utc_date("timestamp")), f"{root}/scratch")
        overwrite_partitions(rows, staging_dir, ["event_date", "load_id"])
        newest = rows.agg(F.max("timestamp")).first()[0]
        new_mark = max([m for m in (mark, newest) if m is not None], default=None)
        spark.createDataFrame([(batch_id, new_mark)], marks_schema).write.mode("overwrite") \
            .parquet(f"{marks_dir}/batch={batch_id}")

    return run_stream(stream, handle, f"{root}/checkpoint", available_now)


def read_staged_by_stream(spark: SparkSession, root: str) -> DataFrame:
    """Rows the stream staged (the seed left out)."""
    df = spark.read.parquet(f"{root}/staging")
    return df.where(F.col("load_id") >= 0).select(*schemas.STAGED_COLUMNS)


# --------------------------------------------------------------------------- streaming ingest

def maintain_station_ingest(stream: DataFrame, paths: I.IngestPaths, available_now: bool = True):
    """Continuous ingest of landed fetches into the station table.

    Each batch is validated, flattened and checked like the batch job; new
    keys are appended under the batch id, after an anti-join against every
    earlier batch. Failure log, quarantine and new rows are all keyed by the
    batch id, so a repeated batch rewrites them instead of adding copies.
    """
    table_schema = T.StructType(schemas.STORED_STATIONS.fields + [T.StructField("batch_id", T.LongType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        assessed = I.assess_fetches(batch).drop("body").persist()
        try:
            flat = I.flatten_assessed(assessed)
            accepted, refused = I.check_snapshots(flat)
            bid = F.lit(batch_id).cast("long")
            overwrite_partitions(I.failure_entries(assessed).withColumn("batch_id", bid), paths.failure_log,
                                 ["batch_id"], fmt="json")
            overwrite_partitions(refused.select("fetch_id", "position", "station_id", "city", "reasons", "run_at")
                                 .withColumn("batch_id", bid), paths.quarantine, ["batch_id"])
            stored = read_or_empty(spark, paths.station_table, table_schema).where(F.col("batch_id") != bid)
            fresh = I.new_snapshots(accepted.select(*schemas.STATION_COLUMNS, *I.BATCH_ORDER), I.on_dates_of(stored, accepted))
            fresh = materialize(fresh.withColumn("event_date", utc_date("timestamp")).withColumn("batch_id", bid), f"{paths.runs}/fresh")
        finally:
            assessed.unpersist()
        overwrite_partitions(fresh, paths.station_table, ["event_date", "batch_id"])

    return run_stream(stream, handle, f"{paths.runs}/checkpoint", available_now)


# --------------------------------------------------------------------------- replica

def maintain_replica(stream: DataFrame, root: str, available_now: bool = True):
    """Keep a replica of the station table current from its change topic.

    The replica stores, per key, its last change by (partition, offset),
    deletes included as markers, in folders of the UTC date of the key's
    snapshot time. Changes concern recent snapshots, so a batch rewrites only
    the few dates it touches; merging is a max-by-offset, so repeating a
    batch changes nothing.
    """
    state_dir = f"{root}/replica"
    keys = ["key_city", "key_station_id", "key_timestamp"]
    from stationflow.functions.times import parse_instant

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        last = C.last_change_per_key(C.decode_changes(batch))
        last = last.withColumn("key_date", utc_date(parse_instant("key_timestamp")))
        last = materialize(last, f"{root}/scratch-changes")
        touched = [r[0] for r in last.select("key_date").distinct().collect()]
        if not touched:
            return
        dates = [d for d in touched if d is not None]
        wanted = F.col("key_date").isin(dates)
        if len(dates) < len(touched):
            wanted = wanted | F.col("key_date").isNull()
        stored = read_or_empty(spark, state_dir, last.schema).where(wanted)
        merged = last_per_key(last.unionByName(stored), [*keys, "key_date"], ["partition", "offset"],
                              ["partition", "offset", "deleted", "after"])
        merged = materialize(merged.select(*last.columns), f"{root}/scratch-merged")
        overwrite_partitions(merged, state_dir, ["key_date"])

    return run_stream(stream, handle, f"{root}/checkpoint", available_now)


def read_replica(spark: SparkSession, root: str) -> DataFrame:
    return C.replica_rows(spark.read.parquet(f"{root}/replica"))


# --------------------------------------------------------------------------- jobs

def _root(spark: SparkSession, name: str) -> str:
    from stationflow.session import fresh_work_dir

    return fresh_work_dir(spark, name)


def stream_station_health(spark: SparkSession, dataset_dir: str) -> DataFrame:
    root = _root(spark, "live-health")
    maintain_station_health(lake_stream(spark, dataset_dir), root).awaitTermination()
    return read_station_health(spark, root)


def stream_daily_city_metrics(spark: SparkSession, dataset_dir: str) -> DataFrame:
    root = _root(spark, "live-daily")
    maintain_daily_city_metrics(lake_stream(spark, dataset_dir), root).awaitTermination()
    cols = ["city", "date", "total_stations", "avg_free_bikes", "avg_empty_slots", "max_free_bikes"]
    return read_mart(spark, root, cols).orderBy(F.col("date").desc(), "city")


def stream_hourly_city_windows(spark: SparkSession, dataset_dir: str) -> DataFrame:
    root = _root(spark, "live-hourly")
    maintain_hourly_city_windows(lake_stream(spark, dataset_dir), root).awaitTermination()
    return read_mart(spark, root, ["city", "window_start", "window_end", "snapshots", "stations", "avg_free_bikes"])


def stream_station_velocity(spark: SparkSession, dataset_dir: str) -> DataFrame:
    root = _root(spark, "live-velocity")
    maintain_station_velocity(lake_stream(spark, dataset_dir), root).awaitTermination()
    return read_mart(spark, root, M.VELOCITY_COLUMNS)


def stream_availability_alerts(spark: SparkSession, dataset_dir: str) -> DataFrame:
    root = _root(spark, "live-alerts")
    maintain_availability_alerts(lake_stream(spark, dataset_dir), root).awaitTermination()
    return read_mart(spark, root, A.ALERT_COLUMNS)


def stream_exact_dedup(spark: SparkSession, dataset_dir: str) -> DataFrame:
    root = _root(spark, "live-dedup")
    raw = streams.table_stream(spark, dataset_dir, "lake_snapshots")
    maintain_exact_dedup(raw, root).awaitTermination()
    return read_exact_dedup(spark, root)


def stream_incremental_staging(spark: SparkSession, dataset_dir: str) -> DataFrame:
    root = _root(spark, "live-staging")
    seed = tables.read_station_table(spark, dataset_dir).select(*schemas.STAGED_COLUMNS)
    maintain_incremental_staging(lake_stream(spark, dataset_dir), root, seed).awaitTermination()
    return read_staged_by_stream(spark, root)


def seed_streamed_stations(rows: DataFrame, paths: I.IngestPaths) -> None:
    """Start the station table of a continuous ingest from rows that no batch brought."""
    dated = rows.withColumn("event_date", utc_date("timestamp")).withColumn("batch_id", F.lit(-1).cast("long"))
    overwrite_partitions(dated, paths.station_table, ["event_date", "batch_id"])


def stream_ingest_feeds(spark: SparkSession, dataset_dir: str) -> DataFrame:
    root = _root(spark, "live-ingest")
    paths = I.IngestPaths.under(root)
    seed_streamed_stations(tables.read_station_table(spark, dataset_dir), paths)
    maintain_station_ingest(streams.table_stream(spark, dataset_dir, "feed_fetches"), paths).awaitTermination()
    table = spark.read.parquet(paths.station_table)
    return table.where(F.col("batch_id") >= 0).select(*schemas.STATION_COLUMNS)


def apply_change_feed(spark: SparkSession, dataset_dir: str) -> DataFrame:
    root = _root(spark, "live-replica")
    maintain_replica(streams.table_stream(spark, dataset_dir, "change_records"), root).awaitTermination()
    return read_replica(spark, root)
