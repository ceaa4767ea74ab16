"""Streams: several micro-batches, a restart from the checkpoint and a repeated
batch all end in the batch result over the whole table."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from helpers import dataset, rows_of_spark
from stationflow import schemas
from stationflow.plans import analytics as A
from stationflow.plans import changes as C
from stationflow.plans import marts as M
from stationflow.plans.staging import stage
from stationflow.sources import tables
from stationflow.streaming import capture, live


def split_files(src: str, out_dir: str, parts: int, order: str):
    """Split a table file into ``parts`` files in arrival order."""
    t = pq.read_table(src).sort_by(order)
    os.makedirs(out_dir, exist_ok=True)
    step = -(-t.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), name)
        names.append(name)
    return names


@pytest.fixture(scope="module")
def lake_parts():
    """The odd lake table split into four arrival-ordered files."""
    root = tempfile.mkdtemp(prefix="lake-parts-")
    src = os.path.join(dataset("odd"), "lake_snapshots.parquet")
    files = split_files(src, os.path.join(root, "all"), 4, "lake_folder")
    return root, files


def stream_of(spark, folder, schema=schemas.LAKE_TABLE):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def land(files, folder, upto):
    """Expose the first ``upto`` files in ``folder`` (hard links: a file lands whole)."""
    os.makedirs(folder, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(folder, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)


def batch_lake(spark):
    return stage(tables.read_lake_table(spark, dataset("odd")))


LIVE = {
    "daily": (live.maintain_daily_city_metrics,
              lambda spark, root: live.read_mart(spark, root, ["city", "date", "total_stations", "avg_free_bikes",
                                                                "avg_empty_slots", "max_free_bikes"]),
              lambda staged: M.daily_city_metrics(staged)),
    "velocity": (live.maintain_station_velocity,
                 lambda spark, root: live.read_mart(spark, root, M.VELOCITY_COLUMNS),
                 lambda staged: M.station_velocity(staged)),
    "alerts": (live.maintain_availability_alerts,
               lambda spark, root: live.read_mart(spark, root, A.ALERT_COLUMNS),
               lambda staged: A.availability_alerts(staged)),
    "hourly": (live.maintain_hourly_city_windows,
               lambda spark, root: live.read_mart(spark, root, ["city", "window_start", "window_end", "snapshots",
                                                                 "stations", "avg_free_bikes"]),
               lambda staged: A.hourly_city_windows(staged)),
    "health": (live.maintain_station_health, live.read_station_health,
               lambda staged: M.station_health_latest(staged)),
}


@pytest.mark.parametrize("name", sorted(LIVE))
def test_live_mart_survives_restart(spark, lake_parts, name):
    start, read, batch = LIVE[name]
    root, files = lake_parts
    landing = tempfile.mkdtemp(prefix=f"landing-{name}-")
    work = tempfile.mkdtemp(prefix=f"live-{name}-")
    land(files, landing, 2)
    start(stage(stream_of(spark, landing)), work).awaitTermination()
    land(files, landing, 4)
    start(stage(stream_of(spark, landing)), work).awaitTermination()
    start(stage(stream_of(spark, landing)), work).awaitTermination()
    assert rows_of_spark(read(spark, work)) == rows_of_spark(batch(batch_lake(spark)))


def test_repeated_batch_changes_nothing(spark, lake_parts):
    _, files = lake_parts
    work = tempfile.mkdtemp(prefix="live-repeat-")
    handler = live.daily_metrics_handler(work)
    first = stage(spark.read.schema(schemas.LAKE_TABLE).parquet(files[0]))
    second = stage(spark.read.schema(schemas.LAKE_TABLE).parquet(files[1]))
    handler(first, 0)
    handler(second, 1)
    once = rows_of_spark(live.read_mart(spark, work, ["city", "date", "total_stations", "avg_free_bikes"]))
    handler(second, 1)
    assert rows_of_spark(live.read_mart(spark, work, ["city", "date", "total_stations", "avg_free_bikes"])) == once


def test_exact_dedup_stream(spark, lake_parts):
    _, files = lake_parts
    landing = tempfile.mkdtemp(prefix="landing-dedup-")
    work = tempfile.mkdtemp(prefix="live-dedup-")
    land(files, landing, 3)
    live.maintain_exact_dedup(stream_of(spark, landing), work).awaitTermination()
    land(files, landing, 4)
    live.maintain_exact_dedup(stream_of(spark, landing), work).awaitTermination()
    got = rows_of_spark(live.read_exact_dedup(spark, work))
    want = rows_of_spark(tables.read_lake_table(spark, dataset("odd")).distinct())
    assert got == want and len(got) == len(set(got))


def test_capture_rolls_files_and_restarts(spark):
    """250 rows ingested on one day land as files of 100, 100 and 50 under that
    day; a restart adds nothing."""
    import datetime as dt

    base = dt.datetime(2024, 1, 6, 0, 1, tzinfo=dt.timezone.utc)
    rows = [(f"s{i}", "n", 1.0, 2.0, 1, 2, 3, base - dt.timedelta(minutes=3), base, "X", None) for i in range(250)]
    src = tempfile.mkdtemp(prefix="capture-src-")
    spark.createDataFrame(rows, schemas.STATION_TABLE).coalesce(1).write.mode("overwrite").parquet(src)
    work = tempfile.mkdtemp(prefix="capture-")
    stream = spark.readStream.schema(schemas.STATION_TABLE).parquet(src)
    capture.capture_table(stream, f"{work}/lake", f"{work}/ckpt").awaitTermination()
    capture.capture_table(spark.readStream.schema(schemas.STATION_TABLE).parquet(src), f"{work}/lake",
                          f"{work}/ckpt").awaitTermination()
    day = os.path.join(work, "lake", "year=2024", "month=1", "day=6")
    sizes = sorted(pq.read_metadata(os.path.join(day, f)).num_rows for f in os.listdir(day) if f.endswith(".parquet"))
    assert sizes == [50, 100, 100]
    assert spark.read.parquet(f"{work}/lake").count() == 250


def test_archive_files_by_record_time(spark):
    """A row reported 01-05 23:59 whose record arrives 01-06 00:01 is filed under 01-06."""
    import datetime as dt
    import json

    # A made-up change record for the test.
    after = {"station_id": "s1", "name": "n", "latitude": 1.0, "longitude": 2.0, "free_bikes": 1, "empty_slots": 2,
             "slots": 3, "timestamp": "2024-01-05T23:59:00Z", "ingestion_timestamp": "2024-01-05T23:59:30Z",
             "city": "X", "extra": None}
    value = json.dumps({"schema": {}, "payload": {"before": None, "after": after, "source": {"ts_ms": 1},
                                                  "op": "c", "ts_ms": 1}}).encode()
    key = json.dumps({"schema": {}, "payload": {"city": "X", "station_id": "s1",
                                                "timestamp": "2024-01-05T23:59:00Z"}}).encode()
    rec = [(key, value, "t", 0, 7, dt.datetime(2024, 1, 6, 0, 1, tzinfo=dt.timezone.utc), 0)]
    rows = capture.archive_rows(spark.createDataFrame(rec, schemas.CHANGE_RECORDS)).collect()
    assert [(r.year, r.month, r.day, r.offset) for r in rows] == [(2024, 1, 6, 7)]


def test_unwrap_operations(spark):
    """Operations r, c, u, d, then a tombstone: three rows and one flagged tombstone."""
    import datetime as dt
    import json

    # Made-up change records for the test.
    img = {"station_id": "s1", "name": "n", "latitude": 1.0, "longitude": 2.0, "free_bikes": 1, "empty_slots": 2,
           "slots": 3, "timestamp": "2024-01-05T08:00:00Z", "ingestion_timestamp": "2024-01-05T08:05:00Z",
           "city": "X", "extra": None}
    key = json.dumps({"payload": {"city": "X", "station_id": "s1", "timestamp": "2024-01-05T08:00:00Z"}}).encode()
    t = dt.datetime(2024, 1, 5, 9, tzinfo=dt.timezone.utc)

    def rec(op, offset):
        after = None if op == "d" else img
        payload = {"before": img if op in ("u", "d") else None, "after": after, "source": {"ts_ms": 5},
                   "op": op, "ts_ms": 6}
        return (key, json.dumps({"schema": {}, "payload": payload}).encode(), "t", 0, offset, t, 0)

    records = [rec(op, i) for i, op in enumerate("rcud")] + [(key, None, "t", 0, 4, t, 0)]
    df = spark.createDataFrame(records, schemas.CHANGE_RECORDS)
    rows = C.unwrap_changes(C.decode_changes(df)).orderBy("offset").collect()
    assert [(r.offset, r.tombstone) for r in rows] == [(0, False), (1, False), (2, False), (4, True)]
    assert rows[-1].city == "X" and rows[-1].name is None
    assert C.replicate(C.decode_changes(df)).count() == 0


def test_replica_stream_matches_batch(spark):
    d = dataset("odd")
    src = os.path.join(d, "change_records.parquet")
    files = split_files(src, tempfile.mkdtemp(prefix="changes-"), 3, "offset")
    landing = tempfile.mkdtemp(prefix="landing-changes-")
    work = tempfile.mkdtemp(prefix="replica-")
    land(files, landing, 1)
    live.maintain_replica(stream_of(spark, landing, schemas.CHANGE_RECORDS), work).awaitTermination()
    land(files, landing, 3)
    live.maintain_replica(stream_of(spark, landing, schemas.CHANGE_RECORDS), work).awaitTermination()
    want = C.replicate(C.decode_changes(tables.read_change_records(spark, d)))
    assert rows_of_spark(live.read_replica(spark, work)) == rows_of_spark(want)


def test_streaming_ingest_matches_batch_ingest(spark):
    from stationflow.plans import ingest as I

    d = dataset("odd")
    src = os.path.join(d, "feed_fetches.parquet")
    files = split_files(src, tempfile.mkdtemp(prefix="fetches-"), 3, "run_at")
    landing = tempfile.mkdtemp(prefix="landing-fetches-")
    root = tempfile.mkdtemp(prefix="live-ingest-")
    paths = I.IngestPaths.under(root)
    live.seed_streamed_stations(tables.read_station_table(spark, d), paths)
    land(files, landing, 1)
    live.maintain_station_ingest(stream_of(spark, landing, schemas.FEED_FETCHES), paths).awaitTermination()
    land(files, landing, 3)
    live.maintain_station_ingest(stream_of(spark, landing, schemas.FEED_FETCHES), paths).awaitTermination()
    streamed = spark.read.parquet(paths.station_table).where("batch_id >= 0").select(*schemas.STATION_COLUMNS)
    batch = I.ingest_station_feeds(spark, d)
    assert rows_of_spark(streamed) == rows_of_spark(batch)
    failures = spark.read.json(paths.failure_log).count()
    assert failures == I.ingest_failure_log(tables.read_feed_fetches(spark, d)).count()


def test_streaming_staging_uses_per_batch_marks(spark, lake_parts):
    _, files = lake_parts
    landing = tempfile.mkdtemp(prefix="landing-stg-")
    work = tempfile.mkdtemp(prefix="live-stg-")
    land(files, landing, 4)
    live.maintain_incremental_staging(stage(stream_of(spark, landing)), work).awaitTermination()
    got = rows_of_spark(live.read_staged_by_stream(spark, work))
    want, mark = [], None
    for f in files:
        rows = stage(spark.read.schema(schemas.LAKE_TABLE).parquet(f))
        new = rows if mark is None else rows.where(rows.timestamp > mark)
        want += rows_of_spark(new)
        top = rows.agg({"timestamp": "max"}).first()[0]
        newest = new.agg({"timestamp": "max"}).first()[0]
        mark = max([m for m in (mark, newest) if m is not None], default=None) if top is not None else mark
    assert got == sorted(want, key=repr)


def test_exact_dedup_writes_its_result_alone(spark, lake_parts):
    _, files = lake_parts
    landing, work = tempfile.mkdtemp(prefix="landing-dedup-"), tempfile.mkdtemp(prefix="live-dedup-")
    land(files, landing, 2)
    live.maintain_exact_dedup(stream_of(spark, landing), work).awaitTermination()
    assert sorted(os.listdir(work)) == ["checkpoint", "mart"]
