"""Ingest: landed network documents to an idempotent station table.

The steps, each a DataFrame function:

1. ``select_networks``   keep fetches of an allow-list of networks
2. ``assess_fetches``     parse each body once and decide whether the fetch is valid or
                         rejected; one bad station or vehicle rejects the
                         whole document
3. ``flatten_stations``  one normalized snapshot per station of a valid fetch
4. ``check_snapshots``   the station table's rules: refused rows carry
                         sorted reason codes and go to quarantine
5. ``new_snapshots``     first write wins on (city, station_id, timestamp),
                         within the batch and against the stored table
6. ``ingest``            runs them all, writes the failure log, quarantine,
                         run summary and the new rows, and returns those rows

Everything is row-local until step 5, which shuffles once on the key.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow import schemas
from stationflow.functions import payloads as P
from stationflow.functions.times import epoch_micros, iso_utc_text, seconds_between, utc_date
from stationflow.operators.latest import last_per_key
from stationflow.operators.partitions import read_or_empty
from stationflow.session import in_parallel
from stationflow.sources import tables

# Networks the ingest job reads when no list is given: the feed API ids of
# twelve high-volume German networks.
DEFAULT_NETWORKS = [
    "callabike-frankfurt", "visa-frankfurt", "callabike-koln", "kvb-rad-koln", "nextbike-dusseldorf",
    "stadtrad-hamburg-db", "callabike-munchen", "stadtrad-stuttgart", "mobibike-dresden",
    "nextbike-leipzig", "callabike-berlin", "mvg-meinrad-nextbike-mainz",
]

KEY = ["city", "station_id", "timestamp"]
BATCH_ORDER = ["run_at", "ordinal", "page", "fetch_id", "position"]


# --------------------------------------------------------------------------- 1

def select_networks(fetches: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Fetches whose network id equals one of ``ids`` exactly; all columns unchanged."""
    return fetches.where(F.col("network").isin(list(dict.fromkeys(ids))))


# --------------------------------------------------------------------------- 2

def with_document(fetches: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body) and ``net`` (its network object, if any)."""
    doc = P.parse("body")
    return fetches.withColumn("doc", doc).withColumn("net", P.field(F.col("doc"), "$.network"))


def rejection_reason(doc_col: str = "doc", net_col: str = "net") -> Column:
    """Why a fetch is rejected, or NULL when it is valid. A failed fetch keeps
    its landed error text."""
    net = F.col(net_col)
    status = F.col("http_status")
    return (
        F.when(status.isNull(), F.coalesce(F.col("error"), F.lit("no response")))
        .when(status != 200, F.coalesce(F.col("error"), F.concat(F.lit("HTTP status "), status.cast("string"))))
        .when(F.col("body").isNull(), F.lit("empty body"))
        .when(F.col(doc_col).isNull(), F.lit("body is not JSON"))
        .when(~P.is_object(net), F.lit("no network object in body"))
        .otherwise(P.detail_problem(net))
    )


def assess_fetches(fetches: DataFrame) -> DataFrame:
    """Each fetch with ``valid`` and ``error`` (NULL when valid), plus its parsed document."""
    assessed = with_document(fetches).withColumn("reason", rejection_reason())
    return assessed.withColumn("valid", F.col("reason").isNull())


def validate_feed_payloads(fetches: DataFrame) -> DataFrame:
    """One row per fetch: fetch_id, network, valid, error."""
    return assess_fetches(fetches).select("fetch_id", "network", "valid", F.col("reason").alias("error"))


def parse_feed_documents(fetches: DataFrame) -> DataFrame:
    """Network-level columns of each landed document (text kept as sent)."""
    d = with_document(fetches)
    net = F.col("net")
    parsed = P.is_object(net)

    def text(path):
        x = P.field(net, path)
        return F.when(P.is_text(x), F.try_variant_get(x, "$", "string"))

    stations = P.field(net, "$.stations")
    vehicles = P.field(net, "$.vehicles")
    ebikes = P.field(net, "$.ebikes")
    cols = {
        "network_id": text("$.id"),
        "network_name": text("$.name"),
        "city": text("$.location.city"),
        "country": text("$.location.country"),
        "companies": P.as_text_list(P.field(net, "$.company")),
        "latitude": F.try_variant_get(net, "$.location.latitude", "double"),
        "longitude": F.try_variant_get(net, "$.location.longitude", "double"),
        "ebikes": F.when(P.is_bool(ebikes), F.try_variant_get(ebikes, "$", "boolean")),
        "n_stations": F.size(P.elements(stations)),
        "n_vehicles": F.when(P.is_missing_or_null(vehicles), F.lit(0)).otherwise(F.size(P.elements(vehicles))),
    }
    return d.select("fetch_id", parsed.alias("parsed"),
                    *[F.when(parsed, c).alias(k) for k, c in cols.items()])


# --------------------------------------------------------------------------- 3

FLAT_COLUMNS = ["fetch_id", "position", "station_id", "name", "latitude", "longitude", "free_bikes",
                "empty_slots", "slots", "ingestion_timestamp", "city", "extra", "timestamp_text", "timestamp"]


def listed_stations(documents: DataFrame, wanted: Column) -> DataFrame:
    """One row per entry ``s`` of the station list of each wanted document, with its position.

    Other documents are dropped by having no entries: a filter would move
    below the parsing and parse every body a second time.
    """
    return documents.select(
        "fetch_id", "run_at", "ordinal", "page", "network", "fetched_at",
        F.try_variant_get(F.col("net"), "$.location.city", "string").alias("city"),
        F.posexplode_outer(F.when(wanted, P.elements(P.field(F.col("net"), "$.stations")))).alias("position", "s"),
    ).where(F.col("position").isNotNull())


def flatten_assessed(assessed: DataFrame) -> DataFrame:
    """Snapshots of the valid fetches, keeping run_at, ordinal and page for ordering."""
    return normalized(listed_stations(assessed, F.col("valid")))


def normalized(exploded: DataFrame) -> DataFrame:
    """Station entries as snapshots in the station table's form."""
    s = F.col("s")
    extra = P.field(s, "$.extra")
    free = P.as_integer(P.field(s, "$.free_bikes"))
    empty_raw = P.field(s, "$.empty_slots")
    empty = F.when(P.is_missing_or_null(empty_raw), F.lit(0)).otherwise(P.as_integer(empty_raw))
    ts_text = P.repaired_timestamp_text(F.try_variant_get(s, "$.timestamp", "string"))
    flat = exploded.select(
        "fetch_id", "run_at", "ordinal", "page", "position",
        F.try_variant_get(s, "$.id", "string").alias("station_id"),
        F.try_variant_get(s, "$.name", "string").alias("name"),
        F.try_variant_get(s, "$.latitude", "double").alias("latitude"),
        F.try_variant_get(s, "$.longitude", "double").alias("longitude"),
        free.alias("free_bikes"),
        empty.alias("empty_slots"),
        P.capacity(extra, free, empty).alias("slots"),
        F.col("fetched_at").alias("ingestion_timestamp"),
        "city",
        P.canonical_extra(extra).alias("extra"),
        ts_text.alias("timestamp_text"),
    )
    return flat.withColumn("timestamp", P.timestamp_from_text(F.col("timestamp_text")))


def flatten_feed_stations(fetches: DataFrame) -> DataFrame:
    """One normalized snapshot per station of every valid fetch, in list order."""
    return flatten_assessed(assess_fetches(fetches)).select(*FLAT_COLUMNS)


# --------------------------------------------------------------------------- 4

REASON_CODES = ["missing_station_id", "missing_name", "missing_city", "bad_timestamp",
                "missing_ingestion_timestamp", "long_station_id", "long_name", "long_city"]


def snapshot_problems() -> Column:
    """Sorted distinct reason codes for which the station table refuses a row."""
    checks = [
        F.when(F.col("station_id").isNull(), F.lit("missing_station_id")),
        F.when(F.col("name").isNull(), F.lit("missing_name")),
        F.when(F.col("city").isNull(), F.lit("missing_city")),
        F.when(F.col("timestamp").isNull(), F.lit("bad_timestamp")),
        F.when(F.col("ingestion_timestamp").isNull(), F.lit("missing_ingestion_timestamp")),
        F.when(F.length("station_id") > 255, F.lit("long_station_id")),
        F.when(F.length("name") > 255, F.lit("long_name")),
        F.when(F.length("city") > 100, F.lit("long_city")),
    ]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def check_snapshots(flat: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split flattened rows into (accepted, refused); refused rows carry ``reasons``."""
    marked = flat.withColumn("reasons", snapshot_problems())
    ok = F.size("reasons") == 0
    return marked.where(ok).drop("reasons"), marked.where(~ok)


def quarantine_snapshots(fetches: DataFrame) -> DataFrame:
    """Flattened rows the station table would refuse, with their reasons."""
    _, refused = check_snapshots(flatten_assessed(assess_fetches(fetches)))
    return refused.select("fetch_id", "position", "station_id", "city", "reasons")


# --------------------------------------------------------------------------- 5

def first_per_key(rows: DataFrame, order: Sequence[str] = BATCH_ORDER, kept: Sequence[str] = ()) -> DataFrame:
    """The first row of each (city, station_id, timestamp) in batch order, with the further columns ``kept``.

    An aggregation over ``min(struct(order..., row...))``: combinable on the map
    side, so a key repeated by many copies is reduced before the shuffle.
    """
    payload = [c for c in schemas.STATION_COLUMNS if c not in KEY]
    first = last_per_key(rows, KEY, list(order), [*payload, *kept], first=True)
    return first.select(*schemas.STATION_COLUMNS, *kept)


def append_stations(rows: DataFrame, path: str) -> None:
    """Append rows to the station table at ``path``, in folders of their UTC event date."""
    (rows.select(*schemas.STATION_COLUMNS).withColumn("event_date", utc_date("timestamp"))
     .hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(path))


def on_dates_of(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of the stored station table on the event dates of ``batch``.

    A key includes the snapshot's time, so no other date can hold it. The
    dates become a filter on folders: an append reads the days it touches,
    not the whole table. The driver collects one value for each day.
    """
    dates = [r[0] for r in batch.select(utc_date("timestamp")).distinct().collect()]
    return stored.where(F.col("event_date").isin(dates))


def new_snapshots(batch: DataFrame, existing: DataFrame, order: Sequence[str] | None = BATCH_ORDER,
                  kept: Sequence[str] = ()) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``existing``, first row per key.

    ``order`` names batch columns that define which copy of a key comes first;
    keys compare exactly, so case and spaces matter. ``kept`` names batch
    columns to return besides those of the table.
    """
    first = first_per_key(batch, order, kept) if order else batch.dropDuplicates(KEY)
    return first.join(existing.select(*KEY), KEY, "left_anti").select(*schemas.STATION_COLUMNS, *kept)


# --------------------------------------------------------------------------- 6

def failure_entries(assessed: DataFrame) -> DataFrame:
    """One log entry per rejected fetch: network, error, timestamp (ISO-8601 UTC text)."""
    return assessed.where(~F.col("valid")).select(
        "network", F.col("reason").alias("error"), iso_utc_text("fetched_at").alias("timestamp"))


SUMMARY_COUNTS = ["networks_ok", "networks_failed", "stations", "rows_quarantined"]


def run_summary(assessed: DataFrame, flat: DataFrame, refused: DataFrame, keys: Sequence[str] = ("run_at",)) -> DataFrame:
    """Per run: networks that succeeded and failed, stations extracted, rows quarantined."""
    parts = {"networks_ok": assessed.where("valid"), "networks_failed": assessed.where(~F.col("valid")),
             "stations": flat, "rows_quarantined": refused}
    counts = [rows.groupBy(*keys).agg(*(F.count(F.lit(1)).alias(c) if c == name else F.lit(0).cast("long").alias(c)
                                        for c in SUMMARY_COUNTS)) for name, rows in parts.items()]
    return functools.reduce(DataFrame.unionByName, counts).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in SUMMARY_COUNTS))


def read_run_summary(spark: SparkSession, path: str) -> DataFrame:
    """The stored summary of all runs. Counts are stored for each fetch, so those of a run
    that was ingested in several calls add up."""
    stored = read_or_empty(spark, path, FETCH_SUMMARY)
    return stored.groupBy("run_at").agg(*(F.sum(c).alias(c) for c in SUMMARY_COUNTS))


def ingest_failure_log(fetches: DataFrame) -> DataFrame:
    return failure_entries(assess_fetches(fetches))


def ingest_run_summary(fetches: DataFrame) -> DataFrame:
    assessed = assess_fetches(fetches)
    flat = flatten_assessed(assessed)
    _, refused = check_snapshots(flat)
    return run_summary(assessed, flat, refused)


class IngestPaths:
    """Where one ingest deployment keeps its tables."""

    def __init__(self, station_table: str, failure_log: str, quarantine: str, summary: str, runs: str):
        self.station_table = station_table
        self.failure_log = failure_log
        self.quarantine = quarantine
        self.summary = summary
        self.runs = runs

    @classmethod
    def under(cls, root: str) -> "IngestPaths":
        return cls(*(os.path.join(root, n) for n in ("stations", "failures", "quarantine", "summary", "runs")))


QUARANTINE = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("station_id", T.StringType()), T.StructField("city", T.StringType()),
    T.StructField("reasons", T.ArrayType(T.StringType())), T.StructField("run_at", T.TimestampType()),
])
FETCH_SUMMARY = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("run_at", T.TimestampType()),
                              *(T.StructField(c, T.LongType()) for c in SUMMARY_COUNTS)])


def append_unseen(spark: SparkSession, rows: DataFrame, path: str, keys: Sequence[str], schema: T.StructType,
                  fmt: str = "parquet") -> None:
    """Append the rows whose ``keys`` the table at ``path`` does not hold yet.

    Rows of one run that share a key (a fetch landed twice) are all appended;
    a rerun of the same input finds their keys stored and appends nothing.
    The keys used here are never NULL.
    """
    stored = read_or_empty(spark, path, schema, fmt).select(*keys).distinct()
    fresh = rows.join(stored, list(keys), "left_anti")
    fresh.write.mode("append").format(fmt).save(path)


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """The station table at ``path``; empty when no run has written it yet."""
    return read_or_empty(spark, path, schemas.STORED_STATIONS)


def land_new_snapshots(spark: SparkSession, fetches: DataFrame, paths: IngestPaths, strict: bool = False,
                       by_run: bool = False) -> str:
    """Write the rows that the station table lacks to a run folder of their own and return its path.

    With ``strict``, one row that the station table refuses keeps all others
    out as well; logs and quarantine are written either way. With ``by_run``,
    the folder has a part for each ``run``, named by its time in microseconds.

    The four outputs (failure log, quarantine, run summary, new rows) are
    independent and are written by concurrent Spark jobs over the
    once-computed assessment.
    """
    assessed = assess_fetches(fetches).drop("body")
    assessed.persist()
    try:
        flat = flatten_assessed(assessed)
        accepted, refused = check_snapshots(flat)
        run_dir = os.path.join(paths.runs, uuid.uuid4().hex)

        def land_new_rows() -> None:
            wanted = accepted.limit(0) if strict and not refused.isEmpty() else accepted
            batch = wanted.select(*schemas.STATION_COLUMNS, *BATCH_ORDER)
            stored = on_dates_of(read_stations(spark, paths.station_table), batch)
            if by_run:
                new = new_snapshots(batch.withColumn("run", epoch_micros("run_at")), stored, kept=["run"])
                new.hint("rebalance", "run").write.partitionBy("run").parquet(run_dir)
            else:
                new_snapshots(batch, stored).write.parquet(run_dir)

        in_parallel([
            lambda: append_unseen(spark, failure_entries(assessed), paths.failure_log,
                                  ["network", "timestamp", "error"], schemas.FAILURES, "json"),
            lambda: append_unseen(spark, refused.select("fetch_id", "position", "station_id", "city", "reasons",
                                                        "run_at"), paths.quarantine, ["fetch_id", "position"],
                                  QUARANTINE),
            lambda: append_unseen(spark, run_summary(assessed, flat, refused, ["fetch_id", "run_at"]), paths.summary,
                                  ["fetch_id"], FETCH_SUMMARY),
            land_new_rows,
        ], workers=4)
    finally:
        assessed.unpersist()
    return run_dir


def ingest(spark: SparkSession, fetches: DataFrame, paths: IngestPaths, strict: bool = False) -> DataFrame:
    """Run the whole ingest over landed fetches and return the rows appended.

    The new rows are written once to a run folder and appended from there, so
    what is returned is exactly what was appended, and the anti-join against
    the stored table makes a rerun append nothing. ``strict`` is that of
    ``land_new_snapshots``.
    """
    appended = read_or_empty(spark, land_new_snapshots(spark, fetches, paths, strict), schemas.STATION_TABLE)
    append_stations(appended, paths.station_table)
    return appended


def seed_station_table(spark: SparkSession, dataset_dir: str, root: str) -> IngestPaths:
    """A writable station table under ``root`` holding the dataset's station rows."""
    paths = IngestPaths.under(root)
    append_stations(tables.read_station_table(spark, dataset_dir), paths.station_table)
    return paths


def ingest_station_feeds(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Ingest the dataset's landed fetches into a copy of its station table."""
    from stationflow.session import fresh_work_dir

    paths = seed_station_table(spark, dataset_dir, fresh_work_dir(spark, "ingest"))
    return ingest(spark, tables.read_feed_fetches(spark, dataset_dir), paths)


# --------------------------------------------------------------------------- catalog

CATALOG_COLUMNS = ["catalog_id", "position", "network_id", "name", "href", "companies", "city", "country",
                   "latitude", "longitude", "gbfs_href", "ebikes"]


def assess_catalogs(catalogs: DataFrame) -> DataFrame:
    """Catalog fetches with ``valid``: a 'networks' list whose every entry is valid."""
    doc = P.parse("body")
    d = catalogs.withColumn("doc", doc)
    entries = P.elements(P.field(F.col("doc"), "$.networks"))
    bad = F.exists(entries, lambda e: P.catalog_entry_problem(e).isNotNull())
    return d.withColumn("entries", entries).withColumn("valid", F.col("entries").isNotNull() & ~bad)


def flatten_catalogs(catalogs: DataFrame) -> DataFrame:
    """One row per listed network of each valid catalog document, in order."""
    assessed = assess_catalogs(catalogs).where("valid")
    e = F.col("e")

    def text(path):
        x = P.field(e, path)
        return F.when(P.is_text(x), F.try_variant_get(x, "$", "string"))

    ebikes = P.field(e, "$.ebikes")
    return assessed.select("catalog_id", F.posexplode("entries").alias("position", "e")).select(
        "catalog_id", "position",
        text("$.id").alias("network_id"), text("$.name").alias("name"), text("$.href").alias("href"),
        P.as_text_list(P.field(e, "$.company")).alias("companies"),
        text("$.location.city").alias("city"), text("$.location.country").alias("country"),
        F.try_variant_get(e, "$.location.latitude", "double").alias("latitude"),
        F.try_variant_get(e, "$.location.longitude", "double").alias("longitude"),
        text("$.gbfs_href").alias("gbfs_href"),
        F.when(P.is_bool(ebikes), F.try_variant_get(ebikes, "$", "boolean")).alias("ebikes"),
    )


def catalog_changes(catalogs: DataFrame) -> DataFrame:
    """Networks added or removed between consecutive valid catalog documents.

    The document-level table holds one row per catalog fetch (one per ingest
    run), so ordering it in one window is cheap; the entry-level comparison is
    a pair of keyed anti-joins.
    """
    from pyspark.sql import Window

    docs = assess_catalogs(catalogs).where("valid").select("catalog_id", "fetched_at")
    prev = docs.withColumn("prev_id", F.lag("catalog_id").over(Window.orderBy("fetched_at", "catalog_id"))) \
        .where(F.col("prev_id").isNotNull()).select("catalog_id", "prev_id")
    entries = flatten_catalogs(catalogs).where(F.col("network_id").isNotNull()) \
        .select("catalog_id", "network_id").distinct()
    later = entries.join(prev, "catalog_id")
    earlier = entries.withColumnRenamed("catalog_id", "prev_id").join(prev, "prev_id")
    added = later.join(earlier, ["catalog_id", "prev_id", "network_id"], "left_anti") \
        .select("catalog_id", "network_id", F.lit("added").alias("change"))
    removed = earlier.join(later, ["catalog_id", "prev_id", "network_id"], "left_anti") \
        .select("catalog_id", "network_id", F.lit("removed").alias("change"))
    return added.unionByName(removed)


# --------------------------------------------------------------------------- health

def network_fetch_health(fetches: DataFrame) -> DataFrame:
    """Daily reliability of each network's feed; a fetch landed twice counts once."""
    verdicts = assess_fetches(fetches).select("fetch_id", "network", "run_at", "fetched_at", "http_status", "valid")
    status = F.col("http_status")
    return (
        verdicts.dropDuplicates(["fetch_id"]).groupBy("network", utc_date("run_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("fetches"),
             F.count_if(status.isNull()).alias("timeouts"),
             F.count_if(status.isNotNull() & (status != 200)).alias("http_errors"),
             F.count_if((status == 200) & ~F.col("valid")).alias("invalid"),
             F.count_if("valid").alias("ok"),
             F.avg(seconds_between("fetched_at", "run_at")).alias("avg_delay_seconds"))
        .withColumn("success_rate", F.col("ok").cast("double") / F.col("fetches").cast("double"))
        .select("network", "day", "fetches", "timeouts", "http_errors", "invalid", "ok", "success_rate",
                "avg_delay_seconds")
    )


# --------------------------------------------------------------------------- jobs

def _fetches(spark, dataset_dir):
    return tables.read_feed_fetches(spark, dataset_dir)


def select_networks_job(spark: SparkSession, dataset_dir: str, ids: Sequence[str] | None = None) -> DataFrame:
    """Fetches of an allow-list; by default the networks of the latest catalog fetch
    that list a city, as read from the dataset."""
    fetches = _fetches(spark, dataset_dir)
    if ids is None:
        ids = default_allow_list(spark, dataset_dir)
    return select_networks(fetches, ids)


def default_allow_list(spark: SparkSession, dataset_dir: str) -> list[str]:
    """Network ids listed by the latest valid catalog document (a list of a few
    dozen names, collected to build the IN list)."""
    flat = flatten_catalogs(tables.read_network_catalog(spark, dataset_dir))
    latest = flat.agg(F.max("catalog_id").alias("c")).first()["c"]
    if latest is None:
        return []
    return [r["network_id"] for r in flat.where(F.col("catalog_id") == latest).select("network_id").collect()]


def parse_feed_documents_job(spark, dataset_dir):
    return parse_feed_documents(_fetches(spark, dataset_dir))


def validate_feed_payloads_job(spark, dataset_dir):
    return validate_feed_payloads(_fetches(spark, dataset_dir))


def flatten_feed_stations_job(spark, dataset_dir):
    return flatten_feed_stations(_fetches(spark, dataset_dir))


def quarantine_snapshots_job(spark, dataset_dir):
    """Refused rows, also written to a quarantine table under the work folder."""
    from stationflow.session import fresh_work_dir

    out = fresh_work_dir(spark, "quarantine")
    quarantine_snapshots(_fetches(spark, dataset_dir)).write.parquet(out)
    return spark.read.parquet(out)


def ingest_failure_log_job(spark, dataset_dir):
    """The failure log, appended as JSON lines and read back."""
    from stationflow.session import fresh_work_dir

    out = fresh_work_dir(spark, "failures")
    ingest_failure_log(_fetches(spark, dataset_dir)).write.mode("append").json(out)
    return spark.read.schema(schemas.FAILURES).json(out)


def ingest_run_summary_job(spark, dataset_dir):
    return ingest_run_summary(_fetches(spark, dataset_dir))


def ingest_network_catalog_job(spark, dataset_dir):
    return flatten_catalogs(tables.read_network_catalog(spark, dataset_dir))


def network_catalog_changes_job(spark, dataset_dir):
    return catalog_changes(tables.read_network_catalog(spark, dataset_dir))


def network_fetch_health_job(spark, dataset_dir):
    return network_fetch_health(_fetches(spark, dataset_dir))


# --------------------------------------------------------------------------- appending lake rows

def lake_batch_in_file_order(lake: DataFrame) -> DataFrame:
    """Lake rows as a batch for the station table: typed times, extra kept,
    folder dropped, with their position in the files (path, then row index)."""
    from stationflow.functions.times import parse_instant

    return lake.select(
        *[parse_instant(c).alias(c) if c in ("timestamp", "ingestion_timestamp") else F.col(c)
          for c in schemas.STATION_COLUMNS],
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.row_index").alias("row_index"))


def append_new_snapshots(spark: SparkSession, lake: DataFrame, station_table: str) -> DataFrame:
    """Append lake rows whose key the station table does not hold yet, first row
    per key in file order, and return what was appended.

    The new rows are written once to a run folder before they are appended,
    so a rerun, which finds their keys stored, appends nothing.
    """
    batch = lake_batch_in_file_order(lake)
    stored = on_dates_of(read_stations(spark, station_table), batch)
    fresh = new_snapshots(batch, stored, order=["file_path", "row_index"])
    run_dir = f"{station_table.rstrip('/')}_runs/{uuid.uuid4().hex}"
    fresh.write.parquet(run_dir)
    appended = read_or_empty(spark, run_dir, schemas.STATION_TABLE)
    append_stations(appended, station_table)
    return appended


def append_new_snapshots_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Append the dataset's lake rows to a copy of its station table."""
    from stationflow.session import fresh_work_dir

    paths = seed_station_table(spark, dataset_dir, fresh_work_dir(spark, "append"))
    return append_new_snapshots(spark, tables.read_lake_table(spark, dataset_dir), paths.station_table)
