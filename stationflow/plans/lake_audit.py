"""Lake maintenance and audits: compaction, late rows, duplicates, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow import schemas
from stationflow.functions.times import parse_instant
from stationflow.sources import tables, versioned

KEY = ["city", "station_id", "timestamp"]
VALUE_COLUMNS = ["name", "latitude", "longitude", "free_bikes", "empty_slots", "slots", "ingestion_timestamp", "extra"]


def typed_lake(lake: DataFrame) -> DataFrame:
    """Lake rows with both times as instants; all other columns as stored."""
    return lake.withColumn("timestamp", parse_instant("timestamp")) \
        .withColumn("ingestion_timestamp", parse_instant("ingestion_timestamp"))


# --------------------------------------------------------------------------- late rows

def with_lateness(lake: DataFrame) -> DataFrame:
    """Rows (lake_folder, timestamp as an instant, others) with high_water_mark and ``late``: whether staging skipped them.

    Folders are staged in ascending order; the mark before a folder is the
    greatest timestamp of all earlier folders. The folder table has one row
    per day folder, so it is ordered in one window and broadcast back.
    """
    folders = lake.groupBy("lake_folder").agg(F.max("timestamp").alias("folder_max"))
    earlier = Window.orderBy("lake_folder").rowsBetween(Window.unboundedPreceding, -1)
    marks = folders.select("lake_folder", F.max("folder_max").over(earlier).alias("high_water_mark"))
    late = F.coalesce(F.col("timestamp") <= F.col("high_water_mark"), F.lit(False))
    return lake.join(F.broadcast(marks), "lake_folder").withColumn("late", late)


def late_rows_audit(lake: DataFrame) -> DataFrame:
    """Per day folder, how many rows a high-water-mark staging run would skip."""
    joined = with_lateness(typed_lake(lake).select("lake_folder", "timestamp"))
    return joined.groupBy("lake_folder", "high_water_mark").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late_rows")) \
        .select("lake_folder", "rows", "late_rows", "high_water_mark")


LAKE_LATE_ROWS_AUDIT_SQL = """
WITH s AS (SELECT lake_folder, CAST(replace("timestamp", 'Z', '') AS TIMESTAMP) AS ts FROM lake_snapshots),
f AS (SELECT lake_folder, max(ts) AS m FROM s GROUP BY 1),
k AS (SELECT lake_folder, max(m) OVER (ORDER BY lake_folder ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hwm
      FROM f)
SELECT s.lake_folder, count(*) AS rows, count(*) FILTER (WHERE s.ts <= k.hwm) AS late_rows, k.hwm AS high_water_mark
FROM s JOIN k USING (lake_folder) GROUP BY s.lake_folder, k.hwm
"""


# --------------------------------------------------------------------------- duplicates

def duplicate_keys_audit(lake: DataFrame) -> DataFrame:
    """Keys (city, station_id, timestamp) stored more than once, with their copies
    and distinct versions over all columns.

    Two combinable aggregations: distinct rows with their counts, then per key.
    """
    rows = typed_lake(lake)
    cols = rows.columns
    per_row = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return per_row.groupBy(*KEY).agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions")) \
        .where(F.col("copies") >= 2)


LAKE_DUPLICATE_AUDIT_SQL = """
WITH s AS (SELECT * REPLACE (CAST(replace("timestamp", 'Z', '') AS TIMESTAMP) AS "timestamp",
                             CAST(replace(ingestion_timestamp, 'Z', '') AS TIMESTAMP) AS ingestion_timestamp)
           FROM lake_snapshots),
d AS (SELECT *, count(*) AS n FROM s GROUP BY ALL)
SELECT city, station_id, "timestamp", CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions
FROM d GROUP BY 1, 2, 3 HAVING sum(n) >= 2
"""


# --------------------------------------------------------------------------- reconciliation

def reconcile(lake: DataFrame, table: DataFrame) -> DataFrame:
    """Keys where the lake and the station table disagree over the table's ingestion window.

    'missing_in_lake', 'extra_in_lake', or 'mismatch' when some lake row of the
    key differs from the table's row (NULLs equal). Copies of an equal row are
    a clean match. The window bounds are a scalar subquery.
    """
    bounds = table.agg(F.min("ingestion_timestamp").alias("lo"), F.max("ingestion_timestamp").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    its = F.col("ingestion_timestamp")
    lake_rows = typed_lake(lake).where(its.between(lo, hi)).select(*KEY, *VALUE_COLUMNS).distinct()
    table_rows = table.where(its.between(lo, hi)).select(*KEY, *[F.col(c).alias(f"t_{c}") for c in VALUE_COLUMNS],
                                                          F.lit(True).alias("in_table"))
    lake_rows = lake_rows.withColumn("in_lake", F.lit(True))
    j = lake_rows.join(table_rows, KEY, "full_outer")
    same = F.lit(True)
    for c in VALUE_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"t_{c}"))
    per_key = j.groupBy(*KEY).agg(
        F.max(F.coalesce("in_lake", F.lit(False))).alias("l"), F.max(F.coalesce("in_table", F.lit(False))).alias("t"),
        F.max(F.when(F.col("in_lake") & F.col("in_table"), ~same).otherwise(F.lit(False))).alias("differs"))
    status = (F.when(~F.col("l"), "missing_in_lake").when(~F.col("t"), "extra_in_lake")
              .when(F.col("differs"), "mismatch"))
    return per_key.select(*KEY, status.alias("status")).where(F.col("status").isNotNull())


LAKE_TABLE_RECONCILIATION_SQL = """
WITH t AS (SELECT city, station_id, timezone('UTC', "timestamp") AS "timestamp", name, latitude, longitude,
                  free_bikes, empty_slots, slots, timezone('UTC', ingestion_timestamp) AS ingestion_timestamp, extra
           FROM station_rows),
b AS (SELECT min(ingestion_timestamp) AS lo, max(ingestion_timestamp) AS hi FROM t),
l AS (SELECT DISTINCT city, station_id, CAST(replace("timestamp", 'Z', '') AS TIMESTAMP) AS "timestamp", name,
             latitude, longitude, free_bikes, empty_slots, slots,
             CAST(replace(ingestion_timestamp, 'Z', '') AS TIMESTAMP) AS ingestion_timestamp, extra
      FROM lake_snapshots),
lw AS (SELECT l.* FROM l, b WHERE l.ingestion_timestamp BETWEEN b.lo AND b.hi),
j AS (SELECT coalesce(lw.city, t.city) AS city, coalesce(lw.station_id, t.station_id) AS station_id,
             coalesce(lw."timestamp", t."timestamp") AS "timestamp",
             lw.city IS NOT NULL AS in_lake, t.city IS NOT NULL AS in_table,
             (lw.name IS DISTINCT FROM t.name OR lw.latitude IS DISTINCT FROM t.latitude
              OR lw.longitude IS DISTINCT FROM t.longitude OR lw.free_bikes IS DISTINCT FROM t.free_bikes
              OR lw.empty_slots IS DISTINCT FROM t.empty_slots OR lw.slots IS DISTINCT FROM t.slots
              OR lw.ingestion_timestamp IS DISTINCT FROM t.ingestion_timestamp
              OR lw.extra IS DISTINCT FROM t.extra) AS differs
      FROM lw FULL OUTER JOIN t ON lw.city = t.city AND lw.station_id = t.station_id AND lw."timestamp" = t."timestamp"),
k AS (SELECT city, station_id, "timestamp", bool_or(in_lake) AS l, bool_or(in_table) AS tb,
             bool_or(in_lake AND in_table AND differs) AS d
      FROM j GROUP BY 1, 2, 3)
SELECT city, station_id, "timestamp",
       CASE WHEN NOT l THEN 'missing_in_lake' WHEN NOT tb THEN 'extra_in_lake' ELSE 'mismatch' END AS status
FROM k WHERE NOT l OR NOT tb OR d
"""


# --------------------------------------------------------------------------- compaction

def folder_parts(lake: DataFrame) -> DataFrame:
    """``year, month, day`` partition values from a ``YYYY/MM/DD`` lake folder name."""
    parts = F.split("lake_folder", "/")
    return lake.withColumns({"year": parts[0].cast("int"), "month": parts[1].cast("int"),
                             "day": parts[2].cast("int")})


def read_lake_version(spark: SparkSession, root: str) -> DataFrame:
    """The live version of a versioned lake, with ``lake_folder`` rebuilt from its folders."""
    path = versioned.current_version(spark, root)
    if path is None:
        return spark.createDataFrame([], schemas.LAKE_TABLE)
    full = T.StructType([f for f in schemas.LAKE_TABLE.fields if f.name != "lake_folder"]
                        + [T.StructField(c, T.IntegerType()) for c in ("year", "month", "day")])
    df = spark.read.schema(full).option("basePath", path).parquet(path)
    folder = F.format_string("%04d/%02d/%02d", "year", "month", "day")
    return df.withColumn("lake_folder", folder).select(*schemas.LAKE_COLUMNS)


def write_lake_version(spark: SparkSession, lake: DataFrame, root: str, max_records_per_file: int | None = None,
                       gather: bool = True) -> str:
    """Write rows (with ``lake_folder``) into a new version of a versioned lake and publish it.

    With ``gather``, the rows of a folder are brought together first, so a
    large folder is written by several tasks as several large files and small
    ones by one task; without it, each input partition writes its own files.
    """
    path = versioned.new_version_path(root)
    rows = folder_parts(lake).drop("lake_folder")
    if gather:
        rows = rows.hint("rebalance", "year", "month", "day")
    writer = rows.write.partitionBy("year", "month", "day")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    versioned.publish_version(spark, root, path)
    return path


def compact_lake(spark: SparkSession, root: str, target_rows_per_file: int = 1_000_000) -> str:
    """Rewrite the live version of a versioned lake into few large files per day folder, none with more rows than the target.

    Rows and folders are unchanged. The rewrite goes to a new version that is
    published with one pointer swap, so readers see the old files or the new
    ones, never both. Opening small files is most of the work, so each is
    read once only.
    """
    return write_lake_version(spark, read_lake_version(spark, root), root, max_records_per_file=target_rows_per_file)


# --------------------------------------------------------------------------- jobs

def lake_late_rows_audit_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return late_rows_audit(tables.read_lake_table(spark, dataset_dir))


def lake_duplicate_audit_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return duplicate_keys_audit(tables.read_lake_table(spark, dataset_dir))


def lake_table_reconciliation_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return reconcile(tables.read_lake_table(spark, dataset_dir), tables.read_station_table(spark, dataset_dir))



LAKE_ROWS_SQL = "SELECT * FROM lake_snapshots"

DISTINCT_LAKE_ROWS_SQL = "SELECT DISTINCT * FROM lake_snapshots"
