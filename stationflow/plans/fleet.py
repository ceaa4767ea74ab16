"""Reports on a city's fleet: capacity changes, network coverage, bikes over time
and the nearest station that can serve a rider.

A station is the pair (city, station_id). Rows are reduced to one per station
and day, half hour or station before anything else, so no later step grows
with how often a station reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.functions import payloads as P
from stationflow.functions import station as st
from stationflow.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros, utc_unix_date
from stationflow.operators.latest import last_per_key
from stationflow.plans.analytics import haversine_m, in_cells
from stationflow.plans.staging import STAGE_SQL, staged_lake
from stationflow.sources import tables

STATION = ["city", "station_id"]
HALF_HOUR = MICROS_PER_HOUR // 2

#: Grid cells for the search of the nearest station: each level's are four times as wide.
#: The widest holds the whole earth.
FINEST_CELL_M = 125.0
LEVELS = 10


def city_capacity_changes(station_days: DataFrame, staged: DataFrame, days: int = 7) -> DataFrame:
    """Dates on which a city's docks differ by more than a tenth from ``days`` days before.

    Capacity is the sum of each station's largest size of the day, over stored
    daily summaries and snapshots together. A city without any row on a date
    has capacity 0 then; one whose rows give no size has none and is left out.
    """
    reported = station_days.select(*STATION, utc_unix_date("date").alias("day"), F.col("max_slots").alias("slots")) \
        .unionByName(staged.select(*STATION, utc_unix_date("timestamp").alias("day"), "slots")) \
        .where(F.col("day").isNotNull())
    capacity = reported.groupBy(*STATION, "day").agg(F.max("slots").alias("slots")) \
        .groupBy("city", "day").agg(F.struct(F.sum("slots").alias("docks")).alias("now"))
    # Only dates with rows, or that many days after one, can show a change.
    later = capacity.select("city", (F.col("day") + days).alias("day"), F.col("now").alias("before"))
    both = capacity.unionByName(later, allowMissingColumns=True).groupBy("city", "day") \
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
    first, last = reported.agg(F.min("day")).scalar(), reported.agg(F.max("day")).scalar()

    def docks(side: str) -> Column:
        return F.when(F.col(side).isNull(), F.lit(0)).otherwise(F.col(f"{side}.docks"))

    change = F.col("capacity") - F.col("previous_capacity")
    return (both.where(F.col("day").between(first + days, last))
            .select("city", F.timestamp_micros(F.col("day").cast("long") * MICROS_PER_DAY).alias("date"),
                    docks("now").alias("capacity"), docks("before").alias("previous_capacity"))
            .where(F.abs(change) * 10 > F.col("previous_capacity"))
            .withColumn("change_percent", st.percent(change, "previous_capacity")))


CITY_CAPACITY_CHANGES_SQL = f"""
WITH reported AS (
    SELECT city, station_id, CAST(timezone('UTC', date) AS DATE) AS day, max_slots AS slots FROM station_days
    UNION ALL SELECT city, station_id, CAST("timestamp" AS DATE), slots FROM ({STAGE_SQL})),
stations AS (SELECT city, station_id, day, max(slots) AS slots FROM reported GROUP BY ALL),
known AS (SELECT city, day, sum(slots) AS capacity FROM stations GROUP BY ALL),
calendar AS (
    SELECT city, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
    FROM (SELECT DISTINCT city FROM reported), (SELECT min(day) AS lo, max(day) AS hi FROM reported)),
filled AS (
    SELECT c.city, c.day, CASE WHEN k.day IS NULL THEN 0 ELSE k.capacity END AS capacity
    FROM calendar c LEFT JOIN known k ON c.city = k.city AND c.day = k.day)
SELECT n.city, CAST(n.day AS TIMESTAMP) AS date, CAST(n.capacity AS BIGINT) AS capacity,
       CAST(p.capacity AS BIGINT) AS previous_capacity,
       CASE WHEN p.capacity <> 0 THEN 100.0 * (n.capacity - p.capacity)::DOUBLE / p.capacity END AS change_percent
FROM filled n JOIN filled p ON n.city = p.city AND n.day = p.day + 7
WHERE abs(n.capacity - p.capacity) * 10 > p.capacity
"""


def network_coverage(documents: DataFrame, station_table: DataFrame, hours: int = 24) -> DataFrame:
    """Per network, the stations its documents list and those the table has seen of late.

    Late means within ``hours`` of the table's newest ingestion. Bodies that
    are not JSON and stations without a text id or city list nothing.
    """
    def text(value: Column) -> Column:
        return F.when(P.is_text(value), F.try_variant_get(value, "$", "string"))

    parsed = documents.select("network", P.field(P.parse("body"), "$.network").alias("net"))
    ids = F.transform(P.elements(P.field(F.col("net"), "$.stations")), lambda s: text(P.field(s, "$.id")))
    listed = parsed.select("network", text(P.field(F.col("net"), "$.location.city")).alias("city"),
                           F.explode_outer(ids).alias("id")) \
        .select("network", "city", F.when(F.col("city").isNotNull(), F.col("id")).alias("station_id")).distinct()
    newest = station_table.agg(F.max(epoch_micros("ingestion_timestamp"))).scalar()
    seen = station_table.where(epoch_micros("ingestion_timestamp") > newest - hours * MICROS_PER_HOUR) \
        .select(*STATION).distinct().withColumn("seen", F.lit(True))
    dropped = F.when(F.col("seen").isNull(), F.col("station_id"))
    return listed.join(seen, STATION, "left").groupBy("network").agg(
        F.count("station_id").alias("listed_stations"), F.count("seen").alias("seen_stations"),
        F.array_sort(F.collect_set(dropped)).alias("dropped_stations"))


def city_bikes_timeline(staged: DataFrame) -> DataFrame:
    """Bikes in each city's docks at every half hour, each station holding its last known count.

    Stations are reduced to their last count per half hour and then to the
    changes between those, which add up to the city's totals.
    """
    time = epoch_micros("timestamp")
    counts = staged.where(F.col("free_bikes").isNotNull() & time.isNotNull()) \
        .withColumn("at", time + F.pmod(-time, F.lit(HALF_HOUR)))
    held = last_per_key(counts, [*STATION, "at"], st.CITY_STATION_ORDER, ["free_bikes"])
    before = F.lag("free_bikes").over(Window.partitionBy(*STATION).orderBy("at"))
    changes = held.withColumn("before", before).select(
        "city", "at", F.col("before").isNull().cast("long").alias("stations"),
        (F.col("free_bikes") - F.coalesce("before", F.lit(0))).alias("free_bikes"),
        ((F.col("free_bikes") == 0).cast("long") - F.coalesce((F.col("before") == 0).cast("long"), F.lit(0))).alias("empty_stations"))
    totals = ["stations", "free_bikes", "empty_stations"]
    end = staged.agg(F.max(time)).scalar()
    instants = Window.partitionBy("city").orderBy("at")
    until = F.coalesce(F.lead("at").over(instants) - HALF_HOUR, end - F.pmod(end, F.lit(HALF_HOUR)))
    return (changes.where(F.col("at") <= end).groupBy("city", "at").agg(*[F.sum(c).alias(c) for c in totals])
            .select("city", "at", until.alias("until"), *[F.sum(c).over(instants).alias(c) for c in totals])
            .select("city", F.explode(F.sequence("at", "until", F.lit(HALF_HOUR))).alias("at"), *totals)
            .select("city", F.timestamp_micros("at").alias("instant"), *totals))


CITY_BIKES_TIMELINE_SQL = f"""
WITH staged AS ({STAGE_SQL}),
instants AS (
    SELECT unnest(generate_series(time_bucket(INTERVAL 30 MINUTE, min("timestamp")), max("timestamp"), INTERVAL 30 MINUTE)) AS instant
    FROM staged),
held AS (
    SELECT city, station_id, "timestamp", arg_max(free_bikes, (ingestion_timestamp, free_bikes)) AS free_bikes
    FROM staged WHERE free_bikes IS NOT NULL GROUP BY ALL),
stations AS (SELECT DISTINCT city, station_id FROM held),
asked AS (SELECT * FROM stations, instants WHERE instant >= (SELECT min("timestamp") FROM staged))
SELECT a.city, a.instant, count(*) AS stations, CAST(sum(h.free_bikes) AS BIGINT) AS free_bikes,
       count(*) FILTER (h.free_bikes = 0) AS empty_stations
FROM asked a ASOF JOIN held h ON a.city = h.city AND a.station_id = h.station_id AND a.instant >= h."timestamp"
GROUP BY ALL
"""


def _in_cells(places: DataFrame, level: Column, around: bool = False) -> DataFrame:
    """Places with their cell of a level, or that and all cells next to it."""
    width = F.lit(FINEST_CELL_M) * F.pow(F.lit(4.0), F.col("level"))
    return in_cells(places.withColumn("level", level), width, around)


def nearest_available_station(staged: DataFrame) -> DataFrame:
    """For each station that is empty or full now, the nearest in its city with a bike or a free dock.

    One station of each grid cell, on all levels, first bounds how far the
    nearest can be; then only cells of about that width are searched.
    """
    row = F.struct("timestamp", "ingestion_timestamp", "free_bikes", "empty_slots", "latitude", "longitude")
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    stations = staged.groupBy(*STATION).agg(F.max(row).alias("now"), F.max(F.when(placed, row)).alias("place")) \
        .select(*STATION, "now.free_bikes", "now.empty_slots", "place.latitude", "place.longitude") \
        .withColumn("status", st.status())
    seekers = stations.where(F.col("status") != "Healthy").select(*STATION, "status", "latitude", "longitude")
    serves = F.array_compact(F.array(F.when(F.col("free_bikes") > 0, "Empty"), F.when(F.col("empty_slots") > 0, "Full")))
    offers = stations.where(F.col("latitude").isNotNull()) \
        .select("city", F.explode(serves).alias("status"), F.col("station_id").alias("id"), "latitude", "longitude")

    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))
    cell = ["city", "status", "level", "x", "y", "z"]
    offered = _in_cells(offers, levels).select(*cell, F.struct("id", "latitude", "longitude").alias("offer"))
    distance = haversine_m("latitude", "longitude", "offer.latitude", "offer.longitude")
    located = seekers.where(F.col("latitude").isNotNull())
    bounds = _in_cells(located, levels).join(offered.groupBy(*cell).agg(F.min("offer").alias("offer")), cell) \
        .groupBy(*STATION, "status", "latitude", "longitude").agg(F.min(distance).alias("bound"))
    wide_enough = F.greatest(F.lit(0), F.ceil(F.log(4.0, F.col("bound") * 1.000001 / FINEST_CELL_M))).cast("int")
    nearest = _in_cells(bounds, wide_enough, around=True).join(offered, cell) \
        .groupBy(*STATION).agg(F.min(F.struct(distance.alias("m"), "offer.id")).alias("nearest"))
    return seekers.join(nearest, STATION, "left").select(
        *STATION, "status", F.col("nearest.id").alias("nearest_station_id"), F.col("nearest.m").alias("distance_m"))


def city_capacity_changes_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return city_capacity_changes(tables.read_table(spark, dataset_dir, "station_days"), staged_lake(spark, dataset_dir))


def network_coverage_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return network_coverage(tables.read_table(spark, dataset_dir, "network_documents"),
                            tables.read_station_table(spark, dataset_dir))


def city_bikes_timeline_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return city_bikes_timeline(staged_lake(spark, dataset_dir))


def nearest_available_station_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return nearest_available_station(staged_lake(spark, dataset_dir))
