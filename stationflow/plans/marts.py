"""The ten analytical marts over staged snapshots.

Each mart is a pure ``DataFrame -> DataFrame`` function of staged rows (or of
another mart), plus a job function ``<mart>_job(spark, dataset_dir)`` that
stages the dataset's lake table and builds it. ``as_of`` replaces "today" so
that a rebuild is reproducible.

Days, hours and weekdays are UTC and are computed without the session time
zone. Stations are keyed on ``station_id`` alone, as the marts have always
been, so an id used in several cities is one station here; the
``station_key`` parameter adds the city where a caller wants them apart.

The ``*_SQL`` constants state each mart in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import station as st
from stationflow.functions.times import (
    instant_at, utc_day_of_week, utc_hour, utc_midnight, utc_midnight_micros,
)
from stationflow.operators.latest import last_per_key
from stationflow.operators.sequence import WEIGHT, adjacent, collapse_copies
from stationflow.plans.staging import STAGE_SQL, staged_lake

#: The last day of the datasets that the ``_job`` functions read.
AS_OF = _dt.date(2024, 3, 28)

MART_NAMES = [
    "daily_city_metrics", "city_hourly_trends", "station_health_latest", "station_velocity",
    "commuter_flow", "fleet_size_daily", "rebalancing_needs", "station_anomalies",
    "station_personas", "neighborhood_density",
]

#: The columns that tell the rows of each mart apart.
MART_KEYS = {
    "daily_city_metrics": ["city", "date"],
    "city_hourly_trends": ["city", "day_of_week", "hour_of_day"],
    "station_health_latest": ["station_id"],
    "station_velocity": ["station_id", "name", "city", "date"],
    "commuter_flow": ["station_id", "name", "city", "latitude", "longitude"],
    "fleet_size_daily": ["city", "date"],
    "rebalancing_needs": ["station_id", "name", "city", "latitude", "longitude"],
    "station_anomalies": ["station_id"],
    "station_personas": ["station_id", "name", "city"],
    "neighborhood_density": ["city", "grid_lat", "grid_lon"],
}

HEALTH_COLUMNS = ["station_id", "name", "city", "latitude", "longitude", "free_bikes", "empty_slots",
                  "slots", "last_updated", "status"]
VELOCITY_COLUMNS = ["station_id", "name", "city", "date", "estimated_rentals", "estimated_returns",
                    "total_velocity"]


# --------------------------------------------------------------------------- M1

def daily_city_metrics(staged: DataFrame) -> DataFrame:
    """Per city and UTC day: distinct reporting stations, mean bikes and docks, peak bikes.

    Means are over rows, so a station that reports more often weighs more.
    Ordered by date descending, then city.
    """
    return (
        staged.groupBy("city", utc_midnight("timestamp").alias("date"))
        .agg(F.count_distinct("station_id").alias("total_stations"),
             F.avg("free_bikes").alias("avg_free_bikes"),
             F.avg("empty_slots").alias("avg_empty_slots"),
             F.max("free_bikes").alias("max_free_bikes"))
        .orderBy(F.col("date").desc(), F.col("city").asc_nulls_last())
    )


DAILY_CITY_METRICS_SQL = f"""
WITH staged AS ({STAGE_SQL})
SELECT city, date_trunc('day', "timestamp") AS date,
       count(DISTINCT station_id) AS total_stations,
       avg(free_bikes) AS avg_free_bikes, avg(empty_slots) AS avg_empty_slots,
       max(free_bikes) AS max_free_bikes
FROM staged GROUP BY 1, 2 ORDER BY date DESC, city
"""


# --------------------------------------------------------------------------- M2

def city_hourly_trends(staged: DataFrame) -> DataFrame:
    """Weekday (Sunday = 0) by hour profile of mean bikes and docks per city."""
    return (
        staged.groupBy("city", utc_day_of_week("timestamp").alias("day_of_week"),
                       utc_hour("timestamp").alias("hour_of_day"))
        .agg(F.avg("free_bikes").alias("avg_free_bikes"), F.avg("empty_slots").alias("avg_empty_slots"))
    )


CITY_HOURLY_TRENDS_SQL = f"""
WITH staged AS ({STAGE_SQL})
SELECT city, CAST(dayofweek("timestamp") AS INTEGER) AS day_of_week,
       CAST(hour("timestamp") AS INTEGER) AS hour_of_day,
       avg(free_bikes) AS avg_free_bikes, avg(empty_slots) AS avg_empty_slots
FROM staged GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------- M3

def station_health_latest(staged: DataFrame, station_key: Sequence[str] = ("station_id",)) -> DataFrame:
    """Each station's newest snapshot, however old, with its status.

    The newest row is picked by an aggregation (see ``last_per_key``), which
    combines on the map side.
    """
    keys = list(station_key)
    order = st.SNAPSHOT_ORDER + st.SNAPSHOT_TIEBREAK
    payload = [c for c in ["station_id", "name", "city", "latitude", "longitude", "free_bikes",
                           "empty_slots", "slots", "timestamp"] if c not in keys]
    latest = last_per_key(staged, keys, [c for c in order if c not in keys], payload)
    return latest.select(
        "station_id", "name", "city", "latitude", "longitude", "free_bikes", "empty_slots", "slots",
        F.col("timestamp").alias("last_updated"), st.status().alias("status"),
    )


STATION_HEALTH_LATEST_SQL = f"""
WITH staged AS ({STAGE_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY "timestamp" DESC NULLS LAST,
         ingestion_timestamp DESC NULLS LAST, city DESC NULLS LAST, free_bikes DESC NULLS LAST) AS rn
  FROM staged)
SELECT station_id, name, city, latitude, longitude, free_bikes, empty_slots, slots,
       "timestamp" AS last_updated,
       CASE WHEN free_bikes = 0 THEN 'Empty' WHEN empty_slots = 0 THEN 'Full' ELSE 'Healthy' END AS status
FROM ranked WHERE rn = 1
"""


# --------------------------------------------------------------------------- M4

def _pairs(staged: DataFrame, keys: Sequence[str], extra: Sequence[str], bucket,
           keep_bucket: str | None = None) -> DataFrame:
    """Distinct snapshots of each sequence with the bike count of the row before.

    Exact copies are folded into one row with a weight; ``self_pairs`` is the
    number of copy-to-copy pairs the row stands for (their deltas are 0, but
    they make the row's group exist when its count is known).
    """
    order = [c for c in st.SNAPSHOT_ORDER + st.SNAPSHOT_TIEBREAK if c not in keys]
    cols = list(dict.fromkeys([*keys, *order, *extra]))
    distinct = collapse_copies(staged.select(*cols), cols)
    paired = adjacent(distinct, keys, order, ["free_bikes"], bucket, keep_bucket=keep_bucket)
    rentals, returns = st.falls_and_rises(F.col("prev_free_bikes"), F.col("free_bikes"))
    real_pair = F.col("has_prev") & F.col("prev_free_bikes").isNotNull()
    self_pairs = F.when(F.col("free_bikes").isNotNull(), F.col(WEIGHT) - 1).otherwise(F.lit(0))
    return paired.select(
        *cols, *([keep_bucket] if keep_bucket else []),
        F.when(real_pair, rentals).otherwise(F.lit(0)).alias("rentals"),
        F.when(real_pair, returns).otherwise(F.lit(0)).alias("returns"),
        (F.when(real_pair, 1).otherwise(0) + self_pairs).alias("pairs"),
    )


def station_velocity(staged: DataFrame, station_key: Sequence[str] = ("station_id",)) -> DataFrame:
    """Estimated daily rentals (falls in bikes) and returns (rises) per station.

    Each snapshot pairs with the station's previous one, across midnight and
    gaps of any length; a pair belongs to the later snapshot's name, city and
    UTC day. Rows without a previous count are dropped.
    """
    keys = list(station_key)
    # The sequence is split by UTC day, which is also the mart's date: grouping
    # on the kept bucket column reuses the window's partitioning.
    pairs = _pairs(staged, keys, [], utc_midnight("timestamp"), keep_bucket="date")
    return (
        pairs.where(F.col("pairs") > 0)
        .groupBy("station_id", "name", "city", "date")
        .agg(F.sum("rentals").alias("estimated_rentals"), F.sum("returns").alias("estimated_returns"))
        .withColumn("total_velocity", F.col("estimated_rentals") + F.col("estimated_returns"))
    )


_DUCK_ORDER = '"timestamp" NULLS FIRST, ingestion_timestamp NULLS FIRST, city NULLS FIRST, free_bikes NULLS FIRST'

STATION_VELOCITY_SQL = f"""
WITH staged AS ({STAGE_SQL}),
p AS (
  SELECT *, lag(free_bikes) OVER (PARTITION BY station_id ORDER BY {_DUCK_ORDER}) AS prev
  FROM staged)
SELECT station_id, name, city, date_trunc('day', "timestamp") AS date,
       CAST(sum(CASE WHEN prev > free_bikes THEN prev - free_bikes ELSE 0 END) AS BIGINT) AS estimated_rentals,
       CAST(sum(CASE WHEN free_bikes > prev THEN free_bikes - prev ELSE 0 END) AS BIGINT) AS estimated_returns,
       CAST(sum(CASE WHEN prev > free_bikes THEN prev - free_bikes ELSE 0 END)
          + sum(CASE WHEN free_bikes > prev THEN free_bikes - prev ELSE 0 END) AS BIGINT) AS total_velocity
FROM p WHERE prev IS NOT NULL
GROUP BY 1, 2, 3, 4
"""


# --------------------------------------------------------------------------- M5

def commuter_flow(staged: DataFrame, hours: tuple[int, int] = (7, 9), ratio: float = 1.5,
                  station_key: Sequence[str] = ("station_id",)) -> DataFrame:
    """Morning sources, sinks and neutral stations from 07:00-09:59 UTC rentals and returns.

    Rows outside the hours are dropped before pairing, and pairs never cross
    a UTC day. ``ratio`` is compared strictly, in exact arithmetic.
    """
    keys = list(station_key)
    lo, hi = hours
    morning = staged.where(utc_hour("timestamp").between(lo, hi))
    day = "flow_day_"
    morning = morning.withColumn(day, utc_midnight("timestamp"))
    pairs = _pairs(morning, [*keys, day], ["latitude", "longitude"], None)
    totals = (
        pairs.where(F.col("pairs") > 0)
        .groupBy("station_id", "name", "city", "latitude", "longitude")
        .agg(F.sum("rentals").alias("total_morning_rentals"), F.sum("returns").alias("total_morning_returns"))
    )
    num, den = _ratio_terms(ratio)
    r, t = F.col("total_morning_rentals"), F.col("total_morning_returns")
    category = (F.when(r * den > t * num, "Morning Source (Residential)")
                .when(t * den > r * num, "Morning Sink (Commercial)")
                .otherwise("Neutral"))
    return totals.withColumn("flow_category", category)


def _ratio_terms(ratio: float) -> tuple[int, int]:
    """``ratio`` as an exact fraction num/den (from its decimal text, so 1.5 is
    3/2), so 'a > ratio * b' becomes 'a * den > b * num' in integers."""
    from fractions import Fraction

    frac = Fraction(str(ratio))
    return frac.numerator, frac.denominator


COMMUTER_FLOW_SQL = f"""
WITH staged AS ({STAGE_SQL}),
m AS (SELECT * FROM staged WHERE hour("timestamp") BETWEEN 7 AND 9),
p AS (
  SELECT *, lag(free_bikes) OVER (PARTITION BY station_id, date_trunc('day', "timestamp")
                                  ORDER BY {_DUCK_ORDER}) AS prev
  FROM m),
t AS (
  SELECT station_id, name, city, latitude, longitude,
         CAST(sum(CASE WHEN prev > free_bikes THEN prev - free_bikes ELSE 0 END) AS BIGINT) AS total_morning_rentals,
         CAST(sum(CASE WHEN free_bikes > prev THEN free_bikes - prev ELSE 0 END) AS BIGINT) AS total_morning_returns
  FROM p WHERE prev IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN 2 * total_morning_rentals > 3 * total_morning_returns THEN 'Morning Source (Residential)'
               WHEN 2 * total_morning_returns > 3 * total_morning_rentals THEN 'Morning Sink (Commercial)'
               ELSE 'Neutral' END AS flow_category
FROM t
"""


# --------------------------------------------------------------------------- M6

def fleet_size_daily(staged: DataFrame) -> DataFrame:
    """Per city and UTC day: the sum of each station's largest capacity that day."""
    per_station = (
        staged.groupBy("city", "station_id", utc_midnight("timestamp").alias("date"))
        .agg(F.max("slots").alias("station_capacity"))
    )
    return (
        per_station.groupBy("city", "date")
        .agg(F.sum("station_capacity").cast("long").alias("total_city_fleet_capacity"),
             F.count(F.lit(1)).alias("active_stations"))
        .orderBy(F.col("date").desc(), F.col("city").asc_nulls_last())
    )


FLEET_SIZE_DAILY_SQL = f"""
WITH staged AS ({STAGE_SQL}),
s AS (SELECT city, station_id, date_trunc('day', "timestamp") AS date, max(slots) AS cap
      FROM staged GROUP BY 1, 2, 3)
SELECT city, date, CAST(sum(cap) AS BIGINT) AS total_city_fleet_capacity,
       count(*) AS active_stations
FROM s GROUP BY 1, 2 ORDER BY date DESC, city
"""


# --------------------------------------------------------------------------- M7

def rebalancing_needs(staged: DataFrame, as_of: _dt.date | str | None = None, days: int = 7) -> DataFrame:
    """Share of recent snapshots in which each station was empty or full.

    Covers everything from UTC midnight ``days`` days before ``as_of`` on,
    with no upper bound. NULL counts add only to the total.
    """
    cutoff = instant_at(utc_midnight_micros(as_of, days))
    return (
        staged.where(F.col("timestamp") >= cutoff)
        .groupBy("station_id", "name", "city", "latitude", "longitude")
        .agg(F.count(F.lit(1)).alias("total_snapshots"),
             F.count_if(F.col("free_bikes") == 0).alias("empty_snapshots"),
             F.count_if(F.col("empty_slots") == 0).alias("full_snapshots"))
        .withColumn("percent_empty", st.percent("empty_snapshots", "total_snapshots"))
        .withColumn("percent_full", st.percent("full_snapshots", "total_snapshots"))
    )


REBALANCING_NEEDS_SQL = f"""
WITH staged AS ({STAGE_SQL})
SELECT station_id, name, city, latitude, longitude, count(*) AS total_snapshots,
       count(*) FILTER (WHERE free_bikes = 0) AS empty_snapshots,
       count(*) FILTER (WHERE empty_slots = 0) AS full_snapshots,
       100.0 * count(*) FILTER (WHERE free_bikes = 0) / count(*) AS percent_empty,
       100.0 * count(*) FILTER (WHERE empty_slots = 0) / count(*) AS percent_full
FROM staged WHERE "timestamp" >= TIMESTAMP '2024-03-21 00:00:00'
GROUP BY ALL
"""


# --------------------------------------------------------------------------- M8

def hourly_baseline(staged: DataFrame, before, keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Per station and UTC hour, over rows before ``before``: count, sum and sum of squares
    of the known bike counts, their mean and sample deviation."""
    fb = F.col("free_bikes").cast("long")
    return (
        staged.where(F.col("timestamp") < before)
        .groupBy(*keys, utc_hour("timestamp").alias("hour"))
        .agg(F.count("free_bikes").alias("n"), F.sum(fb).alias("s"), F.sum(fb * fb).alias("q"),
             F.avg("free_bikes").alias("historical_avg_for_hour"),
             F.stddev_samp("free_bikes").alias("stddev_bikes"))
    )


def score_anomalies(latest: DataFrame, baseline: DataFrame, z: float = 2.0,
                    keys: Sequence[str] = ("station_id",)) -> DataFrame:
    """Join latest rows to the baseline of their hour and keep |z| strictly above ``z``.

    The threshold test runs in exact integer arithmetic on the count n, sum S
    and sum of squares Q: with x the current count, |z| > k holds exactly when
    nQ - S^2 > 0 and (nx - S)^2 (n - 1) > k^2 n (nQ - S^2).
    """
    joined = latest.withColumn("hour", utc_hour("last_updated")).join(baseline, [*list(keys), "hour"], "inner")
    dec = "decimal(38,0)"
    n, s, q = F.col("n").cast(dec), F.col("s").cast(dec), F.col("q").cast(dec)
    x = F.col("free_bikes").cast(dec)
    num, den = _ratio_terms(z)
    spread = n * q - s * s
    lhs = (n * x - s) * (n * x - s) * (n - F.lit(1)) * F.lit(den * den).cast(dec)
    rhs = F.lit(num * num).cast(dec) * n * spread
    exceeds = (spread > 0) & (lhs > rhs)
    score = F.when(F.col("stddev_bikes") == 0, F.lit(0.0)).otherwise(
        F.abs(F.col("free_bikes") - F.col("historical_avg_for_hour")) / F.col("stddev_bikes"))
    return joined.where(exceeds).select(
        "station_id", "name", "city", F.col("free_bikes").alias("current_bikes"),
        "historical_avg_for_hour", "stddev_bikes", score.alias("z_score"),
    )


def station_anomalies(staged: DataFrame, latest: DataFrame, as_of: _dt.date | str | None = None,
                      z: float = 2.0) -> DataFrame:
    """Stations whose latest bike count is far from their usual count for that hour.

    The baseline covers rows before UTC midnight of ``as_of``.
    """
    baseline = hourly_baseline(staged, instant_at(utc_midnight_micros(as_of)))
    return score_anomalies(latest, baseline, z)


STATION_ANOMALIES_SQL = f"""
WITH staged AS ({STAGE_SQL}),
latest AS ({STATION_HEALTH_LATEST_SQL.replace(f"WITH staged AS ({STAGE_SQL}),", "WITH")}),
b AS (
  SELECT station_id, hour("timestamp") AS h, count(free_bikes) AS n,
         sum(CAST(free_bikes AS HUGEINT)) AS s, sum(CAST(free_bikes AS HUGEINT) * free_bikes) AS q,
         avg(free_bikes) AS mean, stddev_samp(free_bikes) AS sd
  FROM staged WHERE "timestamp" < TIMESTAMP '2024-03-28 00:00:00' GROUP BY 1, 2)
SELECT l.station_id, l.name, l.city, l.free_bikes AS current_bikes, b.mean AS historical_avg_for_hour,
       b.sd AS stddev_bikes,
       CASE WHEN b.sd = 0 THEN 0.0 ELSE abs(l.free_bikes - b.mean) / b.sd END AS z_score
FROM latest l JOIN b ON l.station_id = b.station_id AND hour(l.last_updated) = b.h
WHERE b.n * b.q - b.s * b.s > 0
  AND (b.n * l.free_bikes - b.s) * (b.n * l.free_bikes - b.s) * (b.n - 1) > 4 * b.n * (b.n * b.q - b.s * b.s)
"""


# --------------------------------------------------------------------------- M9

def station_personas(velocity: DataFrame, ratio: float = 1.5) -> DataFrame:
    """Commuter, Tourist/Recreational or Balanced from mean weekday and weekend velocity.

    A day type's activity is the velocity summed over its days with a
    velocity row, divided by the number of those days; a missing type is 0.
    Velocity rows are unique per station, name, city and date, so counting
    rows counts distinct days.
    """
    weekend = utc_day_of_week("date").isin(0, 6)
    tv = F.col("total_velocity")
    per = velocity.groupBy("station_id", "name", "city").agg(
        F.sum(F.when(~weekend, tv)).alias("wd_sum"), F.count_if(~weekend).alias("wd_days"),
        F.sum(F.when(weekend, tv)).alias("we_sum"), F.count_if(weekend).alias("we_days"),
    )
    wd = F.coalesce(F.try_divide(F.col("wd_sum").cast("double"), F.col("wd_days").cast("double")), F.lit(0.0))
    we = F.coalesce(F.try_divide(F.col("we_sum").cast("double"), F.col("we_days").cast("double")), F.lit(0.0))
    per = per.select("station_id", "name", "city", wd.alias("avg_weekday_activity"), we.alias("avg_weekend_activity"))
    a, b = F.col("avg_weekday_activity"), F.col("avg_weekend_activity")
    persona = (F.when(b > F.lit(ratio) * a, "Tourist/Recreational")
               .when(a > F.lit(ratio) * b, "Commuter")
               .otherwise("Balanced"))
    return per.withColumn("persona", persona)


STATION_PERSONAS_SQL = f"""
WITH v AS ({STATION_VELOCITY_SQL}),
t AS (SELECT *, CASE WHEN dayofweek(date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS dt FROM v),
a AS (SELECT station_id, name, city, dt, sum(total_velocity) / count(DISTINCT date) AS act FROM t GROUP BY ALL),
p AS (SELECT station_id, name, city,
             coalesce(max(act) FILTER (WHERE dt = 'Weekday'), 0)::DOUBLE AS avg_weekday_activity,
             coalesce(max(act) FILTER (WHERE dt = 'Weekend'), 0)::DOUBLE AS avg_weekend_activity
      FROM a GROUP BY ALL)
SELECT *, CASE WHEN avg_weekend_activity > 1.5 * avg_weekday_activity THEN 'Tourist/Recreational'
               WHEN avg_weekday_activity > 1.5 * avg_weekend_activity THEN 'Commuter'
               ELSE 'Balanced' END AS persona
FROM p
"""


# --------------------------------------------------------------------------- M10

def neighborhood_density(latest: DataFrame, digits: int = 2) -> DataFrame:
    """Current bikes and capacity per city and grid cell of rounded coordinates.

    ``latest`` holds one row per station, so counting rows counts stations.
    """
    return (
        latest.groupBy("city", st.grid("latitude", digits).alias("grid_lat"),
                       st.grid("longitude", digits).alias("grid_lon"))
        .agg(F.count(F.lit(1)).alias("total_stations"),
             F.sum("free_bikes").cast("long").alias("current_free_bikes"),
             F.sum("slots").cast("long").alias("current_capacity"))
        .withColumn("percent_bikes_available", st.percent("current_free_bikes", "current_capacity"))
    )


NEIGHBORHOOD_DENSITY_SQL = f"""
WITH latest AS ({STATION_HEALTH_LATEST_SQL})
SELECT city, round(latitude * 100) / 100 AS grid_lat, round(longitude * 100) / 100 AS grid_lon,
       count(DISTINCT station_id) AS total_stations,
       CAST(sum(free_bikes) AS BIGINT) AS current_free_bikes, CAST(sum(slots) AS BIGINT) AS current_capacity,
       CASE WHEN sum(slots) = 0 THEN NULL ELSE 100.0 * sum(free_bikes) / sum(slots) END AS percent_bikes_available
FROM latest GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------- all

def build_marts(staged: DataFrame, as_of: _dt.date | str | None = None,
                latest: DataFrame | None = None, velocity: DataFrame | None = None) -> dict[str, DataFrame]:
    """All ten marts as DataFrames. ``latest`` and ``velocity`` may be stored copies
    of station_health_latest and station_velocity, so the second-level marts read
    them instead of recomputing."""
    latest = latest if latest is not None else station_health_latest(staged)
    velocity = velocity if velocity is not None else station_velocity(staged)
    return {
        "daily_city_metrics": daily_city_metrics(staged),
        "city_hourly_trends": city_hourly_trends(staged),
        "station_health_latest": latest,
        "station_velocity": velocity,
        "commuter_flow": commuter_flow(staged),
        "fleet_size_daily": fleet_size_daily(staged),
        "rebalancing_needs": rebalancing_needs(staged, as_of),
        "station_anomalies": station_anomalies(staged, latest, as_of),
        "station_personas": station_personas(velocity),
        "neighborhood_density": neighborhood_density(latest),
    }


# --------------------------------------------------------------------------- jobs

def daily_city_metrics_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return daily_city_metrics(staged_lake(spark, dataset_dir))


def city_hourly_trends_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return city_hourly_trends(staged_lake(spark, dataset_dir))


def station_health_latest_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return station_health_latest(staged_lake(spark, dataset_dir))


def station_velocity_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return station_velocity(staged_lake(spark, dataset_dir))


def commuter_flow_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return commuter_flow(staged_lake(spark, dataset_dir))


def fleet_size_daily_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return fleet_size_daily(staged_lake(spark, dataset_dir))


def rebalancing_needs_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return rebalancing_needs(staged_lake(spark, dataset_dir), AS_OF)


def station_anomalies_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    staged = staged_lake(spark, dataset_dir)
    return station_anomalies(staged, station_health_latest(staged), AS_OF)


def station_personas_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return station_personas(station_velocity(staged_lake(spark, dataset_dir)))


def neighborhood_density_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return neighborhood_density(station_health_latest(staged_lake(spark, dataset_dir)))
