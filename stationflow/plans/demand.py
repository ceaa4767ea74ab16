"""What riders want, read from how stations fill and empty: rentals lost while a
station was empty, and trips between a city's neighborhoods.

The feed has no trip records. Between two reports of a station, a fall in its
bikes counts as rentals and a rise as returns.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions import station as st
from stationflow.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, epoch_micros, utc_midnight
from stationflow.operators.sequence import adjacent
from stationflow.plans.analytics import EARTH_RADIUS_M
from stationflow.plans.staging import STAGE_SQL, staged_lake

STATION = ["city", "station_id"]


def bike_counts(staged: DataFrame) -> DataFrame:
    """One count for each station and report time: the least of those sent, as corrections lower it.

    Null and negative counts say nothing and are left out.
    """
    return staged.where((F.col("free_bikes") >= 0) & F.col("timestamp").isNotNull()) \
        .groupBy(*STATION, "timestamp").agg(F.min("free_bikes").alias("free_bikes"))


# --------------------------------------------------------------------------- lost rentals

def lost_rentals(staged: DataFrame) -> DataFrame:
    """Per station: hours without bikes, rentals, and the rentals lost in those hours.

    A station that is empty at some hour of the day is taken to lose what it
    rents out at that hour while it has bikes. The time between two reports
    is split over at most 24 hours of day, however far apart they are.
    """
    rows = adjacent(bike_counts(staged), STATION, ["timestamp"], ["timestamp", "free_bikes"], utc_midnight("timestamp"), "next")
    start = epoch_micros("timestamp")
    spans = rows.select(*STATION, "free_bikes", start.alias("start"), F.coalesce(epoch_micros("next_timestamp"), start).alias("end"),
                        F.greatest(F.col("free_bikes") - F.coalesce("next_free_bikes", "free_bikes"), F.lit(0)).alias("rented"))
    first = F.floor(F.col("start") / MICROS_PER_HOUR)
    last = F.floor(F.col("end") / MICROS_PER_HOUR)
    hours = spans.select("*", F.posexplode(F.sequence(first, F.least(last, first + 23))).alias("place", "slot")) \
        .withColumn("hour", F.pmod("slot", F.lit(24)))

    def before(instant: str):
        """Time spent in this hour of day, on all days up to an instant."""
        of_day = F.pmod(F.col(instant), F.lit(MICROS_PER_DAY)) - F.col("hour") * MICROS_PER_HOUR
        return F.floor(F.col(instant) / MICROS_PER_DAY) * MICROS_PER_HOUR + F.greatest(F.lit(0), F.least(F.lit(MICROS_PER_HOUR), of_day))

    time = before("end") - before("start")
    empty = F.col("free_bikes") == 0
    by_hour = hours.withColumn("time", time).groupBy(*STATION, "hour").agg(
        F.sum(F.when(empty, F.col("time")).otherwise(0)).alias("empty"), F.sum(F.when(empty, 0).otherwise(F.col("time"))).alias("stocked"),
        F.sum(F.coalesce(F.try_divide(F.col("rented") * F.col("time"), F.col("end") - F.col("start")), F.lit(0.0))).alias("part"),
        F.sum(F.when(F.col("place") == 0, F.col("rented")).otherwise(0)).alias("rented"))
    lost = F.col("empty") * F.coalesce(F.try_divide("part", "stocked"), F.lit(0.0))
    return by_hour.groupBy(*STATION).agg((F.sum("empty") / MICROS_PER_HOUR).alias("empty_hours"), F.sum("rented").alias("rentals"),
                                         F.sum(lost).alias("lost_rentals"))


LOST_RENTALS_SQL = f"""
WITH counts AS (
    SELECT city, station_id, "timestamp" AS t, min(free_bikes) AS bikes FROM ({STAGE_SQL}) WHERE free_bikes >= 0 GROUP BY ALL),
spans AS (
    SELECT *, lead(t) OVER w AS next_t, greatest(bikes - lead(bikes) OVER w, 0) AS rented FROM counts
    WINDOW w AS (PARTITION BY city, station_id ORDER BY t)),
slots AS (
    SELECT *, unnest(generate_series(date_trunc('hour', t), next_t, INTERVAL 1 HOUR)) AS slot FROM spans WHERE next_t IS NOT NULL),
parts AS (
    SELECT *, epoch_us(least(next_t, slot + INTERVAL 1 HOUR)) - epoch_us(greatest(t, slot)) AS us FROM slots),
hours AS (
    SELECT city, station_id, hour(slot) AS h, coalesce(sum(us) FILTER (bikes = 0), 0) AS empty, sum(us) FILTER (bikes > 0) AS stocked,
           sum(rented * us / (epoch_us(next_t) - epoch_us(t))) AS rented
    FROM parts GROUP BY ALL),
lost AS (
    SELECT city, station_id, sum(empty) / 3.6e9 AS empty_hours, sum(CASE WHEN stocked > 0 THEN empty * rented / stocked ELSE 0 END) AS lost
    FROM hours GROUP BY ALL),
rented AS (SELECT city, station_id, CAST(coalesce(sum(rented), 0) AS BIGINT) AS rentals FROM spans GROUP BY ALL)
SELECT r.city, r.station_id, coalesce(l.empty_hours, 0) AS empty_hours, r.rentals, coalesce(l.lost, 0) AS lost_rentals
FROM rented r LEFT JOIN lost l ON r.city = l.city AND r.station_id = l.station_id
"""


# --------------------------------------------------------------------------- trips

def balanced_trips(rentals: np.ndarray, returns: np.ndarray, ease: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    """Trips between all places: ``ease`` with rows and columns scaled until they add up to ``rentals`` and ``returns``.

    All values are positive, and both totals are equal; then exactly one such
    table exists and alternating between rows and columns reaches it.
    """
    to = np.ones(len(returns))
    while True:
        leaving = rentals / (ease @ to)
        to = returns / (leaving @ ease)
        trips = leaving[:, None] * ease * to
        if (np.abs(trips.sum(1) - rentals) <= tolerance * rentals).all():
            return trips


def _city_trips(cells: pd.DataFrame) -> pd.DataFrame:
    """Trips between the cells (lat, lon, rentals, returns) of one city."""
    sources, targets = cells[cells.rentals > 0], cells[cells.returns > 0]
    if sources.empty or targets.empty:
        return pd.DataFrame(columns=["city", "from_lat", "from_lon", "to_lat", "to_lon", "trips"])
    lat, lon = (np.radians(sources[c].to_numpy())[:, None] for c in ("lat", "lon"))
    to_lat, to_lon = (np.radians(targets[c].to_numpy()) for c in ("lat", "lon"))
    chord = np.sin((to_lat - lat) / 2) ** 2 + np.cos(lat) * np.cos(to_lat) * np.sin((to_lon - lon) / 2) ** 2
    km = 2 * EARTH_RADIUS_M / 1000 * np.arcsin(np.sqrt(np.minimum(chord, 1)))
    rentals, returns = sources.rentals.to_numpy(float), targets.returns.to_numpy(float)
    trips = balanced_trips(rentals, returns * rentals.sum() / returns.sum(), (1 + km) ** -2)
    source, target = (x.ravel() for x in np.indices(trips.shape))
    return pd.DataFrame({"city": cells.city.iloc[0], "from_lat": sources.lat.to_numpy()[source], "from_lon": sources.lon.to_numpy()[source],
                         "to_lat": targets.lat.to_numpy()[target], "to_lon": targets.lon.to_numpy()[target], "trips": trips.ravel()})


def neighborhood_trip_flows(staged: DataFrame) -> DataFrame:
    """Trips between each two neighborhoods of a city, estimated from rentals and returns.

    Trips get rarer with the square of the distance. Those that leave a
    neighborhood add up to its rentals, those that reach it to its returns,
    scaled so that a city returns what it rents out. Spark reduces all rows
    to one per neighborhood; only these meet in one task for each city.
    Stations without a position are left out.
    """
    rows = adjacent(bike_counts(staged), STATION, ["timestamp"], ["free_bikes"], utc_midnight("timestamp"), "next")
    change = F.col("next_free_bikes") - F.col("free_bikes")
    moved = rows.groupBy(*STATION).agg(F.sum(F.greatest(-change, F.lit(0))).alias("rentals"), F.sum(F.greatest(change, F.lit(0))).alias("returns"))
    row = F.struct("timestamp", "ingestion_timestamp", "free_bikes", "empty_slots", "latitude", "longitude")
    places = staged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).groupBy(*STATION).agg(F.max(row).alias("place"))
    cells = moved.join(places, STATION).groupBy("city", st.grid("place.latitude").alias("lat"), st.grid("place.longitude").alias("lon")) \
        .agg(F.sum("rentals").alias("rentals"), F.sum("returns").alias("returns"))
    return cells.where("rentals > 0 OR returns > 0").groupBy("city").applyInPandas(
        _city_trips, "city string, from_lat double, from_lon double, to_lat double, to_lon double, trips double")


def lost_rentals_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return lost_rentals(staged_lake(spark, dataset_dir))


def neighborhood_trip_flows_job(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return neighborhood_trip_flows(staged_lake(spark, dataset_dir))
