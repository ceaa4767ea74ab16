"""Station analytics beyond the ten marts.

Every function takes staged snapshots (see ``plans.staging``) and returns a
DataFrame. Here a station is the pair (city, station_id): ids shared by
cities stay apart. Sequences run in the order timestamp, ingestion_timestamp,
free_bikes (ascending, NULLs first) through the bucketed operators of
``operators.sequence``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationflow.functions import station as st
from stationflow.functions.times import (
    MICROS_PER_DAY, epoch_micros, instant_at, seconds_between, utc_date, utc_hour, utc_midnight,
    utc_midnight_micros, utc_unix_date,
)
from stationflow.operators.latest import last_per_key
from stationflow.operators.sequence import (
    WEIGHT, adjacent, collapse_copies, neighbours, running_last, running_sum,
)
from stationflow.operators.components import connected_components
from stationflow.plans.marts import AS_OF, _pairs, _ratio_terms
from stationflow.plans.staging import STAGE_SQL, staged_lake

STATION = ["city", "station_id"]
ORDER = st.CITY_STATION_ORDER
TIEBREAK = [c for c in st.SNAPSHOT_TIEBREAK]


def day_bucket():
    """Sequences are split into UTC days of the snapshot time."""
    return utc_midnight("timestamp")


# --------------------------------------------------------------------------- velocity ranking

def station_pair_velocity(staged: DataFrame) -> DataFrame:
    """Per (city, station_id) snapshot pairs: |change in bikes| of each pair, by day."""
    pairs = _pairs(staged, STATION, [], day_bucket())
    return pairs.where(F.col("pairs") > 0).select(
        *STATION, "timestamp", (F.col("rentals") + F.col("returns")).alias("velocity"))


def top_velocity_stations(staged: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stations with the largest total |change in bikes| over all history.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k merged once, so no
    task sorts more than its own rows.
    """
    totals = station_pair_velocity(staged).groupBy(*STATION).agg(F.sum("velocity").alias("total_velocity"))
    top = totals.orderBy(F.col("total_velocity").desc(), "city", "station_id").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("total_velocity").desc(), "city", "station_id"))
    return top.select(rank.cast("int").alias("rank"), *STATION, "total_velocity")


_DUCK_CITY_ORDER = '"timestamp" NULLS FIRST, ingestion_timestamp NULLS FIRST, free_bikes NULLS FIRST'

TOP_VELOCITY_STATIONS_SQL = f"""
WITH staged AS ({STAGE_SQL}),
p AS (SELECT city, station_id, free_bikes,
             lag(free_bikes) OVER (PARTITION BY city, station_id ORDER BY {_DUCK_CITY_ORDER}) AS prev
      FROM staged),
t AS (SELECT city, station_id, CAST(sum(CASE WHEN free_bikes IS NULL THEN 0 ELSE abs(free_bikes - prev) END) AS BIGINT)
             AS total_velocity
      FROM p WHERE prev IS NOT NULL GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY total_velocity DESC, city, station_id) AS INTEGER) AS rank,
       city, station_id, total_velocity
FROM t ORDER BY total_velocity DESC, city, station_id LIMIT 20
"""


# --------------------------------------------------------------------------- anomaly backfill

def _explode_until_next(df: DataFrame, keys, day_col: str, first_day: int, last_day: int,
                        shift: int) -> DataFrame:
    """Expand per-key day rows to every as-of day they stand for.

    A row of day d stands for as-of days d + shift up to the key's next row's
    day + shift - 1, clipped to [first_day, last_day]. Each key gets at most
    one row per as-of day.
    """
    nxt = F.lead(day_col).over(Window.partitionBy(*keys).orderBy(day_col))
    lo = F.greatest(F.col(day_col) + F.lit(shift), F.lit(first_day))
    hi = F.least(F.coalesce(nxt + F.lit(shift - 1), F.lit(last_day)), F.lit(last_day))
    spans = df.withColumn("lo_", lo).withColumn("hi_", hi).where(F.col("lo_") <= F.col("hi_"))
    return spans.withColumn("as_of_day", F.explode(F.sequence("lo_", "hi_"))).drop("lo_", "hi_")


def anomaly_history(staged: DataFrame, first: _dt.date | str, last: _dt.date | str,
                    z: float = 2.0) -> DataFrame:
    """The station_anomalies mart as it would have read on each as-of day.

    For as-of day D the latest row per station_id is taken over rows before
    D + 1 day and the baseline over rows before D. Both come from per-day
    partial aggregates (a day's last row; a day's count, sum and sum of
    squares per hour) carried forward to the as-of days they cover, so the
    work grows with stations times days, not with the number of backfilled
    days times the table.
    """
    first_d = _dt.date.fromisoformat(first) if isinstance(first, str) else first
    last_d = _dt.date.fromisoformat(last) if isinstance(last, str) else last
    lo, hi = (first_d - _dt.date(1970, 1, 1)).days, (last_d - _dt.date(1970, 1, 1)).days
    visible = staged.where(F.col("timestamp") < instant_at((hi + 1) * MICROS_PER_DAY))
    d = visible.withColumn("day_", utc_unix_date("timestamp"))

    order = [c for c in st.SNAPSHOT_ORDER + st.SNAPSHOT_TIEBREAK if c != "station_id"]
    payload = ["name", "city", "free_bikes", "timestamp"]
    day_last = last_per_key(d, ["station_id", "day_"], order, list(dict.fromkeys(order + payload)))
    latest = _explode_until_next(day_last.select("station_id", "day_", *payload), ["station_id"], "day_", lo, hi, 0)

    fb = F.col("free_bikes").cast("long")
    day_sums = (d.groupBy("station_id", utc_hour("timestamp").alias("hour"), "day_")
                .agg(F.count("free_bikes").alias("dn"), F.sum(fb).alias("ds"), F.sum(fb * fb).alias("dq")))
    upto = Window.partitionBy("station_id", "hour").orderBy("day_").rowsBetween(Window.unboundedPreceding, 0)
    cum = day_sums.select("station_id", "hour", "day_", F.sum("dn").over(upto).alias("n"),
                          F.sum("ds").over(upto).alias("s"), F.sum("dq").over(upto).alias("q"))
    baseline = _explode_until_next(cum, ["station_id", "hour"], "day_", lo, hi, 1).drop("day_")
    baseline = with_moments(baseline)

    cur = latest.withColumn("hour", utc_hour("timestamp")).drop("day_")
    joined = cur.join(baseline, ["station_id", "hour", "as_of_day"], "inner")
    kept = joined.where(exceeds_exactly(z))
    return kept.select(
        F.date_from_unix_date("as_of_day").alias("as_of"), "station_id", "name", "city",
        F.col("free_bikes").alias("current_bikes"), "historical_avg_for_hour", "stddev_bikes",
        z_score().alias("z_score"),
    )


def with_moments(df: DataFrame) -> DataFrame:
    """Mean and sample deviation from count n, sum s and sum of squares q."""
    dec = "decimal(38,0)"
    n, s, q = F.col("n").cast(dec), F.col("s").cast(dec), F.col("q").cast(dec)
    var = F.when(F.col("n") > 1, ((n * q - s * s).cast("double")
                                  / (F.col("n").cast("double") * (F.col("n") - 1).cast("double"))))
    return df.withColumn("historical_avg_for_hour",
                         F.when(F.col("n") > 0, F.col("s").cast("double") / F.col("n").cast("double"))) \
        .withColumn("stddev_bikes", F.sqrt(F.greatest(var, F.lit(0.0))))


def exceeds_exactly(z: float):
    """|z| > z in exact arithmetic on n, s, q and the current count."""
    dec = "decimal(38,0)"
    n, s, q = F.col("n").cast(dec), F.col("s").cast(dec), F.col("q").cast(dec)
    x = F.col("free_bikes").cast(dec)
    num, den = _ratio_terms(z)
    spread = n * q - s * s
    lhs = (n * x - s) * (n * x - s) * (n - F.lit(1)) * F.lit(den * den).cast(dec)
    rhs = F.lit(num * num).cast(dec) * n * spread
    return (spread > 0) & (lhs > rhs)


def z_score():
    return F.when(F.col("stddev_bikes") == 0, F.lit(0.0)).otherwise(
        F.abs(F.col("free_bikes") - F.col("historical_avg_for_hour")) / F.col("stddev_bikes"))


# --------------------------------------------------------------------------- episodes

def _distinct_rows(staged: DataFrame, extra=()) -> DataFrame:
    cols = list(dict.fromkeys([*STATION, *ORDER, *TIEBREAK, *extra]))
    return collapse_copies(staged.select(*cols), cols)


def empty_full_episodes(staged: DataFrame) -> DataFrame:
    """Maximal runs of snapshots in which a station stayed empty (no bikes) or full
    (no free docks); a NULL count ends a run.

    Both kinds are stacked into one sequence keyed by (station, kind), and only
    rows inside a run are kept before numbering the runs: a run starts where
    the previous snapshot was outside one, so a running count of starts over
    the in-run rows alone numbers them.
    """
    seq_order = ORDER + TIEBREAK
    rows = _distinct_rows(staged)
    rows = neighbours(rows, STATION, seq_order, day_bucket(), previous=["free_bikes", "empty_slots"],
                      following=["timestamp"])

    def kind(name, c):
        inside = F.coalesce(F.col(c) == 0, F.lit(False))
        before = F.coalesce(F.col(f"prev_{c}") == 0, F.lit(False))
        return F.struct(F.lit(name).alias("kind"), inside.alias("inside"), (inside & ~before).alias("starts"))

    stacked = rows.select("*", F.explode(F.array(kind("empty", "free_bikes"), kind("full", "empty_slots"))).alias("k"))
    runs = stacked.where("k.inside").select(*rows.columns, F.col("k.kind").alias("kind"),
                                            F.col("k.starts").cast("long").alias("starts"))
    runs = running_sum(runs, [*STATION, "kind"], seq_order, "starts", day_bucket(), "run_no")
    last_row = F.max(F.struct(*[F.col(x) for x in seq_order], F.col("next_timestamp"), F.col("has_next")))
    ep = runs.groupBy(*STATION, "kind", "run_no").agg(
        F.min("timestamp").alias("started"), last_row.alias("last_"), F.sum(WEIGHT).alias("snapshots"))
    ep = ep.select(*STATION, "kind", "started",
                   F.when(F.col("last_.has_next"), F.col("last_.next_timestamp")).alias("ended"),
                   F.col("snapshots").cast("long").alias("snapshots"))
    return ep.withColumn("duration_minutes", seconds_between("ended", "started") / F.lit(60.0))


EMPTY_FULL_EPISODES_SQL = f"""
WITH staged AS ({STAGE_SQL}),
k AS (SELECT 'empty' AS kind, city, station_id, "timestamp", ingestion_timestamp, free_bikes,
             coalesce(free_bikes = 0, false) AS inside FROM staged
      UNION ALL
      SELECT 'full', city, station_id, "timestamp", ingestion_timestamp, free_bikes,
             coalesce(empty_slots = 0, false) FROM staged),
o AS (SELECT *, row_number() OVER w AS rn,
             lag(inside) OVER w AS prev_inside, lead("timestamp") OVER w AS next_ts
      FROM k WINDOW w AS (PARTITION BY kind, city, station_id ORDER BY {_DUCK_CITY_ORDER})),
g AS (SELECT *, sum(CASE WHEN inside AND NOT coalesce(prev_inside, false) THEN 1 ELSE 0 END)
                  OVER (PARTITION BY kind, city, station_id ORDER BY rn) AS run_no FROM o)
SELECT city, station_id, kind, min("timestamp") AS started, arg_max_null(next_ts, rn) AS ended,
       count(*) AS snapshots,
       epoch_us(arg_max_null(next_ts, rn) - min("timestamp")) / 60e6 AS duration_minutes
FROM g WHERE inside GROUP BY city, station_id, kind, run_no
"""


# --------------------------------------------------------------------------- time weighting

def time_weighted_availability(staged: DataFrame) -> DataFrame:
    """Per station and UTC day: seconds covered, empty and full, and their shares.

    Each snapshot's state lasts until the station's next snapshot; intervals
    are cut at UTC midnights. The last snapshot holds no time.
    """
    seq_order = ORDER + TIEBREAK
    rows = _distinct_rows(staged)
    rows = adjacent(rows, STATION, seq_order, ["timestamp"], day_bucket(), direction="next")
    start_us, end_us = epoch_micros("timestamp"), epoch_micros("next_timestamp")
    spans = rows.where(F.col("has_next") & (end_us > start_us)).select(
        *STATION, "free_bikes", "empty_slots", start_us.alias("s_"), end_us.alias("e_"))
    day = F.explode(F.sequence(F.floor(F.col("s_") / MICROS_PER_DAY), F.floor((F.col("e_") - 1) / MICROS_PER_DAY)))
    pieces = spans.select("*", day.alias("d_"))
    lo = F.greatest(F.col("s_"), F.col("d_") * MICROS_PER_DAY)
    hi = F.least(F.col("e_"), (F.col("d_") + 1) * MICROS_PER_DAY)
    secs = (hi - lo).cast("double") / 1e6
    pieces = pieces.select(
        *STATION, F.col("d_").cast("int").alias("d_"), secs.alias("covered"),
        F.when(F.col("free_bikes") == 0, secs).otherwise(0.0).alias("empty"),
        F.when(F.col("empty_slots") == 0, secs).otherwise(0.0).alias("full"))
    days_with_rows = staged.select(*STATION, utc_unix_date("timestamp").alias("d_")) \
        .withColumns({"covered": F.lit(0.0), "empty": F.lit(0.0), "full": F.lit(0.0)})
    agg = pieces.unionByName(days_with_rows).groupBy(*STATION, "d_").agg(
        F.sum("covered").alias("covered_seconds"), F.sum("empty").alias("empty_seconds"),
        F.sum("full").alias("full_seconds"))
    return agg.select(
        *STATION, F.timestamp_micros(F.col("d_").cast("long") * MICROS_PER_DAY).alias("date"),
        "covered_seconds", "empty_seconds", "full_seconds",
        st.percent("empty_seconds", "covered_seconds").alias("percent_time_empty"),
        st.percent("full_seconds", "covered_seconds").alias("percent_time_full"))


# --------------------------------------------------------------------------- positions and clusters

EARTH_RADIUS_M = 6_371_000.0


def haversine_m(lat1, lon1, lat2, lon2):
    """Great-circle distance in metres on a sphere of radius 6,371,000 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def station_positions(staged: DataFrame) -> DataFrame:
    """Each station's position: its last row with both coordinates known."""
    known = staged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return last_per_key(known, STATION, ORDER + TIEBREAK, ["latitude", "longitude"])


def in_cells(places: DataFrame, width_m: Column, around: bool = False) -> DataFrame:
    """Places with the cell ``x, y, z`` that they lie in, or with that and each cell next to it.

    Cells divide space, not the map, so they have no edge at a meridian or
    pole. Places at most ``width_m`` apart are in the same or touching cells.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    placed = places.withColumns({axis: F.floor((value + 1) * EARTH_RADIUS_M / width_m) for axis, value in axes.items()})
    for axis in axes if around else ():
        placed = placed.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    return placed


def nearby_pairs(positions: DataFrame, radius_m: float) -> DataFrame:
    """Pairs of stations of one city within ``radius_m`` of each other (a < b).

    A grid join: each station meets only those of its own and the touching
    cells, and the exact great-circle test keeps the pairs within the radius.
    """
    width = F.lit(2.0 * radius_m)
    sides = [in_cells(positions, width, around).select("city", "x", "y", "z", F.col("station_id").alias(side), F.col("latitude").alias(f"{side}_lat"), F.col("longitude").alias(f"{side}_lon"))
             for side, around in (("a", True), ("b", False))]
    pairs = sides[0].join(sides[1], ["city", "x", "y", "z"]).where(F.col("a") < F.col("b"))
    return pairs.where(haversine_m("a_lat", "a_lon", "b_lat", "b_lon") <= radius_m).select("city", "a", "b").distinct()


def station_colocation_clusters(staged: DataFrame, radius_m: float = 50.0) -> DataFrame:
    """Clusters of stations of one city standing within ``radius_m`` of each other,
    chains included; the cluster id is the least station id in it."""
    pos = station_positions(staged)
    # Stations at exactly the same spot are linked to that spot's least id, so
    # the grid join only ever compares distinct positions.
    spots = pos.groupBy("city", "latitude", "longitude").agg(F.min("station_id").alias("station_id"))
    star = pos.join(spots.withColumnRenamed("station_id", "a"), ["city", "latitude", "longitude"]) \
        .where(F.col("station_id") != F.col("a")).select("city", "a", F.col("station_id").alias("b"))
    edges = nearby_pairs(spots, radius_m).unionByName(star)
    links = edges.select(F.struct("city", F.col("a").alias("id")).alias("src"), F.struct("city", F.col("b").alias("id")).alias("dst"))
    found = connected_components(links).select("node.city", F.col("node.id").alias("station_id"), F.col("component.id").alias("linked"))
    labels = pos.select("city", "station_id").join(found, ["city", "station_id"], "left") \
        .select("city", "station_id", F.coalesce("linked", "station_id").alias("cluster_id"))
    sizes = labels.groupBy("city", "cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, ["city", "cluster_id"]).select("city", "station_id", "cluster_id", "cluster_size")


# --------------------------------------------------------------------------- sketches and samples

def daily_station_sketches(staged: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per city and UTC day, an HLL sketch of the reporting station ids.

    Sketches merge with ``hll_union_agg``, so any set of days of a city can be
    estimated without rereading the rows.
    """
    return staged.groupBy("city", utc_midnight("timestamp").alias("date")).agg(
        F.hll_sketch_agg("station_id", lg_k).alias("sketch"))


def approx_daily_active_stations(staged: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reporting stations per city and day (relative error about 0.8%)."""
    return daily_station_sketches(staged, lg_k).select(
        "city", "date", F.hll_sketch_estimate("sketch").cast("double").alias("estimated_stations"))


def merge_station_sketches(sketches: DataFrame, by=("city",)) -> DataFrame:
    """Estimated distinct stations over several days, from stored daily sketches."""
    return sketches.groupBy(*by).agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
                                     .alias("estimated_stations"))


def approx_hourly_bike_quantiles(staged: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Approximate median and 90th percentile of known bike counts per city and UTC hour.

    ``percentile_approx`` keeps a mergeable quantile summary per group; its rank
    error is at most n / accuracy.
    """
    q = F.percentile_approx("free_bikes", [0.5, 0.9], accuracy)
    return (staged.where(F.col("free_bikes").isNotNull())
            .groupBy("city", utc_hour("timestamp").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("snapshots"), q.alias("q"))
            .select("city", "hour_of_day", "snapshots", F.col("q")[0].cast("int").alias("p50_free_bikes"),
                    F.col("q")[1].cast("int").alias("p90_free_bikes")))


def sampled_city_metrics(staged: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """City averages from a Bernoulli sample of snapshots, scaled back up.

    A seeded hash of a row's values and of the copy's number keeps it with
    probability ``fraction``, so each copy of a row is drawn by itself and
    the sample repeats for a fixed seed however the table is stored or split.
    Only hashes are shuffled to number the copies.
    """
    copies = staged.groupBy("city", "free_bikes", F.xxhash64(*staged.columns).alias("row")).agg(F.count(F.lit(1)).alias("copies"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "row", "copy"), F.lit(1 << 32))
    sample = copies.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).where(draw < int(fraction * (1 << 32)))
    return sample.groupBy("city").agg(F.count(F.lit(1)).alias("sampled_rows"),
                                      F.avg("free_bikes").alias("est_avg_free_bikes")) \
        .select("city", "sampled_rows", (F.col("sampled_rows") / F.lit(fraction)).alias("est_rows"),
                "est_avg_free_bikes")


# --------------------------------------------------------------------------- daily summaries

def city_daily_dashboard(staged: DataFrame) -> DataFrame:
    """Per city and day: daily metrics, fleet capacity and the share of empty snapshots.

    One two-level aggregation: per (city, day, station) partial sums first,
    then per (city, day), so no join is needed.
    """
    per = staged.groupBy("city", utc_midnight("timestamp").alias("date"), "station_id").agg(
        F.count("free_bikes").alias("nfb"), F.sum("free_bikes").alias("sfb"),
        F.count("empty_slots").alias("nes"), F.sum("empty_slots").alias("ses"),
        F.max("free_bikes").alias("mfb"), F.max("slots").alias("cap"),
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("free_bikes") == 0).alias("empty_rows"))
    out = per.groupBy("city", "date").agg(
        F.count(F.lit(1)).alias("total_stations"),
        F.try_divide(F.sum("sfb").cast("double"), F.sum("nfb").cast("double")).alias("avg_free_bikes"),
        F.try_divide(F.sum("ses").cast("double"), F.sum("nes").cast("double")).alias("avg_empty_slots"),
        F.max("mfb").alias("max_free_bikes"),
        F.sum("cap").cast("long").alias("total_city_fleet_capacity"),
        F.sum("rows").alias("rows_"), F.sum("empty_rows").alias("empty_"))
    return out.select("city", "date", "total_stations", "avg_free_bikes", "avg_empty_slots", "max_free_bikes",
                      "total_city_fleet_capacity", st.percent("empty_", "rows_").alias("percent_empty_snapshots"))


CITY_DAILY_DASHBOARD_SQL = f"""
WITH staged AS ({STAGE_SQL}),
s AS (SELECT city, date_trunc('day', "timestamp") AS date, station_id, max(slots) AS cap
      FROM staged GROUP BY 1, 2, 3),
f AS (SELECT city, date, CAST(sum(cap) AS BIGINT) AS total_city_fleet_capacity FROM s GROUP BY 1, 2),
m AS (SELECT city, date_trunc('day', "timestamp") AS date, count(DISTINCT station_id) AS total_stations,
             avg(free_bikes) AS avg_free_bikes, avg(empty_slots) AS avg_empty_slots,
             max(free_bikes) AS max_free_bikes,
             100.0 * count(*) FILTER (WHERE free_bikes = 0) / count(*) AS percent_empty_snapshots
      FROM staged GROUP BY 1, 2)
SELECT m.city, m.date, total_stations, avg_free_bikes, avg_empty_slots, max_free_bikes,
       total_city_fleet_capacity, percent_empty_snapshots
FROM m JOIN f ON m.city = f.city AND m.date = f.date
"""


def station_daily_rollup(staged: DataFrame) -> DataFrame:
    """Compact daily summary per station: counts, range, mean, first and last bike counts."""
    order = ORDER + TIEBREAK
    first = F.min(F.struct(*[F.col(c) for c in order]))
    last = F.max(F.struct(*[F.col(c) for c in order]))
    return staged.groupBy(*STATION, utc_midnight("timestamp").alias("date")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.min("free_bikes").alias("min_free_bikes"),
        F.max("free_bikes").alias("max_free_bikes"), F.avg("free_bikes").alias("avg_free_bikes"),
        first["free_bikes"].alias("first_free_bikes"), last["free_bikes"].alias("last_free_bikes"),
        F.max("slots").alias("max_slots"))


STATION_DAILY_ROLLUP_SQL = f"""
WITH staged AS ({STAGE_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY city, station_id, date_trunc('day', "timestamp")
                                   ORDER BY {_DUCK_CITY_ORDER}) AS rn,
             count(*) OVER (PARTITION BY city, station_id, date_trunc('day', "timestamp")) AS cnt
      FROM staged)
SELECT city, station_id, date_trunc('day', "timestamp") AS date, count(*) AS snapshots,
       min(free_bikes) AS min_free_bikes, max(free_bikes) AS max_free_bikes, avg(free_bikes) AS avg_free_bikes,
       max(free_bikes) FILTER (WHERE rn = 1) AS first_free_bikes,
       max(free_bikes) FILTER (WHERE rn = cnt) AS last_free_bikes, max(slots) AS max_slots
FROM o GROUP BY 1, 2, 3
"""


def feed_freshness(staged: DataFrame, stale_seconds: float = 3600.0) -> DataFrame:
    """Lag between a station's own time and its ingestion, per city and UTC ingestion day."""
    lag = seconds_between("ingestion_timestamp", "timestamp")
    return staged.withColumn("lag", lag).groupBy("city", utc_date("ingestion_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("lag").alias("avg_lag_seconds"),
        F.max("lag").alias("max_lag_seconds"), F.count_if(F.col("lag") > stale_seconds).alias("stale_rows"))


FEED_FRESHNESS_SQL = f"""
WITH staged AS ({STAGE_SQL}),
l AS (SELECT city, CAST(ingestion_timestamp AS DATE) AS day,
             epoch_us(ingestion_timestamp - "timestamp") / 1e6 AS lag FROM staged)
SELECT city, day, count(*) AS rows, avg(lag) AS avg_lag_seconds, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 3600) AS stale_rows
FROM l GROUP BY 1, 2
"""


def stale_stations(staged: DataFrame, silent_hours: float = 2.0) -> DataFrame:
    """Stations whose newest report is more than ``silent_hours`` before the latest ingest.

    The latest ingest time is a scalar subquery evaluated once by Spark.
    """
    now = staged.agg(F.max("ingestion_timestamp")).scalar()
    last = staged.groupBy(*STATION).agg(F.max("timestamp").alias("last_timestamp"))
    silent = seconds_between(now, F.col("last_timestamp")) / F.lit(3600.0)
    return last.withColumn("hours_silent", silent).where(F.col("hours_silent") > silent_hours)


STALE_STATIONS_SQL = f"""
WITH staged AS ({STAGE_SQL}),
n AS (SELECT max(ingestion_timestamp) AS now FROM staged),
l AS (SELECT city, station_id, max("timestamp") AS last_timestamp FROM staged GROUP BY 1, 2)
SELECT city, station_id, last_timestamp, epoch_us(now - last_timestamp) / 3600e6 AS hours_silent
FROM l, n WHERE epoch_us(now - last_timestamp) > 2 * 3600e6
"""


def ebike_availability(staged_with_extra: DataFrame) -> DataFrame:
    """Daily e-bike availability per city from the ``ebikes`` key of ``extra``."""
    raw = F.get_json_object("extra", "$.ebikes")
    ebikes = raw.try_cast("int")
    d = staged_with_extra.withColumn("ebikes", ebikes)
    return d.groupBy("city", utc_midnight("timestamp").alias("date")).agg(
        F.count("ebikes").alias("rows_reporting"), F.avg("ebikes").alias("avg_ebikes"),
        F.count_if(F.col("ebikes") > 0).alias("with_"), F.count("ebikes").alias("n_")) \
        .select("city", "date", "rows_reporting", "avg_ebikes",
                F.try_divide(F.col("with_").cast("double"), F.col("n_").cast("double")).alias("share_with_ebikes"))


EBIKE_AVAILABILITY_SQL = f"""
WITH staged AS (SELECT *, CAST(replace("timestamp", 'Z', '') AS TIMESTAMP) AS ts,
                       TRY_CAST(json_extract_string(extra, '$.ebikes') AS INTEGER) AS ebikes
                FROM lake_snapshots)
SELECT city, date_trunc('day', ts) AS date, count(ebikes) AS rows_reporting, avg(ebikes) AS avg_ebikes,
       CASE WHEN count(ebikes) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE ebikes > 0))::DOUBLE / count(ebikes) END AS share_with_ebikes
FROM staged GROUP BY 1, 2
"""


def station_id_collisions(lake: DataFrame) -> DataFrame:
    """Station ids used by more than one city, with those cities and their row count.

    ``collect_set`` per id is bounded by the number of cities.
    """
    return (lake.groupBy("station_id")
            .agg(F.array_sort(F.collect_set("city")).alias("cities"), F.count(F.lit(1)).alias("rows"))
            .where(F.size("cities") >= 2))


STATION_ID_COLLISIONS_SQL = """
SELECT station_id, list_sort(list(DISTINCT city)) AS cities, count(*) AS rows
FROM lake_snapshots GROUP BY station_id HAVING count(DISTINCT city) >= 2
"""


# --------------------------------------------------------------------------- scorecard and history

def station_scorecard(staged: DataFrame, as_of: _dt.date | str | None = None, days: int = 7) -> DataFrame:
    """Per (city, station_id): latest status, last week's empty and full shares,
    and mean daily activity."""
    latest = last_per_key(staged, STATION, ORDER + TIEBREAK, ["free_bikes", "empty_slots", "timestamp"]) \
        .select(*STATION, st.status().alias("latest_status"), F.col("timestamp").alias("last_updated"))
    cutoff = instant_at(utc_midnight_micros(as_of, days))
    week = staged.where(F.col("timestamp") >= cutoff).groupBy(*STATION).agg(
        F.count(F.lit(1)).alias("snapshots_7d"), F.count_if(F.col("free_bikes") == 0).alias("e_"),
        F.count_if(F.col("empty_slots") == 0).alias("f_"))
    daily = station_pair_velocity(staged).groupBy(*STATION, utc_unix_date("timestamp").alias("d_")) \
        .agg(F.sum("velocity").alias("v")).groupBy(*STATION).agg(F.avg("v").alias("avg_daily_velocity"))
    out = latest.join(week, STATION, "left").join(daily, STATION, "left")
    return out.select(*STATION, "latest_status", "last_updated",
                      F.coalesce("snapshots_7d", F.lit(0)).cast("long").alias("snapshots_7d"),
                      st.percent("e_", "snapshots_7d").alias("percent_empty_7d"),
                      st.percent("f_", "snapshots_7d").alias("percent_full_7d"), "avg_daily_velocity")


def station_history(staged: DataFrame) -> DataFrame:
    """Versions of each station: maximal runs with the same name and position."""
    placed = staged.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    seq_order = ORDER + TIEBREAK
    rows = _distinct_rows(placed)
    rows = adjacent(rows, STATION, seq_order, ["name", "latitude", "longitude"], day_bucket())
    same = (F.col("prev_name").eqNullSafe(F.col("name")) & F.col("prev_latitude").eqNullSafe(F.col("latitude"))
            & F.col("prev_longitude").eqNullSafe(F.col("longitude")))
    rows = rows.withColumn("starts", F.when(F.col("has_prev") & same, 0).otherwise(1).cast("long"))
    rows = running_sum(rows, STATION, seq_order, "starts", day_bucket(), "version")
    first = F.min(F.struct(*[F.col(c) for c in seq_order]))
    versions = rows.groupBy(*STATION, "version").agg(first.alias("f_"), F.sum(WEIGHT).alias("snapshots"))
    versions = versions.select(*STATION, F.col("version").cast("int").alias("version"),
                               F.col("f_.name").alias("name"), F.col("f_.latitude").alias("latitude"),
                               F.col("f_.longitude").alias("longitude"), F.col("f_.timestamp").alias("valid_from"),
                               F.col("snapshots").cast("long").alias("snapshots"))
    # Versions are numbered 1, 2, ... per station, so the next version is a
    # keyed lookup on version + 1.
    following = versions.select(*STATION, (F.col("version") - 1).alias("version"),
                                F.col("valid_from").alias("valid_to"))
    return versions.join(following, [*STATION, "version"], "left").select(
        *STATION, "version", "name", "latitude", "longitude", "valid_from", "valid_to", "snapshots")


STATION_HISTORY_SQL = f"""
WITH staged AS ({STAGE_SQL}),
p AS (SELECT * FROM staged WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS rn, lag(name) OVER w AS pn, lag(latitude) OVER w AS plat,
             lag(longitude) OVER w AS plon
      FROM p WINDOW w AS (PARTITION BY city, station_id ORDER BY {_DUCK_CITY_ORDER})),
g AS (SELECT *, sum(CASE WHEN rn > 1 AND pn IS NOT DISTINCT FROM name AND plat = latitude AND plon = longitude
                         THEN 0 ELSE 1 END) OVER (PARTITION BY city, station_id ORDER BY rn) AS version FROM o),
v AS (SELECT city, station_id, CAST(version AS INTEGER) AS version, arg_min(name, rn) AS name,
             arg_min(latitude, rn) AS latitude, arg_min(longitude, rn) AS longitude,
             min("timestamp") AS valid_from, count(*) AS snapshots
      FROM g GROUP BY 1, 2, 3)
SELECT city, station_id, version, name, latitude, longitude, valid_from,
       lead(valid_from) OVER (PARTITION BY city, station_id ORDER BY version) AS valid_to, snapshots
FROM v
"""


# --------------------------------------------------------------------------- rebalancing plan

def rebalancing_transfer_plan(staged: DataFrame, target_fill: float = 0.5) -> DataFrame:
    """Truck moves within each city from stations above a target fill to stations below it.

    Using each station's latest snapshot, a station with more bikes than
    ``target_fill`` of its capacity has a surplus, one with fewer a deficit.
    Donors (largest surplus first) and receivers (largest deficit first) are
    laid end to end on two scales per city; each stretch of the scale between
    consecutive interval starts lies in exactly one donor and one receiver
    interval and becomes a move of that many bikes. A single ordered sweep per
    city finds them (the donor and receiver covering a point are the last
    ones starting at or before it), so the work is linear in the number of
    stations. Moves never exceed a donor's surplus or a receiver's deficit and
    add up to the smaller of the city's total surplus and deficit.
    """
    latest = last_per_key(staged, STATION, ORDER + TIEBREAK, ["free_bikes", "slots", "latitude", "longitude"])
    latest = latest.where(F.col("free_bikes").isNotNull() & F.col("slots").isNotNull() & (F.col("slots") > 0))
    target = F.round(F.col("slots") * F.lit(target_fill)).cast("long")
    need = latest.withColumn("gap", F.col("free_bikes").cast("long") - target)

    def side(amount, role, kind):
        w = Window.partitionBy("city").orderBy(F.col("amount").desc(), "station_id") \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        s = need.where(amount > 0).select("city", "station_id", "latitude", "longitude", amount.alias("amount"))
        s = s.withColumn("hi", F.sum("amount").over(w))
        return s.select("city", (F.col("hi") - F.col("amount")).alias("p"), "hi", F.lit(kind).alias("kind"),
                        F.struct(F.col("station_id").alias("id"), "latitude", "longitude").alias(role))

    donors, takers = side(F.col("gap"), "src", 0), side(-F.col("gap"), "dst", 1)
    totals = donors.groupBy("city").agg(F.max("hi").alias("dt")) \
        .join(takers.groupBy("city").agg(F.max("hi").alias("tt")), "city")
    events = donors.unionByName(takers, allowMissingColumns=True)
    sweep = Window.partitionBy("city").orderBy("p", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.select("city", "p", "kind", F.last("src", ignorenulls=True).over(sweep).alias("src"),
                           F.last("dst", ignorenulls=True).over(sweep).alias("dst"))
    cuts = events.groupBy("city", "p").agg(F.max(F.struct("kind", "src", "dst")).alias("c"))
    cuts = cuts.join(totals, "city").withColumn("end", F.least("dt", "tt"))
    q = F.coalesce(F.lead("p").over(Window.partitionBy("city").orderBy("p")), F.col("end"))
    stretch = cuts.withColumn("q", F.least(q, F.col("end"))) \
        .where((F.col("q") > F.col("p")) & F.col("c.src").isNotNull() & F.col("c.dst").isNotNull())
    moves = stretch.groupBy("city", F.col("c.src").alias("src"), F.col("c.dst").alias("dst")).agg(
        F.sum(F.col("q") - F.col("p")).alias("bikes"))
    return moves.select("city", F.col("src.id").alias("from_station_id"), F.col("dst.id").alias("to_station_id"),
                        F.col("bikes").cast("long").alias("bikes"),
                        haversine_m(F.col("src.latitude"), F.col("src.longitude"), F.col("dst.latitude"),
                                    F.col("dst.longitude")).alias("distance_m"))


# --------------------------------------------------------------------------- learned personas

def hourly_fill_profiles(staged: DataFrame) -> DataFrame:
    """Per station: mean fill (bikes / capacity) for each weekday hour and weekend hour.

    Only snapshots with a known count and a positive capacity count; an hour
    without any takes the station's overall mean fill.
    """
    from stationflow.functions.times import utc_day_of_week

    fill = F.try_divide(F.col("free_bikes").cast("double"), F.col("slots").cast("double"))
    weekend = utc_day_of_week("timestamp").isin(0, 6)
    slot = F.when(weekend, 24).otherwise(0) + utc_hour("timestamp")
    known = staged.where((F.col("slots") > 0) & F.col("free_bikes").isNotNull())
    per = known.select(*STATION, slot.alias("slot"), fill.alias("fill")) \
        .groupBy(*STATION, "slot").agg(F.avg("fill").alias("fill"))
    overall = per.groupBy(*STATION).agg(F.avg("fill").alias("mean_fill"),
                                        F.map_from_entries(F.collect_list(F.struct("slot", "fill"))).alias("m"))
    profile = F.array(*[F.coalesce(F.col("m")[i], F.col("mean_fill")) for i in range(48)])
    return overall.select(*STATION, "mean_fill", profile.alias("profile"))


def station_persona_clusters(staged: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster stations by their 48-hour (weekday, weekend) fill profile with k-means.

    Training is Spark MLlib's distributed k-means; each cluster is then named
    by where its mean profile sits: weekday mornings draining (commuter
    origin), weekday mornings filling (commuter destination), weekend-heavy use
    (leisure) or flat (steady).
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    prof = hourly_fill_profiles(staged).withColumn("features", array_to_vector("profile"))
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(prof)
    assigned = model.transform(prof)
    morning = F.aggregate(F.slice("profile", 8, 3), F.lit(0.0), lambda a, x: a + x) / 3
    night = F.aggregate(F.slice("profile", 1, 6), F.lit(0.0), lambda a, x: a + x) / 6
    wkday = F.aggregate(F.slice("profile", 1, 24), F.lit(0.0), lambda a, x: a + x) / 24
    wkend = F.aggregate(F.slice("profile", 25, 24), F.lit(0.0), lambda a, x: a + x) / 24
    feats = assigned.select(*STATION, F.col("cluster").cast("int").alias("cluster"), "mean_fill",
                            (morning - night).alias("morning_shift"), (wkend - wkday).alias("weekend_shift"))
    centers = feats.groupBy("cluster").agg(F.avg("morning_shift").alias("cm"), F.avg("weekend_shift").alias("cw"))
    label = (F.when(F.abs("cw") > F.greatest(F.abs("cm"), F.lit(0.05)), "Leisure")
             .when(F.col("cm") < -0.05, "Commuter origin")
             .when(F.col("cm") > 0.05, "Commuter destination")
             .otherwise("Steady"))
    return feats.join(centers.withColumn("persona", label), "cluster").select(
        *STATION, "cluster", "persona", "mean_fill", "morning_shift", "weekend_shift")


# --------------------------------------------------------------------------- forecast

def free_bikes_forecast(staged: DataFrame, train_end: _dt.date | str,
                        horizon_minutes: int = 60) -> DataFrame:
    """One-hour-ahead forecast of each station's bikes, blending the last known
    count with the station's usual count for the target hour.

    For a target row at time t the inputs are only rows at or before
    t - horizon: the last known count then (an as-of lookup through
    ``running_last``) and the station's mean count per UTC hour over rows
    before train_end - horizon. The blend weight is the one of 0.0, 0.1, ...,
    1.0 with the least absolute error on training targets; weight 1.0 is the
    last-value baseline, so training error never exceeds it.
    """
    horizon_us = horizon_minutes * 60 * 1_000_000
    cut_us = utc_midnight_micros(train_end)
    known = staged.where(F.col("free_bikes").isNotNull())
    profile_rows = known.where(F.col("timestamp") < instant_at(cut_us - horizon_us))
    profile = profile_rows.groupBy(*STATION, utc_hour("timestamp").alias("hour")).agg(
        F.avg("free_bikes").alias("usual"))

    targets = known.groupBy(*STATION, "timestamp").agg(F.avg("free_bikes").alias("actual"))
    history = known.select(*STATION, F.timestamp_micros(epoch_micros("timestamp") + F.lit(horizon_us)).alias("at"),
                           F.col("free_bikes").cast("double").alias("hist"), F.lit(0).alias("kind"))
    probes = targets.select(*STATION, F.col("timestamp").alias("at"), F.lit(None).cast("double").alias("hist"),
                            F.lit(1).alias("kind"), "actual")
    seq = history.unionByName(probes, allowMissingColumns=True)
    seq = running_last(seq, STATION, ["at", "kind"], "hist", utc_midnight("at"), "last_known")
    probes = seq.where((F.col("kind") == 1) & F.col("last_known").isNotNull()) \
        .select(*STATION, F.col("at").alias("timestamp"), "actual", "last_known")
    probes = probes.withColumn("hour", utc_hour("timestamp")).join(profile, [*STATION, "hour"], "left")
    usual = F.coalesce(F.col("usual"), F.col("last_known"))
    cut = instant_at(cut_us)
    train = probes.where(F.col("timestamp") < cut)
    weights = [i / 10 for i in range(11)]
    errs = train.agg(*[F.avg(F.abs(F.lit(w) * F.col("last_known") + F.lit(1 - w) * usual - F.col("actual")))
                       .alias(f"e{i}") for i, w in enumerate(weights)]).first()
    scored = [(errs[f"e{i}"], -w) for i, w in enumerate(weights) if errs[f"e{i}"] is not None]
    alpha = -min(scored)[1] if scored else 1.0
    test = probes.where(F.col("timestamp") >= cut)
    return test.select(*STATION, "timestamp",
                       (F.lit(alpha) * F.col("last_known") + F.lit(1 - alpha) * usual).alias("predicted_free_bikes"))


# --------------------------------------------------------------------------- jobs

def _staged(spark, dataset_dir):
    return staged_lake(spark, dataset_dir)


def top_velocity_stations_job(spark, dataset_dir):
    return top_velocity_stations(_staged(spark, dataset_dir))


def anomaly_history_job(spark, dataset_dir):
    return anomaly_history(_staged(spark, dataset_dir), AS_OF - _dt.timedelta(days=20), AS_OF)


def empty_full_episodes_job(spark, dataset_dir):
    return empty_full_episodes(_staged(spark, dataset_dir))


def time_weighted_availability_job(spark, dataset_dir):
    return time_weighted_availability(_staged(spark, dataset_dir))


def station_colocation_clusters_job(spark, dataset_dir):
    return station_colocation_clusters(_staged(spark, dataset_dir))


def approx_daily_active_stations_job(spark, dataset_dir):
    return approx_daily_active_stations(_staged(spark, dataset_dir))


def approx_hourly_bike_quantiles_job(spark, dataset_dir):
    return approx_hourly_bike_quantiles(_staged(spark, dataset_dir))


def sampled_city_metrics_job(spark, dataset_dir):
    return sampled_city_metrics(_staged(spark, dataset_dir))


def city_daily_dashboard_job(spark, dataset_dir):
    return city_daily_dashboard(_staged(spark, dataset_dir))


def station_scorecard_job(spark, dataset_dir):
    return station_scorecard(_staged(spark, dataset_dir), AS_OF)


def station_history_job(spark, dataset_dir):
    return station_history(_staged(spark, dataset_dir))


def station_daily_rollup_job(spark, dataset_dir):
    """The rollup, written partitioned by date under the work folder and read back."""
    from stationflow.session import fresh_work_dir

    out = fresh_work_dir(spark, "rollup")
    roll = station_daily_rollup(_staged(spark, dataset_dir))
    roll.withColumn("event_date", utc_date("date")).hint("rebalance", "event_date") \
        .write.partitionBy("event_date").parquet(out)
    return spark.read.parquet(out).select(*roll.columns)


def feed_freshness_job(spark, dataset_dir):
    return feed_freshness(_staged(spark, dataset_dir))


def stale_stations_job(spark, dataset_dir):
    return stale_stations(_staged(spark, dataset_dir))


def ebike_availability_job(spark, dataset_dir):
    from stationflow.functions.times import parse_instant
    from stationflow.sources import tables

    lake = tables.read_lake_table(spark, dataset_dir)
    return ebike_availability(lake.select("city", "extra", parse_instant("timestamp").alias("timestamp")))


def station_id_collisions_job(spark, dataset_dir):
    from stationflow.sources import tables

    return station_id_collisions(tables.read_lake_table(spark, dataset_dir))


def rebalancing_transfer_plan_job(spark, dataset_dir):
    return rebalancing_transfer_plan(_staged(spark, dataset_dir))


def station_persona_clusters_job(spark, dataset_dir):
    return station_persona_clusters(_staged(spark, dataset_dir))


def free_bikes_forecast_job(spark, dataset_dir):
    return free_bikes_forecast(_staged(spark, dataset_dir), AS_OF - _dt.timedelta(days=1))


# --------------------------------------------------------------------------- alerts and windows

ALERT_COLUMNS = ["city", "station_id", "timestamp", "kind", "previous_value"]


def availability_alerts(staged: DataFrame) -> DataFrame:
    """Rows where a station ran out of bikes ('empty') or of free docks ('full').

    An alert is a row with a zero count whose preceding row had a positive
    one; a station's first row and rows after a NULL count raise none.
    """
    seq_order = ORDER + TIEBREAK
    rows = _distinct_rows(staged)
    rows = adjacent(rows, STATION, seq_order, ["free_bikes", "empty_slots"], day_bucket())
    empty = rows.where((F.col("free_bikes") == 0) & (F.col("prev_free_bikes") > 0)).select(
        *STATION, "timestamp", F.lit("empty").alias("kind"), F.col("prev_free_bikes").alias("previous_value"))
    full = rows.where((F.col("empty_slots") == 0) & (F.col("prev_empty_slots") > 0)).select(
        *STATION, "timestamp", F.lit("full").alias("kind"), F.col("prev_empty_slots").alias("previous_value"))
    return empty.unionByName(full).dropDuplicates(["city", "station_id", "timestamp", "kind"])


AVAILABILITY_ALERTS_SQL = f"""
WITH staged AS ({STAGE_SQL}),
o AS (SELECT *, lag(free_bikes) OVER w AS pf, lag(empty_slots) OVER w AS pe
      FROM staged WINDOW w AS (PARTITION BY city, station_id ORDER BY {_DUCK_CITY_ORDER}))
SELECT DISTINCT city, station_id, "timestamp", 'empty' AS kind, pf AS previous_value
FROM o WHERE free_bikes = 0 AND pf > 0
UNION
SELECT DISTINCT city, station_id, "timestamp", 'full', pe FROM o WHERE empty_slots = 0 AND pe > 0
"""


def hourly_city_windows(staged: DataFrame) -> DataFrame:
    """Tumbling one-hour UTC windows per city: snapshots, reporting stations, mean bikes."""
    from stationflow.functions.times import utc_hour_start

    start = utc_hour_start("timestamp")
    return staged.groupBy("city", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_distinct("station_id").alias("stations"),
        F.avg("free_bikes").alias("avg_free_bikes")) \
        .select("city", "window_start",
                F.timestamp_micros(epoch_micros("window_start") + F.lit(3_600_000_000)).alias("window_end"),
                "snapshots", "stations", "avg_free_bikes")


HOURLY_CITY_WINDOWS_SQL = f"""
WITH staged AS ({STAGE_SQL})
SELECT city, date_trunc('hour', "timestamp") AS window_start,
       date_trunc('hour', "timestamp") + INTERVAL 1 HOUR AS window_end,
       count(*) AS snapshots, count(DISTINCT station_id) AS stations, avg(free_bikes) AS avg_free_bikes
FROM staged GROUP BY 1, 2, 3
"""


def weekly_active_stations(staged: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct reporting stations per city and ISO week (Monday start),
    merged from the daily sketches."""
    days = utc_unix_date("date")
    monday = days - F.pmod(days + F.lit(3), F.lit(7))
    daily = daily_station_sketches(staged, lg_k).withColumn("week_start", F.date_from_unix_date(monday))
    return merge_station_sketches(daily, by=("city", "week_start"))


def availability_alerts_job(spark, dataset_dir):
    return availability_alerts(_staged(spark, dataset_dir))


def hourly_city_windows_job(spark, dataset_dir):
    return hourly_city_windows(_staged(spark, dataset_dir))


def weekly_active_stations_job(spark, dataset_dir):
    return weekly_active_stations(_staged(spark, dataset_dir))


def station_report_gaps(staged: DataFrame) -> DataFrame:
    """How regularly each station reports: per station and UTC day, the distinct
    report times, and the mean and longest minutes since the previous report.

    A station repeats its report time until it reports again, so rows are
    first reduced to distinct (city, station_id, timestamp); a gap belongs to
    the day of the later report, and the first report of a station has none.
    """
    reports = staged.select(*STATION, "timestamp").where(F.col("timestamp").isNotNull()).distinct()
    paired = neighbours(reports, STATION, ["timestamp"], day_bucket(), previous=["timestamp"], keep_bucket="date")
    gap = F.when(F.col("has_prev"), seconds_between("timestamp", "prev_timestamp") / F.lit(60.0))
    return paired.groupBy(*STATION, "date").agg(
        F.count(F.lit(1)).alias("reports"), F.avg(gap).alias("mean_gap_minutes"),
        F.max(gap).alias("max_gap_minutes"))


STATION_REPORT_GAPS_SQL = f"""
WITH staged AS ({STAGE_SQL}),
r AS (SELECT DISTINCT city, station_id, "timestamp" FROM staged),
p AS (SELECT *, lag("timestamp") OVER (PARTITION BY city, station_id ORDER BY "timestamp") AS prev FROM r)
SELECT city, station_id, date_trunc('day', "timestamp") AS date, count(*) AS reports,
       avg(epoch_us("timestamp" - prev) / 60e6) AS mean_gap_minutes,
       max(epoch_us("timestamp" - prev) / 60e6) AS max_gap_minutes
FROM p GROUP BY 1, 2, 3
"""


def station_report_gaps_job(spark, dataset_dir):
    return station_report_gaps(_staged(spark, dataset_dir))
