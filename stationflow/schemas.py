"""Explicit schemas for every table the library reads or writes.

Reading with an explicit schema avoids a schema-inference pass over the data
and fixes the column types, so a file with a drifting physical type fails
loudly instead of silently changing a mart.
"""

from pyspark.sql import types as T

# The snapshot payload columns, in table order (without the two times).
SNAPSHOT_VALUE_FIELDS = [
    T.StructField("station_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("free_bikes", T.IntegerType()),
    T.StructField("empty_slots", T.IntegerType()),
    T.StructField("slots", T.IntegerType()),
]


def _snapshot(time_type: T.DataType, with_extra: bool = True) -> T.StructType:
    fields = list(SNAPSHOT_VALUE_FIELDS) + [
        T.StructField("timestamp", time_type),
        T.StructField("ingestion_timestamp", time_type),
        T.StructField("city", T.StringType()),
    ]
    if with_extra:
        fields.append(T.StructField("extra", T.StringType()))
    return T.StructType(fields)


# The operational station table: typed instants, key (city, station_id, timestamp).
STATION_TABLE = _snapshot(T.TimestampType())

# The station table as it is stored: in folders of the UTC date of each snapshot.
STORED_STATIONS = T.StructType(STATION_TABLE.fields + [T.StructField("event_date", T.DateType())])

# A row image as it travels through the change topic or lands in the lake:
# both times are ISO-8601 text.
SNAPSHOT_TEXT = _snapshot(T.StringType())

# The flat lake table: text times plus the day folder the row was filed under.
LAKE_TABLE = T.StructType(SNAPSHOT_TEXT.fields + [T.StructField("lake_folder", T.StringType())])

# Staged rows: ten columns, typed times, no extra.
STAGED = _snapshot(T.TimestampType(), with_extra=False)

# The stored staging table: staged rows tagged with the load that wrote them,
# in folders of their UTC event date.
STAGING_TABLE = T.StructType(STAGED.fields + [
    T.StructField("load_id", T.StringType()),
    T.StructField("event_date", T.DateType()),
])

STAGED_COLUMNS = [f.name for f in STAGED.fields]
STATION_COLUMNS = [f.name for f in STATION_TABLE.fields]
LAKE_COLUMNS = [f.name for f in LAKE_TABLE.fields]

# One fetch of one network's detail document.
FEED_FETCHES = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_at", T.TimestampType()),
    T.StructField("network", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
    T.StructField("body", T.StringType()),
])

# One fetch of the list of networks.
NETWORK_CATALOG = T.StructType([
    T.StructField("catalog_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Change records as a Kafka source returns them.
CHANGE_RECORDS = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Stored daily summaries of stations, from before the lake begins.
STATION_DAYS = T.StructType([
    T.StructField("city", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("snapshots", T.LongType()),
    T.StructField("min_free_bikes", T.IntegerType()),
    T.StructField("max_free_bikes", T.IntegerType()),
    T.StructField("avg_free_bikes", T.DoubleType()),
    T.StructField("first_free_bikes", T.IntegerType()),
    T.StructField("last_free_bikes", T.IntegerType()),
    T.StructField("max_slots", T.IntegerType()),
])

# Detail documents of networks, kept for audit.
NETWORK_DOCUMENTS = T.StructType([
    T.StructField("document_id", T.LongType()),
    T.StructField("network", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

# Failure log entries.
FAILURES = T.StructType([
    T.StructField("network", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("timestamp", T.StringType()),
])

TABLE_SCHEMAS = {
    "station_rows": STATION_TABLE,
    "lake_snapshots": LAKE_TABLE,
    "feed_fetches": FEED_FETCHES,
    "network_catalog": NETWORK_CATALOG,
    "change_records": CHANGE_RECORDS,
    "station_days": STATION_DAYS,
    "network_documents": NETWORK_DOCUMENTS,
}
