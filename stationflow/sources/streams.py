"""Streaming sources.

``table_stream`` reads a dataset table as a file stream (existing files
first, new files as they land). ``kafka_stream`` reads a change topic from
Kafka; it needs the Spark Kafka connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas
from stationflow.sources.tables import table_path


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one file or a folder.

    The source needs a folder or a glob, so the last character becomes a
    one-character class: the glob matches exactly that file or folder.
    """
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def table_stream(spark: SparkSession, dataset_dir: str, name: str, max_files_per_trigger: int | None = None,
                 path: str | None = None) -> DataFrame:
    """A dataset table as a Parquet file stream with its declared schema."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(stream_path(path or table_path(dataset_dir, name)))


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """A Kafka topic with the standard source columns (key, value, topic,
    partition, offset, timestamp, timestampType); offsets are tracked by the
    query's checkpoint."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
