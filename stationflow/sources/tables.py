"""Readers for the tables of a dataset folder.

A dataset folder holds one Parquet table per name, ``<folder>/<name>.parquet``
(a file or a folder of part files). Every read uses the table's explicit
schema so no inference pass runs and Catalyst can prune columns and push
filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stationflow import schemas


def table_path(dataset_dir: str, name: str) -> str:
    return os.path.join(dataset_dir, f"{name}.parquet")


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a dataset folder with its declared schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(dataset_dir, name))


def read_lake_table(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The flat lake table: the archived rows with text times and their day folder."""
    return read_table(spark, dataset_dir, "lake_snapshots")


def read_station_table(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_table(spark, dataset_dir, "station_rows")


def read_feed_fetches(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_table(spark, dataset_dir, "feed_fetches")


def read_network_catalog(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_table(spark, dataset_dir, "network_catalog")


def read_change_records(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_table(spark, dataset_dir, "change_records")
