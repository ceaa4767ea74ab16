"""The Parquet lake of UTC day folders.

Two layouts are supported:

* the archive layout that the capture jobs write: Hive-style
  ``year=YYYY/month=M/day=D`` folders, so a date predicate prunes folders;
* the change-sink layout of plain ``YYYY/MM/DD`` folders, where the folder
  names do not become columns.

Both are read with an explicit schema.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationflow import schemas

DAY_PARTITION_COLUMNS = ["year", "month", "day"]


def read_day_folders(spark: SparkSession, *roots: str, schema: T.StructType = schemas.SNAPSHOT_TEXT) -> DataFrame:
    """Scan every Parquet file under three levels of day folders below each root; a root may be a single file.

    Folders may be plain (``2024/03/01``) or named (``year=2024/month=3/day=1``);
    either way the folder names do not become columns (the files are looked up
    recursively, which turns partition discovery off) and ``lake_folder`` is
    rebuilt from each file's path as ``YYYY/MM/DD``.
    """
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet") \
        .parquet(*roots)
    path = F.input_file_name()
    plain = r"/([0-9]{4})/([0-9]{2})/([0-9]{2})/[^/]*$"
    named = r"/year=([0-9]+)/month=([0-9]+)/day=([0-9]+)/[^/]*$"

    def part(i):
        return F.coalesce(F.nullif(F.regexp_extract(path, plain, i), F.lit("")),
                          F.nullif(F.regexp_extract(path, named, i), F.lit(""))).cast("int")

    folder = F.format_string("%04d/%02d/%02d", part(1), part(2), part(3))
    return df.withColumn("lake_folder", folder)


def read_archive(spark: SparkSession, root: str, schema: T.StructType = schemas.STATION_TABLE) -> DataFrame:
    """Read an archive written by the capture jobs (``year=/month=/day=`` folders).

    Partition columns come back as integers, so ``where(year == 2024)``-style
    predicates prune whole folders.
    """
    full = T.StructType(schema.fields + [T.StructField(c, T.IntegerType()) for c in DAY_PARTITION_COLUMNS])
    return spark.read.schema(full).option("basePath", root).parquet(root)


def write_day_folders(df: DataFrame, root: str, max_records_per_file: int | None = None,
                      mode: str = "append") -> None:
    """Write rows that carry ``year, month, day`` into Hive-style day folders."""
    writer = df.write.mode(mode).partitionBy(*DAY_PARTITION_COLUMNS)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(root)


def read_archive_since(spark: SparkSession, root: str, since, schema: T.StructType = schemas.STATION_TABLE
                       ) -> DataFrame:
    """Archive rows filed on or after the date ``since`` (a ``datetime.date``).

    Rows are filed by the day of their record time, which never precedes the
    row's own times, so a mart that needs rows with ``timestamp >= since`` can
    read only these folders: the predicate on ``year, month, day`` prunes the
    older ones before any file is opened.
    """
    filed = F.make_date(F.col("year"), F.col("month"), F.col("day"))
    return read_archive(spark, root, schema).where(filed >= F.lit(since))
