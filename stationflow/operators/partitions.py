"""Partition-level table maintenance for incremental jobs.

Incremental jobs recompute only the partitions a batch touched and replace
exactly those with dynamic partition overwrite. Writing is keyed by the
content's partition values, so repeating a batch after a failure rewrites
the same partitions with the same rows: the jobs are idempotent per batch.

A recomputed partition can legitimately become empty (a late row can cancel
the only alert of a day). Dynamic overwrite leaves partitions that receive
no rows untouched, so such tables carry one ``placeholder_`` row per
recomputed partition; readers drop it with :func:`without_placeholders`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACEHOLDER = "placeholder_"


def overwrite_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet",
                         gathered: bool = False) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for; keep all others.

    ``gathered`` says that few tasks hold the rows of each partition already.
    """
    # Rebalance on the partition columns: adaptive execution then writes few
    # files per partition and splits an oversized partition over several tasks.
    rows = df if gathered else df.hint("rebalance", *partition_cols)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps neither recompute it nor
    read a table while overwriting it."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_placeholders(df: DataFrame, partitions: DataFrame) -> DataFrame:
    """``df`` plus one placeholder row per partition value row of ``partitions``."""
    marks = partitions.withColumn(PLACEHOLDER, F.lit(True))
    return df.withColumn(PLACEHOLDER, F.lit(False)).unionByName(marks, allowMissingColumns=True)


def without_placeholders(df: DataFrame) -> DataFrame:
    if PLACEHOLDER in df.columns:
        return df.where(~F.col(PLACEHOLDER)).drop(PLACEHOLDER)
    return df


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table with ``schema``; an empty DataFrame when it does not exist yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
