"""Releases: tables that are replaced together, and only once they are complete.

A release stores each of its tables apart from earlier ones, as a partition
of ``<database>_releases.<table>``. In the database itself, each table is a
view of its served partition. Which one that is says a single view,
``served_releases``: replacing it is one catalog change, so readers see all
tables of the old release or all of the new one. A build that fails leaves
partitions that nothing serves. Earlier releases stay, to return to.
"""

from __future__ import annotations

import datetime as _dt
import functools
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SERVED = "served_releases"
_COMPLETE = "complete_releases"


def new_release() -> str:
    """An unused name; names of later releases sort after earlier ones."""
    return f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _storage(database: str) -> str:
    return f"{database}_releases"


def _create_storage(spark: SparkSession, database: str) -> None:
    location = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{_storage(database)}` LOCATION '{location}_releases'")


def store(spark: SparkSession, database: str, release: str, name: str, rows: DataFrame) -> DataFrame:
    """Store table ``name`` of a release and return it as stored. Readers of the database don't see it yet.

    It must have the same columns in every release.
    """
    _create_storage(spark, database)
    (rows.withColumn("release", F.lit(release)).write.mode("append").format("parquet").partitionBy("release")
     .saveAsTable(f"`{_storage(database)}`.`{name}`"))
    return stored(spark, database, release, name)


def stored(spark: SparkSession, database: str, release: str, name: str) -> DataFrame:
    return spark.table(f"`{_storage(database)}`.`{name}`").where(F.col("release") == release).drop("release")


def complete(spark: SparkSession, database: str, release: str, names: Sequence[str]) -> None:
    """Record that all tables of the release are stored."""
    _create_storage(spark, database)
    rows = spark.createDataFrame([(release, n) for n in names], "release string, name string").coalesce(1)
    rows.write.mode("append").format("parquet").saveAsTable(f"`{_storage(database)}`.`{_COMPLETE}`")


def served(spark: SparkSession, database: str) -> dict[str, str]:
    """The release that each table of the database shows."""
    if not spark.catalog.tableExists(f"`{database}`.`{SERVED}`"):
        return {}
    return {r["name"]: r["release"] for r in spark.table(f"`{database}`.`{SERVED}`").collect()}


def _point_to(spark: SparkSession, database: str, releases: Mapping[str, str]) -> None:
    rows = ", ".join(f"('{name}', '{release}')" for name, release in sorted(releases.items()))
    spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{SERVED}` AS SELECT * FROM VALUES {rows} AS served(name, release)")


def serve(spark: SparkSession, database: str, release: str) -> None:
    """Show this release, newer or older than the served one, in all of its tables at once.

    Tables that it doesn't have stay as they are. A plain table that has the
    name of one of them is kept under another name, which ends in the
    release's.
    """
    storage, names = _storage(database), []
    if spark.catalog.tableExists(f"`{storage}`.`{_COMPLETE}`"):
        names = [r["name"] for r in spark.table(f"`{storage}`.`{_COMPLETE}`").where(F.col("release") == release).distinct().collect()]
    if not names:
        raise ValueError(f"{database} has no complete release {release}")
    now = served(spark, database)
    new = [n for n in names if n not in now]
    if new:
        # Views can only be made over a pointer that exists; theirs shows nothing before the switch.
        _point_to(spark, database, {**{n: "" for n in new}, **now})
        kinds = {t.name: t.tableType for t in spark.catalog.listTables(database)}
        for name in new:
            if kinds.get(name.lower(), "VIEW") != "VIEW":
                spark.sql(f"ALTER TABLE `{database}`.`{name}` RENAME TO `{database}`.`{name}_before_{release.replace('-', '_')}`")
            columns = ", ".join(f"`{c}`" for c in spark.table(f"`{storage}`.`{name}`").columns if c != "release")
            spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS SELECT {columns} FROM `{storage}`.`{name}` "
                      f"WHERE release = (SELECT max(release) FROM `{database}`.`{SERVED}` WHERE name = '{name}')")
    _point_to(spark, database, {**now, **{n: release for n in names}})


def _differ(before: Column, after: Column, kind: str) -> Column:
    if kind in ("double", "float"):
        near = F.abs(before - after) <= 1e-9 * F.greatest(F.abs(before), F.abs(after))
        return ~(before.eqNullSafe(after) | F.coalesce(near, F.lit(False)))
    return ~before.eqNullSafe(after)


def changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows_before, rows_after, and how many keys were added, removed or changed.

    ``keys`` identify a row. Nulls equal each other; decimals of floating
    point count as changed from a relative difference of 1e-9.
    """
    kinds = dict(after.dtypes)
    values = [c for c in after.columns if c not in keys]
    sides = [rows.select(*keys, F.lit(is_new).alias("is_new"), F.struct(F.lit(True).alias("there"), *values).alias("row")) for is_new, rows in enumerate((before, after))]
    pairs = sides[0].unionByName(sides[1]).groupBy(*keys).agg(*(F.max(F.when(F.col("is_new") == is_new, F.col("row"))).alias(side) for is_new, side in enumerate(("old", "new"))))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    differ = functools.reduce(Column.__or__, (_differ(F.col("old")[c], F.col("new")[c], kinds[c]) for c in values), F.lit(False))
    return pairs.agg(F.count("old").alias("rows_before"), F.count("new").alias("rows_after"), F.count_if(F.col("old").isNull()).alias("added"),
                     F.count_if(F.col("new").isNull()).alias("removed"), F.count_if(both & differ).alias("changed"))
