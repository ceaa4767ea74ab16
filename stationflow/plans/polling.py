"""The polling job: ask the feed for every network, land the answers and store their new snapshots."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.operators.latest import last_per_key
from stationflow.plans import ingest as I
from stationflow.session import fresh_work_dir
from stationflow.sources import feeds


def store_answers(spark: SparkSession, landed: DataFrame, paths: I.IngestPaths, strict: bool = False) -> DataFrame:
    """Ingest landed answers and report each request: fetch_id, network, attempts, outcome and stored.

    ``stored`` counts the rows that an answer newly added to the station
    table. Copies of an answer are one request. A rerun stores nothing.
    """
    appended = I.ingest(spark, landed, paths, strict)
    assessed = I.assess_fetches(landed)
    accepted, _ = I.check_snapshots(I.flatten_assessed(assessed))
    source = last_per_key(accepted, I.KEY, I.BATCH_ORDER, ["fetch_id"], first=True)
    stored = source.join(appended.select(*I.KEY), I.KEY).groupBy("fetch_id").agg(F.count(F.lit(1)).alias("stored"))
    status = F.col("http_status")
    outcome = F.when(status.isNull(), "timeout").when(status != 200, "http_error").when(F.col("valid"), "ok").otherwise("invalid")
    each = assessed.select("fetch_id", "network", "attempts", outcome.alias("outcome")).dropDuplicates(["fetch_id"])
    return each.join(stored, "fetch_id", "left").withColumn("stored", F.coalesce("stored", F.lit(0)))


def poll(spark: SparkSession, base_url: str, paths: I.IngestPaths, landing: str, networks: Sequence[str] = tuple(I.DEFAULT_NETWORKS),
         run_at: _dt.datetime | None = None, strict: bool = False, **fetching) -> DataFrame:
    """One run over ``networks``: answers are appended to ``landing`` and stored from there; returns the report of ``store_answers``.

    ``fetching`` goes to ``fetch_feeds``. A network that fails stops no other.
    """
    asked = feeds.requests(spark, networks, run_at or _dt.datetime.now(_dt.timezone.utc))
    return store_answers(spark, land(spark, asked, base_url, landing, **fetching), paths, strict)


def land(spark: SparkSession, asked: DataFrame, base_url: str, landing: str, **fetching) -> DataFrame:
    """Fetch once, append the answers to ``landing`` and return those of this run."""
    answers = fresh_work_dir(spark, "answers")
    feeds.fetch_feeds(asked, base_url, **fetching).write.parquet(answers)
    landed = spark.read.schema(feeds.LANDED).parquet(answers)
    landed.write.mode("append").parquet(landing)
    return landed
