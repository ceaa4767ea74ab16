"""Connected components of a graph given as links, for components of any size and shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """One row (node, component) for each node of ``links`` (src, dst); component is the least node reachable.

    Nodes can be of any orderable type. Each round ties every node's larger
    neighbours, then its smaller ones, to the least node it knows, until each
    component is a star. Rounds grow with the logarithm of a component's
    size, also for long chains. Links with a null end are dropped.
    """
    work_root(links.sparkSession)
    edges = (links.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
             .where("src is not null and dst is not null and src != dst").distinct())
    edges, before = edges.checkpoint(), None
    while (now := _state(edges)) != before:
        before = now
        edges = _tie_smaller(_tie_larger(edges)).checkpoint()
    roots = edges.select(F.col("low").alias("node")).distinct()
    return (edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _tie_larger(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the least of the node and its neighbours."""
    least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    return (edges.withColumnRenamed("low", "node").join(least, "node", "left")
            .select("high", F.coalesce("least", "node").alias("low")).distinct())


def _tie_smaller(edges: DataFrame) -> DataFrame:
    """Tie each node's smaller neighbours, and itself, to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    tied = edges.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return tied.union(least.select("high", F.col("least").alias("low"))).distinct()
