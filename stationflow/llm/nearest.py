"""Nearest neighbours by cosine through vantage-point trees.

Vectors are dealt out into shards of bounded size, each with a tree of its
own. Unit vectors are compared by the length of the chord between them: it
sorts like the cosine and keeps the triangle inequality, so a subtree can be
skipped if its ring around the vantage point lies too far from the query.
Queries come in blocks of bounded size, and every block meets every shard.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors in a shard and queries in a block, about.
SHARD_ROWS = 8192
BLOCK_ROWS = 8192
_LEAF_ROWS = 128
#: Cosines closer than this count as ties.
_SAME = 1e-12


class Node(NamedTuple):
    """A leaf has rows; an inner node has a vantage point and children with the ring each lies in."""

    rows: np.ndarray | None
    point: np.ndarray | None = None
    children: tuple[tuple[Node, float, float], ...] = ()


def build_tree(units: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A tree over unit vectors; halves lie nearer to and farther from a vantage point."""
    rows = np.arange(len(units)) if rows is None else rows
    if len(rows) <= _LEAF_ROWS:
        return Node(rows)
    # Of a few rows, the one that spreads the others most tells most apart.
    tried = rows[:: max(1, len(rows) // 5)][:5]
    distances = _chords(units[rows], units[tried])
    best = int(distances.std(0).argmax())
    order = np.argsort(distances[:, best], kind="stable")
    half = len(rows) // 2
    own = distances[order, best]
    return Node(None, units[tried[best]], tuple((build_tree(units, np.sort(rows[order[part]])), own[part][0], own[part][-1]) for part in (slice(0, half), slice(half, None))))


def _chords(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * (left @ right.T), 0))


class Search:
    """The ``k`` best rows so far for each query; ids rise with the rows, so that ties go to the first."""

    def __init__(self, units: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, factor: float):
        self.units, self.ids, self.queries, self.query_ids, self.factor = units, ids, queries, query_ids, factor
        self.cosines = np.full((len(queries), k), -np.inf)
        self.rows = np.full((len(queries), k), -1)

    def visit(self, node: Node, queries: np.ndarray) -> None:
        if not len(queries):
            return
        if node.rows is not None:
            return self._compare(node.rows, queries)
        distance = _chords(self.queries[queries], node.point[None])[:, 0]
        near_first = distance <= (node.children[0][2] + node.children[1][1]) / 2
        for group, children in ((near_first, node.children), (~near_first, node.children[::-1])):
            for child, inner, outer in children:
                own, at = queries[group], distance[group]
                least = np.maximum(np.maximum(inner - at, at - outer), 0)
                worst = self.cosines[own, -1]
                reach = np.where(np.isinf(worst), np.inf, np.sqrt(np.maximum(2 - 2 * worst, 0)))
                self.visit(child, own[least * self.factor <= reach + 1e-6])

    def _compare(self, rows: np.ndarray, queries: np.ndarray) -> None:
        cosines = self.queries[queries] @ self.units[rows].T
        cosines[self.query_ids[queries][:, None] == self.ids[rows]] = -np.inf
        better = np.flatnonzero((cosines >= self.cosines[queries, -1:] - _SAME).any(1))
        queries = queries[better]
        both = np.concatenate([self.cosines[queries], cosines[better]], 1)
        from_rows = np.concatenate([self.rows[queries], np.broadcast_to(rows, (len(better), len(rows)))], 1)
        rounded = np.where(np.isinf(both), np.inf, -np.round(both / _SAME))
        best = np.lexsort((from_rows, rounded), axis=1)[:, :self.cosines.shape[1]]
        self.cosines[queries], self.rows[queries] = np.take_along_axis(both, best, 1), np.take_along_axis(from_rows, best, 1)


def _searcher(k: int, factor: float):
    empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})

    def matrix(vectors: pa.Table) -> np.ndarray:
        rows = vectors.column("vector").combine_chunks().flatten().to_numpy()
        return rows.reshape(len(vectors), -1)

    def compute(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return empty
        shard = shard.sort_by("vec_id")
        vectors, queries = matrix(shard), matrix(block)
        lengths, query_lengths = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
        ids, query_ids = shard.column("vec_id").to_numpy(), block.column("vec_id").to_numpy()
        units = vectors / lengths[:, None]
        search = Search(units, ids, queries / query_lengths[:, None], query_ids, k, factor)
        search.visit(build_tree(units), np.arange(len(queries)))
        query, place = np.nonzero(~np.isinf(search.cosines))
        row = search.rows[query, place]
        scores = (queries[query] * vectors[row]).sum(1) / (query_lengths[query] * lengths[row])
        return pa.table({"query_id": query_ids[query], "vec_id": ids[row], "score": scores})

    return compute


def nearest(vectors: DataFrame, queries: DataFrame, k: int, factor: float = 1.0, shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors of largest cosine for each query: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding. A vector is no neighbour of its
    own id. Ties go to the smaller vec_id. With ``factor`` 1 nothing is
    missed; larger factors skip more of each tree. Rows without an id, and
    vectors that are null, empty, zero or hold a null or a number that isn't
    finite, take no part. All others must be of one length.
    """
    def usable(table: DataFrame) -> DataFrame:
        vector = F.col("embedding").cast("array<double>")
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (table.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
                .where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)))

    vectors, queries = usable(vectors), usable(queries)
    shards, blocks = (max(1, -(-table.count() // rows)) for table, rows in ((vectors, shard_rows), (queries, block_rows)))

    def dealt(table: DataFrame, own: int, others: int, own_name: str, other_name: str) -> DataFrame:
        """Each row in one part of its own table, once for each part of the other."""
        return (table.withColumn(own_name, F.pmod(F.xxhash64("vec_id", "vector"), F.lit(own)))
                .withColumn(other_name, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))))

    met = (dealt(vectors, shards, blocks, "shard", "block").groupBy("shard", "block")
           .cogroup(dealt(queries, blocks, shards, "block", "shard").groupBy("shard", "block"))
           .applyInArrow(_searcher(k, factor), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.round(F.col("score") / _SAME).desc(), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    vectors = spark.read.parquet(f"{dataset_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)
