import numpy as np
import pytest

from stationflow.llm import nearest as nn

SCHEMA = "vec_id long, embedding array<float>, score int, shard string"


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    return spark.createDataFrame([(i, None if v is None else [x if x is None else float(x) for x in v], 0, "x") for i, v in zip(ids, vectors)], SCHEMA)


def by_brute_force(vectors, query, k):
    units = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    cosines = np.round(units @ units[query], 10)
    return [i for i in np.lexsort((np.arange(len(vectors)), -cosines)) if i != query][:k]


@pytest.mark.parametrize(("shard_rows", "block_rows"), [(8192, 8192), (300, 7)])
def test_exact_search_matches_brute_force(spark, shard_rows, block_rows):
    rng = np.random.default_rng(3)
    vectors = np.float32(rng.normal(size=(1500, 6)))
    vectors[200:600] = vectors[200]
    vectors[600:700] = vectors[600] * rng.integers(1, 5, (100, 1))
    docs = table(spark, vectors)
    got = nn.nearest(docs, docs.where("vec_id % 50 = 0"), 5, shard_rows=shard_rows, block_rows=block_rows).orderBy("query_id", "rank").collect()
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5] * 30
    for q in range(0, 1500, 50):
        assert [r.vec_id for r in got if r.query_id == q] == by_brute_force(vectors.astype(float), q, 5)


def test_relaxed_pruning_keeps_recall(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    vectors = np.float32(centres[rng.integers(0, 40, 4000)] + 0.2 * rng.normal(size=(4000, 16)))
    docs = table(spark, vectors)
    got = nn.nearest(docs, docs.where("vec_id % 50 = 0"), 5, factor=1.5).collect()
    found = {(r.query_id, r.vec_id) for r in got}
    want = {(q, i) for q in range(0, 4000, 50) for i in by_brute_force(vectors.astype(float), q, 5)}
    assert len(found & want) >= 0.9 * len(want)


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1, 0], None, [0, 0], [nan, 1], [inf, 1], [None, 1], [], [1, 1], [2, 0], [1, 0]]
    docs = table(spark, vectors, [0, 1, 2, 3, 4, 5, 6, 7, 8, None])
    got = nn.nearest(docs, docs, 5).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, 8), (0, 7), (7, 0), (7, 8), (8, 0), (8, 7)]
    assert got[0].score == 1.0
    assert nn.nearest(table(spark, []), docs, 5).collect() == []
