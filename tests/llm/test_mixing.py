import random
import re
from collections import defaultdict

import pytest

from stationflow.llm import mixing


def plain_targets(sizes, weights, total, epochs):
    """Clamp and share out again until no source is above its cap."""
    targets, free = {}, {s for s in sizes if weights[s] > 0}
    while free:
        left = total - sum(targets.values())
        part = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s for s in free if part[s] > epochs * sizes[s]}
        if not over:
            return targets | part
        targets |= {s: epochs * sizes[s] for s in over}
        free -= over
    return targets


@pytest.mark.parametrize("share", [0.3, 1.5, 1.99, 5.0])
def test_mix_meets_the_targets(documents, share):
    rng = random.Random(6)
    rows = [(k, " ".join(["w"] * int(rng.paretovariate(0.8))) + " x", "en", rng.choice("aaaaaaabbcdeZé") if k % 9 else None, None) for k in range(700)]
    rows += [(1000, None, "en", "empty", None), (1001, "", "en", "empty", None), (None, "null id here", "en", "b", None), (5, "x y z", "en", "b", None), (5, "x y z", "en", "b", None)]
    docs = documents(rows).selectExpr("*", "1 as size", "'q' as place", "2.0 as target")
    weights = {s: w for s, w in zip([*sorted({r[3] for r in rows if r[3]}), None], [3, 1, 2] * 4)}
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in rows:
        sizes[r[3]] += len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or ""))
    mix = mixing.mix_sources(docs, mixing.rotating_weights(docs, (3.0, 1.0, 2.0)), share, 2).cache()
    got = mix.collect()
    want = plain_targets(sizes, weights, share * sum(sizes.values()), 2)
    assert len(got) == len(rows)
    for r in got:
        assert r.source_size == sizes[r.document.source]
        assert r.target == pytest.approx(want[r.document.source])
        assert 0 <= r.taken <= 2 * r.size
        taken[r.document.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 3 for s in sizes)
    again = mixing.mix_sources(docs.repartition(5), mixing.rotating_weights(docs, (3.0, 1.0, 2.0)), share, 2)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, got))
    copies = mixing.mixed_documents(mix)
    assert copies.columns == docs.columns
    assert copies.count() == sum(r.copies for r in got)


def test_unnamed_sources_and_empty_tables(spark, documents):
    docs = documents([(1, "a b", None, "x", None), (2, "c d", None, "y", None)])
    weights = spark.createDataFrame([("x", 1.0), ("y", -1.0)], "source string, weight double")
    assert {r.document.doc_id: r.taken for r in mixing.mix_sources(docs, weights, 1.0, 3).collect()} == {1: 4, 2: 0}
    assert mixing.mix_sources(documents([]), weights, 1.0, 3).collect() == []


def test_a_source_without_ids_is_taken_in_part(spark, documents):
    docs = documents([(None, f"a b c{k}", None, "x", None) for k in range(100)])
    weights = spark.createDataFrame([("x", 1.0)], "source string, weight double")
    assert mixing.mixed_documents(mixing.mix_sources(docs, weights, 0.4, 1)).count() == 40
