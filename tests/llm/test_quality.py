import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stationflow.llm import quality

#: Made up for the test: plain sentences, and text spoilt by signs or capitals.
WORDS = [f"{a}{b}" for a in ("lo", "ma", "ri", "sen") for b in ("ta", "vo", "ner", "s", "ling")]


def sentence(rng, good):
    words = rng.choices(WORDS, k=rng.randrange(3, 80))
    return " ".join(words).capitalize() + "." if good else " ".join(w.upper() + rng.choice(["!!", "###"]) for w in words)


def test_held_out_documents_are_told_apart(spark, documents):
    rng = random.Random(8)
    good = [k % 4 != 0 for k in range(1200)]
    docs = documents([sentence(rng, g) for g in good]).selectExpr("*", "0.5 as score", "'x' as categories")
    labels = spark.createDataFrame([(k, int(g)) for k, g in enumerate(good) if k % 3], "doc_id long, label int")
    model = quality.train(docs, labels, quality.length_class(), max_rows=500)
    got = quality.score(docs, model, quality.length_class()).select("document.doc_id", "score").collect()
    unseen = [(r.score >= quality.THRESHOLD) == good[r.doc_id] for r in got if r.doc_id % 3 == 0]
    assert len(got) == 1200 and sum(unseen) / len(unseen) > 0.97


def test_odd_rows_get_a_score(spark, documents):
    rows = [(1, None, None, None, None), (1, "", None, None, 0), (None, "x " * 400_000, None, None, -5), (4, "\n\n é", None, None, 3)]
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (4, None), (99, 0)], "doc_id long, label int")
    model = quality.train(documents(rows), labels, {})
    assert [0 <= r.score <= 1 for r in quality.score(documents(rows), model, {}).collect()] == [True] * 4
    assert quality.score(documents([]), model, {}).collect() == []
    untrained = quality.train(documents(rows), labels.where(F.lit(False)), {})
    assert [r.score for r in quality.score(documents(rows), untrained, {}).collect()] == pytest.approx([0.5] * 4, abs=0.05)


def test_pairs_by_the_square_of_sums():
    rng = np.random.default_rng(1)
    model = quality.Model(0.3, rng.normal(size=40), rng.normal(size=(40, 5)))
    index, value = rng.permutation(40)[:9], rng.normal(size=9)
    pairs = sum(model.vectors[index[i]] @ model.vectors[index[j]] * value[i] * value[j] for i in range(9) for j in range(i))
    want = 0.3 + model.weights[index] @ value + pairs
    assert model.margins(quality.Features(index, value, np.array([0])))[0] == pytest.approx(want)


def test_scores_depend_on_the_row_alone():
    texts = ["a b a", "", "Ü!! x\nx x", None]
    whole = quality.extract(pa.record_batch([pa.array(texts), pa.array([["1"]] * 4)], ["text", "categories"]))
    alone = [quality.extract(pa.record_batch([pa.array([t], pa.string()), pa.array([["1"]])], ["text", "categories"])) for t in texts]
    assert whole.index.tolist() == np.concatenate([a.index for a in alone]).tolist()
