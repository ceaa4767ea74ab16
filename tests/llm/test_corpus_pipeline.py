import os
import random

import corpus_pipeline
from pyspark.sql import functions as F


def write(spark, folder, docs, labels):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_stages_take_effect(spark, documents, tmp_path):
    """Made up for the test: plain documents, shouted ones, a repeated line and copies."""
    rng = random.Random(5)
    words = [a + b for a in ("lo", "ma", "ri", "sen", "tu") for b in ("ta", "vo", "ner", "s", "ling", "ka")]
    line = "A line of the licence that quite a few of the documents repeat."
    rows = []
    for k in range(400):
        text = " ".join(rng.choices(words, k=60)).capitalize()
        text = text.upper().replace(" ", "!! ") if k % 5 == 0 else text + (f"\n{line}" if k % 3 == 0 else "")
        rows.append((k, text, "en", "abc"[k % 3], len(text)))
    rows += [(1000 + k, rows[1][1], "en", "a", len(rows[1][1])) for k in range(30)]
    write(spark, tmp_path, documents(rows), [(k, int(k % 5 != 0), 0) for k in range(0, 400)])
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        out = stage(spark, docs, str(tmp_path))
        assert k == 4 or out.schema.simpleString() == docs.schema.simpleString()
        out.write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        seen.append(docs)
    good, lined, single, mixed, packed = seen
    assert {r.doc_id for r in good.collect()} == {r[0] for r in rows if r[0] % 5 or r[0] >= 1000}
    assert lined.where(F.col("text").contains(line)).count() == 1
    # Copies of one line lose it, but for the last; the first of the emptied ones stands for them.
    assert {r.doc_id for r in single.collect()} == {k for k in range(400) if k % 5} | {1029}
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in mixed.collect()}
    assert packed.count() == corpus_pipeline.run(spark, str(tmp_path)).count()


def test_empty_and_odd_documents(spark, documents, tmp_path):
    write(spark, tmp_path / "none", documents([]), [])
    assert corpus_pipeline.run(spark, os.fspath(tmp_path / "none")).collect() == []
    odd = documents([(1, None, None, None, None), (1, "", None, None, None), (2, "x " * 100_000, None, None, 5), (None, "no id", "en", "a", 5)])
    write(spark, tmp_path / "odd", odd, [(1, None, None), (None, 1, 0)])
    assert corpus_pipeline.run(spark, os.fspath(tmp_path / "odd")).count() > 0


def test_one_document_of_each_group_stays(spark, documents):
    """Made up for the test: identical rows, copies without an id, and an id that two texts share."""
    rng = random.Random(8)
    first, second, third, fourth = (" ".join(f"w{rng.randrange(10**6)}" for _ in range(80)) for _ in range(4))
    rows = [(5, first), (5, first), (None, second), (None, second), (None, second), (1, third), (9, third), (9, fourth)]
    docs = documents([(k, text, "en", "a", len(text)) for k, text in rows])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.schema.simpleString() == docs.schema.simpleString()
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(5, first), (0, second), (1, third), (9, fourth)])
