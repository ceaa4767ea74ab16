import math
import random
import re
from collections import Counter

from stationflow.llm.search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(docs, items, top):
    counts = [(doc, Counter(terms(text))) for doc, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    found = []
    for item, text in items:
        scores = []
        for doc, own in counts:
            length = 75 + 25 * sum(own.values()) * n_docs // max(1, total)
            score = 0
            for term in terms(text):
                if own[term]:
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for _, c in counts) + 1)))
                    score += weight * (10**9 * own[term] // (1000 * own[term] + 12 * length))
            if score > 0:
                scores.append((-score, doc))
        found += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:top])]
    return sorted(found)


def test_ranks_equal_brute_force(spark):
    rng = random.Random(6)
    words = ["Haus", "haus", "the", "the", "THE", "öl", "Öl", "日本", "x1", "a_b", "it's", *(f"w{k}" for k in range(40))]
    docs = [(k, rng.choice([" ", "\n", "-", "\x00"]).join(rng.choices(words, k=rng.choice([0, 1, 5, 30, 300])))) for k in range(300)]
    docs += [(400, None), (401, ""), (402, "?!"), *((500 + k, docs[5][1]) for k in range(40))]
    items = [(k, " ".join(rng.choices(words, k=8))) for k in range(30)] + [(90, None), (91, "..."), (92, "unheard of")]
    tables = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item long").repartition(6), spark.createDataFrame([(*i, 1) for i in items + items[:2]], "item_id long, text string, term long")
    want = brute_force(docs, items, 7)
    for sizes in ({}, {"block_documents": 20, "bundle_items": 5}):
        assert sorted(map(tuple, search(*tables, top=7, **sizes).collect())) == want


def test_repeated_rows_rank_apart(spark):
    docs = spark.createDataFrame([(1, "one two"), (1, "one two"), (None, "one"), (2, "else")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "one"), (None, "else")], "item_id long, text string")
    got = search(docs, items).collect()
    assert sorted((r.rank, r.doc_id or 0) for r in got if r.item_id == 5) == [(1, 0), (2, 1), (3, 1)]
    assert [(r.rank, r.doc_id) for r in got if r.item_id is None] == [(1, 2)]


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert search(docs, one).collect() == search(one.withColumnRenamed("item_id", "doc_id"), items).collect() == []
