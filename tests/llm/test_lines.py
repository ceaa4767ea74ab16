import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stationflow.llm import lines
from stationflow.llm.batches import whole_groups

SPACE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_drop(rows, min_length=40, min_documents=5):
    """The rule over distinct (doc_id, text) pairs, with all keys in memory."""
    holders = defaultdict(set)
    key = {line: line.strip(SPACE).translate(LOWER) for _, text in rows for line in text.split("\n")}
    for doc, text in set(rows):
        for line in text.split("\n"):
            if len(key[line]) >= min_length:
                holders[key[line]].add((-1 if doc is None else doc, text))
    gone = {k: max(h)[0] for k, h in holders.items() if len(h) >= min_documents}
    return [(doc, "\n".join(x for x in text.split("\n") if gone.get(key[x], doc) == doc)) for doc, text in rows]


@pytest.mark.parametrize("partitions", [1, 7])
def test_matches_the_plain_rule(spark, documents, partitions):
    rng = random.Random(4)
    common = ["A line that very many of the documents hold", "Ünïcode line of more than forty code points, yes", "x" * 40, "y" * 39, ""]
    rows = []
    for k in range(60):
        text = "\n".join(rng.choice([*common, common[0].upper() + "\t", f"only in document {k} " + "z" * 30]) for _ in range(rng.randrange(1, 9)))
        rows.append((k, text))
    rows += [rows[3], rows[3], (5, common[0]), (None, common[0] + "\n" + common[1]), (100, "\n".join([common[2]] * 3000)), (101, ""), (102, "\n\n")]
    docs = documents([(d, t, None, None, None) for d, t in [*rows, (103, None)]]).selectExpr("*", "0 as position", "'k' as line_hash")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = sorted(((r.document.doc_id, r.text) for r in lines.drop_repeated_lines(docs).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    want = plain_drop([*rows, (103, "")])
    assert got == sorted(want, key=repr)
    assert sum(t != u for (_, t), (_, u) in zip([*rows, (103, "")], want, strict=True)) > 20


def test_a_line_in_every_document_and_bitmaps(spark, documents):
    line = "This one line stands in each and every document."
    docs = documents([f"{line}\nnumber {k}" for k in range(3000)])
    got = lines.keep_bitmaps(docs).collect()
    assert len(got) == 2999
    assert max(len(r.keep) for r in got) < 20


def test_empty_table(documents):
    assert lines.drop_repeated_lines(documents([])).collect() == []


def test_whole_groups_keeps_groups_together():
    rng = np.random.default_rng(2)
    for _ in range(50):
        values = np.sort(rng.integers(-5, 5, rng.integers(0, 40)))
        cuts = np.sort(rng.integers(0, len(values) + 1, 6))
        batches = [pa.record_batch([pa.array(x)], ["k"]) for x in np.split(values, cuts)]
        groups = [g.column("k").to_pylist() for g in whole_groups(iter(batches), "k")]
        assert sum(groups, []) == values.tolist()
        assert all(not set(a) & set(b) for a, b in zip(groups, groups[1:]))
