import re

import pytest
from pyspark.sql import functions as F

from stationflow.llm import spots


def plain_chains(text, n=2):
    """Content words after each common word, as a walk over the words."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    chains = set()
    for k, word in enumerate(words):
        after = [w for w in words[k + 1:] if w not in spots.COMMON_WORDS][:n]
        if word in spots.COMMON_WORDS and len(after) == n:
            chains.add(tuple(after))
    return chains or {tuple(words)}


TEXTS = ["The quick fox and the lazy dog at a barn door", "the quick  FOX, and the (lazy) dog; at a barn door.", "The quick fox and the lazy dog sat in one red barn",
         "short", "other", "", None, "the", "Der Hund und die Katze für große Häuser", "of the and", "the a b c " * 200]


def test_likeness_is_that_of_the_chains(documents):
    rows = documents(TEXTS).select("doc_id", spots.signatures(F.col("text")).alias("own"))
    pairs = rows.crossJoin(rows.select(F.col("doc_id").alias("other_id"), F.col("own").alias("other")))
    got = pairs.select("doc_id", "other_id", spots.likeness(F.col("own"), F.col("other")).alias("like"), spots.likeness(F.col("own"), F.col("other"), 0.6).alias("pruned"),
                       (spots.fingerprint(F.col("own")) == spots.fingerprint(F.col("other"))).alias("equal")).collect()
    chains = [plain_chains(t) for t in TEXTS]
    for r in got:
        a, b = chains[r.doc_id], chains[r.other_id]
        want = len(a & b) / len(a | b)
        assert r.like == pytest.approx(want)
        assert r.equal == (a == b)
        assert r.pruned == (0 if min(len(a), len(b)) / max(len(a), len(b)) < 0.6 else r.like)


def test_a_very_long_text(documents):
    rows = documents(["the fox " * 200_000, "the fox runs"]).select(F.size(spots.signatures(F.col("text"))).alias("n"))
    assert [r.n for r in rows.collect()] == [1, 1]


def test_no_python_in_the_plan(documents):
    plan = documents(["a b"]).select(spots.fingerprint(spots.signatures(F.col("text"))))._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
