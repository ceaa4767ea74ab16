import random
import re

import numpy as np
import pyarrow as pa
import pytest

from stationflow.llm import passages
from stationflow.llm.words import find_words, word_hashes


def plain_cut(rows, length=20):
    """The rule with every window's first place in memory; rows with equal doc_id and text are one document."""
    words = {(2**63 if d is None else d, t): re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in rows}
    first = {}
    for (doc, _), own in sorted(words.items()):
        for k in range(len(own) - length + 1):
            first.setdefault(tuple(own[k:k + length]), (doc, k))
    out = []
    for d, t in rows:
        doc = 2**63 if d is None else d
        own, gone = words[doc, t], set()
        for k in range(len(own) - length + 1):
            if first[tuple(own[k:k + length])] < (doc, k):
                gone |= set(range(k, k + length))
        out.append((d, " ".join(w for k, w in enumerate(own) if k not in gone), len(own), len(gone)))
    return out


@pytest.mark.parametrize("length", [20, 5])
def test_matches_the_plain_rule(documents, length):
    rng = random.Random(length)
    vocabulary = [f"w{k}" for k in range(3000)] + ["é", "Ünï"]
    shared = [rng.choices(vocabulary, k=n) for n in (19, 20, 21, 60, 400)]
    rows = []
    for k in range(80):
        parts = [rng.choice(shared) if rng.random() < 0.4 else rng.choices(vocabulary, k=rng.randrange(30)) for _ in range(rng.randrange(6))]
        rows.append((rng.randrange(10**9) if k % 2 else k, rng.choice([" ", "\n", " \t\x0b", "  "]).join(sum(parts, []))))
    rows += [rows[9], rows[9], (500, "a b " * 300), (501, "a " * 300), (502, ""), (503, " \n "), (None, " ".join(shared[4])), (3, " ".join(shared[3]))]
    docs = documents([(d, t, None, None, None) for d, t in rows]).selectExpr("*", "1 as document", "'x' as hash", "2 as places")
    got = [tuple(r) for r in passages.drop_repeated_passages(docs, length).collect()]
    want = plain_cut(rows, length)
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert 10 < sum(w[3] > 0 for w in want) < len(want)


def test_null_texts_and_empty_table(documents):
    assert [tuple(r) for r in passages.drop_repeated_passages(documents([(1, None, None, None, None)])).collect()] == [(1, "", 0, 0)]
    assert passages.drop_repeated_passages(documents([])).collect() == []


def test_a_passage_in_every_document_stays_once(documents):
    passage = " ".join(f"p{k}" for k in range(60))
    got = passages.drop_repeated_passages(documents([f"a{k} b{k} {passage} c{k}" for k in range(2000)])).collect()
    assert {r.doc_id: r.n_removed for r in got} == {k: 60 if k else 0 for k in range(2000)}


def test_word_hashes_depend_on_the_word_alone():
    """Also across the pieces in which long texts are hashed."""
    texts = ["ab  cd\nab", None, "", "ab", "x" * 3_000_000 + " ab", "ab " * 900_000]
    words = find_words(pa.array(texts))
    hashes = word_hashes(words)
    spelled = [words.data[a:b].tobytes() for a, b in zip(words.starts, words.ends)]
    assert np.diff(words.first).tolist() == [3, 0, 0, 1, 2, 900_000]
    assert len(set(zip(spelled, hashes.tolist()))) == len(set(spelled)) == len(set(hashes.tolist())) == 3


def test_different_texts_without_an_id_are_told_apart(documents):
    """Each has a passage of its own twice, and one that all share at the same place."""
    passage = " ".join(f"p{k}" for k in range(30))
    rows = []
    for k in range(1500):
        own = " ".join(f"o{k}.{j}" for j in range(25))
        rows.append((None if k % 3 else 7, f"{passage} y{k} {own} {own} z{k}", None, None, None))
    got = passages.drop_repeated_passages(documents(rows)).collect()
    whole = [r for r in got if r.n_removed == 25]
    assert len(got) == 1500
    assert [r.doc_id for r in whole] == [7]
    assert all(r.n_removed == 55 for r in got if r not in whole)
    assert len({r.text.split()[-1] for r in got}) == 1500
