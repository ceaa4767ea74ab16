import random

import numpy as np
import pytest
import xxhash

from stationflow.llm import fingerprints as fp


def plain_simhash(text, k=3):
    """The rule, bit by bit."""
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_by_pairs(rows, max_bits=3):
    """Fingerprint to the least doc_id of its component, by comparing all pairs."""
    left, named = {p for _, p in rows}, {}
    while left:
        component = todo = {left.pop()}
        while todo:
            todo = {p for p in left if any((p ^ q).bit_count() <= max_bits for q in todo)}
            left -= todo
            component = component | todo
        ids = [d for d, p in rows if p in component and d is not None]
        named |= dict.fromkeys(component, min(ids, default=None))
    return named


@pytest.mark.parametrize("text", ["", None, " \n\t", "One", "a b", "A b c", "a b c d e f a b c", "É é straße  x y z\x0bq", "x " * 70000])
def test_simhash_follows_the_rule(text):
    assert fp.simhash(text.encode() if text is not None else None) == plain_simhash(text)


def test_halves_one_bit_apart_share_an_anchor():
    rng = np.random.default_rng(1)
    halves = rng.integers(0, 2**32, 300, dtype=np.uint32)
    near = np.concatenate([halves, *(halves ^ np.uint32(1 << b) for b in range(32))])
    rows, points = fp.anchors(near)
    sets = [set() for _ in near]
    for r, p in zip(rows, points, strict=True):
        assert p not in sets[r]
        sets[r].add(p)
    assert all(sets[k] & sets[k % 300] for k in range(len(near)))


def test_components_match_all_pairs(spark, documents):
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([1, 4, 60, 200]))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(4)):
            base[rng.randrange(len(base))] = rng.choice(words)
            texts.append(" ".join(base))
    docs = documents([*texts, None, "", " ", texts[0].upper(), (7, "a repeated doc_id", None, None, None), (None, texts[5], None, None, None)])
    docs = docs.selectExpr("*", "'x' as fingerprint", "1 as component_id")
    got = fp.near_duplicates(docs).collect()
    prints = [(r.doc_id, r.fingerprint & (2**64 - 1)) for r in got]
    want = components_by_pairs(prints)
    assert len(got) == docs.count()
    assert len(set(want.values())) < len(want)
    assert all(r.component_id == want[r.fingerprint & (2**64 - 1)] for r in got)


def test_planted_bit_distances(spark):
    """Chains of fingerprints three bits apart are one component; four bits apart are not linked."""
    rng = np.random.default_rng(5)
    start = rng.integers(0, 2**63, dtype=np.uint64)
    chain, bits = [start], rng.permutation(64)
    for k in range(0, 60, 3):
        chain.append(chain[-1] ^ np.uint64(sum(1 << int(b) for b in bits[k:k + 3])))
    members = [set(map(int, [*front, centre])) for front, centre in fp.stars(np.array(chain))]
    assert set.union(*members) == set(map(int, chain))
    assert fp.stars(np.array([0, 15], np.uint64)) == []


def test_empty_table_and_bad_distance(documents):
    assert fp.near_duplicates(documents([])).collect() == []
    with pytest.raises(ValueError):
        fp.near_duplicates(documents(["a"]), max_bits=4)


def test_links_do_not_depend_on_the_order_of_rows(spark):
    rows = [(anchor, print_) for anchor in range(3) for print_ in (0, 1, 2, 7, 255)]
    found = set()
    for seed in range(4):
        shuffled = spark.createDataFrame(random.Random(seed).sample(rows, len(rows)), "anchor long, fingerprint long").repartition(5)
        links = fp.links_by_anchor(shuffled, 1).collect()
        found.add(tuple(sorted(map(tuple, links))))
    assert len(found) == 1
