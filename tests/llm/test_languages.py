import math
import random
from collections import Counter

import numpy as np
import pytest

from stationflow.llm import languages as lang

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ein", "er"], "cc": ["éo", "ça", "ne", "ux"]}


def speech(rng, name, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[name], k=rng.randrange(1, 4))) for _ in range(n))


def test_held_out_texts(documents):
    rng = random.Random(4)
    truth = [rng.choice(["aa", "bb", "cc"]) for _ in range(600)]
    rows = [(k, speech(rng, t, rng.randrange(1, 40)), t if k % 5 else None, None, None) for k, t in enumerate(truth)]
    docs = documents(rows).selectExpr("*", "'x' as lang_pred", "1 as score", "2 as bits")
    got = lang.identify(docs, lang.train(docs)).collect()
    unseen = [r for r in got if r.doc_id % 5 == 0]
    assert sum(r.lang_pred == truth[r.doc_id] for r in unseen) > 0.97 * len(unseen)
    assert all(0 <= r.score <= 1 for r in got)


def test_odd_texts(documents):
    docs = documents([(1, "ka lo mi", "aa", None, None), (2, "schung", "bb", None, None), (2, "schung", "bb", None, None), (3, None, "bb", None, None)])
    model = lang.train(docs)
    odd = documents([(1, None, None, None, None), (2, "", None, None, None), (3, " 12 !\n", None, None, None), (None, "KALO", None, None, None), (5, "ka " * 500_000, None, None, None), (6, "İ", None, None, None)])
    got = [(r.doc_id, r.lang_pred, r.rejected) for r in lang.identify(odd, model).collect()]
    assert got[:5] == [(1, "und", True), (2, "und", True), (3, "und", True), (None, "aa", got[3][2]), (5, "aa", got[4][2])]
    assert got[5][1] in ("aa", "bb")
    assert lang.identify(documents([]), model).collect() == []
    untrained = lang.train(documents([]))
    assert [tuple(r) for r in lang.identify(docs, untrained).collect()] == [(k, "und", 0.0, True) for k in (1, 2, 2, 3)]


def test_unlike_text_is_rejected(documents):
    rng = random.Random(9)
    docs = documents([(k, speech(rng, "aa"), "aa", None, None) for k in range(200)])
    found = lang.identify(documents(["qxzj wvfg pbdh " * 9, speech(rng, "aa")]), lang.train(docs)).collect()
    assert [r.rejected for r in found] == [True, False]


def test_probabilities_of_a_context_add_up_to_one():
    rng = random.Random(2)
    runs, _ = lang.letter_runs([speech(rng, "bb", 400)])
    levels = lang.kneser_ney(*np.unique(runs, return_counts=True))
    context = runs[100] >> np.uint64(16) << np.uint64(16)
    every = context | np.arange(1 << 16, dtype=np.uint64)
    assert np.exp2(-lang.surprise(levels, every)).sum() == pytest.approx(1)
    last = every[-1] & np.uint64(0xFFFF) | np.uint64(0x7777 << 16)
    assert np.isfinite(lang.surprise(levels, np.array([last])))[0]


def plain_bits(texts, text):
    """Bits per character by dictionaries of letter runs."""
    runs = Counter(lang.letter_runs(texts)[0].tolist())
    levels = []
    for size in (4, 3, 2, 1):
        runs = runs if size == 4 else Counter(run % (1 << 16 * size) for run in runs)
        once, twice = (list(runs.values()).count(k) for k in (1, 2))
        discount = min(0.9, max(0.1, once / (once + 2 * twice))) if once else 0.5
        totals, kinds = Counter(), Counter()
        for run, n in runs.items():
            totals[run >> 16] += n
            kinds[run >> 16] += 1
        levels.append((size, runs, discount, totals, kinds))
    bits = []
    for run in lang.letter_runs([text])[0].tolist():
        likely = 2.0**-16
        for size, runs, discount, totals, kinds in reversed(levels):
            own = run % (1 << 16 * size)
            if totals[own >> 16]:
                likely = max(0, runs[own] - discount) / totals[own >> 16] + discount * kinds[own >> 16] / totals[own >> 16] * likely
        bits.append(-math.log2(likely))
    return sum(bits) / len(bits)


@pytest.mark.parametrize("held_runs", [0, lang.HELD_RUNS])
def test_every_run_counts_however_many_there_are(documents, held_runs):
    rng = random.Random(8)
    signs = [chr(c) for c in range(0x4E00, 0x9E00)]
    large = ["".join(rng.choices(signs, k=1000)) for _ in range(230)]
    small = [speech(rng, "aa") for _ in range(30)]
    asked = [large[7][:300], large[9][50:90] + "ka lo", small[0], "".join(rng.choices(signs, k=50)), small[1]]
    model = lang.train(documents([(k, t, "zz", None, None) for k, t in enumerate(large)] + [(k, t, "aa", None, None) for k, t in enumerate(small)]), held_runs)
    assert model.languages == ["aa", "zz"] and bool(model.tables) == (held_runs == 0)
    rows = lang._scored(documents([*asked, None]), model, "doc_id", "long").collect()
    for r in (r for r in rows if r.doc_id < len(asked)):
        assert r.bits == pytest.approx([plain_bits(own, asked[r.doc_id]) for own in (small, large)])
    assert [all(map(math.isnan, r.bits)) for r in sorted(rows)] == [False] * len(asked) + [True]
    found = {r.doc_id: r.lang_pred for r in lang.identify(documents(asked), model).collect()}
    assert found == {0: "zz", 1: "zz", 2: "aa", 3: "zz", 4: "aa"}


def test_equal_fits_go_to_the_first_name(documents):
    docs = documents([(k, "ka lo mi", name, None, None) for k, name in enumerate(["bb", "aa", "cc"])])
    assert {r.lang_pred for r in lang.identify(docs, lang.train(docs)).collect()} == {"aa"}


def test_all_texts_set_the_rejection(documents):
    rng = random.Random(5)
    # Made-up texts; the last thirty hold more and more signs that no other has.
    signs = lambda k: "".join(chr(rng.randrange(0x4E00, 0x9E00)) for _ in range(4 * max(0, k - 11_969)))
    docs = documents([(k, speech(rng, "aa", 5) + signs(k), "aa", None, None) for k in range(12_000)])
    model = lang.train(docs)
    bits = sorted(r.bits[0] for r in lang._scored(docs, model, "doc_id", "long").collect())
    assert model.accepted[0] == pytest.approx(np.quantile(bits, 0.998))
    assert sum(r.rejected for r in lang.identify(docs, model).collect()) == sum(b > model.accepted[0] for b in bits) <= 24
