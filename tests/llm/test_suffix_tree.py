import math
import random
from collections import Counter

import pytest

from stationflow.llm.suffix_tree import score, train

WORDS = ["the", "The", "cat", "sat", "on", "mat", "öl", "a,b", "dog", "ran"]


def tokens(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").split()] + [None]


def plain_model(texts, max_context, least, least_gain):
    """The same tree with dictionaries: a function from earlier words and the next one to its probability."""
    runs = Counter(tuple(t[i:i + k]) for t in map(tokens, texts) for k in range(1, max_context + 2) for i in range(len(t) - k + 1))
    total = sum(n for r, n in runs.items() if len(r) == 1)
    distinct = sum(len(r) == 1 for r in runs)
    states = {}

    def likely(before, word):
        before = before[-max_context:]
        while before and before not in states:
            before = before[1:]
        if not before:
            return (runs[(word,)] + 0.1) / (total + 0.1 * (distinct + 1))
        followers, rest = states[before]
        return followers[word] if word in followers else rest * likely(before[1:], word)

    for size in range(1, max_context + 1):
        new = {}
        for run in [r for r, n in runs.items() if len(r) == size and n >= least and r[-1] is not None]:
            followers = {r[-1]: n for r, n in runs.items() if r[:-1] == run and n > 1}
            if followers:
                own = {w: (n - 1) / runs[run] for w, n in followers.items()}
                rest = (1 - sum(own.values())) / (1 - sum(likely(run[1:], w) for w in own))
                gain = sum(n * math.log(own[w] / likely(run[1:], w)) for w, n in followers.items()) + (runs[run] - sum(followers.values())) * math.log(rest)
                if gain >= least_gain:
                    new[run] = own, rest
        states.update(new)
    return likely, states, {r[0]: n for r, n in runs.items() if len(r) == 1}, total


@pytest.mark.parametrize("max_context", [1, 2, 3])
def test_scores_equal_a_plain_model(spark, max_context):
    rng = random.Random(7)
    say = lambda: " ".join(rng.choice([["the cat sat on"], ["The dog ran"], [rng.choice(WORDS)], [f"w{rng.randrange(60)}"]])[0] for _ in range(rng.randrange(12)))
    learned = [say() for _ in range(150)] + [None, ""]
    rows = [(k, t, "x") for k, t in enumerate([*learned, *(say() + " new" for _ in range(40)), learned[3], None])] + [(3, learned[3], "x"), (None, "no id", "x")]
    likely, states, counts, total = plain_model(learned, max_context, 5, 4.0)
    assert any(len(s) == max_context for s in states) or max_context > 2
    schema = "doc_id long, text string, word string"
    size = sum(len(tokens(t)) for t in learned)
    model = train(spark.createDataFrame([r for r in rows if r[0] is not None][:len(learned)], schema).repartition(4), max_context, least_share=5 / size, least_gain=4.0)
    assert model.tokens == total
    for word in [*states][:20]:
        assert abs(sum(likely(word, w) for w in counts) + likely(word, "unheard of") - 1) < 1e-9
    want = []
    for doc_id, text, _ in rows:
        own = tokens(text)
        base = sum(math.log10(likely((), w)) for w in own)
        want.append((-1 if doc_id is None else doc_id, len(own), sum(w in counts for w in own), round(base, 6), round(sum(math.log10(likely(tuple(own[:i]), w)) for i, w in enumerate(own)), 6)))
    got = score(spark.createDataFrame(rows, schema).repartition(3), model).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in got) == sorted(want)


def test_rare_followers_of_a_frequent_state_count(spark):
    texts = [f"see w{i // 2}" for i in range(40)]
    docs = spark.createDataFrame(list(enumerate([*texts, "see other"])), "doc_id long, text string")
    (known, other) = score(docs.where("doc_id in (0, 40)"), train(docs, 1, least_share=10 / 123, least_gain=1.0)).orderBy("doc_id").collect()
    # "w0" came twice among the 41 words after "see", so one count is left to it.
    start, end = math.log10(41.1 / (123 + 0.1 * 24)), known.base_score - math.log10(41.1 / 125.4) - math.log10(2.1 / 125.4)
    assert known.score == pytest.approx(start + math.log10(1 / 41) + end)
    assert other.score < known.score


def test_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([], [(1, "one word")]))
    assert score(none, train(one)).collect() == []
    (row,) = score(one, train(none)).collect()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0)
