import hashlib
import itertools
import random
import re

from stationflow.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
#: Made up for the test: turns that end, break off, say nothing or repeat.
TEXTS = ["Yes.", "No!  \n", "It breaks", " \t", "", "Why?", None]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def brute_force(rows):
    """Try every edit of every turn, with up to two inserts before each and at the end."""
    faults, seen = [], set()
    for role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))
    inserts = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    best = None
    for edits in itertools.product(*([("K", None), ("R", "user"), ("R", "assistant"), ("D", None)] if f in ("", "truncated") else [("D", None)] for f in faults)):
        for added in itertools.product(inserts, repeat=len(rows) + 1):
            audit, out, cost = "", [], 0
            for k, own in enumerate(added):
                audit, cost, out = audit + "I" * len(own), cost + 2 * len(own), out + [(r, "") for r in own]
                if k < len(rows):
                    letter, role = edits[k]
                    audit, cost = audit + letter, cost + {"K": 0, "R": 2, "D": 3}[letter]
                    if letter != "D":
                        cost += faults[k] == "truncated"
                        out.append((role or rows[k][0], rows[k][1]))
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in out)) and (best is None or (cost, audit) < best[:2]):
                best = cost, audit, sha("\n".join(f"{r}:{t}" for r, t in out))
    return best, faults


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(4)
    rows = [(c, k, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), rng.choice(TEXTS), "x") for c in range(60) for k in range(rng.randrange(1, 4))]
    rows += [(None, None, "user", "No id.", "x"), (None, 3, "assistant", "No id.", "x")]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    repairs = repair.find_repairs(turns)
    digests = {r.conv_id: r for r in repair.turn_digests(repair.repaired_turns(turns, repairs)).collect()}
    found = repairs.collect()
    assert {r.conv_id for r in found} == {r[0] for r in rows} and len(found) == 61
    for r in found:
        own = [(role or "", text or "") for c, _, role, text, _ in rows if c == r.conv_id]
        (cost, audit, digest), faults = brute_force(own)
        assert (r.cost, r.audit) == (cost, audit), own
        assert (digests[r.conv_id].sha256 if r.conv_id in digests else sha("")) == digest
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        initials = [role[:1] for role, _ in own]
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))


def test_shared_edits_compare_like_strings(monkeypatch):
    monkeypatch.setattr(repair.Edits, "_MODULUS", 7)  # so that hashes collide
    rng, edits = random.Random(5), repair.Edits()
    nodes = {0: ""}
    for _ in range(400):
        parent = rng.choice(list(nodes)[-30:])
        letter = rng.choice("DIKR")
        nodes[edits.add(parent, letter)] = nodes[parent] + letter
    for a, b in itertools.product(rng.sample(list(nodes), 60), repeat=2):
        assert edits.less(a, b) == (nodes[a] < nodes[b])
    assert all(edits.text(node) == text for node, text in nodes.items())


def test_gaps_a_long_conversation_and_an_empty_table(spark):
    rows = [(1, k, ("user", "assistant")[k % 2], f"Turn {k}.", "x") for k in range(20_000)]
    rows += [(2, t, "user", None, "x") for t in (None, 3, 3, 7)] + [(3, None, "user", "One.", "x")]
    got = {r.conv_id: r for r in repair.find_repairs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1].cost, got[1].audit, got[1].gaps) == (0, "K" * 20_000, 0)
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit) == (3, 4, 12, "DDDD")
    assert (got[3].gaps, got[3].audit) == (0, "KI")
    assert repair.find_repairs(spark.createDataFrame([], SCHEMA)).collect() == []
