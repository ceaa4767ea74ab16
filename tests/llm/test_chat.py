import hashlib
import random

from stationflow.llm import chat

#: Made up for the test: turns with control strings, escapes and odd characters.
PIECES = ["<|turn|>", "<|end|>", "<\\|text|>", "<", "\\", "|", "</s>", "<s>", "[INST]", "[\\\\/INST]", "plain words", "é\n", "👩", "<|", ""]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def conversations(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, window int, loss string")


def test_escapes_are_reversible():
    rng = random.Random(1)
    for _ in range(5000):
        text = "".join(rng.choices(PIECES, k=rng.randrange(6)))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(mark in chat.escape(text) for mark in ("<|", "</s>", "<s>", "[INST]", "[/INST]"))


def test_round_trip_and_budget(spark):
    rng = random.Random(2)
    rows = []
    for conv in range(40):
        roles = ["system"] * (conv % 3 == 0) + [("user", "assistant")[k % 2] for k in range(rng.randrange(1, 30))]
        rows += [(conv, k, r, " ".join(rng.choices(PIECES, k=rng.choice([0, 3, 20, 90]))), 1, "x") for k, r in enumerate(roles)]
    rows += [(None, 1, "assistant", "no id", 1, "x"), (90, None, None, None, 1, "x"), (90, 1, "assistant", "twice", 1, "x"), (90, 1, "assistant", "twice", 1, "x"), (91, 0, "user", "long " * 50_000, 1, "x")]
    windows = chat.format_conversations(conversations(spark, rows), budget=200, history=60).cache()
    got = {r.conv_id: r for r in chat.digests(windows).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv, r in got.items():
        own = sorted((t if t is not None else -1, role or "", text or "") for c, t, role, text, *_ in rows if c == conv)
        said = "".join(text for _, role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{role}\n{text}\n" for _, role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(said), sha(said))
    found = windows.collect()
    assert max(w.window for w in found) > 3
    for w in found:
        turns = chat.read_window(w.text)
        assert w.n_tokens <= 200 or len(turns) - w.n_repeated == 1
        if w.conv_id is not None and w.conv_id < 40 and w.conv_id % 3 == 0:
            assert turns[0][0] == "system"
    assert any(w.n_repeated > 1 for w in found)


def test_a_long_conversation_and_an_empty_table(spark):
    rows = [(1, k, "assistant", f"turn {k}", 1, "x") for k in range(20_000)]
    got = chat.digests(chat.format_conversations(conversations(spark, rows))).collect()
    assert (got[0].n_turns, got[0].loss_sha256) == (20_000, sha("".join(r[3] for r in rows)))
    assert chat.format_conversations(conversations(spark, [])).collect() == []
