import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from stationflow.llm import packing
from stationflow.llm.tokens import WordTokenizer


def whole_text_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def first_fit(lengths, size):
    """Bins that first-fit decreasing needs."""
    gaps = []
    for length in sorted(lengths, reverse=True):
        k = next((k for k, gap in enumerate(gaps) if gap >= length), None)
        if k is None:
            gaps.append(size - length)
        else:
            gaps[k] -= length
    return len(gaps)


ODD = ["", " \n", "A b.\tC", "don't I'LL x\x01y \x01 z", "é É ß ﬁ İ", "<|endoftext|> a<|startoftext|>b <|EndOfText|>", "a\xa0b c\x1cd\x85e", "日本語 テスト", "1234 5,6%%%", "é ́x", "👩‍👩 ok"]


def test_ids_equal_those_of_whole_texts():
    rng = random.Random(1)
    texts = [*ODD, *("".join(rng.choices("aAbé ,.'s1\n\t\x01\xa0<|>", k=60)) for _ in range(300))]
    got = WordTokenizer(packing.default_tokenizer()).encode([t.encode() for t in texts])
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == whole_text_ids(texts)


def test_pieces_fill_sequences_without_gaps(documents):
    rng = random.Random(2)
    texts = [*ODD, None, *(" ".join(rng.choices(["alpha", "beta.", "12"], k=rng.choice([1, 5, 30, 64, 200]))) for _ in range(300))]
    rows = [(k, t, None, None, None) for k, t in enumerate(texts)] + [(3, texts[3], None, None, None)] * 2 + [(None, "no id", None, None, None)]
    docs = documents(rows).selectExpr("*", "9 as length", "'r' as rank")
    got = packing.pack(docs, size=64).collect()
    ids = {r[0]: [*i, 1] for r, i in zip(rows, whole_text_ids([r[1] for r in rows]), strict=True)}
    sequences, seen = defaultdict(list), defaultdict(int)
    for r in got:
        own = ids[r.doc_id][r.start:r.start + r.length]
        assert r.start == 64 * r.piece and len(own) == r.length and r.ids_crc32 == zlib.crc32(np.array(own, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        seen[r.doc_id] += r.length
    assert seen == {d: len(i) * sum(r[0] == d for r in rows) for d, i in ids.items()}
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= first_fit([r.length for r in got], 64)


@pytest.mark.parametrize("seed", range(6))
def test_plans_use_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    counts = np.zeros(101, np.int64)
    lengths = np.minimum(rng.geometric(0.04 if seed % 2 else 0.3, 3000), 100)
    np.add.at(counts, lengths, 1)
    bins = packing.plan_bins(counts)
    used = np.zeros(101, np.int64)
    for times, own in bins:
        assert sum(length * n for length, n in own.items()) <= 100
        for length, n in own.items():
            used[length] += n * times
    assert (used == counts).all()
    assert sum(times for times, _ in bins) <= first_fit(lengths, 100)


def test_two_pieces_replace_one():
    """60 + 30 leaves a gap of 10; 20 + 20 fill the place of the 30."""
    counts = np.zeros(101, np.int64)
    counts[[60, 30, 20]] = 1, 1, 2
    assert packing.plan_bins(counts)[0] == (1, {60: 1, 20: 2})


def test_empty_table(documents):
    assert packing.pack(documents([])).collect() == []
