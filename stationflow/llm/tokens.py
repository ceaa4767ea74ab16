"""Token ids of whole texts, word by word through a bounded memory.

Text is cut at ASCII white space before it is tokenized. That gives the same
ids as whole texts for tokenizers that drop white space or never join text
across it, and each common word is tokenized once. Where the tokenizer ignores
case and sets punctuation apart, fewer words have to be told apart.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np

#: Words a process remembers; beyond it, those not in the texts at hand are forgotten.
_REMEMBERED = 300_000
_MARK = "\x01"
_LAST_MARK = re.compile(rb"[.,](?<=[a-z0-9][.,])(?=\s)")


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """The process's tokenizer for a file; its tasks share what it remembers."""
    return WordTokenizer(path)


class WordTokenizer:
    """Packed little-endian unsigned 32-bit ids of UTF-8 texts, by a tokenizers file."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[bytes, bytes] = {}
        self._mark = self._ids([_MARK])[0]
        self._special = [t.content.lower().encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        capital, small, letter, stop = self._ids(["Ab1.", "ab1.", "ab1", "."])
        self._plain = capital == small == letter + stop

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        """Many words in one go, told apart by a mark that is a token of its own."""
        plain = [w for w in words if b"\x01" not in w]
        ids = np.array(self._ids([f" {_MARK} ".join(w.decode() for w in plain)])[0], "<u4")
        marks = np.flatnonzero(ids == self._mark[0]) if len(self._mark) == 1 else []
        if len(marks) == len(plain) - 1:
            packed, starts, ends = ids.tobytes(), [0, *(4 * marks + 4).tolist()], [*(4 * marks).tolist(), 4 * len(ids)]
            self._known.update(zip(plain, [packed[a:b] for a, b in zip(starts, ends, strict=True)], strict=True))
        unknown = [w for w in words if w not in self._known]
        self._known |= {w: np.array(i, "<u4").tobytes() for w, i in zip(unknown, self._ids([w.decode() for w in unknown]), strict=True)}

    def _words(self, text: bytes) -> list[bytes]:
        folded = text.lower()
        if self._plain and not any(t in folded for t in self._special):
            text = _LAST_MARK.sub(rb" \g<0>", folded)
        return text.split()

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each text; several texts at a time save most."""
        words = [self._words(t) for t in texts]
        distinct = set().union(*words)
        if len(self._known) + len(distinct) > _REMEMBERED:
            self._known = {w: ids for w, ids in self._known.items() if w in distinct}
        if new := [w for w in distinct if w not in self._known]:
            self._learn(new)
        return [b"".join(map(self._known.__getitem__, own)) for own in words]
