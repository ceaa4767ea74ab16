"""Formatting conversations into training windows under a token budget.

A window is a span of whole turns. Running sums of the turns' tokens say where
the budget ends one and where the next begins: with the system turn and as
many of the latest turns as the history allows. Repeated turns carry no loss,
so every assistant text is a target once. Conversations are read in order and
only the current window is held, whatever their length.

Each turn reads ``<|turn|>role<|text|>text<|end|>``. In roles and texts, a
backslash goes into every control string, of this template or of other common
ones, and one more into each that has some already; reading takes one out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import slices
from stationflow.llm.packing import default_tokenizer
from stationflow.llm.tokens import word_tokenizer

#: Tokens of a window, and how many of them may repeat earlier turns besides the system turn.
BUDGET = 2048
HISTORY = 512
#: Tokens counted for a turn's role and marks.
_MARK_TOKENS = 8

_CONTROL = r"(?=\||/?s>|/?INST\])"
_TO_ESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


class Turn(NamedTuple):
    role: str
    text: str
    tokens: int


class _Conversation:
    """Turns of one conversation so far, as far as coming windows need them."""

    def __init__(self, conv_id: int | None, budget: int, history: int):
        self.conv_id, self.budget, self.history = conv_id, budget, history
        self.system: list[Turn] = []
        self.turns: list[Turn] = []
        self.repeated = self.tokens = self.windows = 0

    def add(self, turn: Turn) -> Iterator[tuple]:
        """The window that ends before this turn, if one does."""
        if len(self.turns) > self.repeated and self.tokens + turn.tokens > self.budget:
            yield self.window()
            room = min(self.history, self.budget - turn.tokens - sum(t.tokens for t in self.system))
            latest = self.turns[len(self.system):]
            kept, total = len(latest), 0
            while kept and total + latest[kept - 1].tokens <= room:
                kept -= 1
                total += latest[kept].tokens
            self.turns = [*self.system, *latest[kept:]]
            self.repeated, self.tokens = len(self.turns), sum(t.tokens for t in self.turns)
        if not self.windows and not self.turns and turn.role == "system":
            self.system = [turn]
        self.turns.append(turn)
        self.tokens += turn.tokens

    def window(self) -> tuple:
        """conv_id, window, text, n_repeated, loss, n_tokens of the current turns."""
        parts, loss, at = [], [], 0
        for k, turn in enumerate(self.turns):
            head, text = f"<|turn|>{escape(turn.role)}<|text|>", escape(turn.text)
            if turn.role == "assistant" and k >= self.repeated:
                loss.append({"start": at + len(head), "end": at + len(head) + len(text)})
            parts += [head, text, "<|end|>"]
            at += len(head) + len(text) + len("<|end|>")
        self.windows += 1
        return self.conv_id, self.windows - 1, "".join(parts), self.repeated, loss, self.tokens


_WINDOW = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("n_repeated", pa.int32()),
                     ("loss", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("n_tokens", pa.int64())])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[k] for r in rows], field.type) for k, field in enumerate(schema)], schema=schema)


def format_conversations(rows: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokenizer: str | None = None) -> DataFrame:
    """Windows of the conversations in ``rows`` (conv_id, turn, role, text).

    Returns conv_id, window (from 0), text, n_repeated (turns at the head that
    earlier windows had), loss (spans of code points of the text, start and
    end) and n_tokens. Turns are never cut: one above the budget has a window
    of its own beside the system turn. A first turn of role ``system`` heads
    every window. Null roles and texts count as empty; turns with equal
    numbers go by role and text; rows without a conv_id are one conversation.
    """
    path = tokenizer or default_tokenizer()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, current = word_tokenizer(path), None
        for batch in (part for b in batches for part in slices(b, "text")):
            texts, found = batch.column("text").to_pylist(), []
            for conv_id, role, text, ids in zip(batch.column("conv_id").to_pylist(), batch.column("role").to_pylist(), texts, encoder.encode([t.encode() for t in texts]), strict=True):
                if current is None or current.conv_id != conv_id:
                    found += [current.window()] if current else []
                    current = _Conversation(conv_id, budget, history)
                found += current.add(Turn(role, text, len(ids) // 4 + _MARK_TOKENS))
            yield _table(found, _WINDOW)
        if current:
            yield _table([current.window()], _WINDOW)

    turns = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(compute, "conv_id long, window int, text string, n_repeated int, loss array<struct<start: long, end: long>>, n_tokens long"))


def read_window(text: str, n_repeated: int = 0) -> list[tuple[str, str]]:
    """Role and text of each turn that is new in a window."""
    return [(unescape(role), unescape(own)) for role, own in _TURN.findall(text)[n_repeated:]]


class _Digest:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, text: str, n_repeated: int, loss: list[dict]) -> None:
        for role, own in read_window(text, n_repeated):
            self.turns.update(f"{role}\n{own}\n".encode())
            self.n_turns += 1
        for span in loss:
            target = unescape(text[span["start"]:span["end"]])
            self.loss.update(target.encode())
            self.loss_chars += len(target)
        self.formatted_chars += len(text)

    def row(self) -> tuple:
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars


_DIGEST = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def digests(windows: DataFrame) -> DataFrame:
    """What the windows of each conversation say when read back, to compare with the source.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text and line
    end of each turn), loss_chars and loss_sha256 (of the text under the loss)
    and formatted_chars.
    """
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current is None or current.conv_id != row["conv_id"]:
                    done += [current.row()] if current else []
                    current = _Digest(row["conv_id"])
                current.add(row["text"], row["n_repeated"], row["loss"])
            yield _table(done, _DIGEST)
        if current:
            yield _table([current.row()], _DIGEST)

    return (windows.select("conv_id", "window", "text", "n_repeated", "loss").repartition("conv_id").sortWithinPartitions("conv_id", "window")
            .mapInArrow(compute, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
