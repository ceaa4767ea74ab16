"""Repairing the structure of conversations by the cheapest edits, with an audit of them.

A repaired conversation has at most one system turn, at its head, then user
and assistant turns by turns, from a user's to an assistant's. Each turn is
kept (K), given another role (R) or deleted (D), and empty turns are inserted
(I). The letters of these edits, in order, are the audit; the role states and
the audit together say what the repaired conversation is.

Conversations are walked in order, with the cheapest way into each role state
at hand. Ways share their edits as linked nodes: each knows its ancestors at
powers of two and a rolling hash of the letters that lead to it. Of equally
cheap ways the alphabetically least wins, which a search for their longest
common prefix decides; where hashes say that two prefixes are equal, their
letters are compared. So a long conversation costs its audit, not its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.llm.batches import slices

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a turn costs that stays although its text breaks off.
TRUNCATED_COST = 1
_SPACE = b" \t\n\x0b\x0c\r"
_SENTENCE_ENDS = b".!?"

#: States of a repaired conversation: nothing yet, or after a turn of the role with this initial.
_NOTHING = ""
_FOLLOWS = {_NOTHING: "su", "s": "u", "u": "a", "a": "u"}
_COMPLETE = (_NOTHING, "a")
_ROLES = {"u": "user", "a": "assistant"}
_LEGAL_PAIRS = {"su", "ua", "au"}


class Edits:
    """Strings of letters that share their beginnings; a string is the number of its last node, 0 is empty."""

    _BASE, _MODULUS = 1_000_003, (1 << 61) - 1

    def __init__(self):
        self.letter, self.size, self.hash = [""], [0], [0]
        #: Ancestors 1, 2, 4, ... letters before each node.
        self.before: list[list[int]] = [[]]

    def add(self, parent: int, letter: str) -> int:
        before, k = [parent], 0
        while k < len(self.before[before[k]]):
            before.append(self.before[before[k]][k])
            k += 1
        self.letter.append(letter)
        self.size.append(self.size[parent] + 1)
        self.hash.append((self.hash[parent] * self._BASE + ord(letter)) % self._MODULUS)
        self.before.append(before)
        return len(self.letter) - 1

    def prefix(self, node: int, size: int) -> int:
        """The first ``size`` letters."""
        k, rest = 0, self.size[node] - size
        while rest:
            if rest & 1:
                node = self.before[node][k]
            k, rest = k + 1, rest >> 1
        return node

    def equal(self, a: int, b: int) -> bool:
        """Whether strings of one length are equal; equal hashes are verified by their letters."""
        if a != b and self.hash[a] != self.hash[b]:
            return False
        while a != b:
            if self.letter[a] != self.letter[b]:
                return False
            a, b = self.before[a][0], self.before[b][0]
        return True

    def less(self, a: int, b: int) -> bool:
        """Whether string ``a`` comes before ``b``."""
        size = min(self.size[a], self.size[b])
        x, y = self.prefix(a, size), self.prefix(b, size)
        if self.equal(x, y):
            return self.size[a] < self.size[b]
        for k in reversed(range(len(self.before[x]))):
            if k < len(self.before[x]) and not self.equal(self.before[x][k], self.before[y][k]):
                x, y = self.before[x][k], self.before[y][k]
        return self.letter[x] < self.letter[y]

    def text(self, node: int) -> str:
        letters = []
        while node:
            letters.append(self.letter[node])
            node = self.before[node][0]
        return "".join(reversed(letters))


class Way(NamedTuple):
    cost: int
    edits: int


class _Walk:
    """One conversation so far: its faults and the cheapest way into each state."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.edits = conv_id, Edits()
        self.ways = {_NOTHING: Way(0, 0)}
        self.seen: set[bytes] = set()
        self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.first_turn = self.last_turn = None
        self.distinct_turns, self.last_initial = 0, None

    def _cheapest(self, options: list[tuple[str, int, int, str]]) -> dict[str, Way]:
        """The best way into each state, of (state, cost, edits before, letter or none)."""
        least: dict[str, int] = {}
        for state, cost, _, _ in options:
            least[state] = min(cost, least.get(state, cost))
        ways: dict[str, Way] = {}
        for state, cost, edits, letter in options:
            if cost == least[state]:
                edits = self.edits.add(edits, letter) if letter else edits
                if state not in ways or self.edits.less(edits, ways[state].edits):
                    ways[state] = Way(cost, edits)
        return ways

    def _with_inserts(self) -> dict[str, Way]:
        """Two inserts lead into every state that inserts can reach; more would only go round."""
        ways = self.ways
        for _ in range(2):
            options = [(state, *way, "") for state, way in ways.items()]
            options += [(to, way.cost + COSTS[INSERT], way.edits, INSERT) for state, way in ways.items() for to in _FOLLOWS[state] if to in _ROLES]
            ways = self._cheapest(options)
        return ways

    def add(self, turn: int | None, role: str, text: bytes) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.distinct_turns = turn, self.distinct_turns + 1
        initial = role[:1]
        if self.last_initial is not None and self.last_initial + initial not in _LEGAL_PAIRS:
            self.illegal += 1
        self.last_initial = initial
        own = hashlib.blake2b(f"{len(role)}:{role}".encode() + text, digest_size=16).digest()
        stripped = text.rstrip(_SPACE)
        blank, duplicate = not stripped, own in self.seen
        truncated = not blank and stripped[-1] not in _SENTENCE_ENDS
        self.seen.add(own)
        self.blank += blank
        self.duplicate += duplicate and not blank
        self.truncated += truncated and not duplicate
        options = []
        for state, way in self._with_inserts().items():
            options.append((state, way.cost + COSTS[DELETE], way.edits, DELETE))
            if not blank and not duplicate:
                stays = way.cost + TRUNCATED_COST * truncated
                for to in _FOLLOWS[state]:
                    if to == initial:
                        options.append((to, stays + COSTS[KEEP], way.edits, KEEP))
                    elif to in _ROLES:
                        options.append((to, stays + COSTS[REROLE], way.edits, REROLE))
        self.ways = self._cheapest(options)

    def row(self) -> tuple:
        ends = [(_NOTHING, *way, "") for state, way in self._with_inserts().items() if state in _COMPLETE]
        best = self._cheapest(ends)[_NOTHING]
        gaps = self.last_turn - self.first_turn + 1 - self.distinct_turns if self.distinct_turns else 0
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, best.cost, self.edits.text(best.edits)


_REPORT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
_TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
_DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("sha256", pa.string())])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[k] for r in rows], field.type) for k, field in enumerate(schema)], schema=schema)


def _turns(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))


def find_repairs(rows: DataFrame) -> DataFrame:
    """One row for each conversation in ``rows`` (conv_id, turn, role, text): its faults and its cheapest repair.

    Returns conv_id; gaps (numbers missing between its first and last turn);
    blank, duplicate and truncated turns (a turn counts for the first of these
    that it shows; a duplicate repeats the role and text of an earlier turn, a
    truncated one doesn't end in ``.``, ``!`` or ``?``); illegal (neighbours
    whose roles can't follow one another); cost and audit of the edits.

    Blank and duplicate turns are always deleted. Null roles and texts count
    as empty; turns without a number come first, and those with equal numbers
    go by role and text; rows without a conv_id are one conversation. The
    texts of a conversation are passed through, not held.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in (part for b in batches for part in slices(b, "text")):
            done = []
            for conv_id, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role")), (t.as_py() for t in batch.column("text").cast(pa.binary())), strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Walk(conv_id)
                current.add(turn, role, text)
            yield _batch(done, _REPORT)
        if current:
            yield _batch([current.row()], _REPORT)

    return _turns(rows).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(walk, _ddl(_REPORT))


class _Replay:
    """The turns that an audit leaves of one conversation."""

    def __init__(self, conv_id: int | None, audit: str):
        self.conv_id, self.audit, self.at = conv_id, audit, 0
        self.state, self.position = _NOTHING, -1

    def _put(self, role: str, text: str) -> tuple:
        self.state, self.position = role[:1], self.position + 1
        return self.conv_id, self.position, role, text

    def _next_role(self) -> str:
        return _ROLES[_FOLLOWS[self.state][-1]]

    def inserted(self) -> Iterator[tuple]:
        while self.audit[self.at:self.at + 1] == INSERT:
            self.at += 1
            yield self._put(self._next_role(), "")

    def turn(self, role: str, text: str) -> Iterator[tuple]:
        yield from self.inserted()
        edit, self.at = self.audit[self.at], self.at + 1
        if edit != DELETE:
            yield self._put(role if edit == KEEP else self._next_role(), text)


def repaired_turns(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """Turns (conv_id, position from 0, role, text) of the conversations in ``rows`` after the edits of ``repairs``.

    ``repairs`` (conv_id, audit) comes from ``find_repairs`` over the same
    rows. A conversation of which nothing stays has no turns.
    """
    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in (part for b in batches for part in slices(b, "text")):
            done = []
            for conv_id, audit, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "audit", "role", "text")), strict=True):
                if audit is not None:
                    done += current.inserted() if current else []
                    current = _Replay(conv_id, audit)
                else:
                    done += current.turn(role, text)
            yield _batch(done, _TURNS)
        if current:
            yield _batch(list(current.inserted()), _TURNS)

    none = F.lit(None).cast("string")
    heads = repairs.select(F.col("conv_id").cast("long"), "audit", F.lit(None).cast("long").alias("turn"), none.alias("role"), none.alias("text"))
    turns = _turns(rows).select("conv_id", none.alias("audit"), "turn", "role", "text")
    return (heads.union(turns).repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
            .mapInArrow(replay, _ddl(_TURNS)))


def turn_digests(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and sha256 of the lines ``role:text`` of each conversation in ``turns`` (conv_id, position, role, text)."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, count, digest = None, 0, hashlib.sha256()
        for batch in (part for b in batches for part in slices(b, "text")):
            done = []
            for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if count and conv_id != current:
                    done.append((current, count, digest.hexdigest()))
                    count, digest = 0, hashlib.sha256()
                digest.update(("\n" * (count > 0) + f"{role}:{text}").encode())
                current, count = conv_id, count + 1
            yield _batch(done, _DIGESTS)
        if count:
            yield _batch([(current, count, digest.hexdigest())], _DIGESTS)

    return turns.select("conv_id", "position", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "position").mapInArrow(compute, _ddl(_DIGESTS))
