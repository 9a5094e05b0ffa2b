"""Repair the structure of conversations: empty, repeated and cut-off turns, and roles out of turn.

A sound conversation has an optional system turn and then user and assistant
turns in alternation, ending with the assistant; it may also be empty. The
cheapest edits that lead there are the shortest path through a graph with a node
for each turn and role reached. A path's weight is one big integer: its high
digits hold the cost, and below them each turn has a place of fixed width for
the letters of its edits, filled up with zeros. The smaller of two numbers so
belongs to the cheaper path or, among equally cheap ones, to the first in the
alphabet, and taking minima of integers settles everything.

Long conversations are worked off in blocks of turns, so that the numbers stay
short: before each further block, the letters behind it shrink to their rank.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, partial
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from pixledger.llm.rows import ROWS_AT_ONCE, map_batches

REROLE_COST = INSERT_COST = TRUNCATED_COST = 3
DELETE_COST = 4
#: Delete, insert, keep and rerole, in the order of the alphabet; 0 stands for no edit.
LETTERS = "\0DIKR"
_BLOCK_TURNS = 64
_LETTER_BITS = 3
_TURN_BITS = 2 * _LETTER_BITS
#: The lowest digits name the rank of what follows a block and the state it starts in.
_TAIL_BITS = 4
_COST_AT = _TAIL_BITS + _BLOCK_TURNS * _TURN_BITS
_NEVER = 1 << _COST_AT + 64

#: What a conversation has said so far, by its last role: nothing, system, user, assistant.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {(_NOTHING, "s"): _SYSTEM, (_NOTHING, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT, (_ASSISTANT, "u"): _USER}
#: Turns to insert at the end so that the assistant has the last word.
_MISSING = {_NOTHING: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}

_BLANK, _DUPLICATE, _TRUNCATED = "blank", "duplicate", "truncated"


@cache
def _edits(initial: str, fault: str | None) -> list[tuple[int, int, int, int]]:
    """State before and after, cost and letters of everything that can be done at a turn, with an insertion before it or none."""
    made = []
    for start in range(4):
        before = [(start, 0, "")] + [(_NEXT[start, r], INSERT_COST, "I") for r in "ua" if (start, r) in _NEXT]
        for state, cost, letters in before:
            steps = [(state, DELETE_COST, "D")]
            if fault not in (_BLANK, _DUPLICATE):
                extra = TRUNCATED_COST if fault == _TRUNCATED else 0
                steps += [(_NEXT[state, r], extra + own, letter) for r, own, letter in
                          ((initial, 0, "K"), ("u", REROLE_COST, "R"), ("a", REROLE_COST, "R")) if (state, r) in _NEXT]
            for end, own, letter in steps:
                first, second = (letters + letter).ljust(2, "\0")
                made.append((start, end, cost + own, LETTERS.index(first) << _LETTER_BITS | LETTERS.index(second)))
    return made


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation sound, the first in the alphabet of equally cheap ones.

    ``turns`` has the first letter of each turn's role and its fault. Blank and
    duplicate turns must be deleted; one with another role can't be kept.
    """
    value = [_MISSING[s] * INSERT_COST << _COST_AT | _MISSING[s] << 2 | s for s in range(4)]
    blocks = []
    for at in reversed(range(0, len(turns), _BLOCK_TURNS)):
        for k, turn in enumerate(reversed(turns[at:at + _BLOCK_TURNS])):
            best = [_NEVER] * 4
            for start, end, cost, letters in _edits(*turn):
                best[start] = min(best[start], value[end] + (cost << _COST_AT) + (letters << _TAIL_BITS + k * _TURN_BITS))
            value = best
        blocks.append(value)
        low = [v & (1 << _COST_AT) - 1 for v in value]
        rank = {v: k for k, v in enumerate(sorted({v for v, whole in zip(low, value) if whole < _NEVER}))}
        value = [v if v >= _NEVER else v - v % (1 << _COST_AT) + (rank[w] << 2 | s) for s, (v, w) in enumerate(zip(value, low))]
    cost, state, letters = value[_NOTHING] >> _COST_AT, _NOTHING, []
    for block in reversed(blocks):
        digits = block[state] % (1 << _COST_AT)
        letters += [LETTERS[digits >> bit & 7] for bit in range(_COST_AT - _LETTER_BITS, _TAIL_BITS - 1, -_LETTER_BITS)]
        state = digits & 3
    return cost, "".join(letters).replace("\0", "") + "I" * _MISSING[state]


class Conversation:
    """One conversation: first its turns are noted, without texts, then the texts pass by and come out repaired."""

    def __init__(self, name: Any):
        self.name, self.turns, self.seen = name, [], set()
        self.counts = dict.fromkeys((_BLANK, _DUPLICATE, _TRUNCATED, "illegal"), 0)
        self.first = self.last = None
        self.numbers = 0
        self.letters: str | None = None
        self.at = self.said = 0

    def note(self, turn: int | None, initial: str, blank: bool, closed: bool, digest: str) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.numbers = turn if self.first is None else self.first, turn, self.numbers + 1
        fault = _BLANK if blank else _DUPLICATE if digest in self.seen else None if closed else _TRUNCATED
        self.seen.add(digest)
        if fault:
            self.counts[fault] += 1
        if self.turns and self.turns[-1][0] + initial not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.turns.append((initial, fault))

    def plan(self) -> None:
        self.cost, self.letters = cheapest_edits(self.turns)
        self.kept = len(self.letters) - self.letters.count("D")
        self.turns, self.seen = [], set()

    def _role(self) -> str:
        """The role whose turn it is; an odd number of turns has a system turn before the pairs."""
        self.said += 1
        return "user" if (self.said - self.kept) % 2 else "assistant"

    def pass_by(self, role: str | None = None, text: str | None = None) -> Iterator[tuple[str, str]]:
        """Repaired turns up to the given one or, without any, to the end."""
        while self.at < len(self.letters):
            letter = self.letters[self.at]
            self.at += 1
            if letter == "I":
                yield self._role(), ""
                continue
            if letter != "D":
                due = self._role()
                yield role if letter == "K" else due, text
            return

    def faults(self) -> tuple:
        """Missing turn numbers, and the turns of each fault and pairs of roles out of turn."""
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return gaps, *self.counts.values()


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Conversation, tuple[str, str] | None]]:
    """Every repaired turn with its conversation, and None after the last one."""
    now = None
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            for name, step, turn, role, blank, closed, digest, text in zip(*(c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns)):
                if now is None or name != now.name:
                    if now:
                        yield from _end(now)
                    now = Conversation(name)
                if step == 1:
                    now.note(turn, role[:1], blank, closed, digest)
                elif step == 2:
                    if now.letters is None:
                        now.plan()
                    yield from ((now, said) for said in now.pass_by(role, text))
    if now:
        yield from _end(now)


def _end(done: Conversation) -> Iterator[tuple[Conversation, tuple[str, str] | None]]:
    if done.letters is None:
        done.plan()
    yield from ((done, said) for said in done.pass_by())
    yield done, None


def _report_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    digest, joint = hashlib.sha256(), ""
    for conversation, said in _repaired(batches):
        if said:
            digest.update(f"{joint}{said[0]}:{said[1]}".encode())
            joint = "\n"
        else:
            yield conversation.name, *conversation.faults(), conversation.cost, conversation.letters, digest.hexdigest()
            digest, joint = hashlib.sha256(), ""


def _turn_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conversation, said in _repaired(batches):
        if said:
            yield conversation.name, conversation.said - 1, *said


def _in_order(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns twice in order, first without their texts, then with them.

    Turns of one number are ordered by role and text (its first 100 characters, then a digest).
    """
    name, turn, role, text = turns.columns[:4]
    said = F.coalesce(text, F.lit(" "))
    last = F.right(F.rtrim(said, F.lit(" \t\n\x0b\f\r")), F.lit(1))
    named = turns.select(F.col(name).alias("name"), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"), said.alias("text"), last.alias("last"))
    judged = named.select("name", "turn", "role", (F.col("last") == "").alias("blank"), F.col("last").isin(*".!?").alias("closed"),
                          F.md5(F.concat_ws(":", F.length("role"), "role", "text")).alias("digest"), F.left("text", F.lit(100)).alias("start"), "text")
    rows = judged.withColumn("step", F.explode(F.array(F.lit(1), F.lit(2)))).withColumn("text", F.when(F.col("step") == 2, F.col("text")))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(conversations.columns[0]).alias("name")).distinct().withColumn("step", F.lit(0)), allowMissingColumns=True)
    order = [F.col(c).asc_nulls_first() for c in ("name", "step", "turn", "role", "start", "digest")]
    return rows.repartition("name").sortWithinPartitions(*order).select("name", "step", "turn", "role", "blank", "closed", "digest", "text")


def _map_turns(turns: DataFrame, conversations: DataFrame | None, work, fields: str) -> DataFrame:
    schema = T.StructType([turns.schema[0], *T.StructType.fromDDL(fields)])
    return map_batches(_in_order(turns, conversations), partial(_run, work=work, schema=to_arrow_schema(schema)), schema)


def _run(batches: Iterator[pa.RecordBatch], work, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for rows in batched(work(batches), ROWS_AT_ONCE):
        yield pa.RecordBatch.from_arrays([pa.array(c, field.type) for c, field in zip(zip(*rows), schema)], schema=schema)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation and the cheapest way to put it right.

    ``turns`` has a conversation key, the turn's number, its role and its text,
    in this order; further columns are ignored. Returns the key and
    ``gaps`` (turn numbers missing between the first and the last), ``blank``,
    ``duplicate`` (role and text as in an earlier turn) and ``truncated`` (no
    final ``.``, ``!`` or ``?``) turns, each turn counted under the first that
    applies, ``illegal`` (neighbouring turns whose roles can't follow one
    another), the ``cost`` of the repair, its edits' initials in order
    (``audit``: Delete, Insert, Keep, Rerole) and the SHA-256 of the repaired
    ``role:text`` lines.

    Missing roles and texts count as one space, turns without a number come
    first, and turns without a key make one conversation. ``conversations``
    may name further keys, which are reported even if they have no turn.

    The texts of a conversation, however long, pass through its task one after
    the other; what stays in memory are a few bytes for each of its turns.
    """
    return _map_turns(turns, conversations, _report_rows, "gaps long, blank long, duplicate long, truncated long, illegal long, "
                      "cost long, audit string, repaired_sha256 string")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns after the cheapest repair: key, ``turn`` from 0, ``role`` and ``text``, empty for inserted turns."""
    return _map_turns(turns, None, _turn_rows, "turn long, role string, text string")

