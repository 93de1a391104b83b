"""Repair the order of roles in conversations at the least cost.

A conversation should be a system message, if any, followed by pairs of a user and an assistant message.  Rows can be kept, given
another role or deleted, and empty messages can be inserted.  The cheapest repair is a parse by a grammar in Chomsky
normal form whose nonterminals are pairs of places in that order, ``(from, to)``::

    (p, r) -> (p, q) (q, r)        two neighbouring spans
    (p, q) -> one row, edited      its role leads from p to q
    (p, q) -> nothing, inserted    closed under repetition

For each span of rows a cell holds the cheapest cost of each nonterminal, with the edits that give it.  Cells are filled bottom-up:
single rows first, then spans of twice the length, each from two halves.  One split is enough, since a nonterminal says
all that matters about what lies left and right of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltrail.llm.memory import Memory
from calltrail.session import ship_package

#: Places in a conversation, and where the next role leads: at the start, after the system message, after a user, after an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_COMPLETE = (START, ASSISTANT)

#: What an edit costs; a row whose text was cut short costs more unless it is deleted.
KEEP_COST, REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 0, 3, 4, 3, 3
_ROLES = {"u": "user", "a": "assistant"}

Cell = dict[tuple[int, int], tuple[int, str]]

_SPACE, _SENTENCE_ENDS = " \t\n\v\f\r", (".", "!", "?")

#: Conversations of so many rows at most are remembered by their pattern of roles and faults, and so many patterns.
_SHORT, _PATTERNS = 32, 50_000


def _joined(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans.

    Among equal costs the edits that come first in the alphabet win.  Neither of two such edit strings starts with the other, as
    the longer one would have paid for more insertions; so what follows them never changes which comes first.
    """
    out: Cell = {}
    for (start, middle), (cost, edits) in left.items():
        for end in range(4):
            if (middle, end) in right:
                more, later = right[middle, end]
                found = (cost + more, edits + later)
                if (start, end) not in out or found < out[start, end]:
                    out[start, end] = found
    return out


def _inserted() -> Cell:
    """The cell of no rows: messages inserted until nothing gets cheaper."""
    cell: Cell = {(place, place): (0, "") for place in range(4)}
    one = cell | {(place, to): (INSERT_COST, "I") for (place, role), to in _NEXT.items() if role in _ROLES}
    while (more := _joined(cell, one)) != cell:
        cell = more
    return cell


_NOTHING = _inserted()


@lru_cache(None)
def _row(role: str, fault: str) -> Cell:
    """The cell of one row, given the first letter of its role; anything may be inserted before and after it."""
    cell: Cell = {(place, place): (DELETE_COST, "D") for place in range(4)}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for (place, letter), to in _NEXT.items():
            if letter == role:
                cell[place, to] = (KEEP_COST + extra, "K")
            elif letter in _ROLES:
                cell[place, to] = (REROLE_COST + extra, "R")
    return _joined(_joined(_NOTHING, cell), _NOTHING)


def cheapest_repair(rows: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and edits (K, R, D and I in order) for rows given by the first letter of their role and their fault."""
    cells = [_row(*row) for row in rows] or [_NOTHING]
    while len(cells) > 1:
        pairs = [_joined(left, right) for left, right in zip(cells[::2], cells[1::2])]
        cells = pairs + cells[len(pairs) * 2:]
    return min(cells[0][START, place] for place in _COMPLETE if (START, place) in cells[0])


def _repaired(rows: list[tuple[str, str]], edits: str) -> Iterator[dict[str, str]]:
    """The messages that the edits leave of (role, text) rows."""
    made = len(edits) - edits.count("D")
    place, left = made % 2, iter(rows)  # an odd number of messages starts with a system message, which is always kept
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(left)
        if edit != "D":
            yield {"role": role if edit == "K" else ("user", "assistant")[place % 2], "text": text}
            place += 1


class _Repairer:
    """Folds the rows of one conversation after the other."""

    def __init__(self):
        self._known = Memory(cheapest_repair, _PATTERNS)

    def repair(self, turns: list[int | None], rows: list[tuple[str, str]]) -> dict:
        seen: set[tuple[str, str]] = set()
        faults = []
        for role, text in rows:
            words = text.strip(_SPACE)
            faults.append("blank" if not words else "duplicate" if (role, text) in seen else
                          "" if words.endswith(_SENTENCE_ENDS) else "truncated")
            seen.add((role, text))
        pattern = tuple((role[:1], fault) for (role, _), fault in zip(rows, faults))
        cost, edits = self._known[pattern] if len(pattern) <= _SHORT else cheapest_repair(pattern)
        numbers = {turn for turn in turns if turn is not None}
        return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
                "illegal": sum(left[0] + right[0] not in ("su", "ua", "au") for left, right in zip(pattern, pattern[1:])),
                "cost": cost, "audit": edits, "repaired": list(_repaired(rows, edits))}


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_conversations(messages: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation with its faults and its cheapest repair.

    Rows are taken by turn (NULL first), then role and text.  The first fault of a row counts: ``blank`` (only white
    space), ``duplicate`` (an earlier row has its role and text) or ``truncated`` (no sentence end).  The first two must be
    deleted.  ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles may not follow each other.
    ``cost`` and ``audit`` tell the cheapest edits, in order: Keep, Rerole, Delete, Insert, by their initials; of
    equal costs the first in the alphabet.  ``repaired`` holds the messages (``role``, ``text``) that they leave.

    NULL roles and texts count as empty, a NULL key as one conversation.  Other columns are left out.  One task reads a conversation as a
    stream and holds it until its row is written, so a conversation must fit into a row, as its result does.
    """
    ship_package(messages.sparkSession)
    rows = messages.select(F.col(f"`{key}`").alias("__key"), F.col(f"`{turn}`").cast("long").alias("turn"),
                           F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    rows = rows.repartition("__key").sortWithinPartitions("__key", "turn", "role", "text")
    schema = (f"`{key}` {rows.schema['__key'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in _COUNTS)
              + ", audit string, repaired array<struct<role:string,text:string>>")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repairer = _Repairer()
        message = pa.struct([("role", pa.string()), ("text", pa.string())])
        kinds = [*((c, pa.int64()) for c in _COUNTS), ("audit", pa.string()), ("repaired", pa.list_(message))]
        current, turns, held = None, [], []

        def written(done: list[tuple[object, dict]], kind: pa.DataType) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([name for name, _ in done], kind), *(
                pa.array([found[c] for _, found in done], t) for c, t in kinds)], [key, *(c for c, _ in kinds)])

        kind = None
        for batch in batches:
            done, kind = [], batch.schema.field(0).type
            for name, number, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and name != current:
                    done.append((current, repairer.repair(turns, held)))
                    turns, held = [], []
                current = name
                turns.append(number)
                held.append(tuple(row))
            if done:
                yield written(done, kind)
        if held:
            yield written([(current, repairer.repair(turns, held))], kind)

    return rows.mapInArrow(work, schema)
