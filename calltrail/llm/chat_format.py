"""Chat logs to training texts: fold events into final messages, render them, and read them back.

A chat is stored as events: messages open, their text streams in piece by piece, is edited, or is generated again, which also
takes back what was said after it.  The events of a conversation are sorted by their sequence number and folded into the
messages that stand at the end.  A template then marks each turn with control strings.  Where a text holds such a string
itself, it is escaped, so every rendered conversation can be read back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltrail.session import ship_package

#: What an event does: open a message with a role and a text, add to its text, replace its text, or open it anew and drop all later ones.
OPEN, DELTA, EDIT, REGENERATE = "open", "delta", "edit", "regenerate"

EVENT_COLUMNS = ("seq", "kind", "message", "role", "text")

_MESSAGE = pa.struct([("role", pa.string()), ("text", pa.string())])
_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])


class Template(NamedTuple):
    """Control strings around the role and the text of each turn; each must start with a character that none holds later on."""
    before_role: str = "[INST]"
    before_text: str = "[/INST]"
    after_text: str = "</s>"
    learned: tuple[str, ...] = ("assistant",)
    """Roles whose texts a model learns."""

    @property
    def _controls(self) -> str:
        strings = (self.before_role, self.before_text, self.after_text)
        return "|".join(rf"{regex.escape(s[0])}\\*{regex.escape(s[1:])}" for s in strings)

    def escape(self, text: str) -> str:
        """Put a backslash behind the first character of each control string, also of those that have some already."""
        return regex.sub(self._controls, lambda found: found[0][0] + "\\" + found[0][1:], text)

    def unescape(self, text: str) -> str:
        return regex.sub(self._controls, lambda found: found[0][0] + found[0][2:], text)

    def render(self, messages: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        """The text of a conversation, and where the texts to learn lie in it."""
        parts, spans, at = [], [], 0
        for role, text in messages:
            head, body = self.before_role + self.escape(role) + self.before_text, self.escape(text)
            at += len(head)
            if role in self.learned:
                spans.append((at, at + len(body)))
            at += len(body) + len(self.after_text)
            parts += [head, body, self.after_text]
        return "".join(parts), spans

    def read(self, text: str) -> list[tuple[str, str]]:
        """The messages of a rendered conversation."""
        turns = text.split(self.after_text)
        if turns.pop():
            raise ValueError("a rendered conversation ends with a turn's end")
        heads = (turn.removeprefix(self.before_role).partition(self.before_text) for turn in turns)
        return [(self.unescape(role), self.unescape(body)) for role, _, body in heads]


def fold_events(events: Iterator[tuple[int | None, str | None, int | None, str | None, str | None]]) -> list[tuple[str, str]]:
    """The final messages (role, text) of one conversation, given its events by sequence number."""
    messages: dict[int | None, tuple[str, list[str]]] = {}
    last: object = object()
    for seq, kind, message, role, text in events:
        if seq is not None and seq == last:  # delivered again
            continue
        last = seq
        if kind == REGENERATE:
            role = role if role is not None or message not in messages else messages[message][0]
            messages = {number: held for number, held in messages.items() if _order(number) < _order(message)}
        if kind in (OPEN, REGENERATE):
            messages[message] = (role or "", [text or ""])
        elif message in messages and kind == DELTA:
            messages[message][1].append(text or "")
        elif message in messages and kind == EDIT:
            messages[message][1][:] = [text or ""]
    return [(role, "".join(parts)) for _, (role, parts) in sorted(messages.items(), key=lambda item: _order(item[0]))]


def _order(message: int | None) -> tuple[bool, int]:
    return message is not None, message or 0


def format_chats(events: DataFrame, key: str = "conv_id", template: Template = Template()) -> DataFrame:
    """One row per conversation that has messages: ``formatted`` and ``loss_spans``.

    ``events`` has the key and the columns ``seq``, ``kind``, ``message`` (its number in the conversation), ``role`` and ``text``; others are left out.
    Events may come in any order, and more than once: of those with one sequence number only the first counts (by message, kind
    and text, if they differ); those without one come first and all count.  ``open`` starts a message, ``delta`` adds to it, ``edit``
    replaces its text, ``regenerate`` starts it again (with its old role if none is given) and removes all later
    messages.  Other kinds, and changes to messages that aren't open, do nothing.  NULL roles and texts are empty.

    ``loss_spans`` (array of ``start``, ``end``, in code points of ``formatted``) holds the texts of the template's learned roles.  A
    conversation is folded by one task, which holds its final messages only, not its events.
    """
    ship_package(events.sparkSession)
    logs = events.select(F.col(f"`{key}`").alias("__key"), F.col("seq").cast("long"), "kind", F.col("message").cast("long"), "role", "text")
    logs = logs.repartition("__key").sortWithinPartitions("__key", "seq", "message", "kind", "text")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from itertools import groupby

        kind = None

        def rows():
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field(0).type
                yield from zip(*(column.to_pylist() for column in batch.columns))

        names, texts, spans, size = [], [], [], 0

        def written() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(names, kind), pa.array(texts, pa.string()), pa.array(
                [[{"start": start, "end": end} for start, end in found] for found in spans], pa.list_(_SPAN))], [key, "formatted", "loss_spans"])

        for name, log in groupby(rows(), lambda row: row[0]):
            messages = fold_events(row[1:] for row in log)
            if not messages:
                continue
            text, found = template.render(messages)
            names.append(name)
            texts.append(text)
            spans.append(found)
            size += len(text)
            if size > 4_000_000:
                yield written()
                names, texts, spans, size = [], [], [], 0
        if names:
            yield written()

    schema = f"`{key}` {logs.schema['__key'].dataType.simpleString()}, formatted string, loss_spans array<struct<start:bigint,end:bigint>>"
    return logs.mapInArrow(work, schema)


def read_chats(formatted: DataFrame, template: Template = Template()) -> DataFrame:
    """Read ``formatted`` texts back: adds ``messages`` (array of ``role``, ``text``) and ``learned``, the text under ``loss_spans``.

    NULL texts have no messages.  Columns with the new names, in any case, are replaced.
    """
    ship_package(formatted.sparkSession)
    kept = formatted.select(*(F.col(f"`{c}`") for c in formatted.columns if c.lower() not in ("messages", "learned")))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            messages, learned = [], []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()):
                messages.append([{"role": role, "text": body} for role, body in template.read(text or "")])
                learned.append("".join(template.unescape(text[span["start"]:span["end"]]) for span in spans or []))
            yield batch.append_column("messages", pa.array(messages, pa.list_(_MESSAGE))).append_column("learned", pa.array(learned, pa.string()))

    schema = kept.withColumn("messages", F.lit(None).cast("array<struct<role:string,text:string>>")).withColumn(
        "learned", F.lit(None).cast("string")).schema
    return kept.mapInArrow(work, schema)
