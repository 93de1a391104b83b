"""Byte-level BPE: texts to token ids and back, for vocabularies given as merge ranks.

A piece of text is encoded by backtracking instead of by merging.  An
Aho-Corasick automaton over the vocabulary (bytes written as Latin-1
characters) lists the tokens that start at each position; the longest is taken
first, and a token may follow another only if merging their bytes gives just
these two tokens.  That test is memoised.  An encoding whose neighbours all pass it is the
one that the merges give.  Each prefix has one encoding, so a position that led
nowhere is never tried again and the work stays linear in the piece.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cached_property, lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from calltrail.llm.memory import REMEMBERED, Memory
from calltrail.session import ship_package

#: The pieces that are encoded separately: contractions, letters, digits, signs, white space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NEVER = 1 << 60

#: Rows that are coded at a time.
_ROWS = 500


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pieces: str = PIECES):
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._tokens = {rank: token for token, rank in self._ranks.items()}
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._lengths = {rank: len(token) for rank, token in self._tokens.items()}
        self._packed = {rank: rank.to_bytes(4, "little") for rank in self._tokens}
        self._pieces = regex.compile(pieces)
        self._space_beside_space = regex.compile(r"\s | \s|^ | $")
        self._adjacent = lru_cache(REMEMBERED)(self._adjacent_uncached)
        self._piece_ids = Memory(self._piece)
        self._after_space = Memory(lambda word: self._ids(" " + word))

    @cached_property
    def _shorter(self) -> dict[int, int]:
        """The longest shorter token that a token starts with, if there is one."""
        starts = {rank: next((self._ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self._ranks), None)
                  for rank, token in self._tokens.items()}
        return {rank: start for rank, start in starts.items() if start is not None}

    @cached_property
    def _found(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            automaton.add_word(token, (len(token), rank))
        automaton.make_automaton()
        return automaton

    def _merged(self, text: str) -> list[str]:
        """The merges themselves, for the few bytes of two tokens."""
        parts, rank_of = list(text), self._ranks.get
        pairs = [rank_of(left + right, _NEVER) for left, right in zip(parts, parts[1:])]
        while pairs and (lowest := min(pairs)) != _NEVER:
            at = pairs.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del pairs[at]
            if at:
                pairs[at - 1] = rank_of(parts[at - 1] + parts[at], _NEVER)
            if at < len(pairs):
                pairs[at] = rank_of(parts[at] + parts[at + 1], _NEVER)
        return parts

    def _adjacent_uncached(self, left: int, right: int) -> bool:
        pair = [self._tokens[left], self._tokens[right]]
        return self._merged(pair[0] + pair[1]) == pair

    def _piece(self, piece: str) -> bytes:
        text = piece.encode("utf-8", "surrogatepass").decode("latin-1")
        if text in self._ranks:
            return self._packed[self._ranks[text]]
        # Matches come in the order of their ends, so the longest from each start stays.
        longest = {end - length: rank for end, (length, rank) in self._found.iter(text)}
        adjacent, length_of, shorter = self._adjacent, self._lengths, self._shorter
        closed: set[int] = set()
        ids: list[int] = []
        at, rank = 0, longest.get(-1)
        while at < len(text):
            if rank is None:  # nothing fits here: step back and shorten the token before
                if not ids:
                    raise ValueError(f"the vocabulary has no tokens for {piece[:40]!r}")
                closed.add(at)
                at -= length_of[ids[-1]]
                rank = shorter.get(ids.pop())
            elif at + length_of[rank] in closed or ids and not adjacent(ids[-1], rank):
                rank = shorter.get(rank)
            else:
                ids.append(rank)
                at += length_of[rank]
                rank = longest.get(at - 1)
        return b"".join(map(self._packed.__getitem__, ids))

    def _ids(self, text: str) -> bytes:
        return b"".join(map(self._piece_ids.__getitem__, self._pieces.findall(text)))

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers.

        A single space between other characters always starts a piece, so the
        words of ordinary text are looked up whole.
        """
        if self._space_beside_space.search(text):
            return self._ids(text)
        first, *others = text.split(" ")
        return self._ids(first) + b"".join(map(self._after_space.__getitem__, others))

    def forget(self) -> None:
        """Free what was remembered about texts."""
        self._piece_ids.clear()
        self._after_space.clear()
        self._adjacent.cache_clear()

    def decode(self, ids: bytes) -> bytes:
        """The bytes that encoded ids stand for."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_CODERS: dict[int, ByteBpe] = {}


def _per_worker(shared, pieces: str) -> ByteBpe:
    """One encoder for each Python worker, kept between its tasks."""
    key = hash((id(shared.value), pieces))
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = ByteBpe(shared.value, pieces)
    return _CODERS[key]


def encode_texts(texts: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids",
                 pieces: str = PIECES, decoded: str | None = None) -> DataFrame:
    """Add a binary column with the token ids of each text, as little-endian unsigned 32-bit integers.

    NULL and empty texts have no ids (an empty value).  With ``decoded``, a column of that name holds the bytes
    that the ids decode to, made in the same pass.  Existing columns
    named like the new ones are replaced.  The vocabulary is broadcast; its size is fixed.
    """
    return _mapped(texts, ranks, pieces, [(text, ids, "encode"), *([(ids, decoded, "decode")] if decoded else [])])


def decode_ids(tokens: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", decoded: str = "decoded",
               pieces: str = PIECES) -> DataFrame:
    """Add a binary column with the bytes that the ids of ``encode_texts`` stand for; NULL ids give no bytes."""
    return _mapped(tokens, ranks, pieces, [(ids, decoded, "decode")])


def _mapped(rows: DataFrame, ranks: dict[bytes, int], pieces: str, steps: list[tuple[str, str, str]]) -> DataFrame:
    """Add a column for each step (source, target, what to do), in order."""
    spark = rows.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(ranks)
    targets = {target for _, target, _ in steps}
    rows = rows.select(*(c for c in rows.columns if c not in targets or c == steps[0][0]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _per_worker(shared, pieces)
        for batch in batches:
            for start in range(0, len(batch), _ROWS):  # few texts and their ids are held at a time
                part = batch.slice(start, _ROWS)
                for source, target, way in steps:
                    act, empty = getattr(coder, way), "" if way == "encode" else b""
                    part = part.append_column(target, pa.array((act(value.as_py() or empty) for value in part.column(source)), pa.binary()))
                yield part
        coder.forget()  # the worker may idle beside tasks that need the memory

    schema = T.StructType([*rows.schema.fields, *(T.StructField(target, T.BinaryType()) for _, target, _ in steps)])
    return rows.mapInArrow(work, schema)
