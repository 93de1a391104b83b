"""Text columns as UTF-8 bytes: bounded chunks of an Arrow column and hashes of any stretch of them.

Python tasks work on the bytes that Arrow hands over, without making a string
per document.  A chunk holds whole texts and about ``CHUNK`` bytes, so what a
task needs beside its Arrow batch does not depend on the batch; one text
that is longer makes a chunk of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 20

#: Any odd number has an inverse modulo 2**64, which lets a hash be moved to position 0.
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


class Chunk(NamedTuple):
    first: int
    """Row of the batch that the chunk starts with."""
    offsets: np.ndarray
    """Start of each text in ``data``, and the end of the last."""
    data: np.ndarray


def chunks(texts: pa.Array, size: int = CHUNK) -> Iterator[Chunk]:
    """The texts of an Arrow column in order, as chunks of about ``size`` bytes; NULL counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if not len(texts):
        return
    _, starts, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(starts, kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Chunk(row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]])
        row = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used alone."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


class Hasher:
    """64-bit hashes of stretches of bytes, each in constant time after one pass over the data.

    ``symbols`` maps each byte to its value; bytes with one value hash alike.
    """

    def __init__(self, fold_case: bool = False):
        symbols = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
        if fold_case:
            symbols[ord("A"):ord("Z") + 1] = symbols[ord("a"):ord("z") + 1]
        self._symbols = symbols
        self._powers = self._inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._powers) <= n:
            n = 1 << n.bit_length()
            for name, factor in (("_powers", _BASE), ("_inverse", pow(_BASE, -1, 1 << 64))):
                steps = np.full(n + 1, factor & _MASK, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def sums(self, data: np.ndarray) -> np.ndarray:
        """Running sums for ``of``."""
        self._grow(len(data))
        out = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._symbols[data] * self._powers[:len(data)], out=out[1:])
        return out

    def of(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash for each stretch from a start to its end."""
        self._grow(len(sums))
        return mixed((sums[ends] - sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))

    def grams(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the ``length`` bytes from every position on."""
        self._grow(len(sums))
        n = max(0, len(sums) - length)
        return mixed((sums[length:] - sums[:n]) * self._inverse[:n])
