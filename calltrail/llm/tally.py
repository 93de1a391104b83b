"""Which hashes of a corpus occur once, in a table of fixed size.

Joins on word runs or byte strings are mostly about things that occur once and
can match nothing.  The tally tells many of them apart before anything is
shuffled.  It never calls a repeated hash single; a hash that shares its place
with another one just stays in.  Its size is a parameter, not a matter of the data: a
fuller table only lets more rows through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from calltrail.llm.textbytes import Chunk, chunks

#: Places of the tally as a power of two: 2**27 places are 16 MB once summed up.
PLACES = 27

#: Places of the rough counts, 4 bytes each.
COUNTS = 20

_PART = 1 << 17


class Tally(NamedTuple):
    single: np.ndarray
    """A bit for each place that exactly one hash came to, once."""
    counts: np.ndarray
    """How many hashes came to each of fewer places: an upper bound of how often each occurs."""

    def is_single(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - PLACES)
        return (self.single[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0

    def count(self, hashes: np.ndarray) -> np.ndarray:
        return self.counts[hashes & np.uint64((1 << COUNTS) - 1)]


def tally_hashes(texts: DataFrame, hashes: Callable[[Chunk], np.ndarray]) -> Tally:
    """Tally what ``hashes`` gives for each chunk of the only column of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A bit for each place that a hash came to, and one for each that several came to.
        once, again = np.zeros((1 << PLACES) // 8, np.uint8), np.zeros((1 << PLACES) // 8, np.uint8)
        counts = np.zeros(1 << COUNTS, np.uint32)
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                found = hashes(chunk)
                np.add.at(counts, found & np.uint64((1 << COUNTS) - 1), 1)
                places = np.sort(found >> np.uint64(64 - PLACES))
                new = np.ones(len(places), bool)
                new[1:] = places[1:] != places[:-1]
                parts, bits = places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8)
                known = ~new | (once[parts] & bits > 0)
                np.bitwise_or.at(again, parts[known], bits[known])
                np.bitwise_or.at(once, parts[new], bits[new])
        for start in range(0, len(once), _PART):
            if once[start:start + _PART].any():
                yield _row(start // _PART, once[start:start + _PART].tobytes() + again[start:start + _PART].tobytes())
        for start in range(0, len(counts), _PART // 4):
            yield _row(-1 - start * 4 // _PART, counts[start:start + _PART // 4].tobytes())

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                new = np.frombuffer(_unpacked(data.as_py(), _PART if part < 0 else 2 * _PART), np.uint32 if part < 0 else np.uint8)
                if part not in sums:
                    sums[part] = new.copy()
                elif part < 0:
                    sums[part] += new
                else:
                    old = sums[part]
                    old[_PART:] |= new[_PART:] | (old[:_PART] & new[:_PART])
                    old[:_PART] |= new[:_PART]
        for part, data in sums.items():
            yield _row(part, (data if part < 0 else data[:_PART] & ~data[_PART:]).tobytes())

    schema = "part int, data binary"
    single, counts = np.zeros((1 << PLACES) // 8, np.uint8), np.zeros(1 << COUNTS, np.uint32)
    # The summed table has a fixed size of 20 MB at most, so it comes in one job instead of one for each partition.
    for part, data in texts.mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        if part < 0:
            counts[(-1 - part) * _PART // 4:][:_PART // 4] = np.frombuffer(_unpacked(data, _PART), np.uint32)
        else:
            single[part * _PART:(part + 1) * _PART] = np.frombuffer(_unpacked(data, _PART), np.uint8)
    return Tally(single, counts)


def _row(part: int, data: bytes) -> pa.RecordBatch:
    """A part of the table, packed: each task fills few of its places, and the parts of all tasks meet in few Arrow batches."""
    return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([pa.compress(data, "lz4_raw", asbytes=True)], pa.binary())], ["part", "data"])


def _unpacked(data: bytes, size: int) -> pa.Buffer:
    return pa.decompress(data, size, "lz4_raw")
