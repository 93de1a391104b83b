"""Find stretches in which a text keeps repeating a sequence of words.

A run of period ``q`` has a smallest period ``q`` and at least four rounds of it, so it holds a
whole block of ``L`` words, with ``L`` a power of two near ``3 q / 2``, and the same block ``q`` words on.  For each ``L``
the text is cut into such blocks, and each block is laid over the words that follow it at every
distance at once: the sum of squared differences of word numbers is a convolution, computed by a number-theoretic
transform, and is zero where all words agree.  These distances are seeds, which are extended to both sides.

Many texts are searched together, with a word of its own after each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltrail.llm.textbytes import chunks
from calltrail.session import ship_package

#: A run has at least so many words, and at least so many rounds of its period.
LEAST_WORDS, LEAST_ROUNDS = 6, 4

#: A prime below 2**31 whose predecessor is a multiple of 2**27, and a generator of its residues.
_PRIME, _GENERATOR = 15 * 2**27 + 1, 31

#: Numbers that are transformed at a time.
_SLAB = 1 << 19


@lru_cache(None)
def _powers(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    root = pow(_GENERATOR, (_PRIME - 1) // (2 * half), _PRIME)
    out, step = np.ones(1, np.int64), pow(root, -1, _PRIME) if inverse else root
    while len(out) < half:
        out = np.concatenate([out, out * pow(step, len(out), _PRIME) % _PRIME])
    return out


def _transformed(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(left + right) % _PRIME, (left - right) * _powers(half, False) % _PRIME], axis=2).reshape(len(rows), -1)
        half //= 2
    return rows


def _restored(rows: np.ndarray) -> np.ndarray:
    """What ``_transformed`` was given."""
    width, half = rows.shape[1], 1
    while half < width:
        pairs = rows.reshape(len(rows), -1, 2, half)
        left, right = pairs[:, :, 0], pairs[:, :, 1] * _powers(half, True) % _PRIME
        rows = np.stack([(left + right) % _PRIME, (left - right) % _PRIME], axis=2).reshape(len(rows), -1)
        half *= 2
    return rows * pow(width, -1, _PRIME) % _PRIME


def _periods(block: int) -> tuple[int, int]:
    """The smallest and greatest period that blocks of this length look for."""
    return -(-(2 * block - 1) // 3), -(-(4 * block - 1) // 3) - 1


def _occurrences(words: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the blocks occur again: pairs of a block's start and a distance in ``_periods(block)``.

    Sums are taken modulo a prime, so none is missed; one in two billion others may come along, and extends to nothing.
    """
    low, high = _periods(block)
    distances, width = high - low + 1, 2 * block
    found = []
    for first in range(0, len(starts), max(1, _SLAB // width)):
        some = starts[first:first + max(1, _SLAB // width)]
        after = np.zeros((len(some), width), np.int64)
        after[:, :distances + block - 1] = words[some[:, None] + np.arange(low, high + block)]
        flipped = np.zeros_like(after)
        flipped[:, -np.arange(block)] = words[some[:, None] + np.arange(block)]
        products = _restored(_transformed(after) * _transformed(flipped) % _PRIME)[:, :distances]
        squares = np.concatenate([np.zeros((len(some), 1), np.int64), np.cumsum(after * after % _PRIME, axis=1)], axis=1)
        own = (flipped * flipped % _PRIME).sum(axis=1, keepdims=True)
        differences = (squares[:, block:block + distances] - squares[:, :distances] + own - 2 * products) % _PRIME
        row, distance = np.nonzero(differences == 0)
        found.append((some[row], distance + low))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (starts[:0], starts[:0])


def _equal_ahead(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two sequences have in common at their start."""
    size, most, done = 64, min(len(left), len(right)), 0
    while done < most:
        differs = left[done:done + size][:most - done] != right[done:done + size][:most - done]
        if differs.any():
            return done + int(differs.argmax())
        done, size = done + size, 2 * size
    return most


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence of small integers, by start, then period: start, length, period."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = words[order[1:]] == words[order[:-1]]
    # Distance from each word to its next occurrence.  A block can only recur within reach if all its words do.
    gaps = np.full(n, n, np.int64)
    gaps[order[:-1][again]] = np.diff(order)[again]
    runs: dict[tuple[int, int], int] = {}
    inside, until = np.zeros(n, np.int64), np.zeros(n, np.int64)  # period and end of a known run around each word
    block, widest = 1, gaps
    while LEAST_ROUNDS * _periods(2 * block)[0] <= n:
        block *= 2
        widest = widest[:len(widest) // 2 * 2].reshape(-1, 2).max(axis=1)
        low, high = _periods(block)
        starts = np.flatnonzero(widest <= high) * block
        # A block deep inside a known run recurs at multiples of its period only.
        starts = starts[until[starts] < starts + block + high]
        if not len(starts):
            continue
        padded = np.concatenate([words, np.full(high + block, -1)])
        places, distances = _occurrences(padded, starts, block)
        for period in np.unique(distances).tolist():
            seeds = places[distances == period]
            known = (until[seeds] >= seeds + block + period) & (period % np.maximum(inside[seeds], 1) == 0)
            seeds = seeds[~known]
            while len(seeds):
                seed = int(seeds[0])
                start = seed - _equal_ahead(words[:seed][::-1], words[:seed + period][::-1])
                end = seed + _equal_ahead(words[seed:], words[seed + period:]) + period
                # A stretch that was found with a smaller period keeps it.
                if end - start >= max(LEAST_WORDS, LEAST_ROUNDS * period) and (start, end) not in runs:
                    runs[start, end] = period
                    inside[start:end], until[start:end] = period, end
                seeds = seeds[1:]
                seeds = seeds[seeds + block + period > end]
    return sorted((start, end - start, period) for (start, end), period in runs.items())


def find_periodic_runs(texts: DataFrame, text: str = "text") -> DataFrame:
    """Add the runs of each text and what is left when they are cut to one round.

    Words are what lies between ASCII white space.  ``runs`` (array of ``start``, ``length``, ``period``, by start, then
    period) holds every stretch of at least six words and four rounds that cannot be extended; ``start`` counts
    words from 0.  ``collapsed`` holds the words, joined by one space, but for those that some run repeats after its first round.
    NULL and empty texts have no runs and an empty ``collapsed``.  Columns with the new names, in any case, are replaced.
    """
    ship_package(texts.sparkSession)
    texts = texts.select(F.col(f"`{text}`").alias("__text"), *(F.col(f"`{c}`") for c in texts.columns if c.lower() not in ("runs", "collapsed")))
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for chunk in chunks(batch.column("__text")):
                data, offsets = chunk.data.tobytes(), chunk.offsets.tolist()
                texts_words = [data[start:end].split() for start, end in zip(offsets, offsets[1:])]
                numbers = defaultdict(count().__next__)
                ends = np.cumsum([len(words) + 1 for words in texts_words])
                stream = np.zeros(int(ends[-1]), np.int64)
                for end, words in zip(ends.tolist(), texts_words):
                    stream[end - 1 - len(words):end - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
                stream[ends - 1] = len(numbers) + np.arange(len(ends))
                of_text = defaultdict(list)
                for start, length, period in find_runs(stream):
                    row = int(np.searchsorted(ends, start, "right"))
                    of_text[row].append((start - (int(ends[row - 1]) if row else 0), length, period))
                for row, words in enumerate(texts_words):
                    found = of_text.get(row, [])
                    runs.append([{"start": start, "length": length, "period": period} for start, length, period in found])
                    if found:
                        repeated = np.zeros(len(words) + 1, np.int64)
                        for start, length, period in found:
                            repeated[start + period] += 1
                            repeated[start + length] -= 1
                        words = [words[i] for i in np.flatnonzero(np.cumsum(repeated)[:-1] == 0).tolist()]
                    collapsed.append(b" ".join(words))
            out = batch.drop_columns(["__text"])
            out = out.append_column("runs", pa.array(runs, pa.list_(run)))
            yield out.append_column("collapsed", pa.array(collapsed, pa.binary()).cast(pa.string()))

    schema = texts.drop("__text").withColumn("runs", F.lit(None).cast("array<struct<start:bigint,length:bigint,period:bigint>>")).withColumn(
        "collapsed", F.lit(None).cast("string")).schema
    return texts.mapInArrow(work, schema)
