"""Remove passages that occur earlier in the corpus, byte for byte.

A byte goes if some string of ``LENGTH`` bytes around it starts earlier too.
Equal strings hold the same smallest 32-byte gram, their anchor, so only strings with
one anchor need comparing; those around an anchor that occurs once are dropped at the start.
The strings of neighbouring positions with one anchor form a stretch.  Equal
stretches are merged, and the different stretches of an anchor meet in one task,
unless they are many: the strings of a crowded anchor are dealt out one by one, and
Spark finds the first place of each.

In a task, a family of suffix arrays grows like a binary counter.  The stretches come in document
order, in batches; each batch gets a suffix array, is scanned against the
arrays of the earlier batches for strings they hold, and joins them; arrays of
equal size are merged, so there are never more than the logarithm of their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltrail.llm.tally import Tally, tally_hashes
from calltrail.llm.textbytes import Chunk, Hasher, chunks, mixed
from calltrail.session import run_dir, ship_package

#: Bytes of a repeated string, and of the gram that anchors it.
LENGTH, _GRAM = 100, 32
_REACH = LENGTH - _GRAM + 1

#: Positions of one stretch at most, and of one batch of a task.
_STRETCH, _BATCH = 128, 20_000

#: Positions whose strings meet in one task, on average.
_TASK = 400_000

#: Strings of one anchor that a task takes at most: as many as it has on average. More are dealt out by the whole string.
_CROWD = _TASK

_HASHER = Hasher()


def _slid(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[:len(values) - (width - size)], values[width - size:]) if size < width else values


class _Anchored:
    """Anchors of all strings of a chunk."""

    def __init__(self, chunk: Chunk):
        self.sums = _HASHER.sums(chunk.data)
        self.grams = _HASHER.grams(self.sums, _GRAM)
        #: For each position a string starts at, the hash of its anchor.
        self.smallest = _slid(self.grams, _REACH, np.minimum) if len(self.grams) >= _REACH else self.grams[:0]
        self.valid = np.zeros(len(self.smallest), bool)
        for start, end in zip(chunk.offsets.tolist(), chunk.offsets[1:].tolist()):
            self.valid[start:max(start, end - LENGTH + 1)] = True

    def anchors(self) -> np.ndarray:
        """The places of all anchors: a gram is one if it is the smallest of some string around it."""
        if not len(self.smallest):
            return np.zeros(0, np.int64)
        padded = np.zeros(len(self.smallest) + 2 * (_REACH - 1), np.uint64)
        padded[_REACH - 1:len(padded) - _REACH + 1] = np.where(self.valid, self.smallest, 0)
        return np.flatnonzero(_slid(padded, _REACH, np.maximum) == self.grams)

    def periodic(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Which stretches may hold a string twice: their anchor comes twice in a row."""
        places = self.anchors()
        again = places[1:][self.grams[places[1:]] == self.grams[places[:-1]]]
        return np.searchsorted(again, ends + _REACH - 1) > np.searchsorted(again, starts, "right")

    def stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """Where neighbouring strings with one anchor begin and end."""
        if not self.valid.any():
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        new = self.valid.copy()
        new[1:] &= ~self.valid[:-1] | (self.smallest[1:] != self.smallest[:-1])
        last = self.valid.copy()
        last[:-1] &= ~self.valid[1:] | (self.smallest[1:] != self.smallest[:-1])
        starts, ends = np.flatnonzero(new), np.flatnonzero(last) + 1
        pieces = -(-(ends - starts) // _STRETCH)
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + piece * _STRETCH
        return starts, np.minimum(starts + _STRETCH, np.repeat(ends, pieces))


def _anchor_hashes(chunk: Chunk) -> np.ndarray:
    found = _Anchored(chunk)
    return mixed(found.grams[found.anchors()])  # anchors are small hashes; mixed again, they use all of the tally


def _stretches(texts: DataFrame, tally: Tally) -> DataFrame:
    """The stretches whose anchor may occur again: ``anchor``, ``content`` (a hash), ``key``, ``at``, ``n`` strings, ``periodic``."""
    shared = texts.sparkSession.sparkContext.broadcast(tally)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(1)):
                found = _Anchored(chunk)
                starts, ends = found.stretches()
                anchors = found.smallest[starts]
                again = ~shared.value.is_single(mixed(anchors))
                starts, ends, anchors = starts[again], ends[again], anchors[again]
                text = np.searchsorted(chunk.offsets, starts, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchors.view(np.int64)), pa.array(_HASHER.of(found.sums, starts, ends + LENGTH - 1).view(np.int64)),
                    batch.column(0).take(pa.array(chunk.first + text)), pa.array(starts - chunk.offsets[text]),
                    pa.array((ends - starts).astype(np.int32)), pa.array(found.periodic(starts, ends))],
                    ["anchor", "content", "key", "at", "n", "periodic"])

    return texts.mapInArrow(work, f"anchor long, content long, key {texts.schema['key'].dataType.simpleString()}, at long, n int, periodic boolean")


class SuffixArrays:
    """Strings seen so far, as sorted arrays of which no two have about the same size."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, strings: np.ndarray) -> np.ndarray:
        """Add a batch in document order; tells which of its strings came before, in it or in an earlier batch."""
        order = np.argsort(strings, kind="stable")
        ordered = strings[order]
        known = np.zeros(len(strings), bool)
        known[1:] = ordered[1:] == ordered[:-1]
        first = ~known
        for level in self.levels:
            place = np.minimum(np.searchsorted(level, ordered), len(level) - 1)
            known |= level[place] == ordered
        fresh = ordered[first & ~known]
        if len(fresh):
            self.levels.append(fresh)
        while len(self.levels) > 1 and len(self.levels[-2]) < 2 * len(self.levels[-1]):
            merged = np.concatenate([self.levels.pop(), self.levels.pop()])
            merged.sort(kind="stable")
            self.levels.append(merged)
        seen = np.zeros(len(strings), bool)
        seen[order] = known
        return seen


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _scanned(stretches: DataFrame) -> DataFrame:
    """For the stretches of each partition, in order: which of their strings came before, as ranges from ``low`` to ``high``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_before = SuffixArrays()
        for batch in batches:
            sizes = np.cumsum(batch.column("n").to_numpy())
            start = 0
            while start < len(batch):
                end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + _BATCH, "right")))
                rows = batch.slice(start, end - start)
                start = end
                strings = [np.lib.stride_tricks.sliding_window_view(np.frombuffer(value.as_buffer(), np.uint8), LENGTH)
                           for value in rows.column("bytes")]
                flags = seen_before.add(np.concatenate(strings).view(f"S{LENGTH}").ravel())
                firsts = np.concatenate([[0], np.cumsum([len(s) for s in strings])])
                found = []
                for row, (a, b) in enumerate(zip(firsts, firsts[1:])):
                    found.extend((row, low, high) for low, high in zip(*_runs(flags[a:b])))
                if found:
                    row, low, high = np.array(found, np.int64).T
                    picked = rows.select(["anchor", "content"]).take(pa.array(row))
                    yield picked.append_column("low", pa.array(low)).append_column("high", pa.array(high))

    return stretches.mapInArrow(work, "anchor long, content long, low long, high long")


def _dealt_out(stretches: DataFrame) -> DataFrame:
    """Like ``_scanned``, for stretches in any order: each string is a row, and all but its first place came before.

    Strings are told apart by 96 bits of hashes.  First places are found by partial
    aggregation, so neither an anchor nor a string that is everywhere fills one task.
    """
    strings = stretches.select("anchor", "content", "key", "at", F.expr(
        f"inline(transform(sequence(0, n - 1), i -> struct(i as i, substring(bytes, i + 1, {LENGTH}) as string)))"))
    first = strings.groupBy(F.xxhash64("string").alias("a"), F.crc32("string").alias("b")).agg(
        F.min(F.struct("key", (F.col("at") + F.col("i")).alias("place"), "anchor", "content", "i")).alias("first"))
    fresh = first.groupBy("first.anchor", "first.content").agg(F.sort_array(F.collect_list("first.i")).alias("fresh"))
    # What lies between two first places came before.
    gaps = F.expr("inline(transform(sequence(0, size(edges) - 2), k -> struct("
                  "cast(edges[k] + 1 as long) as low, cast(edges[k + 1] as long) as high)))")
    return stretches.select("anchor", "content", "n").join(fresh, ["anchor", "content"], "left").select(
        "anchor", "content", F.expr("concat(array(-1), coalesce(fresh, array()), array(n))").alias("edges")).select(
        "anchor", "content", gaps).where("low < high")


def repeated_ranges(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each key with repeats, the ranges of bytes to remove: ``key``, ``ranges`` (array of ``start``, ``end``; they may overlap)."""
    spark = texts.sparkSession
    folder = run_dir(spark, "repeated-passages")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    named = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    tally = tally_hashes(named.select("text"), _anchor_hashes)
    places = stored(_stretches(named, tally), "places")
    contents = stored(places.groupBy("anchor", "content").agg(
        F.min(F.struct("key", "at", "n")).alias("first"), F.count("*").alias("copies"), F.max("periodic").alias("periodic")), "contents")
    # An anchor whose strings all lie in one stretch needs no scan, unless that stretch may repeat within itself.
    anchors = contents.groupBy("anchor").agg(F.count("*").alias("stretches"), F.max("periodic").alias("periodic"), F.sum("first.n").alias("strings"))
    compared = stored(contents.select("anchor", "content", "first").join(
        anchors.where("stretches > 1 or periodic").select("anchor", (F.col("strings") > _CROWD).alias("crowded")), "anchor").select(
        "anchor", "content", "first.*", "crowded"), "compared")
    sums = {r.crowded: r.n for r in compared.groupBy("crowded").agg(F.sum("n").alias("n")).collect()}

    def cut(crowded: bool) -> DataFrame:
        return compared.where(F.col("crowded") == crowded).join(named.where("text is not null"), "key").select(
            "anchor", "content", "key", "at", "n",
            F.expr(f"substring(cast(text as binary), cast(at as int) + 1, n + {LENGTH - 1})").alias("bytes"))

    tasks = 1 + sums.get(False, 0) // _TASK
    scanned = stored(_scanned(cut(False).repartition(tasks, "anchor").sortWithinPartitions("key", "at")), "scanned")
    if True in sums:
        scanned = scanned.union(stored(_dealt_out(stored(cut(True), "crowded")), "dealt-out"))

    # The first place of a stretch loses what the scan found; every other place loses all of it.
    later = places.join(contents.where("copies > 1").select("anchor", "content", "first"), ["anchor", "content"]).where(
        "not (key <=> first.key and at = first.at)").select("key", F.col("at").alias("start"), (F.col("at") + F.col("n")).alias("end"))
    early = scanned.join(compared, ["anchor", "content"]).select(
        "key", (F.col("at") + F.col("low")).alias("start"), (F.col("at") + F.col("high")).alias("end"))
    ranges = later.union(early).select("key", F.struct("start", (F.col("end") + LENGTH - 1).alias("end")).alias("range"))
    return ranges.groupBy("key").agg(F.collect_list("range").alias("ranges"))


def remove_repeats(texts: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove from each text the bytes of every 100-byte string that starts earlier too.

    Earlier is a smaller key, or an earlier place in the same text; strings never reach over two texts and are judged on the
    input.  Adds ``kept_bytes`` (binary; a cut may fall inside a character), ``n_bytes``, ``n_removed`` and ``n_spans``.
    NULL texts are empty.  Keys should be unique and not NULL: rows that share a key
    lose the ranges found in any of them, and rows without one lose nothing.  Columns with the new names are replaced.
    """
    ship_package(texts.sparkSession)
    added = ("kept_bytes", "n_bytes", "n_removed", "n_spans")
    kept = [F.col(f"`{c}`") for c in texts.columns if c not in added]
    found = repeated_ranges(texts, key, text).select(F.col("key").alias("__key"), F.col("ranges").alias("__ranges"))
    joined = texts.select(*kept).join(found, F.col(f"`{key}`") == F.col("__key"), "left").drop("__key")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value, ranges in zip(batch.column(text), batch.column("__ranges")):
                data = np.frombuffer(value.as_buffer(), np.uint8) if value.is_valid else np.zeros(0, np.uint8)
                gone = np.zeros(len(data) + 1, np.int64)
                if ranges.is_valid:
                    for end, change in (("start", 1), ("end", -1)):
                        np.add.at(gone, np.minimum(ranges.values.field(end).to_numpy(), len(data)), change)
                removed = np.cumsum(gone)[:-1] > 0
                rows.append((data[~removed].tobytes(), len(data), int(removed.sum()), len(_runs(removed)[0])))
            out = batch.drop_columns(["__ranges"])
            for name, values, kind in zip(added, zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.int64())):
                out = out.append_column(name, pa.array(values, kind))
            yield out

    schema = texts.select(*kept, F.lit(None).cast("binary").alias("kept_bytes"), *(F.lit(0).cast("long").alias(c) for c in added[1:])).schema
    return joined.mapInArrow(work, schema)
