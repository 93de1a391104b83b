"""Token ids of a corpus as compact binary segments, and back.

The ids follow each other in document order.  A segment is the unit of writing:
whole documents, about ``SEGMENT`` ids, stored as one binary value of a Parquet
row, so Spark's own reader and writer move the files on any store.  Inside it,
blocks of 256 ids are packed by patched frame of reference: the smallest id is
subtracted, the rest is packed at the width that a share of the block
needs, and the larger ones keep their upper bits in an exception list.

Segment layout, little-endian: ``documents, ids, exceptions`` as u4; document keys
as i8; ids per document as u4; per block the minimum (u4), width (u1), first
packed byte (u4) and first exception (u4); exception places in the block (u1) and
upper bits (u4); packed bits.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltrail.llm.memory import Memory
from calltrail.llm.textbytes import chunks
from calltrail.session import ship_package

BLOCK = 256
SEGMENT = 1 << 18

#: Share of a block's ids that the packed width must hold.
PACKED_SHARE = 0.9

_MARKS = ".,;:!?#*$%&|<>()[]{}+=/-_~^@\\\""

#: Bytes of text that are encoded together; the more there are, the fewer words are looked up again.
_TOGETHER = 1 << 21

_LETTERS = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
#: Printable ASCII without letters.
_OTHERS = ~_LETTERS & (np.arange(256) > 0x20) & (np.arange(256) < 0x7F)
#: An apostrophe may form a piece with the letters after it, as in "it's".
_BEFORE_LETTERS = _OTHERS & (np.arange(256) != ord("'"))


def _bits(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def pack_segment(keys: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One segment of documents with their ids one after the other."""
    blocks = -(-len(ids) // BLOCK)
    padded = np.full(blocks * BLOCK, ids[-1] if len(ids) else 0, np.uint32)
    padded[:len(ids)] = ids
    rest = padded.reshape(blocks, BLOCK)
    least = rest.min(axis=1) if blocks else np.zeros(0, np.uint32)
    rest = rest - least[:, None]
    widths = _bits(np.partition(rest, int(BLOCK * PACKED_SHARE) - 1, axis=1)[:, int(BLOCK * PACKED_SHARE) - 1])
    starts = np.concatenate([[0], np.cumsum(widths.astype(np.uint32) * (BLOCK // 8))]).astype("<u4")
    packed = np.zeros(int(starts[-1]), np.uint8)
    for width in np.unique(widths[widths > 0]):
        rows = np.flatnonzero(widths == width)
        bits = np.unpackbits(rest[rows].astype("<u4").view(np.uint8).reshape(len(rows), BLOCK, 4), axis=2, bitorder="little")
        packed[starts[rows][:, None] + np.arange(int(width) * BLOCK // 8)] = np.packbits(
            bits[:, :, :width].reshape(len(rows), -1), axis=1, bitorder="little")
    upper = rest >> widths[:, None].astype(np.uint32)
    row, place = np.nonzero(upper)
    first = np.searchsorted(row, np.arange(blocks)).astype("<u4")
    parts = (np.array([len(keys), len(ids), len(row)], "<u4"), keys.astype("<i8"), lengths.astype("<u4"), least.astype("<u4"),
             widths, starts[:-1], first, place.astype(np.uint8), upper[row, place].astype("<u4"), packed)
    return b"".join(part.tobytes() for part in parts)


class Segment:
    """A segment as read back; any block can be unpacked alone."""

    def __init__(self, data: bytes):
        at = 0

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            part = np.frombuffer(data, kind, count, at)
            at += part.nbytes
            return part

        documents, self.count, exceptions = (int(x) for x in take("<u4", 3))
        blocks = -(-self.count // BLOCK)
        self.keys, self.lengths = take("<i8", documents), take("<u4", documents)
        self._least, self._widths = take("<u4", blocks), take("u1", blocks)
        self._starts, self._first = take("<u4", blocks), take("<u4", blocks)
        self._places, self._upper = take("u1", exceptions), take("<u4", exceptions)
        self._packed = np.frombuffer(data, np.uint8, offset=at)

    def ids(self, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids of the blocks from ``first`` to before ``last``; of all by default."""
        last = len(self._least) if last is None else last
        widths = self._widths[first:last]
        out = np.zeros((last - first, BLOCK), np.uint32)
        for width in np.unique(widths[widths > 0]):
            rows = np.flatnonzero(widths == width)
            packed = self._packed[self._starts[first:last][rows][:, None] + np.arange(int(width) * BLOCK // 8)]
            bits = np.zeros((len(rows), BLOCK, 32), np.uint8)
            bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, width)
            out[rows] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
        firsts = np.append(self._first, len(self._places))[first:last + 1].astype(np.int64)
        row = np.repeat(np.arange(last - first), np.diff(firsts))
        patched = slice(firsts[0], firsts[-1]) if len(firsts) else slice(0)
        out[row, self._places[patched]] |= self._upper[patched] << widths[row].astype(np.uint32)
        return (out + self._least[first:last, None]).reshape(-1)[:self.count - first * BLOCK]


def _folded(text: str) -> bytes:
    """UTF-8 with spaces for line ends and, where that changes no id, a-z for A-Z, so that fewer words differ.

    The normalizer composes letters and marks before it lowers them, and some marks compose with small letters only.
    Those that follow ASCII letters lie in U+0300 to U+037F, whose first byte is CC or CD.
    """
    data = text.encode().replace(b"\n", b" ")
    return data if b"\xcc" in data or b"\xcd" in data else data.lower()


def _apart(texts: pa.LargeStringArray) -> pa.LargeStringArray:
    """Put spaces between ASCII letters and the marks or digits beside them.

    No piece of the tokenizer reaches over such a place, so ids stay the same, and a word is one word whatever stands around it.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[:len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:offsets[-1]]
    letters = _LETTERS[data]
    cuts = np.flatnonzero((letters[:-1] & _OTHERS[data[1:]]) | (_BEFORE_LETTERS[data[:-1]] & letters[1:])) + 1
    old = np.ones(len(data) + len(cuts), bool)
    old[cuts + np.arange(len(cuts))] = False
    spaced = np.full(len(old), ord(" "), np.uint8)
    spaced[old] = data
    # A space between two texts ends the first one.
    offsets = offsets + np.searchsorted(cuts, offsets, "right")
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(spaced))


class WordTokenizer:
    """A tokenizer file whose pieces never cross white space, remembered word by word."""

    def __init__(self, file_text: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(file_text)
        # Lower-case ASCII letters are a single piece that no normalizer changes; for them the merges alone are enough.
        self._merges = Tokenizer.from_str(json.dumps(json.loads(file_text) | {"normalizer": None, "pre_tokenizer": None}))
        size = self._tokenizer.get_vocab_size()
        self._ends_word = np.array([(self._tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self._words = Memory(self._word)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(_MARKS)
        # Marks after letters are a piece of their own, unless the normalizer (NFC, lower case) makes marks of some letters.
        if letters != word and letters.isalpha() and is_normalized("NFC", letters) and letters.lower().isalpha():
            return self._words[letters] + self._words[word[len(letters):]]
        return self._ids(word).tobytes()

    def _learn(self, words: list[str]) -> None:
        """Encode new words of letters together; each is one piece and ends with an end-of-word token."""
        room = self._words.room(len(words))
        plain = [word for word in words[:room] if word.isascii()]
        others = [word for word in words[:room] if not word.isascii()]
        lower = [word.lower() for word in plain]
        for group, encoding in ((plain, self._merges.encode_batch_fast([lower], is_pretokenized=True, add_special_tokens=False)),
                                (others, self._tokenizer.encode_batch_fast([" ".join(others)], add_special_tokens=False))):
            ids = np.array(encoding[0].ids, "<u4")
            ends = (4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist()
            if len(ends) == len(group):  # else a letter was rewritten into several pieces: word by word then
                ids = ids.tobytes()
                self._words.update((word, ids[start:end]) for word, start, end in zip(group, [0, *ends], ends))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        # A text with markers of special tokens may hold one; the library finds them in the whole text.
        lists = pc.split_pattern(_apart(pa.array([b"" if "<|" in text else _folded(text) for text in texts], pa.large_string())), " ")
        coded = lists.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # to_pylist is ten times slower
        fresh = {word.rstrip(_MARKS) for word in words if word not in self._words}
        if fresh := [word for word in fresh if word.isalpha() and word not in self._words]:
            self._learn(fresh)
        found = list(map(self._words.__getitem__, words))
        # Every distinct word was looked up once; its ids are now copied to all its places.
        ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        places = coded.indices.to_numpy()
        counts = sizes[places]
        ends = np.append(0, np.cumsum(counts))
        ids = ids[np.repeat((np.cumsum(sizes) - sizes)[places] - ends[:-1], counts) + np.arange(ends[-1])]
        bounds = ends[lists.offsets.to_numpy()].tolist()
        return [self._ids(text).tobytes() if "<|" in text else ids[start:end].tobytes() for text, start, end in zip(texts, bounds, bounds[1:])]


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _per_worker(shared) -> WordTokenizer:
    key = hash(shared.value)
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = WordTokenizer(shared.value)
    return _TOKENIZERS[key]


def write_token_segments(texts: DataFrame, folder: str, tokenizer_json: str, end_id: int, key: str = "doc_id",
                         text: str = "text") -> None:
    """Encode all texts, in ascending order of the integer key, into segments under a new folder.

    ``end_id`` follows every document.  NULL texts are empty, NULL keys come first
    and count as the lowest integer; rows with one key are ordered by their text's
    hash.  The folder must not exist.
    """
    spark = texts.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tokenizer_json)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = _per_worker(shared), TaskContext.get().partitionId()
        keys: list[int] = []
        ids: list[bytes] = []
        held = written = 0

        def segment() -> pa.RecordBatch:
            nonlocal held, written
            row = pa.RecordBatch.from_pylist([{"part": part, "before": written, "n_ids": held // 4, "segment": pack_segment(
                np.array(keys), np.array([len(x) // 4 for x in ids]), np.frombuffer(b"".join(ids), "<u4"))}])
            written += held // 4
            held = 0
            keys.clear()
            ids.clear()
            return row.cast(pa.schema([("part", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()), ("segment", pa.binary())]))

        for batch in batches:
            for chunk in chunks(batch.column(1), _TOGETHER):
                rows = batch.slice(chunk.first, len(chunk.offsets) - 1)
                for document, encoded in zip(rows.column(0).to_pylist(), tokenizer.encode_all(
                        [value or "" for value in rows.column(1).to_pylist()])):
                    keys.append(document)
                    ids.append(encoded + end)
                    held += len(encoded) + 4
                    if held >= 4 * SEGMENT:
                        yield segment()
        if keys:
            yield segment()

    ordered = (texts.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63))).alias("key"), F.col(text).alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text")))
    ordered.mapInArrow(encode, "part int, before long, n_ids long, segment binary").write.parquet(folder)


def read_token_segments(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """Every document of written segments: key, ``start`` (ids of all documents before it), ``n_tokens``, ``token_ids``."""
    ship_package(spark)
    segments = spark.read.schema("part int, before long, n_ids long, segment binary").parquet(folder)
    totals = segments.groupBy("part").agg(F.sum("n_ids").alias("ids")).orderBy("part").collect()  # one row for each written part
    before, offsets = 0, []
    for part, ids in totals:
        offsets.append((part, before))
        before += ids
    offsets = spark.createDataFrame(offsets, "part int, offset long")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                segment = Segment(data.as_py())
                ends = np.cumsum(segment.lengths, dtype=np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(segment.keys), pa.array(start + ends - segment.lengths), pa.array(segment.lengths.astype(np.int64)),
                    pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.append(0, ends * 4).astype(np.int32)),
                                                                   pa.py_buffer(segment.ids().astype("<u4"))])],
                    [key, "start", "n_tokens", "token_ids"])

    return (segments.join(F.broadcast(offsets), "part").select((F.col("before") + F.col("offset")).alias("start"), "segment")
            .mapInArrow(decode, f"`{key}` long, start long, n_tokens long, token_ids binary"))
