"""Link texts whose sets of word runs have a Jaccard similarity of at least a threshold.

Each text has the set of its runs of five words.  Two sets that are alike enough
must share a run among the first fifth of each, if all sets are put into one
order.  The order is rare first, so those prefixes hold few common runs and the
join on them finds few pairs.  Pairs are dropped by length, by the
places of the shared run, and by how the remaining runs can overlap at all, and only then
counted exactly, once each.

Groups of copies never become all their pairs.  Equal sets are one node.  For each
run, the text that has it earliest in its order leads; the others are compared
with it, and only those not yet connected with it are compared further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltrail.llm.tally import Tally, tally_hashes
from calltrail.llm.textbytes import Chunk, Hasher, chunks, mixed
from calltrail.operators.components import connected_groups
from calltrail.session import run_dir, ship_package

_WORDS = 5
_SEPARATORS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_HASHER = Hasher(fold_case=True)


def _shingles(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all word runs of a chunk, and where each text's begin; a text of fewer words has one run."""
    if not len(chunk.data):
        return np.zeros(0, np.uint64), np.zeros(len(chunk.offsets), np.int64)
    inside = ~_SEPARATORS[chunk.data]
    cuts = chunk.offsets[1:-1][chunk.offsets[1:-1] < len(inside)]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    begins[cuts] = inside[cuts]
    cuts = cuts[cuts > 0]
    ends[cuts - 1] = inside[cuts - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    words = _HASHER.of(_HASHER.sums(chunk.data), starts, stops)
    firsts = np.searchsorted(starts, chunk.offsets)  # the first word of each text
    runs = np.zeros(len(words), np.uint64)
    for k in range(min(_WORDS, len(words))):
        runs[:len(words) - k] = mixed(runs[:len(words) - k] * np.uint64(0x9E3779B97F4A7C15) + words[k:])
    counts = np.diff(firsts)
    whole = np.ones(len(words), bool)
    for k in range(1, _WORDS):  # the last four words of a text begin no run
        last = firsts[1:] - k
        whole[last[counts >= k]] = False
    for text in np.flatnonzero((counts > 0) & (counts < _WORDS)):
        first = firsts[text]
        value = np.uint64(counts[text])
        for word in words[first:firsts[text + 1]]:
            value = mixed(np.array([value], np.uint64) * np.uint64(0xD6E8FEB86659FD93) + word)[0]
        runs[first], whole[first] = value, True
    places = np.concatenate([[0], np.cumsum(whole)])[firsts]
    return runs[whole], places


def _sets(chunk: Chunk) -> list[np.ndarray]:
    """The set of each text, sorted."""
    runs, places = _shingles(chunk)
    return [np.unique(runs[a:b]) for a, b in zip(places.tolist(), places[1:].tolist())]


def _all_runs(chunk: Chunk) -> np.ndarray:
    return np.concatenate([*_sets(chunk), np.zeros(0, np.uint64)])


def _identity(runs: np.ndarray) -> int:
    """64 bits that stand for a whole set."""
    return int(mixed(np.array([mixed(runs).sum(dtype=np.uint64) + np.uint64(len(runs))], np.uint64)).view(np.int64)[0])


def set_sizes(texts: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``n_shingles`` and ``node``, the identity of the text's set, for each row."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [runs for chunk in chunks(batch.column(1)) for runs in _sets(chunk)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array([_identity(s) for s in sets], pa.int64())],
                ["key", "n_shingles", "node"])

    return texts.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        work, f"key {texts.schema[key].dataType.simpleString()}, n_shingles long, node long")


def _prefixes(texts: DataFrame, tally: Tally, percent: int) -> DataFrame:
    """A row for each run in the prefix of a text: ``run``, ``node``, ``size``, ``at``.

    A text with more runs of its own than the threshold lets two texts differ in has no partner and no row.
    """
    shared = texts.sparkSession.sparkContext.broadcast(tally)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                found = []
                for runs in _sets(chunk):
                    size = len(runs)
                    prefix = size - -(-percent * size // 100) + 1
                    alone = shared.value.is_single(runs)
                    if size and alone.sum() < prefix:
                        order = np.lexsort((runs, shared.value.count(runs), ~alone))[:prefix]
                        at = np.flatnonzero(~alone[order])
                        found.append((runs[order[at]].view(np.int64), np.full(len(at), _identity(runs)), np.full(len(at), size), at))
                if found:
                    run, node, size, at = (np.concatenate(part) for part in zip(*found))
                    yield pa.RecordBatch.from_arrays([pa.array(run), pa.array(node), pa.array(size.astype(np.int32)),
                                                      pa.array(at.astype(np.int32))], ["run", "node", "size", "at"])

    return texts.mapInArrow(work, "run long, node long, size int, at int")


def _possible(percent: int) -> str:
    """Length filter, and the positional one: what is left after the shared run must suffice."""
    return (f"100 * least(size, other_size) >= {percent} * greatest(size, other_size)"
            f" and {100 + percent} * least(size - at, other_size - other_at) >= {percent} * (size + other_size)")


def _overlap(a: np.ndarray, b: np.ndarray, least: int) -> int:
    """Size of the intersection of two sorted sets, or -1 once it can't reach ``least``.

    The suffix filter: both sets are cut at the same values; in each part, the smaller side bounds the overlap.
    """
    cuts = a[len(a) // 4::max(1, len(a) // 4)]
    parts = (np.diff(np.concatenate([[0], np.searchsorted(s, cuts), [len(s)]])) for s in (a, b))
    if np.minimum(*parts).sum() < least:
        return -1
    both = np.sort(np.concatenate([a, b]))
    return int((both[1:] == both[:-1]).sum())


def _verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that are alike enough; ``texts`` has ``node`` and ``text``."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                rows = batch.slice(start, 200)
                left, right = ([s for chunk in chunks(rows.column(name)) for s in _sets(chunk)] for name in ("text_a", "text_b"))
                alike = []
                for a, b in zip(left, right):
                    least = -(-percent * (len(a) + len(b)) // (100 + percent))
                    alike.append(_overlap(a, b, least) >= least)
                yield rows.select(["a", "b"]).filter(pa.array(alike))

    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(work, "a long, b long")


def similar_groups(texts: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of each row.

    Words are what stands between white space, with A-Z in lower case.  A text of fewer than five words has its whole sequence as
    one run; NULL texts and texts without words have none and stay alone.  The
    component is the smallest key that can be reached over linked texts.  Sets
    are compared by 64-bit hashes of their runs.  Rows with a NULL key are linked like others; a component of only NULL keys is NULL.
    """
    spark = texts.sparkSession
    ship_package(spark)
    folder = run_dir(spark, "similar-texts")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    only_text = texts.select(F.col(text).alias("text"))
    tally = tally_hashes(only_text, _all_runs)
    prefixes = stored(_prefixes(only_text, tally, percent), "prefixes")
    leaders = prefixes.groupBy("run").agg(
        F.min(F.struct("at", "size", "node")).alias("lead"), F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    led = stored(prefixes.join(leaders.select("run", F.col("lead.node").alias("leader"), F.col("lead.size").alias("other_size"),
                                              F.col("lead.at").alias("other_at")), "run").where("node <> leader").distinct(), "led")
    sizes = stored(set_sizes(texts, key, text), "sizes")
    # The text of each node that has runs in common with others, once.
    wanted = led.select("node").union(led.select(F.col("leader").alias("node"))).distinct()
    first = sizes.join(wanted, "node").groupBy("node").agg(F.min("key").alias("key"))
    node_texts = stored(texts.select(F.col(key).alias("key"), F.col(text).alias("text")).join(first, "key").groupBy("node").agg(
        F.min("text").alias("text")), "texts")

    pairs = led.where(_possible(percent)).select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    links = stored(_verified(pairs, node_texts, percent), "links")
    groups = connected_groups(links)

    # What isn't connected with its leader is compared with all others that share the run.
    known = led.join(groups.select("node", F.col("group").alias("own")), "node", "left").join(
        groups.select(F.col("node").alias("leader"), F.col("group").alias("lead")), "leader", "left").select(
        "run", "node", "size", "at", F.coalesce("own", "node").alias("own"), F.coalesce("lead", "leader").alias("lead"))
    apart = known.where("own <> lead")
    others = known.select("run", F.col("node").alias("other"), F.col("size").alias("other_size"), F.col("at").alias("other_at"),
                          F.col("own").alias("other_own"), F.col("lead").alias("other_lead"))
    # The smaller text of a pair shares a run near the start of its prefix, so one side needs only such rows.  Texts that have
    # much of their own before what they share with many others, like pages of one template, then meet nobody.
    early = f"{100 + percent} * ({{0}}size - {{0}}at) >= {2 * percent} * {{0}}size"
    met = apart.where(early.format("")).join(others, "run").union(
        apart.where(f"not {early.format('')}").join(others.where(early.format("other_")), "run"))
    more = met.where("own <> other_own and (other_own = other_lead or node < other)").where(_possible(percent)).select(
        F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
    late = stored(_verified(more, node_texts, percent), "more-links")
    if not late.isEmpty():
        groups = connected_groups(groups.select(F.col("node").alias("a"), F.col("group").alias("b")).union(late))  # few turns: most are tied already

    members = sizes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    smallest = members.where("n_shingles > 0").groupBy("group").agg(F.min("key").alias("component_id"))
    return members.join(smallest, "group", "left").select(F.col("key").alias(key), "n_shingles", F.when(
        F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))
