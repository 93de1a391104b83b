"""Split rows into shards of nearly equal bytes, in key order, with one exchange.

A histogram sort: probe keys are laid between the bounds of every splitter, each
task counts the exact bytes and rows below each probe, and the bounds close in
until the splitters lie within the tolerance.  Only then do the rows move, once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calltrail.session import ensure_checkpoint_dir

_LOWEST = -(1 << 63)


def _counts_below(keys: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each of the sorted probes."""
    n = len(probes) + 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, rows = np.zeros(n, np.int64), np.zeros(n, np.int64)
        for batch in batches:
            at = np.searchsorted(probes, batch.column(0).to_numpy(), "right")
            np.add.at(size, at, batch.column(1).to_numpy())
            rows += np.bincount(at, minlength=n)
        used = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(size[used]), pa.array(rows[used])], ["at", "size", "rows"])

    parts = keys.mapInArrow(count, "at long, size long, rows long").groupBy("at").agg(F.sum("size"), F.sum("rows")).collect()
    size, rows = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for at, s, r in parts:
        size[at], rows[at] = s, r
    return np.cumsum(size)[:-1], np.cumsum(rows)[:-1]


def byte_splitters(keys: DataFrame, pieces: int, tolerance: float = 0.001, probes: int = 32) -> tuple[list[int], list[int]]:
    """Keys that cut rows (key, size) into ``pieces`` of nearly equal size, and the rows below each.

    Rows with one key stay together, so a piece misses its size by the tolerance
    (a share of a piece) or by the largest key at most.  The driver holds
    ``pieces`` x ``probes`` numbers.
    """
    total, count, least, most = keys.agg(F.sum("size"), F.count("key"), F.min("key"), F.max("key")).first()
    if not total or pieces < 2:
        return [], []
    target = [total * i // pieces for i in range(1, pieces)]
    #: For each splitter, a key and the bytes and rows below it, on either side of the target.
    low = [(least, 0, 0)] * len(target)
    high = [(most + 1, total, count)] * len(target)
    near = lambda i: min(target[i] - low[i][1], high[i][1] - target[i]) <= tolerance * total / pieces
    while open_ := [i for i in range(len(target)) if high[i][0] - low[i][0] > 1 and not near(i)]:
        laid = sorted({low[i][0] + (high[i][0] - low[i][0]) * k // (probes + 1) for i in open_ for k in range(1, probes + 1)}
                      - {low[i][0] for i in open_})
        size, rows = _counts_below(keys, np.array(laid, np.int64))
        counted = list(zip(laid, size.tolist(), rows.tolist()))
        for i, above in zip(open_, np.searchsorted(size, [target[i] for i in open_], "right").tolist()):
            if above:
                low[i] = max(low[i], counted[above - 1])
            if above < len(counted):
                high[i] = min(high[i], counted[above])
    best = [lo if target[i] - lo[1] <= hi[1] - target[i] else hi for i, (lo, hi) in enumerate(zip(low, high))]
    return [key for key, _, _ in best], [rows for _, _, rows in best]


def shard_by_bytes(rows: DataFrame, key: str, size: str, shards: int, piece_bytes: int = 256 << 20) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless in each shard, in key order) to each row.

    Shards are ranges of the integer key with nearly equal sums of ``size``.  Each is cut into pieces of about
    ``piece_bytes``, so no task sorts a whole shard.  NULL keys come first; rows with one key stay in one shard, in
    an order fixed by their content.  Columns with the new names are replaced.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]
    at = F.coalesce(F.col(key).cast("long"), F.lit(_LOWEST))
    keys = rows.select(at.alias("key"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("size")).checkpoint()
    total = keys.agg(F.sum("size")).first()[0] or 0
    each = max(1, -(-total // (shards * piece_bytes)))
    cuts, below = byte_splitters(keys, shards * each)
    bounds, firsts = np.array(cuts, np.int64), [0, *below]

    def piece_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.searchsorted(bounds, batch.column("__key").to_numpy(), "right").astype(np.int32)
            yield batch.append_column("__piece", pa.array(found))

    placed = rows.select(*kept, at.alias("__key"))
    placed = placed.mapInArrow(piece_of, placed.withColumn("__piece", F.lit(0)).schema)
    order = Window.partitionBy("__piece").orderBy("__key", F.xxhash64(*kept))
    pieces = spark.createDataFrame(
        [(p, p // each, firsts[p] - firsts[p - p % each]) for p in range(len(firsts))], "__piece int, shard int, __before long")
    placed = placed.withColumn("__row", F.row_number().over(order)).join(F.broadcast(pieces), "__piece")
    return placed.select(*kept, "shard", (F.col("__before") + F.col("__row") - 1).cast("long").alias("slot"))
