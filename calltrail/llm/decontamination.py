"""Find documents that hold passages of a benchmark, also when some words were replaced.

Fixed masks are laid over the words of both sides, at every position.  A mask looks at a few words, four by default, and ignores those between
them, so replaced words there do no harm.  The masks are chosen so that however the allowed number of words is replaced, one of them
still fits somewhere in the passage.  Where a document and a benchmark item agree under a mask, they are laid over each
other and compared word by word.  Only DataFrame operations are used.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Families of masks, by the words that each looks at; the first that can miss no accepted overlap is used.
MASKS = (((0, 1, 2, 4), (0, 1, 4, 5)),
         ((0, 1, 3), (0, 2, 3)),
         ((0, 2),),
         ((0,),))

#: The benchmark's seeds are sent to every executor up to this many rows (about 50 MB); beyond, Spark shuffles both sides.
_BROADCAST_ROWS = 2_000_000


def _word_hashes(text: Column) -> Column:
    """A hash for each run of letters and digits, in lower case."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def least_spoiling(masks: tuple[tuple[int, ...], ...], width: int) -> int:
    """How many of ``width`` words must be replaced at least so that no mask fits anywhere."""
    reach = max(mask[-1] for mask in masks) + 1
    least = {(): 0}  # by which of the last words are replaced
    for _ in range(width):
        more: dict[tuple[bool, ...], int] = {}
        for last, replaced in least.items():
            for new in (False, True):
                seen = (*last, new)[-reach:]
                if all(any(seen[at - mask[-1] - 1] for at in mask) for mask in masks if mask[-1] < len(seen)):
                    more[seen] = min(more.get(seen, width + 1), replaced + new)
        least = more
    return min(least.values())


def choose_masks(least_words: int, window: int, alike: float) -> tuple[tuple[int, ...], ...]:
    """The masks that hit every overlap of ``least_words`` to ``window`` words of which a share of ``alike`` agree."""
    share = Fraction(str(alike))
    for masks in MASKS:
        if all(least_spoiling(masks, width) > int(width * (1 - share)) for width in range(min(least_words, window), window + 1)):
            return masks
    raise ValueError("texts that agree in no word at all cannot be found")


def _seeds(rows: DataFrame, masks: tuple[tuple[int, ...], ...]) -> DataFrame:
    """A row for each mask at each place of the array ``words`` where it fits: ``seed``, ``at``."""
    kept = [c for c in rows.columns if c != "words"]
    hashed = [f"transform(words, (word, i) -> if(i + {mask[-1]} < size(words), xxhash64({number}, "
              f"{', '.join(f'get(words, i + {at})' for at in mask)}), null))" for number, mask in enumerate(masks)]
    seeds = rows.select(*kept, F.size("words").alias("__n"), F.posexplode(F.expr(f"concat({', '.join(hashed)})")).alias("__place", "seed"))
    return seeds.where("seed is not null").select(*kept, "seed", F.expr("__place % __n").alias("at"))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                       item_key: str = "item_id", item_text: str = "text", window: int = 20, alike: float = 0.8,
                       least_words: int = 10) -> DataFrame:
    """The documents (``key``) and benchmark items (``item``) that overlap.

    They overlap when, laid over each other without gaps, some ``window``
    neighbouring words agree in at least ``alike`` of their places; for shorter items the whole item counts.  Items
    of fewer than ``least_words`` words are no evidence and are never reported.  NULL texts hold nothing.
    """
    masks = choose_masks(max(1, least_words), window, alike)
    items = benchmark.select(F.col(item_key).alias("item"), _word_hashes(F.col(item_text)).alias("words")).distinct().where(
        F.size("words") >= max(1, least_words))
    seeds = _seeds(items, masks).withColumnRenamed("at", "item_at")
    small = seeds.limit(_BROADCAST_ROWS + 1).count() <= _BROADCAST_ROWS
    texts = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    hits = _seeds(texts.select("key", _word_hashes(F.col("text")).alias("words")), masks).join(
        F.broadcast(seeds) if small else seeds, "seed").select("key", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct()

    hits = hits.select(F.col("key").alias("hit_key"), "item", "shift")
    laid = (texts.join(hits.groupBy("hit_key").agg(F.collect_list(F.struct("item", "shift")).alias("hits")),
                       F.col("key").eqNullSafe(F.col("hit_key")))
            .select("key", _word_hashes(F.col("text")).alias("words"), "hits"))
    laid = laid.select("key", "words", F.inline("hits")).join(
        (F.broadcast(items) if small else items).select("item", F.col("words").alias("item_words")), "item")
    laid = laid.select("key", "item", F.size("item_words").alias("n"), F.expr(
        "zip_with(slice(words, greatest(shift, 0) + 1, size(item_words)),"
        " slice(item_words, greatest(-shift, 0) + 1, greatest(0, size(words) - greatest(shift, 0))),"
        " (a, b) -> if(a = b, 1, 0))").alias("same"))
    laid = laid.withColumn("wide", F.least(F.lit(window), "n"))
    overlap = F.expr(f"size(same) >= wide and exists(sequence(1, greatest(1, size(same) - wide + 1)),"
                     f" i -> aggregate(slice(same, i, wide), 0, (sum, x) -> sum + coalesce(x, 0)) >= {alike} * wide)")
    # Filtered after the grouping: a filter before it would be moved down and compute the words again for every place.
    found = laid.select("key", "item", overlap.alias("overlap")).groupBy("key", "item").agg(F.max("overlap").alias("overlap"))
    return found.where("overlap").select(F.col("key").alias(key), "item")


def flag_contaminated(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """Add ``contaminated`` and ``benchmark_items`` (sorted, empty if none) to every document row.

    ``options`` go to ``benchmark_overlaps``.  Columns with the new names are replaced.
    """
    found = benchmark_overlaps(documents, benchmark, key, **options).groupBy(F.col(key).alias("__key")).agg(
        F.sort_array(F.collect_set("item")).alias("__items"))
    kept = [F.col(f"`{c}`") for c in documents.columns if c not in ("contaminated", "benchmark_items")]
    none = F.array().cast(found.schema["__items"].dataType)
    return documents.join(found, F.col(f"`{key}`").eqNullSafe(F.col("__key")), "left").select(
        *kept, F.col("__items").isNotNull().alias("contaminated"), F.coalesce("__items", none).alias("benchmark_items"))
