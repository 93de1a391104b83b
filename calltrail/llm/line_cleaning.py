"""Line-first cleaning: judge every line, drop the bad ones, then reject texts that lose too much.

Everything is a column expression; there is no shuffle and no Python on the
executors.  Each step that is used more than once gets a projection of its own,
so that Spark computes it once per text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: the space and the characters 0x09 to 0x0D.
_SPACE = "[ \\t-\\r]+"

#: Signs that stand for markup or noise when a line is full of them.
_SYMBOLS = "[#*$%&|<>]"

#: Marks that end or divide sentences.
_SENTENCE_MARK = "[.!?:;…。！？।؟]"

#: Phrases of notices that sites repeat on every page.
_NOTICES = ("all rights reserved", "terms of (?:use|service)", "privacy policy", "cookie", "javascript",
            "licensed under", "general public license", "sign (?:in|up)\\b", "log ?in\\b", "subscribe to",
            "click here", "powered by", "read more", "share (?:on|this)")


def _changed_away(text: Column, pattern: str) -> Column:
    """How many characters a pattern of single characters matches."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def text_statistics(texts: DataFrame, text: str = "text") -> DataFrame:
    """Add word and line counts of each text; NULL counts as an empty text.

    Adds ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words inside a run of five that the text holds at least
    twice).  Runs are compared by 64-bit hashes.  Columns with these names are replaced.
    """
    kept = [c for c in texts.columns if c not in _STATISTICS]
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    step = texts.select(*(F.col(f"`{c}`") for c in kept), body.alias("__text"),
                        F.array_remove(F.split(body, _SPACE), "").alias("__words"))
    step = step.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": _changed_away(F.col("__text"), _SYMBOLS).cast("long"),
        "__lines": F.filter(F.split("__text", "\n"), lambda line: line.rlike("[^ \\t-\\r]")),
        "__hashes": F.transform("__words", lambda word: F.xxhash64(word)),
    })
    step = step.withColumns({
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__runs": F.expr("slice(transform(__hashes, (h, i) -> xxhash64(h, get(__hashes, i + 1), get(__hashes, i + 2),"
                         " get(__hashes, i + 3), get(__hashes, i + 4))), 1, greatest(n_words - 4, 0))"),
    })
    # Few texts repeat a run; only those sort theirs to find the places.
    step = step.withColumn("__sorted", F.expr(
        "if(size(array_distinct(__runs)) = size(__runs), null,"
        " sort_array(transform(__runs, (h, i) -> struct(h as run, i as at))))"))
    step = step.withColumn("__repeated", F.expr(
        "array_sort(transform(filter(__sorted, (r, i) -> r.run <=> get(__sorted, i - 1).run"
        " or r.run <=> get(__sorted, i + 1).run), r -> r.at))"))
    covered = ("aggregate(__repeated, struct(0 as words, 0 as end),"
               " (a, at) -> struct(a.words + at + 5 - greatest(a.end, at) as words, at + 5 as end), a -> a.words)")
    step = step.withColumn("n_repeat_words", F.expr(f"cast(coalesce({covered}, 0) as long)"))
    return step.select(*(F.col(f"`{c}`") for c in kept), *_STATISTICS)


_STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def clean_lines(texts: DataFrame, text: str = "text", cleaned: str = "clean_text",
                max_lost: float = 0.5, max_symbols: float = 0.08, max_separators: int = 3,
                min_unpunctuated_words: int = 20) -> DataFrame:
    """Drop the lines that fail a rule, and tell which texts keep enough.

    A line with a word fails if it is

    * noise: more than ``max_symbols`` of its characters are signs, or repeated ``!`` and ``?``;
    * navigation: it holds at least ``max_separators`` separators such as ``|`` or ``»``;
    * a notice: it is short and holds one of the phrases that sites repeat;
    * unpunctuated: it is at least ``min_unpunctuated_words`` words long and has no sentence mark.

    Adds ``cleaned`` (the other lines in order; NULL stays NULL), ``n_lines``,
    ``n_failed_lines``, and ``enough_left``: false when the failed lines held
    more than ``max_lost`` of the text's characters, or when there was no word.
    """
    added = (cleaned, "n_lines", "n_failed_lines", "enough_left")
    kept = [c for c in texts.columns if c not in added or c == text]
    notices = f"(?i)(?:{'|'.join(_NOTICES)})"

    def fails(line: Column) -> Column:
        return (
            (_changed_away(line, "[#*$%&|<>~^_=\\\\]|(?<=[!?])[!?]") > max_symbols * F.length(line))
            | (_changed_away(line, "[|»›•·→]") >= max_separators)
            | ((F.length(line) < 200) & line.rlike(notices))
            | (~line.rlike(_SENTENCE_MARK) & line.rlike(f"^(?:[^ ]+ +){{{min_unpunctuated_words - 1}}}[^ ]")))

    step = texts.select(*(F.col(f"`{c}`") for c in kept), F.split(F.col(f"`{text}`"), "\n").alias("__lines"))
    step = step.withColumn("__good", F.filter("__lines", lambda line: ~fails(line)))
    step = step.withColumns({
        cleaned: F.array_join("__good", "\n"),
        "n_lines": F.coalesce(F.size("__lines"), F.lit(0)).cast("long"),
        "n_failed_lines": F.coalesce(F.size("__lines") - F.size("__good"), F.lit(0)).cast("long"),
        "__before": F.length(F.array_join("__lines", "")),
    })
    left = F.length(F.array_join("__good", ""))
    step = step.withColumn("enough_left", F.coalesce(
        (left >= (1 - max_lost) * F.col("__before")) & F.col(f"`{cleaned}`").rlike("[^ \\t-\\r]"), F.lit(False)))
    return step.select(*(F.col(f"`{c}`") for c in kept), *(F.col(f"`{c}`") for c in added))


def quality_verdicts(texts: DataFrame, text: str = "text", min_words: int = 10, max_repeated: int = 20,
                     **rules) -> DataFrame:
    """Statistics, cleaned text and verdict of each text.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeated`` percent of them in repeated runs.  ``kept``: not failed,
    and enough text is left after the line rules (``rules`` go to ``clean_lines``).
    """
    judged = clean_lines(text_statistics(texts, text), text, **rules)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = judged.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & F.col("enough_left"))
    # Taken out of an array, the verdict is settled before anything filters on it; Spark would else judge each text again in the filter.
    return judged.withColumn("kept", F.explode_outer(F.array("kept")))
