"""Derived call columns: calendar parts, coordinate label, durations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltrail.functions.times import epoch_seconds, parse_time, time_part


def _parsed(col: str) -> str:
    return f"__ts_{col}"


def with_parsed_times(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Parse each time column once into a hidden ``TIMESTAMP_NTZ`` column.

    Later expressions refer to the parsed column, so the text check and the
    cast run once per value instead of once per derived column.
    """
    missing = [c for c in dict.fromkeys(cols) if _parsed(c) not in df.columns]
    return df.withColumns({_parsed(c): parse_time(c) for c in missing}) if missing else df


def drop_parsed_times(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("__ts_")])


def add_time_parts(df: DataFrame, parts: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """Add ``<col>_<part>`` int columns for each (column, parts) pair, in order."""
    df = with_parsed_times(df, [c for c, _ in parts])
    new = {f"{col}_{part}": time_part(_parsed(col), part) for col, names in parts for part in names}
    return df.withColumns(new)


def add_coordinates(df: DataFrame, lon: str, lat: str, name: str = "coordinates") -> DataFrame:
    """``'<lon>, <lat>'``, longitude first; NULL when either side is NULL."""
    return df.withColumn(name, F.concat(F.col(lon), F.lit(", "), F.col(lat)))


def add_durations(df: DataFrame, durations: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Durations in minutes: both times cut to whole seconds, then ``/ 60``.

    Negative values stay; a NULL or invalid time gives NULL.
    """
    cols = [c for pair in durations.values() for c in pair]
    df = with_parsed_times(df, cols)
    secs = {f"__secs_{c}": epoch_seconds(_parsed(c)) for c in dict.fromkeys(cols)}
    df = df.withColumns(secs)
    df = df.withColumns({
        name: (F.col(f"__secs_{end}") - F.col(f"__secs_{start}")).cast("double") / F.lit(60.0)
        for name, (start, end) in durations.items()
    })
    return df.drop(*secs)
