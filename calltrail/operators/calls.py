"""Raw calls to clean calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltrail import schema as S
from calltrail.operators.dedup import latest_records
from calltrail.operators.enrich import add_coordinates, add_durations, add_time_parts, drop_parsed_times


def latest_versions(raw: DataFrame) -> DataFrame:
    """Distinct call records, newest version of each event only (ties kept).

    Old versions go first, so whole rows are shuffled once for both steps.
    """
    return latest_records(raw, S.CALL_FIELDS, S.KEY, S.CREATE)


def enrich_calls(df: DataFrame) -> DataFrame:
    """Add calendar parts, the coordinate label and the four durations."""
    df = add_time_parts(df, S.TIME_PARTS)
    df = add_coordinates(df, S.LONGITUDE, S.LATITUDE)
    return drop_parsed_times(add_durations(df, S.DURATIONS))


def clean_calls(raw: DataFrame) -> DataFrame:
    """The clean-call table.

    Distinct records of the 17 call fields, the newest version of each event
    (all ties kept), then rows with a NULL district dropped.  The district
    filter must come after the version choice: an event whose newest
    version lost its district disappears entirely.
    """
    latest = latest_versions(raw)
    kept = latest.where(F.col("district").isNotNull())
    return enrich_calls(kept)


def clean_call_values(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Some fields of the clean calls, for jobs that need no count of calls that agree in them.

    Only these fields are shuffled; calls with the same values and district may come as one row.
    """
    needed = list(dict.fromkeys([S.KEY, S.CREATE, "district", *fields]))
    latest = latest_records(raw, needed, S.KEY, S.CREATE)
    return latest.where(F.col("district").isNotNull()).select(*fields)


CLEAN_COLUMNS = (
    S.CALL_FIELDS
    + [f"{c}_{p}" for c, parts in S.TIME_PARTS for p in parts]
    + ["coordinates"]
    + list(S.DURATIONS)
)
