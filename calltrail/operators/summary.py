"""The monthly call summary and its publishing order."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltrail import schema as S
from calltrail.functions.exact import mean_minutes_tenths
from calltrail.functions.times import year_month_label
from calltrail.session import ship_package


def with_year_month(df: DataFrame) -> DataFrame:
    return df.withColumn(S.YEAR_MONTH, year_month_label(S.CREATE_YEAR, S.CREATE_MONTH))


def monthly_summary(clean: DataFrame) -> DataFrame:
    """Calls and mean durations per month label and the nine dimensions.

    NULL is a group value.  ``num_incidents`` counts non-NULL event numbers
    (not distinct).  Each mean is over that duration's non-NULL values and is
    rounded exactly from the integer second total.  The aggregate is partial
    per task, so hot addresses or call types collapse before the shuffle.
    """
    labelled = with_year_month(clean)
    aggs = [F.count(S.KEY).alias(S.COUNT_MEASURE)]
    for name in S.DURATIONS:
        seconds = F.round(F.col(name) * F.lit(60.0)).cast("long")
        aggs.append(F.sum(seconds).alias(f"__s_{name}"))
        aggs.append(F.count(seconds).alias(f"__n_{name}"))
    return _with_means(labelled.groupBy(*S.LABELS).agg(*aggs))


def _with_means(totals: DataFrame, *more: str) -> DataFrame:
    means = [mean_minutes_tenths(f"__s_{n}", f"__n_{n}").alias(f"avg_{n}") for n in S.DURATIONS]
    return totals.select(*S.LABELS, S.COUNT_MEASURE, *means, *more)


def sorted_summary(clean: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``monthly_summary`` dealt to tasks by its publishing order, and that order as sort keys.

    The calls themselves are dealt by ranges of the order.  A range holds whole groups, so neither
    grouping nor sorting shuffles the rows again.  Calls with the same labels are first added up batch by
    batch, so labels that a large share of all calls have don't fill their range.
    """
    ship_package(clean.sparkSession)
    totals = {S.COUNT_MEASURE: F.col(S.KEY).isNotNull()}
    for name in S.DURATIONS:
        seconds = F.round(F.col(name) * F.lit(60.0)).cast("long")
        totals |= {f"__s_{name}": seconds, f"__n_{name}": seconds.isNotNull()}
    calls = with_year_month(clean).select(*S.LABELS, *(total.cast("long").alias(name) for name, total in totals.items()))
    measures = list(totals)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(S.LABELS, use_threads=False).aggregate([(name, "sum") for name in measures])
            yield from groups.select([*S.LABELS, *(f"{name}_sum" for name in measures)]).rename_columns(batch.schema.names).to_batches()

    added = calls.mapInArrow(add_up, calls.schema)
    year, month = _year_and_month()
    added = added.select("*", year.alias("__year"), month.alias("__month"))
    order = [F.col(c).asc_nulls_first() for c in ("__year", "__month", *S.DIMENSIONS)]
    groups = added.repartitionByRange(*order).groupBy("__year", "__month", *S.LABELS)
    return _with_means(groups.agg(*(F.sum(name).alias(name) for name in measures)), "__year", "__month"), order


def _year_and_month() -> tuple[Column, Column]:
    parts = F.split(F.col(S.YEAR_MONTH), "-", 2)
    return F.try_element_at(parts, F.lit(1)).try_cast("int"), F.try_element_at(parts, F.lit(2)).try_cast("int")


def publishing_order(df: DataFrame) -> list:
    """Sort keys of the published summary.

    Create year and month as numbers (taken from the label), then the nine
    dimensions as text; NULL first in every key.  The labels are unique, so
    the order is total.
    """
    year, month = _year_and_month()
    return [year.asc_nulls_first(), month.asc_nulls_first()] + [
        F.col(c).asc_nulls_first() for c in S.DIMENSIONS
    ]
