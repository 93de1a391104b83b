"""Windowed fetch of call records from an HTTP API, as a Spark data source.

``spark.read.format("callapi")`` plans one input partition per month-sized
date window (the same windows as ``operators.windows``) and fetches each
window on an executor, page by page.  A page may hold fewer records than asked for, so
only an empty page ends a window.  An error status, an error object or a body that was cut
short is asked for again, a bounded number of times; then the task fails (and, after Spark's
task retries, the job) instead of losing records.  Records are decoded against the declared
all-string schema: absent keys are NULL, numbers keep their text, unknown
keys are ignored.

Options: ``url`` (the resource; a ``file://`` folder holds stored answers for offline use, named
``<start>_<end>_<offset>.json``, and ``<start>_<end>_<offset>.<attempt>.json``, from 0, where an earlier attempt got another answer;
a page without a file is an error), ``time_col``
(``create_time_incident``), ``start`` and ``end`` (inclusive dates; ``end``
is required, there is no clock), ``page_size`` (50000), ``limit`` (stop
after this many rows per window, for samples), ``single_window`` (``true``
fetches the whole range as one window, e.g. with ``limit`` for a quick
sample before a full extract), ``closing_rows`` (``true`` ends each complete window
with a row without call fields whose ``window_records`` is the number of its records), ``timeout`` (seconds),
``retries`` (3), ``retry_delay`` (seconds before the first retry, doubled each time, 1) and ``user_agent``.

Filters on ``window_start``, ``window_end`` or the time column are pushed
into the plan (with ``spark.sql.python.filterPushdown.enabled``): windows
that cannot hold a matching row are not fetched at all.  Spark still
applies the filters to the rows that are fetched.
"""

from __future__ import annotations

import calendar
import datetime as dt
import http.client
import json
import os
import time
import urllib.parse
import urllib.request

from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, GreaterThan, GreaterThanOrEqual,
                                    InputPartition, LessThan, LessThanOrEqual)

from calltrail.schema import CALL_FIELDS

SCHEMA_DDL = ", ".join(f"`{c}` string" for c in CALL_FIELDS) + ", window_start string, window_end string"


def month_windows(start: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Month-sized windows from ``start`` to ``end``; see ``operators.windows``."""
    ends = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        last = dt.date(y, m, calendar.monthrange(y, m)[1])
        if start <= last <= end:
            ends.append(last)
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    if len(ends) < 2:
        return [(start, end)]
    ends[0], ends[-1] = start, end
    windows = [(ends[0], ends[1])]
    for a, b in zip(ends[1:-1], ends[2:]):
        windows.append((a + dt.timedelta(days=1), b))
    return windows


class FetchWindow(InputPartition):
    def __init__(self, start: str, end: str):
        super().__init__((start, end))
        self.start = start
        self.end = end


class FetchError(RuntimeError):
    """The API answered with an error or with something that is not records."""


def _text(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, (int, float)):
        return json.dumps(value)
    return json.dumps(value, ensure_ascii=False)


class CallApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.time_col = options.get("time_col", "create_time_incident")
        self.start = dt.date.fromisoformat(options.get("start", "2019-01-01"))
        if "end" not in options:
            raise ValueError("option 'end' is required: the fetch range is explicit")
        self.end = dt.date.fromisoformat(options["end"])
        self.page_size = int(options.get("page_size", 50000))
        self.limit = int(options["limit"]) if options.get("limit") else None
        self.timeout = float(options.get("timeout", 60))
        self.retries = int(options.get("retries", 3))
        self.retry_delay = float(options.get("retry_delay", 1))
        self.closing_rows = options.get("closing_rows", "false").lower() == "true"
        self.user_agent = options.get("user_agent", "calltrail")
        self.single_window = options.get("single_window", "false").lower() == "true"
        self.bounds: list[tuple[str, str, str]] = []  # (column, operator, value) pushed by Spark

    def pushFilters(self, filters):
        comparisons = {EqualTo: "=", GreaterThan: ">", GreaterThanOrEqual: ">=", LessThan: "<",
                       LessThanOrEqual: "<="}
        usable = {"window_start", "window_end", self.time_col}
        for flt in filters:
            op = comparisons.get(type(flt))
            if op and len(flt.attribute) == 1 and flt.attribute[0] in usable and isinstance(flt.value, str):
                self.bounds.append((flt.attribute[0], op, flt.value))
            yield flt

    def _may_match(self, start: str, end: str) -> bool:
        """Whether a window can hold a row passing every pushed bound."""
        for col, op, value in self.bounds:
            if col == "window_start":
                lo = hi = start
            elif col == "window_end":
                lo = hi = end
            else:
                # Create times of the window's rows lie between its first and last day.
                lo, hi = start, f"{end}\uffff"
            if (op == "=" and not lo <= value <= hi) or (op in (">", ">=") and hi < value) or (
                    op == ">" and hi == value) or (op in ("<", "<=") and lo > value) or (op == "<" and lo == value):
                return False
        return True

    def partitions(self):
        if self.single_window:
            windows = [(self.start, self.end)]
        else:
            windows = month_windows(self.start, self.end)
        return [FetchWindow(a.isoformat(), b.isoformat()) for a, b in windows
                if self._may_match(a.isoformat(), b.isoformat())]

    def _query(self, start: str, end: str, offset: int, size: int) -> str:
        where = (f"{self.time_col}>='{start}T00:00:00.000' and "
                 f"{self.time_col}<'{(dt.date.fromisoformat(end) + dt.timedelta(days=1)).isoformat()}T00:00:00.000'")
        return urllib.parse.urlencode({"$where": where, "$order": f"{self.time_col},:id",
                                       "$limit": size, "$offset": offset})

    def _get(self, start: str, end: str, offset: int, size: int, attempt: int) -> str:
        if self.url.startswith("file://"):
            page = f"{self.url[len('file://'):].rstrip('/')}/{start}_{end}_{offset}"
            path = f"{page}.{attempt}.json"
            with open(path if os.path.exists(path) else f"{page}.json", encoding="utf-8") as f:
                return f.read()
        request = urllib.request.Request(f"{self.url}?{self._query(start, end, offset, size)}",
                                         headers={"User-Agent": self.user_agent})
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            if response.status != 200:
                raise FetchError(f"status {response.status}")
            return response.read().decode("utf-8")

    def _page(self, start: str, end: str, offset: int, size: int) -> list[dict]:
        """The records from ``offset`` on; repeated until the answer is whole."""
        for attempt in range(self.retries + 1):
            if attempt:
                time.sleep(min(60, self.retry_delay * 2 ** (attempt - 1)))
            try:
                page = json.loads(self._get(start, end, offset, size, attempt))
            except (OSError, ValueError, FetchError, http.client.HTTPException) as exc:
                problem = repr(exc)
                continue
            if isinstance(page, list) and all(isinstance(record, dict) for record in page):
                return page
            problem = str(page)
        raise FetchError(f"window {start}..{end}, from record {offset}: {problem[:200]}")

    def read(self, partition: FetchWindow):
        offset, window = 0, (partition.start, partition.end)
        count = (None,) if self.closing_rows else ()
        while True:
            size = self.page_size if self.limit is None else min(self.page_size, self.limit - offset)
            if size <= 0:
                return
            page = self._page(*window, offset, size)[:size]
            if not page:
                break
            for record in page:
                yield tuple(_text(record.get(c)) for c in CALL_FIELDS) + window + count
            offset += len(page)
        if self.closing_rows:
            yield (None,) * len(CALL_FIELDS) + window + (offset,)


class CallApiDataSource(DataSource):
    """``format("callapi")``: call records fetched per date window on executors."""

    @classmethod
    def name(cls) -> str:
        return "callapi"

    def schema(self) -> str:
        closing = self.options.get("closing_rows", "false").lower() == "true"
        return SCHEMA_DDL + ", window_records long" * closing

    def reader(self, schema) -> DataSourceReader:
        return CallApiReader(self.options)


def register(spark) -> None:
    """Make ``format("callapi")`` available in this session."""
    from calltrail.session import ship_package

    ship_package(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(CallApiDataSource)
