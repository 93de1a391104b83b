"""DuckDB statements of the data-quality jobs (test oracles)."""

from calltrail.plans.calls_sql import CLEAN_CALLS_SQL, _FIELDS

_NAN = r"regexp_full_match({c}, '(?i)\s*[+-]?nan\s*')"


def missing_sql(col: str) -> str:
    """The shared missing rule in SQL (NULL-only for time columns)."""
    if "time" in col:
        return f"({col} IS NULL)"
    return f"({col} IS NULL OR {_NAN.format(c=col)} OR contains({col}, 'N/A'))"


TABLE_SHAPE_SQL = "SELECT count(*) AS row_count, CAST(19 AS INT) AS column_count FROM call_events"


def _describe(c: str) -> str:
    num = f"CASE WHEN isfinite(TRY_CAST({c} AS DOUBLE)) THEN TRY_CAST({c} AS DOUBLE) END"
    return (f"SELECT '{c}' AS column_name, count({c}) AS n, avg({num}) AS mean, stddev_samp({num}) AS stddev, "
            f"min({c}) AS min_text, max({c}) AS max_text FROM call_events")


DESCRIBE_COORDINATES_SQL = _describe("longitude_x") + " UNION ALL " + _describe("latitude_x")

MISSING_VALUE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {missing_sql(c)}) / count(*) AS missing_fraction "
    f"FROM call_events"
    for c in _FIELDS.split(", ")
)

MISSING_COLUMNS_ABOVE_THRESHOLD_SQL = f"""
SELECT column_name, missing_fraction, contains(column_name, 'time') AS is_time
FROM ({MISSING_VALUE_REPORT_SQL}) WHERE missing_fraction >= 0.02
"""

MISSING_ROWS_OF_COLUMN_SQL = f"""
SELECT event_number, create_time_incident, district, beat, cpd_neighborhood, create_time_incident_year
FROM ({CLEAN_CALLS_SQL}) WHERE {missing_sql('cpd_neighborhood')}
"""

MISSING_SHARE_BY_GROUP_SQL = f"""
WITH m AS ({MISSING_ROWS_OF_COLUMN_SQL})
SELECT district, beat, create_time_incident_year,
  ((count(event_number) * 2000 + (SELECT count(*) FROM m)) // (2 * (SELECT count(*) FROM m))) / 1000.0 AS share
FROM m GROUP BY ALL
"""

MISSING_BY_YEAR_SQL = f"""
WITH m AS ({MISSING_ROWS_OF_COLUMN_SQL})
SELECT create_time_incident_year,
  ((count(event_number) * 20000 + (SELECT count(*) FROM m)) // (2 * (SELECT count(*) FROM m))) / 100.0 AS pct
FROM m GROUP BY ALL
"""


def _pivot_sql(keys: str) -> str:
    years = list(range(2019, 2027))
    cells = ", ".join(
        f"CASE WHEN count(*) FILTER (WHERE create_time_incident_year = {y}) > 0 "
        f"THEN count(event_number) FILTER (WHERE create_time_incident_year = {y}) END AS \"{y}\""
        for y in years)
    null_cell = ("CASE WHEN count(*) FILTER (WHERE create_time_incident_year IS NULL) > 0 "
                 "THEN count(event_number) FILTER (WHERE create_time_incident_year IS NULL) END AS \"null\"")
    return f"SELECT {keys}, {cells}, {null_cell} FROM ({MISSING_ROWS_OF_COLUMN_SQL}) GROUP BY {keys}"


MISSING_PIVOT_BY_DISTRICT_SQL = _pivot_sql("district")
MISSING_PIVOT_BY_DISTRICT_BEAT_SQL = _pivot_sql("district, beat")

_LABELLED = f"""(SELECT *, CAST(create_time_incident_year AS VARCHAR) || '-' || CAST(create_time_incident_month AS VARCHAR)
   AS create_time_incident_year_month FROM ({CLEAN_CALLS_SQL}))"""

MONTHLY_MISSING_RATE_TREND_SQL = " UNION ALL ".join(
    f"SELECT create_time_incident_year_month, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {missing_sql(c)}) AS missing, "
    f"count(*) FILTER (WHERE {missing_sql(c)}) / count(*) AS missing_fraction FROM {_LABELLED} GROUP BY 1"
    for c in ["address_x", "beat", "cpd_neighborhood", "community_council_neighborhood", "longitude_x", "latitude_x"]
)

NEGATIVE_DURATION_AUDIT_SQL = f"""
SELECT district, create_time_incident_year_month, count(*) AS calls,
  count(*) FILTER (WHERE dispatch_arrival_timedelta < 0) AS negative_dispatch_arrival,
  count(*) FILTER (WHERE create_closed_timedelta < 0 OR dispatch_arrival_timedelta < 0
                   OR create_dispatch_timedelta < 0 OR create_arrival_timedelta < 0) AS negative_any
FROM {_LABELLED} GROUP BY ALL
"""
