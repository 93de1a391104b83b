"""DuckDB statements of the call jobs, over views named after the tables.

They state the same results in plain SQL and serve as test oracles.  Text
times are parsed with the same rule as the jobs; durations and means are
computed from whole seconds.
"""

_FIELDS = (
    "event_number, create_time_incident, dispatch_time_primary_unit, "
    "arrival_time_primary_unit, closed_time_incident, address_x, disposition_text, "
    "incident_type_id, incident_type_desc, priority, priority_color, beat, district, "
    "cpd_neighborhood, community_council_neighborhood, longitude_x, latitude_x"
)

_TIME_RE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"


def parse_time_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, '{_TIME_RE}') "
            f"THEN TRY_CAST(replace({col}, 'T', ' ') AS TIMESTAMP) END")


def _secs(ts: str) -> str:
    return f"CAST(epoch(date_trunc('second', {ts})) AS BIGINT)"


# Newest version of each event, all ties kept, from distinct records.
LATEST_CALL_VERSIONS_SQL = f"""
WITH recs AS (SELECT DISTINCT {_FIELDS} FROM call_events),
ranked AS (SELECT *, max(create_time_incident) OVER (PARTITION BY event_number) AS mx FROM recs)
SELECT {_FIELDS} FROM ranked WHERE create_time_incident IS NOT DISTINCT FROM mx
"""

# The clean-call table: latest versions with a district, enriched.
CLEAN_CALLS_SQL = f"""
WITH latest AS ({LATEST_CALL_VERSIONS_SQL}),
kept AS (SELECT * FROM latest WHERE district IS NOT NULL),
parsed AS (
  SELECT *, {parse_time_sql('create_time_incident')} AS ct,
            {parse_time_sql('dispatch_time_primary_unit')} AS dt,
            {parse_time_sql('arrival_time_primary_unit')} AS art,
            {parse_time_sql('closed_time_incident')} AS cl
  FROM kept)
SELECT {_FIELDS},
  CAST(year(ct) AS INT) AS create_time_incident_year, CAST(month(ct) AS INT) AS create_time_incident_month,
  CAST(day(ct) AS INT) AS create_time_incident_day, CAST(hour(ct) AS INT) AS create_time_incident_hour,
  CAST(minute(ct) AS INT) AS create_time_incident_minute,
  CAST(month(cl) AS INT) AS closed_time_incident_month, CAST(day(cl) AS INT) AS closed_time_incident_day,
  CAST(hour(cl) AS INT) AS closed_time_incident_hour, CAST(minute(cl) AS INT) AS closed_time_incident_minute,
  CAST(year(art) AS INT) AS arrival_time_primary_unit_year, CAST(month(art) AS INT) AS arrival_time_primary_unit_month,
  CAST(day(art) AS INT) AS arrival_time_primary_unit_day, CAST(hour(art) AS INT) AS arrival_time_primary_unit_hour,
  CAST(minute(art) AS INT) AS arrival_time_primary_unit_minute,
  CAST(year(dt) AS INT) AS dispatch_time_primary_unit_year, CAST(month(dt) AS INT) AS dispatch_time_primary_unit_month,
  CAST(day(dt) AS INT) AS dispatch_time_primary_unit_day, CAST(hour(dt) AS INT) AS dispatch_time_primary_unit_hour,
  CAST(minute(dt) AS INT) AS dispatch_time_primary_unit_minute,
  longitude_x || ', ' || latitude_x AS coordinates,
  ({_secs('cl')} - {_secs('ct')}) / 60.0 AS create_closed_timedelta,
  ({_secs('art')} - {_secs('dt')}) / 60.0 AS dispatch_arrival_timedelta,
  ({_secs('dt')} - {_secs('ct')}) / 60.0 AS create_dispatch_timedelta,
  ({_secs('art')} - {_secs('ct')}) / 60.0 AS create_arrival_timedelta
FROM parsed
"""


def _avg(name: str) -> str:
    s = f"sum(CAST(round({name} * 60) AS BIGINT))"
    n = f"count({name})"
    return (f"CASE WHEN {n} > 0 THEN CAST(sign({s}) AS BIGINT) * ((abs({s}) + 3 * {n}) // (6 * {n})) / 10.0 END"
            f" AS avg_{name}")


_LABELS = ("create_time_incident_year_month, address_x, disposition_text, incident_type_id, "
           "priority, beat, district, cpd_neighborhood, community_council_neighborhood, coordinates")

# The monthly summary over clean calls.
MONTHLY_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_CALLS_SQL}),
labelled AS (SELECT *, CAST(create_time_incident_year AS VARCHAR) || '-' || CAST(create_time_incident_month AS VARCHAR)
                       AS create_time_incident_year_month FROM clean)
SELECT {_LABELS}, count(event_number) AS num_incidents,
  {_avg('create_closed_timedelta')}, {_avg('dispatch_arrival_timedelta')},
  {_avg('create_dispatch_timedelta')}, {_avg('create_arrival_timedelta')}
FROM labelled GROUP BY ALL
"""


def summary_as_of_sql(as_of: str) -> str:
    """The monthly summary over rows landed before the day after ``as_of`` (UTC)."""
    body = MONTHLY_SUMMARY_SQL.replace(
        "FROM call_events", f"FROM (SELECT * FROM call_events WHERE loaded_at < TIMESTAMPTZ '{as_of} 00:00:00+00' "
                            f"+ INTERVAL 1 DAY)")
    return body


_L = ["create_time_incident_year_month", "address_x", "disposition_text", "incident_type_id", "priority", "beat",
      "district", "cpd_neighborhood", "community_council_neighborhood", "coordinates"]
_M = ["num_incidents", "avg_create_closed_timedelta", "avg_dispatch_arrival_timedelta",
      "avg_create_dispatch_timedelta", "avg_create_arrival_timedelta"]

# Per month label: rows added, removed, changed, unchanged between two refreshes.
SUMMARY_REFRESH_DIFF_SQL = f"""
WITH b AS ({summary_as_of_sql('2026-12-31')}), a AS ({summary_as_of_sql('2027-01-08')}),
j AS (SELECT b.create_time_incident_year_month AS bm, a.create_time_incident_year_month AS am,
        (b.rid IS NOT NULL) AS in_b, (a.rid IS NOT NULL) AS in_a,
        {" AND ".join(f"b.{m} IS NOT DISTINCT FROM a.{m}" for m in _M)} AS same
      FROM (SELECT *, 1 AS rid FROM b) b FULL OUTER JOIN (SELECT *, 1 AS rid FROM a) a
        ON {" AND ".join(f"b.{c} IS NOT DISTINCT FROM a.{c}" for c in _L)})
SELECT CASE WHEN in_b THEN bm ELSE am END AS create_time_incident_year_month,
  count(*) FILTER (WHERE NOT in_b) AS added, count(*) FILTER (WHERE NOT in_a) AS removed,
  count(*) FILTER (WHERE in_a AND in_b AND NOT same) AS changed,
  count(*) FILTER (WHERE in_a AND in_b AND same) AS unchanged
FROM j GROUP BY 1
"""

# When each clean record entered and left: the first landing of a greater create time of its event ends it.
CLEAN_CALLS_VALIDITY_SQL = f"""
WITH recs AS (SELECT {_FIELDS}, min(load_batch) AS valid_from FROM call_events GROUP BY ALL),
lives AS (SELECT *, min(valid_from) OVER (PARTITION BY event_number ORDER BY create_time_incident DESC NULLS LAST
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS valid_to FROM recs)
SELECT * FROM lives WHERE district IS NOT NULL AND (valid_to IS NULL OR valid_to > valid_from)
"""

VERSIONED_SUMMARY_SQL = " UNION ALL ".join(
    f"SELECT DATE '{day}' AS run_date, * FROM ({summary_as_of_sql(day)})" for day in ("2022-12-31", "2026-12-31", "2027-01-08"))

# The state at every month end, built anew from all rows landed by then, and compared with the one before.
MONTHLY_COUNT_REVISIONS_SQL = f"""
WITH recs AS (SELECT row_number() OVER () AS id, * FROM (SELECT {_FIELDS}, min(load_batch) AS landed FROM call_events GROUP BY ALL)),
ends AS (SELECT CAST(i AS INT) AS i, last_day(DATE '2019-01-01' + to_months(CAST(i AS INT))) AS as_of FROM range(97) r(i)),
known AS (SELECT i, id, event_number, create_time_incident AS c, district, {parse_time_sql('create_time_incident')} AS t
          FROM ends JOIN recs ON landed <= as_of - DATE '2019-01-01' WHERE event_number IS NOT NULL),
newest AS (SELECT *, max(c) OVER (PARTITION BY i, event_number) AS mx FROM known),
state AS MATERIALIZED (SELECT i, id, year(t) || '-' || month(t) AS label FROM newest WHERE c IS NOT DISTINCT FROM mx AND district IS NOT NULL),
moves AS (SELECT coalesce(s.i, p.i + 1) AS i, coalesce(s.label, p.label) AS label, s.id IS NOT NULL AS now, p.id IS NOT NULL AS before
          FROM state s FULL OUTER JOIN state p ON s.id = p.id AND s.i = p.i + 1)
SELECT label AS create_time_incident_year_month, as_of, count(*) FILTER (WHERE now) AS incidents,
       count(*) FILTER (WHERE NOT before) AS added, count(*) FILTER (WHERE NOT now) AS removed
FROM moves JOIN ends USING (i) GROUP BY ALL
"""
