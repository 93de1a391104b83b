"""DuckDB statements of the extract and fetch jobs (test oracles)."""

from calltrail.plans.calls_sql import _FIELDS, parse_time_sql

_CT = parse_time_sql("create_time_incident")

CALLS_IN_DATE_RANGE_SQL = f"""
SELECT * FROM call_events
WHERE {_CT} >= TIMESTAMP '2024-01-01 00:00:00' AND {_CT} < TIMESTAMP '2024-04-01 00:00:00'
"""

CODE_CONSISTENCY_SQL = """
WITH pairs AS (
  SELECT 'incident_type' AS kind, incident_type_id AS code, incident_type_desc AS label FROM call_events
  UNION ALL SELECT 'priority', priority, priority_color FROM call_events)
SELECT kind, code, count(*) AS rows, count(DISTINCT label) AS labels,
       count(*) FILTER (WHERE label IS NULL) AS null_labels
FROM pairs WHERE code IS NOT NULL GROUP BY ALL
"""

CALL_VERSION_HISTORY_SQL = f"""
WITH recs AS (SELECT {_FIELDS}, min(load_batch) AS fb, max(load_batch) AS lb FROM call_events
              WHERE event_number IS NOT NULL GROUP BY ALL),
ev AS (SELECT event_number, count(*) AS versions, min(create_time_incident) AS first_create,
              max(create_time_incident) AS last_create, min(fb) AS first_batch, max(lb) AS last_batch
       FROM recs GROUP BY 1),
ties AS (SELECT r.event_number, count(*) AS latest_ties, bool_or(r.district IS NOT NULL) AS latest_has_district
         FROM recs r JOIN ev USING (event_number) WHERE r.create_time_incident = ev.last_create GROUP BY 1)
SELECT event_number, versions, first_create, last_create, coalesce(latest_ties, 0) AS latest_ties,
       coalesce(latest_has_district, false) AS latest_has_district, first_batch, last_batch
FROM ev LEFT JOIN ties USING (event_number)
"""

EXTRACT_DUPLICATE_REPORT_SQL = f"""
WITH pb AS (SELECT {_FIELDS}, load_batch, count(*) AS n FROM call_events GROUP BY ALL),
f AS (SELECT *, min(load_batch) OVER (PARTITION BY {_FIELDS}) AS first_batch FROM pb)
SELECT load_batch, sum(n)::BIGINT AS rows, (sum(n) - count(*))::BIGINT AS exact_repeats,
       coalesce(sum(n) FILTER (WHERE load_batch > first_batch), 0)::BIGINT AS relanded
FROM f GROUP BY 1
"""

_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"


def _bad_coord(c: str) -> str:
    return (f"({c} IS NOT NULL AND (NOT regexp_full_match({c}, {_DEC}) "
            f"OR TRY_CAST({c} AS DECIMAL(38,18)) = 0))")


_REASONS = [
    ("null_event_number", "event_number IS NULL"),
    ("bad_create_time", f"{_CT} IS NULL"),
    ("bad_dispatch_time", f"dispatch_time_primary_unit IS NOT NULL AND {parse_time_sql('dispatch_time_primary_unit')} IS NULL"),
    ("bad_arrival_time", f"arrival_time_primary_unit IS NOT NULL AND {parse_time_sql('arrival_time_primary_unit')} IS NULL"),
    ("bad_closed_time", f"closed_time_incident IS NOT NULL AND {parse_time_sql('closed_time_incident')} IS NULL"),
    ("arrival_before_dispatch", f"coalesce({parse_time_sql('arrival_time_primary_unit')} < "
                                f"{parse_time_sql('dispatch_time_primary_unit')}, false)"),
    ("bad_coordinates", f"{_bad_coord('longitude_x')} OR {_bad_coord('latitude_x')}"),
    ("missing_district", "district IS NULL"),
]

RAW_CALL_VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT load_batch, '{name}' AS reason, count(*) AS rows FROM call_events WHERE {cond} GROUP BY 1"
    for name, cond in _REASONS)

LATE_LANDING_BY_MONTH_SQL = f"""
WITH d AS (SELECT {_CT} AS ct, CAST(timezone('UTC', loaded_at) AS DATE) AS landed FROM call_events)
SELECT CAST(year(ct) AS VARCHAR) || '-' || CAST(month(ct) AS VARCHAR) AS create_time_incident_year_month,
  count(*) AS rows, count(*) FILTER (WHERE landed - CAST(ct AS DATE) > 1) AS late_rows,
  CAST(max(landed - CAST(ct AS DATE)) AS INT) AS max_lag_days
FROM d WHERE ct IS NOT NULL GROUP BY 1
"""

ADDRESS_VARIANTS_SQL = """
WITH n AS (SELECT address_x, upper(trim(regexp_replace(address_x, '\\s+', ' ', 'g'))) AS normal_address FROM call_events
           WHERE address_x IS NOT NULL)
SELECT normal_address, count(DISTINCT address_x) AS variants, count(*) AS rows FROM n GROUP BY 1
HAVING count(DISTINCT address_x) >= 2
"""

RAW_CALLS_CSV_ROUNDTRIP_SQL = "SELECT * FROM call_events"

# Fetch windows for every run: month ends between 2019-01-01 and the run date.
_PLAN = """
WITH runs AS (SELECT DISTINCT fetch_run, CAST(run_date AS DATE) AS rd FROM api_responses),
ends AS (SELECT fetch_run, rd, list_filter(
           list_transform(generate_series(DATE '2019-01-01', date_trunc('month', rd)::DATE, INTERVAL 1 MONTH),
                          lambda m: last_day(m)), lambda e: e >= DATE '2019-01-01' AND e <= rd) AS e FROM runs),
idx AS (SELECT fetch_run, rd, e, len(e) AS k, unnest(generate_series(1, greatest(len(e) - 1, 1))) AS i FROM ends)
SELECT fetch_run, CAST(i AS INT) AS window_no,
  CASE WHEN k < 2 OR i = 1 THEN DATE '2019-01-01' ELSE CAST(e[i] + INTERVAL 1 DAY AS DATE) END AS window_start,
  CASE WHEN k < 2 OR i + 1 = k THEN rd ELSE e[i + 1] END AS window_end
FROM idx
"""

FETCH_WINDOW_PLAN_SQL = _PLAN

FETCH_COVERAGE_GAPS_SQL = f"""
WITH plan AS ({_PLAN}),
fetched AS (SELECT DISTINCT fetch_run, CAST(window_start AS DATE) AS window_start, CAST(window_end AS DATE) AS window_end
            FROM api_responses),
j AS (SELECT coalesce(p.fetch_run, f.fetch_run) AS fetch_run, p.fetch_run IS NOT NULL AS planned,
             f.fetch_run IS NOT NULL AS fetched
      FROM plan p FULL OUTER JOIN fetched f
        ON p.fetch_run = f.fetch_run AND p.window_start = f.window_start AND p.window_end = f.window_end)
SELECT fetch_run, count(*) FILTER (WHERE planned) AS planned, count(*) FILTER (WHERE fetched) AS fetched,
  count(*) FILTER (WHERE planned AND NOT fetched) AS missing, count(*) FILTER (WHERE fetched AND NOT planned) AS unplanned
FROM j GROUP BY 1
"""

_KEYS = [c.strip() for c in _FIELDS.split(",")]
_STRUCT = "[{" + ", ".join(f'"{c}": "VARCHAR"' for c in _KEYS) + "}]"

_PARSED = f"""
WITH r AS (SELECT *, status_code = 200 AND json_valid(body)
  AND json_type(CASE WHEN json_valid(body) THEN body ELSE 'null' END) = 'ARRAY' AS ok FROM api_responses)
"""

PARSE_CALL_RECORDS_SQL = _PARSED + f"""
SELECT response_id, false AS bad_body, {", ".join(f"rec.{c} AS {c}" for c in _KEYS)}
FROM (SELECT response_id, unnest(from_json(CASE WHEN ok THEN body ELSE '[]' END, '{_STRUCT}')) AS rec FROM r WHERE ok)
UNION ALL
SELECT response_id, true AS bad_body, {", ".join(f"NULL::VARCHAR AS {c}" for c in _KEYS)}
FROM r WHERE status_code = 200 AND NOT ok
"""

_CHOSEN = _PARSED + """,
ch AS (SELECT fetch_run, window_start, window_end, max(attempt) FILTER (WHERE ok) AS chosen,
          count(*) AS attempts, count(*) FILTER (WHERE status_code <> 200) AS error_attempts,
          count(*) FILTER (WHERE status_code = 200 AND NOT ok) AS bad_bodies
       FROM r GROUP BY ALL),
recs AS (SELECT r.fetch_run, r.window_start, r.window_end, unnest(from_json(CASE WHEN r.ok THEN r.body ELSE '[]' END, '""" + _STRUCT + """')) AS rec
         FROM r JOIN ch ON r.fetch_run = ch.fetch_run AND r.window_start = ch.window_start
                        AND r.window_end = ch.window_end AND r.attempt = ch.chosen
         WHERE r.ok)
"""

FETCH_CALLS_BY_WINDOW_SQL = _CHOSEN + f"""
SELECT fetch_run, window_start, {", ".join(f"rec.{c} AS {c}" for c in _KEYS)} FROM recs
"""

_RCT = parse_time_sql("rec.create_time_incident")

FETCH_WINDOW_RECONCILIATION_SQL = _CHOSEN + f""",
agg AS (SELECT fetch_run, window_start, window_end, count(*) AS records,
          count(DISTINCT rec.event_number) AS distinct_events,
          count(*) FILTER (WHERE {_RCT} IS NOT NULL AND NOT ({_RCT} >= CAST(window_start AS DATE)
                           AND {_RCT} < CAST(window_end AS DATE) + INTERVAL 1 DAY)) AS out_of_window
        FROM recs GROUP BY ALL)
SELECT ch.fetch_run, ch.window_start, ch.window_end, attempts, error_attempts, bad_bodies,
  CASE WHEN chosen IS NOT NULL THEN coalesce(records, 0) END AS records,
  CASE WHEN chosen IS NOT NULL THEN coalesce(distinct_events, 0) END AS distinct_events,
  CASE WHEN chosen IS NOT NULL THEN coalesce(out_of_window, 0) END AS out_of_window
FROM ch LEFT JOIN agg USING (fetch_run, window_start, window_end)
"""

LATEST_FETCH_SNAPSHOT_SQL = f"""
WITH rows_ AS ({FETCH_CALLS_BY_WINDOW_SQL}),
rd AS (SELECT DISTINCT fetch_run, run_date FROM api_responses),
j AS (SELECT rows_.*, rd.run_date FROM rows_ JOIN rd USING (fetch_run) WHERE event_number IS NOT NULL),
latest AS (SELECT event_number, max((run_date, fetch_run)) AS mx FROM j GROUP BY 1)
SELECT DISTINCT j.fetch_run, {", ".join(f"j.{c}" for c in _KEYS)}
FROM j JOIN latest USING (event_number) WHERE (j.run_date, j.fetch_run) = latest.mx
"""

LANDED_FILE_INVENTORY_SQL = """
SELECT folder,
  count(*) FILTER (WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))) AS data_files,
  count(*) FILTER (WHERE starts_with(file_name, '_')) AS marker_files,
  count(*) FILTER (WHERE starts_with(file_name, '.')) AS hidden_files,
  count(*) FILTER (WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.')) AND size_bytes = 0)
    AS empty_data_files,
  coalesce(sum(size_bytes) FILTER (WHERE NOT (starts_with(file_name, '_') OR starts_with(file_name, '.'))), 0)
    ::BIGINT AS data_bytes
FROM landed_files GROUP BY 1
"""

# Windows of one fetch for 2019-01-01 to 2027-01-08, joined to rows by create time.
TAG_FETCH_WINDOWS_SQL = f"""
WITH ends AS (SELECT list_filter(list_transform(
        generate_series(DATE '2019-01-01', DATE '2027-01-01', INTERVAL 1 MONTH), lambda m: last_day(m)),
        lambda e: e <= DATE '2027-01-08') AS e),
idx AS (SELECT e, len(e) AS k, unnest(generate_series(1, len(e) - 1)) AS i FROM ends),
w AS (SELECT CASE WHEN i = 1 THEN DATE '2019-01-01' ELSE CAST(e[i] + INTERVAL 1 DAY AS DATE) END AS window_start,
             CASE WHEN i + 1 = k THEN DATE '2027-01-08' ELSE e[i + 1] END AS window_end FROM idx),
r AS (SELECT event_number, create_time_incident, load_batch, {_CT} AS ct, row_number() OVER () AS rid
      FROM call_events)
SELECT event_number, create_time_incident, load_batch, w.window_start, w.window_end
FROM r LEFT JOIN w ON r.ct >= w.window_start AND r.ct < w.window_end + INTERVAL 1 DAY
"""

FETCH_RETRY_REPORT_SQL = """
WITH r AS (SELECT *, status_code = 200 AND json_valid(body)
             AND json_type(CASE WHEN json_valid(body) THEN body ELSE 'null' END) = 'ARRAY' AS ok FROM api_responses),
w AS (SELECT fetch_run, window_start, window_end, count(*) AS attempts,
        count(*) FILTER (WHERE status_code = 429) AS throttled,
        count(*) FILTER (WHERE status_code <> 200 AND status_code <> 429) AS server_errors,
        count(*) FILTER (WHERE status_code = 200 AND NOT ok) AS bad_bodies,
        CAST(floor(epoch(max(received_at))) AS BIGINT) - CAST(floor(epoch(min(received_at))) AS BIGINT) AS span_seconds
      FROM r GROUP BY ALL)
SELECT fetch_run, count(*) AS windows, count(*) FILTER (WHERE attempts > 1) AS retried_windows,
  sum(attempts)::BIGINT AS attempts, sum(throttled)::BIGINT AS throttled, sum(server_errors)::BIGINT AS server_errors,
  sum(bad_bodies)::BIGINT AS bad_bodies, max(span_seconds) AS max_retry_span_seconds
FROM w GROUP BY 1
"""
