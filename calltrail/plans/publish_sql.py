"""DuckDB statements of the dictionary and publishing jobs (test oracles)."""

from calltrail.plans.calls_sql import CLEAN_CALLS_SQL, MONTHLY_SUMMARY_SQL, summary_as_of_sql

_LABELS = ["create_time_incident_year_month", "address_x", "disposition_text", "incident_type_id",
           "priority", "beat", "district", "cpd_neighborhood", "community_council_neighborhood", "coordinates"]
_DIMS = _LABELS[1:]


def _distinct(source: str, cols: list[str]) -> str:
    return " UNION ".join(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM {source}" for c in cols)


_CLEAN_LABELLED = f"""(SELECT *, CAST(create_time_incident_year AS VARCHAR) || '-' || CAST(create_time_incident_month AS VARCHAR)
   AS create_time_incident_year_month FROM ({CLEAN_CALLS_SQL}))"""

DISTINCT_DIMENSION_VALUES_SQL = _distinct(_CLEAN_LABELLED, _LABELS + ["create_time_incident_year"])

_SUMMARY = f"({MONTHLY_SUMMARY_SQL})"
_SUMMARY_VALUES = _distinct(_SUMMARY, _LABELS)

RANKED_DIMENSION_DICTIONARY_SQL = f"""
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value DESC NULLS LAST) AS INT) AS id, value
FROM ({_SUMMARY_VALUES})
"""

PUBLISH_DIMENSION_DICTIONARIES_SQL = f"""
SELECT column_name, CAST(row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS LAST) - 1 AS INT) AS id, value
FROM ({_SUMMARY_VALUES})
"""

_ENCODE_JOINS = " ".join(
    f"LEFT JOIN (SELECT id, value FROM dict WHERE column_name = '{d}') d_{d} ON s.{d} IS NOT DISTINCT FROM d_{d}.value"
    for d in _DIMS)

ENCODE_SUMMARY_DIMENSIONS_SQL = f"""
WITH dict AS ({RANKED_DIMENSION_DICTIONARY_SQL})
SELECT s.create_time_incident_year_month, {", ".join(f"d_{d}.id AS {d}_id" for d in _DIMS)},
  s.num_incidents, s.avg_create_closed_timedelta, s.avg_dispatch_arrival_timedelta,
  s.avg_create_dispatch_timedelta, s.avg_create_arrival_timedelta
FROM {_SUMMARY} s {_ENCODE_JOINS}
"""

YEAR_MONTH_TO_DATE_SQL = f"""
SELECT DISTINCT create_time_incident_year_month,
  CAST(strptime(create_time_incident_year_month || '-1', '%Y-%m-%d') AS TIMESTAMP) AS month_start
FROM {_SUMMARY}
"""

_ORDER = ("TRY_CAST(split_part(create_time_incident_year_month, '-', 1) AS INT) ASC NULLS FIRST, "
          "TRY_CAST(split_part(create_time_incident_year_month, '-', 2) AS INT) ASC NULLS FIRST, "
          + ", ".join(f"{d} ASC NULLS FIRST" for d in _DIMS))

_SUMMARY_COLS = ", ".join(_LABELS + ["num_incidents", "avg_create_closed_timedelta", "avg_dispatch_arrival_timedelta",
                                     "avg_create_dispatch_timedelta", "avg_create_arrival_timedelta"])

SUMMARY_PREVIEW_TOP_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS INT) AS position, {_SUMMARY_COLS}
FROM {_SUMMARY} ORDER BY {_ORDER} LIMIT 5
"""

PUBLISH_SUMMARY_CHUNKS_SQL = f"""
SELECT CAST((row_number() OVER (ORDER BY {_ORDER}) - 1) // 50000 AS INT) AS chunk_id, {_SUMMARY_COLS}
FROM {_SUMMARY}
"""

PUBLISHED_ROW_LINEAGE_SQL = f"""
WITH placed AS (SELECT *, row_number() OVER (ORDER BY {_ORDER}) - 1 AS i FROM {_SUMMARY})
SELECT c.event_number, c.create_time_incident, CAST(i // 50000 AS INT) AS chunk_id, CAST(i % 50000 + 1 AS INT) AS position
FROM {_CLEAN_LABELLED} c JOIN placed p ON {" AND ".join(f"c.{name} IS NOT DISTINCT FROM p.{name}" for name in _LABELS)}
"""

READ_PUBLISHED_COLLECTION_SQL = "SELECT collection, id, value, published_at FROM published_dictionary"

LATEST_PUBLISHED_DICTIONARY_SQL = """
WITH d AS (SELECT *, CAST(timezone('UTC', published_at) AS DATE) AS run_day FROM published_dictionary),
latest AS (SELECT collection, max(run_day) AS run_day FROM d GROUP BY collection)
SELECT DISTINCT collection, id, value FROM d JOIN latest USING (collection, run_day)
"""

_CURRENT = f"(SELECT * FROM ({DISTINCT_DIMENSION_VALUES_SQL}) WHERE column_name <> 'create_time_incident_year')"

DICTIONARY_DRIFT_SQL = f"""
WITH cur AS (SELECT DISTINCT column_name, value FROM {_CURRENT}),
pub AS (SELECT DISTINCT collection AS column_name, value FROM ({LATEST_PUBLISHED_DICTIONARY_SQL}))
SELECT coalesce(cur.column_name, pub.column_name) AS column_name,
  count(*) FILTER (WHERE cur.column_name IS NOT NULL AND pub.column_name IS NOT NULL) AS in_both,
  count(*) FILTER (WHERE pub.column_name IS NULL) AS only_current,
  count(*) FILTER (WHERE cur.column_name IS NULL) AS only_published
FROM cur FULL OUTER JOIN pub ON cur.column_name = pub.column_name AND cur.value IS NOT DISTINCT FROM pub.value
GROUP BY 1
"""

STABLE_DICTIONARY_UPSERT_SQL = f"""
WITH pubraw AS (SELECT collection AS column_name, id, value FROM ({LATEST_PUBLISHED_DICTIONARY_SQL})),
smallest AS (SELECT column_name, value, min(id) AS id FROM pubraw GROUP BY ALL),
owners AS (SELECT column_name, id, min(value) AS owner FROM smallest GROUP BY ALL),
pub AS (SELECT s.column_name, s.value, s.id, s.value IS NOT DISTINCT FROM o.owner AS owns
        FROM smallest s JOIN owners o USING (column_name, id)),
cur AS (SELECT DISTINCT column_name, value FROM {_CURRENT}),
mx AS (SELECT column_name, max(id) AS mx FROM pubraw GROUP BY ALL),
both_ AS (SELECT coalesce(pub.column_name, cur.column_name) AS column_name,
            CASE WHEN pub.column_name IS NOT NULL THEN pub.value ELSE cur.value END AS value,
            pub.id, coalesce(pub.owns, false) AS owns, cur.column_name IS NOT NULL AS is_cur
          FROM pub FULL OUTER JOIN cur ON pub.column_name = cur.column_name AND pub.value IS NOT DISTINCT FROM cur.value)
SELECT column_name, value, id, 'kept' AS status FROM both_ WHERE is_cur AND owns
UNION ALL SELECT column_name, value, id, 'retired' FROM both_ WHERE NOT is_cur
UNION ALL SELECT b.column_name, b.value,
  coalesce(mx.mx, -1) + row_number() OVER (PARTITION BY b.column_name ORDER BY b.value ASC NULLS LAST), 'new'
FROM both_ b LEFT JOIN mx USING (column_name) WHERE is_cur AND NOT owns
"""


def _manifest(day: str) -> str:
    summary = f"({summary_as_of_sql(day)})"
    chunks = f"SELECT (row_number() OVER (ORDER BY {_ORDER}) - 1) // 50000 AS chunk FROM {summary}"
    return f"""SELECT DATE '{day}' AS run_date, 'summary' AS store, 'chunk_' || chunk AS collection, count(*) AS documents FROM ({chunks}) GROUP BY ALL
        UNION ALL SELECT DATE '{day}', 'dictionaries', column_name, count(*) FROM ({_distinct(summary, _LABELS)}) GROUP BY ALL"""


# What each publication leaves in the stores: chunks of 50,000 rows, and a document for each distinct label value.
PUBLICATION_MANIFEST_SQL = " UNION ALL ".join(_manifest(day) for day in ("2027-01-08", "2022-12-31"))
