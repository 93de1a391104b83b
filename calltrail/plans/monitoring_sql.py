"""DuckDB statements of the monitoring jobs (test oracles)."""

from calltrail.plans.calls_sql import CLEAN_CALLS_SQL, parse_time_sql
from calltrail.plans.quality_sql import missing_sql
from calltrail.schema import CALL_FIELDS

_CALLS = f"""(SELECT *, row_number() OVER () AS id, {parse_time_sql('create_time_incident')} AS opened,
    {parse_time_sql('closed_time_incident')} AS closed FROM ({CLEAN_CALLS_SQL}))"""

_NUMBER = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"


def _coordinate(column: str) -> str:
    value = f"CASE WHEN regexp_full_match({column}, {_NUMBER}) THEN TRY_CAST({column} AS DECIMAL(28,18)) END"
    return f"nullif({value}, 0)"


# Every pair of calls is compared, then links are followed as far as they lead.
LINKED_INCIDENT_CALLS_SQL = f"""
WITH RECURSIVE calls AS MATERIALIZED (SELECT event_number AS e, incident_type_id AS type, opened AS t, {_coordinate('longitude_x')} AS x,
       {_coordinate('latitude_x')} AS y FROM {_CALLS} WHERE event_number IS NOT NULL),
links AS MATERIALIZED (SELECT DISTINCT a.e AS a, b.e AS b FROM calls a JOIN calls b ON a.type = b.type AND abs(a.x - b.x) <= 0.005
          AND abs(a.y - b.y) <= 0.005 AND a.t - b.t BETWEEN INTERVAL '-30' MINUTE AND INTERVAL 30 MINUTE),
reached AS (SELECT DISTINCT e, e AS other FROM calls UNION SELECT reached.e, links.b FROM reached JOIN links ON links.a = reached.other),
incidents AS (SELECT e, min(other) AS incident FROM reached GROUP BY e)
SELECT e AS event_number, incident, count(*) OVER (PARTITION BY incident) AS reports FROM incidents
"""

# Each call in each hour it touches; the most calls are open when one of them opens or at the full hour.
CONCURRENT_OPEN_CALLS_SQL = f"""
WITH calls AS (SELECT id, district, date_trunc('second', opened) AS o, date_trunc('second', closed) AS c FROM {_CALLS}),
parts AS MATERIALIZED (SELECT id, district, hour, greatest(o, hour) AS a, least(c, hour + INTERVAL 1 HOUR) AS b
          FROM (SELECT *, unnest(generate_series(date_trunc('hour', o), date_trunc('hour', c - INTERVAL 1 SECOND), INTERVAL 1 HOUR)) AS hour
                FROM calls WHERE c > o)),
levels AS (SELECT x.district, x.hour, x.id, count(*) AS level FROM parts x JOIN parts y
           ON x.district = y.district AND x.hour = y.hour AND y.a <= x.a AND x.a < y.b GROUP BY ALL)
SELECT parts.district, parts.hour, max(level) AS peak_open, CAST(sum(epoch(b) - epoch(a)) AS BIGINT) AS open_seconds
FROM parts JOIN levels USING (district, hour, id) GROUP BY ALL
"""

CALL_VOLUME_ALERTS_SQL = f"""
WITH calls AS MATERIALIZED (SELECT district, incident_type_id AS type, CAST(opened AS DATE) AS day FROM {_CALLS} WHERE opened IS NOT NULL),
daily AS (SELECT district, type, day, count(*) AS n FROM calls GROUP BY ALL),
judged AS (SELECT d.district, d.type, d.day, d.n, coalesce(sum(b.n), 0) AS s, coalesce(sum(b.n * b.n), 0) AS q
  FROM daily d LEFT JOIN daily b ON b.district IS NOT DISTINCT FROM d.district AND b.type IS NOT DISTINCT FROM d.type
    AND b.day IN ({", ".join(f"d.day - {7 * week}" for week in range(1, 9))}) GROUP BY ALL)
SELECT district, type AS incident_type_id, day, n AS calls, s / 8 AS usual FROM judged
WHERE n >= 3 AND day >= (SELECT min(day) FROM calls) + 56 AND 8 * n > s AND (8 * n - s) * (8 * n - s) > 9 * (8 * q - s * s)
"""

_PLACES = ["beat", "district", "cpd_neighborhood", "community_council_neighborhood"]


def _usual(column: str) -> str:
    return f"""(SELECT {column} FROM calls o WHERE o.place = c.place AND NOT {missing_sql('o.' + column)}
                GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


FILL_MISSING_PLACES_SQL = f"""
WITH calls AS MATERIALIZED (SELECT *, CASE WHEN NOT {missing_sql('address_x')} THEN nullif(upper(trim(regexp_replace(address_x, '\\s+', ' ', 'g'))), '') END
  AS place FROM {_CALLS}),
usual AS (SELECT *, {", ".join(f"CASE WHEN {missing_sql('c.' + p)} THEN {_usual(p)} END AS new_{p}" for p in _PLACES)} FROM calls c)
SELECT event_number, create_time_incident, address_x, {", ".join(f"coalesce(new_{p}, {p}) AS {p}" for p in _PLACES)},
  {" + ".join(f"CAST(new_{p} IS NOT NULL AS INT)" for p in _PLACES)} AS filled FROM usual
"""

API_FIELD_INVENTORY_SQL = f"""
WITH bodies AS (SELECT response_id, run_date, CAST(body AS JSON) AS body FROM api_responses WHERE status_code = 200 AND json_valid(body)),
records AS (SELECT run_date, row_number() OVER () AS id, record FROM (SELECT run_date, unnest(CAST(body AS JSON[])) AS record FROM bodies
            WHERE json_type(body) = 'ARRAY') WHERE json_type(record) = 'OBJECT'),
fields AS (SELECT DISTINCT id, run_date, unnest(json_keys(record)) AS field, record FROM records),
typed AS (SELECT id, run_date, field, json_type(json_extract(record, '$."' || field || '"')) AS t FROM fields)
SELECT field, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
         WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS json_type, count(*) AS records, min(run_date) AS first_run_date,
       max(run_date) AS last_run_date, field IN ({", ".join(f"'{c}'" for c in CALL_FIELDS)}) AS declared
FROM typed GROUP BY ALL
"""
