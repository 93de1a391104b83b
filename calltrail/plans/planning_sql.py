"""DuckDB statements of the planning jobs (test oracles)."""

from calltrail.plans.calls_sql import CLEAN_CALLS_SQL, parse_time_sql
from calltrail.plans.quality_sql import missing_sql


def _seconds(column: str) -> str:
    return f"CAST(epoch(date_trunc('second', {parse_time_sql(column)})) AS BIGINT)"


WAITING_TIME_CURVE_SQL = f"""
WITH times AS (SELECT priority, {_seconds('create_time_incident')} AS c, {_seconds('arrival_time_primary_unit')} AS a,
                      {_seconds('closed_time_incident')} AS z FROM ({CLEAN_CALLS_SQL})),
waits AS (SELECT priority, coalesce(a, z) - c AS waited_seconds, a IS NOT NULL AS served FROM times WHERE coalesce(a, z) >= c),
counts AS (SELECT priority, waited_seconds, count(*) AS n, count(*) FILTER (WHERE served) AS arrived FROM waits GROUP BY ALL),
risks AS (SELECT *, sum(n) OVER (PARTITION BY priority ORDER BY waited_seconds DESC) AS at_risk FROM counts)
SELECT priority, waited_seconds, CAST(at_risk AS BIGINT) AS at_risk, arrived,
       product(1 - arrived / at_risk) OVER (PARTITION BY priority ORDER BY waited_seconds) AS still_waiting
FROM risks WHERE arrived > 0
"""

# Every call is compared with all later ones at its address.
FOLLOWUP_CALL_PATTERNS_SQL = f"""
WITH placed AS (SELECT incident_type_id AS type, {_seconds('create_time_incident')} AS t,
                       upper(trim(regexp_replace(address_x, '\\s+', ' ', 'g'))) AS place FROM ({CLEAN_CALLS_SQL})),
calls AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM placed WHERE type IS NOT NULL AND t IS NOT NULL AND place <> '' AND NOT {missing_sql('place')}),
pairs AS (SELECT DISTINCT a.id, a.type AS first_type, b.type AS next_type FROM calls a JOIN calls b ON a.place = b.place AND b.t > a.t AND b.t <= a.t + 604800),
usual AS (SELECT next_type, count(*) / (SELECT count(*) FROM calls) AS usual FROM pairs GROUP BY 1),
firsts AS (SELECT type AS first_type, count(*) AS calls FROM calls GROUP BY 1)
SELECT first_type, next_type, calls, count(*) AS followed, usual, count(*) / calls / usual AS lift
FROM pairs JOIN usual USING (next_type) JOIN firsts USING (first_type) GROUP BY first_type, next_type, calls, usual
"""
