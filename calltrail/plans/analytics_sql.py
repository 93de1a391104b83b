"""DuckDB statements of the exact analytics jobs (test oracles)."""

from calltrail.plans.calls_sql import CLEAN_CALLS_SQL, parse_time_sql

_CT = parse_time_sql("create_time_incident")
_CLEAN = f"(SELECT *, {_CT} AS ct, CAST(create_time_incident_year AS VARCHAR) || '-' || " \
         f"CAST(create_time_incident_month AS VARCHAR) AS create_time_incident_year_month FROM ({CLEAN_CALLS_SQL}))"

HOURLY_CALL_PROFILE_SQL = f"""
SELECT CAST(dayofweek(ct) + 1 AS INT) AS day_of_week, CAST(hour(ct) AS INT) AS hour, count(*) AS calls,
       avg(create_arrival_timedelta) AS avg_create_arrival
FROM {_CLEAN} WHERE ct IS NOT NULL GROUP BY ALL
"""

_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'"


def _nonzero(c: str) -> str:
    return f"(regexp_full_match({c}, {_DEC}) AND TRY_CAST({c} AS DECIMAL(38,18)) <> 0)"


GEO_GRID_CALL_DENSITY_SQL = f"""
SELECT create_time_incident_year, CAST(floor(CAST(longitude_x AS DECIMAL(38,18)) * 100) AS BIGINT) AS lon_cell,
       CAST(floor(CAST(latitude_x AS DECIMAL(38,18)) * 100) AS BIGINT) AS lat_cell, count(*) AS calls
FROM {_CLEAN} WHERE ct IS NOT NULL AND {_nonzero('longitude_x')} AND {_nonzero('latitude_x')} GROUP BY ALL
"""

TOP_ADDRESSES_BY_DISTRICT_SQL = f"""
WITH c AS (SELECT district, address_x, count(*) AS calls FROM {_CLEAN} WHERE address_x IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY district ORDER BY calls DESC, address_x ASC) AS rank FROM c)
SELECT district, CAST(rank AS INT) AS rank, address_x, calls FROM r WHERE rank <= 10
"""

DISPOSITION_MIX_BY_TYPE_SQL = f"""
WITH c AS (SELECT incident_type_id, disposition_text, count(*) AS calls FROM {_CLEAN} GROUP BY ALL)
SELECT *, calls / sum(calls) OVER (PARTITION BY incident_type_id) AS share FROM c
"""

CALLS_PER_BEAT_ROLLING_28D_SQL = f"""
WITH d AS (SELECT beat, CAST(ct AS DATE) AS day, count(*) AS calls_day FROM {_CLEAN}
           WHERE beat IS NOT NULL AND ct IS NOT NULL GROUP BY ALL)
SELECT a.beat, a.day, a.calls_day, sum(b.calls_day) AS calls_28d
FROM d a JOIN d b ON a.beat = b.beat AND b.day BETWEEN a.day - 27 AND a.day GROUP BY ALL
"""

REPEAT_CALLS_SAME_ADDRESS_SQL = f"""
WITH c AS (SELECT address_x, ct FROM {_CLEAN} WHERE address_x IS NOT NULL AND ct IS NOT NULL),
f AS (SELECT address_x, ct, count(*) OVER (PARTITION BY address_x ORDER BY ct
        RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW) AS upto,
        count(*) OVER (PARTITION BY address_x ORDER BY ct RANGE BETWEEN CURRENT ROW AND CURRENT ROW) AS same
      FROM c)
SELECT address_x, count(*) AS calls, count(*) FILTER (WHERE upto - same > 0) AS repeat_calls FROM f GROUP BY 1
"""

INCIDENT_BURSTS_BY_ADDRESS_SQL = f"""
WITH c AS (SELECT address_x, ct FROM {_CLEAN} WHERE address_x IS NOT NULL AND ct IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ct) OVER (PARTITION BY address_x ORDER BY ct) IS NULL
                       OR ct - lag(ct) OVER (PARTITION BY address_x ORDER BY ct) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS brk FROM c),
s AS (SELECT *, sum(brk) OVER (PARTITION BY address_x ORDER BY ct ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT address_x, min(ct) AS burst_start, max(ct) AS burst_end, count(*) AS calls
FROM s GROUP BY address_x, sid HAVING count(*) >= 3
"""

DISTRICT_MONTH_ROLLUP_SQL = f"""
SELECT CASE grouping(district, create_time_incident_year_month) WHEN 0 THEN 'district_month'
            WHEN 1 THEN 'district' ELSE 'all' END AS level,
       district, create_time_incident_year_month, count(event_number) AS incidents,
       avg(create_arrival_timedelta) AS avg_create_arrival
FROM {_CLEAN} GROUP BY ROLLUP (district, create_time_incident_year_month)
"""

ARRIVAL_WITHIN_TARGET_BY_DISTRICT_SQL = f"""
SELECT district, create_time_incident_year_month, count(*) AS calls,
  count(*) FILTER (WHERE create_arrival_timedelta <= 10.0) AS within_target,
  count(*) FILTER (WHERE create_arrival_timedelta <= 10.0) / count(*) AS share
FROM {_CLEAN} WHERE create_arrival_timedelta IS NOT NULL GROUP BY ALL
"""
