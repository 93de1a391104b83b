"""Column names and declared schemas of the call tables.

Nothing is inferred: every reader in the package passes one of these
schemas, so numeric-looking text (a priority of ``01``) stays text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The call fields as the API sends them, in API order.  All are nullable text.
CALL_FIELDS = [
    "event_number",
    "create_time_incident",
    "dispatch_time_primary_unit",
    "arrival_time_primary_unit",
    "closed_time_incident",
    "address_x",
    "disposition_text",
    "incident_type_id",
    "incident_type_desc",
    "priority",
    "priority_color",
    "beat",
    "district",
    "cpd_neighborhood",
    "community_council_neighborhood",
    "longitude_x",
    "latitude_x",
]

KEY = "event_number"
CREATE = "create_time_incident"
DISPATCH = "dispatch_time_primary_unit"
ARRIVAL = "arrival_time_primary_unit"
CLOSED = "closed_time_incident"
LONGITUDE = "longitude_x"
LATITUDE = "latitude_x"

# The four time fields; they count as missing only when NULL.
TIME_FIELDS = [CREATE, DISPATCH, ARRIVAL, CLOSED]

CALL_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CALL_FIELDS])

# Landed extracts: the call fields plus the extract number and landing time.
LANDED_SCHEMA = T.StructType(
    CALL_SCHEMA.fields
    + [
        T.StructField("load_batch", T.LongType(), True),
        T.StructField("loaded_at", T.TimestampType(), True),
    ]
)

# Calendar parts derived per time field, in column order.  The closed time
# has no year part.
TIME_PARTS = [
    (CREATE, ["year", "month", "day", "hour", "minute"]),
    (CLOSED, ["month", "day", "hour", "minute"]),
    (ARRIVAL, ["year", "month", "day", "hour", "minute"]),
    (DISPATCH, ["year", "month", "day", "hour", "minute"]),
]

# Response durations in minutes: name -> (start field, end field).
DURATIONS = {
    "create_closed_timedelta": (CREATE, CLOSED),
    "dispatch_arrival_timedelta": (DISPATCH, ARRIVAL),
    "create_dispatch_timedelta": (CREATE, DISPATCH),
    "create_arrival_timedelta": (CREATE, ARRIVAL),
}

YEAR_MONTH = "create_time_incident_year_month"
CREATE_YEAR = "create_time_incident_year"
CREATE_MONTH = "create_time_incident_month"

# The nine place, type and outcome dimensions of the monthly summary.
DIMENSIONS = [
    "address_x",
    "disposition_text",
    "incident_type_id",
    "priority",
    "beat",
    "district",
    "cpd_neighborhood",
    "community_council_neighborhood",
    "coordinates",
]

# Label columns of the summary: the year-month label and the nine dimensions.
LABELS = [YEAR_MONTH] + DIMENSIONS

COUNT_MEASURE = "num_incidents"
AVG_MEASURES = [f"avg_{name}" for name in DURATIONS]

SUMMARY_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in LABELS]
    + [T.StructField(COUNT_MEASURE, T.LongType(), True)]
    + [T.StructField(c, T.DoubleType(), True) for c in AVG_MEASURES]
)

API_RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType(), False),
    T.StructField("fetch_run", T.LongType(), False),
    T.StructField("run_date", T.StringType(), False),
    T.StructField("window_start", T.StringType(), False),
    T.StructField("window_end", T.StringType(), False),
    T.StructField("request_query", T.StringType(), False),
    T.StructField("attempt", T.IntegerType(), False),
    T.StructField("status_code", T.IntegerType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

LANDED_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType(), False),
    T.StructField("folder", T.StringType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("content", T.StringType(), False),
    T.StructField("size_bytes", T.LongType(), False),
    T.StructField("modified_at", T.TimestampType(), False),
])

PUBLISHED_DICTIONARY_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType(), False),
    T.StructField("collection", T.StringType(), False),
    T.StructField("id", T.LongType(), False),
    T.StructField("value", T.StringType(), True),
    T.StructField("published_at", T.TimestampType(), False),
])

TABLE_SCHEMAS = {
    "call_events": LANDED_SCHEMA,
    "api_responses": API_RESPONSE_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
    "published_dictionary": PUBLISHED_DICTIONARY_SCHEMA,
}
