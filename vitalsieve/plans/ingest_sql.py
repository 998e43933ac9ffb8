"""DuckDB reference queries for the ``ingest`` jobs."""

from vitalsieve.plans.shared_sql import (
    EXPORT_RECORDS,
    FIELD_LIST,
    HAS_KEYS,
    HEADER_COLUMNS,
    PASSES_SCREENING,
    PRESENT_FIELD_COUNT,
    TIME,
    each,
    explode_message_objects,
    parse_message_readings,
    parse_messages,
    trim_history,
    cast_fields,
)
from vitalsieve.schema import FIELDS

MESSAGE_TRIAGE = f"""
WITH held AS (
    SELECT topic, msg_partition, msg_offset, count(*) FILTER ({PASSES_SCREENING}) AS usable
    FROM {parse_message_readings("reading_messages")} GROUP BY ALL)
SELECT topic, msg_partition, msg_offset,
    CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
        WHEN objects IS NULL THEN 'malformed' WHEN objects = [] THEN 'empty'
        ELSE 'ok' END AS status,
    coalesce(len(objects), 0)::INT AS readings, coalesce(usable, 0)::INT AS usable,
    status = 'ok' AND row_number()
        OVER (PARTITION BY topic, msg_partition, msg_value ORDER BY msg_offset) > 1 AS resent
FROM {parse_messages("reading_messages")} LEFT JOIN held USING (topic, msg_partition, msg_offset)
"""

FIELD_CENSUS = f"""
SELECT topic, field,
    CASE json_type(object, '/' || field) WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
        WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
        ELSE 'number' END AS json_type,
    count(*) AS readings, count(DISTINCT (msg_partition, msg_offset)) AS messages,
    min(msg_time) AS first_seen, max(msg_time) AS last_seen,
    field IN ({each("'@'", FIELDS)}) AS in_schema
FROM (
    SELECT *, unnest(list_distinct(json_keys(object))) AS field
    FROM {explode_message_objects("reading_messages")})
GROUP BY ALL
"""

OFFSET_ANOMALIES = """
WITH received AS (
    SELECT topic, msg_partition, msg_offset, count(*) AS copies,
        lag(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS earlier
    FROM signal_messages GROUP BY topic, msg_partition, msg_offset)
SELECT topic, msg_partition, earlier + 1 AS first_offset, msg_offset - 1 AS last_offset,
    'gap' AS finding, msg_offset - earlier - 1 AS records
FROM received WHERE msg_offset > earlier + 1
UNION ALL
SELECT topic, msg_partition, msg_offset, msg_offset, 'repeat', copies - 1
FROM received WHERE copies > 1
"""

PARTITION_LOAD = """
WITH dated AS (SELECT *, msg_time::DATE AS msg_date FROM reading_messages)
SELECT *, value_bytes / nullif(avg(value_bytes) OVER (PARTITION BY topic, msg_date), 0)
    AS load_factor
FROM (
    SELECT topic, msg_partition, msg_date, count(msg_offset) AS records,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
        coalesce(max(octet_length(msg_value)), 0)::INT AS largest_bytes
    FROM (SELECT DISTINCT topic, msg_partition FROM dated)
    JOIN (SELECT DISTINCT topic, msg_date FROM dated) USING (topic)
    LEFT JOIN dated USING (topic, msg_partition, msg_date) GROUP BY ALL)
"""

SENDER_INACTIVITY_GAPS = """
SELECT lower(hex(msg_key)) AS key_hex, msg_time AS last_heard,
    lead(msg_time) OVER (PARTITION BY msg_key ORDER BY msg_time) AS heard_again,
    coalesce(date_diff('hour', last_heard, heard_again) - 1,
        date_diff('hour', last_heard, (SELECT max(msg_time) FROM reading_messages))) AS silent_hours
FROM reading_messages WHERE octet_length(msg_key) > 0 QUALIFY silent_hours >= 6
"""

WIRE_SCREENING_RESULTS = f"""
SELECT {FIELD_LIST}, {TIME} AS time, {PRESENT_FIELD_COUNT} AS present_fields,
    CASE WHEN present_fields < 5 THEN 'sparse' WHEN {HAS_KEYS} THEN 'ok'
        ELSE 'no_key' END AS verdict
FROM {cast_fields("wire_readings")}
"""

CAST_FAILURES = f"""
WITH cells AS (
    SELECT *, NOT is_usable AND text NOT IN ('', 'NaN', '"NaN"') AS is_unreadable,
        count(*) OVER (PARTITION BY field, text) AS frequency
    FROM (
        SELECT unnest([{each("'@'", FIELDS)}]) AS field, unnest(texts) AS text,
            unnest([{each("@ IS NOT NULL", FIELDS)}]) AS is_usable
        FROM {cast_fields(f"(SELECT *, [{FIELD_LIST}] AS texts FROM wire_readings)")}))
SELECT field, count(is_usable) FILTER (text IS NULL) AS null_values,
    count(*) FILTER (text = '') AS blanks, count(*) FILTER (text IN ('NaN', '"NaN"')) AS nan_tokens,
    count(*) FILTER (is_unreadable) AS unreadable, count(*) FILTER (is_usable) AS usable,
    first(text ORDER BY frequency DESC, text) FILTER (is_unreadable) AS top_unreadable
FROM (SELECT unnest([{each("'@'", FIELDS)}]) AS field) LEFT JOIN cells USING (field)
GROUP BY field
"""

_WITHIN_LIMIT = f"11 - {PRESENT_FIELD_COUNT} <= max_missing"

THRESHOLD_SWEEP = f"""
SELECT max_missing::INT AS max_missing,
    (SELECT count(*) FROM {cast_fields("wire_readings", "", "")} WHERE {_WITHIN_LIMIT})
        AS kept_nulls_only,
    (SELECT count(*) FROM {cast_fields("wire_readings", "", "''")} WHERE {_WITHIN_LIMIT}) AS kept_blanks,
    (SELECT count(*) FROM {cast_fields("wire_readings")} WHERE {_WITHIN_LIMIT}) AS kept_all_tokens
FROM range(12) limits(max_missing)
"""

TYPED_HISTORY = f"""
SELECT CASE WHEN regexp_full_match(row_index, '[0-9]+') THEN try_cast(row_index AS BIGINT) END
    AS row_index, {FIELD_LIST}, workout, remark
FROM {cast_fields(EXPORT_RECORDS)}
"""

COLUMN_COMPLETENESS = f"""
SELECT *, present / nullif(records, 0) AS present_share, 10 * present >= 3 * records AS kept
FROM (
    SELECT unnest([{each("'@'", HEADER_COLUMNS)}]) AS column_name,
        unnest(range(1, 19))::INT AS column_no, count(*) AS records,
        unnest([{each("count(@)", HEADER_COLUMNS)}]) AS present
    FROM {EXPORT_RECORDS})
"""

_NULL_IF_SPARSE = (
    "CASE WHEN 10 * count(@) OVER () >= 3 * count(*) OVER () THEN @ END AS @"
)

PUBLISHED_HOURS = f"""
SELECT time, row_number() OVER (ORDER BY time) AS hour_no, count(*) AS readings,
    count(DISTINCT id) AS wearers, sum(11 - {PRESENT_FIELD_COUNT})::BIGINT AS null_fields,
    sum(steps)::BIGINT AS total_steps, sum(calories) AS total_calories
FROM {trim_history(f"(SELECT {each(_NULL_IF_SPARSE, FIELDS)} FROM {EXPORT_RECORDS})")}
GROUP BY time
"""
