"""DuckDB SQL reference queries for the output of the ``streams`` jobs after all input arrives."""

from vitalsieve.plans.shared_sql import (
    EXPORT_RECORDS,
    FEED,
    FIELD_LIST,
    HAS_KEYS,
    PASSES_SCREENING,
    PRESENT_FIELD_COUNT,
    STORE,
    TIME,
    WEARER_FEED,
    clean_rows,
    each,
    parse_message_readings,
    parse_messages,
    trim_history,
)
from vitalsieve.schema import LABELS, MEASURES

_MESSAGE_KEY_COLUMNS = "topic, msg_partition, msg_offset"
_READINGS = parse_message_readings("reading_messages")
_BLANK_READINGS = parse_message_readings(
    "reading_messages", id_gaps="", label_gaps="''"
)
_SIGNALS = f"""(
    SELECT *, {TIME} AS time FROM {parse_message_readings("(SELECT DISTINCT * FROM signal_messages)")}
    WHERE {HAS_KEYS} AND topic IN ('heart', 'activity', 'sleep'))"""


def _screen_readings(readings: str) -> str:
    return f"(SELECT * FROM {readings} WHERE {PASSES_SCREENING})"


CLEANED_MESSAGES = f"""
SELECT {_MESSAGE_KEY_COLUMNS}, pos, {FIELD_LIST}, {TIME} AS time FROM {clean_rows(_screen_readings(_READINGS), _MESSAGE_KEY_COLUMNS)}
"""

CLEANED_BLANK_FEED = f"""
SELECT {_MESSAGE_KEY_COLUMNS}, pos, {FIELD_LIST}, {TIME} AS time
FROM {clean_rows(_screen_readings(_BLANK_READINGS), _MESSAGE_KEY_COLUMNS, default_age="less30")}
"""

CLEANED_HISTORY = f"""
SELECT {FIELD_LIST}, time FROM {clean_rows(_screen_readings(trim_history(EXPORT_RECORDS)), "time")}
"""

DASHBOARD_DAYS = f"""
SELECT date, count(*) AS readings, count(DISTINCT id) AS wearers,
    {each("sum(@) AS total_@", ("steps", "calories", "distance"))},
    avg(bpm) AS bpm_mean, avg(temperature) AS temperature_mean
FROM (
    SELECT * FROM {clean_rows(_screen_readings(_READINGS), _MESSAGE_KEY_COLUMNS)} WHERE hour >= 0 AND hour < 24
    QUALIFY row_number() OVER (
        PARTITION BY id, date, floor(hour) ORDER BY (msg_time, {_MESSAGE_KEY_COLUMNS}, pos) DESC) = 1)
GROUP BY date
"""

ARCHIVE_MANIFEST = f"""
SELECT {_MESSAGE_KEY_COLUMNS}, msg_time, lower(hex(msg_key)) AS key_hex,
    octet_length(msg_value)::INT AS value_bytes, sha256(msg_value) AS value_sha256
FROM reading_messages
"""

SCREENED_READINGS = f"""
SELECT {_MESSAGE_KEY_COLUMNS}, pos, {FIELD_LIST}, {TIME} AS time FROM {_screen_readings(_READINGS)}
"""

DISTINCT_READINGS = f"""
SELECT DISTINCT {FIELD_LIST} FROM {_READINGS} WHERE {HAS_KEYS}
"""

QUALITY_METRICS = f"""
WITH records AS (
    SELECT topic, msg_time::DATE AS msg_date, count(*) AS messages,
        count(*) FILTER (objects IS NULL) AS malformed
    FROM {parse_messages("reading_messages")} GROUP BY ALL)
SELECT topic, msg_date, messages, malformed, count(pos) AS readings,
    count(pos) FILTER ({PRESENT_FIELD_COUNT} < 5) AS dropped_sparse,
    count(pos) FILTER ({PRESENT_FIELD_COUNT} >= 5 AND NOT {HAS_KEYS}) AS dropped_keyless,
    count(pos) FILTER ({PASSES_SCREENING}) AS kept,
    coalesce(sum({each("(@ IS NULL)::INT", MEASURES, " + ")})
        FILTER ({PASSES_SCREENING}), 0)::BIGINT AS null_measures
FROM records
LEFT JOIN (SELECT *, msg_time::DATE AS msg_date FROM {_READINGS}) USING (topic, msg_date)
GROUP BY ALL
"""

ROUTED_SIGNALS = f"""
SELECT {_MESSAGE_KEY_COLUMNS}, pos, id, time, CASE WHEN topic = 'sleep' THEN temperature END AS temperature,
    CASE WHEN topic = 'activity' THEN calories END AS calories,
    CASE WHEN topic = 'activity' THEN distance END AS distance,
    CASE WHEN topic = 'heart' THEN bpm END AS bpm,
    CASE WHEN topic = 'activity' THEN steps END AS steps
FROM {_SIGNALS}
"""

ASSEMBLED_SIGNALS = f"""
SELECT id, time, max(temperature) FILTER (topic = 'sleep') AS temperature,
    max(calories) FILTER (topic = 'activity') AS calories,
    max(distance) FILTER (topic = 'activity') AS distance, max(bpm) FILTER (topic = 'heart') AS bpm,
    max(steps) FILTER (topic = 'activity') AS steps, count(*)::INT AS topics
FROM (
    SELECT * FROM {_SIGNALS} WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, time, topic
        ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC, pos DESC) = 1)
GROUP BY id, time
"""

HOURLY_VITALS = f"""
SELECT time, count(*) AS readings, avg(bpm) AS bpm_mean, min(bpm) AS bpm_min, max(bpm) AS bpm_max,
    sum(steps)::BIGINT AS total_steps, sum(calories) AS total_calories
FROM {WEARER_FEED} GROUP BY time
"""

SLIDING_ACTIVITY = f"""
SELECT id, time - to_hours(hour(time) % 6 + back) AS window_start, count(*) AS readings,
    sum(steps)::BIGINT AS total_steps, sum(calories) AS total_calories, avg(bpm) AS bpm_mean
FROM (SELECT *, unnest([0, 6, 12, 18]) AS back FROM {WEARER_FEED}) GROUP BY 1, 2
"""

DAILY_TOTALS = f"""
SELECT id, date, count(*) FILTER (counts)::INT AS worn_hours,
    sum(steps) FILTER (counts)::BIGINT AS total_steps,
    sum(calories) FILTER (counts) AS total_calories,
    sum(distance) FILTER (counts) AS total_distance,
    count(*) FILTER (NOT counts) AS replaced
FROM (
    SELECT *, row_number()
        OVER (PARTITION BY id, time ORDER BY arrived_at DESC, reading_no DESC) = 1 AS counts
    FROM {WEARER_FEED})
GROUP BY id, date
"""

WEARER_STATUS = f"""
SELECT id, max(time) AS last_time, max(arrived_at) AS last_arrival,
    last(bpm ORDER BY time, arrived_at, reading_no) FILTER (bpm IS NOT NULL) AS last_bpm,
    max(time) FILTER (bpm IS NOT NULL) AS last_bpm_time,
    max(arrived_at) < max(max(arrived_at)) OVER () - INTERVAL 24 HOUR AS silent
FROM {WEARER_FEED} GROUP BY id
"""

WEAR_SESSIONS = f"""
WITH marked AS (
    SELECT *, coalesce(
        time - lag(time) OVER (PARTITION BY id ORDER BY time) > INTERVAL 3 HOUR, true) AS opens
    FROM {WEARER_FEED})
SELECT id, min(time) AS first_time, max(time) AS last_time, count(*) AS readings,
    sum(steps)::BIGINT AS total_steps, max(bpm) AS bpm_max
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY id ORDER BY time) AS session_no FROM marked)
GROUP BY id, session_no
"""

_RUNNING_MEAN_FILL = """coalesce(@,
    avg(@) FILTER (id IS NOT NULL) OVER (PARTITION BY id ORDER BY batch_id),
    avg(@) OVER (ORDER BY batch_id), 0) AS @"""

RUNNING_MEAN_FILLS = f"""
SELECT reading_no, {each(_RUNNING_MEAN_FILL, MEASURES)} FROM {FEED}
"""

_FORWARD_FILL = """if(id IS NULL, @,
    last_value(@ IGNORE NULLS) OVER (PARTITION BY id ORDER BY batch_id, reading_no)) AS known_@"""

FORWARD_FILLED_LABELS = f"""
SELECT reading_no, id, {each("known_@ AS @", LABELS)},
    {each("(own.@ IS DISTINCT FROM known_@)::INT", LABELS, " + ")} AS carried
FROM (SELECT *, {each(_FORWARD_FILL, LABELS)} FROM {FEED}) own
"""

LATE_READINGS = f"""
SELECT reading_no, batch_id, id, time,
    max(time) OVER (ORDER BY batch_id RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL 24 HOUR AS cutoff,
    date_diff('hour', time, cutoff) AS hours_behind
FROM {WEARER_FEED} QUALIFY time < cutoff
"""

BPM_ALERTS = f"""
SELECT reading_no, id, bpm, baseline_mean, baseline_stddev,
    if(bpm > baseline_mean, 'high', 'low') AS side
FROM {FEED} JOIN (
    SELECT id, avg(bpm) AS baseline_mean, stddev_samp(bpm) AS baseline_stddev
    FROM {STORE} GROUP BY id HAVING count(bpm) >= 24 AND count(DISTINCT bpm) > 1) USING (id)
WHERE abs(bpm - baseline_mean) > 3 * baseline_stddev
"""
