"""DuckDB reference queries for the ``quality`` jobs."""

from vitalsieve.plans.shared_sql import (
    FEED,
    MEASURE_LIST,
    PRESENT_FIELD_COUNT,
    WEARER_FEED,
    WHOLE_HOUR,
    each,
    unpivot_measures,
    quantile,
)
from vitalsieve.schema import FIELDS, MEASURES

MISSING_PATTERNS = f"""
SELECT concat_ws(',', {each("CASE WHEN @ IS NULL THEN '@' END", FIELDS)}) AS pattern,
    11 - {PRESENT_FIELD_COUNT} AS missing_fields, count(*) AS readings, count(DISTINCT id) AS wearers,
    count(*) / (SELECT count(*) FROM hourly_readings) AS reading_share
FROM {FEED} GROUP BY 1, 2
"""

HOUR_COVERAGE = f"""
SELECT time, count(*) AS readings, count(DISTINCT id) AS wearers,
    count(DISTINCT batch_id) AS batches,
    count(*) FILTER ({each("@ IS NOT NULL", MEASURES, " AND ")}) AS complete_readings,
    date_diff('hour', lag(time) OVER (ORDER BY time), time) - 1 AS empty_hours_before,
    count(*) OVER () AS total_hours
FROM {FEED} WHERE time IS NOT NULL GROUP BY time
"""

DUPLICATE_CONFLICTS = f"""
SELECT id, time, count(*) AS copies, count(DISTINCT [{MEASURE_LIST}]) AS versions,
    concat_ws(',', {each("CASE WHEN count(DISTINCT [@]) > 1 THEN '@' END", MEASURES)}) AS differing,
    last(reading_no ORDER BY arrived_at, reading_no) AS latest_reading_no
FROM {WEARER_FEED} GROUP BY id, time HAVING count(*) > 1
"""

ARRIVAL_DELAYS = f"""
SELECT batch_id, count(*) AS readings, count(DISTINCT time) AS hours_mixed,
    {quantile("delay", 0.5)} AS median_delay, {quantile("delay", 0.95)} AS p95_delay,
    max(delay) AS max_delay, count(*) FILTER (delay > 86400) AS over_a_day
FROM (
    SELECT *, floor((epoch_us(arrived_at) - epoch_us(time)) / 1e6)::BIGINT - 3600 AS delay
    FROM {FEED} WHERE time IS NOT NULL)
GROUP BY batch_id
"""

LABEL_RANKING = f"""
SELECT field, coalesce(text, '') AS label, count(*) AS readings, count(DISTINCT id) AS wearers,
    row_number() OVER (PARTITION BY field ORDER BY count(*) DESC, text NULLS LAST) AS place
FROM (
    SELECT id, unnest(['age', 'gender', 'bmi']) AS field, unnest([age, gender, bmi]) AS text
    FROM {FEED})
GROUP BY field, text
"""

REPLAY_ORDER = f"""
SELECT *, row_number() OVER (ORDER BY date NULLS LAST, whole_hour NULLS LAST, reading_no) - 1
    AS replay_no
FROM (SELECT reading_no, date, {WHOLE_HOUR} AS whole_hour FROM {FEED})
"""

DISTRIBUTION_DRIFT = f"""
WITH cells AS (
    SELECT measure, date, value FROM {unpivot_measures(FEED)}
    WHERE date IS NOT NULL AND value IS NOT NULL),
two_days AS (
    SELECT measure, date, value, 1 AS today FROM cells
    UNION ALL SELECT measure, date + 1, value, 0 FROM cells),
shares AS (
    SELECT measure, date, sum(today) OVER whole AS n, sum(1 - today) OVER whole AS previous_n,
        abs(sum(today) OVER up_to / n - sum(1 - today) OVER up_to / previous_n) AS apart
    FROM two_days
    WINDOW whole AS (PARTITION BY measure, date), up_to AS (whole ORDER BY value))
SELECT measure, date, n::BIGINT AS n, previous_n::BIGINT AS previous_n, max(apart) AS ks_distance
FROM shares WHERE n > 0 AND previous_n > 0 GROUP BY ALL
"""

TOP_SENDERS = f"""
SELECT row_number() OVER (ORDER BY count(*) DESC, id)::INT AS place, id, count(*) AS est_readings,
    sum(count(*)) OVER ()::BIGINT AS total_readings
FROM {FEED} WHERE id IS NOT NULL GROUP BY id QUALIFY place <= 10
"""
