"""DuckDB SQL reference queries for the jobs in ``store``."""

from vitalsieve.plans.shared_sql import (
    MISSING_TOKEN_LIST,
    DEDUPLICATED_STORE,
    FEED,
    MEASURE_LIST,
    PASSES_SCREENING,
    STORE,
    WEARER_FEED,
    WHOLE_HOUR,
    each,
)
from vitalsieve.schema import LABELS, MEASURES

STORE_DEFECTS = f"""
SELECT date, count(*) AS documents, count(*) FILTER (id IS NULL) AS without_wearer,
    count(*) FILTER (time IS NULL) AS without_time,
    count(*) FILTER ({each("@ IS NULL", MEASURES, " OR ")}) AS unfilled_measures,
    count(*) FILTER ({each("@ IS NULL", LABELS, " OR ")}) AS unfilled_labels,
    count(*) FILTER (age = 'less30') AS old_age_spelling,
    count(*) FILTER (steps <> floor(steps)) AS fractional_steps
FROM {STORE} GROUP BY date
"""

COMPACTED_STORE = f"""
SELECT *, count(*) OVER repeats AS copies FROM stored_readings
WINDOW repeats AS (
    PARTITION BY id, time, CASE WHEN time IS NULL OR id IN ({MISSING_TOKEN_LIST}) THEN doc_no END)
QUALIFY row_number() OVER (repeats ORDER BY written_at DESC, doc_no DESC) = 1
"""

_LABEL_MODE_JOIN = """LEFT JOIN (
    SELECT id, first(@ ORDER BY n DESC, @) AS usual_@
    FROM (SELECT id, @, count(*) AS n FROM documents WHERE @ IS NOT NULL GROUP BY ALL)
    GROUP BY id) USING (id)"""

REPAIRED_LABELS = f"""
WITH documents AS (SELECT * REPLACE (if(age = 'less30', '<30', age) AS age) FROM {STORE}),
repaired AS (
    SELECT doc_no, coalesce(age, usual_age, '<30') AS age,
        coalesce(gender, usual_gender, 'MALE') AS gender, coalesce(bmi, usual_bmi) AS bmi
    FROM documents {each(_LABEL_MODE_JOIN, LABELS, " ")})
SELECT repaired.*, {each("repaired.@ IS DISTINCT FROM was.@", LABELS, " OR ")} AS changed
FROM repaired JOIN stored_readings was USING (doc_no)
"""

_WEARER_HOUR_COUNTS = f"""(SELECT id, date, {WHOLE_HOUR} AS slot, count(*) AS n FROM @
    WHERE id IS NOT NULL AND date IS NOT NULL AND slot IS NOT NULL GROUP BY ALL)"""

FEED_STORE_RECONCILIATION = f"""
SELECT date, count(*) FILTER (kept.n IS NULL) AS feed_only,
    count(*) FILTER (fed.n IS NULL) AS store_only, count(fed.n + kept.n) AS in_both,
    coalesce(sum(fed.n - 1), 0)::BIGINT AS feed_repeats,
    coalesce(sum(kept.n - 1), 0)::BIGINT AS store_repeats
FROM {each(_WEARER_HOUR_COUNTS, [FEED])} fed FULL JOIN {each(_WEARER_HOUR_COUNTS, [STORE])} kept USING (id, date, slot)
GROUP BY date
"""

_LATEST_NON_NULL = (
    "last(@ ORDER BY is_change, arrived_at, reading_no) FILTER (@ IS NOT NULL) AS @"
)

UPSERTED_STORE = f"""
SELECT id, time, {each(_LATEST_NON_NULL, (*MEASURES, *LABELS))},
    CASE WHEN bool_and(is_change) THEN 'inserted' WHEN bool_or(is_change) THEN 'updated'
        ELSE 'kept' END AS action
FROM (
    SELECT *, false AS is_change FROM {DEDUPLICATED_STORE}
    UNION ALL BY NAME SELECT *, true AS is_change FROM {WEARER_FEED})
GROUP BY id, time
"""

BACKFILLED_STORE = f"""
WITH delivered AS (SELECT * FROM {FEED} WHERE {PASSES_SCREENING})
SELECT 'store' AS origin, doc_no AS row_no, id, date, hour, {MEASURE_LIST}
FROM {STORE} documents ANTI JOIN delivered USING (id, date)
UNION ALL
SELECT 'feed', reading_no, id, date, hour, {MEASURE_LIST} FROM delivered
"""

EXPORTED_DOCUMENTS = f"""
SELECT * EXCLUDE (written_at)
    REPLACE ({each("CASE WHEN isfinite(@) THEN @ END AS @", ("hour", *MEASURES))})
FROM stored_readings
"""
