"""DuckDB reference queries for the ``series`` jobs."""

from vitalsieve.plans.shared_sql import (
    DEDUPLICATED_FEED,
    FEED,
    MEASURE_LIST,
    WEARER_FEED,
    stable_mean,
)

_NON_NULL_BPM = f"(SELECT id, time, bpm FROM {DEDUPLICATED_FEED} WHERE bpm IS NOT NULL)"

READINGS_AFTER_WARM_UP = f"""
SELECT reading_no, id, time,
    min(time) FILTER (calories IS NOT NULL) OVER (PARTITION BY id) AS start_time,
    date_diff('hour', start_time, time) AS hours_since_start
FROM {WEARER_FEED} QUALIFY time >= start_time
"""

REDATED_READINGS = f"""
SELECT reading_no, id, arrived_at, time, max(candidate) AS repaired_time
FROM (
    SELECT *, (arrived_at::DATE - unnest([0, 1, 2])) + to_hours(hour(time)) AS candidate
    FROM {FEED} own WHERE abs(date_diff('day', time, arrived_at)) > 365
        AND date IN ('1970-01-01', '1980-01-06', '2000-01-01', '2001-01-01')
        AND NOT EXISTS (FROM hourly_readings other
            WHERE other.id = own.id AND abs(other.date - own.date) = 1))
WHERE candidate + INTERVAL 1 HOUR <= arrived_at GROUP BY ALL
"""

NON_WEAR_PERIODS = f"""
WITH feed AS {WEARER_FEED},
worn AS (
    SELECT id, time, lag(time) OVER (PARTITION BY id ORDER BY time) AS since
    FROM (SELECT DISTINCT id, time FROM feed WHERE coalesce({MEASURE_LIST}) IS NOT NULL))
SELECT id, since + INTERVAL 1 HOUR AS gap_start, time - INTERVAL 1 HOUR AS gap_end,
    date_diff('hour', since, time) - 1 AS gap_hours,
    (SELECT count(DISTINCT feed.time) FROM feed
        WHERE feed.id = worn.id AND feed.time > worn.since AND feed.time < worn.time) AS empty_hours
FROM worn WHERE date_diff('hour', since, time) > 1
"""

INTERPOLATED_BPM = f"""
WITH points AS (
    SELECT *, lead(bpm) OVER later AS next_bpm,
        date_diff('hour', time, lead(time) OVER later) AS apart
    FROM {_NON_NULL_BPM} WINDOW later AS (PARTITION BY id ORDER BY time))
SELECT id, time, bpm AS bpm_linear, bpm AS bpm_carried, false AS filled FROM points
UNION ALL
SELECT id, time + to_hours(step), bpm + (next_bpm - bpm) * step / apart, bpm, true
FROM (SELECT *, unnest(range(1, apart)) AS step FROM points WHERE apart <= 6)
"""

ROLLING_BPM_CAPS = f"""
WITH points AS {_NON_NULL_BPM},
bands AS (
    SELECT own.id, own.time, own.bpm, count(past.bpm)::INT AS baseline_n,
        {stable_mean("past.bpm")} AS centre, 3 * stddev_samp(past.bpm) AS reach
    FROM points own LEFT JOIN points past ON past.id = own.id
        AND past.time >= own.time - INTERVAL 24 HOUR AND past.time < own.time
    GROUP BY ALL)
SELECT id, time, bpm, baseline_n, CASE WHEN baseline_n >= 12
    THEN least(greatest(bpm, centre - reach), centre + reach) ELSE bpm END AS capped_bpm
FROM bands
"""

CONSTANT_BPM_RUNS = f"""
WITH marked AS (
    SELECT *, coalesce(lag(bpm) OVER later = bpm
        AND lag(time) OVER later = time - INTERVAL 1 HOUR, false) AS continues
    FROM {_NON_NULL_BPM} WINDOW later AS (PARTITION BY id ORDER BY time))
SELECT id, min(time) AS first_time, max(time) AS last_time, count(*) AS run_hours, bpm
FROM (SELECT *, sum((NOT continues)::INT) OVER (PARTITION BY id ORDER BY time) AS run FROM marked)
GROUP BY id, run, bpm HAVING count(*) >= 4
"""

LABEL_HISTORY = f"""
WITH labels AS (
    SELECT *, row_number() OVER (PARTITION BY id, field ORDER BY time)
        - row_number() OVER (PARTITION BY id, field, label ORDER BY time) AS run
    FROM (
        SELECT id, time, unnest(['age', 'gender', 'bmi']) AS field,
            unnest([age, gender, bmi]) AS label
        FROM {DEDUPLICATED_FEED})
    WHERE label IS NOT NULL)
SELECT id, field, min(time) AS valid_from,
    lead(min(time)) OVER (PARTITION BY id, field ORDER BY min(time)) AS valid_to,
    label, count(*) AS observed_hours
FROM labels GROUP BY id, field, label, run
"""
