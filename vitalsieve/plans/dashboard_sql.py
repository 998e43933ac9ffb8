"""DuckDB SQL reference queries for the jobs in ``dashboard``."""

from vitalsieve.plans.shared_sql import (
    DEDUPLICATED_STORE,
    each,
    unpivot_measures,
    quantile,
)
from vitalsieve.schema import LABELS

WEARER_DAYS = f"""
SELECT id, time::DATE AS date, count(*)::INT AS worn_hours, sum(steps) AS steps,
    sum(calories) AS calories, sum(distance) AS distance, avg(bpm) AS bpm_mean, min(bpm) AS bpm_min,
    max(bpm) AS bpm_max, avg(temperature) AS temperature_mean,
    first(hour(time)::INT ORDER BY steps DESC, time) FILTER (steps IS NOT NULL) AS peak_hour
FROM {DEDUPLICATED_STORE} GROUP BY 1, 2
"""

COHORT_CUBE = f"""
SELECT * REPLACE (coalesce(nullif(grouped_by, ''), 'total') AS grouped_by,
    {each("coalesce(@, '') AS @", LABELS)})
FROM (
    SELECT concat_ws(',', {each("CASE WHEN grouping(@) = 0 THEN '@' END", LABELS)}) AS grouped_by,
        age, gender, bmi, count(*) AS readings, count(DISTINCT id) AS wearers,
        avg(steps) AS steps_mean, avg(calories) AS calories_mean, avg(bpm) AS bpm_mean
    FROM {DEDUPLICATED_STORE} GROUP BY CUBE (age, gender, bmi) HAVING count(*) > 0)
"""

WEEKLY_RHYTHM = f"""
SELECT isodow(time)::INT AS weekday, hour(time)::INT AS hour_of_day, count(*) AS readings,
    count(DISTINCT id) AS wearers, avg(steps) AS steps_mean, avg((steps = 0)::INT) AS idle_share,
    {quantile("bpm", 0.5)} AS bpm_median
FROM {DEDUPLICATED_STORE} GROUP BY 1, 2
"""

WEEKLY_LEADERS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY steps DESC, id) AS place
    FROM (
        SELECT date_trunc('week', time)::DATE AS week_start, id, sum(floor(steps))::BIGINT AS steps
        FROM {DEDUPLICATED_STORE} WHERE steps IS NOT NULL GROUP BY 1, 2))
SELECT own.week_start, own.place, own.id, own.steps, past.place AS previous_place
FROM ranked own LEFT JOIN ranked past ON past.id = own.id AND past.week_start = own.week_start - 7
WHERE own.place <= 10
"""

MEASURE_HISTOGRAMS = f"""
SELECT measure, bin_no, bin_no * width AS bin_start, count(*) AS readings,
    sum(count(*)) OVER (PARTITION BY measure ORDER BY bin_no)
        / sum(count(*)) OVER (PARTITION BY measure) AS cumulative_share
FROM (
    SELECT measure, CASE measure WHEN 'temperature' THEN 0.5 WHEN 'calories' THEN 25
        WHEN 'bpm' THEN 5 ELSE 250 END::DOUBLE AS width, floor(value / width)::BIGINT AS bin_no
    FROM {unpivot_measures(DEDUPLICATED_STORE)} WHERE value IS NOT NULL)
GROUP BY measure, width, bin_no
"""

RESTING_BPM = f"""
WITH days AS (
    SELECT id, time::DATE AS date, list_avg(min(bpm, 3)) AS resting_bpm
    FROM {DEDUPLICATED_STORE} GROUP BY 1, 2 HAVING count(bpm) >= 6)
SELECT own.id, own.date, own.resting_bpm, count(past.date)::INT AS baseline_days,
    avg(past.resting_bpm) AS baseline_bpm
FROM days own LEFT JOIN days past ON past.id = own.id AND own.date - past.date BETWEEN 1 AND 7
GROUP BY ALL
"""
