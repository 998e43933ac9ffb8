"""DuckDB reference queries for the ``estimates`` jobs that can be expressed in SQL."""

from vitalsieve.plans.shared_sql import (
    FEED,
    WHOLE_HOUR,
    cap_rows,
    each,
    unpivot_measures,
)
from vitalsieve.schema import MEASURES

_CELLS = f"(SELECT *, {WHOLE_HOUR} AS whole_hour FROM {unpivot_measures(FEED)})"

FALLBACK_FILLS = f"""
SELECT reading_no, measure, coalesce(wearer_hour, wearer, batch, 0) AS fill_value,
    CASE WHEN wearer_hour IS NOT NULL THEN 'wearer_hour' WHEN wearer IS NOT NULL THEN 'wearer'
        WHEN batch IS NOT NULL THEN 'batch' ELSE 'zero' END AS basis
FROM (
    SELECT reading_no, measure, value,
        avg(value) FILTER (id IS NOT NULL AND whole_hour IS NOT NULL)
            OVER (PARTITION BY measure, id, whole_hour) AS wearer_hour,
        avg(value) FILTER (id IS NOT NULL) OVER (PARTITION BY measure, id) AS wearer,
        avg(value) OVER (PARTITION BY measure, batch_id) AS batch
    FROM {_CELLS})
WHERE value IS NULL
"""

LEAVE_ONE_OUT_ERRORS = f"""
WITH grouped AS (
    SELECT measure, value, unnest(['table', 'batch', 'wearer', 'wearer_hour']) AS basis,
        unnest(['', batch_id::VARCHAR, id, whole_hour || ' ' || id]) AS grp
    FROM {_CELLS} WHERE value IS NOT NULL),
errors AS (
    SELECT measure, basis, value - avg(value) OVER (PARTITION BY measure, basis, grp
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS miss
    FROM grouped WHERE grp IS NOT NULL),
wanted AS (
    SELECT measure, unnest(['table', 'batch', 'wearer', 'wearer_hour']) AS basis
    FROM (SELECT unnest([{each("'@'", MEASURES)}]) AS measure))
SELECT measure, basis, count(miss) AS scored, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
FROM wanted LEFT JOIN errors USING (measure, basis) GROUP BY ALL
"""

NEAREST_STEP_DONORS = f"""
WITH feed AS {FEED},
donors AS (
    SELECT id, steps, min(reading_no) AS donor_no, arg_min(bpm, reading_no) AS bpm
    FROM feed WHERE bpm IS NOT NULL AND steps IS NOT NULL GROUP BY id, steps),
nearest AS (
    SELECT id, wanted.steps, min({{
        steps_apart: abs(donors.steps::BIGINT - wanted.steps), donor_no: donor_no, bpm: bpm
    }}) AS best
    FROM (SELECT DISTINCT id, steps FROM feed WHERE bpm IS NULL AND steps IS NOT NULL) wanted
    JOIN donors USING (id) GROUP BY ALL)
SELECT reading_no, best.donor_no, best.bpm, best.steps_apart
FROM feed LEFT JOIN nearest USING (id, steps) WHERE feed.bpm IS NULL
"""

CALORIES_FROM_STEPS = f"""
WITH feed AS (SELECT reading_no, id, calories, steps FROM {cap_rows(FEED, "0")}),
lines AS (
    SELECT id, grouping(id) = 1 AS is_overall, count(*) AS n,
        regr_intercept(calories, steps) AS intercept, regr_slope(calories, steps) AS slope
    FROM feed WHERE calories IS NOT NULL AND steps IS NOT NULL
    GROUP BY ROLLUP (id) HAVING count(DISTINCT steps) > 1)
SELECT reading_no, CASE WHEN own.id IS NULL THEN 'overall' ELSE 'wearer' END AS model,
    coalesce(own.intercept + own.slope * steps, overall.intercept + overall.slope * steps)
        AS calories_estimate
FROM feed LEFT JOIN lines own ON own.id = feed.id AND own.n >= 24
LEFT JOIN lines overall ON overall.is_overall
WHERE calories IS NULL AND steps IS NOT NULL
"""
