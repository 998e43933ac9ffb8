"""DuckDB SQL reference queries for the jobs in ``cleaning``."""

from vitalsieve.plans.shared_sql import (
    FEED,
    FIELD_LIST,
    MEASURE_LIST,
    PASSES_SCREENING,
    STORE,
    WHOLE_HOUR,
    cap_rows,
    clean_rows,
    each,
    mode,
    unpivot_measures,
    quantile,
)
from vitalsieve.schema import MEASURES

_SCREENED = f"(SELECT * FROM {FEED} WHERE {PASSES_SCREENING})"
_CAPPED_MEASURES = ("calories", "distance", "bpm", "steps")

CLEANED_BATCHES = f"""
SELECT reading_no, batch_id, {FIELD_LIST}, time FROM {clean_rows(_SCREENED, "batch_id")}
"""

_PROFILE_CLAMP = """CASE WHEN @ < lim.@_low THEN lim.@_low WHEN @ > lim.@_high THEN lim.@_high
    ELSE coalesce(@, @_mean) END AS @"""

CLEANED_BY_STORED_PROFILE = f"""
WITH profile AS (
    SELECT hour_of_day, any_value(lim) AS lim, {each("coalesce(avg(@), 0) AS @_mean", MEASURES)}
    FROM {cap_rows(f"(SELECT *, {WHOLE_HOUR} AS hour_of_day FROM {STORE})", "hour_of_day")}
    GROUP BY hour_of_day)
SELECT reading_no, feed.hour_of_day, coalesce(temperature, temperature_mean) AS temperature,
    {each(_PROFILE_CLAMP, _CAPPED_MEASURES)}
FROM (SELECT *, {WHOLE_HOUR} AS hour_of_day FROM {FEED}) feed
LEFT JOIN profile ON feed.hour_of_day IS NOT DISTINCT FROM profile.hour_of_day
"""

CLEANED_WEARERS = f"""
SELECT reading_no, id, {MEASURE_LIST}, age, gender FROM {clean_rows(FEED, "id")}
"""

CLEANED_EVENT_VALUES = f"""
WITH dated AS (
    SELECT event_id, event_type, ts::DATE AS event_date,
        CASE WHEN isfinite(value) THEN value END AS value
    FROM events),
quartiles AS (
    SELECT event_type, event_date, {quantile("value", 0.25)} AS q1, {quantile("value", 0.75)} AS q3
    FROM dated GROUP BY ALL),
clamped AS (
    SELECT dated.*, CASE WHEN value IS NOT NULL
        THEN least(greatest(value, q1 - 3 * (q3 - q1)), q3 + 3 * (q3 - q1)) END AS inside
    FROM dated JOIN quartiles q ON dated.event_type IS NOT DISTINCT FROM q.event_type
        AND dated.event_date IS NOT DISTINCT FROM q.event_date)
SELECT event_id, event_type, event_date,
    coalesce(inside, avg(inside) OVER (PARTITION BY event_type, event_date), 0) AS clean_value,
    CASE WHEN value IS NULL THEN 'filled' WHEN inside <> value THEN 'capped' ELSE 'kept' END
        AS action
FROM clamped
"""

WHOLE_TABLE_CAPS = f"""
SELECT reading_no, calories, distance, bpm, steps,
    {each("coalesce(@ <> raw.@, false)::INT", _CAPPED_MEASURES, " + ")} AS capped_fields
FROM {cap_rows(FEED, "0")}
"""

BMI_DONOR_FILLS = f"""
SELECT reading_no, batch_id,
    coalesce(bmi, arg_min(bmi, md5(concat_ws('|', 0, batch_id, bmi))) OVER batch) AS bmi,
    bmi IS NULL AS was_missing, count(DISTINCT bmi) OVER batch AS donors
FROM {FEED} WINDOW batch AS (PARTITION BY batch_id)
"""

BATCH_STATISTICS = f"""
SELECT *,
    CASE measure WHEN 'temperature' THEN NULL WHEN 'bpm' THEN mean - 3 * stddev
        ELSE q1 - 3 * (q3 - q1) END AS lower_limit,
    CASE measure WHEN 'temperature' THEN NULL WHEN 'bpm' THEN mean + 3 * stddev
        ELSE q3 + 3 * (q3 - q1) END AS upper_limit
FROM (
    SELECT batch_id, measure, count(*) AS readings, count(value) AS n, avg(value) AS mean,
        stddev_samp(value) AS stddev,
        {quantile("value", 0.25)} AS q1, {quantile("value", 0.75)} AS q3
    FROM {unpivot_measures(FEED)} GROUP BY ALL)
"""

BATCH_FILL_VALUES = f"""
WITH batch AS {cap_rows(_SCREENED, "batch_id")}
SELECT batch_id, count(*) AS readings, {each("coalesce(avg(@), 0) AS @_mean", MEASURES)},
    age_mode, gender_mode, bmi_mode, list_sort(list_distinct(list(bmi))) AS bmi_donors
FROM batch
JOIN {mode("age", "<30")} USING (grp)
JOIN {mode("gender", "MALE")} USING (grp)
JOIN {mode("bmi", "<30")} USING (grp)
GROUP BY ALL
"""

CAPPED_VALUES = f"""
SELECT reading_no, measure, batch_id, original, capped,
    CASE WHEN original < capped THEN 'low' ELSE 'high' END AS side,
    flat AND measure <> 'bpm' AS zero_spread
FROM (
    SELECT reading_no, batch_id,
        unnest([{each("'@'", _CAPPED_MEASURES)}]) AS measure,
        unnest([{each("raw.@::DOUBLE", _CAPPED_MEASURES)}]) AS original,
        unnest([{each("@", _CAPPED_MEASURES)}]) AS capped,
        unnest([{each("lim.@_low = lim.@_high", _CAPPED_MEASURES)}]) AS flat
    FROM {cap_rows(FEED, "batch_id")})
WHERE original <> capped
"""

CLEANING_IMPACT = f"""
SELECT batch_id, measure, count(*) FILTER (was = value) AS kept,
    count(*) FILTER (was <> value) AS capped, count(*) FILTER (was IS NULL) AS filled,
    avg(was) AS mean_before, avg(value) AS mean_after,
    stddev_samp(was) AS stddev_before, stddev_samp(value) AS stddev_after
FROM (
    SELECT *, CASE measure {each("WHEN '@' THEN raw.@::DOUBLE", MEASURES, " ")} END AS was
    FROM {unpivot_measures(clean_rows(_SCREENED, "batch_id"))})
GROUP BY batch_id, measure
"""

SENSOR_OUTAGES = f"""
SELECT * FROM (
    SELECT batch_id, measure, count(*) AS readings, count(value) AS present,
        sum(present) OVER feed / sum(readings) OVER feed AS usual_share
    FROM {unpivot_measures(_SCREENED)} GROUP BY batch_id, measure WINDOW feed AS (PARTITION BY measure))
WHERE 20 * present < readings OR present < readings * usual_share / 2
    AND present < readings * usual_share - 3 * sqrt(readings * usual_share * (1 - usual_share))
"""

MEASURE_CORRELATIONS = f"""
WITH cells AS (
    SELECT reading_no, measure, value,
        coalesce(value, avg(value) OVER (PARTITION BY batch_id, measure), 0) AS filled
    FROM {unpivot_measures(cap_rows(FEED, "batch_id"))}
    UNION ALL SELECT NULL, unnest([{each("'@'", MEASURES)}]), NULL, NULL)
SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.value + b.value) AS pairs,
    nullif(corr(a.value, b.value), 'NaN') AS corr_observed,
    nullif(corr(a.filled, b.filled), 'NaN') AS corr_filled
FROM cells a JOIN cells b
    ON a.reading_no IS NOT DISTINCT FROM b.reading_no AND a.measure < b.measure
GROUP BY ALL
"""
