"""Shared SQL fragments for the DuckDB reference queries that define the jobs' expected output.

The queries favour clarity and correctness over performance, and share no logic with the jobs.
"""

from collections.abc import Iterable

from vitalsieve.schema import FIELDS, LABELS, MEASURES

MISSING_TOKEN_LIST = """'', 'NaN', '"NaN"'"""


def each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template for each name, substituting it for every ``@``, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


FIELD_LIST = each("@", FIELDS)
MEASURE_LIST = each("@", MEASURES)
WHOLE_HOUR = "CASE WHEN hour >= 0 AND hour < 24 THEN floor(hour)::INT END"
TIME = f"date::TIMESTAMP + to_hours({WHOLE_HOUR})"
PRESENT_FIELD_COUNT = "(" + each("(@ IS NOT NULL)::INT", FIELDS, " + ") + ")"
HAS_KEYS = "(id IS NOT NULL AND date IS NOT NULL AND hour IS NOT NULL)"
PASSES_SCREENING = f"({HAS_KEYS} AND {PRESENT_FIELD_COUNT} >= 5)"

_MISSING_AS_NULL = f"""* REPLACE (
    {each("CASE WHEN isfinite(@) THEN @ END AS @", ("hour", *MEASURES))},
    {each(f"CASE WHEN @ NOT IN ({MISSING_TOKEN_LIST}) THEN @ END AS @", ("id", *LABELS))})"""

FEED = (
    f"(SELECT *, {TIME} AS time FROM (SELECT {_MISSING_AS_NULL} FROM hourly_readings))"
)
STORE = f"(SELECT {_MISSING_AS_NULL} FROM stored_readings)"
WEARER_FEED = f"(SELECT * FROM {FEED} WHERE id IS NOT NULL AND time IS NOT NULL)"
DEDUPLICATED_FEED = f"""(SELECT * FROM {WEARER_FEED} QUALIFY row_number()
    OVER (PARTITION BY id, time ORDER BY arrived_at DESC, reading_no DESC) = 1)"""
DEDUPLICATED_STORE = f"""(SELECT * FROM {STORE} WHERE id IS NOT NULL AND time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, time ORDER BY written_at DESC, doc_no DESC) = 1)"""


def unpivot_measures(relation: str) -> str:
    """Return a subquery that unpivots the five measures into ``measure`` and ``value`` columns."""
    return f"""(SELECT *, unnest([{each("'@'", MEASURES)}]) AS measure,
        unnest([{each("@::DOUBLE", MEASURES)}]) AS value FROM {relation})"""


def quantile(expr: str, probability: float) -> str:
    """Return a nearest-rank quantile aggregate, using ascending rank ``ceil(probability * n)``."""
    return f"list_sort(list({expr}))[ceil({probability} * count({expr}))::BIGINT]"


def stable_mean(expr: str, over_clause: str = "") -> str:
    """Return a mean aggregate that has no rounding error when all values are equal."""
    min_expr = f"min({expr}) {over_clause}"
    max_expr = f"max({expr}) {over_clause}"
    return f"CASE WHEN {min_expr} = {max_expr} THEN {min_expr} ELSE avg({expr}) {over_clause} END"


def cap_rows(relation: str, group_by: str) -> str:
    """Return a subquery that caps outliers within each ``grp``.

    The ``raw`` and ``lim`` structs hold the original row and the bounds applied.
    """
    iqr_columns = ("calories", "distance", "steps")
    q1 = quantile("@::DOUBLE", 0.25)
    q3 = quantile("@::DOUBLE", 0.75)
    clamp_template = (
        "CASE WHEN @ < @_low THEN @_low WHEN @ > @_high THEN @_high ELSE @ END AS @"
    )
    return f"""(
    WITH raw AS (SELECT *, [{each("(@)::VARCHAR", group_by.split(", "))}] AS grp FROM {relation}),
    lim AS (
        SELECT grp,
            {each(f"{q1} - 3 * ({q3} - {q1}) AS @_low", iqr_columns)},
            {each(f"{q3} + 3 * ({q3} - {q1}) AS @_high", iqr_columns)},
            {stable_mean("bpm")} - 3 * stddev_samp(bpm) AS bpm_low,
            {stable_mean("bpm")} + 3 * stddev_samp(bpm) AS bpm_high
        FROM raw GROUP BY grp)
    SELECT raw.* REPLACE ({each(clamp_template, (*iqr_columns, "bpm"))}), raw, lim
    FROM raw JOIN lim ON raw.grp IS NOT DISTINCT FROM lim.grp)"""


def mode(column: str, default: str) -> str:
    """Return a subquery for the column's mode per ``grp`` of the ``batch`` relation.

    Falls back to ``default`` when null is the most frequent value.
    """
    return f"""(SELECT grp,
        coalesce(first({column} ORDER BY n DESC, {column} NULLS LAST), '{default}') AS {column}_mode
        FROM (SELECT grp, {column}, count(*) AS n FROM batch GROUP BY ALL) GROUP BY grp)"""


def clean_rows(relation: str, group_by: str, default_age: str = "<30") -> str:
    """Return a subquery that caps outliers and then imputes missing values within each group."""
    return f"""(
    WITH batch AS {cap_rows(relation, group_by)}
    SELECT batch.* REPLACE (
        {each("coalesce(@, avg(@) OVER own, 0) AS @", MEASURES)},
        coalesce(age, age_mode) AS age, coalesce(gender, gender_mode) AS gender,
        coalesce(bmi, arg_min(bmi, md5(concat_ws('|', 0, {group_by}, bmi))) OVER own) AS bmi)
    FROM batch
    JOIN {mode("age", default_age)} ages ON ages.grp IS NOT DISTINCT FROM batch.grp
    JOIN {mode("gender", "MALE")} genders ON genders.grp IS NOT DISTINCT FROM batch.grp
    WINDOW own AS (PARTITION BY batch.grp))"""


_PARSE_NUMBER = r"""CASE
    WHEN regexp_full_match(@, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND isfinite(try_cast(@ AS DOUBLE)) THEN try_cast(@ AS DOUBLE) END"""
_PARSE_DATE = """CASE WHEN regexp_full_match(date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]+:[0-9:.]+)? *')
    THEN try_cast(left(trim(date), 10) AS DATE) END"""


def cast_fields(
    relation: str,
    id_gaps: str = MISSING_TOKEN_LIST,
    label_gaps: str = MISSING_TOKEN_LIST,
) -> str:
    """Return a subquery that casts the eleven string fields to their schema types."""
    return f"""(SELECT * REPLACE (
        CASE WHEN NOT list_contains([{id_gaps}], id) THEN id END AS id,
        {each(f"CASE WHEN NOT list_contains([{label_gaps}], @) THEN @ END AS @", LABELS)},
        {each(_PARSE_NUMBER + " AS @", ("temperature", "hour", "calories", "distance", "bpm"))},
        try_cast(trunc({each(_PARSE_NUMBER, ["steps"])}) AS INT) AS steps,
        {_PARSE_DATE} AS date) FROM {relation})"""


def parse_messages(table: str) -> str:
    """Return a subquery that parses each payload into a JSON ``objects`` list, null if malformed."""
    return f"""(
    SELECT * EXCLUDE (items), CASE WHEN list_filter(items, lambda item:
        coalesce(json_type(item), '') <> 'OBJECT') = [] THEN items END AS objects
    FROM (
        SELECT * EXCLUDE (doc), CASE json_type(doc)
            WHEN 'OBJECT' THEN [doc] WHEN 'ARRAY' THEN json_extract(doc, '$[*]') END AS items
        FROM (SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS doc FROM {table})))"""


def explode_message_objects(table: str) -> str:
    """Return a subquery that explodes well-formed messages into ``object`` and ``pos`` columns."""
    return f"""(SELECT topic, msg_partition, msg_offset, msg_time, unnest(objects) AS object,
        unnest(range(len(objects)))::INT AS pos FROM {parse_messages(table)})"""


def parse_message_readings(
    table: str, id_gaps: str = MISSING_TOKEN_LIST, label_gaps: str = MISSING_TOKEN_LIST
) -> str:
    """Return a subquery with one typed row per reading in each well-formed message."""
    extract_template = """CASE WHEN (object -> '@')::VARCHAR = 'NaN' THEN '"NaN"'
        ELSE object ->> '@' END AS @"""
    raw_readings = f"(SELECT * EXCLUDE (object), {each(extract_template, FIELDS)} FROM {explode_message_objects(table)})"
    return cast_fields(raw_readings, id_gaps, label_gaps)


_HEADER = (
    ",id,date,hour,temperature,battery,calories,distance,workout,bpm,steps,"
    "spo2,sleep_minutes,age,gender,bmi,mood,ecg_flag,remark"
)
HEADER_COLUMNS = _HEADER.split(",")[1:]
_CSV_COLUMNS = ["row_index", *HEADER_COLUMNS]
_CSV_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^",]*)'] * len(_CSV_COLUMNS))
_UNQUOTED = """CASE WHEN @ LIKE '"%' THEN replace(@[2:-2], '""', '"') ELSE @ END AS @"""

EXPORT_RECORDS = f"""(
    SELECT {each(f"CASE WHEN @ NOT IN ({MISSING_TOKEN_LIST}) THEN @ END AS @", _CSV_COLUMNS)}
    FROM (SELECT {each(_UNQUOTED, _CSV_COLUMNS)} FROM (
        SELECT unnest(regexp_extract(line_text, '^{_CSV_LINE_PATTERN}$', [{each("'@'", _CSV_COLUMNS)}]))
        FROM history_lines
        WHERE regexp_full_match(line_text, '{_CSV_LINE_PATTERN}') AND line_text <> '{_HEADER}')))"""


def trim_history(relation: str) -> str:
    """Return a subquery that drops records before the first hour with non-null calories.

    Fields are cast to their schema types and ``hour`` is floored.
    """
    return f"""(SELECT * REPLACE (floor(hour) AS hour)
        FROM (SELECT *, {TIME} AS time FROM {cast_fields(relation)})
        QUALIFY time >= min(time) FILTER (calories IS NOT NULL) OVER ())"""
