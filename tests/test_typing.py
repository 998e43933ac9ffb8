"""Tests for casting and validating raw readings. The edge-case strings are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, unix_micros

from tests.support import make_df, rows
from vitalsieve.functions import clock
from vitalsieve.operators import screening
from vitalsieve.rules import BLANK_FEED_RULES
from vitalsieve.schema import FIELDS, LABELS, TYPED_READING_SCHEMA, WIRE_READING_SCHEMA

MISSING_VALUES = [None, "", "NaN", '"NaN"']
INVALID_NUMBERS = [*MISSING_VALUES, " ", ".", "e3", "12,5", "72 bpm", "٣"]
INVALID_NUMBERS += [
    "Infinity",
    "1e999",
    "1d",
    "0x1p3",
    "7\n",
]  # A plain cast would accept these.
INVALID_DATES = [
    *MISSING_VALUES,
    "2023-02-29",
    "2024-2-9",
    "2024",
    "19/02/2024",
    "2024-02-19x",
    "0000-01-01",
]
PARSE_CASES = {
    "double": {
        **{
            "07": 7.0,
            "-.5": -0.5,
            "+71.5": 71.5,
            "1e3": 1000.0,
            " 5. ": 5.0,
            "-9999": -9999.0,
        },
        **dict.fromkeys(INVALID_NUMBERS),
    },
    "int": {
        **{
            "134.0": 134,
            "1e3": 1000,
            "-7.9": -7,
            "2147483647.9": 2**31 - 1,
            "2147483648": None,
        },
        **dict.fromkeys([*INVALID_NUMBERS, "1e20"]),
    },
    "date": {
        **dict.fromkeys(
            ["2024-02-29", " 2024-02-29 ", "2024-02-29T23:59:59"], date(2024, 2, 29)
        ),
        **dict.fromkeys(INVALID_DATES),
    },
    "string": {
        "nan": "nan",
        " ": " ",
        " MALE": " MALE",
        **dict.fromkeys(MISSING_VALUES),
    },
}


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_missing_and_unparseable_strings_cast_to_null(spark, kind):
    raw_df = make_df(
        spark, [{"text": text} for text in PARSE_CASES[kind]], "text string"
    )
    typed_df = screening.cast_columns(
        raw_df.withColumn("value", col("text")), {"value": kind}
    )
    assert dict(typed_df.dtypes)["value"] == kind
    assert {row["text"]: row["value"] for row in rows(typed_df)} == PARSE_CASES[kind]


def test_event_time_is_truncated_to_hour_even_in_dst_gap(spark):
    expected = {
        0.0: 0,
        2.0: 2,
        7.5: 7,
        23.999: 23,
        24.0: None,
        -0.5: None,
        1e12: None,
        None: None,
    }
    readings = [{"date": date(2024, 3, 10), "hour": hour} for hour in expected]
    result = screening.add_event_time(
        make_df(spark, readings, "date date, hour double")
    )
    assert {row["hour"]: row["time"] for row in rows(result)} == {
        hour: None if truncated_hour is None else datetime(2024, 3, 10, truncated_hour)
        for hour, truncated_hour in expected.items()
    }


def test_timestamp_ntz_round_trips_through_utc_instant(spark):
    time = datetime(2024, 3, 10, 2, 30, 0, 7)
    instant = clock.utc_instant(col("time"))
    [row] = rows(
        make_df(spark, [{"time": time}], "time timestamp_ntz").select(
            unix_micros(instant).alias("micros"), clock.utc_clock(instant).alias("back")
        )
    )
    assert row == {"micros": 1_710_037_800_000_007, "back": time}


def test_readings_require_keys_and_five_non_null_fields(spark):
    keys = {"id": "a", "date": date(2024, 3, 9), "hour": 99.0}
    readings = [
        {**keys, "bpm": 1.0, "steps": 0},
        {**keys, "bpm": 2.0},
        {
            **keys,
            "bpm": 3.0,
            "calories": float("nan"),
            "distance": float("inf"),
            "age": "",
        },
        {**keys, "bpm": 4.0, "steps": 0, "age": "<30", "id": "NaN"},
        {**keys, "bpm": 5.0, "steps": 0, "age": "<30", "hour": float("nan")},
    ]
    valid_df = screening.screen_readings(
        screening.nullify_missing_values(make_df(spark, readings, TYPED_READING_SCHEMA))
    )
    assert [(row["bpm"], row["time"]) for row in rows(valid_df)] == [(1.0, None)]


def test_sparse_row_filter_counts_missing_tokens_as_present_until_nullified(spark):
    reading = {
        "id": "a",
        "date": "2024-03-09",
        "hour": "1",
        **dict.fromkeys(LABELS, '"NaN"'),
    }
    raw_df = make_df(spark, [reading], WIRE_READING_SCHEMA)
    assert (
        screening.drop_sparse_rows(
            screening.nullify_missing_tokens(raw_df, LABELS), FIELDS, 6
        ).count()
        == 0
    )
    assert (
        screening.nullify_missing_tokens(
            screening.drop_sparse_rows(raw_df, FIELDS, 6), LABELS
        ).count()
        == 1
    )


def test_blank_feed_rules_keep_nan_labels_and_empty_ids_as_strings(spark):
    raw_df = make_df(
        spark, [{"id": "", "age": "", "bmi": "NaN", "bpm": "NaN"}], WIRE_READING_SCHEMA
    )
    [typed_row] = rows(screening.cast_readings(raw_df, BLANK_FEED_RULES.screening))
    assert [typed_row[name] for name in ("id", "age", "bmi", "bpm")] == [
        "",
        None,
        "NaN",
        None,
    ]


def test_keeps_column_exactly_at_completeness_threshold(spark):
    data = (
        [{"full": 1, "edge": 1}] * 3 + [{"full": 1, "thin": 1}] * 2 + [{"full": 1}] * 5
    )
    df = make_df(spark, data, "full int, edge int, thin int")
    assert screening.drop_sparse_columns(df, df.columns).columns == ["full", "edge"]


@pytest.mark.parametrize(("first_known", "hours_left"), [(3, [3, 3, 4, 4]), (None, [])])
def test_trim_leading_keeps_all_rows_from_first_hour_with_data(
    spark, first_known, hours_left
):
    data = [{"hour": hour} for hour in range(5)]
    data += [
        {"hour": hour, "calories": 0.0 if hour == first_known else None}
        for hour in range(5)
    ]
    history = make_df(spark, data, "hour int, calories double")
    trimmed = screening.trim_leading(history, "hour", "calories")
    assert sorted(row["hour"] for row in rows(trimmed)) == hours_left
