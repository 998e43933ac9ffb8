"""Tests for the conflict report on duplicate wearer-hour readings."""

import math

from tests.support import START, make_feed_rows, get_physical_plan, write_tables
from vitalsieve.plans.quality import conflicting_repeats


def test_plan_has_one_shuffle_and_one_sort(spark, awkward_dir):
    plan = get_physical_plan(conflicting_repeats(spark, awkward_dir))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_handles_missing_values_signed_zeros_null_keys_and_hot_key(any_spark, tmp_path):
    readings = make_feed_rows(
        [
            *({"id": "hot", "steps": n % 7} for n in range(40)),
            {"id": "gaps", "bpm": math.nan, "steps": 1},
            {"id": "gaps", "bpm": math.inf},
            {"id": "gaps", "arrived_at": None},
            {"id": "zeros", "temperature": -0.0, "bpm": 60.0},
            {"id": "zeros", "temperature": -0.0, "bpm": 70.0},
            {"id": "zeros", "temperature": 0.0, "bpm": 60.0},
            *[{"id": "twice", "arrived_at": START, "reading_no": 99}] * 2,
            *[{"id": None}, {"id": ""}, {"date": None}, {"hour": 24.0}] * 2,
            {"id": "once"},
        ]
    )
    report = conflicting_repeats(
        any_spark, write_tables(tmp_path, hourly_readings=readings)
    )
    assert dict(report.dtypes)["versions"] == "bigint"
    assert sorted(report.drop("time").collect()) == [
        ("gaps", 3, 2, "steps", 41),
        ("hot", 40, 7, "steps", 39),
        ("twice", 2, 1, "", 99),
        ("zeros", 3, 2, "bpm", 45),
    ]
