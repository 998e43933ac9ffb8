"""Test each outlier capping and imputation plan against a Python reference on edge-case groups."""

import json
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit, posexplode

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_broker_records,
    date_at_offset,
    make_df,
    get_physical_plan,
    rows,
)
from vitalsieve.operators.capping import cap_iqr, cap_sigma, with_limits
from vitalsieve.operators.cleaning import (
    apply_profile,
    clean_groups,
    clean_messages,
    build_cleaning_profile,
)
from vitalsieve.operators.filling import fill_donor, fill_mean, fill_mode
from vitalsieve.rules import STANDARD_RULES, CappingRules, ImputationRules, Rules
from vitalsieve.schema import BROKER_RECORD_SCHEMA, TYPED_READING_SCHEMA
from vitalsieve.session import GROUP_ROWS, get_size_limit
from vitalsieve.sources.tables import MESSAGES, read_feed, read_table

DEFAULT_READING = {
    "id": "a",
    "date": date_at_offset(0),
    "hour": 1.0,
    "temperature": -1.0,
    "distance": 3.0,
}


def group(**columns) -> list[dict]:
    return [
        {**DEFAULT_READING, **dict(zip(columns, values))}
        for values in zip(*columns.values())
    ]


EDGE_CASE_GROUPS = [
    group(bpm=[300.0], steps=[7]),
    group(bpm=[None] * 5),
    group(bpm=[60.0, 62.0, None] * 8 + [255.0]),
    group(bpm=[0.1] * 31),
    group(calories=[5.0] * 8 + [900.0, None]),
    group(steps=[-(2**31), 1, 2, 3, 4, 5, 6, 7, 8, None, 2**31 - 1]),
    group(temperature=[0.0] * 9 + [-9999.0, None], calories=[1.0] * 11),
    group(
        gender=["b", "a", "a", "b", None],
        age=["～", "\U0001f600", None, "～", "\U0001f600"],
    ),
    group(
        gender=["FEMALE", "FEMALE", None, None, None],
        age=[">=30", ">=30", None, None, "x"],
    ),
    group(bmi=["<19", "22-24", None, None, "nan"] * 2),
]


def assert_cleaned(cleaned_df):
    actual = sorted(rows(cleaned_df), key=lambda row: (row["msg_offset"], row["pos"]))
    assert len(actual) == sum(map(len, EDGE_CASE_GROUPS))
    for offset, readings in enumerate(EDGE_CASE_GROUPS):
        group_rows = [row for row in actual if row["msg_offset"] == offset]
        for row, expected in zip(
            group_rows, brute_force.clean_group(readings), strict=True
        ):
            assert_same_rows([{name: row[name] for name in expected}], [expected])
        input_labels = [reading.get("bmi") for reading in readings]
        donors = {
            row["bmi"] for row, label in zip(group_rows, input_labels) if label is None
        }
        assert len(donors) == 1 and donors <= (
            set(brute_force.drop_nulls(input_labels)) or {None}
        )
        assert all(
            row["bmi"] == label for row, label in zip(group_rows, input_labels) if label
        )


def test_clean_groups_uses_per_group_statistics(any_spark):
    records = [
        {"msg_offset": offset, "pos": pos, **reading}
        for offset, readings in enumerate(EDGE_CASE_GROUPS)
        for pos, reading in enumerate(readings)
    ]
    readings_df = make_df(
        any_spark, records, f"msg_offset bigint, pos int, {TYPED_READING_SCHEMA}"
    )
    assert_cleaned(clean_groups(readings_df, STANDARD_RULES, ["msg_offset"]))


def test_clean_messages_uses_per_message_statistics(spark):
    messages = make_broker_records(
        json.dumps(readings, default=str) for readings in EDGE_CASE_GROUPS
    )
    assert_cleaned(clean_messages(make_df(spark, messages, BROKER_RECORD_SCHEMA)))


def test_messages_are_parsed_once_and_never_shuffled(spark, sample_dir):
    plan = get_physical_plan(clean_messages(read_table(spark, sample_dir, MESSAGES)))
    assert plan.count("from_json") == 1
    assert "Exchange" not in plan


def test_small_groups_are_cleaned_in_one_shuffle(spark, sample_dir):
    plan = get_physical_plan(clean_groups(read_feed(spark, sample_dir), keys=["id"]))
    assert (plan.count("Exchange"), plan.count("FileScan")) == (1, 1)


def test_empty_input_has_standard_output_types(spark):
    cleaned_df = clean_groups(make_df(spark, [], TYPED_READING_SCHEMA))
    assert dict(cleaned_df.dtypes)["steps"] == "double"
    assert cleaned_df.count() == 0


@pytest.mark.parametrize("beyond_limit", [-1, 0, 1])
def test_quartiles_are_exact_around_group_size_limit(spark, beyond_limit):
    size = get_size_limit(spark, GROUP_ROWS) + beyond_limit
    permuted_value = (col("id") * 7919 % size + 1).cast("double")
    df = spark.range(size).select(
        (col("id") < 0).alias("key"), permuted_value.alias("value")
    )
    limits_df = with_limits(
        df, CappingRules(iqr_columns=("value",), iqr_factor=0.0), ["key"]
    )
    quartiles = [
        brute_force.quantile(range(1, size + 1), level) for level in (0.25, 0.75)
    ]
    assert [
        [*row] for row in limits_df.select("value_limits.*").distinct().collect()
    ] == [quartiles]


@pytest.mark.parametrize(("cap", "name"), [(cap_iqr, "calories"), (cap_sigma, "bpm")])
def test_capping_clips_outliers_and_preserves_nulls(spark, cap, name):
    values = [*map(float, range(30)), None, 1e6]
    df = make_df(spark, [{name: value} for value in values], f"{name} double")
    expected = brute_force.cap_outliers(name, values)
    assert max(brute_force.drop_nulls(expected)) < 1e6
    assert_same_rows(rows(cap(df, [name])), [{name: value} for value in expected])


def test_imputation_groups_null_keys_and_uses_defaults_for_all_null_groups(any_spark):
    records = [{"x": 1.0, "label": "p"}, {"x": 3.0, "label": "p"}, {}, {"key": "void"}]
    df = make_df(any_spark, records, "key string, x double, label string")
    imputed_df = fill_mode(
        fill_mean(df, ["x"], ["key"], default=-1.0), {"label": "none"}, ["key"]
    )
    assert set(map(tuple, imputed_df.collect())) == {
        *((None, x, "p") for x in (1.0, 2.0, 3.0)),
        ("void", -1.0, "none"),
    }


def test_donor_sampling_is_uniform_and_deterministic(spark):
    labels = ["common"] * 20 + ["rare", "rarer", None]
    df = spark.range(600).select("id", posexplode(lit(labels)).alias("pos", "bmi"))

    def sample_donors(source_df, seed):
        imputed_df = fill_donor(source_df, "bmi", ["id"], seed).filter(
            col("pos") == len(labels) - 1
        )
        return dict(imputed_df.select("id", "bmi").collect())

    baseline = sample_donors(df, seed=1)
    assert all(
        150 < Counter(baseline.values())[label] < 250
        for label in ("common", "rare", "rarer")
    )
    assert sample_donors(df.repartition(5, "bmi"), seed=1) == baseline
    assert sample_donors(df, seed=2) != baseline


@pytest.mark.parametrize("taken", ["x_limits", "x_mean"])
def test_helper_column_name_collision_raises(spark, taken):
    rules = Rules(
        capping=CappingRules(iqr_columns=("x",)),
        filling=ImputationRules(mean_columns=("x",)),
    )
    with pytest.raises(AnalysisException, match=taken):
        clean_groups(
            make_df(spark, [], f"key int, x double, {taken} double"), rules, ["key"]
        )


def test_profile_cleans_new_rows_and_leaves_unseen_groups_unchanged(spark):
    rules = Rules(
        capping=CappingRules(iqr_columns=("x",)),
        filling=ImputationRules(mean_columns=("x",)),
    )
    history_df = make_df(
        spark, [{"key": 1, "x": x} for x in (1.0, 2.0, 3.0)], "key int, x double"
    )
    new_records = [{"key": key, "x": x} for key in (1, 2) for x in (50.0, None)]
    profile = build_cleaning_profile(history_df, rules, ["key"])
    cleaned_df = apply_profile(
        make_df(spark, new_records, "key int, x double"), profile, rules, ["key"]
    )
    assert set(map(tuple, cleaned_df.collect())) == {
        (1, 9.0),
        (1, 2.0),
        (2, 50.0),
        (2, None),
    }
