"""Test joins, quantiles and ordered scans on heavily skewed data."""

import random
import threading
from itertools import accumulate

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from tests import brute_force
from tests.support import make_df, get_physical_plan, rows
from vitalsieve import session
from vitalsieve.operators import ordering
from vitalsieve.operators.cleaning import clean_groups
from vitalsieve.operators.groups import (
    Lookup,
    attach,
    dispatch_by_bucket_size,
    merge_in_range_partitions,
)
from vitalsieve.operators.quantiles import summarize
from vitalsieve.rules import CappingRules, ImputationRules, Rules

QUANTILE_LEVELS = {"p05": 0.05, "median": 0.5, "p95": 0.95, "top": 1.0}
RNG = random.Random(11)
VALUES = {
    "far apart": [
        RNG.choice([-1, 1]) * 10.0 ** RNG.randint(-300, 300) for _ in range(200)
    ],
    "close together": [1e9 + RNG.random() * 1e-3 for _ in range(400)],
    "near zero": [RNG.choice([-0.0, 0.0, 5e-324, -5e-324, 1e-20]) for _ in range(60)],
    "mostly tied": [7.0] * 95 + [1.0, 2.0, 8.0, 9.0, None],
    "single": [3.0],
    "only gaps": [None] * 20,
    None: [float(n) for n in range(20)],
}
POSITIONS = [
    -(2**62),
    *range(-20, 20),
    *range(65_520, 65_560),
    *range(2**41, 2**42, 2**36),
]


@pytest.fixture(scope="module")
def skewed(spark):
    """Return 30,000 rows, a third sharing one hot key, in a session with 16 shuffle partitions."""
    limited_spark = spark.newSession()
    settings = {
        session.BROADCAST_BYTES: 0,
        session.GROUP_ROWS: 500,
        session.JOIN_SLICE_ROWS: 500,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.enabled": False,
        "spark.sql.shuffle.partitions": 16,
    }
    for name, value in settings.items():
        limited_spark.conf.set(name, value)
    row_id = col("id")
    key = when(row_id % 3 == 0, -1).otherwise(row_id % 1_000)
    return limited_spark.range(0, 30_000, 1, 16).select(
        key.alias("key"), (row_id * 999).alias("x")
    )


def make_numbered_groups(spark):
    records = [{"key": "hot", "at": pos, "x": pos % 7 or None} for pos in POSITIONS]
    records += [
        {"key": key, "at": pos, "x": pos}
        for key in ("small", None)
        for pos in (1, 2, 3)
    ]
    return records, make_df(spark, records[::-1], "key string, at bigint, x bigint")


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: attach(df, df.groupBy("key").count(), ["key"]),
        lambda df: ordering.rank_rows(df, ["key"], ["x"], "place"),
        lambda df: ordering.scan(
            df,
            ["key"],
            ordering.integer_levels(col("x")),
            {"sum": ordering.total(col("x"))},
        ),
        lambda df: clean_groups(
            df,
            Rules(capping=CappingRules(("x",)), filling=ImputationRules(("x",))),
            ["key"],
        ),
    ],
    ids=["attach", "rank_rows", "scan", "clean_groups"],
)
def test_hot_key_is_split_across_partitions(skewed, operator):
    by_partition = operator(skewed).groupBy(spark_partition_id())
    counts_df = by_partition.agg(
        count("*").alias("all"), count_if(col("key") < 0).alias("hot")
    )
    partition_counts = rows(counts_df)
    assert sum(row["all"] for row in partition_counts) == 30_000
    assert max(row["hot"] for row in partition_counts) < 10_000 / 3


@pytest.mark.parametrize("hot_key", [-1, None])
def test_only_hot_key_bucket_uses_large_group_strategy(skewed, hot_key):
    def make_flag_transform(is_large):
        return lambda df: df.withColumn("large", lit(is_large))

    input_df = skewed.replace(-1, hot_key, "key")
    routed_df = dispatch_by_bucket_size(
        input_df, ["key"], make_flag_transform(False), make_flag_transform(True)
    )
    group_sizes = rows(routed_df.groupBy("key", "large").count())
    large_bucket_counts = {
        row["key"]: row["count"] for row in group_sizes if row["large"]
    }
    assert (
        len(group_sizes) == 1_001 and sum(row["count"] for row in group_sizes) == 30_000
    )
    assert large_bucket_counts[hot_key] == 10_000 and len(large_bucket_counts) < 10


def test_hot_key_is_preaggregated_before_range_partitioning(skewed):
    def merge(df):
        return df.groupBy("key").agg(
            F.sum("x").alias("x"), count("*").alias("received")
        )

    merged = {
        row["key"]: row
        for row in rows(merge_in_range_partitions(skewed, ["key"], merge))
    }
    assert len(merged) == 1_001
    assert (merged[-1]["x"], merged[-1]["received"]) == (
        999 * sum(range(0, 30_000, 3)),
        1,
    )


@pytest.mark.parametrize("hot_share", [0.1, 0.9])
def test_cleaning_large_groups_reads_source_at_most_five_times(spark, hot_share):
    limited_spark = spark.newSession()
    limited_spark.conf.set(session.GROUP_ROWS, 100)
    rows_read = limited_spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    key_expr = f"if(id < {3_000 * hot_share}, -1, id % 100)"
    df = limited_spark.range(3_000).selectExpr(
        f"{key_expr} AS key", "sqrt(id) AS x", "id / 7 AS y"
    )
    source_df = df.mapInArrow(count_rows, df.schema)
    rules = Rules(
        capping=CappingRules(("x",), ("y",)), filling=ImputationRules(("x", "y"))
    )
    assert len(rows(clean_groups(source_df, rules, ["key"]))) == 3_000
    assert rows_read.value == 3_000 * (3 if hot_share < 0.5 else 5)


def test_approx_limits_are_independent_of_large_group_threshold(spark):
    def compute_upper_limit(max_group_rows: int) -> float:
        limited_spark = spark.newSession()
        limited_spark.conf.set(session.GROUP_ROWS, max_group_rows)
        df = limited_spark.range(0, 5_000, 1, 1).selectExpr(
            "0 AS key", "if(id = 0, 1e9, id) AS x"
        )
        rules = Rules(capping=CappingRules(("x",), rank_error=0.1))
        return clean_groups(df, rules, ["key"]).agg(F.max("x")).first()[0]

    assert compute_upper_limit(4_999) == compute_upper_limit(5_000) < 1e9


def test_summary_is_broadcast_only_within_size_threshold(spark):
    limited_spark = spark.newSession()
    limited_spark.conf.set(session.BROADCAST_BYTES, 10_000)
    limited_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = limited_spark.range(10)
    for text_length, expect_shuffle in ((10, False), (5_000, True)):
        payload = struct(array(repeat(lit("x"), text_length)))
        joined_df = attach(df, df.withColumn("note", payload), ["id"])
        assert ("SortMergeJoin" in get_physical_plan(joined_df)) == expect_shuffle


def test_lookup_size_is_measured_when_observation_hangs(spark, monkeypatch):
    monkeypatch.setattr(
        Observation, "get", property(lambda _: threading.Event().wait())
    )
    assert Lookup(spark.range(10), ["id"]).size_in_bytes == 10 * (8 + 64)


@pytest.mark.parametrize(
    ("how", "size"), [("left", 114), ("inner", 113), ("semi", 63), ("anti", 1)]
)
def test_lookup_join_is_null_safe_and_preserves_duplicates(any_spark, how, size):
    df = make_df(
        any_spark, [{"key": "hot"}] * 50 + [{}] * 13 + [{"key": "alone"}], "key string"
    )
    lookup_rows = [
        {"key": "hot", "n": 1},
        {"key": "hot", "n": 2},
        {"n": 3},
        {"key": "alone", "n": 0},
    ]
    lookup = Lookup(
        make_df(any_spark, lookup_rows, "key string, n int"), ["key"], col("n") > 0
    )
    assert lookup.join(df, how).count() == size


def test_quantiles_are_exact(any_spark):
    records = [{"key": key, "x": x} for key, values in VALUES.items() for x in values]
    summary_df = summarize(
        make_df(any_spark, records, "key string, x double"),
        ["key"],
        ["x"],
        QUANTILE_LEVELS,
    )
    assert {
        row["key"]: [row[f"x_{name}"] for name in QUANTILE_LEVELS]
        for row in rows(summary_df)
    } == {
        key: [brute_force.quantile(values, level) for level in QUANTILE_LEVELS.values()]
        for key, values in VALUES.items()
    }


def test_quantiles_are_exact_for_integers_beyond_double_precision(tight_spark):
    values = [2**62 + n for n in range(41)]
    df = make_df(tight_spark, [{"x": x} for x in values], "x bigint")
    assert summarize(df, [], ["x"], {"median": 0.5}).first()["x_median"] == 2**62 + 20


def test_global_summary_of_empty_input_has_one_row(spark):
    summary_df = summarize(
        spark.range(0), [], ["id"], {"median": 0.5}, [count("id").alias("n")]
    )
    assert rows(summary_df) == [{"row_count": 0, "n": 0, "id_median": None}]


def test_rejects_out_of_range_quantile_level(spark):
    with pytest.raises(ValueError, match="above 0"):
        summarize(spark.range(1), [], ["id"], {"none": 0.0})


@pytest.mark.parametrize("include_current", [True, False])
def test_scans_propagate_across_block_boundaries(any_spark, include_current):
    records, df = make_numbered_groups(any_spark)
    x = col("x")
    levels = ordering.integer_levels(col("at"))
    aggregates = {
        "sum": ordering.total(x),
        "last": ordering.forward_fill(x),
        "next": ordering.backward_fill(x),
    }
    scanned_rows = rows(ordering.scan(df, ["key"], levels, aggregates, include_current))

    assert len(scanned_rows) == len(records)
    for row in scanned_rows:
        group = [
            other
            for other in records
            if other["key"] == row["key"] and other["x"] is not None
        ]
        candidates = [
            other for other in group if include_current or other["at"] != row["at"]
        ]
        preceding = [other["x"] for other in candidates if other["at"] <= row["at"]]
        following = [other["x"] for other in candidates if other["at"] >= row["at"]]
        assert row["sum"] == [None, *accumulate(preceding)][-1]
        assert (row["last"], row["next"]) == (
            [None, *preceding][-1],
            [*following, None][0],
        )


def test_doubles_are_scanned_in_ascending_order(tight_spark):
    values = sorted(
        {x for group in VALUES.values() for x in brute_force.drop_nulls(group)}
    )
    df = make_df(tight_spark, [{"key": 1, "x": x} for x in values], "key int, x double")
    aggregates = {"place": ordering.total(lit(1))}
    scanned_df = ordering.scan(df, ["key"], ordering.real_levels(col("x")), aggregates)
    assert dict(scanned_df.select("place", "x").collect()) == dict(
        enumerate(values, start=1)
    )


def test_ranks_restart_in_each_group(any_spark):
    records, df = make_numbered_groups(any_spark)
    ranked_rows = rows(ordering.rank_rows(df, ["key"], [desc("at")], "place"))
    assert len(ranked_rows) == len(records)
    for row in ranked_rows:
        assert row["place"] == sum(
            other["key"] == row["key"] and other["at"] >= row["at"] for other in records
        )


def test_equal_width_buckets_preserve_order_and_use_every_bucket(spark):
    df = make_df(
        spark, [{"at": pos} for pos in (-(2**63), -5, 0, 0, 9, 2**63 - 1)], "at bigint"
    )
    bucketed_df = df.withColumn("range", ordering.equal_width_bucket(df, col("at"), 3))
    assert [row["range"] for row in bucketed_df.orderBy("at").collect()] == [
        0,
        1,
        1,
        1,
        1,
        2,
    ]
