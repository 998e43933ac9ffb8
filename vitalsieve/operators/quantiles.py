"""Grouped aggregation with exact or approximate quantiles, for groups of any size.

Spark's exact percentiles collect all of a group's values in one task. This module does that only
for groups known to be small. For a large group it builds a histogram, then repeatedly subdivides
the bin containing the target rank until a single value remains. These passes shuffle only counts,
never the raw values, and each narrows the search roughly a thousandfold. Two or three passes are
typical, and seven is the worst case. The first pass also computes all other aggregates.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    first,
    floor,
    lit,
    percentile_approx,
    sort_array,
    struct,
    try_divide,
    when,
)

from vitalsieve.functions.arrays import sorted_quantile, unpivot
from vitalsieve.functions.statistics import quantile_rank
from vitalsieve.functions.values import alias_columns
from vitalsieve.operators.groups import Lookup, dispatch_by_group_size
from vitalsieve.operators.ordering import magnitude_bucket
from vitalsieve.session import GROUP_ROWS, get_size_limit

_CELLS_PER_PASS = 4096
# Sentinel index of an extra constant column whose single bin contains all rows of a group.
_WHOLE_GROUP = -1


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    aggregates: Sequence[Column] = (),
    rank_error: float | None = None,
    assume_large: bool = False,
) -> DataFrame:
    """Return one row per group with ``row_count``, ``aggregates`` and quantiles of ``columns``.

    For each entry of ``quantiles``, such as ``"q1": 0.25``, column ``<column>_q1`` holds the value
    at ascending rank ``ceil(0.25 * n)`` among the n non-null values, which must be finite. If
    ``rank_error`` is set, quantiles are approximated in one pass to within that relative error.
    ``assume_large`` skips the group size check; use it when few groups, if any, are small.
    """
    if not all(0 < p <= 1 for p in quantiles.values()):
        raise ValueError(
            f"quantiles must lie above 0 and not above 1: {dict(quantiles)}"
        )
    aggregates = [count("*").alias("row_count"), *aggregates]

    def summarize_single_pass(
        groups_df: DataFrame,
        agg_fn: Callable[[str], Column],
        quantile_fn: Callable[[Column, float], Column],
    ) -> DataFrame:
        array_aggs = {f"_{column}": agg_fn(column) for column in columns}
        quantile_cols = {
            f"{column}_{label}": quantile_fn(col(f"_{column}"), p)
            for column in columns
            for label, p in quantiles.items()
        }
        summary_df = groups_df.groupBy(*keys).agg(
            *aggregates, *alias_columns(array_aggs)
        )
        return summary_df.withColumns(quantile_cols).drop(*array_aggs)

    def summarize_small_groups(groups_df: DataFrame) -> DataFrame:
        return summarize_single_pass(
            groups_df, lambda name: sort_array(collect_list(name)), sorted_quantile
        )

    def summarize_large_groups(groups_df: DataFrame) -> DataFrame:
        return _summarize_by_refinement(groups_df, keys, columns, quantiles, aggregates)

    if not columns:
        return df.groupBy(*keys).agg(*aggregates)
    if rank_error:
        # Double the nominal accuracy to allow for the error from merging many partial sketches.
        probabilities = list(quantiles.values())
        accuracy = math.ceil(2 / rank_error)
        return summarize_single_pass(
            df,
            lambda name: percentile_approx(name, probabilities, accuracy),
            lambda estimates, p: estimates[probabilities.index(p)],
        )
    if assume_large:
        return summarize_large_groups(df)
    return dispatch_by_group_size(
        df, keys, summarize_small_groups, summarize_large_groups
    )


def _summarize_by_refinement(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Compute each group's ``aggregates`` and ``<column>_<label>`` quantiles in shared passes."""
    columns_by_index = {
        index: {"_value": col(column)} for index, column in enumerate(columns)
    }
    columns_by_index[_WHOLE_GROUP] = {"_value": lit(0)}
    values_df = df.select("*", unpivot("_column", columns_by_index)).filter(
        col("_value").isNotNull()
    )
    group_aggs = when(col("_column") == _WHOLE_GROUP, struct(*aggregates)).alias(
        "_others"
    )
    agg_results = first("_others", ignorenulls=True)
    if not keys:
        agg_results = coalesce(
            agg_results, df.limit(0).agg(struct(*aggregates)).scalar()
        )
    quantile_cols = [
        F.max(when((col("_column") == index) & (col("_point") == label), col("_low")))
        .cast(df.schema[column].dataType)
        .alias(f"{column}_{label}")
        for index, column in enumerate(columns)
        for label in quantiles
    ]
    bins_df = _refine_quantile_bins(
        values_df, [*keys, "_column"], quantiles, group_aggs
    )
    summary_df = bins_df.groupBy(*keys).agg(
        agg_results.alias("_others"), struct(*quantile_cols).alias("_points")
    )
    return summary_df.select(*keys, "_others.*", "_points.*")


def _refine_quantile_bins(
    values_df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    aggregate: Column,
) -> DataFrame:
    """Narrow ``_value`` to a single-valued bin per group and quantile; ``_low`` is the result.

    Bins resolved in the first pass also include the ``aggregate`` of their rows.
    """
    value = col("_value")
    low = col("_low")
    high = col("_high")
    quantile_keys = [*keys, "_point"]

    total_count = F.sum("_size").over(Window.partitionBy(*keys))
    ranks = {
        label: {"_rank": quantile_rank(p, col("_total"))}
        for label, p in quantiles.items()
    }
    bins_df = _build_histogram(
        values_df, keys, [magnitude_bucket(value)], aggregate
    ).withColumn("_total", total_count)
    bins_df = bins_df.select("*", unpivot("_point", ranks))

    # Split oversized bins into equal-width sub-bins; otherwise use one bin per distinct value.
    bin_start = low.cast("double")
    bin_index = floor(try_divide(value - bin_start, high - bin_start) * _CELLS_PER_PASS)
    sub_bin = when(
        col("_size") > get_size_limit(values_df.sparkSession, GROUP_ROWS), bin_index
    )
    value_bin = when(sub_bin.isNull(), value)

    rank_in_bin = col("_rank") - col("_below")
    contains_rank = col("_rank").between(1, col("_size"))
    resolved_dfs = []
    while True:
        target_bins_df = bins_df.withColumn("_rank", rank_in_bin).filter(contains_rank)
        unresolved = Lookup(target_bins_df, keys, where=low < high)
        resolved_dfs.append(unresolved.summary.filter(low == high))
        if unresolved.is_empty:
            return reduce(
                partial(DataFrame.unionByName, allowMissingColumns=True), resolved_dfs
            )
        candidates_df = unresolved.join(values_df, "inner").filter(
            value.between(low, high)
        )
        bins_df = _build_histogram(
            candidates_df, [*quantile_keys, "_rank"], [sub_bin, value_bin]
        )


def _build_histogram(
    values_df: DataFrame,
    keys: Sequence[str],
    bin_exprs: Sequence[Column],
    *aggregates: Column,
) -> DataFrame:
    """Return each non-empty bin's row count, value range and count of values in lower bins."""
    bin_cols = {f"_cell_{index}": expr for index, expr in enumerate(bin_exprs)}
    bin_stats = {"_size": count("*"), "_low": F.min("_value"), "_high": F.max("_value")}
    bins_df = (
        values_df.groupBy(*keys, *alias_columns(bin_cols))
        .agg(*alias_columns(bin_stats), *aggregates)
        .drop(*bin_cols)
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_low"))
    return bins_df.withColumn("_below", cumulative_count - col("_size"))
