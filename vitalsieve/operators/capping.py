"""Outlier capping with limits computed per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, percentile_approx

from vitalsieve.functions.statistics import (
    QUARTILES,
    clamp,
    describe_over,
    iqr_limits,
    mean_and_stddev,
    sigma_limits,
    stable_mean_and_stddev,
)
from vitalsieve.functions.values import alias_columns
from vitalsieve.operators.groups import Transform, attach, dispatch_by_group_size
from vitalsieve.operators.quantiles import summarize
from vitalsieve.rules import CappingRules

# At this accuracy the percentile sketch keeps every value of a small group, so its quartiles are
# exact. It computes both in one sort, several times faster than two ``percentile_disc`` calls.
_LOSSLESS_ACCURACY = 1_000_000_000


def compute_outlier_limits(
    rows: DataFrame, capping: CappingRules, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute a ``<column>_limits`` struct (``lower``, ``upper``) per group and capped column.

    Both bounds are null if the group has too few values, in which case nothing is capped. Only
    counts and sums are shuffled, so this is best suited to large groups.
    """
    sigma_bounds = [
        sigma_limits(*mean_and_stddev(col(name)), capping.sigma_factor).alias(
            f"{name}_limits"
        )
        for name in capping.sigma_columns
    ]
    iqr_bounds = {
        f"{name}_limits": iqr_limits(
            col(f"{name}_q1"), col(f"{name}_q3"), capping.iqr_factor
        )
        for name in capping.iqr_columns
    }
    summary = summarize(
        rows,
        keys,
        capping.iqr_columns,
        QUARTILES,
        sigma_bounds,
        capping.rank_error,
        assume_large=True,
    )
    return summary.withColumns(iqr_bounds).select(
        *keys, *(f"{c}_limits" for c in capping.columns)
    )


def with_window_limits(
    rows: DataFrame, capping: CappingRules, keys: Sequence[str]
) -> DataFrame:
    """Add exact outlier limits to each row using window functions. Groups must be small."""
    window = Window.partitionBy(*keys)
    probabilities = list(QUARTILES.values())
    statistics, bounds = {}, {}
    for name in capping.iqr_columns:
        limits_col = f"{name}_limits"
        statistics[limits_col] = percentile_approx(
            name, probabilities, _LOSSLESS_ACCURACY
        ).over(window)
        bounds[limits_col] = iqr_limits(
            col(limits_col)[0], col(limits_col)[1], capping.iqr_factor
        )
    for name in capping.sigma_columns:
        limits_col = f"{name}_limits"
        statistics[limits_col] = describe_over(col(name), window)
        bounds[limits_col] = sigma_limits(
            *stable_mean_and_stddev(col(limits_col)), capping.sigma_factor
        )
    return rows.select("*", *alias_columns(statistics)).withColumns(bounds)


def dispatch_by_capping_method(
    rows: DataFrame,
    capping: CappingRules,
    keys: Sequence[str],
    small: Transform,
    large: Transform,
) -> DataFrame:
    """Use ``dispatch_by_group_size`` for exact limits, and always ``large`` for approximate ones."""
    return (
        large(rows)
        if capping.rank_error
        else dispatch_by_group_size(rows, keys, small, large)
    )


def with_limits(
    rows: DataFrame, capping: CappingRules, keys: Sequence[str] = ()
) -> DataFrame:
    """Add each group's outlier limits to its rows without capping any values."""
    return dispatch_by_capping_method(
        rows,
        capping,
        keys,
        small=lambda df: with_window_limits(df, capping, keys),
        large=lambda df: attach(df, compute_outlier_limits(df, capping, keys), keys),
    )


def apply_limits(rows: DataFrame, capping: CappingRules) -> DataFrame:
    """Clamp values using the existing ``<column>_limits`` columns. Capped columns become doubles."""
    return rows.withColumns(
        {name: clamp(col(name), col(f"{name}_limits")) for name in capping.columns}
    )


def cap_outliers(
    rows: DataFrame, capping: CappingRules, keys: Sequence[str] = ()
) -> DataFrame:
    """Clamp each value to its group's limits, preserving nulls."""
    return apply_limits(with_limits(rows, capping, keys), capping).select(*rows.columns)


def cap_iqr(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    factor: float = 3.0,
) -> DataFrame:
    """Clamp ``columns`` to ``factor`` interquartile ranges beyond their group's quartiles."""
    return cap_outliers(
        rows, CappingRules(iqr_columns=tuple(columns), iqr_factor=factor), keys
    )


def cap_sigma(
    rows: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    factor: float = 3.0,
) -> DataFrame:
    """Clamp ``columns`` to ``factor`` standard deviations around their group's mean."""
    return cap_outliers(
        rows, CappingRules(sigma_columns=tuple(columns), sigma_factor=factor), keys
    )
