"""Statistical expressions for cleaning: ranks, outlier limits, mode selection, seeded sampling."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    concat_ws,
    lit,
    md5,
    stddev_samp,
    struct,
    when,
)

QUARTILES = {"q1": 0.25, "q3": 0.75}

_SUMMARY_AGGREGATES = {
    "mean": avg,
    "stddev": stddev_samp,
    "least": F.min,
    "greatest": F.max,
}


def quantile_rank(quantile: float, count: Column) -> Column:
    """Return the ascending rank ``ceil(quantile * count)``, using exact decimal arithmetic."""
    return ceil(lit(Decimal(str(quantile))) * count).cast("long")


def mean_and_stddev(value: Column) -> tuple[Column, Column]:
    """Return mean and sample standard deviation aggregates, via ``stable_mean_and_stddev``."""
    return stable_mean_and_stddev(
        {name: aggregate(value) for name, aggregate in _SUMMARY_AGGREGATES.items()}
    )


def describe_over(value: Column, window: WindowSpec) -> Column:
    """Return a struct of ``mean``, ``stddev``, ``least`` and ``greatest`` over a window.

    Store the result in its own column: Spark re-evaluates a window function at every reference.
    """
    return struct(
        *(f(value).over(window).alias(name) for name, f in _SUMMARY_AGGREGATES.items())
    )


def stable_mean_and_stddev(
    summary: Column | dict[str, Column],
) -> tuple[Column, Column]:
    """Return a summary's mean and standard deviation, corrected for constant input.

    If all values are equal, the result is exactly that value and zero. Floating-point error could
    otherwise put a stuck sensor's value outside its own outlier limits.
    """
    mean, stddev, min_value, max_value = (summary[name] for name in _SUMMARY_AGGREGATES)
    is_constant = min_value == max_value
    return (
        when(is_constant, min_value).otherwise(mean),
        when(is_constant & stddev.isNotNull(), 0.0).otherwise(stddev),
    )


def iqr_limits(q1: Column, q3: Column, factor: float) -> Column:
    """Return a struct of ``lower`` and ``upper`` limits, ``factor`` IQRs beyond the quartiles."""
    q1, q3 = q1.cast("double"), q3.cast("double")
    margin = (q3 - q1) * factor
    return make_limits(q1 - margin, q3 + margin)


def sigma_limits(mean: Column, stddev: Column, factor: float) -> Column:
    """Return a struct of ``lower`` and ``upper`` limits, ``factor * stddev`` from the mean."""
    margin = stddev * factor
    return make_limits(mean - margin, mean + margin)


def make_limits(lower: Column | float, upper: Column | float) -> Column:
    """Build a struct of ``lower`` and ``upper`` limits."""
    return struct(lit(lower).alias("lower"), lit(upper).alias("upper"))


def clamp(value: Column, bounds: Column) -> Column:
    """Clamp a value to its bounds. Null bounds are ignored and null values stay null."""
    lower, upper = bounds["lower"], bounds["upper"]
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def outlier_side(value: Column, bounds: Column) -> Column:
    """Return ``low`` or ``high`` for a value strictly out of bounds, otherwise null."""
    return when(value < bounds["lower"], "low").when(value > bounds["upper"], "high")


def mode_sort_key(label: Column, count: Column) -> Column:
    """Return a key that sorts the mode first: count descending, then label with nulls last."""
    return struct(
        (-count).alias("rarity"), label.isNull().alias("missing"), label.alias("label")
    )


def random_sort_key(seed: int, group_cols: Sequence[str], label: Column) -> Column:
    """Return a pseudo-random sort key for a label; the smallest key in each group is selected.

    The key depends only on the seed, the values of ``group_cols`` and the label, so retries are
    deterministic and any SQL engine can reproduce the selection for an audit.
    """
    parts = (part.cast("string") for part in (lit(seed), *map(col, group_cols), label))
    return md5(concat_ws("|", *parts))
