"""Statistics over array columns, for small groups already collected into a single row.

Unless noted otherwise, functions expect arrays without nulls and return null for an empty array.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    coalesce,
    get,
    inline,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from vitalsieve.functions.statistics import mode_sort_key, quantile_rank
from vitalsieve.functions.values import alias_columns


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark would otherwise re-evaluate it at each reference, and once per element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def unpivot(key_column: str, rows: Mapping[object, Mapping[str, Column]]) -> Column:
    """Return a generator expression that emits one row per entry, with its key in ``key_column``."""
    structs = [
        struct(lit(key).alias(key_column), *alias_columns(columns))
        for key, columns in rows.items()
    ]
    return inline(array(*structs))


def array_sum(values: Column) -> Column:
    """Return the sum as a double, or 0 for an empty array."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def array_mean(values: Column) -> Column:
    """Return the mean, with no floating-point error when all values are equal."""
    min_value = array_min(values)
    mean = try_divide(array_sum(values), size(values))
    return when(min_value == array_max(values), min_value).otherwise(mean)


def array_stddev(values: Column) -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    squared_deviations = let(
        array_mean(values),
        lambda mean: transform(values, lambda value: (value - mean) * (value - mean)),
    )
    return when(
        size(values) > 1, sqrt(array_sum(squared_deviations) / (size(values) - 1))
    )


def sorted_quantile(ascending: Column, share: float) -> Column:
    """Return the nearest-rank quantile of a sorted array: the value at rank ``ceil(share * n)``."""
    return get(ascending, (quantile_rank(share, size(ascending)) - 1).cast("int"))


def array_mode(labels: Column) -> Column:
    """Return the most frequent element. Null counts as a distinct value and can be the mode."""

    def sorted_mode(sorted_labels: Column) -> Column:
        def run_end_index(label: Column, index: Column) -> Column:
            is_last = index == size(sorted_labels) - 1
            return when(
                is_last | ~label.eqNullSafe(get(sorted_labels, index + 1)), index
            )

        def build_sort_keys(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda end, run_index: mode_sort_key(
                    sorted_labels[end],
                    end - coalesce(get(run_ends, run_index - 1), lit(-1)),
                ),
            )

        return array_min(
            let(array_compact(transform(sorted_labels, run_end_index)), build_sort_keys)
        )["label"]

    return let(sort_array(labels), sorted_mode)
