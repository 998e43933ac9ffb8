"""Null imputation using a group's mean, its mode, or a randomly sampled donor label."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnull,
    lag,
    lit,
    min_by,
    mode,
    struct,
    try_divide,
    when,
)

from vitalsieve.functions.arrays import unpivot
from vitalsieve.functions.statistics import random_sort_key, mode_sort_key
from vitalsieve.functions.values import alias_columns
from vitalsieve.operators.groups import attach
from vitalsieve.rules import ImputationRules


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count the ``readings`` per group, ``field`` and ``label``, including null labels.

    ``aggregates`` are additional sums or counts over the same rows. Rows are pre-aggregated by
    label combination, so the unpivot expands only those combinations rather than every input row.
    """
    aggregates = {"readings": count("*"), **(aggregates or {})}
    labels = {name: {"label": col(name)} for name in columns}
    return (
        df.groupBy(*keys, *columns)
        .agg(*alias_columns(aggregates))
        .select(*keys, *aggregates, unpivot("field", labels))
        .groupBy(*keys, "field", "label")
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )


def mode_of(column: str) -> Column:
    """Aggregate ``value_counts`` output to the mode of ``column``, which may be null."""
    sort_key = mode_sort_key(col("label"), col("readings"))
    return F.min(when(col("field") == column, sort_key))["label"]


def label_of(column: str) -> Column:
    """Return the label of a ``value_counts`` row if its field is ``column``, otherwise null."""
    return when(col("field") == column, col("label"))


def compute_fill_values(
    df: DataFrame,
    imputation: ImputationRules,
    keys: Sequence[str] = (),
    label_aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's row count (``readings``) and fill values.

    The fill values are ``<column>_mean`` (the default if all values are null), ``<column>_mode``
    (the default if null is the most frequent value) and ``<column>_donor`` (sampled uniformly from
    the group's distinct labels). ``label_aggregates`` are additional aggregates over the group's
    ``value_counts``.
    """
    label_columns = list(
        dict.fromkeys([*imputation.mode_defaults, *imputation.donor_columns])
    )
    aggregates = {
        **{f"{name}_sum": F.sum(name) for name in imputation.mean_columns},
        **{f"{name}_count": count(name) for name in imputation.mean_columns},
    }
    if label_columns:
        counts = value_counts(df, label_columns, keys, aggregates)
    else:
        counts = df.groupBy(*keys).agg(
            count("*").alias("readings"), *alias_columns(aggregates)
        )

    def compute_total(name: str) -> Column:
        # Each reading is counted once per label column, so use only the first to avoid overcounting.
        is_first_field = (
            col("field") == label_columns[0] if label_columns else lit(True)
        )
        return coalesce(F.sum(when(is_first_field, col(name))), lit(0))

    def compute_mean(name: str) -> Column:
        mean = try_divide(compute_total(f"{name}_sum"), compute_total(f"{name}_count"))
        return coalesce(mean, lit(imputation.mean_default))

    def compute_mode(name: str, default: str) -> Column:
        return coalesce(mode_of(name), lit(default))

    def sample_donor(name: str) -> Column:
        sort_key = random_sort_key(imputation.seed, keys, col("label"))
        return min_by("label", when(label_of(name).isNotNull(), sort_key))

    values = {
        "readings": compute_total("readings"),
        **fill_value_columns(imputation, compute_mean, compute_mode, sample_donor),
    }
    return counts.groupBy(*keys).agg(*alias_columns(values), *label_aggregates)


def with_window_fill_values(
    df: DataFrame, imputation: ImputationRules, keys: Sequence[str]
) -> DataFrame:
    """Add fill values to each row using window functions. Groups must be small."""
    window = Window.partitionBy(*keys)

    def compute_mean(name: str) -> Column:
        return coalesce(avg(name).over(window), lit(imputation.mean_default))

    def compute_mode(name: str, default: str) -> Column:
        # The struct makes ``mode`` count nulls, and the flag breaks ties in favour of non-nulls.
        mode_struct = mode(struct(isnull(name), name), deterministic=True).over(window)
        return coalesce(mode_struct[name], lit(default))

    def sample_donor(name: str) -> Column:
        # Compute one sort key per distinct label to avoid hashing every row.
        label = col(name)
        is_new_label = label.isNotNull() & ~label.eqNullSafe(
            lag(name).over(window.orderBy(name))
        )
        return min_by(
            name, when(is_new_label, random_sort_key(imputation.seed, keys, label))
        ).over(window)

    return df.select(
        "*",
        *alias_columns(
            fill_value_columns(imputation, compute_mean, compute_mode, sample_donor)
        ),
    )


def fill_value_columns(
    imputation: ImputationRules,
    mean_fn: Callable[[str], Column],
    mode_fn: Callable[[str, str], Column],
    donor_fn: Callable[[str], Column],
) -> dict[str, Column]:
    """Build the columns that ``apply_fill_values`` reads, given a function for each strategy."""
    return {
        **{f"{name}_mean": mean_fn(name) for name in imputation.mean_columns},
        **{
            f"{name}_mode": mode_fn(name, default)
            for name, default in imputation.mode_defaults.items()
        },
        **{f"{name}_donor": donor_fn(name) for name in imputation.donor_columns},
    }


def apply_fill_values(df: DataFrame, imputation: ImputationRules) -> DataFrame:
    """Replace nulls using the fill value columns already present in ``df``."""
    fill_cols = {
        **{name: f"{name}_mean" for name in imputation.mean_columns},
        **{name: f"{name}_mode" for name in imputation.mode_defaults},
        **{name: f"{name}_donor" for name in imputation.donor_columns},
    }
    return df.withColumns(
        {name: coalesce(name, fill_col) for name, fill_col in fill_cols.items()}
    )


def fill_nulls(
    df: DataFrame, imputation: ImputationRules, keys: Sequence[str] = ()
) -> DataFrame:
    """Replace nulls with their group's fill values, leaving non-null values unchanged."""
    joined_df = attach(
        df, compute_fill_values(df, imputation, keys).drop("readings"), keys
    )
    return apply_fill_values(joined_df, imputation).select(*df.columns)


def fill_mean(
    df: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str] = (),
    default: float = 0.0,
) -> DataFrame:
    """Fill nulls in ``columns`` with the group mean, or ``default`` if the group is all null."""
    return fill_nulls(
        df, ImputationRules(mean_columns=tuple(columns), mean_default=default), keys
    )


def fill_mode(
    df: DataFrame, defaults: Mapping[str, str], keys: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls in string columns with the group mode, or their default if the mode is null."""
    return fill_nulls(df, ImputationRules(mode_defaults=defaults), keys)


def fill_donor(
    df: DataFrame, column: str, keys: Sequence[str] = (), seed: int = 0
) -> DataFrame:
    """Fill all of a group's nulls in a string column with one label sampled from that group."""
    return fill_nulls(df, ImputationRules(donor_columns=(column,), seed=seed), keys)
