"""Cast readings to their types, and drop rows and columns with too many missing values."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, try_divide

from vitalsieve.functions.arrays import unpivot
from vitalsieve.functions.clock import is_valid_hour, reading_time
from vitalsieve.functions.readings import parse_field
from vitalsieve.functions.values import PARSERS, finite_or_null, present_text
from vitalsieve.operators.groups import attach
from vitalsieve.rules import MISSING_VALUE_TOKENS, ScreeningRules
from vitalsieve.schema import FIELDS, LABELS

# Minimum fraction of non-null values required to keep a column of an export.
MIN_FILLED_SHARE = 0.3


def nullify_missing_tokens(
    df: DataFrame,
    columns: Sequence[str],
    missing_tokens: Sequence[str] = MISSING_VALUE_TOKENS,
) -> DataFrame:
    """Replace missing-value tokens with null in the string ``columns``."""
    return df.withColumns(
        {name: present_text(col(name), missing_tokens) for name in columns}
    )


def cast_columns(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Parse string columns as double, int, date or string; missing or invalid text becomes null."""
    return df.withColumns(
        {name: PARSERS[dtype](col(name)) for name, dtype in dtypes.items()}
    )


def cast_readings(
    raw_df: DataFrame, screening: ScreeningRules = ScreeningRules()
) -> DataFrame:
    """Cast the eleven string fields of each reading to their schema types."""
    return raw_df.withColumns(
        {name: parse_field(name, col(name), screening) for name in FIELDS}
    )


def nullify_missing_values(
    readings_df: DataFrame, screening: ScreeningRules = ScreeningRules()
) -> DataFrame:
    """Replace NaN, infinities and missing-value tokens with null in already typed readings."""
    dtypes = {name: dtype for name, dtype in readings_df.dtypes if name in FIELDS}
    numeric_cols = {
        name: finite_or_null(col(name))
        for name, dtype in dtypes.items()
        if dtype == "double"
    }
    string_cols = {
        name: parse_field(name, col(name), screening)
        for name in ("id", *LABELS)
        if name in dtypes
    }
    return readings_df.withColumns({**numeric_cols, **string_cols})


def drop_sparse_rows(
    df: DataFrame, columns: Sequence[str], max_missing: int
) -> DataFrame:
    """Drop the rows in which more than ``max_missing`` of ``columns`` are null."""
    return df.dropna(thresh=max(len(columns) - max_missing, 0), subset=list(columns))


def require_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop the rows in which any of ``columns`` is null."""
    return drop_sparse_rows(df, columns, max_missing=0)


def add_event_time(readings_df: DataFrame) -> DataFrame:
    """Add ``time``, the start of each reading's hour; null without a valid date and hour."""
    return readings_df.withColumn("time", reading_time(col("date"), col("hour")))


def screen_readings(
    readings_df: DataFrame, screening: ScreeningRules = ScreeningRules()
) -> DataFrame:
    """Drop typed readings with null required fields or too many nulls, and add the event time."""
    filtered_df = drop_sparse_rows(readings_df, FIELDS, screening.max_missing)
    return add_event_time(require_columns(filtered_df, screening.required))


def get_timed_readings(readings_df: DataFrame) -> DataFrame:
    """Return readings with a valid date and hour, adding ``time`` and nullifying missing values."""
    valid_df = readings_df.filter(col("date").isNotNull() & is_valid_hour(col("hour")))
    return nullify_missing_values(add_event_time(valid_df))


def has_wearer() -> Column:
    """Return a predicate for a non-missing wearer ``id`` that can be pushed down to a file scan."""
    return ~col("id").isin(*MISSING_VALUE_TOKENS)


def get_wearer_readings(readings_df: DataFrame) -> DataFrame:
    """Return readings that have both a wearer id and a valid event time."""
    return get_timed_readings(readings_df.filter(has_wearer()))


def compute_completeness(
    df: DataFrame, columns: Sequence[str], min_completeness: float = MIN_FILLED_SHARE
) -> DataFrame:
    """Return a row per column with its non-null count and whether it meets ``min_completeness``."""
    counts_df = df.agg(
        count("*").alias("records"), array(*map(count, columns)).alias("n")
    )
    column_stats = {
        name: {
            "column_no": lit(i + 1),
            "records": col("records"),
            "present": col("n")[i],
        }
        for i, name in enumerate(columns)
    }
    return counts_df.select(unpivot("column_name", column_stats)).withColumns(
        {
            "present_share": try_divide("present", "records"),
            "kept": col("present") >= col("records") * Decimal(str(min_completeness)),
        }
    )


def get_sparse_columns(completeness_df: DataFrame) -> list[str]:
    """Return the names of the columns below the threshold in a ``compute_completeness`` report."""
    return [row.column_name for row in completeness_df.filter(~col("kept")).collect()]


def drop_sparse_columns(
    df: DataFrame, columns: Sequence[str], min_completeness: float = MIN_FILLED_SHARE
) -> DataFrame:
    """Drop any of ``columns`` whose non-null fraction is below ``min_completeness``."""
    return df.drop(
        *get_sparse_columns(compute_completeness(df, columns, min_completeness))
    )


def trim_leading(
    df: DataFrame, order_col: str, signal_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Drop each group's rows before its first non-null ``signal_col``, or all if it has none.

    The ``order_col`` value of that first non-null row is added as ``start_<order_col>``.
    """
    start_col = f"start_{order_col}"
    starts_df = (
        df.filter(col(signal_col).isNotNull())
        .groupBy(*keys)
        .agg(F.min(order_col).alias(start_col))
    )
    return attach(df, starts_df, keys, "inner").filter(col(order_col) >= col(start_col))
