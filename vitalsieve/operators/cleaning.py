"""Per-group cleaning: cap outliers, then impute nulls using statistics of the capped values.

Three strategies produce the same result. The cheapest depends on the group's size and layout:

* A message is a single row, so its statistics are computed with array functions and no shuffle.
* Small groups are shuffled once and cleaned with window functions.
* Large groups are not repartitioned by key. They are aggregated to a profile, which is joined back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_min,
    coalesce,
    col,
    inline_outer,
    lit,
    sort_array,
    struct,
    transform,
)

from vitalsieve.functions.arrays import (
    array_mean,
    array_mode,
    array_stddev,
    let,
    sorted_quantile,
)
from vitalsieve.functions.messages import parse_message_readings
from vitalsieve.functions.readings import OK, validation_status
from vitalsieve.functions.statistics import (
    QUARTILES,
    clamp,
    iqr_limits,
    random_sort_key,
    sigma_limits,
)
from vitalsieve.operators.capping import (
    apply_limits,
    dispatch_by_capping_method,
    compute_outlier_limits,
    with_window_limits,
)
from vitalsieve.operators.filling import (
    apply_fill_values,
    fill_value_columns,
    compute_fill_values,
    with_window_fill_values,
)
from vitalsieve.operators.groups import Lookup, join_summaries
from vitalsieve.operators.screening import add_event_time
from vitalsieve.rules import STANDARD_RULES, CappingRules, Rules
from vitalsieve.schema import FIELDS, LINEAGE_COLUMNS, RECORD_KEY


def clean_groups(
    df: DataFrame,
    rules: Rules = STANDARD_RULES,
    keys: Sequence[str] = (),
    clustered: bool = False,
) -> DataFrame:
    """Clean each group using its own statistics, without dropping any rows.

    Missing values must already be null. If ``clustered`` is set, each group is placed in as few
    partitions as its size allows, which suits writes partitioned by group.
    """

    def clean_with_windows(groups_df: DataFrame) -> DataFrame:
        capped_df = apply_limits(
            with_window_limits(groups_df, rules.capping, keys), rules.capping
        )
        prepared_df = with_window_fill_values(capped_df, rules.filling, keys)
        return apply_fill_values(prepared_df, rules.filling).select(*groups_df.columns)

    def clean_with_profile(groups_df: DataFrame) -> DataFrame:
        cleaned_df = apply_profile(
            groups_df, build_cleaning_profile(groups_df, rules, keys), rules, keys
        )
        return cleaned_df.hint("rebalance", *keys) if clustered else cleaned_df

    return dispatch_by_capping_method(
        df, rules.capping, keys, clean_with_windows, clean_with_profile
    )


def build_cleaning_profile(
    df: DataFrame, rules: Rules, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the outlier limits and fill values needed to clean each group."""
    limits = compute_outlier_limits(df, rules.capping, keys)
    if keys:
        lookup = Lookup(limits, keys)
        joined_df = lookup.join(df)
        limits = lookup.summary
    else:
        # A single-row summary needs no size estimate, and Spark computes it once for both uses.
        joined_df = join_summaries(df, limits, keys)
    capped_df = apply_limits(joined_df, rules.capping)
    return join_summaries(
        compute_fill_values(capped_df, rules.filling, keys), limits, keys
    )


def apply_profile(
    df: DataFrame, profile: DataFrame, rules: Rules, keys: Sequence[str] = ()
) -> DataFrame:
    """Cap outliers and fill nulls using a profile from ``build_cleaning_profile``.

    The profile may be built from other data. Groups missing from it are left unchanged.
    """
    return clean_by_lookup(df, Lookup(profile.drop("readings"), keys), rules)


def clean_by_lookup(df: DataFrame, profile: Lookup, rules: Rules) -> DataFrame:
    """Like ``apply_profile``, but for a profile that has already been materialised."""
    return _cap_and_fill(profile.join(df), rules).select(*df.columns)


def clean_messages(
    records: DataFrame, rules: Rules = STANDARD_RULES, carried: Sequence[str] = ()
) -> DataFrame:
    """Parse broker records and clean their valid readings using per-message statistics.

    The plan is stateless and has no shuffle, so it works for both batch and streaming input. Each
    reading inherits its record's key and the ``carried`` passthrough columns.
    """
    indexed_readings = transform(
        parse_message_readings(col("msg_value"), rules.screening),
        lambda reading, pos: reading.withField("pos", pos),
    )
    valid_readings = F.filter(
        indexed_readings,
        lambda reading: validation_status(reading, rules.screening) == OK,
    )
    profiled_df = (
        records.select(*RECORD_KEY, *carried, valid_readings.alias("kept"))
        .withColumns(_message_limits(col("kept"), rules.capping))
        .withColumns(_message_fill_values(col("kept"), rules))
    )
    # With plain ``inline``, Spark adds a non-empty filter that would parse each message again.
    readings = profiled_df.select("*", inline_outer("kept")).filter(
        col("pos").isNotNull()
    )
    return add_event_time(
        _cap_and_fill(readings, rules).select(*LINEAGE_COLUMNS, *carried, *FIELDS)
    )


def _cap_and_fill(df: DataFrame, rules: Rules) -> DataFrame:
    return apply_fill_values(apply_limits(df, rules.capping), rules.filling)


def _message_limits(readings: Column, capping: CappingRules) -> dict[str, Column]:
    def compute_iqr_limits(sorted_values: Column) -> Column:
        q1, q3 = (
            sorted_quantile(sorted_values, probability)
            for probability in QUARTILES.values()
        )
        return iqr_limits(q1, q3, capping.iqr_factor)

    def compute_sigma_limits(values: Column) -> Column:
        return sigma_limits(
            array_mean(values), array_stddev(values), capping.sigma_factor
        )

    return {
        f"{name}_limits": let(
            sort_array(array_compact(readings[name])),
            compute_iqr_limits if name in capping.iqr_columns else compute_sigma_limits,
        )
        for name in capping.columns
    }


def _message_fill_values(readings: Column, rules: Rules) -> dict[str, Column]:
    imputation = rules.filling

    def compute_mean(name: str) -> Column:
        values = array_compact(readings[name])
        if name in rules.capping.columns:
            values = transform(
                values, lambda value: clamp(value, col(f"{name}_limits"))
            )
        return coalesce(let(values, array_mean), lit(imputation.mean_default))

    def compute_mode(name: str, default: str) -> Column:
        return coalesce(array_mode(readings[name]), lit(default))

    def sample_donor(name: str) -> Column:
        def with_sort_key(label: Column) -> Column:
            return struct(
                random_sort_key(imputation.seed, RECORD_KEY, label),
                label.alias("label"),
            )

        labels = array_distinct(array_compact(readings[name]))
        return array_min(transform(labels, with_sort_key))["label"]

    return fill_value_columns(imputation, compute_mean, compute_mode, sample_donor)
