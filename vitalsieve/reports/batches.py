"""Input statistics and cleaning impact for each micro-batch of the landed feed."""

from dataclasses import replace
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    inline,
    least,
    lit,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from vitalsieve.functions.arrays import unpivot
from vitalsieve.functions.statistics import (
    QUARTILES,
    clamp,
    iqr_limits,
    mean_and_stddev,
    outlier_side,
    sigma_limits,
)
from vitalsieve.operators.capping import cap_outliers, with_limits
from vitalsieve.operators.cleaning import clean_groups
from vitalsieve.operators.filling import compute_fill_values, label_of
from vitalsieve.operators.groups import attach
from vitalsieve.operators.quantiles import summarize
from vitalsieve.operators.screening import nullify_missing_values, screen_readings
from vitalsieve.rules import QUARTILE_RANK_ERROR, STANDARD_RULES, CappingRules, Rules
from vitalsieve.schema import LABELS, MEASURES
from vitalsieve.workspace import pin

BATCH_KEYS = ["batch_id"]

# Reported as the bmi mode when null is the most frequent value. Never used for imputation.
_REPORTED_BMI_DEFAULT = "<30"


def compute_measure_statistics(
    feed_df: DataFrame,
    capping: CappingRules = STANDARD_RULES.capping,
    measures: tuple[str, ...] = MEASURES,
) -> DataFrame:
    """Compute counts, mean, stddev, quartiles and outlier limits per batch and measure."""
    agg_exprs = []
    for name in measures:
        mean, stddev = mean_and_stddev(col(name))
        agg_exprs += [
            count(name).alias(f"{name}_n"),
            mean.alias(f"{name}_mean"),
            stddev.alias(f"{name}_stddev"),
        ]
    values_df = nullify_missing_values(
        feed_df.select(*BATCH_KEYS, *(col(name).cast("double") for name in measures))
    )
    summary_df = summarize(
        values_df, BATCH_KEYS, measures, QUARTILES, agg_exprs, capping.rank_error
    )

    stat_names = ("n", "mean", "stddev", *QUARTILES)
    stats_by_measure = {
        name: {s: col(f"{name}_{s}") for s in stat_names} for name in measures
    }
    bounds = when(
        col("measure").isin(*capping.iqr_columns),
        iqr_limits(col("q1"), col("q3"), capping.iqr_factor),
    ).when(
        col("measure").isin(*capping.sigma_columns),
        sigma_limits(col("mean"), col("stddev"), capping.sigma_factor),
    )
    return summary_df.select(
        *BATCH_KEYS, "row_count", unpivot("measure", stats_by_measure)
    ).select(
        *BATCH_KEYS,
        "measure",
        col("row_count").alias("readings"),
        *stat_names,
        bounds["lower"].alias("lower_limit"),
        bounds["upper"].alias("upper_limit"),
    )


def estimate_iqr_bounds(
    feed_df: DataFrame, rank_error: float = QUARTILE_RANK_ERROR
) -> DataFrame:
    """Estimate the IQR bounds per batch in a single pass using quantile sketches."""
    capping = replace(STANDARD_RULES.capping, rank_error=rank_error)
    stats_df = compute_measure_statistics(feed_df, capping, capping.iqr_columns)
    return stats_df.drop("readings", "mean", "stddev")


def preview_imputation(feed_df: DataFrame, rules: Rules = STANDARD_RULES) -> DataFrame:
    """Return the means, modes and donor values the cleaner would use to impute each batch."""
    readings_df = screen_readings(
        nullify_missing_values(feed_df, rules.screening), rules.screening
    )
    defaults = {"bmi": _REPORTED_BMI_DEFAULT, **rules.filling.mode_defaults}
    filling = replace(
        rules.filling, mode_defaults={name: defaults[name] for name in LABELS}
    )
    donors = sort_array(collect_list(label_of("bmi"))).alias("bmi_donors")
    capped_df = cap_outliers(readings_df, rules.capping, BATCH_KEYS)
    return compute_fill_values(
        capped_df, replace(filling, donor_columns=()), BATCH_KEYS, [donors]
    )


def find_capped_values(
    feed_df: DataFrame, capping: CappingRules = STANDARD_RULES.capping
) -> DataFrame:
    """Return every value changed by per-batch outlier capping, with the limit it is capped to."""

    def build_capping_columns(name: str) -> dict[str, Column]:
        value = col(name).cast("double")
        bounds = col(f"{name}_limits")
        has_zero_iqr = (bounds["lower"] == bounds["upper"]) & lit(
            name in capping.iqr_columns
        )
        return {
            "original": value,
            "capped": clamp(value, bounds),
            "side": outlier_side(value, bounds),
            "zero_spread": has_zero_iqr,
        }

    readings_df = nullify_missing_values(
        feed_df.select("reading_no", *BATCH_KEYS, *capping.columns)
    )
    changes = unpivot(
        "measure", {name: build_capping_columns(name) for name in capping.columns}
    )
    return (
        with_limits(readings_df, capping, BATCH_KEYS)
        .select("reading_no", *BATCH_KEYS, changes)
        .filter(col("side").isNotNull())
        .select(
            "reading_no",
            "measure",
            *BATCH_KEYS,
            "original",
            "capped",
            "side",
            "zero_spread",
        )
    )


def summarize_cleaning_impact(
    feed_df: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Count kept, capped and imputed values per batch and measure, with before/after statistics."""
    readings_df = screen_readings(
        nullify_missing_values(feed_df, rules.screening), rules.screening
    )
    value_pairs = {
        name: {"before": col(f"raw_{name}"), "after": col(name)} for name in MEASURES
    }
    before, after = col("before"), col("after")
    return (
        _clean_with_raw_values(readings_df, rules)
        .select(*BATCH_KEYS, unpivot("measure", value_pairs))
        .groupBy(*BATCH_KEYS, "measure")
        .agg(
            count_if(before == after).alias("kept"),
            count_if(before != after).alias("capped"),
            count_if(before.isNull()).alias("filled"),
            avg(before).alias("mean_before"),
            avg(after).alias("mean_after"),
            F.stddev(before).alias("stddev_before"),
            F.stddev(after).alias("stddev_after"),
        )
    )


def detect_sensor_outages(
    feed_df: DataFrame,
    min_share: float = 0.05,
    max_ratio: float = 0.5,
    num_stddevs: float = 3.0,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Find batches where a measure is nearly absent or unusually sparse after screening.

    A measure is nearly absent if its non-null fraction is zero or below ``min_share``. It is
    unusually sparse if its non-null count is below ``max_ratio`` of the count expected from the
    whole feed, and more than ``num_stddevs`` binomial standard deviations below that expectation.
    The last condition avoids flagging random variation in small batches.
    """
    counts = {
        name: {"readings": count("*"), "present": count(name)} for name in MEASURES
    }
    readings_df = screen_readings(
        nullify_missing_values(feed_df, rules.screening), rules.screening
    )
    batch_counts_df = pin(
        readings_df.groupBy(*BATCH_KEYS).agg(unpivot("measure", counts))
    )
    baseline_df = batch_counts_df.groupBy("measure").agg(
        (F.sum("present") / F.sum("readings")).alias("usual_share")
    )
    observed = col("present")
    baseline_share = col("usual_share")
    expected = col("readings") * baseline_share
    is_nearly_absent = (observed == 0) | (observed / col("readings") < min_share)
    is_anomalous = observed < least(
        expected * max_ratio,
        expected - sqrt(expected * (1 - baseline_share)) * num_stddevs,
    )
    return attach(batch_counts_df, baseline_df, ["measure"]).filter(
        is_nearly_absent | is_anomalous
    )


def compute_correlations(
    feed_df: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Compute pairwise correlations of the measures before and after batch-mean imputation."""

    def build_pair_stats(a: str, b: str) -> Column:
        both_observed = col(f"raw_{a}").isNotNull() & col(f"raw_{b}").isNotNull()
        x, y = col(a), col(b)
        return struct(
            lit(a).alias("measure_a"),
            lit(b).alias("measure_b"),
            count_if(both_observed).alias("pairs"),
            _safe_pearson_corr(when(both_observed, x), when(both_observed, y)).alias(
                "corr_observed"
            ),
            _safe_pearson_corr(x, y).alias("corr_filled"),
        )

    pair_stats = array(
        *(build_pair_stats(*pair) for pair in combinations(sorted(MEASURES), 2))
    )
    cleaned_df = _clean_with_raw_values(
        nullify_missing_values(feed_df.select(*BATCH_KEYS, *MEASURES)), rules
    )
    return cleaned_df.agg(pair_stats.alias("figures")).select(inline("figures"))


def _clean_with_raw_values(readings_df: DataFrame, rules: Rules) -> DataFrame:
    """Clean each measure per batch, keeping the original value in ``raw_<measure>``."""
    raw_columns = [col(name).cast("double").alias(f"raw_{name}") for name in MEASURES]
    numeric_rules = rules.with_filling(mode_defaults={}, donor_columns=())
    return clean_groups(
        readings_df.select(*BATCH_KEYS, *MEASURES, *raw_columns),
        numeric_rules,
        BATCH_KEYS,
    )


def _safe_pearson_corr(x: Column, y: Column) -> Column:
    """Return Pearson's r, or null for a constant input, where ``corr`` fails in ANSI mode."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
