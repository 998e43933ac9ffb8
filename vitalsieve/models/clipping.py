"""Compute heart rate baselines by iterative sigma clipping until convergence."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from vitalsieve.functions.arrays import array_mean, array_stddev, let
from vitalsieve.functions.statistics import mean_and_stddev, outlier_side, sigma_limits
from vitalsieve.operators.groups import Lookup, dispatch_by_group_size
from vitalsieve.operators.screening import has_wearer, nullify_missing_values


def compute_clipped_baselines(feed: DataFrame, num_sigmas: float = 3.0) -> DataFrame:
    """Compute each wearer's heart rate mean and standard deviation after sigma clipping.

    A typical wearer's values fit in one row and are clipped to convergence as an array. Only the
    few ids with too many values for that need one aggregation per iteration.
    """
    heart_rates = nullify_missing_values(
        feed.filter(has_wearer()).select("id", "bpm")
    ).dropna()
    return dispatch_by_group_size(
        heart_rates,
        ["id"],
        small=lambda df: _clip_in_arrays(df, num_sigmas),
        large=lambda df: _clip_in_passes(df, num_sigmas),
    )


def _clip_in_arrays(heart_rates: DataFrame, num_sigmas: float) -> DataFrame:
    """Sigma-clip each wearer's values in a sorted array.

    Inliers always form a contiguous slice, so its start and length are enough to track them.
    """

    def make_state(start: Column, length: Column, rounds: Column) -> Column:
        return struct(
            start.alias("start"), length.alias("length"), rounds.alias("removals")
        )

    def get_inliers(state: Column) -> Column:
        return F.slice("ascending", state["start"], state["length"])

    def clip_once(state: Column, iteration: Column) -> Column:
        def shrink_slice(sides: Column) -> Column:
            low_count = F.size(F.filter(sides, lambda side: side == "low"))
            inlier_count = F.size(F.filter(sides, lambda side: side.isNull()))
            rounds = iteration + (inlier_count < state["length"]).cast("int")
            return make_state(state["start"] + low_count, inlier_count, rounds)

        def classify_outliers(values: Column) -> Column:
            return let(
                sigma_limits(array_mean(values), array_stddev(values), num_sigmas),
                lambda limits: transform(
                    values, lambda value: outlier_side(value, limits)
                ),
            )

        # Once an iteration removes nothing, `removals` lags the index and later ones are skipped.
        next_state = let(let(get_inliers(state), classify_outliers), shrink_slice)
        return when(state["removals"] == iteration, next_state).otherwise(state)

    wearers = heart_rates.groupBy("id").agg(
        sort_array(collect_list("bpm")).alias("ascending")
    )
    size = F.size("ascending")
    clipped = aggregate(
        sequence(lit(0), size), make_state(lit(1), size, lit(0)), clip_once
    )
    inliers = get_inliers(col("clipped"))
    return wearers.withColumn("clipped", clipped).select(
        "id",
        size.cast("long").alias("n"),
        col("clipped.length").cast("long").alias("kept"),
        col("clipped.removals").alias("rounds"),
        let(inliers, array_mean).alias("bpm_mean"),
        let(inliers, array_stddev).alias("bpm_stddev"),
    )


def _clip_in_passes(heart_rates: DataFrame, num_sigmas: float) -> DataFrame:
    """Sigma-clip large groups with one aggregation per iteration.

    Inliers always form a value range, so each pass only needs a lower and upper bound per id.
    """
    mean, stddev = mean_and_stddev(col("bpm"))
    max_deviation = coalesce("bpm_stddev", lit(0.0)) * num_sigmas
    lower = col("bpm_mean") - max_deviation
    upper = col("bpm_mean") + max_deviation
    has_converged = (col("least") >= lower) & (col("greatest") <= upper)
    is_inlier = col("bpm").between(greatest("least", lower), least("greatest", upper))

    converged_dfs = []
    remaining = heart_rates.withColumn("n", lit(None).cast("long"))
    while True:
        summary = remaining.groupBy("id").agg(
            coalesce(F.max("n"), count("*")).alias("n"),
            count("*").alias("kept"),
            lit(len(converged_dfs)).alias("rounds"),
            mean.alias("bpm_mean"),
            stddev.alias("bpm_stddev"),
            F.min("bpm").alias("least"),
            F.max("bpm").alias("greatest"),
        )
        unconverged = Lookup(summary, ["id"], where=~has_converged)
        converged_dfs.append(
            unconverged.summary.filter(has_converged).drop("least", "greatest")
        )
        if unconverged.is_empty:
            return reduce(DataFrame.unionByName, converged_dfs)
        remaining = unconverged.join(heart_rates, "inner").filter(is_inlier)
