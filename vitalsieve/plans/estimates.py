"""Model-based imputation, scoring and forecasting jobs."""

from pyspark.sql import DataFrame, SparkSession

from vitalsieve.models import (
    activity,
    bmi,
    clipping,
    effects,
    gaussian,
    means,
    regression,
)
from vitalsieve.sources.stores import write_table
from vitalsieve.sources.tables import read_feed, read_store
from vitalsieve.workspace import resolve_output_folder


def fill_mean_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing value with the most specific group mean available.

    The fallback order is wearer and hour of day, wearer, batch, then zero. Returns one row per
    missing value, with the level used in ``basis``.
    """
    return means.impute_group_means(read_feed(spark, data_dir))


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean imputation strategies using leave-one-out cross-validation.

    Each observed value is predicted from the other values in its group: table, batch, wearer, or
    wearer and hour of day. Returns one row of error metrics per measure and grouping level.
    """
    return means.backtest(read_feed(spark, data_dir))


def fill_bpm_nearest_donor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing heart rates from the same wearer's reading with the nearest step count.

    Unlike mean imputation, this accounts for activity level. Returns one row per reading without a
    heart rate, with its donor and the step difference, or nulls if there is no donor.
    """
    return means.impute_bpm_by_nearest_steps(read_feed(spark, data_dir))


def iterative_sigma_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each wearer's baseline heart rate using iterative sigma clipping.

    A large outlier inflates the standard deviation and masks smaller ones, so clipping repeats
    until no outliers remain. Returns one row per wearer.
    """
    return clipping.compute_clipped_baselines(read_feed(spark, data_dir))


def wearer_hour_effects_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing heart rates from additive wearer and hour-of-day fixed effects.

    Fitting both jointly avoids underestimating the baseline of night-only wearers. Returns one row
    per reading without a heart rate.
    """
    return effects.impute_bpm_by_fixed_effects(read_feed(spark, data_dir))


def joint_normal_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing measure with its conditional mean given the reading's other measures.

    Unlike a plain mean, this keeps correlated measures such as steps and distance consistent.
    Returns one row per missing value, with the number of measures used as predictors.
    """
    return gaussian.impute_conditional_means(read_feed(spark, data_dir))


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score from each reading's measures.

    Values can be individually in range but jointly implausible. Returns one row per complete
    reading, ``flagged`` if its score exceeds the 99.9th percentile under a normal model.
    """
    return gaussian.score_anomalies(read_feed(spark, data_dir))


def regress_missing_calories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing calories by linear regression on steps.

    The relationship varies by person, so wearers with at least 24 samples get their own model and
    the rest use a global one. Returns one row per reading that has steps but no calories.
    """
    return regression.estimate_calories_from_steps(read_feed(spark, data_dir))


def classify_wearer_bmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each wearer's BMI band from energy expenditure, heart rate and stride length.

    This is a model-based alternative to random donor imputation. Returns one row per wearer, with
    the reported band and an out-of-sample prediction, so accuracy can be evaluated.
    """
    return bmi.predict_bands(read_feed(spark, data_dir))


def cluster_activity_rhythms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group wearers into four clusters by their hourly step profile.

    Returns one row per wearer, with their peak hour, their cluster and their distance to its
    centroid.
    """
    return activity.cluster_activity_profiles(read_feed(spark, data_dir))


def forecast_daily_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each wearer's next-day step count as a basis for a personal goal.

    Uses simple exponential smoothing with ``alpha`` fitted per wearer. Wearers with fewer than
    three days of data get no forecast.
    """
    return activity.forecast_steps(read_store(spark, data_dir))


def predict_missing_bpm(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate every reading's heart rate from activity, hour and wearer.

    The latest seven dates are held out, and the ``errors`` table compares the model's holdout error
    with a mean baseline. ``role`` is train, test, or fill when the heart rate is missing.
    """
    estimates_df = regression.estimate_bpm(read_feed(spark, data_dir))
    write_table(
        regression.compute_holdout_errors(estimates_df),
        f"{resolve_output_folder(spark, output_dir)}/errors",
    )
    return estimates_df
