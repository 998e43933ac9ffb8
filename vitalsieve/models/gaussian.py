"""Multivariate normal model of the five measures, for joint imputation and anomaly scoring."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, col, lit

from vitalsieve.functions.arrays import unpivot
from vitalsieve.models.moments import Moments, collect_moments, constants, dot
from vitalsieve.operators.capping import cap_outliers
from vitalsieve.operators.screening import nullify_missing_values
from vitalsieve.rules import STANDARD_RULES
from vitalsieve.schema import MEASURES

# The 99.9th percentile of the chi-squared distribution with five degrees of freedom.
ANOMALY_THRESHOLD = 20.515

_SINGULARITY_TOLERANCE = 1e-12
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1_000_000


def score_anomalies(df: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Score complete readings by squared Mahalanobis distance (null if covariance is singular)."""
    complete_df = _cap_measures(df).dropna(subset=list(MEASURES))
    moments = collect_moments(complete_df, lit("all"), MEASURES).get("all")
    whitening = _compute_whitening_matrix(moments) if moments else None
    if whitening is None:
        score = lit(None).cast("double")
    else:
        deviations = [
            col(name) - float(mean) for name, mean in zip(MEASURES, moments.mean)
        ]
        score = sum(F.pow(dot(constants(axis), deviations), 2) for axis in whitening)
    scored_df = complete_df.select("reading_no", score.alias("score"))
    return scored_df.withColumn("flagged", col("score") > threshold)


def impute_conditional_means(df: DataFrame) -> DataFrame:
    """Estimate each missing measure as its conditional mean given the reading's observed measures.

    The distribution is fitted to all readings, including incomplete ones, by expectation
    maximisation (EM). The fit only needs the moments of each missingness pattern, so one pass over
    the data covers all iterations.
    """
    observed_flags = [col(name).isNotNull().cast("int") for name in MEASURES]
    pattern = sum(flag * (1 << bit) for bit, flag in enumerate(observed_flags))
    readings = _cap_measures(df).withColumn("pattern", pattern)
    weights = constants(
        _fit_imputation_weights(collect_moments(readings, col("pattern"), MEASURES))
    )

    inputs = [lit(1.0), *(coalesce(name, lit(0.0)) for name in MEASURES)]
    measure_fields = {
        m: {"at": lit(i), "is_gap": col(m).isNull()} for i, m in enumerate(MEASURES)
    }
    missing_df = readings.select("*", unpivot("measure", measure_fields)).filter(
        "is_gap"
    )
    return missing_df.withColumn("weights", weights[col("pattern")][col("at")]).select(
        "reading_no",
        "measure",
        bit_count("pattern").alias("known_measures"),
        dot(col("weights"), inputs).alias("estimate"),
    )


def _cap_measures(df: DataFrame) -> DataFrame:
    return cap_outliers(
        nullify_missing_values(df.select("reading_no", *MEASURES)),
        STANDARD_RULES.capping,
    )


def _compute_whitening_matrix(moments: Moments) -> np.ndarray | None:
    """Return the whitening matrix for centred values, or None if the covariance is singular."""
    if not np.all(moments.least < moments.greatest):
        return None
    covariance = moments.scatter / (moments.count - 1)
    scale = np.sqrt(np.diag(covariance))
    eigvals, eigvecs = np.linalg.eigh(covariance / np.outer(scale, scale))
    return (
        (eigvecs / np.sqrt(eigvals)).T / scale
        if eigvals[0] > _SINGULARITY_TOLERANCE
        else None
    )


def _fit_imputation_weights(pattern_moments: dict[int, Moments]) -> np.ndarray:
    """Fit an intercept and a weight per observed measure, indexed by pattern and target measure."""
    num_measures = len(MEASURES)
    all_nan = np.full(num_measures, np.nan)
    min_values = np.fmin.reduce(
        [all_nan, *(moments.least for moments in pattern_moments.values())]
    )
    max_values = np.fmax.reduce(
        [all_nan, *(moments.greatest for moments in pattern_moments.values())]
    )
    fit_indices = np.flatnonzero(min_values < max_values)

    # A constant measure is excluded from the fit and imputed with its only value.
    weights = np.zeros((1 << num_measures, num_measures, 1 + num_measures))
    weights[:, :, 0] = np.nan_to_num(min_values)
    if fit_indices.size:
        mean, covariance = _maximise_likelihood(
            list(pattern_moments.values()), fit_indices
        )
        observed = (np.arange(1 << num_measures)[:, None] >> fit_indices) & 1
        for pattern, slopes in enumerate(
            _compute_imputation_matrices(covariance, observed.astype(bool))
        ):
            weights[pattern, fit_indices, 0] = mean - slopes @ mean
            weights[pattern][np.ix_(fit_indices, 1 + fit_indices)] = slopes
    return weights


def _compute_imputation_matrices(
    covariance: np.ndarray, observed: np.ndarray
) -> np.ndarray:
    """Return a matrix per mask that maps observed centred values to all expected centred values."""
    scale = np.sqrt(np.diag(covariance))
    correlation = covariance / np.outer(scale, scale)
    observed_corr = correlation * observed[:, :, None] * observed[:, None, :]
    slopes = correlation @ np.linalg.pinv(
        observed_corr, _SINGULARITY_TOLERANCE, hermitian=True
    )
    return slopes * np.outer(scale, 1 / scale) * observed[:, None, :]


def _maximise_likelihood(
    pattern_moments: list[Moments], fit_indices: np.ndarray
) -> tuple:
    """Fit a normal's mean and covariance to incomplete data by EM (Dempster et al., 1977)."""
    pattern_moments = [
        m for m in pattern_moments if not np.isnan(m.mean[fit_indices]).all()
    ]
    pattern_means = np.array([m.mean[fit_indices] for m in pattern_moments])
    pattern_covs = np.nan_to_num(
        [m.scatter[np.ix_(fit_indices, fit_indices)] / m.count for m in pattern_moments]
    )
    weights = np.array([m.count for m in pattern_moments], dtype=float)
    observed = ~np.isnan(pattern_means)
    pattern_means = np.nan_to_num(pattern_means)
    weights = weights / weights.sum()

    mean = weights @ pattern_means / (weights @ observed)
    mean_squares = (
        np.diagonal(pattern_covs, axis1=1, axis2=2) + (pattern_means - mean) ** 2
    ) * observed
    covariance = np.diag(weights @ mean_squares / (weights @ observed))
    for _ in range(_MAX_ITERATIONS):
        slopes = _compute_imputation_matrices(covariance, observed)
        deviations = np.einsum("pij,pj->pi", slopes, pattern_means - mean)
        explained = slopes @ (pattern_covs - covariance) @ slopes.transpose(0, 2, 1)
        mean_delta = weights @ deviations
        cov_delta = np.tensordot(
            weights, explained + deviations[:, :, None] * deviations[:, None, :], 1
        )
        cov_delta = (cov_delta + cov_delta.T) / 2 - np.outer(mean_delta, mean_delta)
        mean = mean + mean_delta
        covariance = covariance + cov_delta
        scale = np.sqrt(np.diag(covariance))
        if (
            max(
                abs(mean_delta / scale).max(),
                abs(cov_delta / np.outer(scale, scale)).max(),
            )
            < _CONVERGENCE_TOLERANCE
        ):
            return mean, covariance
    raise ArithmeticError(
        f"the joint fit was still moving after {_MAX_ITERATIONS} iterations"
    )
