"""Predict each wearer's BMI band from their readings using linear discriminant analysis.

Wearers are assigned to folds by id and predicted out of fold, so a wearer's own label never leaks
into their prediction. All fold models are derived from the moments per fold and band, which are
computed in a single aggregation.
"""

import operator
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    element_at,
    exp,
    expr,
    least,
    lit,
    log,
    pmod,
    stddev,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from vitalsieve.functions.arrays import array_sum
from vitalsieve.functions.readings import null_if_implausible
from vitalsieve.functions.statistics import mode_sort_key
from vitalsieve.models.moments import Moments, collect_moments, constants, dot
from vitalsieve.operators.groups import attach
from vitalsieve.operators.screening import has_wearer, nullify_missing_tokens
from vitalsieve.schema import LABELS, MEASURES
from vitalsieve.workspace import pin

BANDS = ("<19", "19-21", "22-24", "25-29", ">=30")

_RIDGE_PENALTY = 0.01


def predict_bands(feed: DataFrame, num_folds: int = 20) -> DataFrame:
    """Return each wearer's most frequently reported band, predicted band and its probability."""
    wearers = pin(_build_wearer_features(feed))
    features = [name for name in wearers.columns if name not in ("id", "known_bmi")]
    wearers = _standardise_features(wearers, features).withColumn(
        "fold", pmod(xxhash64("id"), lit(num_folds)).cast("int")
    )
    labelled = wearers.dropna(subset="known_bmi")
    moments = collect_moments(labelled, struct("fold", "known_bmi"), features)

    models = np.array(
        [_fit_discriminants(moments, fold, len(features)) for fold in range(num_folds)]
    )
    inputs = [lit(1.0), *map(col, features)]
    scores = transform(
        constants(models)[col("fold")], lambda weights: dot(weights, inputs)
    )
    # If all labelled wearers share one fold, that fold falls back to leave-one-out band counts.
    prior_scores = array(*(_out_of_fold_log_count(moments, band) for band in BANDS))
    has_model = lit([any(f != fold for f, _ in moments) for fold in range(num_folds)])[
        col("fold")
    ]
    scored = wearers.withColumn(
        "scores", when(has_model, scores).otherwise(prior_scores)
    )

    max_score = array_max("scores")
    exp_scores = transform("scores", lambda score: exp(score - max_score))
    prediction = element_at(
        lit(list(BANDS)), array_position("scores", max_score).cast("int")
    )
    has_prediction = max_score > float("-inf")
    return scored.select(
        "id",
        "known_bmi",
        when(has_prediction, prediction).alias("predicted_bmi"),
        when(has_prediction, 1 / array_sum(exp_scores)).alias("confidence"),
    )


def _build_wearer_features(feed: DataFrame) -> DataFrame:
    """Aggregate readings into per-wearer features and a BMI label.

    Energy expenditure increases with weight; gender, age and stride set the expected baseline.
    """
    cleaned = nullify_missing_tokens(feed.filter(has_wearer()), LABELS)
    readings = cleaned.withColumns(
        {name: null_if_implausible(name) for name in MEASURES}
    )
    calories = col("calories")
    at_rest = col("steps") == 0
    walking = (col("steps") > 0) & (col("distance") > 0)
    counts = [count_if(col("bmi") == band) for band in BANDS]
    sort_keys = [
        when(n > 0, mode_sort_key(lit(band), n)) for band, n in zip(BANDS, counts)
    ]
    return readings.groupBy("id").agg(
        least(*sort_keys)["label"].alias("known_bmi"),
        coalesce(avg(when(at_rest, calories)), F.min(calories)).alias(
            "resting_calories"
        ),
        avg(calories).alias("mean_calories"),
        avg("steps").alias("mean_steps"),
        avg(when(at_rest, col("bpm"))).alias("resting_bpm"),
        try_divide(
            F.sum(when(walking, col("distance"))), F.sum(when(walking, col("steps")))
        ).alias("stride"),
        avg((col("gender") == "MALE").cast("double")).alias("male"),
        avg((col("age") == "<30").cast("double")).alias("young"),
    )


def _standardise_features(wearers: DataFrame, features: list[str]) -> DataFrame:
    """Convert each feature to a z-score across all wearers, imputing nulls with 0 (the mean)."""
    stats = wearers.agg(
        array(*map(avg, features)).alias("centre"),
        array(*map(stddev, features)).alias("spread"),
    )
    return attach(wearers, stats).withColumns(
        {
            name: expr(f"coalesce(try_divide({name} - centre[{i}], spread[{i}]), 0)")
            for i, name in enumerate(features)
        }
    )


def _fit_discriminants(
    moments: dict[tuple, Moments], test_fold: int, num_features: int
) -> np.ndarray:
    """Fit the intercept and coefficients of each band's log odds, excluding ``test_fold``."""
    training = {}
    for (fold, band), stats in moments.items():
        if fold != test_fold:
            training[band] = training[band] + stats if band in training else stats

    weights = np.zeros((len(BANDS), 1 + num_features))
    weights[:, 0] = -np.inf
    if training:
        n = sum(stats.count for stats in training.values())
        scatter = reduce(operator.add, (stats.scatter for stats in training.values()))
        covariance = (scatter + np.eye(num_features)) / (
            n + 1
        ) + _RIDGE_PENALTY * np.eye(num_features)
        for band, stats in training.items():
            coefs = np.linalg.solve(covariance, stats.mean)
            weights[BANDS.index(band)] = [
                np.log(stats.count) - coefs @ stats.mean / 2,
                *coefs,
            ]
    return weights


def _out_of_fold_log_count(moments: dict[tuple, Moments], band: str) -> Column:
    band_count = sum(
        stats.count for (_, label), stats in moments.items() if label == band
    )
    leave_one_out_count = band_count - col("known_bmi").eqNullSafe(band).cast("int")
    return coalesce(log(leave_one_out_count), lit(float("-inf")))
