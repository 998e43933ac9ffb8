"""Cluster wearers' daily activity profiles and forecast next-day steps."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    array_repeat,
    col,
    collect_list,
    date_add,
    expr,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    zip_with,
)

from vitalsieve.functions.arrays import array_sum
from vitalsieve.functions.clock import HOURS_PER_DAY, is_valid_hour, to_hour_of_day
from vitalsieve.models.moments import constants
from vitalsieve.operators.repeats import get_latest_documents
from vitalsieve.operators.screening import has_wearer
from vitalsieve.workspace import pin

SMOOTHING_WEIGHTS = tuple(tenths / 10 for tenths in range(1, 10))

_ERROR_TIE_TOLERANCE = 1e-9
# Effectively unlimited: every k-means iteration lowers the cost, so it always converges.
_KMEANS_MAX_ITERATIONS = 2**31 - 1


def cluster_activity_profiles(
    feed: DataFrame, num_clusters: int = 4, num_runs: int = 3, seed: int = 0
) -> DataFrame:
    """Cluster wearers by their hourly step distribution using k-means.

    Wearers with few readings have extreme profiles that can lead to a poor local minimum, so the
    lowest-cost model from several initializations is used.
    """
    profiles = pin(_build_daily_profiles(feed))
    output_cols = ["id", "peak_hour", "cluster_no", "sq_distance"]
    if profiles.isEmpty():
        return profiles.withColumns({"cluster_no": lit(0), "sq_distance": lit(0.0)})[
            output_cols
        ]

    points = profiles.withColumn("features", array_to_vector("profile"))
    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=num_clusters,
        predictionCol="cluster_no",
        maxIter=_KMEANS_MAX_ITERATIONS,
        tol=1e-5,
        solver="row",
    )
    models = (k_means.setSeed(seed + run).fit(points) for run in range(num_runs))
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )

    centroids = np.zeros((num_clusters, HOURS_PER_DAY))
    means = clustered.groupBy("cluster_no").agg(Summarizer.mean(col("features")))
    for cluster_no, mean in means.collect():
        centroids[cluster_no] = mean.toArray()
    centroid = constants(centroids)[col("cluster_no")]
    squared_diffs = zip_with("profile", centroid, lambda x, y: (x - y) * (x - y))
    return clustered.withColumn("sq_distance", array_sum(squared_diffs))[output_cols]


def forecast_steps(
    store: DataFrame, alphas: Sequence[float] = SMOOTHING_WEIGHTS, min_days: int = 3
) -> DataFrame:
    """Forecast each wearer's next-day steps by exponential smoothing with the best-fit alpha."""
    series = (
        get_latest_documents(store, ["steps"])
        .dropna(subset="steps")
        .groupBy("id", col("time").cast("date").alias("date"))
        .agg(F.sum("steps").alias("steps"))
        .groupBy("id")
        .agg(sort_array(collect_list(struct("date", "steps"))).alias("daily"))
        .filter(size("daily") >= min_days)
    )
    num_days = size("daily")
    steps = col("daily.steps")
    fits = transform(constants(sorted(alphas)), lambda alpha: _smooth(steps, alpha))
    sse_threshold = array_min("fits.squares") * (1 + _ERROR_TIE_TOLERANCE)
    best_fit = F.filter("fits", lambda fit: fit["squares"] <= sse_threshold)[0]
    return (
        series.withColumn("fits", fits)
        .withColumn("best", best_fit)
        .select(
            "id",
            num_days.alias("days"),
            "best.alpha",
            date_add(array_max("daily.date"), 1).alias("forecast_date"),
            col("best.level").alias("forecast_steps"),
            sqrt(try_divide("best.squares", num_days - 1)).alias("rmse"),
        )
    )


def _build_daily_profiles(feed: DataFrame) -> DataFrame:
    """Compute each wearer's peak hour and mean steps per hour of day, normalized to sum to 1."""
    valid_df = feed.filter(
        has_wearer() & is_valid_hour(col("hour")) & (col("steps") >= 0)
    )
    means = [
        expr(f"coalesce(avg(steps) FILTER (WHERE hour = {hour}), 0)")
        for hour in range(HOURS_PER_DAY)
    ]
    wearers = (
        valid_df.withColumn("hour", to_hour_of_day(col("hour")))
        .groupBy("id")
        .agg(array(*means).alias("means"))
        .filter(array_max("means") > 0)
    )
    totals = array_repeat(array_sum(col("means")), HOURS_PER_DAY)
    return wearers.select(
        "id",
        (array_position("means", array_max("means")) - 1)
        .cast("int")
        .alias("peak_hour"),
        zip_with("means", totals, lambda mean, total: mean / total).alias("profile"),
    )


def _smooth(values: Column, alpha: Column) -> Column:
    """Apply exponential smoothing; return the final level and sum of squared one-step errors."""

    def make_state(level: Column, sse: Column) -> Column:
        return struct(alpha.alias("alpha"), level.alias("level"), sse.alias("squares"))

    def update_state(acc: Column, value: Column) -> Column:
        error = value - acc["level"]
        return make_state(acc["level"] + alpha * error, acc["squares"] + error * error)

    return aggregate(values, make_state(values[0], lit(0.0)), update_state)
