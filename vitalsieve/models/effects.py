"""Model heart rate with wearer and hour-of-day fixed effects, fitted by exact least squares.

Demeaning by wearer eliminates the wearer effects from the normal equations, leaving 24 equations
for the hour effects. Spark aggregates their coefficients, and the wearer effects are then
recovered from the solution.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    expr,
    inline,
    map_from_arrays,
    struct,
    transform,
    when,
)

from vitalsieve.functions.arrays import array_sum
from vitalsieve.functions.clock import HOURS_PER_DAY, is_valid_hour, to_hour_of_day
from vitalsieve.functions.values import finite_or_null
from vitalsieve.models.moments import constants
from vitalsieve.operators.groups import attach
from vitalsieve.operators.screening import has_wearer
from vitalsieve.workspace import pin


def impute_bpm_by_fixed_effects(feed: DataFrame) -> DataFrame:
    """Estimate each missing heart rate as the wearer effect plus the hour effect.

    The estimate is null unless observed heart rates connect the wearer to the hour, directly or
    through other wearers, because the sum is only identifiable within a connected component.
    """
    readings = feed.filter(has_wearer() & is_valid_hour(col("hour"))).select(
        "reading_no",
        "id",
        to_hour_of_day(col("hour")).alias("hour"),
        finite_or_null(col("bpm")).alias("bpm"),
    )
    wearers = pin(
        readings.dropna(subset="bpm")
        .groupBy("id", "hour")
        .agg(count("*").alias("n"), F.sum("bpm").alias("total"))
        .groupBy("id")
        .agg(
            collect_list(struct("hour", "n", "total")).alias("hours"),
            F.sum("n").alias("size"),
            (F.sum("total") / F.sum("n")).alias("mean"),
        )
    )
    hour_effects, components = map(constants, _fit_hour_effects(wearers))

    weighted_effects = transform(
        "hours", lambda cell: cell["n"] * hour_effects[cell["hour"]]
    )
    wearer_effects = wearers.select(
        "id",
        (col("mean") - array_sum(weighted_effects) / col("size")).alias("level"),
        components[col("hours")[0]["hour"]].alias("network"),
    )
    hour = col("hour")
    estimate = when(
        components[hour] == col("network"), col("level") + hour_effects[hour]
    )
    missing_bpm = attach(readings.filter(col("bpm").isNull()), wearer_effects, ["id"])
    return missing_bpm.select("reading_no", "id", estimate.alias("bpm_estimate"))


def _fit_hour_effects(wearers: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return each hour's effect and connected component id (the component's earliest hour)."""
    shares = map_from_arrays(
        "hours.hour", transform("hours.n", lambda n: n / col("size"))
    )
    cells = wearers.withColumn("shares", shares).select(
        "mean", "shares", inline("hours")
    )
    overlaps = [
        expr(f"sum(n * coalesce(shares[{other}], 0))") for other in range(HOURS_PER_DAY)
    ]
    demeaned_sum_expr = F.sum(col("total") - col("n") * col("mean"))

    overlap = np.zeros((HOURS_PER_DAY, HOURS_PER_DAY))
    rhs = np.zeros(HOURS_PER_DAY)
    hourly_stats = cells.groupBy("hour").agg(array(*overlaps), demeaned_sum_expr)
    for hour, overlap_row, demeaned_sum in hourly_stats.collect():
        overlap[hour], rhs[hour] = overlap_row, demeaned_sum

    adjacency = (overlap > 0) | np.eye(HOURS_PER_DAY, dtype=bool)
    reachability = np.linalg.matrix_power(adjacency, HOURS_PER_DAY)
    normal_matrix = np.diag(overlap.sum(axis=1)) - overlap
    # Hour effects are identified up to a constant per component, so constrain them to sum to zero.
    constraint = reachability * max(normal_matrix.max(), 1.0) / HOURS_PER_DAY
    return np.linalg.solve(normal_matrix + constraint, rhs), reachability.argmax(axis=1)
