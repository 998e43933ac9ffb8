"""Regression imputation of one measure from the others."""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    desc,
    lit,
    regr_intercept,
    regr_slope,
    sin,
    sqrt,
    when,
)

from vitalsieve.functions.clock import HOURS_PER_DAY, to_hour_of_day
from vitalsieve.functions.readings import null_if_implausible
from vitalsieve.functions.statistics import clamp, make_limits
from vitalsieve.models.moments import constants, dot
from vitalsieve.operators.capping import cap_iqr
from vitalsieve.operators.groups import attach
from vitalsieve.operators.screening import nullify_missing_values
from vitalsieve.rules import PLAUSIBLE_RANGES

# Residuals from the global model are clamped to this magnitude when computing wearer offsets.
_MAX_RESIDUAL = 30.0
# Shrink each wearer's offset toward zero, as if they had this many extra zero-residual readings.
_PRIOR_READINGS = 2
_RIDGE_PENALTY = 1e-3


def estimate_calories_from_steps(df: DataFrame, min_rows: int = 24) -> DataFrame:
    """Estimate missing calories by per-wearer regression on steps, falling back to a global fit."""
    measures = ["calories", "steps"]
    readings = cap_iqr(
        nullify_missing_values(df.select("reading_no", "id", *measures)), measures
    )
    train_df = readings.dropna(subset=measures)

    def fit_line(prefix: str, required_rows: int) -> list[Column]:
        can_fit = (count("*") >= required_rows) & (F.min("steps") < F.max("steps"))
        return [
            when(can_fit, regr_intercept("calories", "steps")).alias(
                f"{prefix}_intercept"
            ),
            when(can_fit, regr_slope("calories", "steps")).alias(f"{prefix}_slope"),
        ]

    wearer_models = (
        train_df.dropna(subset="id")
        .groupBy("id")
        .agg(*fit_line("wearer", min_rows))
        .dropna()
    )
    missing_df = readings.filter(col("calories").isNull() & col("steps").isNotNull())
    missing_df = attach(
        attach(missing_df, wearer_models, ["id"]), train_df.agg(*fit_line("overall", 2))
    )
    wearer_estimate, global_estimate = (
        col(f"{prefix}_intercept") + col(f"{prefix}_slope") * col("steps")
        for prefix in ("wearer", "overall")
    )
    return missing_df.select(
        "reading_no",
        when(wearer_estimate.isNotNull(), "wearer").otherwise("overall").alias("model"),
        coalesce(wearer_estimate, global_estimate).alias("calories_estimate"),
    )


def estimate_bpm(df: DataFrame, test_days: int = 7) -> DataFrame:
    """Estimate every reading's heart rate from its activity, hour and wearer.

    The model is a global linear regression plus a per-wearer offset, fitted only on rows whose
    ``role`` is ``train``. The latest ``test_days`` dates are held out as ``test``, and rows without
    a heart rate are marked ``fill``.
    """
    latest_dates = (
        df.select("date").dropna().distinct().orderBy(desc("date")).limit(test_days)
    )
    role = (
        when(col("bpm").isNull(), "fill")
        .when(col("date").isin([row.date for row in latest_dates.collect()]), "test")
        .otherwise("train")
    )
    features = _bpm_features()
    readings = nullify_missing_values(df).withColumns({"role": role, **features})
    is_train = col("role") == "train"
    if readings.filter(is_train).isEmpty():
        null_estimate = lit(None).cast("double").alias("bpm_estimate")
        return readings.select("reading_no", "role", "bpm", null_estimate)

    target = clamp(col("bpm"), make_limits(*PLAUSIBLE_RANGES["bpm"])).alias("label")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train_df = assembler.transform(readings.filter(is_train).select(target, *features))
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(train_df)
    weights = constants(model.coefficients.toArray())
    global_estimate = dot(weights, [*map(col, features)]) + model.intercept
    readings = readings.withColumn("common", global_estimate)

    residual = clamp(
        col("bpm") - col("common"), make_limits(-_MAX_RESIDUAL, _MAX_RESIDUAL)
    )
    offset = (F.sum(residual) / (count("*") + _PRIOR_READINGS)).alias("offset")
    wearer_offsets = (
        readings.filter(is_train & col("id").isNotNull()).groupBy("id").agg(offset)
    )
    estimate = (col("common") + coalesce("offset", lit(0.0))).alias("bpm_estimate")
    return attach(readings, wearer_offsets, ["id"]).select(
        "reading_no", "role", "bpm", estimate
    )


def compute_holdout_errors(estimates: DataFrame) -> DataFrame:
    """Return one row comparing the test MAE of ``estimate_bpm`` with a training-mean baseline."""
    train_mean = estimates.filter(col("role") == "train").select(avg("bpm")).scalar()
    test_df = estimates.filter(col("role") == "test").withColumn(
        "train_mean", train_mean
    )
    return test_df.agg(
        count("*").alias("test_rows"),
        avg(F.abs(col("bpm") - col("bpm_estimate"))).alias("model_mae"),
        avg(F.abs(col("bpm") - col("train_mean"))).alias("mean_mae"),
    )


def _bpm_features() -> dict[str, Column]:
    """Build features from the best available activity measure, skin temperature and hour of day."""
    steps = null_if_implausible("steps")
    distance = null_if_implausible("distance")
    nullable_features = {
        "by_steps": sqrt(steps),
        "by_distance": when(steps.isNull(), sqrt(distance)),
        "by_calories": when(
            steps.isNull() & distance.isNull(), sqrt(null_if_implausible("calories"))
        ),
        "skin": null_if_implausible("temperature"),
    }
    indicators = {
        f"has_{name}": value.isNotNull().cast("double")
        for name, value in nullable_features.items()
    }
    angle = to_hour_of_day(col("hour")) * (2 * math.pi / HOURS_PER_DAY)
    features = {**nullable_features, "hour_sin": sin(angle), "hour_cos": cos(angle)}
    return {
        **indicators,
        **{name: coalesce(value, lit(0.0)) for name, value in features.items()},
    }
