"""Hourly time series reports for each wearer.

Every function first reduces the feed to one row per wearer and hour, using partial aggregation
before the shuffle. A window partitioned by id is then bounded by the number of hours in the time
range, regardless of how many rows that id sent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from vitalsieve.functions.clock import add_hours, epoch_hours, hours_between
from vitalsieve.functions.statistics import (
    clamp,
    describe_over,
    sigma_limits,
    stable_mean_and_stddev,
)
from vitalsieve.operators.repeats import WEARER_HOUR_KEYS, get_latest_readings
from vitalsieve.operators.screening import trim_leading, get_wearer_readings
from vitalsieve.schema import LABELS, MEASURES


def drop_warm_up_readings(feed: DataFrame, signal: str = "calories") -> DataFrame:
    """Drop each wearer's readings before the first hour in which the device reported ``signal``."""
    trimmed_df = trim_leading(get_wearer_readings(feed), "time", signal, ["id"])
    elapsed_hours = hours_between(col("start_time"), col("time")).alias(
        "hours_since_start"
    )
    return trimmed_df.select("reading_no", "id", "time", "start_time", elapsed_hours)


def find_non_wear_periods(feed: DataFrame) -> DataFrame:
    """Find runs of hours with no measurements, excluding each wearer's leading and trailing gaps."""
    has_measure = coalesce(*MEASURES).isNotNull()
    wearer_hours = (
        get_wearer_readings(feed)
        .groupBy(*WEARER_HOUR_KEYS)
        .agg(bool_or(has_measure).alias("worn"))
    )
    wearer_window = Window.partitionBy("id").orderBy("time")
    worn_hours = wearer_hours.withColumn(
        "row_no", row_number().over(wearer_window)
    ).filter("worn")
    time = col("time")
    last_worn = lag("time").over(wearer_window)
    rows_between = col("row_no") - lag("row_no").over(wearer_window) - 1
    return worn_hours.select(
        "id",
        add_hours(last_worn, 1).alias("gap_start"),
        add_hours(time, -1).alias("gap_end"),
        (hours_between(last_worn, time) - 1).alias("gap_hours"),
        rows_between.cast("long").alias("empty_hours"),
    ).filter(col("gap_hours") > 0)


def interpolate_bpm_gaps(feed: DataFrame, max_hours_apart: int = 6) -> DataFrame:
    """Return heart rates with short gaps filled by both linear interpolation and forward fill."""
    wearer_window = Window.partitionBy("id").orderBy("time")
    hours_to_next = hours_between(col("time"), lead("time").over(wearer_window))
    observations = _get_non_null_bpm(feed).withColumns(
        {
            "span": when(hours_to_next <= max_hours_apart, hours_to_next).otherwise(1),
            "rise": lead("bpm").over(wearer_window) - col("bpm"),
        }
    )
    step = col("step")
    interpolated_bpm = col("bpm") + when(
        step > 0, col("rise") * step / col("span")
    ).otherwise(0.0)
    return observations.withColumn(
        "step", explode(sequence(lit(0), col("span") - 1))
    ).select(
        "id",
        add_hours(col("time"), step).alias("time"),
        interpolated_bpm.alias("bpm_linear"),
        col("bpm").alias("bpm_carried"),
        (step > 0).alias("filled"),
    )


def cap_bpm_by_rolling_window(
    feed: DataFrame, hours: int = 24, min_values: int = 12, factor: float = 3.0
) -> DataFrame:
    """Clamp each heart rate to sigma limits computed over the wearer's preceding ``hours``.

    The value is left unchanged if the window has fewer than ``min_values`` observations.
    """
    trailing_window = (
        Window.partitionBy("id").orderBy("hour_no").rangeBetween(-hours, -1)
    )
    bpm = col("bpm")
    baseline_df = (
        _get_non_null_bpm(feed)
        .withColumn("hour_no", epoch_hours(col("time")))
        .withColumns(
            {
                "baseline_n": count(bpm).over(trailing_window).cast("int"),
                "baseline": describe_over(bpm, trailing_window),
            }
        )
    )
    limits = sigma_limits(*stable_mean_and_stddev(col("baseline")), factor)
    capped_bpm = clamp(bpm, when(col("baseline_n") >= min_values, limits))
    return baseline_df.select(
        "id", "time", "bpm", "baseline_n", capped_bpm.alias("capped_bpm")
    )


def find_constant_bpm_runs(feed: DataFrame, min_hours: int = 4) -> DataFrame:
    """Find each wearer's runs of at least ``min_hours`` consecutive hours at a constant heart rate."""
    # Gaps and islands: hour minus row number is constant across consecutive hours of one value.
    value_window = Window.partitionBy("id").orderBy("bpm", "time")
    run_id = epoch_hours(col("time")) - row_number().over(value_window)
    return (
        _get_non_null_bpm(feed)
        .withColumn("run", run_id)
        .groupBy("id", "bpm", "run")
        .agg(
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            count("*").alias("run_hours"),
        )
        .filter(col("run_hours") >= min_hours)
        .select("id", "first_time", "last_time", "run_hours", "bpm")
    )


def build_label_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each wearer's age, gender and bmi labels."""
    labels = get_latest_readings(feed, LABELS).unpivot(
        list(WEARER_HOUR_KEYS), None, "field", "label"
    )
    label_window = Window.partitionBy("id", "field").orderBy("time")
    has_changed = col("label") != lag("label").over(label_window)
    runs = (
        labels.dropna(subset="label")
        .withColumn("changes", has_changed)
        .withColumn("run", count_if("changes").over(label_window))
        .groupBy("id", "field", "run", "label")
        .agg(F.min("time").alias("time"), count("*").alias("observed_hours"))
    )
    return runs.select(
        "id",
        "field",
        col("time").alias("valid_from"),
        lead("time").over(label_window).alias("valid_to"),
        "label",
        "observed_hours",
    )


def _get_non_null_bpm(feed: DataFrame) -> DataFrame:
    return get_latest_readings(feed, ["bpm"]).filter(col("bpm").isNotNull())
