"""Per-wearer time series jobs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vitalsieve.maintenance import repairs
from vitalsieve.reports import series
from vitalsieve.sources.stores import write_table
from vitalsieve.sources.tables import read_feed
from vitalsieve.workspace import resolve_output_folder


def trim_leading_per_wearer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the device warm-up readings before each wearer's first non-null calories value.

    Returns the readings from that hour onward, with the elapsed hours. Wearers who never report
    calories are excluded.
    """
    return series.drop_warm_up_readings(read_feed(spark, data_dir))


def repair_reset_clocks(
    spark: SparkSession,
    data_dir: str,
    reset_dates: Sequence[date] = repairs.RESET_DATES,
) -> DataFrame:
    """Detect readings affected by a device clock reset and infer their dates from arrival time.

    Returns one row per affected reading dated on one of the ``reset_dates``, with its reported and
    inferred timestamps. Backfilled history is left unchanged regardless of age.
    """
    return repairs.repair_reset_dates(read_feed(spark, data_dir), reset_dates)


def wear_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-wear periods, when a device was removed or its battery was empty.

    Returns one row per run of hours with no measurements between two hours that have them.
    ``empty_hours`` counts the hours in the gap for which the device still sent a reading.
    """
    return series.find_non_wear_periods(read_feed(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill short gaps in the hourly heart rate series for charts and models.

    Hours between observations at most six hours apart are added with both interpolated and
    forward-filled values, and flagged as ``filled``. Longer gaps are not filled.
    """
    return series.interpolate_bpm_gaps(read_feed(spark, data_dir))


def cap_bpm_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap heart rate outliers using a rolling window over the wearer's preceding 24 hours.

    There is no lookahead, so later hours do not change earlier results. No cap is applied when the
    window has fewer than twelve values, as reported in ``baseline_n``.
    """
    return series.cap_bpm_by_rolling_window(read_feed(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stuck heart rate sensors, whose values look normal in isolation.

    Returns one row per run of at least four consecutive hours with an identical value.
    """
    return series.find_constant_bpm_runs(read_feed(spark, data_dir))


def profile_change_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each wearer's age, gender and BMI labels for as-of joins.

    Returns one row per label validity period. ``valid_to`` is null for the current label.
    """
    history_df = series.build_label_history(read_feed(spark, data_dir))
    return write_table(
        history_df, f"{resolve_output_folder(spark, output_dir)}/label_history"
    )
