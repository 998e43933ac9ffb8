"""Jobs that build the dashboard tables from the document store."""

from pyspark.sql import DataFrame, SparkSession

from vitalsieve.reports import dashboard
from vitalsieve.sources.stores import write_table
from vitalsieve.sources.tables import read_store
from vitalsieve.workspace import resolve_output_folder


def cohort_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute metrics for every combination of the dashboard's age, gender and bmi filters.

    ``grouped_by`` lists a row's grouping dimensions. Each row has the cohort's document count,
    distinct wearer count, and mean steps, calories and heart rate.
    """
    return dashboard.summarize_cohorts(read_store(spark, data_dir))


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by hour of the week for the heat map.

    Returns one row per weekday (Monday is 1) and hour, with the mean steps, the fraction of hours
    with zero steps, and the median heart rate.
    """
    return dashboard.aggregate_by_hour_of_week(read_store(spark, data_dir))


def weekly_top_wearers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weekly leaderboard by steps.

    Returns one row for each of a week's top ten wearers. ``previous_place`` is the wearer's overall
    rank in the previous week, even if it was outside the top ten.
    """
    return dashboard.build_weekly_leaderboard(read_store(spark, data_dir))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of each measure.

    Bins have fixed widths, so charts of different periods can be compared. Returns one row per
    non-empty bin, with the cumulative fraction of values up to its upper edge.
    """
    return dashboard.compute_histograms(read_store(spark, data_dir))


def resting_bpm_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily resting heart rate, since a rise can signal strain or illness.

    Resting heart rate is the mean of a day's three lowest values, on days with at least six.
    Returns one row per wearer and date, with the mean of the previous seven days as a baseline.
    """
    return dashboard.compute_resting_bpm(read_store(spark, data_dir))


def daily_wearer_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``wearer_days`` table, the source for most of the dashboard.

    Returns one row per wearer and date, with hours worn, activity totals, the heart rate range and
    the hour with the most steps.
    """
    summary_df = dashboard.summarize_wearer_days(read_store(spark, data_dir))
    return write_table(
        summary_df, f"{resolve_output_folder(spark, output_dir)}/wearer_days"
    )
