"""Data quality reports for the landed feed."""

from pyspark.sql import DataFrame, SparkSession

from vitalsieve.reports import feed, sketches
from vitalsieve.sources.stores import write_table
from vitalsieve.sources.tables import read_feed, read_store
from vitalsieve.workspace import resolve_output_folder


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing-value patterns to distinguish sensor failures from device failures.

    Returns one row per distinct set of missing fields, with its reading and wearer counts.
    """
    return feed.count_missing_patterns(read_feed(spark, data_dir))


def hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly feed coverage to identify low-volume and missing hours.

    Returns one row per hour that has readings, with counts of wearers, batches, complete readings
    and immediately preceding empty hours.
    """
    return feed.compute_hourly_coverage(read_feed(spark, data_dir))


def conflicting_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check duplicate readings for conflicting values before deduplication.

    Returns one row per duplicated wearer and hour. If ``versions`` is 1, the duplicates are
    harmless retries; otherwise ``differing`` lists the conflicting measures.
    """
    return feed.find_duplicate_conflicts(read_feed(spark, data_dir))


def arrival_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival latency per batch, to help decide how long to wait for late data.

    Returns one row per batch, with the median, 95th percentile and maximum delay in seconds from
    the end of a reading's hour to its arrival, and the number of distinct hours in the batch.
    """
    return feed.compute_arrival_delays(read_feed(spark, data_dir))


def label_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the distinct age, gender and BMI labels by frequency.

    The most frequent values are used for imputation, and the rarest reveal typos. Missing labels
    are grouped under the empty string.
    """
    return feed.rank_label_values(read_feed(spark, data_dir))


def order_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign replay sequence numbers by event time rather than arrival time.

    ``replay_no`` is contiguous and starts at 0. Readings without a valid hour sort last within
    their date, and those without a date sort last overall.
    """
    return feed.compute_replay_order(read_feed(spark, data_dir))


def daily_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day distribution drift to detect device changes.

    Returns one row per measure and date. The Kolmogorov-Smirnov distance is 0 for identical
    distributions and 1 for non-overlapping ones.
    """
    return feed.compute_distribution_drift(read_feed(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten ids by reading count, whose values dominate batch statistics.

    The id shared by unpaired devices usually ranks first. The counts are exact.
    """
    return feed.find_top_senders(read_feed(spark, data_dir))


def approx_active_wearers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active wearers across the store and the feed.

    Returns one row per date, with sketch-based daily, trailing-week and cumulative distinct
    counts. The error is typically within 1%.
    """
    store_df, feed_df = (
        reader(spark, data_dir).select("id", "date")
        for reader in (read_store, read_feed)
    )
    return sketches.estimate_active_wearers(store_df.unionByName(feed_df))


def approx_weekly_bands(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each measure's percentiles over the trailing week for each date.

    Mergeable per-day sketches are stored in ``daily_sketches`` to avoid rescanning the readings.
    Each row has the estimated 5th, 50th and 95th percentiles.
    """
    daily_sketches_df = sketches.build_daily_sketches(read_feed(spark, data_dir))
    stored_sketches_df = write_table(
        daily_sketches_df, f"{resolve_output_folder(spark, output_dir)}/daily_sketches"
    )
    return sketches.compute_rolling_quantiles(stored_sketches_df)
