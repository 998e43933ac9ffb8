"""Outlier capping and imputation jobs for landed tables, and reports on their impact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from vitalsieve.functions.clock import to_hour_of_day
from vitalsieve.functions.statistics import outlier_side
from vitalsieve.functions.values import count_true, finite_or_null
from vitalsieve.operators.capping import apply_limits, with_limits
from vitalsieve.operators.cleaning import (
    apply_profile,
    clean_groups,
    clean_messages,
    build_cleaning_profile,
)
from vitalsieve.operators.filling import (
    apply_fill_values,
    compute_fill_values,
    label_of,
)
from vitalsieve.operators.groups import attach
from vitalsieve.operators.screening import nullify_missing_values, screen_readings
from vitalsieve.reports import batches
from vitalsieve.reports.batches import BATCH_KEYS
from vitalsieve.rules import STANDARD_RULES, CappingRules, ImputationRules, Rules
from vitalsieve.schema import CLEAN_READING_SCHEMA, MEASURES
from vitalsieve.sources.stores import PartitionedTable, write_table
from vitalsieve.sources.tables import read_feed, read_messages, read_store, read_table
from vitalsieve.workspace import resolve_output_folder


def clean_batches_to_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean each batch of the landed feed and write it to a store partitioned by batch.

    This lets a failed or corrected batch be overwritten without affecting other partitions, which
    the job does for the latest batch. Returns one row per reading that passed screening.
    """
    feed_df = read_feed(spark, data_dir)
    cleaned_df = clean_groups(
        screen_readings(nullify_missing_values(feed_df)),
        STANDARD_RULES,
        BATCH_KEYS,
        clustered=True,
    )
    schema = f"reading_no bigint, batch_id bigint, {CLEAN_READING_SCHEMA}"
    store = PartitionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/store", schema, "batch_id"
    )
    store.replace(cleaned_df, clustered=True)
    latest_batch_id = max(map(int, store.partitions()), default=None)
    store.replace(cleaned_df.filter(col("batch_id") == latest_batch_id), clustered=True)
    return store.read()


def reclean_archived_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = STANDARD_RULES,
) -> DataFrame:
    """Rebuild the store from archived messages in one batch, e.g. after a rule change.

    Given the same rules, the output is identical to that of the streaming cleaner.
    """
    cleaned_df = clean_messages(read_messages(spark, data_dir), rules)
    return write_table(cleaned_df, f"{resolve_output_folder(spark, output_dir)}/store")


def clean_by_stored_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap and impute the feed using the store's historical statistics for each hour of the day.

    Unlike per-batch statistics, these stay reliable for tiny batches and during sensor outages.
    """
    rules = STANDARD_RULES.with_filling(mode_defaults={}, donor_columns=())
    keys = ["hour_of_day"]
    hour_of_day = to_hour_of_day(col("hour")).alias("hour_of_day")
    history_df = nullify_missing_values(
        read_store(spark, data_dir).select(hour_of_day, *MEASURES)
    )
    readings_df = nullify_missing_values(
        read_feed(spark, data_dir).select("reading_no", hour_of_day, *MEASURES)
    )
    return apply_profile(
        readings_df, build_cleaning_profile(history_df, rules, keys), rules, keys
    )


def clean_per_wearer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings using per-wearer statistics.

    In a mixed batch, an athlete's normal day looks like an outlier, and missing values are imputed
    from other wearers. No screening is applied, so there is one output row per reading. Readings
    without an id are cleaned as one group.
    """
    readings_df = read_feed(spark, data_dir).select(
        "reading_no", "id", *MEASURES, "age", "gender"
    )
    return clean_groups(
        nullify_missing_values(readings_df),
        STANDARD_RULES.with_filling(donor_columns=()),
        ["id"],
    )


def clean_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap and impute the ``value`` of generic events, per event type and day.

    The cleaner is not specific to readings: only the rules and keys differ here. Returns one row
    per event, with ``action`` set to ``kept``, ``capped`` or ``filled``.
    """
    original_value = col("value")
    clean_value = col("clean_value")
    events_df = read_table(spark, data_dir, "events").select(
        "event_id",
        "event_type",
        col("ts").cast("date").alias("event_date"),
        finite_or_null(original_value).alias("clean_value"),
        finite_or_null(original_value).alias("value"),
    )
    rules = Rules(
        capping=CappingRules(iqr_columns=("clean_value",)),
        filling=ImputationRules(mean_columns=("clean_value",)),
    )
    action = when(original_value.isNull(), "filled").when(
        original_value != clean_value, "capped"
    )
    events_df = clean_groups(events_df, rules, ["event_type", "event_date"])
    return events_df.withColumn("action", action.otherwise("kept")).drop("value")


def cap_outliers_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap outliers using limits computed over the entire feed.

    A given value is then treated the same in every batch. Returns one row per reading, with
    missing values left as null and the number of capped values in ``capped_fields``.
    """
    capping_rules = STANDARD_RULES.capping
    measures = [name for name in MEASURES if name in capping_rules.columns]
    readings_df = nullify_missing_values(
        read_feed(spark, data_dir).select("reading_no", *measures)
    )
    outlier_sides = (
        outlier_side(col(name), col(f"{name}_limits")) for name in measures
    )
    outlier_count = count_true(side.isNotNull() for side in outlier_sides)
    annotated_df = with_limits(readings_df, capping_rules).withColumn(
        "capped_fields", outlier_count
    )
    return apply_limits(annotated_df, capping_rules).select(
        *readings_df.columns, "capped_fields"
    )


def fill_bmi_donor(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Impute all missing bmi values in a batch with one donor label sampled from that batch.

    Sampling is uniform over the distinct labels and depends only on ``seed`` and the batch, so
    retries are deterministic. ``donors`` is the number of candidate labels.
    """
    labels_df = nullify_missing_values(
        read_feed(spark, data_dir).select("reading_no", *BATCH_KEYS, "bmi")
    )
    labels_df = labels_df.withColumn("was_missing", col("bmi").isNull())
    imputation_rules = ImputationRules(donor_columns=("bmi",), seed=seed)
    fill_values_df = compute_fill_values(
        labels_df,
        imputation_rules,
        BATCH_KEYS,
        [count(label_of("bmi")).alias("donors")],
    )
    imputed_df = apply_fill_values(
        attach(labels_df, fill_values_df, BATCH_KEYS), imputation_rules
    )
    return imputed_df.select(*labels_df.columns, "donors")


def batch_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the summary statistics that determine each batch's outlier limits.

    Returns one row per batch and measure, before screening, with the count, mean, standard
    deviation, exact quartiles and limits.
    """
    return batches.compute_measure_statistics(read_feed(spark, data_dir))


def approx_quartile_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batch's IQR limits in a single pass, with at most 1% rank error.

    The streaming cleaner uses this estimate on each trigger; compare it with ``batch_statistics``
    to see the approximation error. Returns one row per batch and measure.
    """
    return batches.estimate_iqr_bounds(read_feed(spark, data_dir))


def batch_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each batch's imputation values without writing anything.

    Returns one row per batch, after screening, with the means after capping, the label modes and
    the candidate bmi donor labels.
    """
    return batches.preview_imputation(read_feed(spark, data_dir))


def outlier_cap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail of values overwritten by capping, since an extreme reading may be real.

    Returns one row per capped value, with the limit that replaced it. ``zero_spread`` flags batches
    with a zero IQR, where even normal values are capped.
    """
    return batches.find_capped_values(read_feed(spark, data_dir))


def cleaning_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many values cleaning replaces and how much that reduces each measure's spread.

    Returns one row per batch and measure, with counts of kept, capped and imputed values, and the
    mean and standard deviation before and after cleaning.
    """
    return batches.summarize_cleaning_impact(read_feed(spark, data_dir))


def sensor_outage_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches in which a measure is so sparse that its imputed values are unreliable.

    Returns one row per affected batch and measure, after screening, with its non-null count and
    the feed-wide non-null fraction. A measure missing from the entire feed is reported for every
    batch.
    """
    return batches.detect_sensor_outages(read_feed(spark, data_dir))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantify how mean imputation weakens the correlations between measures.

    Returns one row per pair of measures, after per-batch capping, with their correlation over rows
    where both were observed and over all rows after imputation.
    """
    return batches.compute_correlations(read_feed(spark, data_dir))
