"""Data quality reports for the landed feed: nulls, duplicates, delays, label values and drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    dense_rank,
    desc,
    explode,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from vitalsieve.functions.arrays import unpivot
from vitalsieve.functions.clock import (
    add_hours,
    hours_between,
    seconds_between,
    to_hour_of_day,
)
from vitalsieve.functions.values import all_not_null, count_true, finite_or_null
from vitalsieve.operators.groups import attach, dispatch_by_bucket_size
from vitalsieve.operators.ordering import (
    number_rows,
    rank_rows,
    real_levels,
    scan,
    total,
)
from vitalsieve.operators.quantiles import summarize
from vitalsieve.operators.repeats import WEARER_HOUR_KEYS
from vitalsieve.operators.screening import (
    has_wearer,
    nullify_missing_values,
    get_timed_readings,
    get_wearer_readings,
)
from vitalsieve.schema import ARRIVAL_ORDER, FIELDS, LABELS, MEASURES
from vitalsieve.workspace import pin

_SECONDS_PER_DAY = 86_400


def count_missing_patterns(feed: DataFrame) -> DataFrame:
    """Count readings and wearers for each combination of missing fields."""
    null_checks = {name: col(name).isNull() for name in FIELDS}
    by_pattern = nullify_missing_values(feed).groupBy(
        _concat_matching_names(null_checks).alias("pattern"),
        count_true(null_checks.values()).alias("missing_fields"),
    )
    return by_pattern.agg(
        count("*").alias("readings"), count_distinct("id").alias("wearers")
    ).withColumn("reading_share", col("readings") / feed.select(count("*")).scalar())


def compute_hourly_coverage(feed: DataFrame) -> DataFrame:
    """Compute coverage counts and the preceding gap length for each hour that has readings."""
    hourly_counts = (
        get_timed_readings(feed)
        .groupBy("time")
        .agg(
            count("*").alias("readings"),
            count_distinct("id").alias("wearers"),
            count_distinct("batch_id").alias("batches"),
            count_if(all_not_null(map(col, MEASURES))).alias("complete_readings"),
        )
    )
    numbered_hours = number_rows(hourly_counts, ["time"], "hour_no")
    previous_hours = numbered_hours.select(
        (col("hour_no") + 1).alias("hour_no"), col("time").alias("since")
    )
    return numbered_hours.join(previous_hours, "hour_no", "left").select(
        *hourly_counts.columns,
        (hours_between(col("since"), col("time")) - 1).alias("empty_hours_before"),
        numbered_hours.select(count("*")).scalar().alias("total_hours"),
    )


def find_duplicate_conflicts(feed: DataFrame) -> DataFrame:
    """Report which measures conflict for each wearer and hour with duplicate readings."""
    return dispatch_by_bucket_size(
        get_wearer_readings(feed),
        WEARER_HOUR_KEYS,
        _find_conflicts_by_sort,
        _find_conflicts_by_aggregation,
    )


def compute_arrival_delays(feed: DataFrame) -> DataFrame:
    """Summarize arrival delays per batch, in seconds since the end of each reading's hour."""
    delay = seconds_between(add_hours(col("time"), 1), col("arrived_at"))
    delays = get_timed_readings(feed).select("batch_id", "time", delay.alias("delay"))
    extra_aggs = [
        F.max("delay").alias("max_delay"),
        count_if(col("delay") > _SECONDS_PER_DAY).alias("over_a_day"),
    ]
    summary = summarize(
        delays, ["batch_id"], ["delay"], {"median": 0.5, "p95": 0.95}, extra_aggs
    )
    hour_counts = delays.groupBy("batch_id").agg(
        count_distinct("time").alias("hours_mixed")
    )
    return summary.join(hour_counts, "batch_id").select(
        "batch_id",
        col("row_count").alias("readings"),
        "hours_mixed",
        col("delay_median").alias("median_delay"),
        col("delay_p95").alias("p95_delay"),
        "max_delay",
        "over_a_day",
    )


def rank_label_values(feed: DataFrame) -> DataFrame:
    """Rank each label's values by frequency, grouping missing values under an empty string."""
    counts = (
        nullify_missing_values(feed.select("id", *LABELS))
        .unpivot("id", list(LABELS), "field", "label")
        .groupBy("field", "label")
        .agg(count("*").alias("readings"), count_distinct("id").alias("wearers"))
    )
    sort_order = [desc("readings"), asc_nulls_last("label")]
    return rank_rows(counts, ["field"], sort_order, "place").fillna({"label": ""})


def find_top_senders(feed: DataFrame, top: int = 10) -> DataFrame:
    """Return the ids that send the most rows.

    Counts are exact. A frequent-items sketch would find the heavy hitters, but could not fill the
    remaining ranks once typical wearers' counts fall below its error bound.
    """
    wearer_readings = feed.filter(has_wearer())
    counts = wearer_readings.groupBy("id").agg(count("*").alias("est_readings"))
    top_senders = counts.orderBy(desc("est_readings"), "id").limit(top)
    ranking = sort_array(
        collect_list(struct(-col("est_readings"), "id", "est_readings"))
    )
    return top_senders.select(posexplode(ranking)).select(
        (col("pos") + 1).alias("place"),
        "col.id",
        "col.est_readings",
        wearer_readings.select(count("*")).scalar().alias("total_readings"),
    )


def compute_replay_order(feed: DataFrame) -> DataFrame:
    """Number the readings by date and hour, sorting missing or invalid values last."""
    sort_keys_df = feed.select(
        "reading_no", "date", to_hour_of_day(col("hour")).alias("whole_hour")
    )
    sort_order = [asc_nulls_last("date"), asc_nulls_last("whole_hour"), "reading_no"]
    return number_rows(sort_keys_df, sort_order, "replay_no")


def compute_distribution_drift(feed: DataFrame) -> DataFrame:
    """Compute each measure's Kolmogorov-Smirnov distance between each day and the previous day."""
    per_measure = {
        name: {"value": finite_or_null(col(name).cast("double"))} for name in MEASURES
    }
    values = feed.filter(col("date").isNotNull()).select(
        "date", unpivot("measure", per_measure)
    )

    # Count each value twice: once for its own day and once as the next day's baseline.
    lag = col("lag")
    value_counts = pin(
        values.dropna(subset="value")
        .withColumn("lag", explode(lit([0, 1])))
        .groupBy("measure", date_add("date", lag).alias("date"), "value")
        .agg(count_if(lag == 0).alias("n"), count_if(lag == 1).alias("previous_n"))
    )
    group_keys = ["measure", "date"]
    sample_sizes = value_counts.groupBy(*group_keys).agg(
        F.sum("n").alias("size"), F.sum("previous_n").alias("earlier")
    )
    running_totals = {name: total(col(name)) for name in ("n", "previous_n")}
    cumulative_counts = scan(
        value_counts, group_keys, real_levels(col("value")), running_totals
    )
    cdf_diff = F.abs(col("n") / col("size") - col("previous_n") / col("earlier"))
    return (
        attach(
            cumulative_counts,
            sample_sizes.filter("size > 0 AND earlier > 0"),
            group_keys,
            "inner",
        )
        .groupBy(
            *group_keys, col("size").alias("n"), col("earlier").alias("previous_n")
        )
        .agg(F.max(cdf_diff).alias("ks_distance"))
    )


def _find_conflicts_by_sort(readings: DataFrame) -> DataFrame:
    """Compare duplicates with one shuffle and one sort, which makes identical rows adjacent."""
    value_window = Window.partitionBy(*WEARER_HOUR_KEYS).orderBy(*MEASURES)
    unbounded_window = value_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = readings.withColumns(
        {
            "version": dense_rank().over(value_window),
            "is_repeated": count("*").over(unbounded_window) > 1,
        }
    )
    return (
        ranked_df.filter("is_repeated")
        .groupBy(*WEARER_HOUR_KEYS)
        .agg(
            count("*").alias("copies"),
            F.max("version").cast("long").alias("versions"),
            _conflicting_measures().alias("differing"),
            F.max(struct(*ARRIVAL_ORDER))["reading_no"].alias("latest_reading_no"),
        )
    )


def _find_conflicts_by_aggregation(readings: DataFrame) -> DataFrame:
    """Compare duplicates with a two-stage aggregation, so no task receives all rows of a hot key."""
    versions = readings.groupBy(*WEARER_HOUR_KEYS, *MEASURES).agg(
        count("*").alias("copies"), F.max(struct(*ARRIVAL_ORDER)).alias("latest")
    )
    return (
        versions.groupBy(*WEARER_HOUR_KEYS)
        .agg(
            F.sum("copies").alias("copies"),
            count("*").alias("versions"),
            _conflicting_measures().alias("differing"),
            F.max("latest")["reading_no"].alias("latest_reading_no"),
        )
        .filter(col("copies") > 1)
    )


def _conflicting_measures() -> Column:
    """Build an aggregate listing the measures that differ in a group, treating null as a value."""
    conflict_checks = {
        name: (F.min(name) < F.max(name)) | count(name).between(1, count("*") - 1)
        for name in MEASURES
    }
    return _concat_matching_names(conflict_checks)


def _concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return a comma-separated string of the names whose condition is true."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
