"""Detect and repair data quality issues caused by earlier runs and incorrect device clocks."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    date_sub,
    explode,
    greatest,
    lit,
    struct,
)

from vitalsieve.functions.clock import add_hours, reading_time, to_hour_of_day
from vitalsieve.functions.values import all_not_null, count_true, present_text
from vitalsieve.operators.filling import mode_of, value_counts
from vitalsieve.operators.groups import attach
from vitalsieve.operators.repeats import WEARER_HOUR_KEYS, get_latest_per_key
from vitalsieve.operators.screening import (
    has_wearer,
    nullify_missing_values,
    get_timed_readings,
    get_wearer_readings,
)
from vitalsieve.rules import BLANK_FEED_RULES, STANDARD_RULES
from vitalsieve.schema import KEY_FIELDS, LABELS, MEASURES, WRITE_ORDER

# Dates that device clocks commonly reset to after losing power.
RESET_DATES = (date(1970, 1, 1), date(1980, 1, 6), date(2000, 1, 1), date(2001, 1, 1))

_OLD_DEFAULT_AGE = BLANK_FEED_RULES.filling.mode_defaults["age"]


def count_defects(store: DataFrame) -> DataFrame:
    """Count documents with each defect type per date, to identify days that need repair.

    Devices report whole steps, so a fractional value indicates capping or imputation.
    """
    checks = {
        "without_wearer": col("id").isNull(),
        "without_time": col("time").isNull(),
        "unfilled_measures": ~all_not_null(map(col, MEASURES)),
        "unfilled_labels": ~all_not_null(map(col, LABELS)),
        "old_age_spelling": col("age") == _OLD_DEFAULT_AGE,
        "fractional_steps": col("steps") % 1 != 0,
    }
    counts = (count_if(condition).alias(defect) for defect, condition in checks.items())
    return (
        nullify_missing_values(store)
        .groupBy("date")
        .agg(count("*").alias("documents"), *counts)
    )


def deduplicate_store(store: DataFrame) -> DataFrame:
    """Keep the last written document per wearer and hour, with the row count in ``copies``.

    Documents missing a wearer or time cannot be identified as duplicates and are always kept.
    """
    has_key = has_wearer() & col("time").isNotNull()
    value_cols = [name for name in store.columns if name not in WEARER_HOUR_KEYS]
    deduplicated = get_latest_per_key(
        store.filter(has_key),
        WEARER_HOUR_KEYS,
        WRITE_ORDER,
        value_cols,
        count("*").alias("copies"),
    )
    unkeyed = store.filter(~coalesce(has_key, lit(False)))
    return unkeyed.withColumn("copies", lit(1).cast("long")).unionByName(deduplicated)


def repair_labels(store: DataFrame) -> DataFrame:
    """Normalize the legacy default age and impute missing labels with each wearer's mode.

    Uses the standard cleaning defaults if the wearer has no value. ``changed`` flags repaired rows.
    """
    defaults = STANDARD_RULES.filling.mode_defaults
    normalized = (
        store.withColumn("stored", struct(*LABELS))
        .withColumns({name: present_text(col(name)) for name in LABELS})
        .replace(_OLD_DEFAULT_AGE, defaults["age"], "age")
    )
    counts = value_counts(normalized.filter(has_wearer()), LABELS, ["id"]).dropna(
        subset="label"
    )
    modes = counts.groupBy("id").agg(
        *(mode_of(name).alias(f"usual_{name}") for name in LABELS)
    )
    repaired = attach(normalized, modes, ["id"]).withColumns(
        {
            name: coalesce(name, f"usual_{name}", lit(defaults.get(name)))
            for name in LABELS
        }
    )
    change_count = count_true(
        ~col(name).eqNullSafe(col("stored")[name]) for name in LABELS
    )
    return repaired.select(*store.columns, (change_count > 0).alias("changed"))


def repair_reset_dates(
    feed: DataFrame,
    reset_dates: Sequence[date] = RESET_DATES,
    max_days_apart: int = 365,
) -> DataFrame:
    """Return corrected times for readings dated on one of ``reset_dates``, far from their arrival.

    A reset device still tracks hours, so each reading moves to the latest occurrence of its hour
    of day that had ended on arrival. Other old dates are treated as backfills, as is a reset date
    when the same wearer has readings on an adjacent day.
    """
    hour = to_hour_of_day(col("hour"))
    arrival = col("arrived_at")
    exceeds_max_gap = F.abs(date_diff(arrival.cast("date"), "date")) > max_days_apart
    candidates = get_timed_readings(feed).filter(
        col("date").isin(*reset_dates) & exceeds_max_gap
    )

    adjacent_dates = [
        day + timedelta(offset) for day in reset_dates for offset in (-1, 1)
    ]
    join_date = explode(array(date_sub("date", 1), date_add("date", 1))).alias("date")
    backfills = feed.filter(has_wearer() & col("date").isin(adjacent_dates)).select(
        "id", join_date
    )
    misdated = attach(candidates, backfills.distinct(), ["id", "date"], "anti")

    repaired = reading_time(add_hours(arrival, -hour - 1).cast("date"), hour)
    return misdated.select(
        "reading_no", "id", arrival, "time", repaired.alias("repaired_time")
    )


def reconcile(feed: DataFrame, store: DataFrame) -> DataFrame:
    """Count feed-only, store-only and matched wearer-hours per date, plus duplicate rows."""

    def select_keys(df: DataFrame, from_feed: bool) -> DataFrame:
        return get_wearer_readings(df.select(*KEY_FIELDS)).withColumn(
            "from_feed", lit(from_feed)
        )

    feed_count = col("fed")
    store_count = col("stored")
    return (
        select_keys(feed, True)
        .unionByName(select_keys(store, False))
        .groupBy("date", *WEARER_HOUR_KEYS)
        .agg(
            count_if("from_feed").alias("fed"),
            count_if(~col("from_feed")).alias("stored"),
        )
        .groupBy("date")
        .agg(
            count_if(store_count == 0).alias("feed_only"),
            count_if(feed_count == 0).alias("store_only"),
            count_if((feed_count > 0) & (store_count > 0)).alias("in_both"),
            F.sum(greatest(feed_count - 1, lit(0))).alias("feed_repeats"),
            F.sum(greatest(store_count - 1, lit(0))).alias("store_repeats"),
        )
    )
