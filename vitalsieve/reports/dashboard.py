"""Dashboard tables, built from the most recently written document per wearer and hour."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    date_add,
    date_sub,
    desc,
    floor,
    grouping,
    hour,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from vitalsieve.functions.arrays import array_mean, unpivot
from vitalsieve.functions.values import alias_columns
from vitalsieve.operators.groups import attach
from vitalsieve.operators.ordering import integer_levels, rank_rows, scan, total
from vitalsieve.operators.quantiles import summarize
from vitalsieve.operators.repeats import get_latest_documents
from vitalsieve.schema import LABELS, MEASURES
from vitalsieve.workspace import pin

BIN_WIDTHS = {
    "temperature": 0.5,
    "calories": 25.0,
    "distance": 250.0,
    "bpm": 5.0,
    "steps": 250.0,
}


def summarize_wearer_days(store_df: DataFrame) -> DataFrame:
    """Compute totals, vital signs and the most active hour per wearer and day."""
    peak_sort_key = when(col("steps").isNotNull(), struct("steps", -hour("time")))
    return (
        get_latest_documents(store_df, MEASURES)
        .groupBy("id", col("time").cast("date").alias("date"))
        .agg(
            count("*").cast("int").alias("worn_hours"),
            *(F.sum(name).alias(name) for name in ("steps", "calories", "distance")),
            avg("bpm").alias("bpm_mean"),
            F.min("bpm").alias("bpm_min"),
            F.max("bpm").alias("bpm_max"),
            avg("temperature").alias("temperature_mean"),
            max_by(hour("time"), peak_sort_key).alias("peak_hour"),
        )
    )


def summarize_cohorts(store_df: DataFrame) -> DataFrame:
    """Aggregate activity and heart rate for each combination of labels, with all subtotals."""
    measures = ("steps", "calories", "bpm")
    # Pre-aggregate per wearer so the cube's eightfold expansion applies to wearers, not documents.
    per_wearer_df = (
        get_latest_documents(store_df, [*LABELS, *measures])
        .groupBy("id", *LABELS)
        .agg(
            count("*").alias("readings"),
            *(F.sum(name).alias(f"{name}_sum") for name in measures),
            *(count(name).alias(f"{name}_n") for name in measures),
        )
    )
    grouping_set = concat_ws(",", *(when(grouping(name) == 0, name) for name in LABELS))
    means = {
        f"{m}_mean": try_divide(F.sum(f"{m}_sum"), F.sum(f"{m}_n")) for m in measures
    }
    cube_df = per_wearer_df.cube(*LABELS).agg(
        when(grouping_set == "", "total").otherwise(grouping_set).alias("grouped_by"),
        F.sum("readings").alias("readings"),
        count_distinct("id").alias("wearers"),
        *alias_columns(means),
    )
    filled_df = cube_df.fillna("", list(LABELS))
    return filled_df.select("grouped_by", *LABELS, "readings", "wearers", *means)


def aggregate_by_hour_of_week(store_df: DataFrame) -> DataFrame:
    """Aggregate activity and heart rate over all wearers by weekday (Monday = 1) and hour."""
    group_keys = ["weekday", "hour_of_day"]
    documents_df = pin(
        get_latest_documents(store_df, ["steps", "bpm"]).select(
            (weekday(col("time").cast("date")) + 1).alias("weekday"),
            hour("time").alias("hour_of_day"),
            "id",
            "steps",
            "bpm",
        )
    )
    activity_df = documents_df.groupBy(*group_keys).agg(
        count("*").alias("readings"),
        count_distinct("id").alias("wearers"),
        avg("steps").alias("steps_mean"),
        avg((col("steps") == 0).cast("double")).alias("idle_share"),
    )
    medians_df = summarize(documents_df, group_keys, ["bpm"], {"median": 0.5})
    return activity_df.join(medians_df.drop("row_count"), group_keys)


def build_weekly_leaderboard(store_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's top wearers by steps, with their overall rank in the previous week."""
    day = col("time").cast("date")
    weekly_steps_df = (
        get_latest_documents(store_df, ["steps"])
        .filter(col("steps").isNotNull())
        .groupBy(date_sub(day, weekday(day)).alias("week_start"), "id")
        .agg(F.sum(floor("steps")).alias("steps"))
    )
    ranked_df = rank_rows(
        weekly_steps_df, ["week_start"], [desc("steps"), "id"], "place"
    )
    previous_week_df = ranked_df.select(
        date_add("week_start", 7).alias("week_start"),
        "id",
        col("place").alias("previous_place"),
    )
    leaders_df = ranked_df.filter(col("place") <= top_n).join(
        previous_week_df, ["week_start", "id"], "left"
    )
    return leaders_df.select("week_start", "place", "id", "steps", "previous_place")


def compute_histograms(
    store_df: DataFrame, bin_widths: Mapping[str, float] = BIN_WIDTHS
) -> DataFrame:
    """Return the non-empty histogram bins of each measure, with counts and cumulative shares."""
    bin_columns = {
        name: {"width": lit(float(width)), "bin_no": floor(col(name) / width)}
        for name, width in bin_widths.items()
    }
    bins_df = pin(
        get_latest_documents(store_df, list(bin_widths))
        .select(unpivot("measure", bin_columns))
        .dropna(subset="bin_no")
        .groupBy("measure", "width", "bin_no")
        .agg(count("*").alias("readings"))
    )
    totals_df = bins_df.groupBy("measure").agg(F.sum("readings").alias("size"))
    levels = integer_levels(col("bin_no"))
    cumulative_df = scan(
        bins_df, ["measure"], levels, {"so_far": total(col("readings"))}
    )
    return attach(cumulative_df, totals_df, ["measure"]).select(
        "measure",
        "bin_no",
        (col("bin_no") * col("width")).alias("bin_start"),
        "readings",
        (col("so_far") / col("size")).alias("cumulative_share"),
    )


def compute_resting_bpm(
    store_df: DataFrame, min_values: int = 6, lowest_n: int = 3, baseline_days: int = 7
) -> DataFrame:
    """Average each wearer's lowest heart rates per day, with a rolling baseline of prior days."""
    daily_df = (
        get_latest_documents(store_df, ["bpm"])
        .groupBy("id", col("time").cast("date").alias("date"))
        .agg(sort_array(collect_list("bpm")).alias("hourly"))
        .filter(size("hourly") >= min_values)
        .select(
            "id",
            "date",
            array_mean(F.slice("hourly", 1, lowest_n)).alias("resting_bpm"),
        )
    )
    baseline_window = (
        Window.partitionBy("id")
        .orderBy(unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    return daily_df.withColumns(
        {
            "baseline_days": count("*").over(baseline_window).cast("int"),
            "baseline_bpm": avg("resting_bpm").over(baseline_window),
        }
    )
