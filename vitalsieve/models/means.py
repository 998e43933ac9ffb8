"""Per-wearer alternatives to batch mean imputation, and a backtest to measure the improvement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    explode,
    least,
    lit,
    min_by,
    shiftright,
    sqrt,
    struct,
    try_divide,
    when,
)

from vitalsieve.functions.arrays import unpivot
from vitalsieve.functions.clock import to_hour_of_day
from vitalsieve.functions.values import all_not_null
from vitalsieve.operators.groups import attach, join_summaries
from vitalsieve.operators.ordering import backward_fill, forward_fill, scan
from vitalsieve.operators.screening import nullify_missing_values
from vitalsieve.schema import MEASURES
from vitalsieve.workspace import pin

# Grouping levels for mean imputation, from most to least specific.
FALLBACK_LEVELS = ("wearer_hour", "wearer", "batch", "table")


def impute_group_means(df: DataFrame) -> DataFrame:
    """Impute each missing measure with the most specific group mean available, or 0 if none is."""

    def build_fill_columns(name: str) -> dict[str, Column]:
        means = {
            level: try_divide(*_group_sum_and_count(level, name))
            for level in FALLBACK_LEVELS[:-1]
        }
        available_levels = [
            when(mean.isNotNull(), level) for level, mean in means.items()
        ]
        return {
            "is_gap": col(name).isNull(),
            "fill_value": coalesce(*means.values(), lit(0.0)),
            "basis": coalesce(*available_levels, lit("zero")),
        }

    readings = _prepare_readings(df)
    incomplete_df = readings.filter(~all_not_null(map(col, MEASURES)))
    unpivot_expr = unpivot(
        "measure", {name: build_fill_columns(name) for name in MEASURES}
    )
    fill_values_df = _with_group_totals(incomplete_df, readings).select(
        "reading_no", unpivot_expr
    )
    return fill_values_df.filter("is_gap").drop("is_gap")


def backtest(df: DataFrame) -> DataFrame:
    """Compute the leave-one-out error of mean imputation for each measure and grouping level."""

    def leave_one_out_error(level: str, name: str) -> Column:
        total, count = _group_sum_and_count(level, name)
        return col(name) - try_divide(total - col(name), count - 1)

    def build_error_metrics(error: Column) -> dict[str, Column]:
        return {
            "scored": F.count(error),
            "mae": avg(F.abs(error)),
            "rmse": sqrt(avg(error * error)),
        }

    readings = _prepare_readings(df)
    errors = {
        name: {level: leave_one_out_error(level, name) for level in FALLBACK_LEVELS}
        for name in MEASURES
    }
    # Placeholder rows keep every measure in the result for empty input. They are not scored.
    placeholder_df = df.sparkSession.range(1).select(
        explode(lit(list(MEASURES))).alias("measure")
    )
    return (
        _with_group_totals(readings, readings)
        .select(unpivot("measure", errors))
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("measure")
        .agg(
            unpivot(
                "basis",
                {level: build_error_metrics(col(level)) for level in FALLBACK_LEVELS},
            )
        )
    )


def impute_bpm_by_nearest_steps(df: DataFrame) -> DataFrame:
    """Impute each missing heart rate from the same wearer's reading with the closest step count.

    Readings are first aggregated to one row per wearer and step count. The nearest donor is then
    the previous or next one in step order, which avoids a pairwise self-join.
    """
    readings = nullify_missing_values(df.select("reading_no", "id", "steps", "bpm"))
    steps = col("steps")
    is_bpm_missing = col("bpm").isNull()
    donor_no = when(~is_bpm_missing, col("reading_no"))
    step_counts = pin(
        readings.dropna(subset=["id", "steps"])
        .groupBy("id", "steps")
        .agg(
            F.min(donor_no).alias("donor_no"),
            min_by("bpm", donor_no).alias("bpm"),
            bool_or(is_bpm_missing).alias("wanted"),
        )
    )
    donor = when(col("donor_no").isNotNull(), struct("steps", "donor_no", "bpm"))
    neighbour_scans = {"below": forward_fill(donor), "above": backward_fill(donor)}
    neighbours_df = scan(
        step_counts, ["id"], [shiftright(steps, 16), steps], neighbour_scans
    )

    def build_candidate(neighbour: Column) -> Column:
        step_diff = F.abs(neighbour["steps"].cast("long") - steps).alias("steps_apart")
        candidate = struct(
            step_diff,
            neighbour["donor_no"].alias("donor_no"),
            neighbour["bpm"].alias("bpm"),
        )
        return when(neighbour.isNotNull(), candidate)

    nearest = least(*(build_candidate(col(name)) for name in neighbour_scans)).alias(
        "nearest"
    )
    donors_df = neighbours_df.filter("wanted").select("id", "steps", nearest)
    donors_df = donors_df.select("id", "steps", "nearest.*")
    imputed_df = attach(
        readings.filter(is_bpm_missing).drop("bpm"), donors_df, ["id", "steps"]
    )
    return imputed_df.select("reading_no", "donor_no", "bpm", "steps_apart")


def _prepare_readings(df: DataFrame) -> DataFrame:
    return nullify_missing_values(
        df.select("reading_no", "batch_id", "id", "hour", *MEASURES)
    ).withColumns(
        {"hour": to_hour_of_day(col("hour")), "steps": col("steps").cast("double")}
    )


def _group_sum_and_count(level: str, measure: str) -> tuple[Column, Column]:
    """Return the sum and count columns that ``_with_group_totals`` adds for a level and measure."""
    return col(f"{level}_{measure}_total"), col(f"{level}_{measure}_n")


def _with_group_totals(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Join the sums and counts of ``readings`` at every grouping level onto ``df``."""
    aggregates = {
        f"{name}_{suffix}": agg_fn(name)
        for name in MEASURES
        for suffix, agg_fn in (("total", F.sum), ("n", F.count))
    }

    def aggregate_by(source_df: DataFrame, keys: list[str], prefix: str) -> DataFrame:
        return source_df.groupBy(*keys).agg(
            *(expr.alias(f"{prefix}_{name}") for name, expr in aggregates.items())
        )

    # Each window partition has at most 25 rows: one per hour of the day and one for invalid hours.
    wearer_window = Window.partitionBy("id")
    has_hour = col("hour").isNotNull()
    wearer_totals = aggregate_by(
        readings.dropna(subset="id"), ["id", "hour"], "own"
    ).select(
        "id",
        "hour",
        *(
            F.sum(f"own_{name}").over(wearer_window).alias(f"wearer_{name}")
            for name in aggregates
        ),
        *(
            when(has_hour, col(f"own_{name}")).alias(f"wearer_hour_{name}")
            for name in aggregates
        ),
    )
    batch_totals = pin(aggregate_by(readings, ["batch_id"], "batch"))
    table_totals = batch_totals.agg(
        *(F.sum(f"batch_{name}").alias(f"table_{name}") for name in aggregates)
    )
    joined_df = attach(df, wearer_totals, ["id", "hour"])
    return attach(
        joined_df, join_summaries(batch_totals, table_totals, keys=()), ["batch_id"]
    )
