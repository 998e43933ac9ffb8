"""Stateful jobs whose output for a batch depends on earlier batches.

They process the feed in steps of whole batches in ``batch_id`` order, and write each step as an
epoch. State is stored in a table versioned by epoch rather than as per-key state in a task,
which would route all rows of a hot key through one function call.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    lead,
    lit,
    shiftright,
    try_divide,
    when,
)

from vitalsieve.functions.clock import add_hours, hours_between
from vitalsieve.functions.values import count_true
from vitalsieve.operators.groups import Lookup, attach
from vitalsieve.operators.ordering import forward_fill, scan
from vitalsieve.operators.repeats import latest_non_null
from vitalsieve.operators.screening import nullify_missing_values, get_wearer_readings
from vitalsieve.schema import FEED_ROW_SCHEMA, LABELS, MEASURES, to_ddl
from vitalsieve.sources.stores import EpochTable, KeyedTable
from vitalsieve.streaming.job import StreamJob
from vitalsieve.streaming.steps import for_each_step
from vitalsieve.workspace import pin

_TOTALS_COLUMN_TYPES = {
    **{f"{name}_sum": "double" for name in MEASURES},
    **{f"{name}_count": "bigint" for name in MEASURES},
}


def running_mean_fill_job(feed: DataFrame, output: str) -> StreamJob:
    """Impute missing measures with the wearer's running mean, else the overall one, else 0."""
    spark = feed.sparkSession
    measures_ddl = to_ddl(dict.fromkeys(MEASURES, "double"))
    output_table = EpochTable(
        spark, f"{output}/store", f"reading_no bigint, {measures_ddl}"
    )
    # The row with a null id holds the totals across all readings.
    state_ddl = f"id string, {to_ddl(_TOTALS_COLUMN_TYPES)}"
    state_table = KeyedTable(
        spark, f"{output}/memory", state_ddl, ["id"], bucket_by="id"
    )
    overall_means = [_mean(name).alias(f"overall_{name}") for name in MEASURES]
    fill_exprs = {m: coalesce(m, _mean(m), f"overall_{m}", lit(0.0)) for m in MEASURES}

    def impute_measures(batch_df: DataFrame, epoch: int) -> None:
        readings_df = nullify_missing_values(
            batch_df.select("reading_no", "batch_id", "id", *MEASURES)
        )
        batch_totals_df = _compute_batch_totals(readings_df)
        state_df = state_table.read(before=epoch, among=batch_totals_df.select("id"))
        totals_lookup = Lookup(
            _compute_running_totals(state_df, batch_totals_df), ["id", "batch_id"]
        )

        overall_df = totals_lookup.summary.filter(col("id").isNull()).select(
            "batch_id", *overall_means
        )
        readings_df = attach(totals_lookup.join(readings_df), overall_df, ["batch_id"])
        output_table.append(readings_df.withColumns(fill_exprs), epoch)
        state_table.upsert(totals_lookup.summary.filter("is_last"), epoch)

    return for_each_step(feed, impute_measures, output, output_table.rows)


def carry_labels_job(feed: DataFrame, output: str) -> StreamJob:
    """Forward-fill missing labels with each wearer's last reported value, regardless of its age."""
    spark = feed.sparkSession
    labels_ddl = to_ddl(dict.fromkeys(("id", *LABELS), "string"))
    output_table = EpochTable(
        spark, f"{output}/store", f"reading_no bigint, {labels_ddl}, carried int"
    )
    state_table = KeyedTable(
        spark, f"{output}/memory", labels_ddl, ["id"], bucket_by="id"
    )

    def forward_fill_labels(batch_df: DataFrame, epoch: int) -> None:
        readings_df = nullify_missing_values(
            batch_df.select("reading_no", "batch_id", "id", *LABELS)
        )
        # State rows get a null batch_id in the union, so they sort before all new readings.
        state_df = pin(state_table.read(before=epoch, among=readings_df.select("id")))
        combined_df = readings_df.unionByName(state_df, allowMissingColumns=True)
        has_id = col("id").isNotNull()
        reading_no = col("reading_no")

        last_known = {
            f"known_{name}": forward_fill(when(has_id, col(name))) for name in LABELS
        }
        order_levels = [col("batch_id"), shiftright(reading_no, 16), reading_no]
        filled_count = count_true(
            col(name).isNull() & col(f"known_{name}").isNotNull() for name in LABELS
        )
        filled_df = scan(combined_df, ["id"], order_levels, last_known).withColumns(
            {
                "carried": filled_count,
                **{name: coalesce(name, f"known_{name}") for name in LABELS},
            }
        )
        output_table.append(filled_df.filter(reading_no.isNotNull()), epoch)

        latest_labels = [
            latest_non_null(name, ["batch_id", "reading_no"]) for name in LABELS
        ]
        state_table.upsert(
            combined_df.filter(has_id).groupBy("id").agg(*latest_labels), epoch
        )

    return for_each_step(feed, forward_fill_labels, output, output_table.rows)


def late_readings_job(
    feed: DataFrame, output: str, allowed_hours: int = 24
) -> StreamJob:
    """Store on-time readings and route late ones to a side table.

    A reading is late if it is more than ``allowed_hours`` behind the latest event time of earlier
    batches. A watermark would drop late rows and advance per trigger; this cutoff advances per batch.
    """
    spark = feed.sparkSession
    row_ddl = f"{FEED_ROW_SCHEMA}, time timestamp_ntz"
    output_table = EpochTable(spark, f"{output}/store", row_ddl)
    late_table = EpochTable(spark, f"{output}/late", f"{row_ddl}, cutoff timestamp_ntz")
    state_table = KeyedTable(spark, f"{output}/memory", "progress timestamp_ntz", [])

    def route_by_lateness(batch_df: DataFrame, epoch: int) -> None:
        readings_df = get_wearer_readings(batch_df)
        progress_df = readings_df.groupBy("batch_id").agg(
            F.max("time").alias("progress")
        )
        progress_df = progress_df.unionByName(
            state_table.read(before=epoch), allowMissingColumns=True
        )
        # This unpartitioned window holds only one row per batch in the trigger.
        earlier_batches = Window.orderBy("batch_id").rowsBetween(
            Window.unboundedPreceding, -1
        )
        cutoff = add_hours(F.max("progress").over(earlier_batches), -allowed_hours)
        cutoff_lookup = Lookup(progress_df.withColumn("cutoff", cutoff), ["batch_id"])

        readings_df = cutoff_lookup.join(readings_df)
        is_late = coalesce(col("time") < col("cutoff"), lit(False))
        output_table.append(readings_df.filter(~is_late), epoch)
        late_table.append(readings_df.filter(is_late), epoch)
        state_table.upsert(
            cutoff_lookup.summary.agg(F.max("progress").alias("progress")), epoch
        )

    def read_late_readings() -> DataFrame:
        hours_behind = hours_between(col("time"), col("cutoff")).alias("hours_behind")
        return late_table.rows().select(
            "reading_no", "batch_id", "id", "time", "cutoff", hours_behind
        )

    return for_each_step(feed, route_by_lateness, output, read_late_readings)


def _compute_batch_totals(readings_df: DataFrame) -> DataFrame:
    """Return per-batch sums and counts for each wearer, plus overall totals under a null id."""
    per_id_df = pin(
        readings_df.groupBy("id", "batch_id").agg(
            *(
                F.sum(col(name).cast("double")).alias(f"{name}_sum")
                for name in MEASURES
            ),
            *(count(name).alias(f"{name}_count") for name in MEASURES),
        )
    )
    overall_df = per_id_df.groupBy("batch_id").agg(
        *(F.sum(name).alias(name) for name in _TOTALS_COLUMN_TYPES)
    )
    return per_id_df.filter(col("id").isNotNull()).unionByName(
        overall_df, allowMissingColumns=True
    )


def _compute_running_totals(
    state_df: DataFrame, batch_totals_df: DataFrame
) -> DataFrame:
    """Return each id's cumulative totals as of each batch; the window has one row per batch."""
    id_window = Window.partitionBy("id").orderBy(asc_nulls_first("batch_id"))
    running_totals_df = batch_totals_df.unionByName(
        state_df, allowMissingColumns=True
    ).select(
        "id",
        "batch_id",
        lead("batch_id").over(id_window).isNull().alias("is_last"),
        *(F.sum(name).over(id_window).alias(name) for name in _TOTALS_COLUMN_TYPES),
    )
    return running_totals_df.filter(col("batch_id").isNotNull())


def _mean(measure: str) -> Column:
    return try_divide(f"{measure}_sum", f"{measure}_count")
