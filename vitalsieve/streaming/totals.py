"""Live tables maintained by streaming aggregations.

None uses a watermark: devices can upload days late, and those readings must still update their
group. Spark aggregates partially before the shuffle, so a hot id or hour does not overload a task.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
    window,
)

from vitalsieve.functions.clock import HOURS_PER_DAY, add_hours
from vitalsieve.functions.messages import parse_message_readings
from vitalsieve.functions.readings import NO_KEY, OK, SPARSE, validation_status
from vitalsieve.functions.values import count_true
from vitalsieve.operators.screening import get_wearer_readings
from vitalsieve.rules import ScreeningRules
from vitalsieve.schema import ARRIVAL_ORDER, MEASURES
from vitalsieve.streaming.job import StreamJob, upsert_into

_DAILY_MEASURES = {"steps": "bigint", "calories": "double", "distance": "double"}


def quality_metrics_job(
    records: DataFrame, output: str, screening: ScreeningRules = ScreeningRules()
) -> StreamJob:
    """Count delivered, dropped and incomplete messages and readings per topic and day."""
    messages_df = records.select(
        "topic",
        col("msg_time").cast("date").alias("msg_date"),
        parse_message_readings(col("msg_value"), screening).alias("held"),
    )
    # A message without readings still produces one row, with a null position.
    exploded_df = messages_df.select(
        "topic",
        "msg_date",
        col("held").isNull().alias("malformed"),
        posexplode_outer("held").alias("pos", "reading"),
    )
    reading = col("reading")
    exploded_df = exploded_df.withColumn(
        "verdict", when(reading.isNotNull(), validation_status(reading, screening))
    )
    is_valid = col("verdict") == OK
    null_count = count_true(reading[name].isNull() for name in MEASURES)
    metrics_df = exploded_df.groupBy("topic", "msg_date").agg(
        count_if(coalesce("pos", lit(0)) == 0).alias("messages"),
        count_if("malformed").alias("malformed"),
        count("pos").alias("readings"),
        count_if(col("verdict") == SPARSE).alias("dropped_sparse"),
        count_if(col("verdict") == NO_KEY).alias("dropped_keyless"),
        count_if(is_valid).alias("kept"),
        F.sum(when(is_valid, null_count).otherwise(0)).alias("null_measures"),
    )
    return upsert_into(metrics_df, ["topic", "msg_date"], output)


def hourly_vitals_job(feed: DataFrame, output: str) -> StreamJob:
    """Maintain hourly heart rate and activity aggregates across all wearers."""
    by_hour = get_wearer_readings(feed).groupBy("time")
    vitals_df = by_hour.agg(
        count("*").alias("readings"),
        avg("bpm").alias("bpm_mean"),
        F.min("bpm").alias("bpm_min"),
        F.max("bpm").alias("bpm_max"),
        F.sum("steps").alias("total_steps"),
        F.sum("calories").alias("total_calories"),
    )
    return upsert_into(vitals_df, ["time"], output)


def sliding_activity_job(
    feed: DataFrame, output: str, length: str = "24 hours", slide: str = "6 hours"
) -> StreamJob:
    """Maintain each wearer's activity aggregates over sliding event-time windows."""
    by_window = get_wearer_readings(feed).groupBy("id", window("time", length, slide))
    activity_df = by_window.agg(
        col("window.start").alias("window_start"),
        count("*").alias("readings"),
        F.sum("steps").alias("total_steps"),
        F.sum("calories").alias("total_calories"),
        avg("bpm").alias("bpm_mean"),
    )
    return upsert_into(activity_df.drop("window"), ["id", "window_start"], output)


def daily_totals_job(feed: DataFrame, output: str) -> StreamJob:
    """Maintain each wearer's daily totals, using only the last reading to arrive for each hour.

    A day's state has one slot per hour, so a correction overwrites its hour and can lower a total.
    """
    version = struct(*ARRIVAL_ORDER, *_DAILY_MEASURES)
    readings_df = get_wearer_readings(feed).select(
        "id", "date", F.hour("time").alias("slot"), version.alias("version")
    )
    latest_per_hour = [
        expr(f"max(version) FILTER (WHERE slot = {hour})")
        for hour in range(HOURS_PER_DAY)
    ]
    daily_df = readings_df.groupBy("id", "date").agg(
        array(*latest_per_hour).alias("hours"), count("*").alias("received")
    )
    daily_df = daily_df.withColumn("hours", array_compact("hours"))

    def sum_hourly_values(name: str) -> Column:
        typed_null = lit(None).cast(_DAILY_MEASURES[name])
        return aggregate(
            col("hours")[name],
            typed_null,
            lambda acc, value: coalesce(acc + value, acc, value),
        )

    totals_df = daily_df.select(
        "id",
        "date",
        size("hours").alias("worn_hours"),
        *(sum_hourly_values(name).alias(f"total_{name}") for name in _DAILY_MEASURES),
        (col("received") - size("hours")).alias("replaced"),
    )
    return upsert_into(totals_df, ["id", "date"], output)


def wearer_status_job(
    feed: DataFrame, output: str, silent_after_hours: int = 24
) -> StreamJob:
    """Maintain each wearer's latest heart rate, and flag inactive devices.

    A device is ``silent`` if its last arrival is more than ``silent_after_hours`` behind the latest
    overall. The flag is computed at read time, since it can change without new data from the wearer.
    """
    bpm_reading = when(col("bpm").isNotNull(), struct("time", *ARRIVAL_ORDER, "bpm"))
    latest_bpm_reading = F.max(bpm_reading)
    by_wearer = get_wearer_readings(feed).groupBy("id")
    status_df = by_wearer.agg(
        F.max("time").alias("last_time"),
        F.max("arrived_at").alias("last_arrival"),
        latest_bpm_reading["bpm"].alias("last_bpm"),
        latest_bpm_reading["time"].alias("last_bpm_time"),
    )
    job = upsert_into(status_df, ["id"], output)

    def read_with_silent_flag() -> DataFrame:
        wearers_df = job.result()
        cutoff = wearers_df.select(
            add_hours(F.max("last_arrival"), -silent_after_hours)
        ).scalar()
        return wearers_df.withColumn("silent", col("last_arrival") < cutoff)

    return replace(job, result=read_with_silent_flag)
