"""Incremental sessionization of continuous wear, correct for arbitrarily late readings.

Spark's session windows either drop rows behind the watermark or rewrite every session on every
trigger. Here, each trigger merges its readings into the sessions of the affected wearers only.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
)

from vitalsieve.functions.clock import add_hours
from vitalsieve.operators.screening import get_wearer_readings
from vitalsieve.sources.stores import KeyedTable
from vitalsieve.streaming.job import StreamJob, for_each_batch
from vitalsieve.workspace import pin

_SESSION_SCHEMA = (
    "id string, first_time timestamp_ntz, last_time timestamp_ntz, "
    "readings bigint, total_steps bigint, bpm_max double"
)


def wear_sessions_job(
    feed: DataFrame, output: str, max_pause_hours: int = 3
) -> StreamJob:
    """Maintain one row per wearer session; a gap over ``max_pause_hours`` starts a new session."""
    keys = ["id", "first_time"]
    sessions_table = KeyedTable(
        feed.sparkSession, f"{output}/table", _SESSION_SCHEMA, keys, bucket_by="id"
    )

    def upsert_sessions(batch_df: DataFrame, epoch: int) -> None:
        readings_df = get_wearer_readings(batch_df)
        hourly_df = readings_df.groupBy("id", col("time").alias("first_time")).agg(
            F.max("time").alias("last_time"),
            count("*").alias("readings"),
            F.sum("steps").alias("total_steps"),
            F.max("bpm").alias("bpm_max"),
        )
        stored_df = sessions_table.read(before=epoch, among=readings_df.select("id"))
        intervals_df = hourly_df.unionByName(
            stored_df.withColumn("stored_start", col("first_time")),
            allowMissingColumns=True,
        )
        changed_df = pin(
            _merge_intervals(intervals_df, max_pause_hours).filter("changed")
        )
        obsolete_start = explode(array_except("stored_starts", array("first_time")))
        sessions_table.upsert(
            changed_df,
            epoch,
            changed_df.select("id", obsolete_start.alias("first_time")),
        )

    return for_each_batch(feed, upsert_sessions, output, sessions_table.read)


def _merge_intervals(intervals_df: DataFrame, max_pause_hours: int) -> DataFrame:
    """Merge each wearer's intervals that overlap or are at most ``max_pause_hours`` apart.

    The input has at most two intervals per wearer and hour.
    """
    id_window = Window.partitionBy("id").orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        id_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = col("first_time") > add_hours(max_previous_end, max_pause_hours)
    sessionized_df = intervals_df.withColumn("opens", is_session_start).withColumn(
        "session_no", count_if("opens").over(id_window)
    )
    return sessionized_df.groupBy("id", "session_no").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("readings").alias("readings"),
        F.sum("total_steps").alias("total_steps"),
        F.max("bpm_max").alias("bpm_max"),
        collect_list("stored_start").alias("stored_starts"),
        bool_or(col("stored_start").isNull()).alias("changed"),
    )
