"""Streaming ingestion of uncleaned data: archive, feed, screening, deduplication and preview."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    lower,
    octet_length,
    sha2,
    window,
)

from vitalsieve.operators.ordering import number_rows
from vitalsieve.operators.packing import unpack_messages
from vitalsieve.operators.screening import require_columns, screen_readings
from vitalsieve.rules import ScreeningRules
from vitalsieve.schema import (
    FEED_ROW_SCHEMA,
    FIELDS,
    KEY_FIELDS,
    LINEAGE_COLUMNS,
    RECORD_KEY,
    TYPED_READING_SCHEMA,
)
from vitalsieve.sources.endpoints import create_file_endpoint
from vitalsieve.sources.stores import EpochTable
from vitalsieve.sources.tables import FEED, table_path
from vitalsieve.streaming.job import StreamJob, append_to, cached, for_each_batch


def archive_job(records: DataFrame, output: str) -> StreamJob:
    """Append every broker record, malformed or not, to an archive, byte for byte."""
    return append_to(
        records, create_file_endpoint(f"{output}/archive"), f"{output}/checkpoint"
    )


def build_archive_manifest(archive_df: DataFrame) -> DataFrame:
    """Return one row per archived record, with its hex key and its value's length and SHA-256."""
    return archive_df.select(
        *RECORD_KEY,
        "msg_time",
        lower(F.hex("msg_key")).alias("key_hex"),
        octet_length("msg_value").alias("value_bytes"),
        sha2("msg_value", 256).alias("value_sha256"),
    )


def feed_job(records: DataFrame, output: str) -> StreamJob:
    """Write all readings, typed but uncleaned, to the feed table that most other jobs read.

    Readings are numbered consecutively in arrival order, and each trigger produces one batch.
    Downstream jobs can use ``output`` as their data folder.
    """
    spark = records.sparkSession
    feed_table = EpochTable(spark, table_path(output, FEED), FEED_ROW_SCHEMA)
    counter_table = EpochTable(spark, f"{output}/counter", "landed bigint")

    def write_batch(batch_df: DataFrame, epoch: int) -> None:
        offset = counter_table.read([epoch - 1]).first().landed if epoch else 0
        with cached(batch_df):
            numbered_df = number_rows(
                batch_df, ["msg_time", *LINEAGE_COLUMNS], "reading_no", offset
            )
            counter_table.append(
                batch_df.agg((count("*") + offset).alias("landed")), epoch
            )
        arrival_columns = {"batch_id": lit(epoch), "arrived_at": col("msg_time")}
        feed_table.append(numbered_df.withColumns(arrival_columns), epoch)

    return for_each_batch(
        unpack_messages(records), write_batch, output, feed_table.rows
    )


def parse_and_screen_readings(
    records: DataFrame, screening: ScreeningRules = ScreeningRules()
) -> DataFrame:
    """Return the typed readings that pass screening, without capping or imputing values."""
    readings_df = unpack_messages(records, screening).select(*LINEAGE_COLUMNS, *FIELDS)
    return screen_readings(readings_df, screening)


def screening_job(records: DataFrame, output: str) -> StreamJob:
    """Append ``parse_and_screen_readings`` output to a sink that commits with the checkpoint."""
    return append_to(
        parse_and_screen_readings(records),
        create_file_endpoint(f"{output}/store"),
        f"{output}/checkpoint",
    )


def distinct_readings_job(
    records: DataFrame, output: str, retry_horizon: str | None = None
) -> StreamJob:
    """Store readings that have all key fields, deduplicated across retries and topics."""
    output_table = EpochTable(
        records.sparkSession, f"{output}/store", TYPED_READING_SCHEMA
    )
    readings_df = require_columns(unpack_messages(records), KEY_FIELDS)
    deduplicated_df = deduplicate_stream(readings_df, FIELDS, retry_horizon)
    return for_each_batch(
        deduplicated_df, output_table.append, output, output_table.rows
    )


def deduplicate_stream(
    df: DataFrame, columns: Sequence[str], horizon: str | None = None
) -> DataFrame:
    """Emit each distinct combination of ``columns`` once, in the trigger where it first appears.

    By default, state is kept for every combination ever seen. If each duplicate is known to be
    processed within ``horizon`` (e.g. ``"7 days"``) of the previous copy, state is kept for at most
    two horizons. The horizon uses processing time, so no first occurrence is dropped as late.
    """
    # ``dropDuplicates`` would send all duplicates of a row to one task; an aggregation combines
    # them before the shuffle. In a stream, the current timestamp is the trigger time, so a
    # combination is new if all its occurrences have the same timestamp.
    timestamped_df = df.withColumn("_trigger", current_timestamp())
    first_seen = F.min("_trigger")
    last_seen = F.max("_trigger")
    group_keys = list(columns)
    is_new = first_seen == last_seen
    if horizon is not None:
        # Each trigger falls in two overlapping windows; only the older looks back a full horizon.
        timestamped_df = timestamped_df.withWatermark("_trigger", "0 seconds")
        group_keys.append(window("_trigger", f"{horizon} {horizon}", horizon))
        is_new &= last_seen - col("window.start") >= col("window.end") - last_seen
    return (
        timestamped_df.groupBy(*group_keys)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .select(*columns)
    )


def preview_job(df: DataFrame, output: str, num_rows: int = 20) -> StreamJob:
    """Print each micro-batch's row count and first rows, and record its row count per topic.

    Spark's console sink collects the entire micro-batch in one process before printing a few
    rows, which would run out of memory on a high-volume stream.
    """
    sizes_table = EpochTable(
        df.sparkSession, f"{output}/sizes", "topic string, rows bigint"
    )

    def show_batch(batch_df: DataFrame, epoch: int) -> None:
        with cached(batch_df):
            sizes_table.append(
                batch_df.groupBy("topic").agg(count("*").alias("rows")), epoch
            )
            print(f"Micro-batch {epoch}: {batch_df.count()} rows")
            batch_df.show(num_rows)

    return for_each_batch(df, show_batch, output, sizes_table.read)
