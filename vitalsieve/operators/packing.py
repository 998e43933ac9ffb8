"""Deserialize broker records into readings, and serialize readings into hourly messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    element_at,
    expr,
    lit,
    octet_length,
    posexplode,
    shiftleft,
    size,
    sort_array,
    struct,
    to_json,
)

from vitalsieve.functions.clock import hours_between
from vitalsieve.functions.messages import parse_message_readings, reading_to_json
from vitalsieve.operators.ordering import scan, total
from vitalsieve.rules import ScreeningRules
from vitalsieve.schema import FIELDS

# Low offset bits reserved for the chunk number, giving each hour its own offset range.
_CHUNK_BITS = 32


def unpack_messages(
    records: DataFrame,
    screening: ScreeningRules = ScreeningRules(),
    fields: Sequence[str] = FIELDS,
) -> DataFrame:
    """Explode ``msg_value`` into one row per reading, with its index ``pos`` and typed ``fields``.

    Other record columns, except ``msg_key``, are preserved. Malformed messages produce no rows.
    """
    readings = parse_message_readings(col("msg_value"), screening, fields)
    exploded_df = records.select("*", posexplode(readings).alias("pos", "reading"))
    return exploded_df.select("*", "reading.*").drop("msg_key", "msg_value", "reading")


def pack_by_count(
    readings_df: DataFrame, levels: Sequence[Column], max_readings: int
) -> DataFrame:
    """Pack readings per ``time`` into JSON arrays of ``max_readings``; the last may be smaller.

    Readings are ordered by ``levels`` (see ``ordering.scan``). The output columns are ``time``,
    ``chunk_no``, ``readings`` and ``payload``, plus ``first`` and ``last``, which hold the finest
    level of the chunk's first and last reading.
    """
    return _pack(readings_df, levels, lit(1), max_readings)


def pack_by_size(
    readings_df: DataFrame, levels: Sequence[Column], max_bytes: int
) -> DataFrame:
    """Like ``pack_by_count``, but a message ends with the reading that reaches ``max_bytes``."""
    return _pack(
        readings_df, levels, octet_length(reading_to_json()) + len(","), max_bytes
    )


def to_broker_records(messages_df: DataFrame, topic: str) -> DataFrame:
    """Convert packed messages to broker records for a single topic.

    Offsets increase with time and chunk number. They are not consecutive, which avoids sorting
    the payloads.
    """
    hour_index = hours_between(lit("0001-01-01").cast("timestamp_ntz"), col("time"))
    return messages_df.select(
        (shiftleft(hour_index, _CHUNK_BITS) + col("chunk_no")).alias("msg_offset"),
        lit(topic).alias("topic"),
        lit(0).alias("msg_partition"),
        col("time").alias("msg_time"),
        concat_ws("/", "time", "chunk_no").cast("binary").alias("msg_key"),
        col("payload").cast("binary").alias("msg_value"),
    )


def _pack(
    readings_df: DataFrame, levels: Sequence[Column], row_size: Column, chunk_size: int
) -> DataFrame:
    cumulative_df = scan(
        readings_df,
        ["time"],
        levels,
        {"_before": total(row_size)},
        include_current=False,
    )
    cumulative_df = cumulative_df.withColumn("_before", coalesce("_before", lit(0)))
    member = struct(
        "_before", levels[-1].alias("order"), struct(*FIELDS).alias("reading")
    )
    chunks_df = cumulative_df.groupBy(
        "time", expr(f"_before div {int(chunk_size)}").alias("chunk_no")
    ).agg(sort_array(collect_list(member)).alias("members"))
    return chunks_df.select(
        "time",
        "chunk_no",
        size("members").alias("readings"),
        element_at("members.order", 1).alias("first"),
        element_at("members.order", -1).alias("last"),
        to_json("members.reading", {"ignoreNullFields": "false"}).alias("payload"),
    )
