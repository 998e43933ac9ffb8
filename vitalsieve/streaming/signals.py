"""Jobs for feeds with one topic per signal: route topics to tables or merge them into readings."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when

from vitalsieve.functions.values import count_true
from vitalsieve.operators.packing import unpack_messages
from vitalsieve.operators.screening import add_event_time, require_columns
from vitalsieve.schema import (
    FIELD_TYPES,
    KEY_FIELDS,
    MEASURES,
    LINEAGE_SCHEMA,
    LINEAGE_COLUMNS,
    RECORD_KEY,
    to_ddl,
)
from vitalsieve.sources.stores import EpochTable
from vitalsieve.streaming.job import StreamJob, cached, for_each_batch, upsert_into
from vitalsieve.streaming.landing import deduplicate_stream

TOPIC_MEASURES = {
    "heart": ("bpm",),
    "activity": ("calories", "distance", "steps"),
    "sleep": ("temperature",),
}


def routing_job(
    records: DataFrame, output: str, redelivery_horizon: str | None = None
) -> StreamJob:
    """Write each topic's keyed readings to a table that has only that topic's measures.

    Redelivered records are deduplicated with no time limit unless ``redelivery_horizon`` bounds the
    state. The state holds only each record's log position; message payloads bypass it.
    """
    columns = [*LINEAGE_COLUMNS, "id", "time", *MEASURES]
    tables = {
        topic: EpochTable(
            records.sparkSession,
            f"{output}/{topic}",
            f"{LINEAGE_SCHEMA}, id string, time timestamp_ntz, {to_ddl({m: FIELD_TYPES[m] for m in measures})}",
        )
        for topic, measures in TOPIC_MEASURES.items()
    }

    def route_by_topic(batch_df: DataFrame, epoch: int) -> None:
        delivered_df = batch_df.filter("is_first IS NULL").dropDuplicates([*RECORD_KEY])
        new_records_df = delivered_df.join(
            batch_df.filter("is_first"), [*RECORD_KEY], "semi"
        )
        with cached(batch_df), cached(
            _parse_signal_readings(new_records_df)
        ) as readings_df:
            for topic, table in tables.items():
                table.append(readings_df.filter(col("topic") == topic), epoch)

    def read_all_tables() -> DataFrame:
        all_topics_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            (table.rows() for table in tables.values()),
        )
        return all_topics_df.select(*columns)

    signals_df = _filter_signal_topics(records)
    new_keys_df = deduplicate_stream(signals_df, RECORD_KEY, redelivery_horizon)
    combined_df = signals_df.unionByName(
        new_keys_df.withColumn("is_first", lit(True)), allowMissingColumns=True
    )
    return for_each_batch(combined_df, route_by_topic, output, read_all_tables)


def assembly_job(records: DataFrame, output: str) -> StreamJob:
    """Maintain one combined reading per wearer and hour, using each topic's latest measures.

    This uses one aggregation rather than a three-way stream join. An outer stream join would need
    a watermark, which drops late signals, and would produce a cross product of a hot key's rows.
    """
    order_key = struct("msg_time", "msg_partition", "msg_offset", "pos")
    latest_per_topic = [
        max_by(struct(*measures), when(col("topic") == topic, order_key)).alias(topic)
        for topic, measures in TOPIC_MEASURES.items()
    ]
    topic_by_measure = {
        name: topic for topic, measures in TOPIC_MEASURES.items() for name in measures
    }
    readings_df = _parse_signal_readings(_filter_signal_topics(records)).filter(
        col("time").isNotNull()
    )
    hourly_df = readings_df.groupBy("id", "time").agg(*latest_per_topic)
    assembled_df = hourly_df.select(
        "id",
        "time",
        *(f"{topic_by_measure[name]}.{name}" for name in MEASURES),
        count_true(col(topic).isNotNull() for topic in TOPIC_MEASURES).alias("topics"),
    )
    return upsert_into(assembled_df, ["id", "time"], output)


def _filter_signal_topics(records: DataFrame) -> DataFrame:
    return records.filter(col("topic").isin(*TOPIC_MEASURES))


def _parse_signal_readings(records: DataFrame) -> DataFrame:
    readings_df = unpack_messages(records, fields=(*KEY_FIELDS, *MEASURES))
    return add_event_time(require_columns(readings_df, KEY_FIELDS))
