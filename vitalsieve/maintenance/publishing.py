"""Prepare a CSV export of historical readings and publish it as hourly messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    pmod,
    shiftright,
    struct,
    when,
)

from vitalsieve.functions.clock import to_hour_of_day
from vitalsieve.functions.values import count_true
from vitalsieve.operators.ordering import number_rows
from vitalsieve.operators.packing import (
    to_broker_records,
    pack_by_size,
    unpack_messages,
)
from vitalsieve.operators.screening import (
    MIN_FILLED_SHARE,
    add_event_time,
    compute_completeness,
    get_sparse_columns,
    trim_leading,
    cast_readings,
)
from vitalsieve.schema import FIELD_TYPES, FIELDS
from vitalsieve.sources.endpoints import Endpoint, KafkaEndpoint
from vitalsieve.sources.history import CsvExport
from vitalsieve.sources.stores import write_table
from vitalsieve.workspace import resolve_output_folder

# Leaves headroom under the typical 1 MB broker limit for the reading that crosses this threshold.
MAX_MESSAGE_BYTES = 900_000


def prepare_history(
    export: CsvExport, min_filled_share: float = MIN_FILLED_SHARE
) -> DataFrame:
    """Return the export's typed readings at whole hours, starting at the first hour with calories.

    Columns with completeness below ``min_filled_share`` are set to null. The CSV is parsed once
    and staged in shared storage, so later steps read only the columns they need.
    """
    had_text = struct(*(when(isnotnull(name), True).alias(name) for name in FIELDS))
    records = export.records().select(
        "file_no", "line_no", *FIELDS, had_text.alias("had_text")
    )
    typed = write_table(
        cast_readings(records), resolve_output_folder(records.sparkSession)
    )
    if min_filled_share:
        report = compute_completeness(
            typed.select("had_text.*"), FIELDS, min_filled_share
        )
        null_cols = {
            name: lit(None).cast(FIELD_TYPES[name])
            for name in get_sparse_columns(report)
        }
        typed = typed.withColumns(null_cols)
    readings = typed.drop("had_text").withColumn(
        "hour", to_hour_of_day(col("hour")).cast("double")
    )
    return trim_leading(add_event_time(readings), "time", "calories").drop("start_time")


def build_history_messages(
    history: DataFrame, topic: str = "vitals", max_bytes: int = MAX_MESSAGE_BYTES
) -> DataFrame:
    """Build one broker record per hour of prepared history, splitting oversized hours."""
    export_order = [col("file_no"), shiftright("line_no", 16), col("line_no")]
    return to_broker_records(pack_by_size(history, export_order, max_bytes), topic)


def publish_in_order(
    records: DataFrame, sinks: Sequence[Endpoint], partitions: int = 1
) -> None:
    """Publish records to each sink in a single write, regardless of how many hours they span.

    Kafka only guarantees order within a partition, so records are distributed evenly across
    ``partitions`` topic partitions, each written by one task in time order. For other sinks,
    records are range-partitioned by time.
    """
    staged = write_table(records, resolve_output_folder(records.sparkSession))
    partition = pmod(F.hash("msg_offset"), lit(partitions))
    for sink in sinks:
        if isinstance(sink, KafkaEndpoint):
            partitioned = staged.withColumn("partition", partition).repartitionById(
                partitions, partition
            )
            sink.append(partitioned.sortWithinPartitions("msg_offset"))
        else:
            sink.append(staged.orderBy("msg_offset"))


def summarize_published_hours(records: DataFrame) -> DataFrame:
    """Unpack published records and compute hourly counts and totals."""
    null_count = count_true(col(name).isNull() for name in FIELDS)
    hourly_stats = (
        add_event_time(unpack_messages(records))
        .groupBy("time")
        .agg(
            count("*").alias("readings"),
            count_distinct("id").alias("wearers"),
            F.sum(null_count).alias("null_fields"),
            F.sum("steps").alias("total_steps"),
            F.sum("calories").alias("total_calories"),
        )
    )
    numbered = number_rows(hourly_stats, ["time"], "hour_no", start=1)
    return numbered.select("time", "hour_no", *hourly_stats.columns[1:])
