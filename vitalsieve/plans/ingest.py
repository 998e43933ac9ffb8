"""Ingestion jobs for broker records, raw string readings and CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, when

from vitalsieve.functions.readings import OK
from vitalsieve.functions.salvage import recover_truncated_readings
from vitalsieve.maintenance.publishing import (
    build_history_messages,
    prepare_history,
    summarize_published_hours,
)
from vitalsieve.operators.ordering import integer_levels
from vitalsieve.operators.packing import pack_by_count
from vitalsieve.operators.screening import (
    add_event_time,
    compute_completeness,
    get_sparse_columns,
    get_timed_readings,
    cast_readings,
)
from vitalsieve.reports import messages, wire
from vitalsieve.schema import FIELDS, LINEAGE_COLUMNS, RECORD_KEY
from vitalsieve.sources.history import CsvExport
from vitalsieve.sources.stores import write_table, write_tables
from vitalsieve.sources.tables import (
    MESSAGES,
    SIGNALS,
    read_feed,
    read_history,
    read_messages,
    read_table,
    read_wire,
    repartition_if_needed,
)
from vitalsieve.workspace import resolve_output_folder, pin


def triage_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every broker record, including those the cleaning pipeline skips.

    Returns one row per record, with its ``status``, reading counts and whether it duplicates an
    earlier message. Unparseable records are written to ``dead_letters`` for inspection.
    """
    classified_df, dead_letters_df = messages.classify_records(
        read_messages(spark, data_dir)
    )
    write_table(
        dead_letters_df, f"{resolve_output_folder(spark, output_dir)}/dead_letters"
    )
    return classified_df


def salvage_cut_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover intact readings from truncated messages.

    The cleaning pipeline discards these messages. The ``salvaged`` table has one row per JSON
    object closed before the truncation point, cast as in a complete message but not validated.
    """
    exploded_readings = posexplode(recover_truncated_readings(col("msg_value"))).alias(
        "pos", "reading"
    )
    readings_df = read_messages(spark, data_dir).select(*RECORD_KEY, exploded_readings)
    timestamped_df = add_event_time(readings_df.select(*LINEAGE_COLUMNS, "reading.*"))
    return write_table(
        timestamped_df, f"{resolve_output_folder(spark, output_dir)}/salvaged"
    )


def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields in message payloads to detect schema drift.

    Returns one row per topic, field name and JSON type, with occurrence counts, first and last seen
    times, and whether the field is in the expected schema.
    """
    return messages.profile_fields(read_messages(spark, data_dir))


def audit_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a consumer received each offset of each partition exactly once.

    Each row is a ``gap`` (a missing offset range) or a ``repeat`` (a duplicate offset). Both
    indicate a restart without a checkpoint.
    """
    return messages.find_offset_anomalies(read_table(spark, data_dir, SIGNALS))


def broker_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily partition skew and maximum message sizes for each topic.

    A ``load_factor`` well above 1 means the choice of message key is causing a hot partition.
    """
    return messages.compute_partition_load(read_table(spark, data_dir, MESSAGES))


def site_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages of six hours or more at sites that normally send hourly.

    These suggest a site connectivity problem rather than inactive wearers. Sites are identified by
    the hex-encoded message key.
    """
    return messages.detect_sender_outages(read_table(spark, data_dir, MESSAGES))


def validate_wire_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate raw string readings and split them into ``typed`` and ``quarantine`` tables.

    Each reading yields one typed row, whose ``verdict`` is ok, sparse (fewer than five fields) or
    no_key (missing id, date or hour). Both tables are written in one pass; ``original`` holds the
    raw text and is populated only for quarantined rows.
    """
    is_rejected = col("verdict") != OK
    validated_df = wire.validate_readings(read_wire(spark, data_dir))
    return write_tables(
        validated_df.withColumn("original", when(is_rejected, col("original"))),
        when(is_rejected, "quarantine").otherwise("typed"),
        ["typed", "quarantine"],
        resolve_output_folder(spark, output_dir),
    ).drop("original")


def cast_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down nulls in typed readings by cause, so they can be fixed upstream.

    Returns one row per field, with counts of null, blank, NaN-token, unparseable and valid values,
    and the most frequent unparseable string.
    """
    return wire.summarize_cast_failures(read_wire(spark, data_dir))


def sparse_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare thresholds for the maximum number of missing fields per reading.

    Returns one row per threshold from 0 to 11, with the number of readings retained under three
    definitions of missing: nulls only, nulls and blank labels, and those plus NaN tokens.
    """
    return wire.sweep_missing_thresholds(read_wire(spark, data_dir))


def load_history_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse the CSV export into the typed ``history`` table.

    Malformed lines are written to ``quarantine`` with their position in the file. Returns one row
    per record; invalid values become null and never cause the record to be dropped.
    """
    output_folder = resolve_output_folder(spark, output_dir)
    export = CsvExport(read_history(spark, data_dir))
    write_table(export.broken_lines(), f"{output_folder}/quarantine")
    records_df = cast_readings(export.records()).select(
        "row_index", *FIELDS, "workout", "remark"
    )
    return write_table(records_df, f"{output_folder}/history")


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop export columns that are populated in fewer than 30% of records.

    Writes the remaining columns to ``records``. Returns a completeness report with one row per
    column, showing its non-null fraction and whether it was kept.
    """
    export = CsvExport(read_history(spark, data_dir))
    records_df = export.records().select(*export.columns)
    completeness_df = pin(compute_completeness(records_df, export.columns))
    pruned_df = records_df.drop(*get_sparse_columns(completeness_df))
    write_table(pruned_df, f"{resolve_output_folder(spark, output_dir)}/records")
    return completeness_df


def publish_history_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the CSV export to an outbox in the device message format.

    Sparse fields and hours before the first non-null calories value are excluded. Returns hourly
    counts and totals, computed by reading the outbox back.
    """
    history_df = prepare_history(CsvExport(read_history(spark, data_dir)))
    outbox_path = f"{resolve_output_folder(spark, output_dir)}/outbox"
    return summarize_published_hours(
        repartition_if_needed(
            write_table(build_history_messages(history_df), outbox_path), outbox_path
        )
    )


def pack_chunked_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_readings: int = 50,
) -> DataFrame:
    """Write the feed to an outbox in messages of at most ``max_readings`` readings.

    A full hour in one message could exceed the broker's size limit. Returns one row per message,
    with its hour, sequence number within the hour, reading range and JSON payload.
    """
    readings_df = get_timed_readings(read_feed(spark, data_dir))
    chunks_df = pack_by_count(
        readings_df, integer_levels(col("reading_no")), max_readings
    )
    outbox_df = chunks_df.withColumnsRenamed(
        {"first": "first_reading_no", "last": "last_reading_no"}
    )
    return write_table(outbox_df, f"{resolve_output_folder(spark, output_dir)}/outbox")
