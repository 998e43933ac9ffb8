"""Readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from vitalsieve import schema
from vitalsieve.sources.files import get_path_stats

FEED = "hourly_readings"
STORE = "stored_readings"
WIRE = "wire_readings"
MESSAGES = "reading_messages"
SIGNALS = "signal_messages"
HISTORY = "history_lines"

TABLE_SCHEMAS = {
    FEED: schema.FEED_ROW_SCHEMA,
    STORE: schema.STORED_DOCUMENT_SCHEMA,
    WIRE: schema.WIRE_READING_SCHEMA,
    MESSAGES: schema.BROKER_RECORD_SCHEMA,
    SIGNALS: schema.BROKER_RECORD_SCHEMA,
    HISTORY: schema.HISTORY_LINE_SCHEMA,
}

# Typical size of a Parquet row group, the smallest unit that one task can read.
_ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table by name, using its declared schema if it has one."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table that is costly to parse or write, repartitioning if needed to use all cores."""
    return repartition_if_needed(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live feed as ingested: typed, but not yet screened or cleaned."""
    return read_table(spark, data_dir, FEED)


def read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document store written by previous runs."""
    return read_table(spark, data_dir, STORE)


def read_wire(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the readings extracted from messages, with their values still as strings."""
    return read_repartitioned(spark, data_dir, WIRE)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the broker records whose payloads contain complete readings."""
    return read_repartitioned(spark, data_dir, MESSAGES)


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the numbered lines of the CSV export of historical readings."""
    return read_repartitioned(spark, data_dir, HISTORY)


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` across all cores if scanning ``path`` would leave at least half idle.

    A large table already has enough row groups and is returned unchanged, avoiding a shuffle.
    """
    spark = df.sparkSession
    num_files, size_in_bytes = get_path_stats(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(num_files, size_in_bytes // _ROW_GROUP_BYTES)
    return df.repartition(num_cores) if 2 * num_tasks <= num_cores else df
