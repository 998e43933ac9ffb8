"""Configurable sources and sinks, so the same job can run against a broker, a database or files.

The Kafka, MongoDB and Cassandra endpoints require their Spark connectors on the classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from vitalsieve.functions.clock import epoch_hours, utc_clock, utc_instant
from vitalsieve.functions.messages import reading_to_json
from vitalsieve.schema import LINEAGE_COLUMNS, to_ddl
from vitalsieve.sources.files import make_folder
from vitalsieve.sources.stores import EPOCH_COLUMN, PartitionedTable, write_epoch


@dataclass(frozen=True)
class Endpoint:
    """A generic Spark source or sink. Options may hold credentials, so the repr omits them."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all current data as a batch. ``schema`` applies only to file formats."""
        return self._load(spark, spark.read, schema)

    def read_stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the data as a stream; see ``read``."""
        return self._load(spark, spark.readStream, schema)

    def append(self, df: DataFrame) -> None:
        """Append the rows in a single batch write."""
        self.encode(df).write.format(self.format).options(**self.options).mode(
            "append"
        ).save()

    def append_epoch(self, df: DataFrame, epoch: int) -> None:
        """Append a micro-batch, tagged with its epoch."""
        self.append(df.withColumn(EPOCH_COLUMN, lit(epoch).cast("long")))

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return an append-mode stream writer with no checkpoint or trigger configured."""
        writer = self.encode(df).writeStream.outputMode("append")
        return writer.format(self.format).options(**self.options)

    def folders(self) -> tuple[str, ...]:
        """Return the endpoint's data directories, if any."""
        return ()

    def encode(self, df: DataFrame) -> DataFrame:
        """Convert rows to the schema that the external system expects."""
        return df

    def decode(self, df: DataFrame) -> DataFrame:
        """Convert rows from the external system to the schema that the jobs expect."""
        return df

    def _load(self, spark: SparkSession, reader, schema: str) -> DataFrame:
        return self.decode(reader.format(self.format).options(**self.options).load())


class FileEndpoint(Endpoint):
    """Files under the ``path`` option. Each epoch is a partition that is overwritten on retry."""

    def append_epoch(self, df: DataFrame, epoch: int) -> None:
        write_epoch(df, epoch, file_format=self.format, **self.options)

    def folders(self) -> tuple[str, ...]:
        return (self.options["path"],)

    def _load(self, spark: SparkSession, reader, schema: str) -> DataFrame:
        # As with a topic, a directory with no writes yet should read as empty rather than fail.
        make_folder(spark, self.options["path"])
        read_schema = StructType.fromDDL(schema)
        # Partition discovery adds extra columns; keep them only if the schema declares them.
        return (
            super()
            ._load(spark, reader.schema(read_schema), schema)
            .select(*read_schema.names)
        )


class HourlyFileEndpoint(FileEndpoint):
    """Parquet partitioned by hour. Epochs must hold whole hours; a repeated hour is overwritten."""

    def append_epoch(self, df: DataFrame, epoch: int) -> None:
        df = df.withColumn(EPOCH_COLUMN, lit(epoch).cast("long"))
        df = df.withColumn("hour_no", epoch_hours(col("time")))
        schema = to_ddl(dict(df.dtypes))
        PartitionedTable(
            df.sparkSession, self.options["path"], schema, "hour_no"
        ).replace(df)


class KafkaEndpoint(Endpoint):
    """Kafka topics. Broker records are written as is; other rows become one JSON message each.

    A record is routed by its ``partition`` column if present, otherwise by its key.
    """

    def encode(self, df: DataFrame) -> DataFrame:
        if "msg_value" in df.columns:
            partition_columns = ["partition"] if "partition" in df.columns else []
            return df.selectExpr(
                "msg_key AS key", "msg_value AS value", *partition_columns
            )
        return df.select(reading_to_json(df.columns).alias("value"))

    def decode(self, df: DataFrame) -> DataFrame:
        return df.select(
            col("offset").alias("msg_offset"),
            "topic",
            col("partition").alias("msg_partition"),
            utc_clock(col("timestamp")).alias("msg_time"),
            col("key").alias("msg_key"),
            col("value").alias("msg_value"),
        )


class DatabaseEndpoint(Endpoint):
    """A database that stores timestamps as instants and upserts on write.

    Retries are therefore idempotent for a table keyed by ``topic, msg_partition, msg_offset, pos``.
    """

    def encode(self, df: DataFrame) -> DataFrame:
        return _convert_columns_of_type(df, "timestamp_ntz", utc_instant)

    def decode(self, df: DataFrame) -> DataFrame:
        return _convert_columns_of_type(df, "timestamp", utc_clock)


class DocumentDatabaseEndpoint(DatabaseEndpoint):
    """A document collection whose ``_id`` is built from each reading's lineage columns."""

    def encode(self, df: DataFrame) -> DataFrame:
        if set(LINEAGE_COLUMNS) <= set(df.columns):
            df = df.withColumn("_id", concat_ws("/", *LINEAGE_COLUMNS))
        return super().encode(df)

    def decode(self, df: DataFrame) -> DataFrame:
        return super().decode(df.drop("_id"))


_ENDPOINTS_BY_FORMAT = {
    "kafka": KafkaEndpoint,
    "mongodb": DocumentDatabaseEndpoint,
    "org.apache.spark.sql.cassandra": DatabaseEndpoint,
    **dict.fromkeys(("parquet", "orc", "json", "csv"), FileEndpoint),
}


def create_endpoint(
    source_format: str, options: Mapping[str, str] | None = None
) -> Endpoint:
    """Create an endpoint from a Spark format name and its format-specific options."""
    return _ENDPOINTS_BY_FORMAT.get(source_format, Endpoint)(
        source_format, dict(options or {})
    )


def create_file_endpoint(
    path: str, file_format: str = "parquet", **options: str
) -> Endpoint:
    """Create an endpoint for the files under ``path``."""
    return create_endpoint(file_format, {"path": path, **options})


def _convert_columns_of_type(df: DataFrame, source_type: str, convert) -> DataFrame:
    columns = [name for name, dtype in df.dtypes if dtype == source_type]
    return df.withColumns({name: convert(col(name)) for name in columns})
