"""Replay a stored table through a streaming job, for catch-up runs, backfills and test runs."""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from vitalsieve.operators.groups import attach
from vitalsieve.schema import to_ddl
from vitalsieve.session import TRIGGER_BYTES, get_size_limit
from vitalsieve.sources import files
from vitalsieve.sources.endpoints import Endpoint, create_file_endpoint
from vitalsieve.streaming.job import StreamJob

_SPLIT_COLUMN = "cut"
_DELIVERY_COLUMN = "delivery"


class ReplaySource:
    """Streams stored rows to a job that writes its tables under ``output``."""

    def __init__(self, spark: SparkSession, source: Endpoint, schema: str, output: str):
        self.spark = spark
        self.source = source
        self.schema = schema
        self.output = output

    def stream(self) -> DataFrame:
        """Return the source as a streaming DataFrame."""
        return self.source.read_stream(self.spark, self.schema)

    def run(self, build_job: Callable[[DataFrame, str], StreamJob]) -> DataFrame:
        """Build a job from the stream and the output folder, and run it with ``play``."""
        return self.play(build_job(self.stream(), self.output))

    def play(self, job: StreamJob) -> DataFrame:
        """Run a job that reads ``source`` over all unprocessed input, and return its result."""
        job.drain()
        return job.result()


class InPlace(ReplaySource):
    """Streams a folder of Parquet files in place.

    No data is copied, and a later run with the same output reads only new files. Each trigger is
    capped at the configured byte limit and at ``1 / min_triggers`` of the folder size, but reads
    at least one file. ``at_once`` removes the cap, for jobs that sort their own input. With
    ``restart``, the job is stopped after its first trigger and resumed from its checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        output: str,
        min_triggers: int = 1,
        at_once: bool = False,
        restart: bool = False,
    ):
        target_bytes = math.ceil(
            files.get_path_stats(spark, path).size_in_bytes / min_triggers
        )
        max_bytes = get_size_limit(spark, TRIGGER_BYTES)
        max_bytes = (
            min(max_bytes, target_bytes)
            if min_triggers > 1 and target_bytes
            else max_bytes
        )
        read_options = {} if at_once else {"maxBytesPerTrigger": str(max_bytes)}
        super().__init__(
            spark, create_file_endpoint(path, **read_options), schema, output
        )
        self._restart = restart

    def play(self, job: StreamJob) -> DataFrame:
        if self._restart:
            job.stop_after_one_trigger()
        return super().play(job)


class StagedReplaySource(ReplaySource):
    """Stages a DataFrame as files and streams them in order of ``delivery`` number.

    Use this for a single-file table, which a file stream cannot split across triggers, or for
    messages generated at runtime. Deliveries are written in one pass and moved to an inbox folder
    one at a time. The job stops after each and resumes from its checkpoint, so a trigger sees
    only complete deliveries and an interrupted replay is safe to rerun.

    A later replay to the same output sends only rows that were not staged before. ``together``
    names a grouping column whose rows must arrive together: one new row resends its whole group.
    """

    def __init__(
        self, df: DataFrame, delivery: Column, output: str, together: str | None = None
    ):
        self._inbox = f"{output}/inbox"
        self._waiting = f"{output}/waiting"
        source = create_file_endpoint(self._inbox, recursiveFileLookup="true")
        super().__init__(df.sparkSession, source, to_ddl(dict(df.dtypes)), output)
        split_ids = self._numbers(self._waiting, _SPLIT_COLUMN)
        unsent_df = self._unsent(df, together) if split_ids else df
        temp_path = f"{self._waiting}-{uuid.uuid4().hex}"
        unsent_df.withColumn(_DELIVERY_COLUMN, delivery).write.partitionBy(
            _DELIVERY_COLUMN
        ).parquet(temp_path)
        files.move(
            self.spark, temp_path, f"{self._waiting}/{_SPLIT_COLUMN}={len(split_ids)}"
        )

    def play(self, job: StreamJob) -> DataFrame:
        pending_partitions = [
            f"{_SPLIT_COLUMN}={split_id}/{_DELIVERY_COLUMN}={delivery_id}"
            for split_id in self._numbers(self._waiting, _SPLIT_COLUMN)
            for delivery_id in self._numbers(
                f"{self._waiting}/{_SPLIT_COLUMN}={split_id}", _DELIVERY_COLUMN
            )
        ]
        # A delivery left in the inbox by an interrupted run must not share a trigger with the next.
        if not pending_partitions or self._numbers(self._inbox, _SPLIT_COLUMN):
            job.drain()
        for partition in pending_partitions:
            files.move(
                self.spark, f"{self._waiting}/{partition}", f"{self._inbox}/{partition}"
            )
            job.drain()
        return job.result()

    def _unsent(self, df: DataFrame, together: str | None) -> DataFrame:
        pending_df = create_file_endpoint(
            self._waiting, recursiveFileLookup="true"
        ).read(self.spark, self.schema)
        new_df = df.exceptAll(
            pending_df.union(self.source.read(self.spark, self.schema))
        )
        return (
            attach(df, new_df[[together]].distinct(), [together], "semi")
            if together
            else new_df
        )

    def _numbers(self, path: str, partition_column: str) -> list[int]:
        return sorted(
            map(int, files.list_partition_values(self.spark, path, partition_column))
        )


def compute_delivery_count(
    spark: SparkSession, path: str, min_deliveries: int = 2
) -> int:
    """Return how many deliveries the table at ``path`` needs for each to fit in one trigger."""
    size_in_bytes = files.get_path_stats(spark, path).size_in_bytes
    return max(
        min_deliveries, math.ceil(size_in_bytes / get_size_limit(spark, TRIGGER_BYTES))
    )
