"""A runnable streaming job, and helpers that build one for common sink patterns."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vitalsieve.schema import to_ddl
from vitalsieve.session import sized_for_streams
from vitalsieve.sources.endpoints import Endpoint
from vitalsieve.sources.stores import KeyedTable, bind_to_checkpoint

_POLL_SECONDS = 0.02


@dataclass(frozen=True)
class StreamJob:
    """A stream with its sink and checkpoint. ``result()`` reads the output written so far.

    The job fails to start if any of its output ``folders`` belongs to a different checkpoint.
    """

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: str
    result: Callable[[], DataFrame]
    folders: Sequence[str] = ()

    def start(self, interval: str = "0 seconds") -> StreamingQuery:
        """Resume from the checkpoint and trigger every ``interval`` until stopped."""
        return self._start(processingTime=interval)

    def drain(self) -> StreamingQuery:
        """Process all data available since the checkpoint, then stop."""
        query = self._start(availableNow=True)
        query.awaitTermination()
        return query

    def stop_after_one_trigger(self) -> None:
        """Run until a micro-batch is committed, then stop, aborting any in-flight batch."""
        query = self._start(availableNow=True)
        while not query.awaitTermination(_POLL_SECONDS):
            if query.lastProgress:
                query.stop()

    def _start(self, **trigger) -> StreamingQuery:
        for path in self.folders:
            bind_to_checkpoint(self.spark, path, self.checkpoint)
        writer = self.writer.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )
        with sized_for_streams(self.spark):
            return writer.start()


def append_to(rows: DataFrame, sink: Endpoint, checkpoint: str) -> StreamJob:
    """Append a stream using the sink's native streaming writer, with no Python callback."""
    return StreamJob(
        rows.sparkSession,
        sink.stream_writer(rows),
        checkpoint,
        lambda: sink.read(rows.sparkSession, to_ddl(dict(rows.dtypes))),
        sink.folders(),
    )


def upsert_into(
    aggregates: DataFrame, keys: Sequence[str], output_dir: str
) -> StreamJob:
    """Materialize a streaming aggregation as a table by upserting the groups that changed."""
    schema = to_ddl(dict(aggregates.dtypes))
    table = KeyedTable(aggregates.sparkSession, f"{output_dir}/table", schema, keys)
    return for_each_batch(aggregates, table.upsert, output_dir, table.read)


def for_each_batch(
    rows: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_dir: str,
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Call ``handler`` with each micro-batch's new or updated rows and its epoch.

    The last epoch is replayed after a failure, so ``handler`` must be idempotent.
    """
    writer = rows.writeStream.outputMode("update").foreachBatch(handler)
    return StreamJob(
        rows.sparkSession, writer, f"{output_dir}/checkpoint", read_result, [output_dir]
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch within the context, so it is fetched and parsed only once."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
