"""Process the feed stream in bounded steps of whole batches, in ``batch_id`` order."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from vitalsieve.operators.ordering import equal_frequency_bucket
from vitalsieve.session import STEP_ROWS, get_size_limit
from vitalsieve.sources.stores import EpochTable
from vitalsieve.streaming.job import StreamJob, for_each_batch
from vitalsieve.workspace import resolve_output_folder


def for_each_step(
    feed: DataFrame,
    process_step: Callable[[DataFrame, int], None],
    output: str,
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Call ``process_step`` on steps of whole batches, in ascending order and numbered from 0.

    A trigger is usually one step. A backlog, whose batches may be spread across its files, is split
    into ordered steps of roughly the configured row count. Each step is committed on completion, so
    only the last one is retried after a failure. A trigger with rows at or before the last
    committed batch raises ``ValueError``, as they would invalidate the output written since.
    """
    spark = feed.sparkSession
    commit_log = EpochTable(
        spark, f"{output}/steps", "trigger bigint, last_batch_id bigint"
    )

    def process_trigger(trigger_df: DataFrame, epoch: int) -> None:
        committed_steps = commit_log.epochs()
        last_commit = (
            commit_log.read(committed_steps[-1:]).first() if committed_steps else None
        )
        if last_commit and last_commit.trigger == epoch:
            trigger_df = trigger_df.filter(col("batch_id") > last_commit.last_batch_id)
        row_count, first_id, last_id = trigger_df.agg(
            count("*"), F.min("batch_id"), F.max("batch_id")
        ).first()
        if last_commit and row_count and first_id <= last_commit.last_batch_id:
            raise ValueError(
                f"batch {first_id} arrived after batch {last_commit.last_batch_id} was done"
            )

        num_steps = -(-row_count // get_size_limit(spark, STEP_ROWS))
        steps = (
            _split_backlog_into_steps(trigger_df, num_steps)
            if num_steps > 1
            else [(trigger_df, last_id)] * num_steps
        )
        for step_id, (step_df, last_id) in enumerate(steps, len(committed_steps)):
            process_step(step_df, step_id)
            commit_columns = lit(epoch).alias("trigger"), lit(last_id).alias(
                "last_batch_id"
            )
            commit_log.append(
                spark.range(1, numPartitions=1).select(*commit_columns), step_id
            )

    return for_each_batch(feed, process_trigger, output, read_result)


def _split_backlog_into_steps(
    backlog_df: DataFrame, num_steps: int
) -> list[tuple[DataFrame, int]]:
    """Return each step's rows and last batch id.

    The backlog is written partitioned by step so that each step can be read separately.
    """
    spark = backlog_df.sparkSession
    path = resolve_output_folder(spark)
    bucketed_df = backlog_df.withColumn(
        "step", equal_frequency_bucket(backlog_df, col("batch_id"), num_steps)
    )
    bucketed_df.write.partitionBy("step").parquet(path)
    staged_df = spark.read.schema(bucketed_df.schema).parquet(path)
    return [
        (staged_df.filter(col("step") == step).drop("step"), last_id)
        for step, last_id in sorted(
            staged_df.groupBy("step").agg(F.max("batch_id")).collect()
        )
    ]
