"""Checkpoints and default output folders, kept in shared storage to survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitalsieve.session import is_single_machine

CHECKPOINT_DIR = "spark.checkpoint.dir"

_ADAPTIVE_ENABLED = "spark.sql.adaptive.enabled"
_SHUFFLE_CLEANUP_ENABLED = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_OBSERVATION_WAIT_SECONDS = 5


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_DIR, None)
        if not folder and not is_single_machine(spark):
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="vitalsieve-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None = None) -> str:
    """Return ``output`` if given, otherwise a unique job folder path in shared storage."""
    return output or f"{get_shared_folder(spark)}/job-{uuid.uuid4().hex}"


def pin(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, to avoid recomputing a reused result."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_partitioned(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` with its partitioning, so joins on the partition key do not reshuffle it.

    A checkpoint loses the partitioning of an adaptive plan, so AQE is disabled for this step.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_ADAPTIVE_ENABLED)
    conf.set(_ADAPTIVE_ENABLED, False)
    try:
        return pin(rows)
    finally:
        conf.set(_ADAPTIVE_ENABLED, previous_value)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each step. Use only when every step is checkpointed."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_ENABLED)
    spark.conf.set(_SHUFFLE_CLEANUP_ENABLED, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_ENABLED, previous_value)


def checkpoint_with_total(rows: DataFrame, value: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and compute the sum of ``value`` in the same pass."""
    observation = Observation()
    total = F.sum(value).alias("total")
    checkpointed_df = pin(rows.observe(observation, total))
    return checkpointed_df, get_observed_total(
        observation, lambda: checkpointed_df.agg(total).first()[0]
    )


def get_observed_total(
    observation: Observation, recompute_total: Callable[[], int | None]
) -> int:
    """Return the ``total`` metric of a completed action, or 0 if it is null.

    The metric arrives as a listener event, which an overloaded application may drop. To avoid
    blocking indefinitely, this falls back to ``recompute_total`` after a timeout.
    """
    metrics = {}
    fetch_thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    fetch_thread.start()
    fetch_thread.join(_OBSERVATION_WAIT_SECONDS)
    return (metrics["total"] if metrics else recompute_total()) or 0
