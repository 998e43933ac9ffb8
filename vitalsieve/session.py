"""Spark session setup, tuning defaults and the size limits that jobs read from the session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Maximum size of a per-group summary to broadcast; larger ones use a shuffle join.
BROADCAST_BYTES = "spark.vitalsieve.maxBroadcastBytes"
# Maximum rows per group that one task may sort or hold; larger groups are split.
GROUP_ROWS = "spark.vitalsieve.maxGroupRows"
# Maximum rows per key that a shuffle join task receives before the key is salted.
JOIN_SLICE_ROWS = "spark.vitalsieve.joinSliceRows"
# Bytes of a recorded table that a streaming job reads per trigger.
TRIGGER_BYTES = "spark.vitalsieve.triggerBytes"
# Approximate backlog rows per step for jobs that need complete batches in order.
STEP_ROWS = "spark.vitalsieve.stepRows"
# Number of buckets in a new streaming state table.
MEMORY_BUCKETS = "spark.vitalsieve.memoryBuckets"

_DEFAULT_LIMITS = {
    BROADCAST_BYTES: 64 << 20,
    GROUP_ROWS: 1 << 16,
    JOIN_SLICE_ROWS: 1 << 18,
    TRIGGER_BYTES: 4 << 30,
    STEP_ROWS: 1 << 28,
    MEMORY_BUCKETS: 32,
}

# Streaming state grows with the number of wearers, so store it off-heap on a cluster.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Enforce a minimum because only a few executors may have started when cores are counted.
_MIN_CLUSTER_PARTITIONS = 200

# Applied only if not already set by the cluster or the caller.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# These are fixed once Spark has started, so only the caller can override them.
_STARTUP_CONF = {
    # Streams checkpoint small summaries on every trigger; let Spark delete unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression slows each trigger's planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_TEMPORARY_SETTINGS_LOCK = threading.Lock()


def build_session(
    app_name: str = "vitalsieve", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; entries of ``conf`` override them."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    spark = builder.getOrCreate()
    _set_conf_if_unset(spark, {**_SQL_DEFAULTS, **_get_sizing_conf(spark)})
    return spark


@contextmanager
def sized_for_streams(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure shuffle partitions and the state store, unless already set.

    A stream's checkpoint locks in both on first start, and Spark's defaults suit neither local
    mode nor a large cluster.
    """
    with _TEMPORARY_SETTINGS_LOCK:
        applied_keys = _set_conf_if_unset(spark, _get_sizing_conf(spark))
        try:
            yield
        finally:
            for key in applied_keys:
                spark.conf.unset(key)


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_size_limit(spark: SparkSession, name: str) -> int:
    """Return the named size limit from the session config, falling back to its default."""
    return int(spark.conf.get(name, str(_DEFAULT_LIMITS[name])))


def _get_sizing_conf(spark: SparkSession) -> dict[str, str]:
    cores = spark.sparkContext.defaultParallelism
    if is_single_machine(spark):
        return {"spark.sql.shuffle.partitions": str(cores)}
    partitions = max(_MIN_CLUSTER_PARTITIONS, 4 * cores)
    return {"spark.sql.shuffle.partitions": str(partitions), **ROCKSDB_STATE_CONF}


def _set_conf_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
