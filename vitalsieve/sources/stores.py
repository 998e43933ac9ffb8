"""Output tables with idempotent writes.

Tables are plain partitioned directories that any tool can read. This module never deletes files:
each partition is staged first, and the one it replaces is moved to the table's ``_replaced``
directory, which readers skip. A bad merge can thus be rolled back; retention is up to the operator.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from vitalsieve.operators.groups import null_safe_join
from vitalsieve.operators.repeats import get_latest_per_key
from vitalsieve.session import MEMORY_BUCKETS, get_size_limit
from vitalsieve.sources import files

EPOCH_COLUMN = "epoch"
_BUCKET_COLUMN = "bucket"


class CheckpointMismatchError(ValueError):
    """A stream was about to write to a store that another checkpoint's stream has filled."""


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the table already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(
    df: DataFrame, table_name: Column, tables: Sequence[str], folder: str
) -> DataFrame:
    """Route rows to new tables by ``table_name`` in a single pass, then read back their union."""
    spark = df.sparkSession
    staging_path = f"{folder}/_drafts/{uuid.uuid4().hex}"
    df.withColumn("table", table_name).write.partitionBy("table").parquet(staging_path)
    for table in tables:
        files.make_folder(spark, f"{staging_path}/table={table}")
        files.move(spark, f"{staging_path}/table={table}", f"{folder}/{table}")
    return spark.read.schema(df.schema).parquet(
        *(f"{folder}/{table}" for table in tables)
    )


def bind_to_checkpoint(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Record ``checkpoint`` as the owner of ``path``, raising if another checkpoint owns it.

    A new checkpoint restarts at epoch 0. Its epochs would be mistaken for retries of those already
    stored, and would either be skipped or overwrite them.
    """
    checkpoint_ids = files.list_partition_values(spark, f"{checkpoint}/_identity", "id")
    owner_ids = files.list_partition_values(spark, f"{path}/_written_by", "id")
    if owner_ids:
        is_mismatch = owner_ids != checkpoint_ids
    else:
        stored_epochs = files.list_partition_values(spark, path, EPOCH_COLUMN)
        has_output = stored_epochs or files.is_folder(spark, f"{path}/_spark_metadata")
        is_mismatch = has_output and not files.is_folder(spark, f"{checkpoint}/offsets")
    if is_mismatch:
        raise CheckpointMismatchError(
            f"{path} belongs to another checkpoint; restore it or start anew"
        )
    [checkpoint_id] = checkpoint_ids or [uuid.uuid4().hex]
    files.make_folder(spark, f"{checkpoint}/_identity/id={checkpoint_id}")
    files.make_folder(spark, f"{path}/_written_by/id={checkpoint_id}")


def write_epoch(
    df: DataFrame,
    epoch: int,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Write a micro-batch to its epoch partition, replacing any previous attempt."""
    spark = df.sparkSession
    if files.is_folder(spark, f"{path}/{EPOCH_COLUMN}={epoch + 1}"):
        raise ValueError(
            f"{path} is ahead of epoch {epoch}, so it belongs to another checkpoint"
        )
    write_id = uuid.uuid4().hex
    staging_path = f"{path}/_drafts/{write_id}"
    df.write.format(file_format).options(**options).partitionBy(*partition_by).save(
        staging_path
    )
    _commit_partition(spark, staging_path, path, f"{EPOCH_COLUMN}={epoch}", write_id)


class PartitionedTable:
    """A single-writer Parquet table that is updated by overwriting whole partitions.

    Once all new partitions are written, they are staged in ``_pending``. If the application crashes
    while committing them, the commit is completed the next time the table is opened.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_column: str
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.partition_column = partition_column
        self._pending = f"{self.path}/_pending"
        if files.is_folder(spark, self._pending):
            self._swap_in_pending()

    def replace(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        ``df`` may read from this table, since nothing is replaced until the write completes.
        Unless it is already ``clustered`` by partition it is rebalanced first, which coalesces
        a small partition into one file and splits a large one across many tasks.
        """
        column = self.partition_column
        write_id = uuid.uuid4().hex
        if not clustered:
            df = df.hint("rebalance", column)
        writer = df.to(self.schema).write.partitionBy(column)
        if not files.is_folder(self.spark, self.path):
            # Publish the initial load atomically.
            staging_path = f"{self.path}-draft-{write_id}"
            writer.parquet(staging_path)
            files.move(self.spark, staging_path, self.path)
            return
        staging_path = f"{self.path}/_drafts/{write_id}"
        writer.parquet(staging_path)
        files.move(self.spark, staging_path, self._pending)
        self._swap_in_pending()

    def read(self) -> DataFrame:
        """Read the full table."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that ``df`` would overwrite, pruning the rest."""
        # Compare as strings: out-of-range dates from a faulty clock may not round-trip via Python.
        partition_value = col(self.partition_column).cast("string")
        affected_partitions = [
            row[0] for row in df.select(partition_value).distinct().collect()
        ]
        return self.read().filter(partition_value.isin(affected_partitions))

    def partitions(self) -> list[str]:
        """Return the values of the non-empty partitions as strings."""
        return files.list_partition_values(self.spark, self.path, self.partition_column)

    def _swap_in_pending(self) -> None:
        swap_id = uuid.uuid4().hex
        for value in files.list_partition_values(
            self.spark, self._pending, self.partition_column
        ):
            partition = f"{self.partition_column}={value}"
            _commit_partition(
                self.spark,
                f"{self._pending}/{partition}",
                self.path,
                partition,
                swap_id,
            )
        # Only the write's success marker remains; archive it with the replaced partitions.
        files.move(
            self.spark, self._pending, f"{self.path}/_replaced/{swap_id}/_completed"
        )


class EpochTable:
    """A Parquet table with one partition per micro-batch. A retry overwrites its own partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.schema = StructType.fromDDL(schema)
        self._stored_schema = f"{schema}, {EPOCH_COLUMN} bigint"
        files.make_folder(spark, path)

    def append(self, df: DataFrame, epoch: int) -> None:
        """Conform ``df`` to the table schema and write it as the given epoch."""
        df = df.to(self.schema)
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        write_epoch(df, epoch, self.path, partition_by=self.partition_by)

    def size_in_bytes(self) -> int:
        """Return the total size of the table's files."""
        return files.get_path_stats(self.spark, self.path).size_in_bytes

    def epochs(self) -> list[int]:
        """Return the written epochs in ascending order, including empty ones."""
        return sorted(
            map(int, files.list_partition_values(self.spark, self.path, EPOCH_COLUMN))
        )

    def last_epoch(self, before: int) -> int:
        """Return the latest written epoch less than ``before``, or -1 if there is none."""
        return max((epoch for epoch in self.epochs() if epoch < before), default=-1)

    def read(self, epochs: Sequence[int] | None = None) -> DataFrame:
        """Read rows with their ``epoch``. Given ``epochs``, list and scan only those partitions."""
        paths = (
            [self.path]
            if epochs is None
            else [f"{self.path}/{EPOCH_COLUMN}={n}" for n in epochs]
        )
        reader = self.spark.read.schema(self._stored_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*paths) if paths else reader.parquet(self.path).limit(0)

    def rows(self) -> DataFrame:
        """Read the table without its epoch column."""
        return self.read().drop(EPOCH_COLUMN)


class KeyedTable:
    """A merge-on-read table with one row per key, maintained by streaming upserts.

    Each epoch writes only the rows it changed, and reads return the latest version of each key.
    Earlier epochs are immutable, so a retried epoch sees the same state as its first attempt.

    Changes are compacted every ``snapshot_every`` epochs, so a read scans at most that many epochs
    plus two. Compaction usually merges only the changes since the last snapshot. A full snapshot
    is written once the changes and merges are at least as large as all existing snapshots, which
    keeps the snapshot cost proportional to the data written, however large the table grows.

    For lookups by a key column, ``bucket_by`` hash-partitions the table on that column so that only
    the matching buckets are scanned. The number of buckets is fixed when the table is created.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 24,
        bucket_by: str | None = None,
    ):
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self.snapshot_every = snapshot_every
        self._buckets: dict[str, Column] = {}
        if bucket_by:
            stored_bucket_counts = files.list_partition_values(
                spark, f"{path}/_layout", "buckets"
            )
            [num_buckets] = stored_bucket_counts or [
                get_size_limit(spark, MEMORY_BUCKETS)
            ]
            files.make_folder(spark, f"{path}/_layout/buckets={num_buckets}")
            self._buckets[_BUCKET_COLUMN] = pmod(
                xxhash64(bucket_by), lit(int(num_buckets))
            )
            schema = f"{schema}, {_BUCKET_COLUMN} bigint"
        self.changes, self.merges, self.snapshots = (
            EpochTable(
                spark, f"{path}/{name}", f"removed boolean, {schema}", [*self._buckets]
            )
            for name in ("changes", "merges", "snapshots")
        )

    def upsert(
        self, df: DataFrame, epoch: int, removed_keys: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, which must have one row per key, and delete ``removed_keys``."""
        changes = df.withColumn("removed", lit(False))
        if removed_keys is not None:
            tombstones = removed_keys.withColumn("removed", lit(True))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self.changes.append(changes.withColumns(self._buckets), epoch)
        if (epoch + 1) % self.snapshot_every == 0:
            self._compact(epoch)

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state of the table, or its state just prior to epoch ``before``.

        ``among`` filters the result to matching keys. It holds a subset of the key columns, which
        must include ``bucket_by`` if the table is bucketed.
        """
        if before is None:
            before = max(self.changes.epochs(), default=-1) + 1
        versions = self._versions(before, compacted_before=before, with_snapshot=True)
        if among is not None and before > 0:
            for name, bucket_expr in self._buckets.items():
                bucket_ids = [
                    row[0] for row in among.select(bucket_expr).distinct().collect()
                ]
                versions = versions.filter(col(name).isin(bucket_ids))
            versions = null_safe_join(versions, among.distinct(), among.columns, "semi")
        return self._newest(versions).filter("NOT removed").select(*self.columns)

    def _compact(self, epoch: int) -> None:
        delta_bytes = self.changes.size_in_bytes() + self.merges.size_in_bytes()
        needs_snapshot = delta_bytes >= self.snapshots.size_in_bytes()
        versions = self._versions(
            epoch + 1, compacted_before=epoch, with_snapshot=needs_snapshot
        )
        latest_versions = self._newest(versions).withColumns(self._buckets)
        if needs_snapshot:
            self.snapshots.append(latest_versions.filter("NOT removed"), epoch)
        else:
            self.merges.append(latest_versions, epoch)

    def _versions(
        self, before: int, compacted_before: int, with_snapshot: bool
    ) -> DataFrame:
        snapshot_epoch = self.snapshots.last_epoch(compacted_before)
        merge_epoch = self.merges.last_epoch(compacted_before)
        versions = self.changes.read(
            range(max(snapshot_epoch, merge_epoch) + 1, before)
        )
        if merge_epoch > snapshot_epoch:
            versions = versions.unionByName(self.merges.read([merge_epoch]))
        if with_snapshot and snapshot_epoch >= 0:
            versions = versions.unionByName(self.snapshots.read([snapshot_epoch]))
        return versions

    def _newest(self, versions: DataFrame) -> DataFrame:
        value_columns = [name for name in self.columns if name not in self.keys]
        return get_latest_per_key(
            versions, self.keys, [EPOCH_COLUMN], [*value_columns, "removed"]
        )


def _commit_partition(
    spark: SparkSession,
    staging_path: str,
    table_path: str,
    partition: str,
    write_id: str,
) -> None:
    target = f"{table_path}/{partition}"
    if files.is_folder(spark, target):
        files.move(spark, target, f"{table_path}/_replaced/{write_id}/{partition}")
    files.move(spark, staging_path, target)
