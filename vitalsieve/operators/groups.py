"""Joins and per-group processing that handle data skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from vitalsieve.session import (
    BROADCAST_BYTES,
    GROUP_ROWS,
    JOIN_SLICE_ROWS,
    get_size_limit,
)
from vitalsieve.workspace import get_observed_total, pin, checkpoint_with_total

Transform = Callable[[DataFrame], DataFrame]

# A slice (salt bucket) is sized to at least 1 / _MAX_SLICES of all hot-key rows. Fewer than this
# many keys can therefore need salting, which bounds the size of the broadcast hot-key list.
_MAX_SLICES = 100_000
# Maximum fraction of a table to materialise separately so that later passes can skip the rest.
_STORED_APART = 1 / 3
# Number of hash buckets used to count rows when key cardinality is too high to count per key.
_NUM_HASH_BUCKETS = 4096
_WORD_BYTES = 8
# Hash table overhead per entry, excluding its values.
_ENTRY_BYTES = 64


class Lookup:
    """A summary with a few rows per key, materialised and sized once to pick a safe join strategy.

    The summary is broadcast if it fits the broadcast limit, which avoids a shuffle. Otherwise both
    sides are shuffled, and hot keys are salted across as many tasks as they need.
    ``summary`` keeps all computed rows; only those matching ``where`` are used in joins.
    Without keys, the summary is a single row that is added to every input row.
    """

    def __init__(
        self, summary: DataFrame, keys: Sequence[str], where: Column | None = None
    ):
        where = lit(True) if where is None else where
        self.keys = list(keys)
        self.summary, self.size_in_bytes = checkpoint_with_total(
            summary, when(where, _estimate_row_bytes(summary.schema))
        )
        self._table = self.summary.filter(where)

    @property
    def is_empty(self) -> bool:
        """Whether the lookup has no rows to join against."""
        return self.size_in_bytes == 0

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        """Join ``rows`` (on the left) with the summary; ``how`` is left, inner, semi or anti."""
        if not self.keys:
            return _attach_summary_row(rows, self._table)
        if self.size_in_bytes <= get_size_limit(rows.sparkSession, BROADCAST_BYTES):
            return null_safe_join(rows, broadcast(self._table), self.keys, how)
        return self._salted_join(rows, how)

    def _salted_join(self, rows: DataFrame, how: str) -> DataFrame:
        rows_per_slice = get_size_limit(rows.sparkSession, JOIN_SLICE_ROWS)
        key_hash = xxhash64(*self.keys)
        counts = rows.groupBy(key_hash.alias("_group")).count()
        large_groups, large_row_count = checkpoint_with_total(
            counts.filter(col("count") > rows_per_slice), col("count")
        )
        required_slices = ceil(
            col("count") / max(rows_per_slice, large_row_count / _MAX_SLICES)
        )
        hot_keys = large_groups.filter(required_slices > 1).select(
            "_group", required_slices.alias("_slices")
        )
        num_slices = coalesce("_slices", lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            joined_df = df.join(broadcast(hot_keys), key_hash == col("_group"), "left")
            return joined_df.select(*df.columns, salt.alias("_salt"))

        # Salt by input partition ID: unlike a row hash it also spreads duplicate rows,
        # and unlike a random number it is stable across task retries.
        return null_safe_join(
            add_salt(rows, spark_partition_id() % num_slices),
            add_salt(self._table, explode(sequence(lit(0), num_slices - 1))),
            [*self.keys, "_salt"],
            how,
        ).drop("_salt")


def attach(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str] = (), how: str = "left"
) -> DataFrame:
    """Materialise ``summary``, which has one row per group, and join it onto ``rows``."""
    return Lookup(summary, keys).join(rows, how)


def find_large_groups(rows: DataFrame, keys: Sequence[str]) -> Lookup:
    """Return a lookup of the groups too large for one task to sort or hold, flagged ``_large``."""
    large_groups = _filter_large_groups(_sizes(rows, keys))
    return Lookup(large_groups.select(*keys, lit(True).alias("_large")), keys)


def dispatch_by_group_size(
    rows: DataFrame, keys: Sequence[str], small: Transform, large: Transform
) -> DataFrame:
    """Route each group to one of two equivalent transforms based on its row count.

    ``small`` may shuffle a whole group to one task; ``large`` must not, and may take several
    passes. If large groups are a small fraction of the table, they are materialised separately for
    those passes. Otherwise the passes would scan most of the table anyway, so ``large`` handles all
    groups. Without keys, the table is treated as one large group.
    """
    if not keys:
        return large(rows)
    observation = Observation()
    sizes = _sizes(rows, keys).observe(observation, F.sum("_rows").alias("total"))
    sizes, large_row_count = checkpoint_with_total(
        _filter_large_groups(sizes), col("_rows")
    )
    if not large_row_count:
        return small(rows)
    if large_row_count > _STORED_APART * get_observed_total(observation, rows.count):
        return large(rows)
    large_groups = Lookup(sizes, keys)
    large_df = pin(large_groups.join(rows, "semi"))
    return small(large_groups.join(rows, "anti")).unionByName(large(large_df))


def dispatch_by_bucket_size(
    rows: DataFrame, keys: Sequence[str], small: Transform, large: Transform
) -> DataFrame:
    """Like ``dispatch_by_group_size``, but for high-cardinality keys.

    Counting per key would amount to a full shuffle, so rows are counted in a fixed number of hash
    buckets instead. A bucket that exceeds the average by more than the per-group row limit goes to
    ``large``, including any small groups in it. Columns produced by only one transform are null in
    the other's rows.
    """
    bucket = pmod(xxhash64(*keys), lit(_NUM_HASH_BUCKETS))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    threshold = sum(bucket_sizes.values()) / _NUM_HASH_BUCKETS + get_size_limit(
        rows.sparkSession, GROUP_ROWS
    )
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    if not skewed_buckets:
        return small(rows)
    is_skewed = bucket.isin(skewed_buckets)
    non_skewed_df = small(rows.filter(~is_skewed))
    skewed_df = large(rows.filter(is_skewed))
    return non_skewed_df.unionByName(skewed_df, allowMissingColumns=True)


def merge_in_range_partitions(
    rows: DataFrame, keys: Sequence[str], merge: Transform
) -> DataFrame:
    """Reduce to one row per key with ``merge``, leaving the result range-partitioned by ``keys``.

    One shuffle and one sort cover both the grouping and a write partitioned by the first key. Hot
    keys are also pre-merged before that shuffle, so ``merge`` must be idempotent, even when the
    columns it dropped are added back as nulls.
    """
    premerged_df = dispatch_by_bucket_size(rows, keys, small=lambda df: df, large=merge)
    return merge(premerged_df.repartitionByRange(*keys))


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def join_summaries(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join two summaries that each have at most one row per group."""
    return (
        null_safe_join(left, right, keys) if keys else _attach_summary_row(left, right)
    )


def _sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(count("*").alias("_rows"))


def _filter_large_groups(sizes: DataFrame) -> DataFrame:
    return sizes.filter(col("_rows") > get_size_limit(sizes.sparkSession, GROUP_ROWS))


def _attach_summary_row(rows: DataFrame, single_row_df: DataFrame) -> DataFrame:
    summary_struct = single_row_df.select(struct("*")).scalar()
    return rows.withColumn("_summary", summary_struct).select(
        *rows.columns, "_summary.*"
    )


def _estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's hash table size: a word per value, variable-length data and overhead."""

    def build_size_exprs(path: str, data_type: DataType) -> list[str]:
        if isinstance(data_type, StructType):
            return [
                expr
                for field in data_type
                for expr in build_size_exprs(f"{path}.`{field.name}`", field.dataType)
            ]
        if isinstance(data_type, (StringType, BinaryType)):
            return [f"{_WORD_BYTES}L + coalesce(octet_length({path}), 0)"]
        if isinstance(data_type, AtomicType):
            return [f"{_WORD_BYTES}L"]
        return build_size_exprs(f"to_json({path})", StringType())

    size_exprs = (
        expr
        for field in schema
        for expr in build_size_exprs(f"`{field.name}`", field.dataType)
    )
    return F.expr(" + ".join(size_exprs)) + _ENTRY_BYTES
