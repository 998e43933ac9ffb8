"""Skew-safe row numbering, running totals and fills that never sort a large group in one task."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    count,
    desc,
    expr,
    floor,
    last,
    least,
    lit,
    log,
    max_by,
    min_by,
    monotonically_increasing_id,
    shiftright,
    signum,
    spark_partition_id,
    struct,
    when,
)

from vitalsieve.operators.groups import (
    attach,
    dispatch_by_group_size,
    find_large_groups,
)
from vitalsieve.workspace import pin

# Just below the natural logarithm of the smallest positive double.
_MIN_LOGARITHM = -745


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 0
) -> DataFrame:
    """Sort the DataFrame globally and add consecutive row numbers."""
    return number_sorted(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by),
        output_col,
        start,
    )


def number_sorted(df: DataFrame, output_col: str, start: int = 0) -> DataFrame:
    """Add consecutive row numbers to a DataFrame that is already range-partitioned and sorted.

    Any selection from the output of ``number_rows`` qualifies. Rows are numbered within each
    partition; only per-partition counts and first ids are collected to the driver.
    """
    indexed_df = pin(
        df.withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    # Ids are already consecutive within a partition; offset them to continue from the previous one.
    partition_stats = sorted(
        indexed_df.groupBy("_range").agg(count("*"), F.min(output_col)).collect()
    )
    starts = accumulate((size for _, size, _ in partition_stats), initial=start)
    offsets = {
        pid: first_row - min_id
        for (pid, _, min_id), first_row in zip(partition_stats, starts)
    }
    offsets_sql = ", ".join(
        f"{offsets.get(pid, 0)}L" for pid in range(max(offsets, default=0) + 1)
    )
    return indexed_df.withColumn(
        output_col, col(output_col) + expr(f"array({offsets_sql})[_range]")
    ).drop("_range")


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, splitting large groups across tasks."""

    def rank_small_groups(groups_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return groups_df.withColumn(output_col, row_number.cast("long"))

    def rank_large_groups(groups_df: DataFrame) -> DataFrame:
        numbered_df = number_rows(groups_df, [*keys, *order_by], output_col)
        starts_df = numbered_df.groupBy(*keys).agg(F.min(output_col).alias("_first"))
        ranked_df = attach(numbered_df, starts_df, keys).withColumn(
            output_col, col(output_col) - col("_first") + 1
        )
        return ranked_df.drop("_first")

    return dispatch_by_group_size(pin(df), keys, rank_small_groups, rank_large_groups)


def equal_width_bucket(df: DataFrame, position: Column, num_buckets: int) -> Column:
    """Return the index of each row's equal-width bucket, ascending by integer ``position``."""
    min_pos, max_pos = (
        bound or 0 for bound in df.agg(F.min(position), F.max(position)).first()
    )
    width = (max_pos - min_pos + 1) / num_buckets
    return least(floor((position - float(min_pos)) / width), lit(num_buckets - 1))


def equal_frequency_bucket(df: DataFrame, position: Column, num_buckets: int) -> Column:
    """Like ``equal_width_bucket``, but buckets have roughly equal row counts and none is empty.

    The per-position counts are processed in one task, so ``position`` must have low cardinality
    (e.g. hours or batches). Bucket boundaries depend only on these counts.
    """
    counts_df = df.groupBy(position.alias("position")).count()
    midpoint = F.sum("count").over(Window.orderBy("position")) - col("count") / 2
    bucket = floor(midpoint * num_buckets / F.sum("count").over(Window.partitionBy()))
    starts_df = (
        counts_df.withColumn("range", bucket).groupBy("range").agg(F.min("position"))
    )
    boundaries_sql = ", ".join(
        f"{start}L" for _, start in sorted(starts_df.collect())[1:]
    )
    boundaries = expr(f"array({boundaries_sql})").cast("array<bigint>")
    return F.size(F.filter(boundaries, lambda start: start <= position))


@dataclass(frozen=True)
class Fold:
    """A running aggregate for ``scan``, built by ``total``, ``forward_fill`` or ``backward_fill``.

    ``of_rows`` aggregates ``value`` over a window sorted in ``direction``. ``of_block`` reduces a
    block's values, given their positions, to a single partial aggregate.
    """

    value: Column
    of_rows: Callable[[Column], Column]
    of_block: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = asc


def total(value: Column) -> Fold:
    """Build a fold that computes the running sum of ``value``."""
    return Fold(value, F.sum, lambda column, _: F.sum(column))


def forward_fill(value: Column) -> Fold:
    """Build a fold that propagates the last non-null ``value`` forward."""
    return Fold(
        value,
        _last_non_null,
        lambda column, pos: max_by(column, _position_if_not_null(column, pos)),
    )


def backward_fill(value: Column) -> Fold:
    """Build a fold that propagates the next non-null ``value`` backward."""
    return Fold(
        value,
        _last_non_null,
        lambda column, pos: min_by(column, _position_if_not_null(column, pos)),
        desc,
    )


def integer_levels(value: Column) -> list[Column]:
    """Return ``scan`` levels for a bigint: 2**16 values per block, 2**24 blocks per parent."""
    return [shiftright(value, 40), shiftright(value, 16), value]


def real_levels(value: Column) -> list[Column]:
    """Return ``scan`` levels for a finite double: magnitude bucket, nearest float, exact value."""
    return [magnitude_bucket(value), value.cast("float"), value]


def magnitude_bucket(value: Column) -> Column:
    """Return an order-preserving log bucket about 1.6% wide; under 200,000 cover all doubles."""
    value = value.cast("double")
    bucket = ceil((log(F.abs(value)) - _MIN_LOGARITHM) * 64)
    return when(value == 0, 0).otherwise(signum(value).cast("long") * bucket)


def scan(
    df: DataFrame,
    keys: Sequence[str],
    levels: Sequence[Column],
    folds: Mapping[str, Fold],
    include_current: bool = True,
) -> DataFrame:
    """Add one running aggregate column per fold, grouped by ``keys`` and ordered by ``levels``.

    The levels are sort keys from coarse to fine, and together must be unique within a group. A
    small group uses a single window partition. A large group is split into blocks by the first
    level, blocks that are still large by the next, and so on. Each block is its own window
    partition, seeded with the aggregate of the preceding blocks. ``df`` is evaluated more than
    once, so ``pin`` it first if it is expensive to compute.
    """
    level_cols = [f"_level_{depth}" for depth in range(len(levels))]
    df = df.withColumns(
        {
            **dict(zip(level_cols, levels)),
            **{name: fold.value for name, fold in folds.items()},
        }
    )
    block_cols = []
    for level in level_cols[:-1]:
        candidates_df = df.dropna(subset=block_cols[-1]) if block_cols else df
        large_groups = find_large_groups(candidates_df, [*keys, *block_cols])
        if large_groups.is_empty:
            break
        # The struct distinguishes a block with a null level from a group that was not split.
        block_cols.append(f"_block{level}")
        split_df = large_groups.join(df).withColumn(
            block_cols[-1], when(col("_large"), struct(level))
        )
        df = split_df.drop("_large")
    return _scan_blocks(df, keys, block_cols, level_cols, folds, include_current).drop(
        *block_cols, *level_cols
    )


def _scan_blocks(
    df: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    order_by: Sequence[str],
    folds: Mapping[str, Fold],
    include_current: bool,
) -> DataFrame:
    """Scan each block, starting from a seed row that aggregates the blocks preceding it."""
    df = df.withColumn("_seed", lit(False))
    if block_cols:
        partial_aggs = [
            fold.of_block(col(name), col(order_by[-1])).alias(name)
            for name, fold in folds.items()
        ]
        partials_df = pin(
            df.dropna(subset=block_cols[0])
            .groupBy(*keys, *block_cols)
            .agg(*partial_aggs)
        )
        seeds_df = _scan_blocks(
            partials_df, keys, block_cols[:-1], block_cols[-1:], folds, False
        )
        df = df.unionByName(
            seeds_df.withColumn("_seed", lit(True)), allowMissingColumns=True
        )

    block_window = Window.partitionBy(*keys, *block_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if include_current else -1
    )
    running_aggs = {
        name: fold.of_rows(col(name)).over(
            block_window.orderBy(desc("_seed"), *map(fold.direction, order_by))
        )
        for name, fold in folds.items()
    }
    return df.withColumns(running_aggs).filter(~col("_seed")).drop("_seed")


def _last_non_null(column: Column) -> Column:
    return last(column, ignorenulls=True)


def _position_if_not_null(column: Column, position: Column) -> Column:
    return when(column.isNotNull(), struct(position))
