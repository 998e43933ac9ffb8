"""Deduplicate row versions. Hot keys are always pre-aggregated before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, when

from vitalsieve.operators.groups import merge_in_range_partitions
from vitalsieve.operators.screening import (
    has_wearer,
    nullify_missing_values,
    get_wearer_readings,
)
from vitalsieve.schema import ARRIVAL_ORDER, KEY_FIELDS, WRITE_ORDER

WEARER_HOUR_KEYS = ("id", "time")
DATED_WEARER_HOUR_KEYS = ("date", *WEARER_HOUR_KEYS)


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Return ``columns`` from each key's latest row by ``order_by``, including null values."""
    latest = max_by(struct(*columns), struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *aggregates)
        .select("*", "_latest.*")
        .drop("_latest")
    )


def latest_non_null(column: str, order_by: Sequence[str]) -> Column:
    """Build an aggregate that returns the latest non-null value of ``column`` by ``order_by``."""
    version = when(col(column).isNotNull(), struct(*order_by, column))
    return F.max(version)[column].alias(column)


def get_latest_readings(feed_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` from the latest reading per wearer and hour, by arrival order.

    Each id has at most one row per calendar hour, however many it sent, so window partitions by
    wearer stay small.
    """
    readings_df = get_wearer_readings(
        feed_df.select(*ARRIVAL_ORDER, *KEY_FIELDS, *columns)
    )
    return get_latest_per_key(readings_df, WEARER_HOUR_KEYS, ARRIVAL_ORDER, columns)


def get_latest_documents(
    store_df: DataFrame, columns: Sequence[str], by_day: bool = False
) -> DataFrame:
    """Return ``columns`` from the latest document per wearer and hour, by write order.

    With ``by_day``, also derive ``date`` from ``time`` and cluster each day into a few partitions
    for writing.
    """
    documents_df = store_df.filter(has_wearer() & col("time").isNotNull())
    documents_df = nullify_missing_values(
        documents_df.select(*WRITE_ORDER, *WEARER_HOUR_KEYS, *columns)
    )
    if not by_day:
        return get_latest_per_key(documents_df, WEARER_HOUR_KEYS, WRITE_ORDER, columns)
    return merge_in_range_partitions(
        documents_df.withColumn("date", col("time").cast("date")),
        DATED_WEARER_HOUR_KEYS,
        lambda df: get_latest_per_key(df, DATED_WEARER_HOUR_KEYS, WRITE_ORDER, columns),
    )
