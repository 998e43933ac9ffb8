"""Streaming cleaner: parse JSON messages, screen readings, cap outliers and impute missing values."""

from dataclasses import dataclass
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count
from pyspark.sql.types import StructType

from vitalsieve.operators.cleaning import (
    clean_by_lookup,
    clean_groups,
    clean_messages,
    build_cleaning_profile,
)
from vitalsieve.operators.groups import Lookup
from vitalsieve.rules import STANDARD_RULES, Rules
from vitalsieve.schema import (
    BROKER_RECORD_SCHEMA,
    CLEAN_READING_SCHEMA,
    MEASURES,
    LINEAGE_SCHEMA,
)
from vitalsieve.sources.endpoints import Endpoint
from vitalsieve.sources.stores import EPOCH_COLUMN
from vitalsieve.streaming.job import StreamJob, append_to, cached
from vitalsieve.streaming.landing import parse_and_screen_readings


class StatisticsScope(Enum):
    """The group of readings over which cleaning statistics are computed."""

    MESSAGE = "message"
    MICRO_BATCH = "micro_batch"
    # Group by hour within each micro-batch, for sources that deliver complete hours.
    HOUR = "hour"


@dataclass(frozen=True)
class CleanerSettings:
    """Configuration for one deployment of the cleaner.

    With message scope, results are independent of micro-batch boundaries, and the query progress
    reports each micro-batch's count and means as the observed metric ``cleaned``.
    With other scopes, ``report`` receives the counts, bounds, means and modes of each micro-batch.
    """

    source: Endpoint
    sinks: tuple[Endpoint, ...]
    checkpoint: str
    rules: Rules = STANDARD_RULES
    scope: StatisticsScope = StatisticsScope.MESSAGE
    report: Endpoint | None = None

    def __post_init__(self):
        if not self.sinks:
            raise ValueError("the cleaner needs at least one sink")
        if self.report and self.scope is StatisticsScope.MESSAGE:
            raise ValueError(
                "there is no report when every message has its own statistics"
            )


def cleaner_job(spark: SparkSession, settings: CleanerSettings) -> StreamJob:
    """Build the cleaner job. Malformed messages and sparse or keyless readings are dropped."""
    records = settings.source.read_stream(spark, BROKER_RECORD_SCHEMA)
    if settings.scope is StatisticsScope.MESSAGE:
        df, handler = (
            _observe_metrics(clean_messages(records, settings.rules)),
            _write_to_sinks,
        )
        if len(settings.sinks) == 1:
            return append_to(df, settings.sinks[0], settings.checkpoint)
    else:
        df, handler = (
            parse_and_screen_readings(records, settings.rules.screening),
            _clean_and_write,
        )
    writer = df.writeStream.foreachBatch(
        lambda batch, epoch: handler(settings, batch, epoch)
    )
    all_sinks = filter(None, (*settings.sinks, settings.report))
    output_dirs = [path for sink in all_sinks for path in sink.folders()]
    read_result = partial(read_cleaned, spark, settings.sinks[0])
    return StreamJob(spark, writer, settings.checkpoint, read_result, output_dirs)


def read_cleaned(spark: SparkSession, sink: Endpoint) -> DataFrame:
    """Read the cleaned readings from a sink, including their epoch if the sink records it."""
    df = sink.read(
        spark, f"{LINEAGE_SCHEMA}, {CLEAN_READING_SCHEMA}, {EPOCH_COLUMN} bigint"
    )
    return df.to(
        StructType.fromDDL(
            f"{LINEAGE_SCHEMA}, {EPOCH_COLUMN} bigint, {CLEAN_READING_SCHEMA}"
        )
    )


def _observe_metrics(cleaned: DataFrame) -> DataFrame:
    means = (avg(name).alias(f"{name}_mean") for name in MEASURES)
    return cleaned.observe("cleaned", count("*").alias("readings"), *means)


def _clean_and_write(
    settings: CleanerSettings, readings: DataFrame, epoch: int
) -> None:
    rules = settings.rules
    group_keys = ["time"] if settings.scope is StatisticsScope.HOUR else []
    with cached(readings):
        if settings.report is None:
            _write_to_sinks(settings, clean_groups(readings, rules, group_keys), epoch)
        else:
            profile = Lookup(
                build_cleaning_profile(readings, rules, group_keys), group_keys
            )
            _write_to_sinks(settings, clean_by_lookup(readings, profile, rules), epoch)
            settings.report.append_epoch(profile.summary, epoch)


def _write_to_sinks(settings: CleanerSettings, cleaned: DataFrame, epoch: int) -> None:
    if len(settings.sinks) == 1:
        settings.sinks[0].append_epoch(cleaned, epoch)
        return
    with cached(cleaned):
        for sink in settings.sinks:
            sink.append_epoch(cleaned, epoch)
