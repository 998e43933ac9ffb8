"""Registry of the streaming jobs that require only a source and an output directory."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from vitalsieve.schema import BROKER_RECORD_SCHEMA, FEED_ROW_SCHEMA
from vitalsieve.streaming import landing, memory, sessions, signals, totals
from vitalsieve.streaming.job import StreamJob


class StreamJobSpec(NamedTuple):
    """A job's builder function and required source schema."""

    build: Callable[[DataFrame, str], StreamJob]
    source_schema: str


STREAM_JOB_SPECS = {
    "archive": StreamJobSpec(landing.archive_job, BROKER_RECORD_SCHEMA),
    "feed": StreamJobSpec(landing.feed_job, BROKER_RECORD_SCHEMA),
    "screening": StreamJobSpec(landing.screening_job, BROKER_RECORD_SCHEMA),
    "distinct_readings": StreamJobSpec(
        landing.distinct_readings_job, BROKER_RECORD_SCHEMA
    ),
    "quality_metrics": StreamJobSpec(totals.quality_metrics_job, BROKER_RECORD_SCHEMA),
    "routing": StreamJobSpec(signals.routing_job, BROKER_RECORD_SCHEMA),
    "assembly": StreamJobSpec(signals.assembly_job, BROKER_RECORD_SCHEMA),
    "hourly_vitals": StreamJobSpec(totals.hourly_vitals_job, FEED_ROW_SCHEMA),
    "sliding_activity": StreamJobSpec(totals.sliding_activity_job, FEED_ROW_SCHEMA),
    "daily_totals": StreamJobSpec(totals.daily_totals_job, FEED_ROW_SCHEMA),
    "wearer_status": StreamJobSpec(totals.wearer_status_job, FEED_ROW_SCHEMA),
    "wear_sessions": StreamJobSpec(sessions.wear_sessions_job, FEED_ROW_SCHEMA),
    "running_mean_fill": StreamJobSpec(memory.running_mean_fill_job, FEED_ROW_SCHEMA),
    "carry_labels": StreamJobSpec(memory.carry_labels_job, FEED_ROW_SCHEMA),
    "late_readings": StreamJobSpec(memory.late_readings_job, FEED_ROW_SCHEMA),
}
