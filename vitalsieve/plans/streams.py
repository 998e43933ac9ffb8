"""Streaming jobs that run over a recorded table until all available input is processed.

A table stored as a directory is streamed in place. A single-file table is replayed in chunks, and
the job stops and resumes between them. In both cases the result is read back from the job's output,
and rerunning with the same ``output_dir`` resumes from the checkpoint to process only new rows.
For a live source, build the job from ``vitalsieve.streaming`` and ``start`` it.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vitalsieve.functions.clock import epoch_hours
from vitalsieve.maintenance.extracts import json_collection
from vitalsieve.maintenance.publishing import build_history_messages, prepare_history
from vitalsieve.operators.cleaning import clean_messages
from vitalsieve.operators.ordering import equal_frequency_bucket
from vitalsieve.operators.packing import unpack_messages
from vitalsieve.rules import BLANK_FEED_RULES, QUARTILE_RANK_ERROR, STANDARD_RULES
from vitalsieve.schema import FIELDS
from vitalsieve.settings import load_settings
from vitalsieve.sources.endpoints import HourlyFileEndpoint, create_file_endpoint
from vitalsieve.sources.files import is_folder
from vitalsieve.sources.history import CsvExport
from vitalsieve.sources.tables import (
    FEED,
    HISTORY,
    MESSAGES,
    SIGNALS,
    TABLE_SCHEMAS,
    read_history,
    read_repartitioned,
    read_store,
    read_table,
    table_path,
)
from vitalsieve.streaming import alerts, landing, memory, sessions, signals, totals
from vitalsieve.streaming.cleaner import (
    CleanerSettings,
    StatisticsScope,
    cleaner_job,
    read_cleaned,
)
from vitalsieve.streaming.dashboard import dashboard_job
from vitalsieve.streaming.replay import (
    InPlace,
    ReplaySource,
    StagedReplaySource,
    compute_delivery_count,
)
from vitalsieve.workspace import resolve_output_folder

# Spark config key for the path of a settings file that defines a live broker and real databases.
DEPLOYMENT_CONF_KEY = "spark.vitalsieve.deployment"


def stream_clean_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse broker messages, then screen, cap, impute and store the readings.

    This is the library's main job. Statistics are computed per message, so the output does not
    depend on micro-batch boundaries or restarts. Returns one row per retained reading, identified
    by its broker record and its index ``pos`` in the message.
    """
    return _run_cleaner(_replay_table(spark, data_dir, MESSAGES, output_dir))


def stream_clean_blank_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the cleaner with the rules for producers that send missing values as empty strings.

    Under these rules ``NaN`` is a valid id or label, and the default age is spelled ``less30``.
    Otherwise identical to ``stream_clean_messages``.
    """
    return _run_cleaner(
        _replay_table(spark, data_dir, MESSAGES, output_dir), rules=BLANK_FEED_RULES
    )


def stream_clean_micro_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_triggers: int = 3,
) -> DataFrame:
    """Run the cleaner with statistics computed per micro-batch.

    A micro-batch gives more stable limits than one small message, and approximate quartiles keep
    the job fast. Rows are tagged with the ``epoch`` that cleaned them, and each epoch's count,
    limits, means and modes are written to the ``report`` table. Epoch boundaries depend only on
    ``min_triggers`` and ``spark.vitalsieve.triggerBytes``, so they are the same on any cluster.
    """
    replay = _replay_table(spark, data_dir, MESSAGES, output_dir, min_triggers)
    return _run_cleaner(
        replay,
        rules=STANDARD_RULES.with_rank_error(QUARTILE_RANK_ERROR),
        scope=StatisticsScope.MICRO_BATCH,
        report=create_file_endpoint(f"{replay.output}/report"),
    )


def replay_history_to_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load a historical CSV export through the same pipeline as live readings.

    The export is published as messages, which the cleaner consumes in time order. Statistics are
    computed per hour, even when an hour spans several messages. If a later run finds new lines in
    the export, the affected hours are republished and overwrite the stored ones.
    """
    history_df = prepare_history(
        CsvExport(read_history(spark, data_dir)), min_filled_share=0
    )
    delivery_bucket = equal_frequency_bucket(
        history_df.select(col("time").alias("msg_time")),
        epoch_hours(col("msg_time")),
        compute_delivery_count(spark, table_path(data_dir, HISTORY)),
    )
    output_path = resolve_output_folder(spark, output_dir)
    replay = StagedReplaySource(
        build_history_messages(history_df),
        delivery_bucket,
        output_path,
        together="msg_time",
    )
    sink = HourlyFileEndpoint("parquet", {"path": f"{output_path}/store"})
    return _run_cleaner(replay, sinks=(sink,), scope=StatisticsScope.HOUR).select(
        *FIELDS, "time"
    )


def stream_messages_to_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean broker messages into the store and update the dashboard's daily aggregates.

    Returns one row per date with its wearer count, totals and means. Only the most recently sent
    reading per wearer and hour is used, so a late or resent reading updates its date.
    """
    replay = _replay_table(spark, data_dir, MESSAGES, output_dir)
    store_path, dashboard_path, checkpoint_path = (
        f"{replay.output}/{name}" for name in ("store", "dashboard", "checkpoint")
    )
    return replay.play(
        dashboard_job(
            replay.stream(),
            create_file_endpoint(store_path),
            dashboard_path,
            checkpoint_path,
        )
    )


def broker_to_external_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean broker messages into a document database and a wide-column one, and read both back.

    Addresses and credentials come from the settings file given by ``spark.vitalsieve.deployment``.
    If it is unset, the job runs against files: recorded messages replace the broker, a JSON
    collection replaces the document database and a Parquet table replaces the wide-column one.
    """
    if settings_file := spark.conf.get(DEPLOYMENT_CONF_KEY, None):
        cleaner_settings = load_settings(settings_file).cleaner()
        sinks = cleaner_settings.sinks
        cleaner_job(spark, cleaner_settings).drain()
    else:
        replay = _replay_table(spark, data_dir, MESSAGES, output_dir)
        output_path = replay.output
        sinks = (
            json_collection(f"{output_path}/documents"),
            create_file_endpoint(f"{output_path}/columns"),
        )
        _run_cleaner(replay, sinks=sinks)
    sink_dfs = (
        read_cleaned(spark, sink).select(lit(sink.format).alias("store"), "*")
        for sink in sinks
    )
    return reduce(DataFrame.unionByName, sink_dfs)


def console_preview_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cleaned: bool = True,
) -> DataFrame:
    """Preview a stream's cleaned or raw readings on the console.

    Each micro-batch prints its row count and first rows. Returns the row count per topic and
    epoch.
    """
    replay = _replay_table(spark, data_dir, MESSAGES, output_dir)
    transform = clean_messages if cleaned else unpack_messages
    return replay.play(landing.preview_job(transform(replay.stream()), replay.output))


def stream_archive_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all raw broker records, including malformed ones, before they expire.

    Cleaning is lossy, so the archive is needed for reprocessing. A final restart picks up any
    records that arrived during the run. Returns a manifest with the length and SHA-256 of each
    archived value.
    """
    replay = _replay_table(spark, data_dir, MESSAGES, output_dir)
    replay.run(landing.archive_job)
    return landing.build_archive_manifest(replay.run(landing.archive_job))


def stream_land_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest broker messages into the numbered, typed feed used by the reports and models.

    No screening or imputation is applied. Returns one row per reading with its ``reading_no``, the
    epoch as ``batch_id`` and the broker timestamp as ``arrived_at``.
    """
    return _replay_table(spark, data_dir, MESSAGES, output_dir).run(landing.feed_job)


def stream_screened_with_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the readings that pass screening, preserving their original values and nulls.

    Intended for consumers that must not see imputed values. The job always stops partway and
    resumes, which also exercises checkpoint recovery on the storage in use.
    """
    replay = _replay_table(
        spark, data_dir, MESSAGES, output_dir, min_triggers=2, restart=True
    )
    return replay.run(landing.screening_job)


def stream_drop_resent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate readings so that producer retries are not double-counted in the store.

    Two readings are duplicates if all eleven typed fields match, regardless of topic, formatting
    or arrival time. Returns one row per distinct reading that has an id, date and hour.
    """
    return _replay_table(spark, data_dir, MESSAGES, output_dir).run(
        landing.distinct_readings_job
    )


def stream_quality_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain data quality metrics showing how much of the stream is dropped at each step.

    Returns one row per topic and broker date, with counts of total and malformed messages, of
    sparse, keyless and kept readings, and of null measures left to impute.
    """
    return _replay_table(spark, data_dir, MESSAGES, output_dir).run(
        totals.quality_metrics_job
    )


def route_topics_to_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route the heart, activity and sleep topics to separate tables.

    Each table contains only its own signal's measures, and records redelivered by the broker are
    deduplicated. Returns the union of the three tables.
    """
    return _replay_table(spark, data_dir, SIGNALS, output_dir).run(signals.routing_job)


def stream_join_signals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the three signal topics into one reading per wearer and hour.

    Each topic contributes its latest message for that hour, however late it arrives. ``topics``
    counts the topics received so far.
    """
    return _replay_table(spark, data_dir, SIGNALS, output_dir).run(signals.assembly_job)


def stream_hourly_vitals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain hourly heart rate and activity aggregates over all wearers for the live dashboard.

    Readings are grouped by event time, so an upload that is days late still updates the correct
    hour. Values are neither capped nor imputed.
    """
    return _replay_table(spark, data_dir, FEED, output_dir).run(
        totals.hourly_vitals_job
    )


def stream_sliding_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain sliding-window aggregates of each wearer's steps, calories and heart rate.

    Unlike calendar days, overlapping windows can cover a whole night. Returns one row per wearer
    and 24-hour window, with a slide interval of six hours.
    """
    return _replay_table(spark, data_dir, FEED, output_dir).run(
        totals.sliding_activity_job
    )


def stream_upsert_daily_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain per-wearer daily totals, with corrections replacing earlier readings.

    Only the last reading to arrive for each hour is used, so a total may decrease. Returns one row
    per wearer and date, where ``replaced`` counts the superseded readings.
    """
    return _replay_table(spark, data_dir, FEED, output_dir).run(totals.daily_totals_job)


def stream_wearer_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain one row per wearer with their latest heart rate and last arrival time.

    A wearer is ``silent`` once their last arrival lags the latest overall arrival by more than a
    day. This distinguishes an offline device from a stalled pipeline.
    """
    return _replay_table(spark, data_dir, FEED, output_dir).run(
        totals.wearer_status_job
    )


def stream_wear_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each wearer's readings, starting a new session after a gap of over three hours.

    A late reading can merge two sessions into one. Returns one row per session, open or closed,
    with its reading count, total steps and maximum heart rate.
    """
    return _replay_table(spark, data_dir, FEED, output_dir).run(
        sessions.wear_sessions_job
    )


def stream_running_mean_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing measures with each wearer's running mean.

    The batch mean is unreliable when the batch is tiny or a sensor is down. Wearers with no history
    fall back to the global running mean, then to 0. Returns one row per reading.
    """
    return _replay_feed_batches(spark, data_dir, output_dir).run(
        memory.running_mean_fill_job
    )


def stream_carry_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forward-fill age, gender and bmi from each wearer's last known values.

    These rarely change, so a wearer's own history is more reliable than the batch mode. Returns one
    row per reading, where ``carried`` counts the forward-filled labels.
    """
    return _replay_feed_batches(spark, data_dir, output_dir).run(
        memory.carry_labels_job
    )


def stream_late_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route late-arriving readings to a separate table so that they can be merged in later.

    A reading is late if its event time is over 24 hours behind the maximum of all earlier batches.
    On-time readings are written to ``store``. Returns the ``late`` table.
    """
    return _replay_feed_batches(spark, data_dir, output_dir).run(
        memory.late_readings_job
    )


def stream_bpm_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on live heart rates that fall outside the wearer's historical range.

    The range is three standard deviations around the mean of at least 24 stored values. Returns one
    row per outlier, with its baseline and the ``side`` (high or low) it falls on.
    """
    replay = _replay_table(spark, data_dir, FEED, output_dir)
    history_df = read_store(spark, data_dir)
    return replay.play(
        alerts.bpm_alerts_job(replay.stream(), history_df, replay.output)
    )


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    output_dir: str | None,
    min_triggers: int = 1,
    **in_place: bool,
) -> ReplaySource:
    """Build a replay source: in place for a directory, else staged by batch or broker hour."""
    input_path = table_path(data_dir, table)
    output_path = resolve_output_folder(spark, output_dir)
    if is_folder(spark, input_path):
        return InPlace(
            spark,
            input_path,
            TABLE_SCHEMAS[table],
            output_path,
            min_triggers,
            **in_place,
        )
    sort_key = col("batch_id") if table == FEED else epoch_hours(col("msg_time"))
    delivery_count = compute_delivery_count(spark, input_path, max(min_triggers, 2))
    delivery_bucket = equal_frequency_bucket(
        read_table(spark, data_dir, table), sort_key, delivery_count
    )
    return StagedReplaySource(
        read_repartitioned(spark, data_dir, table), delivery_bucket, output_path
    )


def _replay_feed_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> ReplaySource:
    """Replay the feed for a job that orders batches itself; a batch may be in any new file."""
    return _replay_table(spark, data_dir, FEED, output_dir, at_once=True)


def _run_cleaner(replay: ReplaySource, **settings) -> DataFrame:
    """Run the cleaner on the replayed messages, writing to ``store`` by default."""
    settings.setdefault("sinks", (create_file_endpoint(f"{replay.output}/store"),))
    checkpoint_path = f"{replay.output}/checkpoint"
    cleaner_settings = CleanerSettings(
        replay.source, checkpoint=checkpoint_path, **settings
    )
    return replay.play(cleaner_job(replay.spark, cleaner_settings))
