"""Reference queries for every job whose result can be expressed in SQL."""

from vitalsieve.plans import (
    cleaning,
    cleaning_sql,
    dashboard,
    dashboard_sql,
    estimates,
    estimates_sql,
    ingest,
    ingest_sql,
    quality,
    quality_sql,
    series,
    series_sql,
    store,
    store_sql,
    streams,
    streams_sql,
)

SQL_BY_JOB = {
    streams.stream_clean_messages: streams_sql.CLEANED_MESSAGES,
    streams.stream_clean_blank_feed: streams_sql.CLEANED_BLANK_FEED,
    streams.replay_history_to_store: streams_sql.CLEANED_HISTORY,
    streams.stream_messages_to_dashboard: streams_sql.DASHBOARD_DAYS,
    streams.stream_archive_messages: streams_sql.ARCHIVE_MANIFEST,
    streams.stream_screened_with_restart: streams_sql.SCREENED_READINGS,
    streams.stream_drop_resent: streams_sql.DISTINCT_READINGS,
    streams.stream_quality_metrics: streams_sql.QUALITY_METRICS,
    streams.route_topics_to_tables: streams_sql.ROUTED_SIGNALS,
    streams.stream_join_signals: streams_sql.ASSEMBLED_SIGNALS,
    streams.stream_hourly_vitals: streams_sql.HOURLY_VITALS,
    streams.stream_sliding_activity: streams_sql.SLIDING_ACTIVITY,
    streams.stream_upsert_daily_totals: streams_sql.DAILY_TOTALS,
    streams.stream_wearer_status: streams_sql.WEARER_STATUS,
    streams.stream_wear_sessions: streams_sql.WEAR_SESSIONS,
    streams.stream_running_mean_fill: streams_sql.RUNNING_MEAN_FILLS,
    streams.stream_carry_labels: streams_sql.FORWARD_FILLED_LABELS,
    streams.stream_late_readings: streams_sql.LATE_READINGS,
    streams.stream_bpm_alerts: streams_sql.BPM_ALERTS,
    cleaning.clean_batches_to_store: cleaning_sql.CLEANED_BATCHES,
    cleaning.reclean_archived_messages: streams_sql.CLEANED_MESSAGES,
    cleaning.clean_by_stored_profile: cleaning_sql.CLEANED_BY_STORED_PROFILE,
    cleaning.clean_per_wearer: cleaning_sql.CLEANED_WEARERS,
    cleaning.clean_event_values: cleaning_sql.CLEANED_EVENT_VALUES,
    cleaning.cap_outliers_whole_table: cleaning_sql.WHOLE_TABLE_CAPS,
    cleaning.fill_bmi_donor: cleaning_sql.BMI_DONOR_FILLS,
    cleaning.batch_statistics: cleaning_sql.BATCH_STATISTICS,
    cleaning.batch_diagnostics: cleaning_sql.BATCH_FILL_VALUES,
    cleaning.outlier_cap_audit: cleaning_sql.CAPPED_VALUES,
    cleaning.cleaning_impact_report: cleaning_sql.CLEANING_IMPACT,
    cleaning.sensor_outage_batches: cleaning_sql.SENSOR_OUTAGES,
    cleaning.measure_correlations: cleaning_sql.MEASURE_CORRELATIONS,
    ingest.triage_messages: ingest_sql.MESSAGE_TRIAGE,
    ingest.message_field_census: ingest_sql.FIELD_CENSUS,
    ingest.audit_offset_gaps: ingest_sql.OFFSET_ANOMALIES,
    ingest.broker_partition_load: ingest_sql.PARTITION_LOAD,
    ingest.site_silences: ingest_sql.SENDER_INACTIVITY_GAPS,
    ingest.validate_wire_readings: ingest_sql.WIRE_SCREENING_RESULTS,
    ingest.cast_failure_report: ingest_sql.CAST_FAILURES,
    ingest.sparse_threshold_sweep: ingest_sql.THRESHOLD_SWEEP,
    ingest.load_history_csv: ingest_sql.TYPED_HISTORY,
    ingest.drop_sparse_columns: ingest_sql.COLUMN_COMPLETENESS,
    ingest.publish_history_messages: ingest_sql.PUBLISHED_HOURS,
    store.store_defect_report: store_sql.STORE_DEFECTS,
    store.compact_store_repeats: store_sql.COMPACTED_STORE,
    store.repair_store_labels: store_sql.REPAIRED_LABELS,
    store.reconcile_feed_with_store: store_sql.FEED_STORE_RECONCILIATION,
    store.upsert_keyed_store: store_sql.UPSERTED_STORE,
    store.replace_wearer_days: store_sql.BACKFILLED_STORE,
    store.export_store_documents: store_sql.EXPORTED_DOCUMENTS,
    quality.missing_value_patterns: quality_sql.MISSING_PATTERNS,
    quality.hourly_coverage: quality_sql.HOUR_COVERAGE,
    quality.conflicting_repeats: quality_sql.DUPLICATE_CONFLICTS,
    quality.arrival_delay_report: quality_sql.ARRIVAL_DELAYS,
    quality.label_value_counts: quality_sql.LABEL_RANKING,
    quality.order_readings: quality_sql.REPLAY_ORDER,
    quality.daily_distribution_drift: quality_sql.DISTRIBUTION_DRIFT,
    quality.approx_heavy_senders: quality_sql.TOP_SENDERS,
    series.trim_leading_per_wearer: series_sql.READINGS_AFTER_WARM_UP,
    series.repair_reset_clocks: series_sql.REDATED_READINGS,
    series.wear_gaps: series_sql.NON_WEAR_PERIODS,
    series.fill_short_gaps: series_sql.INTERPOLATED_BPM,
    series.cap_bpm_rolling: series_sql.ROLLING_BPM_CAPS,
    series.stuck_sensor_runs: series_sql.CONSTANT_BPM_RUNS,
    series.profile_change_history: series_sql.LABEL_HISTORY,
    dashboard.cohort_cube: dashboard_sql.COHORT_CUBE,
    dashboard.hour_of_week_profile: dashboard_sql.WEEKLY_RHYTHM,
    dashboard.weekly_top_wearers: dashboard_sql.WEEKLY_LEADERS,
    dashboard.measure_histograms: dashboard_sql.MEASURE_HISTOGRAMS,
    dashboard.resting_bpm_trend: dashboard_sql.RESTING_BPM,
    dashboard.daily_wearer_summary: dashboard_sql.WEARER_DAYS,
    estimates.fill_mean_with_fallback: estimates_sql.FALLBACK_FILLS,
    estimates.imputation_backtest: estimates_sql.LEAVE_ONE_OUT_ERRORS,
    estimates.fill_bpm_nearest_donor: estimates_sql.NEAREST_STEP_DONORS,
    estimates.regress_missing_calories: estimates_sql.CALORIES_FROM_STEPS,
}
