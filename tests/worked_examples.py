"""Edge-case input rows and hand-calculated expected results for each job."""

import json
import math
from collections.abc import Callable
from datetime import date, datetime, timedelta
from typing import NamedTuple

from tests.support import START, make_broker_records, date_at_offset, make_feed_rows
from vitalsieve.plans import (
    cleaning,
    dashboard,
    estimates,
    ingest,
    quality,
    series,
    store,
    streams,
)

NAN = float("nan")
ALL_MEASURES = {
    "temperature": 1.0,
    "calories": 1.0,
    "distance": 1.0,
    "bpm": 1.0,
    "steps": 1,
}


class Example(NamedTuple):
    """A job's input tables and expected output, filtered by ``where`` and limited to ``columns``."""

    job: Callable
    columns: str
    expected: list[tuple]
    where: str
    tables: dict[str, list[dict]]


EXAMPLES: list[Example] = []


def register_example(
    job, columns: str, expected, where: str = "true", **tables
) -> None:
    EXAMPLES.append(Example(job, columns, list(expected), where, tables))


def timestamp_at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after ``START``, which is 00:00 on a Saturday."""
    return START + timedelta(hours=hours)


def reading(hours: float = 0, **fields) -> dict:
    return {
        "id": "a",
        "date": timestamp_at(hours).date(),
        "hour": float(hours % 24),
        **fields,
    }


def make_feed(*readings: dict) -> list[dict]:
    return make_feed_rows(readings)


def document(hours: int = 0, **fields) -> dict:
    return {**reading(hours), "time": timestamp_at(hours), **fields}


def documents(*documents: dict) -> list[dict]:
    return [
        {"doc_no": n, "written_at": START, **fields}
        for n, fields in enumerate(documents)
    ]


def make_broker_record(offset: int, hours: float, *readings: dict, **overrides) -> dict:
    [record] = make_broker_records([json.dumps(readings, default=str)])
    return {
        **record,
        "msg_offset": offset,
        "msg_time": timestamp_at(hours),
        **overrides,
    }


register_example(
    series.trim_leading_per_wearer,
    "reading_no start_time hours_since_start",
    [(1, timestamp_at(23), 0), (2, timestamp_at(23), 0), (3, timestamp_at(23), 2)],
    hourly_readings=make_feed(
        reading(22, calories=NAN),
        reading(23),
        reading(23.9, calories=0.0),
        reading(25),
        reading(30, id="b"),
        reading(hour=24.0, calories=5.0),
    ),
)
register_example(
    series.wear_gaps,
    "gap_start gap_end gap_hours empty_hours",
    [
        (timestamp_at(23), timestamp_at(25), 3, 1),
        (timestamp_at(28), timestamp_at(28), 1, 0),
    ],
    hourly_readings=make_feed(
        *(reading(hours, steps=0) for hours in (22, 26, 27, 29)),
        *(reading(hours, bpm=NAN) for hours in (20, 24, 24, 26, 35)),
    ),
)
register_example(
    series.fill_short_gaps,
    "time bpm_linear bpm_carried filled",
    [
        *((timestamp_at(n), 60.0 + 2 * n, 60.0, n > 0) for n in range(6)),
        (timestamp_at(6), 72.0, 72.0, False),
        (timestamp_at(13), 90.0, 90.0, False),
    ],
    hourly_readings=make_feed(
        *(
            reading(hours, bpm=bpm)
            for hours, bpm in ((0, 60), (3, 200), (6, 72), (13, 90))
        ),
        reading(3),
    ),
)
register_example(
    series.cap_bpm_rolling,
    "id baseline_n capped_bpm",
    [("a", 12, 60.0), ("b", 11, 99.0)],
    where="bpm = 99",
    hourly_readings=make_feed(
        *(
            reading(hours, id=wearer, bpm=60.0)
            for hours in range(12)
            for wearer in "ab"
        ),
        reading(24, bpm=99.0),
        reading(25, id="b", bpm=99.0),
    ),
)
register_example(
    series.stuck_sensor_runs,
    "first_time last_time run_hours bpm",
    [(timestamp_at(22), timestamp_at(25), 4, 70.0)],
    hourly_readings=make_feed(
        *(
            reading(hours, bpm=70.0)
            for hours in (1, 2, 3, 5, 10, 11, 12, 13, 22, 23, 24, 25)
        ),
        reading(11, bpm=71.0),
    ),
)
register_example(
    series.profile_change_history,
    "field label valid_from valid_to observed_hours",
    [
        ("gender", "MALE", timestamp_at(0), timestamp_at(3), 2),
        ("gender", "male", timestamp_at(3), timestamp_at(4), 1),
        ("gender", "MALE", timestamp_at(4), None, 1),
    ],
    hourly_readings=make_feed(
        *(
            reading(n, gender=label)
            for n, label in enumerate(["MALE", "", "MALE", "male", "MALE"])
        )
    ),
)
register_example(
    series.repair_reset_clocks,
    "reading_no repaired_time",
    [(0, timestamp_at(4)), (1, timestamp_at(-19))],
    hourly_readings=make_feed(
        *(
            reading(hours, date=date(2000, 1, 1), arrived_at=timestamp_at(5))
            for hours in (4, 5)
        ),
        *(reading(4, id="backfill", date=date(2021, 5, n)) for n in (24, 25)),
        *(
            reading(4, id="coherent", date=old_date)
            for old_date in (date(1999, 12, 31), date(2000, 1, 1))
        ),
    ),
)

register_example(
    dashboard.cohort_cube,
    "grouped_by age gender readings wearers steps_mean",
    [
        ("total", "", "", 3, 2, 15.0),
        ("age", "<30", "", 2, 1, 15.0),
        ("age", "", "", 1, 1, None),
        ("gender,bmi", "", "", 3, 2, 15.0),
    ],
    where="grouped_by IN ('total', 'age', 'gender,bmi')",
    stored_readings=documents(
        document(0, age="old", steps=999.0),
        document(0, age="<30", steps=10.0),
        document(1, age="<30", steps=20.0),
        document(0, id="b", age="NaN"),
        document(0, id="", steps=5.0),
    ),
)
register_example(
    dashboard.hour_of_week_profile,
    "weekday hour_of_day readings wearers steps_mean idle_share bpm_median",
    [(7, 23, 3, 2, 4.0, 0.5, 60.0), (1, 0, 1, 1, None, None, None)],
    stored_readings=documents(
        document(47, steps=0.0, bpm=80.0),
        document(47 + 168, steps=8.0, bpm=60.0),
        document(47, id="b"),
        document(48),
    ),
)
register_example(
    dashboard.weekly_top_wearers,
    "week_start place id steps previous_place",
    [
        *(
            (date_at_offset(-5), n + 1, wearer, 1, None)
            for n, wearer in enumerate("abcdefghij")
        ),
        (date_at_offset(2), 1, "k", 2, 11),
        (date_at_offset(16), 1, "k", 0, None),
    ],
    stored_readings=documents(
        *(document(47, id=wearer, steps=1.5) for wearer in "kjihgfedcba"),
        *(document(hours, id="k", steps=1.9) for hours in (48, 49)),
        document(48),
        document(16 * 24, id="k", steps=0.0),
    ),
)
register_example(
    dashboard.measure_histograms,
    "measure bin_no bin_start readings cumulative_share",
    [("temperature", -1, -0.5, 2, 0.5), ("temperature", 0, 0.0, 1, 0.75)]
    + [("temperature", 1, 0.5, 1, 1.0)],
    stored_readings=documents(
        *(
            document(n, temperature=value)
            for n, value in enumerate([-0.5, -0.1, 0.0, 0.5, NAN])
        )
    ),
)
register_example(
    dashboard.resting_bpm_trend,
    "date resting_bpm baseline_days baseline_bpm",
    [
        (date_at_offset(0), 51.0, 0, None),
        (date_at_offset(7), 58.0, 1, 51.0),
        (date_at_offset(8), 59.0, 1, 58.0),
    ],
    stored_readings=documents(
        *(
            document(24 * days + hour, bpm=float(bpm + days))
            for days, count in ((0, 6), (3, 5), (7, 6), (8, 6))
            for hour, bpm in enumerate([50, 50, 53, 90, 90, 90][:count])
        )
    ),
)
register_example(
    dashboard.daily_wearer_summary,
    "date worn_hours steps calories bpm_mean bpm_min bpm_max peak_hour",
    [
        (date_at_offset(0), 3, 14.0, None, 70.0, 60.0, 80.0, 5),
        (date_at_offset(1), 1, None, 2.0, None, None, None, None),
    ],
    stored_readings=documents(
        document(23, steps=7.0, bpm=60.0),
        document(5, steps=7.0, bpm=80.0, written_at=timestamp_at(9)),
        document(5, steps=100.0),
        document(6),
        document(24, calories=2.0),
    ),
)

register_example(
    quality.missing_value_patterns,
    "pattern missing_fields readings wearers reading_share",
    [("", 0, 1, 1, 0.25), ("bpm,bmi", 2, 2, 1, 0.5), ("id", 1, 1, 0, 0.25)],
    hourly_readings=make_feed(
        *(
            {**reading(age="x", gender="x", bmi="nan"), **ALL_MEASURES, **overrides}
            for overrides in (
                {},
                {"bpm": NAN, "bmi": ""},
                {"bpm": None, "bmi": '"NaN"'},
                {"id": "NaN"},
            )
        )
    ),
)
register_example(
    quality.hourly_coverage,
    "time readings wearers batches complete_readings empty_hours_before total_hours",
    [
        (timestamp_at(22), 3, 1, 2, 1, None, 3),
        (timestamp_at(23), 1, 1, 1, 0, 0, 3),
        (timestamp_at(26), 1, 1, 1, 0, 2, 3),
    ],
    hourly_readings=make_feed(
        reading(22, **ALL_MEASURES),
        reading(22.5, batch_id=1),
        reading(22, id=None),
        reading(23),
        reading(26),
        reading(hour=-1.0),
    ),
)
register_example(
    quality.conflicting_repeats,
    "time copies versions differing latest_reading_no",
    [(timestamp_at(0), 2, 1, "", 0), (timestamp_at(1), 3, 2, "bpm,steps", 4)],
    hourly_readings=make_feed(
        reading(0, bpm=NAN, arrived_at=timestamp_at(9)),
        reading(0.5),
        reading(1, bpm=60.0, steps=1),
        *[reading(1, steps=2)] * 2,
        reading(2),
    ),
)
register_example(
    quality.arrival_delay_report,
    "readings hours_mixed median_delay p95_delay max_delay over_a_day",
    [(4, 2, -1, 86_401, 86_401, 1)],
    hourly_readings=make_feed(
        *(
            reading(0, arrived_at=timestamp_at(1) + timedelta(seconds=s))
            for s in (-0.5, 86_400.9, 86_401)
        ),
        reading(5, arrived_at=timestamp_at(0)),
    ),
)
register_example(
    quality.label_value_counts,
    "label readings wearers place",
    [("MALE", 2, 1, 1), ("male", 2, 0, 2), ("", 2, 1, 3)],
    where="field = 'gender'",
    hourly_readings=make_feed(
        *(reading(gender=label) for label in (None, "NaN", "MALE", "MALE")),
        *[reading(id="", gender="male")] * 2,
    ),
)
register_example(
    quality.order_readings,
    "reading_no whole_hour replay_no",
    [(3, 3, 0), (4, 3, 1), (2, None, 2), (1, 0, 3), (0, 0, 4)],
    hourly_readings=make_feed(
        reading(date=None), reading(24), reading(hour=24.0), reading(3.9), reading(3.1)
    ),
)
register_example(
    quality.daily_distribution_drift,
    "measure date n previous_n ks_distance",
    [("steps", date_at_offset(1), 4, 2, 0.25), ("steps", date_at_offset(2), 1, 4, 1.0)],
    hourly_readings=make_feed(
        *(
            reading(24 * days, steps=steps)
            for days, values in {0: [1, 2], 1: [1, 2, 2, 2], 2: [9], 4: [9]}.items()
            for steps in values
        )
    ),
)
register_example(
    quality.approx_heavy_senders,
    "place id est_readings total_readings",
    [(1, "c", 2, 4), (2, "B", 1, 4), (3, "a", 1, 4)],
    hourly_readings=make_feed(
        *(reading(id=wearer) for wearer in ("a", "B", "c", "c", "", "", ""))
    ),
)

register_example(
    ingest.audit_offset_gaps,
    "finding first_offset last_offset records",
    [("repeat", 6, 6, 2), ("gap", 7, 8, 2)],
    signal_messages=[
        *(make_broker_record(n, 0) for n in (9, 6, 6, 6, 5)),
        make_broker_record(20, 0, msg_partition=1),
    ],
)
register_example(
    ingest.broker_partition_load,
    "msg_partition records value_bytes load_factor",
    [(0, 2, 4, 4.0), (1, 0, 0, 0.0), (2, 0, 0, 0.0), (3, 0, 0, 0.0)],
    where="msg_date = '2024-03-10'",
    reading_messages=[
        *(make_broker_record(0, 0, msg_partition=n) for n in range(4)),
        *(make_broker_record(n, 24) for n in (1, 2)),
    ],
)
register_example(
    ingest.site_silences,
    "key_hex last_heard heard_again silent_hours",
    [("0a", timestamp_at(6), timestamp_at(13), 6), ("0a", timestamp_at(13), None, 90)],
    reading_messages=[
        *(make_broker_record(n, n, msg_key=b"\n") for n in (0, 6, 13)),
        make_broker_record(98, 98, msg_key=b"\x0b"),
        make_broker_record(103, 103),
    ],
)
register_example(
    ingest.message_field_census,
    "field json_type readings messages first_seen last_seen in_schema",
    [
        ("bpm", "number", 3, 2, timestamp_at(0), timestamp_at(2), True),
        ("BPM", "object", 1, 1, timestamp_at(2), timestamp_at(2), False),
    ],
    reading_messages=[
        make_broker_record(0, 0, {"bpm": 1}, {"bpm": NAN}),
        make_broker_record(1, 2, {"bpm": 2, "BPM": {"inner": 1}}),
    ],
)
register_example(
    ingest.triage_messages,
    "msg_offset status readings usable resent",
    [(0, "ok", 2, 1, False), (1, "ok", 2, 1, True), (2, "empty", 0, 0, False)]
    + [(3, "no_value", 0, 0, False), (4, "malformed", 0, 0, False)],
    reading_messages=[
        *(
            make_broker_record(n, 0, reading(bpm=1, steps=1), reading(bpm=1))
            for n in (0, 1)
        ),
        make_broker_record(2, 0),
        make_broker_record(3, 0, msg_value=b""),
        make_broker_record(4, 0, msg_value=b'[{}]],"x":[1'),
    ],
)
register_example(
    ingest.cast_failure_report,
    "null_values blanks nan_tokens unreadable usable top_unreadable",
    [(1, 1, 2, 2, 1, "1,5")],
    where="field = 'steps'",
    wire_readings=[
        {"steps": text} for text in (None, "", "NaN", '"NaN"', "1e20", "1,5", " 1e3 ")
    ],
)
register_example(
    ingest.sparse_threshold_sweep,
    "max_missing kept_nulls_only kept_blanks kept_all_tokens",
    [
        (limit, int(limit >= 8), int(limit >= 9), int(limit >= 11))
        for limit in range(12)
    ],
    wire_readings=[{"id": "", "age": "", "bmi": "NaN", "bpm": "fast"}],
)

register_example(
    store.compact_store_repeats,
    "doc_no copies",
    [(0, 2), (2, 1), (3, 1), (4, 1), (5, 1)],
    stored_readings=documents(
        document(written_at=timestamp_at(1)),
        document(),
        *[document(time=None), document(id="NaN")] * 2,
    ),
)
register_example(
    store.repair_store_labels,
    "doc_no age gender bmi changed",
    [
        (0, "<30", "X", None, True),
        (1, ">=30", "X", None, False),
        (2, "<30", "X", None, True),
    ]
    + [(3, "<30", "MALE", None, True)],
    stored_readings=documents(
        document(age="less30", gender="X"),
        document(age=">=30", gender="X"),
        document(age="NaN", bmi=""),
        document(id=""),
    ),
)
register_example(
    store.store_defect_report,
    "documents without_wearer without_time unfilled_measures old_age_spelling fractional_steps",
    [(3, 1, 1, 2, 1, 1)],
    stored_readings=documents(
        document(**ALL_MEASURES),
        document(id="", steps=1.5),
        document(time=None, age="less30"),
    ),
)
register_example(
    store.reconcile_feed_with_store,
    "feed_only store_only in_both feed_repeats store_repeats",
    [(1, 2, 1, 2, 0)],
    hourly_readings=make_feed(*map(reading, (0, 1, 1.2, 1.9))),
    stored_readings=documents(*map(document, (1, 2, 3))),
)
register_example(
    store.upsert_keyed_store,
    "time bpm steps action",
    [
        (timestamp_at(0), 61.0, 5.0, "updated"),
        (timestamp_at(1), None, None, "kept"),
        (timestamp_at(2), 70.0, None, "inserted"),
    ],
    hourly_readings=make_feed(
        reading(0, bpm=61.0), reading(0, bpm=NAN), reading(2, bpm=70.0)
    ),
    stored_readings=documents(document(0, bpm=60.0, steps=5.0), document(1)),
)
register_example(
    store.replace_wearer_days,
    "origin row_no",
    [("feed", 0), ("store", 1), ("store", 2)],
    hourly_readings=make_feed(reading(0, bpm=60.0, steps=1), reading(24, bpm=60.0)),
    stored_readings=documents(document(9), document(9, id="b"), document(24)),
)

# The quartiles of these step counts are 2 and 4, so the outlier limits are -4 and 10.
FEED_WITH_OUTLIER = make_feed(
    *(reading(steps=steps, age="x", bmi="y") for steps in (1, 2, 3, 4, 100, None))
)
register_example(
    cleaning.batch_statistics,
    "measure readings n mean q1 q3 lower_limit upper_limit",
    [("steps", 6, 5, 22.0, 2.0, 4.0, -4.0, 10.0), ("bpm", 6, 0, *[None] * 5)],
    where="measure IN ('steps', 'bpm')",
    hourly_readings=FEED_WITH_OUTLIER,
)
register_example(
    cleaning.batch_diagnostics,
    "readings steps_mean bpm_mean age_mode gender_mode bmi_donors",
    [(6, 4.0, 0.0, "x", "MALE", ["y"])],
    hourly_readings=FEED_WITH_OUTLIER,
)
register_example(
    cleaning.outlier_cap_audit,
    "reading_no measure original capped side zero_spread",
    [(4, "steps", 100.0, 10.0, "high", False)],
    hourly_readings=FEED_WITH_OUTLIER,
)
register_example(
    cleaning.cap_outliers_whole_table,
    "steps capped_fields",
    [(1.0, 0), (2.0, 0), (3.0, 0), (4.0, 0), (10.0, 1), (None, 0)],
    hourly_readings=FEED_WITH_OUTLIER,
)
register_example(
    cleaning.cleaning_impact_report,
    "kept capped filled mean_before mean_after",
    [(4, 1, 1, 22.0, 4.0)],
    where="measure = 'steps'",
    hourly_readings=FEED_WITH_OUTLIER,
)
register_example(
    cleaning.clean_by_stored_profile,
    "reading_no steps",
    [(0, 10.0), (1, 4.0), (2, 500.0)],
    hourly_readings=make_feed(reading(steps=500), reading(), reading(1, steps=500)),
    stored_readings=documents(
        *(document(steps=row["steps"]) for row in FEED_WITH_OUTLIER)
    ),
)
register_example(
    cleaning.clean_event_values,
    "clean_value action",
    [*((float(n), "kept") for n in range(1, 5)), (10.0, "capped"), (4.0, "filled")],
    events=[
        {"event_id": row["reading_no"], "value": row["steps"]}
        for row in FEED_WITH_OUTLIER
    ],
)
register_example(
    cleaning.fill_bmi_donor,
    "reading_no bmi was_missing donors",
    [(0, "<19", False, 1), (1, "<19", True, 1), (2, None, True, 0)],
    hourly_readings=make_feed(
        reading(bmi="<19"), reading(bmi="NaN"), reading(bmi="", batch_id=1)
    ),
)
register_example(
    cleaning.sensor_outage_batches,
    "batch_id measure readings present",
    [(0, "bpm", 40, 0), (1, "bpm", 40, 0), (1, "steps", 40, 4)],
    hourly_readings=make_feed(
        *(
            {
                **ALL_MEASURES,
                "bpm": None,
                "batch_id": n // 40,
                "steps": 1 if n < 44 else None,
            }
            for n in range(80)
        ),
        *[reading(id=None, **ALL_MEASURES)] * 30,
    ),
)
register_example(
    cleaning.measure_correlations,
    "measure_a measure_b pairs corr_observed corr_filled",
    [("bpm", "temperature", 2, -1.0, -0.5), ("bpm", "distance", 2, None, None)],
    where="measure_a = 'bpm' AND pairs > 0",
    hourly_readings=make_feed(
        *(reading(bpm=x, temperature=-x, distance=7.0) for x in (1.0, -1.0)),
        *(reading(**{name: x}) for x in (1.0, -1.0) for name in ("bpm", "temperature")),
    ),
)
register_example(
    cleaning.measure_correlations,
    "pairs corr_observed corr_filled",
    [(0, None, None)] * 10,
    hourly_readings=[],
)

register_example(
    estimates.fill_mean_with_fallback,
    "reading_no fill_value basis",
    [
        (3, 60.0, "wearer_hour"),
        (4, 70.0, "wearer"),
        (5, 80.0, "batch"),
        (6, 0.0, "zero"),
    ],
    where="measure = 'bpm'",
    hourly_readings=make_feed(
        *(reading(0, bpm=60.0), reading(1, bpm=80.0), reading(id="b", bpm=100.0)),
        *(reading(24.5), reading(2), reading(id=None), reading(id="c", batch_id=1)),
    ),
)
register_example(
    estimates.imputation_backtest,
    "basis scored mae rmse",
    [
        *((basis, 3, 2.0, math.sqrt(6)) for basis in ("table", "batch")),
        ("wearer", 2, 2.0, 2.0),
        ("wearer_hour", 0, None, None),
    ],
    where="measure = 'steps'",
    hourly_readings=make_feed(
        reading(0, steps=0), reading(1, steps=2), reading(id="b", steps=4)
    ),
)
register_example(
    estimates.fill_bpm_nearest_donor,
    "reading_no donor_no bpm steps_apart",
    [(2, 0, 90.0, 5), (3, 1, 60.0, 4), (4, None, None, None), (5, None, None, None)],
    hourly_readings=make_feed(
        *(reading(steps=20, bpm=90.0), reading(steps=10, bpm=60.0)),
        *(reading(steps=15), reading(steps=14), reading(), reading(id="b", steps=10)),
    ),
)
register_example(
    estimates.regress_missing_calories,
    "model calories_estimate",
    [("wearer", 13.0), ("overall", 13.0)],
    hourly_readings=make_feed(
        *(reading(steps=n, calories=2.0 * n + 3) for n in range(24)),
        *(reading(id="b", steps=n, calories=2.0 * n + 3) for n in range(23)),
        *(reading(id=wearer, steps=5) for wearer in "ab"),
    ),
)

register_example(
    streams.stream_quality_metrics,
    "messages malformed readings dropped_sparse dropped_keyless kept null_measures",
    [(3, 1, 3, 1, 1, 1, 3)],
    reading_messages=[
        make_broker_record(
            0,
            0,
            reading(bpm=1, steps=1),
            reading(bpm=1),
            reading(id="", **ALL_MEASURES),
        ),
        make_broker_record(1, 1),
        make_broker_record(2, 2, msg_value=None),
    ],
)
SIGNAL_RECORDS = [
    make_broker_record(0, 5, reading(bpm=60, steps=9), topic="heart"),
    make_broker_record(1, 1, reading(bpm=99), topic="heart"),
    make_broker_record(0, 5, reading(bpm=60, steps=9), topic="heart"),
    make_broker_record(0, 99, reading(0.5, temperature=-1), topic="sleep"),
    make_broker_record(0, 0, reading(steps=5), topic="Activity"),
]
register_example(
    streams.stream_join_signals,
    "time bpm temperature steps topics",
    [(timestamp_at(0), 60.0, -1.0, None, 2)],
    signal_messages=SIGNAL_RECORDS,
)
register_example(
    streams.route_topics_to_tables,
    "topic msg_offset bpm steps",
    [("heart", 0, 60.0, None), ("heart", 1, 99.0, None), ("sleep", 0, None, None)],
    signal_messages=SIGNAL_RECORDS,
)
FEED_WITH_CORRECTION = make_feed(
    reading(5, steps=100, bpm=80.0),
    reading(6, steps=7, bpm=60.0),
    reading(5, steps=1, batch_id=1),
)
register_example(
    streams.stream_hourly_vitals,
    "time readings bpm_mean total_steps total_calories",
    [(timestamp_at(5), 2, 80.0, 101, None), (timestamp_at(6), 1, 60.0, 7, None)],
    hourly_readings=FEED_WITH_CORRECTION,
)
register_example(
    streams.stream_sliding_activity,
    "window_start readings total_steps",
    [
        (timestamp_at(-18), 2, 101),
        *((timestamp_at(hours), 3, 108) for hours in (-12, -6, 0)),
        (timestamp_at(6), 1, 7),
    ],
    hourly_readings=FEED_WITH_CORRECTION,
)
register_example(
    streams.stream_upsert_daily_totals,
    "worn_hours total_steps total_calories replaced",
    [(2, 8, None, 1)],
    hourly_readings=FEED_WITH_CORRECTION,
)
register_example(
    streams.stream_wearer_status,
    "id last_time last_bpm last_bpm_time silent",
    [
        ("a", timestamp_at(9), 60.0, timestamp_at(8), False),
        ("b", timestamp_at(0), None, None, False),
    ]
    + [("c", timestamp_at(0), None, None, True)],
    hourly_readings=make_feed(
        *(
            reading(8, bpm=60.0),
            reading(9),
            reading(1, bpm=99.0, arrived_at=timestamp_at(30), batch_id=1),
        ),
        *(
            reading(id="b", arrived_at=timestamp_at(6)),
            reading(id="c", arrived_at=timestamp_at(5.99)),
        ),
    ),
)
register_example(
    streams.stream_bpm_alerts,
    "id bpm side",
    [("a", 63.1, "high"), ("a", 56.9, "low")],
    # The sample standard deviation of these 24 values is 1.02.
    stored_readings=documents(
        *(document(bpm=59.0 + n % 2 * 2) for n in range(24)),
        *(document(id="b", bpm=59.0 + n % 2 * 2) for n in range(23)),
    ),
    hourly_readings=make_feed(
        *(
            reading(id=wearer, bpm=bpm)
            for wearer in "ab"
            for bpm in (56.9, 57.0, 63.0, 63.1)
        )
    ),
)
register_example(
    streams.stream_running_mean_fill,
    "reading_no bpm",
    enumerate([0.0, 60.0, 60.0, 60.0, 90.0, 120.0, 75.0, 90.0]),
    hourly_readings=make_feed(
        reading(),
        *(
            reading(batch_id=1, **overrides)
            for overrides in ({"bpm": 60.0}, {}, {"id": "b"})
        ),
        *(reading(batch_id=2, bpm=90.0), reading(batch_id=2, id=None, bpm=120.0)),
        *(reading(batch_id=3), reading(batch_id=3, id=None)),
    ),
)
register_example(
    streams.stream_carry_labels,
    "reading_no age carried",
    [(0, None, 0), (1, "x", 0), (2, "x", 1), (3, None, 0)],
    hourly_readings=make_feed(
        reading(),
        reading(age="x"),
        reading(age="NaN", batch_id=7),
        reading(id="b", batch_id=7),
    ),
)
register_example(
    streams.stream_late_readings,
    "reading_no cutoff hours_behind",
    [(3, timestamp_at(6), 1)],
    hourly_readings=make_feed(
        reading(30), reading(0), reading(6, batch_id=1), reading(5, batch_id=1)
    ),
)
register_example(
    streams.stream_messages_to_dashboard,
    "date readings wearers total_steps total_calories bpm_mean",
    [
        (date_at_offset(0), 3, 2, 22.0, 0.0, 70.0),
        (date_at_offset(1), 1, 1, 1.0, 0.0, 50.0),
    ],
    reading_messages=[
        make_broker_record(9, 0, reading(0, bpm=1e300, steps=1000)),
        make_broker_record(
            1, 1, reading(1, bpm=60, steps=10), reading(1, id="b", bpm=80, age="x")
        ),
        make_broker_record(
            2, 30, reading(24, bpm=50, steps=1), reading(hour=24, bpm=50, steps=1)
        ),
        make_broker_record(3, 99, reading(0.5, bpm=70, steps=2)),
    ],
)
