"""Streaming jobs across crashes, restarts and late arrivals. All messages are made up."""

import json
import re
from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from tests import brute_force
from tests.statements import SQL_BY_JOB
from tests.support import (
    START,
    append_table_files,
    assert_matches_sql,
    assert_same_rows,
    make_broker_records,
    make_feed_rows,
    make_df,
    rows,
    run_sql,
    get_selected_params,
    run_concurrently,
    read_parquet_rows,
    write_tables,
)
from vitalsieve.plans import series, streams, streams_sql
from vitalsieve.plans.shared_sql import FIELD_LIST, WEARER_FEED, parse_message_readings
from vitalsieve.schema import BROKER_RECORD_SCHEMA, LINEAGE_COLUMNS
from vitalsieve.sources.stores import KeyedTable
from vitalsieve.sources.tables import MESSAGES, table_path
from vitalsieve.streaming import landing
from vitalsieve.streaming.replay import InPlace
from vitalsieve.streaming.signals import TOPIC_MEASURES

JOBS_THAT_WRITE_PER_EPOCH = [
    streams.replay_history_to_store,
    streams.stream_messages_to_dashboard,
    streams.stream_drop_resent,
    streams.stream_quality_metrics,
    streams.route_topics_to_tables,
    streams.stream_join_signals,
    streams.stream_hourly_vitals,
    streams.stream_sliding_activity,
    streams.stream_upsert_daily_totals,
    streams.stream_wearer_status,
    streams.stream_wear_sessions,
    streams.stream_running_mean_fill,
    streams.stream_carry_labels,
    streams.stream_late_readings,
    streams.stream_bpm_alerts,
]


def make_message(**fields) -> str:
    usual = {"id": "a", "date": "2024-03-09", "hour": 1, "bpm": 60, "steps": 0}
    return json.dumps([{**usual, **fields}])


@contextmanager
def crash_after_writing(fatal_epoch: int):
    """Jobs built meanwhile die once they have written that epoch, before it is committed."""
    for_each_batch = DataStreamWriter.foreachBatch

    def with_crash(writer, handle):
        def handle_and_crash(batch, epoch):
            handle(batch, epoch)
            if epoch == fatal_epoch:
                raise RuntimeError("made-up crash")

        return for_each_batch(writer, handle_and_crash)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataStreamWriter, "foreachBatch", with_crash)
        yield


def run_with_crash(job, *arguments, fatal_epoch: int):
    with crash_after_writing(fatal_epoch), pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        job(*arguments)
    return job(*arguments)


@pytest.fixture(scope="module")
def recoveries(request, spark, awkward_dir, tmp_path_factory):
    jobs = get_selected_params(request, "job")
    outputs = {job: str(tmp_path_factory.mktemp(job.__name__)) for job in jobs}
    with crash_after_writing(1):
        crashes = run_concurrently(
            lambda job: job(spark, awkward_dir, outputs[job]), jobs
        )

    def recover(job):
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            crashes[job].result()
        assert_matches_sql(
            job(spark, awkward_dir, outputs[job]), SQL_BY_JOB[job], awkward_dir
        )

    return run_concurrently(recover, jobs)


@pytest.mark.parametrize("job", JOBS_THAT_WRITE_PER_EPOCH, ids=lambda job: job.__name__)
def test_a_crash_between_write_and_commit_loses_and_repeats_nothing(recoveries, job):
    recoveries[job].result()


def test_the_cleaner_takes_only_new_files_and_survives_a_lost_commit(spark, tmp_path):
    records = make_broker_records(
        [make_message(id="first"), "[{", make_message(id="second")]
    )
    data_dir = append_table_files(tmp_path / "data", reading_messages=records[:2])
    output = tmp_path / "out"
    assert streams.stream_clean_messages(spark, data_dir, str(output)).count() == 1

    for commit in (output / "checkpoint" / "commits").iterdir():
        commit.unlink()
    append_table_files(data_dir, reading_messages=records[2:])
    cleaned = rows(streams.stream_clean_messages(spark, data_dir, str(output)))
    assert sorted(row["id"] for row in cleaned) == ["first", "second"]


def test_the_landed_feed_is_numbered_in_order_and_feeds_other_jobs(
    spark, awkward_dir, tmp_path
):
    output = str(tmp_path / "landed")
    feed = run_with_crash(
        streams.stream_land_feed, spark, awkward_dir, output, fatal_epoch=1
    )
    numbered = f"""SELECT
        row_number() OVER (ORDER BY msg_time, topic, msg_partition, msg_offset, pos) - 1
        AS reading_no, msg_time AS arrived_at, {FIELD_LIST} FROM {parse_message_readings(MESSAGES)}"""
    assert_matches_sql(feed.drop("batch_id"), numbered, awkward_dir)
    assert {row["batch_id"] for row in rows(feed)} == {0, 1}

    copy = write_tables(tmp_path / "copy", hourly_readings=rows(feed))
    for job in (streams.stream_carry_labels, series.wear_gaps):
        assert_matches_sql(job(spark, output), SQL_BY_JOB[job], copy)


def test_a_finished_replay_adds_nothing_when_run_again(spark, awkward_dir, tmp_path):
    for _ in range(2):
        result = streams.stream_screened_with_restart(spark, awkward_dir, str(tmp_path))
    assert len([*(tmp_path / "checkpoint" / "commits").glob("[0-9]")]) == 2
    assert_matches_sql(result, streams_sql.SCREENED_READINGS, awkward_dir)


def test_each_micro_batch_is_cleaned_and_reported_by_its_own_statistics(
    spark, tmp_path
):
    def busy(level):
        values = [level + n for n in range(20)] + [None, 100 * level]
        return [
            make_message(bpm=x, calories=x, distance=1, age=">=30" if x else "")
            for x in values
        ]

    # The middle third of the recording holds no reading at all.
    records = make_broker_records([*busy(60), *["[]", "garbage"] * 11, *busy(90)])
    data_dir = write_tables(tmp_path / "data", reading_messages=records)
    job = streams.stream_clean_micro_batches
    result = rows(run_with_crash(job, spark, data_dir, str(tmp_path), fatal_epoch=0))
    screened = run_sql(streams_sql.SCREENED_READINGS, data_dir).to_pylist()
    reports = {
        report["epoch"]: report for report in read_parquet_rows(tmp_path / "report")
    }

    assert {epoch: report["readings"] for epoch, report in reports.items()} == {
        0: 22,
        1: 0,
        2: 22,
    }
    for epoch in (0, 2):
        expected = brute_force.clean_group(
            [r for r in screened if r["msg_offset"] // 22 == epoch]
        )
        own = [
            {name: row[name] for name in expected[0]}
            for row in result
            if row["epoch"] == epoch
        ]
        assert_same_rows(own, expected)
        assert reports[epoch]["age_mode"] == ">=30"
        assert reports[epoch]["bpm_mean"] == pytest.approx(
            sum(row["bpm"] for row in own) / 22
        )


def test_busy_micro_batches_are_capped_at_fences_within_the_rank_error(
    spark, larger_dir, tmp_path
):
    cleaned = streams.stream_clean_micro_batches(
        spark, larger_dir, str(tmp_path)
    ).toArrow()
    raw = run_sql(streams_sql.SCREENED_READINGS, larger_dir).to_pandas()
    both = raw.merge(
        cleaned.to_pandas(), on=list(LINEAGE_COLUMNS), suffixes=("", "_cleaned")
    )
    assert len(both) == len(raw) == len(cleaned) and both.epoch.nunique() == 3

    for report in read_parquet_rows(tmp_path / "report"):
        batch = both[both.epoch == report["epoch"]]
        for name in ("calories", "distance", "steps"):
            lower, upper = report[f"{name}_limits"].values()
            spread = (upper - lower) / 7
            values = batch[name].dropna()
            for share, quartile in (
                (0.25, lower + 3 * spread),
                (0.75, upper - 3 * spread),
            ):
                assert (values < quartile - 1e-9).mean() <= share + 0.01
                assert (values <= quartile + 1e-9).mean() >= share - 0.01
            capped = batch[name].clip(lower, upper)
            assert [*batch[f"{name}_cleaned"]] == pytest.approx(
                [*capped.fillna(capped.mean())]
            )


def test_both_stores_receive_the_same_cleaned_readings(spark, awkward_dir):
    both = streams.broker_to_external_stores(spark, awkward_dir)
    for store in ("json", "parquet"):
        readings = both.filter(both.store == store).drop("store", "epoch")
        assert_matches_sql(readings, streams_sql.CLEANED_MESSAGES, awkward_dir)


def test_the_preview_prints_every_micro_batch(spark, tmp_path, capsys):
    records = make_broker_records([make_message(id="early"), make_message(id="late")])
    data_dir = write_tables(tmp_path, reading_messages=records)
    sizes = streams.console_preview_stream(spark, data_dir, cleaned=False)
    printed = capsys.readouterr().out
    assert (
        printed.index("early")
        < printed.index("Micro-batch 1: 1 rows")
        < printed.index("late")
    )
    assert sorted(map(tuple, sizes.collect())) == [("vitals", 1, 0), ("vitals", 1, 1)]


@pytest.mark.parametrize("horizon", [None, "7 days"])
def test_a_repeat_after_a_restart_is_dropped_however_it_is_spelled(
    spark, tmp_path, horizon
):
    records = make_broker_records(
        [
            make_message(calories=0),
            make_message(calories="-0.0"),
            make_message(calories=1),
        ]
    )
    for delivery in (records[:1], records[1:]):
        data_dir = append_table_files(tmp_path / "data", reading_messages=delivery)
        playback = InPlace(
            spark, table_path(data_dir, MESSAGES), BROKER_RECORD_SCHEMA, str(tmp_path)
        )
        store = playback.run(
            lambda *inputs: landing.distinct_readings_job(*inputs, horizon)
        )
    assert sorted(row["calories"] for row in rows(store)) == [0.0, 1.0]


def test_a_started_job_follows_its_source_until_stopped(spark, tmp_path):
    data_dir = append_table_files(
        tmp_path / "data", reading_messages=make_broker_records([make_message()])
    )
    playback = InPlace(
        spark, table_path(data_dir, MESSAGES), BROKER_RECORD_SCHEMA, str(tmp_path)
    )
    job = landing.archive_job(playback.stream(), playback.output)
    query = job.start("1 second")
    try:
        query.processAllAvailable()
        assert query.isActive and job.result().count() == 1
    finally:
        query.stop()


def test_a_late_reading_joins_two_sessions(spark, tmp_path):
    readings = make_feed_rows(
        {"hour": hour, "steps": 1} for hour in (0.0, 6.0, 10.0, 3.0)
    )
    for delivery, sizes in ((readings[:3], [1, 1, 1]), (readings[3:], [3, 1])):
        data_dir = append_table_files(tmp_path / "data", hourly_readings=delivery)
        sessions = streams.stream_wear_sessions(spark, data_dir, str(tmp_path))
        found = rows(sessions.orderBy("first_time"))
        assert [session["total_steps"] for session in found] == sizes
    assert found[0]["last_time"] == START + timedelta(hours=6)


def test_timely_and_late_readings_together_are_the_feed(spark, awkward_dir, tmp_path):
    streams.stream_late_readings(spark, awkward_dir, str(tmp_path))
    timely = read_parquet_rows(tmp_path / "store")
    late = read_parquet_rows(tmp_path / "late")
    expected = run_sql(f"SELECT reading_no FROM {WEARER_FEED} ORDER BY 1", awkward_dir)
    assert timely and late
    assert sorted(row["reading_no"] for row in timely + late) == expected[0].to_pylist()


def test_each_topic_gets_a_table_with_only_its_measures(spark, awkward_dir, tmp_path):
    streams.route_topics_to_tables(spark, awkward_dir, str(tmp_path))
    for topic, measures in TOPIC_MEASURES.items():
        table = read_parquet_rows(tmp_path / topic)
        assert {row["topic"] for row in table} == {topic}
        assert list(table[0]) == [*LINEAGE_COLUMNS, "id", "time", *measures, "epoch"]


def test_a_keyed_table_reads_the_same_across_snapshots_and_retries(spark, tmp_path):
    schema = "key string, n int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], snapshot_every=2)
    epochs = [
        ({"a": 1, "b": 1, None: 1}, []),
        ({"a": 2}, ["b"]),
        ({"b": 3}, [None]),
        ({}, []),
    ]
    expected = {}
    for epoch, (changes, removals) in enumerate(epochs):
        changed = make_df(
            spark, [{"key": key, "n": n} for key, n in changes.items()], schema
        )
        removed = make_df(spark, [{"key": key} for key in removals], "key string")
        for _ in range(2):
            table.upsert(changed, epoch, removed)
        assert dict(table.read(before=epoch).collect()) == expected
        expected = {
            key: n for key, n in {**expected, **changes}.items() if key not in removals
        }
        assert dict(table.read().collect()) == expected
    assert table.snapshots.epochs() == [1, 3]


def test_a_large_keyed_table_is_not_rewritten_for_a_trickle_of_changes(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, n bigint", ["id"], snapshot_every=1
    )
    for epoch, size in enumerate([20_000, 1, 1, 1, 1]):
        table.upsert(
            spark.range(size).withColumn("n", xxhash64("id", lit(epoch))), epoch
        )
    assert table.snapshots.size_in_bytes() < 2.5 * table.changes.size_in_bytes()
    assert table.read().count() == 20_000


def test_under_a_trickle_a_reader_opens_a_bounded_number_of_epochs(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id bigint, n bigint", ["id"], snapshot_every=2
    )
    for epoch, size in enumerate([20_000, *[1] * 8]):
        changed = spark.range(size).withColumn("n", xxhash64("id", lit(epoch)))
        table.upsert(changed, epoch, spark.range(epoch, epoch + 1) if epoch else None)
    opened = {
        re.search(r"\w+/epoch=\d+", path)[0] for path in table.read().inputFiles()
    }
    assert len(opened) == 3 and {"merges/epoch=7", "changes/epoch=8"} < opened
    assert table.read().count() == 20_000 - 8


def test_a_trigger_with_one_wearer_reads_one_bucket_of_the_memory(spark, tmp_path):
    readings = make_feed_rows({"id": str(n), "age": f"age {n}"} for n in range(200))
    data_dir = append_table_files(tmp_path / "data", hourly_readings=readings)
    streams.stream_carry_labels(spark, data_dir, str(tmp_path))

    # All other buckets are corrupted on purpose, so that opening any of them would fail.
    buckets = list(tmp_path.glob("memory/changes/epoch=0/bucket=*/*.parquet"))
    for file in buckets:
        if "7" not in {row["id"] for row in read_parquet_rows(file)}:
            file.write_text("not a table")
    append_table_files(
        data_dir, hourly_readings=make_feed_rows([{"id": "7", "batch_id": 1}])
    )
    filled = streams.stream_carry_labels(spark, data_dir, str(tmp_path))
    [carried] = rows(filled.filter("carried > 0"))
    assert len(buckets) > 20 and carried["age"] == "age 7"
