"""Streams that are run again after more input has arrived. All messages are made up."""

import json
import time
from datetime import timedelta

import pytest
from pyspark import SparkContext
from pyspark.errors import StreamingQueryException

from tests.awkward_tables import make_edge_case_tables
from tests.statements import SQL_BY_JOB
from tests.support import (
    START,
    append_table_files,
    assert_matches_sql,
    make_broker_records,
    make_feed_rows,
    rows,
    get_selected_params,
    run_concurrently,
    read_parquet_rows,
    write_tables,
)
from vitalsieve import session
from vitalsieve.plans import streams
from vitalsieve.schema import BROKER_RECORD_SCHEMA
from vitalsieve.sources.tables import HISTORY, MESSAGES, SIGNALS, table_path
from vitalsieve.streaming import landing, signals
from vitalsieve.streaming.replay import InPlace

SOURCE_TABLE_BY_JOB = {
    streams.stream_screened_with_restart: MESSAGES,
    streams.stream_messages_to_dashboard: MESSAGES,
    streams.route_topics_to_tables: SIGNALS,
    streams.replay_history_to_store: HISTORY,
}
CASES = [(job, form) for job in SOURCE_TABLE_BY_JOB for form in ("folder", "file")]


def message(*wearers) -> str:
    usual = {"date": "2024-03-09", "hour": 1, "bpm": 60, "steps": 0}
    return json.dumps([{"id": str(wearer), **usual} for wearer in wearers])


def append_rows(form: str, folder, table: str, old: list[dict], new: list[dict]) -> str:
    if form == "folder":
        return append_table_files(folder, **{table: new})
    return write_tables(folder, **{table: old + new})


def make_in_place_source(spark, data_dir: str, table: str, output) -> InPlace:
    return InPlace(
        spark, table_path(data_dir, table), BROKER_RECORD_SCHEMA, str(output)
    )


@pytest.fixture(scope="module")
def resumptions(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("resumed")
    tables = make_edge_case_tables()

    def resume(case):
        job, form = case
        table = SOURCE_TABLE_BY_JOB[job]
        folder = root / f"{job.__name__}-{form}"
        first = tables[table][::2]
        second = tables[table][1::2]
        for old, new in (([], first), (first, second)):
            data_dir = append_rows(form, folder / "data", table, old, new)
            result = job(spark, data_dir, str(folder / "output"))
        assert_matches_sql(result, SQL_BY_JOB[job], data_dir)

    return run_concurrently(resume, get_selected_params(request, "case"))


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[0].__name__}-{case[1]}"
)
def test_a_run_that_resumes_with_more_input_equals_one_unbroken_run(resumptions, case):
    resumptions[case].result()


@pytest.mark.parametrize("form", ["folder", "file"])
def test_resumed_micro_batches_lose_no_row_and_a_folder_is_not_copied(
    spark, tmp_path, form
):
    records = make_broker_records(map(message, range(6)))
    output = tmp_path / "output"
    for old, new in (([], records[:3]), (records[:3], records[3:])):
        data_dir = append_rows(form, tmp_path / "data", MESSAGES, old, new)
        cleaned = streams.stream_clean_micro_batches(spark, data_dir, str(output))
    assert sorted(row["msg_offset"] for row in rows(cleaned)) == list(range(6))
    assert (output / "inbox").exists() == (form == "file")


def test_epochs_are_even_whatever_the_cores_or_a_stray_time(
    spark, tmp_path, monkeypatch
):
    records = make_broker_records(map(message, range(9)))
    records[0]["msg_time"] = START.replace(year=1970)
    data_dir = write_tables(tmp_path, reading_messages=records)
    for cores in (1, 16):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        cleaned = streams.stream_clean_micro_batches(spark, data_dir).orderBy(
            "msg_offset"
        )
        assert [row["epoch"] for row in rows(cleaned)] == [0, 0, 0, 1, 1, 1, 2, 2, 2]


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_clean_messages,
        streams.stream_clean_micro_batches,
        streams.stream_drop_resent,
    ],
    ids=lambda job: job.__name__,
)
def test_a_new_checkpoint_is_refused_by_a_store_of_one_epoch(spark, tmp_path, job):
    first, second = make_broker_records([message("old"), message("new")])
    data_dir = append_table_files(tmp_path / "data", reading_messages=[first])
    output = tmp_path / "output"
    job(spark, data_dir, str(output))
    append_table_files(data_dir, reading_messages=[second])

    (output / "checkpoint").rename(tmp_path / "lost")
    with pytest.raises(ValueError, match="another checkpoint"):
        job(spark, data_dir, str(output))
    assert [row["id"] for row in read_parquet_rows(output / "store")] == ["old"]

    (output / "checkpoint").mkdir(exist_ok=True)
    (tmp_path / "lost").replace(output / "checkpoint")
    assert sorted(row["id"] for row in rows(job(spark, data_dir, str(output)))) == [
        "new",
        "old",
    ]


def test_a_first_arrival_survives_a_horizon_however_late_it_is(spark, tmp_path):
    for wearer, days_behind in (("timely", 0), ("late", 10)):
        records = make_broker_records(
            [message(wearer)], msg_time=START - timedelta(days_behind)
        )
        data_dir = append_table_files(tmp_path / "data", reading_messages=records)
        playback = make_in_place_source(spark, data_dir, MESSAGES, tmp_path)
        store = playback.run(
            lambda *inputs: landing.distinct_readings_job(*inputs, "7 days")
        )
    assert sorted(row["id"] for row in rows(store)) == ["late", "timely"]


def test_state_beyond_the_horizon_is_dropped(spark, tmp_path):
    for wearers in (range(50), ["later"]):
        records = make_broker_records([message(*wearers)])
        data_dir = append_table_files(tmp_path / "data", reading_messages=records)
        stream = make_in_place_source(spark, data_dir, MESSAGES, tmp_path).stream()
        query = landing.distinct_readings_job(
            stream, str(tmp_path), "100 milliseconds"
        ).drain()
        time.sleep(0.2)
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_routing_remembers_one_key_per_record(spark, tmp_path):
    records = make_broker_records([message(*range(20))] * 3, topic="heart")
    data_dir = append_table_files(tmp_path / "data", signal_messages=records * 2)
    job = signals.routing_job(
        make_in_place_source(spark, data_dir, SIGNALS, tmp_path).stream(), str(tmp_path)
    )
    [state] = job.drain().lastProgress.stateOperators
    assert (state.numRowsTotal, job.result().count()) == (3, 60)


def test_a_backlog_is_taken_in_steps_of_whole_batches(spark, tmp_path):
    limited = spark.newSession()
    limited.conf.set(session.STEP_ROWS, 4)
    readings = make_feed_rows(
        {"batch_id": n // 2, "age": None if n else "<30"} for n in range(12)
    )
    for share in (1, 0):
        data_dir = append_table_files(
            tmp_path / "data", hourly_readings=readings[share::2]
        )
    streams.stream_carry_labels(limited, data_dir, str(tmp_path))
    written = {
        row["reading_no"]: (row["epoch"], row["age"])
        for row in read_parquet_rows(tmp_path / "store")
    }
    assert written == {n: (n // 4, "<30") for n in range(12)}


@pytest.mark.parametrize("straggler", [1, 2])
def test_rows_of_a_batch_that_is_already_done_are_refused(spark, tmp_path, straggler):
    first, second = make_feed_rows(
        [{"batch_id": 2, "age": "<30"}, {"batch_id": straggler}]
    )
    data_dir = append_table_files(tmp_path / "data", hourly_readings=[first])
    streams.stream_carry_labels(spark, data_dir, str(tmp_path))
    append_table_files(data_dir, hourly_readings=[second])
    with pytest.raises(
        StreamingQueryException, match=f"batch {straggler} arrived after batch 2"
    ):
        streams.stream_carry_labels(spark, data_dir, str(tmp_path))
    assert len(read_parquet_rows(tmp_path / "store")) == 1
