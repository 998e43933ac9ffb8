"""Tests that batch jobs write complete output tables and are idempotent."""

import json
import math
from collections import Counter
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit

from tests.awkward_tables import MISSING_VALUES, make_edge_case_tables
from tests.statements import SQL_BY_JOB
from tests.support import (
    START,
    assert_matches_sql,
    date_at_offset,
    make_feed_rows,
    make_df,
    get_physical_plan,
    rows,
    read_parquet_rows,
    write_tables,
)
from vitalsieve.maintenance import extracts, repairs
from vitalsieve.plans import cleaning, ingest, series, store
from vitalsieve.sources import files
from vitalsieve.sources.stores import EpochTable, PartitionedTable, write_table
from vitalsieve.sources.tables import read_store

TABLES = make_edge_case_tables()


@pytest.mark.parametrize(
    "job",
    [
        store.upsert_keyed_store,
        store.replace_wearer_days,
        cleaning.clean_batches_to_store,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_dir, str(tmp_path)), SQL_BY_JOB[job], awkward_dir
    )


def test_upsert_preserves_documents_with_proleptic_gregorian_dates(spark, tmp_path):
    days = [date(1, 1, 8), date(1582, 10, 10)]
    documents = [
        {
            "doc_no": n,
            "id": "b",
            "date": day,
            "hour": 0.0,
            "time": datetime(*day.timetuple()[:3]),
        }
        for n, day in enumerate(days)
    ]
    readings = make_feed_rows({"date": day, "bpm": 60.0} for day in days)
    data_dir = write_tables(
        tmp_path, stored_readings=documents, hourly_readings=readings
    )
    job = store.upsert_keyed_store
    assert_matches_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


def test_initial_load_and_upsert_each_shuffle_once(spark, awkward_dir, monkeypatch):
    def capture_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    original_write = DataFrameWriter.parquet
    plans = []
    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    store.upsert_keyed_store(spark, awkward_dir)
    assert [plan.count("Exchange") for plan in plans] == [1, 1]


def test_upsert_avoids_small_files_in_date_partitions(spark, tmp_path):
    no_aqe_spark = spark.newSession()
    num_days = 10
    num_tasks = 4
    no_aqe_spark.conf.set("spark.sql.adaptive.enabled", False)
    no_aqe_spark.conf.set("spark.sql.shuffle.partitions", num_tasks)
    readings = make_feed_rows(
        {"id": f"w{n}", "date": date_at_offset(n % num_days)} for n in range(400)
    )
    data_dir = write_tables(tmp_path, stored_readings=[], hourly_readings=readings)
    assert (
        store.upsert_keyed_store(no_aqe_spark, data_dir, str(tmp_path)).count() == 400
    )
    assert (
        num_days
        <= len(list(tmp_path.glob("store/date=*/*.parquet")))
        < num_days + num_tasks
    )


def test_upsert_handles_null_keys_duplicates_and_unordered_changes(any_spark, tmp_path):
    defaults = {"time": START.replace(hour=1), "bpm": 99.0, "age": "<30"}
    ids = ["hot", "tied", "unordered", "alone", None]
    documents = [
        {"doc_no": n, "id": wearer, **defaults} for n, wearer in enumerate(ids)
    ]
    documents.append({"doc_no": 9, "id": "timeless"})
    documents += [
        {**defaults, "doc_no": n, "id": "rewritten", "bpm": float(n)}
        for n in range(10, 30)
    ]
    readings = make_feed_rows(
        [
            *({"id": "hot", "bpm": float(n)} for n in range(30)),
            {"id": "hot", "bpm": math.nan, "age": ""},
            {
                "id": "tied",
                "arrived_at": START,
                "reading_no": 0,
                "bpm": 70.0,
                "age": "<30",
            },
            {
                "id": "tied",
                "arrived_at": START,
                "reading_no": 0,
                "bpm": 60.0,
                "age": ">=30",
            },
            {"id": "unordered", "arrived_at": None, "reading_no": None, "bpm": 50.0},
            *[{"id": "new"}] * 10,
            {"id": None, "bpm": 1.0},
            {"id": "alone", "date": None, "bpm": 1.0},
        ]
    )
    data_dir = write_tables(
        tmp_path, stored_readings=documents * 2, hourly_readings=readings * 2
    )
    merged = store.upsert_keyed_store(any_spark, data_dir).select(
        "id", "bpm", "age", "action"
    )
    assert sorted(merged.collect()) == [
        ("alone", 99.0, "<30", "kept"),
        ("hot", 29.0, "<30", "updated"),
        ("new", None, None, "inserted"),
        ("rewritten", 29.0, "<30", "kept"),
        ("tied", 70.0, ">=30", "updated"),
        ("unordered", 50.0, "<30", "updated"),
    ]


def test_replace_backs_up_old_partition_and_leaves_others_unchanged(spark, tmp_path):
    schema = "x int, batch int"
    table = PartitionedTable(spark, str(tmp_path), schema, "batch")
    table.replace(make_df(spark, [{"x": x, "batch": x % 2} for x in range(4)], schema))
    other_files = set((tmp_path / "batch=0").iterdir())
    table.replace(make_df(spark, [{"x": 9, "batch": 1}], schema))
    assert sorted(row["x"] for row in rows(table.read())) == [0, 2, 9]
    assert set((tmp_path / "batch=0").iterdir()) == other_files
    [backup_dir] = tmp_path.glob("_replaced/*/batch=1")
    assert sorted(row["x"] for row in read_parquet_rows(backup_dir)) == [1, 3]


@pytest.mark.parametrize(
    ("moves_survived", "expected"), [(0, [0, 1]), (2, [10, 11]), (5, [10, 11])]
)
def test_interrupted_partition_replacement_is_atomic(
    spark, tmp_path, monkeypatch, moves_survived, expected
):
    def open_table():
        return PartitionedTable(
            spark, str(tmp_path / "table"), "id bigint, batch bigint", "batch"
        )

    def make_batches(start_id):
        return spark.range(start_id, start_id + 2).withColumn("batch", col("id") % 2)

    def move_or_crash(*args):
        if next(move_counter) == moves_survived:
            raise OSError("made-up crash")
        original_move(*args)

    open_table().replace(make_batches(0))
    original_move, move_counter = files.move, count()
    monkeypatch.setattr(files, "move", move_or_crash)
    with pytest.raises(OSError, match="made-up crash"):
        open_table().replace(make_batches(10))
    assert sorted(row["id"] for row in rows(open_table().read())) == expected


def test_new_checkpoint_cannot_overwrite_existing_store(spark, tmp_path):
    table = EpochTable(spark, str(tmp_path), "id bigint")
    for epoch in (0, 1, 1):
        table.append(spark.range(3), epoch)
    with pytest.raises(ValueError, match="another checkpoint"):
        table.append(spark.range(1), 0)
    assert (table.epochs(), table.rows().count()) == ([0, 1], 6)


def test_write_table_fails_if_directory_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), str(tmp_path))


def test_deduplication_and_label_repair_are_idempotent(spark, awkward_dir):
    documents = read_store(spark, awkward_dir)
    second_pass = repairs.deduplicate_store(
        repairs.deduplicate_store(documents).drop("copies")
    )
    assert {row["copies"] for row in rows(second_pass)} == {1}
    second_pass = repairs.repair_labels(
        repairs.repair_labels(documents).drop("changed")
    )
    assert {row["changed"] for row in rows(second_pass)} == {False}


def test_dead_letters_preserve_raw_payload(spark, awkward_dir, tmp_path):
    triaged = rows(ingest.triage_messages(spark, awkward_dir, str(tmp_path)))
    rejected_offsets = {
        row["msg_offset"]
        for row in triaged
        if row["status"] in ("no_value", "malformed")
    }
    payloads = {
        record["msg_offset"]: record["msg_value"]
        for record in TABLES["reading_messages"]
    }
    dead_letters = {
        row["msg_offset"]: row["msg_value"]
        for row in read_parquet_rows(tmp_path / "dead_letters")
    }
    assert rejected_offsets and dead_letters == {
        offset: payloads[offset] for offset in rejected_offsets
    }


def test_rejected_readings_are_quarantined_unmodified(spark, awkward_dir, tmp_path):
    validated = rows(ingest.validate_wire_readings(spark, awkward_dir, str(tmp_path)))
    quarantine = read_parquet_rows(tmp_path / "quarantine")
    written_counts = Counter(row["verdict"] for row in quarantine)
    assert written_counts.keys() == {"sparse", "no_key"}
    written_counts["ok"] = len(read_parquet_rows(tmp_path / "typed"))
    assert written_counts == Counter(row["verdict"] for row in validated)
    for row in quarantine:
        assert row["original"] in TABLES["wire_readings"]


def test_record_header_and_malformed_counts_reconcile_with_csv_export(
    spark, awkward_dir, tmp_path
):
    record_count = ingest.load_history_csv(spark, awkward_dir, str(tmp_path)).count()
    lines = TABLES["history_lines"]
    malformed = read_parquet_rows(tmp_path / "quarantine")
    header_count = sum(line["line_text"].startswith(",id,date,") for line in lines)
    assert len(malformed) == 5 and all(line in lines for line in malformed)
    assert record_count + header_count + len(malformed) == len(lines)


def test_drop_sparse_columns_writes_all_records_with_retained_columns(
    spark, awkward_dir, tmp_path
):
    report = rows(
        ingest.drop_sparse_columns(spark, awkward_dir, str(tmp_path)).sort("column_no")
    )
    written = read_parquet_rows(tmp_path / "records")
    assert list(written[0]) == [
        column["column_name"] for column in report if column["kept"]
    ]
    assert len(written) == report[0]["records"]


def test_exported_documents_are_strict_json(spark, awkward_dir, tmp_path):
    store.export_store_documents(spark, awkward_dir, str(tmp_path))
    json_files = (tmp_path / "collection").rglob("*.json")
    lines = [line for file in json_files for line in file.read_bytes().splitlines()]
    doc_numbers = [
        json.loads(line, parse_constant=pytest.fail)["doc_no"] for line in lines
    ]
    assert sorted(doc_numbers) == sorted(
        document["doc_no"] for document in TABLES["stored_readings"]
    )


def test_stratified_sample_selects_five_percent_of_each_cohort(
    any_spark, awkward_dir, tmp_path
):
    cohort_by_doc = {
        document["doc_no"]: tuple(
            None if document.get(name) in MISSING_VALUES else document[name]
            for name in ("age", "gender")
        )
        for document in TABLES["stored_readings"]
    }
    sizes = Counter(cohort_by_doc.values())
    result = rows(store.sample_store_by_cohort(any_spark, awkward_dir, str(tmp_path)))
    sample_weights = {row["doc_no"]: row["weight"] for row in result if row["chosen"]}

    assert sorted(row["doc_no"] for row in result) == sorted(cohort_by_doc)
    assert all(
        row["cohort_size"] == sizes[cohort_by_doc[row["doc_no"]]] for row in result
    )
    assert Counter(map(cohort_by_doc.get, sample_weights)) == {
        c: math.ceil(n / 20) for c, n in sizes.items()
    }
    assert sum(sample_weights.values()) == pytest.approx(len(result))
    assert {
        row["doc_no"]: row["weight"] for row in read_parquet_rows(tmp_path / "sample")
    } == sample_weights


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    documents = spark.range(40_000).select(
        col("id").alias("doc_no"), lit("x").alias("age")
    )

    def sample_doc_numbers(df, seed):
        result = extracts.stratified_sample(df, strata=("age",), seed=seed)
        return {row.doc_no for row in result.filter("chosen").collect()}

    baseline = sample_doc_numbers(documents, seed=1)
    assert sum(doc_no < 20_000 for doc_no in baseline) == pytest.approx(1_000, abs=100)
    assert sample_doc_numbers(documents.repartition(7), seed=1) == baseline
    assert len(sample_doc_numbers(documents, seed=2) & baseline) < 200


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(series.stuck_sensor_runs(spark, sample_dir))
    scan = next(line for line in plan.splitlines() if "FileScan" in line)
    assert "LessThan(hour,24.0)" in scan and "IsNotNull(date)" in scan
    assert "calories" not in scan and "gender" not in scan
