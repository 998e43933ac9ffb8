"""Tests for recovering readings from synthetic, deliberately truncated messages."""

from itertools import accumulate

from pyspark.sql.functions import col

from tests import brute_force
from tests.support import (
    make_broker_records,
    make_df,
    rows,
    read_parquet_rows,
    write_tables,
)
from vitalsieve.functions.salvage import recover_truncated_readings
from vitalsieve.plans.ingest import salvage_cut_messages
from vitalsieve.schema import BROKER_RECORD_SCHEMA, FIELDS, LINEAGE_COLUMNS

OBJECTS = [
    ' [ {"id": "a}{]\\"\\\\", "bpm": -61.5e+1, "date": "2024-03-09"}',
    ' ,\n{"x": [{"y": [1, true, "z"]}, {}, false], "id" : 1.50, "steps": NaN, "age": null}',
    ',{"gender": "é≥😀\\u003c", "hour": 1E1}',
    ",{}",
]
FIRST_OBJECT_PREFIX = b'[{"id": "a"}'
UNRECOVERABLE_SUFFIXES = [
    *(
        b"]",
        b"] [",
        b"}",
        b" x",
        b"{",
        b",,",
        b", 1",
        b', "a',
        b", [",
        b", n",
        b",]",
        b"\xc3",
    ),
    *(
        b", {1",
        b", {,",
        b", {:",
        b', {"a" 1',
        b', {"a", ',
        b', {"a": 1 "',
        b', {"a": [}',
    ),
    *(
        b', {"a": 01',
        b', {"a": 1n',
        b', {"a": +',
        b', {"a": .',
        b', {"a": 1.e',
        b', {"a": e',
    ),
    *(
        b', {"a": Inf',
        b', {"a": tr ',
        b', {"a": "\\x',
        b', {"a": "\\uz',
        b', {"a": "\n',
    ),
    *(b', {"a": "\xff', b', {"a": "\xe0\x80', b', {"a": "\\\xc3', b', {"a": 1, n'),
]


def collect_recovered_readings(spark, values) -> dict:
    records = make_df(spark, make_broker_records(values), BROKER_RECORD_SCHEMA)
    recovered = rows(
        records.withColumn("readings", recover_truncated_readings(col("msg_value")))
    )
    return {row["msg_value"]: row["readings"] or [] for row in recovered}


def test_truncation_at_any_byte_recovers_exactly_the_complete_objects(spark):
    payload = ("".join(OBJECTS) + " ]").encode()
    readings = brute_force.parse_message(payload)
    end_offsets = list(accumulate(len(text.encode()) for text in OBJECTS))
    expected = {
        payload[:n]: readings[: sum(end <= n for end in end_offsets)]
        for n in range(len(payload))
    }
    assert collect_recovered_readings(spark, expected) == expected


def test_recovers_nothing_unless_payload_is_truncated_array_of_objects(spark):
    values = [
        None,
        b'{"x": {"id": "a"}',
        b"[" + FIRST_OBJECT_PREFIX,
        b"[1, " + FIRST_OBJECT_PREFIX[1:],
        b"x" + FIRST_OBJECT_PREFIX,
    ]
    values += [FIRST_OBJECT_PREFIX + suffix for suffix in UNRECOVERABLE_SUFFIXES]
    assert collect_recovered_readings(spark, values) == dict.fromkeys(values, [])


def test_job_writes_readings_recovered_from_large_truncated_message(spark, tmp_path):
    truncated = (
        "[" + '{"id": "a", "date": "2024-03-09", "hour": 7.5},' * 20_000 + '{"id": "b'
    )
    data_dir = write_tables(
        tmp_path / "data",
        reading_messages=make_broker_records([truncated, truncated + '"}]']),
    )
    result = salvage_cut_messages(spark, data_dir, str(tmp_path))
    written = read_parquet_rows(tmp_path / "salvaged")
    assert result.columns == [*LINEAGE_COLUMNS, *FIELDS, "time"]
    assert sorted(row["pos"] for row in written) == list(range(20_000))
    assert {(row["msg_offset"], row["id"], row["time"].hour) for row in written} == {
        (0, "a", 7)
    }
