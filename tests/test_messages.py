"""Tests for JSON message parsing and packing. The corrupted messages are synthetic."""

import json
import random
from itertools import groupby

from pyspark.sql.functions import array_size, col, inline

from tests import brute_force
from tests.support import assert_same_rows, make_broker_records, make_df, rows, run_sql
from vitalsieve.functions.messages import (
    infer_message_field_types,
    parse_message_readings,
)
from vitalsieve.operators.ordering import integer_levels
from vitalsieve.operators.packing import (
    to_broker_records,
    pack_by_size,
    unpack_messages,
)
from vitalsieve.operators.screening import get_timed_readings
from vitalsieve.plans.ingest import pack_chunked_messages
from vitalsieve.plans.shared_sql import FEED
from vitalsieve.schema import BROKER_RECORD_SCHEMA, FIELDS
from vitalsieve.sources.tables import read_feed

MALFORMED_MESSAGES = [
    *(None, b"", b" ", b"null", b"7", b'"text"', b"plain text", b'[{"id": "\xff"}]'),
    *(b'[{"id": "a"}', b'[{"id": "a"}, {"id', b'[{"id": "a"},]', b"[{'id': 'a'}]"),
    *(b"[1, 2]", b"[null]", b"[{}, 3]", b"[[{}]]", b'[{"bpm": Infinity}]'),
    *(b"[{}] x", b"[{}][{}]", b"{}, {}", b"[{}], [{}]", b"[{}]]", b"[{}], null]"),
    *(b'[{"id": "a\t, "bpm": 60}]', b'{"id": 1.7+}', b'{"id": 017}'),
    *(
        b'[{}]],"x":[1',
        b'[{}]],"ended":true} junk',
        b'[{}],"x":[{}]',
        b'[{}],"message":[{}]',
    ),
    *(b"[{}]}}", b"[{}]}} junk", b'[{}]},"x":{"y":1', b'{}],"message":[{}', b'""'),
]
WELL_FORMED_MESSAGES = {
    b"[]": 0,
    b" {} ": 1,
    b'\n[{"bpm": NaN}, {"id": {"deep": [1]}}]\n': 2,
    b'[{"id": "Infinity \\" ]"}]': 1,
}


def records(spark, values):
    return make_df(spark, make_broker_records(values), BROKER_RECORD_SCHEMA)


def test_parser_accepts_only_array_of_objects_or_single_object(spark):
    expected = {**dict.fromkeys(MALFORMED_MESSAGES), **WELL_FORMED_MESSAGES}
    sizes = array_size(parse_message_readings(col("msg_value")))
    actual = rows(records(spark, expected).withColumn("size", sizes))
    assert {row["msg_value"]: row["size"] for row in actual} == expected


def test_parser_matches_python_reference_on_fuzzed_messages(spark):
    valid_messages = [
        b'[{"id": "a", "date": "2024-03-09", "bpm": 61.5}, {"steps": "12", "bpm": NaN, "x": [{}]}]',
        b'{"id": 17, "hour": -1e1, "bmi": "\\u003c19", "calories": "1.5"}',
        b"[{}, {}]",
    ]
    tokens = [
        *(bytes([byte]) for byte in b'[]{}",:\\ \n\t\x00\xff-+.e019'),
        b"null",
        b"NaN",
        b"",
    ]
    rng, messages = random.Random(5), set()
    while len(messages) < 20_000:
        message = rng.choice(valid_messages)
        for _ in range(rng.randint(1, 3)):
            pos = rng.randint(0, len(message))
            message = (
                message[:pos] + rng.choice(tokens) + message[pos + rng.randint(0, 2) :]
            )
        messages.add(message)

    readings = parse_message_readings(col("msg_value")).alias("readings")
    actual = rows(records(spark, messages).select("msg_value", readings))
    assert sum(row["readings"] is not None for row in actual) > 1_000
    assert [
        row
        for row in actual
        if row["readings"] != brute_force.parse_message(row["msg_value"])
    ] == []


def test_non_string_scalars_keep_raw_text_in_string_fields(spark):
    message = (
        '{"id": 1.50, "age": true, "bmi" : 2e1, "bpm": 7.25e1, "steps": 9.9, "Hour": 3}'
    )
    [reading] = rows(unpack_messages(records(spark, [message])).select(*FIELDS))
    expected = {"id": "1.50", "age": "true", "bmi": "2e1", "bpm": 72.5, "steps": 9}
    assert reading == {**dict.fromkeys(FIELDS), **expected}


def test_nested_values_keep_raw_text_regardless_of_field_names(spark):
    message = '{"age":{"id":5},"id":[{"bmi":1.5,"age":"7"}],"gender":"\\"id\\":5"}'
    [reading] = rows(
        unpack_messages(records(spark, [message])).select("age", "id", "gender")
    )
    assert reading == {
        "age": '{"id":5}',
        "id": '[{"bmi":1.5,"age":"7"}]',
        "gender": '"id":5',
    }


def test_infers_json_field_types_using_last_value_of_duplicate_key(spark):
    message = '{"a": "7", "b": 7, "c": NaN, "d": null, "e": [], "f": {"g": 1}, "h": 1, "h": false}'
    fields = inline(infer_message_field_types(col("msg_value"))[0])
    assert dict(records(spark, [message]).select(fields).collect()) == {
        **{"a": "string", "b": "number", "c": "number", "d": "null"},
        **{"e": "array", "f": "object", "h": "boolean"},
    }


def test_chunks_preserve_reading_order_within_each_hour(any_spark, awkward_dir):
    statement = f"SELECT * FROM {FEED} WHERE time IS NOT NULL ORDER BY time, reading_no"
    expected = {}
    for time, group in groupby(
        run_sql(statement, awkward_dir).to_pylist(), lambda r: r["time"]
    ):
        for index, reading in enumerate(group):
            expected.setdefault((time, index // 5), []).append(reading)

    chunks = rows(pack_chunked_messages(any_spark, awkward_dir, max_readings=5))
    assert sorted((chunk["time"], chunk["chunk_no"]) for chunk in chunks) == sorted(
        expected
    )
    for chunk in chunks:
        expected_readings = expected[chunk["time"], chunk["chunk_no"]]
        assert chunk["readings"] == len(expected_readings)
        assert chunk["first_reading_no"] == expected_readings[0]["reading_no"]
        assert chunk["last_reading_no"] == expected_readings[-1]["reading_no"]
        assert json.loads(chunk["payload"]) == [
            {**{name: reading[name] for name in FIELDS}, "date": str(reading["date"])}
            for reading in expected_readings
        ]


def test_size_bounded_messages_round_trip(any_spark, awkward_dir):
    readings = get_timed_readings(read_feed(any_spark, awkward_dir))
    packed = pack_by_size(readings, integer_levels(col("reading_no")), max_bytes=600)
    published = to_broker_records(packed, "vitals")

    sorted_records = sorted(rows(published), key=lambda record: record["msg_offset"])
    times = [record["msg_time"] for record in sorted_records]
    assert times == sorted(times) and len(set(times)) < len(times)
    assert len({record["msg_offset"] for record in sorted_records}) == len(
        sorted_records
    )
    assert all(record["msg_value"].rindex(b'{"id"') <= 600 for record in sorted_records)
    assert_same_rows(
        rows(unpack_messages(published).select(*FIELDS)), rows(readings[[*FIELDS]])
    )
