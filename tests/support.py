"""Helpers to write test tables, run jobs concurrently and compare results ignoring row order."""

import glob
import math
import os
from collections import Counter
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime, timedelta

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from vitalsieve import session
from vitalsieve.sources.tables import TABLE_SCHEMAS

TEST_TABLE_SCHEMAS = {
    **TABLE_SCHEMAS,
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
START = datetime(2024, 3, 9)

# Exercise the large-table code paths on small inputs: no broadcast joins, split groups, one
# file per trigger, and the RocksDB state store used on clusters.
TIGHT_LIMITS = {
    **session.ROCKSDB_STATE_CONF,
    session.BROADCAST_BYTES: 0,
    session.GROUP_ROWS: 8,
    session.JOIN_SLICE_ROWS: 8,
    session.TRIGGER_BYTES: 1,
    session.STEP_ROWS: 200,
}


def make_arrow_table(records: list[dict], schema: str) -> pa.Table:
    """Build an Arrow table with the given schema, filling missing columns with nulls."""
    columns = (column.replace("`", "").split() for column in schema.split(", "))
    return pa.Table.from_pylist(
        records, pa.schema([(c, _ARROW_TYPES[dtype]) for c, dtype in columns])
    )


def make_df(spark, records: list[dict], schema: str):
    """Build a DataFrame with multiple partitions from a list of dicts."""
    return spark.createDataFrame(make_arrow_table(records, schema), schema).repartition(
        3
    )


def write_tables(folder, **tables) -> str:
    """Write each named list of dicts as a single-file Parquet table."""
    os.makedirs(folder, exist_ok=True)
    for name, records in tables.items():
        pq.write_table(
            make_arrow_table(records, TEST_TABLE_SCHEMAS[name]),
            f"{folder}/{name}.parquet",
        )
    return str(folder)


def append_table_files(folder, **tables) -> str:
    """Append one Parquet file to each named table's directory."""
    for name, records in tables.items():
        path = f"{folder}/{name}.parquet"
        os.makedirs(path, exist_ok=True)
        pq.write_table(
            make_arrow_table(records, TEST_TABLE_SCHEMAS[name]),
            f"{path}/{len(os.listdir(path))}.parquet",
        )
    return str(folder)


def run_concurrently(func, cases) -> dict[object, Future]:
    """Run ``func`` on each case in a thread pool, since one small Spark job leaves cores idle."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def get_selected_params(request, param_name: str) -> list:
    """Return a parameter's distinct values across selected tests that use the requesting fixture."""
    test_items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    return list(dict.fromkeys(item.callspec.params[param_name] for item in test_items))


def make_feed_rows(readings) -> list[dict]:
    """Build sequentially numbered feed rows with a default batch, ID, date and hour."""
    defaults = {"batch_id": 0, "id": "a", "date": START.date(), "hour": 1.0}
    return [
        {
            "reading_no": n,
            "arrived_at": START + timedelta(seconds=n),
            **defaults,
            **reading,
        }
        for n, reading in enumerate(readings)
    ]


def make_broker_records(values, **overrides) -> list[dict]:
    """Build one broker record per value, with consecutive offsets and hourly timestamps."""
    return [
        {
            "topic": "vitals",
            "msg_partition": 0,
            "msg_offset": offset,
            "msg_time": START + timedelta(hours=offset),
            "msg_value": value.encode() if isinstance(value, str) else value,
            **overrides,
        }
        for offset, value in enumerate(values)
    ]


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in glob.glob(f"{data_dir}/*.parquet"):
            name = os.path.basename(path).removesuffix(".parquet")
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def rows(df) -> list[dict]:
    """Collect a DataFrame as dicts, preserving timestamps exactly as stored."""
    return df.toArrow().to_pylist()


def read_parquet_rows(path) -> list[dict]:
    """Read a Parquet table as dicts without using Spark."""
    return pq.read_table(path).to_pylist()


def get_physical_plan(df) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(df, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(query, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(rows(df), expected.to_pylist())


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance of 1e-9."""
    assert len(actual) == len(expected)
    actual_counts, expected_counts = (
        Counter(map(_row_comparison_key, records)) for records in (actual, expected)
    )
    unmatched = {}
    for exact_fields, floats in (expected_counts - actual_counts).elements():
        unmatched.setdefault(exact_fields, []).append(floats)
    for exact_fields, floats in (actual_counts - expected_counts).elements():
        candidates = unmatched.get(exact_fields, [])
        match = next(
            (other for other in candidates if all(map(_is_close, floats, other))), None
        )
        assert (
            match is not None
        ), f"{dict(exact_fields)} has {floats}, expected {candidates[:3]}"
        candidates.remove(match)


def _row_comparison_key(row: dict) -> tuple:
    exact_fields, floats = [], []
    for name, value in sorted(row.items()):
        if isinstance(value, float) and math.isfinite(value):
            floats.append(value)
        else:
            exact_fields.append(
                (name, repr(value) if isinstance(value, (float, list)) else value)
            )
    return tuple(exact_fields), tuple(floats)


def _is_close(one: float, other: float) -> bool:
    return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)


def date_at_offset(offset: int) -> date:
    """Return the date ``offset`` days after ``START``."""
    return START.date() + timedelta(days=offset)
