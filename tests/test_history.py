"""Test CSV export parsing. The malformed lines are synthetic test data."""

import random
import re

import pytest

from tests.support import make_df, rows
from vitalsieve.schema import HISTORY_LINE_SCHEMA
from vitalsieve.sources.history import CsvExport, read_export_files

CSV_FIELD_PATTERN = r'("(?:[^"]|"")*"|[^",]*)'


def parse_csv_fields(line: str) -> list[str | None] | None:
    """Parse a line into three unquoted fields (None if empty), or return None if it is malformed."""
    match = re.fullmatch(",".join([CSV_FIELD_PATTERN] * 3), line)
    return match and [
        (text[1:-1].replace('""', '"') if text.startswith('"') else text) or None
        for text in match.groups()
    ]


def test_random_lines_are_parsed_exactly_or_reported_as_malformed(spark):
    rng, tokens = random.Random(3), [*"\",\\ \t\r\0#'aé", '""', "null"]

    def make_random_field() -> str:
        text = "".join(rng.choices(tokens, k=rng.randint(0, 4)))
        return rng.choice([text, f'"{text}"', '"' + text.replace('"', '""') + '"'])

    lines = [",".join(make_random_field() for _ in range(3)) for _ in range(20_000)]
    records = [
        {"file_no": 1, "line_no": n, "line_text": line} for n, line in enumerate(lines)
    ]
    export = CsvExport(make_df(spark, records, HISTORY_LINE_SCHEMA), ["a", "b"])

    expected = {
        line: fields[1:] for line in lines if (fields := parse_csv_fields(line))
    }
    actual = {
        lines[row["line_no"]]: [row["a"], row["b"]] for row in rows(export.records())
    }
    assert len(expected) > 5_000
    assert actual == expected
    assert {row["line_text"] for row in rows(export.broken_lines())} == {*lines} - {
        *expected
    }


def test_lines_are_numbered_across_files_and_splits(spark, tmp_path):
    lines = [",id,bpm", *(f"{n},wearer {n},60" for n in range(30)), "a broken line"]
    for name in ("first.csv", "second.csv"):
        (tmp_path / name).write_text("\n".join(lines))
    limited_spark = spark.newSession()
    limited_spark.conf.set("spark.sql.files.maxPartitionBytes", 100)

    export = read_export_files(limited_spark, str(tmp_path))
    assert sorted(map(tuple, export.lines.collect())) == [
        (file_no, line_no, line)
        for file_no in (1, 2)
        for line_no, line in enumerate(lines, 1)
    ]
    assert (export.records().count(), export.broken_lines().count()) == (60, 2)


def test_rejects_file_without_index_column(spark, tmp_path):
    (tmp_path / "export.csv").write_text("id,bpm\na,60")
    with pytest.raises(ValueError, match="unnamed index"):
        read_export_files(spark, str(tmp_path))
