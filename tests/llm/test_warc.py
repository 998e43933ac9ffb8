"""Tests for WARC round trips and for reading third-party or corrupt archives."""

import base64
import gzip
import hashlib
import tracemalloc
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_matches_sql, rows
from vitalsieve.llm import warc
from vitalsieve.llm.jobs import archive_pages
from vitalsieve.llm.jobs_sql import ARCHIVED_PAGES
from vitalsieve.llm.warc_format import Chunk, read_records, write_record

PAGE_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 3, 10, 7, 30, tzinfo=UTC)


def make_page_chunks(spark, *htmls, **options):
    pages = [(n, f"http://example.com/{n}", html) for n, html in enumerate(htmls)]
    return warc.build_page_chunks(
        table(spark, pages, PAGE_SCHEMA, partitions=1), CAPTURED_AT, **options
    )


def make_external_record(name, payload, digest_payload=None):
    digest = base64.b32encode(hashlib.sha1(digest_payload or payload).digest()).decode()
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:{name}>\r\n"
        "Note: folded\r\n line\r\n"
        f"WARC-Payload-Digest: sha1:{digest}\r\ncontent-length: {len(payload)}\r\n\r\n"
    )
    return header.encode() + payload + b"\r\n\r\n"


def test_archive_pages_matches_sql(spark, larger_dir):
    assert_matches_sql(archive_pages(spark, larger_dir), ARCHIVED_PAGES, larger_dir)


def test_archive_pages_matches_sql_on_edge_cases(any_spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    nested = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    htmls = [
        large,
        large,
        small,
        small,
        None,
        "",
        nested,
        "😀" * 700_000,
        *["hot " * 300] * 40,
    ]
    values = [
        (n, "http://example.com/a b\r\nWARC-Type: x", html)
        for n, html in enumerate(htmls)
    ]
    values += [values[1], values[2], (None, None, large)]
    pages = with_conflicting_columns(
        table(any_spark, values, PAGE_SCHEMA), "payload", "digest"
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_sql(
        archive_pages(any_spark, str(tmp_path)), ARCHIVED_PAGES, str(tmp_path)
    )


def test_empty_input_produces_no_archives(spark, tmp_path):
    table(spark, [], PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert rows(archive_pages(spark, str(tmp_path))) == []


def test_each_record_is_a_gzip_member_in_standard_warc_format(spark, tmp_path):
    chunks = make_page_chunks(spark, "<p>one</p>", "<p>two</p>", chunk_bytes=4)
    [archive] = rows(warc.write_archives(chunks, str(tmp_path), grouped=True))
    decompressor = zlib.decompressobj(31)
    header_bytes, _, block = decompressor.decompress(
        Path(archive["path"]).read_bytes()
    ).partition(b"\r\n\r\n")
    version, *fields = header_bytes.decode().split("\r\n")
    headers = dict(field.split(": ", 1) for field in fields)
    assert (version, headers["WARC-Date"]) == ("WARC/1.1", "2024-03-10T07:30:00Z")
    assert block.startswith(b"HTTP/1.1 200") and block.endswith(b"</p>\r\n\r\n")
    assert int(headers["Content-Length"]) == len(block) - 4
    assert archive["records"] == 2 and gzip.decompress(
        decompressor.unused_data
    ).startswith(b"WARC/1.1")


def test_shuffled_chunks_round_trip_with_running_digests(spark, tmp_path):
    payloads = ["ä" * 2500, "b" * 1400, ""]
    archives_df = warc.write_archives(
        make_page_chunks(spark, *payloads, chunk_bytes=999), f"{tmp_path}/a"
    )
    shuffled_df = warc.read_chunks(archives_df, chunk_bytes=512).repartition(5)
    assert (
        warc.write_archives(shuffled_df, f"{tmp_path}/b", archive_bytes=1).count() == 3
    )

    chunks = rows(
        warc.read_chunks(warc.list_archives(spark, f"{tmp_path}/b"), chunk_bytes=700)
    )
    assert len(chunks) == 8 + 2 + 1
    for chunk in chunks:
        payload = payloads[int(dict(chunk["headers"])[warc.PAGE_ID_HEADER])].encode()
        start = 700 * chunk["chunk_no"]
        end = chunk["bytes_so_far"]
        assert chunk["data"] == payload[start:end] and chunk["is_last"] == (
            end == len(payload)
        )
        assert chunk["sha1_so_far"] == hashlib.sha1(payload[:end]).hexdigest()
        assert chunk["damage"] is None


def test_missing_chunk_raises_without_publishing_archive(spark, tmp_path):
    chunks = make_page_chunks(spark, "x" * 30, chunk_bytes=10).filter("chunk_no != 1")
    with pytest.raises(PythonException, match="incomplete or out of order"):
        warc.write_archives(chunks, str(tmp_path))
    assert not list(tmp_path.glob("*.warc.gz"))


def test_reports_corruption_and_reads_valid_records(spark, tmp_path):
    # These archives are corrupted on purpose.
    valid_record = make_external_record("good", b"intact")
    (tmp_path / "a.warc").write_bytes(
        make_external_record("altered", b"new", b"old") + valid_record + b"junk"
    )
    (tmp_path / "b.warc").write_bytes(make_external_record("short", b"0123456789")[:-9])
    (tmp_path / "c d.warc.gz").write_bytes(
        gzip.compress(make_external_record("zipped", b"intact"))
        + gzip.compress(valid_record)[:30]
    )
    records = rows(
        warc.summarize_records(
            warc.read_chunks(warc.list_archives(spark, str(tmp_path)))
        )
    )
    assert {row["record_id"]: row["damage"] for row in records if row["record_id"]} == {
        "<urn:altered>": "the payload does not match its digest",
        "<urn:good>": None,
        "<urn:short>": "the record is cut off",
        "<urn:zipped>": None,
    }
    assert sum(bool(row["damage"]) for row in records if not row["record_id"]) == 2
    assert {dict(row["headers"]).get("Note") for row in records} == {
        "folded line",
        None,
    }


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    chunk_data, num_chunks = bytes(1 << 18), 400
    headers = {
        "WARC-Record-ID": "<urn:huge>",
        "Content-Length": str(len(chunk_data) * num_chunks),
    }
    chunks = (
        Chunk("<urn:huge>", n, n == num_chunks - 1, headers, b"", chunk_data)
        for n in range(num_chunks)
    )
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as archive:
        write_record(chunks, archive, level=1)
    with gzip.open(tmp_path / "huge.warc.gz") as archive:
        size = max(
            chunk.bytes_so_far for chunk in read_records(archive, len(chunk_data))
        )
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert size == len(chunk_data) * num_chunks and peak < size / 20
