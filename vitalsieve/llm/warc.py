"""Read and write WARC archives as a chunk table, so no task has to buffer an entire record.

The chunk table has one row per ``record_id`` and zero-based ``chunk_no``, with ``is_last``, the
record's ``headers`` and ``http_head``, and at most ``chunk_bytes`` of payload in ``data``. An empty
payload is one empty chunk. Rows read from an archive also include its ``path``, any corruption
error in ``damage``, and the running ``bytes_so_far`` and ``sha1_so_far``, which cover the full
payload on the last chunk.

Archives are ``.warc.gz`` files with one gzip member per record. Tasks stream them through Arrow
file systems, so the folder must be accessible to all executors, such as a shared mount, HDFS or S3.
"""

import gzip
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    explode,
    floor,
    format_string,
    greatest,
    isnotnull,
    length,
    lit,
    md5,
    regexp_replace,
    sequence,
    sha1,
    struct,
    substring,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vitalsieve.llm.rows import replicate_rows
from vitalsieve.llm.warc_format import Chunk, read_records, write_record
from vitalsieve.operators.groups import attach
from vitalsieve.workspace import pin

CHUNK_BYTES = 1 << 20
PAGE_ID_HEADER = "WARC-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 1024

_WRITTEN_COLUMNS = Chunk._fields[: Chunk._fields.index("data") + 1]
_CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha1_so_far": pa.string(),
        "damage": pa.string(),
        "path": pa.string(),
    }
)


def build_page_chunks(
    pages_df: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Build a chunk table with one record per row of ``pages_df`` (``page_id``, ``url``, ``html``).

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    becomes the response record, and all others, including duplicates of that page, become revisit
    records with no payload. Null html becomes an empty payload, a null url is written as
    ``about:blank``, and a null id ranks lowest and is omitted from the headers. Other columns are
    ignored. Each record's chunks are contiguous.
    """
    payload = coalesce(col("html"), lit("")).cast("binary")
    payloads_df = pages_df.select(
        "page_id", "url", payload.alias("payload"), sha1(payload).alias("digest")
    )
    identity = struct("page_id", xxhash64("url").alias("url"), "digest")
    replicated_df = replicate_rows(
        payloads_df, identity, _plan_revisits(payloads_df, identity, min_revisit_bytes)
    )

    is_original = (col("original") == col("identity")) & (col("copy") == 1)
    is_revisit = isnotnull("original") & ~is_original
    records_df = replicated_df.select(
        "row.page_id",
        "row.digest",
        regexp_replace(coalesce("row.url", lit("about:blank")), r"\s", "%20").alias(
            "url"
        ),
        _record_id(col("identity"), col("copy"), captured_at).alias("record_id"),
        when(is_revisit, _record_id(col("original"), lit(1), captured_at)).alias(
            "refers_to"
        ),
        format_string(_HTTP_HEAD, length("row.payload"))
        .cast("binary")
        .alias("http_head"),
        when(is_revisit, lit(b"")).otherwise(col("row.payload")).alias("payload"),
    )
    last_chunk = floor(greatest(length("payload") - 1, lit(0)) / chunk_bytes)
    first_byte = (col("chunk_no") * chunk_bytes + 1).cast("int")
    return records_df.withColumn(
        "chunk_no", explode(sequence(lit(0), last_chunk))
    ).select(
        "record_id",
        "chunk_no",
        (col("chunk_no") == last_chunk).alias("is_last"),
        _page_headers(captured_at).alias("headers"),
        "http_head",
        substring("payload", first_byte, chunk_bytes).alias("data"),
    )


def write_archives(
    chunks_df: DataFrame,
    folder: str,
    grouped: bool = False,
    archive_bytes: int = 1 << 30,
    level: int = 1,
) -> DataFrame:
    """Write a chunk table to new archives in ``folder``.

    Chunks are repartitioned and sorted by record unless they are already ``grouped``. The writer
    rolls over to a new archive after the record that reaches ``archive_bytes``. Each archive is
    written to a temporary file and renamed when complete, and task retries reuse the final names.

    Returns ``path``, ``records`` and ``bytes`` for each archive. Empty input writes no archives.
    """
    chunks_df = chunks_df.select(*_WRITTEN_COLUMNS)
    if not grouped:
        chunks_df = chunks_df.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    write_fn = partial(
        _write_partition, folder.rstrip("/"), uuid.uuid4().hex, archive_bytes, level
    )
    return pin(chunks_df.mapInArrow(write_fn, "path string, records long, bytes long"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every ``.warc`` and ``.warc.gz`` file in ``folder``."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(folder).select("path")


def read_chunks(archives_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the archives listed in ``path`` into a chunk table, using about one task per archive.

    A truncated payload or digest mismatch is reported in ``damage`` on the record's last chunk.
    After an unrecoverable parse error, the archive ends with an error row that has no record id.
    """
    paths_df = archives_df.select("path").repartition(max(archives_df.count(), 1))
    return paths_df.mapInArrow(
        partial(_read_partition, chunk_bytes), from_arrow_schema(_CHUNK_SCHEMA)
    )


def summarize_records(chunks_df: DataFrame) -> DataFrame:
    """Return one row per record read, resolving each revisit to its original payload.

    The output has ``record_id``, ``record_type``, ``headers``, ``payload_bytes``,
    ``payload_digest``, ``damage`` and, for revisits, ``original_headers``. Size and digest reflect
    the bytes actually read, and are null for a revisit whose original is not in ``chunks_df``.
    """
    get_header = col("headers").getItem
    is_revisit = get_header("WARC-Type").eqNullSafe("revisit")
    records_df = pin(
        chunks_df.filter("is_last").select(
            *("record_id", "headers", "bytes_so_far", "sha1_so_far", "damage"),
            when(is_revisit, get_header("WARC-Refers-To")).alias("refers_to"),
        )
    )
    referenced_ids_df = (
        records_df.select(col("refers_to").alias("record_id")).dropna().distinct()
    )
    record_metadata = struct("headers", "bytes_so_far", "sha1_so_far")
    originals_df = (
        attach(records_df, referenced_ids_df, ["record_id"], "semi")
        .select(col("record_id").alias("refers_to"), record_metadata.alias("original"))
        .dropDuplicates(["refers_to"])
    )
    payload_metadata = when(is_revisit, col("original")).otherwise(record_metadata)
    return attach(records_df, originals_df, ["refers_to"]).select(
        "record_id",
        get_header("WARC-Type").alias("record_type"),
        "headers",
        payload_metadata["bytes_so_far"].alias("payload_bytes"),
        payload_metadata["sha1_so_far"].alias("payload_digest"),
        "damage",
        col("original.headers").alias("original_headers"),
    )


def _plan_revisits(
    payloads_df: DataFrame, identity: Column, min_bytes: int
) -> DataFrame:
    """Return duplicate pages and pages sharing a large payload, the latter with an ``original``."""
    is_large = (length("payload") >= min_bytes).alias("is_large")
    page_counts_df = pin(
        payloads_df.groupBy(identity.alias("identity"), "digest", is_large).count()
    )
    originals_df = (
        page_counts_df.filter("is_large")
        .groupBy("digest")
        .agg(F.max("identity").alias("original"), F.sum("count").alias("pages"))
        .filter("pages > 1")
    )
    plan_df = attach(page_counts_df, originals_df, ["digest"]).filter(
        "count > 1 OR original IS NOT NULL"
    )
    return plan_df.selectExpr(
        "identity", "original", "count AS found", "count AS copies"
    )


def _record_id(identity: Column, copy_number: Column, captured_at: datetime) -> Column:
    """Build a name-based UUID, so a revisit can derive its original's id without a join."""
    name = concat_ws(" ", to_json(identity), copy_number, lit(captured_at.isoformat()))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _page_headers(captured_at: datetime) -> Column:
    is_revisit = isnotnull("refers_to")
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": col("url"),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Refers-To": col("refers_to"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        PAGE_ID_HEADER: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (length("http_head") + length("payload").cast("long")).cast(
            "string"
        ),
    }
    return create_map(
        *(part for name, value in headers.items() for part in (lit(name), value))
    )


def _write_partition(
    folder: str,
    run: str,
    archive_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (Chunk(*row) for batch in batches for row in _iter_rows(batch))
    file_system, output_dir = _resolve_path(folder)
    task_context = TaskContext.get()
    for archive_idx, first_archive_chunk in zip(count(), chunks):
        filename = f"{run}-{task_context.partitionId():06d}-{archive_idx:04d}.warc.gz"
        temp_path = f"{output_dir}/.{filename}.{task_context.taskAttemptId()}"
        file_system.create_dir(output_dir)
        with file_system.open_output_stream(
            temp_path, None, buffer_size=_BATCH_BYTES
        ) as archive:
            record_count = 0
            for first_record_chunk in chain([first_archive_chunk], chunks):
                write_record(chain([first_record_chunk], chunks), archive, level)
                record_count, size = record_count + 1, archive.tell()
                if size >= archive_bytes:
                    break
        file_system.move(temp_path, f"{output_dir}/{filename}")
        yield pa.record_batch(
            {
                "path": [f"{folder}/{filename}"],
                "records": [record_count],
                "bytes": [size],
            }
        )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_numpy(zero_copy_only=False) for column in batch.columns))


def _read_partition(
    chunk_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch["path"].to_pylist():
            yield from _to_record_batches(_read_archive_chunks(path, chunk_bytes), path)


def _read_archive_chunks(path: str, chunk_bytes: int) -> Iterator[Chunk]:
    file_system, resolved_path = _resolve_path(path)
    with io.BufferedReader(
        file_system.open_input_stream(resolved_path, None), CHUNK_BYTES
    ) as stream:
        archive = gzip.GzipFile(fileobj=stream) if path.endswith(".gz") else stream
        try:
            yield from read_records(archive, chunk_bytes)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield Chunk(None, 0, True, {}, b"", b"", damage=str(error))


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Spark path, which is not percent-encoded, to a file system and path."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )


def _to_record_batches(chunks: Iterable[Chunk], path: str) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for chunk in chunks:
        rows.append((*chunk, path))
        buffered_bytes += len(chunk.data) + _ROW_OVERHEAD_BYTES
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), schema=_CHUNK_SCHEMA)
            rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_CHUNK_SCHEMA)
