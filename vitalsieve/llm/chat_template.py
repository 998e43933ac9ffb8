r"""Render canonical turns as training text with a loss mask, and parse that text back.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. Within a role or text, a backslash is doubled and
``<|`` becomes ``<\|``, so content cannot inject a special token and the escaping is reversible.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    isnull,
    length,
    lit,
    replace,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vitalsieve.llm.batches import sanitize_text, text_udf
from vitalsieve.llm.rows import pack_rows, unpack_rows
from vitalsieve.operators.groups import attach

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")
_DIGESTS_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_AUDIT_SCHEMA = pa.schema({"conv_id": pa.int64(), "digests": _DIGESTS_TYPE})
_AUDITS_PER_BATCH = 4096


def format_turns(conversations: DataFrame, loss_on_end: bool = False) -> DataFrame:
    """Render ``turns`` as text, adding or replacing the ``formatted`` and ``loss_spans`` columns.

    Each span has a ``start`` and exclusive ``end`` in code points and covers the text of an
    assistant turn, plus its end marker if ``loss_on_end`` is set. A null role or text is treated as
    empty. Empty ``turns`` produce an empty string, and null ``turns`` produce nulls. Concatenating
    the text of consecutive parts of a conversation gives the text of the whole conversation.
    """
    escaped_turns = transform(
        "turns",
        lambda turn: struct(
            concat(lit(TURN_START), _escape_role(turn["role"]), lit("\n")).alias(
                "head"
            ),
            _escape_text(turn["text"]).alias("body"),
            turn["role"].eqNullSafe("assistant").alias("has_loss"),
        ),
    )
    texts = transform(
        "turn", lambda turn: concat(turn.head, turn.body, lit(f"{TURN_END}\n"))
    )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + length(turn["head"])
        end = start + length(turn["body"])
        span = struct(
            start.alias("start"), (end + loss_on_end * len(TURN_END)).alias("end")
        )
        spans = when(turn["has_loss"], array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return struct((end + len(TURN_END) + 1).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial_acc = struct(
        lit(0).cast("long").alias("length"), empty_spans.alias("spans")
    )
    columns = {
        "formatted": array_join(texts, ""),
        "loss_spans": aggregate("turn", initial_acc, accumulate_spans)["spans"],
    }
    return unpack_rows(pack_rows(conversations, turn=escaped_turns), columns)


def audit_formatted(parts: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute digests for comparison with their source.

    ``parts`` has ``conv_id``, ``part``, ``formatted`` and ``loss_spans``. Returns one row per
    conversation with ``n_turns``; ``turns_sha256``, over each turn's role and text, each followed
    by a newline; ``loss_chars`` and ``loss_sha256``, over the unescaped text in the loss spans; and
    ``formatted_chars``.

    Single-part conversations are hashed map-side, so only the text of multi-part conversations is
    shuffled. Their parts are hashed incrementally in order, and never collected in memory.
    """
    parts = parts.select(col("conv_id").cast("long"), "part", "formatted", "loss_spans")
    multipart_counts = parts.groupBy("conv_id").count().filter("count > 1")
    is_single_part = isnull("count")
    digests = text_udf(_digest_each_part, _DIGESTS_TYPE)(
        when(is_single_part, sanitize_text("formatted")).otherwise(""),
        col("loss_spans"),
    )
    partial_audit_df = attach(parts, multipart_counts, ["conv_id"]).select(
        *("conv_id", "part", when(is_single_part, digests).alias("digests")),
        *(
            when(~is_single_part, col(name)).alias(name)
            for name in ("formatted", "loss_spans")
        ),
    )
    sorted_df = partial_audit_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return sorted_df.mapInArrow(
        _audit_partition, from_arrow_schema(_AUDIT_SCHEMA)
    ).select("conv_id", "digests.*")


def _escape_text(text: Column) -> Column:
    escaped = replace(coalesce(text, lit("")), lit("\\"), lit("\\\\"))
    return replace(escaped, lit("<|"), lit("<\\|"))


def _escape_role(role: Column) -> Column:
    return replace(_escape_text(role), lit("\n"), lit("\\n"))


def _unescape_text(text: str) -> str:
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def _digest_each_part(texts: pa.Array, masks: pa.Array) -> pa.Array:
    parts = zip(texts.to_pylist(), masks.to_pylist())
    return pa.array([_compute_digests([part]) for part in parts], _DIGESTS_TYPE)


def _audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part for batch in batches for part in batch.to_pylist())
    audits = (
        _audit_conversation(*conversation)
        for conversation in groupby(parts, lambda row: row["conv_id"])
    )
    for rows in batched(audits, _AUDITS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows)), schema=_AUDIT_SCHEMA)


def _audit_conversation(
    conv_id: int | None, rows: Iterator[dict]
) -> tuple[int | None, dict]:
    first_row = next(rows)
    parts = (
        (row["formatted"] or "", row["loss_spans"]) for row in chain([first_row], rows)
    )
    return conv_id, first_row["digests"] or _compute_digests(parts)


def _compute_digests(parts: Iterable[tuple[str, list[dict] | None]]) -> dict:
    """Compute a conversation's digests from the text and loss spans of each of its parts."""
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for formatted, loss_spans in parts:
        formatted_chars += len(formatted)
        for role, text in _TURN_PATTERN.findall(formatted):
            n_turns += 1
            turns_hash.update(
                f"{_unescape_text(role)}\n{_unescape_text(text)}\n".encode()
            )
        for span in loss_spans or ():
            text = _unescape_text(formatted[span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    values = (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGESTS_TYPE.names, values))
