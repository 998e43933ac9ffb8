"""Detect and remove benchmark contamination in training documents.

Text is normalised by lower-casing A-Z and dropping ASCII punctuation and whitespace. Benchmark
items are indexed in a generalised suffix automaton, and each document's words are matched against
it map-side. The corpus is never shuffled, so neither duplicates nor frequent passages can cause
skew.

Null or empty text has no words, in both documents and benchmark items. Items with the same id
count as one, and a null id is treated as the empty string. Document rows are processed
independently, including duplicates. An empty benchmark matches nothing.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from vitalsieve.llm.batches import sanitize_text, text_udf
from vitalsieve.llm.rows import pack_rows, unpack_rows, unpack_with_text
from vitalsieve.llm.suffix_automaton import SuffixAutomaton
from vitalsieve.llm.words import (
    Words,
    build_byte_class_table,
    merge_spans,
    replace_spans,
    split_words,
)
from vitalsieve.workspace import pin

WINDOW = 10
# An automaton uses about 12x the size of its items in memory per task, and 130x while being built.
SHARD_BYTES = 4 << 20

_ALPHABET = build_byte_class_table(rb"[0-9a-z\x80-\xff]")
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_OVERLAP_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("longest_match", pa.int64()),
        ("items", pa.list_(pa.string())),
        ("word_spans", _SPANS_TYPE),
        ("spans", _SPANS_TYPE),
        ("clean_text", pa.string()),
    ]
)
_OUTPUT_FIELDS = ("n_words", "n_hit", "longest_match", "items", "spans")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with their ``text`` overlap with ``benchmark`` (``item_id``, ``text``).

    A word matches if it is part of ``window`` consecutive words from an item, or of an entire
    shorter item. Adds or replaces the columns ``n_words``, ``n_hit`` (matched word count),
    ``longest_match`` (longest word sequence shared with an item, even if too short to match),
    ``items`` (matched ids, sorted as strings) and ``spans`` (matched spans, in code points).

    A benchmark larger than ``shard_bytes`` is matched in multiple passes, with the same result.
    """
    matched = _match_benchmark(docs, benchmark, window, shard_bytes, marker=None)
    return unpack_rows(matched, {name: f"overlap.{name}" for name in _OUTPUT_FIELDS})


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_coverage: float = 0.5,
    marker: str = "[removed]",
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove matched spans and drop documents whose matched word fraction exceeds ``max_coverage``.

    Each span is replaced with ``marker`` so that the surrounding words cannot combine into a new
    match. Documents with no match are returned unchanged.
    """
    matched = _match_benchmark(docs, benchmark, window, shard_bytes, marker)
    retained = matched.filter(
        col("overlap.n_hit") <= max_coverage * col("overlap.n_words")
    )
    return unpack_with_text(retained, col("overlap.clean_text"))


class _Shard:
    """Suffix automaton and word-to-id vocabulary for one shard of benchmark items."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items["text"].combine_chunks(), _ALPHABET)
        sequences = [
            words.codes[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        self.automaton = SuffixAutomaton(
            list(zip(items["id"].to_pylist(), sequences)), window
        )
        self._numbers = {
            word: word_id for word_id, word in enumerate(words.spellings())
        }

    def numbers(self, words: Words) -> np.ndarray:
        return np.array([self._numbers.get(word, -1) for word in words.spellings()])[
            words.codes
        ]


def _match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    shard_bytes: int,
    marker: str | None,
) -> DataFrame:
    if window < 1:
        raise ValueError("a window must have at least one word")
    rows = pack_rows(docs)
    inputs = [sanitize_text("row.text")]
    for shard_idx, items in enumerate(_iter_shards(benchmark, shard_bytes)):
        match_udf = text_udf(
            partial(_compute_overlaps, _Shard(items, window), marker), _OVERLAP_TYPE
        )
        if shard_idx:
            rows = pin(rows).withColumn("overlap", match_udf(*inputs, "overlap"))
        else:
            rows = rows.withColumn("overlap", match_udf(*inputs))
    return rows


def _iter_shards(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the items into shards verified to exceed ``shard_bytes`` by at most one item."""
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = pin(
        benchmark.select(
            item_id.alias("id"), sanitize_text("text").alias("text")
        ).distinct()
    )
    item_bytes = octet_length("id") + octet_length("text")
    num_shards = 1
    while True:
        shard_id = pmod(xxhash64("id", "text"), lit(num_shards))
        shard_sizes = items.groupBy(shard_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_size = shard_sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= shard_bytes:
            return (items.filter(shard_id == i).toArrow() for i in range(num_shards))
        num_shards = num_shards * max_size // shard_bytes + 1


def _compute_overlaps(
    shard: _Shard, marker: str | None, texts: pa.Array, earlier: pa.Array | None = None
) -> pa.Array:
    """Match each text against a shard and merge in the results from ``earlier`` shards."""
    words = split_words(texts, _ALPHABET)
    word_ids = shard.numbers(words)
    bounds = words.bounds
    overlaps = []
    for row_idx, (start, end) in enumerate(pairwise(bounds)):
        longest_match, word_spans, item_ids = shard.automaton.match(
            word_ids[start:end].tolist()
        )
        if earlier is not None:
            previous = earlier[row_idx].as_py()
            longest_match = max(longest_match, previous["longest_match"])
            word_spans += [
                (span["start"], span["end"]) for span in previous["word_spans"]
            ]
            item_ids.update(previous["items"])
        word_spans = merge_spans(word_spans)
        overlaps.append(
            {
                "n_words": end - start,
                "n_hit": sum(
                    span_end - span_start for span_start, span_end in word_spans
                ),
                "longest_match": longest_match,
                "items": sorted(item_ids),
                "word_spans": word_spans,
            }
        )

    match_bounds = [
        (start + span_start, start + span_end - 1)
        for start, overlap in zip(bounds, overlaps)
        for span_start, span_end in overlap["word_spans"]
    ]
    char_spans = zip(
        *words.char_spans(*np.array(match_bounds, np.int64).reshape(-1, 2).T)
    )
    for text, overlap in zip(texts, overlaps):
        overlap["spans"] = [next(char_spans) for _ in overlap["word_spans"]]
        if overlap["spans"] and marker is not None:
            overlap["clean_text"] = replace_spans(
                text.as_py(), overlap["spans"], marker
            )
    return pa.array(overlaps, _OVERLAP_TYPE)
