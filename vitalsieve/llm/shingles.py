"""Compute the distinct word n-grams (shingles) of a text as sorted 64-bit hashes."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from vitalsieve.llm.batches import (
    index_ranges,
    lengths_to_offsets,
    sanitize_text,
    text_udf,
)
from vitalsieve.llm.words import HASH_FACTOR, build_byte_class_table, split_words

_ALPHABET = build_byte_class_table(rb"[^\x20\x09-\x0d]")


def shingle_set(text_col: str, width: int) -> Column:
    """Return the hashes of the distinct ``width``-word shingles in ``text_col``.

    Text is split on whitespace and only A-Z is lowercased. Text with fewer than ``width`` words
    produces a single shingle of all its words. Null text or text without words produces none.
    """
    return text_udf(partial(_shingle_sets, width), pa.list_(pa.int64()))(
        sanitize_text(text_col)
    )


def _shingle_sets(width: int, texts: pa.Array) -> pa.Array:
    words = split_words(texts, _ALPHABET)
    word_hashes = words.hashes()
    word_offsets = words.bounds
    word_counts = np.diff(word_offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    start_indices = index_ranges(word_offsets[:-1], shingle_counts)
    text_lengths = np.repeat(word_counts, shingle_counts)

    shingles = word_hashes[start_indices]
    for step in range(1, width):
        extended = shingles * HASH_FACTOR + word_hashes.take(
            start_indices + step, mode="clip"
        )
        shingles = np.where(step < text_lengths, extended, shingles)

    shingles = shingles.view(np.int64)
    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][shingle_counts > 0]] = True
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_first)[offsets].astype(np.int32), shingles[is_first]
    )
