"""Tests for batched word tokenization against a regex reference."""

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from vitalsieve.llm.batches import pieces
from vitalsieve.llm.words import (
    build_byte_class_table,
    merge_spans,
    replace_spans,
    split_words,
)


@settings(database=None, deadline=None)
@given(st.lists(st.text("aB1 \n.,é日😀", max_size=12), max_size=6))
def test_tokens_and_spans_match_regex(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    words = split_words(
        sliced, build_byte_class_table(rb"[0-9a-z\x80-\xff]", rb"[!-~]")
    )
    word_indices = np.arange(len(words.codes))
    actual = list(
        zip(
            words.spellings()[words.codes],
            *words.char_spans(word_indices, word_indices),
        )
    )
    assert [actual[start:end] for start, end in pairwise(words.bounds)] == [
        [
            (match[0], *match.span())
            for match in re.finditer(r"[^ \n.,]+|[.,]+", text.lower())
        ]
        for text in texts
    ]


def test_batch_slices_cover_all_texts_without_splitting_long_texts():
    texts = pa.array(["x" * 5_000_000, "", *["y" * 900_000] * 7])
    batches = [texts[batch_slice] for batch_slice in pieces(texts)]
    assert len(batches) > 2 and pa.concat_arrays(batches) == texts


def test_overlapping_and_adjacent_spans_are_replaced_once():
    spans = [(6, 8), (0, 2), (1, 3), (3, 4)]
    assert merge_spans(spans) == [(0, 4), (6, 8)]
    assert replace_spans("0123456789", spans, "_") == "_45_89"
