"""Batch word tokenization and text span replacement."""

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from vitalsieve.llm.batches import lengths_to_offsets

# Multiplying by this odd constant propagates any change to the high bits of a 64-bit hash.
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def build_byte_class_table(*classes: bytes) -> bytes:
    """Build a table mapping each byte to the 1-based index of its first match in ``classes``.

    A word is a run of bytes in the same class. Unmatched bytes map to 0 and act as separators.
    """
    patterns = list(enumerate(map(re.compile, classes), 1))
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in patterns
                if pattern.match(bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, in order. Text ``i`` spans words ``bounds[i]:bounds[i + 1]``.

    ``codes`` index into ``vocabulary``, so string operations run once per distinct word.
    ``starts``, ``ends`` and ``text_starts`` are byte offsets into the batch's UTF-8 ``data``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    data: bytes

    @property
    def bounds(self) -> np.ndarray:
        """The index of each text's first word, followed by the total word count."""
        return np.searchsorted(self.starts, self.text_starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_hashes = map(xxhash.xxh3_64_intdigest, self.spellings(pa.large_binary()))
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def spellings(self, dtype: pa.DataType | None = None) -> np.ndarray:
        """Return the vocabulary as Python strings, or cast to the given Arrow type."""
        return self.vocabulary.cast(dtype or pa.large_string()).to_numpy(
            zero_copy_only=False
        )

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy with the vocabulary replaced, dropping words that become empty."""
        mask = (pc.binary_length(vocabulary).to_numpy() > 0)[self.codes]
        codes = self.codes[mask]
        starts = self.starts[mask]
        ends = self.ends[mask]
        return replace(
            self, vocabulary=vocabulary, codes=codes, starts=starts, ends=ends
        )

    def char_spans(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end code point offsets of each word range within its text."""
        continuations = np.flatnonzero(np.frombuffer(self.data, np.uint8) >> 6 == 0b10)
        text_start = self.text_starts[
            np.searchsorted(self.bounds, first, side="right") - 1
        ]
        byte_offsets = np.stack([text_start, self.starts[first], self.ends[last]])
        text_start, start, end = byte_offsets - np.searchsorted(
            continuations, byte_offsets
        )
        return start - text_start, end - text_start


def split_words(texts: pa.Array, class_table: bytes) -> Words:
    """Lowercase A-Z and tokenize non-null ``texts`` with a ``build_byte_class_table`` table."""
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    data = pc.ascii_lower(texts).buffers()[2].to_pybytes()[: text_starts[-1]]
    classes = np.frombuffer(data.translate(class_table), np.uint8)

    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(classes[boundaries[:-1]])
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]

    separators = bytes(byte for byte in range(256) if not class_table[byte])
    words = pa.LargeStringArray.from_buffers(
        len(starts),
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(data.translate(None, separators)),
    ).dictionary_encode()
    return Words(
        words.dictionary, words.indices.to_numpy(), starts, ends, text_starts, data
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def replace_spans(text: str, spans: Iterable[tuple[int, int]], marker: str) -> str:
    """Merge ``spans`` and replace each resulting span of ``text`` with ``marker``."""
    offsets = [
        0,
        *(offset for span in merge_spans(spans) for offset in span),
        len(text),
    ]
    return marker.join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
