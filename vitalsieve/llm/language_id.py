"""Word-level language identification with a linear-chain conditional random field (CRF).

Word features are character n-grams, prefixes, suffixes and per-language lexicon membership.
Learned transition scores model dependencies between adjacent words, and forward-backward computes
each word's marginal probability per language, including in code-switched text.

The model is fitted on a bounded sample and has a fixed size. Inference runs map-side on full
documents, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from vitalsieve.llm import chain_crf
from vitalsieve.llm.batches import (
    index_ranges,
    lengths_to_offsets,
    sanitize_text,
    text_udf,
)
from vitalsieve.llm.rows import pack_rows, uniform, unpack_rows
from vitalsieve.llm.words import HASH_FACTOR, Words, build_byte_class_table, split_words

UNDETERMINED = "und"

_ALPHABET = build_byte_class_table(rb"[a-z\x80-\xff]")
_FEATURE_BITS = 17
_LONGEST_NGRAM = 3
_LONGEST_AFFIX = 4
_LEXICON_MIN_COUNT = 3

_PASSAGES_PER_STEP = 128
_MEAN_PASSAGE_WORDS = 20
_MEAN_PASSAGES_PER_CHAIN = 2
_LEARNING_RATE = 0.1

_SEGMENT_TYPE = pa.struct(
    [("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)
_PREDICTION_TYPE = pa.struct(
    [
        ("lang_pred", pa.string()),
        ("score", pa.float64()),
        ("confidence", pa.float64()),
        ("segments", pa.list_(_SEGMENT_TYPE)),
    ]
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and number of epochs.

    About ``docs_per_language`` documents are sampled per language, with the total capped at that
    times the number of languages. Each contributes ``excerpt_chars`` characters at a random offset.
    """

    docs_per_language: int = 500
    excerpt_chars: int = 800
    max_languages: int = 200
    epochs: int = 3
    seed: int = 0


DEFAULT_TRAINING_CONFIG = TrainingConfig()


class _Features(NamedTuple):
    """Sparse feature matrix for ``size`` terms, in COO format (rows ``owners``, columns ``ids``)."""

    owners: np.ndarray
    ids: np.ndarray
    size: int

    def scores(self, weights: np.ndarray) -> np.ndarray:
        sums = [np.bincount(self.owners, row[self.ids], self.size) for row in weights]
        return np.stack(sums, axis=1)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF with one row of feature weights and one of transition scores per language."""

    languages: Sequence[str]
    letters: frozenset[str]
    lexicon: dict[str, list[int]]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, terms: Sequence[str]) -> _Features:
        """Extract hashed n-gram, hashed affix and lexicon membership features for each term."""
        padded = [f" {term} " for term in terms]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        char_to_term = np.repeat(
            np.arange(len(padded)), np.fromiter(map(len, padded), int, len(padded))
        )
        is_padding = code_points == ord(" ")

        term_ids = []
        feature_ids = []
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        for end_offset in range(_LONGEST_AFFIX + 1):
            hashes = (hashes[:-1] + code_points[end_offset:]) * HASH_FACTOR
            starts = slice(len(hashes))
            mask = char_to_term[starts] == char_to_term[end_offset:]
            if end_offset >= _LONGEST_NGRAM:
                mask &= is_padding[starts] | is_padding[end_offset:]
            term_ids.append(char_to_term[starts][mask])
            feature_ids.append(
                (hashes[mask] >> np.uint64(64 - _FEATURE_BITS)).astype(np.int64)
            )

        lexicon_hits = [
            (term_id, 2**_FEATURE_BITS + language_id)
            for term_id, term in enumerate(terms)
            for language_id in self.lexicon.get(term, ())
        ]
        lexicon_hits = np.array(lexicon_hits, np.int64).reshape(-1, 2).T
        return _Features(
            np.hstack([*term_ids, lexicon_hits[0]]),
            np.hstack([*feature_ids, lexicon_hits[1]]),
            len(padded),
        )

    def label(self, texts: pa.Array) -> pa.Array:
        """Return a prediction struct per text, with the columns ``identify_languages`` adds."""
        words = _tokenize_words(texts)
        if not self.languages or not len(words.codes):
            return pa.array(
                [(UNDETERMINED, 0.0, 0.0, [])] * len(texts), _PREDICTION_TYPE
            )
        doc_offsets = words.bounds
        counts = np.diff(doc_offsets)
        doc_starts = doc_offsets[:-1][counts > 0]
        is_chain_start = np.zeros(len(words.codes), bool)
        is_chain_start[doc_starts] = True
        terms = words.spellings()
        emissions = self.features(terms).scores(self.weights)[words.codes]
        marginals = chain_crf.compute_marginals(
            emissions, is_chain_start, self.transitions
        )
        is_unknown_script = np.fromiter(map(self.letters.isdisjoint, terms), bool)[
            words.codes
        ]

        word_scores = np.column_stack(
            [marginals, marginals.max(axis=1) * ~is_unknown_script]
        )
        means = np.zeros((len(texts), word_scores.shape[1]))
        means[counts > 0] = (
            np.add.reduceat(word_scores, doc_starts) / counts[counts > 0, None]
        )
        shares = means[:, :-1].clip(0, 1)
        confidence = means[:, -1].clip(0, 1)
        label_names = pa.array([*self.languages, UNDETERMINED])
        predicted_languages = label_names.take(
            np.where(counts > 0, shares.argmax(axis=1), len(self.languages))
        )

        labels = marginals.argmax(axis=1)
        segment_starts = np.flatnonzero(is_chain_start | (labels != np.roll(labels, 1)))
        spans = words.char_spans(
            segment_starts, np.append(segment_starts[1:], len(labels)) - 1
        )
        segments = pa.ListArray.from_arrays(
            np.searchsorted(segment_starts, doc_offsets).astype(np.int32),
            pa.StructArray.from_arrays(
                [label_names.take(labels[segment_starts]), *spans],
                fields=list(_SEGMENT_TYPE),
            ),
        )
        columns = [predicted_languages, shares.max(axis=1), confidence, segments]
        return pa.StructArray.from_arrays(columns, fields=list(_PREDICTION_TYPE))


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> LanguageModel:
    """Fit a model on the ``text`` and non-null ``lang`` of a sample of ``docs``.

    Code-switched training text is synthesised by splicing passages from different documents.
    ``doc_id`` is only used for sampling, which is independent of partitioning. Excerpts are
    deduplicated. If the labelled text has no letters, the model has no languages and always
    predicts ``und``.
    """
    sample = _sample_training_data(docs, config)
    words = _tokenize_words(sample["text"].combine_chunks())
    word_languages = np.repeat(sample["lang"].to_numpy(), np.diff(words.bounds))
    languages, labels = np.unique(word_languages, return_inverse=True)
    terms = words.spellings()

    lexicon = defaultdict(list)
    pairs, counts = np.unique(
        words.codes * np.int64(len(languages)) + labels, return_counts=True
    )
    for pair in pairs[counts >= _LEXICON_MIN_COUNT].tolist():
        term_id, language_id = divmod(pair, len(languages))
        lexicon[terms[term_id]].append(language_id)

    num_languages = len(languages)
    weights = np.zeros((num_languages, 2**_FEATURE_BITS + num_languages), np.float32)
    letters = frozenset("".join(terms))
    transitions = np.zeros((num_languages, num_languages))
    model = LanguageModel(
        languages.tolist(), letters, dict(lexicon), weights, transitions
    )
    _maximise_likelihood(model, words, labels, config)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred``, ``score``, ``confidence`` and ``segments`` based on ``text``.

    ``lang_pred`` is the language with the largest expected share of the words, with ties broken
    alphabetically, and ``score`` is that share. ``confidence`` is the mean probability of each
    word's predicted label; words in a script unseen in training count as 0. ``segments`` lists the
    spans of consecutive words in one language, with ``start`` and ``end`` in code points. Text that
    is null or has no letters gets ``und``, zeros and no segments. Rows are labelled independently.
    """
    return unpack_rows(
        _with_predictions(docs, model),
        {name: f"verdict.{name}" for name in _PREDICTION_TYPE.names},
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Keep documents predicted as one of ``languages`` with confidence above ``min_confidence``.

    ``languages`` defaults to all of the model's languages. Text that switches between known
    languages still gets high confidence, so it is kept.
    """
    is_allowed_language = col("verdict.lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    filtered = _with_predictions(docs, model).filter(
        is_allowed_language & (col("verdict.confidence") > min_confidence)
    )
    return filtered.select("row.*")


def _with_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    return pack_rows(
        docs, verdict=text_udf(model.label, _PREDICTION_TYPE)(sanitize_text("text"))
    )


def _tokenize_words(texts: pa.Array) -> Words:
    words = split_words(texts, _ALPHABET)
    letters_only = pc.replace_substring_regex(words.vocabulary, r"\P{L}+", "")
    return words.respelled(pc.utf8_lower(letters_only))


def _sample_training_data(docs: DataFrame, config: TrainingConfig) -> pa.Table:
    labelled = docs.filter(isnotnull("lang")).select(
        "doc_id", col("lang").cast("string"), sanitize_text("text").alias("text")
    )
    counts = labelled.groupBy("lang").count().limit(config.max_languages + 1).collect()
    if len(counts) > config.max_languages:
        raise ValueError(
            f"the documents name more than {config.max_languages} languages"
        )

    sample_rate = when(lit(False), 0.0)
    for language, count in counts:
        sample_rate = sample_rate.when(
            col("lang") == language, config.docs_per_language / count
        )
    max_offset = greatest(length("text") - config.excerpt_chars, lit(0))
    start = (pmod(xxhash64("text"), max_offset + 1) + 1).cast("int")
    return (
        labelled.filter(uniform("doc_id", "text", lit(config.seed)) < sample_rate)
        .select("lang", substring("text", start, config.excerpt_chars).alias("text"))
        .distinct()
        .orderBy(xxhash64("text", "lang"))
        .limit(config.docs_per_language * len(counts))
        .toArrow()
    )


def _maximise_likelihood(
    model: LanguageModel, words: Words, labels: np.ndarray, config: TrainingConfig
) -> None:
    """Maximise the conditional log-likelihood with mini-batch AdaGrad, updating ``model`` in place."""
    rng = np.random.default_rng(config.seed)
    terms = words.spellings()
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    for _ in range(config.epochs):
        for word_indices, is_chain_start in _generate_spliced_chains(words.bounds, rng):
            term_ids, codes = np.unique(words.codes[word_indices], return_inverse=True)
            features = model.features(terms[term_ids])
            emissions = features.scores(model.weights)[codes]
            expected, expected_transitions = chain_crf.compute_expectations(
                emissions, is_chain_start, model.transitions
            )

            observed = np.eye(len(model.languages))[labels[word_indices]]
            successors = np.flatnonzero(~is_chain_start)
            gradient = (
                observed[successors - 1].T @ observed[successors] - expected_transitions
            )
            transition_accumulator += gradient**2
            # Use a larger step: a transition score is one weight, while an emission score sums many.
            model.transitions[:] += (
                10 * _LEARNING_RATE * gradient / np.sqrt(transition_accumulator)
            )

            feature_ids, inverse = np.unique(features.ids, return_inverse=True)
            term_errors = [
                np.bincount(codes, errors) for errors in (observed - expected).T
            ]
            gradient = np.stack(
                [np.bincount(inverse, row[features.owners]) for row in term_errors]
            )
            weight_accumulator[:, feature_ids] += gradient**2
            model.weights[:, feature_ids] += (
                _LEARNING_RATE * gradient / np.sqrt(weight_accumulator[:, feature_ids])
            )


def _generate_spliced_chains(
    doc_offsets: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split all texts into passages and randomly concatenate them into chains.

    Yields the word indices and a chain-start mask for each mini-batch.
    """
    is_boundary = rng.random(doc_offsets[-1] + 1) < 1 / _MEAN_PASSAGE_WORDS
    is_boundary[doc_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    order = rng.permutation(len(boundaries) - 1)
    for batch_start in range(0, len(order), _PASSAGES_PER_STEP):
        passages = order[batch_start : batch_start + _PASSAGES_PER_STEP]
        lengths = boundaries[passages + 1] - boundaries[passages]
        is_chain_start = np.zeros(lengths.sum(), bool)
        is_chain_start[lengths_to_offsets(lengths)[:-1]] = (
            rng.random(len(lengths)) < 1 / _MEAN_PASSAGES_PER_CHAIN
        )
        is_chain_start[0] = True
        yield index_ranges(boundaries[passages], lengths), is_chain_start
