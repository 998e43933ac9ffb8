"""Select documents that resemble a target corpus using importance resampling.

Following Xie et al., "Data selection for language models via importance resampling" (2023), target
and raw text are each modelled as a bag of hashed unigrams and bigrams. The ratio of a document's
two likelihoods is its importance weight. Adding Gumbel noise to the log weights and keeping the top
``k`` samples ``k`` documents without replacement in proportion to their weights.

Both models count every word of every document. Each task emits one row per hash bucket, so the
counts have a fixed size, and only ids and scores are sorted.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    greatest,
    lit,
    log,
)

from vitalsieve.llm.batches import pieces, sanitize_text, text_udf
from vitalsieve.llm.rows import uniform
from vitalsieve.llm.words import HASH_FACTOR, build_byte_class_table, split_words
from vitalsieve.operators.ordering import number_rows
from vitalsieve.workspace import pin

NUM_BUCKETS = 10_000
PASSAGE_NGRAMS = 256

# Runs of punctuation are separate tokens because they are a strong signal of text quality.
_ALPHABET = build_byte_class_table(rb"[0-9a-z\x80-\xff]", rb"[!-~]")
_REPEAT_LOOKBACK = 4
_SCORE_TYPE = pa.struct([("n_ngrams", pa.int64()), ("log_ratio", pa.float64())])


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, num_buckets: int = NUM_BUCKETS
) -> np.ndarray:
    """Return each hash bucket's log probability ratio of ``target`` to ``raw``, based on ``text``.

    The raw model uses add-one smoothing. The target model is smoothed with the same total number
    of pseudocounts, distributed according to the raw model. An empty target therefore favours no
    bucket, and a small one favours only those with strong evidence.
    """
    raw_counts = _count_ngrams_by_bucket(raw, num_buckets) + 1
    target_counts = _count_ngrams_by_bucket(target, num_buckets)
    raw_model = raw_counts / raw_counts.sum()
    target_model = (target_counts + num_buckets * raw_model) / (
        target_counts.sum() + num_buckets
    )
    return np.log(target_model / raw_model)


def importance_resample(
    docs: DataFrame,
    log_ratios: np.ndarray,
    k: int,
    passage_ngrams: int = PASSAGE_NGRAMS,
    seed: int = 0,
) -> DataFrame:
    """Score all ``docs`` and flag a weighted sample of ``k`` documents with ``keep``.

    Returns ``doc_id``, ``n_ngrams``, the full-text ``log_ratio``, ``log_weight``, ``gumbel_key``,
    its 1-based ``rank`` and ``keep``; other columns are ignored. The weight is normalised to an
    average passage of ``passage_ngrams`` n-grams so that document length does not outweigh
    quality.

    Text that is null or has no tokens gets null scores, ranks last and is never kept. Ties are
    broken by ascending ``doc_id``; duplicate rows tie, but each gets a distinct rank.
    """
    score = text_udf(partial(_score_texts, log_ratios), _SCORE_TYPE)(
        sanitize_text("text")
    )
    num_passages = greatest(col("n_ngrams") / passage_ngrams, lit(1))
    gumbel_noise = -log(-log(uniform("doc_id", "n_ngrams", lit(seed))))
    scored = (
        docs.select("doc_id", score.alias("score"))
        .select("doc_id", "score.*")
        .withColumn("log_weight", col("log_ratio") / num_passages)
        .withColumn("gumbel_key", col("log_weight") + gumbel_noise)
    )
    sort_order = [desc_nulls_last("gumbel_key"), asc_nulls_last("doc_id")]
    ranked = number_rows(pin(scored), sort_order, "rank", start=1)
    return ranked.withColumn("keep", (col("rank") <= k) & (col("n_ngrams") > 0))


def _count_ngrams_by_bucket(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for chunk in pieces(batch["text"]):
                counts += np.bincount(
                    _hash_ngrams(batch["text"][chunk], num_buckets)[1],
                    minlength=num_buckets,
                )
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "count": counts[nonzero_buckets]}
        )

    totals = (
        docs.select(sanitize_text("text").alias("text"))
        .mapInArrow(count_partition, "bucket long, count long")
        .groupBy("bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), num_buckets
    )


def _hash_ngrams(texts: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    All bigrams that repeat a recent bigram hash to the same bucket. Otherwise, the score of
    repetitive text would depend on the few buckets it happens to hash to.
    """
    words = split_words(texts, _ALPHABET)
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    unigrams = words.hashes()
    same_text = text_indices[1:] == text_indices[:-1]
    bigrams = unigrams[:-1] * HASH_FACTOR + unigrams[1:]
    is_repeat = np.zeros(len(bigrams), bool)
    for lag in range(1, _REPEAT_LOOKBACK + 1):
        is_repeat[lag:] |= (bigrams[lag:] == bigrams[:-lag]) & (
            text_indices[lag:-1] == text_indices[: -lag - 1]
        )
    bigrams[is_repeat] = 0
    high_bits = (np.concatenate([unigrams, bigrams[same_text]]) >> np.uint64(33)).view(
        np.int64
    )
    return (
        np.concatenate([text_indices, text_indices[1:][same_text]]),
        high_bits * num_buckets >> 31,
    )


def _score_texts(log_ratios: np.ndarray, texts: pa.Array) -> pa.Array:
    text_indices, buckets = _hash_ngrams(texts, len(log_ratios))
    counts = np.bincount(text_indices, minlength=len(texts))
    sums = np.bincount(text_indices, log_ratios[buckets], len(texts))
    columns = [counts, pa.array(sums, pa.float64(), mask=counts == 0)]
    return pa.StructArray.from_arrays(columns, fields=list(_SCORE_TYPE))
