"""Tests for importance weights (checked against exact n-gram counts) and weighted resampling."""

import math
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    collect_by_id,
    documents,
    random_words,
    read_input_rows,
    with_conflicting_columns,
)
from tests.support import rows
from vitalsieve.llm.importance import fit_log_ratios, importance_resample
from vitalsieve.llm.jobs import quality_selection


def count_ngrams(*texts):
    return Counter(
        ngram for text in texts for ngram in [*text.split(), *pairwise(text.split())]
    )


def test_log_ratios_match_unhashed_ngram_models(spark):
    target_texts = ["a b a , c", "b a"]
    other_texts = ["c c $$ c", "a $$"]
    buckets = 1 << 20
    raw_docs = documents(spark, target_texts + other_texts)
    log_ratios = fit_log_ratios(documents(spark, target_texts), raw_docs, buckets)
    result = collect_by_id(importance_resample(raw_docs, log_ratios, k=2))
    target_counts = count_ngrams(*target_texts)
    raw_counts = count_ngrams(*target_texts, *other_texts)
    for doc_id, text in enumerate(target_texts + other_texts):
        expected = 0
        for ngram in count_ngrams(text).elements():
            raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + buckets)
            target_prob = (target_counts[ngram] + buckets * raw_prob) / (
                target_counts.total() + buckets
            )
            expected += math.log(target_prob / raw_prob)
        assert result[doc_id]["log_ratio"] == pytest.approx(expected)


def test_samples_documents_in_proportion_to_weight(spark):
    docs = documents(spark, ["good", "poor"] * 10_000)
    log_ratios = fit_log_ratios(
        documents(spark, ["good"] * 30_000 + ["poor"] * 5000), docs
    )
    sampled = rows(importance_resample(docs, log_ratios, k=1000).filter("keep"))
    low_weight, high_weight = sorted({math.exp(row["log_weight"]) for row in sampled})
    assert len(sampled) == 1000 and high_weight > 3 * low_weight
    good_fraction = np.mean([row["doc_id"] % 2 == 0 for row in sampled])
    assert good_fraction == pytest.approx(
        high_weight / (high_weight + low_weight), abs=0.04
    )


def test_repetitive_text_ranks_last_despite_common_words(spark):
    rng = Random(0)
    prose = [" ".join(random_words(rng, 200, vocabulary=500)) for _ in range(100)]
    repetitive_texts = [
        f"{word}, " * 100 for word in random_words(rng, 5, vocabulary=500)
    ]
    log_ratios = fit_log_ratios(
        documents(spark, prose), documents(spark, prose + repetitive_texts[1:])
    )
    docs = documents(spark, [repetitive_texts[0], "w1", *prose])
    result = collect_by_id(importance_resample(docs, log_ratios, k=101))
    assert result[0]["log_weight"] < -100 and not result[0]["keep"]


def test_job_separates_held_out_documents_by_quality(spark, larger_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{larger_dir}/documents.parquet")
    labels = spark.read.parquet(f"{larger_dir}/labels.parquet")
    labels.filter("doc_id % 3 > 0").write.parquet(f"{tmp_path}/labels.parquet")
    result = collect_by_id(quality_selection(spark, str(tmp_path)))
    held_out = [
        label
        for label in read_input_rows(larger_dir, "labels")
        if label["doc_id"] % 3 == 0
    ]
    poor_keep_flags, good_keep_flags = (
        [
            result[label["doc_id"]]["keep"]
            for label in held_out
            if label["quality"] == quality
        ]
        for quality in (0, 1)
    )
    assert np.mean(good_keep_flags) >= 0.95 and np.mean(poor_keep_flags) <= 0.2


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = documents(spark, [None, " ", "one", "long text " * 300_000])
    docs = with_conflicting_columns(docs.union(docs), "rank")
    log_ratios = fit_log_ratios(docs.limit(0), docs)
    assert log_ratios == pytest.approx(0)
    result = sorted(
        rows(importance_resample(docs, log_ratios, k=100)), key=lambda row: row["rank"]
    )
    assert [row["rank"] for row in result] == list(range(1, 9))
    assert [row["keep"] for row in result] == [True] * 4 + [False] * 4
    assert [row["doc_id"] for row in result[4:]] == [0, 0, 1, 1]
    assert {row["n_ngrams"] for row in result} == {0, 1, 1_199_999}

    empty_docs = docs.limit(0)
    assert (
        rows(
            importance_resample(empty_docs, fit_log_ratios(empty_docs, empty_docs), k=1)
        )
        == []
    )
