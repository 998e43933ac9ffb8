"""Tests for the cube method's balance and inclusion probabilities, and for source mixing."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    read_input_rows,
    table,
    with_conflicting_columns,
)
from tests.support import rows
from vitalsieve.llm import cube_method
from vitalsieve.llm.jobs import TRAINING_MIX, cyclic_weights, source_mix
from vitalsieve.llm.mixing import MixConfig, mix_sources, plan_mix

WEIGHT_SCHEMA = "source string, weight double"


def make_sized_documents(spark, sizes, partitions=3):
    values = [(n, "w " * size, None, source) for n, (source, size) in enumerate(sizes)]
    return table(spark, values, DOCUMENT_SCHEMA, partitions)


def summarize_by_source(df):
    rows_by_source = defaultdict(list)
    for row in rows(df):
        rows_by_source[row["source"]].append(row)
    return rows_by_source


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    probabilities = rng.random(40)
    sizes = rng.integers(0, 6, 40) ** 3
    samples = np.array(
        [
            cube_method.run_flight_phase(probabilities, sizes, 2, rng)
            for _ in range(1500)
        ]
    )
    assert (cube_method.is_undecided(samples).sum(axis=1) <= 2).all()
    assert samples.sum(axis=1) == pytest.approx(probabilities.sum())
    assert samples @ sizes == pytest.approx(probabilities @ sizes)
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.05)


def test_source_mix_meets_all_targets_on_sample_data(spark, larger_dir):
    sizes = {
        doc["doc_id"]: len(doc["text"].split())
        for doc in read_input_rows(larger_dir, "documents")
    }
    rows_by_source = summarize_by_source(source_mix(spark, larger_dir))
    assert {
        row["doc_id"]: row["size"] for docs in rows_by_source.values() for row in docs
    } == sizes
    assert sum(docs[0]["target"] for docs in rows_by_source.values()) == pytest.approx(
        1.5 * sum(sizes.values())
    )
    for docs in rows_by_source.values():
        assert docs[0]["source_size"] == sum(row["size"] for row in docs)
        assert sum(row["taken"] for row in docs) == pytest.approx(
            docs[0]["target"], rel=0.01
        )
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in docs)


def test_source_shortfall_is_redistributed_by_weight(spark):
    # With a 1500-word budget and weights 3, 1, 2, 3, "B" is exhausted first, then the null source.
    docs = make_sized_documents(spark, [("B", 10), ("a", 300), ("é", 390), (None, 300)])
    plan = summarize_by_source(plan_mix(docs, cyclic_weights(docs), TRAINING_MIX))
    targets = {source: source_rows[0]["target"] for source, source_rows in plan.items()}
    assert targets == pytest.approx(
        {"B": 20, "a": 880 / 3, "é": 2 * 880 / 3, None: 600}
    )


def test_skewed_source_is_balanced_across_cells_regardless_of_partitioning(any_spark):
    rng = Random(0)
    sizes = [
        ("hot" if n % 3 else "cold", int(rng.lognormvariate(3, 1))) for n in range(3000)
    ]
    weights = table(any_spark, [("hot", 1), ("cold", 1), ("absent", 5)], WEIGHT_SCHEMA)
    config = MixConfig(budget=0.8, max_repeats=2, cell_docs=40, landing_docs=10)
    plan = plan_mix(make_sized_documents(any_spark, sizes), weights, config)
    for docs in summarize_by_source(plan).values():
        rate = docs[0]["target"] / docs[0]["source_size"]
        assert sum(row["taken"] for row in docs) == pytest.approx(
            docs[0]["target"], abs=30
        )
        assert sum(row["copies"] for row in docs) == pytest.approx(
            rate * len(docs), abs=3
        )
    assert collect_by_id(
        plan_mix(make_sized_documents(any_spark, sizes, 7), weights, config)
    ) == collect_by_id(plan)


def test_mix_sources_upsamples_full_rows_with_nulls_and_duplicates(spark):
    values = [
        *[(1, "a b", None, "repeated")] * 10,
        (None, "c d e f g", None, None),
        (2, None, None, "wordless"),
        (3, "h i j k l", None, "unweighted"),
    ]
    docs = with_conflicting_columns(table(spark, values, DOCUMENT_SCHEMA), "copy")
    weights = [("repeated", 3), (None, 1), ("wordless", 1), ("unweighted", None)]
    mixed_df = mix_sources(
        docs,
        table(spark, weights, WEIGHT_SCHEMA),
        MixConfig(budget=4 / 3, max_repeats=2),
    )
    assert mixed_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in rows(mixed_df)) == {1: 15, None: 2}
    assert sorted(row["copy"] for row in rows(mixed_df) if row["doc_id"]) == list(
        range(1, 16)
    )


def test_empty_input_and_single_long_document(spark):
    docs = make_sized_documents(spark, [("a", 1_000_000)])
    weights = table(spark, [("a", 1)], WEIGHT_SCHEMA)
    assert collect_by_id(plan_mix(docs, weights, MixConfig()))[0]["taken"] == 1_000_000
    assert (
        rows(mix_sources(docs.limit(0), cyclic_weights(docs.limit(0)), TRAINING_MIX))
        == []
    )
