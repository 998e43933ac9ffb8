"""Tests for CRF forward-backward inference and held-out language identification accuracy."""

import zlib
from itertools import product
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    read_input_rows,
    table,
    with_conflicting_columns,
)
from tests.support import rows
from vitalsieve.llm import chain_crf
from vitalsieve.llm.jobs import document_languages
from vitalsieve.llm.language_id import (
    TrainingConfig,
    fit_language_model,
    identify_languages,
    filter_by_language,
)

# Syllables for three synthetic languages. Two of them share "na" and "to".
SYLLABLES = {
    "aa": "ka ki ru mo na to",
    "bb": "sch ung ber ö na to",
    "cc": "да ни по ст ов",
}


def generate_passage(rng, language, num_words):
    syllables = SYLLABLES[language].split()
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(0)
    values = [
        (n, generate_passage(rng, lang, 60), lang)
        for n, lang in enumerate([*SYLLABLES] * 60)
    ]
    edge_cases = [
        (None, None, "aa"),
        (900, "123", "digits"),
        (901, "kaki", None),
        *values[:1] * 50,
    ]
    return table(spark, values + edge_cases, DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(with_conflicting_columns(labelled))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(6, 3))
    transitions = rng.normal(size=(3, 3))
    is_start = np.array([True, False, False, True, True, False])
    marginals = np.zeros((6, 3))
    transition_counts = np.zeros((3, 3))
    total = 0
    for labels in product(range(3), repeat=6):
        label_pairs = [(labels[n - 1], labels[n]) for n in np.flatnonzero(~is_start)]
        weight = np.exp(
            scores[range(6), labels].sum()
            + sum(transitions[pair] for pair in label_pairs)
        )
        total += weight
        marginals[range(6), labels] += weight
        np.add.at(transition_counts, tuple(zip(*label_pairs)), weight)
    actual = chain_crf.compute_expectations(scores, is_start, transitions)
    assert actual[0] == pytest.approx(marginals / total) and actual[1] == pytest.approx(
        transition_counts / total
    )


def test_evidence_propagates_across_long_chain():
    scores = np.zeros((1000, 2))
    is_start = np.arange(1000) == 0
    scores[500, 1] = 3
    marginals = chain_crf.compute_marginals(scores, is_start, 30 * np.eye(2))
    assert marginals[:, 1] == pytest.approx(1 / (1 + np.exp(-3)))


def test_document_languages_is_accurate_on_held_out_documents(spark, larger_dir):
    predictions = collect_by_id(document_languages(spark, larger_dir))
    is_correct = []
    for doc in read_input_rows(larger_dir, "documents"):
        row = predictions[doc["doc_id"]]
        assert row["held_out"] == (zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1)
        assert 0 <= row["score"] <= 1
        is_correct += [row["lang_pred"] == doc["lang"]] * row["held_out"]
    assert np.mean(is_correct) >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, labelled, tmp_path):
    masked_label_expr = "if(crc32(string(doc_id)) % 3 = 1, 'hidden', lang) AS lang"
    labelled.selectExpr("doc_id", "text", masked_label_expr).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predicted = {
        row["lang_pred"] for row in rows(document_languages(spark, str(tmp_path)))
    }
    assert predicted == {*SYLLABLES, "und"}


def test_code_switched_text_is_labelled_per_word(spark, model):
    rng = Random(1)
    passages = [
        (lang, generate_passage(rng, lang, rng.randint(4, 15)))
        for lang in [*SYLLABLES] * 20
    ]
    text = ", ".join(passage for _, passage in passages)
    expected = [lang for lang, passage in passages for _ in passage.split()]
    [row] = rows(identify_languages(documents(spark, [text]), model))
    segments = (segment.values() for segment in row["segments"])
    labels = [
        language for language, start, end in segments for _ in text[start:end].split()
    ]
    assert np.mean(np.array(labels) == expected) > 0.95
    assert (model.transitions.argmax(axis=1) == range(3)).all()
    assert row["score"] < 0.5 and row["confidence"] > 0.9


def test_filter_keeps_only_known_languages_including_code_switched_text(spark, model):
    code_switched = " ".join(
        generate_passage(Random(3), lang, 20) for lang in SYLLABLES
    )
    docs = documents(spark, [None, "1 2 3", "άγνωστη γραφή και kakiru", code_switched])
    assert [row["doc_id"] for row in rows(filter_by_language(docs, model))] == [3]


def test_edge_case_texts_and_long_text_with_late_language_switch(spark, model):
    rng = Random(2)
    long_text = (
        f"{generate_passage(rng, 'aa', 100_000)} {generate_passage(rng, 'cc', 200_000)}"
    )
    docs = documents(spark, [None, "", "12 … 😀 !", "SCHÖBER", long_text])
    docs = with_conflicting_columns(docs, "score", "verdict")
    predictions = collect_by_id(identify_languages(docs, model))
    assert [predictions[n]["lang_pred"] for n in range(5)] == [
        "und",
        "und",
        "und",
        "bb",
        "cc",
    ]
    assert predictions[0]["score"] == 0 and predictions[4]["score"] == pytest.approx(
        2 / 3, abs=0.01
    )
    filtered_df = filter_by_language(docs.union(docs), model, languages=["bb"])
    assert filtered_df.dtypes == docs.dtypes and [
        row["doc_id"] for row in rows(filtered_df)
    ] == [3, 3]


def test_training_is_independent_of_partitioning(labelled):
    config = TrainingConfig(docs_per_language=20)
    model_a, model_b = (
        fit_language_model(labelled.repartition(n), config) for n in (1, 5)
    )
    assert np.array_equal(model_a.weights, model_b.weights) and model_a.languages == [
        *SYLLABLES
    ]


def test_unlabelled_training_data_and_empty_input(spark, model):
    docs = documents(spark, ["some text"])
    assert (
        collect_by_id(identify_languages(docs, fit_language_model(docs)))[0][
            "lang_pred"
        ]
        == "und"
    )
    assert rows(identify_languages(docs.limit(0), model)) == []
