"""Tests for benchmark overlap (checked against a brute-force n-gram index) and passage removal."""

import hashlib
import re
from collections import defaultdict
from random import Random

import pytest

from tests.llm.support import (
    collect_by_id,
    documents,
    random_words,
    read_input_rows,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows
from vitalsieve.llm.decontamination import decontaminate, find_contamination
from vitalsieve.llm.jobs import benchmark_overlap
from vitalsieve.llm.suffix_automaton import SuffixAutomaton

ITEM_SCHEMA = "item_id long, text string"
QUESTION = "one two three four five six seven eight nine ten eleven"


def tokenize_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def build_ngram_index(items, window):
    ngram_index = defaultdict(set)
    for item_id, words in items:
        for start in range(max(len(words) - window + 1, bool(words))):
            ngram_index[tuple(words[start : start + window])].add(str(item_id))
    return ngram_index


def brute_force_overlap(words, ngram_index):
    hit_positions, item_ids = set(), set()
    for width in {len(ngram) for ngram in ngram_index}:
        for start in range(len(words) - width + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + width])):
                hit_positions.update(range(start, start + width))
                item_ids |= matched_ids
    return hit_positions, item_ids


@pytest.mark.parametrize("seed", range(40))
def test_automaton_finds_all_ngrams_and_longest_match(seed):
    rng = Random(seed)
    window = rng.randint(1, 6)
    items = [(str(n), rng.choices(range(3), k=rng.randrange(12))) for n in range(6)]
    vocabulary = {word for _, words in items for word in words}
    tokens = [
        word if word in vocabulary else -1
        for word in rng.choices([0, 1, 2] * 4 + [3], k=80)
    ]

    match = SuffixAutomaton(items, window).match(tokens)

    hit_positions = {
        position for start, end in match.ranges for position in range(start, end)
    }
    assert (hit_positions, match.items) == brute_force_overlap(
        tokens, build_ngram_index(items, window)
    )
    ngrams = {
        tuple(words[a:b]) for _, words in items for b in range(13) for a in range(b + 1)
    }
    match_lengths = (
        b - a for b in range(81) for a in range(b + 1) if tuple(tokens[a:b]) in ngrams
    )
    assert match.longest == max(match_lengths)


def test_job_matches_brute_force_on_sample_data(spark, larger_dir):
    items = [
        (item["item_id"], tokenize_words(item["text"]))
        for item in read_input_rows(larger_dir, "benchmark")
    ]
    ngram_index = build_ngram_index(items, 10)
    result = collect_by_id(benchmark_overlap(spark, larger_dir))
    for doc in read_input_rows(larger_dir, "documents"):
        words, row = tokenize_words(doc["text"]), result[doc["doc_id"]]
        hit_positions, item_ids = brute_force_overlap(words, ngram_index)
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (
            len(words),
            len(hit_positions),
            len(item_ids),
        )
        assert (
            row["items_sha256"]
            == hashlib.sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        )
        assert row["contaminated"] == bool(hit_positions)
    assert any(row["contaminated"] for row in result.values())


def test_sharded_benchmark_matches_unsharded_result(spark):
    rng = Random(1)
    items = [(n, " ".join(random_words(rng, rng.randrange(9), 4))) for n in range(12)]
    benchmark = table(spark, items, ITEM_SCHEMA)
    docs = documents(spark, [" ".join(random_words(rng, 30, 5)) for _ in range(20)])
    unsharded = collect_by_id(find_contamination(docs, benchmark, window=4))
    assert (
        collect_by_id(find_contamination(docs, benchmark, window=4, shard_bytes=50))
        == unsharded
    )
    assert any(len(row["items"]) > 1 for row in unsharded.values())


def test_handles_edge_case_items_and_documents(spark):
    items = [(10, QUESTION), (9, QUESTION), (9, QUESTION), (None, "Tiny, item")]
    items += [(3, None), (4, "?!")]
    long_text = "filler " * 400_000 + QUESTION
    texts = [
        None,
        "",
        "é😀 TINY--item!",
        QUESTION.removesuffix(" ten eleven"),
        long_text,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "n_hit")
    result = collect_by_id(find_contamination(docs, table(spark, items, ITEM_SCHEMA)))
    summary = {
        n: (row["n_words"], row["n_hit"], row["items"]) for n, row in result.items()
    }
    assert summary == {
        0: (0, 0, []),
        1: (0, 0, []),
        2: (3, 2, [""]),
        3: (9, 0, []),
        4: (400_011, 11, ["10", "9"]),
    }
    assert result[2]["spans"] == [{"start": 3, "end": 13}]
    assert result[3]["longest_match"] == 9 and result[3]["row"] == "extra"


def test_removes_matched_passages_and_drops_fully_contaminated_documents(spark):
    prefix, suffix = "Über " * 8, " end." * 8
    docs = documents(
        spark, [None, "clean text", prefix + QUESTION.upper() + suffix, QUESTION]
    )
    benchmark = table(spark, [(1, QUESTION)], ITEM_SCHEMA)
    cleaned = decontaminate(docs, benchmark)
    expected = f"{prefix}[removed]{suffix}"
    assert cleaned.dtypes == docs.dtypes
    assert {
        n: (row["text"], row["n_chars"]) for n, row in collect_by_id(cleaned).items()
    } == {
        0: (None, None),
        1: ("clean text", 10),
        2: (expected, len(expected)),
    }
    assert decontaminate(docs.union(docs), benchmark).count() == 6


def test_handles_empty_tables_and_avoids_shuffle(spark):
    benchmark = table(spark, [(1, QUESTION)], ITEM_SCHEMA)
    docs = documents(spark, [QUESTION])
    assert rows(find_contamination(docs.limit(0), benchmark)) == []
    assert collect_by_id(find_contamination(docs, benchmark.limit(0)))[0]["n_hit"] == 0
    unshuffled_docs = spark.range(5).selectExpr("string(id) AS text")
    plan = get_physical_plan(decontaminate(unshuffled_docs, benchmark))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
