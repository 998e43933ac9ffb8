"""Tests for the Jaccard join and connected components against a brute-force reference."""

import re
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    documents,
    random_words,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, get_physical_plan, rows
from vitalsieve.llm import jaccard_join
from vitalsieve.llm.components import connected_components
from vitalsieve.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_components,
    jaccard_pairs,
)
from vitalsieve.llm.jobs import near_duplicate_groups
from vitalsieve.llm.jobs_sql import NEAR_DUPLICATE_GROUPS
from vitalsieve.llm.voronoi import SetSpace, find_region_links


def shingles(text, width=5):
    words = text.lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_edges(sets, threshold):
    return {
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if set_a and len(set_a & set_b) >= threshold * len(set_a | set_b)
    }


def brute_force_components(num_nodes, edges):
    roots = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return roots


def generate_near_duplicates(seed, num_clusters=4, cluster_size=35):
    """Generate text clusters by repeated random edits. Some clusters share a long passage."""
    rng = Random(seed)
    passage, texts = random_words(rng, 60), []
    for cluster in range(num_clusters):
        versions = [random_words(rng, rng.randint(15, 90)) + passage * (cluster % 2)]
        while len(versions) < cluster_size:
            words = list(rng.choice(versions))
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(4)] = random_words(
                rng, rng.randrange(4)
            )
            versions.append(words)
        texts += versions
    texts += [
        passage + random_words(rng, rng.randrange(25)) for _ in range(cluster_size)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def make_set_space(sets, threshold):
    elements = np.array(
        [hash(element) for shingle_set in sets for element in shingle_set]
    )
    return SetSpace(
        elements, np.array([len(shingle_set) for shingle_set in sets]), threshold
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.6", "0.8", "0.9", "1"])
@pytest.mark.parametrize("seed", range(3))
def test_find_region_links_matches_brute_force(seed, threshold):
    sets = [shingles(text) for text in generate_near_duplicates(seed)]
    threshold = Fraction(threshold)
    in_region = np.random.default_rng(seed).random(len(sets)) < 0.7
    edges = brute_force_edges(sets, threshold)
    expected = {(a, b) for a, b in edges if in_region[a] or in_region[b]}
    actual = find_region_links(make_set_space(sets, threshold), in_region)
    assert {
        (min(a, b), max(a, b)) for a, neighbours, _ in actual for b in neighbours
    } == expected

    labels = np.arange(len(sets))
    list(
        find_region_links(
            make_set_space(sets, threshold), np.ones(len(sets), bool), labels
        )
    )
    assert labels.tolist() == brute_force_components(len(sets), edges)


def test_single_pivot_connects_near_duplicate_cluster():
    sets = [{*range(100), -n} for n in range(1, 2000)]
    labels = np.arange(len(sets))
    pivots = list(
        find_region_links(
            make_set_space(sets, Fraction("0.8")), np.ones(len(sets), bool), labels
        )
    )
    assert len(pivots) == 1 and not labels.any()


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(task_shingles=12_000),
        SimilarityConfig(0.55, 3, task_shingles=25_000),
    ],
    ids=["whole_regions", "split_regions", "low_threshold"],
)
def test_components_and_pairs_match_brute_force(spark, similarity):
    texts = generate_near_duplicates(7)
    sets = [shingles(text, similarity.shingle_words) for text in texts]
    edges = brute_force_edges(sets, similarity.ratio)
    docs = documents(spark, texts)

    actual = collect_by_id(jaccard_components(docs, similarity))
    roots = brute_force_components(len(sets), edges)
    assert [actual[n]["component_id"] for n in range(len(sets))] == roots
    assert [actual[n]["n_shingles"] for n in range(len(sets))] == list(map(len, sets))

    canonical_ids = [sets.index(shingle_set) for shingle_set in sets]
    expected = [
        (a, b) for a, b in edges if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    ]
    pairs = jaccard_pairs(docs, similarity).collect()
    assert sorted((a, b) for a, b, _ in pairs) == sorted(expected)
    for a, b, score in pairs:
        assert score == pytest.approx(len(sets[a] & sets[b]) / len(sets[a] | sets[b]))


def test_large_cluster_with_outliers_matches_brute_force(spark):
    rng, texts = Random(4), []
    for _ in range(500):
        words = random_words(Random(5), 100)
        for position in rng.sample(range(95), rng.randint(1, 4)):
            words[position : position + rng.randrange(2)] = random_words(
                rng, rng.randrange(2), 3
            )
        texts.append(" ".join(words))
    roots = brute_force_components(
        500, brute_force_edges([shingles(text) for text in texts], Fraction("0.8"))
    )
    actual = collect_by_id(
        jaccard_components(
            documents(spark, texts), SimilarityConfig(task_shingles=30_000)
        )
    )
    assert [actual[n]["component_id"] for n in range(500)] == roots and 5 < len(
        set(roots)
    ) < 200


def test_near_duplicate_groups_matches_sql(spark, sample_dir):
    assert_matches_sql(
        near_duplicate_groups(spark, sample_dir), NEAR_DUPLICATE_GROUPS, sample_dir
    )


def test_short_empty_long_and_borderline_texts(any_spark):
    short_words = random_words(Random(0), 14)
    long_words = random_words(Random(1), 300_000)
    texts = [None, "", " \n", "A b", "a\tB ", "a b c", "É", "é"]
    texts += [" ".join(short_words[:length]) for length in (14, 12, 10)]
    texts += [" ".join(long_words), " ".join(long_words[:-1000])]
    actual = collect_by_id(
        jaccard_components(with_conflicting_columns(documents(any_spark, texts)))
    )
    ids = [actual[n]["component_id"] for n in range(len(texts))]
    assert ids == [0, 1, 2, 3, 3, 5, 6, 7, 8, 8, 10, 11, 11]
    assert [actual[n]["n_shingles"] for n in range(11)] == [
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        1,
        10,
        8,
        6,
    ]


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    text = " ".join(random_words(Random(2), 60))
    values = [
        *[(5, text)] * 3,
        (None, text + " more"),
        (8, text + " else"),
        (5, "another text under a used id"),
        (None, "a text without an id"),
        *[(9, None)] * 2,
    ]
    docs = with_conflicting_columns(table(spark, values, DOCUMENT_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    actual = [(row["doc_id"], row["text"]) for row in rows(deduplicated_df)]
    assert sorted(actual, key=repr) == sorted([values[0], *values[5:]], key=repr)


@pytest.mark.parametrize("shared_id", [1, None])
def test_pruning_ignores_unique_shingles_of_other_set_with_same_id(spark, shared_id):
    text, unrelated = (" ".join(random_words(Random(n), n)) for n in (60, 900))
    values = [(shared_id, text), (shared_id, unrelated), (2, text + " more")]
    components_df = jaccard_components(table(spark, values * 2, DOCUMENT_SCHEMA))
    sizes = components_df.select("n_shingles", "component_size").collect()
    assert sorted(sizes) == sorted([(56, 4), (57, 4), (896, 2)] * 2)


def test_prunes_isolated_sets_and_their_duplicates_without_shuffling_digests(
    spark, monkeypatch
):
    def attach_spy(df, summary, *args):
        summaries.append(summary)
        return original_attach(df, summary, *args)

    original_attach = jaccard_join.attach
    summaries = []
    monkeypatch.setattr(jaccard_join, "attach", attach_spy)
    unique, duplicated, edited = (
        " ".join(random_words(Random(n), 500)) for n in range(3)
    )
    jaccard_components(
        documents(
            spark, [unique, duplicated, duplicated, edited, edited, edited + " more"]
        )
    )
    candidates_df = summaries[0]
    shingle_aggregates = [
        line
        for line in get_physical_plan(candidates_df).splitlines()
        if "keys=[shingle" in line
    ]
    assert shingle_aggregates and not any("high" in line for line in shingle_aggregates)
    assert sorted(row["doc_id"] for row in rows(candidates_df)) == [3, 5]


def test_region_pass_shuffles_only_member_shingles(spark, monkeypatch, capsys):
    def pin_spy(df):
        df.explain("formatted")
        plans.append(capsys.readouterr().out)
        return original_pin(df)

    original_pin = jaccard_join.pin
    plans = []
    no_broadcast_spark = spark.newSession()
    monkeypatch.setattr(jaccard_join, "pin", pin_spy)
    no_broadcast_spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    text = " ".join(random_words(Random(6), 100))
    docs = documents(no_broadcast_spark, [f"{text} end{n}" for n in range(15)])
    pairs = jaccard_pairs(docs, SimilarityConfig(task_shingles=12_000))
    assert pin_spy(pairs).count() == 15 * 14 / 2

    region_plans = [plan for plan in plans if "FlatMapGroupsInArrow" in plan]
    assert len(region_plans) > 1
    assert {
        len(re.findall(r"Exchange\nInput.*shingles#", plan)) for plan in region_plans
    } == {1}
    assert no_broadcast_spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_empty_input_returns_no_components(spark):
    assert rows(jaccard_components(documents(spark, []))) == []


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain = Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((300, leaf) for leaf in range(200, 300)),
        (301, 301),
    ]
    actual = connected_components(
        table(spark, edges * 2, "node long, other long")
    ).collect()
    roots = brute_force_components(302, edges)
    assert sorted(actual) == [
        (node, root) for node, root in enumerate(roots) if node != root
    ]
