"""Extract the main text of web pages using a graphical model over their DOM trees.

Each node is content, boilerplate, or a wrapper around both. Node features score each state, and
parent-child potentials encourage consistent states within a subtree. An upward and a downward pass
of sum-product message passing give each text run its probability of being content.

The model is trained on a bounded sample of labelled pages. All pages are then fully parsed
map-side, without a shuffle.
"""

import zlib
from collections.abc import Iterable, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, xxhash64

from vitalsieve.llm.batches import sanitize_text, text_udf
from vitalsieve.llm.page_layouts import CONTENT, generate_training_pages
from vitalsieve.llm.page_tree import (
    LABEL_ATTRIBUTE,
    TEXT,
    Node,
    extract_node_features,
    parse_page,
)
from vitalsieve.llm.rows import pack_rows, unpack_rows
from vitalsieve.llm.tree_crf import Forest, TreeModel, fit_tree_model

_BOILERPLATE, _WRAPPER, _CONTENT = range(3)
# Indexed by (parent state, child state). Equal states and content in a wrapper have no penalty.
_LEARNED_EDGES = np.array([[0, 1, 1], [1, 0, 0], [1, 1, 0]])
_NUM_FEATURES = 1 << 15
_BLOCK_TYPE = pa.struct([("n_chars", pa.int64()), ("probability", pa.float64())])
_EXTRACTION_TYPE = pa.struct([("text", pa.string()), ("blocks", pa.list_(_BLOCK_TYPE))])


def fit_content_model(
    pages: DataFrame,
    sample_pages: int = 100,
    max_page_bytes: int = 100_000,
    starter_layouts: int = 400,
) -> TreeModel:
    """Train on the ``html`` of up to ``sample_pages`` labelled pages of at most ``max_page_bytes``.

    Pages are labelled manually with ``data-label="content"`` or ``"boilerplate"`` on their
    elements; the innermost label takes precedence. A page with a single ``<article>`` is labelled
    automatically: that element is content, except for parts whose names indicate boilerplate.
    Other pages are ignored. ``starter_layouts`` synthetic pages are added to cover layouts missing
    from the sample.
    """
    html = col("html")
    may_be_labelled = html.contains("<article") | html.contains(LABEL_ATTRIBUTE)
    eligible = pages.filter((octet_length(html) <= max_page_bytes) & may_be_labelled)
    # Sample hashes first; otherwise every task would send its own candidate pages in full.
    page_hashes = (
        eligible.select(xxhash64(html).alias("draw")).distinct().orderBy("draw")
    )
    sampled = eligible.filter(
        xxhash64(html).isin([row.draw for row in page_hashes.take(sample_pages)])
    )
    sample_html = sorted(
        row[0] for row in sampled.select(sanitize_text("html")).distinct().collect()
    )

    trees = map(parse_page, [*sample_html, *generate_training_pages(starter_layouts)])
    labelled = [
        (nodes, states)
        for nodes in trees
        if _CONTENT in (states := _ground_truth_states(nodes))
    ]
    if not labelled:
        raise ValueError("there is no labelled page to learn from")
    trees, states = zip(*labelled)
    return fit_tree_model(
        _build_forest(trees), np.concatenate(states), _NUM_FEATURES, _LEARNED_EDGES
    )


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Add or replace the ``text`` and ``blocks`` columns, extracted from each row's full ``html``.

    ``text`` contains the runs whose content marginal exceeds ``threshold``. Character references
    are decoded, whitespace within a block is collapsed, and blocks are separated by a blank line.
    ``blocks`` holds the length and marginal of every block, including dropped ones. A page that is
    null or has no content yields an empty string.
    """
    extract_udf = text_udf(partial(_extract_batch, model, threshold), _EXTRACTION_TYPE)
    extracted = pack_rows(pages, main=extract_udf(sanitize_text("html")))
    return unpack_rows(
        extracted, {name: f"main.{name}" for name in _EXTRACTION_TYPE.names}
    )


def _ground_truth_states(nodes: list[Node]) -> list[int]:
    if any(node.label == CONTENT for node in nodes):
        is_content = [node.label == CONTENT for node in nodes]
    else:
        is_content = [False] * len(nodes)
        if sum(node.tag == "article" for node in nodes) == 1:
            for i, node in enumerate(nodes):
                in_article = node.tag == "article" or is_content[node.parent]
                is_content[i] = in_article and node.zone == ("article",)

    states = [_CONTENT if flag else _BOILERPLATE for flag in is_content]
    for i in reversed(range(1, len(nodes))):
        if states[i] != _BOILERPLATE and not is_content[nodes[i].parent]:
            states[nodes[i].parent] = _WRAPPER
    return states


def _build_forest(trees: Iterable[list[Node]]) -> Forest:
    parents, depths, features = [], [], []
    for nodes in trees:
        offset = len(parents)
        parents += [offset + node.parent for node in nodes]
        depths += [node.depth for node in nodes]
        features += [
            [zlib.crc32(name.encode()) % _NUM_FEATURES for name in feature_names]
            for feature_names in extract_node_features(nodes)
        ]
    return Forest(parents, depths, features)


def _extract_batch(model: TreeModel, threshold: float, pages: pa.Array) -> pa.Array:
    trees = [parse_page(html) for html in pages.to_pylist()]
    marginals = iter(model.infer(_build_forest(trees))[0][:, _CONTENT].tolist())
    results = []
    for nodes in trees:
        runs = [
            (node, prob) for node, prob in zip(nodes, marginals) if node.tag == TEXT
        ]
        blocks = [list(block) for _, block in groupby(runs, lambda run: run[0].block)]
        texts = (_block_text(block, threshold) for block in blocks)
        results.append(
            ("\n\n".join(filter(None, texts)), list(map(_summarise_block, blocks)))
        )
    return pa.array(results, _EXTRACTION_TYPE)


def _block_text(runs: Sequence[tuple[Node, float]], threshold: float) -> str:
    content_pieces = (
        piece for node, prob in runs if prob > threshold for piece in node.pieces
    )
    return " ".join("".join(content_pieces).split())


def _summarise_block(runs: Sequence[tuple[Node, float]]) -> tuple[int, float]:
    num_chars = sum(node.chars for node, _ in runs)
    return num_chars, sum(node.chars * prob for node, prob in runs) / max(num_chars, 1)
