"""Tests for sum-product inference (checked by enumeration) and extraction from synthetic pages."""

import html
import re
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    read_input_rows,
    table,
    with_conflicting_columns,
)
from tests.support import rows
from vitalsieve.llm.html_extraction import extract_main_text, fit_content_model
from vitalsieve.llm.jobs import page_main_texts
from vitalsieve.llm.page_tree import extract_node_features, parse_page
from vitalsieve.llm.tree_crf import Forest, TreeModel

PAGE_SCHEMA = "page_id long, html string"
PROSE = "The river rose through the night, and by morning the lower fields were under water."
BODY = f"<h1>Flood</h1><p>{PROSE}</p><p>No.</p><h2>After</h2><p>{PROSE} <a href=x>More</a>.</p>"
EXPECTED = f"Flood\n\n{PROSE}\n\nNo.\n\nAfter\n\n{PROSE} More."
LINKS = (
    "<ul><li><a href=a>Home</a><li><a href=b>News</a><li><a href=c>About us</a></ul>"
)
COMMENT_HTML = "<p>I have lived beside that river for forty years and never saw anything like it.</p>"
LAYOUTS = {
    "semantic": (
        f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>"
        f"<section id=comments>{f'<article>{COMMENT_HTML}</article>' * 30}</section></main>"
        f"<aside>{COMMENT_HTML}</aside><footer>{COMMENT_HTML}</footer>"
    ),
    "classes": (
        f"<div class='cookieBanner'>{COMMENT_HTML}</div><div id=top-menu>{LINKS}</div>"
        f"<div class='wrap has-sidebar'><div class=entry-content>{BODY}</div>"
        f"<div class=sidebar>{COMMENT_HTML}</div></div><div class=site-footer>{COMMENT_HTML}</div>"
    ),
    "unnamed": f"<div class=x1>{LINKS}</div><div class=x2>{BODY}</div><div class=x3>(c) Site</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td>{LINKS}</table>",
    "furniture_inside": (
        f"<article>{BODY}<div class=ad>{COMMENT_HTML}</div><span class=share>Share this</span>"
        f"<form><label>Mail</label><button>Go</button></form><p hidden>Hidden</p>"
        f"<div class=comments>{COMMENT_HTML * 200}</div><footer>Filed under news</footer></article>"
    ),
    "main_only": f"<nav>{LINKS}</nav><main>{BODY}</main><div role=contentinfo>{COMMENT_HTML}</div>",
    "named_comments": (
        f"<div class=post>{BODY}</div><div id=comments>"
        f"{f'<div class=comment><div class=content>{COMMENT_HTML * 5}</div></div>' * 50}</div>"
    ),
    "within_a_form": f"<form><div id=header>Site</div>{LINKS}<div id=content>{BODY}</div></form>",
    "flat": f"<nav>{LINKS}</nav>{BODY}<footer>{COMMENT_HTML}</footer>",
    "bare": BODY,
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return fit_content_model(spark.read.parquet(f"{sample_dir}/pages.parquet"))


def extract_texts(spark, model, pages):
    result = collect_by_id(
        extract_main_text(table(spark, enumerate(pages), PAGE_SCHEMA), model), "page_id"
    )
    return [result[n]["text"] for n in range(len(pages))]


def test_sum_product_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = [0, 0, 1, 1, 0, 5]
    model = TreeModel(rng.normal(size=(3, 6)), rng.normal(size=(3, 3)))
    marginals = np.zeros((6, 3))
    pair_marginals = np.zeros((3, 3))
    total = 0
    for states in product(range(3), repeat=6):
        edges = [(states[parents[n]], states[n]) for n in range(1, 5)]
        weight = np.exp(
            model.weights[states, range(6)].sum() + sum(model.edges[e] for e in edges)
        )
        total += weight
        marginals[range(6), states] += weight
        np.add.at(pair_marginals, tuple(zip(*edges)), weight)
    result = model.infer(Forest(parents, [0, 1, 2, 2, 1, 0], [[n] for n in range(6)]))
    assert result[0] == pytest.approx(marginals / total) and result[1] == pytest.approx(
        pair_marginals / total
    )


def test_job_extracts_article_from_every_sample_page(spark, larger_dir):
    result = collect_by_id(page_main_texts(spark, larger_dir), "page_id")
    for page in read_input_rows(larger_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<.*?>", article)
        )
        expected = "\n\n".join(filter(None, blocks))
        assert result[page["page_id"]] == {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": expected,
            "n_chars": len(expected),
        }


@pytest.mark.parametrize("layout", LAYOUTS)
def test_handles_layouts_absent_from_sample_data(spark, model, layout):
    assert extract_texts(
        spark, model, [f"<html><body>{LAYOUTS[layout]}</body></html>"]
    ) == [EXPECTED]


def test_strips_markup_decodes_entities_and_normalises_whitespace(spark, model):
    page = (
        "<title>Tab</title><article><h1> A &amp;\n B </h1><script>var p = '</p>';</script>"
        "<p>un<b>bro</b>ken<br>line &#233;&nbsp;&lt;p&gt;<!-- note --><style>p {}</style>"
        "<p><i>open<ul><li>one<li>two</ul>tail<![odd[ x ]]></article>"
    )
    expected = "A & B\n\nunbroken line é <p>\n\nopen\n\none\n\ntwo\n\ntail"
    assert extract_texts(spark, model, [page]) == [expected]


def test_keeps_fragments_code_and_headings_with_boilerplate_like_ids(spark, model):
    manual_page = (
        "<article><h2 id=search>Search</h2><pre>x <span class=comment># y</span></pre>"
    )
    texts = extract_texts(spark, model, [PROSE, f"<p>{PROSE}</p>", manual_page])
    assert texts == [PROSE, PROSE, "Search\n\nx # y"]


@pytest.mark.parametrize("text", ["", "A"])
def test_excludes_boilerplate_when_article_is_short_or_empty(spark, model, text):
    article = f"<article><h1>{text}</h1><p><b>{text}<br></article>"
    page = f"<nav>{LINKS}</nav><div class=ad>{PROSE}</div>{article}<footer>{PROSE}</footer>"
    assert extract_texts(spark, model, [page]) == [text and f"{text}\n\n{text}"]


def test_handles_empty_long_and_deeply_nested_pages(spark, model):
    long_page = f"<nav>{LINKS}</nav><article>{'<p>Yes.</p>' * 50_000}</article>"
    nested_page = f"<article>{'<div>' * 3000}{PROSE}"
    texts = extract_texts(
        spark, model, [None, "", f"<nav>{LINKS}</nav>", long_page, nested_page]
    )
    assert texts == ["", "", "", "\n\n".join(["Yes."] * 50_000), PROSE]


def test_learns_site_specific_class_names_from_manual_labels(spark):
    template = (
        "<div class=zeta {}><p>Keep {}</p></div><div class=omega><p>Drop {}</p></div>"
    )
    label = 'data-label="content"'
    labelled_pages = [
        template.format(label, "this " * n, "this " * (9 - n)) for n in range(9)
    ]
    site_model = fit_content_model(
        table(spark, enumerate(labelled_pages), PAGE_SCHEMA), starter_layouts=0
    )
    assert extract_texts(spark, site_model, [template.format("", "me", PROSE)]) == [
        "Keep me"
    ]


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    pages = with_conflicting_columns(
        table(spark, [(None, LAYOUTS["semantic"])] * 2, PAGE_SCHEMA), "text"
    )
    starter_model = fit_content_model(pages.limit(0))
    result = rows(extract_main_text(pages, starter_model))
    assert [(row["text"], row["row"]) for row in result] == [(EXPECTED, "extra")] * 2
    assert rows(extract_main_text(pages.limit(0), starter_model)) == []


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<a b='", "</", "<script>", "&#", "9"]
)
def test_parses_long_malformed_markup_quickly(piece):
    start_time = time.process_time()
    nodes = parse_page("<p>kept</p>&#" + piece * 200_000)
    assert nodes[2].pieces == ["kept"] and time.process_time() - start_time < 5


@settings(database=None, deadline=None)
@for_all(
    st.lists(
        st.sampled_from("< </ <![ <! > /> p li a h1 h2 svg button & &# ; x".split())
    )
)
def test_parses_arbitrary_markup(parts):
    nodes = parse_page("".join(parts))
    assert len(extract_node_features(nodes)) == len(nodes)
    assert all(nodes[node.parent].depth == node.depth - 1 for node in nodes[1:])
