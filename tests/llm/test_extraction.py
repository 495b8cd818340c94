"""Tests for HTML parsing, decoding (against brute force), and text extraction on layouts unseen in training."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabstat.llm.boosting import BoostingSettings, fit_trees, predict_log_odds
from tabstat.llm.dom import Forest
from tabstat.llm.extraction import TRAINING_PAGES, decode, fit_extractor
from tabstat.llm.jobs import page_texts
from tabstat.llm.layouts import generate_synthetic_pages
from tabstat.llm.node_features import compute_node_features
from tabstat.llm.tables import read_corpus_table
from tests.llm.made_up import (
    LAYOUTS,
    make_documents_df,
    preserves_extra_columns,
    page,
    prose,
)
from tests.support import to_pandas


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(generate_synthetic_pages(spark, TRAINING_PAGES))


# The markup is synthetic and intentionally malformed.
@pytest.mark.parametrize(
    ("markup", "runs"),
    [
        ("<p>a<b>c</b><br>d&nbsp;&#x41; &lt;p&gt;<p>1 < 2", ["ac d A <p>", "1 < 2"]),
        (
            "<script>x='</p>'</script><STYLE>p{}</STYLE><!-- <p>no --><div title='a>b'>yes</div>",
            ["yes"],
        ),
        (
            "<script src=/js/>var a = 1;</script><script src='b' />kept<svg><title/></svg>",
            ["kept"],
        ),
        ("<ul><li>one<li>two</ul></div></p>three<!-- open", ["one", "two", "three"]),
        (
            "<table><tr><td>a<td>b<tr><td>c</table>&#" + "9" * 5000 + ";<a href='",
            ["a", "b", "c", "�"],
        ),
    ],
)
def test_parser_extracts_text_runs(markup, runs):
    assert [" ".join(text.split()) for text in Forest([markup]).texts if text] == runs


@settings(max_examples=60)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <h1> <nav> <a href=x> </a> <i hidden> </i> < ab.".split()
        )
    )
)
def test_node_features_are_independent_of_other_pages_in_batch(fragments):
    markup = " ".join(fragments)
    other_markup = page("named", 1)[0]
    forest = Forest([other_markup, markup, other_markup])
    page_features = compute_node_features(forest)[:, forest.roots[1] : forest.roots[2]]
    assert np.isfinite(page_features).all() and np.array_equal(
        page_features, compute_node_features(Forest([markup]))
    )


@given(st.lists(st.integers(-5, 5), min_size=8, max_size=8))
def test_decode_returns_optimal_consistent_selection(log_odds):
    parents = np.array([0, 0, 1, 1, 3, 0, 5, 0])
    is_text_run = np.isin(np.arange(8), [2, 4, 6])

    def is_consistent(mask):
        has_content = [
            is_text_run[node] or mask[1:][parents[1:] == node].any()
            for node in range(8)
        ]
        return (mask <= mask[parents] & has_content).all()

    best_score = max(
        mask @ log_odds
        for mask in map(np.array, product([False, True], repeat=8))
        if is_consistent(mask)
    )
    selected = np.array(decode(parents, is_text_run, np.array(log_odds, float)))
    assert is_consistent(selected) and selected @ log_odds == best_score


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4, 6000)).astype(np.float32)
    labels = (features[0] > 0.5) ^ (features[1] > 0)
    trees = fit_trees(
        features[:, :5000],
        labels[:5000],
        BoostingSettings(trees=20, depth=3, feature_share=1),
    )
    assert (
        (predict_log_odds(trees, features[:, 5000:]) > 0) == labels[5000:]
    ).mean() > 0.9


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_text_from_unseen_layouts(extractor, layout):
    pages, texts = zip(*(page(layout, seed) for seed in range(100, 140)))
    assert (
        np.mean(np.array(extractor.extract(pa.array(pages)).to_pylist()) == texts)
        >= 0.9
    )


@pytest.mark.parametrize("layout", ["semantic", "named", "plain"])
@pytest.mark.parametrize(
    "passage",
    [
        "<section id=related-work><h2>Related work</h2><p>{0}</p></section>"
        "<section id=binary-search><h2>Binary search</h2><p>{1}</p></section>",
        "<h2 id=social-impact>Social impact</h2><p>{0}</p>",
        "<p><a href=/report>{1}</a></p><p>{0}</p>",
        "<section id=hidden-markov-models><h2>2. Sequence models</h2><p>{0}</p><p>{1}</p></section>",
        "<h3 id=discussion>Discussion</h3><p>{0}</p><h3 id=Share_prices>Share prices</h3><p>{1}</p>",
        "<div id=thread-safety><h2>Thread safety</h2><p>{0}</p><ul><li>{1}</li></ul></div>",
    ],
    ids=range(6),
)
def test_keeps_sections_with_misleading_ids_and_linked_paragraphs(
    extractor, layout, passage
):
    passages = {
        seed: passage.format(prose(-seed, 25), prose(seed + 1, 15))
        for seed in range(200, 240)
    }
    pages, texts = zip(
        *(page(layout, seed, passage) for seed, passage in passages.items())
    )
    assert (
        np.mean(np.array(extractor.extract(pa.array(pages)).to_pylist()) == texts)
        >= 0.9
    )


def test_handles_edge_case_pages(spark, extractor):
    paragraphs = [prose(seed, 60) for seed in range(3000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav><script>x</script>", ""),
        ("Just some text &amp; no markup.", "Just some text & no markup."),
        ("<div>" * 5000 + f"<article><p>{paragraphs[0]}", paragraphs[0]),
        ("<article><p>" + "<p>".join(paragraphs), " ".join(paragraphs)),
    ]
    pages = make_documents_df(
        spark,
        [(*case, "stale") for case in cases * 2],
        "html string, expected string, text string",
    )
    actual = extractor.transform(pages).collect()
    assert (
        len(actual) == 12
        and all(row.text == row.expected for row in actual)
        and preserves_extra_columns(actual)
    )
    assert extractor.transform(pages.limit(0)).collect() == []


def test_page_texts_match_article_content(spark, corpus_dir):
    pages = to_pandas(read_corpus_table(spark, corpus_dir, "pages"), "page_id")
    articles = [
        re.sub("<[^>]+>", " ", re.search("(?s)<article>(.*)</article>", markup)[1])
        for markup in pages.html
    ]
    actual = to_pandas(page_texts(spark, corpus_dir), "page_id")
    assert list(actual.text) == [
        " ".join(html.unescape(article).split()) for article in articles
    ]
    assert list(actual.n_chars) == list(map(len, actual.text)) and list(
        actual.url
    ) == list(pages.url)
