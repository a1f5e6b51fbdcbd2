"""Tests for tree CRF message passing against brute force, and main text extraction from unseen synthetic pages."""

import html
import re
from itertools import product

import numpy as np
import pytest

from linefill.llm import page_tree, queries
from linefill.llm.documents import read_table
from linefill.llm.main_text import (
    SYNTHETIC_PAGES,
    extract_main_text,
    fit_extractor,
    extract_main_text_batch,
    train,
)
from linefill.llm.page_layouts import LAYOUT_FAMILIES, generate_synthetic_pages
from linefill.llm.tree_crf import Forest, TreeModel, Vertex
from tests.comparing import collect_by_key
from tests.llm.corpus import (
    collect_multiset,
    make_pages_df,
    random_text,
    read_parquet_rows,
)

ONE = random_text(1, 70)
TWO = random_text(2, 40)
OTHER = random_text(3, 90)
BODY = f"<p>{ONE}</p><p>{TWO}</p>"
STORY = f"<h1>Title</h1>{BODY}"
TOLD = f"Title {ONE} {TWO}"
SUBJECTS = ("introduction", "related-work", "binary-search", "discussion")
MENU = '<a href="/">Home</a> <a href="/about">About us</a>'
CASES = {
    "references and spacing": (
        "<article><p> a&amp;lt;b&nbsp;\n&#x1F600;<b>c</b>d<br>e &am<p>f",
        "a&lt;b 😀cd e &am f",
    ),
    "huge reference": (
        f"<article>&#{'9' * 5000};&#{'0' * 5000}65;</article>",
        "\N{REPLACEMENT CHARACTER}A",
    ),
    "raw text and comments": (
        '<article>a<script>"</p><p>x"</script><!-- <p>x --><style>p{}</style> <i title="1>0">b</i> 1 < 2</article>',
        "a b 1 < 2",
    ),
    "furniture in and around the article": (
        f'<header><h1>Site</h1></header><nav>{MENU}</nav><article>{STORY}<div class="adSlot">{OTHER}</div>'
        f'<form>Sign up</form><p hidden>x</p><p><span class="sponsored">Buy</span>End.</p><footer>Tags</footer>'
        f'<section id="comments"><article><p>{OTHER}</p></article></section></article><aside>{OTHER}</aside>',
        f"{TOLD} End.",
    ),
    "short and linked blocks of an article": (
        '<article><h2>A</h2><ul><li>b<li><a href="/">c</a></ul><table><tr><td>d<td>e</table><pre>f</pre></article>',
        "A b c d e f",
    ),
    "named blocks": (
        f'<div class="page has-sidebar"><div id="menu">{MENU}</div><div class="post-body">{STORY}</div>'
        f'<div class="comment"><p>{OTHER}</p></div><div class="cookie-notice">We use cookies.</div></div>',
        TOLD,
    ),
    "unnamed blocks": (
        f"<div>{MENU}</div><div>{STORY}</div><div>All rights reserved.</div>",
        TOLD,
    ),
    "table layout": (
        f"<table><tr><td>{MENU}<td>{STORY}<tr><td>All rights reserved.</table>",
        TOLD,
    ),
    "bare paragraphs": (
        f"<body><nav>{MENU}</nav>{STORY}<footer>Imprint</footer>",
        TOLD,
    ),
    "line breaks in a cell": (
        f"<table><tr><td>{MENU}<td><b>Title</b><br>{ONE}<br><br>{TWO}</table><p>Imprint",
        TOLD,
    ),
    "brief main": (
        f"<main><p>Just three words.</p></main><div>{TWO}</div>",
        "Just three words.",
    ),
    "teaser": (
        f'<article>{STORY}</article><div><article><a href="/">Next</a><p>Read on.</p></article></div>',
        TOLD,
    ),
    "box named like an article": (
        f'<div>{STORY}</div><div class="box-content"><p>Read on.</p></div>',
        TOLD,
    ),
    "no markup": (ONE, ONE),
    "nothing but furniture": (f"<nav>{MENU}</nav><footer>{OTHER}</footer>", ""),
    "deep and unclosed": (
        "<article>" + "<div><b>" * 3000 + "deep" + "</b></i>" * 3000,
        "deep",
    ),
    "text at every depth": ("<article>" + f"<div>{TWO}" * 500, " ".join([TWO] * 500)),
    "named inline elements": (
        '<article><p>un<i class="x">like</i>ly <a id="y">and</a> so',
        "unlikely and so",
    ),
    # Misleading class and id attributes.
    "sections named after their subjects": (
        "<article><h1>Title</h1>"
        + "".join(
            f'<section id="{name}"><h2>Part</h2><p>{TWO}</p></section>'
            for name in SUBJECTS
        ),
        "Title" + f" Part {TWO}" * 4,
    ),
    "named heading": (
        f'<article>{STORY}<h2 id="side-effects">Effects</h2><p>{TWO}</p>',
        f"{TOLD} Effects {TWO}",
    ),
    "named word": (
        f'<article>{STORY}<p>At <span class="share-price">12</span> {TWO}</p>',
        f"{TOLD} At 12 {TWO}",
    ),
    "wrapper named after the sidebar": (
        f'<nav>{MENU}</nav><div class="content-sidebar-wrap"><article><h2>Title</h2>{BODY}</article></div>',
        TOLD,
    ),
    "article open for comments": (
        f'<h1>Title</h1><article class="post comments-open">{BODY}</article>',
        TOLD,
    ),
    "body in a widget": (
        f'<article><h1>Title</h1><div class="builder-widget">{BODY}</div></article>',
        TOLD,
    ),
    # Missing, concatenated or non-English class names.
    "bare list of links": (
        f"<article>{STORY}<ul>{'<li><a href=/>Another story</a>' * 5}</ul></article>",
        TOLD,
    ),
    "list of comments": (
        f'<article>{STORY}<ol class="commentlist"><li><p>{OTHER}<li><p>{TWO}</ol></article>',
        TOLD,
    ),
    "German names": (
        f'<article>{STORY}<div class="werbung">Jetzt kaufen</div><div class="kommentare"><p>{OTHER}</p></div>',
        TOLD,
    ),
    "unmarked comment": (
        f"<article>{STORY}</article><section><article><p>{OTHER}</p></article></section>",
        TOLD,
    ),
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_extractor(read_table(spark, data_dir, "pages"))


def test_marginals_and_gradients_match_brute_force():
    def compute_likelihoods():
        scores = np.exp(
            model.potentials(forest)[0][np.arange(7), parent_states, states].sum(axis=1)
        )
        return scores / scores.sum()

    rng = np.random.default_rng(0)
    labels = [1, 1, 0, 1, 0, 0, 1]
    tree_shapes = [(-1, 0), (0, 1), (1, 2), (1, 2), (0, 1)], [(-1, 0), (0, 1)]
    trees = [
        [
            Vertex(*node, rng.random(), rng.normal(size=3), "abc"[node[1] :])
            for node in tree
        ]
        for tree in tree_shapes
    ]
    model = TreeModel(
        {"a": 1, "b": 2},
        *(rng.normal(size=size) for size in ((3, 4), (3, 4), (4, 3), 3)),
    )
    forest = Forest(trees, model.numbers)
    parents = np.array([-1, 0, 1, 1, 0, -1, 5])
    states = np.array(list(product([0, 1], repeat=7)))
    parent_states = np.where(parents < 0, 1, states[:, parents])
    np.testing.assert_allclose(
        model.content_marginals(trees), compute_likelihoods() @ states
    )

    observed_index = states.tolist().index(labels)
    for weights, gradient in zip(
        model.weights(), model.gradients(forest, np.array(labels))
    ):
        for index in np.ndindex(weights.shape):
            base_likelihood = compute_likelihoods()[observed_index]
            weights[index] += 1e-7
            assert np.log(
                base_likelihood / compute_likelihoods()[observed_index]
            ) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)
            weights[index] -= 1e-7


@pytest.mark.parametrize("case", CASES)
def test_extracts_main_text(case, model):
    page, expected = CASES[case]
    assert extract_main_text_batch([page], model) == [expected]


def exact_match_rate(labelled_pages, model):
    expected = (
        page_tree.join_node_text(nodes, page_tree.get_node_labels(nodes))
        for nodes in map(page_tree.parse_html, labelled_pages)
    )
    unlabelled_pages = [
        page.replace(page_tree.LABEL_ATTRIBUTE, "data-other") for page in labelled_pages
    ]
    return np.mean(
        [
            actual == text
            for actual, text in zip(
                extract_main_text_batch(unlabelled_pages, model), expected
            )
        ]
    )


def test_exact_match_rate_on_held_out_layouts(model):
    assert exact_match_rate(generate_synthetic_pages(1000, seed=1), model) >= 0.95


@pytest.mark.parametrize("family", ["blog", "named blocks"])
def test_generalizes_to_held_out_layout_family(family):
    ablated_model = train(
        generate_synthetic_pages(
            SYNTHETIC_PAGES, families=LAYOUT_FAMILIES.keys() - {family}
        )
    )
    assert (
        exact_match_rate(generate_synthetic_pages(300, 1, [family]), ablated_model)
        >= 0.9
    )


def test_extractor_learns_from_training_labels(spark):
    page = f'<nav {page_tree.LABEL_ATTRIBUTE}="yes">menu</nav><article>story</article>'
    inverted_model = fit_extractor(
        make_pages_df(
            spark, [(1, page, None), (2, None, None), (3, "<p>unlabelled", None)]
        ),
        layouts=0,
    )
    assert extract_main_text_batch(
        ["<article>story</article><nav>menu</nav>"], inverted_model
    ) == ["menu"]


def test_training_sample_keeps_all_distinct_pages_despite_duplicate_skew(
    spark, monkeypatch
):
    monkeypatch.setattr("linefill.llm.main_text.train", list)
    skewed_df = spark.range(300_000).selectExpr(
        f"'<p {page_tree.LABEL_ATTRIBUTE}=yes>' || least(id, 30) AS html"
    )
    assert len(set(fit_extractor(skewed_df, layouts=0))) == 31


def test_preserves_edge_case_rows(spark, model):
    long_page = "<article>" + f"<p>{TWO}" * 10_000
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, STORY, "b"),
        (3, STORY, "c"),
        (3, STORY, "c"),
        (4, long_page, "d"),
    ]
    assert collect_multiset(extract_main_text(make_pages_df(spark, rows), model)) == {
        (1, "a", ""): 1,
        (2, None, ""): 1,
        (None, "b", TOLD): 1,
        (3, "c", TOLD): 2,
        (4, "d", " ".join([TWO] * 10_000)): 1,
    }


def test_query_extracts_article_from_every_page(spark, data_dir):
    expected = {}
    for page_id, url, page in read_parquet_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = re.sub(
            "<[^>]*>", " ", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = " ".join(html.unescape(article).split())
        expected[page_id] = (url, text, len(text))
    assert (
        collect_by_key(
            queries.html_extraction(spark, data_dir),
            "page_id",
            "url",
            "text",
            "n_chars",
        )
        == expected
    )
