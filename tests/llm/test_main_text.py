"""Tests for main text extraction: exact message passing, model training and boilerplate removal."""

from __future__ import annotations

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from cellcast.llm import queries
from cellcast.llm.dom import parse
from cellcast.llm.main_text import (
    LABELLED_PAGE_SCHEMA,
    ContentModel,
    label_by_landmarks,
)
from cellcast.llm.tree_model import Forest
from cellcast.sources.tables import read_table
from tests.llm.samples import PAGE_SCHEMA, make_sentence, with_conflicting_columns
from tests.support import rows, table

# Synthetic page layouts. Only {title} and {body} are main content.
LAYOUTS = {
    "semantic": "<header><h1>{short}</h1><nav>{menu}</nav></header><main><article><h1>{title}</h1>{body}"
    "<div class='ad-slot'>{short}</div><footer>{short}</footer></article><section id=comments>"
    "<article><p>{long}</article><article><p>{long}</article><form><label>{short}</label></form></section></main>"
    "<aside><p>{long}</aside><footer>{short}</footer>",
    "named": "<div id=cookieNotice><p>{long}</div><div class='page has-sidebar'><div class=menu>{menu}</div>"
    "<div class=post><h1>{title}</h1><div class=entry-content>{body}</div></div>"
    "<div class=sidebar><p>{long}</div></div><div class=comments><div><p>{long}<p>{long}</div></div>",
    "anonymous": "<div>{menu}</div><div><div><h1>{title}</h1>{body}</div><div>{menu}<p>{short}</div></div>"
    "<div>{short}</div>",
    "table": "<table><tr><td>{menu}<td><h2>{title}</h2>{body}<td>{short}<tr><td>{short}</table>",
    "all in a form": "<form><nav>{menu}</nav><div><h1>{title}</h1>{body}</div><div class=footer>{short}</div></form>",
    "bare": "<nav>{menu}</nav><h1>{title}</h1>{body}<div class=advert>{long}</div><footer>{short}</footer>",
    "sections": "{menu}<article><header><h1>{title}</h1><p class=byline>{short}</header><section>{body}</section>"
    "<aside>{long}</aside><div class=reader-comments><p>{long}<p>{long}</div></article>",
}


def make_page(layout: str, seed: int) -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected main text."""
    rng = random.Random(seed)
    title = make_sentence(seed, 5)
    paragraphs = [
        make_sentence(rng.random(), num_words)
        for num_words in (40, 1, rng.randint(2, 90))
    ]
    parts = {
        "title": title,
        "body": "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        "menu": "<ul>"
        + "".join(f"<li><a href='/{i}'>{make_sentence(i, 2)}</a>" for i in range(6))
        + "</ul>",
        "short": make_sentence(rng.random(), 6),
        "long": make_sentence(rng.random(), 120),
    }
    return (
        f"<html><head><title>{title}</title></head><body>{layout.format(**parts)}",
        " ".join([title, *paragraphs]),
    )


def blocks(markup: str) -> list[str]:
    return list(filter(None, parse(markup).texts))


def enumerate_states(
    forest: Forest, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all state assignments and their unnormalised probabilities."""
    states = np.array(list(product([0, 1], repeat=len(forest.parents))))
    potentials = forest.features @ weights
    joint_states = states + 2 * np.where(
        forest.parents < 0, 0, states[:, forest.parents]
    )
    padded_potentials = np.column_stack([np.zeros(len(potentials)), potentials])
    return states, np.exp(
        padded_potentials[np.arange(len(potentials)), joint_states].sum(axis=1)
    )


def test_marginals_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    forest = Forest(
        np.array([-1, 0, 1, 1, 0, 4, -1, 6]),
        np.array([0, 1, 2, 2, 1, 2, 0, 1]),
        rng.normal(size=(8, 2)),
    )
    weights = rng.normal(size=(2, 3))
    labels = np.array([0, 0, 1, -1, 0, 1, 0, -1])
    states, masses = enumerate_states(forest, weights)
    assert forest.content_marginals(weights) == pytest.approx(
        masses @ states / masses.sum()
    )

    def log_likelihood(perturbed_weights: np.ndarray) -> float:
        masses = enumerate_states(forest, perturbed_weights)[1]
        return np.log(
            masses[((2 * states - 1) * labels >= 0).all(axis=1)].sum() / masses.sum()
        )

    steps = 1e-5 * np.eye(6).reshape(6, 2, 3)
    numerical_gradient = [
        (log_likelihood(weights + step) - log_likelihood(weights - step)) / 2e-5
        for step in steps
    ]
    assert forest.likelihood_gradient(weights, labels).ravel() == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("<P>a<b>b</b>c<br>d\n\t e<p>f</P>g", ["abc d e", "f", "g"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#x1F600;&eacute;&nbsp;&#0000000065;&#"
            + "9" * 5000
            + ";",
            ["<b> &amp; 😀é A�"],
        ),
        (
            "<script>x = '</p><p>no'</script><style>p{}</style><!-- <p>no --><p>yes",
            ["yes"],
        ),
        ("<p title='a > b' data-x=it's>1 < 2 > 0</i></div>", ["1 < 2 > 0"]),
        ("<p>a<span hidden>no</span><i style='display: none'>no</i><svg/>b", ["ab"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul><p>cut <a href='x", ["a", "b", "c", "cut"]),
    ],
)
def test_parses_html_leniently(markup, expected):
    assert blocks(markup) == expected


def test_model_trained_on_sample_pages_generalises_to_unseen_layouts(spark, data_dir):
    model = ContentModel.fit(label_by_landmarks(read_table(spark, data_dir, "pages")))
    assert not np.allclose(model.weights, ContentModel().weights)
    for name, layout in LAYOUTS.items():
        pages, expected = zip(*(make_page(layout, seed) for seed in range(20)))
        assert model.main_texts(pages) == list(expected), name


def test_training_on_labels_corrects_prior_errors(spark):
    layout = "<div><h1>{title}</h1>{body}<div>{short}</div></div><div>{menu}</div>"
    examples = [make_page(layout, seed) for seed in range(60)]
    records = [
        (page, blocks(page), [block in text for block in blocks(page)])
        for page, text in examples[:40]
    ]
    model = ContentModel.fit(
        table(
            spark,
            [*records, (None, None, None), ("<p>a<p>b", None, [None])],
            LABELLED_PAGE_SCHEMA,
        ),
        pull=0.01,
    )
    pages, expected = zip(*examples[40:])
    assert not set(ContentModel().main_texts(pages)) & set(expected)
    assert model.main_texts(pages) == list(expected)


def test_handles_edge_case_rows(spark):
    long_text = make_sentence(1, 60_000)
    records = [
        *[
            (1, "u", None),
            (2, None, ""),
            (3, "u", "<nav>only a menu</nav><article></article>"),
            (4, "u", "plain 😀"),
        ],
        *[
            (5, "u", "<div>" * 5000 + long_text),
            (None, "u", "<main>x</main>"),
            (None, "u", "<main>x</main>"),
        ],
    ]
    pages_df = with_conflicting_columns(table(spark, records, PAGE_SCHEMA))
    assert rows(ContentModel.fit(label_by_landmarks(pages_df)).extract(pages_df)) == [
        *[(1, "u", "", 0), (2, None, "", 0), (3, "u", "", 0), (4, "u", "plain 😀", 7)],
        *[
            (5, "u", long_text, len(long_text)),
            (None, "u", "x", 1),
            (None, "u", "x", 1),
        ],
    ]
    empty_df = table(spark, [], PAGE_SCHEMA)
    assert ContentModel.fit(label_by_landmarks(empty_df)).extract(empty_df).count() == 0


def test_query_extracts_article_text_from_sample_pages(spark, data_dir):
    large_data_dir = data_dir.replace("sf0.001", "sf0.1")
    expected = []
    for page_id, url, markup in rows(
        read_table(spark, large_data_dir, "pages").select("page_id", "url", "html")
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert rows(queries.page_main_texts(spark, large_data_dir)) == expected
