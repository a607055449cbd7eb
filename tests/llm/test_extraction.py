"""Test leaf block parsing, CRF inference and main text extraction on unseen pages. All pages are synthetic."""

import html
import re
from itertools import pairwise, product

import numpy as np
import pytest

from beatbook.llm import crf, extraction, queries
from beatbook.llm.html_blocks import extract_leaf_blocks
from beatbook.llm.html_layouts import generate_labelled_page
from tests.llm.corpus import to_sorted_tuples, generate_text, stored, table

FIRST, SECOND, OTHER = (generate_text(seed, 45).capitalize() + "." for seed in range(3))
ARTICLE_HTML = f"<h1>The headline</h1><p>{FIRST}</p><p>Short.</p><p>{SECOND}</p>"
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"
PAGES = {
    "landmarks": f"<header><h1>Site</h1><nav>{MENU_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><h2>Comments</h2><article><p>{OTHER * 9}</p></article></section></main>"
    f"<aside><p>{OTHER}</p></aside><footer><p>{OTHER}</p></footer>",
    "class names": f'<div id="cookieBar">{OTHER}</div><div class="wrap has-sidebar"><div class=topnav>{MENU_HTML}</div>'
    f'<div class=post-body>{ARTICLE_HTML}</div><div class="col sidebar"><p>{OTHER}</div></div><div id=footer>{OTHER}</div>',
    "no names": f"<div class=x1>{MENU_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3>&copy; Someone</div>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>Contact and imprint</table>",
    "one big form": f"<form><div class=menu>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div class=footer>{OTHER}</div></form>",
    "interrupted": f"<article><header><h1>The headline</h1></header><p>{FIRST}<div class=ad>{OTHER}</div><p>Short."
    f"<aside>{OTHER}</aside><form><label>Your address</label><input></form><p>{SECOND}<footer>{MENU_HTML}</footer>"
    f"<div class=comments><p>{OTHER}</div></article>",
    "nothing else": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return extraction.train(extraction.generate_synthetic_pages(spark))


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p>a <b>b</b>c\n\t d&nbsp; &amp;lt; &#x41;&eacute;</p>", ["a bc d &lt; Aé"]),
        (
            "<p><b>one<br><p>two<div>three</div>four</p>five",
            ["one", "two", "three", "four", "five"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">x',
            ["x"],
        ),
        (
            "a<span hidden>b</span>c<div style='display: none'><p>d</div><noscript><p>e</p></noscript>f",
            ["acf"],
        ),
        (
            "<p hidden>a<p>b<ul><li hidden>c<li>d</ul><select><option>e</select>",
            ["b", "d"],
        ),
        ("<![odd]>a < b</nothing><p>cut <a href='x", ["a < b", "cut"]),
        ("<div>" * 5_000 + "deep" + "</span>" * 5_000, ["deep"]),
        ("&#" + "9" * 5_000 + ";&#" + "0" * 5_000 + "65;", ["�A"]),
    ],
    ids=range(8),
)
def test_extract_leaf_blocks(markup, texts):
    assert [block.text for block in extract_leaf_blocks(markup)] == texts


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in (1, 2, 7):
        emissions, transitions = rng.normal(size=length), rng.normal(
            size=(length, 2, 2)
        )
        scores = transitions + emissions[:, None, None] * [0, 1]
        paths = {
            path: list(enumerate(pairwise((0, *path))))
            for path in product((0, 1), repeat=length)
        }
        potentials = {
            path: np.exp(sum(scores[step][pair] for step, pair in steps))
            for path, steps in paths.items()
        }
        crf_model = crf.LinearChainCRF(
            {str(i): weight for i, weight in enumerate(emissions)}, transitions.tolist()
        )
        assert tuple(
            crf_model.viterbi([{str(i)} for i in range(length)], range(length))
        ) == max(potentials, key=potentials.get)

        expected = np.zeros_like(scores)
        for path, steps in paths.items():
            for step, pair in steps:
                expected[step][pair] += potentials[path] / sum(potentials.values())
        assert crf.compute_pairwise_marginals(scores[:, None])[:, 0] == pytest.approx(
            expected
        )
    assert crf.LinearChainCRF({}, [[[0, 0], [0, 0]]]).viterbi(
        [{"tie"}] * 2, [0, 0]
    ) == [0, 0]


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text_from_handwritten_layouts(model, layout):
    assert extraction.main_text(model, PAGES[layout]).split("\n") == [
        "The headline",
        FIRST,
        "Short.",
        SECOND,
    ]


def test_exact_match_rate_on_held_out_pages(model):
    pages = [generate_labelled_page(seed) for seed in range(10_000, 10_300)]
    assert (
        np.mean([extraction.main_text(model, page) == text for page, text in pages])
        > 0.97
    )


def test_handles_edge_case_pages(spark, model):
    paragraphs = [generate_text(seed, 30) for seed in range(4_000)]
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav><footer>{OTHER}</footer>": "",
        f"<nav>{MENU_HTML}</nav>": "",
        f"<article><p>\U0001f6b2 {FIRST}": f"\U0001f6b2 {FIRST}",
        f"<nav>{MENU_HTML}</nav><article><p>{'<p>'.join(paragraphs)}": "\n".join(
            paragraphs
        ),
    }
    pages_df = table(
        spark, "pages", [(None, None, page) for page in expected] * 2
    ).selectExpr("*", "1 AS text")
    actual = (
        extraction.with_main_text(pages_df, model)
        .select("html", "text", "n_chars")
        .collect()
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        [(page, text, len(text)) for page, text in expected.items()] * 2
    )
    assert extraction.with_main_text(table(spark, "pages", []), model).collect() == []


def test_train_rejects_empty_input(spark):
    with pytest.raises(ValueError, match="nothing to train on"):
        extraction.train(extraction.generate_synthetic_pages(spark, 0))


def test_page_main_texts_query_returns_article_text(spark, medium_dir):
    def extract_article_text(page):
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in stored(medium_dir, "pages")
    }
    assert {
        row.page_id: row.text
        for row in queries.page_main_texts(spark, medium_dir).collect()
    } == expected
