"""Tests for HTML block parsing and decision-tree article extraction. All pages are synthetic."""

import html
import re

import pytest

from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows_equal, collect_rows, run_sql, table
from tieout.llm import plans
from tieout.llm.html_blocks import FEATURES, extract_page_blocks
from tieout.llm.html_examples import generate_labelled_pages
from tieout.llm.html_text import Split, extract_text, fit_block_tree
from tieout.llm.saving import load_model, save_model

LONG_PARAGRAPH = (
    "The river rose through the night and by morning had covered both of the lower meadows. "
    * 3
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{LONG_PARAGRAPH}</p><p>No.</p><p>{LONG_PARAGRAPH}See <a href=x>the map</a>.</p>"
ARTICLE_TEXT = f"Flood {LONG_PARAGRAPH}No. {LONG_PARAGRAPH}See the map."
MENU_HTML = "<ul>" + "<li><a href='/'>Home page</a>" * 4 + "</ul>"
COMMENT_HTML = "<p>I do not believe a word of this and I have lived by that river for thirty years.</p>"
LAYOUTS = {
    "elements": f"""<header><h1>Site</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}
        <aside>{COMMENT_HTML}</aside></article><section id=comments><article>{COMMENT_HTML * 9}</article>
        </section></main><form>Sign up<button>Go</button></form><footer>{COMMENT_HTML}</footer>""",
    "classes": f"""<body class="has-sidebar"><div id="cookieBanner">{COMMENT_HTML}</div>
        <div class="page with-sidebar"><div class="post-body">{ARTICLE_HTML}<div class="ad_slot">Buy</div>
        </div><div class="sidebar">{COMMENT_HTML}</div><div class=comment-list>{COMMENT_HTML}</div></div>""",
    "anonymous": f"""<div class=a>{MENU_HTML}</div><div class=b>{ARTICLE_HTML}</div>
        <div class=c><div>{COMMENT_HTML}</div><div>{COMMENT_HTML}</div></div><div>All rights kept</div>""",
    "many_articles": f"<article>{ARTICLE_HTML}</article><div><article>{COMMENT_HTML * 20}</article></div>",
    "in_a_form": f"<form><div>{MENU_HTML}</div><article>{ARTICLE_HTML}</article><div>{COMMENT_HTML}</div></form>",
    "table": f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>All rights kept</table>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return fit_block_tree(generate_labelled_pages(spark))


def extract_page_texts(spark, tree, pages: list) -> list[str]:
    df = add_conflicting_columns(
        table(spark, [(page, "old") for page in pages], "html string, text string")
    )
    return [text for (text,) in collect_rows(extract_text(df, tree).select("text"))]


@pytest.mark.parametrize(
    "page, texts",
    [
        ("<p>a&amp;b &lt;i&gt; &#233;&#xE9;&amp;lt;</p>", ["a&b <i> éé&lt;"]),
        ("<P>un<B>bro</b>ken<br>next\n\t line<p>more", ["unbroken next line", "more"]),
        ('<script>x="</p><p>no"</script><style>p{}</style><!-- <p>no -->yes', ["yes"]),
        ('<p title="a>b">1 < 2</div></p>tail<a href="cut', ["1 < 2", "tail"]),
        ("<title>no</title><svg/>yes<script>never closed", ["yes"]),
    ],
)
def test_parses_html_into_text_blocks(page, texts):
    assert [text for text, _ in extract_page_blocks(page)] == texts


def test_block_features_include_neighbour_word_counts_and_link_density():
    blocks = extract_page_blocks(
        "<p><a href=x>a b</a></p><p>c <a href=x>d</a> e f</p><p>g</p>"
    )
    assert blocks[1][1][: FEATURES.index("tag_kind")] == [4, 0.25, 2, 1, 1, 0]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(spark, tree, layout):
    assert extract_page_texts(spark, tree, [LAYOUTS[layout]]) == [ARTICLE_TEXT]


def test_word_precision_and_recall_on_held_out_pages(spark, tree):
    pages = extract_text(generate_labelled_pages(spark, 200, seed=1), tree).select(
        "main_blocks", "text"
    )
    word_sets = [
        (set(" ".join(blocks).split()), set(text.split()))
        for blocks, text in collect_rows(pages)
    ]
    true_positives = sum(len(expected & actual) for expected, actual in word_sets)
    assert all(true_positives >= 0.97 * sum(map(len, side)) for side in zip(*word_sets))


def test_extracts_article_text_from_sample_pages(spark, sample_folder):
    expected = []
    for page_id, url, page_html in collect_rows(run_sql(sample_folder, "FROM pages")):
        article_html = re.search("<article>(.*)</article>", page_html, re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(plans.page_texts(spark, str(sample_folder)), expected)


def test_returns_one_text_per_edge_case_page(spark, tree):
    large_page = "<article>" + "<div>" * 20_000 + f"<p>{LONG_PARAGRAPH}" * 5000
    pages = [
        None,
        "",
        f"<nav>{MENU_HTML}</nav>",
        LAYOUTS["classes"],
        LAYOUTS["classes"],
        large_page,
    ]
    assert extract_page_texts(spark, tree, pages) == [
        "",
        "",
        "",
        ARTICLE_TEXT,
        ARTICLE_TEXT,
        (LONG_PARAGRAPH * 5000).strip(),
    ]
    assert extract_page_texts(spark, tree, []) == []


def test_tree_fits_training_labels(spark):
    schema = "html string, main_blocks array<string>"
    page = "<p>a b c</p><p>d</p>"
    labelled_df = table(spark, [(page, ["d"]), (page, None), (None, [])], schema)
    assert fit_block_tree(labelled_df, leaf_blocks=1) == Split(
        "words", 2.0, True, False
    )
    assert fit_block_tree(table(spark, [], schema)) is True


def test_save_load_round_trip_preserves_tree(spark, tree, tmp_path):
    save_model(spark, tree, tmp_path)
    assert load_model(spark, tmp_path) == tree
