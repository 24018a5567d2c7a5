"""Test article extraction on synthetic pages with layouts the decision tree was not trained on."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from channelmart.llm import decision_tree, queries
from channelmart.llm.html_blocks import extract_blocks
from channelmart.llm.main_text import (
    load_bundled_pages,
    extract_main_text,
    extract_page_text,
    train_block_tree,
)
from channelmart.sources.datasets import create_local_df
from tests.builders import values
from tests.llm.corpora import generate_text, with_conflicting_columns

MENU = "".join(f'<li><a href="/{n}">{generate_text(n, 2)}</a>' for n in range(5))
PLAIN = generate_text("plain", 14)
LONG = generate_text("long", 45)
REPLIES = "".join(
    f"<div><div>{generate_text(n, 2)}</div><p>{generate_text(n, 25)}</p></div>"
    for n in range(3)
)

# Each layout has format placeholders for the headline and the paragraphs.
LAYOUTS = {
    "semantic": f"""<header>{PLAIN}</header><nav><ul>{MENU}</ul></nav><main><article><h1>{{}}</h1>{{}}</article>
        <section class="comments">{REPLIES}</section></main><aside><p>{LONG}</aside><footer>{LONG}</footer>""",
    "named boxes": f"""<div id="siteHeader">{PLAIN}</div><div class="cookie_bar">{LONG}</div><div id="content">
        <h1>{{}}</h1>{{}}<div class="ad-slot">{PLAIN}</div></div><div id="comments">{REPLIES}</div>
        <div class="site-footer">{LONG}</div>""",
    "nameless boxes": f"""<div><ul>{MENU}</ul></div><div>{PLAIN}</div><div><div><h1>{{}}</h1>{{}}</div>
        <div><ul>{MENU}</ul><p>{PLAIN}</p></div><div>{REPLIES}</div></div><div>{PLAIN}</div>""",
    "table": f"<table><tr><td><ul>{MENU}</ul><td><h1>{{}}</h1>{{}}<td>{PLAIN}<tr><td>{PLAIN}</table>",
    "furniture inside": f"""<article><header><h1>{{}}</h1></header><aside>{LONG}</aside>{{}}<form>{PLAIN}<input></form>
        <div hidden>{LONG}</div><ul>{MENU}</ul><footer>{PLAIN}</footer></article>""",
    "title block": f"""<article><header><h1>{{}}</h1><p class="byline">{PLAIN}</header><div>{{}}</div></article>""",
    "wrapped in a form": f"<form><ul>{MENU}</ul><div><h1>{{}}</h1>{{}}</div><div class='footer'>{LONG}</div></form>",
    "bare": f"<ul>{MENU}</ul><h1>{{}}</h1>{{}}",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(load_bundled_pages(spark))


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize(
    "lengths", [(60, 1, 35, 3), (2, 400), (30, 30, 30, 30, 30, 30)]
)
def test_extracts_only_article_text(tree, layout, lengths):
    headline = generate_text("headline", 6)
    paragraphs = [generate_text(n, length) for n, length in enumerate(lengths)]
    page = LAYOUTS[layout].format(
        headline, "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    )
    assert extract_page_text(page, tree).split("\n") == [headline, *paragraphs]


def test_keeps_article_text_with_boilerplate_like_ids_and_classes(tree):
    anchors = ["side-effects", "discussion", "related-work", "cookie-dough"]
    sections = "".join(
        f'<section id="{name}"><h2>{name}</h2><p>{LONG}</p><p>{PLAIN}</p></section>'
        for name in anchors
    )
    page = f"<nav><ul>{MENU}</ul></nav><article><h1>Title</h1><p>{LONG}</p>{sections}</article><footer>{PLAIN}</footer>"
    assert extract_page_text(page, tree) == "\n".join(
        ["Title", LONG, *(f"{name}\n{LONG}\n{PLAIN}" for name in anchors)]
    )
    for wrapper in (
        '<article class="post legal-news">',
        '<div class="content-sidebar-wrap">',
    ):
        page = f"<header><h1>Site</h1></header>{wrapper}<h2>Title</h2><p>{LONG}<p>{PLAIN}<aside>{LONG}</aside>"
        assert extract_page_text(page, tree) == f"Title\n{LONG}\n{PLAIN}"


@pytest.mark.parametrize("rest", [(40,), (30, 50), (60, 4, 25)])
def test_extracts_article_split_across_anonymous_divs(tree, rest):
    paragraphs = [generate_text(length, length) for length in rest]
    page = f"<ul>{MENU}</ul><div><h1>Title</h1><p>{LONG}<p>{LONG}</div><div><p>{'<p>'.join(paragraphs)}</div>"
    assert extract_page_text(f"{page}<footer>{PLAIN}</footer>", tree).split("\n") == [
        "Title",
        LONG,
        LONG,
        *paragraphs,
    ]


def test_removes_inline_ad_but_keeps_code_comment(tree):
    page = f'<article><p>{LONG} <span class="advert">Buy <b>now</b></span> {PLAIN}<pre>x <i class="comment"># y</i>'
    assert extract_page_text(page, tree) == f"{LONG} {PLAIN}\nx # y"


def test_tree_is_sole_classifier_and_relies_on_word_counts_and_link_density(
    spark, tree
):
    def count_errors(predict):
        return sum(
            predict(features) != (text in main_text.split("\n"))
            for blocks, main_text in pages
            for text, features in blocks
        )

    def count_ablation_errors(*feature_names):
        return count_errors(
            lambda features: decision_tree.predict(
                tree, features._replace(**dict.fromkeys(feature_names, 0))
            )
        )

    pages = [
        (extract_blocks(page), main_text)
        for page, main_text in load_bundled_pages(spark).collect()
    ]
    assert (
        count_ablation_errors("words", "previous_words", "next_words")
        > count_ablation_errors()
    )
    assert (
        count_ablation_errors(
            "link_density", "previous_link_density", "next_link_density"
        )
        > count_ablation_errors()
    )
    assert count_errors(lambda _: True) > 10 * count_ablation_errors()
    assert (
        extract_page_text(
            "<nav>Menu</nav><div class=ad>Buy</div><footer>End</footer>", True
        )
        == "Menu\nBuy\nEnd"
    )


def test_removes_link_list_label_but_keeps_preceding_paragraph(tree):
    page = f"<article><p>{LONG}</p><ul>{MENU}</ul><p>{PLAIN}</p><p>See also</p><ul>{MENU}</ul></article>"
    assert extract_page_text(page, tree) == f"{LONG}\n{PLAIN}"


def test_blocks_match_browser_rendered_text():
    page = """<title>No</title><style>p{}</style><script>"</p>"</script><!-- no --><p>Fish &amp;\n <b>chi</b>ps&#33;
        <p><i>open<br>next <span style="display: none">no</span></div><li>a <a href=x>link here</a> ends<li>1 < 2"""
    blocks = extract_blocks(page)
    assert [text for text, _ in blocks] == [
        "Fish & chips!",
        "open",
        "next",
        "a link here ends",
        "1 < 2",
    ]
    link_block = blocks[3][1]
    last_block = blocks[4][1]
    assert (
        link_block.words,
        link_block.link_density,
        link_block.previous_words,
        link_block.next_words,
    ) == (4, 0.5, 1, 3)
    assert (last_block.previous_link_density, last_block.next_words) == (0.5, 0)


HTML_FRAGMENTS = "<p> </p> <div> </div> <a\thref> </a> <li> <td> <tr> </html> <svg> <![x <! < & é".split(
    " "
)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parses_arbitrary_malformed_html(fragments):
    assert all(text == text.strip() for text, _ in extract_blocks("".join(fragments)))


@pytest.mark.parametrize("broken", ["<a b", "<!--", "<a b='", "<b>", "</i>", "<p><i>"])
def test_parses_repeated_malformed_markup_in_linear_time(broken):
    assert [text for text, _ in extract_blocks("seen" + broken * 50_000)] == ["seen"]


def test_pruned_tree_learns_two_feature_rule_without_overfitting():
    features = np.random.default_rng(0).random((400, 3))
    labels = (features[:, 0] > 0.3) & (features[:, 2] < 0.6)
    train_data = features[:300], labels[:300] ^ (np.arange(300) % 40 == 0)
    pruned, _ = decision_tree.prune(
        decision_tree.fit_tree(*train_data, max_depth=9, min_leaf=1), *train_data, 2, 1
    )
    assert str(pruned).count("Split") == 2
    assert (
        np.mean(
            [decision_tree.predict(pruned, row) for row in features[300:]]
            == labels[300:]
        )
        > 0.97
    )


def test_extraction_handles_edge_case_pages(spark, tree):
    long_text = generate_text("long", 200_000)
    pages = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav><footer>{LONG}"),
        (None, "<div>" * 20_000 + long_text),
    ]
    pages += [(5, "<article>Same.")] * 2
    pages_df = with_conflicting_columns(
        create_local_df(spark, pages, "page_id long, html string").selectExpr(
            "*", "1 AS TEXT"
        )
    )
    assert [row.text for row in extract_main_text(pages_df, tree).collect()] == [
        "",
        "",
        "",
        long_text,
        "Same.",
        "Same.",
    ]
    assert extract_main_text(pages_df.limit(0), tree).isEmpty()
    assert train_block_tree(load_bundled_pages(spark).limit(0)) is False


def test_extracts_article_from_every_sample_page(spark, sample_dir):
    def reference_text(page):
        article_html = re.sub(
            "<b>", "", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article_html)
        )
        return "\n".join(filter(None, texts))

    pages = values(spark.read.parquet(f"{sample_dir}/pages.parquet"), "page_id", "html")
    expected = [
        (page_id, reference_text(page), len(reference_text(page)))
        for page_id, page in pages
    ]
    assert (
        values(queries.page_main_text(spark, sample_dir), "page_id", "text", "n_chars")
        == expected
    )
