"""Main content extraction from web pages using shallow text features (Kohlschütter et al., 2010).

A decision tree classifies each visible block by its word count and link density, those of its neighbours, and its
position in the markup. Hints from tags and names are just another feature and never remove a block on their own. The
tree is trained on a small table of pages labelled with their main text.
"""

import re
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmart.llm import decision_tree
from channelmart.llm.batches import Columns, as_utf8_text, with_computed_columns
from channelmart.llm.decision_tree import DecisionTree
from channelmart.llm.html_blocks import extract_blocks
from channelmart.sources.datasets import create_local_df

# Pruning costs of a tree split and a false negative (dropped main text), relative to a false positive (kept boilerplate).
SPLIT_COST, LOSS_COST = 2.0, 2.0

# Prefix that marks each main text block in the bundled pages.
MAIN_TEXT_MARK = "¶"
_SECTION_TAG = re.compile(
    r"<(/?)(?:div|section|main|article|header|footer|nav|aside|form)\b[^>]*>"
)


def load_bundled_pages(spark: SparkSession) -> DataFrame:
    """Load hand-labelled synthetic pages in common layouts, with the columns ``html`` and ``main_text``.

    Each page is also included with its section tags replaced by plain divs, so the tree learns not to rely on names.
    """
    labelled_html = (
        files(__package__).joinpath("labelled_pages.html").read_text("utf-8")
    )
    rows = []
    for page in re.split(r"(?=<!DOCTYPE html>)", labelled_html)[1:]:
        main_blocks = [
            text[1:]
            for text, _ in extract_blocks(page)
            if text.startswith(MAIN_TEXT_MARK)
        ]
        html = page.replace(MAIN_TEXT_MARK, "")
        main_text = "\n".join(main_blocks)
        rows += [(html, main_text), (_SECTION_TAG.sub(r"<\1div>", html), main_text)]
    return create_local_df(spark, rows, "html string, main_text string")


def train_block_tree(
    pages: DataFrame, max_pages: int = 500, max_depth: int = 7, min_leaf: int = 5
) -> DecisionTree:
    """Train the block classifier on at most ``max_pages`` pages, sampled by hash.

    A block is labelled as main text if it matches a line of ``main_text``. Nulls are treated as empty strings.
    If there are no labelled blocks, the tree classifies everything as boilerplate.
    """
    labelled_df = pages.select(
        as_utf8_text("html").alias("html"), as_utf8_text("main_text").alias("main_text")
    )
    features, labels = [], []
    for html, main_text in (
        labelled_df.orderBy(F.xxhash64("html", "main_text")).limit(max_pages).collect()
    ):
        main_blocks = set(main_text.split("\n"))
        for text, block_features in extract_blocks(html):
            features.append(block_features)
            labels.append(text in main_blocks)
    examples = np.array(features, float), np.array(labels, bool)
    return decision_tree.prune(
        decision_tree.fit_tree(*examples, max_depth, min_leaf),
        *examples,
        SPLIT_COST,
        LOSS_COST
    )[0]


def extract_page_text(html: str, tree: DecisionTree) -> str:
    return "\n".join(
        text
        for text, features in extract_blocks(html)
        if decision_tree.predict(tree, features)
    )


def extract_main_text(pages: DataFrame, tree: DecisionTree) -> DataFrame:
    """Add a ``text`` column with the blocks of the full ``html`` classified as main text, one per line in page order.

    Pages that are null, empty or have no article produce an empty string. Malformed markup is parsed as far as a
    browser would render it. Each input row produces one output row, including duplicates. Other columns pass through,
    but an existing ``text`` column is overwritten.
    """

    def extract_batch(htmls: pa.Array) -> Columns:
        return [[extract_page_text(html, tree) for html in htmls.to_pylist()]]

    return with_computed_columns(
        pages, as_utf8_text("html"), extract_batch, "text string"
    )
