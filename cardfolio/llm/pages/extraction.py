"""Train the DOM node classifier and apply it to a DataFrame of pages in a single pass with no shuffle."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from itertools import compress, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from cardfolio.llm.batches import iter_text_chunks
from cardfolio.llm.pages.boosting import (
    BoostingConfig,
    SymmetricTree,
    fit_trees,
    predict_log_odds,
)
from cardfolio.llm.pages.dom import Nodes
from cardfolio.llm.pages.features import node_features
from cardfolio.llm.pages.layouts import made_up_page


def _leaf_page_indexes(nodes: Nodes) -> list[int]:
    return (np.searchsorted(nodes.roots, nodes.leaves, "right") - 1).tolist()


def _fit_node_classifier(
    examples: Sequence[tuple[str, str]], config: BoostingConfig
) -> list[SymmetricTree]:
    """Fit the classifier, labelling a node positive if any text in its subtree occurs in the page's main text."""
    nodes = Nodes(html for html, _ in examples)
    main_texts = [" ".join(text.split()) for _, text in examples]
    leaf_labels = np.zeros(len(nodes.parents) + 1, np.int64)
    for leaf, text, page_index in zip(
        nodes.leaves, nodes.texts, _leaf_page_indexes(nodes)
    ):
        leaf_labels[leaf + 1] = " ".join(text.split()) in main_texts[page_index]
    prefix_sums = np.cumsum(leaf_labels)
    return fit_trees(
        node_features(nodes), prefix_sums[nodes.ends] > prefix_sums[:-1], config
    )


def train_extractor(
    labelled_df: DataFrame,
    max_pages: int = 2_000,
    config: BoostingConfig = BoostingConfig(),
) -> list[SymmetricTree]:
    """Train on up to ``max_pages`` rows of ``html`` and main ``text``, sampled by hash. Rows with nulls are skipped."""
    examples = (
        labelled_df.select("html", "text")
        .dropna()
        .orderBy(xxhash64("html", "text"))
        .take(max_pages)
    )
    if not examples:
        raise ValueError("There is no labelled page to learn from.")
    return _fit_node_classifier(examples, config)


@functools.cache
def general_extractor(pages: int = 800) -> list[SymmetricTree]:
    """Train a default extractor for unlabelled corpora on synthetic pages with common layouts."""
    return _fit_node_classifier(
        [made_up_page(seed) for seed in range(pages)], BoostingConfig()
    )


def decode(parents: Sequence[int], log_odds: Sequence[float]) -> list[bool]:
    """Return the most likely keep mask in which a node is kept only if its parent is kept.

    A bottom-up pass adds the log odds of the best selection of descendants to each node. A top-down pass then
    keeps a node if its total is positive and its parent is kept. Parents must precede their children, and a
    root is its own parent.
    """
    subtree_scores = list(log_odds)
    for node in range(len(parents) - 1, -1, -1):
        if subtree_scores[node] > 0 and parents[node] != node:
            subtree_scores[parents[node]] += subtree_scores[node]
    keep_mask = [score > 0 for score in subtree_scores]
    for node, parent in enumerate(parents):
        keep_mask[node] &= keep_mask[parent]
    return keep_mask


def extract_main_texts(
    pages: Sequence[str | None], trees: list[SymmetricTree]
) -> list[str]:
    """Return the main text of each page, one block per line, with whitespace collapsed to single spaces."""
    nodes = Nodes(pages)
    keep_mask = decode(
        nodes.parents, predict_log_odds(trees, node_features(nodes)).tolist()
    )
    text_runs = compress(
        zip(_leaf_page_indexes(nodes), nodes.blocks, nodes.texts),
        (keep_mask[leaf] for leaf in nodes.leaves),
    )
    lines_by_page = [[] for _ in pages]
    for (page_index, _), block_runs in groupby(text_runs, itemgetter(0, 1)):
        lines_by_page[page_index].append(
            " ".join("".join(map(itemgetter(2), block_runs)).split())
        )
    return ["\n".join(lines) for lines in lines_by_page]


def main_text(html: Column, trees: list[SymmetricTree] | None = None) -> Column:
    """Extract the article from each full HTML page, removing menus, notices, adverts, comments, scripts and markup.

    Character references are decoded, and a line break ends a block. Pages that are null, empty or have no article
    yield an empty string. Each result depends only on that row's HTML, not on other columns or duplicate rows.
    """
    trees = trees or general_extractor()

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        texts = []
        for chunk in iter_text_chunks(
            [pa.record_batch({"text": pages.fill_null("").cast(pa.large_binary())})]
        ):
            texts += extract_main_texts(
                [page.decode(errors="replace") for page in chunk["text"].to_pylist()],
                trees,
            )
        return pa.array(texts, pa.string())

    return extract(html)
