"""Extract the main text of web pages using gradient-boosted trees over DOM nodes and hierarchical decoding.

The model predicts the log-odds that each node contains main text. Decoding then finds the most likely set of nodes in
which a node is kept only if its parent is, so even a well-written comment is dropped along with its comment thread.
"""

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from unspent.llm.arrays import lists_to_matrix, matrix_to_lists, lengths_to_offsets
from unspent.llm.boosting import BoostedTrees, fit_trees
from unspent.llm.dom import BOILERPLATE_FLAGS, Page, has_flag
from unspent.llm.dom_features import extract_node_features
from unspent.llm.joins import bounded_sample
from unspent.llm.page_layouts import MAIN_LETTER, Layout
from unspent.llm.tasks import map_batches, iter_batch_chunks, with_computed_columns

EXAMPLE_SCHEMA = "features array<float>, is_main boolean"
# Larger pages are excluded from training to bound the training set size. These limits do not apply to extraction.
MAX_EXAMPLE_NODES = 500
MAX_EXAMPLE_BYTES = 100_000


def fit_extractor(
    pages: DataFrame,
    max_pages: int = 100,
    num_layouts: int = 2000,
    num_trees: int = 80,
    depth: int = 6,
) -> BoostedTrees:
    """Train on `num_layouts` synthetic pages, plus those with unambiguous markup among `max_pages` real pages.

    Real pages are sampled by a hash of `html`. They are optional: an empty DataFrame still produces a usable model.
    """

    def generate_synthetic_examples(batches):
        for batch in batches:
            synthetic_pages = [
                Page(Layout(seed).html()) for seed in batch["id"].to_pylist()
            ]
            yield _build_training_examples(
                [
                    (
                        page,
                        [
                            run
                            for run, text in page.texts.items()
                            if MAIN_LETTER in text
                        ],
                    )
                    for page in synthetic_pages
                ]
            )

    def generate_weakly_labelled_examples(batches):
        for (htmls,) in iter_batch_chunks(batches):
            if labelled_pages := [
                (page, runs)
                for page in map(Page, htmls)
                if (runs := _find_unambiguous_article_runs(page))
            ]:
                yield _build_training_examples(labelled_pages)

    sample_df = bounded_sample(pages.select("html"), "html", max_pages).filter(
        octet_length("html") <= MAX_EXAMPLE_BYTES
    )
    synthetic_df = map_batches(
        pages.sparkSession.range(num_layouts),
        generate_synthetic_examples,
        EXAMPLE_SCHEMA,
    )
    training_table = synthetic_df.union(
        map_batches(sample_df, generate_weakly_labelled_examples, EXAMPLE_SCHEMA)
    ).toArrow()
    return fit_trees(
        lists_to_matrix(training_table["features"]),
        training_table["is_main"].to_numpy(),
        num_trees,
        depth,
        learning_rate=0.3,
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add `text`: the main content of `html` in document order, with entities decoded and whitespace collapsed.

    Null, empty and boilerplate-only pages produce an empty string. There is no limit on page size or depth, and
    duplicate rows get the same text. A node that is equally likely to be main text or boilerplate is dropped.
    """

    def extract_batch(htmls):
        parsed_pages = [Page(html) for html in htmls]
        margins = model.margins(extract_node_features(parsed_pages)).tolist()
        bounds = pairwise(
            lengths_to_offsets([len(page.parents) for page in parsed_pages])
        )
        keep_masks = [
            decode_hierarchy(page.parents, margins[start:end])
            for page, (start, end) in zip(parsed_pages, bounds)
        ]
        return [list(map(_join_selected_text, parsed_pages, keep_masks))]

    return with_computed_columns(pages, extract_batch, "text string", "html")


def decode_hierarchy(parents: list[int], margins: list[float]) -> list[bool]:
    """Return the node mask that maximises the sum of margins while keeping the root and every kept node's parent."""
    gains = list(margins)
    for node in range(len(parents) - 1, 0, -1):
        if gains[node] > 0:
            gains[parents[node]] += gains[node]
    kept = [True]
    for node in range(1, len(parents)):
        kept.append(kept[parents[node]] and gains[node] > 0)
    return kept


def _join_selected_text(page: Page, kept: list[bool]) -> str:
    return " ".join(
        "".join(
            text if kept[node] else " " for node, text in page.texts.items()
        ).split()
    )


def _find_unambiguous_article_runs(page: Page) -> list[int]:
    """Return the text runs of the page's only `article` if it has most of the text and no potential boilerplate."""
    flags = np.array(page.flags)
    articles = np.flatnonzero(has_flag(flags, "article"))
    if len(articles) != 1 or len(flags) > MAX_EXAMPLE_NODES:
        return []
    subtree = range(articles[0], page.ends[articles[0]])
    runs = [node for node in subtree if node in page.texts]
    has_most_text = 2 * sum(len(page.texts[node]) for node in runs) > sum(
        map(len, page.texts.values())
    )
    return (
        runs
        if has_most_text
        and not has_flag(flags[subtree], "division", "list", *BOILERPLATE_FLAGS).any()
        else []
    )


def _build_training_examples(labelled_pages: list[tuple[Page, list[int]]]) -> tuple:
    """Return features and labels for all nodes. A label is true if the node's subtree contains a main text run."""
    labels = []
    for page, runs in labelled_pages:
        labels.append(
            np.searchsorted(runs, page.ends)
            > np.searchsorted(runs, np.arange(len(page.ends)))
        )
    return matrix_to_lists(
        extract_node_features([page for page, _ in labelled_pages])
    ), np.concatenate(labels)
