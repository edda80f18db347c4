"""Classify text quality with histogram gradient-boosted trees trained on document-level statistics."""

from functools import cache

import numpy as np
from pyspark.sql import DataFrame

from unspent.llm.arrays import (
    lists_to_matrix,
    matrix_to_lists,
    find_run_starts,
    sigmoid,
)
from unspent.llm.boosting import BoostedTrees, fit_trees
from unspent.llm.joins import labelled_sample
from unspent.llm.tasks import map_text_chunks, with_computed_columns
from unspent.llm.text import TokenizedTexts, all_but_space, all_characters, letters

ACCEPT_SCORE = 0.3
CHARACTER_KINDS = (
    "symbol",
    "letter",
    "capital",
    "digit",
    "space",
    "line_feed",
    "stop",
    "pause",
    "exclamation",
)
STATISTICS = (
    *(f"{kind}_share" for kind in CHARACTER_KINDS),
    "log_words",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "words_starting_with_letter",
    "words_ending_with_letter",
    "log_words_per_line",
    "distinct_word_share",
    "top_word_share",
    "distinct_trigram_share",
    "top_trigram_share",
)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 50_000,
    num_trees: int = 60,
    depth: int = 4,
) -> BoostedTrees:
    """Train on at most `max_rows` documents that `labels` (`doc_id`, `label`) marks as high (1) or low (0) quality.

    Only their features are collected to the driver. Null labels are ignored. With no labels, every score is 0.5.
    """

    def extract_features(texts, chunk_labels):
        return matrix_to_lists(compute_text_statistics(texts)), chunk_labels

    sample = labelled_sample(documents, labels, label, max_rows)
    table = map_text_chunks(
        sample, extract_features, "statistics array<float>, label int"
    ).toArrow()
    features = (
        lists_to_matrix(table["statistics"])
        if len(table)
        else np.zeros((0, len(STATISTICS)))
    )
    return fit_trees(features, table["label"].to_numpy() > 0, num_trees, depth)


def score_quality(documents: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a `score` column with the probability (0 to 1) that the text is high quality. Requires no shuffle.

    Null texts are scored as empty strings, texts are never truncated, and duplicate rows get the same score.
    """
    return with_computed_columns(
        documents,
        lambda texts: [sigmoid(model.margins(compute_text_statistics(texts)))],
        "score double",
    )


def compute_text_statistics(texts: list[str]) -> np.ndarray:
    """Return one row of `STATISTICS` per text. Ratios with a zero denominator are 0."""
    words = TokenizedTexts(texts, all_but_space())
    kinds = _build_character_kind_table().take(words.codes)
    kind_counts = np.stack(
        [
            np.bincount(text_kinds[:-1], minlength=len(CHARACTER_KINDS))
            for text_kinds in np.split(kinds, words.text_starts[1:-1])
        ]
    )
    is_letter = np.isin(CHARACTER_KINDS, ("letter", "capital"))

    def mean_over_words(values):
        return np.bincount(words.owners, values, len(texts)) / np.maximum(
            words.counts, 1
        )

    lengths = (words.ends - words.starts).astype(float)
    mean_length = mean_over_words(lengths)
    trigrams, is_complete = words.ngrams(3)
    columns = (
        kind_counts / np.maximum(kind_counts.sum(axis=1, keepdims=True), 1),
        np.log1p(words.counts),
        mean_length,
        np.sqrt(np.maximum(mean_over_words(lengths**2) - mean_length**2, 0)),
        mean_over_words(lengths <= 3),
        mean_over_words(is_letter[kinds[words.starts]]),
        mean_over_words(is_letter[kinds[words.ends - 1]]),
        np.log1p(
            words.counts / (kind_counts[:, CHARACTER_KINDS.index("line_feed")] + 1)
        ),
        *_compute_diversity(words.hashes, words.owners, len(texts)),
        *_compute_diversity(
            trigrams[is_complete], words.owners[is_complete], len(texts)
        ),
    )
    return np.column_stack(columns).astype(np.float32)


def _compute_diversity(
    hashes: np.ndarray, text_indices: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's ratio of distinct to total hashes, and the relative frequency of its most common hash."""
    keys = np.sort(text_indices << 40 | (hashes >> np.uint64(24)).view(np.int64))
    starts = find_run_starts(keys)
    max_counts = np.zeros(num_texts, np.int64)
    totals = np.maximum(np.bincount(text_indices, minlength=num_texts), 1)
    np.maximum.at(max_counts, text_indices[starts], np.diff(starts, append=len(keys)))
    return (
        np.bincount(text_indices[starts], minlength=num_texts) / totals,
        max_counts / totals,
    )


@cache
def _build_character_kind_table() -> np.ndarray:
    """Build a lookup table that maps each code point to its index in `CHARACTER_KINDS`."""
    characters = all_characters()
    selectors = {
        "letter": letters() > 0,
        "capital": np.strings.isupper(characters),
        "digit": np.strings.isdigit(characters),
        "space": np.strings.isspace(characters),
        "line_feed": [ord("\n")],
        "stop": [ord(char) for char in ".?。？"],
        "pause": [ord(char) for char in ",;:，、"],
        "exclamation": [ord(char) for char in "!！"],
    }
    kinds = np.zeros(len(characters), np.uint8)
    for kind, selector in selectors.items():
        kinds[selector] = CHARACTER_KINDS.index(kind)
    return kinds
