"""Language identification with hyperdimensional profiles.

Each letter has a fixed random vector of +1 and -1. An n-gram vector *binds* its letter vectors by rotating each by its
position and multiplying them element-wise. A text profile *bundles* (sums) its n-gram vectors, and a language prototype
bundles its text profiles. The predicted language is the one whose prototype has the highest cosine similarity.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from unspent.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    offsets_to_segment_ids,
    find_run_starts,
)
from unspent.llm.tasks import (
    sum_partition_arrays,
    iter_batch_chunks,
    with_computed_columns,
)
from unspent.llm.text import to_code_points, letters

UNDETERMINED = "und"
# Each trigram is packed into one integer, using 21 bits per code point.
GRAM_LETTERS, LETTER_BITS = 3, 21
NGRAMS_PER_BATCH = 128


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language names and their prototype vectors, one L2-normalised row per language."""

    names: tuple[str, ...]
    prototypes: np.ndarray


def fit_languages(
    documents: DataFrame, dimensions: int = 2048, max_languages: int = 2000
) -> LanguageProfiles:
    """Fit one prototype vector per `lang` from the `text` of all documents.

    Rows with a null `lang` or no letters are ignored, and rows are not deduplicated. Raises ValueError if `lang` has
    more than `max_languages` distinct values, since it is then unlikely to contain language labels.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64.")
    labelled_df = documents.select("text", col("lang").cast("string")).dropna(
        subset="lang"
    )
    names = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(max_languages + 1)
    )
    if len(names) > max_languages:
        raise ValueError(f"The column lang has more than {max_languages} values.")
    lang_to_id = {name: lang_id for lang_id, name in enumerate(names)}

    def sum_partition_profiles(batches):
        partition_sums = np.zeros((len(names), dimensions))
        for texts, langs in iter_batch_chunks(batches):
            ngrams, weights = _compute_ngram_weights(_blank_letterless_texts(texts))
            batch_lang_ids, row_indices = np.unique(
                [lang_to_id[lang] for lang in langs.to_pylist()], return_inverse=True
            )
            membership = (
                row_indices == np.arange(len(batch_lang_ids))[:, None]
            ).astype(np.float32)
            partition_sums[batch_lang_ids] += _sum_ngram_vectors(
                ngrams, membership @ weights, dimensions
            )
        return partition_sums

    profile_sums = sum_partition_arrays(
        labelled_df, sum_partition_profiles, (len(names), dimensions)
    )
    fitted_lang_ids = np.flatnonzero(profile_sums.any(axis=1))
    return LanguageProfiles(
        tuple(names[lang_id] for lang_id in fitted_lang_ids),
        _normalise_rows(profile_sums[fitted_lang_ids]),
    )


def identify_language(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, the nearest language, and `score`, the cosine similarity to its prototype clipped to [0, 1].

    Null texts and texts without letters get `und` with score 0, as do all texts if `profiles` is empty. Ties resolve
    to the name that sorts first. Texts are never truncated, and duplicate rows get the same result.
    """
    names = np.array([*profiles.names, UNDETERMINED], object)

    def predict_batch(texts):
        if not profiles.names:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        text_profiles = compute_text_profiles(
            _blank_letterless_texts(texts), profiles.prototypes.shape[1]
        )
        cosines = np.einsum(
            "td,ld->tl", _normalise_rows(text_profiles), profiles.prototypes
        )
        return names[
            np.where(text_profiles.any(axis=1), cosines.argmax(axis=1), -1)
        ], cosines.max(axis=1).clip(0, 1)

    return with_computed_columns(
        documents, predict_batch, "lang_pred string, score double"
    )


def compute_text_profiles(texts: list[str], dimensions: int) -> np.ndarray:
    """Sum each text's weighted n-gram vectors. Components are integer-valued to avoid batch-dependent rounding."""
    return _sum_ngram_vectors(*_compute_ngram_weights(texts), dimensions)


def generate_letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Generate a deterministic pseudorandom vector for each code point, seeded only by that code point."""
    counters = code_points.astype(np.uint64)[:, None] << np.uint64(32) | np.arange(
        1, dimensions // 64 + 1, dtype=np.uint64
    )
    return 1 - 2 * np.unpackbits(
        mix64(counters * GOLDEN_GAMMA).view(np.uint8), axis=1
    ).view(np.int8)


def _blank_letterless_texts(texts: list[str]) -> list[str]:
    """Replace texts that have no letters with "", so that combining marks alone (e.g. after an emoji) are ignored."""
    return [text if any(map(str.isalpha, text)) else "" for text in texts]


def _compute_ngram_weights(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and a weight matrix with one row per text and one column per n-gram.

    Separators between words collapse to a single code point 0. Each weight is the rounded square root of the n-gram
    count, so that frequently repeated words do not dominate the profile.
    """
    code_points, offsets = to_code_points(texts)
    folded = letters().take(code_points)
    keep_mask = folded > 0
    keep_mask[1:] |= folded[:-1] > 0
    sequence = np.pad(folded[keep_mask].astype(np.int64), 1)
    ngrams = (
        sequence[:-2] << 2 * LETTER_BITS | sequence[1:-1] << LETTER_BITS | sequence[2:]
    )
    is_in_word = sequence[1:-1] > 0
    ngrams = ngrams[is_in_word]
    text_indices = offsets_to_segment_ids(offsets)[keep_mask][is_in_word]
    for text_ngrams in np.split(
        ngrams, np.searchsorted(text_indices, np.arange(1, len(texts)))
    ):
        text_ngrams.sort()
    run_starts = find_run_starts(text_indices, ngrams)
    distinct_ngrams, column_indices = np.unique(ngrams[run_starts], return_inverse=True)
    weights = np.zeros((len(texts), len(distinct_ngrams)), np.float32)
    weights[text_indices[run_starts], column_indices] = np.rint(
        np.sqrt(np.diff(run_starts, append=len(ngrams)))
    )
    return distinct_ngrams, weights


def _sum_ngram_vectors(
    ngrams: np.ndarray, weights: np.ndarray, dimensions: int
) -> np.ndarray:
    """Return the weighted sum of the n-gram vectors for each row of `weights`.

    In scripts with thousands of letters, most n-grams occur in a single row, so they are added to that row only.
    """
    code_points = (
        ngrams >> LETTER_BITS * np.arange(GRAM_LETTERS)[:, None]
        & (1 << LETTER_BITS) - 1
    )
    alphabet, letter_indices = np.unique(code_points, return_inverse=True)
    is_negative = generate_letter_vectors(alphabet, dimensions) < 0
    rotated = [
        np.packbits(np.roll(is_negative, shift, axis=1), axis=1)
        for shift in range(GRAM_LETTERS)
    ]
    is_present = weights > 0
    exclusive_rows = np.where(
        np.count_nonzero(is_present, axis=0) == 1, is_present.argmax(axis=0), -1
    )
    order = np.argsort(exclusive_rows, kind="stable")
    negative_sums = np.zeros((len(weights), dimensions), np.float32)
    for start in range(0, len(ngrams), NGRAMS_PER_BATCH):
        batch = order[start : start + NGRAMS_PER_BATCH]
        rows = (
            slice(exclusive_rows[batch[0]], exclusive_rows[batch[-1]] + 1)
            if exclusive_rows[batch[0]] >= 0
            else slice(None)
        )
        # With -1 encoded as a set bit, binding (element-wise multiplication) reduces to XOR.
        last, middle, first = (
            bits.take(indices.take(batch), 0)
            for bits, indices in zip(rotated, letter_indices)
        )
        negative_sums[rows] += weights[rows].take(batch, 1) @ np.unpackbits(
            first ^ middle ^ last, axis=1
        ).astype(np.float32)
    return weights.sum(axis=1, keepdims=True) - 2 * negative_sums


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(np.float64)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)
