"""Toxicity severity scoring using cumulative-link ordinal regression on sparse term counts.

A single weight vector gives each text a score `s`, and ordered thresholds map it to `P(grade > g) = sigmoid(s - t[g])`.
The expected severity is the sum of these probabilities. Terms are words and their prefixes (stems), so inflected forms
of an abusive word share a weight.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, log, try_divide

from unspent.llm.arrays import (
    list_array,
    offsets_to_segment_ids,
    find_run_starts,
    sigmoid,
    sorted_distinct,
)
from unspent.llm.joins import labelled_sample
from unspent.llm.sparse import SparseRows
from unspent.llm.tasks import map_text_chunks, with_computed_columns
from unspent.llm.text import TokenizedTexts, letters_and_digits
from unspent.sources.scratch import materialize

STEM_LENGTHS = (3, 4, 5, 6, 7)
# Likelihood-ratio test cutoff. A term independent of the labels reaches it with probability of about 1e-5.
SIGNIFICANCE_THRESHOLD = 20.0
FILTER_BITS = 18


@dataclass(frozen=True)
class SeverityModel:
    """Fitted model: sorted term hashes, weights (one per term, then one for text length) and ascending thresholds."""

    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "grade",
    grades_per_flag: int = 1,
    max_rows: int = 20_000,
) -> SeverityModel:
    """Fit a severity model on at most `max_rows` labelled documents.

    `labels` holds `doc_id` and `label_col`, a grade from 0 (non-toxic) upwards. Terms significantly associated with
    toxic texts are selected on the executors, and only their counts are collected. For binary labels, `grades_per_flag`
    splits the positive texts into that many equal-sized grades by their scores from an initial fit. Null labels are
    dropped and negative labels are clipped to 0. If no label is positive, every predicted severity is 0.
    """
    sample_df = materialize(
        labelled_sample(documents, labels, label_col, max_rows), "graded-texts"
    )
    terms = _select_significant_terms(sample_df)
    features, grades = _collect_features(sample_df, terms)
    weights, thresholds = fit_cumulative_link(features, grades)
    if grades_per_flag > 1 and len(thresholds) == 1:
        scores = features.times(weights).round(6)
        bin_edges = np.quantile(
            scores[grades > 0], np.arange(1, grades_per_flag) / grades_per_flag
        )
        weights, thresholds = fit_cumulative_link(
            features, grades * (1 + np.searchsorted(bin_edges, scores))
        )
    return SeverityModel(terms, weights, thresholds)


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Add `severity` (expected grade), `grade` (median grade), `toxic_probability` (P(grade > 0)) and `toxic`.

    Null and empty texts have a linear score of 0. Texts are never truncated, and duplicate rows get the same scores.
    A text is toxic if its probability is at least 0.5.
    """

    def score_chunk(texts):
        scores = _extract_features(texts, model.terms).times(model.weights)
        prob_above = sigmoid(scores[:, None] - model.thresholds)
        grades = (prob_above >= 0.5).sum(axis=1)
        return (
            prob_above.sum(axis=1),
            grades,
            prob_above.max(axis=1, initial=0),
            grades > 0,
        )

    return with_computed_columns(
        documents,
        score_chunk,
        "severity double, grade int, toxic_probability double, toxic boolean",
    )


def fit_cumulative_link(
    features: SparseRows,
    grades: np.ndarray,
    l1: float = 0.3,
    l2: float = 0.05,
    num_steps: int = 500,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalized maximum likelihood, using Adam with linear learning rate decay to 0.

    The parameter vector holds the weights, the first threshold, then the log gaps, which keeps the thresholds ordered.
    """
    num_features = features.shape[1]
    max_grade = int(grades.max(initial=0))
    params, first_moment, second_moment = np.zeros((3, num_features + max_grade))

    def unpack_params():
        gaps = np.concatenate(
            (
                params[num_features : num_features + 1],
                np.exp(params[num_features + 1 :]),
            )
        )
        return params[:num_features], gaps.cumsum()

    for step in range(1, num_steps + 1 if max_grade else 0):
        weights, thresholds = unpack_params()
        bounds = np.concatenate(([-np.inf], thresholds, [np.inf]))
        scores = features.times(weights)
        prob_at_least = sigmoid(scores - bounds[grades])
        prob_above = sigmoid(scores - bounds[grades + 1])
        gap_term = 1 / np.expm1(np.minimum(np.diff(bounds), 700))[grades]
        bound_grad = np.bincount(grades, 1 - prob_at_least + gap_term, max_grade + 2)
        bound_grad -= np.bincount(grades + 1, prob_above + gap_term, max_grade + 2)
        gap_grad = bound_grad[max_grade:0:-1].cumsum()[::-1] * np.concatenate(
            ([1], np.diff(thresholds))
        )
        weight_grad = (
            features.transposed().times(prob_at_least + prob_above - 1)
            + l2 * weights
            + l1 * np.sign(weights)
        )
        gradient = np.concatenate((weight_grad, gap_grad))
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
        )
        params -= 0.2 * (1 - step / num_steps) * direction
    return unpack_params()


def _term_occurrences(tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every word and stem occurrence."""
    hashes = [tokens.hashes]
    text_indices = [tokens.owners]
    lengths = tokens.ends - tokens.starts
    for stem_length in STEM_LENGTHS:
        long_enough = np.flatnonzero(lengths >= stem_length)
        starts = tokens.starts[long_enough]
        hashes.append(~tokens.hash_between(starts, starts + stem_length))
        text_indices.append(tokens.owners[long_enough])
    return np.concatenate(hashes).view(np.int64), np.concatenate(text_indices)


def _select_significant_terms(sample_df: DataFrame) -> np.ndarray:
    """Return the sorted hashes of terms significantly associated with a positive grade, by likelihood-ratio test."""

    def count_doc_frequencies(texts, grades):
        hashes, text_indices = _term_occurrences(
            TokenizedTexts(texts, letters_and_digits())
        )
        terms, term_ids = np.unique(hashes, return_inverse=True)
        term_ids, text_indices = np.divmod(
            sorted_distinct(term_ids * len(texts) + text_indices), len(texts)
        )
        toxic_term_ids = term_ids[grades.to_numpy()[text_indices] > 0]
        return (
            terms,
            np.bincount(term_ids, minlength=len(terms)),
            np.bincount(toxic_term_ids, minlength=len(terms)),
        )

    num_texts, num_toxic = sample_df.agg(
        F.count("*"), count_if(col("label") > 0)
    ).first()
    counts = map_text_chunks(
        sample_df, count_doc_frequencies, "term long, texts long, graded long"
    ).groupBy("term")
    counts = counts.agg(F.sum("texts").alias("texts"), F.sum("graded").alias("graded"))

    def log_likelihood(positives, total):
        return sum(
            coalesce(count * log(try_divide(count, total)), lit(0))
            for count in (positives, total - positives)
        )

    g_stat = 2 * (
        log_likelihood(counts.graded, counts.texts)
        + log_likelihood(num_toxic - counts.graded, num_texts - counts.texts)
        - log_likelihood(lit(num_toxic), lit(num_texts))
    )
    candidates = counts.filter(
        counts.graded * num_texts > counts.texts * num_toxic
    ).select("term", g_stat.alias("statistic"))
    candidates = materialize(candidates, "suspect-terms")
    # In a small sample no term reaches significance, so cap the threshold at half the highest statistic.
    threshold = min(
        SIGNIFICANCE_THRESHOLD, (candidates.agg(F.max("statistic")).first()[0] or 0) / 2
    )
    return np.sort(
        candidates.filter(col("statistic") >= threshold)
        .select("term")
        .toArrow()["term"]
        .to_numpy()
    )


def _extract_features(texts: list[str], terms: np.ndarray) -> SparseRows:
    """Build a sparse matrix of log-scaled term counts, plus a final column that controls for text length."""
    tokens = TokenizedTexts(texts, letters_and_digits())
    hashes, text_indices = _term_occurrences(tokens)
    mask = (1 << FILTER_BITS) - 1
    num_features = len(terms) + 1
    term_filter = np.zeros(mask + 1, bool)
    term_filter[terms & mask] = True
    candidates = np.flatnonzero(term_filter.take(hashes & mask))
    columns = np.searchsorted(terms, hashes[candidates]).clip(max=len(terms) - 1)
    flat_indices = np.sort(
        (text_indices[candidates] * num_features + columns)[
            terms[columns] == hashes[candidates]
        ]
    )
    starts = find_run_starts(flat_indices)
    values = np.concatenate(
        (
            np.log1p(np.diff(starts, append=len(flat_indices))),
            np.log1p(tokens.counts / 500),
        )
    )
    flat_indices = np.concatenate(
        (flat_indices[starts], np.arange(len(texts)) * num_features + len(terms))
    )
    order = np.argsort(flat_indices)
    return SparseRows(
        *np.divmod(flat_indices[order], num_features),
        values[order],
        (len(texts), num_features),
    )


def _collect_features(
    sample_df: DataFrame, terms: np.ndarray
) -> tuple[SparseRows, np.ndarray]:
    def featurize_chunk(texts, grades):
        features = _extract_features(texts, terms)
        offsets = np.searchsorted(features.rows, np.arange(len(texts) + 1))
        return (
            list_array(offsets, features.columns),
            list_array(offsets, features.values),
            grades,
        )

    table = map_text_chunks(
        sample_df,
        featurize_chunk,
        "columns array<int>, values array<double>, grade int",
    ).toArrow()
    columns = table["columns"].combine_chunks()
    values = table["values"].combine_chunks()
    rows = (
        offsets_to_segment_ids(columns.offsets.to_numpy())
        if len(table)
        else np.zeros(0, np.intp)
    )
    features = SparseRows(
        rows,
        columns.flatten().to_numpy(),
        values.flatten().to_numpy(),
        (len(table), len(terms) + 1),
    )
    return features, table["grade"].to_numpy().clip(min=0)
