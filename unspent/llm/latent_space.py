"""Latent semantic retrieval of benchmark passages, using a distributed randomised SVD of the TF-IDF matrix.

The corpus is split into overlapping word windows. Their terms are unigrams and bigrams, hashed into a fixed number of
slots (the hashing trick). Only benchmark terms can contribute to a match, so only they become columns of the decomposed
matrix. All other terms still count towards a passage's L2 norm.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from unspent.llm.arrays import GOLDEN_GAMMA, concat_ranges
from unspent.llm.sparse import SparseRows
from unspent.llm.tasks import sum_partition_arrays, iter_batch_chunks
from unspent.llm.text import TokenizedTexts, letters_and_digits

WINDOW_WORDS, WINDOW_STRIDE = 32, 16
WINDOWS_PER_BATCH = 2048
SLOT_BITS = 20
NO_TERM = 1 << SLOT_BITS
WEIGHT_BITS = 11
MAX_WEIGHT = (1 << WEIGHT_BITS) - 1
# Terms above this document frequency are stop words, unless they are in the rarer half of a benchmark passage.
STOP_SHARE = 0.01
OVERSAMPLING = 16


class Passages(NamedTuple):
    """Passages stored as (start, length) ranges over an array of word hashes."""

    words: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def terms(self, codes: np.ndarray | None = None) -> np.ndarray:
        """Return a row of distinct term slots per passage, padded with `NO_TERM`, or their `codes` if given."""
        width = max(2, self.lengths.max())
        offset = self.starts.min()
        words = np.pad(self.words[offset : self.starts.max() + width], (0, width))
        # Interleave unigram and bigram hashes so that each passage's terms are contiguous.
        hashes = np.column_stack(
            (words[:-1], words[:-1] * GOLDEN_GAMMA + words[1:])
        ).ravel()
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        sequence, padding = (
            (slots.astype(np.uint32), NO_TERM)
            if codes is None
            else (codes.take(slots), codes[NO_TERM])
        )
        terms = sliding_window_view(sequence, 2 * width - 1)[2 * (self.starts - offset)]
        short_rows = np.flatnonzero(self.lengths < width)
        terms[short_rows] = np.where(
            np.arange(1, 2 * width) < 2 * self.lengths[short_rows, None],
            terms[short_rows],
            padding,
        )
        terms.sort()
        np.copyto(terms[:, 1:], padding, where=terms[:, 1:] == terms[:, :-1])
        return terms


def build_windows(tokens: TokenizedTexts) -> list[Passages]:
    """Build bounded batches of sliding windows that cover every word without crossing text boundaries."""
    counts = np.where(
        tokens.counts > 0,
        np.maximum(-((WINDOW_WORDS - tokens.counts) // WINDOW_STRIDE), 0) + 1,
        0,
    )
    starts = np.repeat(tokens.offsets[:-1], counts) + WINDOW_STRIDE * concat_ranges(
        np.zeros_like(counts), counts
    )
    lengths = np.minimum(np.repeat(tokens.offsets[1:], counts) - starts, WINDOW_WORDS)
    batches = (
        slice(offset, offset + WINDOWS_PER_BATCH)
        for offset in range(0, len(starts), WINDOWS_PER_BATCH)
    )
    return [Passages(tokens.hashes, starts[batch], lengths[batch]) for batch in batches]


def compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the IDF of every slot over all corpus windows. `NO_TERM` gets 0."""

    def count_document_frequencies(batches):
        counts = np.zeros(NO_TERM + 1, np.int32)
        n_passages = 0
        for windows in _iter_windows(batches):
            np.add.at(counts, windows.terms().ravel(), np.int32(1))
            n_passages += len(windows.starts)
        counts[NO_TERM] = n_passages
        return counts

    counts = sum_partition_arrays(texts, count_document_frequencies, (NO_TERM + 1,))
    idf = 1 + np.log((counts[NO_TERM] + 1) / (counts + 1))
    idf[NO_TERM] = 0
    return idf


@dataclass(frozen=True)
class TfIdf:
    """A TF-IDF vectoriser that packs each slot's column index and quantised weight into one code.

    The high bits hold the column, or `width` if the slot has none, and the low bits hold the weight. Term lookup is
    the slowest step, and packing both values means it is done only once per word.
    """

    codes: np.ndarray
    width: int

    @classmethod
    def for_benchmark(cls, benchmark: Passages, idf: np.ndarray) -> "TfIdf":
        terms = benchmark.terms()
        medians = np.nanmedian(
            np.where(terms == NO_TERM, np.nan, idf[terms]), axis=1, keepdims=True
        )
        slots = np.unique(
            terms[idf[terms] >= np.minimum(medians, 1 - np.log(STOP_SHARE))]
        )
        columns = np.full(len(idf), len(slots), np.uint32)
        columns[slots] = np.arange(len(slots))
        return cls(
            columns << WEIGHT_BITS
            | np.rint(idf / idf.max() * MAX_WEIGHT).astype(np.uint32),
            len(slots),
        )

    def matrix(self, passages: Passages) -> SparseRows:
        """Return TF-IDF vectors with binary term frequency, L2-normalised and then restricted to benchmark columns."""
        codes = passages.terms(self.codes)
        weights = (codes & MAX_WEIGHT).astype(np.float32)
        indices = np.flatnonzero(codes < self.width << WEIGHT_BITS)
        rows = indices // codes.shape[1]
        norms = np.sqrt(np.einsum("pt,pt->p", weights, weights))
        columns = (codes.take(indices) >> WEIGHT_BITS).astype(np.intp)
        return SparseRows(
            rows, columns, weights.take(indices) / norms[rows], (len(codes), self.width)
        )


@dataclass(frozen=True)
class LatentIndex:
    """An LSA index: the top right singular vectors as columns of `basis`, and one latent row per benchmark passage."""

    weighting: TfIdf
    basis: np.ndarray
    targets: np.ndarray

    def cosines(self, passages: Passages) -> np.ndarray:
        """Return the cosine similarity of each passage to the latent projection of each benchmark passage.

        Scores are normalised by the benchmark passage's similarity to its own projection, so that one threshold
        works for all benchmark passages, however much of each the latent space retains.
        """
        return self.weighting.matrix(passages).times_matrix(self.basis) @ self.targets.T


def fit_latent_index(
    texts: DataFrame, benchmark: Passages, idf: np.ndarray, rank: int
) -> LatentIndex:
    """Fit a truncated SVD of the matrix A of corpus windows and benchmark passages, weighting both sources equally.

    A single pass sums `A'A` times a random matrix over the partitions. The Nystrom approximation then recovers A's
    right singular vectors from that sketch, whose size depends only on the benchmark and the rank.
    """
    tfidf = TfIdf.for_benchmark(benchmark, idf)
    shape = (tfidf.width, rank + OVERSAMPLING)

    def compute_sketch(passage_batches):
        probes = _probes(shape)
        total = np.zeros(shape, np.float32)
        for matrix in map(tfidf.matrix, passage_batches):
            matrix.transposed().times_matrix(matrix.times_matrix(probes), add_to=total)
        return total

    probes = _probes(shape)
    sketches = sum_partition_arrays(
        texts, lambda batches: compute_sketch(_iter_windows(batches)), shape
    ), compute_sketch([benchmark])
    combined_sketch = sum(
        sketch / energy
        for sketch in sketches
        if (energy := np.vdot(probes, sketch)) > 0
    )
    nystrom_factor = combined_sketch @ _compute_whitening_matrix(
        probes.T @ combined_sketch
    )
    basis = (
        nystrom_factor
        @ _compute_whitening_matrix(nystrom_factor.T @ nystrom_factor)[:, :rank]
    )

    benchmark_matrix = tfidf.matrix(benchmark)
    projections = benchmark_matrix.times_matrix(basis)
    norms = np.sqrt(np.bincount(benchmark_matrix.rows, benchmark_matrix.values**2))
    scales = norms / np.maximum((projections**2).sum(axis=1), 1e-12)
    return LatentIndex(tfidf, basis, projections * scales[:, None].astype(np.float32))


def _iter_windows(batches):
    return (
        windows
        for (texts,) in iter_batch_chunks(batches)
        for windows in build_windows(TokenizedTexts(texts, letters_and_digits()))
    )


def _probes(shape: tuple[int, int]) -> np.ndarray:
    return np.random.default_rng(0).standard_normal(shape, np.float32)


def _compute_whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return a Gram matrix's eigenvectors scaled by 1/sqrt(eigenvalue), largest first, dropping negligible ones."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram.astype(np.float64))
    significant = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues[-1])[::-1]
    return (eigenvectors[:, significant] / np.sqrt(eigenvalues[significant])).astype(
        np.float32
    )
