"""Collinear chaining of the seeds shared by two texts, and word-level alignment along a chain."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import pairwise
from typing import NamedTuple

import numpy as np


class Anchor(NamedTuple):
    """An ungapped alignment of `length` words, starting at `start` in the text and `source_start` in the source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Passage(NamedTuple):
    """A pair of aligned word spans. `identity` is the fraction of the longer span that matches."""

    start: int
    end: int
    source_start: int
    source_end: int
    identity: float


class MaxFenwickTree:
    """A Fenwick tree for prefix maximum queries."""

    def __init__(self, size: int, min_value):
        self._nodes = [min_value] * (size + 1)

    def put(self, index: int, value) -> None:
        node = index + 1
        while node < len(self._nodes):
            self._nodes[node] = max(self._nodes[node], value)
            node += node & -node

    def greatest(self, prefix_length: int):
        best = self._nodes[0]
        while prefix_length:
            best = max(best, self._nodes[prefix_length])
            prefix_length &= prefix_length - 1
        return best


def score_chains(
    anchors: list[Anchor], bonus: int, gap_cost: float
) -> tuple[list[float], list[int]]:
    """Return the best chain score ending at each of the sorted anchors, and each predecessor index (-1 if none).

    An anchor scores its length plus `bonus`, and each word skipped in either text costs `gap_cost`. The gap cost
    separates into a predecessor term and a successor term, so a sweep along one text, with a Fenwick tree over the
    end positions in the other, finds each best predecessor in logarithmic time.
    """
    source_ends = sorted({anchor.source_end for anchor in anchors})
    pending = sorted(range(len(anchors)), key=lambda index: -anchors[index].end)
    tree = MaxFenwickTree(len(source_ends), (-np.inf, -1))
    scores = []
    predecessors = []
    for anchor in anchors:
        while anchors[pending[-1]].end <= anchor.start:
            candidate = anchors[index := pending.pop()]
            adjusted_score = scores[index] + gap_cost * (
                candidate.end + candidate.source_end
            )
            tree.put(
                bisect_left(source_ends, candidate.source_end), (adjusted_score, index)
            )
        adjusted_score, index = tree.greatest(
            bisect_right(source_ends, anchor.source_start)
        )
        gain = adjusted_score - gap_cost * (anchor.start + anchor.source_start)
        scores.append(anchor.length + bonus + max(gain, 0))
        predecessors.append(index if gain > 0 else -1)
    return scores, predecessors


def chains(
    anchors: list[Anchor], bonus: int, gap_cost: float, max_gap: int
) -> Iterator[list[Anchor]]:
    """Partition the anchors into chains, highest score first. Chains are split at gaps longer than `max_gap` words."""
    anchors = sorted(anchors)
    scores, predecessors = score_chains(anchors, bonus, gap_cost)
    unused = set(range(len(anchors)))
    for index in sorted(unused, key=lambda index: -scores[index]):
        chain = []
        while index in unused and not (
            chain and _anchor_distance(anchors[index], chain[-1]) > max_gap
        ):
            unused.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align(
    words: np.ndarray, source: np.ndarray, chain: list[Anchor], seed_words: int
) -> list[Anchor]:
    """Return the runs of matching words along a chain: long runs on the anchor diagonals, plus matches in the gaps.

    Words beyond the outermost long runs are skipped if they share no seed, since no passage could end there.
    """
    runs = [Anchor(0, 0, 0)]
    for anchor, next_anchor in pairwise([*chain, Anchor(len(words), len(source), 0)]):
        shift = anchor.source_start - anchor.start
        start = max(runs[-1].end, runs[-1].source_end - shift)
        end = min(
            next_anchor.start,
            next_anchor.source_start - shift,
            len(words),
            len(source) - shift,
        )
        if end - start >= seed_words:
            mismatches = (
                np.flatnonzero(words[start:end] != source[start + shift : end + shift])
                + start
            ).tolist()
            for left, right in pairwise([start - 1, *mismatches, end]):
                if right - left > seed_words:
                    runs.append(Anchor(left + 1, left + 1 + shift, right - left - 1))
    aligned = []
    for index, (run, next_run) in enumerate(
        pairwise([*runs, Anchor(len(words), len(source), 0)])
    ):
        aligned.append(run)
        if run.end == next_run.start or run.source_end == next_run.source_start:
            continue
        gap = words[run.end : next_run.start].tolist()
        source_gap = source[run.source_end : next_run.source_start].tolist()
        ngram_size = (
            seed_words
            if index in (0, len(runs) - 1) and gap[:1] != source_gap[:1]
            else 1
        )
        if not set(_ngrams(gap, ngram_size)).isdisjoint(
            _ngrams(source_gap, ngram_size)
        ):
            blocks = SequenceMatcher(None, gap, source_gap).get_matching_blocks()
            aligned += [
                Anchor(run.end + block.a, run.source_end + block.b, block.size)
                for block in blocks
            ]
    return [run for run in aligned if run.length]


def break_even_edit_cost(min_identity: float) -> float:
    """Return the edit cost, in matching words, at which a segment with exactly `min_identity` scores zero."""
    return round(min_identity / max(1 - min_identity, 1e-9), 9)


def passages(
    runs: list[Anchor], min_identity: float, max_drop: int
) -> Iterator[Passage]:
    """Yield the highest-scoring segments of an alignment, where a segment with exactly `min_identity` scores zero.

    A segment ends once its score falls by the cost of `max_drop` edits (X-drop), so long insertions are not reported
    as duplicated text.
    """
    first, edit_cost = 0, break_even_edit_cost(min_identity)
    while first < len(runs):
        last, score = first, runs[first].length
        best_score = score
        for index in range(first + 1, len(runs)):
            score -= edit_cost * _anchor_distance(runs[index - 1], runs[index])
            if score < 0 or score <= best_score - edit_cost * max_drop:
                break
            score += runs[index].length
            if score >= best_score:
                last, best_score = index, score
        first_run, last_run = runs[first], runs[last]
        span_length = max(
            last_run.end - first_run.start, last_run.source_end - first_run.source_start
        )
        identity = sum(run.length for run in runs[first : last + 1]) / span_length
        yield Passage(
            first_run.start,
            last_run.end,
            first_run.source_start,
            last_run.source_end,
            identity,
        )
        first = last + 1


def _ngrams(words: list[int], size: int) -> Iterator[tuple]:
    return zip(*(words[start:] for start in range(size)))


def _anchor_distance(earlier: Anchor, later: Anchor) -> int:
    """Return the edit distance across the gap between two anchors, assuming no words in the gap match."""
    return max(later.start - earlier.end, later.source_start - earlier.source_end)
