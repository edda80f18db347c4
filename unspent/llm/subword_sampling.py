"""SentencePiece encoding by sampling distinct segmentations, for subword regularisation, and decoding.

Sampling uses the Gumbel-top-k trick: after adding independent Gumbel noise to each segmentation's log-probability, the
k with the largest perturbed values (*keys*) form a sample without replacement. An A* search finds them without
enumerating the rest. A hypothesis is a path prefix whose key is the maximum over its completions, and the lattice's
backward sums provide an exact heuristic. When a hypothesis is expanded, one child, sampled by its probability, inherits
the key and is expanded next. The other children get Gumbel keys truncated at the parent's key and are pushed onto the
agenda (a priority queue).
"""

import math
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64

from unspent.llm.arrays import list_array, mix64, lengths_to_offsets, concat_ranges
from unspent.llm.subword_lattice import LOG_UNIT, Lattice, Vocabulary
from unspent.llm.tasks import map_batches, ship_library, iter_batch_chunks

# The multiplier and increment of Knuth's 64-bit linear congruential generator.
STREAM_MULTIPLIER = np.uint64(6364136223846793005)
STREAM_INCREMENT = np.uint64(1442695040888963407)
SAMPLE_SCHEMA = "sample int, ids array<int>, log_probability double, log_inclusion double, round_trip boolean"


def sample_segmentations(
    documents: DataFrame,
    vocabulary: Vocabulary,
    num_samples: int = 3,
    alpha: float = 1.0,
    seed: int = 0,
    key: str = "doc_id",
) -> DataFrame:
    """Sample distinct segmentations of each document without a shuffle.

    Returns one row per document and sample, with the `key` column, `sample` (1-based), the piece `ids` and:

    - `log_probability`: log-probability of drawing the segmentation first, with piece probabilities raised to `alpha`.
    - `log_inclusion`: log-probability that the segmentation is among the samples, used to weight estimates over them.
    - `round_trip`: whether the ids decode to the original text.

    Samples depend only on the text, its `key` and `seed`, so duplicate rows and task retries give the same results.
    Null keys are treated like any other key, and texts are never truncated. If a text has fewer than `num_samples`
    segmentations, all of them are returned. A null or empty text produces one row with empty `ids`.
    """
    if num_samples < 1 or alpha < 0:
        raise ValueError("samples must be at least 1, and alpha must not be negative.")

    def encode_batches(batches):
        for texts, keys, seeds in iter_batch_chunks(batches):
            for rows, *columns in sample_texts(
                texts, seeds.to_numpy().view(np.uint64), vocabulary, num_samples, alpha
            ):
                yield keys.take(rows), *columns

    keyed_df = documents.select(
        "text", col(key).alias("key"), xxhash64(key, lit(seed)).alias("seed")
    )
    schema = (
        f"`{key}` {keyed_df.schema['key'].dataType.simpleString()}, {SAMPLE_SCHEMA}"
    )
    return map_batches(keyed_df, encode_batches, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `ids` into a new `decoded_text` column, which is null for a null list and empty for an empty list.

    Null, special and unknown ids are skipped. Invalid UTF-8 bytes become the Unicode replacement character.
    """

    def decode_ids(ids: pa.Array) -> pa.Array:
        texts = [
            raw.decode(errors="replace").removeprefix(" ")
            for raw in vocabulary.spell(ids).to_pylist()
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    ship_library(encoded_df.sparkSession)
    valid_ids = F.filter(
        "ids", lambda piece_id: piece_id.between(0, len(vocabulary.pieces) - 1)
    )
    return encoded_df.withColumn(
        "decoded_text", arrow_udf(decode_ids, "string")(valid_ids)
    )


def sample_texts(
    texts: list[str],
    seeds: np.ndarray,
    vocabulary: Vocabulary,
    num_samples: int,
    alpha: float,
) -> Iterator[tuple]:
    """For each sample number, yield the indices of the texts with that sample and their `SAMPLE_SCHEMA` columns."""
    prefixed = [b" " + text.encode() if text else b"" for text in texts]
    text_starts = lengths_to_offsets([len(text_bytes) for text_bytes in prefixed])
    lattice = Lattice(
        vocabulary, np.frombuffer(b"".join(prefixed), np.uint8), text_starts, alpha
    )
    searches = [_Search(text_idx, seed) for text_idx, seed in enumerate(seeds.tolist())]
    sampled_paths = []
    for sample_idx in range(num_samples):
        branches = [
            search.pop(lattice, sampled_paths) if sample_idx else _Branch()
            for search in searches
        ]
        sampled_paths.append(
            _complete_paths(
                lattice, branches, text_starts, mix64(seeds + np.uint64(sample_idx))
            )
        )
        for search, branch in zip(searches, branches):
            if branch is not None:
                search.push_rest_of(sampled_paths, len(branch.edges))

    thresholds = np.array([search.best_key() for search in searches])
    originals = pa.array(prefixed, pa.binary())
    for sample_number, paths in enumerate(sampled_paths, 1):
        rows = np.flatnonzero((np.diff(paths.offsets) > 0) | (sample_number == 1))
        ids = list_array(
            np.append(paths.offsets[rows], len(paths.edges)),
            lattice.pieces.take(paths.edges),
        )
        log_probabilities = -np.diff(paths.costs[paths.offsets])[rows] * LOG_UNIT
        margins = log_probabilities - thresholds[rows]
        log_inclusion = np.where(
            margins < -30, margins, np.log(-np.expm1(-np.exp(margins.clip(-30, 30))))
        )
        round_trip = pc.equal(vocabulary.spell(ids), originals.take(rows))
        yield rows, np.full(
            len(rows), sample_number
        ), ids, log_probabilities, log_inclusion, round_trip


class _Paths(NamedTuple):
    """One sampled path per text: each step's edge, position and preceding cumulative cost, plus per-text offsets."""

    edges: np.ndarray
    positions: np.ndarray
    costs: np.ndarray
    offsets: np.ndarray


class _Branch(NamedTuple):
    """A path prefix: its edges and their byte positions."""

    edges: Sequence[int] = ()
    positions: Sequence[int] = ()


class _Search:
    """The A* search agenda for a single text, identified by its batch index `text`.

    A hypothesis shares a prefix with an earlier sample and diverges either at a given edge or anywhere in a range of
    steps. Ranges are split lazily when popped, so each sample adds only a few hypotheses regardless of text length.
    """

    def __init__(self, text: int, seed: int):
        self._text = text
        self._random = Random(seed)
        self._agenda = []
        self._key = self._gumbel()

    def best_key(self) -> float:
        """Return the largest key on the agenda, or negative infinity if every segmentation has been sampled."""
        return -self._agenda[0][0] if self._agenda else -math.inf

    def push_rest_of(self, sampled_paths: list[_Paths], prefix_length: int) -> None:
        """Enqueue the paths that diverge from the latest sample after its first `prefix_length` steps."""
        start, end = sampled_paths[-1].offsets[self._text : self._text + 2].tolist()
        self._push_range(
            sampled_paths, len(sampled_paths) - 1, start + prefix_length, end
        )

    def pop(self, lattice: Lattice, sampled_paths: list[_Paths]) -> _Branch | None:
        """Pop the hypothesis with the largest key and return its path prefix, or None if the agenda is empty."""
        if not self._agenda:
            return None
        priority, sample_idx, step, end, edge = heappop(self._agenda)
        self._key, paths = -priority, sampled_paths[sample_idx]
        if edge is None:
            start, start_cost = step, paths.costs.item(step)
            log_drop = -math.log1p(
                self._random.random()
                * math.expm1((start_cost - paths.costs.item(end)) * LOG_UNIT)
            )
            target_cost = min(
                start_cost + int(log_drop / LOG_UNIT), paths.costs.item(end) - 1
            )
            step += (
                int(paths.costs[start:end].searchsorted(target_cost, side="right")) - 1
            )
            self._push_range(sampled_paths, sample_idx, start, step)
            self._push_range(sampled_paths, sample_idx, step + 1, end)
            prefix_log_prob = self._log_probability(paths, step)
            siblings = lattice.siblings(paths.edges.item(step))
            log_masses = {
                sibling: prefix_log_prob - lattice.costs.item(sibling) * LOG_UNIT
                for sibling in siblings
            }
            edge = max(
                siblings, key=lambda sibling: log_masses[sibling] + self._gumbel()
            )
            for sibling in siblings:
                if sibling != edge:
                    self._push(log_masses[sibling], sample_idx, step, step, sibling)
        prefix_slice = slice(paths.offsets[self._text], step + 1)
        return _Branch(
            [*paths.edges[prefix_slice].tolist()[:-1], edge],
            paths.positions[prefix_slice].tolist(),
        )

    def _push_range(
        self, sampled_paths: list[_Paths], sample_idx: int, start: int, end: int
    ) -> None:
        paths = sampled_paths[sample_idx]
        if divergence_prob := -math.expm1(
            (paths.costs.item(start) - paths.costs.item(end)) * LOG_UNIT
        ):
            self._push(
                self._log_probability(paths, start) + math.log(divergence_prob),
                sample_idx,
                start,
                end,
                None,
            )

    def _push(self, log_mass: float, *hypothesis) -> None:
        """Enqueue a hypothesis with a Gumbel key truncated at its parent's key."""
        untruncated_key = log_mass + self._gumbel()
        key = min(untruncated_key, self._key) - math.log1p(
            math.exp(-abs(untruncated_key - self._key))
        )
        heappush(self._agenda, (-key, *hypothesis))

    def _log_probability(self, paths: _Paths, step: int) -> float:
        return (
            paths.costs.item(paths.offsets.item(self._text)) - paths.costs.item(step)
        ) * LOG_UNIT

    def _gumbel(self) -> float:
        return -math.log(-math.log(self._random.random() or 0.5))


def _complete_paths(
    lattice: Lattice,
    branches: list[_Branch | None],
    text_starts: np.ndarray,
    seeds: np.ndarray,
) -> _Paths:
    """Extend each branch to the end of its text by expanding the children that inherit its key.

    The path after a lattice cut is independent of the path before it, so all words are sampled in parallel. Each word
    has its own random number stream, determined by the text's seed and the word's position in the text.
    """
    edge_by_position = np.full(text_starts[-1], -1, np.int32)
    resume_positions = text_starts[1:].copy()
    resume_edges = np.full(len(branches), -1)
    for text_idx, branch in enumerate(branches):
        if branch is not None and branch.edges:
            edge_by_position[branch.positions], last_edge = (
                branch.edges,
                branch.edges[-1],
            )
            resume_positions[text_idx] = branch.positions[-1] + lattice.lengths.item(
                last_edge
            )
            resume_edges[text_idx] = lattice.following[last_edge]
        elif branch is not None:
            resume_positions[text_idx] = text_starts[text_idx]
    first_words = lattice.cuts.searchsorted(resume_positions)
    word_counts = lattice.cuts.searchsorted(text_starts[1:]) - first_words
    is_mid_word = resume_edges >= 0
    word_indices = concat_ranges(first_words, word_counts)
    base_seeds = seeds - text_starts[:-1].view(np.uint64)
    positions = np.concatenate(
        (lattice.cuts.take(word_indices), resume_positions[is_mid_word])
    )
    edges = np.concatenate(
        (lattice.entries.take(word_indices), resume_edges[is_mid_word])
    )
    rng_states = mix64(
        np.concatenate((base_seeds.repeat(word_counts), base_seeds[is_mid_word]))
        + positions.view(np.uint64)
    )
    while len(edges):
        rng_states *= STREAM_MULTIPLIER
        rng_states += STREAM_INCREMENT
        edge_by_position[positions] = edges = lattice.draw(
            edges, (rng_states >> np.uint64(32)).astype(np.uint32)
        )
        positions += lattice.lengths.take(edges)
        edges = lattice.following.take(edges)
        unfinished = np.flatnonzero(edges >= 0)
        edges = edges.take(unfinished)
        positions = positions.take(unfinished)
        rng_states = rng_states.take(unfinished)
    positions = np.flatnonzero(edge_by_position >= 0)
    edges = edge_by_position.take(positions).astype(np.intp)
    return _Paths(
        edges,
        positions,
        lengths_to_offsets(lattice.costs.take(edges)),
        positions.searchsorted(text_starts),
    )
