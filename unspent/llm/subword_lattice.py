"""SentencePiece vocabulary and the lattice of all possible segmentations of a batch of texts."""

from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from unspent.llm.arrays import lengths_to_offsets, offsets_to_segment_ids, concat_ranges
from unspent.llm.text import RangeHasher

# Fixed-point unit for edge costs (negative log-probabilities). Integer sums are unaffected by earlier texts in a batch.
LOG_UNIT = 2.0**-32
MAX_DRAW = 2**32 - 1
# Probe string that detects any width, case, ligature or whitespace normalisation.
NORMALISATION_PROBE = " Ａ ﬁ  B\n"


class Trie(NamedTuple):
    """Double-array trie. The transition to `bases[state] + byte` is valid if `parents` holds `state` at that index.

    The root is state 0. `pieces` holds the piece id of each terminal state, and -1 for other states.
    """

    bases: np.ndarray
    parents: np.ndarray
    pieces: np.ndarray

    @classmethod
    def of(cls, piece_to_id: dict[bytes, int]) -> "Trie":
        children = defaultdict(set)
        for piece in piece_to_id:
            for end, byte in enumerate(piece):
                children[piece[:end]].add(byte)
        states, bases, size = {b"": 0}, {}, 256
        for prefix in sorted(children, key=len):
            bases[prefix] = size - min(children[prefix])
            states |= {
                prefix + bytes([byte]): bases[prefix] + byte
                for byte in children[prefix]
            }
            size = bases[prefix] + max(children[prefix]) + 1
        trie = cls(
            np.zeros(size + 256, np.int32), *np.full((2, size + 256), -1, np.int32)
        )
        for prefix, state in states.items():
            trie.bases[state], trie.pieces[state] = bases.get(
                prefix, 0
            ), piece_to_id.get(prefix, -1)
            trie.parents[state] = states[prefix[:-1]] if prefix else -1
        return trie


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as UTF-8 bytes with literal spaces, their log-probabilities, and the fallback piece id for each byte.

    `joins[256 * a + b]` is true if any piece contains byte a immediately followed by byte b.
    """

    pieces: pa.Array
    log_probabilities: np.ndarray
    byte_pieces: np.ndarray
    trie: Trie
    joins: np.ndarray

    @classmethod
    def load(cls, model_path: str) -> "Vocabulary":
        """Load a lossless SentencePiece model: it must use byte fallback, a dummy prefix and no normalisation.

        Unigram scores are already log-probabilities. BPE scores are ranks, which are converted using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=model_path)
        byte_pieces = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        preserves_text = model.normalize(
            NORMALISATION_PROBE
        ) == f" {NORMALISATION_PROBE}".replace(" ", "▁")
        if not (preserves_text and all(map(model.is_byte, byte_pieces))):
            raise ValueError(f"{model_path} cannot encode every text without loss.")
        ids = range(model.get_piece_size())
        special_checks = (model.is_byte, model.is_control, model.is_unknown)
        piece_to_id = {
            model.id_to_piece(piece_id).replace("▁", " ").encode(): piece_id
            for piece_id in ids
            if not any(is_special(piece_id) for is_special in special_checks)
        }
        id_to_piece = {piece_id: piece for piece, piece_id in piece_to_id.items()}
        id_to_piece |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_pieces)
        }
        scores = np.array([model.get_score(piece_id) for piece_id in ids])
        if (scores == scores.round()).all():
            frequencies = 1 / (
                np.maximum(np.array(ids) - min(piece_to_id.values()), 0) + 1
            )
            scores = np.log(frequencies / frequencies[list(piece_to_id.values())].sum())
        joins = np.zeros(1 << 16, bool)
        joins[
            [
                256 * first + second
                for piece in piece_to_id
                for first, second in pairwise(piece)
            ]
        ] = True
        pieces = pa.array(
            [id_to_piece.get(piece_id, b"") for piece_id in ids], pa.binary()
        )
        return cls(
            pieces, scores, np.array(byte_pieces, np.int32), Trie.of(piece_to_id), joins
        )

    def spell(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to bytes. Special pieces decode to empty bytes."""
        return pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self.pieces.take(ids.values)),
            pa.scalar(b""),
        )


class Lattice:
    """Segmentation lattice with an edge per piece match in `data`, weighted by its probability given its start node.

    `cuts` holds the boundaries that no piece can span: text starts, and byte pairs that occur in no piece. The span
    between two boundaries is usually a word. Identical words share nodes, so each is matched and scored only once.
    A node's outgoing edges are stored contiguously. `entries` holds the first edge of each word, and `following` holds
    the first edge of each edge's target node, or -1 at a boundary.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        text_starts: np.ndarray,
        alpha: float,
    ):
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~vocabulary.joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_starts] = True
        self.cuts = np.flatnonzero(is_boundary)
        hashes = RangeHasher(data + np.uint16(1))(self.cuts[:-1], self.cuts[1:])
        unique_hashes, word_ids = np.unique(hashes, return_inverse=True)
        representatives = np.zeros(len(unique_hashes), np.intp)
        representatives[word_ids] = np.arange(len(word_ids))
        ends = self.cuts[representatives + 1]
        word_lengths = np.diff(self.cuts)[representatives]

        # Group nodes into levels by distance from the end of the word. Within a level, the longest word comes first.
        longest_first = np.argsort(-word_lengths)
        ranks = np.empty_like(word_lengths)
        ranks[longest_first] = np.arange(len(word_lengths))
        widths = np.bincount(word_lengths)[:0:-1].cumsum()[::-1]
        level_offsets = lengths_to_offsets(widths)
        node_levels = offsets_to_segment_ids(level_offsets)
        node_ranks = concat_ranges(np.zeros_like(widths), widths)
        self._find_edges(
            vocabulary,
            data,
            ends[longest_first].take(node_ranks) - node_levels - 1,
            node_levels,
        )
        degrees = np.diff(self._first_edges)
        target_levels = np.repeat(node_levels, degrees) - self.lengths
        targets = np.minimum(
            level_offsets.take(target_levels) + np.repeat(node_ranks, degrees),
            level_offsets[-1],
        )
        self._weigh_edges(
            alpha * vocabulary.log_probabilities, level_offsets, degrees, targets
        )
        self.following = (
            np.append(self._first_edges[:-1], -1).astype(np.int32).take(targets)
        )
        self.entries = self._first_edges[level_offsets[word_lengths - 1] + ranks].take(
            word_ids
        )

    def draw(self, edges: np.ndarray, random_bits: np.ndarray) -> np.ndarray:
        """Sample one outgoing edge per node by probability, given each node's first edge and 32 random bits."""
        edges = edges.astype(np.intp)
        pending = np.flatnonzero(self._bounds.take(edges) < random_bits)
        while len(pending):
            edges[pending] = next_edges = edges.take(pending) + 1
            pending = pending.compress(
                self._bounds.take(next_edges) < random_bits.take(pending)
            )
        return edges

    def siblings(self, edge: int) -> list[int]:
        """Return the other edges with the same source node as `edge`."""
        node = self._first_edges.searchsorted(edge, side="right")
        return [
            other
            for other in range(self._first_edges[node - 1], self._first_edges[node])
            if other != edge
        ]

    def _find_edges(
        self,
        vocabulary: Vocabulary,
        data: np.ndarray,
        positions: np.ndarray,
        levels: np.ndarray,
    ) -> None:
        """Build edges by traversing the trie from all nodes at once, using byte fallback where no piece matches."""
        trie = vocabulary.trie
        degrees = np.zeros(len(positions), np.int16)
        matches = []
        nodes = np.arange(len(positions))
        states = np.zeros(len(positions), np.intp)
        while len(nodes):
            next_states = np.add(
                trie.bases.take(states),
                data[len(matches) :].take(positions.take(nodes)),
                dtype=np.intp,
            )
            valid = np.flatnonzero(trie.parents.take(next_states) == states)
            nodes = nodes.take(valid)
            states = next_states.take(valid)
            piece_ids = trie.pieces.take(states)
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append((nodes.take(terminal), piece_ids.take(terminal)))
            degrees[matches[-1][0]] += 1
            first_active = nodes.searchsorted(levels.searchsorted(len(matches)))
            nodes = nodes[first_active:]
            states = states[first_active:]
        degrees = np.maximum(degrees, 1)
        self._first_edges = lengths_to_offsets(degrees)
        self.pieces, self.lengths = np.empty(self._first_edges[-1], np.int32), np.ones(
            self._first_edges[-1], np.int16
        )
        self.pieces[self._first_edges[:-1]] = vocabulary.byte_pieces.take(
            data.take(positions)
        )
        # Store the longest piece first: it is the most likely, so the scan in `draw` exits early.
        write_offsets = self._first_edges[1:].copy()
        for length, (sources, piece_ids) in enumerate(matches, 1):
            write_offsets[sources] = edges = write_offsets.take(sources) - 1
            self.pieces[edges], self.lengths[edges] = piece_ids, length

    def _weigh_edges(
        self,
        scores: np.ndarray,
        level_offsets: np.ndarray,
        degrees: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        """Run the backward algorithm level by level from the word ends, normalising edge probabilities per node."""
        log_beta = np.zeros(len(degrees) + 1)
        self.costs, self._bounds = np.empty(len(targets), np.int64), np.empty(
            len(targets), np.uint32
        )
        for start, end in pairwise(level_offsets.tolist()):
            edges = slice(self._first_edges[start], self._first_edges[end])
            nodes = np.repeat(np.arange(end - start), degrees[start:end])
            max_scores = np.full(end - start, -np.inf)
            log_probs = scores.take(self.pieces[edges]) + log_beta.take(targets[edges])
            np.maximum.at(max_scores, nodes, log_probs)
            log_beta[start:end] = max_scores + np.log(
                np.bincount(nodes, np.exp(log_probs - max_scores.take(nodes)))
            )
            log_probs -= log_beta[start:end].take(nodes)
            self.costs[edges] = log_probs * (-1 / LOG_UNIT)
            cumulative = lengths_to_offsets(
                (np.exp(log_probs) * MAX_DRAW).astype(np.int64)
            )
            self._bounds[edges] = cumulative[1:] - cumulative.take(
                self._first_edges[start:end] - edges.start
            ).take(nodes)
        self._bounds[self._first_edges[1:] - 1] = MAX_DRAW
