"""Find and remove passages that are exact or near duplicates of text in an earlier document.

1. *Seeds* are word k-mers, short enough that every passage starts and ends with one that also occurs in its source. In
   a large corpus most match by chance, so they are taken only from spans that share enough longer `openings`.
2. Shared seeds that are dense enough to form a passage are grouped into *clusters*. No passage contains the others.
3. Each seed is joined to its first occurrence in those spans (`shared_seeds`). A passage in a million documents
   therefore produces a million matches per seed rather than all pairs.
4. The matches between a document and each earlier document are chained (`chaining`).
5. The words around each chain are fetched from both documents and aligned to find the exact passage boundaries.

These steps can miss a passage whose seeds first occur elsewhere, as in a text made of common phrases. If the detected
passages do not cover a cluster, its rarest seeds (*probes*) are joined to the first cluster that contains them. They
are then compared with all earlier occurrences in tiles, using each seed's context to select those that could extend
the coverage (`crowds`). Only those become candidate pairs: the ones that extend furthest are aligned first, followed
by all that could still add a word. Only this screening is quadratic in the number of clusters that share phrases but
no passage.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    greatest,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from unspent.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    binary_values,
    is_member,
    list_array,
    mix64,
    offsets_to_segment_ids,
    encode_delta_varints,
    find_run_starts,
    sorted_distinct,
    decode_delta_varints,
)
from unspent.llm.chaining import Anchor, align, chains, break_even_edit_cost, passages
from unspent.llm.crowds import CONTEXT_WORDS, best_pairs, find_candidate_pairs
from unspent.llm.joins import (
    broadcast_if_small,
    filter_documents_by_id,
    prepare_skew_join,
    materialize_small,
    with_lookup_column,
)
from unspent.llm.openings import find_shared_spans
from unspent.llm.shared_seeds import TAGS, map_shared_seeds
from unspent.llm.spans import (
    TEXT_STRIDE,
    estimate_span_bytes,
    flatten_structs,
    is_within,
    to_global_positions,
    find_ngram_starts,
)
from unspent.llm.tasks import (
    rows_to_columns,
    map_batches,
    map_text_chunks,
    with_computed_columns,
)
from unspent.llm.text import TokenizedTexts, letters_and_digits
from unspent.sources.scratch import interim_table, materialize, cleanup_shuffle_files

PASSAGE_FIELDS = ("start", "end", "source_id", "source_start", "source_end", "identity")
ROWS_PER_STEP = 1000
# A highly repetitive seed is aligned only once per this many words.
REPEAT_SPACING = 12
MANY_USES = 3 * REPEAT_SPACING
# Seeds longer than this rarely form a cluster by chance.
SHORT_SEED_WORDS = 4
USE_SCHEMA = "seed long, doc_id long, position int"
MATCH_FIELDS = ("position", "source_id", "source_position", "tag", "holders", "cluster")
COPY_FIELDS = {"forward": "forward_copies", "backward": "backward_copies"}
CLUSTER_SCHEMA = ", ".join(
    ["doc_id long", *(f"{name} binary" for name in MATCH_FIELDS)]
)
# The two halves of each 32-bit word hash are stored separately because screening needs only the lower half.
HALVES = ("lower", "upper")
HALF_BYTES = 2


@dataclass(frozen=True)
class RepeatedPassageConfig:
    """Thresholds and search settings for repeated passage detection.

    A passage has at least `min_words` words and no stretch of `max_drop` edits. The fraction of matching words is at
    least `min_identity`, both overall and in every prefix and suffix. Alignment extends `margin` words beyond each end
    of a chain.
    """

    min_words: int = 50
    min_identity: float = 0.75
    max_drop: int = 16
    gap_cost: float = 0.1

    @property
    def edit_cost(self) -> float:
        return break_even_edit_cost(self.min_identity)

    @property
    def seed_words(self) -> int:
        """The number of consecutive matching words needed to offset the cost of one edit."""
        return max(1, min(ceil(self.edit_cost), self.min_words))

    @property
    def uses_openings(self) -> bool:
        """Whether seeds are short and exactly offset one edit, so that every opening starts with a seed."""
        return self.edit_cost == self.seed_words <= SHORT_SEED_WORDS

    @property
    def min_matches(self) -> int:
        """The minimum number of words that a passage shares with its source."""
        return ceil(round(self.min_words * self.min_identity, 9))

    @property
    def min_seeds(self) -> int:
        return self.min_matches // self.seed_words

    @property
    def margin(self) -> int:
        return self.min_words + self.seed_words + self.max_drop


def find_repeated_passages(
    documents: DataFrame, rules: RepeatedPassageConfig = RepeatedPassageConfig()
) -> DataFrame:
    """Return one row per passage that also occurs in a document with a smaller ID (its source).

    The columns are `doc_id`, `text_hash` (the `xxhash64` of the document text) and `PASSAGE_FIELDS`. Positions are
    zero-based, end-exclusive word offsets. Words are case-insensitive runs of letters and digits, or single
    ideographs. Rows with a null ID or text are ignored, rows that share an ID are not sources of each other, and texts
    of any length are searched in full.
    """
    texts = documents.select("text", col("doc_id").cast("long")).dropna()
    corpus_bytes = estimate_span_bytes(texts, ())

    def materialize_stage(rows: DataFrame, purpose: str) -> DataFrame:
        rows = materialize_small(rows, purpose)
        cleanup_shuffle_files(texts.sparkSession)
        return rows

    def align_chains(seed_chains: DataFrame) -> DataFrame:
        return materialize_stage(
            _aligned(materialize_stage(seed_chains, "chains"), words, rules), "passages"
        )

    def align_pairs(pairs: DataFrame) -> DataFrame:
        matches_agg = collect_list(
            struct("position", "source_id", "source_position")
        ).alias("matches")
        matches = (
            pairs.filter(col("doc_id") > col("source_id"))
            .groupBy("doc_id", "source_id")
            .agg(matches_agg)
        )
        return align_chains(
            _build_chains(
                matches, lambda batch: flatten_structs(batch["matches"]), rules
            )
        )

    with interim_table(
        texts.sparkSession,
        partial(_find_seed_clusters, texts, rules, corpus_bytes),
        "seed-clusters",
    ) as clusters:
        words, clusters = materialize(
            _extract_context_words(texts, clusters, rules), "words"
        ), clusters.drop("seeded")
        texts_agg = collect_list(
            struct(*clusters.drop("doc_id", "tag", "holders", "cluster").columns)
        ).alias("texts")
        # Defer sources with only a few matching seeds: most of those seeds fall in a passage from another source.
        found = align_chains(
            _build_chains(
                clusters.groupBy("doc_id").agg(texts_agg),
                _merge_matches_by_id,
                rules,
                rules.min_seeds,
            )
        )
        probes = materialize_stage(_probes(clusters, found, rules), "probes")
        if probes.isEmpty():
            return found.distinct()
        found = found.union(
            align_pairs(
                probes.join(
                    _find_first_sources(_find_probe_occurrences(clusters, probes)),
                    "seed",
                )
            )
        )
        probes = materialize_stage(
            _probes(filter_documents_by_id(clusters, probes), found, rules), "probes"
        )
        if probes.isEmpty():
            return found.distinct()
        occurrences = materialize(_find_probe_occurrences(clusters, probes), "holders")
    cleanup_shuffle_files(texts.sparkSession)
    with_contexts = partial(_with_contexts, words, found, rules)
    top_pairs = materialize_stage(
        best_pairs(probes, occurrences, with_contexts, rules, corpus_bytes),
        "best-pairs",
    )
    if top_pairs.isEmpty():
        return found.distinct()
    found = found.union(align_pairs(top_pairs))
    with_contexts = partial(_with_contexts, words, found, rules)
    unresolved = with_contexts(top_pairs.withColumn("is_probe", lit(True))).join(
        top_pairs, probes.columns
    )
    unresolved = unresolved.filter(
        array("backward_known", "forward_known")[col("side")] < col("reach")
    )
    unresolved = materialize_stage(
        unresolved.select(*probes.columns).distinct(), "probes"
    )
    if not unresolved.isEmpty():
        found = found.union(
            align_pairs(
                find_candidate_pairs(
                    unresolved, occurrences, with_contexts, rules, corpus_bytes
                )
            )
        )
    return found.distinct()


def remove_repeated_passages(
    documents: DataFrame, rules: RepeatedPassageConfig = RepeatedPassageConfig()
) -> DataFrame:
    """Add each row's sorted `passages`, its `deduplicated_text` without them, `removed_words` and `is_source`.

    The first occurrence of a passage is kept, and its document is flagged with `is_source`. Text is unchanged in rows
    without passages, including those with a null ID or a null or empty text. Duplicate rows get the same result.
    """

    def strip_passages(texts, passage_lists):
        words = TokenizedTexts(texts, letters_and_digits())
        results = []
        for text, spans, word_offset, text_start in zip(
            texts, passage_lists.to_pylist(), words.offsets, words.text_starts
        ):
            segments = []
            position = 0
            covered_end = 0
            removed_words = 0
            for span in spans:
                if span["end"] > covered_end:
                    segments.append(
                        text[
                            position : words.starts[word_offset + span["start"]]
                            - text_start
                        ]
                    )
                    removed_words += span["end"] - max(covered_end, span["start"])
                    position = words.ends[word_offset + span["end"] - 1] - text_start
                    covered_end = span["end"]
            results.append(("".join(segments) + text[position:], removed_words))
        return rows_to_columns(results, 2)

    found = find_repeated_passages(documents, rules)
    doc_id = col("doc_id").cast("long")
    passages_agg = sort_array(collect_list(struct(*PASSAGE_FIELDS))).alias("passages")
    passages_by_text = materialize_small(
        found.groupBy(struct("doc_id", "text_hash").alias("key")).agg(passages_agg),
        "text-passages",
    )
    sources = materialize_small(
        found.select("source_id", lit(True).alias("is_source")).distinct(), "sources"
    )
    join_key = struct(doc_id.alias("doc_id"), xxhash64("text").alias("text_hash"))
    annotated = with_lookup_column(
        documents, join_key, broadcast_if_small(passages_by_text, size("passages"))
    )
    annotated = with_lookup_column(annotated, doc_id, broadcast_if_small(sources))
    annotated = annotated.withColumns(
        {"passages": coalesce("passages", array()), "is_source": isnotnull("is_source")}
    )
    has_passages = size("passages") > 0
    schema = "deduplicated_text string, removed_words long"
    result = with_computed_columns(
        annotated, strip_passages, schema, when(has_passages, col("text")), "passages"
    )
    output_text = when(has_passages, col("deduplicated_text")).otherwise(col("text"))
    return result.withColumn("deduplicated_text", output_text)


def _find_boundary_occurrences(
    groups: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each seed's first occurrence per group, and of its last if it has over `MANY_USES`.

    `groups` must be ascending. A highly repetitive seed matches its source at many positions, and these two
    occurrences locate the boundaries of the repetition.
    """
    order = np.argsort(seeds, kind="stable")
    run_offsets = np.append(find_run_starts(seeds[order], groups[order]), len(order))
    return (
        order[run_offsets[:-1]],
        order[run_offsets[1:][np.diff(run_offsets) > MANY_USES] - 1],
    )


def _find_first_sources(occurrences: DataFrame) -> DataFrame:
    first_source = F.min(struct("source_id", "source_position")).alias("first")
    return prepare_skew_join(
        _select_sources(occurrences)
        .groupBy("seed")
        .agg(first_source)
        .select("seed", "first.*"),
        "seed",
    )


def _select_sources(occurrences: DataFrame) -> DataFrame:
    return occurrences.select(
        "seed",
        col("doc_id").alias("source_id"),
        col("position").alias("source_position"),
    )


def _find_seed_clusters(
    texts: DataFrame, rules: RepeatedPassageConfig, corpus_bytes: int
) -> DataFrame:
    """Return, per text and in order, the packed `MATCH_FIELDS` of seeds that could be in a passage or its source.

    If `rules.uses_openings` is true, the `COPY_FIELDS` columns contain the spans that could be a passage rather than
    only a source, and the `seeded` spans cover all seeds for the text's ID, whether clustered or not.
    """
    sides, bounds = [], None

    def with_bounds(rows: DataFrame) -> DataFrame:
        return rows.join(bounds, "doc_id") if sides else rows

    for side, copies_col in COPY_FIELDS.items() if rules.uses_openings else ():
        spans = find_shared_spans(
            with_bounds(texts), rules.seed_words, rules.min_matches, sides, corpus_bytes
        )
        spans = materialize_small(
            with_bounds(spans.toDF("doc_id", side, copies_col)), "spans"
        )
        cleanup_shuffle_files(texts.sparkSession)
        sides, bounds = [*sides, side], broadcast_if_small(spans, size(side))
    clusters = map_shared_seeds(
        with_bounds(texts),
        rules.seed_words,
        partial(_build_cluster_columns, rules),
        CLUSTER_SCHEMA,
        sides,
    )
    return with_bounds(clusters).withColumnRenamed("backward", "seeded").drop(*sides)


def _build_cluster_columns(
    rules: RepeatedPassageConfig, shared: dict[str, np.ndarray]
) -> tuple:
    """Build the `CLUSTER_SCHEMA` columns from shared seeds sorted by `row` and `position`."""
    indices, cluster_ids = _cluster_seeds(
        to_global_positions(shared["row"], shared["position"]), rules.min_matches, rules
    )
    matches = {name: values[indices] for name, values in shared.items()} | {
        "cluster": cluster_ids
    }
    row_starts = find_run_starts(matches["row"])
    return matches["doc_id"][row_starts], *(
        encode_delta_varints(np.append(row_starts, len(indices)), matches[name])
        for name in MATCH_FIELDS
    )


def _unpack_matches(
    clusters: pa.RecordBatch,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Decode matches into their row indices and fields. Each `seed` ID is derived from the seed's first occurrence."""
    names = [name for name in MATCH_FIELDS if name in clusters.schema.names]
    offsets, values = zip(*(decode_delta_varints(clusters[name]) for name in names))
    matches = dict(zip(names, values))
    row_indices = offsets_to_segment_ids(offsets[0])
    if "tag" in matches:
        matches["seed"] = (
            mix64(matches["source_id"].view(np.uint64)).view(np.int64)
            + matches["source_position"] * TAGS
            + matches["tag"]
        )
    matches["may_copy"], global_positions = np.ones(
        len(row_indices), bool
    ), to_global_positions(row_indices, matches["position"])
    for name in set(COPY_FIELDS.values()).intersection(clusters.schema.names):
        matches["may_copy"] &= is_within(clusters[name], global_positions, 1)
    return row_indices, matches


def _merge_matches_by_id(
    listed: pa.RecordBatch,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Unpack the matches that could be in a passage, merging `texts` that share an ID so they are chained together."""
    text_indices, matches = _unpack_matches(
        pa.RecordBatch.from_struct_array(listed["texts"].flatten())
    )
    candidates = np.flatnonzero(matches["may_copy"])
    return offsets_to_segment_ids(listed["texts"].offsets.to_numpy())[
        text_indices[candidates]
    ], {name: matches[name][candidates] for name in matches}


def _find_probe_occurrences(clusters: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the boundary occurrences, per cluster, of each seed in the materialized `probes`."""

    def extract_occurrences(batches):
        for batch in _split_batches(batches):
            row_indices, matches = _unpack_matches(batch)
            selected = np.append(
                *_find_boundary_occurrences(
                    to_global_positions(row_indices, matches["cluster"]),
                    matches["seed"],
                )
            )
            yield matches["seed"][selected], batch["doc_id"].to_numpy()[
                row_indices[selected]
            ], matches["position"][selected]

    occurrences = map_batches(
        clusters.drop("holders", *COPY_FIELDS.values()), extract_occurrences, USE_SCHEMA
    )
    return occurrences.join(
        broadcast_if_small(probes.select("seed").distinct()), "seed", "left_semi"
    )


def _extract_context_words(
    texts: DataFrame, clusters: DataFrame, rules: RepeatedPassageConfig
) -> DataFrame:
    """Return word hashes (`_words`) for texts with clusters, covering each seed's alignment and context windows."""
    if "seeded" not in clusters.columns:
        return _words(filter_documents_by_id(texts, clusters))
    padding = max(rules.margin, CONTEXT_WORDS)

    def pad_span(span):
        return struct(
            (span.start - padding).alias("start"), (span.end + padding).alias("end")
        )

    padded_spans = clusters.select(
        "doc_id", transform("seeded", pad_span).alias("near")
    ).distinct()
    return _words(
        texts.join(broadcast_if_small(padded_spans, size("near")), "doc_id"), "near"
    )


def _words(texts: DataFrame, *span_cols: str) -> DataFrame:
    """Return each text's `doc_id`, `text_hash` and word hashes, split into `HALVES`.

    `span_cols` names columns of sorted spans. Hashes outside them are zeroed so they compress to almost nothing.
    """

    def hash_words(chunk_texts, doc_ids, text_hashes, *span_arrays):
        words = TokenizedTexts(chunk_texts, letters_and_digits())
        hashes = words.hashes.astype(np.uint32)
        for spans in span_arrays:
            hashes *= is_within(
                spans, to_global_positions(*find_ngram_starts(words.counts, 1)), 1
            )
        halves = hashes, hashes >> 8 * HALF_BYTES
        return (
            doc_ids,
            text_hashes,
            *(binary_array(words.offsets, half.astype(np.uint16)) for half in halves),
        )

    rows = texts.select("text", "doc_id", xxhash64("text"), *span_cols)
    return map_text_chunks(
        rows, hash_words, "doc_id long, text_hash long, lower binary, upper binary"
    )


def _reconstruct_word_hashes(batch: pa.RecordBatch, side: str) -> pa.ListArray:
    """Rebuild the 32-bit word hashes from the `HALVES` columns prefixed with `side`."""
    (offsets, lower), (_, upper) = (
        binary_values(batch[side + half], np.uint16) for half in HALVES
    )
    return list_array(offsets, upper.astype(np.int32) << 8 * HALF_BYTES | lower)


def _with_spans(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Add the sorted `spans` of the passages found in each row's document."""
    spans = found.groupBy("doc_id").agg(
        sort_array(collect_set(struct("start", "end"))).alias("spans")
    )
    spans = broadcast_if_small(spans, size("spans"))
    return rows.join(spans, "doc_id", "left").withColumn(
        "spans", coalesce("spans", array())
    )


def _with_contexts(
    words: DataFrame, found: DataFrame, rules: RepeatedPassageConfig, uses: DataFrame
) -> DataFrame:
    """Add each seed occurrence's `context` and the number of consecutive words on each side covered by `found`."""
    context_offsets = np.stack(
        (rules.seed_words - 1 - np.arange(CONTEXT_WORDS), np.arange(CONTEXT_WORDS))
    )

    def extract_contexts(batches):
        for batch in _split_batches(batches):
            (occurrence_rows, occurrences), (span_rows, spans) = flatten_structs(
                batch["uses"]
            ), flatten_structs(batch["spans"])
            doc_ids, (word_offsets, lower) = batch["doc_id"].to_numpy(), binary_values(
                batch["lower"], np.uint16
            )
            hashes = np.append(lower, np.uint16(0))
            coverage_deltas = np.zeros(len(lower) + 1, int)
            for name, delta in (("start", 1), ("end", -1)):
                np.add.at(
                    coverage_deltas,
                    np.minimum(
                        word_offsets[span_rows] + spans[name],
                        word_offsets[span_rows + 1],
                    ),
                    delta,
                )
            is_covered = np.cumsum(coverage_deltas) > 0
            for start in range(0, len(occurrence_rows), ROWS_PER_STEP):
                chunk = (
                    column[start : start + ROWS_PER_STEP]
                    for column in (occurrence_rows, *occurrences.values())
                )
                row_indices, seeds, positions, is_probe = chunk
                text_starts = word_offsets[row_indices, None, None]
                text_ends = word_offsets[row_indices + 1, None, None]
                word_indices = text_starts + positions[:, None, None] + context_offsets
                word_indices[
                    (word_indices < text_starts) | (word_indices >= text_ends)
                ] = -1
                # Pad probes and candidate sources differently so that out-of-bounds positions do not match each other.
                windows = np.where(
                    word_indices < 0, is_probe[:, None, None], hashes[word_indices]
                ).astype(np.uint16)
                context = pa.Array.from_buffers(
                    pa.binary(windows[0].nbytes),
                    len(windows),
                    [None, pa.py_buffer(windows)],
                )
                covered_counts = np.logical_and.accumulate(
                    is_covered[word_indices], axis=2
                ).sum(axis=2)
                yield seeds, doc_ids[
                    row_indices
                ], positions, is_probe, context, *covered_counts.T

    occurrences_by_doc = uses.groupBy("doc_id").agg(
        collect_set(struct("seed", "position", "is_probe")).alias("uses")
    )
    schema = f"{USE_SCHEMA}, is_probe boolean, context binary, backward_known int, forward_known int"
    joined = filter_documents_by_id(words.select("doc_id", "lower"), uses).join(
        occurrences_by_doc, "doc_id"
    )
    return map_batches(_with_spans(joined, found), extract_contexts, schema)


def _cluster_seeds(
    positions: np.ndarray, min_span: int, rules: RepeatedPassageConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cluster IDs of seeds that could be in a passage of `min_span` words.

    `positions` must be sorted. Seeds are scored by their best possible alignment, assuming each gap has just enough
    edits to contain no further seed. A cluster ends at a gap whose penalty the words on one side cannot offset.
    """
    seed_words = rules.seed_words
    max_penalty = rules.edit_cost * rules.max_drop
    distances = np.diff(positions, prepend=-TEXT_STRIDE)
    gaps = np.maximum(distances - seed_words, 0)
    penalties = np.where(
        gaps > 0, (1 + rules.edit_cost) * (gaps + seed_words - 1) / seed_words - gaps, 0
    ).clip(max=max_penalty)
    gains = np.minimum(distances, seed_words)
    scores_after = np.cumsum(gains - penalties)
    scores_before = scores_after - gains
    is_boundary = penalties >= max_penalty
    # Shift each segment's scores below all earlier ones so that the running min and max reset at each boundary.
    score_shifts = np.cumsum(is_boundary) * (
        np.abs(scores_after).max(initial=0) * 2 + seed_words + 1
    )
    scores_before, scores_after = (
        np.rint(scores * seed_words) - np.ceil(score_shifts) * seed_words
        for scores in (scores_before, scores_after)
    )
    is_boundary[1:] |= scores_before[1:] < np.minimum.accumulate(scores_before)[:-1]
    is_boundary[1:] |= (
        scores_after[:-1] > np.maximum.accumulate(scores_after[::-1])[::-1][1:]
    )
    cluster_ids = np.cumsum(is_boundary) - 1
    offsets = np.append(np.flatnonzero(is_boundary), len(positions))
    indices = np.flatnonzero(
        (positions[offsets[1:] - 1] + seed_words - positions[offsets[:-1]] >= min_span)[
            cluster_ids
        ]
    )
    return indices, cluster_ids[indices]


def _probes(
    clusters: DataFrame, found: DataFrame, rules: RepeatedPassageConfig
) -> DataFrame:
    """Select the rarest seeds such that every passage extending beyond those in `found` contains at least one.

    A common phrase surrounded by rarer seeds is not selected, which avoids pairing it with every text that contains it.
    """

    def select_probes(batches):
        for batch in _split_batches(batches):
            row_indices, matches = _unpack_matches(batch)
            doc_ids, global_positions = batch["doc_id"].to_numpy()[
                row_indices
            ], to_global_positions(row_indices, matches["position"])
            is_uncovered = ~is_within(
                batch["spans"], global_positions, rules.seed_words
            )
            ranks = 2 * np.log2(matches["holders"]).astype(int) + ~is_uncovered
            remaining, is_probe = np.flatnonzero(
                matches["may_copy"] & (matches["source_id"] < doc_ids)
            ), np.zeros(len(doc_ids), bool)
            # Remove seeds, rarest first, until the remaining ones form no cluster around an uncovered seed.
            for rank in np.unique(ranks):
                clustered, cluster_ids = _cluster_seeds(
                    global_positions[remaining], rules.min_words, rules
                )
                remaining = remaining[
                    clustered[
                        np.isin(
                            cluster_ids, cluster_ids[is_uncovered[remaining[clustered]]]
                        )
                    ]
                ]
                uncovered_positions = global_positions[
                    remaining[is_uncovered[remaining]]
                ]
                starts, ends = (
                    np.searchsorted(
                        uncovered_positions,
                        global_positions[remaining] + sign * rules.min_words,
                    )
                    for sign in (-1, 1)
                )
                is_probe[remaining[(starts < ends) & (ranks[remaining] <= rank)]] = True
                remaining = remaining[~is_probe[remaining]]
            selected = np.flatnonzero(is_probe)
            window_ids = to_global_positions(
                row_indices, matches["position"] // REPEAT_SPACING
            )[selected]
            first_indices = _find_boundary_occurrences(
                window_ids, matches["seed"][selected]
            )[0]
            # In a run of one repeated word, the last seed marks the end of the run.
            run_offsets = np.append(
                find_run_starts(
                    matches["seed"], global_positions - np.arange(len(global_positions))
                ),
                len(global_positions),
            )
            last_indices = run_offsets[1:][np.diff(run_offsets) > MANY_USES] - 1
            selected = np.union1d(
                selected[first_indices], last_indices[is_probe[last_indices]]
            )
            yield matches["seed"][selected], doc_ids[selected], matches["position"][
                selected
            ]

    return map_batches(_with_spans(clusters, found), select_probes, USE_SCHEMA)


def _build_chains(
    listed: DataFrame,
    extract_matches: Callable,
    rules: RepeatedPassageConfig,
    min_seeds: int = 1,
) -> DataFrame:
    """Chain matches per earlier source with at least `min_seeds` seeds. Return `doc_id`, `source_id` and `anchors`."""

    def chain_matches(batches):
        for batch in _split_batches(batches):
            row_indices, matches = extract_matches(batch)
            doc_ids = batch["doc_id"].to_numpy()[row_indices]
            source_ids = matches["source_id"]
            positions = matches["position"]
            selected = np.flatnonzero(source_ids < doc_ids)
            selected = selected[
                np.lexsort(
                    (
                        positions[selected],
                        matches["source_position"][selected],
                        source_ids[selected],
                        row_indices[selected],
                    )
                )
            ]
            counts = np.diff(
                find_run_starts(row_indices[selected], source_ids[selected]),
                append=len(selected),
            )
            selected = selected[np.repeat(counts >= min_seeds, counts)]
            dedup_keys = (
                row_indices,
                source_ids,
                matches["source_position"],
                positions // REPEAT_SPACING,
            )
            selected = selected[
                find_run_starts(*(column[selected] for column in dedup_keys))
            ]
            diagonals = matches["source_position"] - positions
            selected = selected[
                np.lexsort(
                    (diagonals[selected], source_ids[selected], row_indices[selected])
                )
            ]
            doc_ids = doc_ids[selected]
            source_ids = source_ids[selected]
            diagonals = diagonals[selected]
            positions = positions[selected]
            # Merge nearby seeds on the same diagonal into one anchor.
            run_starts = find_run_starts(
                doc_ids,
                source_ids,
                diagonals,
                np.cumsum(np.diff(positions, prepend=0) > rules.margin),
            )
            starts = positions[run_starts]
            lengths = (
                np.maximum.reduceat(positions, run_starts) - positions[run_starts] + 1
            )
            columns = (
                doc_ids[run_starts],
                source_ids[run_starts],
                starts,
                starts + diagonals[run_starts],
                lengths,
            )
            chain_rows = [
                (*pair, chain)
                for pair, rows in groupby(
                    zip(*(column.tolist() for column in columns)),
                    key=lambda row: row[:2],
                )
                for chain in chains(
                    [Anchor(*row[2:]) for row in rows],
                    rules.seed_words,
                    rules.gap_cost,
                    rules.margin,
                )
            ]
            yield rows_to_columns(chain_rows, 3)

    schema = "doc_id long, source_id long, anchors array<struct<start: int, source_start: int, length: int>>"
    return map_batches(listed, chain_matches, schema)


def _aligned(
    found: DataFrame, texts: DataFrame, rules: RepeatedPassageConfig
) -> DataFrame:
    """Align materialized chains into passages. Only the materialized `_words` near a chain are shuffled with it."""

    def with_words(rows: DataFrame, join_key: str, side: str) -> DataFrame:
        words = filter_documents_by_id(texts, found, join_key).toDF(
            join_key, *(side + name for name in texts.columns[1:])
        )
        first_anchor = col("anchors")[0]
        last_anchor = element_at("anchors", -1)
        start = greatest(first_anchor[f"{side}start"] - rules.margin, lit(0))
        length = (
            last_anchor[f"{side}start"] + last_anchor["length"] + rules.margin - start
        )
        hash_slices = {
            side
            + half: substring(side + half, start * HALF_BYTES + 1, length * HALF_BYTES)
            for half in HALVES
        }
        return rows.join(words, join_key).withColumns(
            {f"{side}origin": start, **hash_slices}
        )

    def align_batches(batches):
        for batch in _split_batches(batches):
            words = _reconstruct_word_hashes(batch, ""), _reconstruct_word_hashes(
                batch, "source_"
            )
            candidates = _find_alignment_candidates(*words, rules)
            candidate_words = (
                (hashes.values.to_numpy() for hashes in hash_lists.take(candidates))
                for hash_lists in words
            )
            batch = batch.select(
                [
                    "doc_id",
                    "text_hash",
                    "source_id",
                    "origin",
                    "source_origin",
                    "anchors",
                ]
            )
            rows = zip(batch.take(candidates).to_pylist(), *candidate_words)
            yield rows_to_columns(
                [
                    passage
                    for row in rows
                    for passage in _extract_chain_passages(*row, rules)
                ],
                8,
            )

    chains_with_words = with_words(
        with_words(found, "source_id", "source_"), "doc_id", ""
    )
    schema = "doc_id long, text_hash long, source_id long, start int, end int, source_start int, source_end int"
    return map_batches(chains_with_words, align_batches, f"{schema}, identity double")


def _find_alignment_candidates(
    words: pa.ListArray, source_words: pa.ListArray, rules: RepeatedPassageConfig
) -> np.ndarray:
    """Return the indices of rows where the seeds common to both word lists form a cluster."""

    def hash_seeds(hash_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        row_indices = offsets_to_segment_ids(hash_lists.offsets.to_numpy())
        word_hashes = hash_lists.flatten().to_numpy().astype(np.uint64)
        hashes = row_indices.astype(np.uint64)
        for offset in range(rules.seed_words):
            hashes = hashes * GOLDEN_GAMMA + np.roll(word_hashes, -offset)
        starts = np.flatnonzero(
            row_indices == np.roll(row_indices, 1 - rules.seed_words)
        )
        return hashes[starts], to_global_positions(row_indices[starts], starts)

    (seeds, positions), (source_seeds, _) = hash_seeds(words), hash_seeds(source_words)
    positions = positions[is_member(seeds, source_seeds)]
    return sorted_distinct(
        positions[_cluster_seeds(positions, rules.min_words, rules)[0]] // TEXT_STRIDE
    )


def _extract_chain_passages(
    row: dict, words: np.ndarray, source: np.ndarray, rules: RepeatedPassageConfig
) -> list[tuple]:
    origin = row["origin"]
    source_origin = row["source_origin"]
    anchors = (Anchor(**fields) for fields in row["anchors"])
    chain = [
        Anchor(start - origin, source_start - source_origin, length)
        for start, source_start, length in anchors
    ]
    runs = align(words, source, chain, rules.seed_words)
    runs = [
        Anchor(start + origin, source_start + source_origin, length)
        for start, source_start, length in runs
    ]
    return [
        (row["doc_id"], row["text_hash"], row["source_id"], *passage)
        for passage in passages(runs, rules.min_identity, rules.max_drop)
        if passage.end - passage.start >= rules.min_words
    ]


def _split_batches(batches):
    return (
        batch.slice(start, ROWS_PER_STEP)
        for batch in batches
        for start in range(0, len(batch), ROWS_PER_STEP)
    )
