"""Find candidate spans for repeated passages, filtering out text that only shares seed n-grams by chance.

Chance matches on short seeds become more frequent as a corpus grows, so the filter matches on longer *prefixes*. When
an edit costs `cost` matches, a prefix is a seed of `cost` words plus `cost` more words, with at most one word skipped.
A repeated passage starts with a prefix that also occurs in its source, and its score drops wherever it continues
without further shared prefixes. The same holds when it is scanned backward from its end.

All prefixes at a position are shuffled as one six-byte *sketch*: a seed tag plus a few bits of each following word.
The cost per word is therefore independent of the amount of duplication. Each bounded *block* of texts emits one row per
seed *bucket*, with at most `MAX_SKETCHES` sketches per seed. False-positive prefix matches only widen the spans.

The sketches are larger than the text itself, so buckets are processed in *waves*. Each wave rereads the texts and
retains only the shared positions. A larger corpus has more buckets, and thus more rows for the same number of sketches.
The number of waves grows accordingly, which keeps each wave at a constant fraction of the corpus size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, sort_array, struct, when, xxhash64

from unspent.llm.arrays import (
    GOLDEN_GAMMA,
    binary_array,
    binary_values,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    encode_delta_varints,
    find_run_starts,
    decode_delta_varints,
)
from unspent.llm.spans import (
    TEXT_STRIDE,
    WORD_BYTES,
    estimate_span_bytes,
    to_global_positions,
    find_ngram_starts,
)
from unspent.llm.tasks import map_batches, map_groups, iter_batch_chunks
from unspent.llm.text import TokenizedTexts, letters_and_digits
from unspent.sources.scratch import in_waves

BLOCK_WORDS = 1 << 19
BUCKET_OPENINGS = 1 << 20
WAVES_PER_CORPUS = 2
# Approximate overhead of a shuffled row, expressed as an equivalent number of sketches.
ROW_SKETCHES = 8
# A seed with more distinct sketches in a block is sent once, flagged as *common*, and all its prefixes count as shared.
MAX_SKETCHES = 64
# Match status of a prefix: found in no other text, only in later texts, or in an earlier text.
NOBODY, LATER, EARLIER = range(3)

# `number` is a word's index within its block. Each block's metadata row has its own negative bucket id.
_FIELDS = (
    "tag",
    "following",
    "number",
    "doc_id",
    "common",
    "sharer",
    "text_start",
    "text_hash",
    "repeat",
    "repeated",
)
_SCHEMA = ", ".join(
    ["block long, bucket long", *(f"{name} binary" for name in _FIELDS)]
)


def find_shared_spans(
    texts: DataFrame,
    cost: int,
    min_words: int,
    backward_within: Sequence[str] = (),
    corpus_bytes: int | None = None,
) -> DataFrame:
    """Return the sorted `spans` that could be a passage of `min_words` or its source, for each `doc_id` that has any.

    `copies` holds the spans that could be copied from a text with a smaller id. Span starts are exact and ends are
    padded. If `backward_within` names span columns, only those spans are scanned, in reverse, to get exact ends.
    `corpus_bytes` is the size of the corpus that the texts come from. A small fraction of it needs only one wave.
    """
    corpus_bytes = (
        estimate_span_bytes(texts, ()) if corpus_bytes is None else corpus_bytes
    )
    text_bytes = (
        estimate_span_bytes(texts, backward_within) if backward_within else corpus_bytes
    )
    buckets = text_bytes // WORD_BYTES * (cost + 1) // BUCKET_OPENINGS + 1
    corpus_waves = round(
        WAVES_PER_CORPUS * (1 + ROW_SKETCHES * min(buckets / BLOCK_WORDS, 1))
    )
    num_waves = min(
        buckets, corpus_waves, corpus_waves * text_bytes // (corpus_bytes + 1) + 1
    )
    direction = -1 if backward_within else 1
    # Sort so that a retried task produces the same blocks.
    sorted_texts = texts.select("text", "doc_id", xxhash64("text"), *backward_within)
    sorted_texts = sorted_texts.sortWithinPartitions("doc_id", "text")

    def find_shared_positions(wave: int) -> DataFrame:
        wave_buckets = range(
            buckets * wave // num_waves, buckets * (wave + 1) // num_waves
        )

        def iter_requests(batches):
            blocks = _iter_blocks(batches, cost, direction, buckets, wave_buckets)
            for block_id, block in enumerate(
                blocks, TaskContext.get().partitionId() << 32
            ):
                yield from _build_bucket_requests(block_id, *block, buckets)

        requests = map_batches(sorted_texts, iter_requests, _SCHEMA)
        responses = map_groups(
            requests.groupBy("bucket"),
            lambda group: _resolve_bucket_requests(group, cost),
            _SCHEMA,
        )
        return map_groups(
            responses.groupBy("block"),
            _pack_shared_positions,
            "doc_id long, text_hash long, marks binary",
        )

    # Merge the waves by text, since block assignments may differ between waves.
    marks = in_waves(find_shared_positions, num_waves, "openings").groupBy(
        "doc_id", "text_hash"
    )
    marks = marks.agg(collect_set("marks").alias("marks"))
    schema = "doc_id long, start int, end int, sharer int"
    candidates = map_batches(
        marks,
        lambda batches: _iter_candidate_spans(batches, cost, min_words, direction),
        schema,
    )
    span = struct("start", "end")
    spans, copies = (
        collect_set(when(col("sharer") == status, span)) for status in (LATER, EARLIER)
    )
    return candidates.groupBy("doc_id").agg(
        sort_array(spans).alias("spans"), sort_array(copies).alias("copies")
    )


def find_candidate_spans(
    positions: np.ndarray, cost: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of spans covering every passage of `min_words`, given sorted shared prefix positions.

    Without a shared prefix, an alignment's score drops by at least 1 every `2 * cost + 1` words, so each prefix
    accounts for at most `prefix_budget` words. A passage never exceeds its cumulative budget when counted from its
    start, and exceeds it by at most `slack` words when counted from its end.
    """
    prefix_budget = 2 * cost + 2
    slack = (cost + 1) * (2 * cost - 1)
    surplus = prefix_budget * np.arange(len(positions)) - positions
    is_boundary = np.ones(len(positions), bool)
    is_boundary[1:] = (
        surplus[:-1] - slack > np.maximum.accumulate(surplus[::-1])[::-1][1:]
    )
    # Offset each segment below all earlier ones so that it cannot use their surplus.
    surplus = np.cumsum(
        np.where(
            is_boundary, -prefix_budget * len(positions), np.diff(surplus, prepend=0)
        )
    )
    is_boundary[1:] |= surplus[1:] < np.minimum.accumulate(surplus)[:-1]
    boundaries = np.flatnonzero(is_boundary)
    starts = positions[boundaries]
    counts = np.diff(boundaries, append=len(positions))
    ends = (
        np.minimum(
            positions[boundaries + counts - 1] + slack, starts + prefix_budget * counts
        )
        + 2 * cost
    )
    is_long_enough = ends - starts >= min_words
    return starts[is_long_enough], ends[is_long_enough]


def hash_prefixes_at(
    word_hashes: np.ndarray, positions: np.ndarray, cost: int
) -> np.ndarray:
    """Return the hashes of the prefixes at `positions` in `word_hashes`, with one row per skippable word."""
    return _hash_prefixes(_compute_sketches(word_hashes, cost)[positions], cost)


def _compute_sketches(word_hashes: np.ndarray, cost: int) -> np.ndarray:
    """Return a sketch per word: its seed hash in the high 32 bits and the next `cost + 1` words in the low 32 bits."""
    num_words = len(word_hashes)
    bits = 32 // (cost + 1)
    padded = np.append(word_hashes, np.zeros(2 * cost, np.uint64))
    seeds = np.zeros(num_words, np.uint64)
    following = np.zeros(num_words, np.uint32)
    for offset in range(cost):
        seeds = seeds * GOLDEN_GAMMA + padded[offset : offset + num_words]
    truncated = padded.astype(np.uint32) & (1 << bits) - 1
    for offset in range(cost, 2 * cost + 1):
        following = following << bits | truncated[offset : offset + num_words]
    return mix64(seeds) << 32 | following


def _hash_prefixes(sketches: np.ndarray, cost: int) -> np.ndarray:
    """Expand sketches into prefix hashes, with one row per skippable word."""
    bits = 32 // (cost + 1)
    return np.stack(
        [
            sketches >> low + bits << low | sketches & (1 << low) - 1
            for low in range(0, 33 - bits, bits)
        ]
    )


def _assign_buckets(seeds: np.ndarray, buckets: int) -> np.ndarray:
    return (seeds * buckets >> 32).astype(np.min_scalar_type(buckets))


def _iter_blocks(
    batches: Iterator, cost: int, direction: int, buckets: int, wave_buckets: range
) -> Iterator[list[np.ndarray]]:
    """Group consecutive texts into blocks, never splitting a text.

    A block holds the id, hash and first word index of each text, and the document id, index and sketch of each word.
    Words are hashed into `buckets` buckets, and only those that fall in `wave_buckets` are included.
    """
    parts, size = [], 0
    for texts, ids, text_hashes, *bounds in iter_batch_chunks(batches):
        words = TokenizedTexts(texts, letters_and_digits())
        ids = ids.to_numpy().copy()
        # Insert a separator after each text so that its last sketch does not depend on the next text.
        hashes = np.insert(words.hashes, words.offsets[1:], 0)
        starts = words.offsets[:-1] + np.arange(len(ids))
        sketches = _compute_sketches(hashes[::direction], cost)[::direction]
        bucket_ids = _assign_buckets(sketches >> 32, buckets)
        in_wave = (wave_buckets.start <= bucket_ids) & (bucket_ids < wave_buckets.stop)
        if bounds:
            text_indices, positions = find_ngram_starts(words.counts, 2 * cost, *bounds)
            word_indices = starts[text_indices] + positions + 2 * cost - 1
            word_indices = word_indices[in_wave[word_indices]]
        else:
            in_wave[
                np.maximum((starts + words.counts)[:, None] - np.arange(2 * cost), 0)
            ] = False
            word_indices = np.flatnonzero(in_wave)
        word_doc_ids = np.repeat(
            ids,
            np.diff(np.searchsorted(word_indices, starts), append=len(word_indices)),
        )
        parts.append(
            (
                ids,
                text_hashes.to_numpy().copy(),
                size + starts,
                word_doc_ids,
                size + word_indices,
                sketches[word_indices],
            )
        )
        size += len(hashes)
        if size >= BLOCK_WORDS:
            yield [np.concatenate(column) for column in zip(*parts)]
            parts, size = [], 0
    if parts:
        yield [np.concatenate(column) for column in zip(*parts)]


def _build_bucket_requests(
    block: int,
    text_ids,
    text_hashes,
    text_starts,
    ids,
    word_indices,
    sketches,
    buckets: int,
) -> Iterator[tuple]:
    """Yield a metadata row with the block's texts and local matches, then one row of distinct sketches per bucket."""
    # Most seeds occur once per block, and filtering them out with a plain sort is faster than argsorting all sketches.
    keys = np.sort(sketches >> 32 << 32 | np.arange(len(sketches), dtype=np.uint64))
    recurring = (keys[_is_repeated(keys >> 32)] & (1 << 32) - 1).view(np.int64)
    order = recurring[np.argsort(sketches[recurring])]
    first_seen = np.arange(len(sketches))
    starts = find_run_starts(sketches[order])
    first_indices = np.minimum.reduceat(order, starts)
    first_seen[order] = np.repeat(first_indices, np.diff(starts, append=len(order)))
    seeds = sketches[first_indices] >> 32
    seed_starts = find_run_starts(seeds)
    statuses = np.full(len(sketches), NOBODY, np.int8)
    sketch_counts = np.diff(seed_starts, append=len(seeds))
    common_seeds = seeds[seed_starts[sketch_counts > MAX_SKETCHES]]

    is_first = first_seen == np.arange(len(sketches))
    repeats = np.flatnonzero(~is_first)
    is_same_doc = ids[repeats] == ids[first_seen[repeats]]
    repeats, copies = repeats[is_same_doc], repeats[~is_same_doc]
    statuses[first_seen[copies]] = LATER
    statuses[copies] = statuses[
        first_indices[np.repeat(sketch_counts > MAX_SKETCHES, sketch_counts)]
    ] = EARLIER
    matched = np.flatnonzero(statuses)
    metadata = {
        "doc_id": text_ids,
        "text_start": text_starts,
        "number": word_indices[matched],
        "sharer": statuses[matched],
    }
    metadata |= {
        "text_hash": text_hashes,
        "repeat": word_indices[repeats],
        "repeated": word_indices[first_seen[repeats]],
    }
    yield _rows(
        [block],
        [~block],
        **{
            name: encode_delta_varints(
                np.array([0, len(metadata[name])]), metadata[name]
            )
            for name in metadata
        },
    )

    pending = np.flatnonzero(is_first & (statuses < EARLIER))
    bucket_ids = _assign_buckets(sketches[pending] >> 32, buckets)
    order = np.argsort(bucket_ids, kind="stable")
    common_bucket_ids = _assign_buckets(common_seeds, buckets)
    pending, bucket_ids = pending[order], bucket_ids[order]
    nonempty = np.union1d(bucket_ids[find_run_starts(bucket_ids)], common_bucket_ids)
    offsets, common_offsets = (
        np.append(np.searchsorted(values, nonempty), len(values))
        for values in (bucket_ids, common_bucket_ids)
    )
    pending_sketches = sketches[pending]
    yield _rows(
        np.full(len(nonempty), block),
        nonempty.astype(np.int64),
        tag=binary_array(offsets, (pending_sketches >> 32).astype(np.uint16)),
        following=binary_array(offsets, pending_sketches.astype(np.uint32)),
        number=encode_delta_varints(offsets, word_indices[pending]),
        doc_id=encode_delta_varints(offsets, ids[pending]),
        common=encode_delta_varints(common_offsets, common_seeds.astype(np.uint16)),
    )


def _resolve_bucket_requests(bucket: pa.Table, cost: int) -> tuple:
    """Return each block's matched word indices and match statuses for this bucket. Metadata rows pass through."""
    if bucket["bucket"][0].as_py() < 0:
        return tuple(column.combine_chunks() for column in bucket.columns)
    (offsets, ids), tags = (
        decode_delta_varints(bucket["doc_id"]),
        binary_values(bucket["tag"], np.uint16)[1],
    )
    prefixes = _hash_prefixes(
        tags.astype(np.uint64) << 32 | binary_values(bucket["following"], np.uint32)[1],
        cost,
    )
    index_bits = len(ids).bit_length()
    statuses = np.full(len(ids), NOBODY, np.int8)
    prefixes <<= index_bits
    prefixes |= np.arange(len(ids), dtype=np.uint64)
    prefixes = prefixes.ravel()
    prefixes.sort()
    prefixes = prefixes[_is_repeated(prefixes >> index_bits)]
    starts = find_run_starts(prefixes >> index_bits)
    sketch_indices = (prefixes & (1 << index_bits) - 1).view(np.int64)
    prefix_doc_ids = ids[sketch_indices]
    counts = np.diff(starts, append=len(sketch_indices))
    for reducer, status in ((np.maximum, LATER), (np.minimum, EARLIER)):
        statuses[
            sketch_indices[
                prefix_doc_ids
                != np.repeat(reducer.reduceat(prefix_doc_ids, starts), counts)
            ]
        ] = status
    statuses[np.isin(tags, decode_delta_varints(bucket["common"])[1])] = EARLIER
    shared = np.flatnonzero(statuses)
    offsets = np.searchsorted(shared, offsets)
    nonempty = np.flatnonzero(np.diff(offsets))
    offsets = np.append(offsets[nonempty], len(shared))
    word_indices = decode_delta_varints(bucket["number"])[1]
    keys = (bucket[name].to_numpy()[nonempty] for name in ("block", "bucket"))
    return _rows(
        *keys,
        number=encode_delta_varints(offsets, word_indices[shared]),
        sharer=encode_delta_varints(offsets, statuses[shared]),
    )


def _pack_shared_positions(block: pa.Table) -> tuple:
    """Return the id, hash and packed *marks* of a block's texts. A mark is 2 * shared position, plus 1 if `EARLIER`."""
    names = (
        "number",
        "sharer",
        "doc_id",
        "text_hash",
        "text_start",
        "repeat",
        "repeated",
    )
    word_indices, responses, ids, hashes, starts, repeats, first_seen = (
        decode_delta_varints(block[name].drop_null())[1] for name in names
    )
    statuses = np.full(
        max(indices.max(initial=0) for indices in (word_indices, repeats)) + 1,
        NOBODY,
        np.int8,
    )
    for status in (LATER, EARLIER):
        statuses[word_indices[responses == status]] = status
    statuses[repeats] = statuses[first_seen]
    shared = np.flatnonzero(statuses)
    offsets = np.append(np.searchsorted(shared, starts), len(shared))
    marks = 2 * (shared - np.repeat(starts, np.diff(offsets))) + (
        statuses[shared] == EARLIER
    )
    nonempty = np.flatnonzero(np.diff(offsets))
    return (
        ids[nonempty],
        hashes[nonempty],
        encode_delta_varints(np.append(offsets[nonempty], len(shared)), marks),
    )


def _iter_candidate_spans(
    batches: Iterator, cost: int, min_words: int, direction: int
) -> Iterator[tuple]:
    """Apply `find_candidate_spans` to `marks`, yielding each span's id, start, end and minimum prefix match status."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["marks"].flatten()).to_numpy()
        )
        chunk_starts = find_run_starts(
            byte_offsets[
                lengths_to_offsets(batch["marks"].value_lengths().to_numpy())[:-1]
            ]
            // BLOCK_WORDS
        ).tolist()
        for start, end in zip(chunk_starts, [*chunk_starts[1:], len(batch)]):
            ids = batch["doc_id"][start:end].to_numpy()
            mark_lists = batch["marks"][start:end]
            offsets, marks = decode_delta_varints(mark_lists.flatten())
            marks += (
                2
                * TEXT_STRIDE
                * offsets_to_segment_ids(
                    offsets[lengths_to_offsets(mark_lists.value_lengths().to_numpy())]
                )
            )
            marks = np.sort(marks)
            for status, positions in (
                (LATER, marks >> 1),
                (EARLIER, marks[marks & 1 > 0] >> 1),
            ):
                starts, ends = find_candidate_spans(
                    direction * positions[find_run_starts(positions)][::direction],
                    cost,
                    min_words,
                )
                (text_indices, anchors), lengths = (
                    np.divmod(direction * starts, TEXT_STRIDE),
                    ends - starts,
                )
                ends = anchors + (lengths if direction > 0 else 1)
                yield ids[text_indices], np.maximum(ends - lengths, 0), ends, np.full(
                    len(ends), status
                )


def _rows(blocks, buckets, **fields: pa.BinaryArray) -> tuple:
    """Return columns in `_SCHEMA` order, filling omitted fields with nulls."""
    return (
        blocks,
        buckets,
        *(fields.get(name, [None] * len(blocks)) for name in _FIELDS),
    )


def _is_repeated(ordered: np.ndarray) -> np.ndarray:
    """Return a mask of the values that occur more than once in a sorted array."""
    equals_previous = np.zeros(len(ordered) + 1, bool)
    equals_previous[1:-1] = ordered[1:] == ordered[:-1]
    return equals_previous[1:] | equals_previous[:-1]
