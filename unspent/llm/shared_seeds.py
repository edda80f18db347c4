"""Find the word k-mers (*seeds*) shared by multiple texts in a corpus, along with each seed's first occurrence.

A corpus has one seed per word, too many to shuffle as individual rows. Texts are instead grouped into *blocks*, and
each block sends one packed row of its distinct seeds to each hash *bucket*. The bucket responds with the seeds that are
shared. Blocks and buckets are bounded in size, and a seed is sent to its bucket once per block regardless of frequency.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unspent.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    encode_delta_varints,
    find_run_starts,
    sorted_distinct,
    decode_delta_varints,
)
from unspent.llm.spans import estimate_span_bytes, find_ngram_starts
from unspent.llm.tasks import map_batches, map_groups, iter_batch_chunks
from unspent.llm.text import TokenizedTexts, letters_and_digits

BLOCK_SEEDS = 1 << 19
BUCKET_TEXT_BYTES = 1 << 22
# A seed is identified by its bucket, 32 more hash bits and a `tag`, so a few seeds per million collide.
TAGS = 64
FIELDS = ("row", "doc_id", "position", "tag", "holders", "source_id", "source_position")

_EMPTY_ARRAY = np.zeros(0, np.int64)
# Repeats of a seed within a block are shuffled separately and reference its `first_row` and `first_position` there.
_REPEAT_FIELDS = ("row", "doc_id", "position", "first_row", "first_position")
_PACKED_FIELDS = (*FIELDS, *_REPEAT_FIELDS[3:])
_SCHEMA = (
    "block long, bucket long, is_repeats boolean, hashes array<int>, "
    + ", ".join(f"`{name}` binary" for name in _PACKED_FIELDS)
)


def map_shared_seeds(
    texts: DataFrame,
    seed_words: int,
    func: Callable[[dict], tuple],
    schema: str,
    span_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply `func` to the shared seed `FIELDS` of each block of `text` and `doc_id`, and return the resulting rows.

    Seeds are sorted by `row` (the text's index in its block) and `position`. `holders` is the number of texts that
    contain a seed, and its source is the one with the smallest ID. `span_cols` names columns of sorted spans: a seed
    is included only if it falls within a span from each column.
    """
    text_bytes = estimate_span_bytes(texts, span_cols)
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = max(num_partitions, text_bytes // BUCKET_TEXT_BYTES)

    def build_requests(batches):
        for block_id, block in enumerate(
            _iter_blocks(batches, seed_words), TaskContext.get().partitionId() << 32
        ):
            yield from _build_bucket_requests(block_id, *block, num_buckets)

    # Sort within partitions so that a retried task produces the same blocks.
    sorted_texts = texts.select("text", "doc_id", *span_cols).sortWithinPartitions(
        "doc_id", "text"
    )
    requests = map_batches(sorted_texts, build_requests, _SCHEMA)
    responses = map_groups(
        requests.groupBy("bucket", "is_repeats"), _resolve_bucket_requests, _SCHEMA
    )
    return map_groups(
        responses.groupBy("block"),
        lambda table: func(_expand_occurrences(table)),
        schema,
    )


def _iter_blocks(batches: Iterator, seed_words: int) -> Iterator[list[np.ndarray]]:
    """Yield blocks of consecutive whole texts as document IDs, seed counts per text, seed positions and seed hashes."""
    chunks, block_size = [], 0
    for texts, doc_ids, *span_arrays in iter_batch_chunks(batches):
        words = TokenizedTexts(texts, letters_and_digits())
        row_indices, positions = find_ngram_starts(
            words.counts, seed_words, *span_arrays
        )
        hashes = words.ngrams(seed_words)[0][words.offsets[row_indices] + positions]
        chunks.append(
            (
                doc_ids.to_numpy().copy(),
                np.bincount(row_indices, minlength=len(texts)),
                positions,
                hashes,
            )
        )
        block_size += len(hashes) + len(texts)
        if block_size >= BLOCK_SEEDS:
            yield [np.concatenate(column) for column in zip(*chunks)]
            chunks, block_size = [], 0
    if chunks:
        yield [np.concatenate(column) for column in zip(*chunks)]


def _build_bucket_requests(
    block_id: int,
    doc_ids: np.ndarray,
    seed_counts: np.ndarray,
    positions: np.ndarray,
    hashes: np.ndarray,
    buckets: int,
) -> Iterator[tuple]:
    """Yield one row per bucket with each seed's first occurrence in the block, plus one row with any repeats."""
    rows = offsets_to_segment_ids(lengths_to_offsets(seed_counts))
    first_occurrences = _first_occurrence_indices(hashes)
    is_first = first_occurrences == np.arange(len(hashes))
    first_indices = np.flatnonzero(is_first)
    repeat_indices = np.flatnonzero(~is_first)
    original_indices = first_occurrences[repeat_indices]
    cross_text_repeats = sorted_distinct(
        (original_indices * len(doc_ids) + rows[repeat_indices])[
            rows[repeat_indices] > rows[original_indices]
        ]
    ) // len(doc_ids)
    doc_freqs = np.bincount(cross_text_repeats, minlength=len(hashes)) + 1

    bucket_ids = ((hashes[first_indices] >> 32) // TAGS % buckets).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    first_indices = first_indices[order]
    bucket_ids = bucket_ids[order].astype(np.int64)
    starts = find_run_starts(bucket_ids)
    first_rows = rows[first_indices]
    first_hashes = hashes[first_indices]
    columns = (
        first_rows,
        doc_ids[first_rows],
        positions[first_indices],
        (first_hashes >> 32) % TAGS,
        doc_freqs[first_indices],
    )
    offsets = np.append(starts, len(first_indices))
    block_ids = np.full(len(starts), block_id)
    yield _rows(
        block_ids, bucket_ids[starts], offsets, dict(zip(FIELDS, columns)), first_hashes
    )
    if len(repeat_indices):
        columns = (
            rows[repeat_indices],
            doc_ids[rows[repeat_indices]],
            positions[repeat_indices],
            rows[original_indices],
            positions[original_indices],
        )
        yield _rows(
            [block_id],
            [block_id],
            lengths_to_offsets([len(repeat_indices)]),
            dict(zip(_REPEAT_FIELDS, columns)),
            is_repeats=True,
        )


def _resolve_bucket_requests(bucket: pa.Table) -> tuple:
    """Filter a bucket to shared seeds and add their document frequencies and sources. Repeat rows pass through."""
    if bucket["is_repeats"][0].as_py():
        return tuple(column.combine_chunks() for column in bucket.columns)
    (offsets, tags), doc_freqs = (
        decode_delta_varints(bucket["tag"]),
        decode_delta_varints(bucket["holders"])[1],
    )
    seed_ids = _first_occurrence_indices(
        pc.list_flatten(bucket["hashes"]).to_numpy().astype(np.int64) * TAGS + tags
    )
    doc_freqs = np.bincount(seed_ids, doc_freqs)[seed_ids]
    shared = np.flatnonzero(doc_freqs > 1)
    fields = {
        name: decode_delta_varints(bucket[name])[1][shared] for name in FIELDS[:3]
    }
    fields |= {"tag": tags[shared], "holders": doc_freqs[shared]}

    def min_per_seed(values: np.ndarray, selection: np.ndarray | slice) -> np.ndarray:
        result = np.full(len(seed_ids), np.iinfo(np.int64).max)
        np.minimum.at(result, seed_ids[shared[selection]], values[selection])
        return result[seed_ids[shared]]

    fields["source_id"] = min_per_seed(fields["doc_id"], slice(None))
    fields["source_position"] = min_per_seed(
        fields["position"], fields["doc_id"] == fields["source_id"]
    )
    offsets = np.searchsorted(shared, offsets)
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    block_ids, bucket_ids = (
        bucket[name].to_numpy()[non_empty_rows] for name in ("block", "bucket")
    )
    return _rows(
        block_ids, bucket_ids, np.append(offsets[non_empty_rows], len(shared)), fields
    )


def _expand_occurrences(block: pa.Table) -> dict[str, np.ndarray]:
    """Decode a block's responses and propagate them from each seed's first occurrence to its repeats."""
    responses, repeats = block.filter(pc.invert(block["is_repeats"])), block.filter(
        block["is_repeats"]
    )
    first_occurrences = {
        name: decode_delta_varints(responses[name])[1] for name in FIELDS
    }
    repeats = {name: decode_delta_varints(repeats[name])[1] for name in _REPEAT_FIELDS}
    response_keys = pa.array(
        first_occurrences["row"] << 32 | first_occurrences["position"]
    )
    response_indices = (
        pc.index_in(
            repeats["first_row"] << 32 | repeats["first_position"], response_keys
        )
        .fill_null(-1)
        .to_numpy()
    )
    shared = np.flatnonzero(response_indices >= 0)
    occurrences = {
        name: np.append(
            values,
            (
                repeats[name][shared]
                if name in repeats
                else values[response_indices[shared]]
            ),
        )
        for name, values in first_occurrences.items()
    }
    order = np.argsort(occurrences["row"] << 32 | occurrences["position"])
    return {name: values[order] for name, values in occurrences.items()}


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the first occurrence of its value."""
    order = np.argsort(values)
    first_indices = np.empty(len(values), np.int64)
    starts = find_run_starts(values[order])
    first_indices[order] = np.repeat(
        np.minimum.reduceat(order, starts), np.diff(starts, append=len(values))
    )
    return first_indices


def _rows(
    blocks,
    buckets,
    offsets: np.ndarray,
    fields: dict,
    hashes=_EMPTY_ARRAY,
    is_repeats: bool = False,
) -> tuple:
    """Build the `_SCHEMA` columns. Omitted fields are empty in every row."""
    empty_offsets = np.zeros_like(offsets)
    hash_lists = list_array(
        offsets if len(hashes) else empty_offsets, hashes.astype(np.int32)
    )
    columns = (
        (
            encode_delta_varints(offsets, fields[name])
            if name in fields
            else encode_delta_varints(empty_offsets, _EMPTY_ARRAY)
        )
        for name in _PACKED_FIELDS
    )
    return blocks, buckets, np.full(len(blocks), is_repeats), hash_lists, *columns
