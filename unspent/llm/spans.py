"""Vectorized operations on word spans and positions across batches of texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, lit, octet_length

from unspent.llm.arrays import offsets_to_segment_ids, concat_ranges

TEXT_STRIDE = 1 << 32
WORD_BYTES = 6


def estimate_span_bytes(texts: DataFrame, span_cols: Sequence[str]) -> int:
    """Estimate the total bytes of `text` within the spans in `span_cols`. The text is read only if none are given."""
    num_bytes = octet_length("text")
    if span_cols:
        num_words = aggregate(
            span_cols[-1],
            lit(0).cast("long"),
            lambda acc, span: acc + span.end - span.start,
        )
        num_bytes = num_words * WORD_BYTES
    return texts.agg(F.sum(num_bytes)).first()[0] or 0


def to_global_positions(row_indices: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Convert per-text positions to global positions, with texts spaced `TEXT_STRIDE` apart."""
    return row_indices * TEXT_STRIDE + positions


def flatten_structs(lists: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of structs into each struct's parent list index and a dict of field arrays."""
    structs = lists.flatten()
    fields = {
        name: values.to_numpy(zero_copy_only=False)
        for name, values in zip(structs.type.names, structs.flatten())
    }
    return offsets_to_segment_ids(lists.offsets.to_numpy()), fields


def is_within(
    spans: pa.ListArray, global_positions: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Check whether the n-gram starting at each global position is contained in one of its text's sorted spans."""
    row_indices, fields = flatten_structs(spans)
    max_ends = np.maximum.accumulate(
        np.append(0, to_global_positions(row_indices, fields["end"]))
    )
    return (
        global_positions + ngram_size
        <= max_ends[
            np.searchsorted(
                to_global_positions(row_indices, fields["start"]),
                global_positions,
                side="right",
            )
        ]
    )


def find_ngram_starts(
    counts: np.ndarray, ngram_size: int, *span_arrays: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and start position of every n-gram contained in a span from each of `span_arrays`."""
    counts = np.maximum(counts - ngram_size + 1, 0)
    row_indices = np.repeat(np.arange(len(counts)), counts)
    positions = concat_ranges(np.zeros_like(counts), counts)
    for spans in span_arrays:
        in_span = is_within(
            spans, to_global_positions(row_indices, positions), ngram_size
        )
        row_indices = row_indices[in_span]
        positions = positions[in_span]
    return row_indices, positions
