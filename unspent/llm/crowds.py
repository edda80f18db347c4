"""Prefilter pairs of seed occurrences that could share a passage, to avoid aligning every pair.

A *probe* is a seed occurrence being queried, and its *holders* are the occurrences of that seed it is compared with.
Each has a *context*: `CONTEXT_WORDS` words backward from the seed's end and as many forward from its start, at 16 bits
per word. Pairs are compared in bounded-size tiles, which emit only the candidates for alignment. Tiles can exceed the
corpus size, so they are processed in batches (*waves*) whose contexts take up a fixed fraction of that size.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from unspent.llm.arrays import GOLDEN_GAMMA, is_member, mix64, find_run_starts
from unspent.llm.joins import broadcast_if_small, materialize_small
from unspent.llm.tasks import rows_to_columns, map_groups
from unspent.sources.scratch import in_waves

# One word per bit of a 64-bit match mask.
CONTEXT_WORDS = 64
SIDES = ("backward", "forward")
TILE_ROWS = 2048
# A wave holds one row per this many corpus bytes (twice the context size), with a target of at least MIN_WAVE_ROWS.
CORPUS_BYTES_PER_ROW = 512
MIN_WAVE_ROWS = 1 << 18
PROBES_PER_STEP = 48
# Tiles with at most this many holders are batched together and compared pair by pair.
FEW_HOLDERS = 32
PAIRS_PER_STEP = 1024

_PAIR_SCHEMA = (
    "seed long, doc_id long, position int, source_id long, source_position int"
)


def find_candidate_pairs(
    probes: DataFrame,
    holders: DataFrame,
    with_contexts: Callable,
    rules,
    corpus_bytes: int,
) -> DataFrame:
    """Pair each probe with every earlier holder (`source_id`, `source_position`) that could cover more of its text.

    Both inputs must be materialized and have `seed`, `doc_id` and `position` columns. `with_contexts` receives their
    union, flagged by `is_probe`. It adds `context` and the number of words already covered on each side:
    `backward_known` and `forward_known`.
    """

    def select_pairs(tile):
        yield tile.pairs(*np.nonzero(tile.is_promising))

    return _map_tiles(
        probes, holders, with_contexts, rules, corpus_bytes, select_pairs, _PAIR_SCHEMA
    )


def best_pairs(
    probes: DataFrame,
    holders: DataFrame,
    with_contexts: Callable,
    rules,
    corpus_bytes: int,
) -> DataFrame:
    """Return the candidate pair with the longest extension per probe and `side`, breaking ties by earliest source.

    Candidates are those of `find_candidate_pairs`. `reach` is an upper bound on the number of words that any of the
    probe's pairs covers on that side.
    """

    def select_pairs(tile):
        rows = np.flatnonzero(tile.is_promising.any(axis=1))
        is_candidate = tile.is_promising[rows]
        length = sum(best_len[rows].astype(np.int32) for best_len in tile.sure)
        is_long_enough = length - rules.seed_words >= rules.min_words
        for side, (best_len, max_len) in enumerate(zip(tile.sure, tile.possible)):
            scores = (
                (is_long_enough * np.int32(256) + best_len[rows]) * 256 + length
            ) * is_candidate
            row_maxima = (
                values.max(axis=1) for values in (scores, max_len[rows] * is_candidate)
            )
            yield *tile.pairs(rows, scores.argmax(axis=1)), np.full(
                len(rows), side
            ), *row_maxima

    schema = f"{_PAIR_SCHEMA}, side int, merit int, reach int"
    per_tile = _map_tiles(
        probes, holders, with_contexts, rules, corpus_bytes, select_pairs, schema
    )
    best = F.min(struct(-col("merit"), "source_id", "source_position")).alias("best")
    per_side = per_tile.groupBy("doc_id", "position", "seed", "side").agg(
        best, F.max("reach").alias("reach")
    )
    return per_side.select(
        "doc_id",
        "position",
        "seed",
        "side",
        "reach",
        "best.source_id",
        "best.source_position",
    )


def compute_extension_bounds(
    words: np.ndarray, source_words: np.ndarray, edit_cost: float, max_drop: int
) -> np.ndarray:
    """Compute how far a passage can extend from the first word, for every row pair of `words` and `source_words`.

    Returns three matrices: the length at the best score, the length at the last match that could still belong to the
    passage, and whether the passage could extend beyond the context.
    """
    words, inverse = _deduplicate_rows(words)
    source_words, source_inverse = _deduplicate_rows(source_words)
    result = np.zeros((3, len(words), len(source_words)), np.uint8)
    positions = np.arange(1, CONTEXT_WORDS + 1, dtype=np.uint8)
    for start in range(0, len(words), PROBES_PER_STEP):
        batch = words[start : start + PROBES_PER_STEP]
        vocabulary = np.unique(batch)
        dense_ids = np.zeros(1 << 16, np.uint16)
        dense_ids[vocabulary] = np.arange(len(vocabulary)) + 1
        # Deduplicate sources that differ only in words outside the batch vocabulary, or after `max_drop` such words in a row.
        sources = dense_ids[source_words]
        gaps = positions - np.maximum.accumulate((sources > 0) * positions, axis=1)
        sources, batch_inverse = _deduplicate_rows(
            sources * np.logical_and.accumulate(gaps < max_drop, axis=1)
        )
        result[:, start : start + len(batch)] = _compute_encoded_bounds(
            dense_ids[batch], sources, edit_cost, max_drop
        )[:, :, batch_inverse]
    return result.take(inverse, axis=1).take(source_inverse, axis=2)


def _compute_encoded_bounds(
    words: np.ndarray, source_words: np.ndarray, edit_cost: float, max_drop: int
) -> np.ndarray:
    """Compute extension bounds for dense word IDs. The longest common subsequence of two prefixes bounds their score."""
    masks = np.zeros((words.max() + 1, len(words)), np.uint64)
    bits = np.uint64(1) << np.arange(CONTEXT_WORDS, dtype=np.uint64)
    np.bitwise_or.at(masks, (words, np.arange(len(words))[:, None]), bits)
    shape = len(source_words), len(words)
    return _scan_match_masks(
        (masks[column] for column in source_words.T), shape, edit_cost, max_drop
    ).swapaxes(1, 2)


def compute_paired_extension_bounds(
    words: np.ndarray, source_words: np.ndarray, edit_cost: float, max_drop: int
) -> np.ndarray:
    """Compute extension bounds for each row of `words` and the corresponding row of `source_words`."""
    is_match = np.equal(source_words.T[:, :, None], words, order="C")
    masks = (
        np.packbits(is_match, bitorder="little")
        .view("<u8")
        .reshape(CONTEXT_WORDS, len(words))
    )
    return _scan_match_masks(masks, (len(words),), edit_cost, max_drop)


def _scan_match_masks(
    masks: Iterable[np.ndarray], shape: tuple, edit_cost: float, max_drop: int
) -> np.ndarray:
    """Compute extension bounds from bitmasks that mark the matching probe positions for each source word."""
    unmatched = np.full(shape, ~np.uint64(0))
    is_active = np.ones(shape, bool)
    best_scores, (best_len, max_len, lcs_len) = np.zeros(shape, np.float32), np.zeros(
        (3, *shape), np.uint8
    )
    for length, mask in enumerate(masks, 1):
        # Compute one row of the longest common subsequence (LCS) table with the bit-parallel Allison-Dix recurrence.
        matched = unmatched & mask
        unmatched = (unmatched + matched) | (unmatched - matched)
        prev_lcs_len = lcs_len
        lcs_len = length - np.bitwise_count(unmatched << CONTEXT_WORDS - length)
        scores = lcs_len * np.float32(1 + edit_cost) - edit_cost * length
        is_active &= scores > best_scores - edit_cost * max_drop
        if not is_active.any():
            break
        np.maximum(
            max_len,
            (is_active & (lcs_len > prev_lcs_len)) * np.uint8(length),
            out=max_len,
        )
        np.maximum(
            best_len,
            (is_active & (scores >= best_scores)) * np.uint8(length),
            out=best_len,
        )
        np.maximum(best_scores, scores, out=best_scores)
    return np.stack((best_len, np.where(is_active, max_len, best_len), is_active))


def _deduplicate_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate rows by 64-bit hash, returning the distinct rows and the inverse indexes."""
    hashes = rows.astype(np.uint64) @ mix64(
        np.arange(1, CONTEXT_WORDS + 1, dtype=np.uint64)
    )
    _, first_indexes, inverse = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    return rows[first_indexes], inverse


def _map_tiles(
    probes: DataFrame,
    holders: DataFrame,
    with_contexts: Callable,
    rules,
    corpus_bytes: int,
    process_tile: Callable,
    schema: str,
) -> DataFrame:
    """Apply `process_tile` to each tile. Every probe-holder pair with the same seed is assigned to a single tile."""
    is_probe = col("is_probe")
    num_columns = schema.count(",") + 1

    def process_group(table):
        chunks = [
            columns
            for tile in _iter_tiles(table, rules)
            for columns in process_tile(tile)
        ]
        return [
            np.concatenate(column) if column else []
            for column in rows_to_columns(chunks, num_columns)
        ]

    combined = probes.withColumn("is_probe", lit(True)).unionByName(
        holders.withColumn("is_probe", lit(False))
    )
    grid_sizes = combined.groupBy("seed").agg(
        ceil(count_if(is_probe) / TILE_ROWS).alias("rows"),
        ceil(count_if(~is_probe) / TILE_ROWS).alias("columns"),
        F.max(when(is_probe, col("doc_id"))).alias("last_probe"),
    )
    grid_sizes = broadcast_if_small(
        materialize_small(grid_sizes.filter(col("rows") * col("columns") > 0), "tiles")
    )
    eligible = combined.join(grid_sizes, "seed").filter(
        is_probe | (col("doc_id") < col("last_probe"))
    )
    total_rows = (
        eligible.agg(
            F.sum(when(is_probe, col("columns")).otherwise(col("rows")))
        ).first()[0]
        or 0
    )
    num_waves = (
        total_rows // max(MIN_WAVE_ROWS, corpus_bytes // CORPUS_BYTES_PER_ROW) + 1
    )
    num_partitions = int(combined.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def assign_tiles(df: DataFrame, wave: int) -> DataFrame:
        for name, count, is_salted in (
            ("row", col("rows"), is_probe),
            ("column", col("columns"), ~is_probe),
        ):
            salt = array(pmod(xxhash64("doc_id", "position"), count))
            df = df.withColumn(
                name,
                explode(when(is_salted, salt).otherwise(sequence(lit(0), count - 1))),
            )
        df = df.withColumn("tile", xxhash64("seed", "row", "column")).drop(
            "row", "column", *grid_sizes.columns[1:]
        )
        return df.filter(pmod(xxhash64("tile"), num_waves) == wave)

    def process_wave(wave: int) -> DataFrame:
        tiled = assign_tiles(
            with_contexts(assign_tiles(eligible, wave)).join(grid_sizes, "seed"), wave
        )
        # Batch small tiles into groups. They are CPU-heavy for their size, so partitions must not be coalesced by size.
        tiled = tiled.withColumn(
            "group", pmod("tile", total_rows // num_waves // TILE_ROWS + 1)
        )
        return map_groups(
            tiled.repartition(num_partitions, "group").groupBy("group"),
            process_group,
            schema,
        )

    return in_waves(process_wave, num_waves, "screened")


def _iter_tiles(group: pa.Table, rules) -> Iterable["_Tile"]:
    """Yield a group's tiles, dropping holders that share too few seeds with the tile's probes to form a passage."""
    group = group.sort_by(
        [(name, "ascending") for name in ("tile", "doc_id", "position")]
    )
    occurrences = {name: group[name].to_numpy() for name in group.schema.names}
    occurrences["context"] = np.frombuffer(
        b"".join(occurrences["context"]), np.uint16
    ).reshape(-1, len(SIDES), CONTEXT_WORDS)
    ngram_size = min(rules.seed_words, CONTEXT_WORDS // 2)
    is_probe = occurrences["is_probe"]
    seeds = occurrences["tile"].view(np.uint64)[:, None, None]
    for offset in range(ngram_size):
        seeds = (
            seeds * GOLDEN_GAMMA
            + occurrences["context"][
                :, :, offset : CONTEXT_WORDS - ngram_size + offset + 1
            ]
        )
    is_shared = is_member(seeds.ravel(), seeds[is_probe].ravel())
    eligible = np.flatnonzero(
        is_shared.reshape(len(seeds), -1).sum(axis=1)
        >= min(rules.min_seeds, CONTEXT_WORDS // 4)
    )
    probes, holders, tile_ids = (
        eligible[is_probe[eligible]],
        eligible[~is_probe[eligible]],
        occurrences["tile"],
    )
    starts, ends = (
        np.searchsorted(tile_ids[holders], tile_ids[probes], side=side)
        for side in ("left", "right")
    )
    is_small = (starts < ends) & (ends - starts <= FEW_HOLDERS)
    if is_small.any():
        columns = starts[is_small, None] + np.arange(FEW_HOLDERS)
        # Pad each row with the probe's own index, since a probe is never its own source.
        columns = np.where(
            columns < ends[is_small, None],
            holders.take(columns, mode="clip"),
            probes[is_small, None],
        )
        yield _Tile(occurrences, probes[is_small], columns, rules)
    large_tile_rows = eligible[
        np.isin(tile_ids[eligible], tile_ids[probes[ends - starts > FEW_HOLDERS]])
    ]
    for members in np.split(
        large_tile_rows, find_run_starts(tile_ids[large_tile_rows])[1:]
    ):
        probes, holders = members[is_probe[members]], members[~is_probe[members]]
        if (
            len(members)
            and occurrences["doc_id"][holders[0]] < occurrences["doc_id"][probes[-1]]
        ):
            yield _Tile(occurrences, probes, holders, rules)


class _Tile:
    """Extension bounds for probes (rows) against holders of the same seed (columns), ordered earliest first.

    `probes` and `holders` index into `occurrences`. `holders` is either a vector shared by all probes or a matrix with
    one row per probe.
    """

    def __init__(
        self,
        occurrences: dict[str, np.ndarray],
        probes: np.ndarray,
        holders: np.ndarray,
        rules,
    ):
        is_earlier = (
            occurrences["doc_id"][probes, None] > occurrences["doc_id"][holders]
        )
        self._uses = occurrences
        self._probes = probes
        self._holders = np.broadcast_to(holders, is_earlier.shape)

        def compute_bounds(words: np.ndarray) -> np.ndarray:
            if holders.ndim == 1:
                return compute_extension_bounds(
                    words[probes], words[holders], rules.edit_cost, rules.max_drop
                )
            result = np.zeros((3, *holders.shape), np.uint8)
            cells = np.argwhere(is_earlier)
            for start in range(0, len(cells), PAIRS_PER_STEP):
                rows, columns = cells[start : start + PAIRS_PER_STEP].T
                pairs = words[probes[rows]], words[holders[rows, columns]]
                result[:, rows, columns] = compute_paired_extension_bounds(
                    *pairs, rules.edit_cost, rules.max_drop
                )
            return result

        self.sure, self.possible, can_extend = zip(
            *map(compute_bounds, occurrences["context"].swapaxes(0, 1))
        )
        is_long_enough = (sum(self.possible) >= rules.min_words + rules.seed_words) | (
            sum(can_extend) > 0
        )
        covered = (occurrences[f"{side}_known"][probes, None] for side in SIDES)
        self.is_promising = (
            is_earlier
            & is_long_enough
            & np.logical_or(*map(np.greater, self.possible, covered))
        )

    def pairs(self, rows: np.ndarray, columns: np.ndarray) -> tuple:
        """Return the `_PAIR_SCHEMA` columns for the given cells."""
        probe_columns = (
            self._uses[name][self._probes[rows]]
            for name in ("seed", "doc_id", "position")
        )
        return *probe_columns, *(
            self._uses[name][self._holders[rows, columns]]
            for name in ("doc_id", "position")
        )
