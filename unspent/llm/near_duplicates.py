"""Near-duplicate detection with b-bit MinHash and locality-sensitive hashing (LSH).

1. Sketch every text in one pass, and deduplicate texts with identical shingle sets.
2. Treat sets that share an LSH bucket as candidates. Each bucket is keyed by its best-connected set, its *hub*, so the
   many buckets of one duplicate cluster merge into one neighbourhood.
3. Partition neighbourhoods into tiles of bounded size, and estimate each candidate pair's Jaccard similarity from the
   b-bit signatures. Only sets with a plausible match are joined to their text for exact verification.
4. Emit one edge per set from each tile, never all pairs, and compute the connected components.

A neighbourhood too large for one tile is first compared block by block with its hub, which resolves a cluster of any
size in linear time. Sets left outside the hub's component are then compared with all the rest, so no edge is missed.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from unspent.llm.arrays import (
    GOLDEN_GAMMA,
    lists_to_matrix,
    matrix_to_lists,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    sorted_distinct,
)
from unspent.llm.components import connected_components
from unspent.llm.joins import (
    broadcast_if_small,
    filter_documents_by_id,
    prepare_skew_join,
    materialize_small,
)
from unspent.llm.tasks import iter_text_chunks, map_text_chunks
from unspent.llm.text import TokenizedTexts, all_but_space
from unspent.sources.scratch import materialize

TILE_KEY = ("hub", "row_block", "column_block")
TEXT_KEY = ["doc_id", "text_hash"]
# For cross-block comparisons, blocks grow to full size only once there are this many, to spread tiles over many tasks.
SPREAD_BLOCKS = 8


@dataclass(frozen=True)
class MinHashConfig:
    """The similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 5e-6, and its estimate is
    more than `tolerance` standard deviations too low with probability 1e-6. Both fall quickly above the threshold.

    Block sizes only affect how work is partitioned. Blocks compared only with their hub are small. Blocks compared
    with each other are larger, because each is replicated for every other block.
    """

    shingle_words: int = 5
    threshold_percent: int = 75
    bands: int = 32
    band_rows: int = 4
    bits: int = 4
    tolerance: float = 5.0
    hub_block_sets: int = 96
    block_sets: int = 512
    block_shingles: int = 400_000

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError(
                "bits must be 1, 2, 4 or 8, and a signature must fill whole 64-bit words."
            )

    @property
    def hashes(self) -> int:
        return self.bands * self.band_rows

    def shingle_sets(self, texts: list[str]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        tokens = TokenizedTexts(texts, all_but_space())
        shingles, _ = tokens.ngrams(self.shingle_words)

        def build_shingle_set(start, end):
            if end - start >= self.shingle_words:
                return sorted_distinct(shingles[start : end - self.shingle_words + 1])
            return np.array(
                (
                    [xxhash.xxh3_64_intdigest(tokens.hashes[start:end])]
                    if end > start
                    else []
                ),
                np.uint64,
            )

        return [
            build_shingle_set(start, end)
            for start, end in zip(tokens.offsets[:-1], tokens.offsets[1:])
        ]

    def minima(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return MinHash values, with one row per set and one column per hash function. Empty sets get zeros."""
        sizes = np.array([len(shingles) for shingles in sets])
        values = np.concatenate(sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        seeds = (
            mix64(np.arange(1, self.hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA)
            .view(np.uint32)
            .reshape(-1, 2)
        )
        columns = [
            np.minimum.reduceat((values ^ mask) * (factor | np.uint32(1)), starts)
            for mask, factor in seeds
        ]
        minhashes = np.zeros((len(sets), self.hashes), np.uint64)
        minhashes[sizes > 0] = np.stack(columns, axis=1)
        return minhashes

    def buckets(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band. Two sets share a key if all their MinHash values in that band match."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * GOLDEN_GAMMA
        for row in range(self.band_rows):
            keys = mix64(keys + minhashes[:, row :: self.band_rows])
        return keys

    def signatures(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low `bits` of every MinHash value into 64-bit words."""
        fields = (minhashes & np.uint64(2**self.bits - 1)).reshape(
            len(minhashes), -1, 64 // self.bits
        )
        return np.bitwise_or.reduce(
            fields << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )

    def similarity(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from signatures, correcting for chance collisions of the b-bit fields."""
        differences = left ^ right
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            differences |= differences >> np.uint64(shift)
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        match_rate = (
            1 - np.bitwise_count(differences & low_bit_mask).sum(axis=-1) / self.hashes
        )
        return (match_rate - 2.0**-self.bits) / (1 - 2.0**-self.bits)

    @property
    def lowest_plausible(self) -> float:
        """The minimum estimated similarity for a pair to remain a candidate."""
        threshold = self.threshold_percent / 100
        collision_prob = 2.0**-self.bits
        match_rate = collision_prob + (1 - collision_prob) * threshold
        return threshold - self.tolerance * np.sqrt(
            match_rate * (1 - match_rate) / self.hashes
        ) / (1 - collision_prob)


def near_duplicate_groups(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected component) and `kept`.

    Text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle forms a single shingle.
    Null or blank texts have no shingles and never match. Rows with a null id never match and are always kept.
    Rows that share an id are one document, which can match on any of their texts. Texts are never truncated.
    """
    sketches = _compute_sketches(documents, config)
    roots = _find_components(documents, sketches, config).withColumnRenamed(
        "node", "doc_id"
    )
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that `near_duplicate_groups` keeps, with all their columns and one row per non-null id."""
    sketches = _compute_sketches(documents, config)
    near_duplicate_ids = _find_components(documents, sketches, config).select(
        col("node").alias("doc_id")
    )
    deduplicated = documents.join(
        broadcast_if_small(near_duplicate_ids), "doc_id", "left_anti"
    )
    id_counts = sketches.groupBy("doc_id").count().dropna()
    repeated_ids = materialize(
        id_counts.filter(col("count") > 1).select("doc_id"), "repeated-ids"
    )
    if not repeated_ids.isEmpty():
        repeated_ids = broadcast_if_small(repeated_ids)
        one_row_per_id = deduplicated.join(
            repeated_ids, "doc_id", "left_semi"
        ).dropDuplicates(["doc_id"])
        deduplicated = deduplicated.join(
            repeated_ids, "doc_id", "left_anti"
        ).unionByName(one_row_per_id)
    return deduplicated


def _compute_sketches(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    def sketch_chunk(texts, ids, text_hashes):
        sets = config.shingle_sets(texts)
        minhashes = config.minima(sets)
        list_columns = (
            matrix_to_lists(matrix.view(np.int64))
            for matrix in (config.buckets(minhashes), config.signatures(minhashes))
        )
        return (
            ids,
            text_hashes,
            [len(shingles) for shingles in sets],
            [xxhash.xxh3_128_digest(shingles) for shingles in sets],
            *list_columns,
        )

    schema = "doc_id long, text_hash long, n_shingles long, digest binary, buckets array<long>, signature array<long>"
    sketches = map_text_chunks(_select_keyed_texts(documents), sketch_chunk, schema)
    return materialize(
        sketches.withColumn("set_id", monotonically_increasing_id()), "sketches"
    )


def _select_keyed_texts(documents: DataFrame) -> DataFrame:
    return documents.select(
        "text", col("doc_id").cast("long"), xxhash64("text").alias("text_hash")
    )


def _deduplicate_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id sketch of each distinct shingle set, and an edge from every duplicate to that id."""
    valid = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    canonical = valid.groupBy("digest").agg(
        F.min(struct("doc_id", "set_id")).alias("first"), count("*").alias("n")
    )
    duplicates = valid.join(
        prepare_skew_join(canonical.filter("n > 1"), "digest"), "digest"
    ).filter("set_id <> first.set_id")
    duplicates = materialize_small(
        duplicates.select("set_id", "doc_id", col("first.doc_id").alias("root")),
        "same-sets",
    )
    distinct_sets = valid.drop("digest").join(
        broadcast_if_small(duplicates), "set_id", "left_anti"
    )
    return materialize(distinct_sets, "distinct-sets"), duplicates.select(
        "doc_id", "root"
    )


def _find_components(
    documents: DataFrame, sketches: DataFrame, config: MinHashConfig
) -> DataFrame:
    distinct_sets, duplicate_edges = _deduplicate_sets(sketches)
    members = _build_neighbourhoods(distinct_sets, config)
    is_hub = col("set_id") == col("hub")
    block_id = pmod(xxhash64("set_id"), "blocks")
    blocks = when(is_hub, sequence(lit(0), col("blocks") - 1)).otherwise(
        array(block_id)
    )
    tiles = members.withColumn("row_block", explode(blocks)).withColumn(
        "column_block", col("row_block")
    )
    roots = connected_components(
        duplicate_edges.union(_verify_candidate_edges(tiles, documents, config))
    )

    multi_block_members = members.filter(col("blocks") > 1)
    if (
        multi_block_members.isEmpty()
        or (unresolved := _find_unresolved_sets(multi_block_members, roots)).isEmpty()
    ):
        return roots
    tiles = _build_cross_block_tiles(
        _prune_isolated_sets(unresolved, documents, config), config
    )
    return connected_components(
        roots.union(_verify_candidate_edges(tiles, documents, config))
    )


def _required_block_count(
    condition: Column, max_sets: int, max_shingles: int
) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold the sets matching `condition`."""
    total_shingles = F.sum(when(condition, col("n_shingles")).otherwise(0))
    n_blocks = ceil(
        greatest(count_if(condition) / max_sets, total_shingles / max_shingles)
    )
    return least(n_blocks, count_if(condition))


def _build_neighbourhoods(sets: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return one row per (hub, set) pair, with a bit in `bands` for each of the hub's buckets containing the set."""
    entries = sets.select("set_id", posexplode("buckets").alias("band", "bucket"))
    shared_buckets = materialize_small(
        entries.groupBy("bucket").count().filter(col("count") > 1), "shared-buckets"
    )
    entries = materialize(
        entries.join(broadcast_if_small(shared_buckets), "bucket"), "bucket-entries"
    )
    connectivity = entries.groupBy("set_id").agg(
        F.sum("count").alias("reach"), collect_list("bucket").alias("buckets")
    )
    ranked = connectivity.select(
        explode("buckets").alias("bucket"), struct("reach", "set_id").alias("rank")
    )
    hubs = prepare_skew_join(
        ranked.groupBy("bucket").agg(F.max("rank")["set_id"].alias("hub")), "bucket"
    )
    band_mask = bit_or(expr("shiftleft(1L, band % 64)")).alias("bands")
    members = materialize_small(
        entries.join(hubs, "bucket").groupBy("set_id", "hub").agg(band_mask),
        "memberships",
    )
    members = materialize(
        sets.drop("buckets").join(broadcast_if_small(members), "set_id"),
        "neighbourhoods",
    )
    n_blocks = _required_block_count(
        lit(True), config.hub_block_sets, config.block_shingles
    ).alias("blocks")
    multi_block_hubs = materialize_small(
        members.groupBy("hub").agg(n_blocks).filter(col("blocks") > 1),
        "large-neighbourhoods",
    )
    return members.join(broadcast_if_small(multi_block_hubs), "hub", "left").fillna(
        {"blocks": 1}
    )


def _with_texts(
    sets: DataFrame, documents: DataFrame, *partition_cols: str
) -> DataFrame:
    """Join each set to its text and repartition. Deduplicate after the join so that it can split a skewed hub key."""
    texts = filter_documents_by_id(_select_keyed_texts(documents), sets)
    return (
        sets.join(texts, TEXT_KEY)
        .repartition(*partition_cols)
        .dropDuplicates([*partition_cols, *TEXT_KEY])
    )


def _verify_candidate_edges(
    tiles: DataFrame, documents: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return a verified edge from each set's `doc_id` to `root`, the smallest id connected to it within its tile."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        pairs = _build_candidate_matrix(tile, config)
        return tile.filter(pairs.any(axis=0) | pairs.any(axis=1))

    def build_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        sets = [
            shingles
            for (texts,) in iter_text_chunks(tile["text"].combine_chunks())
            for shingles in config.shingle_sets(texts)
        ]
        roots = _cluster_sets(
            sets, _build_candidate_matrix(tile, config), config.threshold_percent
        )
        edges = tile.select(["doc_id"]).append_column(
            "root", tile["doc_id"].take(roots)
        )
        return edges.filter(roots != np.arange(len(tile)))

    tiles = tiles.select(*TILE_KEY, *TEXT_KEY, "bands", "signature")
    candidates = materialize_small(
        tiles.groupBy(*TILE_KEY).applyInArrow(filter_candidates, tiles.schema),
        "candidates",
    )
    with_texts = _with_texts(candidates, documents, *TILE_KEY)
    return materialize_small(
        with_texts.groupBy(*TILE_KEY).applyInArrow(
            build_edges, "doc_id long, root long"
        ),
        "links",
    )


def _build_candidate_matrix(tile: pa.Table, config: MinHashConfig) -> np.ndarray:
    """Return an upper triangular mask of pairs that share a band and have an estimate of at least `lowest_plausible`."""
    bands = tile["bands"].to_numpy()
    signatures = lists_to_matrix(tile["signature"]).view(np.uint64)
    pairs = np.triu(bands[:, None] & bands != 0, 1)
    batch_size = 16
    for start in range(0, len(tile), batch_size):
        estimates = config.similarity(
            signatures[start : start + batch_size, None], signatures[start:]
        )
        pairs[start : start + batch_size, start:] &= (
            estimates >= config.lowest_plausible
        )
    return pairs


def _cluster_sets(
    sets: list[np.ndarray], pairs: np.ndarray, threshold_percent: int
) -> np.ndarray:
    """Return the lowest index in each set's component under exact Jaccard similarity, skipping connected pairs."""
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    rows = offsets_to_segment_ids(lengths_to_offsets(sizes))[is_shared]
    columns = np.cumsum(counts > 1)[shingle_ids[is_shared]]
    bitmaps = np.zeros((len(sets), columns.max(initial=0) // 64 + 1), np.uint64)
    np.add.at(
        bitmaps.ravel(),
        rows * bitmaps.shape[1] + columns // 64,
        np.uint64(1) << columns.astype(np.uint64) % 64,
    )
    roots = np.arange(len(sets))
    for i in np.flatnonzero(pairs.any(axis=1)):
        candidates = np.flatnonzero(pairs[i] & (roots != roots[i]))
        overlap = np.bitwise_count(bitmaps[candidates] & bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        matches = candidates[
            100 * overlap
            >= threshold_percent * (sizes[i] + sizes[candidates] - overlap)
        ]
        if len(matches):
            merged_roots = np.append(roots[matches], roots[i])
            roots[np.isin(roots, merged_roots)] = merged_roots.min()
    return roots


def _find_unresolved_sets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the non-hub sets of neighbourhoods with several components, flagging those `outside` the hub's own."""
    with_roots = members.join(roots, col("doc_id") == col("node"), "left")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "doc_id")), "crowded-sets"
    )
    is_hub = col("set_id") == col("hub")
    hubs = with_roots.groupBy("hub").agg(
        F.max(when(is_hub, col("root"))).alias("hub_root"),
        (F.min("root") < F.max("root")).alias("is_divided"),
    )
    unresolved_hubs = broadcast_if_small(
        materialize_small(hubs.filter("is_divided"), "divided-neighbourhoods")
    )
    return (
        with_roots.filter(~is_hub)
        .join(unresolved_hubs, "hub")
        .withColumn("outside", col("root") != col("hub_root"))
    )


def _prune_isolated_sets(
    sets: DataFrame, documents: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Drop sets that share too few shingles with the others to reach the similarity threshold.

    This filter has no false negatives, and avoids all comparisons among texts that only share some boilerplate.
    """

    def explode_shingles(texts, set_ids):
        shingle_sets = config.shingle_sets(texts)
        return np.concatenate(shingle_sets).view(np.int64), np.repeat(
            set_ids.to_numpy(), [len(shingles) for shingles in shingle_sets]
        )

    texts = _with_texts(
        sets.select("set_id", *TEXT_KEY).distinct(), documents, "set_id"
    ).select("text", "set_id")
    by_shingle = map_text_chunks(
        texts, explode_shingles, "shingle long, set_id long"
    ).groupBy("shingle")
    by_shingle = by_shingle.agg(
        count("*").alias("holders"), F.min("set_id").alias("set_id")
    )
    unshared_counts = by_shingle.filter(col("holders") == 1).groupBy("set_id").count()
    n_shared = col("n_shingles") - coalesce("count", lit(0))
    can_match = 100 * n_shared >= config.threshold_percent * col("n_shingles")
    return materialize_small(
        sets.join(unshared_counts, "set_id", "left").filter(can_match), "unsettled"
    )


def _build_cross_block_tiles(unresolved: DataFrame, config: MinHashConfig) -> DataFrame:
    """Build tiles that pair every set outside the hub's component with every other set in the neighbourhood."""

    def count_blocks(condition: Column) -> Column:
        min_blocks = least(
            ceil(count_if(condition) / config.hub_block_sets), lit(SPREAD_BLOCKS)
        )
        return greatest(
            _required_block_count(condition, config.block_sets, config.block_shingles),
            min_blocks,
        )

    is_outside = col("outside")
    n_outer = col("outer")
    n_inner = col("inner")
    block_counts = unresolved.groupBy("hub").agg(
        count_blocks(is_outside).alias("outer"),
        count_blocks(~is_outside).alias("inner"),
    )
    with_counts = unresolved.join(
        broadcast_if_small(
            materialize_small(block_counts.filter(n_outer > 0), "block-counts")
        ),
        "hub",
    )
    block_id = when(is_outside, pmod(xxhash64("set_id"), n_outer)).otherwise(
        n_outer + pmod(xxhash64("set_id"), n_inner)
    )
    other_block_ids = sequence(
        lit(0), when(is_outside, n_outer + n_inner).otherwise(n_outer) - 1
    )
    paired = with_counts.withColumn("other", explode(other_block_ids))
    return paired.withColumns(
        {
            "row_block": least(block_id, "other"),
            "column_block": greatest(block_id, "other"),
        }
    )
