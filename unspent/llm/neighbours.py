"""Approximate search for the greatest inner products, with hash-prefix forests.

Each tree is a sorted array of long hash strings, whose bits say on which side of random hyperplanes a vector lies. The
longer the prefix that two vectors share, the smaller their angle is likely to be. A query descends every tree to its
longest match. Then all trees ascend together, a bit at a time, until enough candidates are gathered for exact scoring.

Rows are dealt into shards of bounded size by a hash of their id, so that a crowd of equal vectors spreads out too. Each
shard has its own forest, every block of queries visits every shard, and the shards' best rows are merged.
"""

from bisect import bisect_left
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from unspent.llm.arrays import lists_to_matrix, concat_ranges
from unspent.llm.tasks import ship_library
from unspent.sources.scratch import materialize

# A key is the tree's number in one byte and then the hash string, so one sorted array holds a whole forest.
HASH_BITS = 56
MAX_TREES = 256
ROWS_PER_STEP, SCORES_PER_STEP = 256, 1024


@dataclass(frozen=True)
class ForestSearchConfig:
    """The size of the forests, and how far they are searched.

    How many candidates a good answer takes depends on the data: few if it is clustered, a large share if it is not. So
    each shard measures its recall on `probe_queries` queries against brute force, and gathers as many candidates for
    all queries as those needed to reach `target_recall`. A row counts by its chance to be in the merged result, so the
    more shards there are, the less of each is searched.
    """

    trees: int = 96
    target_recall: float = 0.96
    probe_queries: int = 64
    shard_rows: int = 32_768
    block_queries: int = 16_384

    def __post_init__(self):
        if not 1 <= self.trees <= MAX_TREES:
            raise ValueError(f"trees must be between 1 and {MAX_TREES}.")


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    search: ForestSearchConfig = ForestSearchConfig(),
) -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id` and `score` of the `k` rows found nearest to each query, or all if fewer.

    Both inputs have `vec_id` and `embedding`. The score is the exact inner product in double precision, and ties go
    to the smaller id. A query never finds the row with its own id, nor a vector of another length. Rows with a null id,
    or whose vector is null, empty, zero or has a null or non-finite component, take no part. Of rows that share an id,
    the greatest vector counts. If either input is empty, so is the result.
    """

    def searched(shard: pa.Table, block: pa.Table) -> pa.Table:
        columns = (
            _search_shard(shard, block, chances, search)
            if len(shard) and len(block)
            else [[], [], []]
        )
        return pa.table(
            columns,
            pa.schema(
                {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
            ),
        )

    def dealt(rows: DataFrame, own: str, other: str):
        placed = rows.withColumns(
            {"length": size("embedding"), own: pmod(xxhash64("vec_id"), parts[own])}
        )
        everywhere = explode(sequence(lit(0).cast("long"), lit(parts[other] - 1)))
        return placed.withColumn(other, everywhere).groupBy("length", "shard", "block")

    ship_library(vectors.sparkSession)
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)
    parts = {
        "shard": max(1, ceil(vectors.count() / search.shard_rows)),
        "block": max(1, ceil(queries.count() / search.block_queries)),
    }
    chances = compute_top_k_probabilities(k, parts["shard"])
    cells = dealt(vectors, "shard", "block").cogroup(dealt(queries, "block", "shard"))
    found = cells.applyInArrow(searched, "query_id long, vec_id long, score double")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def compute_top_k_probabilities(k: int, shards: int) -> np.ndarray:
    """For each of a shard's `k` best rows, the chance that it is among the `k` best of all shards.

    Rows are dealt at random, so the number of those that fall to one shard is binomial.
    """
    counts = np.ones(1)
    for _ in range(k):
        counts = np.convolve(counts, [1 - 1 / shards, 1 / shards])
    return counts[:0:-1].cumsum()[::-1]


class LSHForest:
    """The hash-prefix trees of some vectors.

    A further component brings all vectors to the same length, and is 0 for a query. The smallest angle then belongs
    to the greatest inner product.
    """

    def __init__(self, vectors: np.ndarray, trees: int):
        self._trees, self._size = trees, len(vectors)
        self._planes = np.random.default_rng(0).standard_normal(
            (vectors.shape[1] + 1, trees * HASH_BITS), np.float32
        )
        scaled = vectors / np.abs(vectors).max()
        squares = (scaled**2).sum(axis=1)
        self._keys = self._hash(
            np.column_stack((scaled, np.sqrt(squares.max() - squares)))
        ).T.copy()
        self._rows = np.concatenate(
            [tree.argsort().astype(np.int32) for tree in self._keys]
        )
        self._keys.sort()
        self._keys = self._keys.ravel()

    def query_keys(self, queries: np.ndarray) -> np.ndarray:
        """One row per query, with its key in each tree."""
        return self._hash(
            np.pad(
                queries / np.abs(queries).max(axis=1, keepdims=True), ((0, 0), (0, 1))
            )
        )

    def candidates(self, keys: np.ndarray, wanted: int) -> np.ndarray:
        """The sorted rows under the longest prefixes of a query's `keys` that give `wanted` rows, or all rows."""

        def under(free_bits: int) -> tuple[np.ndarray, np.ndarray]:
            tail = np.uint64((1 << free_bits) - 1)
            return self._keys.searchsorted(keys & ~tail), self._keys.searchsorted(
                keys | tail, side="right"
            )

        def entries(free_bits: int) -> int:
            starts, ends = under(free_bits)
            return (ends - starts).sum()

        lows = highs = self._keys.searchsorted(keys)
        closest = min(
            (self._keys.take(lows + side, mode="clip") ^ keys).min() for side in (-1, 0)
        )
        levels = range(int(closest).bit_length(), HASH_BITS)
        is_found = np.zeros(self._size, bool)
        # The levels that hold too few rows even with repeats are climbed in one step.
        for wider in map(under, levels[bisect_left(levels, wanted, key=entries) :]):
            starts, ends = np.concatenate((wider[0], highs)), np.concatenate(
                (lows, wider[1])
            )
            is_found[self._rows.take(concat_ranges(starts, ends - starts))] = True
            if np.count_nonzero(is_found) >= wanted:
                return np.flatnonzero(is_found)
            lows, highs = wider
        return np.arange(self._size)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        keys = np.zeros((len(vectors), self._trees, 8), np.uint8)
        keys[:, :, -1] = np.arange(self._trees)
        for start in range(0, len(vectors), ROWS_PER_STEP):
            sides = (
                vectors[start : start + ROWS_PER_STEP].astype(np.float32) @ self._planes
                > 0
            )
            keys[start : start + ROWS_PER_STEP, :, :-1] = np.packbits(sides).reshape(
                len(sides), self._trees, -1
            )
        return keys.view("<u8")[:, :, 0]


class ExactRanker:
    """The exact order of some vectors by their inner product with a query.

    Single precision, which moves half the bytes, first rules out the rows that trail by more than it can be in error.
    """

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._coarse = (vectors / np.abs(vectors).max()).astype(np.float32)
        self._error = (
            (vectors.shape[1] + 2)
            * np.finfo(np.float32).eps
            * np.linalg.norm(self._coarse, axis=1).max()
        )

    def best(self, query: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
        """The `k` best of the sorted `rows`, best first and with ties to the earlier row."""
        if len(rows) > k:
            coarse = (query / np.abs(query).max()).astype(np.float32)
            rough = np.concatenate(
                [self._coarse.take(step, 0) @ coarse for step in _split_batches(rows)]
            )
            rows = rows[
                rough
                >= np.partition(rough, -k)[-k]
                - 2 * self._error * np.linalg.norm(coarse)
            ]
        scores = np.concatenate(
            [
                np.einsum("rd,d->r", self._vectors.take(step, 0), query)
                for step in _split_batches(rows)
            ]
        )
        return rows[np.argsort(-scores, kind="stable")[:k]]


def _split_batches(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + SCORES_PER_STEP]
        for start in range(0, max(1, len(rows)), SCORES_PER_STEP)
    ]


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    vector = col("embedding")
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    usable = rows.filter(
        col("vec_id").isNotNull() & is_finite & exists(vector, lambda value: value != 0)
    )
    one_each = usable.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("embedding")
    )
    return materialize(one_each, "vectors")


def _search_shard(
    shard: pa.Table, block: pa.Table, chances: np.ndarray, search: ForestSearchConfig
) -> list[np.ndarray]:
    (ids, vectors), (query_ids, queries) = _to_sorted_arrays(shard), _to_sorted_arrays(
        block
    )
    forest = LSHForest(vectors, search.trees)
    ranking = ExactRanker(vectors)
    k = len(chances)
    keys = forest.query_keys(queries)

    def best(query: int, rows: np.ndarray) -> np.ndarray:
        return ranking.best(queries[query], rows[ids.take(rows) != query_ids[query]], k)

    def found(query: int, wanted: int) -> np.ndarray:
        return best(query, forest.candidates(keys[query], wanted))

    def recall(wanted: int) -> float:
        hits = np.concatenate(
            [
                np.isin(rows, forest.candidates(keys[query], wanted))
                for query, rows in exact.items()
            ]
        )
        weights = np.concatenate([chances[: len(rows)] for rows in exact.values()])
        return np.average(hits, weights=weights) if len(hits) else 1

    probes = np.random.default_rng(0).permutation(len(queries))[: search.probe_queries]
    exact, wanted = {query: best(query, np.arange(len(ids))) for query in probes}, 4 * (
        k + 1
    )
    while wanted < len(ids) and recall(wanted) < search.target_recall:
        wanted += wanted // 2
    results = [found(query, wanted) for query in range(len(queries))]
    scores = [
        (vectors[rows] * query).cumsum(axis=1)[:, -1].copy()
        for rows, query in zip(results, queries)
    ]
    return [
        np.repeat(query_ids, [len(rows) for rows in results]),
        ids[np.concatenate(results)],
        np.concatenate(scores),
    ]


def _to_sorted_arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = rows.sort_by("vec_id")
    return rows["vec_id"].to_numpy(), lists_to_matrix(rows["embedding"]).astype(
        np.float64
    )
