"""Skew-resistant running aggregates over each card's transactions.

A window partitioned by card would sort all rows of a pooled card in one task. Instead, a skewed card's rows
are split into consecutive *blocks* that are aggregated in parallel, and each block is then combined with the
aggregate of the preceding blocks. All other cards are left unsplit, in block 0.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from unspent.sources.scratch import materialize

# Enough blocks per shuffle partition for uneven block sizes to average out.
BLOCKS_PER_PARTITION = 32
MIN_BLOCK_ROWS = 1_000
# Bounds every broadcast in this module: there are at most twice this many split points.
MAX_BLOCKS = 65_536


class RunningAggregate(NamedTuple):
    """A running aggregate's input, aggregate function, merge function, and whether it includes the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    includes_own: bool = True


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda offset, block_sum: zeroifnull(offset) + block_sum
    )


def running_max(value: Column, includes_own: bool = True) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest, includes_own)


class CardBlocks:
    """Splits `transactions` into blocks by the `order` columns, which must be unique within a card.

    `rows` is `transactions` with a `block` column added. It may be filtered and joined before `accumulate`.
    `size` is the row count of `transactions`, if already known.
    """

    def __init__(
        self,
        transactions: DataFrame,
        order: list[str],
        min_block_rows: int = MIN_BLOCK_ROWS,
        size: int | None = None,
    ):
        num_partitions = int(
            transactions.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_blocks = min(BLOCKS_PER_PARTITION * num_partitions, MAX_BLOCKS)
        self._order = order
        self._max_cuts = 2 * num_blocks - 1
        positioned_df = transactions.withColumn("position", struct(*order))
        self._cuts = broadcast(
            self._choose_cuts(positioned_df, num_blocks, min_block_rows, size)
        )
        self.rows = self._assign_blocks(positioned_df).drop("position")

    def with_cards(self, cards: DataFrame) -> DataFrame:
        """Join `rows` to `cards` on card and block, so that `accumulate` can reuse the same shuffle."""
        split_points = col("cuts")
        block_ids = when(split_points.isNull(), array(lit(0))).otherwise(
            sequence(lit(1), F.size(split_points) + 1)
        )
        replicated_cards = (
            cards.join(self._cuts, "card_id", "left")
            .withColumn("block", explode(block_ids))
            .drop("cuts")
        )
        return replicated_cards.join(self.rows, ["card_id", "block"])

    def accumulate(
        self, df: DataFrame, store: bool = False, **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add each of `aggregates` to `df`, computed over the card's rows up to the current row.

        This takes two passes over `df`. With `store`, it is computed once and materialized between passes, which is
        worthwhile if it is a small subset of the transactions. The aggregates must then use new column names.
        """

        def aggregate_within_block(agg: RunningAggregate) -> Column:
            block_window = Window.partitionBy("card_id", "block").orderBy(*self._order)
            frame_end = Window.currentRow if agg.includes_own else -1
            return agg.aggregate(agg.value).over(
                block_window.rowsBetween(Window.unboundedPreceding, frame_end)
            )

        partial_df = df.withColumns(
            {name: aggregate_within_block(agg) for name, agg in aggregates.items()}
        )
        if store:
            df = partial_df = materialize(partial_df, "block-totals")
        preceding_window = (
            Window.partitionBy("card_id")
            .orderBy("block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offset_cols = (
            agg.aggregate(col(name)).over(preceding_window).alias(name)
            for name, agg in aggregates.items()
        )
        block_offsets = (
            df.filter(col("block") > 0)
            .groupBy("card_id", "block")
            .agg(
                *(
                    agg.aggregate(agg.value).alias(name)
                    for name, agg in aggregates.items()
                )
            )
            .select("card_id", "block", struct(*offset_cols).alias("carried"))
        )
        return (
            partial_df.join(broadcast(block_offsets), ["card_id", "block"], "left")
            .withColumns(
                {
                    name: agg.combine(col("carried")[name], col(name))
                    for name, agg in aggregates.items()
                }
            )
            .drop("carried", "block")
        )

    def _choose_cuts(
        self, df: DataFrame, num_blocks: int, min_block_rows: int, size: int | None
    ) -> DataFrame:
        """Return sorted split points for each card that is large enough to be sampled more than once.

        Sampling is hash-based, so the split points are deterministic across evaluations and retries. They only
        affect how the work is distributed, never the aggregate values.
        """
        if size is None:
            rows_per_block = df.agg(
                greatest(floor(count("*") / num_blocks), lit(min_block_rows))
            ).scalar()
        else:
            rows_per_block = lit(max(size // num_blocks, min_block_rows))
        return (
            df.select(
                "card_id", "position", xxhash64("card_id", *self._order).alias("draw")
            )
            .filter(pmod("draw", rows_per_block) == 0)
            .orderBy("draw", "card_id", "position")
            .limit(self._max_cuts)
            .groupBy("card_id")
            .agg(sort_array(collect_list("position")).alias("cuts"))
            .filter(F.size("cuts") > 1)
        )

    def _assign_blocks(self, df: DataFrame) -> DataFrame:
        """Assign each row a 1-based block by binary search over its card's split points, or 0 if there are none."""
        split_points = col("cuts")
        block = col("block")
        df = df.join(self._cuts, "card_id", "left").withColumn(
            "block", split_points.isNotNull().cast("int")
        )
        # Unrolled because a higher-order function would fall back from codegen and copy the split points per row.
        for power in reversed(range(self._max_cuts.bit_length())):
            is_past_split = get(split_points, block + (2**power - 2)) <= col("position")
            df = df.withColumn(
                "block", when(is_past_split, block + 2**power).otherwise(block)
            )
        # The explode prevents predicate pushdown on `block`, which would expand the search steps exponentially.
        return df.withColumn("block", explode(array(block))).drop("cuts")
