"""Joins that handle skewed join keys.

Most jobs avoid skew by aggregating before the join. These helpers are for jobs that must keep every row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc

SAMPLE_FRACTION = 0.01
# Keys with fewer rows than this do not cause significant skew.
MIN_HOT_ROWS = 5_000
# Any key outside the 500 most frequent accounts for at most 0.2% of the rows.
MAX_HOT_KEYS = 500


def find_hot_keys(
    df: DataFrame, key: str, fraction: float, min_rows: float, limit: int
) -> list:
    """Return up to `limit` values of `key` with at least `min_rows` rows, estimated by sampling `fraction` of `df`."""
    key_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_key_counts = key_counts.filter(col("count") >= min_rows * fraction)
    return [row[key] for row in hot_key_counts.orderBy(desc("count"), key).take(limit)]


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    source: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df`, which must be unique on `key`. `how` must be `inner` or a left join type.

    A small lookup table is broadcast. Otherwise hot keys are found by sampling, and only their lookup rows (at most
    `MAX_HOT_KEYS`) are broadcast while the remaining rows are shuffled. Sampling never affects the result.
    If `df` is expensive to compute, pass the `source` of its keys to sample that instead.
    """
    sample_source = df if source is None else source
    if _is_broadcastable(lookup_df):
        joined_df = df.join(broadcast(lookup_df), key, how)
    elif hot_keys := find_hot_keys(
        sample_source, key, SAMPLE_FRACTION, MIN_HOT_ROWS, MAX_HOT_KEYS
    ):
        is_hot_key = _null_safe_isin(col(key), hot_keys)
        hot_joined_df = df.filter(is_hot_key).join(
            broadcast(lookup_df.filter(is_hot_key)), key, how
        )
        joined_df = (
            df.filter(~is_hot_key).join(lookup_df, key, how).unionByName(hot_joined_df)
        )
    else:
        joined_df = df.join(lookup_df, key, how)
    return joined_df.select(*df.columns, *joined_df.columns[len(df.columns) :])


def prune_cards_for_batch(batch: DataFrame, cards: DataFrame) -> DataFrame:
    """Filter `cards` to those referenced by `batch`, if its set of card IDs is small enough to broadcast.

    Spark cannot broadcast the preserved side of an outer join, so without this a small batch would shuffle
    every card. A large batch needs that shuffle anyway.
    """
    card_ids = batch.select("card_id").distinct()
    return (
        cards.join(broadcast(card_ids), "card_id", "left_semi")
        if _is_broadcastable(card_ids)
        else cards
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's estimate of the size is within `spark.sql.autoBroadcastJoinThreshold`."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _null_safe_isin(column: Column, values: list) -> Column:
    """Like `isin`, but never null, so every row matches either the predicate or its negation."""
    is_in_values = column.isin([value for value in values if value is not None])
    return (
        column.isNull() | is_in_values
        if None in values
        else column.isNotNull() & is_in_values
    )
