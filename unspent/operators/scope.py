"""Pushdown predicates that limit a scan to the stored rows relevant to a batch.

Joining with the batch would find the same rows, but needs a full scan. These predicates use literals, so Parquet
statistics can skip files, row groups and pages when the table is sorted by the filtered columns.
"""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, isnull, lit, pmod, xxhash64

from unspent.functions.months import month_date, month_number
from unspent.ledgers import expiry_age

MAX_RANGES = 32


class BatchSummary(NamedTuple):
    """A batch's row count (`size`) and a few `rows` that yield the same `unexpired_card_predicate` as the batch."""

    size: int
    rows: DataFrame


def summarize_batch(transactions: DataFrame) -> BatchSummary:
    """Summarize a batch in one pass. The summary's size is bounded by `MAX_RANGES` and the number of months."""
    row_count, key_bounds, months = 0, [], set()
    agg_exprs = (
        F.count("*"),
        F.min("card_id"),
        F.max("card_id"),
        collect_set(month_number("redemption_date")),
    )
    for _, count, low, high, bucket_months in (
        transactions.groupBy(_hash_bucket("card_id")).agg(*agg_exprs).collect()
    ):
        row_count += count
        key_bounds += [low, high]
        months.update(bucket_months)
    card_months = transactions.sparkSession.range(1, numPartitions=1).select(
        explode(lit(key_bounds).cast("array<string>")).alias("card_id"),
        explode(lit(sorted(months)).cast("array<int>")).alias("month"),
    )
    return BatchSummary(
        row_count,
        card_months.select("card_id", month_date("month").alias("redemption_date")),
    )


def key_predicate(batch: DataFrame, key: str) -> Column:
    """Build a predicate matching null and every `key` in the batch: exact keys if few, otherwise covering ranges."""
    bucket_bounds = (
        batch.groupBy(_hash_bucket(key)).agg(F.min(key), F.max(key)).collect()
    )
    ranges = _merge_ranges(
        [(low, high) for _, low, high in bucket_bounds if low is not None]
    )
    return reduce(
        or_, (col(key).between(low, high) for low, high in ranges), isnull(key)
    )


def collect_batch_months(batch: DataFrame, date_col: Column | str) -> list[int]:
    """Collect the batch's distinct month numbers. The result size is bounded by the batch's date range."""
    return [
        month
        for (month,) in batch.select(month_number(date_col))
        .dropna()
        .distinct()
        .collect()
    ]


def month_predicate(
    date_col: str, months: list[int], before: int = 0, after: int = 0
) -> Column:
    """Build a predicate matching dates up to `before` months earlier or `after` months later than any of `months`."""
    ranges = _merge_ranges([(month - before, month + after + 1) for month in months])
    predicates = (
        (col(date_col) >= month_date(lit(low)))
        & (col(date_col) < month_date(lit(high)))
        for low, high in ranges
    )
    return reduce(or_, predicates, lit(False))


def unexpired_card_predicate(transactions: DataFrame, lifetime: int) -> Column:
    """Build a `card_id` and `issuance_date` predicate covering every card with a transaction during its lifetime."""
    months = collect_batch_months(transactions, "redemption_date")
    return month_predicate(
        "issuance_date", months, before=expiry_age(lifetime)
    ) & key_predicate(transactions, "card_id")


def _hash_bucket(key: str) -> Column:
    return pmod(xxhash64(key), MAX_RANGES)


def _merge_ranges(ranges: list[tuple]) -> list[tuple]:
    """Merge `ranges` into at most `MAX_RANGES` non-overlapping ranges that cover them all."""
    merged = []
    for low, high in sorted(ranges):
        if merged and (low <= merged[-1][1] or len(merged) == MAX_RANGES):
            merged[-1] = (merged[-1][0], max(high, merged[-1][1]))
        else:
            merged.append((low, high))
    return merged
