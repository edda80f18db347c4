"""Helpers for unioning DataFrames that have the same columns."""

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from unspent.ledgers import Ledgers
from unspent.schemas import LEDGER_SPECS, LedgerSpec


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_per_ledger(
    ledgers: Ledgers, transform: Callable[[DataFrame, LedgerSpec], DataFrame]
) -> DataFrame:
    """Apply `transform` to each ledger and union the results, with the ledger name in a leading `ledger` column."""
    return union_all(
        transform(df, spec).select(lit(spec.name).alias("ledger"), "*")
        for df, spec in zip(ledgers, LEDGER_SPECS)
    )
