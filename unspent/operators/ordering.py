"""Sorting for reports: nulls sort last, and ties are broken by key for deterministic results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, desc_nulls_last


def ascending(df: DataFrame, *columns: str) -> DataFrame:
    """Sort `df` by `columns` in ascending order."""
    return df.orderBy(*(asc_nulls_last(column) for column in columns))


def sort_descending(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Sort `df` by `measure` in descending order, breaking ties by `key`."""
    return df.orderBy(desc_nulls_last(measure), asc_nulls_last(key))


def bottom_k(df: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """Return the `k` rows with the lowest `measure`. Each partition keeps only `k` rows, avoiding a full sort."""
    return ascending(df, measure, key).limit(k)
