"""Partition sizing that keeps the data volume per task constant as the ledgers grow.

Spark sizes tasks by compressed bytes, but ledger rows are many times larger when sorted or aggregated per card.
"""

from pyspark.sql import DataFrame

STORED_BYTES_PER_TASK = 8 << 20
# Spark's default size estimate for a table without statistics.
_UNKNOWN_SIZE = 2**63 - 1


def repartition_by_size(df: DataFrame, key: str, *join_dfs: DataFrame) -> DataFrame:
    """Repartition `df` by `key`, deriving the partition count from the source table sizes of `df` and `join_dfs`.

    This replaces the join's own shuffle. Small or bucketed tables are not repartitioned.
    """
    num_partitions = estimate_partition_count(df, *join_dfs)
    return df.repartition(num_partitions, key) if num_partitions else df


def estimate_partition_count(*dfs: DataFrame) -> int | None:
    """Estimate a partition count from the source tables of `dfs`. Return None if they are small or any is bucketed."""
    tables = [table for df in dfs for table in _leaf_relations(df)]
    sizes = (int(str(table.stats().sizeInBytes())) for table in tables)
    num_partitions = (
        sum(size for size in sizes if size < _UNKNOWN_SIZE) // STORED_BYTES_PER_TASK
    )
    if num_partitions <= dfs[0].sparkSession.sparkContext.defaultParallelism or any(
        map(_is_bucketed, tables)
    ):
        return None
    return num_partitions


def _leaf_relations(df: DataFrame) -> list:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _is_bucketed(table) -> bool:
    is_in_catalog = (
        table.nodeName() == "LogicalRelation" and table.catalogTable().isDefined()
    )
    return is_in_catalog and table.catalogTable().get().bucketSpec().isDefined()
