"""Bucket the ledgers by card so that a series of analyses, such as a month-end close, shuffles only once."""

from pyspark.sql import SparkSession

from unspent.ledgers import Ledgers
from unspent.operators.lifecycle import monthly_entries
from unspent.schemas import ISSUANCE_SPEC

_TABLES = ("cards", "monthly_entries")


def save_bucketed_ledgers(
    ledgers: Ledgers, prefix: str, output_dir: str, buckets: int
) -> Ledgers:
    """Save the cards and their `monthly_entries` as new catalog tables `<prefix>_cards` and `<prefix>_monthly_entries`.

    Both are bucketed by card, so joins and windows in the mart and all balance analyses need no shuffle.
    Netting by month first keeps a pooled card from skewing its bucket. As a result, transaction-level
    analyses, such as statements or usage counts, still need the original ledgers.
    """
    dfs = (
        ledgers.issuance.select(*ISSUANCE_SPEC.columns),
        monthly_entries(ledgers.redemptions),
    )
    for table, df in zip(_TABLES, dfs):
        bucket_aligned_df = df.repartition(buckets, "card_id")
        writer = bucket_aligned_df.write.bucketBy(buckets, "card_id").sortBy("card_id")
        writer.saveAsTable(
            f"{prefix}_{table}", format="parquet", path=f"{output_dir}/{table}"
        )
    return read_bucketed_ledgers(ledgers.issuance.sparkSession, prefix)


def read_bucketed_ledgers(spark: SparkSession, prefix: str) -> Ledgers:
    """Read the tables that `save_bucketed_ledgers` saved under `prefix`."""
    return Ledgers(*(spark.table(f"{prefix}_{table}") for table in _TABLES))


def drop_bucketed_tables(spark: SparkSession, prefix: str) -> None:
    """Drop the bucketed tables from the catalog without deleting their data files."""
    for table in _TABLES:
        spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": f"{prefix}_{table}"})
