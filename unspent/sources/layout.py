"""A ledger storage layout optimized for lookups: partitioned by month and sorted by lookup key.

This replaces database indexes. Date range queries use partition pruning, and customer or card lookups
use the min/max statistics that Parquet records for each row group and page.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from unspent.functions.money import to_cents, to_money
from unspent.functions.months import month_start
from unspent.schemas import DATE, LedgerSpec, build_schema
from unspent.sources.versions import VersionedDirectory

MONTH_COLUMN = "ledger_month"


class MonthlyPartitionLayout:
    """A single ledger stored under `root`, partitioned by month."""

    def __init__(self, spark: SparkSession, root: str, spec: LedgerSpec):
        self.spec = spec
        self.folder = VersionedDirectory(spark, f"{root}/{spec.name}")

    def write(self, ledger: DataFrame) -> None:
        """Replace the stored data with the rows of `ledger`."""
        # Ending the range partitioning on the primary key spreads a skewed month, or even one hot card, across tasks.
        sort_cols = [MONTH_COLUMN, self.spec.lookup_key, self.spec.key]
        df = ledger.withColumn(MONTH_COLUMN, month_start(self.spec.date))
        writer = (
            df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .write.partitionBy(MONTH_COLUMN)
        )
        self.folder.publish(writer.mode("append").parquet)

    def read(self) -> DataFrame:
        """Read all rows, including the `ledger_month` partition column."""
        schema = build_schema(self.spec.posted_schema, **{MONTH_COLUMN: DATE})
        return self.folder.spark.read.schema(schema).parquet(self.folder.current().path)

    def between(self, start_date: datetime.date, end_date: datetime.date) -> DataFrame:
        """Return the rows dated from `start_date` to `end_date`, inclusive."""
        partition_filter = col(MONTH_COLUMN).between(
            start_date.replace(day=1), end_date
        )
        return self.read().filter(
            partition_filter & col(self.spec.date).between(start_date, end_date)
        )

    def find(self, lookup_key: str) -> DataFrame:
        """Return the rows matching `lookup_key`: a customer's cards or a card's transactions."""
        return self.read().filter(col(self.spec.lookup_key) == lookup_key)


def summarize_partitions(layout_df: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Return the row count, total amount and lookup key statistics for each monthly partition."""
    key = spec.lookup_key
    per_key_df = layout_df.groupBy(MONTH_COLUMN, key).agg(
        count("*").alias("rows"), F.sum(to_cents(spec.amount)).alias("cents")
    )
    return per_key_df.groupBy(MONTH_COLUMN).agg(
        F.sum("rows").alias("row_count"),
        to_money(F.sum("cents")).alias("amount"),
        count(key).alias("lookup_keys"),
        F.min(key).alias("min_key"),
        F.max(key).alias("max_key"),
    )
