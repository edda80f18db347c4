"""Shared streaming job infrastructure: table and checkpoint storage, and exactly-once micro-batch processing."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from unspent.functions.months import month_start
from unspent.ledgers import Ledgers
from unspent.schemas import ISSUANCE_SPEC, LEDGER_SPECS
from unspent.sources.scratch import create_app_scratch_dir, scratch_scope
from unspent.sources.table import VersionedTable

# Number of change sets merged at each compaction tier. Tiering means each row is rewritten only a few times.
COMPACT_EVERY = 16

# PySpark starts its callback server on the first `foreachBatch` call, and that setup is not thread-safe.
_CALLBACK_SETUP_LOCK = threading.Lock()


class StreamingJob(ABC):
    """Base class for jobs that apply a stream's micro-batches to the versioned tables in `folder`.

    Micro-batches are numbered from 1. Batch `n` reads its tables as of version `n - 1` and commits version
    `n`, which a table accepts only once. When Spark replays a batch after a restart, only the tables that have
    not yet committed that version are updated. To resume, recreate the job with the same folder.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._tables: list[VersionedTable] = []

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Apply a micro-batch, advancing the tables from `version - 1` to `version`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the latest version of the job's output table."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a `trigger_interval` such as `"5 minutes"`, or with `availableNow` if omitted."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with _CALLBACK_SETUP_LOCK:
            writer = stream_df.writeStream.foreachBatch(self._process)
        return (
            writer.option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all new data since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def table(
        self,
        name: str,
        schema: StructType,
        key: str | None = None,
        order: Sequence[Column] = (),
    ) -> VersionedTable:
        """Register and return a table. The job compacts it and retains its last `COMPACT_EVERY` versions."""
        table = VersionedTable(self.spark, f"{self.folder}/{name}", schema, key, order)
        self._tables.append(table)
        return table

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if any(table.current().number > version for table in self._tables):
            raise RuntimeError(
                f"The tables in {self.folder} are ahead of its progress, so new rows would be skipped."
            )
        with scratch_scope():
            self.apply(batch_df, version)
        compaction_span = 1
        while version % (compaction_span * COMPACT_EVERY) == 0:
            compaction_span *= COMPACT_EVERY
        for table in self._tables:
            table.merge_since(version - compaction_span + 1)
            table.discard_own(table.superseded(as_of=version - COMPACT_EVERY))


class StaticCardLookup:
    """Static card data that a job joins to each micro-batch.

    The first batch of a run reads directly from the source. The second writes a one-time copy sorted by `order`,
    so from then on each batch can skip files that do not match its predicate.
    """

    def __init__(self, issuance_df: DataFrame, order: Sequence[Column]):
        self._issuance = issuance_df.select(*ISSUANCE_SPEC.columns)
        self._order = order
        self._was_read = False

    def read(self, predicate: Column) -> DataFrame:
        cards_df, self._was_read = (
            self._sorted_copy if self._was_read else self._issuance
        ), True
        return cards_df.filter(predicate)

    @cached_property
    def _sorted_copy(self) -> DataFrame:
        spark = self._issuance.sparkSession
        path = f"{create_app_scratch_dir(spark, 'sorted-cards')}/rows"
        self._issuance.orderBy(*self._order).write.parquet(path)
        return spark.read.schema(self._issuance.schema).parquet(path)


def get_month_card_sort_keys(date_col: str) -> list[Column]:
    """Return the sort keys for tables that are filtered by the month of `date_col` and by card ID."""
    return [month_start(date_col), col("card_id")]


def union_ledger_streams(streams: Ledgers) -> DataFrame:
    """Union both ledger streams so that a single job processes them in the same micro-batches."""
    cards_df, redemptions_df = (
        df.select(lit(spec.name).alias("ledger"), *spec.columns)
        for df, spec in zip(streams, LEDGER_SPECS)
    )
    return cards_df.unionByName(redemptions_df, allowMissingColumns=True)


def split_ledger_batch(batch_df: DataFrame) -> Ledgers:
    """Split a micro-batch of the unioned stream into its issuance and redemption ledgers."""
    return Ledgers(
        *(
            batch_df.filter(col("ledger") == spec.name).select(*spec.columns)
            for spec in LEDGER_SPECS
        )
    )
