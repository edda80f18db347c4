"""Warehouse tables for a single card program."""

from pyspark.sql import SparkSession

from unspent.ledgers import Ledgers
from unspent.schemas import (
    CARD_HISTORY_SCHEMA,
    CONVERTED_MART_SPEC,
    ISSUANCE_SPEC,
    JOURNAL_SPEC,
    LEDGER_SPECS,
    LONG,
    MART_SPEC,
    REDEMPTION_SPEC,
    TEXT,
    TOTAL_TYPE,
    UPLOAD_LINE_SCHEMA,
    LedgerSpec,
    build_schema,
)
from unspent.sources.scratch import create_scratch_dir
from unspent.sources.table import VersionedTable
from unspent.sources.versions import EMPTY

LOAD_REPORT_SCHEMA = build_schema(
    ledger=TEXT,
    delivery_id=TEXT,
    rows_read=LONG,
    rows_bad=LONG,
    rows_loaded=LONG,
    amount_loaded=TOTAL_TYPE,
)
REJECTED_RECORD_SCHEMA = build_schema(
    ledger=TEXT, record_id=TEXT, record=TEXT, reasons=TEXT
)


class Warehouse:
    """Both ledgers, their derived tables and rejected input records, each a `VersionedTable` under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.issuance = self.ledger(ISSUANCE_SPEC)
        self.redemptions = self.ledger(REDEMPTION_SPEC)
        self.mart = VersionedTable(
            spark, f"{self.root}/{MART_SPEC.name}", MART_SPEC.schema
        )
        self.load_report = VersionedTable(
            spark, f"{self.root}/load_report", LOAD_REPORT_SCHEMA
        )
        self.converted_mart = VersionedTable(
            spark, f"{self.root}/{CONVERTED_MART_SPEC.name}", CONVERTED_MART_SPEC.schema
        )
        self.journal = VersionedTable(
            spark, f"{self.root}/{JOURNAL_SPEC.name}", JOURNAL_SPEC.schema
        )
        self.card_history = VersionedTable(
            spark, f"{self.root}/card_history", CARD_HISTORY_SCHEMA
        )
        self.upload_faults = VersionedTable(
            spark,
            f"{self.root}/upload_faults",
            build_schema(UPLOAD_LINE_SCHEMA, fault=TEXT),
        )
        self.publication_refusals = VersionedTable(
            spark, f"{self.root}/publication_refusals", REJECTED_RECORD_SCHEMA
        )

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open a loaded warehouse or raise, so a mistyped path is not mistaken for a program with no cards."""
        warehouse = cls(spark, root)
        if any(
            table.current().kind == EMPTY
            for table in (warehouse.issuance, warehouse.redemptions)
        ):
            raise FileNotFoundError(f"No load into {root} has finished.")
        return warehouse

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse, deleted when the enclosing `scratch_scope` (or else the application) exits."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def ledger(self, spec: LedgerSpec) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/{spec.name}", spec.schema, spec.key
        )

    def feed_quarantine(self, spec: LedgerSpec) -> VersionedTable:
        """Return the table of feed rows quarantined by the latest lenient load, as strings with rejection reasons."""
        schema = build_schema(spec.text_schema, delivery_id=TEXT, reasons=TEXT)
        return VersionedTable(
            self.spark, f"{self.root}/{spec.name}_feed_quarantine", schema
        )

    def update_quarantine(self, spec: LedgerSpec) -> VersionedTable:
        """Return the table of rejected queue updates, deduplicated and with rejection reasons."""
        schema = build_schema(spec.update_schema, reasons=TEXT)
        return VersionedTable(
            self.spark, f"{self.root}/{spec.name}_update_quarantine", schema
        )

    def tables(self) -> dict[str, VersionedTable]:
        """Return all tables, keyed by name."""
        tables = [
            table for table in vars(self).values() if isinstance(table, VersionedTable)
        ]
        for spec in LEDGER_SPECS:
            tables += [self.feed_quarantine(spec), self.update_quarantine(spec)]
        return {table.name: table for table in tables}

    def ledgers(self) -> Ledgers:
        """Read the current rows of both ledgers."""
        return Ledgers(self.issuance.read(), self.redemptions.read())

    def reset(self) -> None:
        """Truncate the mart and both ledgers in reverse dependency order."""
        for table in (self.mart, self.redemptions, self.issuance):
            table.clear()

    def register_views(self) -> None:
        """Register each table's current rows as a temporary view with the table's name."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)
