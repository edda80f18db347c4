"""Load delivered feeds into the warehouse's typed ledgers, in strict or lenient mode.

A *strict* load is all-or-nothing per delivery: one invalid row rejects the whole delivery. A *lenient* load keeps
every valid row and quarantines the rest. Both validate rows with `operators.quality.validate_feed`.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, struct, when

from unspent.functions.money import value_or_zero, to_cents, to_money
from unspent.functions.parsing import typed_columns
from unspent.ledgers import Ledgers
from unspent.operators.quality import repeated_keys, validate_feed
from unspent.operators.skew import skew_aware_join
from unspent.operators.upload_structure import (
    find_malformed_lines,
    summarize_upload_structure,
)
from unspent.plans.concurrency import map_concurrently
from unspent.schemas import ISSUANCE_SPEC, LEDGER_SPECS, REDEMPTION_SPEC, LedgerSpec
from unspent.sources.csv_files import resolve_ledger_csv_path, read_csv_feed
from unspent.sources.scratch import materialize
from unspent.sources.table import VersionedTable
from unspent.sources.warehouse import Warehouse


def read_csv_feeds(spark: SparkSession, input_dir: str) -> Ledgers:
    """Read both ledgers' CSV files as feeds, materialized so that validation and loading see the same rows."""

    def read_feed(spec: LedgerSpec) -> DataFrame:
        return materialize(
            read_csv_feed(spark, resolve_ledger_csv_path(spark, input_dir, spec), spec),
            "feed",
        )

    return Ledgers(*map_concurrently(spark, read_feed, LEDGER_SPECS))


def audit_uploads(lines: DataFrame, error_table: VersionedTable) -> DataFrame:
    """Overwrite `error_table` with the malformed lines of raw uploads and return a per-file summary."""
    error_table.replace(find_malformed_lines(lines))
    return summarize_upload_structure(lines)


def load_ledgers(input_dir: str, warehouse: Warehouse, label: str = "") -> DataFrame:
    """Load the CSV files in `input_dir` in strict mode and return the load report."""
    return load_valid_deliveries(
        read_csv_feeds(warehouse.spark, input_dir), warehouse, label
    )


def load_valid_deliveries(
    feeds: Ledgers, warehouse: Warehouse, label: str = ""
) -> DataFrame:
    """Reset the warehouse, load the deliveries with no invalid rows, and return one report row per delivery.

    A redemption is also invalid if its card was not accepted. Both feeds are validated before any table is modified.
    The report is written last, and every table written is tagged with `label`.
    """
    duplicate_keys = Ledgers(
        *map_concurrently(warehouse.spark, repeated_keys, feeds, LEDGER_SPECS)
    )
    cards, card_report = _accepted_deliveries(
        feeds.issuance, ISSUANCE_SPEC, duplicate_keys.issuance
    )
    redemptions, redemption_report = _accepted_deliveries(
        feeds.redemptions, REDEMPTION_SPEC, duplicate_keys.redemptions, cards
    )
    store_ledgers(Ledgers(cards, redemptions), warehouse, label)
    warehouse.load_report.replace(
        card_report.unionByName(redemption_report), label=label
    )
    return warehouse.load_report.read()


def store_ledgers(ledgers: Ledgers, warehouse: Warehouse, label: str = "") -> None:
    """Reset the warehouse and write ledgers that are already typed and validated, cards first."""
    warehouse.reset()
    warehouse.issuance.replace(ledgers.issuance, label=label)
    warehouse.redemptions.replace(ledgers.redemptions, label=label)


def load_with_quarantine(feeds: Ledgers, warehouse: Warehouse) -> Ledgers:
    """Overwrite both ledgers with their feeds' valid rows, quarantine the rest, and return the stored ledgers."""
    cards = load_valid_rows(feeds.issuance, ISSUANCE_SPEC, warehouse)
    return Ledgers(
        cards, load_valid_rows(feeds.redemptions, REDEMPTION_SPEC, warehouse, cards)
    )


def load_valid_rows(
    feed: DataFrame,
    spec: LedgerSpec,
    warehouse: Warehouse,
    cards: DataFrame | None = None,
) -> DataFrame:
    """Overwrite a ledger with its feed's valid rows and its quarantine with the rest. Return the stored ledger."""
    is_valid = col("reasons").isNull()
    rejected_row = when(~is_valid, struct(*feed.columns)).alias("set_aside")
    validated_df = materialize(
        validate_feed(feed, spec, cards).select("parsed", "reasons", rejected_row),
        "reviewed",
    )
    warehouse.feed_quarantine(spec).replace(
        validated_df.filter(~is_valid).select("set_aside.*", "reasons")
    )
    ledger = warehouse.ledger(spec)
    ledger.replace(validated_df.filter(is_valid).select("parsed.*"))
    return ledger.read()


def _accepted_deliveries(
    feed: DataFrame,
    spec: LedgerSpec,
    duplicate_keys: DataFrame,
    cards: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted deliveries' typed rows and a report on all deliveries. Only the counts are materialized."""
    deliveries = materialize(
        _validate_deliveries(validate_feed(feed, spec, cards, duplicate_keys), spec),
        "deliveries",
    )
    is_accepted = col("is_accepted")
    report = deliveries.select(
        lit(spec.name).alias("ledger"),
        "delivery_id",
        "rows_read",
        "rows_bad",
        value_or_zero(is_accepted, "rows_read").alias("rows_loaded"),
        to_money(value_or_zero(is_accepted, "cents")).alias("amount_loaded"),
    )
    rejected_ids = deliveries.filter(~is_accepted).select("delivery_id")
    return (
        skew_aware_join(feed, rejected_ids, "delivery_id", "left_anti").select(
            *typed_columns(spec)
        ),
        report,
    )


def _validate_deliveries(validated_df: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Compute `rows_read`, `rows_bad`, `cents` and `is_accepted` for each delivery.

    An invalid row whose delivery ID is its file path could belong to any delivery in that file, so all are rejected.
    """
    delivery_id = col("delivery_id")
    file = col("file") if "file" in validated_df.columns else delivery_id
    agg_exprs = {
        "rows_read": count("*"),
        "rows_bad": count("reasons"),
        "cents": F.sum(to_cents(col("parsed")[spec.amount])),
    }
    invalidates_file = (col("rows_bad") > 0) & (delivery_id == col("file"))
    is_accepted = (F.sum("rows_bad") == 0) & ~bool_or("is_spoiled")
    return (
        validated_df.groupBy(delivery_id, file.alias("file"))
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumn(
            "is_spoiled", F.max(invalidates_file).over(Window.partitionBy("file"))
        )
        .groupBy(delivery_id)
        .agg(
            is_accepted.alias("is_accepted"),
            *(F.sum(name).alias(name) for name in agg_exprs)
        )
    )
