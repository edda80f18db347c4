"""Queued updates. Each message contains a full ledger row and may arrive late, duplicated or out of order."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, struct, when

from unspent.operators.quality import (
    flag_matching_keys,
    unknown_cards,
    with_rejection_reasons,
)
from unspent.operators.skew import prune_cards_for_batch
from unspent.schemas import LedgerSpec

# Updates for the same key are ordered by these columns; the greatest is the latest.
PRECEDENCE_COLUMNS = ("changed_at", "update_id")


def validate_updates(
    updates: DataFrame, spec: LedgerSpec, cards: DataFrame | None = None
) -> DataFrame:
    """Add rejection `reasons` to updates that have a null in any column or reference a card not in `cards`."""
    columns = spec.update_schema.fieldNames()
    checks = [(name, when(col(name).isNull(), "missing")) for name in columns]
    if cards is not None:
        updates, unknown_card_check = flag_matching_keys(
            updates,
            unknown_cards(updates, prune_cards_for_batch(updates, cards)),
            "unknown_card",
        )
        checks.append(unknown_card_check)
    return with_rejection_reasons(updates, checks).select(*columns, "reasons")


def latest_updates(updates: DataFrame, key: str) -> DataFrame:
    """Deduplicate updates, keeping the latest for each key.

    Spark applies the rank limit within each task before the shuffle, so even a hot key shuffles only
    one row per task.
    """
    latest_first = Window.partitionBy(key).orderBy(
        *(desc(name) for name in PRECEDENCE_COLUMNS)
    )
    return (
        updates.withColumn("rank", row_number().over(latest_first))
        .filter(col("rank") == 1)
        .drop("rank")
    )


def with_stored_row(
    incoming_df: DataFrame, stored_df: DataFrame, key: str
) -> DataFrame:
    """Add a `stored` struct with the matching stored row, or null if none. Both inputs must be unique on `key`."""
    return incoming_df.join(
        stored_df.select(key, struct(*stored_df.columns).alias("stored")), key, "left"
    )


def changed_rows(
    incoming_df: DataFrame, stored_df: DataFrame, spec: LedgerSpec
) -> DataFrame:
    """Return the incoming rows that change the stored ledger, with an `action` of `inserted` or `updated`."""
    joined_df = with_stored_row(
        incoming_df.select(*spec.columns), stored_df.select(*spec.columns), spec.key
    )
    stored_row = col("stored")
    action = when(stored_row.isNull(), "inserted").when(
        stored_row != struct(*spec.columns), "updated"
    )
    return joined_df.select(*spec.columns, action.alias("action")).filter(
        col("action").isNotNull()
    )


def newer_updates(incoming_df: DataFrame, stored_df: DataFrame, key: str) -> DataFrame:
    """Return the incoming updates that have a new key or are newer than the stored row for their key."""
    joined_df = with_stored_row(
        incoming_df, stored_df.select(key, *PRECEDENCE_COLUMNS), key
    )
    stored_row = col("stored")
    return joined_df.filter(
        stored_row.isNull() | (stored_row < struct(key, *PRECEDENCE_COLUMNS))
    ).drop("stored")
