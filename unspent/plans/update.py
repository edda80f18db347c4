"""Apply queued updates to the stored ledgers, writing only the changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from unspent.ledgers import LIFETIME_MONTHS
from unspent.operators.frames import union_all
from unspent.operators.history import card_versions
from unspent.operators.scope import key_predicate
from unspent.operators.updates import changed_rows, latest_updates, validate_updates
from unspent.plans.build import LedgerSubsets, refresh_mart
from unspent.schemas import ISSUANCE_SPEC, REDEMPTION_SPEC, LedgerSpec
from unspent.sources.scratch import materialize
from unspent.sources.table import KeyFilteredView, VersionedTable
from unspent.sources.warehouse import Warehouse


def accept_updates(
    updates: DataFrame,
    spec: LedgerSpec,
    quarantine: VersionedTable,
    cards: DataFrame | None,
    version: int | None = None,
) -> DataFrame:
    """Append rejected updates to `quarantine`, skipping duplicates, and return the latest valid update per key."""
    validated_df = validate_updates(updates, spec, cards)
    is_accepted = col("reasons").isNull()
    quarantined_df = quarantine.read().filter(key_predicate(updates, "update_id"))
    quarantine.add(validated_df.filter(~is_accepted).subtract(quarantined_df), version)
    return latest_updates(validated_df.filter(is_accepted).drop("reasons"), spec.key)


def apply_updates(
    updates: DataFrame,
    spec: LedgerSpec,
    warehouse: Warehouse,
    cards: DataFrame | None = None,
    excerpt: KeyFilteredView | None = None,
) -> DataFrame:
    """Upsert queued updates into a ledger and return the `inserted` and `updated` rows.

    If `cards` is given, each update must reference one of them. The upsert is idempotent and never deletes rows.
    If given, `excerpt` is scanned instead of the full ledger and must cover all keys in `updates`.
    """
    ledger = warehouse.ledger(spec)
    incoming_df = accept_updates(
        updates, spec, warehouse.update_quarantine(spec), cards
    )
    changes = materialize(
        changed_rows(incoming_df, (excerpt or ledger).read_keys(updates), spec),
        "changes",
    )
    if not changes.isEmpty():
        ledger.add(changes)
    return changes


def ledger_with_actions(
    base_df: DataFrame, changes: DataFrame, spec: LedgerSpec
) -> DataFrame:
    """Merge `changes` into `base_df` and return every row with its `action`, which defaults to `unchanged`."""
    return (
        base_df.join(changes, spec.key, "left_anti")
        .withColumn("action", lit("unchanged"))
        .unionByName(changes)
    )


def store_card_history(
    issuance: DataFrame, updates: DataFrame, target: VersionedTable
) -> DataFrame:
    """Overwrite `target` with the cards' version history and return it. Replaying updates gives the same history."""
    target.replace(card_versions(issuance, updates))
    return target.read()


def update_warehouse(
    issuance_updates: DataFrame,
    redemption_updates: DataFrame,
    warehouse: Warehouse,
    lifetime: int = LIFETIME_MONTHS,
) -> DataFrame:
    """Apply both queues, cards first so that their transactions are accepted, and return the refreshed mart."""
    redemptions = KeyFilteredView(warehouse.redemptions, redemption_updates)
    # A correction can reassign a transaction whose original card appears in neither queue.
    card_ids = union_all(
        df.select("card_id")
        for df in (issuance_updates, redemption_updates, redemptions.read())
    )
    issuance = KeyFilteredView(warehouse.issuance, card_ids)
    apply_updates(issuance_updates, ISSUANCE_SPEC, warehouse, excerpt=issuance)
    apply_updates(
        redemption_updates,
        REDEMPTION_SPEC,
        warehouse,
        cards=issuance.read(),
        excerpt=redemptions,
    )
    return refresh_mart(warehouse, lifetime, LedgerSubsets(issuance, redemptions))
