"""Full builds and incremental refreshes of the stored mart."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame

from unspent.ledgers import LIFETIME_MONTHS, Ledgers
from unspent.operators.conversion import converted_mart
from unspent.operators.corrections import (
    LedgerChanges,
    apply_mart_corrections,
    incremental_horizon,
)
from unspent.operators.mart import cohort_mart
from unspent.sources.scratch import materialize
from unspent.sources.table import KeyFilteredView, VersionedTable
from unspent.sources.warehouse import Warehouse

# A mart's label records the two ledger versions and the card lifetime it was built with.
_LABEL = "issuance{}-redemption{}-lifetime{}"
_LABEL_PATTERN = re.compile(_LABEL.replace("{}", r"(\d+)"))


class LedgerSubsets(NamedTuple):
    """Ledger subsets captured before an update: the cards it can affect and the transactions it can replace."""

    issuance: KeyFilteredView
    redemptions: KeyFilteredView


def build_mart(
    ledgers: Ledgers, target: VersionedTable, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Overwrite `target` with the mart built from `ledgers` and return the stored result.

    Readers see the previous mart until the build succeeds.
    """
    target.replace(cohort_mart(ledgers, lifetime))
    return target.read()


def build_converted_mart(
    ledgers: Ledgers,
    rates: DataFrame,
    target: VersionedTable,
    lifetime: int = LIFETIME_MONTHS,
) -> DataFrame:
    """Like `build_mart`, but with amounts converted to US dollars."""
    target.replace(converted_mart(ledgers, rates, lifetime))
    return target.read()


def refresh_mart(
    warehouse: Warehouse,
    lifetime: int = LIFETIME_MONTHS,
    excerpts: LedgerSubsets | None = None,
) -> DataFrame:
    """Refresh the warehouse's mart from its ledgers, incrementally if possible, and return the stored result.

    If the ledgers have only received change sets since the last build, only the affected cards are
    recomputed. If they are unchanged, the refresh is a no-op. Changes are read from the ledgers' version
    history, so none are missed if a job stops between updating a ledger and refreshing the mart.
    Passing an update's `excerpts` avoids rescanning the ledgers, provided the mart reflects all earlier updates.
    """
    tables = (warehouse.issuance, warehouse.redemptions)
    versions = [table.current().number for table in tables]
    label = _LABEL.format(*versions, lifetime)
    stored_label = warehouse.mart.current().label
    if label != stored_label:
        ledgers = _ledgers_as_of(warehouse, versions)
        mart = _correct_stored_mart(
            warehouse, stored_label, ledgers, lifetime, excerpts
        )
        warehouse.mart.replace(
            cohort_mart(ledgers, lifetime, eager=True) if mart is None else mart,
            label=label,
        )
    return warehouse.mart.read()


def get_or_refresh_mart(warehouse: Warehouse) -> DataFrame:
    """Return the stored mart. If it is missing or stale, refresh it first using the last build's lifetime."""
    builds = [
        build_params
        for version in warehouse.mart.versions()
        if (build_params := _parse_build_label(version.label))
    ]
    return refresh_mart(warehouse, builds[-1][-1] if builds else LIFETIME_MONTHS)


def compact_warehouse(warehouse: Warehouse) -> list[str]:
    """Compact every table and return the directories no longer needed by new readers or the next refresh.

    They are not deleted, because only the operator knows when the last job reading them has finished.
    """
    build_params = _parse_build_label(warehouse.mart.current().label)
    pinned_versions = dict(
        zip((warehouse.issuance.name, warehouse.redemptions.name), build_params or ())
    )
    superseded_paths = []
    for name, table in warehouse.tables().items():
        table.compact()
        superseded_paths += [
            version.path for version in table.superseded(pinned_versions.get(name))
        ]
    return superseded_paths


def _parse_build_label(label: str) -> list[int] | None:
    match = _LABEL_PATTERN.fullmatch(label)
    return [int(number) for number in match.groups()] if match else None


def _correct_stored_mart(
    warehouse: Warehouse,
    label: str,
    current_ledgers: Ledgers,
    lifetime: int,
    excerpts: LedgerSubsets | None,
) -> DataFrame | None:
    """Return the stored mart with subsequent ledger changes applied, or None if a full rebuild is required."""
    build_params = _parse_build_label(label)
    if not build_params:
        return None
    *versions, build_lifetime = build_params
    new_cards = warehouse.issuance.changes_since(versions[0])
    new_redemptions = warehouse.redemptions.changes_since(versions[1])
    if build_lifetime != lifetime or new_cards is None or new_redemptions is None:
        return None

    previous_ledgers = scoped_ledgers = _ledgers_as_of(warehouse, versions)
    if excerpts and [subset.taken_at for subset in excerpts] == versions:
        scoped_ledgers = Ledgers(*(subset.read(subset.taken_at) for subset in excerpts))
    # A corrected transaction may have moved to another card or month, so its old row must be retracted.
    old_redemptions = scoped_ledgers.redemptions.join(
        new_redemptions, "redemption_id", "left_semi"
    )
    changes = LedgerChanges(
        new_cards, new_redemptions, materialize(old_redemptions, "replaced-rows")
    )
    mart = warehouse.mart.read()
    # An affected card is recomputed from all its transactions, not just the replaced ones.
    base_ledgers = Ledgers(scoped_ledgers.issuance, previous_ledgers.redemptions)
    return apply_mart_corrections(
        mart,
        base_ledgers,
        changes,
        incremental_horizon(mart, current_ledgers),
        lifetime,
    )


def _ledgers_as_of(warehouse: Warehouse, versions: list[int]) -> Ledgers:
    return Ledgers(
        warehouse.issuance.read(versions[0]), warehouse.redemptions.read(versions[1])
    )
