"""Tests for queued updates and for incremental mart refreshes, compared against a full rebuild."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.samples import EXAMPLE_CARDS, EXAMPLE_REDEMPTIONS
from tests.support import (
    make_dataframe,
    make_ledgers,
    month,
    get_physical_plan,
    collect_rows,
)
from unspent import Warehouse, cohort_mart
from unspent.operators.corrections import mart_restatement
from unspent.plans import build
from unspent.plans.load import store_ledgers
from unspent.plans.update import apply_updates, update_warehouse
from unspent.schemas import ISSUANCE_SPEC, REDEMPTION_SPEC
from unspent.sources.table import KeyFilteredView

NOON = "2024-03-01 12:00:00"
EVENING = "2024-03-01 20:00:00"


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    store_ledgers(make_ledgers(spark, EXAMPLE_CARDS, EXAMPLE_REDEMPTIONS), warehouse)
    return warehouse


def apply(warehouse, spec, messages):
    cards_df = warehouse.issuance.read() if spec is REDEMPTION_SPEC else None
    return apply_updates(
        make_dataframe(warehouse.spark, spec.update_schema, messages),
        spec,
        warehouse,
        cards_df,
    )


def update(warehouse, card_updates, redemption_updates):
    queues = ((ISSUANCE_SPEC, card_updates), (REDEMPTION_SPEC, redemption_updates))
    return update_warehouse(
        *(
            make_dataframe(warehouse.spark, spec.update_schema, rows)
            for spec, rows in queues
        ),
        warehouse
    )


def test_upsert_keeps_latest_valid_message_and_is_idempotent(warehouse):
    messages = [
        (9, "C01-R1", "C01", "2022-03-05", 1, NOON),
        (2, "C01-R1", "C01", "2022-03-05", 3, EVENING),
        (1, "C01-R1", "C01", "2022-03-05", 2, EVENING),
        *[(3, "C01-R1", "C99", "2022-03-05", 4, EVENING)] * 2,
        (4, "C02-R1", "C02", "2022-02-10", 50, NOON),
        (5, "NEW", "C06", "2024-01-01", 5, NOON),
        (6, "NEW", "C06", None, 6, EVENING),
    ]
    changes_df = apply(warehouse, REDEMPTION_SPEC, messages).select(
        "redemption_id", "redemption_amount", "action"
    )
    assert collect_rows(changes_df) == [
        ("C01-R1", 3, "updated"),
        ("NEW", 5, "inserted"),
    ]

    version = warehouse.redemptions.current()
    assert apply(warehouse, REDEMPTION_SPEC, messages).isEmpty()
    assert warehouse.redemptions.current() == version
    assert collect_rows(
        warehouse.update_quarantine(REDEMPTION_SPEC)
        .read()
        .select("update_id", "reasons")
    ) == [
        (3, "card_id: unknown_card"),
        (6, "redemption_date: missing"),
    ]


def test_incremental_refresh_matches_full_rebuild(warehouse, monkeypatch):
    def assert_refresh_matches_rebuild(last_month):
        refreshed_rows = collect_rows(build.refresh_mart(warehouse))
        assert refreshed_rows == collect_rows(cohort_mart(warehouse.ledgers()))
        assert max(row[1] for row in refreshed_rows) == month(last_month)

    build.refresh_mart(warehouse)
    monkeypatch.setattr(build, "cohort_mart", None)

    # Move the horizon back, reassign a transaction to another card, and move a card into a new cohort.
    redemption_updates = [
        (1, "C06-R1", "C06", "2022-02-01", 10, NOON),
        (2, "C08-R1", "C03", "2022-06-01", 120, NOON),
    ]
    apply(warehouse, REDEMPTION_SPEC, redemption_updates)
    apply(
        warehouse,
        ISSUANCE_SPEC,
        [(1, "C07", "U2", "2022-05-20", 40, "USD", "ACTIVE", NOON)],
    )
    assert_refresh_matches_rebuild("2024-01")

    # Run several updates and a compaction before the next refresh. A cohort loses its only card, a voided card
    # is reactivated, and the horizon advances.
    void_update = (2, "C07", "U2", "2022-05-20", 40, "USD", "VOIDED", NOON)
    apply(
        warehouse,
        ISSUANCE_SPEC,
        [void_update, (3, "C06", "U5", "2022-01-18", 150, "USD", "ACTIVE", NOON)],
    )
    apply(warehouse, REDEMPTION_SPEC, [(3, "NEW", "C01", "2025-09-01", 5, NOON)])
    for folder in build.compact_warehouse(warehouse):
        for path in Path(folder).glob("*.parquet"):
            path.write_bytes(
                b"damaged on purpose, so that reading this file would fail"
            )
    apply(warehouse, REDEMPTION_SPEC, [(4, "NEW", "C12", "2024-06-01", 7, EVENING)])
    assert_refresh_matches_rebuild("2024-06")


def test_update_scans_each_ledger_by_primary_key_once(warehouse, monkeypatch):
    build.refresh_mart(warehouse)
    snapshots = [
        ledger.current().path for ledger in (warehouse.issuance, warehouse.redemptions)
    ]
    inputs_per_write = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        inputs_per_write.append(" ".join(writer._df.inputFiles()))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    # Reassign a transaction whose original card appears in neither update queue.
    reassignment = (1, "C08-R1", "C03", "2022-06-01", 120, NOON)
    mart_df = update(
        warehouse,
        [(1, "C07", "U2", "2022-05-20", 40, "USD", "ACTIVE", NOON)],
        [reassignment],
    )
    assert collect_rows(mart_df) == collect_rows(cohort_mart(warehouse.ledgers()))
    # The redemption ledger is scanned a second time, by card ID.
    assert [
        sum(snapshot in files for files in inputs_per_write) for snapshot in snapshots
    ] == [1, 2]


def test_update_repairs_mart_after_interrupted_update(warehouse):
    build.refresh_mart(warehouse)
    apply(warehouse, REDEMPTION_SPEC, [(1, "C08-R1", "C03", "2022-06-01", 120, NOON)])
    mart_df = update(warehouse, [], [(2, "NEW", "C01", "2022-06-01", 5, NOON)])
    assert collect_rows(mart_df) == collect_rows(cohort_mart(warehouse.ledgers()))


def test_combined_update_matches_stepwise_update_with_nulls_and_duplicate_ids(
    spark, tmp_path
):
    # Synthetic rows that intentionally violate the ledger constraints.
    cards = [
        (card_id, "U", "2024-01-05", 50, "USD", "ACTIVE")
        for card_id in ("A", "A", "B", "B", "C", None)
    ]
    redemptions = [
        *[("R1", "A", "2024-01-09", 10)] * 2,
        ("R2", "B", "2024-02-01", 20),
        ("R2", "C", "2024-02-01", 30),
    ]
    redemptions += [
        (None, "A", "2024-02-02", 1),
        ("R3", None, "2024-02-03", 2),
        ("R4", "C", None, None),
    ]
    card_updates = [
        (1, card_id, "U", "2024-02-05", 15, "USD", "ACTIVE", NOON)
        for card_id in ("A", "D", "D", None)
    ]
    redemption_updates = [
        (1, redemption_id, "D", "2024-02-09", 7, NOON)
        for redemption_id in ("R1", "R3", "R4", None)
    ]
    later_updates = [
        (2, "R1", "A", "2024-03-01", 9, EVENING),
        (3, "R2", "A", "2024-03-01", 9, EVENING),
    ]
    later_updates += [
        (4, "R5", card_id, "2024-03-01", 9, EVENING) for card_id in ("UNKNOWN", None)
    ]

    combined, stepwise = (
        Warehouse(spark, str(tmp_path / name)) for name in ("at-once", "in-steps")
    )
    for warehouse in (combined, stepwise):
        store_ledgers(make_ledgers(spark, cards, redemptions), warehouse)
        build.refresh_mart(warehouse)
    for queues in ((card_updates, redemption_updates), ([], later_updates)):
        update(combined, *queues)
        for spec, messages in zip((ISSUANCE_SPEC, REDEMPTION_SPEC), queues):
            apply(stepwise, spec, messages)
        build.refresh_mart(stepwise)
        for name, table in combined.tables().items():
            assert collect_rows(table.read()) == collect_rows(
                stepwise.tables()[name].read()
            )


def test_key_filtered_view_cannot_overwrite_its_table(spark, warehouse):
    view = KeyFilteredView(
        warehouse.issuance, make_ledgers(spark, EXAMPLE_CARDS[:1]).issuance
    )
    with pytest.raises(PermissionError):
        view.replace(view.read())
    assert (view.read().count(), warehouse.issuance.read().count()) == (
        1,
        len(EXAMPLE_CARDS),
    )


def test_full_build_pushes_down_date_filters_for_horizon_lookup(
    warehouse, settings, monkeypatch
):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    plans = []
    monkeypatch.setattr(
        warehouse.mart, "replace", lambda df, label: plans.append(get_physical_plan(df))
    )
    build.refresh_mart(warehouse)
    assert (
        "GreaterThanOrEqual(issuance_date," in plans[0]
        and "GreaterThanOrEqual(redemption_date," in plans[0]
    )


# Synthetic rows, some of which intentionally violate the ledger constraints.
@pytest.mark.parametrize(
    "cards, uses",
    [
        ([("A", "2024-01-05", "ACTIVE")] * 2, [("A", "2024-03-31"), ("A", None)]),
        ([("A", "2024-01-05", "ACTIVE"), ("B", "2024-02-01", "VOIDED")], []),
        ([("A", "2024-01-05", "ACTIVE")], [("A", "2024-02-01"), (None, "2024-06-01")]),
        ([("A", None, "ACTIVE")], [("A", "2024-02-01")]),
        ([], []),
    ],
)
def test_eager_and_lazy_marts_match_on_horizon_edge_cases(spark, cards, uses):
    cards = [(card_id, "U", date, 50, "USD", status) for card_id, date, status in cards]
    ledgers = make_ledgers(
        spark, cards, [("R", card_id, date, 10) for card_id, date in uses]
    )
    assert collect_rows(cohort_mart(ledgers, eager=True)) == collect_rows(
        cohort_mart(ledgers)
    )


def test_changing_lifetime_rebuilds_mart(warehouse):
    build.refresh_mart(warehouse)
    assert build.refresh_mart(warehouse, lifetime=2).count() == 6


def test_restatement_with_explicit_cutoff(spark):
    cards = [
        ("A", "U", "2024-01-05", 50, "USD", "ACTIVE"),
        ("B", "U", "2024-01-09", 20, "USD", "ACTIVE", EVENING),
    ]
    redemptions = [
        ("R1", "A", "2024-02-01", 40, NOON),
        ("R2", "A", "2024-02-02", 30, EVENING),
    ]
    restated_df = mart_restatement(
        make_ledgers(spark, cards, redemptions), cutoff="2024-03-01 18:00:00"
    )
    assert [row[1:] for row in collect_rows(restated_df)] == [
        (month("2024-01"), 1, 20, 0, 0),
        (month("2024-02"), 1, 20, 30, 10),
    ]
