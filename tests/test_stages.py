"""Test the cost of stage control totals, and that reusing intermediate results leaves stage outputs unchanged."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import make_ledgers, get_physical_plan, collect_rows
from unspent import read_ledgers
from unspent.operators.card_months import register_stages, stage_control_totals

# Synthetic rows that intentionally violate the ledger constraints.
EDGE_CASE_CARDS = [
    *[("TWICE", "U", "2024-01-05", 50, "USD", "ACTIVE")] * 2,
    ("OLD", "U", "2020-01-05", 20, "USD", "ACTIVE"),
    ("UNDATED", "U", None, 30, "USD", "ACTIVE"),
    ("BLANK", "U", "2024-02-05", None, "USD", "ACTIVE"),
    ("VOID", "U", "2024-01-05", 10, "USD", "VOIDED"),
    (None, "U", "2024-03-05", 5, "USD", "ACTIVE"),
]
EDGE_CASE_REDEMPTIONS = [
    *[("R1", "TWICE", "2024-02-09", 10)] * 2,
    ("R2", "OLD", "2020-03-01", 25),
    ("R3", "OLD", "2019-12-01", 1),
    ("R4", "OLD", None, 2),
    ("R5", "UNDATED", "2024-01-01", 3),
    ("R6", "BLANK", "2024-02-06", None),
    ("R7", "VOID", "2024-04-01", 4),
    ("R8", None, "2024-03-06", 5),
]


def test_control_totals_aggregate_and_sort_transactions_once(
    spark, data_root, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plans = []

    def wrap_write(original_write):
        def record_and_write(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            original_write(writer, *args, **kwargs)

        return record_and_write

    for method_name in ("parquet", "saveAsTable"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            wrap_write(getattr(DataFrameWriter, method_name)),
        )
    totals_df = stage_control_totals(read_ledgers(spark, str(data_root / "sf0.001")))
    combined_plans = "\n".join([*plans, get_physical_plan(totals_df)])
    # Two shuffles aggregate the transactions, and two more combine the cards with those aggregates.
    assert (
        combined_plans.count("Exchange hashpartitioning"),
        combined_plans.count("Window ["),
    ) == (4, 1)
    assert not spark.catalog.listTables(pattern="unspent_*")


@pytest.mark.parametrize(
    "cards, redemptions",
    [(EDGE_CASE_CARDS, EDGE_CASE_REDEMPTIONS), (EDGE_CASE_CARDS, []), ([], [])],
)
def test_control_totals_preserve_stage_rows_with_nulls_duplicates_and_empty_ledgers(
    spark, cards, redemptions
):
    ledgers = make_ledgers(spark, cards, redemptions)
    baseline_stages = {name: spark.table(name) for name in register_stages(ledgers)}
    expected = {
        name: (stage_df.dtypes, collect_rows(stage_df))
        for name, stage_df in baseline_stages.items()
    }
    row_counts = {
        name: count for name, count, _ in collect_rows(stage_control_totals(ledgers))
    }
    assert row_counts == {name: len(rows) for name, (_, rows) in expected.items()}
    for name in expected:
        stage_df = spark.sql(f"SELECT * FROM {name}")
        assert (stage_df.dtypes, collect_rows(stage_df)) == expected[name]
