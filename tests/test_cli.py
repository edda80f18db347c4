"""Tests for the CLI, using the shared test SparkSession."""

import pytest

from tests.samples import EXAMPLE_CARDS, EXAMPLE_REDEMPTIONS
from tests.support import read_csv, write_data_folder, write_ledger_files
from unspent.cli import main


@pytest.fixture
def unspent(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return run_cli


def test_daily_workflow_end_to_end(unspent, tmp_path):
    refund = (1, "C01-R2", "C01", "2022-04-01", -44, "2024-03-01 12:00:00")
    data_dir = write_data_folder(
        tmp_path / "data",
        card_issuance=EXAMPLE_CARDS,
        card_redemption=EXAMPLE_REDEMPTIONS,
        redemption_updates=[refund],
    )
    warehouse_dir = tmp_path / "warehouse"
    assert "|issuance|12|" in unspent(
        "import-ledgers", warehouse_dir, "--data-dir", data_dir
    )
    assert "|51|880.00|220.00|" in unspent("build", warehouse_dir)
    assert "|51|880.00|264.00|" in unspent("update", data_dir, warehouse_dir)
    unspent("compact", warehouse_dir)
    statement = "SELECT cumulative_redeemed FROM card_month_final WHERE card_id = 'C01' AND is_expiration_month"
    assert "|56.00|" in unspent("sql", warehouse_dir, statement)
    unspent("report", warehouse_dir, tmp_path / "output")
    assert read_csv(tmp_path / "output/reports/lifecycle_summary.csv")[1] == [
        "880.00",
        "264.00",
        "30.00",
    ]


def test_report_after_load_builds_mart_with_last_used_lifetime(unspent, tmp_path):
    input_dir = write_ledger_files(tmp_path / "in", EXAMPLE_CARDS, EXAMPLE_REDEMPTIONS)
    warehouse_dir = tmp_path / "warehouse"
    for expected_row_count in (51, 27):
        unspent("load", input_dir, warehouse_dir)
        unspent("report", warehouse_dir, tmp_path / "output")
        assert (
            len(read_csv(tmp_path / "output/cohort_mart.csv")) == 1 + expected_row_count
        )
        unspent("build", warehouse_dir, "--lifetime", 12)


def test_month_end_commands_write_output_tables(spark, unspent, tmp_path):
    rates = [(1, "EUR", "2022-01-01", 2), (2, "GBP", "2022-01-01", 3)]
    tables = {
        "exchange_rates": rates,
        "ledger_csv_lines": [(7, 1, "issuance", "card_id")],
    }
    data_dir = write_data_folder(
        tmp_path,
        card_issuance=EXAMPLE_CARDS,
        card_redemption=EXAMPLE_REDEMPTIONS,
        **tables
    )
    warehouse_dir = tmp_path / "warehouse"
    unspent("import-ledgers", warehouse_dir, "--data-dir", data_dir)
    assert "|51|1330.00|270.00|" in unspent("convert", data_dir, warehouse_dir)
    assert "|EUR|issued|200.00|" in unspent(
        "close", data_dir, warehouse_dir, "--last-month", "2022-01-31"
    )
    assert "|true|12|" in unspent("history", data_dir, warehouse_dir)
    assert "|7|issuance|false|" in unspent("check-uploads", data_dir, warehouse_dir)
    assert "|7|1|issuance|card_id|header|" in unspent(
        "sql", warehouse_dir, "SELECT * FROM upload_faults"
    )
    unspent("balances", warehouse_dir, tmp_path / "balances")
    assert spark.read.parquet(str(tmp_path / "balances/customer_rollup")).count() == 8


def test_infer_types_writes_parquet_with_inferred_schema(spark, unspent, tmp_path):
    write_ledger_files(tmp_path, EXAMPLE_CARDS, EXAMPLE_REDEMPTIONS)
    unspent("infer-types", tmp_path / "redemption.csv", tmp_path / "typed")
    typed_df = spark.read.parquet(str(tmp_path / "typed"))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "string",
        "string",
        "date",
        "double",
    ]


def test_import_ledgers_rejects_constraint_violations(unspent, tmp_path):
    cards = [*EXAMPLE_CARDS[1:], EXAMPLE_CARDS[1], ("C13",)]
    data_dir = write_data_folder(
        tmp_path / "data", card_issuance=cards, card_redemption=EXAMPLE_REDEMPTIONS
    )
    with pytest.raises(
        SystemExit,
        match="1 rows .* required_values; 2 rows .* unique_key; 1 rows .* known_card",
    ):
        unspent("import-ledgers", tmp_path / "warehouse", "--data-dir", data_dir)
    assert not (tmp_path / "warehouse").exists()


def test_queries_are_listed_and_run_by_name(unspent, tmp_path):
    data_dir = write_data_folder(tmp_path, card_issuance=EXAMPLE_CARDS)
    assert "currency_breakdown:" in unspent("list-queries")
    assert "|USD|515.00|" in unspent("query", "currency_breakdown", data_dir)
    with pytest.raises(SystemExit, match="no query called"):
        unspent("query", "nothing", data_dir)


def test_report_fails_on_missing_warehouse_without_writing_output(unspent, tmp_path):
    with pytest.raises(SystemExit, match="No load"):
        unspent("report", tmp_path / "typo", tmp_path / "output")
    assert not any(tmp_path.iterdir())
