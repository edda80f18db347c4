"""Tests for CSV ingestion into the warehouse and export from it. The files and their defects are synthetic."""

import csv
from pathlib import Path

import pytest

from tests.samples import EXAMPLE_CARDS, EXAMPLE_REDEMPTIONS, make_edge_case_ledgers
from tests.support import (
    make_dataframe,
    make_ledgers,
    read_csv,
    collect_rows,
    write_csv,
    write_ledger_files,
)
from unspent import Warehouse, cohort_mart
from unspent.operators.constraints import ConstraintError
from unspent.operators.profiling import with_inferred_types
from unspent.plans import end_to_end, export
from unspent.plans.build import refresh_mart
from unspent.plans.load import load_ledgers, load_with_quarantine, read_csv_feeds
from unspent.schemas import (
    ISSUANCE_SPEC,
    LEDGER_SPECS,
    MART_SPEC,
    REDEMPTION_SPEC,
    TEXT,
    build_schema,
)
from unspent.sources.csv_files import (
    resolve_ledger_csv_path,
    read_csv_table,
    write_csv_file,
)
from unspent.sources.table import VersionedTable


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def deliveries(tmp_path):
    input_dir = tmp_path / "deliveries"
    write_csv(
        input_dir / "issuance/sound.csv",
        ISSUANCE_SPEC.columns,
        [("A", "U1", "2024-01-05", "25.005", "EUR", "VOIDED")],
    )
    write_csv(
        input_dir / "issuance/february/reordered.csv",
        [
            "\N{BYTE ORDER MARK}issued_amount",
            "memo",
            "issuance_date",
            "customer_id",
            "card_id",
        ],
        [("50", 'two\nlines, "quoted"', "2024-02-01", " U2", "B")],
    )
    write_csv(
        input_dir / "issuance/spoiled.csv",
        ISSUANCE_SPEC.columns,
        [
            ("C", "U3", "2024-01-05", "10", "USD", "ACTIVE"),
            ("D", "U3", "2024-02-30", "10", "USDX", ""),
        ],
    )
    write_csv(
        input_dir / "redemption/sound.csv",
        REDEMPTION_SPEC.columns,
        [("R1", "A", "2024-03-01", "-5")],
    )
    write_csv(
        input_dir / "redemption/spoiled.csv",
        REDEMPTION_SPEC.columns,
        [
            ("R2", "C", "2024-03-01", "1"),
            ("R3", "D", "2024-03-01", "1"),
            *[("R4", "B", "2024-03-01", "1")] * 2,
        ],
    )
    return str(input_dir)


def test_strict_load_rejects_entire_files_with_invalid_rows(
    spark, deliveries, warehouse
):
    warehouse.mart.replace(cohort_mart(make_ledgers(spark, EXAMPLE_CARDS)))
    report = collect_rows(load_ledgers(deliveries, warehouse).drop("amount_loaded"))
    assert [(ledger, Path(file).name, *counts) for ledger, file, *counts in report] == [
        ("issuance", "reordered.csv", 1, 0, 1),
        ("issuance", "sound.csv", 1, 0, 1),
        ("issuance", "spoiled.csv", 2, 1, 0),
        ("redemption", "sound.csv", 1, 0, 1),
        ("redemption", "spoiled.csv", 4, 4, 0),
    ]
    expected_cards = [
        ("A", "U1", "2024-01-05", "25.01", "EUR", "VOIDED"),
        ("B", " U2", "2024-02-01", 50, "USD", "ACTIVE"),
    ]
    assert collect_rows(warehouse.issuance.read()) == collect_rows(
        make_dataframe(spark, ISSUANCE_SPEC.schema, expected_cards)
    )
    assert [row[0] for row in collect_rows(warehouse.redemptions.read())] == ["R1"]
    assert warehouse.mart.read().isEmpty()


def test_lenient_load_quarantines_invalid_rows_with_reasons_and_is_idempotent(
    spark, deliveries, warehouse
):
    feeds = read_csv_feeds(spark, deliveries)
    for _ in range(2):
        loaded_ledgers = load_with_quarantine(feeds, warehouse)
    assert [
        [row[0] for row in collect_rows(ledger_df)] for ledger_df in loaded_ledgers
    ] == [["A", "B", "C"], ["R1", "R2"]]
    assert collect_rows(
        warehouse.feed_quarantine(ISSUANCE_SPEC).read().drop("delivery_id")
    ) == [
        (
            "D",
            "U3",
            "2024-02-30",
            "10",
            "USDX",
            None,
            "issuance_date: bad_date; currency: too_long; status: missing",
        )
    ]
    assert collect_rows(
        warehouse.feed_quarantine(REDEMPTION_SPEC)
        .read()
        .select("redemption_id", "reasons")
    ) == [
        ("R3", "card_id: unknown_card"),
        *[("R4", "redemption_id: duplicate")] * 2,
    ]


def test_large_csv_header_applies_to_all_partitions(spark, tmp_path, settings):
    rows = [
        ("1", "2024-01-01", f"card_id{index}", f"redemption_id{index}")
        for index in range(2_000)
    ]
    write_csv(tmp_path / "large.csv", reversed(REDEMPTION_SPEC.columns), rows)
    settings({"spark.sql.files.maxPartitionBytes": "10000"})
    ledger_df = read_csv_table(spark, str(tmp_path), REDEMPTION_SPEC)
    assert ledger_df.rdd.getNumPartitions() > 5
    assert {row[:2] for row in collect_rows(ledger_df)} == {
        (row[3], row[2]) for row in rows
    }


def test_large_multiline_csv_is_parsed_across_partitions(spark, tmp_path, settings):
    card_ids = [
        "plain",
        'a\n\n"b",\nc',
        "a\r\nb",
        "a\rb",
        "\n" * 3_000,
        "R0,A,2024-01-01,1\n",
    ]
    rows = [
        (f"R{index}", card_ids[index % 6], "2024-01-01", "1") for index in range(60)
    ]
    write_csv(tmp_path / "large.csv", REDEMPTION_SPEC.columns, rows)
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 20
    assert [
        row[:2]
        for row in collect_rows(read_csv_table(spark, str(tmp_path), REDEMPTION_SPEC))
    ] == sorted(r[:2] for r in rows)


CARD_HEADER = b"card_id,customer_id,issuance_date,issued_amount"
MALFORMED_FILES = {
    "open_quote.csv": CARD_HEADER
    + b',memo\nQ1,U,2024-01-05,5,"oops\nQ2,U,2024-01-05,5,\nQ3,U,2024-01-05,5,\n',
    "surplus.csv": CARD_HEADER + b"\nS1,U,2024-01-05,1,250.00\nS2,U,2024-01-05,5\n",
    "latin1.csv": CARD_HEADER + b"\nL1,M\xfcller,2024-01-05,5\n",
    "headless.csv": b"H1,U,2024-01-05,5\n",
    "ambiguous.csv": CARD_HEADER + b",issued_amount\nT1,U,2024-01-05,5,6\n",
    "bundle.csv": CARD_HEADER
    + b",delivery_id\nB1,U,2024-01-05,5,7\nB2,U,2024-01-05,5\nB3,U,2024-01-05,5,8\n",
    "sound_bundle.csv": CARD_HEADER
    + b",delivery_id\r\n\r\nG1,U,2024-01-05,5,9\r\nG2,U,2024-02-30,5,10",
    "march/_late.csv": CARD_HEADER + b"\nM1,U,2024-01-05,5\n",
    "_SUCCESS": b"",
}


@pytest.fixture
def damaged(tmp_path):
    (tmp_path / "in/issuance/march").mkdir(parents=True)
    for name, content in MALFORMED_FILES.items():
        (tmp_path / "in/issuance" / name).write_bytes(content)
    write_csv(tmp_path / "in/redemption.csv", REDEMPTION_SPEC.columns, [])
    return str(tmp_path / "in")


def test_strict_load_reports_all_malformed_rows_and_hidden_files(damaged, warehouse):
    report = collect_rows(
        load_ledgers(damaged, warehouse).select(
            "delivery_id", "rows_read", "rows_bad", "rows_loaded"
        )
    )
    assert {
        Path(delivery_id).name: tuple(counts) for delivery_id, *counts in report
    } == {
        "open_quote.csv": (3, 1, 0),
        "surplus.csv": (2, 1, 0),
        "latin1.csv": (1, 1, 0),
        "headless.csv": (1, 1, 0),
        "ambiguous.csv": (1, 1, 0),
        "bundle.csv": (1, 1, 0),
        "7": (1, 0, 0),
        "8": (1, 0, 0),
        "9": (1, 0, 1),
        "10": (1, 1, 0),
        "_late.csv": (1, 1, 0),
    }
    assert [row[0] for row in collect_rows(warehouse.issuance.read())] == ["G1"]


def test_lenient_load_quarantines_malformed_rows_with_raw_text(
    spark, damaged, warehouse
):
    cards_df, _ = load_with_quarantine(read_csv_feeds(spark, damaged), warehouse)
    assert [row[0] for row in collect_rows(cards_df)] == [
        "B1",
        "B3",
        "G1",
        "Q2",
        "Q3",
        "S2",
    ]
    reasons = dict(
        collect_rows(
            warehouse.feed_quarantine(ISSUANCE_SPEC).read().select("card_id", "reasons")
        )
    )
    assert reasons["S1"] == "record: long <S1,U,2024-01-05,1,250.00>"
    assert reasons["Q1"] == 'record: misquoted <Q1,U,2024-01-05,5,"oops>'


def test_ledger_export_replaces_previous_export_and_round_trips(spark, tmp_path):
    export.export_ledgers(
        make_ledgers(spark, EXAMPLE_CARDS, EXAMPLE_REDEMPTIONS), str(tmp_path)
    )
    ledgers = make_ledgers(spark, *make_edge_case_ledgers(cards=5))
    export.export_ledgers(ledgers, str(tmp_path))
    for ledger_df, spec in zip(ledgers, LEDGER_SPECS):
        files = [
            read_csv(path)
            for path in Path(resolve_ledger_csv_path(spark, str(tmp_path), spec)).glob(
                "*.csv"
            )
        ]
        assert all(header == spec.columns for header, *_ in files)
        expected = sorted(
            [str(value) for value in row]
            for row in collect_rows(ledger_df.select(*spec.columns))
        )
        assert sorted(record for _, *records in files for record in records) == expected


def test_write_csv_file_uses_minimal_quoting(spark, tmp_path):
    rows = [
        (text, "end")
        for text in (
            "#1",
            " padded ",
            "",
            "x,y",
            'say "hi"',
            "a\nb",
            "a\rb",
            "\\",
            "顧客",
        )
    ]
    write_csv_file(
        make_dataframe(spark, build_schema(first=TEXT, last=TEXT), rows),
        str(tmp_path / "ours.csv"),
    )
    with open(tmp_path / "plain.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([("first", "last"), *rows])
    assert (tmp_path / "ours.csv").read_bytes() == (tmp_path / "plain.csv").read_bytes()


def test_types_are_inferred_from_every_value(spark):
    rows = [("2024-01-05", "-1.5", "1", None), ("2024-01-06", "", "1e3", None)]
    raw_df = make_dataframe(
        spark,
        build_schema(**dict.fromkeys(["day", "net.amount", "code", "blank"], TEXT)),
        rows,
    )
    assert [dtype for _, dtype in with_inferred_types(raw_df).dtypes] == [
        "date",
        "double",
        "string",
        "string",
    ]


def test_mart_export_overwrites_previous_export_with_single_sorted_file(
    spark, tmp_path
):
    export.export_mart(
        cohort_mart(make_ledgers(spark, EXAMPLE_CARDS[:1])), str(tmp_path)
    )
    path = export.export_mart(
        cohort_mart(make_ledgers(spark, EXAMPLE_CARDS, EXAMPLE_REDEMPTIONS)),
        str(tmp_path),
    )
    header, *lines = Path(path).read_text().splitlines()
    assert header.split(",") == MART_SPEC.columns
    assert lines == sorted(lines) and len(lines) == 51
    assert (
        lines[24] == "2022-02-01,2022-02-01,0,4,330.00,-10.00,10.00,320.00,false,0.00"
    )
    assert read_csv_table(spark, path, MART_SPEC).count() == 51
    assert [entry.name for entry in tmp_path.glob("[!.]*")] == ["cohort_mart.csv"]


def test_dashboard_reads_only_latest_ledger_export(spark, tmp_path):
    ledgers = make_ledgers(spark, EXAMPLE_CARDS, EXAMPLE_REDEMPTIONS)
    for _ in range(2):
        export.export_ledgers(ledgers, str(tmp_path / "ledgers"))
    mart_csv = export.export_mart(cohort_mart(ledgers), str(tmp_path))
    export.refresh_dashboard(spark, mart_csv, str(tmp_path / "ledgers"), str(tmp_path))
    assert read_csv(tmp_path / "currency_breakdown.csv")[1:] == [
        ["USD", "515.00"],
        ["EUR", "280.00"],
        ["GBP", "85.00"],
    ]
    assert [row[1] for row in read_csv(tmp_path / "breakage_trend.csv")[1:]] == [
        "90.00",
        "130.00",
        "0.00",
    ]


def test_dashboard_rejects_truncated_mart_file(spark, tmp_path):
    mart_csv = Path(
        export.export_mart(
            cohort_mart(make_ledgers(spark, EXAMPLE_CARDS)), str(tmp_path)
        )
    )
    truncated_csv = tmp_path / "damaged.csv"
    truncated_csv.write_text(mart_csv.read_text()[:-20])
    with pytest.raises(ConstraintError, match="required_values"):
        export.refresh_dashboard(
            spark,
            str(truncated_csv),
            str(tmp_path / "unread.csv"),
            str(tmp_path / "dashboard"),
        )


@pytest.mark.parametrize("amount", ["2OO", "2,00", ""])
def test_dashboard_rejects_malformed_cards_and_preserves_existing_datasets(
    spark, tmp_path, amount
):
    mart_csv = export.export_mart(
        cohort_mart(make_ledgers(spark, EXAMPLE_CARDS)), str(tmp_path)
    )
    cards_csv = tmp_path / "cards.csv"
    existing_csv = tmp_path / "dashboard/currency_breakdown.csv"
    write_csv(cards_csv, ISSUANCE_SPEC.columns, EXAMPLE_CARDS)
    write_csv(existing_csv, ["earlier"], [])
    cards_csv.write_text(cards_csv.read_text().replace(",200,", f",{amount},"))
    with pytest.raises(ConstraintError, match="1 rows of issuance"):
        export.refresh_dashboard(
            spark, mart_csv, str(cards_csv), str(existing_csv.parent)
        )
    assert [read_csv(path) for path in existing_csv.parent.iterdir()] == [[["earlier"]]]


def test_pipeline_resumes_after_failure_at_each_stage(tmp_path, warehouse, monkeypatch):
    input_dir = write_ledger_files(
        tmp_path / "input", EXAMPLE_CARDS, EXAMPLE_REDEMPTIONS
    )
    output_dir = tmp_path / "output"
    original_replace = VersionedTable.replace
    original_write_dashboard = export.write_dashboard
    pending_failures = ["redemption", "cohort_mart", "dashboard"]

    def maybe_fail(stage):
        if pending_failures and pending_failures[0] == stage:
            raise InterruptedError(pending_failures.pop(0))

    monkeypatch.setattr(
        VersionedTable,
        "replace",
        lambda table, *args, **kwargs: maybe_fail(table.name)
        or original_replace(table, *args, **kwargs),
    )
    monkeypatch.setattr(
        export,
        "write_dashboard",
        lambda *args: maybe_fail("dashboard") or original_write_dashboard(*args),
    )
    while pending_failures:
        with pytest.raises(InterruptedError):
            end_to_end.run_pipeline(input_dir, warehouse, str(output_dir))
    versions_before = {
        name: table.current() for name, table in warehouse.tables().items()
    }
    assert end_to_end.run_pipeline(input_dir, warehouse, str(output_dir)).count() == 51
    assert versions_before == {
        name: table.current() for name, table in warehouse.tables().items()
    }

    assert len(read_csv(output_dir / "cohort_mart.csv")) == 52
    assert (
        len(list(output_dir.glob("reports/*.csv"))),
        len(list(output_dir.glob("dashboard/*.csv"))),
    ) == (5, 4)
    assert read_csv(output_dir / "reports/lifecycle_summary.csv")[1] == [
        "880.00",
        "220.00",
        "25.00",
    ]
    assert read_csv(output_dir / "dashboard/kpi_summary.csv")[1] == [
        "880.00",
        "615.00",
        "220.00",
        "25.0",
        "11",
    ]
    assert read_csv(output_dir / "dashboard/cohort_triangle.csv")[-1][:5] == [
        "2023-12",
        "0.0",
        "25.0",
        "25.0",
        "",
    ]

    write_ledger_files(tmp_path / "input", EXAMPLE_CARDS[:1], EXAMPLE_REDEMPTIONS)
    assert end_to_end.run_pipeline(input_dir, warehouse, str(output_dir)).count() == 1
    assert refresh_mart(warehouse).count() == 1
    latest_rejects_dir = max(output_dir.glob("refused_deliveries/0*"))
    assert [
        row[0]
        for path in latest_rejects_dir.glob("*.csv")
        for row in read_csv(path)[1:]
    ] == ["redemption"]
