"""Tests for the built-in queries against hand-calculated results. All test data is synthetic."""

import datetime
from decimal import Decimal

import pytest

from tests.samples import EXAMPLE_CARDS, EXAMPLE_REDEMPTIONS
from tests.support import assert_rows_close, day, month, collect_rows, write_data_folder
from unspent.queries import catalog

QUERIES = catalog()
parse_timestamp = datetime.datetime.fromisoformat

# 10,001 rows at the maximum ledger amount sum to more than a trillion.
MANY, LARGEST = 10_001, Decimal("99999999.99")
ISSUED = Decimal("1000099999899.99")
REDEEMED = Decimal("250025000000")
LEFT = Decimal("750074999899.99")
SHARE = 25_000_000 / 99_999_999.99


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a helper that runs a query on the given tables (default: the twelve example cards) and collects it."""

    def run_query(name, *columns, where="true", **tables):
        tables = tables or {
            "card_issuance": EXAMPLE_CARDS,
            "card_redemption": EXAMPLE_REDEMPTIONS,
        }
        result_df = QUERIES[name](
            spark, write_data_folder(tmp_path_factory.mktemp("tables"), **tables)
        )
        return collect_rows(result_df.filter(where).select(*columns or "*"))

    return run_query


def test_statements_clamp_balances_and_skip_rows_outside_card_lifetime(answer):
    columns = ("redemption_id", "line_no", "running_total", "balance_after")
    assert answer("card_statements", *columns, where="card_id > 'C05'") == [
        ("C08-R1", 1, 120, 0),
        ("C08-R2", 2, 90, 10),
        ("C09-R1", 1, -20, 100),
        ("C09-R2", 2, 30, 70),
        ("C10-R2", 1, 10, 70),
        ("C10-R3", 2, 30, 50),
        ("C11-R1", 1, 60, 0),
        ("C12-R1", 1, 15, 45),
    ]


def test_refund_matches_latest_payment_as_of_refund_date(answer):
    same_day_rows = [
        ("A", "K", "2024-01-05", 10),
        ("Z", "K", "2024-01-05", 4),
        ("M", "K", "2024-01-05", -5),
    ]
    columns = (
        "redemption_id",
        "payment_id",
        "payment_amount",
        "days_since",
        "exceeds_payment",
    )
    assert answer(
        "refund_matching", *columns, card_redemption=EXAMPLE_REDEMPTIONS + same_day_rows
    ) == [
        ("C08-R2", "C08-R1", 120, 31, False),
        ("C09-R1", None, None, None, None),
        ("M", "Z", 4, 0, True),
    ]


def test_overdraft_audit_counts_months_without_transactions(answer):
    assert answer("overdraft_audit") == [
        ("C08", 100, month("2022-03"), 1, 20, 0, 0),
        ("C09", 100, month("2022-02"), 1, 0, 20, 0),
        ("C11", 50, month("2022-05"), 21, 10, 0, 10),
    ]


def test_dormancy_ends_in_expiry_or_reactivation(answer):
    assert answer("dormancy_spells") == [
        ("C03", month("2022-01"), 24, 50, "expired"),
        ("C05", month("2022-01"), 15, 75, "reactivated"),
        ("C07", month("2022-01"), 24, 40, "expired"),
        ("C08", month("2022-05"), 21, 10, "expired"),
        ("C09", month("2022-04"), 22, 70, "expired"),
        ("C10", month("2022-03"), 22, 70, "reactivated"),
    ]


def test_double_postings_match_on_card_date_and_signed_amount(answer):
    amounts = {"b": 5, "B": 5, "c": 5, "d": -5, "e": 0, "f": 0, "g": -2, "h": -2}
    rows = [
        (redemption_id, "K", "2024-01-05", amount)
        for redemption_id, amount in amounts.items()
    ]
    rows += [("i", "K ", "2024-01-05", 5), ("j", "K", "2024-01-06", 5)]
    assert answer("double_postings", card_redemption=rows) == [
        ("K", day("2024-01-05"), -2, 2, "g", -2),
        ("K", day("2024-01-05"), 5, 3, "B", 10),
    ]


def test_status_audit_covers_all_cards_and_transactions(answer):
    assert answer("status_audit") == [
        ("ACTIVE", "counted", 11, 880, 10, 16, 670),
        ("VOIDED", "voided", 1, 150, 1, 1, 10),
    ]


def test_reconciliation_puts_each_transaction_in_one_bucket(answer):
    assert answer("ledger_reconciliation") == [
        (month("2022-01"), "before_issue_month", 1, 5),
        (month("2022-01"), "in_mart", 1, 25),
        (month("2022-02"), "in_mart", 4, 70),
        (month("2022-03"), "in_mart", 3, 270),
        (month("2022-04"), "in_mart", 1, -30),
        (month("2022-05"), "in_mart", 1, 60),
        (month("2022-07"), "in_mart", 1, 120),
        (month("2023-04"), "in_mart", 1, 75),
        (month("2024-01"), "after_expiry", 1, 40),
        (month("2024-01"), "in_mart", 2, 35),
        (month("2024-02"), "inactive_card", 1, 10),
    ]


def test_time_to_first_use_by_cohort(answer):
    assert answer("time_to_first_use") == [
        (month("2022-01"), 6, 4, (8 + 10 + 59 + 455) / 4, 10, 455),
        (month("2022-02"), 4, 4, (0 + 28 + 34 + 89) / 4, 28, 89),
        (month("2023-12"), 1, 1, 11, 11, 11),
    ]


def test_velocity_change_handles_negative_zero_and_missing_baselines(answer):
    month_filter = "date_format(activity_month, 'yyyy-MM') IN ('2022-01', '2022-02', '2022-05', '2023-04')"
    assert answer("velocity_change", where=month_filter) == [
        (month("2022-01"), 25, None, None, None, None),
        (month("2022-02"), 70, 45, 180, None, None),
        (month("2022-05"), 60, 90, 300, None, None),
        (month("2023-04"), 75, 75, None, 105, 350),
    ]


def test_rates_count_each_card_once_per_observed_month(answer):
    slice_filter = "slice_by <> 'activity_month' AND slice_value IN"
    assert_rows_close(
        answer(
            "measure_redemption_rate", where=f"{slice_filter} ('0', '23', '2023-12-01')"
        ),
        [
            ("age", "0", 35 / 880),
            ("age", "23", 600 / 820),
            ("cohort_month", "2023-12-01", 30 / 180),
        ],
    )
    assert_rows_close(
        answer(
            "measure_breakage_rate",
            "breakage_rate",
            where=f"{slice_filter} ('22', '23', 'all', '2022-01-01')",
        ),
        [(0.0,), (90 / (24 * 490),), (220 / (24 * 820 + 3 * 60),), (220 / 820,)],
    )


def test_redeemed_by_year_includes_subtotals_for_both_dimensions(answer):
    assert answer("measure_redeemed") == [
        *(
            ("2022", year, amount)
            for year, amount in [
                ("2022", 515),
                ("2023", 75),
                ("2024", 20),
                ("all", 610),
            ]
        ),
        *(
            ("2023", year, amount)
            for year, amount in [("2023", 0), ("2024", 15), ("all", 15)]
        ),
        *(
            ("all", year, amount)
            for year, amount in [
                ("2022", 515),
                ("2023", 75),
                ("2024", 35),
                ("all", 625),
            ]
        ),
    ]


def test_breakage_forecast_extrapolates_from_expired_cohorts(answer):
    # The expired cohorts had a balance of 485 at age 2 and 220 at age 23.
    assert_rows_close(
        answer("breakage_forecast"),
        [(month("2023-12"), month("2025-11"), 45, 45 * 220 / 485)],
    )


def test_breakage_is_recognized_in_proportion_to_redemptions(answer):
    month_filter = (
        "date_format(activity_month, 'yyyy-MM') IN ('2022-02', '2023-12', '2024-01')"
    )
    assert answer("breakage_recognition", where=month_filter) == [
        (month("2022-02"), 0, 90 * Decimal(80) / 400 + 130 * Decimal(10) / 200),
        (month("2023-12"), 90, 0),
        (month("2024-01"), 130, Decimal("13") + Decimal("7.73")),
    ]


def test_posting_delays_are_measured_from_month_end(answer):
    posting_times = [
        None,
        "2024-01-31 23:59:59",
        "2024-02-01 00:00:00",
        "2024-03-01 08:00:00",
    ]
    rows = [
        (f"R{i}", "K", "2024-01-05", 2**i, posted_at)
        for i, posted_at in enumerate(posting_times)
    ]
    assert answer("posting_delays", card_redemption=rows) == [
        ("redemption", month("2024-01"), 4, 2, 12, 30)
    ]


def make_upload_rows(file_id, ledger, *lines):
    return [
        (file_id, line_no, ledger, line) for line_no, line in enumerate(lines, start=1)
    ]


def test_card_history_adds_version_only_when_values_change(answer):
    def make_update(update_id, status, day_of_month, card_id="C01"):
        return (
            update_id,
            card_id,
            *EXAMPLE_CARDS[0][1:5],
            status,
            f"2024-01-0{day_of_month} 00:00:00",
        )

    updates = [
        make_update(1, "ACTIVE", 1),
        make_update(3, "VOIDED", 2),
        make_update(2, "LOST", 2),
        make_update(4, None, 3),
    ]
    updates += [make_update(5, "ACTIVE", 4)] * 2 + [make_update(6, "ACTIVE", 5, "NEW")]
    columns = (
        "card_id",
        "version_no",
        "status",
        "valid_from",
        "valid_to",
        "is_current",
    )
    assert answer(
        "card_version_history",
        *columns,
        card_issuance=EXAMPLE_CARDS[:2],
        issuance_updates=updates,
    ) == [
        ("C01", 1, "ACTIVE", None, parse_timestamp("2024-01-02"), False),
        (
            "C01",
            2,
            "VOIDED",
            parse_timestamp("2024-01-02"),
            parse_timestamp("2024-01-04"),
            False,
        ),
        ("C01", 3, "ACTIVE", parse_timestamp("2024-01-04"), None, True),
        ("C02", 1, "ACTIVE", None, None, True),
        ("NEW", 1, "ACTIVE", parse_timestamp("2024-01-05"), None, True),
    ]


def test_conversion_uses_latest_valid_rate_as_of_issuance_month(answer):
    rates = [
        (1, "EUR", "2021-11-01", "2"),
        (2, "EUR", "2021-11-01", "1.100025"),
        (3, "EUR", "2022-01-01", "0"),
    ]
    rates += [
        (4, "EUR", "2022-02-01", "1.5"),
        (5, "GBP", "2022-02-01", "2"),
        (6, "USD", "2021-01-01", "9"),
    ]
    tables = {
        "card_issuance": EXAMPLE_CARDS,
        "card_redemption": EXAMPLE_REDEMPTIONS,
        "exchange_rates": rates,
    }
    columns = (
        "unconverted_cards",
        "cohort_issued_amount",
        "cumulative_redeemed_amount",
        "breakage_amount",
    )
    # January: 265 USD, 200 EUR worth 220.005 USD, and a GBP card that has no exchange rate yet.
    assert answer("cohort_mart_converted", *columns, where="is_expired", **tables) == [
        (0, 250 + 120, 170 + 45, 80 + 75),
        (1, Decimal("485.01"), Decimal("395.01"), 90),
    ]


def test_customer_participation_includes_all_of_their_cards(answer):
    rows = answer(
        "cohort_participation",
        where="months_since_issuance <= 2 AND cohort_month < '2023-01-01'",
    )
    assert [row[2:] for row in rows] == [
        (6, 1, 1, 5, 4, 1, 1, 3),
        (6, 1, 2, 5, 4, 1, 2, 3),
        (6, 1, 3, 4, 4, 1, 2, 3),
        (4, 1, 1, 4, 3, 1, 1, 3),
        (4, 2, 3, 3, 3, 2, 3, 2),
        (4, 0, 3, 4, 3, 0, 3, 3),
    ]


def test_late_arriving_redemption_reverses_breakage_in_posting_month(answer):
    cards = [("K", "U", "2022-01-05", 100, "EUR", "ACTIVE", "2022-03-01 00:00:00")]
    redemptions = [
        ("R1", "K", "2022-01-06", 30),
        ("R2", "K", "2023-12-31", 90, "2024-02-10 00:00:00"),
    ]
    redemptions += [("R3", "K", "2024-01-01", -50)]
    columns = ("close_month", "entry", "amount")
    assert answer(
        "month_end_journal", *columns, card_issuance=cards, card_redemption=redemptions
    ) == [
        (month("2022-03"), "issued", 100),
        (month("2022-03"), "redeemed", 30),
        (month("2023-12"), "breakage", 70),
        (month("2024-02"), "breakage", -70),
        (month("2024-02"), "redeemed", 70),
    ]


@pytest.fixture(scope="module")
def trillion_issued(tmp_path_factory):
    """Write one just-expired cohort of maximum-value cards, each 25% redeemed in its second month."""
    cards = [
        (f"K{i}", "U", "2022-01-05", LARGEST, "USD", "ACTIVE") for i in range(MANY)
    ]
    redemptions = [(f"R{i}", f"K{i}", "2022-02-05", 25_000_000) for i in range(MANY)]
    redemptions.append(("LAST", "K0", "2023-12-05", 0))
    return write_data_folder(
        tmp_path_factory.mktemp("issued"),
        card_issuance=cards,
        card_redemption=redemptions,
    )


@pytest.fixture(scope="module")
def trillion_redeemed(tmp_path_factory):
    """Write one low-value card that is overdrawn by maximum-value transactions in its second month."""
    cards = [("K", "U", "2022-01-05", 100, "USD", "ACTIVE")]
    redemptions = [(f"R{i}", "K", "2022-02-05", LARGEST) for i in range(MANY)]
    return write_data_folder(
        tmp_path_factory.mktemp("redeemed"),
        card_issuance=cards,
        card_redemption=redemptions,
    )


EXPECTED_FOR_TRILLION_ISSUED = {
    "lifecycle_summary": (0, (ISSUED, LEFT, 75)),
    "kpi_summary": (0, (ISSUED, REDEEMED, LEFT, 100 * (1 - SHARE), MANY)),
    "build_summary": (0, (24, ISSUED, LEFT)),
    "export_mart_csv": (
        0,
        (1, f"2022-01-01,2022-01-01,0,{MANY},{ISSUED},0.00,0.00,{ISSUED},false,0.00"),
    ),
    "redemption_curve": (1, (1, 25)),
    "slowest_cohorts": (0, (month("2022-01"), 25)),
    "cohort_triangle": (0, (month("2022-01"), 0.0, *[100 * SHARE] * 12)),
    "redemption_milestones": (0, (month("2022-01"), 25, 25, 25, 25)),
    "liability_rollforward": (1, (month("2022-02"), ISSUED, 0, REDEEMED, 0, LEFT)),
    "measure_redemption_rate": (-1, ("cohort_month", "2022-01-01", SHARE * 23 / 24)),
    "measure_breakage_rate": (-1, ("cohort_month", "2022-01-01", (1 - SHARE) / 24)),
    "breakage_recognition": (1, (month("2022-02"), 0, LEFT)),
    "total_issued": (0, (ISSUED,)),
    "cohort_pct_redeemed": (1, (month("2022-01"), 1, 100 * SHARE)),
    "cohort_labels": (0, ("2022-01", "10,001", "$1,000,099,999,900", "25.0%")),
    "breakage_trend": (0, (month("2022-01"), LEFT)),
    "breakage_schedule": (0, (month("2022-01"), month("2023-12"), LEFT, 0)),
}
EXPECTED_FOR_TRILLION_REDEEMED = {
    "redemption_velocity": (1, (month("2022-02"), ISSUED)),
    "velocity_change": (1, (month("2022-02"), ISSUED, ISSUED, None, None, None)),
    "measure_redeemed": (-1, ("all", "all", ISSUED)),
    "quietest_months": (1, (month("2022-02"), ISSUED)),
}


@pytest.mark.parametrize(
    "name", EXPECTED_FOR_TRILLION_ISSUED | EXPECTED_FOR_TRILLION_REDEEMED
)
def test_reports_do_not_overflow_above_one_trillion(
    spark, trillion_issued, trillion_redeemed, name
):
    row_index, expected = (
        EXPECTED_FOR_TRILLION_ISSUED | EXPECTED_FOR_TRILLION_REDEEMED
    )[name]
    rows = collect_rows(
        QUERIES[name](
            spark,
            (
                trillion_issued
                if name in EXPECTED_FOR_TRILLION_ISSUED
                else trillion_redeemed
            ),
        )
    )
    assert_rows_close([rows[row_index]], [expected])


def test_plateau_fit_does_not_overflow_above_one_trillion(spark, trillion_issued):
    (fit,) = QUERIES["redemption_plateau_fit"](spark, trillion_issued).collect()
    assert fit.plateau == pytest.approx(0.25, abs=0.005)
