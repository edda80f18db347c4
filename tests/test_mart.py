"""Tests for the mart and its reports against hand-calculated values and a per-card reference implementation."""

from collections import defaultdict
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import raise_error

from tests.samples import EXAMPLE_CARDS, EXAMPLE_REDEMPTIONS
from tests.support import assert_rows_close, make_ledgers, month, collect_rows
from unspent import Warehouse, cohort_mart
from unspent.operators import customers, dashboard, portfolio, reports
from unspent.operators.card_months import card_month_ledger, cohort_rollup
from unspent.operators.cards import card_balances, classify_cards
from unspent.operators.lifecycle import horizon_month
from unspent.operators.mart import cast_to_reporting_types
from unspent.plans.build import build_mart
from unspent.schemas import AMOUNT_TYPE, MART_SPEC
from unspent.sources.scratch import checkpoint


@pytest.fixture(scope="module")
def ledgers(spark):
    return make_ledgers(spark, EXAMPLE_CARDS, EXAMPLE_REDEMPTIONS)


@pytest.fixture(scope="module")
def mart(ledgers):
    return checkpoint(cohort_mart(ledgers))


def month_after(start, months):
    year, month_index = divmod(start.year * 12 + start.month - 1 + months, 12)
    return start.replace(year=year, month=month_index + 1)


def test_mart_matches_expected_values(mart):
    # Per cohort: card count, issued amount, months observed, and {age: (net flow, cumulative redeemed)} for ages with transactions.
    cohorts = {
        "2022-01": (
            6,
            490,
            24,
            {0: (25, 25), 1: (80, 105), 2: (100, 205), 6: (120, 325), 15: (75, 400)},
        ),
        "2022-02": (
            4,
            330,
            24,
            {0: (-10, 10), 1: (170, 140), 2: (-30, 130), 3: (60, 180), 23: (20, 200)},
        ),
        "2023-12": (1, 60, 3, {1: (15, 15)}),
    }
    expected = []
    for cohort, (
        card_count,
        issued,
        months_observed,
        activity_by_age,
    ) in cohorts.items():
        cumulative = 0
        for age in range(months_observed):
            net_flow, cumulative = activity_by_age.get(age, (0, cumulative))
            balance = issued - cumulative
            key = (month(cohort), month_after(month(cohort), age), age)
            expected.append(
                (
                    *key,
                    card_count,
                    issued,
                    net_flow,
                    cumulative,
                    balance,
                    age == 23,
                    balance if age == 23 else 0,
                )
            )
    assert mart.schema.simpleString() == MART_SPEC.schema.simpleString()
    assert collect_rows(mart) == expected


def test_reports_match_expected_values(mart):
    assert collect_rows(reports.control_totals(mart)) == [(51, 880, 220)]
    assert collect_rows(reports.lifecycle_summary(mart)) == [(880, 220, 25)]
    curve = [
        str(pct)
        for _, pct in collect_rows(reports.redemption_curve(mart), ordered=True)
    ]
    assert curve == [
        "2.71",
        "29.62",
        "35.41",
        *["48.19"] * 3,
        *["60.44"] * 9,
        *["68.09"] * 8,
        "71.12",
    ]
    cohorts = collect_rows(reports.breakage_by_cohort(mart), ordered=True)
    assert [row[1:] for row in cohorts] == [(490, 90), (330, 130), (60, 0)]
    assert collect_rows(reports.slowest_cohorts(mart), ordered=True) == [
        (month("2022-02"), Decimal("54.55")),
        (month("2022-01"), Decimal("66.33")),
    ]
    velocity = [
        net_flow
        for _, net_flow in collect_rows(reports.redemption_velocity(mart), ordered=True)
    ]
    assert (len(velocity), velocity[:5], sum(velocity)) == (
        26,
        [25, 70, 270, -30, 60],
        625,
    )


def test_dashboard_matches_expected_values(mart, ledgers):
    kpis_df = dashboard.kpi_summary(mart)
    assert collect_rows(kpis_df) == [(880, 615, 220, 25.0, 11)]
    assert [tile[2] for tile in collect_rows(dashboard.kpi_tiles(kpis_df))] == [
        "$880",
        "$615",
        "$220",
        "25.0%",
        "11",
    ]
    assert collect_rows(dashboard.cohort_triangle(mart, cohorts=1, ages=4)) == [
        (month("2023-12"), 0, 25, 25, None)
    ]
    currencies = collect_rows(
        dashboard.currency_breakdown(ledgers.issuance), ordered=True
    )
    assert currencies == [("USD", 515), ("EUR", 280), ("GBP", 85)]


def test_classify_cards_returns_expected_patterns(ledgers):
    assert [pattern for _, pattern in collect_rows(classify_cards(ledgers))] == [
        *(
            "full_single",
            "partial_multi",
            "never_redeemed",
            "same_month",
            "long_dormancy",
            "voided",
        ),
        *(
            "never_redeemed",
            "overdraft",
            "refund",
            "partial_multi",
            "overdraft",
            "partial_residual",
        ),
    ]


def test_total_redeemed_uses_latest_cumulative_not_max(spark):
    ledgers_with_refund = make_ledgers(
        spark,
        EXAMPLE_CARDS,
        [*EXAMPLE_REDEMPTIONS, ("C12-R2", "C12", "2024-02-10", -5)],
    )
    assert (
        dashboard.kpi_summary(cohort_mart(ledgers_with_refund)).first().total_redeemed
        == 610
    )


def test_horizon_includes_voided_card_transactions(spark):
    non_voided_redemptions = [row for row in EXAMPLE_REDEMPTIONS if row[1] != "C06"]
    assert (
        cohort_mart(make_ledgers(spark, EXAMPLE_CARDS, non_voided_redemptions)).count()
        == 50
    )


def test_mart_row_count_for_36_cohorts_with_horizon_six_months_later(spark):
    cards = [
        (f"C{index}", "U", month_after(month("2022-01"), index), 50, "USD", "ACTIVE")
        for index in range(36)
    ]
    assert (
        cohort_mart(make_ledgers(spark, cards, [("R", "C35", "2025-06-15", 5)])).count()
        == 711
    )


def test_redemption_curve_rounds_half_up_when_averaging_repeating_decimals(spark):
    cards = [
        (f"C{index}", "U", f"2024-0{index}-01", 600, "USD", "ACTIVE")
        for index in (1, 2, 3)
    ]
    amounts = {1: "200.00", 2: "200.00", 3: "500.09"}
    redemptions = [
        (f"R{index}", f"C{index}", f"2024-0{index}-02", amount)
        for index, amount in amounts.items()
    ]
    curve_df = reports.redemption_curve(
        cohort_mart(make_ledgers(spark, cards, redemptions))
    )
    assert curve_df.first().avg_pct_redeemed == Decimal("50.01")


def test_large_cohort_total_is_exact_and_reporting_cast_raises_on_overflow(spark):
    cards = [
        (f"C{index}", "U", "2024-01-01", "99999999.99", "USD", "ACTIVE")
        for index in range(10_001)
    ]
    mart_df = cohort_mart(make_ledgers(spark, cards))
    assert reports.breakage_by_cohort(mart_df).first().cohort_issued_amount == Decimal(
        "1000099999899.99"
    )
    with pytest.raises(ArithmeticException):
        cast_to_reporting_types(mart_df).collect()


def test_failed_build_preserves_previous_mart_and_rerun_is_idempotent(
    spark, ledgers, mart, tmp_path
):
    target_table = Warehouse(spark, str(tmp_path)).mart
    build_mart(ledgers, target_table)
    failing_df = ledgers.redemptions.withColumn(
        "redemption_amount", raise_error("unreadable").cast(AMOUNT_TYPE)
    )
    with pytest.raises(Exception, match="unreadable"):
        build_mart(ledgers._replace(redemptions=failing_df), target_table)
    assert (
        collect_rows(target_table.read())
        == collect_rows(build_mart(ledgers, target_table))
        == collect_rows(mart)
    )


@pytest.mark.parametrize("lifetime", [1, 13])
def test_liability_reports_reconcile_with_custom_lifetime(spark, lifetime):
    ledgers = make_ledgers(spark, EXAMPLE_CARDS, EXAMPLE_REDEMPTIONS)
    scenario = portfolio.lifetime_scenarios(ledgers, [lifetime]).first()
    mart_df = checkpoint(cohort_mart(ledgers, lifetime))
    cases = [
        (reports.breakage_schedule(mart_df, lifetime), "recognized", "at_risk"),
        (
            reports.liability_rollforward(mart_df, horizon_month(ledgers)),
            "breakage",
            "issued - redeemed - breakage",
        ),
        (card_balances(ledgers, lifetime), "breakage", "outstanding"),
        (
            customers.customer_rollup(ledgers, lifetime),
            "breakage",
            "remaining - breakage",
        ),
        (portfolio.breakage_by_segment(ledgers, lifetime), "breakage", None),
        (portfolio.liability_aging(ledgers, lifetime), None, "outstanding"),
        (
            customers.expiring_balances(
                ledgers, within_months=lifetime, lifetime=lifetime
            ),
            None,
            "balance",
        ),
    ]
    for report_df, *amount_exprs in cases:
        for amount_expr, expected in zip(
            amount_exprs, (scenario.total_breakage, scenario.outstanding)
        ):
            assert (
                amount_expr is None
                or report_df.selectExpr(f"coalesce(sum({amount_expr}), 0)").first()[0]
                == expected
            )


def test_lifetime_must_be_positive(ledgers):
    with pytest.raises(ValueError, match="at least one month"):
        cohort_mart(ledgers, lifetime=0)


def compute_reference_mart(cards, lifetime):
    horizon = max(
        cohort + age
        for cohort, _, _, card_redemptions in cards
        for age in (0, *(age for age, _ in card_redemptions))
    )
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for cohort, face_value, is_active, card_redemptions in cards:
        for age in range(min(lifetime, horizon - cohort + 1) if is_active else 0):
            net_flow = sum(
                amount
                for redemption_age, amount in card_redemptions
                if redemption_age == age
            )
            cumulative = sum(
                amount
                for redemption_age, amount in card_redemptions
                if 0 <= redemption_age <= age
            )
            for index, value in enumerate(
                (1, face_value, net_flow, min(max(cumulative, 0), face_value))
            ):
                totals[cohort, age][index] += value
    for (cohort, age), (card_count, issued, net_flow, redeemed) in sorted(
        totals.items()
    ):
        months = (
            month_after(month("1969-06"), offset) for offset in (cohort, cohort + age)
        )
        is_expiration_month = age == lifetime - 1
        balance = issued - redeemed
        yield (
            *months,
            age,
            card_count,
            issued,
            net_flow,
            redeemed,
            balance,
            is_expiration_month,
            balance if is_expiration_month else 0,
        )


AMOUNTS = st.integers(-4_000, 12_000).map(lambda cents: Decimal(cents) / 100)
CARD_REDEMPTIONS = st.lists(st.tuples(st.integers(-1, 7), AMOUNTS), max_size=6)
CARDS = st.lists(
    st.tuples(
        st.integers(0, 9),
        AMOUNTS,
        st.sampled_from([True, True, False]),
        CARD_REDEMPTIONS,
    ),
    min_size=8,
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(cards=CARDS, lifetime=st.sampled_from([1, 2, 5, 24]))
def test_cohort_mart_and_rollup_match_reference_implementation(spark, cards, lifetime):
    issuance, redemptions = [], []
    for index, (cohort, face_value, is_active, card_redemptions) in enumerate(cards):
        issuance_month = month_after(month("1969-06"), cohort)
        status = "ACTIVE" if is_active else "VOIDED"
        issuance.append(
            (
                f"C{index}",
                "U",
                issuance_month.replace(day=28),
                face_value,
                "USD",
                status,
            )
        )
        for age, amount in card_redemptions:
            redemptions.append(
                (
                    f"R{len(redemptions)}",
                    f"C{index}",
                    month_after(issuance_month, age),
                    amount,
                )
            )
    ledgers = make_ledgers(spark, issuance, redemptions)
    expected = list(compute_reference_mart(cards, lifetime))
    assert_rows_close(collect_rows(cohort_mart(ledgers, lifetime)), expected)
    assert_rows_close(
        collect_rows(cohort_rollup(card_month_ledger(ledgers, lifetime))), expected
    )
