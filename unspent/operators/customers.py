"""Customer-level rollups. IDs are matched exactly, and only active cards are included.

A bulk buyer may hold a large share of all cards, so rows are always aggregated by customer before any window
function is applied, to avoid skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first, grouping, row_number

from unspent.functions.money import value_or_zero, ratio, to_money
from unspent.functions.months import month_date
from unspent.ledgers import LIFETIME_MONTHS, Ledgers, expiry_age
from unspent.operators.lifecycle import (
    card_terms,
    closing_balances,
    fetch_horizon_month,
    horizon_month,
    unexpired_ledgers,
    oldest_unexpired_month,
)


def customer_rollup(ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Aggregate the latest card balances per customer. Expired balances count in both `remaining` and `breakage`."""
    cards = card_terms(ledgers.issuance).select(
        "card_id", "customer_id", "cohort", "face"
    )
    return (
        closing_balances(cards, ledgers.redemptions, lifetime)
        .withColumn(
            "is_expired", col("cohort") + expiry_age(lifetime) <= horizon_month(ledgers)
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("cards"),
            to_money(F.sum("face")).alias("issued"),
            to_money(F.sum("redeemed")).alias("redeemed"),
            to_money(F.sum("balance")).alias("remaining"),
            to_money(F.sum(value_or_zero(col("is_expired"), "balance"))).alias(
                "breakage"
            ),
        )
    )


def expiring_balances(
    ledgers: Ledgers, within_months: int = 3, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Sum balances expiring up to `within_months` after the horizon, per customer and currency, for reminders."""
    horizon = fetch_horizon_month(ledgers)
    cards, redemptions = unexpired_ledgers(ledgers, horizon, lifetime)
    expiring_cards = cards.filter(
        col("issuance_date") < oldest_unexpired_month(horizon + within_months, lifetime)
    )
    return (
        _cards_with_balance(Ledgers(expiring_cards, redemptions), lifetime)
        .groupBy("customer_id", "currency")
        .agg(
            count("*").alias("cards"),
            to_money(F.sum("balance")).alias("balance"),
            month_date(F.min("cohort") + expiry_age(lifetime)).alias(
                "first_expiration_month"
            ),
        )
    )


def top_customers_by_balance(
    ledgers: Ledgers, k: int = 10, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Return the top `k` customers per currency by unexpired balance, with their share of the currency total."""
    # Rank each currency's total row ahead of its customers. A single pass then yields both, and Spark applies
    # the rank limit within each task before shuffling by currency.
    rank_window = Window.partitionBy("currency").orderBy(
        desc("is_total"), desc("balance"), "customer_id"
    )
    return (
        _cards_with_balance(
            unexpired_ledgers(ledgers, fetch_horizon_month(ledgers), lifetime), lifetime
        )
        .groupingSets(
            [["currency", "customer_id"], ["currency"]], "currency", "customer_id"
        )
        .agg(
            grouping("customer_id").alias("is_total"),
            count("*").alias("open_cards"),
            F.sum("balance").alias("balance"),
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= k + 1)
        .select(
            "currency",
            (col("position") - 1).alias("place"),
            "customer_id",
            "open_cards",
            to_money("balance").alias("outstanding"),
            ratio("balance", first("balance").over(rank_window)).alias(
                "outstanding_share"
            ),
        )
        .filter(col("place") > 0)
    )


def repeat_customer_cohorts(issuance: DataFrame) -> DataFrame:
    """Group customers by first purchase month and count returning customers in each subsequent month."""
    purchases = (
        card_terms(issuance)
        .groupBy("customer_id", "cohort")
        .agg(count("*").alias("cards"), F.sum("face").alias("issued"))
        .withColumn("first", F.min("cohort").over(Window.partitionBy("customer_id")))
    )
    return (
        purchases.groupBy(
            month_date("first").alias("first_month"),
            (col("cohort") - col("first")).alias("months_since_first"),
        )
        .agg(
            count("*").alias("customers"),
            F.sum("cards").alias("cards"),
            to_money(F.sum("issued")).alias("issued"),
        )
        .withColumn(
            "cohort_customers",
            F.max("customers").over(Window.partitionBy("first_month")),
        )
        .withColumn("returning_share", ratio("customers", "cohort_customers"))
    )


def _cards_with_balance(ledgers: Ledgers, lifetime: int) -> DataFrame:
    """Return cards with a positive balance. `ledgers` must contain only unexpired cards."""
    cards = card_terms(ledgers.issuance).select(
        "card_id", "customer_id", "currency", "cohort", "face"
    )
    return closing_balances(cards, ledgers.redemptions, lifetime).filter(
        col("balance") > 0
    )
