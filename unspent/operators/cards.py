"""Card-level balances, statements and redemption patterns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, greatest, lit, posexplode, when

from unspent.functions.money import clamp, value_or_zero, to_cents, to_money
from unspent.functions.months import month_date, month_number
from unspent.ledgers import ACTIVE, LIFETIME_MONTHS, Ledgers, expiry_age
from unspent.operators.lifecycle import (
    balance_spans,
    card_activity,
    card_terms,
    closing_balances,
    horizon_month,
    monthly_flows,
    running_net,
)
from unspent.operators.running import CardBlocks, running_sum
from unspent.schemas import AMOUNT_TYPE, REDEMPTION_SPEC

DORMANCY_MONTHS = 12


def is_within_lifetime(lifetime: int = LIFETIME_MONTHS) -> Column:
    """Return whether a transaction, joined to its card, is dated between the issue month and expiry."""
    return (month_number("redemption_date") - col("cohort")).between(
        0, expiry_age(lifetime)
    )


def card_balances(ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Split each active card's face value into `redeemed`, `outstanding` and `breakage` amounts."""
    cards = card_terms(ledgers.issuance).select(
        "card_id", "customer_id", "currency", "cohort", "face"
    )
    expiration_month = col("cohort") + expiry_age(lifetime)
    is_expired = col("is_expired")
    return (
        closing_balances(cards, ledgers.redemptions, lifetime)
        .withColumn("is_expired", expiration_month <= horizon_month(ledgers))
        .select(
            "card_id",
            "customer_id",
            "currency",
            to_money("face", AMOUNT_TYPE).alias("issued_amount"),
            month_date(expiration_month).alias("expiration_month"),
            is_expired,
            to_money("redeemed", AMOUNT_TYPE).alias("redeemed"),
            to_money(value_or_zero(~is_expired, "balance"), AMOUNT_TYPE).alias(
                "outstanding"
            ),
            to_money(value_or_zero(is_expired, "balance"), AMOUNT_TYPE).alias(
                "breakage"
            ),
        )
    )


def card_statements(ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Return each active card's transactions, numbered by date and then ID, with a running balance."""
    cards = card_terms(ledgers.issuance).select("card_id", "cohort", "face")
    transactions = ledgers.redemptions.select(*REDEMPTION_SPEC.columns)
    blocks = CardBlocks(transactions, ["redemption_date", "redemption_id"])
    statement_lines = blocks.accumulate(
        blocks.with_cards(cards).filter(is_within_lifetime(lifetime)),
        line_no=running_sum(lit(1)),
        net=running_sum(to_cents("redemption_amount")),
    )
    return statement_lines.select(
        *REDEMPTION_SPEC.columns,
        "line_no",
        to_money("net").alias("running_total"),
        to_money(col("face") - clamp("net", "face"), AMOUNT_TYPE).alias(
            "balance_after"
        ),
    )


def classify_cards(ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Label every card, active or not, with the first of nine patterns that matches its history to date.

    Overdrafts are evaluated at month end, so an excess refunded within the same month does not count.
    """
    cards = card_terms(ledgers.issuance).select("card_id", "cohort", "face")
    flows = monthly_flows(ledgers.redemptions, cards)
    usage = (
        card_activity(cards, flows, lifetime, keep_unused=True)
        .withColumn("net", running_net())
        .groupBy("card_id", "face")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum("flow").alias("net"),
            F.sum("paid").alias("paid"),
            F.max("net").alias("peak"),
            F.min("age").alias("first_age"),
        )
    )
    face_value = col("face")
    first_age = col("first_age")
    transaction_count = col("transactions")
    # Months before the first transaction have a running total of 0, which already exceeds a negative face value.
    peak_redeemed = greatest("peak", when(first_age > 0, 0))
    is_single_full_redemption = (transaction_count == 1) & (col("net") == face_value)
    pattern = (
        when(transaction_count.isNull(), "never_redeemed")
        .when(peak_redeemed > face_value, "overdraft")
        .when(col("net") < col("paid"), "refund")
        .when(first_age >= DORMANCY_MONTHS, "long_dormancy")
        .when(is_single_full_redemption & (first_age == 0), "same_month")
        .when(is_single_full_redemption, "full_single")
        .when(transaction_count > 1, "partial_multi")
        .otherwise("partial_residual")
    )
    inactive = ledgers.issuance.filter(col("status") != ACTIVE).select(
        "card_id", lit("voided").alias("pattern")
    )
    return usage.select("card_id", pattern.alias("pattern")).unionByName(inactive)


def dormancy_spells(
    ledgers: Ledgers, min_months: int = DORMANCY_MONTHS, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Find periods of at least `min_months` in which a card had a positive balance and no transactions.

    A period's `outcome` is `expired` if it ends at expiry, `ongoing` if it reaches the horizon, or else `reactivated`.
    """
    cards = card_terms(ledgers.issuance).select("card_id", "cohort", "face")
    first_dormant_age = col("first_age") + (col("transactions") > 0).cast("int")
    last_age = col("last_age")
    dormant_months = last_age - first_dormant_age + 1
    balance = col("face") - clamp("net", "face")
    outcome = (
        when(last_age == expiry_age(lifetime), "expired")
        .when(last_age == col("end_age"), "ongoing")
        .otherwise("reactivated")
    )
    return (
        balance_spans(cards, ledgers.redemptions, horizon_month(ledgers), lifetime)
        .filter((dormant_months >= min_months) & (balance > 0))
        .select(
            "card_id",
            month_date(col("cohort") + first_dormant_age).alias("first_month"),
            dormant_months.alias("months"),
            to_money(balance, AMOUNT_TYPE).alias("balance"),
            outcome.alias("outcome"),
        )
    )


def flatten_redemptions(histories: DataFrame) -> DataFrame:
    """Explode each card's `redemptions` array into ledger rows.

    IDs are `<card_id>-R<n>`, where `n` is the 1-based array position. Repeated exports of a card are deduplicated.
    """
    # Deduplicate after exploding to avoid shuffling a very large array as a single row.
    entries = histories.select(
        "card_id", posexplode("redemptions").alias("position", "entry")
    ).distinct()
    return entries.select(
        concat("card_id", lit("-R"), (col("position") + 1).cast("string")).alias(
            "redemption_id"
        ),
        "card_id",
        "entry.redemption_date",
        "entry.redemption_amount",
    )
