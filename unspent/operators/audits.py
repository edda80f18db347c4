"""Data quality audits of the stored ledgers: rows the mart excludes, amounts it clamps, and suspicious postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    last_day,
    lit,
    struct,
    when,
)

from unspent.functions.money import (
    clamp,
    value_or_zero,
    sum_or_zero,
    to_cents,
    to_money,
)
from unspent.functions.months import month_date, month_number, month_start
from unspent.ledgers import ACTIVE, LIFETIME_MONTHS, VOIDED, Ledgers, expiry_age
from unspent.operators.lifecycle import (
    balance_spans,
    card_terms,
    horizon_month,
    monthly_flows,
)
from unspent.operators.running import CardBlocks, running_max
from unspent.schemas import AMOUNT_TYPE, REDEMPTION_SPEC, TOTAL_TYPE, LedgerSpec


def status_audit(ledgers: Ledgers) -> DataFrame:
    """Summarize cards, issued value and redemptions by raw status value, and show how the mart treats each status.

    `near_active` marks a status that differs from ACTIVE only in case or padding. Such cards are excluded
    from the mart although they were probably meant to be included.
    """
    card_usage = ledgers.redemptions.groupBy("card_id").agg(
        count("*").alias("transactions"),
        F.sum(to_cents("redemption_amount")).alias("net"),
    )
    status = col("status")
    treatment = (
        when(status == ACTIVE, "counted")
        .when(status == VOIDED, "voided")
        .when(status.rlike(rf"(?i)\A *{ACTIVE} *\z"), "near_active")
        .otherwise("unknown")
    )
    return (
        ledgers.issuance.join(card_usage, "card_id", "left")
        .groupBy("status")
        .agg(
            treatment.alias("treatment"),
            count("*").alias("cards"),
            to_money(F.sum(to_cents("issued_amount"))).alias("issued"),
            count("transactions").alias("used_cards"),
            sum_or_zero("transactions").alias("redemptions"),
            to_money(sum_or_zero("net")).alias("redeemed"),
        )
    )


def ledger_reconciliation(
    ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Aggregate each month's transactions by bucket: `in_mart` or the first matching exclusion reason."""
    cards = ledgers.issuance.select(
        "card_id",
        month_number("issuance_date").alias("cohort"),
        (col("status") == ACTIVE).alias("is_active"),
    )
    age = col("month") - col("cohort")
    bucket = (
        when(col("is_active").isNull(), "unknown_card")
        .when(~col("is_active"), "inactive_card")
        .when(age < 0, "before_issue_month")
        .when(age > expiry_age(lifetime), "after_expiry")
        .otherwise("in_mart")
    )
    return (
        monthly_flows(ledgers.redemptions)
        .join(cards, "card_id", "left")
        .groupBy("month", bucket.alias("bucket"))
        .agg(
            F.sum("transactions").alias("redemptions"),
            to_money(F.sum("flow")).alias("amount"),
        )
        .select(
            month_date("month").alias("activity_month"),
            "bucket",
            "redemptions",
            "amount",
        )
    )


def overdraft_audit(ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Report the cards for which clamping changed a month-end total, and by how much.

    The gap (net total minus clamped redeemed amount) is positive for an overdraft, and negative
    when refunds exceed payments.
    """
    cards = card_terms(ledgers.issuance).select("card_id", "cohort", "face")
    gap, zero = col("gap"), lit(0)
    return (
        balance_spans(cards, ledgers.redemptions, horizon_month(ledgers), lifetime)
        .withColumn("gap", col("net") - clamp("net", "face"))
        .filter(gap != 0)
        .groupBy("card_id")
        .agg(
            to_money(F.max("face"), AMOUNT_TYPE).alias("issued_amount"),
            month_date(F.min(col("cohort") + col("first_age"))).alias("first_month"),
            F.sum(col("last_age") - col("first_age") + 1)
            .cast("int")
            .alias("months_affected"),
            to_money(greatest(F.max(gap), zero)).alias("peak_overdraft"),
            to_money(greatest(-F.min(gap), zero)).alias("peak_excess_refund"),
            to_money(sum_or_zero(when(col("last_age") == col("end_age"), gap))).alias(
                "final_gap"
            ),
        )
    )


def posting_delays(ledger: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Report the count and amount of late-arriving rows per month, and the maximum delay in days after month end.

    This shows how long a month must stay open before its figures are complete.
    """
    days_late = datediff(col("posted_at").cast("date"), last_day(spec.date))
    return ledger.groupBy(month_start(spec.date).alias("activity_month")).agg(
        count("*").alias("row_count"),
        count_if(days_late > 0).alias("late_rows"),
        to_money(F.sum(value_or_zero(days_late > 0, to_cents(spec.amount)))).alias(
            "late_amount"
        ),
        greatest(F.max(days_late), lit(0)).alias("days_until_complete"),
    )


def double_postings(redemptions: DataFrame) -> DataFrame:
    """Find groups of suspected duplicate transactions: different IDs but the same card, date and non-zero amount."""
    return (
        redemptions.filter(col("redemption_amount") != 0)
        .groupBy("card_id", "redemption_date", "redemption_amount")
        .agg(count("*").alias("postings"), F.min("redemption_id").alias("first_id"))
        .filter(col("postings") > 1)
        .withColumn(
            "excess_amount",
            (col("redemption_amount") * (col("postings") - 1)).cast(TOTAL_TYPE),
        )
    )


def refund_matching(redemptions: DataFrame) -> DataFrame:
    """Match each refund to its card's latest payment on or before the refund date, with nulls if there is none.

    This as-of join sorts each card's payments and refunds together and takes a running maximum, which avoids
    a self-join. Ties between payments on the same day are broken by the highest ID.
    """
    amount = col("redemption_amount")
    date = col("redemption_date")
    transactions = (
        redemptions.select(*REDEMPTION_SPEC.columns)
        .filter(amount != 0)
        .withColumn("is_refund", amount < 0)
    )
    is_refund = col("is_refund")
    blocks = CardBlocks(transactions, ["redemption_date", "is_refund", "redemption_id"])
    payment_struct = struct(
        date.alias("date"), col("redemption_id").alias("id"), amount.alias("amount")
    )
    return (
        blocks.accumulate(
            blocks.rows, payment=running_max(when(~is_refund, payment_struct))
        )
        .filter(is_refund)
        .select(
            *REDEMPTION_SPEC.columns,
            col("payment.id").alias("payment_id"),
            col("payment.amount").alias("payment_amount"),
            datediff(date, "payment.date").alias("days_since"),
            (-amount > col("payment.amount")).alias("exceeds_payment"),
        )
    )
