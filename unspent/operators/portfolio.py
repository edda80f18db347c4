"""Portfolio-wide analyses that need card-level detail not available in the mart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from unspent.functions.money import (
    clamp,
    value_or_zero,
    percent,
    ratio,
    sum_or_zero,
    to_money,
    round_two_places,
)
from unspent.functions.months import month_date
from unspent.ledgers import LIFETIME_MONTHS, Ledgers, expiry_age
from unspent.operators.lifecycle import (
    card_activity,
    card_terms,
    closing_balances,
    expired_cards,
    fetch_horizon_month,
    horizon_month,
    unexpired_ledgers,
    monthly_flows,
)

# Exclusive upper bounds of the face value bands, in whole currency units. The last band is open-ended.
FACE_BAND_LIMITS = (25, 50, 100, 200)


def face_band(face_cents: Column) -> Column:
    """Return the band label for a face value in cents."""
    band_cases = (
        when(face_cents < limit * 100, f"under_{limit}") for limit in FACE_BAND_LIMITS
    )
    return coalesce(*band_cases, lit(f"from_{FACE_BAND_LIMITS[-1]}"))


def breakage_by_segment(ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Aggregate breakage by currency and face value band, breaking out the portion from cards with nothing redeemed."""
    cards = expired_cards(ledgers, lifetime).select(
        "card_id", "currency", "cohort", "face"
    )
    return (
        closing_balances(cards, ledgers.redemptions, lifetime)
        .groupBy("currency", face_band(col("face")).alias("face_band"))
        .agg(
            count("*").alias("cards"),
            to_money(F.sum("face")).alias("issued"),
            to_money(F.sum("balance")).alias("breakage"),
            to_money(F.sum(value_or_zero(col("redeemed") == 0, "balance"))).alias(
                "unused_breakage"
            ),
        )
        .withColumn(
            "breakage_rate_pct", round_two_places(percent("breakage", "issued"))
        )
    )


def liability_aging(ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Aggregate outstanding balances by currency and months since last use, or since issuance for unused cards.

    Dormancy fees and unclaimed-property rules are based on inactivity rather than card age.
    """
    horizon = fetch_horizon_month(ledgers)
    unexpired = unexpired_ledgers(ledgers, horizon, lifetime)
    cards = card_terms(unexpired.issuance).select(
        "card_id", "currency", "cohort", "face"
    )
    return (
        card_activity(
            cards,
            monthly_flows(unexpired.redemptions, cards),
            lifetime,
            keep_unused=True,
        )
        .groupBy(*cards.columns)
        .agg(
            (col("face") - clamp(sum_or_zero("flow"), "face")).alias("balance"),
            coalesce(F.max("month"), "cohort").alias("last_active"),
        )
        .filter(col("balance") > 0)
        .withColumn("idle_months", horizon - col("last_active"))
        .groupBy("currency", "idle_months")
        .agg(count("*").alias("cards"), to_money(F.sum("balance")).alias("outstanding"))
    )


def lifetime_scenarios(
    ledgers: Ledgers, lifetimes: Sequence[int] = (12, 18, 24, 36, 48)
) -> DataFrame:
    """Compute portfolio totals from the recorded transactions under each expiry policy in `lifetimes`.

    Each policy is evaluated as a separate column, so all of them share a single pass over the ledgers.
    """
    cards = card_terms(ledgers.issuance).select("card_id", "cohort", "face")
    net_cols = {months: f"net_{months}" for months in lifetimes}
    per_card = (
        card_activity(
            cards,
            monthly_flows(ledgers.redemptions, cards),
            max(lifetimes),
            keep_unused=True,
        )
        .groupBy(*cards.columns)
        .agg(
            *(
                F.sum(value_or_zero(col("age") < months, "flow")).alias(name)
                for months, name in net_cols.items()
            )
        )
    )
    per_cohort = per_card.groupBy("cohort").agg(
        count("*").alias("cards"),
        F.sum("face").alias("issued"),
        array(*(F.sum(clamp(name, "face")) for name in net_cols.values())).alias(
            "redeemed"
        ),
    )

    def build_scenario(index: int, months: int) -> Column:
        is_expired = col("cohort_age") >= expiry_age(months)
        redeemed = col("redeemed")[index]
        balance = col("issued") - redeemed
        return struct(
            lit(months).alias("lifetime_months"),
            sum_or_zero(value_or_zero(is_expired, "cards")).alias("expired_cards"),
            to_money(sum_or_zero("issued")).alias("total_issued"),
            to_money(sum_or_zero(redeemed)).alias("total_redeemed"),
            to_money(sum_or_zero(value_or_zero(is_expired, balance))).alias(
                "total_breakage"
            ),
            to_money(sum_or_zero(value_or_zero(~is_expired, balance))).alias(
                "outstanding"
            ),
        )

    return (
        per_cohort.withColumn("cohort_age", horizon_month(ledgers) - col("cohort"))
        .agg(
            array(
                *(
                    build_scenario(index, months)
                    for index, months in enumerate(net_cols)
                )
            ).alias("scenarios")
        )
        .select(inline("scenarios"))
        .withColumn(
            "breakage_rate_pct",
            round_two_places(percent("total_breakage", "total_issued")),
        )
    )


def time_to_first_use(ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Summarize the number of days from issuance to first payment for each cohort.

    The median and 90th percentile are exact. They are computed from a histogram of days to first payment, which
    has at most one row per day of the card lifetime, regardless of cohort size.
    """
    cards = card_terms(ledgers.issuance).select("card_id", "cohort", "issuance_date")
    payments = ledgers.redemptions.filter(col("redemption_amount") > 0)
    flows = monthly_flows(payments, cards, first_date=F.min("redemption_date"))
    days_to_first_use = datediff(F.min("first_date"), "issuance_date")
    wait_days, used = col("wait"), col("used")
    window = Window.partitionBy("cohort")
    histogram = (
        card_activity(cards, flows, lifetime, keep_unused=True)
        .groupBy(*cards.columns)
        .agg(when(days_to_first_use < 0, 0).otherwise(days_to_first_use).alias("wait"))
        .groupBy("cohort", "wait")
        .agg(count("*").alias("cards"), count(wait_days).alias("used"))
        .withColumns(
            {
                "used_so_far": F.sum(used).over(window.orderBy(wait_days)),
                "used_ever": F.sum(used).over(window),
            }
        )
    )

    def percentile(pct: int) -> Column:
        return F.min(
            when(col("used_so_far") * 100 >= col("used_ever") * pct, wait_days)
        )

    return histogram.groupBy(month_date("cohort").alias("cohort_month")).agg(
        F.sum("cards").alias("cards"),
        F.sum(used).alias("used_cards"),
        ratio(F.sum(wait_days * used), F.sum(used)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
    )
