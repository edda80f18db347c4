"""Distinct counts, by cohort and age, of cards and customers that spend, have ever spent or still have a balance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bit_xor, col, expr, getbit, lit

from unspent.functions.money import clamp, value_or_zero
from unspent.functions.months import explode_range, month_date
from unspent.ledgers import LIFETIME_MONTHS, Ledgers
from unspent.operators.frames import union_all
from unspent.operators.lifecycle import (
    card_activity,
    card_terms,
    horizon_month,
    last_observed_age,
    monthly_flows,
    running_net,
)
from unspent.schemas import AGE_COLUMN
from unspent.sources.scratch import materialize

STATES = ("using", "reached", "holding")
MAX_LIFETIME = 64


def cohort_participation(
    ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Return exact card and customer counts per cohort and observed age, in total and for each of `STATES`.

    A card is `using` in a month with a payment, `reached` from its first payment onward, and `holding` while it has a
    balance. Each state is a bitmask with one bit per age, and a customer's mask is the bitwise OR of their cards'.
    This avoids one row per card and month, and customers with many cards are partially aggregated before the shuffle.
    """
    if lifetime > MAX_LIFETIME:
        raise ValueError(
            f"Participation is counted for lifetimes of up to {MAX_LIFETIME} months, not {lifetime}."
        )
    cards = materialize(_ages_in_each_state(ledgers, lifetime), "card-states")
    customers = cards.groupBy("cohort", "customer_id").agg(
        *(bit_or(state).alias(state) for state in STATES)
    )
    unit_masks = {"cards": cards, "customers": customers}
    aggs = []
    for unit in unit_masks:
        unit_count = value_or_zero(col("unit") == unit, "count")
        aggs.append(F.sum(unit_count).alias(unit))
        aggs += [
            F.sum(unit_count * getbit(state, "age")).alias(f"{state}_{unit}")
            for state in STATES
        ]
    return (
        union_all(
            df.groupBy(lit(unit).alias("unit"), "cohort", *STATES).count()
            for unit, df in unit_masks.items()
        )
        .withColumn("end_age", last_observed_age(horizon_month(ledgers), lifetime))
        .withColumn("age", explode_range(lit(0), col("end_age")))
        .groupBy(
            month_date("cohort").alias("cohort_month"),
            col("age").cast("smallint").alias(AGE_COLUMN),
        )
        .agg(*aggs)
    )


def _ages_in_each_state(ledgers: Ledgers, lifetime: int) -> DataFrame:
    def has_balance(net: Column) -> Column:
        return clamp(net, "face") < col("face")

    cards = card_terms(ledgers.issuance).select(
        "card_id", "customer_id", "cohort", "face"
    )
    age_bit = expr("shiftleft(1L, age)")
    age_onward_mask = expr("shiftleft(-1L, age)")
    has_payment, net = col("paid") > 0, col("net")
    toggle_mask = bit_xor(
        value_or_zero(
            has_balance(net) != has_balance(net - col("flow")), age_onward_mask
        )
    )
    return (
        card_activity(
            cards, monthly_flows(ledgers.redemptions, cards), lifetime, keep_unused=True
        )
        .withColumn("net", running_net())
        .groupBy(*cards.columns)
        .agg(
            bit_or(value_or_zero(has_payment, age_bit)).alias("using"),
            bit_or(value_or_zero(has_payment, age_onward_mask)).alias("reached"),
            toggle_mask.bitwiseXOR(
                value_or_zero(has_balance(lit(0)), lit(-1).cast("long"))
            ).alias("holding"),
        )
        .select("cohort", "customer_id", *STATES)
    )
