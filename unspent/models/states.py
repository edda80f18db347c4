"""Models of card state transitions from unused to spent, fitted on all cards with a positive face value."""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    product,
    sequence,
    when,
)

from unspent.functions.literals import array_literal
from unspent.functions.money import value_or_zero, ratio
from unspent.functions.months import explode_range, month_date
from unspent.ledgers import LIFETIME_MONTHS, Ledgers, expiry_age
from unspent.operators.lifecycle import (
    balance_spans,
    card_activity,
    funded_cards,
    horizon_month,
    last_observed_age,
    monthly_flows,
    running_net,
)
from unspent.schemas import AGE_COLUMN
from unspent.sources.scratch import checkpoint

STATES = ("unused", "partial", "spent")


def full_redemption_survival(
    ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Estimate the Kaplan-Meier probability that a card is not yet fully redeemed, per currency and age.

    A card counts as `drained` in the first month that ends with its face value fully redeemed. A card that
    reaches the data horizon first is right-censored: it stays `at_risk` for as long as it is observed.
    """
    cards = funded_cards(ledgers.issuance).select(
        "card_id", "currency", "cohort", "face"
    )
    age, event_age = col("age"), col("drained_at")
    outcomes = (
        card_activity(
            cards, monthly_flows(ledgers.redemptions, cards), lifetime, keep_unused=True
        )
        .withColumn("net", running_net())
        .groupBy("card_id", "currency", "cohort")
        .agg(F.min(when(col("net") >= col("face"), age)).alias("drained_at"))
        .groupBy("currency", "cohort", event_age)
        .agg(count("*").alias("cards"))
    )
    cumulative_window = Window.partitionBy("currency").orderBy(AGE_COLUMN)
    return (
        outcomes.withColumn(
            "exit_age",
            coalesce(event_age, last_observed_age(horizon_month(ledgers), lifetime)),
        )
        .withColumn("age", explode_range(lit(0), col("exit_age")))
        .groupBy("currency", age.cast("smallint").alias(AGE_COLUMN))
        .agg(
            F.sum("cards").alias("at_risk"),
            F.sum(value_or_zero(age == event_age, "cards")).alias("drained"),
        )
        .withColumn(
            "survival", product(1 - ratio("drained", "at_risk")).over(cumulative_window)
        )
    )


def card_state_projection(
    ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Project each unexpired cohort's expected card count per state at every remaining age.

    Uses a Markov chain with age-dependent transition probabilities estimated from older cards.
    """
    cards = funded_cards(ledgers.issuance).select("card_id", "cohort", "face")
    spans = checkpoint(
        balance_spans(cards, ledgers.redemptions, horizon_month(ledgers), lifetime)
        .withColumns(
            {
                "state": _state_index(col("net")),
                "came_from": _state_index(col("net") - col("flow")),
            }
        )
        .groupBy("cohort", "end_age", "first_age", "last_age", "came_from", "state")
        .agg(count("*").alias("cards"))
    )
    transition_probs = array_literal(_transition_probabilities(spans, lifetime))
    states = range(len(STATES))

    def apply_transition(counts: Column, age: Column) -> Column:
        return array(
            *(
                sum(counts[src] * transition_probs[age][src][dst] for src in states)
                for dst in states
            )
        )

    end_age, age = col("end_age"), col("age")
    counts_at_horizon = array(
        *(
            F.sum(value_or_zero(col("state") == state, "cards")).cast("double")
            for state in states
        )
    )
    return (
        spans.filter(col("last_age") == end_age)
        .groupBy("cohort", end_age)
        .agg(counts_at_horizon.alias("counts"))
        .withColumn("age", explode_range(end_age + 1, lit(expiry_age(lifetime))))
        .select(
            month_date("cohort").alias("cohort_month"),
            age.cast("smallint").alias(AGE_COLUMN),
            posexplode(
                aggregate(sequence(end_age + 1, age), "counts", apply_transition)
            ).alias("state", "expected_cards"),
        )
        .withColumn("state", lit(list(STATES))[col("state")])
    )


def _state_index(net_redeemed: Column) -> Column:
    """Map a card's net redeemed amount to an index into `STATES`."""
    return when(net_redeemed <= 0, 0).when(net_redeemed < col("face"), 1).otherwise(2)


def _transition_probabilities(spans: DataFrame, lifetime: int) -> np.ndarray:
    """Estimate transition probabilities, indexed by age, source state and destination state.

    A state with no observations at an age transitions to itself with probability 1.
    """
    source_state = when(col("age") == col("first_age"), col("came_from")).otherwise(
        col("state")
    )
    transitions = (
        spans.withColumn("age", explode_range(col("first_age"), col("last_age")))
        .groupBy("age", source_state, "state")
        .agg(F.sum("cards"))
    )
    counts = np.zeros((lifetime, len(STATES), len(STATES)))
    for age, src, dst, num_cards in transitions.collect():
        counts[age, src, dst] = num_cards
    totals = counts.sum(axis=2, keepdims=True)
    return np.where(totals > 0, counts / np.maximum(totals, 1), np.eye(len(STATES)))
