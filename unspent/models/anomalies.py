"""Anomaly scoring of card transactions, to help find errors in the upstream posting systems."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    col,
    datediff,
    element_at,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    rint,
    when,
)

from unspent.functions.literals import array_literal
from unspent.functions.money import value_or_zero, to_cents
from unspent.functions.months import month_number
from unspent.ledgers import ACTIVE, LIFETIME_MONTHS, Ledgers, expiry_age
from unspent.sources.scratch import materialize

# Signals are binned on a logarithmic scale with this many bins per doubling. The last bin is open-ended.
BINS_PER_DOUBLING = 8
NUM_BINS = 40 * BINS_PER_DOUBLING
# One error often triggers several signals, so all but a card's strongest are down-weighted by this factor.
SECONDARY_SIGNAL_WEIGHT = 0.1
# Scores are rounded to the nearest 1 / SCORE_STEPS.
SCORE_STEPS = 100


def card_signals(ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Compute anomaly signals for each card with transactions, issued or not. Higher values are more anomalous."""
    cents = col("cents")
    posting_count = col("copies")
    monthly_activity = (
        ledgers.redemptions.groupBy(
            "card_id", "redemption_date", to_cents("redemption_amount").alias("cents")
        )
        .agg(F.count("*").alias("copies"))
        .groupBy("card_id", month_number("redemption_date").alias("month"))
        .agg(
            F.sum(posting_count).alias("transactions"),
            F.sum(posting_count - 1).alias("repeats"),
            F.sum(value_or_zero(cents == 0, posting_count)).alias("zeros"),
            F.sum(value_or_zero(cents > 0, cents * posting_count)).alias("paid"),
            F.sum(value_or_zero(cents < 0, -cents * posting_count)).alias("refunded"),
            F.min("redemption_date").alias("first_date"),
        )
    )
    cards = ledgers.issuance.select(
        "card_id",
        "issuance_date",
        to_cents("issued_amount").alias("face"),
        (col("status") == ACTIVE).alias("is_active"),
    )
    is_active, zero = col("is_active"), lit(0)

    def count_transactions_if(condition: Column) -> Column:
        return F.sum(value_or_zero(condition, "transactions"))

    def normalize_by_face_value(amount: Column) -> Column:
        return value_or_zero(
            is_active.isNotNull(), greatest(amount, zero) / greatest("face", lit(1))
        )

    signals = {
        "transactions": F.sum("transactions"),
        "repeated_postings": F.sum("repeats"),
        "zero_postings": F.sum("zeros"),
        "overdraft_share": normalize_by_face_value(
            F.sum("paid") - F.sum("refunded") - col("face")
        ),
        "refund_share": normalize_by_face_value(F.sum("refunded")),
        "unbacked_refund_share": normalize_by_face_value(
            F.sum("refunded") - F.sum("paid")
        ),
        "days_before_issue": greatest(
            datediff("issuance_date", F.min("first_date")), zero
        ),
        "uses_after_expiry": count_transactions_if(
            col("month") - month_number("issuance_date") > expiry_age(lifetime)
        ),
        "uses_while_inactive": count_transactions_if(~is_active),
        "uses_without_issue": count_transactions_if(is_active.isNull()),
    }
    return (
        monthly_activity.join(cards, "card_id", "left")
        .groupBy(*cards.columns)
        .agg(*(signal.alias(name) for name, signal in signals.items()))
        .select("card_id", *signals)
    )


def anomaly_scores(ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Return each used card's `anomaly_score`, 1-based `anomaly_rank`, `main_signal` and all signal values.

    A signal's surprisal is the negative log of the fraction of cards with an equal or higher value, and the
    score is dominated by the card's maximum surprisal. The baseline is thus learned from the ledgers, without
    thresholds or labels (after Li et al., "ECOD", IEEE TKDE 2022). Cards with equal scores share a rank.
    """
    cards = card_signals(ledgers, lifetime)
    signal_cols = cards.columns[1:]
    cards = materialize(
        cards.withColumn("bins", array(*(_bin_index(name) for name in signal_cols))),
        "card-signals",
    )
    surprisal_lookup = array_literal(_surprisal_by_bin(cards, len(signal_cols)))
    signal_indices = range(len(signal_cols))
    surprisals = col("surprises")
    max_surprisal = array_max("surprises")
    score = max_surprisal + SECONDARY_SIGNAL_WEIGHT * (
        sum(surprisals[i] for i in signal_indices) - max_surprisal
    )
    scored_cards = cards.withColumn(
        "surprises",
        array(*(surprisal_lookup[i][col("bins")[i]] for i in signal_indices)),
    ).withColumn("step", rint(score * SCORE_STEPS).cast("int"))
    main_signal = element_at(
        lit(signal_cols), array_position(surprisals, max_surprisal).cast("int")
    )
    return scored_cards.select(
        "card_id",
        (col("step") / SCORE_STEPS).alias("anomaly_score"),
        array_literal(_rank_by_score(scored_cards))[col("step")]
        .cast("long")
        .alias("anomaly_rank"),
        when(max_surprisal > 0, main_signal).alias("main_signal"),
        *signal_cols,
    )


def _bin_index(signal_col: str) -> Column:
    return least(
        ceil(log2(col(signal_col) + 1) * BINS_PER_DOUBLING), lit(NUM_BINS - 1)
    ).cast("int")


def _surprisal_by_bin(cards: DataFrame, num_signals: int) -> np.ndarray:
    histogram = (
        cards.select(posexplode("bins").alias("signal", "bin"))
        .groupBy("signal", "bin")
        .count()
    )
    counts = np.zeros((num_signals, NUM_BINS))
    for signal_index, bin_index, count in histogram.collect():
        counts[signal_index, bin_index] = count
    tail_counts = np.maximum(counts[:, ::-1].cumsum(axis=1)[:, ::-1], 1)
    return np.log(tail_counts[:, :1] / tail_counts)


def _rank_by_score(scored_cards: DataFrame) -> np.ndarray:
    """Build a score-to-rank lookup from the card count per score, avoiding a global sort.

    Surprisal is bounded by the log of the card count, so there are at most a few thousand distinct scores.
    """
    histogram = dict(scored_cards.groupBy("step").count().collect())
    counts = np.array(
        [histogram.get(step, 0) for step in range(max(histogram, default=0) + 1)],
        dtype=float,
    )
    return counts.sum() - counts.cumsum() + 1
