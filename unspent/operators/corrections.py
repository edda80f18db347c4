"""Incremental mart corrections, computed only from the cards affected by a set of ledger changes."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from unspent.functions.money import to_money
from unspent.functions.months import month_date, month_number, month_start
from unspent.ledgers import LIFETIME_MONTHS, Ledgers
from unspent.operators.frames import union_all
from unspent.operators.lifecycle import (
    activity_dates,
    card_terms,
    horizon_month,
    monthly_flows,
)
from unspent.operators.mart import (
    MOVEMENT_MEASURES,
    accumulate,
    card_movements,
    mart_from_movements,
    movements_from_mart,
)
from unspent.sources.scratch import materialize


class LedgerChanges(NamedTuple):
    """Cards to upsert, transactions to append, and transactions to reverse."""

    cards: DataFrame
    booked: DataFrame
    reversed: DataFrame | None = None


def compute_correction_movements(
    before: Ledgers, changes: LedgerChanges, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Compute the movements that apply `changes` to the mart built from `before`.

    Each ledger is scanned once for the affected cards. Their old movements are negated and their new ones added.
    """
    card_columns = ("card_id", "cohort", "face")
    flow_columns = ("card_id", "month", "flow")
    flow_deltas = monthly_flows(changes.booked).select(*flow_columns)
    if changes.reversed is not None:
        reversal_flows = monthly_flows(changes.reversed).withColumn(
            "flow", -col("flow")
        )
        flow_deltas = flow_deltas.unionByName(reversal_flows.select(*flow_columns))
    card_ids = union_all(df.select("card_id") for df in changes if df is not None)
    affected_ids = materialize(card_ids.distinct(), "touched-cards")

    def materialize_affected_rows(df: DataFrame) -> DataFrame:
        return materialize(
            df.join(affected_ids, "card_id", "left_semi"), "touched-rows"
        )

    old_cards = materialize_affected_rows(
        card_terms(before.issuance).select(*card_columns)
    )
    # Spark pushes this join down to the scan if it can broadcast the IDs. Otherwise the join runs after the
    # monthly aggregation, where a pooled card cannot cause skew.
    old_flows = materialize_affected_rows(
        monthly_flows(before.redemptions).select(*flow_columns)
    )
    unchanged_cards = old_cards.join(changes.cards, "card_id", "left_anti")
    new_cards = unchanged_cards.unionByName(
        card_terms(changes.cards).select(*card_columns)
    )

    old_movements = card_movements(old_cards, old_flows, lifetime)
    new_movements = card_movements(
        new_cards, old_flows.unionByName(flow_deltas), lifetime
    )
    return new_movements.unionByName(
        old_movements.withColumns({name: -col(name) for name in MOVEMENT_MEASURES})
    )


def apply_mart_corrections(
    mart: DataFrame,
    before: Ledgers,
    changes: LedgerChanges,
    horizon: Column,
    lifetime: int = LIFETIME_MONTHS,
) -> DataFrame:
    """Apply `changes` to `mart`, which was built from `before`, and return the result through the new `horizon`.

    Contributions of unaffected cards are carried over from `mart`. Months are added or removed if the horizon moved.
    """
    movements = movements_from_mart(mart).unionByName(
        compute_correction_movements(before, changes, lifetime)
    )
    return mart_from_movements(movements, horizon, lifetime)


def mart_restatement(
    ledgers: Ledgers, cutoff: str | None = None, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Return the current mart minus the mart as of `cutoff`, for each row of the earlier mart that changed.

    `cutoff` is an ISO date or timestamp and defaults to the start of the month of the latest `posted_at`. Rows
    with a null `posted_at` are treated as posted before the cutoff.
    """
    posted_at = col("posted_at")
    cutoff_ts = lit(cutoff or _last_month_end(ledgers)).cast("timestamp_ntz")
    published = Ledgers(
        *(df.filter(posted_at.isNull() | (posted_at < cutoff_ts)) for df in ledgers)
    )
    late_changes = LedgerChanges(*(df.filter(posted_at >= cutoff_ts) for df in ledgers))
    published_cohorts = card_terms(published.issuance).select("cohort").distinct()
    return (
        accumulate(
            compute_correction_movements(published, late_changes, lifetime),
            horizon_month(published),
            lifetime,
        )
        .filter(greatest(*(F.abs(name) for name in MOVEMENT_MEASURES)) > 0)
        .join(published_cohorts, "cohort")
        .select(
            month_date("cohort").alias("cohort_month"),
            month_date(col("cohort") + col("age")).alias("activity_month"),
            col("cards").alias("cards_change"),
            to_money("issued").alias("issued_change"),
            to_money("flow").alias("flow_change"),
            to_money("redeemed").alias("cumulative_change"),
        )
    )


def incremental_horizon(mart: DataFrame, ledgers: Ledgers) -> Column:
    """Return the ledger horizon. Rows before the mart's last month are read only in the rare case it moved back."""
    activity_date = col("activity_date")
    last_month = mart.agg(F.max("activity_month").cast("string")).first()[0]
    recent_dates = activity_dates(ledgers).filter(
        activity_date >= lit(last_month).cast("date")
    )
    horizon = recent_dates.agg(month_number(F.max(activity_date))).first()[0]
    return horizon_month(ledgers) if horizon is None else lit(horizon)


def _last_month_end(ledgers: Ledgers) -> str | None:
    postings = union_all(df.select("posted_at") for df in ledgers)
    return postings.agg(
        month_start(F.max("posted_at").cast("date")).cast("string")
    ).first()[0]
