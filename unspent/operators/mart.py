"""The cohort mart: issued, redeemed, remaining and expired value per issue month and activity month.

The build avoids expanding to one row per card and month. A card's redeemed amount changes only in months
with transactions, so the large stages process only those deltas (*movements*), and inactive months are filled
in after aggregating by cohort. Movements are additive across cards, so a stored mart can also be updated
incrementally from the movements of only the cards that changed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lit

from unspent.functions.money import clamp, value_or_zero, to_cents, to_money
from unspent.functions.months import explode_range, month_date, month_number
from unspent.ledgers import LIFETIME_MONTHS, Ledgers, expiry_age
from unspent.operators.lifecycle import (
    card_activity,
    card_terms,
    horizon_month,
    last_observed_age,
    monthly_flows,
    running_net,
)
from unspent.schemas import (
    AGE_COLUMN,
    COHORT_AMOUNT_TYPE,
    INT,
    LEDGER_SPECS,
    LONG,
    TOTAL_TYPE,
    build_schema,
)
from unspent.sources.scratch import materialize

MOVEMENT_MEASURES = ("cards", "issued", "flow", "redeemed")


def cohort_mart(
    ledgers: Ledgers,
    lifetime: int = LIFETIME_MONTHS,
    by: Sequence[str] = (),
    eager: bool = False,
) -> DataFrame:
    """Build the mart with one row per cohort, observed month and combination of the card columns in `by`.

    Currencies are summed without conversion unless `by` includes `currency`. With `eager`, the movements are
    materialized immediately, which avoids a full scan of both ledgers to find the horizon.
    """
    movements = cohort_movements(ledgers, lifetime, by)
    if not eager:
        return mart_from_movements(movements, horizon_month(ledgers), lifetime, by)
    movements = materialize(movements, "movements")
    return mart_from_movements(
        movements, _horizon_from_movements(movements, ledgers), lifetime, by
    )


def cast_to_reporting_types(df: DataFrame) -> DataFrame:
    """Cast a final result to the `int` counts and `decimal(14,2)` amounts used by reporting databases.

    These types hold up to about two billion cards and a trillion in value, so do not use them in further
    calculations. The mart and its reports have no such limit.
    """
    downcasts = {LONG: INT, TOTAL_TYPE: COHORT_AMOUNT_TYPE}
    return df.to(
        build_schema(
            **{
                field.name: downcasts.get(field.dataType, field.dataType)
                for field in df.schema
            }
        )
    )


def cohort_ages(
    ledgers: Ledgers, *measures: Column, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Return one row per `cohort_month` and observed age, with `is_expired` and `measures` aggregated over its cards.

    Use this for metrics that do not need balances: transactions are read only to find their latest date.
    """
    cohorts = (
        card_terms(ledgers.issuance)
        .groupBy("cohort")
        .agg(month_date("cohort").alias("cohort_month"), *measures)
    )
    return (
        cohorts.withColumn(
            "end_age", last_observed_age(horizon_month(ledgers), lifetime)
        )
        .withColumn("age", explode_range(lit(0), col("end_age")))
        .withColumns(
            {
                AGE_COLUMN: col("age").cast("smallint"),
                "is_expired": col("age") == expiry_age(lifetime),
            }
        )
        .drop("cohort", "end_age", "age")
    )


def cohort_movements(
    ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute deltas per `cohort` and `age`: the `cards` count, and `issued`, net `flow` and `redeemed` in cents."""
    return card_movements(
        card_terms(ledgers.issuance), monthly_flows(ledgers.redemptions), lifetime, by
    )


def card_movements(
    cards: DataFrame, flows: DataFrame, lifetime: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute cohort movements from the given `card_terms` and their `monthly_flows`.

    `flows` may have several rows per card and month: their deltas sum to the monthly delta regardless of order.
    """
    zero = lit(0).cast("long")
    issuance_movements = cards.groupBy(*by, "cohort").agg(
        lit(0).alias("age"),
        count("*").alias("cards"),
        F.sum("face").alias("issued"),
        zero.alias("flow"),
        # Zero unless the face value is negative, in which case the clamp's upper bound applies from issuance.
        F.sum(clamp(zero, "face")).alias("redeemed"),
    )
    redeemed_delta = clamp("net", "face") - clamp(col("net") - col("flow"), "face")
    redemption_movements = (
        card_activity(cards, flows, lifetime)
        .withColumn("net", running_net())
        .groupBy(*by, "cohort", "age")
        .agg(
            zero.alias("cards"),
            zero.alias("issued"),
            F.sum("flow").alias("flow"),
            F.sum(redeemed_delta).alias("redeemed"),
        )
    )
    return issuance_movements.unionByName(redemption_movements)


def movements_from_mart(mart: DataFrame) -> DataFrame:
    """Reconstruct the underlying movements using only the mart's rows."""
    is_issue_month = col(AGE_COLUMN) == 0
    cumulative = to_cents("cumulative_redeemed_amount")
    prev_cumulative = lag(cumulative, 1, 0).over(
        Window.partitionBy("cohort_month").orderBy(AGE_COLUMN)
    )
    return mart.select(
        month_number("cohort_month").alias("cohort"),
        col(AGE_COLUMN).cast("int").alias("age"),
        value_or_zero(is_issue_month, "cards_issued_in_cohort").alias("cards"),
        value_or_zero(is_issue_month, to_cents("cohort_issued_amount")).alias("issued"),
        to_cents("redeemed_amount_this_month").alias("flow"),
        (cumulative - prev_cumulative).alias("redeemed"),
    )


def accumulate(
    movements: DataFrame,
    horizon: Column,
    lifetime: int = LIFETIME_MONTHS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute cumulative totals of the movements at every observed age. Only `flow` remains a monthly value."""
    return (
        movements.withColumnRenamed("age", "moved_at")
        .withColumn("end_age", last_observed_age(horizon, lifetime))
        .withColumn("age", explode_range(col("moved_at"), col("end_age")))
        .withColumn("flow", value_or_zero(col("age") == col("moved_at"), "flow"))
        .groupBy(*by, "cohort", "age")
        .agg(*(F.sum(name).alias(name) for name in MOVEMENT_MEASURES))
    )


def mart_from_movements(
    movements: DataFrame,
    horizon: Column,
    lifetime: int = LIFETIME_MONTHS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the mart through month number `horizon`, dropping cohorts with no remaining cards."""
    totals = accumulate(movements, horizon, lifetime, by)
    return totals.filter(col("cards") > 0).select(*by, *mart_columns(lifetime))


def mart_columns(lifetime: int) -> list[Column]:
    """Return the expressions that derive the mart's columns from accumulated movements."""
    is_expired = col("age") == expiry_age(lifetime)
    balance = col("issued") - col("redeemed")
    return [
        month_date("cohort").alias("cohort_month"),
        month_date(col("cohort") + col("age")).alias("activity_month"),
        col("age").cast("smallint").alias(AGE_COLUMN),
        col("cards").alias("cards_issued_in_cohort"),
        to_money("issued").alias("cohort_issued_amount"),
        to_money("flow").alias("redeemed_amount_this_month"),
        to_money("redeemed").alias("cumulative_redeemed_amount"),
        to_money(balance).alias("remaining_balance"),
        is_expired.alias("is_expired"),
        to_money(value_or_zero(is_expired, balance)).alias("breakage_amount"),
    ]


def _horizon_from_movements(movements: DataFrame, ledgers: Ledgers) -> Column:
    """Return the horizon of `ledgers`. Only rows after the last movement can extend it, so scans skip older files."""
    last_movement_month = movements.agg(F.max(col("cohort") + col("age"))).first()[0]
    if last_movement_month is None:
        return horizon_month(ledgers)
    next_month = month_date(lit(last_movement_month + 1))
    newer_ledgers = Ledgers(
        *(
            df.filter(col(spec.date) >= next_month)
            for df, spec in zip(ledgers, LEDGER_SPECS)
        )
    )
    return coalesce(horizon_month(newer_ledgers), lit(last_movement_month))
