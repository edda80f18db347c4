"""Card lifecycle rules that all balances and reports are derived from.

* Only cards whose status is exactly ACTIVE are included. A card's *cohort* is its issue month, and its *age*
  is the number of calendar months since issuance.
* The *horizon* is the latest month in either ledger, regardless of status. It never depends on the current date.
* A card is *observed* from age 0 until expiry or the horizon. Transactions outside that range are ignored.
* Its *net* total is the signed running sum of its transactions. The *redeemed* amount is that total clamped
  between 0 and the face value. Clamping does not affect the running sum: on a card of 100, monthly flows of
  +120 and -30 give 100 and then 90.
* Its *balance* is the face value minus the redeemed amount. The balance remaining at expiry is *breakage*.

Intermediate columns are integers: `cohort` and `month` are month numbers, and `face`, `flow`, `paid`,
`net`, `redeemed` and `balance` are cents. Transactions are pre-aggregated by card and month before joining
to cards, so even a hot key contributes only one row per month to a join or window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    row_number,
    sequence,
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
from unspent.ledgers import ACTIVE, LIFETIME_MONTHS, Ledgers, expiry_age
from unspent.operators.sizing import estimate_partition_count, repartition_by_size


def active_cards(issuance: DataFrame) -> DataFrame:
    """Return active cards with their `cohort_month`."""
    return issuance.filter(col("status") == ACTIVE).select(
        "card_id",
        "customer_id",
        "issuance_date",
        "issued_amount",
        "currency",
        month_start("issuance_date").alias("cohort_month"),
    )


def activity_dates(ledgers: Ledgers) -> DataFrame:
    """Return the `activity_date` of every row in both ledgers."""
    issuance_dates = ledgers.issuance.select(
        col("issuance_date").alias("activity_date")
    )
    return issuance_dates.union(ledgers.redemptions.select("redemption_date"))


def data_horizon(ledgers: Ledgers) -> DataFrame:
    """Return a single row with the horizon as `max_month`, which is null if both ledgers are empty."""
    return activity_dates(ledgers).agg(
        month_start(F.max("activity_date")).alias("max_month")
    )


def horizon_month(ledgers: Ledgers) -> Column:
    """Return the horizon's month number as a scalar subquery."""
    return data_horizon(ledgers).select(month_number("max_month")).scalar()


def fetch_horizon_month(ledgers: Ledgers) -> Column:
    """Eagerly compute the horizon's month number as a literal, so date filters based on it can be pushed down."""
    return lit(data_horizon(ledgers).select(month_number("max_month")).first()[0]).cast(
        "int"
    )


def oldest_unexpired_month(horizon: Column, lifetime: int) -> Column:
    """Return the first day of the earliest issue month that has not expired as of month number `horizon`."""
    return month_date(horizon - expiry_age(lifetime) + 1)


def unexpired_ledgers(ledgers: Ledgers, horizon: Column, lifetime: int) -> Ledgers:
    """Filter both ledgers to rows dated in or after the oldest unexpired issue month."""
    cutoff_date = oldest_unexpired_month(horizon, lifetime)
    return Ledgers(
        ledgers.issuance.filter(col("issuance_date") >= cutoff_date),
        ledgers.redemptions.filter(col("redemption_date") >= cutoff_date),
    )


def card_terms(issuance: DataFrame) -> DataFrame:
    """Return active cards with the intermediate columns `cohort` and `face`."""
    return active_cards(issuance).withColumns(
        {"cohort": month_number("issuance_date"), "face": to_cents("issued_amount")}
    )


def funded_cards(issuance: DataFrame) -> DataFrame:
    """Return `card_terms` for cards with a positive face value. A redemption rate is undefined for the rest."""
    return card_terms(issuance).filter(col("issued_amount") > 0)


def expired_cards(ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Return `card_terms` for cards that expire in or before the horizon month."""
    is_expired = col("issuance_date") < oldest_unexpired_month(
        fetch_horizon_month(ledgers), lifetime
    )
    return card_terms(ledgers.issuance).filter(is_expired)


def last_observed_age(horizon: Column, lifetime: int) -> Column:
    """Return the age of a row's `cohort` at the horizon or at expiry, whichever comes first."""
    return least(horizon - col("cohort"), lit(expiry_age(lifetime)))


def monthly_flows(
    redemptions: DataFrame, *join_inputs: DataFrame, **measures: Column
) -> DataFrame:
    """Aggregate transactions by card and `month` into a count, net `flow`, total `paid` and any `measures`.

    `measures` aggregate the distinct values of `redemption_date`. Large ledgers use size-bounded partitions and two
    stages: first by card and day to mitigate skew, then by month, partitioned by card for the join with `join_inputs`.
    """
    cents = col("cents")
    aggs = {
        "transactions": count("*"),
        "flow": F.sum(cents),
        "paid": F.sum(greatest(cents, lit(0))),
    }
    df = redemptions.withColumn("cents", to_cents("redemption_amount"))
    if num_partitions := estimate_partition_count(redemptions, *join_inputs):
        by_day = df.repartition(num_partitions, "card_id", "redemption_date").groupBy(
            "card_id", "redemption_date"
        )
        df = by_day.agg(*(expr.alias(name) for name, expr in aggs.items())).repartition(
            num_partitions, "card_id"
        )
        aggs = {name: F.sum(name) for name in aggs}
    by_month = df.groupBy("card_id", month_number("redemption_date").alias("month"))
    return by_month.agg(*(expr.alias(name) for name, expr in (aggs | measures).items()))


def monthly_entries(
    redemptions: DataFrame, flows: DataFrame | None = None
) -> DataFrame:
    """Compact the ledger to one net entry per card and month, preserving every card's balances.

    Pass `flows` to reuse the ledger's precomputed `monthly_flows`.
    """
    flows = monthly_flows(redemptions) if flows is None else flows
    return flows.select(
        "card_id",
        month_date("month").alias("redemption_date"),
        to_money("flow").alias("redemption_amount"),
    )


def card_activity(
    cards: DataFrame,
    flows: DataFrame,
    lifetime: int = LIFETIME_MONTHS,
    keep_unused: bool = False,
) -> DataFrame:
    """Join each card to its monthly flows from issuance through expiry, and add the `age` of each flow.

    With `keep_unused`, a left join keeps one row with null age and flow for each unmatched card. Since every card
    is then processed, cards are repartitioned to bound the partition size.
    """
    if keep_unused:
        cards = repartition_by_size(cards, "card_id", flows)
    age = col("month") - col("cohort")
    join_cond = (col("card_id") == col("flow_card_id")) & age.between(
        0, expiry_age(lifetime)
    )
    return (
        cards.join(
            flows.withColumnRenamed("card_id", "flow_card_id"),
            join_cond,
            "left" if keep_unused else "inner",
        )
        .drop("flow_card_id")
        .withColumn("age", age)
    )


def running_net() -> Column:
    """Return a card's running net total at the end of each month in `card_activity`."""
    age_window = Window.partitionBy("card_id").orderBy("age")
    return F.sum("flow").over(
        age_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def closing_balances(
    cards: DataFrame, redemptions: DataFrame, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Add `redeemed` and `balance` to `cards` as of each card's last observed age.

    The final net total is a plain sum, so neither a window nor the horizon is needed. Every column of
    `cards` is carried through the join, so prune unneeded columns first.
    """
    redeemed = clamp("net", "face")
    return (
        card_activity(
            cards, monthly_flows(redemptions, cards), lifetime, keep_unused=True
        )
        .groupBy(*cards.columns)
        .agg(sum_or_zero("flow").alias("net"))
        .select(
            *cards.columns,
            redeemed.alias("redeemed"),
            (col("face") - redeemed).alias("balance"),
        )
    )


def balance_spans(
    cards: DataFrame,
    redemptions: DataFrame,
    horizon: Column,
    lifetime: int = LIFETIME_MONTHS,
    flows: DataFrame | None = None,
    **final_exprs: Column,
) -> DataFrame:
    """Split each card's observed ages into spans over which its `net` total is constant.

    A span covers the ages `first_age` through `last_age`. It starts either in a month with `transactions`,
    which sum to `flow`, or at age 0 with no transactions. This holds the same information as one row per card
    and month, but the row count scales with the card's activity rather than its lifetime.

    Each of `final_exprs` is an expression over the card's columns and `net`. Its value in the card's last span is
    added to all of that card's spans, avoiding the extra sort that a window over the result would need.

    Pass `flows` to reuse the precomputed `monthly_flows` of `redemptions`.
    """
    flows = monthly_flows(redemptions, cards) if flows is None else flows
    age_window = Window.partitionBy("card_id").orderBy("age")
    age, end_age = col("age"), col("end_age")
    zero = lit(0).cast("long")
    initial_span = _span_struct(lit(0), coalesce(age - 1, end_age), zero, zero, zero)
    activity_span = _span_struct(
        age,
        coalesce(col("next_age") - 1, end_age),
        col("transactions"),
        col("flow"),
        col("net"),
    )
    spans = array(
        when((col("position") == 1) & ~age.eqNullSafe(0), initial_span),
        when(age.isNotNull(), activity_span),
    )
    recency_key = struct(age, -col("position"))
    card_window = Window.partitionBy("card_id")
    return (
        card_activity(cards, flows, lifetime, keep_unused=True)
        .withColumns(
            {
                "net": running_net(),
                "next_age": lead("age").over(age_window),
                "position": row_number().over(age_window),
            }
        )
        .withColumn("end_age", last_observed_age(horizon, lifetime))
        .withColumns(
            {
                name: max_by(expr, recency_key).over(card_window)
                for name, expr in final_exprs.items()
            }
        )
        .select(*cards.columns, *final_exprs, "end_age", explode(spans).alias("span"))
        .filter(col("span").isNotNull())
        .select(*cards.columns, *final_exprs, "end_age", "span.*")
    )


def explode_spans(spans: DataFrame) -> DataFrame:
    """Explode spans to one row per `age`. `flow` and `transactions` are zero after a span's first month."""
    is_span_start = col("age") == col("first_age")
    return spans.withColumn(
        "age", explode(sequence("first_age", "last_age"))
    ).withColumns(
        {
            "flow": value_or_zero(is_span_start, "flow"),
            "transactions": value_or_zero(is_span_start, "transactions"),
        }
    )


def _span_struct(
    first_age: Column, last_age: Column, transactions: Column, flow: Column, net: Column
) -> Column:
    return struct(
        first_age.alias("first_age"),
        last_age.alias("last_age"),
        transactions.alias("transactions"),
        flow.alias("flow"),
        net.alias("net"),
    )
