"""The card-month ledger (one row per card and observed month) and its intermediate stages.

Use this grain to drill down into mart metrics. It has up to 24 rows per card, so months are
exploded last, after all shuffles and sorts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from unspent.functions.money import clamp, value_or_zero, sum_or_zero, to_money
from unspent.functions.months import explode_range, month_date
from unspent.ledgers import LIFETIME_MONTHS, Ledgers, expiry_age
from unspent.operators.frames import union_all
from unspent.operators.lifecycle import (
    active_cards,
    balance_spans,
    card_terms,
    data_horizon,
    horizon_month,
    last_observed_age,
    monthly_entries,
    monthly_flows,
    explode_spans,
)
from unspent.operators.sizing import estimate_partition_count
from unspent.operators.skew import skew_aware_join
from unspent.schemas import (
    AGE_COLUMN,
    AMOUNT_TYPE,
    LEDGER_SPECS,
    MART_SPEC,
    REDEMPTION_SPEC,
    TOTAL_TYPE,
)
from unspent.sources.scratch import materialize, materialize_bucketed

SPINE_COLUMNS = (
    "card_id",
    "activity_month",
    "cohort_month",
    AGE_COLUMN,
    "issued_amount",
)


def card_calendar(issuance: DataFrame, last_age: Column) -> DataFrame:
    """Return one row per active card and age, from 0 through `last_age`."""
    card_months = card_terms(issuance).withColumn(
        "age", explode_range(lit(0), last_age)
    )
    return _with_activity_month(card_months).select(*SPINE_COLUMNS)


def card_month_spine(
    ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS, horizon: Column | None = None
) -> DataFrame:
    """Return one row per active card and observed month. Pass `horizon` to reuse the precomputed ledger horizon."""
    horizon = horizon_month(ledgers) if horizon is None else horizon
    return card_calendar(ledgers.issuance, last_observed_age(horizon, lifetime))


def active_redemptions(ledgers: Ledgers) -> DataFrame:
    """Return the transactions of active cards, regardless of date."""
    card_ids = active_cards(ledgers.issuance).select("card_id")
    return skew_aware_join(
        ledgers.redemptions.select(*REDEMPTION_SPEC.columns),
        card_ids,
        "card_id",
        "left_semi",
    )


def card_month_redemption(
    ledgers: Ledgers, flows: DataFrame | None = None
) -> DataFrame:
    """Return net redemptions per active card and month, including months outside the card's lifetime.

    Pass `flows` to reuse the precomputed `monthly_flows` of all cards.
    """
    card_ids = active_cards(ledgers.issuance).select("card_id")
    entries = monthly_entries(ledgers.redemptions, flows).toDF(
        "card_id", "activity_month", "month_redeemed"
    )
    return entries.join(card_ids, "card_id")


def card_month_totals(
    ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS, spans: DataFrame | None = None
) -> DataFrame:
    """Return the spine with monthly net redemptions (0 if there was no activity) and their unclamped running total.

    Pass `spans` to reuse the precomputed `balance_spans` of the active cards.
    """
    spans = (
        _card_spans(ledgers, horizon_month(ledgers), lifetime)
        if spans is None
        else spans
    )
    spans = spans.withColumns(
        {
            "cohort_month": month_date("cohort"),
            "flow": to_money("flow"),
            "net": to_money("net"),
        }
    )
    return _with_activity_month(explode_spans(spans)).select(
        *SPINE_COLUMNS,
        col("flow").alias("month_redeemed"),
        col("net").alias("running_redeemed")
    )


def with_cumulative(card_months: DataFrame) -> DataFrame:
    """Replace the running total with `cumulative_redeemed`, clamped between 0 and the face value."""
    cumulative = clamp("running_redeemed", "issued_amount").cast(AMOUNT_TYPE)
    return card_months.withColumn("cumulative_redeemed", cumulative).drop(
        "running_redeemed"
    )


def with_balance(card_months: DataFrame) -> DataFrame:
    """Add `remaining_balance`. It is not zeroed at expiry."""
    balance = col("issued_amount") - col("cumulative_redeemed")
    return card_months.withColumn("remaining_balance", balance.cast(AMOUNT_TYPE))


def with_expiration_flag(
    card_months: DataFrame, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Add `is_expiration_month`."""
    return card_months.withColumn(
        "is_expiration_month", col(AGE_COLUMN) == expiry_age(lifetime)
    )


def with_breakage(card_months: DataFrame) -> DataFrame:
    """Add `breakage_amount`: the balance in the expiration month and 0 before it, regardless of dormancy."""
    breakage = value_or_zero(col("is_expiration_month"), "remaining_balance")
    return card_months.withColumn("breakage_amount", breakage.cast(AMOUNT_TYPE))


def card_month_ledger(ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Build each active card's gap-free monthly history of net and cumulative redemptions, balance and breakage."""
    return (
        card_month_totals(ledgers, lifetime)
        .transform(with_cumulative)
        .transform(with_balance)
        .transform(with_expiration_flag, lifetime)
        .transform(with_breakage)
    )


def cohort_rollup(card_months: DataFrame) -> DataFrame:
    """Aggregate a card-month ledger to the mart grain, for example after filtering it to a subset of cards."""
    cohorts = card_months.groupBy("cohort_month", "activity_month", AGE_COLUMN).agg(
        count("*").alias("cards_issued_in_cohort"),
        F.sum("issued_amount").alias("cohort_issued_amount"),
        F.sum("month_redeemed").alias("redeemed_amount_this_month"),
        F.sum("cumulative_redeemed").alias("cumulative_redeemed_amount"),
        F.sum("remaining_balance").alias("remaining_balance"),
        bool_or("is_expiration_month").alias("is_expired"),
        F.sum("breakage_amount").alias("breakage_amount"),
    )
    return cohorts.to(MART_SPEC.schema)


def register_stages(
    ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS, share_work: bool = False
) -> list[str]:
    """Register the seven stages from ledgers to card-months as temp views and return their names.

    Each view is recomputed from the ledgers on every query. With `share_work`, shared intermediate results are
    materialized eagerly instead, which is faster when several views are queried.
    """
    horizon_source = _latest_dates(ledgers) if share_work else ledgers
    horizon = horizon_month(horizon_source)
    flows = None
    spans = None
    if share_work:
        flows = _flows_by_card(ledgers)
        spans = materialize(
            _card_spans(ledgers, horizon, lifetime, flows), "balance-spans"
        )
    totals = card_month_totals(ledgers, lifetime, spans)
    capped = with_cumulative(totals)
    stages = {
        "active_cards": active_cards(ledgers.issuance),
        "horizon": data_horizon(horizon_source),
        "card_month_spine": card_month_spine(ledgers, lifetime, horizon),
        "card_month_redemption": card_month_redemption(ledgers, flows),
        "card_month_joined": totals.drop("running_redeemed"),
        "card_month_capped": capped,
        "card_month_final": with_expiration_flag(capped, lifetime),
    }
    for name, stage in stages.items():
        stage.createOrReplaceTempView(name)
    return list(stages)


def stage_control_totals(
    ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Register the stages and return each stage's row count and the control total of the amount it introduces."""
    amount_by_stage = {
        "active_cards": col("issued_amount"),
        "horizon": lit(0),
        "card_month_spine": col("issued_amount"),
        "card_month_redemption": col("month_redeemed"),
        "card_month_joined": col("month_redeemed"),
        "card_month_capped": col("cumulative_redeemed"),
        "card_month_final": when(
            col("is_expiration_month"), col("cumulative_redeemed")
        ),
    }
    spark = ledgers.issuance.sparkSession
    return union_all(
        spark.table(name).agg(
            lit(name).alias("stage"),
            count("*").alias("row_count"),
            sum_or_zero(amount_by_stage[name]).cast(TOTAL_TYPE).alias("control_total"),
        )
        for name in register_stages(ledgers, lifetime, share_work=True)
    )


def _card_spans(
    ledgers: Ledgers, horizon: Column, lifetime: int, flows: DataFrame | None = None
) -> DataFrame:
    cards = card_terms(ledgers.issuance).select("card_id", "cohort", "issued_amount")
    return balance_spans(cards, ledgers.redemptions, horizon, lifetime, flows).drop(
        "end_age"
    )


def _latest_dates(ledgers: Ledgers) -> Ledgers:
    """Materialize each ledger's latest date, which is all that is needed to compute the horizon."""
    max_date_dfs = (
        df.agg(F.max(spec.date).alias(spec.date))
        for df, spec in zip(ledgers, LEDGER_SPECS)
    )
    return Ledgers(*(materialize(df, "latest-date") for df in max_date_dfs))


def _flows_by_card(ledgers: Ledgers) -> DataFrame:
    """Materialize `monthly_flows` bucketed by `card_id`, with one bucket per task needed to join it to the cards."""
    issuance, redemptions = ledgers
    buckets = (
        estimate_partition_count(redemptions, issuance)
        or issuance.sparkSession.sparkContext.defaultParallelism
    )
    return materialize_bucketed(
        monthly_flows(redemptions, issuance).drop("paid"),
        "card_id",
        buckets,
        "monthly-flows",
    )


def _with_activity_month(df: DataFrame) -> DataFrame:
    age = col("age")
    return df.withColumns(
        {
            "activity_month": month_date(col("cohort") + age),
            AGE_COLUMN: age.cast("smallint"),
        }
    )
