"""Conversion of the cohort mart to the reporting currency (USD) at the exchange rate of each card's issue month."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lead, lit, max_by, when

from unspent.functions.money import value_or_zero, sum_or_zero
from unspent.functions.months import month_date
from unspent.ledgers import LIFETIME_MONTHS, Ledgers
from unspent.operators.lifecycle import horizon_month
from unspent.operators.mart import accumulate, cohort_movements, mart_columns
from unspent.schemas import CONVERTED_MART_SPEC

REPORTING_CURRENCY = "USD"


def converted_mart(
    ledgers: Ledgers, rates: DataFrame, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Build the mart in USD. Cards with no exchange rate are valued at zero and counted in `unconverted_cards`.

    A card's rate is fixed at issuance, so issued value stays constant and there is no FX gain or loss. Amounts are
    summed exactly per cohort and currency, then converted and rounded once.
    """

    def sum_in_usd(cents_column: str) -> Column:
        return (
            F.round(sum_or_zero(col(cents_column) * col("rate")))
            .cast("long")
            .alias(cents_column)
        )

    group_by = ["currency"]
    totals = accumulate(
        cohort_movements(ledgers, lifetime, group_by),
        horizon_month(ledgers),
        lifetime,
        group_by,
    )
    issue_month = month_date("cohort")
    in_rate_period = (issue_month >= col("rate_month")) & coalesce(
        issue_month < col("next_month"), lit(True)
    )
    return (
        totals.join(
            _rate_periods(rates),
            (col("currency") == col("quoted")) & in_rate_period,
            "left",
        )
        .withColumn(
            "rate",
            when(col("currency") == REPORTING_CURRENCY, 1).otherwise(col("usd_rate")),
        )
        .groupBy("cohort", "age")
        .agg(
            F.sum("cards").alias("cards"),
            F.sum(value_or_zero(isnull("rate"), "cards")).alias("unconverted_cards"),
            *map(sum_in_usd, ("issued", "flow", "redeemed")),
        )
        .select(*mart_columns(lifetime), "unconverted_cards")
        .select(*CONVERTED_MART_SPEC.columns)
    )


def _rate_periods(rates: DataFrame) -> DataFrame:
    """Return the latest valid rate per currency and month, with `next_month` marking when the next rate starts."""
    valid_rates = rates.dropna(subset=["rate_id", "currency", "rate_month"]).filter(
        col("usd_rate") > 0
    )
    return (
        valid_rates.groupBy(col("currency").alias("quoted"), "rate_month")
        .agg(max_by("usd_rate", "rate_id").alias("usd_rate"))
        .withColumn(
            "next_month",
            lead("rate_month").over(Window.partitionBy("quoted").orderBy("rate_month")),
        )
    )
