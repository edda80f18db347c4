"""Reports built on the cohort mart.

Only the monthly flow and breakage are additive across months. Card counts and issued value repeat on every
row of a cohort, and the cumulative redeemed amount and remaining balance are snapshots.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    col,
    count,
    explode,
    lit,
    max_by,
    when,
)

from unspent.functions.money import (
    value_or_zero,
    percent,
    ratio,
    sum_or_zero,
    total,
    round_two_places,
)
from unspent.functions.months import explode_range, month_date, month_number
from unspent.ledgers import LIFETIME_MONTHS, expiry_age
from unspent.operators.ordering import ascending, bottom_k
from unspent.schemas import AGE_COLUMN, TOTAL_TYPE


def sum_cohort_issued() -> Column:
    """Sum the issued value in a group, using only age-0 rows to avoid double counting."""
    return total(when(col(AGE_COLUMN) == 0, col("cohort_issued_amount")))


def latest(measure: str) -> Column:
    """Aggregate `measure` to its value at a cohort's last observed age. After refunds this may not be its maximum."""
    return max_by(measure, AGE_COLUMN)


def pct_redeemed() -> Column:
    """Return a mart row's cumulative redemptions as an unrounded percentage of the cohort's issued value."""
    return percent("cumulative_redeemed_amount", "cohort_issued_amount")


def cohorts_at_age(mart: DataFrame, age: int) -> DataFrame:
    """Return the row at `age` for each cohort that has reached it."""
    return mart.filter(col(AGE_COLUMN) == age)


def control_totals(mart: DataFrame) -> DataFrame:
    """Return the control totals used to verify a build: row count, issued value and breakage."""
    return mart.agg(
        count("*").alias("row_count"),
        sum_cohort_issued().alias("total_issued"),
        total("breakage_amount").alias("total_breakage"),
    )


def lifecycle_summary(mart: DataFrame) -> DataFrame:
    """Summarize breakage as a percentage of all issued value, including that of unexpired cohorts."""
    return control_totals(mart).select(
        "total_issued",
        "total_breakage",
        round_two_places(percent("total_breakage", "total_issued")).alias(
            "breakage_rate_pct"
        ),
    )


def redemption_curve(mart: DataFrame) -> DataFrame:
    """Return the unweighted mean percentage redeemed at each age, across the cohorts that have reached it."""
    # Repeating decimals can average to an exact rounding tie. Round off the inexact trailing digits to preserve it.
    mean_pct = F.round(avg(pct_redeemed()), 14)
    return ascending(
        mart.groupBy(AGE_COLUMN).agg(
            round_two_places(mean_pct).alias("avg_pct_redeemed")
        ),
        AGE_COLUMN,
    )


def cohort_totals(mart: DataFrame) -> DataFrame:
    """Return one row per cohort with its card count, number of observed ages and latest snapshot."""
    return mart.groupBy("cohort_month").agg(
        latest("cards_issued_in_cohort").cast("long").alias("cards"),
        count("*").alias("ages"),
        latest("cohort_issued_amount").alias("cohort_issued_amount"),
        latest("cumulative_redeemed_amount").alias("cumulative_redeemed_amount"),
        latest("remaining_balance").alias("remaining_balance"),
        bool_or("is_expired").alias("is_expired"),
        latest("breakage_amount").alias("breakage_amount"),
    )


def breakage_by_cohort(mart: DataFrame) -> DataFrame:
    """Return each cohort's issued value and breakage. Breakage is 0 until the cohort expires."""
    cohorts = cohort_totals(mart).select(
        "cohort_month", "cohort_issued_amount", "breakage_amount"
    )
    return ascending(cohorts, "cohort_month")


def slowest_cohorts(mart: DataFrame, age: int = 6, k: int = 10) -> DataFrame:
    """Return the `k` cohorts with the lowest percentage redeemed at `age`, an early indicator of high breakage."""
    measure = f"pct_redeemed_by_month_{age}"
    cohorts = cohorts_at_age(mart, age).select(
        "cohort_month", round_two_places(pct_redeemed()).alias(measure)
    )
    return bottom_k(cohorts, measure, "cohort_month", k)


def redemption_velocity(mart: DataFrame) -> DataFrame:
    """Return net redemptions per calendar month. Overdrafts count in full, and refunds can make a total negative."""
    monthly = mart.groupBy("activity_month").agg(
        total("redeemed_amount_this_month").alias("redeemed_this_month")
    )
    return ascending(monthly, "activity_month")


def velocity_change(mart: DataFrame) -> DataFrame:
    """Compute the month-over-month and year-over-year change in net redemptions.

    Months are matched by date rather than row offset, so a gap in the series gives null instead of an older month.
    """
    lags = {"redeemed_this_month": 0, "month_before": 1, "year_before": 12}
    flow = col("redeemed_amount_this_month")
    current = col("redeemed_this_month")
    monthly = (
        mart.withColumn("lag", explode(lit(list(lags.values()))))
        .groupBy(add_months("activity_month", "lag").alias("activity_month"))
        .agg(
            *(
                total(when(col("lag") == lag, flow)).alias(name)
                for name, lag in lags.items()
            )
        )
        .filter(current.isNotNull())
    )
    change_cols = []
    for period in ("month", "year"):
        previous = col(f"{period}_before")
        change_cols.append(
            (current - previous).cast(TOTAL_TYPE).alias(f"{period}_change")
        )
        change_cols.append(
            ratio((current - previous) * 100, F.abs(previous)).alias(
                f"{period}_change_pct"
            )
        )
    return ascending(
        monthly.select("activity_month", current, *change_cols), "activity_month"
    )


def redemption_milestones(
    mart: DataFrame, ages: Sequence[int] = (1, 3, 6, 12)
) -> DataFrame:
    """Return each cohort's percentage redeemed at each of `ages`, or null for ages it has not reached."""
    milestone_cols = (
        F.max(when(col(AGE_COLUMN) == age, col("pct"))).alias(f"pct_m{age}")
        for age in ages
    )
    return (
        mart.withColumn("pct", round_two_places(pct_redeemed()))
        .groupBy("cohort_month")
        .agg(*milestone_cols)
    )


def breakage_schedule(mart: DataFrame, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Return each cohort's expiration month, with its `recognized` breakage or, if unexpired, its `at_risk` balance."""
    return cohort_totals(mart).select(
        "cohort_month",
        add_months("cohort_month", expiry_age(lifetime)).alias("expiration_month"),
        col("breakage_amount").alias("recognized"),
        value_or_zero(~col("is_expired"), "remaining_balance").alias("at_risk"),
    )


def liability_rollforward(mart: DataFrame, horizon: Column) -> DataFrame:
    """Build the monthly roll-forward of cardholder liability through month number `horizon`.

    closing = opening + issued - redeemed - breakage. Months with no unexpired cards are zero-filled.
    """
    age_window = Window.partitionBy("cohort_month").orderBy(AGE_COLUMN)
    cumulative = col("cumulative_redeemed_amount")
    line_items = {
        "opening": F.lag("remaining_balance", 1, 0).over(age_window),
        "issued": value_or_zero(col(AGE_COLUMN) == 0, "cohort_issued_amount"),
        "redeemed": cumulative - F.lag(cumulative, 1, 0).over(age_window),
        "breakage": col("breakage_amount"),
        "closing": value_or_zero(~col("is_expired"), "remaining_balance"),
    }
    booked_month = col("booked_in")
    monthly = (
        mart.withColumns({**line_items, "booked_in": month_number("activity_month")})
        .withColumn(
            "listed_until", when(col("is_expired"), horizon).otherwise(booked_month)
        )
        .withColumn("month", explode_range(booked_month, col("listed_until")))
        .groupBy(month_date("month").alias("activity_month"))
        .agg(
            *(
                sum_or_zero(value_or_zero(col("month") == booked_month, name))
                .cast(TOTAL_TYPE)
                .alias(name)
                for name in line_items
            )
        )
    )
    return ascending(monthly, "activity_month")
