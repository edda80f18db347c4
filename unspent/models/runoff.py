"""Models of cohort balance runoff by age, fitted on the mart."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    coalesce,
    col,
    collect_list,
    element_at,
    exp,
    explode,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    product,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from unspent.functions.money import value_or_zero, ratio, total, round_two_places
from unspent.ledgers import LIFETIME_MONTHS, expiry_age
from unspent.operators.ordering import ascending
from unspent.schemas import AGE_COLUMN

# Bounds on the fitted monthly rate, and the number of steps per side in each grid search pass.
MIN_RATE, MAX_RATE = 0.01, 5.0
RATE_STEPS = (256, 64)


def breakage_forecast(mart: DataFrame, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Forecast each unexpired cohort's `expected_breakage` using the chain-ladder method.

    The development factor for an age is the fraction of balance retained that month by cohorts that reached it.
    A younger cohort's balance is multiplied by the factors for all of its remaining ages.
    """
    return (
        _with_expected_breakage(mart, lifetime)
        .filter(size("balances") < lifetime)
        .select(
            "cohort_month",
            add_months("cohort_month", expiry_age(lifetime)).alias("expiration_month"),
            element_at("balances", -1).alias("balance"),
            "expected_breakage",
        )
    )


def breakage_recognition(mart: DataFrame, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Compute monthly breakage revenue recognized `at_expiry`, as in the mart, or `in_proportion` to redemptions.

    The proportional method recognizes a cohort's expected breakage at the rate its expected redemptions
    occur. The current estimate is applied to all months, so both methods give an expired cohort
    the same total.
    """
    issued = col("cohort_issued_amount")
    breakage = col("expected_breakage")
    age = col("age")
    is_expiring = age == expiry_age(lifetime)
    progress = when(
        issued > breakage,
        _clamp(ratio(issued - col("balance"), issued - breakage), 0.0, 1.0),
    )
    recognized = breakage * when(is_expiring, 1.0).otherwise(zeroifnull(progress))
    monthly_revenue = (
        _with_expected_breakage(mart, lifetime)
        .select("*", posexplode("balances").alias("age", "balance"))
        .withColumn(
            "revenue",
            recognized
            - lag(recognized, 1, 0.0).over(
                Window.partitionBy("cohort_month").orderBy(age)
            ),
        )
        .groupBy(add_months("cohort_month", age).alias("activity_month"))
        .agg(
            total(value_or_zero(is_expiring, "balance")).alias("at_expiry"),
            round_two_places(F.sum("revenue")).alias("in_proportion"),
        )
    )
    return ascending(monthly_revenue, "activity_month")


def fit_plateau_curve(mart: DataFrame, min_age: int = 6) -> DataFrame:
    """Fit `plateau * (1 - exp(-rate * (age + 1)))` to the redeemed share of each cohort that reached `min_age`.

    For a given rate the optimal plateau has a closed form, so least squares reduces to a search over the rate:
    first on a logarithmic grid, then on a finer grid around the best point.
    """
    share = ratio("cumulative_redeemed_amount", "cohort_issued_amount")
    log_min = math.log(MIN_RATE)
    log_max = math.log(MAX_RATE)
    cohorts = (
        mart.filter(col("cohort_issued_amount") > 0)
        .groupBy("cohort_month")
        .agg(
            _collect_by_age(share).alias("shares"),
            struct(exp(lit((log_min + log_max) / 2)).alias("rate")).alias("fit"),
        )
        .filter(size("shares") > min_age)
    )
    radius = (log_max - log_min) / 2
    for num_steps in RATE_STEPS:
        cohorts = _refine_fit(cohorts, radius, num_steps)
        radius /= num_steps
    num_ages = size("shares").alias("ages")
    return cohorts.select(
        "cohort_month", num_ages, "fit.plateau", "fit.rate", "fit.squared_error"
    )


def _with_expected_breakage(mart: DataFrame, lifetime: int) -> DataFrame:
    """Return one row per cohort, with its `balances` by age and its latest balance projected to expiry."""
    age, balances = col("age"), col("balances")
    is_observed = age < size(balances)
    age_window = Window.partitionBy(age)
    closing_balance = get(balances, age)
    opening_balance = when(is_observed, get(balances, age - 1))
    factor_to_expiry = coalesce(product(when(~is_observed, col("factor"))), lit(1.0))
    return (
        mart.groupBy("cohort_month", "cohort_issued_amount")
        .agg(_collect_by_age(col("remaining_balance")).alias("balances"))
        .withColumn("age", explode(sequence(lit(0), lit(expiry_age(lifetime)))))
        .withColumn(
            "factor",
            ratio(
                F.sum(closing_balance).over(age_window),
                F.sum(opening_balance).over(age_window),
            ),
        )
        .groupBy("cohort_month", "cohort_issued_amount", balances)
        .agg((element_at(balances, -1) * factor_to_expiry).alias("expected_breakage"))
    )


def _collect_by_age(value: Column) -> Column:
    """Aggregate a cohort's values into an array indexed by age."""
    return sort_array(collect_list(struct(AGE_COLUMN, value.alias("value")))).getField(
        "value"
    )


def _refine_fit(cohorts: DataFrame, radius: float, num_steps: int) -> DataFrame:
    """Refine each cohort's `fit` by grid search over `num_steps` rates per side, within `radius` in log space."""

    def sum_over_ages(term: Callable[[Column, Column], Column]) -> Column:
        return aggregate(
            zip_with("shape", "shares", term), lit(0.0), lambda acc, x: acc + x
        )

    rate, plateau = col("rate"), col("plateau")
    best_plateau = sum_over_ages(lambda shape, share: shape * share) / sum_over_ages(
        lambda shape, _: shape * shape
    )
    squared_error = sum_over_ages(lambda shape, share: (share - plateau * shape) ** 2)
    return (
        cohorts.withColumn("step", explode(sequence(lit(-num_steps), lit(num_steps))))
        .withColumn(
            "rate",
            _clamp(
                col("fit.rate") * exp(col("step") * (radius / num_steps)),
                MIN_RATE,
                MAX_RATE,
            ),
        )
        .withColumn(
            "shape", transform("shares", lambda _, age: 1 - exp(-rate * (age + 1)))
        )
        .withColumn("plateau", _clamp(best_plateau, 0.0, 1.0))
        .groupBy("cohort_month", "shares")
        .agg(
            F.min(struct(squared_error.alias("squared_error"), rate, plateau)).alias(
                "fit"
            )
        )
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
