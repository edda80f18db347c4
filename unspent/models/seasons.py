"""Multiplicative model of spending, with a card-age factor and a month-of-year factor."""

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, pmod, when

from unspent.functions.literals import array_literal
from unspent.functions.money import value_or_zero, sum_or_zero, to_money
from unspent.functions.months import explode_range, month_date, month_number
from unspent.ledgers import LIFETIME_MONTHS, Ledgers, expiry_age
from unspent.operators.frames import union_all
from unspent.operators.lifecycle import (
    card_activity,
    card_terms,
    data_horizon,
    horizon_month,
    last_observed_age,
    monthly_flows,
)
from unspent.operators.mart import accumulate, cohort_movements
from unspent.sources.scratch import checkpoint

MAX_ITERATIONS = 50_000
TOLERANCE = 1e-13
# Spending above face value is assumed to persist if a cohort shows it for this many consecutive months.
PERSISTENT_OVERDRAFT_MONTHS = 3


def fit_factors(
    cells: Iterable[tuple[int, int, float, float]], lifetime: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit age and season factors from (age, season, exposure, spending) cells, where season 0 is January.

    Iterative proportional fitting alternates between the two sets until convergence, so that exposure times
    both factors sums to the actual spending for every age and every season. Season factors average 1.
    """
    exposure, spending = np.zeros((2, lifetime, 12))
    for age, season, cell_exposure, cell_spending in cells:
        exposure[age, season], spending[age, season] = cell_exposure, cell_spending
    age_totals = spending.sum(axis=1).clip(min=0)
    season_totals = spending.sum(axis=0).clip(min=0)
    is_observed = exposure.sum(axis=0) > 0

    season_factors = np.ones(12)
    for _ in range(MAX_ITERATIONS):
        fitted = _safe_divide(
            season_totals,
            _safe_divide(age_totals, exposure @ season_factors) @ exposure,
        )
        if not fitted.any():
            break
        prev_factors = season_factors
        season_factors = np.where(is_observed, fitted / fitted[is_observed].mean(), 1.0)
        if np.abs(season_factors - prev_factors).max() < TOLERANCE:
            break
    return _safe_divide(age_totals, exposure @ season_factors), season_factors


def redemption_seasonality(
    ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Compute a seasonal index of per-card spending for each month of the year, controlling for card age.

    Raw monthly totals confound seasonality with sales: January is high partly because December's cards are new.
    """
    cards = card_terms(ledgers.issuance)
    exposure = (
        cards.groupBy("cohort")
        .agg(count("*").alias("card_months"))
        .withColumn("end_age", last_observed_age(horizon_month(ledgers), lifetime))
        .select(
            "cohort", explode_range(lit(0), col("end_age")).alias("age"), "card_months"
        )
    )
    spending = card_activity(
        cards, monthly_flows(ledgers.redemptions), lifetime
    ).select("cohort", "age", "paid")
    cells = checkpoint(
        exposure.unionByName(spending, allowMissingColumns=True)
        .groupBy("age", pmod(col("cohort") + col("age"), lit(12)).alias("season"))
        .agg(
            F.sum("card_months").alias("card_months"), sum_or_zero("paid").alias("paid")
        )
    )
    _, season_factors = fit_factors(cells.collect(), lifetime)
    return (
        cells.groupBy("season")
        .agg(
            F.sum("card_months").alias("card_months"),
            to_money(F.sum("paid")).alias("spent"),
        )
        .select(
            (col("season") + 1).alias("month_of_year"),
            "card_months",
            "spent",
            array_literal(season_factors)[col("season")].alias("seasonal_index"),
        )
    )


def redemption_volume_forecast(
    ledgers: Ledgers,
    months_ahead: int = 6,
    backtest_months: int = 12,
    lifetime: int = LIFETIME_MONTHS,
) -> DataFrame:
    """Forecast monthly net redemptions on already issued cards, from the data horizon and an earlier backtest origin.

    The backtest uses only data dated up to its origin, so comparing it with its `actual` column indicates
    how reliable the current forecast is.
    """
    horizon = data_horizon(ledgers).select(month_number("max_month")).first()[0]
    last_month = horizon or 0
    cells = checkpoint(_spending_cells(ledgers, last_month, lifetime))
    origins = (last_month - backtest_months, last_month)
    return (
        union_all(
            _forecast_from(cells, origin, months_ahead, lifetime) for origin in origins
        )
        .filter(lit(horizon is not None))
        .groupBy("origin", "month")
        .agg(
            sum_or_zero("flow").alias("flow"), sum_or_zero("expected").alias("expected")
        )
        .select(
            month_date("origin").alias("origin_month"),
            month_date("month").alias("activity_month"),
            when(col("month") <= last_month, to_money("flow")).alias("actual"),
            (col("expected") / 100).alias("forecast"),
        )
    )


def _spending_cells(ledgers: Ledgers, horizon: int, lifetime: int) -> DataFrame:
    """Return the `issued` value, the net `flow` and its `standing` component per cohort and observed month.

    `standing` is a persistent overdraft, such as on a pooled card, and is independent of face value.
    """
    cohort_window = Window.partitionBy("cohort").orderBy("age")
    redeemed_delta = col("redeemed") - F.lag("redeemed", 1, 0).over(cohort_window)
    recent_overdrafts = (
        F.lag("overdrawn", lag, 0).over(cohort_window)
        for lag in range(PERSISTENT_OVERDRAFT_MONTHS)
    )
    return (
        accumulate(cohort_movements(ledgers, lifetime), lit(horizon), lifetime)
        .withColumn("overdrawn", greatest(col("flow") - redeemed_delta, lit(0)))
        .select(
            "cohort",
            (col("cohort") + col("age")).alias("month"),
            greatest("issued", lit(0)).alias("issued"),
            "flow",
            least(*recent_overdrafts).alias("standing"),
        )
    )


def _forecast_from(
    cells: DataFrame, origin: int, months_ahead: int, lifetime: int
) -> DataFrame:
    """Return rows of `expected` and actual `flow`, in cents, to be summed per `month` after `origin`.

    Until expiry, a cohort's forecast is its issued value times age and season factors, plus its persistent overdraft.
    """
    month = col("month")
    age = month - col("cohort")
    season = pmod(month, lit(12))
    forecast_month = explode_range(lit(origin + 1), lit(origin + months_ahead))
    cells = cells.filter(col("cohort") <= origin)

    # Exclude the origin month from training because it may be incomplete.
    baseline_flow = col("flow") - col("standing")
    history = (
        cells.filter(month < origin)
        .groupBy(age, season)
        .agg(F.sum("issued"), F.sum(baseline_flow))
    )
    age_factors, season_factors = (
        array_literal(factors) for factors in fit_factors(history.collect(), lifetime)
    )
    forecast = (
        cells.groupBy("cohort", "issued")
        .agg(F.sum(value_or_zero(month == origin - 1, "standing")).alias("standing"))
        .withColumn("month", forecast_month)
        .filter(age <= expiry_age(lifetime))
        .select(
            month,
            (
                col("issued") * age_factors[age] * season_factors[season]
                + col("standing")
            ).alias("expected"),
        )
    )
    actuals = cells.filter(month.between(origin + 1, origin + months_ahead)).select(
        month, "flow"
    )
    month_spine = cells.sparkSession.range(1).select(forecast_month.alias("month"))
    return (
        forecast.unionByName(actuals, allowMissingColumns=True)
        .unionByName(month_spine, allowMissingColumns=True)
        .withColumn("origin", lit(origin))
    )


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
