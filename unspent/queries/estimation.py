"""Estimation, forecasting and machine learning queries. Those without an exact result have no SQL equivalent."""

from pyspark.sql import DataFrame, SparkSession

from unspent.models import anomalies, card_breakage, profiles, runoff, seasons, states
from unspent.operators import estimates
from unspent.operators.mart import cohort_mart, cast_to_reporting_types
from unspent.plans.audit import audit_breakage
from unspent.queries.lifecycle_sql import LIFECYCLE_CTES
from unspent.sources.parquet import read_ledgers
from unspent.sources.scratch import create_scratch_dir


def approx_monthly_redeemers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of redeeming cards and customers for each month and its trailing year."""
    return estimates.monthly_redeemers(read_ledgers(spark, data_dir))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of remaining card balances for each cohort."""
    return estimates.balance_quantiles(read_ledgers(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (pooled cards and bulk buyers) that account for at least 0.2% of a ledger's rows."""
    return estimates.ledger_heavy_hitters(read_ledgers(spark, data_dir))


APPROX_HEAVY_HITTERS_SQL = """
SELECT kind, item_id, count(*) AS approx_rows, (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS total_rows
FROM (SELECT 'card' AS kind, card_id AS item_id FROM card_redemption
      UNION ALL SELECT 'customer', customer_id FROM card_issuance)
GROUP BY kind, item_id QUALIFY 500 * approx_rows >= total_rows
"""


def sampled_breakage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the breakage rate of expired cards from a stored, deterministic 10% audit sample."""
    return audit_breakage(
        read_ledgers(spark, data_dir), create_scratch_dir(spark, "audit")
    )


def breakage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each unexpired cohort's breakage from older cohorts' balance runoff (chain-ladder method)."""
    return cast_to_reporting_types(
        runoff.breakage_forecast(cohort_mart(read_ledgers(spark, data_dir)))
    )


_CHAIN_LADDER_CTES = f"""{LIFECYCLE_CTES},
factors AS (
    SELECT m.months_since_issuance AS age, sum(m.remaining_balance) / nullif(sum(p.remaining_balance), 0) AS factor
    FROM mart m JOIN mart p USING (cohort_month)
    WHERE p.months_since_issuance = m.months_since_issuance - 1 GROUP BY ALL
),
expectations AS (
    SELECT *, balance * coalesce((SELECT product(factor) FROM factors WHERE age > last_age), 1) AS expected_breakage
    FROM (SELECT cohort_month, age AS last_age, sum(balance)::DECIMAL(14,2) AS balance
          FROM card_months WHERE is_latest GROUP BY ALL)
)
"""
BREAKAGE_FORECAST_SQL = f"""{_CHAIN_LADDER_CTES}
SELECT cohort_month, (cohort_month + INTERVAL 23 MONTH)::DATE AS expiration_month, balance, expected_breakage
FROM expectations WHERE last_age < 23
"""


def breakage_recognition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly breakage revenue recognized at expiration versus in proportion to redemptions."""
    return runoff.breakage_recognition(cohort_mart(read_ledgers(spark, data_dir)))


BREAKAGE_RECOGNITION_SQL = f"""{_CHAIN_LADDER_CTES},
earnings AS (
    SELECT *, cohort_issued_amount - expected_breakage AS expected_use,
           expected_breakage * CASE WHEN is_expired THEN 1 WHEN expected_use <= 0 THEN 0
                                    ELSE least(greatest(cumulative_redeemed_amount / expected_use, 0), 1) END AS earned
    FROM mart JOIN expectations USING (cohort_month)
)
SELECT activity_month, sum(breakage_amount)::DECIMAL(18,2) AS at_expiry,
       sum(earned - before)::DECIMAL(18,2) AS in_proportion
FROM (SELECT *, lag(earned, 1, 0) OVER (PARTITION BY cohort_month ORDER BY activity_month) AS before FROM earnings)
GROUP BY ALL ORDER BY activity_month
"""


def redemption_plateau_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the plateau level and convergence rate of each cohort's redemption curve."""
    return runoff.fit_plateau_curve(cohort_mart(read_ledgers(spark, data_dir)))


def full_redemption_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that a card is not yet fully redeemed, by currency and card age (Kaplan-Meier)."""
    return states.full_redemption_survival(read_ledgers(spark, data_dir))


FULL_REDEMPTION_SURVIVAL_SQL = f"""{LIFECYCLE_CTES},
exposed AS (
    SELECT * FROM card_months m WHERE issued_amount > 0
    AND NOT EXISTS (FROM card_months e WHERE e.card_id = m.card_id AND e.age < m.age AND e.net >= e.issued_amount)
),
ages AS (
    SELECT currency, age AS months_since_issuance, count(*) AS at_risk,
           count(*) FILTER (net >= issued_amount) AS drained
    FROM exposed GROUP BY ALL
)
SELECT *, product(1 - drained / at_risk) OVER (PARTITION BY currency ORDER BY months_since_issuance) AS survival
FROM ages
"""


def card_state_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project monthly counts of unused, partially redeemed and fully redeemed cards for each unexpired cohort."""
    return states.card_state_projection(read_ledgers(spark, data_dir))


def redemption_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate redemption seasonality, controlling for card age and cohort size."""
    return seasons.redemption_seasonality(read_ledgers(spark, data_dir))


def redemption_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next six months of net redemptions on existing cards, with a backtest one year earlier."""
    return seasons.redemption_volume_forecast(read_ledgers(spark, data_dir))


def breakage_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a card expires with a balance, scored when the card is six months old."""
    return card_breakage.breakage_risk(read_ledgers(spark, data_dir))


def expected_breakage_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each card's expected breakage for a card-level accrual."""
    return card_breakage.expected_breakage(read_ledgers(spark, data_dir))


def redemption_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster expired cards into six redemption profiles."""
    return profiles.redemption_profiles(read_ledgers(spark, data_dir))


def redemption_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cards by an anomaly score based on their payments and refunds."""
    return anomalies.anomaly_scores(read_ledgers(spark, data_dir))
