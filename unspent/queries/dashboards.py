"""Queries for the dashboard datasets."""

from pyspark.sql import DataFrame, SparkSession

from unspent.operators import dashboard
from unspent.operators.mart import cohort_mart, cast_to_reporting_types
from unspent.queries.lifecycle_sql import LIFECYCLE_CTES
from unspent.sources.parquet import read_ledgers, read_table


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's five KPIs."""
    return dashboard.kpi_summary(cohort_mart(read_ledgers(spark, data_dir)))


KPI_SUMMARY_SQL = f"""{LIFECYCLE_CTES}
SELECT coalesce(sum(issued_amount), 0)::DECIMAL(18,2) AS total_issued,
       coalesce(sum(redeemed), 0)::DECIMAL(18,2) AS total_redeemed,
       coalesce(sum(breakage), 0)::DECIMAL(18,2) AS total_breakage,
       100 * total_breakage / nullif(total_issued, 0) AS breakage_rate,
       count(*) AS active_cards
FROM card_months WHERE is_latest
"""


def cohort_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the percentage redeemed by months since issuance (0 to 12) for the latest 14 cohorts."""
    return dashboard.cohort_triangle(cohort_mart(read_ledgers(spark, data_dir)))


COHORT_TRIANGLE_SQL = f"""{LIFECYCLE_CTES},
cells AS (
    SELECT cohort_month, age, 100 * sum(redeemed) / nullif(sum(issued_amount), 0) AS pct FROM card_months GROUP BY ALL
),
newest AS (
    SELECT cohort_month, {", ".join(f"max(pct) FILTER (age = {age}) AS m{age}" for age in range(13))}
    FROM cells GROUP BY ALL ORDER BY cohort_month DESC LIMIT 14
)
SELECT * FROM newest ORDER BY cohort_month
"""


def breakage_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate breakage by issuance month."""
    return cast_to_reporting_types(
        dashboard.breakage_trend(cohort_mart(read_ledgers(spark, data_dir)))
    )


BREAKAGE_TREND_SQL = f"""{LIFECYCLE_CTES}
SELECT cohort_month, sum(breakage)::DECIMAL(14,2) AS breakage_amount FROM card_months GROUP BY ALL ORDER BY cohort_month
"""


def currency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the issued amount of active cards by currency."""
    return dashboard.currency_breakdown(read_table(spark, data_dir, "card_issuance"))


CURRENCY_BREAKDOWN_SQL = f"""{LIFECYCLE_CTES}
SELECT currency, sum(issued_amount)::DECIMAL(18,2) AS issued_amount FROM cards GROUP BY ALL ORDER BY 2 DESC, 1
"""
