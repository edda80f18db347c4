"""Report and reporting-model measure queries on the cohort mart."""

from pyspark.sql import DataFrame, SparkSession

from unspent.operators import measures, participation, reports
from unspent.operators.lifecycle import horizon_month
from unspent.operators.mart import cohort_mart, cast_to_reporting_types
from unspent.queries.lifecycle_sql import LIFECYCLE_CTES, rounded_percent_sql
from unspent.sources.parquet import read_ledgers

_PCT_REDEEMED = rounded_percent_sql(
    "cumulative_redeemed_amount", "cohort_issued_amount"
)
_VELOCITY_SQL = "SELECT activity_month, sum(flow)::DECIMAL(18,2) AS redeemed_this_month FROM card_months GROUP BY ALL"


def _compute_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_mart(read_ledgers(spark, data_dir))


def _rate_by_slice_sql(amount_column: str, alias: str) -> str:
    rate_sql = f"sum({amount_column}) / nullif(sum(issued_amount), 0)"
    return f"""{LIFECYCLE_CTES}
    SELECT 'all' AS slice_by, 'all' AS slice_value, {rate_sql} AS {alias} FROM card_months
    UNION ALL SELECT 'age', age::VARCHAR, {rate_sql} FROM card_months GROUP BY age
    UNION ALL SELECT 'cohort_month', cohort_month::VARCHAR, {rate_sql} FROM card_months GROUP BY cohort_month
    UNION ALL SELECT 'activity_month', activity_month::VARCHAR, {rate_sql} FROM card_months GROUP BY activity_month
    """


def lifecycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total issued amount, total breakage (value that expired unused) and breakage rate."""
    return reports.lifecycle_summary(_compute_mart(spark, data_dir))


LIFECYCLE_SUMMARY_SQL = f"""{LIFECYCLE_CTES}
SELECT sum(issued_amount)::DECIMAL(18,2) AS total_issued, sum(breakage)::DECIMAL(18,2) AS total_breakage,
       {rounded_percent_sql("total_breakage", "total_issued")} AS breakage_rate_pct
FROM card_months WHERE is_latest
"""


def redemption_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative percentage redeemed at each age, averaged across cohorts."""
    return reports.redemption_curve(_compute_mart(spark, data_dir))


REDEMPTION_CURVE_SQL = f"""{LIFECYCLE_CTES}
SELECT months_since_issuance,
       {rounded_percent_sql("avg(cumulative_redeemed_amount / nullif(cohort_issued_amount, 0))", "1")} AS avg_pct_redeemed
FROM mart GROUP BY ALL ORDER BY months_since_issuance
"""


def breakage_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issued amount and recognized breakage for each cohort."""
    return cast_to_reporting_types(
        reports.breakage_by_cohort(_compute_mart(spark, data_dir))
    )


BREAKAGE_BY_COHORT_SQL = f"""{LIFECYCLE_CTES}
SELECT cohort_month, sum(issued_amount)::DECIMAL(14,2) AS cohort_issued_amount,
       sum(breakage)::DECIMAL(14,2) AS breakage_amount
FROM card_months WHERE is_latest GROUP BY ALL ORDER BY cohort_month
"""


def slowest_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cohorts with the lowest percentage redeemed six months after issuance."""
    return reports.slowest_cohorts(_compute_mart(spark, data_dir))


SLOWEST_COHORTS_SQL = f"""{LIFECYCLE_CTES}
SELECT cohort_month, {_PCT_REDEEMED} AS pct_redeemed_by_month_6
FROM mart WHERE months_since_issuance = 6 ORDER BY pct_redeemed_by_month_6 NULLS LAST, cohort_month LIMIT 10
"""


def redemption_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net amount redeemed in each calendar month."""
    return reports.redemption_velocity(_compute_mart(spark, data_dir))


REDEMPTION_VELOCITY_SQL = f"{LIFECYCLE_CTES} {_VELOCITY_SQL} ORDER BY activity_month"


def velocity_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-over-month and year-over-year change in net redemptions."""
    return reports.velocity_change(_compute_mart(spark, data_dir))


VELOCITY_CHANGE_SQL = f"""{LIFECYCLE_CTES}, velocity AS ({_VELOCITY_SQL})
SELECT v.*,
       (v.redeemed_this_month - m.redeemed_this_month)::DECIMAL(18,2) AS month_change,
       100 * month_change / nullif(abs(m.redeemed_this_month), 0) AS month_change_pct,
       (v.redeemed_this_month - y.redeemed_this_month)::DECIMAL(18,2) AS year_change,
       100 * year_change / nullif(abs(y.redeemed_this_month), 0) AS year_change_pct
FROM velocity v
LEFT JOIN velocity m ON m.activity_month = v.activity_month - INTERVAL 1 MONTH
LEFT JOIN velocity y ON y.activity_month = v.activity_month - INTERVAL 12 MONTH
ORDER BY v.activity_month
"""


def redemption_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's percentage redeemed after 1, 3, 6 and 12 months."""
    return reports.redemption_milestones(_compute_mart(spark, data_dir))


REDEMPTION_MILESTONES_SQL = f"""{LIFECYCLE_CTES}
SELECT cohort_month,
       max(pct) FILTER (age = 1) AS pct_m1, max(pct) FILTER (age = 3) AS pct_m3,
       max(pct) FILTER (age = 6) AS pct_m6, max(pct) FILTER (age = 12) AS pct_m12
FROM (SELECT cohort_month, months_since_issuance AS age, {_PCT_REDEEMED} AS pct FROM mart) GROUP BY ALL
"""


def cohort_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct cards and customers by cohort and age: total, paid that month, ever paid and with a balance."""
    return participation.cohort_participation(read_ledgers(spark, data_dir))


_PARTICIPANT_COUNTS = ", ".join(
    f"count(DISTINCT {entity}_id) FILTER ({condition}) AS {prefix}{entity}s"
    for entity in ("card", "customer")
    for prefix, condition in {
        "": "true",
        "using_": "pays",
        "reached_": "has_paid",
        "holding_": "balance > 0",
    }.items()
)
COHORT_PARTICIPATION_SQL = f"""{LIFECYCLE_CTES},
payments AS (SELECT * FROM uses WHERE redemption_amount > 0)
SELECT cohort_month, age AS months_since_issuance, {_PARTICIPANT_COUNTS}
FROM (
    SELECT *, EXISTS (FROM payments p WHERE p.card_id = m.card_id AND p.age = m.age) AS pays,
              EXISTS (FROM payments p WHERE p.card_id = m.card_id AND p.age <= m.age) AS has_paid
    FROM card_months m
)
GROUP BY ALL
"""


def breakage_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's expiration month, recognized breakage and at-risk balance."""
    return cast_to_reporting_types(
        reports.breakage_schedule(_compute_mart(spark, data_dir))
    )


BREAKAGE_SCHEDULE_SQL = f"""{LIFECYCLE_CTES}
SELECT cohort_month, (cohort_month + INTERVAL 23 MONTH)::DATE AS expiration_month,
       sum(breakage)::DECIMAL(14,2) AS recognized, sum(balance - breakage)::DECIMAL(14,2) AS at_risk
FROM card_months WHERE is_latest GROUP BY ALL
"""


def liability_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly card liability rollforward: opening, issued, redeemed, breakage and closing."""
    ledgers = read_ledgers(spark, data_dir)
    return reports.liability_rollforward(cohort_mart(ledgers), horizon_month(ledgers))


LIABILITY_ROLLFORWARD_SQL = f"""{LIFECYCLE_CTES},
calendar AS (
    SELECT unnest(generate_series(min(cohort_month), (SELECT day FROM last_day), INTERVAL 1 MONTH))::DATE AS month
    FROM cards
),
months AS (
    SELECT month,
           coalesce(sum(issued_amount) FILTER (age = 0), 0)::DECIMAL(18,2) AS issued,
           coalesce(sum(breakage), 0)::DECIMAL(18,2) AS breakage,
           coalesce(sum(balance) FILTER (age < 23), 0)::DECIMAL(18,2) AS closing
    FROM calendar LEFT JOIN card_months ON activity_month = month GROUP BY ALL
)
SELECT month AS activity_month, lag(closing, 1, 0) OVER (ORDER BY month) AS opening, issued,
       (opening + issued - breakage - closing)::DECIMAL(18,2) AS redeemed, breakage, closing
FROM months ORDER BY month
"""


def measure_redemption_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value-weighted redemption rate by age, cohort, activity month and overall."""
    return measures.aggregate_by_slice(
        _compute_mart(spark, data_dir), measures.redemption_rate()
    )


MEASURE_REDEMPTION_RATE_SQL = _rate_by_slice_sql("redeemed", "redemption_rate")


def measure_breakage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breakage rate by age, cohort, activity month and overall."""
    return measures.aggregate_by_slice(
        _compute_mart(spark, data_dir), measures.breakage_rate()
    )


MEASURE_BREAKAGE_RATE_SQL = _rate_by_slice_sql("breakage", "breakage_rate")


def measure_redeemed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net redeemed amount by issuance year and activity year, with subtotals."""
    return measures.aggregate_by_year(
        _compute_mart(spark, data_dir), measures.redeemed_this_month()
    )


MEASURE_REDEEMED_SQL = f"""{LIFECYCLE_CTES}
SELECT coalesce(issued_in, 'all') AS cohort_year, coalesce(active_in, 'all') AS activity_year,
       sum(flow)::DECIMAL(18,2) AS redeemed_this_month
FROM (SELECT strftime(cohort_month, '%Y') AS issued_in, strftime(activity_month, '%Y') AS active_in, flow
      FROM card_months)
GROUP BY CUBE (issued_in, active_in) HAVING count(*) > 0
"""
