"""Card-level, customer-level and segment-level queries."""

from pyspark.sql import DataFrame, SparkSession

from unspent.operators import card_months, cards, customers, portfolio
from unspent.queries.lifecycle_sql import LIFECYCLE_CTES, rounded_percent_sql
from unspent.sources.parquet import read_ledgers, read_table


def card_month_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's gap-filled monthly net redemptions, cumulative redemptions, balance and breakage."""
    return card_months.card_month_ledger(read_ledgers(spark, data_dir))


CARD_MONTH_LEDGER_SQL = f"""{LIFECYCLE_CTES}
SELECT card_id, activity_month, cohort_month, age AS months_since_issuance, issued_amount, flow AS month_redeemed,
       redeemed AS cumulative_redeemed, balance AS remaining_balance, age = 23 AS is_expiration_month,
       breakage AS breakage_amount
FROM card_months
"""


def card_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest redeemed, outstanding and breakage amounts for each card."""
    return cards.card_balances(read_ledgers(spark, data_dir))


CARD_BALANCES_SQL = f"""{LIFECYCLE_CTES}
SELECT card_id, customer_id, currency, issued_amount, (cohort_month + INTERVAL 23 MONTH)::DATE AS expiration_month,
       age = 23 AS is_expired, redeemed, (balance - breakage)::DECIMAL(10,2) AS outstanding, breakage
FROM card_months WHERE is_latest
"""


def card_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's transactions, numbered chronologically, with a running balance."""
    return cards.card_statements(read_ledgers(spark, data_dir))


CARD_STATEMENTS_SQL = f"""{LIFECYCLE_CTES}
SELECT redemption_id, card_id, redemption_date, redemption_amount, row_number() OVER so_far AS line_no,
       (sum(redemption_amount) OVER so_far)::DECIMAL(18,2) AS running_total,
       (issued_amount - least(greatest(running_total, 0), issued_amount))::DECIMAL(10,2) AS balance_after
FROM uses WINDOW so_far AS (PARTITION BY card_id ORDER BY redemption_date, redemption_id)
"""


def classify_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each card into one of nine redemption patterns."""
    return cards.classify_cards(read_ledgers(spark, data_dir))


CLASSIFY_CARDS_SQL = f"""{LIFECYCLE_CTES},
used AS (
    SELECT card_id, count(*) AS n, min(redemption_amount) AS smallest, min(age) AS first_age FROM uses GROUP BY ALL
)
SELECT card_id,
       CASE WHEN status <> 'ACTIVE' THEN 'voided'
            WHEN n IS NULL THEN 'never_redeemed'
            WHEN card_id IN (SELECT card_id FROM card_months WHERE net > issued_amount) THEN 'overdraft'
            WHEN smallest < 0 THEN 'refund'
            WHEN first_age >= 12 THEN 'long_dormancy'
            WHEN n = 1 AND smallest = issued_amount THEN if(first_age = 0, 'same_month', 'full_single')
            WHEN n > 1 THEN 'partial_multi'
            ELSE 'partial_residual' END AS pattern
FROM card_issuance LEFT JOIN used USING (card_id)
"""


def dormancy_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each period of 12 or more months in which a card had a balance but no activity, with its outcome."""
    return cards.dormancy_spells(read_ledgers(spark, data_dir))


DORMANCY_SPELLS_SQL = f"""{LIFECYCLE_CTES},
dormant AS (
    SELECT *, age - row_number() OVER (PARTITION BY card_id ORDER BY age) AS spell
    FROM card_months WHERE balance > 0 AND transactions = 0
)
SELECT card_id, min(activity_month) AS first_month, count(*)::INT AS months, min(balance) AS balance,
       CASE WHEN max(age) = 23 THEN 'expired' WHEN bool_or(is_latest) THEN 'ongoing' ELSE 'reactivated' END AS outcome
FROM dormant GROUP BY card_id, spell HAVING count(*) >= 12
"""


def flatten_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each card's nested transaction array into redemption ledger rows."""
    return cards.flatten_redemptions(read_table(spark, data_dir, "card_histories"))


FLATTEN_REDEMPTIONS_SQL = """
SELECT card_id || '-R' || n AS redemption_id, card_id, entry.redemption_date, entry.redemption_amount
FROM (SELECT card_id, generate_subscripts(redemptions, 1) AS n, unnest(redemptions) AS entry
      FROM (SELECT DISTINCT * FROM card_histories))
"""


def customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate issued, redeemed, remaining and breakage amounts by customer."""
    return customers.customer_rollup(read_ledgers(spark, data_dir))


CUSTOMER_ROLLUP_SQL = f"""{LIFECYCLE_CTES}
SELECT customer_id, count(*) AS cards, sum(issued_amount)::DECIMAL(18,2) AS issued,
       sum(redeemed)::DECIMAL(18,2) AS redeemed, sum(balance)::DECIMAL(18,2) AS remaining,
       sum(breakage)::DECIMAL(18,2) AS breakage
FROM card_months WHERE is_latest GROUP BY ALL
"""


def expiring_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with outstanding balances that expire within the next three months."""
    return customers.expiring_balances(read_ledgers(spark, data_dir))


EXPIRING_BALANCES_SQL = f"""{LIFECYCLE_CTES}
SELECT customer_id, currency, count(*) AS cards, sum(balance)::DECIMAL(18,2) AS balance,
       (min(cohort_month) + INTERVAL 23 MONTH)::DATE AS first_expiration_month
FROM card_months m WHERE is_latest AND age IN (20, 21, 22) AND m.balance > 0 GROUP BY ALL
"""


def top_customers_by_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers per currency by outstanding balance on unexpired cards."""
    return customers.top_customers_by_balance(read_ledgers(spark, data_dir))


TOP_CUSTOMERS_BY_BALANCE_SQL = f"""{LIFECYCLE_CTES},
holders AS (
    SELECT currency, customer_id, count(*) AS open_cards, sum(balance)::DECIMAL(18,2) AS outstanding
    FROM card_months WHERE is_latest AND age < 23 AND balance > 0 GROUP BY ALL
)
SELECT currency, (row_number() OVER (PARTITION BY currency ORDER BY outstanding DESC, customer_id))::INT AS place,
       customer_id, open_cards, outstanding,
       outstanding / sum(outstanding) OVER (PARTITION BY currency) AS outstanding_share
FROM holders QUALIFY place <= 10
"""


def repeat_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention for cohorts defined by the month of first card purchase."""
    return customers.repeat_customer_cohorts(
        read_table(spark, data_dir, "card_issuance")
    )


REPEAT_CUSTOMER_COHORTS_SQL = f"""{LIFECYCLE_CTES},
firsts AS (SELECT customer_id, min(cohort_month) AS first_month FROM cards GROUP BY ALL),
sizes AS (SELECT first_month, count(*) AS cohort_customers FROM firsts GROUP BY ALL)
SELECT first_month, date_diff('month', first_month, cohort_month)::INT AS months_since_first,
       count(DISTINCT customer_id) AS customers, count(*) AS cards, sum(issued_amount)::DECIMAL(18,2) AS issued,
       cohort_customers, customers / cohort_customers AS returning_share
FROM cards JOIN firsts USING (customer_id) JOIN sizes USING (first_month)
GROUP BY first_month, cohort_month, cohort_customers
"""


def time_to_first_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from issuance to first payment for each cohort."""
    return portfolio.time_to_first_use(read_ledgers(spark, data_dir))


TIME_TO_FIRST_USE_SQL = f"""{LIFECYCLE_CTES},
waits AS (
    SELECT card_id, greatest(min(redemption_date - issuance_date), 0)::INT AS days
    FROM uses WHERE redemption_amount > 0 GROUP BY ALL
)
SELECT cohort_month, count(*) AS cards, count(days) AS used_cards, avg(days) AS mean_days,
       list(days ORDER BY days)[(used_cards + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * used_cards + 9) // 10] AS p90_days
FROM cards LEFT JOIN waits USING (card_id) GROUP BY cohort_month
"""


def liability_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outstanding balances by currency and months of card inactivity."""
    return portfolio.liability_aging(read_ledgers(spark, data_dir))


LIABILITY_AGING_SQL = f"""{LIFECYCLE_CTES}
SELECT currency, (age - coalesce(last_use, 0))::INT AS idle_months, count(*) AS cards,
       sum(balance)::DECIMAL(18,2) AS outstanding
FROM card_months LEFT JOIN (SELECT card_id, max(age) AS last_use FROM uses GROUP BY ALL) USING (card_id)
WHERE is_latest AND age < 23 AND balance > 0 GROUP BY ALL
"""


def lifetime_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute breakage and outstanding balances under expiration policies of 12, 18, 24, 36 and 48 months."""
    return portfolio.lifetime_scenarios(read_ledgers(spark, data_dir))


LIFETIME_SCENARIOS_SQL = f"""{LIFECYCLE_CTES},
policies AS (SELECT unnest([12, 18, 24, 36, 48]) AS lifetime_months),
outcomes AS (
    SELECT lifetime_months, issued_amount, horizon_age >= lifetime_months - 1 AS is_expired,
           least(greatest((SELECT sum(redemption_amount) FROM entries e
                           WHERE e.card_id = c.card_id AND e.age BETWEEN 0 AND lifetime_months - 1), 0),
                 issued_amount) AS redeemed
    FROM (SELECT *, unnest([12, 18, 24, 36, 48]) AS lifetime_months FROM cards) c
)
SELECT lifetime_months, count(*) FILTER (is_expired) AS expired_cards,
       coalesce(sum(issued_amount), 0)::DECIMAL(18,2) AS total_issued,
       coalesce(sum(redeemed), 0)::DECIMAL(18,2) AS total_redeemed,
       coalesce(sum(issued_amount - redeemed) FILTER (is_expired), 0)::DECIMAL(18,2) AS total_breakage,
       (total_issued - total_redeemed - total_breakage)::DECIMAL(18,2) AS outstanding,
       {rounded_percent_sql("total_breakage", "total_issued")} AS breakage_rate_pct
FROM policies LEFT JOIN outcomes USING (lifetime_months) GROUP BY lifetime_months
"""


def breakage_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate breakage by currency and face value band, breaking out the amount from unused cards."""
    return portfolio.breakage_by_segment(read_ledgers(spark, data_dir))


BREAKAGE_BY_SEGMENT_SQL = f"""{LIFECYCLE_CTES}
SELECT currency,
       CASE WHEN issued_amount < 25 THEN 'under_25' WHEN issued_amount < 50 THEN 'under_50'
            WHEN issued_amount < 100 THEN 'under_100' WHEN issued_amount < 200 THEN 'under_200'
            ELSE 'from_200' END AS face_band,
       count(*) AS cards, sum(issued_amount)::DECIMAL(18,2) AS issued, sum(balance)::DECIMAL(18,2) AS breakage,
       sum(if(redeemed = 0, balance, 0))::DECIMAL(18,2) AS unused_breakage,
       {rounded_percent_sql("sum(balance)", "sum(issued_amount)")} AS breakage_rate_pct
FROM card_months WHERE age = 23 GROUP BY ALL
"""
