"""Card lifecycle SQL fragments shared by the queries in this package."""


def lifecycle_ctes(
    issuance_table: str = "card_issuance", redemption_table: str = "card_redemption"
) -> str:
    """Build the CTEs that derive `mart` from the two ledgers. Each card-month is aggregated independently."""
    return f"""
    last_day AS (
        SELECT greatest((SELECT max(issuance_date) FROM {issuance_table}),
                        (SELECT max(redemption_date) FROM {redemption_table})) AS day
    ),
    cards AS (
        SELECT card_id, customer_id, currency, issuance_date, issued_amount,
               date_trunc('month', issuance_date)::DATE AS cohort_month,
               date_diff('month', issuance_date, (SELECT day FROM last_day)) AS horizon_age
        FROM {issuance_table} WHERE status = 'ACTIVE'
    ),
    entries AS (
        SELECT *, date_diff('month', issuance_date, redemption_date) AS age,
               date_trunc('month', redemption_date)::DATE AS activity_month
        FROM {redemption_table} JOIN cards USING (card_id)
    ),
    uses AS (SELECT * FROM entries WHERE age BETWEEN 0 AND 23),
    card_ages AS (SELECT *, unnest(range(least(horizon_age, 23) + 1))::SMALLINT AS age FROM cards),
    card_sums AS (
        SELECT c.*,
               count(u.age) FILTER (u.age = c.age) AS transactions,
               coalesce(sum(redemption_amount) FILTER (u.age = c.age), 0)::DECIMAL(18,2) AS flow,
               coalesce(sum(redemption_amount) FILTER (u.age <= c.age), 0)::DECIMAL(18,2) AS net
        FROM card_ages c LEFT JOIN uses u USING (card_id) GROUP BY ALL
    ),
    card_months AS (
        SELECT *, (cohort_month + to_months(age))::DATE AS activity_month,
               age = least(horizon_age, 23) AS is_latest,
               least(greatest(net, 0), issued_amount)::DECIMAL(10,2) AS redeemed,
               (issued_amount - redeemed)::DECIMAL(10,2) AS balance,
               if(age = 23, balance, 0)::DECIMAL(10,2) AS breakage
        FROM card_sums
    ),
    mart AS (SELECT {MART_COLUMNS} FROM card_months GROUP BY ALL)
    """


def rounded_percent_sql(numerator: str, denominator: str) -> str:
    """Build a SQL expression for `numerator` as a percentage of `denominator`, rounded to two decimal places."""
    return f"round((100 * {numerator} / nullif({denominator}, 0))::DECIMAL(38,10), 2)::DECIMAL(18,2)"


MART_COLUMNS = """
    cohort_month, activity_month, age AS months_since_issuance,
    count(*)::INT AS cards_issued_in_cohort,
    sum(issued_amount)::DECIMAL(14,2) AS cohort_issued_amount,
    sum(flow)::DECIMAL(14,2) AS redeemed_amount_this_month,
    sum(redeemed)::DECIMAL(14,2) AS cumulative_redeemed_amount,
    sum(balance)::DECIMAL(14,2) AS remaining_balance,
    age = 23 AS is_expired,
    sum(breakage)::DECIMAL(14,2) AS breakage_amount
"""

LIFECYCLE_CTES = f"WITH {lifecycle_ctes()}"
