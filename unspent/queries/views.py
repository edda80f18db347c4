"""Simple views of the mart and card data, for inspecting the intermediate results used by reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import add_months, col, count_distinct, lit

from unspent.functions.display import format_count, money_label, percent_label
from unspent.functions.money import (
    value_or_zero,
    percent,
    ratio,
    total,
    round_two_places,
)
from unspent.functions.months import explode_range, format_month, month_start
from unspent.functions.parsing import parse_date
from unspent.ledgers import LIFETIME_MONTHS, expiry_age
from unspent.operators import cards, dashboard, lifecycle, ordering, reports
from unspent.operators.mart import cohort_ages, cohort_mart, cast_to_reporting_types
from unspent.queries.lifecycle_sql import LIFECYCLE_CTES, rounded_percent_sql
from unspent.queries.parsing_sql import date_sql
from unspent.schemas import AGE_COLUMN
from unspent.sources.parquet import read_ledgers, read_table


def _build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort_mart(read_ledgers(spark, data_dir))


def _build_cohort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cohort_totals(_build_mart(spark, data_dir))


def sorted_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart sorted by cohort month, then activity month."""
    return ordering.ascending(
        cast_to_reporting_types(_build_mart(spark, data_dir)),
        "cohort_month",
        "activity_month",
    )


SORTED_MART_SQL = (
    f"{LIFECYCLE_CTES} SELECT * FROM mart ORDER BY cohort_month, activity_month"
)


def mart_at_age_six(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's mart row at six months after issuance."""
    return cast_to_reporting_types(
        reports.cohorts_at_age(_build_mart(spark, data_dir), 6)
    )


MART_AT_AGE_SIX_SQL = (
    f"{LIFECYCLE_CTES} SELECT * FROM mart WHERE months_since_issuance = 6"
)


def latest_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows for the dashboard's cohort triangle: ages 0 to 12 of the latest 14 cohorts."""
    return cast_to_reporting_types(
        dashboard.triangle_rows(_build_mart(spark, data_dir))
    )


LATEST_COHORTS_SQL = f"""{LIFECYCLE_CTES}
SELECT * FROM mart WHERE months_since_issuance <= 12 QUALIFY dense_rank() OVER (ORDER BY cohort_month DESC) <= 14
"""


def cohort_pct_redeemed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative percentage redeemed by cohort and age."""
    return dashboard.cohort_percentages(_build_mart(spark, data_dir))


COHORT_PCT_REDEEMED_SQL = f"""{LIFECYCLE_CTES}
SELECT cohort_month, months_since_issuance,
       100 * cumulative_redeemed_amount / nullif(cohort_issued_amount, 0) AS pct_redeemed
FROM mart
"""


def cohort_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cumulative redemptions to one row per cohort and one column per age."""
    return dashboard.pivot_by_age(
        _build_mart(spark, data_dir), col("cumulative_redeemed_amount"), LIFETIME_MONTHS
    )


COHORT_PIVOT_SQL = f"""{LIFECYCLE_CTES}
SELECT cohort_month, {", ".join(f"(sum(redeemed) FILTER (age = {age}))::DECIMAL(18,2) AS m{age}" for age in range(24))}
FROM card_months GROUP BY ALL
"""


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of cards and observed ages for each cohort."""
    ages_df = cohort_ages(
        read_ledgers(spark, data_dir), count_distinct("card_id").alias("cards")
    )
    return ages_df.groupBy("cohort_month", "cards").agg(
        count_distinct(AGE_COLUMN).alias("ages")
    )


COHORT_SIZES_SQL = f"""{LIFECYCLE_CTES}
SELECT cohort_month, count(DISTINCT card_id) AS cards, count(DISTINCT age) AS ages FROM card_months GROUP BY ALL
"""


def cohort_is_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expiration flag for each cohort and observed age."""
    return cohort_ages(read_ledgers(spark, data_dir)).select(
        "cohort_month", AGE_COLUMN, "is_expired"
    )


COHORT_IS_EXPIRED_SQL = (
    f"{LIFECYCLE_CTES} SELECT cohort_month, months_since_issuance, is_expired FROM mart"
)


def cohort_latest_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's cumulative redeemed amount at its latest observed age."""
    return _build_cohort_totals(spark, data_dir).select(
        "cohort_month", "cumulative_redeemed_amount"
    )


COHORT_LATEST_CUMULATIVE_SQL = f"""{LIFECYCLE_CTES}
SELECT cohort_month, sum(redeemed)::DECIMAL(18,2) AS cumulative_redeemed_amount
FROM card_months WHERE is_latest GROUP BY ALL
"""


def cohorts_by_breakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cohorts sorted by breakage in descending order."""
    cohorts_df = _build_cohort_totals(spark, data_dir).select(
        "cohort_month", "breakage_amount"
    )
    return ordering.sort_descending(cohorts_df, "breakage_amount", "cohort_month")


COHORTS_BY_BREAKAGE_SQL = f"""{LIFECYCLE_CTES}
SELECT cohort_month, sum(breakage)::DECIMAL(18,2) AS breakage_amount FROM card_months GROUP BY ALL ORDER BY 2 DESC, 1
"""


def quietest_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten months with the lowest net redemptions."""
    velocity_df = reports.redemption_velocity(_build_mart(spark, data_dir))
    return ordering.bottom_k(velocity_df, "redeemed_this_month", "activity_month", 10)


QUIETEST_MONTHS_SQL = f"""{LIFECYCLE_CTES}
SELECT activity_month, sum(flow)::DECIMAL(18,2) AS redeemed_this_month
FROM card_months GROUP BY ALL ORDER BY 2, 1 LIMIT 10
"""


def total_issued(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total issued amount across all cohorts, using only the issuance table."""
    active_cards_df = lifecycle.active_cards(
        read_table(spark, data_dir, "card_issuance")
    )
    return active_cards_df.agg(total("issued_amount").alias("total_issued"))


TOTAL_ISSUED_SQL = f"{LIFECYCLE_CTES} SELECT sum(issued_amount)::DECIMAL(18,2) AS total_issued FROM cards"


def active_card_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active cards, including those that have expired."""
    return dashboard.active_card_count(read_table(spark, data_dir, "card_issuance"))


ACTIVE_CARD_COUNT_SQL = f"{LIFECYCLE_CTES} SELECT count(*) AS active_cards FROM cards"


def cohort_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each cohort's metrics as chart labels."""
    return _build_cohort_totals(spark, data_dir).select(
        format_month("cohort_month").alias("cohort"),
        format_count("cards").alias("cards"),
        money_label("cohort_issued_amount").alias("issued"),
        percent_label(reports.pct_redeemed()).alias("redeemed"),
    )


COHORT_LABELS_SQL = f"""{LIFECYCLE_CTES}
SELECT strftime(cohort_month, '%Y-%m') AS cohort, printf('%,d', count(*)) AS cards,
       printf('$%,d', round_even(sum(issued_amount), 0)::BIGINT) AS issued,
       round_even((100 * sum(redeemed) / nullif(sum(issued_amount), 0))::DECIMAL(28,10), 1)::DECIMAL(28,1)
           || '%' AS redeemed
FROM card_months WHERE is_latest GROUP BY ALL
"""


def cohort_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar month for each cohort and age, through expiration."""
    cohorts_df = (
        lifecycle.active_cards(read_table(spark, data_dir, "card_issuance"))
        .select("cohort_month")
        .distinct()
    )
    ages_df = cohorts_df.withColumn(
        AGE_COLUMN, explode_range(lit(0), lit(expiry_age(LIFETIME_MONTHS)))
    )
    return ages_df.withColumn("activity_month", add_months("cohort_month", AGE_COLUMN))


COHORT_CALENDAR_SQL = f"""{LIFECYCLE_CTES}
SELECT DISTINCT cohort_month, age AS months_since_issuance, (cohort_month + to_months(age))::DATE AS activity_month
FROM (SELECT cohort_month, unnest(range(24))::INT AS age FROM cards)
"""


def delivered_card_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the issuance date, cohort and expiration month of each card in the feed, or nulls for an invalid date."""
    issuance_date = parse_date(col("issuance_date"))
    return read_table(spark, data_dir, "issuance_feed").select(
        "card_id",
        issuance_date.alias("issuance_date"),
        format_month(issuance_date).alias("cohort"),
        add_months(month_start(issuance_date), expiry_age(LIFETIME_MONTHS)).alias(
            "expiration_month"
        ),
    )


DELIVERED_CARD_DATES_SQL = f"""
SELECT card_id, day AS issuance_date, strftime(day, '%Y-%m') AS cohort,
       (date_trunc('month', day) + INTERVAL 23 MONTH)::DATE AS expiration_month
FROM (SELECT card_id, {date_sql("issuance_date")} AS day FROM issuance_feed)
"""


def card_redeemed_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the redeemed share of each active card's value, as a fraction and a rounded percentage."""
    return cards.card_balances(read_ledgers(spark, data_dir)).select(
        "card_id",
        ratio("redeemed", "issued_amount").alias("redeemed_share"),
        round_two_places(percent("redeemed", "issued_amount")).alias("redeemed_pct"),
    )


CARD_REDEEMED_SHARES_SQL = f"""{LIFECYCLE_CTES}
SELECT card_id, redeemed / nullif(issued_amount, 0) AS redeemed_share,
       {rounded_percent_sql("redeemed", "issued_amount")} AS redeemed_pct
FROM card_months WHERE is_latest
"""


def card_refund_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each used card's total payments, total refunds and refund ratio (null if it has no payments)."""
    amount = col("redemption_amount")
    return (
        read_table(spark, data_dir, "card_redemption")
        .groupBy("card_id")
        .agg(
            total(value_or_zero(amount > 0, amount)).alias("paid"),
            total(value_or_zero(amount < 0, -amount)).alias("refunded"),
        )
        .withColumn("refund_share", ratio("refunded", "paid"))
    )


CARD_REFUND_SHARES_SQL = """
SELECT card_id, sum(greatest(redemption_amount, 0))::DECIMAL(18,2) AS paid,
       sum(greatest(-redemption_amount, 0))::DECIMAL(18,2) AS refunded, refunded / nullif(paid, 0) AS refund_share
FROM card_redemption GROUP BY card_id
"""
