"""Queries for each intermediate stage between the ledgers and the mart, for tracing a metric to its source cards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from unspent.functions.months import month_start
from unspent.ledgers import LIFETIME_MONTHS, expiry_age
from unspent.operators import card_months, lifecycle
from unspent.operators.mart import cast_to_reporting_types
from unspent.queries.lifecycle_sql import LIFECYCLE_CTES
from unspent.sources.parquet import read_ledgers, read_table

_SPINE_COLUMNS = (
    "card_id, activity_month, cohort_month, age AS months_since_issuance, issued_amount"
)
_CAPPED_COLUMNS = (
    f"{_SPINE_COLUMNS}, flow AS month_redeemed, redeemed AS cumulative_redeemed"
)


def stage_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the seven stages of the build as views for ad hoc SQL, and return their control totals."""
    return card_months.stage_control_totals(read_ledgers(spark, data_dir))


STAGE_VIEWS_SQL = f"""{LIFECYCLE_CTES}
SELECT stage, row_count, coalesce(total, 0)::DECIMAL(18,2) AS control_total FROM (
    SELECT 'active_cards' AS stage, count(*) AS row_count, sum(issued_amount) AS total FROM cards
    UNION ALL SELECT 'horizon', 1, 0
    UNION ALL SELECT 'card_month_spine', count(*), sum(issued_amount) FROM card_months
    UNION ALL SELECT 'card_month_redemption', count(DISTINCT (card_id, age)), sum(redemption_amount) FROM entries
    UNION ALL SELECT 'card_month_joined', count(*), sum(flow) FROM card_months
    UNION ALL SELECT 'card_month_capped', count(*), sum(redeemed) FROM card_months
    UNION ALL SELECT 'card_month_final', count(*), sum(redeemed) FILTER (age = 23) FROM card_months
)
"""


def active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active cards with their cohort month."""
    return lifecycle.active_cards(read_table(spark, data_dir, "card_issuance"))


ACTIVE_CARDS_SQL = f"""{LIFECYCLE_CTES}
SELECT card_id, customer_id, issuance_date, issued_amount, currency, cohort_month FROM cards
"""


def all_activity_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity month of every row in both ledgers."""
    dates_df = lifecycle.activity_dates(read_ledgers(spark, data_dir))
    return dates_df.select(month_start("activity_date").alias("activity_month"))


ALL_ACTIVITY_MONTHS_SQL = """
SELECT date_trunc('month', day)::DATE AS activity_month
FROM (SELECT issuance_date AS day FROM card_issuance UNION ALL SELECT redemption_date FROM card_redemption)
"""


def data_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest month in either ledger, which is the end of the observation period."""
    return lifecycle.data_horizon(read_ledgers(spark, data_dir))


DATA_HORIZON_SQL = (
    f"{LIFECYCLE_CTES} SELECT date_trunc('month', day)::DATE AS max_month FROM last_day"
)


def card_month_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per active card and month of its lifetime, including months after the data horizon."""
    return card_months.card_calendar(
        read_table(spark, data_dir, "card_issuance"), lit(expiry_age(LIFETIME_MONTHS))
    )


CARD_MONTH_OFFSETS_SQL = f"""{LIFECYCLE_CTES},
lives AS (SELECT *, unnest(range(24))::SMALLINT AS age FROM cards)
SELECT {_SPINE_COLUMNS} FROM (SELECT *, (cohort_month + to_months(age))::DATE AS activity_month FROM lives)
"""


def card_month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per active card and month of its lifetime, up to the data horizon."""
    return card_months.card_month_spine(read_ledgers(spark, data_dir))


CARD_MONTH_SPINE_SQL = f"{LIFECYCLE_CTES} SELECT {_SPINE_COLUMNS} FROM card_months"


def active_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transactions of active cards."""
    return card_months.active_redemptions(read_ledgers(spark, data_dir))


ACTIVE_REDEMPTIONS_SQL = f"{LIFECYCLE_CTES} SELECT redemption_id, card_id, redemption_date, redemption_amount FROM entries"


def card_month_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net redemptions per active card for each month with transactions."""
    return card_months.card_month_redemption(read_ledgers(spark, data_dir))


CARD_MONTH_REDEMPTION_SQL = f"""{LIFECYCLE_CTES}
SELECT card_id, activity_month, sum(redemption_amount)::DECIMAL(18,2) AS month_redeemed FROM entries GROUP BY ALL
"""


def card_month_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed card-month with its net redemptions, or 0 if it has no transactions."""
    return running_redemption(spark, data_dir).drop("running_redeemed")


CARD_MONTH_JOINED_SQL = (
    f"{LIFECYCLE_CTES} SELECT {_SPINE_COLUMNS}, flow AS month_redeemed FROM card_months"
)


def running_redemption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed card-month with the card's unclamped running total of redemptions."""
    return card_months.card_month_totals(read_ledgers(spark, data_dir))


RUNNING_REDEMPTION_SQL = f"""{LIFECYCLE_CTES}
SELECT {_SPINE_COLUMNS}, flow AS month_redeemed, net AS running_redeemed FROM card_months
"""


def clamp_cumulative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed card-month with cumulative redemptions clamped between 0 and the face value."""
    return card_months.with_cumulative(running_redemption(spark, data_dir))


CLAMP_CUMULATIVE_SQL = f"{LIFECYCLE_CTES} SELECT {_CAPPED_COLUMNS} FROM card_months"


def expiration_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed card-month with a flag for the card's expiration month."""
    return card_months.with_expiration_flag(clamp_cumulative(spark, data_dir))


EXPIRATION_FLAG_SQL = f"{LIFECYCLE_CTES} SELECT {_CAPPED_COLUMNS}, age = 23 AS is_expiration_month FROM card_months"


def card_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observed card-month with its month-end balance."""
    return card_months.with_balance(clamp_cumulative(spark, data_dir))


CARD_BALANCE_SQL = f"{LIFECYCLE_CTES} SELECT {_CAPPED_COLUMNS}, balance AS remaining_balance FROM card_months"


def card_breakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the breakage recognized in each observed card-month."""
    ledger_df = card_months.card_month_ledger(read_ledgers(spark, data_dir))
    return ledger_df.select("card_id", "activity_month", "breakage_amount")


CARD_BREAKAGE_SQL = f"{LIFECYCLE_CTES} SELECT card_id, activity_month, breakage AS breakage_amount FROM card_months"


def cohort_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the card-month ledger into the mart as a cross-check on the regular build."""
    return cast_to_reporting_types(
        card_months.cohort_rollup(
            card_months.card_month_ledger(read_ledgers(spark, data_dir))
        )
    )


COHORT_ROLLUP_SQL = f"{LIFECYCLE_CTES} SELECT * FROM mart"
