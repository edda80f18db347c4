"""Queries that run the streaming jobs on the data directory's tables until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from unspent.operators.mart import cast_to_reporting_types
from unspent.queries.changes import latest_updates_sql
from unspent.queries.lifecycle_sql import LIFECYCLE_CTES
from unspent.schemas import REDEMPTION_SPEC
from unspent.sources.scratch import create_scratch_dir
from unspent.streaming.catalog import create_job


def _run_streaming_job(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    job, stream = create_job(name, spark, data_dir, create_scratch_dir(spark, "stream"))
    return job.catch_up(stream)


def stream_redemption_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a deduplicated redemption table from a queue with duplicate, out-of-order and correction messages."""
    return _run_streaming_job("redemption_ingest", spark, data_dir)


STREAM_REDEMPTION_INGEST_SQL = f"""
SELECT redemption_id, card_id, redemption_date, redemption_amount, update_id
FROM ({latest_updates_sql(REDEMPTION_SPEC, "card_issuance")})
"""


def stream_card_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each used card's balance from the transaction stream."""
    return _run_streaming_job("card_balances", spark, data_dir)


STREAM_CARD_BALANCES_SQL = f"""{LIFECYCLE_CTES}
SELECT card_id, count(*) AS transactions, sum(redemption_amount)::DECIMAL(18,2) AS net_redeemed,
       max(redemption_date) AS last_redemption_date,
       (issued_amount - least(greatest(net_redeemed, 0), issued_amount))::DECIMAL(10,2) AS remaining_balance
FROM uses GROUP BY card_id, issued_amount
"""


def stream_redemption_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the transaction stream into monthly payments, refunds and net redemptions per currency."""
    return _run_streaming_job("redemption_velocity", spark, data_dir)


STREAM_REDEMPTION_VELOCITY_SQL = f"""{LIFECYCLE_CTES}
SELECT activity_month, currency, count(*) AS transactions,
       sum(greatest(redemption_amount, 0))::DECIMAL(18,2) AS paid,
       sum(greatest(-redemption_amount, 0))::DECIMAL(18,2) AS refunded,
       sum(redemption_amount)::DECIMAL(18,2) AS redeemed_this_month
FROM uses GROUP BY ALL
"""


def stream_overdraft_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming transaction that takes a card's running total above its face value."""
    return _run_streaming_job("overdraft_alerts", spark, data_dir)


STREAM_OVERDRAFT_ALERTS_SQL = f"""{LIFECYCLE_CTES}
SELECT redemption_id, card_id, issued_amount, (sum(redemption_amount) OVER arrived)::DECIMAL(18,2) AS running_total,
       (running_total - issued_amount)::DECIMAL(18,2) AS excess
FROM uses WINDOW arrived AS (PARTITION BY card_id ORDER BY posted_at NULLS FIRST, redemption_id)
QUALIFY excess > 0 AND excess <= redemption_amount
"""


def stream_cohort_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the cohort mart from the issuance and transaction streams."""
    return cast_to_reporting_types(_run_streaming_job("cohort_mart", spark, data_dir))


STREAM_COHORT_MART_SQL = f"{LIFECYCLE_CTES} SELECT * FROM mart"


def stream_same_month_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the issuance and transaction streams to find payments made in the card's issuance month."""
    return _run_streaming_job("same_month_redemptions", spark, data_dir)


STREAM_SAME_MONTH_REDEMPTIONS_SQL = f"""{LIFECYCLE_CTES}
SELECT redemption_id, card_id, customer_id, redemption_amount,
       (redemption_date - issuance_date)::INT AS days_after_issue, redemption_amount >= issued_amount AS is_full_value
FROM uses WHERE age = 0 AND redemption_amount > 0
"""
