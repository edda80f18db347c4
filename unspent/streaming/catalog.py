"""Registry of streaming jobs. Each job streams its input from `data_dir` and stores its tables in `state_dir`."""

from pyspark.sql import DataFrame, SparkSession

from unspent.sources.parquet import read_table, stream_ledgers, stream_table
from unspent.streaming.alerts import OverdraftAlerts
from unspent.streaming.balances import CardBalances, RedemptionVelocity
from unspent.streaming.ingest import RedemptionIngest
from unspent.streaming.job import StreamingJob, union_ledger_streams
from unspent.streaming.mart import CohortMart
from unspent.streaming.same_month import SameMonthRedemptions

# Jobs that join to a static card table, each paired with its streaming source table.
_STREAM_STATIC_JOBS = {
    "redemption_ingest": (RedemptionIngest, "redemption_updates"),
    "card_balances": (CardBalances, "card_redemption"),
    "redemption_velocity": (RedemptionVelocity, "card_redemption"),
    "overdraft_alerts": (OverdraftAlerts, "card_redemption"),
}
_STREAM_STREAM_JOBS = {
    "cohort_mart": CohortMart,
    "same_month_redemptions": SameMonthRedemptions,
}

JOB_NAMES = (*_STREAM_STATIC_JOBS, *_STREAM_STREAM_JOBS)


def create_job(
    name: str,
    spark: SparkSession,
    data_dir: str,
    state_dir: str,
    files_per_batch: int | None = None,
) -> tuple[StreamingJob, DataFrame]:
    """Create the named job and its input stream, ready for `start` or `catch_up`."""
    if name in _STREAM_STREAM_JOBS:
        return _STREAM_STREAM_JOBS[name](spark, state_dir), union_ledger_streams(
            stream_ledgers(spark, data_dir, files_per_batch)
        )
    job_cls, source_table = _STREAM_STATIC_JOBS[name]
    cards_df = read_table(spark, data_dir, "card_issuance")
    return job_cls(cards_df, state_dir), stream_table(
        spark, data_dir, source_table, files_per_batch
    )
