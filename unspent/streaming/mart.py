"""Incrementally update the cohort mart from the unioned card and transaction streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from unspent.ledgers import LIFETIME_MONTHS, Ledgers, expiry_age
from unspent.operators.corrections import LedgerChanges, apply_mart_corrections
from unspent.operators.lifecycle import activity_dates, monthly_entries
from unspent.operators.mart import cohort_movements, mart_from_movements
from unspent.operators.scope import key_predicate, month_predicate, collect_batch_months
from unspent.schemas import (
    DATE,
    INT,
    ISSUANCE_SPEC,
    MART_SPEC,
    TEXT,
    TOTAL_TYPE,
    build_schema,
)
from unspent.streaming.job import (
    StreamingJob,
    get_month_card_sort_keys,
    split_ledger_batch,
)

# Each batch's transactions are aggregated to one net entry per card and month; the mart needs no finer grain.
ENTRY_SCHEMA = build_schema(
    card_id=TEXT, redemption_date=DATE, redemption_amount=TOTAL_TYPE
)


class CohortMart(StreamingJob):
    """Incrementally updates the stored mart for the cards affected by each micro-batch.

    Transactions are stored even without a matching card, and are included in the mart once that card arrives.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lifetime: int = LIFETIME_MONTHS
    ):
        super().__init__(spark, folder)
        self.lifetime = lifetime
        self.cards = self.table(
            "cards",
            ISSUANCE_SPEC.schema,
            order=get_month_card_sort_keys("issuance_date"),
        )
        self.entries = self.table(
            "monthly_entries",
            ENTRY_SCHEMA,
            order=get_month_card_sort_keys("redemption_date"),
        )
        self.horizon = self.table("horizon", build_schema(month=INT))
        self.mart = self.table(MART_SPEC.name, MART_SPEC.schema)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        batch_ledgers = split_ledger_batch(batch_df)
        self.cards.add(batch_ledgers.issuance, version)
        self.entries.add(monthly_entries(batch_ledgers.redemptions), version)

        months = collect_batch_months(activity_dates(batch_ledgers), "activity_date")
        max_month = max(
            [
                *months,
                *(
                    month
                    for (month,) in self.horizon.read(version - 1).dropna().collect()
                ),
            ],
            default=None,
        )
        horizon = lit(max_month).cast("int")
        self.horizon.replace(
            self.spark.range(1, numPartitions=1).select(horizon.alias("month")), version
        )
        if version == 1:
            mart_df = mart_from_movements(
                cohort_movements(self._ledgers(1), self.lifetime),
                horizon,
                self.lifetime,
            )
        else:
            changes = LedgerChanges(
                self.cards.changes_since(version - 1),
                self.entries.changes_since(version - 1),
            )
            previous_ledgers = self._within_reach(
                self._ledgers(version - 1), batch_df, months
            )
            mart_df = apply_mart_corrections(
                self.mart.read(version - 1),
                previous_ledgers,
                changes,
                horizon,
                self.lifetime,
            )
        self.mart.replace(mart_df, version)

    def result(self) -> DataFrame:
        return self.mart.read()

    def _ledgers(self, version: int) -> Ledgers:
        return Ledgers(self.cards.read(version), self.entries.read(version))

    def _within_reach(
        self, ledgers: Ledgers, batch_df: DataFrame, months: list[int]
    ) -> Ledgers:
        """Filter `ledgers` to the batch's cards whose lifetime overlaps `months`, and all entries in those lifetimes."""
        card_filter = key_predicate(batch_df, "card_id")
        max_age = expiry_age(self.lifetime)
        return Ledgers(
            ledgers.issuance.filter(
                card_filter & month_predicate("issuance_date", months, max_age)
            ),
            ledgers.redemptions.filter(
                card_filter
                & month_predicate("redemption_date", months, max_age, max_age)
            ),
        )
