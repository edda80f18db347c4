"""Overdraft alerts from the transaction stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from unspent.functions.money import to_cents, to_money
from unspent.ledgers import LIFETIME_MONTHS
from unspent.operators.cards import is_within_lifetime
from unspent.operators.lifecycle import card_activity, card_terms, monthly_flows
from unspent.operators.running import CardBlocks, running_sum
from unspent.operators.scope import unexpired_card_predicate, summarize_batch
from unspent.schemas import AMOUNT_TYPE, DATE, LONG, TEXT, TOTAL_TYPE, build_schema
from unspent.sources.scratch import materialize
from unspent.streaming.job import (
    StaticCardLookup,
    StreamingJob,
    get_month_card_sort_keys,
)

ALERT_SCHEMA = build_schema(
    redemption_id=TEXT,
    card_id=TEXT,
    issued_amount=AMOUNT_TYPE,
    running_total=TOTAL_TYPE,
    excess=TOTAL_TYPE,
)
RUNNING_TOTAL_SCHEMA = build_schema(card_id=TEXT, issuance_date=DATE, net=LONG)


class OverdraftAlerts(StreamingJob):
    """Records each transaction that takes its card's running total from within the face value to above it.

    A card alerts again only after refunds bring its total back within the face value. Within a batch,
    transactions are ordered by `posted_at` (nulls first), then by `redemption_id`. Batches are processed in
    arrival order, so the source must deliver its files in posting order.
    """

    def __init__(
        self, issuance_df: DataFrame, state_dir: str, lifetime: int = LIFETIME_MONTHS
    ):
        super().__init__(issuance_df.sparkSession, state_dir)
        self.cards = StaticCardLookup(
            issuance_df, get_month_card_sort_keys("issuance_date")
        )
        self.lifetime = lifetime
        self.alerts = self.table("alerts", ALERT_SCHEMA)
        self.totals = self.table(
            "totals",
            RUNNING_TOTAL_SCHEMA,
            "card_id",
            get_month_card_sort_keys("issuance_date"),
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        batch_summary = summarize_batch(batch_df)
        predicate = unexpired_card_predicate(batch_summary.rows, self.lifetime)
        cards_df = card_terms(self.cards.read(predicate)).select(
            "card_id", "issuance_date", "cohort", "face"
        )
        opening_totals_df = self.totals.read_keys(
            batch_df, version - 1, predicate
        ).select("card_id", col("net").alias("opening"))
        affected_cards_df = materialize(
            card_activity(cards_df, monthly_flows(batch_df), self.lifetime)
            .groupBy(*cards_df.columns)
            .agg(F.sum("flow").alias("flow"), F.sum("paid").alias("paid"))
            .join(opening_totals_df, "card_id", "left")
            .fillna(0, subset="opening"),
            "touched-cards",
        )
        # A card can alert only if its payments, ignoring refunds, would overdraw it, so sort only those cards' rows.
        at_risk_df = affected_cards_df.filter(
            col("opening") + col("paid") > col("face")
        ).drop("flow", "paid")
        self.alerts.add(
            self._crossings(batch_df, batch_summary.size, at_risk_df), version
        )
        self.totals.add(
            affected_cards_df.withColumn("net", col("opening") + col("flow")), version
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _crossings(
        self, batch_df: DataFrame, batch_size: int, cards_df: DataFrame
    ) -> DataFrame:
        blocks = CardBlocks(batch_df, ["posted_at", "redemption_id"], size=batch_size)
        within_lifetime_df = blocks.with_cards(cards_df).filter(
            is_within_lifetime(self.lifetime)
        )
        transactions_df = within_lifetime_df.drop(
            "issuance_date", "cohort", "redemption_date"
        )
        amount_cents = to_cents("redemption_amount")
        face_value = col("face")
        running_total = col("opening") + col("in_batch")
        return (
            blocks.accumulate(
                transactions_df, store=True, in_batch=running_sum(amount_cents)
            )
            .filter(
                (running_total > face_value)
                & (running_total - amount_cents <= face_value)
            )
            .select(
                "redemption_id",
                "card_id",
                to_money(face_value, AMOUNT_TYPE).alias("issued_amount"),
                to_money(running_total).alias("running_total"),
                to_money(running_total - face_value).alias("excess"),
            )
        )
