"""Detect cards redeemed in their issuance month from the unioned card and transaction streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from unspent.functions.months import month_start
from unspent.ledgers import ACTIVE
from unspent.operators.scope import key_predicate
from unspent.operators.skew import prune_cards_for_batch, skew_aware_join
from unspent.schemas import (
    AMOUNT_TYPE,
    BOOLEAN,
    INT,
    ISSUANCE_SPEC,
    REDEMPTION_SPEC,
    TEXT,
    build_schema,
)
from unspent.sources.scratch import materialize
from unspent.streaming.job import StreamingJob, split_ledger_batch

MATCH_SCHEMA = build_schema(
    redemption_id=TEXT,
    card_id=TEXT,
    customer_id=TEXT,
    redemption_amount=AMOUNT_TYPE,
    days_after_issue=INT,
    is_full_value=BOOLEAN,
)


class SameMonthRedemptions(StreamingJob):
    """Records payments on active cards that are dated in the card's issuance month.

    Only unmatched payments are buffered, with no timeout, until their card arrives. A stream-stream join would
    have to keep every payment in state indefinitely.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.cards = self.table("cards", ISSUANCE_SPEC.schema, order=[col("card_id")])
        self.waiting = self.table("waiting", REDEMPTION_SPEC.schema)
        self.matches = self.table("matches", MATCH_SCHEMA)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        batch_ledgers = split_ledger_batch(batch_df)
        self.cards.add(batch_ledgers.issuance, version)

        amount = col("redemption_amount")
        payments_df = materialize(
            batch_ledgers.redemptions.filter(amount > 0), "payments"
        )
        payments_df = payments_df.unionByName(self.waiting.read(version - 1))
        cards_df = self.cards.read(version).filter(
            key_predicate(payments_df, "card_id")
        )
        joined_df = skew_aware_join(
            payments_df, prune_cards_for_batch(payments_df, cards_df), "card_id", "left"
        )
        is_pending = col("status").isNull()
        is_match = (col("status") == ACTIVE) & (
            month_start("redemption_date") == month_start("issuance_date")
        )
        pending_or_matched_df = materialize(
            joined_df.filter(is_pending | is_match), "decided"
        )

        derived_columns = {
            "days_after_issue": datediff("redemption_date", "issuance_date"),
            "is_full_value": amount >= col("issued_amount"),
        }
        self.matches.add(
            pending_or_matched_df.filter(is_match).withColumns(derived_columns), version
        )
        self.waiting.replace(pending_or_matched_df.filter(is_pending), version)

    def result(self) -> DataFrame:
        return self.matches.read()
