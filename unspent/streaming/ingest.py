"""Build a clean redemption table from a queue with duplicates, out-of-order messages and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from unspent.operators.scope import key_predicate
from unspent.operators.updates import newer_updates
from unspent.plans.update import accept_updates
from unspent.schemas import REDEMPTION_SPEC, TEXT, build_schema
from unspent.streaming.job import StaticCardLookup, StreamingJob


class RedemptionIngest(StreamingJob):
    """Upserts the latest valid message per `redemption_id` and quarantines rejected messages.

    Each stored row tracks its source message, so an older message that arrives late cannot overwrite it.
    """

    def __init__(self, issuance_df: DataFrame, state_dir: str):
        super().__init__(issuance_df.sparkSession, state_dir)
        self.cards = StaticCardLookup(issuance_df, [col("card_id")])
        self.redemptions = self.table(
            "redemptions",
            REDEMPTION_SPEC.update_schema,
            REDEMPTION_SPEC.key,
            [col(REDEMPTION_SPEC.key)],
        )
        quarantine_schema = build_schema(REDEMPTION_SPEC.update_schema, reasons=TEXT)
        self.quarantine = self.table(
            "quarantine", quarantine_schema, order=[col("update_id")]
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        cards_df = self.cards.read(key_predicate(batch_df, "card_id"))
        accepted_df = accept_updates(
            batch_df, REDEMPTION_SPEC, self.quarantine, cards_df, version
        )
        existing_df = self.redemptions.read_keys(
            batch_df, version - 1, key_predicate(batch_df, REDEMPTION_SPEC.key)
        )
        self.redemptions.add(
            newer_updates(accepted_df, existing_df, REDEMPTION_SPEC.key), version
        )

    def result(self) -> DataFrame:
        return self.redemptions.read().select(*REDEMPTION_SPEC.columns, "update_id")
