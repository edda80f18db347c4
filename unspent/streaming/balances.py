"""Running aggregates over the transaction stream, joined to a static card table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, zeroifnull

from unspent.functions.money import clamp, to_cents, to_money
from unspent.functions.months import month_date
from unspent.ledgers import LIFETIME_MONTHS
from unspent.operators.lifecycle import card_activity, card_terms, monthly_flows
from unspent.operators.scope import unexpired_card_predicate
from unspent.operators.updates import with_stored_row
from unspent.schemas import AMOUNT_TYPE, DATE, LONG, TEXT, TOTAL_TYPE, build_schema
from unspent.streaming.job import (
    StaticCardLookup,
    StreamingJob,
    get_month_card_sort_keys,
)

BALANCE_SCHEMA = build_schema(
    card_id=TEXT,
    issuance_date=DATE,
    transactions=LONG,
    net_redeemed=TOTAL_TYPE,
    last_redemption_date=DATE,
    remaining_balance=AMOUNT_TYPE,
)
VELOCITY_SCHEMA = build_schema(
    activity_month=DATE,
    currency=TEXT,
    transactions=LONG,
    paid=TOTAL_TYPE,
    refunded=TOTAL_TYPE,
    redeemed_this_month=TOTAL_TYPE,
)


class CardBalances(StreamingJob):
    """Maintains the balance of each active card that has been used. Each batch upserts only the affected cards.

    The unclamped total is carried between batches, so a refund after an overdraft restores the correct balance.
    """

    def __init__(
        self, issuance_df: DataFrame, state_dir: str, lifetime: int = LIFETIME_MONTHS
    ):
        super().__init__(issuance_df.sparkSession, state_dir)
        self.cards = StaticCardLookup(
            issuance_df, get_month_card_sort_keys("issuance_date")
        )
        self.lifetime = lifetime
        self.balances = self.table(
            "balances",
            BALANCE_SCHEMA,
            "card_id",
            get_month_card_sort_keys("issuance_date"),
        )

    def apply(self, batch_df: DataFrame, version: int) -> None:
        predicate = unexpired_card_predicate(batch_df, self.lifetime)
        flows_df = monthly_flows(batch_df, last_date=F.max("redemption_date"))
        batch_totals_df = (
            card_activity(
                card_terms(self.cards.read(predicate)), flows_df, self.lifetime
            )
            .groupBy("card_id", "issuance_date")
            .agg(
                F.max("face").alias("face"),
                F.sum("transactions").alias("transactions"),
                F.sum("flow").alias("flow"),
                F.max("last_date").alias("last_date"),
            )
        )
        net_cents = col("flow") + zeroifnull(to_cents("stored.net_redeemed"))
        updated_df = with_stored_row(
            batch_totals_df,
            self.balances.read_keys(batch_df, version - 1, predicate),
            "card_id",
        ).select(
            "card_id",
            "issuance_date",
            (col("transactions") + zeroifnull("stored.transactions")).alias(
                "transactions"
            ),
            to_money(net_cents).alias("net_redeemed"),
            greatest("last_date", "stored.last_redemption_date").alias(
                "last_redemption_date"
            ),
            to_money(col("face") - clamp(net_cents, "face"), AMOUNT_TYPE).alias(
                "remaining_balance"
            ),
        )
        self.balances.add(updated_df, version)

    def result(self) -> DataFrame:
        return self.balances.read().drop("issuance_date")


class RedemptionVelocity(StreamingJob):
    """Maintains payment, refund and net redemption totals by currency and transaction month."""

    def __init__(
        self, issuance_df: DataFrame, state_dir: str, lifetime: int = LIFETIME_MONTHS
    ):
        super().__init__(issuance_df.sparkSession, state_dir)
        self.cards = StaticCardLookup(
            issuance_df, get_month_card_sort_keys("issuance_date")
        )
        self.lifetime = lifetime
        self.months = self.table("velocity", VELOCITY_SCHEMA)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        cards_df = card_terms(
            self.cards.read(unexpired_card_predicate(batch_df, self.lifetime))
        )
        batch_totals_df = (
            card_activity(cards_df, monthly_flows(batch_df), self.lifetime)
            .groupBy("month", "currency")
            .agg(
                month_date("month").alias("activity_month"),
                F.sum("transactions").alias("transactions"),
                to_money(F.sum("paid")).alias("paid"),
                to_money(F.sum("paid") - F.sum("flow")).alias("refunded"),
                to_money(F.sum("flow")).alias("redeemed_this_month"),
            )
            .drop("month")
        )
        group_keys = ["activity_month", "currency"]
        sum_exprs = (
            F.sum(name).alias(name)
            for name in batch_totals_df.columns
            if name not in group_keys
        )
        self.months.replace(
            batch_totals_df.unionByName(self.months.read(version - 1))
            .groupBy(*group_keys)
            .agg(*sum_exprs),
            version,
        )

    def result(self) -> DataFrame:
        return self.months.read()
