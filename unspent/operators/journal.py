"""The card-level journal for month-end closes, which books late-arriving rows in the month they are posted.

The mart restates a month when late data arrives, but closed accounting periods cannot change. A late
redemption on an expired card therefore reverses breakage in its posting month.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    lag,
    lit,
    struct,
    zeroifnull,
)

from unspent.functions.money import clamp, value_or_zero, to_cents, to_money
from unspent.functions.months import month_date, month_number
from unspent.ledgers import ACTIVE, LIFETIME_MONTHS, Ledgers, expiry_age
from unspent.operators.frames import union_all
from unspent.operators.lifecycle import card_activity
from unspent.schemas import ISSUANCE_SPEC, LEDGER_SPECS, REDEMPTION_SPEC, LedgerSpec


def last_booking_month(ledgers: Ledgers) -> int | None:
    """Return the latest month number in which any row is dated or posted, or None if the ledgers are empty."""
    months = union_all(
        df.select(_booking_month(spec).alias("month"))
        for df, spec in zip(ledgers, LEDGER_SPECS)
    )
    return months.agg(F.max("month")).first()[0]


def journal_entries(
    ledgers: Ledgers,
    through_month: int,
    after_month: int | None = None,
    lifetime: int = LIFETIME_MONTHS,
) -> DataFrame:
    """Return each card's `issued`, `redeemed` and `breakage` changes per close in (`after_month`, `through_month`].

    A card's measures change only when it is booked, when its transactions are booked, and at expiry, so only those
    closes are computed. Transactions are pre-aggregated per card and month so that pooled cards do not cause skew.
    """
    issuance, redemptions = (
        df.filter(_booking_month(spec) <= through_month)
        for df, spec in zip(ledgers, LEDGER_SPECS)
    )
    cards = issuance.filter(col("status") == ACTIVE).select(
        "card_id",
        "currency",
        month_number(ISSUANCE_SPEC.date).alias("cohort"),
        to_cents(ISSUANCE_SPEC.amount).alias("face"),
        _booking_month(ISSUANCE_SPEC).alias("opened"),
    )
    flows = redemptions.groupBy(
        "card_id",
        month_number(REDEMPTION_SPEC.date).alias("month"),
        _booking_month(REDEMPTION_SPEC).alias("booked"),
    ).agg(F.sum(to_cents(REDEMPTION_SPEC.amount)).alias("flow"))

    def to_movement(month: Column | str, flow: Column) -> Column:
        return struct(
            greatest(month, "opened").alias("close"), flow.cast("long").alias("flow")
        )

    expiry = col("cohort") + expiry_age(lifetime)
    close_month = col("close")
    movements = (
        to_movement("opened", lit(0)),
        to_movement(expiry, lit(0)),
        to_movement("booked", zeroifnull("flow")),
    )
    card_window = Window.partitionBy("card_id").orderBy(close_month)
    measures = {
        "issued": col("face"),
        "redeemed": col("redeemed"),
        "breakage": value_or_zero(close_month >= expiry, col("face") - col("redeemed")),
    }
    entries = (
        struct(lit(name).alias("entry"), col(f"{name}_change").alias("cents"))
        for name in measures
    )
    return (
        card_activity(cards, flows, lifetime, keep_unused=True)
        .select("card_id", "currency", "cohort", "face", inline(array(*movements)))
        .filter(close_month <= through_month)
        .groupBy("card_id", "currency", "cohort", "face", close_month)
        .agg(F.sum("flow").alias("flow"))
        .withColumn("redeemed", clamp(F.sum("flow").over(card_window), "face"))
        .withColumns(
            {
                f"{name}_change": expr - lag(expr, 1, 0).over(card_window)
                for name, expr in measures.items()
            }
        )
        .filter(lit(True) if after_month is None else close_month > after_month)
        .select("card_id", "currency", close_month, inline(array(*entries)))
        .filter(col("cents") != 0)
        .withColumns(
            {"close_month": month_date(close_month), "amount": to_money("cents")}
        )
        .select("card_id", "close_month", "entry", "currency", "amount")
    )


def _booking_month(spec: LedgerSpec) -> Column:
    """Return the later of a row's transaction month and posting month."""
    return greatest(month_number(spec.date), month_number("posted_at"))
