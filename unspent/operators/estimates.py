"""Sketch- and sample-based estimates for metrics where an exact result does not justify the shuffle cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    pmod,
    sequence,
    xxhash64,
)

from unspent.functions.money import value_or_zero, ratio, to_money
from unspent.functions.months import month_date
from unspent.ledgers import LIFETIME_MONTHS, Ledgers
from unspent.operators.lifecycle import (
    card_activity,
    card_terms,
    closing_balances,
    expired_cards,
    monthly_flows,
)
from unspent.operators.skew import find_hot_keys
from unspent.schemas import AMOUNT_TYPE

# HyperLogLog with 2**15 registers takes 16 kB and has a standard error of 0.6%.
SKETCH_PRECISION = 15
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# Expected count in the candidate sample for an ID exactly at the heavy-hitter threshold.
EXPECTED_DRAWS = 400
AUDIT_BUCKETS = 1_000_000


def monthly_redeemers(ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Count payments per month and estimate distinct cards, customers and trailing 12-month customers.

    The trailing count merges twelve monthly sketches, so no row is read twice.
    """
    cards = card_terms(ledgers.issuance).select("card_id", "customer_id", "cohort")
    payments = monthly_flows(ledgers.redemptions.filter(col("redemption_amount") > 0))

    def build_hll_sketch(column: str) -> Column:
        # Hash first because the sketch would ignore an empty ID.
        return hll_sketch_agg(xxhash64(column), SKETCH_PRECISION)

    monthly_stats = (
        card_activity(cards, payments, lifetime)
        .groupBy("month")
        .agg(
            F.sum("transactions").alias("uses"),
            hll_sketch_estimate(build_hll_sketch("card_id")).alias("cards"),
            build_hll_sketch("customer_id").alias("customers"),
        )
    )
    is_source_month = col("months_later") == 0
    return (
        monthly_stats.withColumn("months_later", explode(sequence(lit(0), lit(11))))
        .groupBy(month_date(col("month") + col("months_later")).alias("activity_month"))
        .agg(
            F.sum(value_or_zero(is_source_month, "uses")).alias("uses"),
            F.sum(value_or_zero(is_source_month, "cards")).alias("approx_cards"),
            F.sum(
                value_or_zero(is_source_month, hll_sketch_estimate("customers"))
            ).alias("approx_customers"),
            hll_sketch_estimate(hll_union_agg("customers")).alias(
                "approx_customers_12m"
            ),
        )
        .filter(col("uses") > 0)
    )


def balance_quantiles(
    ledgers: Ledgers,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    lifetime: int = LIFETIME_MONTHS,
) -> DataFrame:
    """Estimate percentiles of positive balances per cohort, including expired cards. Values are not interpolated."""
    cards = card_terms(ledgers.issuance).select("card_id", "cohort", "face")
    quantiles = percentile_approx(
        "balance", [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    return (
        closing_balances(cards, ledgers.redemptions, lifetime)
        .filter(col("balance") > 0)
        .groupBy("cohort")
        .agg(count("*").alias("cards"), quantiles.alias("quantiles"))
        .select(
            month_date("cohort").alias("cohort_month"),
            "cards",
            *(
                to_money(col("quantiles")[index], AMOUNT_TYPE).alias(f"p{pct}")
                for index, pct in enumerate(percentiles)
            ),
        )
    )


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Find values of `column` that account for at least `share` of the rows, without shuffling all distinct values.

    Values that reach half that share in a fixed-size sample become candidates, which are then counted over the full
    table. A heavy hitter is missed only if its sample count is ten standard deviations below the expected count.
    """
    total_rows = df.count()
    min_rows = share * total_rows
    sample_fraction = EXPECTED_DRAWS / max(min_rows, EXPECTED_DRAWS)
    candidates = find_hot_keys(
        df, column, sample_fraction, min_rows / 2, limit=round(4 / share)
    )
    return (
        df.filter(col(column).isin(candidates))
        .groupBy(col(column).alias("item_id"))
        .agg(
            count("*").alias("approx_rows"),
            lit(total_rows).cast("long").alias("total_rows"),
        )
        .filter(ratio("approx_rows", "total_rows") >= share)
    )


def ledger_heavy_hitters(ledgers: Ledgers, share: float = 0.002) -> DataFrame:
    """Find pooled cards by their share of transactions and bulk buyers by their share of cards."""
    cards = find_heavy_hitters(ledgers.redemptions, "card_id", share).select(
        lit("card").alias("kind"), "*"
    )
    customers = find_heavy_hitters(ledgers.issuance, "customer_id", share).select(
        lit("customer").alias("kind"), "*"
    )
    return cards.unionByName(customers)


def audit_population(ledgers: Ledgers, lifetime: int = LIFETIME_MONTHS) -> DataFrame:
    """Return the sampling population for a breakage audit: expired cards with a positive face value."""
    return expired_cards(ledgers, lifetime).filter(col("issued_amount") > 0)


def audit_sample(
    population: DataFrame,
    redemptions: DataFrame,
    fraction: float = 0.1,
    seed: int = 0,
    lifetime: int = LIFETIME_MONTHS,
) -> DataFrame:
    """Return a deterministic sample of an `audit_population`, with each card's breakage.

    Cards are sampled by a hash of `card_id`, so both ledgers are filtered before the join and each
    sampled card keeps all its transactions.
    """
    is_sampled = pmod(xxhash64(lit(seed), "card_id"), lit(AUDIT_BUCKETS)) < round(
        fraction * AUDIT_BUCKETS
    )
    cards = population.filter(is_sampled).select(
        "card_id", "currency", "cohort", "face"
    )
    return closing_balances(cards, redemptions.filter(is_sampled), lifetime).select(
        "card_id",
        "currency",
        month_date("cohort").alias("cohort_month"),
        to_money("face", AMOUNT_TYPE).alias("issued_amount"),
        to_money("balance", AMOUNT_TYPE).alias("breakage"),
    )


def sampled_breakage_rate(sample: DataFrame, population: DataFrame) -> DataFrame:
    """Return one row with the population size, sample size and the sample's breakage as a fraction of issued value."""
    return sample.agg(
        count("*").alias("sampled_cards"),
        ratio(F.sum("breakage"), F.sum("issued_amount")).alias("breakage_rate"),
    ).select(population.agg(count("*")).scalar().alias("population_cards"), "*")
