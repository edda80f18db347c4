"""Reporting measures, defined as aggregate expressions that can be evaluated over any slice of the mart."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_format, inline, lit, struct

from unspent.functions.money import ratio, total
from unspent.schemas import AGE_COLUMN

ALL = "all"
SLICES = {
    "age": AGE_COLUMN,
    "cohort_month": "cohort_month",
    "activity_month": "activity_month",
}


def redemption_rate() -> Column:
    """Return the fraction of issued value redeemed. Grouped by age, this is the value-weighted redemption curve."""
    return ratio(
        F.sum("cumulative_redeemed_amount"), F.sum("cohort_issued_amount")
    ).alias("redemption_rate")


def breakage_rate() -> Column:
    """Return breakage as a fraction of issued value.

    Issued value is counted once per mart row, so this equals the rate for expired cohorts only when sliced at
    the expiry age. Wider slices understate it.
    """
    return ratio(F.sum("breakage_amount"), F.sum("cohort_issued_amount")).alias(
        "breakage_rate"
    )


def redeemed_this_month() -> Column:
    """Return net, unclamped redemptions. This measure is additive across all slices."""
    return total("redeemed_amount_this_month").alias("redeemed_this_month")


def aggregate_by_slice(mart: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate `measures` by age, by cohort, by activity month and overall, in a single pass over the mart."""
    overall = _slice_struct(ALL, lit(ALL))
    slices = [
        _slice_struct(name, col(column).cast("string"))
        for name, column in SLICES.items()
    ]
    # A placeholder row with null measures ensures the overall slice exists even when the mart is empty.
    placeholder = mart.sparkSession.range(1).select(inline(array(overall)))
    return (
        mart.select("*", inline(array(overall, *slices)))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy("slice_by", "slice_value")
        .agg(*measures)
    )


def aggregate_by_year(mart: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate `measures` by issue year and activity year, with subtotals and the grand total labeled `all`."""
    year_cols = {
        "cohort_year": date_format("cohort_month", "yyyy"),
        "activity_year": date_format("activity_month", "yyyy"),
    }
    return (
        mart.withColumns(year_cols)
        .cube(*year_cols)
        .agg(*measures)
        .fillna(ALL, subset=list(year_cols))
    )


def _slice_struct(name: str, value: Column) -> Column:
    return struct(lit(name).alias("slice_by"), value.alias("slice_value"))
