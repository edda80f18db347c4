"""Datasets for the program dashboard. Rendering is left to the reporting tool."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    inline,
    lit,
    struct,
    when,
)

from unspent.functions.display import format_count, money_label, percent_label
from unspent.functions.money import percent, ratio, sum_or_zero, total
from unspent.operators.lifecycle import active_cards
from unspent.operators.ordering import ascending, sort_descending
from unspent.operators.reports import breakage_by_cohort, cohort_totals
from unspent.schemas import AGE_COLUMN, TOTAL_TYPE


def active_card_count(issuance: DataFrame) -> DataFrame:
    """Count cards with status ACTIVE, including expired ones."""
    return active_cards(issuance).agg(F.count("*").alias("active_cards"))


def kpi_summary(mart: DataFrame) -> DataFrame:
    """Return the five headline KPIs in one row. `breakage_rate` is an unrounded percentage."""
    issued = sum_or_zero("cohort_issued_amount")
    breakage = sum_or_zero("breakage_amount")
    return cohort_totals(mart).agg(
        issued.cast(TOTAL_TYPE).alias("total_issued"),
        sum_or_zero("cumulative_redeemed_amount")
        .cast(TOTAL_TYPE)
        .alias("total_redeemed"),
        breakage.cast(TOTAL_TYPE).alias("total_breakage"),
        ratio(breakage * 100, issued).alias("breakage_rate"),
        sum_or_zero("cards").alias("active_cards"),
    )


def kpi_tiles(kpis: DataFrame) -> DataFrame:
    """Unpivot the `kpi_summary` row into five numbered tiles, each with a label and a formatted value."""
    # Keyed by tile label, in left-to-right display order.
    display_values = {
        "Total Issued": money_label("total_issued"),
        "Total Redeemed": money_label("total_redeemed"),
        "Total Breakage": money_label("total_breakage"),
        "Breakage Rate": percent_label(percent("total_breakage", "total_issued")),
        "Active Cards": format_count("active_cards"),
    }
    tiles = (
        struct(
            lit(tile_no).alias("tile_no"),
            lit(label).alias("label"),
            value.alias("display"),
        )
        for tile_no, (label, value) in enumerate(display_values.items(), start=1)
    )
    return kpis.select(inline(array(*tiles)))


def cohort_percentages(mart: DataFrame) -> DataFrame:
    """Return the unrounded cumulative percentage of issued value redeemed, per cohort and age."""
    percentage = ratio(col("cumulative_redeemed_amount") * 100, "cohort_issued_amount")
    return mart.select("cohort_month", AGE_COLUMN, percentage.alias("pct_redeemed"))


def pivot_by_age(df: DataFrame, value: Column, ages: int) -> DataFrame:
    """Pivot `value` to one row per cohort and one column per age (`m0`, `m1`, ...). Unobserved ages are null."""
    age_columns = (
        F.max(when(col(AGE_COLUMN) == age, value)).alias(f"m{age}")
        for age in range(ages)
    )
    return df.groupBy("cohort_month").agg(*age_columns)


def latest_cohorts(cohorts: DataFrame, count: int) -> DataFrame:
    """Return the latest `count` cohorts, oldest first. Expects one row per cohort."""
    return ascending(cohorts.orderBy(desc("cohort_month")).limit(count), "cohort_month")


def cohort_triangle(mart: DataFrame, cohorts: int = 14, ages: int = 13) -> DataFrame:
    """Build a matrix of percent redeemed for the latest `cohorts` cohorts over their first `ages` months."""
    return latest_cohorts(
        pivot_by_age(cohort_percentages(mart), col("pct_redeemed"), ages), cohorts
    )


def triangle_rows(mart: DataFrame, cohorts: int = 14, ages: int = 13) -> DataFrame:
    """Return the mart rows underlying `cohort_triangle`."""
    collected_rows = collect_list(struct(*mart.columns)).alias("rows")
    rows_by_cohort = (
        mart.filter(col(AGE_COLUMN) < ages).groupBy("cohort_month").agg(collected_rows)
    )
    return latest_cohorts(rows_by_cohort, cohorts).select(inline("rows"))


def breakage_trend(mart: DataFrame) -> DataFrame:
    """Return breakage by issue month, not by expiration month."""
    return breakage_by_cohort(mart).drop("cohort_issued_amount")


def currency_breakdown(issuance: DataFrame) -> DataFrame:
    """Sum the face value of active cards per currency, largest first. Currency codes are not normalized."""
    currency_totals = (
        active_cards(issuance)
        .groupBy("currency")
        .agg(total("issued_amount").alias("issued_amount"))
    )
    return sort_descending(currency_totals, "issued_amount", "currency")
