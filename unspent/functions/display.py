"""Number formatting for dashboard tiles. All functions use half-even rounding and preserve nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, format_number, lit


def format_count(number: Column | str) -> Column:
    """Format a number as an integer with thousands separators, such as `4,567`."""
    return format_number(bround(number, 0), 0)


def money_label(amount: Column | str) -> Column:
    """Format an amount in whole currency units, such as `$1,234` or `$-5`."""
    return concat(lit("$"), format_count(amount))


def percent_label(percentage: Column | str) -> Column:
    """Format a percentage with one decimal place, such as `12.3%`."""
    return concat(bround(percentage, 1).cast("decimal(38,1)").cast("string"), lit("%"))
