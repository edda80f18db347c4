"""Calendar month helpers.

Jobs index months from January 1970, so a card's age is the difference between two indexes. Results represent
a month by the date of its first day.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    date_format,
    explode,
    lit,
    month,
    sequence,
    trunc,
    when,
    year,
)


def month_number(date: Column | str) -> Column:
    """Return the month index of `date`, where January 1970 is 0."""
    return (year(date) - 1970) * 12 + month(date) - 1


def month_date(month_index: Column | str) -> Column:
    """Convert a month index to the first day of that month."""
    return add_months(lit("1970-01-01").cast("date"), month_index)


def month_start(date: Column | str) -> Column:
    """Truncate `date` to the first day of its month."""
    return trunc(date, "month")


def format_month(date: Column | str) -> Column:
    """Format a month as an axis label, such as `2024-03`."""
    return date_format(date, "yyyy-MM")


def explode_range(first: Column, last: Column) -> Column:
    """Generate one row per integer from `first` to `last` inclusive, or no rows if `last < first`."""
    return explode(when(first <= last, sequence(first, last)))
