"""Exact money arithmetic.

Amounts are decimals in every table and result. Large jobs store intermediate amounts as integer cents in a
`long`. This is equally exact and avoids decimal sums, which exceed 18 digits and become slow to add and shuffle.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, try_divide, when
from pyspark.sql.types import DecimalType

from unspent.schemas import TOTAL_TYPE


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_cents(amount: Column | str) -> Column:
    """Convert a decimal with scale 2 to integer cents."""
    return (_to_column(amount) * 100).cast("long")


def to_money(cents: Column | str, data_type: DecimalType = TOTAL_TYPE) -> Column:
    """Convert integer cents to a decimal with scale 2."""
    return (_to_column(cents) * lit(Decimal("0.01"))).cast(data_type.simpleString())


def clamp(net_total: Column | str, face_value: Column | str) -> Column:
    """Return a card's redeemed amount: its net total floored at 0, then capped at its face value."""
    return least(greatest(_to_column(net_total), lit(0)), _to_column(face_value))


def value_or_zero(condition: Column, value: Column | str) -> Column:
    """Return `value` where `condition` is true, otherwise 0."""
    return when(condition, _to_column(value)).otherwise(0)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def total(amount: Column | str) -> Column:
    """Sum a decimal column and reduce its precision so that a later division does not lose scale."""
    return F.sum(amount).cast(TOTAL_TYPE.simpleString())


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is 0. Two decimal inputs give a decimal result."""
    return try_divide(_to_column(part) * 100, _to_column(whole))


def round_two_places(value: Column) -> Column:
    """Round to two decimal places, with ties rounded away from zero."""
    return F.round(value, 2).cast(TOTAL_TYPE.simpleString())


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `numerator / denominator` as an unrounded double, or null if `denominator` is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )
