"""Strict parsing of string columns. Invalid values become null instead of raising an error or being coerced."""

from pyspark.sql import Column
from pyspark.sql.functions import col, octet_length, when
from pyspark.sql.types import DataType, DateType, DecimalType

from unspent.schemas import AMOUNT_TYPE, TableSpec

# Accepted date and number formats. A plain cast would also accept `2022`, ` 25` and `1e3`.
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PLAIN_NUMBER = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def is_missing(text: Column) -> Column:
    """Check whether `text` is null or empty. Whitespace does not count as missing."""
    return text.isNull() | (text == "")


def is_number(text: Column) -> Column:
    """Check whether `text` consists of digits with an optional sign and fractional part, regardless of magnitude."""
    return text.rlike(PLAIN_NUMBER)


def parse_date(text: Column) -> Column:
    """Parse a calendar date in yyyy-MM-dd format, returning null if it is invalid."""
    return when(
        (octet_length(text) == len("yyyy-MM-dd")) & text.rlike(ISO_DATE),
        text.try_cast("date"),
    )


def parse_amount(text: Column, kind: DecimalType = AMOUNT_TYPE) -> Column:
    """Parse a decimal of type `kind`, rounding ties away from zero. Invalid or overflowing values become null."""
    return when(is_number(text), text.try_cast(kind.simpleString()))


def parse(text: Column, kind: DataType) -> Column:
    """Parse `text` as the data type `kind`."""
    if isinstance(kind, DateType):
        return parse_date(text)
    if isinstance(kind, DecimalType):
        return parse_amount(text, kind)
    return text.try_cast(kind.simpleString())


def typed_columns(spec: TableSpec) -> list[Column]:
    """Return one column per schema field, parsed from the string column of the same name."""
    return [
        parse(col(field.name), field.dataType).alias(field.name)
        for field in spec.schema
    ]
