"""Parse CSV uploads that arrive as a table of lines: `file_id`, `line_no`, `ledger` and `line_text`.

Column order varies by sender, so each line is parsed using the header of its own file.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    lit,
    nullif,
    struct,
    when,
)

from unspent.functions.csv_text import csv_fields, strip_carriage_return
from unspent.functions.parsing import typed_columns
from unspent.operators.skew import skew_aware_join
from unspent.schemas import LedgerSpec

HEADER_LINE = 1


def get_header_positions(header: Column, columns: Sequence[str]) -> Column:
    """Return a struct with each column's 1-based position in the header, or 0 if it is missing."""
    return struct(
        *(array_position(header, name).cast("int").alias(name) for name in columns)
    )


def is_column_missing(name: str) -> Column:
    """Return true if the row's `positions` show that the header lacks the column, or if there was no header."""
    return coalesce(col("positions")[name], lit(0)) == 0


def extract_named_fields(
    get_field: Callable[[Column], Column],
    columns: Sequence[str],
    defaults: Mapping[str, str],
) -> list[Column]:
    """Extract `columns` from a record using the row's `positions`. `get_field` returns the field at a position.

    A column missing from the header takes its default. An empty or out-of-range field is null even if the
    column has a default, because the sender omitted the value.
    """
    extracted_cols = []
    for name in columns:
        field = nullif(get_field(col("positions")[name]), lit(""))
        extracted_cols.append(
            when(is_column_missing(name), lit(defaults.get(name)))
            .otherwise(field)
            .alias(name)
        )
    return extracted_cols


def parse_uploads(lines_df: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Parse a ledger's uploaded records into typed rows. Missing or unparseable values become null."""
    fields = extract_named_fields(_get_field_at, spec.columns, defaults={})
    raw_df = _parse_records(lines_df, spec).select("file_id", "line_no", *fields)
    return raw_df.select("file_id", "line_no", *typed_columns(spec))


def parse_uploads_with_defaults(lines_df: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Parse a ledger's uploaded records as strings, applying and counting defaults for missing columns."""
    num_defaults = sum(
        (is_column_missing(name).cast("int") for name in spec.defaults), lit(0)
    )
    fields = extract_named_fields(_get_field_at, spec.columns, spec.defaults)
    return _parse_records(lines_df, spec).select(
        "file_id", "line_no", *fields, num_defaults.alias("defaults_applied")
    )


def _get_field_at(position: Column) -> Column:
    return get("fields", position - 1)


def _parse_records(lines_df: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Return a ledger's non-empty data lines, each with its `fields` and the `positions` from its file's header."""
    lines_df = lines_df.withColumn("line_text", strip_carriage_return(col("line_text")))
    is_header = col("line_no") == HEADER_LINE
    fields = csv_fields(col("line_text"))
    headers_df = (
        lines_df.filter(is_header)
        .select("file_id", fields.alias("header"))
        .select(
            "file_id",
            get_header_positions(col("header"), spec.columns).alias("positions"),
        )
    )
    records_df = lines_df.filter(~is_header & (col("ledger") == spec.name))
    return (
        skew_aware_join(records_df, headers_df, "file_id", "left")
        .filter(col("line_text") != "")
        .withColumn("fields", fields)
    )
