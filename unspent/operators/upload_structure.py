"""Line-level structural validation of raw CSV uploads, run before loading can drop or misalign values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bool_or,
    coalesce,
    col,
    isnull,
    lit,
    size,
    struct,
    when,
)

from unspent.functions.csv_text import csv_fields, is_well_quoted, strip_carriage_return
from unspent.functions.money import value_or_zero
from unspent.functions.parsing import is_missing
from unspent.operators.skew import skew_aware_join
from unspent.schemas import LEDGER_SPECS
from unspent.sources.uploads import HEADER_LINE

FILE_KEY_COLUMNS = ("file_id", "ledger")
LINE_ERRORS = ("misquoted", "short", "long")
LINE_KINDS = ("blank", *LINE_ERRORS, "sound")


def summarize_upload_structure(lines: DataFrame) -> DataFrame:
    """Return one row per file with its header validity, data line counts by `LINE_KINDS`, and an `accepted` flag.

    Lines are pre-aggregated by field count before being compared with the header, so a large file is never shuffled.
    """
    line_counts = (
        _with_line_checks(lines)
        .groupBy(*FILE_KEY_COLUMNS, "is_header", "header_ok", "flaw", "fields")
        .count()
    )
    header_field_count = F.max(value_or_zero(col("is_header"), "fields")).over(
        Window.partitionBy(*FILE_KEY_COLUMNS)
    )
    data_line_count = value_or_zero(~col("is_header"), "count")
    summary_df = (
        line_counts.withColumn("kind", _classify_line(header_field_count))
        .groupBy(*FILE_KEY_COLUMNS)
        .agg(
            bool_or("header_ok").alias("header_ok"),
            F.sum(data_line_count).alias("data_lines"),
            *(
                F.sum(value_or_zero(col("kind") == kind, data_line_count)).alias(
                    f"{kind}_lines"
                )
                for kind in LINE_KINDS
            ),
        )
    )
    return summary_df.withColumn(
        "accepted",
        col("header_ok") & (sum(col(f"{kind}_lines") for kind in LINE_ERRORS) == 0),
    )


def find_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the raw lines that cause a file to be rejected, with a `fault` of `header` or one of `LINE_ERRORS`."""
    checked_df = _with_line_checks(lines)
    header = struct("ledger", "fields").alias("header")
    joined_df = skew_aware_join(
        checked_df,
        checked_df.filter("is_header").select("file_id", header),
        "file_id",
        "left",
        lines,
    )
    header_field_count = value_or_zero(
        col("header.ledger") == col("ledger"), "header.fields"
    )
    error_type = when(~col("is_header"), _classify_line(header_field_count)).when(
        ~col("header_ok"), "header"
    )
    return joined_df.select(*lines.columns, error_type.alias("fault")).filter(
        col("fault").isin("header", *LINE_ERRORS)
    )


def _with_line_checks(lines: DataFrame) -> DataFrame:
    """Add the checks that need only the line itself: `flaw`, `fields` (field count), `is_header` and `header_ok`."""
    line = strip_carriage_return(col("line_text"))
    is_header = col("line_no") == HEADER_LINE
    field_names = col("names")
    has_required_cols = lit(False)
    for spec in LEDGER_SPECS:
        required_cols = lit(
            [name for name in spec.columns if name not in spec.defaults]
        )
        has_required_cols |= (col("ledger") == spec.name) & (
            size(array_except(required_cols, field_names)) == 0
        )
    has_valid_names = has_required_cols & (
        size(array_distinct(field_names)) == size(field_names)
    )
    return (
        lines.withColumn(
            "flaw",
            when(is_missing(line), "blank").when(~is_well_quoted(line), "misquoted"),
        )
        .withColumn("names", when(isnull("flaw"), csv_fields(line)).otherwise(array()))
        .withColumns(
            {
                "is_header": is_header,
                "header_ok": is_header & has_valid_names,
                "fields": size(field_names),
            }
        )
        .drop("names")
    )


def _classify_line(expected_count: Column) -> Column:
    field_count = col("fields")
    return coalesce(
        "flaw",
        when(field_count < expected_count, "short")
        .when(field_count > expected_count, "long")
        .otherwise("sound"),
    )
