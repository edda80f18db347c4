"""Parse incoming CSV files without silently dropping lines, splitting large files across tasks.

Spark's built-in reader applies one file's header to all files, drops extra fields, and lets an unclosed quote consume
subsequent rows. In multiline mode, it also reads each file in a single task. This module therefore reads files as
splittable text and reassembles records only for files in which a quoted field spans multiple lines.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    is_valid_utf8,
    isnull,
    lit,
    make_valid_utf8,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from unspent.functions.csv_text import (
    csv_fields,
    has_unpaired_quote,
    is_well_quoted,
    strip_carriage_return,
)
from unspent.operators.skew import skew_aware_join
from unspent.schemas import DEFECT_COLUMN
from unspent.sources.filesystem import SharedPath
from unspent.sources.scratch import materialize
from unspent.sources.uploads import get_header_positions, extract_named_fields

# A quote that is still open after this many lines is treated as malformed, which limits the record size.
MAX_RECORD_LINES = 10_000


def read_csv_by_column_name(
    spark: SparkSession, path: str, columns: Sequence[str], defaults: Mapping[str, str]
) -> DataFrame:
    """Read `columns` as strings, plus each record's `file` and `defect`, from CSV files whose headers may differ.

    A file's header is the first line that has `columns[0]` as a field. Only blank lines and lines equal to the header
    are skipped. `defect` holds the error code and the offending line. A file that Spark ignores because of its name,
    such as `_late.csv`, produces one row with the defect `hidden_file`.
    """
    line = col("line")
    lines_df = _lines(spark, path)
    file_metadata_df = materialize(_get_file_metadata(lines_df, columns), "csv-files")
    records_df = skew_aware_join(
        lines_df.select("file", "line"), file_metadata_df, "file", "left"
    ).filter(~col("has_breaks").eqNullSafe(True))
    multiline_files_df = file_metadata_df.filter("has_breaks")
    if not multiline_files_df.isEmpty():
        raw_lines_df = materialize(
            skew_aware_join(
                _lines(spark, path, "\n"), multiline_files_df, "file", "left_semi"
            ),
            "csv-lines",
        )
        records_df = records_df.unionByName(
            skew_aware_join(
                _merge_multiline_records(raw_lines_df),
                multiline_files_df,
                "file",
                source=raw_lines_df,
            )
        )

    error_code = (
        when(~is_valid_utf8(line), "not_utf8")
        .when(isnull("header"), "no_header")
        .when(col("is_ambiguous"), "repeated_column")
        .when(~is_well_quoted(line), "misquoted")
        .when(size("fields") < col("width"), "short")
        .when(size("fields") > col("width"), "long")
    )
    parsed_df = (
        records_df.filter((line != "") & ~line.eqNullSafe(col("header")))
        .withColumn("fields", csv_fields(line))
        .select(
            *extract_named_fields(
                lambda position: get("fields", position - 1), columns, defaults
            ),
            "file",
            concat(error_code, lit(" <"), make_valid_utf8(line), lit(">")).alias(
                DEFECT_COLUMN
            ),
        )
    )
    if hidden_files := SharedPath(spark, path).hidden_data():
        hidden_files_df = spark.range(1).select(
            explode(lit(hidden_files)).alias("file"),
            lit("hidden_file").alias(DEFECT_COLUMN),
        )
        parsed_df = parsed_df.unionByName(hidden_files_df, allowMissingColumns=True)
    return parsed_df


def _lines(spark: SparkSession, path: str, separator: str | None = None) -> DataFrame:
    """Read each `line` with its source `file`. Sorting by `block` and `position` gives the line order in a file."""
    return spark.read.text(path, lineSep=separator, recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )


def _get_file_metadata(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each file's `header`, its column layout, and a `has_breaks` flag for line breaks inside quotes."""
    line, header_names = col("line"), col("names")
    is_header = (
        (col("block") == 0)
        & line.contains(columns[0])
        & array_contains(csv_fields(line), columns[0])
    )
    matched_names = F.filter(header_names, lambda name: name.isin(*columns))
    return (
        lines_df.filter(is_header | has_unpaired_quote(line))
        .groupBy("file")
        .agg(
            min_by(line, when(is_header, col("position"))).alias("header"),
            bool_or(has_unpaired_quote(line)).alias("has_breaks"),
        )
        .withColumn("names", csv_fields(col("header")))
        .select(
            "file",
            "header",
            "has_breaks",
            size(header_names).alias("width"),
            get_header_positions(header_names, columns).alias("positions"),
            (size(array_distinct(matched_names)) < size(matched_names)).alias(
                "is_ambiguous"
            ),
        )
    )


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge continuation lines and return the `file` and `line` of each record.

    A line continues the previous one if an odd number of quotes precede it. Lines and quotes are counted per block,
    then offset by the totals of the preceding blocks. Lines that do not form a correctly quoted record stay separate,
    so a malformed quote produces one invalid row without consuming any others.
    """
    quote_toggle = has_unpaired_quote(col("line")).cast("long")
    prior_lines_window = (
        Window.partitionBy("file", "block")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_blocks_window = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    indexed_df = lines_df.withColumn("number", count("*").over(prior_lines_window))
    quote_aggs = {
        "flips": F.sum(quote_toggle),
        "last_flip": F.max(when(quote_toggle > 0, col("number"))),
    }
    block_offsets_df = (
        indexed_df.groupBy("file", "block")
        .agg(
            count("*").alias("lines"),
            *(agg.alias(name) for name, agg in quote_aggs.items()),
        )
        .withColumn(
            "lines_before", zeroifnull(F.sum("lines").over(prior_blocks_window))
        )
        .select(
            "file",
            "block",
            "lines_before",
            F.sum("flips").over(prior_blocks_window).alias("flips_before"),
            F.max(col("lines_before") + col("last_flip"))
            .over(prior_blocks_window)
            .alias("last_flip_before"),
        )
    )
    line_number = col("lines_before") + col("number")
    is_continuation = (zeroifnull("flips_before") + zeroifnull("flips")) % 2 == 1
    quote_start_line = coalesce(
        col("lines_before") + col("last_flip"), "last_flip_before"
    )
    record_start_line = when(
        is_continuation & (line_number - quote_start_line < MAX_RECORD_LINES),
        quote_start_line,
    ).otherwise(line_number)
    merged_text = array_join("lines", "\n")
    records = when(
        is_well_quoted(strip_carriage_return(merged_text)), array(merged_text)
    ).otherwise(col("lines"))
    return (
        indexed_df.withColumns(
            {name: agg.over(prior_lines_window) for name, agg in quote_aggs.items()}
        )
        .join(block_offsets_df, ["file", "block"])
        .groupBy("file", record_start_line)
        .agg(
            sort_array(collect_list(struct(line_number, "line")))["line"].alias("lines")
        )
        .select("file", explode(records).alias("line"))
        .withColumn("line", strip_carriage_return(col("line")))
    )
