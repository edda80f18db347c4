"""Read and write CSV files with a header row, UTF-8 encoding, ISO dates and minimal quoting."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from unspent.functions.parsing import typed_columns
from unspent.schemas import DEFECT_COLUMN, LedgerSpec, TableSpec
from unspent.sources.csv_records import read_csv_by_column_name
from unspent.sources.filesystem import SharedPath, staging_folder
from unspent.sources.versions import VersionedDirectory

READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "recursiveFileLookup": True,
}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The writer quotes a first field that starts with the comment character, by default `#`.
    "comment": '"',
}


def write_csv_folder(rows: DataFrame, folder: str) -> None:
    """Append `rows` to `folder` as one CSV file per partition, each with a header."""
    rows.write.mode("append").options(**WRITE_OPTIONS).csv(folder)


def write_csv_file(report: DataFrame, path: str) -> None:
    """Write `report` to a single CSV file at `path`, preserving row order and atomically replacing any existing file.

    A single task writes the file, so use this only for results bounded by the number of periods, never for a ledger.
    """
    spark = report.sparkSession
    # On a cluster, `coalesce` alone does not guarantee partition order.
    indexed_df = report.withColumn("_position", monotonically_increasing_id())
    sorted_df = (
        indexed_df.coalesce(1).sortWithinPartitions("_position").drop("_position")
    )
    with staging_folder(spark, posixpath.dirname(path) or ".") as staging_dir:
        write_csv_folder(sorted_df, staging_dir)
        (part_file,) = (
            name
            for name in SharedPath(spark, staging_dir).names()
            if name.startswith("part-")
        )
        SharedPath(spark, f"{staging_dir}/{part_file}").publish_as(path)


def resolve_ledger_csv_path(spark: SparkSession, folder: str, spec: LedgerSpec) -> str:
    """Return the ledger's path in `folder`: `<ledger>.csv` if that file exists, otherwise the `<ledger>/` directory.

    If `folder` is an `export_ledgers` target, resolve the path within its latest export.
    """
    folder = VersionedDirectory(spark, folder).current().path
    file_path = f"{folder}/{spec.name}.csv"
    return (
        file_path if SharedPath(spark, file_path).is_file() else f"{folder}/{spec.name}"
    )


def read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with identical headers, such as an export's part files, with every column as a string."""
    return spark.read.options(**READ_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read an exported ledger or mart and cast it to the schema in `spec`.

    Unparseable values and all values of a malformed record become null. Empty string fields remain empty strings.
    """
    raw_df = read_csv_by_column_name(spark, path, spec.columns, spec.defaults)
    string_columns = {
        name: when(isnull(DEFECT_COLUMN), coalesce(name, lit("")))
        for name in spec.columns
    }
    return raw_df.withColumns(string_columns).select(*typed_columns(spec))


def read_csv_feed(spark: SparkSession, path: str, spec: LedgerSpec) -> DataFrame:
    """Read a ledger's CSV files as a feed of unvalidated string columns plus `delivery_id`, `file` and `defect`.

    A file with multiple deliveries identifies them in a `delivery_id` column. Any other file is a single delivery,
    identified by its path. Records whose delivery cannot be determined also fall back to the file path.
    """
    raw_df = read_csv_by_column_name(
        spark,
        path,
        [*spec.columns, "delivery_id"],
        {**spec.defaults, "delivery_id": ""},
    )
    raw_delivery_id = col("delivery_id")
    defect = coalesce(DEFECT_COLUMN, when(raw_delivery_id.isNull(), "no_delivery"))
    delivery_id = when(
        defect.isNull() & (raw_delivery_id != ""), raw_delivery_id
    ).otherwise(col("file"))
    return raw_df.select(
        *spec.columns,
        delivery_id.alias("delivery_id"),
        "file",
        defect.alias(DEFECT_COLUMN),
    )
