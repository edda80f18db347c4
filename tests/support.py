"""Helpers for building small test inputs and comparing results."""

import csv
import datetime
import math
import re
import sys
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType

from unspent import Ledgers
from unspent.schemas import ISSUANCE_SPEC, REDEMPTION_SPEC
from unspent.sources.parquet import INPUT_SCHEMAS

day = datetime.date.fromisoformat


def month(year_month):
    return day(f"{year_month}-01")


def make_arrow_table(schema, rows):
    """Build an Arrow table from rows and a Spark schema.

    Dates, timestamps and decimals may be given as strings, and trailing nulls may be omitted.
    """
    converters = {
        DateType: day,
        TimestampNTZType: datetime.datetime.fromisoformat,
        DecimalType: Decimal,
    }

    def convert(value, field):
        converter = converters.get(type(field.dataType))
        return converter(value) if converter and isinstance(value, str | int) else value

    records = [
        {field.name: convert(value, field) for value, field in zip(row, schema)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_dataframe(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_ledgers(spark, cards, redemptions=()):
    return Ledgers(
        make_dataframe(spark, ISSUANCE_SPEC.posted_schema, cards),
        make_dataframe(spark, REDEMPTION_SPEC.posted_schema, redemptions),
    )


def write_data_folder(data_dir: Path, **tables) -> str:
    """Write one Parquet file per input table and return the directory path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_csv(path: Path, header, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file).writerows([header, *rows])


def read_csv(path: Path):
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def write_ledger_files(ledger_dir: Path, cards, redemptions) -> str:
    write_csv(ledger_dir / "issuance.csv", ISSUANCE_SPEC.columns, cards)
    write_csv(ledger_dir / "redemption.csv", REDEMPTION_SPEC.columns, redemptions)
    return str(ledger_dir)


def run_sql(sql, data_dir):
    """Run SQL in DuckDB against the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_reference_sql(query):
    """Return the reference SQL for a built-in query, or None if it has none."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def collect_rows(result, ordered=False):
    """Collect a DataFrame or Arrow table as tuples. Rows are sorted unless `ordered` is set to preserve their order."""
    rows = list(zip(*(column.to_pylist() for column in _as_arrow(result).columns)))
    return rows if ordered else sort_rows(rows)


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows_close(actual, expected):
    """Assert that rows match in order, within floating-point tolerance."""
    assert len(actual) == len(expected)
    for got, wanted in zip(actual, expected):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def assert_matches_sql(result, sql, data_dir):
    """Assert that column names, types and rows match the SQL result, including row order if it ends with ORDER BY."""
    actual = _as_arrow(result)
    expected = run_sql(sql, data_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    ordered = re.search(r"ORDER BY [^()]*$", sql) is not None
    assert_rows_close(collect_rows(actual, ordered), collect_rows(expected, ordered))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
