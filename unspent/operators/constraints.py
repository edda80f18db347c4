"""Not-null, unique key and referential integrity checks for tables that are already typed.

Every job assumes these constraints hold. Run the checks on any table that bypassed the loader.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, isnull, lit

from unspent.functions.money import value_or_zero, sum_or_zero
from unspent.ledgers import Ledgers
from unspent.operators.frames import union_all
from unspent.schemas import (
    LEDGER_SPECS,
    MART_SPEC,
    MART_KEY,
    REDEMPTION_SPEC,
    TableSpec,
)


class ConstraintError(ValueError):
    """Raised when a table violates a constraint that the jobs rely on."""


def check_ledger_constraints(ledgers: Ledgers) -> DataFrame:
    """Return the `violating_rows` count for each ledger `table_name` and `constraint`."""
    orphan_check = count_orphans_by_card(ledgers.redemptions, ledgers.issuance).agg(
        lit(REDEMPTION_SPEC.name).alias("table_name"),
        lit("known_card").alias("constraint"),
        sum_or_zero("rows").alias("violating_rows"),
    )
    table_checks = (
        _check_null_and_key_constraints(df, spec, [spec.key])
        for df, spec in zip(ledgers, LEDGER_SPECS)
    )
    return union_all([*table_checks, orphan_check])


def check_mart_constraints(mart: DataFrame) -> DataFrame:
    """Return the `violating_rows` counts for the mart's not-null and unique key constraints."""
    return _check_null_and_key_constraints(mart, MART_SPEC, MART_KEY)


def required_values(df: DataFrame, table_name: str) -> DataFrame:
    """Count rows that violate the not-null constraint, the only check that does not need to shuffle the data."""
    null_row_count = count_if(greatest(*(isnull(name) for name in df.columns))).alias(
        "violating_rows"
    )
    return df.agg(
        lit(table_name).alias("table_name"),
        lit("required_values").alias("constraint"),
        null_row_count,
    )


def count_orphans_by_card(df: DataFrame, cards: DataFrame) -> DataFrame:
    """Return each `card_id` in `df` that is missing from `cards`, with its row count in `rows`."""
    counts_by_card = (
        df.filter(col("card_id").isNotNull())
        .groupBy("card_id")
        .agg(F.count("*").alias("rows"))
    )
    known_ids = cards.select("card_id").distinct().withColumn("is_known", lit(True))
    # Use an outer join: Spark may push an anti join below the aggregation, where a pooled card would cause skew.
    return (
        counts_by_card.join(known_ids, "card_id", "left")
        .filter(col("is_known").isNull())
        .drop("is_known")
    )


def enforce_constraints(check_results: DataFrame) -> None:
    """Raise `ConstraintError` if `check_results` reports any violations."""
    violations = check_results.filter(col("violating_rows") > 0).collect()
    if violations:
        raise ConstraintError(
            "; ".join(
                f"{count} rows of {table} break {name}"
                for table, name, count in violations
            )
        )


def _check_null_and_key_constraints(
    df: DataFrame, spec: TableSpec, key_columns: Sequence[str]
) -> DataFrame:
    has_null = greatest(*(col(name).isNull() for name in spec.columns))
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("rows"), count_if(has_null).alias("incomplete"))
        .agg(
            lit(spec.name).alias("table_name"),
            sum_or_zero("incomplete").alias("required_values"),
            sum_or_zero(value_or_zero(col("rows") > 1, "rows")).alias("unique_key"),
        )
        .unpivot("table_name", None, "constraint", "violating_rows")
    )
