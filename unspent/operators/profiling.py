"""Finding out what the columns of an untyped table hold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    try_sum,
    when,
)

from unspent.functions.money import sum_or_zero
from unspent.functions.parsing import is_missing, is_number, parse_date

EXACT_DECIMAL_TYPE = "decimal(38,12)"


def profile_columns(text: DataFrame) -> DataFrame:
    """One row per column of text: its `kind`, `filled` and `distinct_values`, and a number column's `total`.

    A column is a `date` or a `number` only if every one of its values is. Otherwise it is `text`.
    """
    value, rows = col("value"), col("rows")
    names = lit(text.columns)
    values = (
        text.select(
            posexplode(array(*(_quoted_col(name) for name in text.columns))).alias(
                "position", "value"
            )
        )
        .filter(~is_missing(value))
        .groupBy("position", "value")
        .agg(count("*").alias("rows"))
    )
    # A row without a value keeps a column in the result that has none.
    positions = text.sparkSession.range(0, len(text.columns), numPartitions=1).select(
        col("id").cast("int").alias("position")
    )
    is_dated = when(value.isNotNull(), parse_date(value).isNotNull())
    kind = (
        when(bool_and(is_dated), "date")
        .when(bool_and("is_number"), "number")
        .otherwise("text")
    )
    subtotal = when(col("is_number"), value.cast("double") * rows)
    return (
        values.unionByName(positions, allowMissingColumns=True)
        .withColumn("is_number", is_number(value))
        .groupBy("position")
        .agg(
            kind.alias("kind"),
            sum_or_zero(rows).alias("filled"),
            count(value).alias("distinct_values"),
            _deterministic_sum(subtotal).alias("total"),
        )
        .select(
            get(names, "position").alias("column_name"),
            "kind",
            "filled",
            "distinct_values",
            when(col("kind") == "number", col("total")).alias("total"),
        )
    )


def with_inferred_types(text: DataFrame) -> DataFrame:
    """`text` with its date columns cast to dates and its number columns to doubles."""
    types = {"date": "date", "number": "double", "text": "string"}
    kinds = dict(profile_columns(text).select("column_name", "kind").collect())
    return text.select(
        *(
            _quoted_col(name).try_cast(types[kinds[name]]).alias(name)
            for name in text.columns
        )
    )


def _deterministic_sum(number: Column) -> Column:
    """A sum of doubles that does not depend on their order, unless one is too large for a decimal."""
    exact = number.try_cast(EXACT_DECIMAL_TYPE)
    exact_sum = when(count(exact) == count(number), try_sum(exact).cast("double"))
    return coalesce(exact_sum, F.sum(number))


def _quoted_col(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
