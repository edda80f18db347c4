"""Data quality checks for a feed: a ledger's columns as raw strings, plus a `delivery_id`.

Parquet does not enforce key, length or not-null constraints, so these jobs enforce them before writing. Values
are validated exactly as delivered, with no trimming or case normalization.

Cross-row checks shuffle only the keys. Violating keys are materialized so that Spark has accurate size
statistics and can broadcast them when joining back to the feed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    inline,
    length,
    lit,
    nullif,
    struct,
    when,
)

from unspent.functions.parsing import is_missing, is_number, typed_columns
from unspent.operators.constraints import count_orphans_by_card
from unspent.operators.skew import skew_aware_join
from unspent.schemas import DEFECT_COLUMN, LedgerSpec
from unspent.sources.scratch import materialize

# A column name and an expression that evaluates to an error code, or to null if the row passes.
ValidationCheck = tuple[str, Column]


def null_violations(feed: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Return one row for each required value that is null or empty."""
    checks = [(name, _missing_value_error(name)) for name in spec.columns]
    return _explode_violations(feed, spec, checks).drop("raw_value", "problem")


def type_violations(feed: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Return one row for each value that fails with `too_long`, `bad_date`, `not_a_number` or `overflow`."""
    checks = [
        (name, _invalid_value_error(name, parsed, spec))
        for name, parsed in zip(spec.columns, typed_columns(spec))
    ]
    return _explode_violations(feed, spec, checks)


def duplicate_keys(feed: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Return each duplicate key with its row count `n` and its distinct counts of `versions` and `deliveries`."""
    duplicates = skew_aware_join(feed, repeated_keys(feed, spec), spec.key, "left_semi")
    return duplicates.groupBy(col(spec.key).alias("key_value")).agg(
        count("*").alias("n"),
        count_distinct(struct(*spec.columns)).alias("versions"),
        count_distinct("delivery_id").alias("deliveries"),
    )


def orphan_redemptions(redemptions: DataFrame, issuance: DataFrame) -> DataFrame:
    """Return redemptions that reference a card with no issuance row. Voided cards still count as a match."""
    with_card_id = redemptions.filter(~is_missing(col("card_id")))
    return skew_aware_join(
        with_card_id, unknown_cards(with_card_id, issuance), "card_id", "left_semi"
    )


def unknown_cards(df: DataFrame, cards: DataFrame) -> DataFrame:
    """Return the distinct `card_id` values that are in `df` but not in `cards`."""
    return materialize(
        count_orphans_by_card(df, cards).select("card_id"), "unknown-cards"
    )


def repeated_keys(feed: DataFrame, spec: LedgerSpec) -> DataFrame:
    """Return the distinct keys that occur more than once in the feed."""
    key_counts = feed.filter(~is_missing(col(spec.key))).groupBy(spec.key).count()
    return materialize(
        key_counts.filter(col("count") > 1).select(spec.key), "repeated-keys"
    )


def validate_feed(
    feed: DataFrame,
    spec: LedgerSpec,
    cards: DataFrame | None = None,
    dup_keys: DataFrame | None = None,
) -> DataFrame:
    """Validate the feed, adding a `parsed` struct of typed values and each row's rejection `reasons`.

    `reasons` is null for valid rows. All rows with a duplicate key are rejected, since the correct one is unknown.
    If `cards` is given, rows that reference any other card are also rejected. Pass `dup_keys` to reuse the feed's
    precomputed `repeated_keys`.
    """
    checks = [
        (
            name,
            coalesce(
                _missing_value_error(name),
                _invalid_value_error(name, col("parsed")[name], spec),
            ),
        )
        for name in spec.columns
    ]
    if DEFECT_COLUMN in feed.columns:
        checks.insert(0, ("record", col(DEFECT_COLUMN)))
    df, dup_check = flag_matching_keys(
        feed, repeated_keys(feed, spec) if dup_keys is None else dup_keys, "duplicate"
    )
    checks.append(dup_check)
    if cards is not None:
        df, unknown_card_check = flag_matching_keys(
            df, unknown_cards(feed, cards), "unknown_card", source=feed
        )
        checks.append(unknown_card_check)
    df = df.withColumn("parsed", struct(*typed_columns(spec)))
    return with_rejection_reasons(df, checks).select(*feed.columns, "parsed", "reasons")


def flag_matching_keys(
    df: DataFrame, keys: DataFrame, error_code: str, source: DataFrame | None = None
) -> tuple[DataFrame, ValidationCheck]:
    """Return `df` left-joined to `keys` (a single column of distinct values) and a check that fails matching rows."""
    (join_key,) = keys.columns
    flagged = skew_aware_join(
        df, keys.withColumn(error_code, lit(True)), join_key, "left", source
    )
    return flagged, (join_key, when(col(error_code), error_code))


def with_rejection_reasons(df: DataFrame, checks: list[ValidationCheck]) -> DataFrame:
    """Add `reasons`, such as `currency: too_long; status: missing`, or null for a row without problems."""
    reasons = concat_ws(
        "; ", *(concat(lit(f"{name}: "), error) for name, error in checks)
    )
    return df.withColumn("reasons", reasons).withColumn(
        "reasons", nullif("reasons", lit(""))
    )


def _missing_value_error(name: str) -> Column:
    return when(is_missing(col(name)), "missing")


def _invalid_value_error(name: str, parsed: Column, spec: LedgerSpec) -> Column:
    raw_value = col(name)
    if name == spec.date:
        error = when(parsed.isNull(), "bad_date")
    elif name == spec.amount:
        error = when(
            parsed.isNull(),
            when(is_number(raw_value), "overflow").otherwise("not_a_number"),
        )
    else:
        error = when(length(raw_value) > spec.max_lengths[name], "too_long")
    return when(~is_missing(raw_value), error)


def _explode_violations(
    feed: DataFrame, spec: LedgerSpec, checks: list[ValidationCheck]
) -> DataFrame:
    check_results = (
        struct(
            lit(name).alias("column_name"),
            col(name).alias("raw_value"),
            error.alias("problem"),
        )
        for name, error in checks
    )
    return (
        feed.filter(coalesce(*(error for _, error in checks)).isNotNull())
        .select(
            "delivery_id",
            col(spec.key).alias("record_id"),
            inline(array(*check_results)),
        )
        .filter(col("problem").isNotNull())
    )
