"""Validation and ingestion queries for the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from unspent.operators import quality
from unspent.operators.frames import union_per_ledger
from unspent.plans.load import (
    load_with_quarantine,
    load_valid_rows,
    load_valid_deliveries,
)
from unspent.queries.parsing_sql import IS_NUMBER, amount_sql, date_sql, typed_sql
from unspent.schemas import ISSUANCE_SPEC, LEDGER_SPECS, REDEMPTION_SPEC, LedgerSpec
from unspent.sources.parquet import read_feeds, read_table
from unspent.sources.warehouse import Warehouse


def _validation_error_sql(name: str, spec: LedgerSpec) -> str:
    if name == spec.date:
        type_checks = f"WHEN {date_sql(name)} IS NULL THEN 'bad_date'"
    elif name == spec.amount:
        type_checks = f"WHEN NOT {IS_NUMBER.format(name)} THEN 'not_a_number' WHEN {amount_sql(name)} IS NULL THEN 'overflow'"
    else:
        type_checks = f"WHEN length({name}) > {spec.max_lengths[name]} THEN 'too_long'"
    return f"CASE WHEN coalesce({name}, '') = '' THEN 'missing' {type_checks} END"


def _validated_feed_sql(spec: LedgerSpec, extra_condition: str = "true") -> str:
    error_exprs = ", ".join(_validation_error_sql(name, spec) for name in spec.columns)
    return f"""
    SELECT *, coalesce({error_exprs}) IS NULL AND count(*) OVER (PARTITION BY {spec.key}) = 1
              AND {extra_condition} AS is_sound
    FROM {spec.name}_feed
    """


def _load_report_sql(spec: LedgerSpec) -> str:
    return f"""
    SELECT '{spec.name}' AS ledger, delivery_id::VARCHAR AS delivery_id, count(*) AS rows_read,
           count(*) FILTER (NOT is_sound) AS rows_bad, if(rows_bad = 0, rows_read, 0) AS rows_loaded,
           if(rows_bad = 0, sum({amount_sql(spec.amount)}), 0)::DECIMAL(18,2) AS amount_loaded
    FROM checked_{spec.name} GROUP BY delivery_id
    """


_FIELD_CHECKS_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS ledger, delivery_id, {spec.key} AS record_id, '{name}' AS column_name,
               {name} AS raw_value, {_validation_error_sql(name, spec)} AS problem FROM {spec.name}_feed"""
    for spec in LEDGER_SPECS
    for name in spec.columns
)
_HAS_LOADED_CARD = "card_id IN (SELECT card_id FROM loaded_issuance)"
_VALID_DELIVERY_FILTER = "QUALIFY bool_and(is_sound) OVER (PARTITION BY delivery_id)"

STRICT_LOAD_CTES = f"""
checked_issuance AS ({_validated_feed_sql(ISSUANCE_SPEC)}),
loaded_issuance AS (SELECT {typed_sql(ISSUANCE_SPEC)} FROM checked_issuance {_VALID_DELIVERY_FILTER}),
checked_redemption AS ({_validated_feed_sql(REDEMPTION_SPEC, _HAS_LOADED_CARD)}),
loaded_redemption AS (SELECT {typed_sql(REDEMPTION_SPEC)} FROM checked_redemption {_VALID_DELIVERY_FILTER})
"""


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each missing required value in the feeds."""
    return union_per_ledger(read_feeds(spark, data_dir), quality.null_violations)


NULL_VIOLATIONS_SQL = f"SELECT ledger, delivery_id, record_id, column_name FROM ({_FIELD_CHECKS_SQL}) WHERE problem = 'missing'"


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each feed value that fails length, date or amount validation."""
    return union_per_ledger(read_feeds(spark, data_dir), quality.type_violations)


TYPE_VIOLATIONS_SQL = f"SELECT * FROM ({_FIELD_CHECKS_SQL}) WHERE problem <> 'missing'"


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate primary keys in the feeds."""
    return union_per_ledger(read_feeds(spark, data_dir), quality.duplicate_keys)


DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS ledger, {spec.key} AS key_value, count(*) AS n,
               count(DISTINCT [{", ".join(spec.columns)}]) AS versions, count(DISTINCT delivery_id) AS deliveries
        FROM {spec.name}_feed WHERE {spec.key} <> '' GROUP BY {spec.key} HAVING count(*) > 1"""
    for spec in LEDGER_SPECS
)


def orphan_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return redemption feed rows with no matching card in the issuance feed."""
    feeds = read_feeds(spark, data_dir)
    return quality.orphan_redemptions(feeds.redemptions, feeds.issuance)


ORPHAN_REDEMPTIONS_SQL = "SELECT * FROM redemption_feed ANTI JOIN issuance_feed USING (card_id) WHERE card_id <> ''"


def load_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds in strict mode, rejecting any delivery with an invalid row, and return the load report."""
    return load_valid_deliveries(
        read_feeds(spark, data_dir), Warehouse.temporary(spark)
    )


LOAD_RAW_TABLES_SQL = f"WITH {STRICT_LOAD_CTES} {_load_report_sql(ISSUANCE_SPEC)} UNION ALL {_load_report_sql(REDEMPTION_SPEC)}"


def load_issuance_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid issuance rows, quarantine the rest, and return the loaded rows."""
    return load_valid_rows(
        read_table(spark, data_dir, "issuance_feed"),
        ISSUANCE_SPEC,
        Warehouse.temporary(spark),
    )


LOAD_ISSUANCE_QUARANTINE_SQL = f"SELECT {typed_sql(ISSUANCE_SPEC)} FROM ({_validated_feed_sql(ISSUANCE_SPEC)}) WHERE is_sound"


def load_redemption_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid redemptions that reference a valid card, quarantine the rest, and return the loaded rows."""
    return load_with_quarantine(
        read_feeds(spark, data_dir), Warehouse.temporary(spark)
    ).redemptions


LOAD_REDEMPTION_QUARANTINE_SQL = f"""
WITH loaded_issuance AS ({LOAD_ISSUANCE_QUARANTINE_SQL})
SELECT {typed_sql(REDEMPTION_SPEC)} FROM ({_validated_feed_sql(REDEMPTION_SPEC, _HAS_LOADED_CARD)}) WHERE is_sound
"""
