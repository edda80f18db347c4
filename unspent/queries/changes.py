"""Queries that apply queued updates and late-arriving data to the ledgers and the mart."""

from pyspark.sql import DataFrame, SparkSession

from unspent.operators import corrections
from unspent.operators.mart import cast_to_reporting_types
from unspent.plans.build import refresh_mart
from unspent.plans.load import store_ledgers
from unspent.plans.update import (
    apply_updates,
    ledger_with_actions,
    store_card_history,
    update_warehouse,
)
from unspent.queries.lifecycle_sql import LIFECYCLE_CTES, lifecycle_ctes
from unspent.schemas import ISSUANCE_SPEC, REDEMPTION_SPEC, LedgerSpec
from unspent.sources.parquet import read_ledgers, read_table
from unspent.sources.warehouse import Warehouse


def latest_updates_sql(spec: LedgerSpec, cards: str | None = None) -> str:
    """Build SQL for the latest null-free update per key, considering only cards in the `cards` table if given."""
    card_filter = f"AND card_id IN (SELECT card_id FROM {cards})" if cards else ""
    return f"""
    SELECT * FROM {spec.name}_updates WHERE COLUMNS(*) IS NOT NULL {card_filter}
    QUALIFY row_number() OVER (PARTITION BY {spec.key} ORDER BY changed_at DESC, update_id DESC) = 1
    """


def _upsert_sql(spec: LedgerSpec, cards: str | None = None) -> str:
    columns = ", ".join(
        f"coalesce(w.{name}, s.{name}) AS {name}" for name in spec.columns
    )
    change_condition = " OR ".join(f"w.{name} <> s.{name}" for name in spec.columns)
    return f"""
    SELECT {columns},
           CASE WHEN s.{spec.key} IS NULL THEN 'inserted' WHEN {change_condition} THEN 'updated' ELSE 'unchanged' END AS action
    FROM card_{spec.name} s FULL JOIN ({latest_updates_sql(spec, cards)}) w ON w.{spec.key} = s.{spec.key}
    """


def _upsert(
    spark: SparkSession, data_dir: str, spec: LedgerSpec, cards: DataFrame | None = None
) -> DataFrame:
    warehouse = Warehouse.temporary(spark)
    ledger = warehouse.ledger(spec)
    base_version = ledger.replace(read_table(spark, data_dir, f"card_{spec.name}"))
    changes = apply_updates(
        read_table(spark, data_dir, f"{spec.name}_updates"), spec, warehouse, cards
    )
    return ledger_with_actions(ledger.read(base_version.number), changes, spec)


def upsert_issuance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the issuance ledger, upsert the queued new cards, voids and corrections, and return the result."""
    return _upsert(spark, data_dir, ISSUANCE_SPEC)


UPSERT_ISSUANCE_SQL = _upsert_sql(ISSUANCE_SPEC)


def upsert_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the redemption ledger, upsert the queued late and corrected transactions, and return the result."""
    return _upsert(
        spark,
        data_dir,
        REDEMPTION_SPEC,
        cards=read_table(spark, data_dir, "card_issuance"),
    )


UPSERT_REDEMPTIONS_SQL = _upsert_sql(REDEMPTION_SPEC, "card_issuance")


def card_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 card history, with a validity interval for each version."""
    cards, updates = (
        read_table(spark, data_dir, table)
        for table in ("card_issuance", "issuance_updates")
    )
    return store_card_history(cards, updates, Warehouse.temporary(spark).card_history)


_CARD_ATTRIBUTE_COLUMNS = "customer_id, issuance_date, issued_amount, currency, status"
CARD_VERSION_HISTORY_SQL = f"""
WITH states AS (
    SELECT card_id, {_CARD_ATTRIBUTE_COLUMNS}, NULL::TIMESTAMP AS valid_from FROM card_issuance
    UNION ALL (
        SELECT card_id, {_CARD_ATTRIBUTE_COLUMNS}, changed_at FROM issuance_updates WHERE COLUMNS(*) IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY card_id, changed_at ORDER BY update_id DESC) = 1
    )
),
versions AS (
    SELECT * FROM states
    QUALIFY ({_CARD_ATTRIBUTE_COLUMNS}) IS DISTINCT FROM lag(({_CARD_ATTRIBUTE_COLUMNS})) OVER (PARTITION BY card_id ORDER BY valid_from NULLS FIRST)
)
SELECT card_id, row_number() OVER in_order AS version_no, {_CARD_ATTRIBUTE_COLUMNS}, valid_from,
       lead(valid_from) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM versions WINDOW in_order AS (PARTITION BY card_id ORDER BY valid_from NULLS FIRST)
"""


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledgers and mart, apply both ledgers' queued updates, and return the incrementally refreshed mart."""
    warehouse = Warehouse.temporary(spark)
    store_ledgers(read_ledgers(spark, data_dir), warehouse)
    refresh_mart(warehouse)
    update_dfs = (
        read_table(spark, data_dir, table)
        for table in ("issuance_updates", "redemption_updates")
    )
    return cast_to_reporting_types(update_warehouse(*update_dfs, warehouse))


MART_INCREMENTAL_REFRESH_SQL = f"""
WITH new_issuance AS ({UPSERT_ISSUANCE_SQL}), new_redemption AS ({_upsert_sql(REDEMPTION_SPEC, "new_issuance")}),
{lifecycle_ctes("new_issuance", "new_redemption")}
SELECT * FROM mart
"""


def mart_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how late-arriving rows changed the metrics published at the last month end."""
    return corrections.mart_restatement(read_ledgers(spark, data_dir))


MART_RESTATEMENT_SQL = f"""
WITH cutoff AS (
    SELECT date_trunc('month', greatest((SELECT max(posted_at) FROM card_issuance),
                                        (SELECT max(posted_at) FROM card_redemption)))
),
early_issuance AS (SELECT * FROM card_issuance WHERE posted_at IS NULL OR posted_at < (FROM cutoff)),
early_redemption AS (SELECT * FROM card_redemption WHERE posted_at IS NULL OR posted_at < (FROM cutoff))
SELECT cohort_month, activity_month,
       (f.cards_issued_in_cohort - e.cards_issued_in_cohort)::BIGINT AS cards_change,
       (f.cohort_issued_amount - e.cohort_issued_amount)::DECIMAL(18,2) AS issued_change,
       (f.redeemed_amount_this_month - e.redeemed_amount_this_month)::DECIMAL(18,2) AS flow_change,
       (f.cumulative_redeemed_amount - e.cumulative_redeemed_amount)::DECIMAL(18,2) AS cumulative_change
FROM (WITH {lifecycle_ctes("early_issuance", "early_redemption")} SELECT * FROM mart) e
JOIN ({LIFECYCLE_CTES} SELECT * FROM mart) f USING (cohort_month, activity_month)
WHERE cards_change <> 0 OR issued_change <> 0 OR flow_change <> 0 OR cumulative_change <> 0
"""
