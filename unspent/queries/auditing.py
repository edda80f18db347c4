"""Audit and reconciliation queries for the stored ledgers."""

from pyspark.sql import DataFrame, SparkSession

from unspent.operators import audits
from unspent.operators.constraints import (
    check_ledger_constraints,
    check_mart_constraints,
)
from unspent.operators.frames import union_per_ledger
from unspent.operators.mart import cohort_mart
from unspent.queries.lifecycle_sql import LIFECYCLE_CTES
from unspent.schemas import (
    ISSUANCE_SPEC,
    LEDGER_SPECS,
    MART_SPEC,
    REDEMPTION_SPEC,
    TableSpec,
)
from unspent.sources.parquet import read_ledgers, read_table


def status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize value by card status to show what the mart excludes, including malformed ACTIVE statuses."""
    return audits.status_audit(read_ledgers(spark, data_dir))


STATUS_AUDIT_SQL = """
SELECT status,
       CASE WHEN status = 'ACTIVE' THEN 'counted' WHEN status = 'VOIDED' THEN 'voided'
            WHEN translate(trim(status, ' '), 'active', 'ACTIVE') = 'ACTIVE' THEN 'near_active'
            ELSE 'unknown' END AS treatment,
       count(*) AS cards, sum(issued_amount)::DECIMAL(18,2) AS issued, count(n) AS used_cards,
       coalesce(sum(n), 0)::BIGINT AS redemptions, coalesce(sum(net), 0)::DECIMAL(18,2) AS redeemed
FROM card_issuance
LEFT JOIN (SELECT card_id, count(*) AS n, sum(redemption_amount) AS net FROM card_redemption GROUP BY ALL)
USING (card_id)
GROUP BY ALL
"""


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the redemption ledger with the mart, accounting for every transaction that the build drops."""
    return audits.ledger_reconciliation(read_ledgers(spark, data_dir))


LEDGER_RECONCILIATION_SQL = """
SELECT date_trunc('month', redemption_date)::DATE AS activity_month,
       CASE WHEN status IS NULL THEN 'unknown_card' WHEN status <> 'ACTIVE' THEN 'inactive_card'
            WHEN date_diff('month', issuance_date, redemption_date) < 0 THEN 'before_issue_month'
            WHEN date_diff('month', issuance_date, redemption_date) > 23 THEN 'after_expiry'
            ELSE 'in_mart' END AS bucket,
       count(*) AS redemptions, sum(redemption_amount)::DECIMAL(18,2) AS amount
FROM card_redemption LEFT JOIN card_issuance USING (card_id) GROUP BY ALL
"""


def overdraft_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cards whose overdrafts or excess refunds are clamped in the mart, with the affected amounts."""
    return audits.overdraft_audit(read_ledgers(spark, data_dir))


OVERDRAFT_AUDIT_SQL = f"""{LIFECYCLE_CTES}
SELECT card_id, issued_amount, min(activity_month) FILTER (net <> redeemed) AS first_month,
       (count(*) FILTER (net <> redeemed))::INT AS months_affected,
       greatest(max(net - redeemed), 0)::DECIMAL(18,2) AS peak_overdraft,
       greatest(max(redeemed - net), 0)::DECIMAL(18,2) AS peak_excess_refund,
       arg_max(net - redeemed, age)::DECIMAL(18,2) AS final_gap
FROM card_months GROUP BY card_id, issued_amount HAVING months_affected > 0
"""


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find potential duplicate payments posted under different IDs."""
    return audits.double_postings(read_table(spark, data_dir, "card_redemption"))


DOUBLE_POSTINGS_SQL = """
SELECT card_id, redemption_date, redemption_amount, count(*) AS postings, min(redemption_id) AS first_id,
       (sum(redemption_amount) - redemption_amount)::DECIMAL(18,2) AS excess_amount
FROM card_redemption WHERE redemption_amount <> 0
GROUP BY card_id, redemption_date, redemption_amount HAVING count(*) > 1
"""


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to the same card's latest payment on or before the refund date."""
    return audits.refund_matching(read_table(spark, data_dir, "card_redemption"))


REFUND_MATCHING_SQL = """
SELECT r.redemption_id, r.card_id, r.redemption_date, r.redemption_amount,
       p.redemption_id AS payment_id, p.redemption_amount AS payment_amount,
       (r.redemption_date - p.redemption_date)::INT AS days_since,
       -r.redemption_amount > p.redemption_amount AS exceeds_payment
FROM card_redemption r
ASOF LEFT JOIN (
    SELECT * FROM card_redemption WHERE redemption_amount > 0
    QUALIFY row_number() OVER (PARTITION BY card_id, redemption_date ORDER BY redemption_id DESC) = 1
) p ON r.card_id = p.card_id AND r.redemption_date >= p.redemption_date
WHERE r.redemption_amount < 0
"""


def posting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize late-arriving rows posted after month end, by ledger and activity month."""
    return union_per_ledger(read_ledgers(spark, data_dir), audits.posting_delays)


POSTING_DELAYS_SQL = " UNION ALL ".join(
    f"""SELECT '{spec.name}' AS ledger, date_trunc('month', {spec.date})::DATE AS activity_month,
               count(*) AS row_count, count(*) FILTER (days > 0) AS late_rows,
               coalesce(sum({spec.amount}) FILTER (days > 0), 0)::DECIMAL(18,2) AS late_amount,
               greatest(max(days), 0)::INT AS days_until_complete
        FROM (SELECT *, posted_at::DATE - last_day({spec.date}) AS days FROM card_{spec.name}) GROUP BY ALL"""
    for spec in LEDGER_SPECS
)


def table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in the typed ledgers and mart that violate not-null, unique key or foreign key constraints."""
    ledgers = read_ledgers(spark, data_dir)
    return check_ledger_constraints(ledgers).unionByName(
        check_mart_constraints(cohort_mart(ledgers))
    )


def _null_and_key_constraints_sql(table: str, spec: TableSpec, key: str) -> str:
    return f"""
    SELECT '{spec.name}', 'required_values', count(*) FROM {table} WHERE {" IS NULL OR ".join(spec.columns)} IS NULL
    UNION ALL
    SELECT '{spec.name}', 'unique_key', count(*) FROM (FROM {table} QUALIFY count(*) OVER (PARTITION BY {key}) > 1)
    """


TABLE_CONSTRAINTS_SQL = f"""{LIFECYCLE_CTES}
SELECT 'redemption' AS table_name, 'known_card' AS "constraint", count(card_id) AS violating_rows
FROM card_redemption ANTI JOIN card_issuance USING (card_id)
UNION ALL {_null_and_key_constraints_sql("card_issuance", ISSUANCE_SPEC, "card_id")}
UNION ALL {_null_and_key_constraints_sql("card_redemption", REDEMPTION_SPEC, "redemption_id")}
UNION ALL {_null_and_key_constraints_sql("mart", MART_SPEC, "cohort_month, activity_month")}
"""
