"""Queries that build, write and export the cohort mart."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
)

from unspent.operators import mart, reports
from unspent.operators.frames import union_all
from unspent.operators.mart import cast_to_reporting_types
from unspent.plans.build import build_converted_mart, build_mart, refresh_mart
from unspent.plans.close import close_months
from unspent.plans.export import export_mart
from unspent.plans.load import store_ledgers
from unspent.queries.lifecycle_sql import LIFECYCLE_CTES, MART_COLUMNS
from unspent.schemas import MART_SPEC
from unspent.sources.csv_files import read_csv_table
from unspent.sources.parquet import read_ledgers, read_table
from unspent.sources.scratch import create_scratch_dir
from unspent.sources.warehouse import Warehouse


def _build_stored_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_mart(read_ledgers(spark, data_dir), Warehouse.temporary(spark).mart)


def cohort_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the monthly cohort fact table, and return the stored rows."""
    return cast_to_reporting_types(_build_stored_mart(spark, data_dir))


COHORT_MART_SQL = f"{LIFECYCLE_CTES} SELECT * FROM mart"


def cohort_mart_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart grouped by currency so that amounts are never summed across currencies."""
    return cast_to_reporting_types(
        mart.cohort_mart(read_ledgers(spark, data_dir), by=["currency"])
    )


COHORT_MART_BY_CURRENCY_SQL = (
    f"{LIFECYCLE_CTES} SELECT currency, {MART_COLUMNS} FROM card_months GROUP BY ALL"
)


def cohort_mart_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the mart in USD, using the exchange rate as of each card's issuance month."""
    rates = read_table(spark, data_dir, "exchange_rates")
    return build_converted_mart(
        read_ledgers(spark, data_dir), rates, Warehouse.temporary(spark).converted_mart
    )


COHORT_MART_CONVERTED_SQL = f"""{LIFECYCLE_CTES},
rated AS (
    SELECT *, if(currency = 'USD', 1, (
        SELECT usd_rate FROM exchange_rates r
        WHERE r.currency = m.currency AND usd_rate > 0 AND rate_month <= cohort_month
        ORDER BY rate_month DESC, rate_id DESC LIMIT 1
    ))::DECIMAL(20,6) AS rate
    FROM card_months m
)
SELECT cohort_month, activity_month, age AS months_since_issuance, count(*) AS cards_issued_in_cohort,
       count(*) - count(rate) AS unconverted_cards,
       round(coalesce(sum(issued_amount * rate), 0), 2)::DECIMAL(18,2) AS cohort_issued_amount,
       round(coalesce(sum(flow * rate), 0), 2)::DECIMAL(18,2) AS redeemed_amount_this_month,
       round(coalesce(sum(redeemed * rate), 0), 2)::DECIMAL(18,2) AS cumulative_redeemed_amount,
       (cohort_issued_amount - cumulative_redeemed_amount)::DECIMAL(18,2) AS remaining_balance,
       age = 23 AS is_expired, if(age = 23, remaining_balance, 0)::DECIMAL(18,2) AS breakage_amount
FROM rated GROUP BY cohort_month, activity_month, age
"""


def month_end_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the card-level journal for every month-end close, booking late-arriving rows in their posting month."""
    return close_months(
        read_ledgers(spark, data_dir), Warehouse.temporary(spark).journal
    )


MONTH_END_JOURNAL_SQL = """
WITH cards AS (SELECT *, date_trunc('month', greatest(issuance_date, posted_at))::DATE AS booked FROM card_issuance),
uses AS (SELECT *, date_trunc('month', greatest(redemption_date, posted_at))::DATE AS booked FROM card_redemption),
last_close AS (SELECT greatest((SELECT max(booked) FROM cards), (SELECT max(booked) FROM uses))),
closes AS (
    SELECT *, unnest(generate_series(booked, (FROM last_close), INTERVAL 1 MONTH))::DATE AS close_month
    FROM cards WHERE status = 'ACTIVE'
),
totals AS (
    SELECT c.card_id, currency, close_month, issued_amount, date_diff('month', issuance_date, close_month) AS age,
           coalesce(sum(redemption_amount), 0) AS net
    FROM closes c LEFT JOIN uses u ON u.card_id = c.card_id AND u.booked <= close_month
         AND date_diff('month', issuance_date, redemption_date) BETWEEN 0 AND 23
    GROUP BY ALL
),
figures AS (
    SELECT *, unnest(['issued', 'redeemed', 'breakage']) AS entry,
           unnest([issued_amount, redeemed, if(age >= 23, issued_amount - redeemed, 0)]) AS figure
    FROM (SELECT *, least(greatest(net, 0), issued_amount) AS redeemed FROM totals)
)
SELECT card_id, close_month, entry, currency,
       (figure - lag(figure, 1, 0) OVER (PARTITION BY card_id, entry ORDER BY close_month))::DECIMAL(18,2) AS amount
FROM figures QUALIFY amount <> 0
"""


def build_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the mart, and return its control totals."""
    return reports.control_totals(_build_stored_mart(spark, data_dir))


BUILD_SUMMARY_SQL = f"""{LIFECYCLE_CTES}
SELECT (SELECT count(*) FROM mart) AS row_count,
       sum(issued_amount)::DECIMAL(18,2) AS total_issued, sum(breakage)::DECIMAL(18,2) AS total_breakage
FROM card_months WHERE is_latest
"""


def export_mart_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, export it as a single sorted CSV file, and return the numbered lines without the header."""
    path = export_mart(
        _build_stored_mart(spark, data_dir), create_scratch_dir(spark, "export")
    )
    file_order_window = Window.partitionBy("file_path").orderBy(
        "file_block_start", "position"
    )
    return (
        spark.read.text(path)
        .select(
            "_metadata.*",
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )
        .select(
            (row_number().over(file_order_window) - 1).cast("long").alias("line_no"),
            "line",
        )
        .filter(col("line_no") > 0)
    )


EXPORT_MART_CSV_SQL = f"""{LIFECYCLE_CTES}
SELECT row_number() OVER (ORDER BY cohort_month, activity_month) AS line_no,
       concat_ws(',', {", ".join(MART_SPEC.columns)}) AS line
FROM mart
"""


def scan_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mart to CSV and read it back with the declared schema, as a downstream consumer would."""
    path = export_mart(
        _build_stored_mart(spark, data_dir), create_scratch_dir(spark, "export")
    )
    return cast_to_reporting_types(read_csv_table(spark, path, MART_SPEC))


SCAN_MART_SQL = COHORT_MART_SQL


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a warehouse from the typed ledgers, and return row counts for both ledgers and the empty mart."""
    warehouse = Warehouse.temporary(spark)
    store_ledgers(read_ledgers(spark, data_dir), warehouse)
    return union_all(
        table.read().agg(
            lit(table.name).alias("table_name"), count("*").alias("row_count")
        )
        for table in (warehouse.issuance, warehouse.redemptions, warehouse.mart)
    )


CREATE_TABLES_SQL = """
SELECT 'issuance' AS table_name, count(*) AS row_count FROM card_issuance
UNION ALL SELECT 'redemption', count(*) FROM card_redemption
UNION ALL SELECT 'cohort_mart', 0
"""


def overwrite_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a warehouse from the typed ledgers, and overwrite its empty mart with a full refresh."""
    warehouse = Warehouse.temporary(spark)
    store_ledgers(read_ledgers(spark, data_dir), warehouse)
    return cast_to_reporting_types(refresh_mart(warehouse))


OVERWRITE_MART_SQL = COHORT_MART_SQL
