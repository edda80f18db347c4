"""End-to-end pipeline from delivered CSV files to typed ledgers, the mart, its export and all reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from unspent.ledgers import LIFETIME_MONTHS
from unspent.plans.build import refresh_mart
from unspent.plans.export import publish_outputs
from unspent.plans.load import load_ledgers
from unspent.schemas import LEDGER_SPECS
from unspent.sources.csv_files import resolve_ledger_csv_path, write_csv_folder
from unspent.sources.filesystem import compute_fingerprint
from unspent.sources.versions import VersionedDirectory
from unspent.sources.warehouse import Warehouse


def run_pipeline(
    input_dir: str,
    warehouse: Warehouse,
    output_dir: str,
    lifetime: int = LIFETIME_MONTHS,
) -> DataFrame:
    """Run the load, build, export and report stages in order, and return the stored mart.

    Rerun to resume after an interruption. The two stages that shuffle the ledgers label their output with an
    identifier of their inputs, and are skipped if it is unchanged. The small outputs are always rewritten.
    """
    spark = warehouse.spark
    fingerprint = compute_fingerprint(
        spark,
        [resolve_ledger_csv_path(spark, input_dir, spec) for spec in LEDGER_SPECS],
    )
    load_tables = (warehouse.issuance, warehouse.redemptions, warehouse.load_report)
    if any(table.current().label != fingerprint for table in load_tables):
        load_ledgers(input_dir, warehouse, label=fingerprint)
    rejected_df = warehouse.load_report.read().filter(col("rows_loaded") == 0)
    VersionedDirectory(spark, f"{output_dir}/refused_deliveries").publish(
        lambda path: write_csv_folder(rejected_df, path)
    )

    mart = refresh_mart(warehouse, lifetime)
    publish_outputs(warehouse, output_dir)
    return mart
