"""CSV exports of the mart, its reports, the dashboard datasets and the ledgers for downstream tools."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from unspent.functions.months import format_month
from unspent.ledgers import Ledgers
from unspent.operators import dashboard, reports
from unspent.operators.constraints import (
    enforce_constraints,
    check_mart_constraints,
    required_values,
)
from unspent.operators.ordering import ascending
from unspent.plans.build import get_or_refresh_mart
from unspent.plans.concurrency import map_concurrently
from unspent.schemas import ISSUANCE_SPEC, LEDGER_SPECS, MART_SPEC, MART_KEY
from unspent.sources.csv_files import (
    resolve_ledger_csv_path,
    read_csv_table,
    write_csv_file,
    write_csv_folder,
)
from unspent.sources.scratch import checkpoint, materialize
from unspent.sources.versions import VersionedDirectory
from unspent.sources.warehouse import Warehouse


def export_mart(mart: DataFrame, output_dir: str) -> str:
    """Write the mart as `cohort_mart.csv`, by cohort and then activity month, and return the file's path."""
    path = f"{output_dir}/{MART_SPEC.name}.csv"
    write_csv_file(ascending(mart.select(*MART_SPEC.columns), *MART_KEY), path)
    return path


def export_ledgers(ledgers: Ledgers, output_dir: str) -> str:
    """Export both ledgers and return the directory containing `issuance/` and `redemption/`.

    Both replace the previous export atomically, so a loader reading `output_dir` never sees
    cards from one export with transactions from another.
    """
    spark = ledgers.issuance.sparkSession
    export_dfs = [df.select(*spec.columns) for df, spec in zip(ledgers, LEDGER_SPECS)]

    def write_ledgers(version_dir: str) -> None:
        map_concurrently(
            spark,
            write_csv_folder,
            export_dfs,
            (f"{version_dir}/{spec.name}" for spec in LEDGER_SPECS),
        )

    return VersionedDirectory(spark, output_dir).publish(write_ledgers).path


def write_reports(mart: DataFrame, output_dir: str) -> None:
    """Write the five standard reports for a stored mart, one CSV file each."""
    standard_reports = {
        "lifecycle_summary": reports.lifecycle_summary(mart),
        "redemption_curve": reports.redemption_curve(mart),
        "breakage_by_cohort": reports.breakage_by_cohort(mart),
        "slowest_cohorts": reports.slowest_cohorts(mart),
        "redemption_velocity": reports.redemption_velocity(mart),
    }
    _write_csv_files(mart.sparkSession, standard_reports, output_dir)


def write_dashboard(mart: DataFrame, issuance: DataFrame, output_dir: str) -> DataFrame:
    """Write the four dashboard datasets, one CSV file each, and return the KPI tiles."""
    kpis = dashboard.kpi_summary(mart)
    datasets = {
        "kpi_summary": kpis,
        "cohort_triangle": dashboard.cohort_triangle(mart).withColumn(
            "cohort_month", format_month("cohort_month")
        ),
        "breakage_trend": dashboard.breakage_trend(mart),
        "currency_breakdown": dashboard.currency_breakdown(issuance),
    }
    _write_csv_files(mart.sparkSession, datasets, output_dir)
    return dashboard.kpi_tiles(kpis)


def publish_outputs(warehouse: Warehouse, output_dir: str) -> None:
    """Write the mart export, `reports/` and `dashboard/` to `output_dir`, refreshing the mart first if it is stale."""
    mart = get_or_refresh_mart(warehouse)
    export_mart(mart, output_dir)
    write_reports(mart, f"{output_dir}/reports")
    write_dashboard(mart, warehouse.issuance.read(), f"{output_dir}/dashboard")


def refresh_dashboard(
    spark: SparkSession, mart_csv: str, issuance_csv: str, output_dir: str
) -> DataFrame:
    """Run `write_dashboard` from the CSV exports, for teams without warehouse access.

    `issuance_csv` is a file, a directory of files, or the target of `export_ledgers`. If either export has a malformed
    row, or the mart has a duplicate row, nothing is written and the existing datasets are kept.
    """
    if VersionedDirectory(spark, issuance_csv).versions():
        issuance_csv = resolve_ledger_csv_path(spark, issuance_csv, ISSUANCE_SPEC)
    mart = checkpoint(read_csv_table(spark, mart_csv, MART_SPEC))
    enforce_constraints(check_mart_constraints(mart))
    issuance = materialize(
        read_csv_table(spark, issuance_csv, ISSUANCE_SPEC), "exported-cards"
    )
    enforce_constraints(required_values(issuance, ISSUANCE_SPEC.name))
    return write_dashboard(mart, issuance, output_dir)


def _write_csv_files(
    spark: SparkSession, datasets: Mapping[str, DataFrame], output_dir: str
) -> None:
    map_concurrently(
        spark,
        write_csv_file,
        datasets.values(),
        (f"{output_dir}/{name}.csv" for name in datasets),
    )
