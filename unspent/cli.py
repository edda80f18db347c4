"""Cohort, balance and breakage analytics for a stored-value card program."""

import argparse
import datetime
import inspect
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from unspent import queries
from unspent.ledgers import LIFETIME_MONTHS
from unspent.operators.card_months import card_month_ledger, register_stages
from unspent.operators.constraints import enforce_constraints, check_ledger_constraints
from unspent.operators.customers import customer_rollup
from unspent.operators.frames import union_per_ledger
from unspent.operators.profiling import with_inferred_types
from unspent.operators.reports import control_totals
from unspent.plans.build import build_converted_mart, compact_warehouse, refresh_mart
from unspent.plans.close import close_months
from unspent.plans.colocate import save_bucketed_ledgers, drop_bucketed_tables
from unspent.plans.end_to_end import run_pipeline
from unspent.plans.export import export_ledgers, publish_outputs, refresh_dashboard
from unspent.plans.load import (
    audit_uploads,
    load_ledgers,
    load_with_quarantine,
    read_csv_feeds,
    store_ledgers,
)
from unspent.plans.publish import publish_database
from unspent.plans.update import store_card_history, update_warehouse
from unspent.session import build_session
from unspent.sources.csv_files import read_csv_as_strings
from unspent.sources.jdbc import URL_VARIABLE, Database, DatabaseError
from unspent.sources.parquet import read_ledgers, read_table
from unspent.sources.scratch import create_scratch_dir
from unspent.sources.warehouse import Warehouse
from unspent.streaming.catalog import JOB_NAMES, create_job

# Shared argparse definitions. Each command gets the options that match its function's parameter names.
OPTIONS = {
    "input_dir": {
        "help": "folder with issuance.csv and redemption.csv, or with issuance/ and redemption/"
    },
    "data_dir": {"help": "folder with the input tables, each called <table>.parquet"},
    "warehouse": {"help": "folder of the stored tables"},
    "output_dir": {"help": "folder to write to"},
    "mart_csv": {"help": "the exported mart"},
    "issuance_csv": {"help": "the exported issuance ledger"},
    "csv_path": {"help": "a CSV file, or a folder of files with the same header"},
    "last_month": {
        "type": datetime.date.fromisoformat,
        "help": "any day of the last month to close, as yyyy-mm-dd",
    },
    "lifetime": {"type": int, "help": "months for which a card can be used"},
    "lenient": {
        "action": "store_true",
        "help": "set bad rows aside instead of refusing their deliveries",
    },
    "name": {"help": "a name shown by list-queries"},
    "statement": {"help": "Spark SQL"},
    "job": {"choices": JOB_NAMES},
    "every": {
        "help": "keep running at this interval, such as '5 minutes', instead of stopping when caught up"
    },
    "files_per_batch": {
        "type": int,
        "help": "most files per input table in one micro-batch",
    },
}


def run(
    spark: SparkSession,
    input_dir: str,
    warehouse: str,
    output_dir: str,
    lifetime: int = LIFETIME_MONTHS,
) -> DataFrame:
    """Load CSV ledgers, build and export the mart, and write all reports. Rerun to resume."""
    mart_df = run_pipeline(input_dir, Warehouse(spark, warehouse), output_dir, lifetime)
    return control_totals(mart_df)


def load(
    spark: SparkSession, input_dir: str, warehouse: str, lenient: bool = False
) -> DataFrame:
    """Validate CSV files and overwrite the warehouse ledgers with them."""
    target = Warehouse(spark, warehouse)
    if lenient:
        load_with_quarantine(read_csv_feeds(spark, input_dir), target)
        return _count_loaded_rows(target)
    report_df = load_ledgers(input_dir, target)
    return report_df.groupBy("ledger").agg(
        *(F.sum(name).alias(name) for name in ("rows_read", "rows_bad", "rows_loaded"))
    )


def import_ledgers(
    spark: SparkSession, warehouse: str, data_dir: str | None = None
) -> DataFrame:
    """Overwrite the warehouse ledgers from a Parquet data folder, or from the SQL database if none is given."""
    ledgers = (
        read_ledgers(spark, data_dir)
        if data_dir
        else _get_database().read_ledgers(spark)
    )
    enforce_constraints(check_ledger_constraints(ledgers))
    target = Warehouse(spark, warehouse)
    store_ledgers(ledgers, target)
    return _count_loaded_rows(target)


def build(
    spark: SparkSession, warehouse: str, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Refresh the mart from the warehouse ledgers."""
    return control_totals(refresh_mart(Warehouse.existing(spark, warehouse), lifetime))


def update(
    spark: SparkSession, data_dir: str, warehouse: str, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Upsert a data folder's issuance and redemption updates into the warehouse ledgers, and refresh the mart."""
    update_dfs = (
        read_table(spark, data_dir, table)
        for table in ("issuance_updates", "redemption_updates")
    )
    return control_totals(
        update_warehouse(*update_dfs, Warehouse.existing(spark, warehouse), lifetime)
    )


def convert(
    spark: SparkSession, data_dir: str, warehouse: str, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Build and store a USD mart from the warehouse ledgers, using a data folder's exchange rates."""
    target = Warehouse.existing(spark, warehouse)
    rates_df = read_table(spark, data_dir, "exchange_rates")
    return control_totals(
        build_converted_mart(
            target.ledgers(), rates_df, target.converted_mart, lifetime
        )
    )


def close(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    last_month: datetime.date | None = None,
    lifetime: int = LIFETIME_MONTHS,
) -> DataFrame:
    """Close the open months in a data folder's ledgers and post the entries to the warehouse journal."""
    journal_df = close_months(
        read_ledgers(spark, data_dir),
        Warehouse(spark, warehouse).journal,
        last_month,
        lifetime,
    )
    return (
        journal_df.groupBy("currency", "entry")
        .agg(F.sum("amount").alias("amount"))
        .orderBy("currency", "entry")
    )


def history(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Build and store the card version history (SCD Type 2) from a data folder's cards and queued updates."""
    cards_df, updates_df = (
        read_table(spark, data_dir, table)
        for table in ("card_issuance", "issuance_updates")
    )
    return (
        store_card_history(
            cards_df, updates_df, Warehouse(spark, warehouse).card_history
        )
        .groupBy("is_current")
        .count()
    )


def check_uploads(spark: SparkSession, data_dir: str, warehouse: str) -> DataFrame:
    """Validate a data folder's raw uploads, store the invalid lines, and show the rejected files."""
    lines_df = read_table(spark, data_dir, "ledger_csv_lines")
    return audit_uploads(lines_df, Warehouse(spark, warehouse).upload_faults).filter(
        ~col("accepted")
    )


def infer_types(spark: SparkSession, csv_path: str, output_dir: str) -> None:
    """Convert CSV files with an unknown schema to a new Parquet folder, inferring date and numeric types."""
    with_inferred_types(read_csv_as_strings(spark, csv_path)).write.parquet(output_dir)


def balances(
    spark: SparkSession,
    warehouse: str,
    output_dir: str,
    lifetime: int = LIFETIME_MONTHS,
) -> None:
    """Write monthly card balances and customer balances as Parquet, shuffling by card only once."""
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table_prefix = f"balances_{uuid.uuid4().hex}"
    ledgers = Warehouse.existing(spark, warehouse).ledgers()
    bucketed_ledgers = save_bucketed_ledgers(
        ledgers, table_prefix, create_scratch_dir(spark, "colocated"), num_buckets
    )
    try:
        for transform in (card_month_ledger, customer_rollup):
            transform(bucketed_ledgers, lifetime).write.parquet(
                f"{output_dir}/{transform.__name__}"
            )
    finally:
        drop_bucketed_tables(spark, table_prefix)


def report(spark: SparkSession, warehouse: str, output_dir: str) -> None:
    """Refresh the mart if it is stale, then export it, its five reports and the four dashboard datasets as CSV."""
    publish_outputs(Warehouse.existing(spark, warehouse), output_dir)


def dashboard(
    spark: SparkSession, mart_csv: str, issuance_csv: str, output_dir: str
) -> DataFrame:
    """Write the four dashboard datasets from CSV exports."""
    return refresh_dashboard(spark, mart_csv, issuance_csv, output_dir)


def export(spark: SparkSession, warehouse: str, output_dir: str | None = None) -> None:
    """Export the warehouse ledgers as CSV, or to the SQL database if no output folder is given."""
    ledgers = Warehouse.existing(spark, warehouse).ledgers()
    if output_dir:
        print(export_ledgers(ledgers, output_dir))
    else:
        _get_database().write_ledgers(ledgers)


def publish(
    spark: SparkSession, warehouse: str, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Publish the warehouse ledgers and their mart to the SQL database, enforcing primary and foreign keys."""
    source = Warehouse.existing(spark, warehouse)
    return publish_database(
        source.ledgers(), _get_database(), source.publication_refusals, lifetime
    )


def compact(spark: SparkSession, warehouse: str) -> None:
    """Compact each warehouse table's change sets into a snapshot, and list the obsolete folders."""
    for folder in compact_warehouse(Warehouse.existing(spark, warehouse)):
        print(folder)


def sql(
    spark: SparkSession, warehouse: str, statement: str, lifetime: int = LIFETIME_MONTHS
) -> DataFrame:
    """Run SQL against the warehouse tables and the intermediate build stages."""
    source = Warehouse.existing(spark, warehouse)
    source.register_views()
    register_stages(source.ledgers(), lifetime)
    return spark.sql(statement)


def stream(
    spark: SparkSession,
    job: str,
    data_dir: str,
    output_dir: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Run a streaming job that updates its tables from new files in a data folder."""
    streaming_job, source_df = create_job(
        job, spark, data_dir, output_dir, files_per_batch
    )
    streaming_job.start(source_df, every).awaitTermination()
    return streaming_job.result()


def query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame | None:
    """Run a built-in query, and show its result or write it to a new Parquet folder."""
    query_catalog = queries.catalog()
    if name not in query_catalog:
        raise SystemExit(
            f"There is no query called {name}. list-queries shows them all."
        )
    result_df = query_catalog[name](spark, data_dir)
    return result_df.write.parquet(output_dir) if output_dir else result_df


def list_queries() -> None:
    """List the built-in queries."""
    for name, query_fn in sorted(queries.catalog().items()):
        print(f"{name}: {inspect.getdoc(query_fn)}")


COMMANDS = (
    run,
    load,
    import_ledgers,
    build,
    update,
    convert,
    close,
    history,
    check_uploads,
    infer_types,
    balances,
    report,
    dashboard,
    export,
    publish,
    compact,
    sql,
    stream,
    query,
    list_queries,
)


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    max_rows = options.pop("rows")
    if "spark" in inspect.signature(command).parameters:
        options["spark"] = build_session(master)
    try:
        result_df = command(**options)
    except (AnalysisException, DatabaseError, FileNotFoundError, ValueError) as error:
        raise SystemExit(f"unspent: {str(error).splitlines()[0]}") from error
    if result_df is not None:
        result_df.show(max_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="unspent", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit has not set it"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name, parameter in inspect.signature(command).parameters.items():
            if parameter.default is not parameter.empty:
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=parameter.default,
                    **OPTIONS[name],
                )
            elif name != "spark":
                subparser.add_argument(name, **OPTIONS[name])
    return parser


def _get_database() -> Database:
    database = Database.from_environment()
    if database is None:
        raise DatabaseError(f"Name a folder, or a database in {URL_VARIABLE}.")
    return database


def _count_loaded_rows(warehouse: Warehouse) -> DataFrame:
    return union_per_ledger(
        warehouse.ledgers(), lambda df, _: df.agg(count("*").alias("rows_loaded"))
    )
