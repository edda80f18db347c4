"""Readers for a data directory that stores each input table as a Parquet file or directory named `<table>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

from unspent.ledgers import Ledgers
from unspent.schemas import (
    AMOUNT_TYPE,
    DATE,
    ISSUANCE_SPEC,
    RATE_SCHEMA,
    REDEMPTION_SPEC,
    UPLOAD_LINE_SCHEMA,
    build_schema,
)
from unspent.sources.filesystem import SharedPath

INPUT_SCHEMAS = {
    "card_issuance": ISSUANCE_SPEC.posted_schema,
    "card_redemption": REDEMPTION_SPEC.posted_schema,
    "issuance_feed": ISSUANCE_SPEC.feed_schema,
    "redemption_feed": REDEMPTION_SPEC.feed_schema,
    "issuance_updates": ISSUANCE_SPEC.update_schema,
    "redemption_updates": REDEMPTION_SPEC.update_schema,
    "ledger_csv_lines": UPLOAD_LINE_SCHEMA,
    "exchange_rates": RATE_SCHEMA,
    "card_histories": build_schema(
        ISSUANCE_SPEC.schema,
        redemptions=ArrayType(
            build_schema(redemption_date=DATE, redemption_amount=AMOUNT_TYPE)
        ),
    ),
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[table]).parquet(
        f"{data_dir}/{table}.parquet"
    )


def read_ledgers(spark: SparkSession, data_dir: str) -> Ledgers:
    """Read the typed issuance and redemption ledgers."""
    return Ledgers(
        read_table(spark, data_dir, "card_issuance"),
        read_table(spark, data_dir, "card_redemption"),
    )


def read_feeds(spark: SparkSession, data_dir: str) -> Ledgers:
    """Read both raw ledger feeds as unvalidated strings."""
    return Ledgers(
        read_table(spark, data_dir, "issuance_feed"),
        read_table(spark, data_dir, "redemption_feed"),
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files at `path` as a stream, oldest first."""
    if SharedPath(spark, path).is_file():
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream."""
    return stream_files(
        spark, f"{data_dir}/{table}.parquet", INPUT_SCHEMAS[table], files_per_batch
    )


def stream_ledgers(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> Ledgers:
    """Read both typed ledgers as streams."""
    tables = ("card_issuance", "card_redemption")
    return Ledgers(
        *(stream_table(spark, data_dir, table, files_per_batch) for table in tables)
    )
