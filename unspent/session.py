"""Spark session for the command line. Library functions accept any session and never reconfigure it."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    # Decimal overflow must fail the job instead of producing null.
    "spark.sql.ansi.enabled": "true",
    # Jobs repeat the same stages for each report and micro-batch, and the default codegen cache cannot hold them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression multiplies the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, use the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("unspent").config(
        map={**SPARK_CONFIG, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
