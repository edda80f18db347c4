"""Materialize intermediate results on the cluster's shared storage so they survive executor loss."""

import gc
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager, suppress
from contextvars import ContextVar
from functools import reduce

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from unspent.sources.filesystem import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        checkpoint_dir = f"{tempfile.gettempdir()}/unspent-{uuid.uuid4().hex}"
        SharedPath(spark, checkpoint_dir).create_folder(until_exit=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch directory, deleted when the enclosing `scratch_scope` (or else the application) exits."""
    return _create_temp_dir(spark, purpose, _current_scope.get())


def create_app_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a shared scratch directory that is kept until application exit, regardless of the current scope."""
    return _create_temp_dir(spark, purpose, None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block on exit. Intended for long-running applications."""
    with ExitStack() as scope:
        scope.callback(_current_scope.reset, _current_scope.set(scope))
        yield


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize `df` to Parquet, enabling column pruning and accurate size statistics for joins."""
    return _materialize_to_parquet(df, create_scratch_dir(df.sparkSession, purpose))


def materialize_bucketed(
    df: DataFrame, key: str, num_buckets: int, purpose: str
) -> DataFrame:
    """Materialize `df` to Parquet bucketed by `key`, so joins and windows on that key avoid a shuffle."""
    spark = df.sparkSession
    table_name = f"unspent_{uuid.uuid4().hex}"
    num_buckets = min(
        num_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer.saveAsTable(
        table_name, format="parquet", path=f"{create_scratch_dir(spark, purpose)}/rows"
    )
    # Bucketing metadata comes only from the catalog. The DataFrame retains it, so the entry can be dropped right away.
    bucketed_df = spark.table(table_name)
    spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table_name})
    return bucketed_df


@contextmanager
def interim_table(
    spark: SparkSession, build: Callable[[], DataFrame], purpose: str
) -> Iterator[DataFrame]:
    """Materialize the result of `build` until the block exits. Its intermediate files are deleted immediately."""
    with ExitStack() as cleanup_stack:
        temp_dir = _create_temp_dir(spark, purpose, cleanup_stack)
        with scratch_scope():
            df = _materialize_to_parquet(build(), temp_dir)
        cleanup_shuffle_files(spark)
        yield df


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a small aggregate so it is computed once, without the overhead of writing a table."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of unreferenced shuffle files, which Spark detects only through garbage collection."""
    # The last query stays referenced until another one runs and the listeners have processed its end event.
    spark.range(1, numPartitions=1).collect()
    with suppress(Py4JError):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def in_waves(
    rows_of_wave: Callable[[int], DataFrame], waves: int, purpose: str
) -> DataFrame:
    """Union all waves. Multiple waves are materialized sequentially, so only one at a time has shuffle files on disk."""
    if waves == 1:
        return rows_of_wave(0)
    wave_dfs = []
    for wave in range(waves):
        wave_dfs.append(materialize(rows_of_wave(wave), purpose))
        cleanup_shuffle_files(wave_dfs[-1].sparkSession)
    return reduce(DataFrame.union, wave_dfs)


def _materialize_to_parquet(df: DataFrame, output_dir: str) -> DataFrame:
    path = f"{output_dir}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _create_temp_dir(spark: SparkSession, purpose: str, scope: ExitStack | None) -> str:
    path = f"{shared_folder(spark).rstrip('/')}/unspent-{purpose}-{uuid.uuid4().hex}"
    temp_dir = SharedPath(spark, path)
    temp_dir.create_folder(until_exit=scope is None)
    if scope is not None:
        scope.callback(temp_dir.discard)
    return path
