"""Helpers for running NumPy code in Spark tasks on size-bounded chunks of Arrow batches."""

import gc
import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import arrow_udf, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from unspent.llm.arrays import list_array, lengths_to_offsets, find_run_starts
from unspent.sources.filesystem import SharedPath
from unspent.sources.scratch import create_app_scratch_dir

# Chunks of this size keep a task's working arrays in the CPU cache.
CHUNK_BYTES = 1 << 18
# Per-row overhead added to each text's size, which also caps the number of rows per chunk.
ROW_BYTES = 256
ARRAY_SLICE_LENGTH = 1 << 15
PARTITIONS_PER_BRANCH = 32

_shipped_sessions = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors. No-op if already shipped or loaded from a `--py-files` archive."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    if sc in _shipped_sessions or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    path = f"{create_app_scratch_dir(spark, 'code')}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    SharedPath(spark, path).create_file(buffer.getvalue())
    sc.addPyFile(path)
    _shipped_sessions.add(sc)


def to_python_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Convert an Arrow text column to Python strings. Nulls become empty strings, and invalid UTF-8 is replaced."""
    return [
        (text or b"").decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def iter_text_chunks(texts: pa.Array, *other_columns: pa.Array) -> Iterator[tuple]:
    """Yield consecutive chunks of whole texts with matching `other_columns` slices. Oversized texts get their own chunk."""
    lengths = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    )
    starts = find_run_starts(
        lengths_to_offsets(lengths)[:-1] // CHUNK_BYTES, lengths > CHUNK_BYTES
    ).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield to_python_strings(texts[start:end]), *(
            column[start:end] for column in other_columns
        )


def iter_batch_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Apply `iter_text_chunks` to each batch. The first column must be the text column."""
    for batch in batches:
        yield from iter_text_chunks(*batch.columns)


def with_computed_columns(
    rows: DataFrame, compute: Callable[..., tuple], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in `schema` by applying `compute` to each chunk of `inputs` (default: `text`).

    Only the input columns are serialized to Python. Existing columns with the same name as an output are replaced.
    """
    ship_library(rows.sparkSession)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = [
            _to_arrow_arrays(compute(*chunk), fields)
            for chunk in iter_text_chunks(*columns)
        ]
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(result, fields=fields) for result in results]
        )

    result = arrow_udf(compute_batch, result_type)(*(inputs or ["text"]))
    return rows.withColumns({name: result[name] for name in result_type.names})


def map_batches(
    rows: DataFrame, compute: Callable[[Iterator], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `compute` to each partition's non-empty Arrow batches. It must yield tuples of columns matching `schema`."""
    ship_library(rows.sparkSession)
    fields = list(to_arrow_type(StructType.fromDDL(schema)))

    def compute_partition(batches):
        _freeze_loaded_modules()
        for columns in compute(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_arrays(
                _to_arrow_arrays(columns, fields), schema=pa.schema(fields)
            )

    return rows.mapInArrow(compute_partition, schema)


def map_groups(
    groups: GroupedData, compute: Callable[[pa.Table], tuple], schema: str
) -> DataFrame:
    """Apply `compute`, which returns a tuple of columns, to each group. Each group must fit in a task's memory."""
    ship_library(groups.session)
    fields = list(to_arrow_type(StructType.fromDDL(schema)))

    def compute_group(table):
        _freeze_loaded_modules()
        return pa.Table.from_arrays(
            _to_arrow_arrays(compute(table), fields), schema=pa.schema(fields)
        )

    return groups.applyInArrow(compute_group, schema)


def map_text_chunks(
    rows: DataFrame, compute: Callable[..., tuple], schema: str
) -> DataFrame:
    """Apply `compute` to each chunk of `rows`. The first column must be the text column."""
    return map_batches(
        rows,
        lambda batches: (compute(*chunk) for chunk in iter_batch_chunks(batches)),
        schema,
    )


def rows_to_columns(rows: list[tuple], num_columns: int) -> list:
    """Transpose rows into a list of columns. Empty input returns `num_columns` empty columns."""
    return list(zip(*rows)) or [[]] * num_columns


def sum_partition_arrays(
    rows: DataFrame,
    partial_sum: Callable[[Iterator], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Apply `partial_sum` to each partition's batches and sum the resulting arrays of the given `shape`.

    The arrays are summed slice by slice on the executors, so the driver collects one array regardless of task count.
    With many shuffle partitions, a two-level tree aggregation keeps any one task from receiving slices from all others.
    """

    def emit_slices(batches):
        values = partial_sum(batches).ravel()
        for start in range(0, len(values), ARRAY_SLICE_LENGTH):
            if (array_slice := values[start : start + ARRAY_SLICE_LENGTH]).any():
                yield [start], list_array(
                    [0, len(array_slice)], array_slice.astype(np.float32)
                )

    def sum_slices(batches):
        slices = (
            row
            for batch in batches
            for row in zip(batch["start"].to_pylist(), batch["values"])
        )
        for start, group in groupby(slices, key=lambda row: row[0]):
            slice_sum = sum(
                values.values.to_numpy().astype(np.float64) for _, values in group
            )
            yield [start], list_array([0, len(slice_sum)], slice_sum.astype(np.float32))

    def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
        return map_batches(
            df.repartition(*keys).sortWithinPartitions("start"), sum_slices, schema
        )

    schema = "start long, values array<float>"
    slices_df = map_batches(rows, emit_slices, schema)
    num_branches = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        // PARTITIONS_PER_BRANCH
    )
    if num_branches > 1:
        slices_df = sum_by_key(
            slices_df.withColumn("branch", spark_partition_id() % num_branches),
            "start",
            "branch",
        )
    collected = sum_by_key(slices_df, "start").toArrow()
    total = np.zeros(shape, np.float32)
    for start, values in zip(collected["start"].to_pylist(), collected["values"]):
        total.ravel()[start : start + len(values)] = values.values.to_numpy()
    return total


@cache
def _freeze_loaded_modules() -> None:
    """Exclude already loaded objects from the full garbage collection after each task. Runs once per worker."""
    gc.freeze()


def _to_arrow_arrays(columns: Iterable, fields: list[pa.Field]) -> list[pa.Array]:
    return [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, fields, strict=True)
    ]
