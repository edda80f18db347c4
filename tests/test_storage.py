"""Tests for versioned tables, scratch directories and the monthly partition layout."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.samples import EXAMPLE_CARDS, EXAMPLE_REDEMPTIONS
from tests.support import (
    day,
    make_dataframe,
    make_ledgers,
    get_physical_plan,
    collect_rows,
)
from unspent.schemas import LONG, REDEMPTION_SPEC, TEXT, build_schema
from unspent.sources.filesystem import SharedPath
from unspent.sources.layout import MonthlyPartitionLayout
from unspent.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    create_scratch_dir,
    scratch_scope,
    shared_folder,
)
from unspent.sources.table import VersionedTable

SCHEMA = build_schema(key=TEXT, value=LONG)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "a table"), SCHEMA, "key")


@pytest.fixture
def rows(spark):
    return lambda **values: make_dataframe(spark, SCHEMA, values.items())


def test_table_starts_empty_with_schema_and_can_be_cleared(table, rows):
    assert (table.read().dtypes, table.read().count()) == (
        [("key", "string"), ("value", "bigint")],
        0,
    )
    table.replace(rows(a=1))
    table.clear()
    assert table.read().count() == 0


def test_change_sets_upsert_by_key_and_preserve_history(table, rows):
    table.replace(rows(a=1, b=1))
    table.add(rows(b=2, c=2))
    table.add(rows(c=3))
    assert collect_rows(table.read()) == [("a", 1), ("b", 2), ("c", 3)]
    assert collect_rows(table.read(as_of=2)) == [("a", 1), ("b", 2), ("c", 2)]
    assert collect_rows(table.changes_since(1)) == [("b", 2), ("c", 3)]
    assert table.changes_since(0) is None
    assert collect_rows(table.read_keys(rows(a=0, c=0, d=0))) == [("a", 1), ("c", 3)]


def test_compaction_preserves_rows_and_history(table, rows):
    table.replace(rows(a=1, b=1))
    table.add(rows(b=2))
    table.compact()
    assert "Join" not in get_physical_plan(table.read())
    table.add(rows(c=3))
    assert collect_rows(table.read()) == [("a", 1), ("b", 2), ("c", 3)]
    assert collect_rows(table.changes_since(1)) == [("b", 2), ("c", 3)]


@pytest.mark.parametrize("key", ["key", None])
def test_merge_rewrites_only_recent_change_sets(spark, tmp_path, rows, key):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, key, order=[col("key")])
    for changes_df in (rows(a=1, b=1), rows(b=2, c=2), rows(c=3)):
        table.add(changes_df)
    expected = collect_rows(table.read())
    table.merge_since(2)
    assert collect_rows(table.read()) == expected
    assert [version.number for version in table.superseded()] == [2, 3]
    assert {
        row[0] for row in collect_rows(spark.read.parquet(table.current().path))
    } == {"b", "c"}


def test_failed_write_preserves_previous_version(spark, table, rows):
    table.replace(rows(a=1))
    failing_expr = when(col("id") == 7, raise_error("stopped")).otherwise(col("id"))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(8).select(col("id").alias("key"), failing_expr.alias("value"))
        )
    assert collect_rows(table.read()) == [("a", 1)]


def test_conflicting_concurrent_write_is_rejected(spark, table, rows):
    concurrent_writer = VersionedTable(spark, table.path, SCHEMA, "key")
    with pytest.raises(RuntimeError, match="Another job"):
        table.publish(lambda path: concurrent_writer.replace(rows(a=2)))
    assert collect_rows(table.read()) == [("a", 2)]


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows(a=1))
    snapshot_df = table.read()
    table.replace(rows(a=2))
    assert collect_rows(snapshot_df) == [("a", 1)]


def test_write_with_explicit_version_is_idempotent(spark, tmp_path, rows):
    log_table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for version_number in (1, 1, 2, 1):
        log_table.add(rows(a=version_number), version_number)
    assert collect_rows(log_table.read()) == [("a", 1), ("a", 2)]


def test_materialize_writes_to_shared_directory(spark, rows):
    assert all(
        shared_folder(spark) in path
        for path in materialize(rows(a=1), "test").inputFiles()
    )


def test_scratch_directories_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        scoped_dir = create_scratch_dir(spark, "test")
    unscoped_dir = create_scratch_dir(spark, "test")
    remaining_names = SharedPath(spark, shared_folder(spark)).names()
    assert [
        Path(directory).name in remaining_names
        for directory in (scoped_dir, unscoped_dir)
    ] == [False, True]


def test_cluster_requires_configured_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        shared_folder(cluster_session)


def test_create_and_discard_reject_preexisting_directory(spark, tmp_path):
    existing_dir = SharedPath(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        existing_dir.create_folder(until_exit=True)
    with pytest.raises(PermissionError):
        existing_dir.discard()


def test_discard_own_deletes_only_versions_from_same_run(spark, table, rows):
    earlier_run_version = table.replace(rows(a=1))
    later_run = VersionedTable(spark, table.path, SCHEMA, "key")
    owned = later_run.replace(rows(a=2))
    current = later_run.replace(rows(a=3))
    assert later_run.superseded() == [earlier_run_version, owned]
    later_run.discard_own(later_run.superseded())
    assert table.versions() == [earlier_run_version, current]
    assert [
        Path(version.path).exists() for version in (earlier_run_version, owned, current)
    ] == [True, False, True]


def test_layout_sorts_within_files_and_prunes_month_partitions(spark, tmp_path):
    layout = MonthlyPartitionLayout(spark, str(tmp_path), REDEMPTION_SPEC)
    layout.write(make_ledgers(spark, [], [("OLD", "C01", "2022-03-09", 1)]).redemptions)
    layout.write(make_ledgers(spark, EXAMPLE_CARDS, EXAMPLE_REDEMPTIONS).redemptions)
    assert [row[0] for row in collect_rows(layout.find("C08"))] == ["C08-R1", "C08-R2"]

    for path in Path(layout.folder.current().path).glob("ledger_month=*/*.parquet"):
        card_ids = pq.ParquetFile(path).read()["card_id"].to_pylist()
        assert card_ids == sorted(card_ids)
        if path.parent.name != "ledger_month=2022-03-01":
            path.write_bytes(
                b"damaged on purpose, so that reading this file would fail"
            )
    assert [
        row[0]
        for row in collect_rows(layout.between(day("2022-03-02"), day("2022-03-31")))
    ] == ["C01-R1", "C09-R2"]
