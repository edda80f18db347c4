"""A merge-on-read Parquet table made of a snapshot and the change sets published after it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, split_part, struct, substring_index
from pyspark.sql.types import StructType

from unspent.sources.scratch import create_scratch_dir
from unspent.sources.versions import (
    CHANGES,
    EMPTY,
    FULL,
    MERGED,
    Version,
    VersionedDirectory,
)


class VersionedTable(VersionedDirectory):
    """A typed table with atomic commits and time travel to any version.

    With a `key`, change sets are upserts, so an update writes only the rows it changes. Without one,
    change sets are appends. Files are sorted by the columns in `order`, so that scans filtering on
    those columns can skip most of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str | None = None,
        order: Sequence[Column] = (),
    ):
        super().__init__(spark, path)
        self.name = self.path.rpartition("/")[2]
        self.schema = schema
        self.key = key
        self.order = order

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current version, or version `as_of`. Later writes do not affect the result."""
        snapshot, change_sets = self._parts(as_of)
        if not change_sets or self.key is None:
            return self._scan(snapshot + change_sets)
        unchanged_df = self._scan(snapshot).join(
            self._scan(change_sets), self.key, "left_anti"
        )
        return self._latest_rows(change_sets).unionByName(unchanged_df)

    def read_keys(
        self,
        batch_df: DataFrame,
        as_of: int | None = None,
        predicate: Column | None = None,
    ) -> DataFrame:
        """Read the rows whose key occurs in `batch_df`. If Spark can broadcast those keys, the table is not shuffled.

        `predicate` prunes the scan. It must reference only columns that are the same in all versions of a row.
        """
        snapshot, change_sets = self._parts(as_of)
        return self._latest_rows(
            snapshot + change_sets, batch_df.select(self.key).distinct(), predicate
        )

    def changes_since(self, number: int) -> DataFrame | None:
        """Return the current rows written after version `number`, or None if the table has since been overwritten."""
        newer_versions = [
            version for version in self.versions() if version.number > number
        ]
        change_sets = [version for version in newer_versions if version.kind == CHANGES]
        if {version.number for version in newer_versions} != {
            version.number for version in change_sets
        }:
            return None
        return self._latest_rows(change_sets)

    def clear(self) -> Version:
        """Truncate the table, keeping its schema."""
        return self.publish(lambda path: None, EMPTY)

    def replace(
        self, rows: DataFrame, number: int | None = None, label: str = ""
    ) -> Version:
        """Overwrite the table with `rows`."""
        return self._write(rows, FULL, number, label)

    def add(self, rows: DataFrame, number: int | None = None) -> Version:
        """Publish a change set. If the table has a key, `rows` must be unique on it."""
        return self._write(rows, CHANGES, number, "")

    def compact(self) -> None:
        """Compact any change sets into a new snapshot. The rows and version number are unchanged."""
        _, change_sets = self._parts(None)
        if change_sets and change_sets[-1].kind == CHANGES:
            self._rewrite(self.read(), FULL, change_sets[-1].number)

    def merge_since(self, start_version: int) -> None:
        """Merge the change sets from `start_version` onward into one. The rows and version number are unchanged."""
        change_sets = [
            version
            for version in self._parts(None)[1]
            if version.number >= start_version
        ]
        if len(change_sets) > 1:
            self._rewrite(
                self._latest_rows(change_sets),
                MERGED,
                change_sets[-1].number,
                str(start_version),
            )

    def superseded(self, as_of: int | None = None) -> list[Version]:
        """Return the versions not needed to read the current version, or version `as_of` and later."""
        versions = self._versions_through(as_of)
        snapshots = [version for version in versions if version.kind in (FULL, EMPTY)]
        required = {*snapshots[-1:], *self._parts(as_of)[1]}
        return [version for version in versions if version not in required]

    def _write(
        self, rows: DataFrame, kind: str, number: int | None, label: str
    ) -> Version:
        """Publish `rows`. An already published version `number` is skipped, making retries idempotent."""
        if number is not None and number <= self.current().number:
            return self.current()
        typed_df = rows.select(
            *(
                col(field.name).cast(field.dataType.simpleString())
                for field in self.schema
            )
        )
        sorted_df = (
            typed_df.sortWithinPartitions(*self.order) if self.order else typed_df
        )
        return self.publish(sorted_df.write.mode("append").parquet, kind, number, label)

    def _rewrite(
        self, rows: DataFrame, kind: str, number: int, label: str = ""
    ) -> None:
        """Republish existing rows, globally sorted by `order` so that files cover non-overlapping ranges."""
        sorted_df = rows.orderBy(*self.order) if self.order else rows
        self.publish(sorted_df.write.mode("append").parquet, kind, number, label)

    def _versions_through(self, number: int | None) -> list[Version]:
        return [
            version
            for version in self.versions()
            if number is None or version.number <= number
        ]

    def _parts(self, as_of: int | None) -> tuple[list[Version], list[Version]]:
        """Return the latest snapshot (omitted if empty) and the change sets that follow it."""
        snapshot: list[Version] = []
        change_sets: list[Version] = []
        for version in self._versions_through(as_of):
            if version.kind == CHANGES:
                change_sets.append(version)
            elif version.kind == MERGED:
                change_sets = [
                    change_set
                    for change_set in change_sets
                    if change_set.number < int(version.label)
                ] + [version]
            else:
                snapshot, change_sets = ([version] if version.kind == FULL else []), []
        return snapshot, change_sets

    def _scan(self, versions: list[Version]) -> DataFrame:
        if not versions:
            null_cols = (
                lit(None).cast(field.dataType.simpleString()).alias(field.name)
                for field in self.schema
            )
            return self.spark.range(1).select(*null_cols).filter(lit(False))
        return self.spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )

    def _latest_rows(
        self,
        versions: list[Version],
        keys_df: DataFrame | None = None,
        predicate: Column | None = None,
    ) -> DataFrame:
        """Return the latest row for each key across `versions`."""
        rows = self._scan(versions)
        columns = self.schema.fieldNames()
        needs_dedup = len(versions) > 1 and self.key is not None
        if needs_dedup:
            rows = rows.withColumn("_file", col("_metadata.file_path"))
        if predicate is not None:
            rows = rows.filter(predicate)
        if keys_df is not None:
            rows = rows.join(keys_df, self.key, "left_semi")
        if needs_dedup:
            number = substring_index(
                split_part("_file", lit("/"), lit(-2)), "_", 1
            ).cast("long")
            rows = (
                rows.groupBy(self.key)
                .agg(max_by(struct(*columns), number).alias("row"))
                .select("row.*")
            )
        return rows.select(*columns)


class KeyFilteredView(VersionedTable):
    """A read-only view of `table` that includes all rows for the keys in `batch_df` and may omit other rows.

    The snapshot is filtered to those keys once, so repeated lookups do not each scan and shuffle it.
    Change sets are read in place, including those published after version `taken_at`.
    """

    def __init__(self, table: VersionedTable, batch_df: DataFrame):
        super().__init__(table.spark, table.path, table.schema, table.key, table.order)
        self.taken_at = table.current().number
        self._narrowed: dict[Version, Version] = {}
        snapshot, _ = table._parts(self.taken_at)
        for version in snapshot:
            # Preserve the directory name, because each row's version number is parsed from it.
            path = f"{create_scratch_dir(self.spark, 'excerpt')}/{version.path.rpartition('/')[2]}"
            table.read_keys(batch_df, version.number).write.parquet(path)
            self._narrowed[version] = version._replace(path=path)

    def publish(self, *args, **kwargs) -> Version:
        raise PermissionError(
            f"An excerpt of {self.path} lacks rows, so it cannot publish a version."
        )

    def _scan(self, versions: list[Version]) -> DataFrame:
        return super()._scan(
            [self._narrowed.get(version, version) for version in versions]
        )
