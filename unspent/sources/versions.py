"""Atomic dataset replacement, so readers never see missing or partially written data.

Each version is written to its own directory and committed by creating an empty marker file of the same name
in `_published`. If a job fails before the commit, the previous version stays current. Superseded directories
are retained for in-flight readers. Only one job at a time may publish to a location.
"""

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from unspent.sources.filesystem import SharedPath

# Version kinds: a full snapshot, inserted or updated rows only, merged change sets (from the version in its label
# through its own number), or no data.
FULL = "full"
CHANGES = "changes"
MERGED = "merged"
EMPTY = "empty"


class Version(NamedTuple):
    """A published version. `label` is set by the writer to record what it was built from."""

    number: int
    kind: str
    label: str
    path: str


class VersionedDirectory:
    """A dataset directory that resolves to its latest published version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._published_here: dict[Version, list[SharedPath]] = {}

    def versions(self) -> list[Version]:
        """List all published versions, oldest first."""
        published = []
        for name in SharedPath(self.spark, f"{self.path}/_published").names():
            number, kind, label, _ = name.split("_")
            published.append(Version(int(number), kind, label, f"{self.path}/{name}"))
        return published

    def current(self) -> Version:
        """Return the latest version, or an empty version 0 if none has been published."""
        return max(self.versions(), default=Version(0, EMPTY, "", self.path))

    def publish(
        self,
        write_fn: Callable[[str], None],
        kind: str = FULL,
        number: int | None = None,
        label: str = "",
    ) -> Version:
        """Call `write_fn` to populate a new directory, then commit it as version `number` (default: the next one)."""
        if "_" in label or "/" in label:
            raise ValueError(f"A version label holds neither '_' nor '/': {label!r}")
        existing_versions = self.versions()
        if number is None:
            number = (
                max((version.number for version in existing_versions), default=0) + 1
            )
        name = f"{number:010d}_{kind}_{label}_{uuid.uuid4().hex[:8]}"
        version = Version(number, kind, label, f"{self.path}/{name}")
        version_dir, marker = (
            SharedPath(self.spark, path)
            for path in (version.path, f"{self.path}/_published/{name}")
        )
        version_dir.create_folder()
        try:
            write_fn(version.path)
            if any(
                other.number == number and other not in existing_versions
                for other in self.versions()
            ):
                raise RuntimeError(
                    f"Another job published version {number} of {self.path} in the meantime."
                )
        except Exception:
            version_dir.discard()
            raise
        marker.create_file()
        self._published_here[version] = [marker, version_dir]
        return version

    def discard_own(self, versions: list[Version]) -> None:
        """Delete any of `versions` that this instance published. Versions from earlier runs are never deleted."""
        for version in versions:
            for path in self._published_here.pop(version, []):
                path.discard()
