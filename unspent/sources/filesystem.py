"""File operations missing from the DataFrame API, for any file system Spark is configured to use."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64


class SharedPath:
    """A path on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._hadoop.Path(path)
        self._fs = self._path.getFileSystem(self._conf)
        self._is_own = False

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self._fs.isDirectory(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def hidden_data(self) -> list[str]:
        """List hidden paths (`_` or `.` prefix) at or below this path that Spark skips but that may contain data.

        Empty files, `_SUCCESS` markers and checksum files are excluded.
        """
        pattern = re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", self._path.toString())
        hidden = (
            [self._fs.getFileStatus(self._path)]
            if self.is_file() and self._path.getName()[0] in "_."
            else []
        )
        while self._fs.globStatus(self._hadoop.Path(f"{pattern}/*")):
            hidden += self._fs.globStatus(self._hadoop.Path(f"{pattern}/[_.]*"))
            pattern += "/[^_.]*"
        paths = (
            status.getPath().toString()
            for status in hidden
            if status.isDirectory() or status.getLen()
        )
        return [path for path in paths if not path.endswith((".crc", "/_SUCCESS"))]

    def create_file(self, content: bytes = b"") -> None:
        """Create this file, failing if it already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(content)
        self._is_own = True

    def create_folder(self, until_exit: bool = False) -> None:
        """Create this directory, failing if it already exists. With `until_exit`, delete it on application exit."""
        if self._fs.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._fs.mkdirs(self._path)
        self._is_own = True
        if until_exit:
            self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete this path recursively. Raise `PermissionError` unless this instance created it."""
        if not self._is_own:
            raise PermissionError(
                f"{self._path.toString()} was not created by this job."
            )
        self._fs.delete(self._path, True)

    def publish_as(self, target: str) -> None:
        """Atomically rename this file to `target`, overwriting an existing file but never a directory."""
        destination = self._hadoop.Path(target)
        if self._fs.isDirectory(destination):
            raise IsADirectoryError(target)
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._conf)
        context.rename(
            self._fs.makeQualified(self._path),
            self._fs.makeQualified(destination),
            options,
        )


def compute_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash file metadata at or below `paths` to detect added, removed or rewritten files without opening them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    hidden_paths = "\n".join(
        name for path in paths for name in SharedPath(spark, path).hidden_data()
    )
    visible_hash = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files_df.agg(F.hex(xxhash64(visible_hash, lit(hidden_paths)))).first()[0]


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new hidden directory under `parent` for staging files before publishing. Delete it on exit."""
    staging_path = f"{parent}/_staging-{uuid.uuid4().hex}"
    staging_dir = SharedPath(spark, staging_path)
    staging_dir.create_folder()
    try:
        yield staging_path
    finally:
        staging_dir.discard()
