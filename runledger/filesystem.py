"""File system access outside Spark's readers and writers: Hadoop on the driver, Arrow on executors."""

import re

from pyarrow import fs
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9]*):(?://(?P<host>[^/]*))?(?P<path>/.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class HadoopPath:
    """A path resolved with the same Hadoop configuration as the session's readers and writers."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(location)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every machine."""
        return self._filesystem.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._filesystem.exists(self._path)

    def matches(self) -> list[str]:
        """Expand the path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._filesystem.globStatus(self._path) or []
        ]

    def files_named(self, pattern: str) -> list[str]:
        """List the files in this directory whose names match the glob `pattern`, without recursing."""
        statuses = self._filesystem.listStatus(
            self._path, self._hadoop.GlobFilter(pattern)
        )
        return [
            status.getPath().toString()
            for status in statuses
            if not status.isDirectory()
        ]

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._filesystem.getContentSummary(self._path).getLength()

    def touch(self) -> None:
        """Create an empty file and any missing parent directories."""
        self._filesystem.createNewFile(self._path)

    def delete_on_exit(self) -> None:
        """Mark a temporary directory just created by this run for deletion when the application exits."""
        self._filesystem.deleteOnExit(self._path)


def open_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system for `location` and the path within it."""
    uri = _URI_PATTERN.fullmatch(location)
    if uri is None:
        return fs.LocalFileSystem(), location
    if uri["scheme"] == "file":
        return fs.LocalFileSystem(), uri["path"]
    scheme = _ARROW_SCHEMES.get(uri["scheme"], uri["scheme"])
    filesystem, root_path = fs.FileSystem.from_uri(f"{scheme}://{uri['host'] or ''}/")
    return filesystem, root_path.rstrip("/") + uri["path"]
