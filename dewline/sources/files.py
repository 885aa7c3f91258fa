"""File and directory operations on any file system that Spark is configured to use."""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(str(root)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._staging = f"{root}/_staging"
        self._published = set()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path for ``path``, or None if it is only accessible via Hadoop."""
        uri = self._system.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
        entries = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return sorted(entry.getPath().getName() for entry in entries)

    def touch(self, path: str) -> None:
        """Create an empty marker file if it does not exist."""
        self._system.createNewFile(self._path(path))

    def make_folder(self, directory: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(directory))

    def rename(self, src: str, dst: str) -> None:
        """Atomically rename a file or directory."""
        if not self._system.rename(self._path(src), self._path(dst)):
            raise OSError(f"Could not rename {src} to {dst}.")

    def publish_once(self, target_dir: str, write_fn: Callable[[str], None]) -> bool:
        """Atomically publish ``target_dir``. Return False if it already exists.

        ``write_fn`` writes to a staging directory, which is then renamed. Readers therefore never
        see partial output, and the target's existence proves that the write completed.
        """
        if self.exists(target_dir):
            return False
        # The underscore hides the staged files even if a concurrent run creates the target first.
        with self.temporary_folder(f"{self._staging}/_") as staging_dir:
            write_fn(staging_dir)
            self.make_folder(posixpath.dirname(target_dir))
            self.rename(staging_dir, target_dir)
        self._published.add(target_dir)
        return True

    def remove_if_own(self, directory: str) -> bool:
        """Delete ``directory`` if this instance published it; otherwise return False."""
        if directory not in self._published:
            return False
        self._published.remove(directory)
        return self._system.delete(self._path(directory), True)

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary path and delete it recursively on exit."""
        temp_dir = f"{prefix}{uuid.uuid4().hex}"
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
