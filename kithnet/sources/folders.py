"""Output directories and their commit protocol, on any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

from kithnet.errors import IncompleteOutputError, OutputExistsError

SUCCESS_MARKER = "_SUCCESS"


class Folder:
    """A path accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.path: str = self._path.toString()

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def hidden_sibling(self, suffix: str) -> TempFolder:
        """Return a unique sibling path that is hidden from readers of the parent directory."""
        parent, name = self.path.rsplit("/", 1)
        return TempFolder(self.spark, parent, f"_{name}.{suffix}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_complete(self) -> bool:
        return self._fs.exists(self._new_path(self._path, SUCCESS_MARKER))

    def child_names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path doesn't exist."""
        statuses = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def require_absent(self) -> None:
        if self.exists():
            raise OutputExistsError(f"{self.path} already exists")

    def require_complete(self) -> None:
        if not self.is_complete():
            raise IncompleteOutputError(
                f"{self.path} is missing or was not written to the end"
            )

    def mark_complete(self) -> None:
        if not self.is_complete():
            self._fs.create(self._new_path(self._path, SUCCESS_MARKER)).close()

    def move_to(self, target: Folder) -> None:
        target.require_absent()
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"can't move {self.path} to {target.path}")

    def create(self) -> None:
        self._fs.mkdirs(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file at this path, failing if the path already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()


class TempFolder(Folder):
    """A randomly named temporary path. Only these paths, owned by the current run, can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{unique_name(label)}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_marker(self) -> None:
        self._fs.delete(self._new_path(self._path, SUCCESS_MARKER), False)

    def create_until_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        self.create()
        self._fs.deleteOnExit(self._path)


def unique_name(label: str) -> str:
    return f"{label}-{uuid4().hex[:16]}"


@contextmanager
def publish_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path to write to, and commit it to ``path`` on success.

    Fails before any work is done if ``path`` exists. The success marker is written after the
    rename, so an interrupted run never appears complete, even if directory renames aren't atomic.
    """
    target = Folder(spark, path)
    target.require_absent()
    staging_dir = target.hidden_sibling("draft")
    try:
        yield staging_dir.path
        staging_dir.remove_marker()
        staging_dir.move_to(target)
    except Exception:
        staging_dir.remove()
        raise
    target.mark_complete()
