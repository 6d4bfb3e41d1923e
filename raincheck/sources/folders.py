"""Folder operations that the DataFrame API lacks, for any file system the session can access."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, as it appears at the start of Spark's ``_metadata.file_path``."""
        qualified = self._files.makeQualified(self._as_path(self.path)).toString()
        return self._as_path(qualified).toUri().toString()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._as_path(self.path))

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its path and delete it recursively on exit."""
        temp_path = f"{self.path}/work-{uuid4().hex}"
        self._files.mkdirs(self._as_path(temp_path))
        try:
            yield temp_path
        finally:
            self._files.delete(self._as_path(temp_path), True)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = (
            self._files.globStatus(
                self._as_path(f"{literal_path(self.path)}/{pattern}")
            )
            or []
        )
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def hidden_folders(self) -> list[str]:
        """Recursively list the relative paths of hidden subfolders, whose names start with ``_`` or ``.``.

        Spark's output (``folder=*``) and staging (``_temporary``) directories are skipped.
        """
        hidden_paths = []
        stack = [""] if self._files.exists(self._as_path(self.path)) else []
        while stack:
            parent = stack.pop()
            for entry in self._files.listStatus(self._as_path(f"{self.path}/{parent}")):
                name = entry.getPath().getName()
                if (
                    name != "_temporary"
                    and not name.startswith("folder=")
                    and entry.isDirectory()
                ):
                    stack.append(f"{parent}{name}/")
                    if name.startswith(("_", ".")) and not (
                        name.startswith("_") and "=" in name
                    ):
                        hidden_paths.append(parent + name)
        return hidden_paths

    def copy_entry(self, name: str, target: "Folder") -> None:
        """Copy the named file or subfolder into ``target``, if the source exists."""
        if self.holds(name):
            source = self._as_path(f"{self.path}/{name}")
            destination = self._as_path(target.path)
            copy = self._jvm.org.apache.hadoop.fs.FileUtil.copy
            copy(
                self._files,
                source,
                target._files,
                destination,
                False,
                True,
                self._files.getConf(),
            )

    def measure(self) -> tuple[int, int]:
        """Return the number of files at or below this path and their total size in bytes."""
        summary = self._files.getContentSummary(self._as_path(self.path))
        return summary.getFileCount(), summary.getLength()

    def holds(self, name: str) -> bool:
        """Check whether the named file or subfolder exists."""
        return self._files.exists(self._as_path(f"{self.path}/{name}"))

    def mark(self, name: str) -> None:
        """Create an empty marker file with the given name, unless it already exists."""
        self._files.createNewFile(self._as_path(f"{self.path}/{name}"))

    def hand_over(self, name: str, target: "Folder") -> None:
        """Move the named file or subfolder into ``target``, which must be on the same file system."""
        if not self._files.rename(
            self._as_path(f"{self.path}/{name}"), self._as_path(f"{target.path}/{name}")
        ):
            raise OSError(f"could not move {name} from {self.path} to {target.path}")
