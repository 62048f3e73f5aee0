"""Utilities for small files and directories on any file system configured in the Spark session."""

import uuid
from pathlib import Path

from pyspark.sql import SparkSession

_LOCAL_SCHEME = "file:"


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def names_in(self, folder: str) -> list[str]:
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        ]

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if the path already exists.

        Only one concurrent writer succeeds. On a mounted disk a hard link guarantees this; other
        file systems must reject a rename onto an existing file, as HDFS does.
        """
        path = self.qualified(path)
        if path.startswith(_LOCAL_SCHEME):
            create_on_disk(Path(path.removeprefix(_LOCAL_SCHEME)), text)
            return
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            raise (
                FileExistsError(path)
                if self.exists(path)
                else OSError(f"could not rename {temp_path} to {path}")
            )


def create_on_disk(target: Path, text: str) -> None:
    """Create a text file atomically on a mounted disk, using a hard link because a rename would overwrite."""
    temp_path = target.with_name(f".{uuid.uuid4().hex}")
    temp_path.parent.mkdir(parents=True, exist_ok=True)
    temp_path.write_text(text, "utf-8")
    try:
        target.hardlink_to(temp_path)
    finally:
        temp_path.unlink()


class StagingDirectory(HadoopFileSystem):
    """A unique directory under `parent`, owned by this process. No other kind of directory is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent)
        self.path = f"{parent}/{uuid.uuid4().hex}"

    def discard(self) -> None:
        self._system.delete(self._path(self.path), True)
