"""File system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        file_system, path = self._locate()
        file_system.mkdirs(path)

    def absolute_path(self) -> str:
        """Return the fully qualified path, which resolves to the same location in later jobs."""
        file_system, path = self._locate()
        return file_system.makeQualified(path).toString()

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        file_system, path = self._locate()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match by name, without fetching the other matches from the JVM."""
        file_system, path = (self / pattern)._locate()
        matches = file_system.globStatus(path)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file in this directory."""
        file_system, path = (self / name)._locate()
        stream = file_system.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Write a small file atomically. The file must not already exist."""
        temp_file = self / f"_{uuid4().hex}"
        file_system, path = temp_file._locate()
        stream = file_system.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: Folder) -> None:
        """Rename this entry, raising ``FileExistsError`` if the target exists."""
        file_system, path = self._locate()
        _, target_path = target._locate()
        if file_system.exists(target_path):
            raise FileExistsError(target.path)
        if not file_system.rename(path, target_path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def _locate(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this entry."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
