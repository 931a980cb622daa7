"""Read and write small control files on any file system available to the session. Never deletes or overwrites."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. All names are paths relative to this folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def is_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a file rather than a folder."""
        return self._system.isFile(self._child(name))

    def exists(self, name: str) -> bool:
        """Return whether ``name`` exists as a file or folder."""
        return self._system.exists(self._child(name))

    def count(self, name: str) -> int:
        """Return the number of entries in a subfolder, or 0 if it does not exist."""
        return len(self._entries(name))

    def names(self, name: str) -> list[str]:
        """Return the entry names in a subfolder, or an empty list if it does not exist."""
        return [entry.getPath().getName() for entry in self._entries(name)]

    def read(self, name: str) -> str:
        """Read a file as text."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a folder. If ``new_name`` is an existing folder, its files are left unchanged."""
        target = self._child(new_name)
        self._system.mkdirs(target.getParent())
        self._system.rename(self._child(name), target)

    def _entries(self, name: str):
        child = self._child(name)
        return self._system.listStatus(child) if self._system.exists(child) else []

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
