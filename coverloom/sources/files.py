"""Small-file I/O through the Hadoop FileSystem API (HDFS, object stores or local disk)."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed using the session's Hadoop configuration. This class never deletes files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._as_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._at(name))

    def make(self, name: str = "") -> None:
        self._system.mkdirs(self._at(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._at(""))
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str = "") -> None:
        """Write a new file. Fails if the path already exists."""
        stream = self._system.create(self._at(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def rename(self, old_name: str, new_name: str) -> None:
        if not self._system.rename(self._at(old_name), self._at(new_name)):
            raise OSError(f"Could not rename {old_name} to {new_name} in {self.path}")
