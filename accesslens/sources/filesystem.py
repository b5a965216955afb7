"""Folder listings and small marker files on any file system configured for Spark."""

import json
import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop file system. Used only for metadata, never for table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.uri: str = self._path.toString()

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def mkdir(self) -> None:
        self._fs.mkdirs(self._path)

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_json(self) -> object:
        """Parse this file as JSON. Return None if it is missing or invalid (e.g. partial write)."""
        try:
            return json.loads(self.read_text()) if self.exists() else None
        except ValueError:
            return None

    def write(self, content: str | bytes = b"") -> None:
        """Create or overwrite this file."""
        stream = self._fs.create(self._path)
        try:
            stream.write(
                bytearray(content.encode() if isinstance(content, str) else content)
            )
        finally:
            stream.close()

    def publish(self, content: str | bytes) -> None:
        """Create this file atomically. It must not already exist."""
        temp_file = Location(self.spark, f"{self.uri}.draft-{uuid.uuid4().hex}")
        temp_file.write(content)
        temp_file.rename(self)

    def rename(self, target: "Location") -> None:
        """Rename this file or folder to `target`, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")
