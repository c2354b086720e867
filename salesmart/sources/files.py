"""Directory listing and control file I/O on any file system configured for Spark."""

import json
from collections.abc import Iterator

from pyspark.sql import SparkSession


class SharedPath:
    """A path on HDFS, an object store or a mounted disk, accessed via the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def entries(self) -> Iterator["SharedPath"]:
        """List the directory, if it exists, in arbitrary order, skipping markers and checksums."""
        listing = self._fs.listStatus(self._path) if self.exists() else []
        entries = (
            SharedPath(self._spark, entry.getPath().toString()) for entry in listing
        )
        return (entry for entry in entries if not entry.name.startswith(("_", ".")))

    def count_files(self) -> int:
        """Count the files in the directory recursively."""
        return self._fs.getContentSummary(self._path).getFileCount()

    def move_into(self, folder: "SharedPath") -> None:
        if not self._fs.rename(self._path, folder._path.suffix(f"/{self.name}")):
            raise OSError(f"could not move {self} into {folder}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self) -> dict | None:
        """Parse a JSON control file, or return None if missing or malformed (e.g. truncated)."""
        try:
            return json.loads(self.read_text()) if self.exists() else None
        except json.JSONDecodeError:
            return None

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
