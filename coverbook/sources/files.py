"""Small-file I/O and folder listings on any Hadoop-compatible file system."""

import json
from typing import Any
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Location:
    """A path on the cluster's file system, such as HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def has(self, pattern: str) -> bool:
        """Return whether any path under this folder matches a glob pattern."""
        return bool(self._system.globStatus((self / pattern)._path))

    def folders(self, pattern: str) -> list[str]:
        """Return the full paths of the subfolders that match a glob pattern."""
        matches = self._system.globStatus((self / pattern)._path) or []
        return [entry.getPath().toString() for entry in matches if entry.isDirectory()]

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def rename(self, target: "Location") -> "Location":
        """Move this path to ``target``, which must not exist, and return ``target``."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target.path)
        return target

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: str | bytes) -> "OwnLocation":
        """Write a new file, or raise ``FileExistsError`` if it already exists."""
        try:
            stream = self._system.create(self._path, False)
        except Py4JJavaError as error:
            if self.exists():
                raise FileExistsError(self.path) from error
            raise
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        return OwnLocation(self.spark, self.path)

    def new_folder(self, prefix: str) -> "OwnLocation":
        """Create a subfolder whose name is unique across runs."""
        folder = OwnLocation(self.spark, f"{self.path}/{prefix}-{uuid4().hex}")
        folder.make_folder()
        return folder


class OwnLocation(Location):
    """A file or folder created by this run. Only these locations can be deleted."""

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


class JsonRecordStore:
    """A folder of named, write-once JSON records that are visible only once fully written."""

    SUFFIX = ".json"

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)

    def names(self) -> list[str]:
        """Return the sorted record names."""
        files = self._folder.names()
        return [
            name.removesuffix(self.SUFFIX)
            for name in files
            if name.endswith(self.SUFFIX)
        ]

    def read(self, name: str) -> dict[str, Any]:
        return json.loads((self._folder / f"{name}{self.SUFFIX}").read_text())

    def last(self) -> dict[str, Any] | None:
        """Return the last record in name order, or None if the store is empty."""
        names = self.names()
        return self.read(names[-1]) if names else None

    def add(self, name: str, record: dict[str, Any]) -> None:
        temp_file = (self._folder / f".draft-{uuid4().hex}").create(
            json.dumps(record, default=str)
        )
        temp_file.rename(self._folder / f"{name}{self.SUFFIX}")

    def append(self, record: dict[str, Any]) -> None:
        """Add a record under the next sequence number, so it sorts after earlier appends."""
        self.add(f"{len(self.names()) + 1:010d}", record)


def pin_settings(spark: SparkSession, path: str, **settings: Any) -> None:
    """Persist the settings a folder's data depends on, and raise if they later change."""
    store = JsonRecordStore(spark, f"{path}/_settings")
    pinned_names = store.names()
    for name, value in settings.items():
        if name not in pinned_names:
            store.add(name, {"value": str(value)})
        elif (pinned_value := store.read(name)["value"]) != str(value):
            raise ValueError(f"{path} was made with {name} {pinned_value}, not {value}")
