"""Read and write small control files on any file system that Spark supports."""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path}/{name}")

    def qualified(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory."""
        subdir = OwnFolder(self._spark, f"{self.path}/{prefix}{uuid4().hex}")
        subdir.make_folder()
        return subdir

    def hand_files_to(self, dest: "Location") -> None:
        """Move this directory's files to ``dest``, keeping their names. No-op if it is missing."""
        if self.exists():
            dest.make_folder()
            for entry in self._fs.listStatus(self._path):
                if not self._fs.rename(
                    entry.getPath(), (dest / entry.getPath().getName())._path
                ):
                    raise OSError(f"cannot move a file from {self.path} to {dest.path}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            io_utils = getattr(self._spark._jvm, "org.apache.commons.io.IOUtils")
            return json.loads(io_utils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def create_json(self, value: Any) -> None:
        self.create(json.dumps(value).encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.path)


class OwnFolder(Location):
    """A directory created by the current run. No other directories are ever deleted."""

    def subfolders(self) -> list["OwnFolder"]:
        entries = self._fs.listStatus(self._path)
        names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
        return [OwnFolder(self._spark, f"{self.path}/{name}") for name in names]

    def publish_as(self, name: Location) -> None:
        """Rename the completed directory to its final path, making it visible to readers."""
        if name.exists() or not self._fs.rename(self._path, name._path):
            raise FileExistsError(name.path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
