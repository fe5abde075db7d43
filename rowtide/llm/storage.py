"""Task-side file I/O on shared storage, for formats that Spark has no writer for."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from rowtide.files import Location


def new_folder(spark: SparkSession, path: str) -> str:
    """Create an output folder and return its qualified path. Raise if it already contains data."""
    folder = Location(spark, path)
    if folder.exists() and folder.size():
        raise FileExistsError(path)
    folder.make_folder()
    return folder.qualified()


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access. Files on a mounted volume are memory-mapped."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


@contextmanager
def atomic_write(path: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and move it to ``path`` on success, so task retries are safe."""
    filesystem, fs_path = _resolve_filesystem(path)
    folder, _, name = fs_path.rpartition("/")
    temp_path = f"{folder}/.{name}.{uuid4().hex}.draft"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    local_path = re.sub(r"^file:(//)?", "", path)
    if local_path.startswith("/"):
        return fs.LocalFileSystem(use_mmap=True), local_path
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", path))
