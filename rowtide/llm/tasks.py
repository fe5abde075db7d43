"""Helpers for running NumPy code on Arrow batches inside Spark tasks."""

import io
from collections.abc import Callable, Iterator
from contextvars import Context
from pathlib import Path
from threading import Lock
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import DataType, StructType

from rowtide.files import Location
from rowtide.workspace import create_scratch_dir

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 2**18
"""Text bytes per chunk: large enough to amortise Python overhead, small enough for the CPU cache."""

_ARCHIVE_NAME = "rowtide-code.zip"
_ship_lock = Lock()


def sanitise_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and repair invalid UTF-8, as the operators expect."""
    return make_valid_utf8(coalesce(text, lit("")))


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    text: Column | str,
) -> Column:
    """Apply ``kernel`` to chunks of whole texts. It must return one value per text."""
    ship_package(SparkSession.active())

    @arrow_udf(return_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(texts[chunk]) for chunk in chunk_slices(texts)])

    return apply_kernel(sanitise_text(text))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply ``func`` with ``mapInArrow``."""
    ship_package(df.sparkSession)

    def run_and_release_memory(batches: Batches) -> Batches:
        # Arrow's pool retains freed memory, which accumulates in workers reused across tasks.
        for result in func(batches):
            yield result
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(run_and_release_memory, schema)


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return consecutive slices of texts, each about ``chunk_bytes`` plus at most one long text."""
    lengths = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_bytes
    starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application.

    Does nothing if the package was loaded from an archive, as ``--py-files`` already shipped it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _ship_lock:
        if package_dir.is_dir() and not any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            # An empty Context has no scratch scope, so the folder lasts as long as the application.
            location = (
                Location(spark, Context().run(create_scratch_dir, spark, "code"))
                / _ARCHIVE_NAME
            )
            location.create(_zip_package(package_dir))
            sc.addPyFile(location.qualified())


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    return buffer.getvalue()
