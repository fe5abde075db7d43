"""Atomic Parquet writes backed by a commit log.

Parquet directories cannot be updated atomically, and overwriting one while reading it destroys its
data. Each write therefore goes to a new directory, called a *part*, and a small versioned commit
file then lists the parts that make up each table::

    root/_commits/000000000007.json
    root/<table>/part-<id>/*.parquet

Readers use the latest commit and never see partial writes. Each commit also records its source
micro-batch so that replayed batches can be detected. A store supports one writer at a time and any
number of concurrent readers.
"""

import threading
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from functools import reduce
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rowtide.files import Location, OwnFolder
from rowtide.functions.sql import Schema, to_ddl, quote_identifier

RETENTION = timedelta(hours=6)
"""How long a replaced part is retained on disk so that in-flight reads can finish."""


@dataclass(frozen=True)
class Batch:
    """A micro-batch ID. Numbers restart with each new checkpoint, so they are scoped by stream."""

    stream_id: str
    number: int


@dataclass(frozen=True)
class Part:
    """An immutable set of Parquet files that were written together."""

    path: str
    schema: Schema
    size: int


@dataclass
class Commit:
    """A complete snapshot of a store's state at one version."""

    version: int = 0
    tables: dict[str, list[Part]] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


class Store:
    """A directory of Parquet tables that are updated together through atomic commits."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Location(spark, Location(spark, root).qualified())
        self._known_version = 0
        self._open = threading.local()
        self._own_folders: dict[str, OwnFolder] = {}
        self._replaced_at: dict[str, float] = {}

    @property
    def state(self) -> Commit:
        """The current thread's open or pinned commit, falling back to the latest commit."""
        thread_state = vars(self._open)
        return (
            thread_state.get("commit") or thread_state.get("pinned") or self._latest()
        )

    @contextmanager
    def pinned(self) -> Iterator[None]:
        """Pin the latest commit so that all tables opened in the block read the same snapshot."""
        self._open.pinned = self._latest()
        try:
            yield
        finally:
            self._open.pinned = None

    def has_applied(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and self.state.batches.get(batch.stream_id, -1) >= batch.number
        )

    @contextmanager
    def commit(self, batch: Batch | None = None) -> Iterator[Commit]:
        """Atomically commit all writes in the block. Nothing is committed if it raises."""
        commit = self._open.commit = self._latest()
        try:
            yield commit
        finally:
            self._open.commit = None
        commit.version += 1
        if batch is not None:
            commit.batches[batch.stream_id] = batch.number
        self._save(commit)
        self.sweep()

    def write(
        self,
        table: str,
        df: DataFrame,
        split_by: str | None = None,
        page_rows: int = 20_000,
    ) -> list[Part]:
        """Append ``df`` to ``table`` in the open commit.

        Writes a single part, or one per partition if ``split_by`` names a partition column.
        """
        if getattr(self._open, "commit", None) is None:
            raise RuntimeError("tables change only inside Store.commit()")
        output_dir = (self._root / table).new_folder("part=" if split_by else "part-")
        writer = df.write.option("parquet.page.row.count.limit", page_rows)
        writer.parquet(output_dir.path, mode="append", partitionBy=split_by)
        part_dirs = output_dir.subfolders() if split_by else [output_dir]
        self._own_folders.update((part_dir.path, part_dir) for part_dir in part_dirs)
        schema = {name: dtype for name, dtype in df.dtypes if name != split_by}
        parts = [Part(part_dir.path, schema, part_dir.size()) for part_dir in part_dirs]
        self.state.tables.setdefault(table, []).extend(parts)
        return parts

    def scan(self, parts: Sequence[Part], schema: Schema) -> DataFrame:
        """Read ``parts`` as ``schema``, widening types and filling missing columns with nulls."""
        parts_by_schema: dict[str, list[Part]] = {}
        for part in parts:
            parts_by_schema.setdefault(to_ddl(part.schema), []).append(part)
        dfs = [self._scan_alike(group, schema) for group in parts_by_schema.values()]
        if not dfs:
            return (
                self.spark.range(0)
                .where("false")
                .selectExpr(*_cast_to_schema({}, schema))
            )
        return reduce(DataFrame.union, dfs)

    def sweep(self, retention: timedelta = RETENTION) -> None:
        """Delete parts written by this instance that have been unreferenced for ``retention``.

        All other files in the directory, including parts from earlier runs, are left untouched.
        """
        referenced_paths = {
            part.path for parts in self.state.tables.values() for part in parts
        }
        now = time.monotonic()
        for path in self._own_folders.keys() - referenced_paths:
            if (
                now - self._replaced_at.setdefault(path, now)
                >= retention.total_seconds()
            ):
                self._own_folders.pop(path).remove()
                del self._replaced_at[path]

    def _scan_alike(self, parts: Sequence[Part], schema: Schema) -> DataFrame:
        stored_schema = parts[0].schema
        df = self.spark.read.schema(to_ddl(stored_schema)).parquet(
            *(part.path for part in parts)
        )
        return df.selectExpr(*_cast_to_schema(stored_schema, schema))

    def _latest(self) -> Commit:
        """Load the latest commit.

        Versions are contiguous, so an exponential search finds it without listing the directory.
        """
        version, step = self._known_version, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return self._load(version) if version else Commit()

    def _save(self, commit: Commit) -> None:
        """Write the commit file, making paths under the root relative so the store can be moved."""
        manifest = asdict(commit)
        for part in chain(*manifest["tables"].values()):
            part["path"] = part["path"].replace(f"{self._root.path}/", "./", 1)
        self._commit_file(commit.version).create_json(manifest)

    def _load(self, version: int) -> Commit:
        manifest = self._commit_file(version).read_json()
        for part in chain(*manifest["tables"].values()):
            if part["path"].startswith("./"):
                part["path"] = self._root.path + part["path"][1:]
        tables = {
            name: [Part(**part) for part in parts]
            for name, parts in manifest["tables"].items()
        }
        return Commit(version, tables, manifest["batches"], manifest["notes"])

    def _commit_file(self, version: int) -> Location:
        return self._root / f"_commits/{version:012d}.json"


def _cast_to_schema(stored_schema: Schema, target_schema: Schema) -> list[str]:
    return [
        f"cast({quote_identifier(name) if name in stored_schema else 'NULL'} AS {dtype}) AS {quote_identifier(name)}"
        for name, dtype in target_schema.items()
    ]
