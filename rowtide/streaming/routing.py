"""Fan-out of a multi-table feed into per-table feeds, so that the source is read only once."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, explode, when

from rowtide.files import Location
from rowtide.session import override_setting
from rowtide.sinks.store import Batch
from rowtide.sources.envelope import may_belong_to
from rowtide.sources.feeds import ParquetFeed, file_layout
from rowtide.workspace import PIECE_BYTES

LINE_COLUMNS = ("line_id", "batch_id", "payload")

MAX_OPEN_FILES = 32
"""With fewer tables than this, a task writes all partitions concurrently and avoids a sort."""


@dataclass(frozen=True)
class Router:
    """Writes each batch of lines to ``folder``, partitioned by the tables they may belong to.

    Each table then streams its own partition, at most ``batch_size`` lines per batch, and can fail
    or lag without blocking the others.
    """

    folder: str
    tables: Sequence[str]
    batch_size: int | None = None

    def write(self, lines_df: DataFrame, batch: Batch) -> None:
        """Partition a batch once and move its files to the table feeds; a replay moves any left."""
        spark = lines_df.sparkSession
        root = Location(spark, self.folder)
        batch_dir = root / f"batches/{batch.stream_id}-{batch.number:012d}"
        if not batch_dir.exists():
            routes = array(
                *(when(may_belong_to(name), _route(name)) for name in self.tables)
            )
            routed_df = lines_df.select(
                *LINE_COLUMNS, explode(array_compact(routes)).alias("route")
            )
            staging_dir = (root / "batches").new_folder("draft-")
            write_options = {
                "maxRecordsPerFile": self._layout[0],
                "parquet.block.size": PIECE_BYTES,
            }
            writer = routed_df.write.options(**write_options)
            with override_setting(
                spark, "spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES
            ):
                writer.parquet(staging_dir.path, mode="append", partitionBy="route")
            staging_dir.publish_as(batch_dir)
        for route in map(_route, self.tables):
            (batch_dir / f"route={route}").hand_files_to(root / f"tables/to-{route}")

    def feed(self, table: str) -> ParquetFeed:
        """Return the feed routed to ``table``, stored in one directory to keep listing cheap."""
        path = f"{self.folder}/tables/to-{_route(table)}"
        return ParquetFeed(path, files_per_batch=self._layout[1]).select(*LINE_COLUMNS)

    @property
    def _layout(self) -> tuple[int, int | None]:
        return (0, None) if self.batch_size is None else file_layout(self.batch_size)


def _route(table: str) -> str:
    """Encode a table name so that it needs no escaping in paths or glob patterns."""
    return re.sub("[^A-Za-z0-9_]", lambda match: f"-{ord(match[0]):x}-", table)
