"""CDC feeds, readable as a batch DataFrame or as a stream of bounded micro-batches."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from math import ceil
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, when

from rowtide.files import Location
from rowtide.functions.sql import Schema, to_ddl
from rowtide.workspace import cached

LINE_SCHEMA: Schema = {
    "line_id": "bigint",
    "batch_id": "bigint",
    "message_key": "string",
    "committed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "payload": "string",
}
"""Schema of a raw CDC line. Replication needs only ``line_id``, ``batch_id`` and ``payload``."""

BYTES_PER_BATCH = 64 * 2**30
"""Maximum size of a file micro-batch, so that a large backlog is committed incrementally."""

MIN_BATCHES = 3
"""Number of micro-batches used to replay a smaller backlog."""

_MIN_FILES_PER_BATCH = 8
_ROWS_PER_FILE = 250_000


class Feed(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Return all currently available rows as a batch DataFrame."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Return existing and future rows as a streaming DataFrame."""


@dataclass(frozen=True)
class ParquetFeed:
    """A feed backed by a single Parquet file or a directory that may receive new files."""

    path: str
    schema: Schema = field(default_factory=lambda: LINE_SCHEMA)
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(to_ddl(self.schema)).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.schema(to_ddl(self.schema))
        return reader.options(**_trigger_options(self.files_per_batch)).parquet(
            _as_glob(self.path)
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the feed as new files."""
        df.select(*self.schema).write.mode("append").parquet(self.path)

    def select(self, *columns: str) -> Self:
        """Project the feed to ``columns``; a micro-batch cannot be pruned after it is read."""
        return replace(self, schema={name: self.schema[name] for name in columns})

    def in_batches(
        self, spark: SparkSession, staging_dir: str, batch_size: int | None = None
    ) -> Feed:
        """Return a feed limited to ``batch_size`` rows per batch, or a few batches by default.

        Spark never splits a file across micro-batches, so files larger than half a batch are split
        once into chunks under ``staging_dir``. All others are read in place. The split threshold
        in bytes is persisted on the first call: a file added later is split by the next call,
        unless it is as small as one that fit originally.
        """
        row_counts_df = (
            self.read(spark)
            .groupBy("_metadata.file_path", "_metadata.file_size")
            .count()
        )
        with cached(row_counts_df) as files_df:
            total_rows, total_bytes = files_df.selectExpr(
                "nvl(sum(count), 0)", "nvl(sum(file_size), 0)"
            ).first()
            num_batches = max(MIN_BATCHES, ceil(total_bytes / BYTES_PER_BATCH))
            batch_size = batch_size or _even_batch_size(total_rows, num_batches)
            threshold_file = Location(spark, staging_dir) / "cut_from.json"
            if not threshold_file.exists():
                threshold_file.create_json(_split_threshold_bytes(files_df, batch_size))
            split_threshold = threshold_file.read_json()
            is_small = col("file_size") < split_threshold
            max_small_file_rows, num_large_files = files_df.select(
                F.max(when(is_small, col("count"))), count_if(~is_small)
            ).first()

        # Each batch reads both small files and chunks, so they share the row limit.
        row_limit = (
            max(batch_size // 2, 1)
            if max_small_file_rows and num_large_files
            else batch_size
        )
        rows_per_chunk, chunks_per_batch = file_layout(row_limit)
        files_per_batch = (
            max(row_limit // max_small_file_rows, 1) if max_small_file_rows else None
        )
        split_feed = _SplitFileFeed(
            replace(self, files_per_batch=files_per_batch),
            staging_dir,
            split_threshold,
            chunks_per_batch,
        )
        split_feed.cut(spark, rows_per_chunk)
        return split_feed

    def replay(self, spark: SparkSession, staging_dir: str) -> DataFrame:
        """Stream the feed using the default batch size of :meth:`in_batches`."""
        return self.in_batches(spark, staging_dir).stream(spark)


@dataclass(frozen=True)
class _SplitFileFeed:
    """Wraps ``feed``, replacing files of at least ``cut_from`` bytes with chunks in ``folder``."""

    feed: ParquetFeed
    folder: str
    cut_from: int
    pieces_per_batch: int

    def cut(self, spark: SparkSession, rows_per_chunk: int) -> None:
        """Split any unprocessed large files into chunks."""
        stream_df = replace(self.feed, files_per_batch=None).stream(spark)
        writer = stream_df.where(self._is_large).writeStream.trigger(availableNow=True)
        options = {
            "checkpointLocation": f"{self.folder}/cutting",
            "maxRecordsPerFile": rows_per_chunk,
        }
        writer.start(f"{self.folder}/pieces", "parquet", **options).awaitTermination()

    def read(self, spark: SparkSession) -> DataFrame:
        return self.feed.read(spark)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.options(**_trigger_options(self.pieces_per_batch))
        chunks_df = reader.schema(to_ddl(self.feed.schema)).parquet(
            f"{self.folder}/pieces"
        )
        return self.feed.stream(spark).where(~self._is_large).union(chunks_df)

    @property
    def _is_large(self) -> Column:
        return col("_metadata.file_size") >= self.cut_from


@dataclass(frozen=True)
class TextFeed:
    """A feed backed by a directory of UTF-8 text files with one envelope per line.

    The text source has no line numbers, so ``line_id`` is a hash of the line and ``batch_id`` is a
    hash of its file path. Both are deterministic across replays.
    """

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return self._as_lines(spark.read.text(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.options(**_trigger_options(self.files_per_batch))
        return self._as_lines(reader.text(self.path))

    def append(self, lines_df: DataFrame, files: int) -> None:
        """Append payloads unchanged as new files, skipping null and multiline payloads."""
        payload = col("payload")
        single_line_df = lines_df.where(
            ~payload.contains("\n") & ~payload.contains("\r")
        )
        repartitioned_df = single_line_df.repartition(files, "line_id").select(
            "payload"
        )
        repartitioned_df.write.mode("append").text(self.path)

    @staticmethod
    def _as_lines(text_df: DataFrame) -> DataFrame:
        return text_df.selectExpr(
            "xxhash64(value) AS line_id",
            "xxhash64(_metadata.file_path) AS batch_id",
            "value AS payload",
        )


@dataclass(frozen=True)
class KafkaFeed:
    """A Kafka feed with one envelope per record. Requires the ``spark-sql-kafka-0-10`` package.

    With ``start="latest"`` a new stream skips the backlog without reading it. Spark checkpoints
    the starting offsets, so a restart resumes from them.
    """

    servers: str
    topics: str
    start: str = "earliest"
    records_per_batch: int = 50_000_000
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return kafka_records_to_lines(
            spark.read.load(format="kafka", **self._subscription())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        offset_options = {
            "startingOffsets": self.start,
            "maxOffsetsPerTrigger": self.records_per_batch,
        }
        return kafka_records_to_lines(
            spark.readStream.load(
                format="kafka", **offset_options | self._subscription()
            )
        )

    def _subscription(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topics,
            **self.options,
        }


def file_layout(batch_size: int) -> tuple[int, int]:
    """Return the rows per file and files per batch that keep a batch within ``batch_size`` rows."""
    if batch_size < 1:
        raise ValueError("a batch holds at least one row")
    num_files = min(max(batch_size // _ROWS_PER_FILE, _MIN_FILES_PER_BATCH), batch_size)
    return batch_size // num_files, num_files


def kafka_records_to_lines(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to lines, skipping tombstones, which exist only for log compaction."""
    return records_df.where("value IS NOT NULL").selectExpr(
        "offset AS line_id",
        "cast(partition AS bigint) AS batch_id",
        "cast(value AS string) AS payload",
    )


def _even_batch_size(total_rows: int, num_batches: int) -> int:
    """Return a size that divides ``total_rows`` into ``num_batches`` batches of whole files."""
    batch_size = max(ceil(total_rows / num_batches), 1)
    return batch_size + -batch_size % file_layout(batch_size)[1]


def _split_threshold_bytes(files: DataFrame, batch_size: int) -> int:
    """Return the size in bytes below which files are known to contain at most half a batch."""
    fits = col("count") <= ceil(batch_size / 2)
    file_size = col("file_size")
    upper_bound = coalesce(F.max(when(fits, file_size)) + 1, lit(0))
    return files.select(least(upper_bound, F.min(when(~fits, file_size)))).first()[0]


def _trigger_options(files_per_batch: int | None) -> dict[str, int]:
    if files_per_batch is None:
        return {"maxBytesPerTrigger": BYTES_PER_BATCH}
    return {"maxFilesPerTrigger": files_per_batch}


def _as_glob(path: str) -> str:
    """Return a glob matching only ``path``; the file source needs one to stream a single file."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}"
