"""Write WARC archives, index them for random access, and read them in parallel.

An archive compressed as a single gzip stream is not splittable, so one task must read it
sequentially. :func:`normalise_archives` decompresses each such file once, rewrites every record as
a separate gzip member, and stores the member offsets in a sidecar index. :func:`read_archives` uses
that index to fetch any record from any task.
"""

import gzip
import io
import json
import string
import zlib
from base64 import b32encode
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct
from pyspark.sql.pandas.types import from_arrow_schema

from rowtide.files import Location
from rowtide.llm.storage import atomic_write, new_folder, open_file
from rowtide.llm.tasks import Batches, chunk_slices, map_batches, sanitise_text
from rowtide.llm.warc_format import (
    CorruptArchiveError,
    Record,
    base32_sha1,
    read_records,
)
from rowtide.operators.sizes import MIB
from rowtide.operators.skew import lookup_join
from rowtide.workspace import materialize

INDEX_SUFFIX = ".index.jsonl"
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_READ_SPAN_BYTES = 4 * MIB

_NORMALISE_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "n_records": pa.int64(),
        "damage": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
    archive_bytes: int = 1024 * MIB,
) -> DataFrame:
    """Write a record per ``(page_id, url, html)`` row to a new ``folder``; return each ``path``.

    Each file is a single gzip stream at the fastest compression level, rolled over after about
    ``archive_bytes`` of uncompressed records. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the smallest id and URL is written as a response and the rest as
    revisits of it. Null ids sort last, and duplicate rows produce duplicate records. Null html
    becomes an empty payload; a null or empty URL becomes ``about:blank``.
    """
    hashed_pages = pages.select(
        struct(
            col("page_id").isNull().alias("anonymous"),
            col("page_id").cast("long").alias("page_id"),
            sanitise_text("url").alias("url"),
        ).alias("page"),
        sanitise_text("html").cast("binary").alias("payload"),
    ).withColumns({"sha1": F.sha1("payload"), "size": F.length("payload")})
    originals = (
        hashed_pages.where(col("size") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.min("page").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    records = lookup_join(hashed_pages, materialize(originals), ["sha1"])
    folder = new_folder(pages.sparkSession, folder)
    write_partition = partial(_write_streams, folder, captured_at, archive_bytes)
    return materialize(map_batches(records, write_partition, "path string"))


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every ``.warc.gz`` file under ``folder`` without opening any."""
    files = spark.read.format("binaryFile").load(
        folder, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path")


def normalise_archives(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite and index each gzip file in ``path`` into a new ``folder``, one member per record.

    Record bytes are preserved regardless of the input's member boundaries. Returns one row per file
    with its ``source``, new ``path``, ``n_records`` and ``damage``. ``damage`` is null unless the
    input is corrupt or truncated, in which case the complete records before the error are kept.
    """
    paths = materialize(archives.select("path").where("path IS NOT NULL").distinct())
    partitioned_paths = paths.repartitionByRange(max(paths.count(), 1), "path")
    normalise_partition = partial(
        _normalise_batches, new_folder(archives.sparkSession, folder), level
    )
    return materialize(
        map_batches(
            partitioned_paths,
            normalise_partition,
            from_arrow_schema(_NORMALISE_REPORT_SCHEMA),
        )
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the sidecar indexes in ``folder``, giving each record's file, offset and length."""
    return spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records listed in ``index``, the full or filtered output of :func:`read_index`.

    Large archives are split across tasks. ``payload_digest`` is computed from the payload that
    was read, which is empty for a revisit.
    """
    spans = index.select("archive", "offset", "length").withColumn(
        "span", floor(col("offset") / _READ_SPAN_BYTES)
    )
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_spans = spans.repartition(
        num_partitions, "archive", "span"
    ).sortWithinPartitions("archive", "offset")
    read_partition = partial(
        _fetch_records, Location(index.sparkSession, folder).qualified()
    )
    return map_batches(
        partitioned_spans, read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_page_payloads(records: DataFrame) -> DataFrame:
    """Return the size and digest of the full payload for each response or revisit.

    A revisit inherits both from the response it references, whose page id is ``refers_to``. All
    three columns are null if that response is missing from ``records``.
    """
    pages = materialize(
        records.where("record_type IN ('response', 'revisit')").selectExpr(
            "page_id",
            "record_type",
            "if(record_type = 'revisit', refers_to_record, record_id) AS response_id",
            "CAST(length(payload) AS long) AS payload_bytes",
            "payload_digest",
        )
    )
    responses = pages.where("record_type = 'response'")
    originals = responses.withColumnRenamed("page_id", "refers_to").drop("record_type")
    revisits = lookup_join(
        pages.where("record_type = 'revisit'").select(
            "page_id", "record_type", "response_id"
        ),
        originals.dropDuplicates(["response_id"]),
        ["response_id"],
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _write_streams(
    folder: str, captured_at: str, archive_bytes: int, batches: Batches
) -> Batches:
    records = (
        _build_page_record(row, captured_at).to_bytes()
        for batch in batches
        for row_slice in chunk_slices(batch["payload"])
        for row in batch[row_slice].to_pylist()
    )
    for file_index, first_record in enumerate(records):
        path = f"{folder}/pages-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
        with (
            atomic_write(path) as file,
            gzip.GzipFile("", "wb", 1, file, mtime=0) as stream,
        ):
            bytes_written = stream.write(first_record)
            while bytes_written < archive_bytes and (record := next(records, None)):
                bytes_written += stream.write(record)
        yield pa.record_batch({"path": [path]})


def _build_page_record(row: dict, captured_at: str) -> Record:
    page = row["page"]
    original = row["original"] or row["page"]
    fields = {
        "WARC-Type": "response" if page == original else "revisit",
        "WARC-Record-ID": _record_id(page, row["sha1"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": _target(page),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(row['sha1'])).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page == original:
        return Record.of(fields, _HTTP_HEADER % row["size"] + row["payload"])
    revisit_fields = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original, row["sha1"]),
        "WARC-Refers-To-Target-URI": _target(original),
        "WARC-Refers-To-Date": captured_at,
    }
    return Record.of(fields | revisit_fields, _HTTP_HEADER % row["size"])


def _record_id(page: dict, sha1: str) -> str:
    """Build a deterministic record id, so task retries and revisits derive the same value."""
    name = f"{page['url']} {page['page_id']} {sha1}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _target(page: dict) -> str:
    """Return the page URL, percent-encoded to prevent header injection."""
    return quote(page["url"], safe=string.punctuation) or "about:blank"


def _normalise_batches(folder: str, level: int, batches: Batches) -> Batches:
    for batch in batches:
        reports = [
            _normalise_archive(source, folder, level)
            for source in batch["path"].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(reports, _NORMALISE_REPORT_SCHEMA)


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    # Prefix a path hash: file names can collide across folders, and Spark skips names like `_a`.
    name = f"{uuid5(NAMESPACE_URL, source).hex[:16]}-{source.rpartition('/')[2]}"
    report = {"source": source, "path": f"{folder}/{name}", "n_records": 0}
    # The archive is closed before its index, so an index never references a missing file.
    with (
        atomic_write(report["path"] + INDEX_SUFFIX) as index,
        atomic_write(report["path"]) as archive,
        open_file(source) as compressed,
    ):
        offset = 0
        try:
            for record in read_records(gzip.GzipFile(fileobj=compressed, mode="rb")):
                length = archive.write(record.to_member(level))
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": length,
                    **_record_metadata(record),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                offset += length
                report["n_records"] += 1
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            report["damage"] = str(error)
    return report


def _record_metadata(record: Record) -> dict[str, str | None]:
    return {
        "record_type": record.fields.get("warc-type"),
        "record_id": record.fields.get("warc-record-id"),
        "url": record.fields.get("warc-target-uri"),
    }


def _fetch_records(folder: str, batches: Batches) -> Batches:
    for batch in batches:
        for (name, _), entries in groupby(
            batch.to_pylist(), itemgetter("archive", "span")
        ):
            records = _read_span(f"{folder}/{name}", list(entries))
            yield pa.RecordBatch.from_pylist(
                [_record_to_row(record) for record in records], _RECORD_SCHEMA
            )


def _read_span(path: str, entries: list[dict]) -> Iterator[Record]:
    """Read nearby gzip members with a single range request."""
    start = entries[0]["offset"]
    end = entries[-1]["offset"] + entries[-1]["length"]
    with open_file(path) as archive:
        span = memoryview(archive.read_at(end - start, start))
    for entry in entries:
        member = span[entry["offset"] - start :][: entry["length"]]
        yield from read_records(io.BytesIO(zlib.decompress(member, wbits=31)))


def _record_to_row(record: Record) -> dict:
    page_id = record.fields.get("warc-page-id", "")
    payload = record.payload
    return {
        **_record_metadata(record),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "refers_to_record": record.fields.get("warc-refers-to"),
        "payload": payload,
        "payload_digest": base32_sha1(payload),
    }
