import gzip
import io
import zlib
from pathlib import Path

import duckdb
import pytest

from rowtide.llm import warc
from rowtide.llm.jobs import read_reference_sql, warc_archives
from rowtide.llm.warc_format import Record, base32_sha1, read_records
from tests.support import to_multiset

PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic test data: a page body and a URL that mimic WARC syntax.
EMBEDDED_WARC_RECORD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
HEADER_INJECTION_URL = "http://example.org/a b\r\nWARC-Type: revisit"


def local(path):
    return Path(path.removeprefix("file:"))


def round_trip(pages_df, output_dir, **options):
    archives_df = warc.write_archives(pages_df, f"{output_dir}/streams", **options)
    warc.normalise_archives(archives_df, f"{output_dir}/seekable")
    index_df = warc.read_index(pages_df.sparkSession, f"{output_dir}/seekable")
    return warc.read_archives(index_df, f"{output_dir}/seekable")


def test_job_matches_reference_sql(spark_at_scale, sample_dir, tmp_path):
    html_expr = "if(page_id % 3 = 1, 'same', if(page_id % 50 = 0, NULL, html)) AS html"
    pages = duckdb.sql(
        f"SELECT page_id, url, {html_expr} FROM '{sample_dir}/pages.parquet'"
    )
    pages.write_parquet(f"{tmp_path}/pages.parquet")
    expected = pages.query("pages", read_reference_sql("page_digests"))
    result_df = warc_archives(spark_at_scale, str(tmp_path))
    assert result_df.columns == expected.columns
    assert to_multiset(result_df) == to_multiset(expected.fetchall())


def test_edge_case_pages_round_trip(spark, tmp_path):
    large_html = "<p>" * 700_000
    rows = [
        *[(1, HEADER_INJECTION_URL, EMBEDDED_WARC_RECORD)] * 2,
        (None, None, EMBEDDED_WARC_RECORD),
        (2, "", None),
        (3, "u", ""),
        (-4, "u", large_html),
        (5, "u", large_html),
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS original"
    )
    records_df = round_trip(pages_df, tmp_path, min_revisit_bytes=1, archive_bytes=1)

    def make_expected_row(page_id, html, refers_to=None):
        record_type = "response" if refers_to is None else "revisit"
        return (
            page_id,
            len(html.encode()),
            base32_sha1(html.encode()),
            record_type,
            refers_to,
        )

    assert to_multiset(warc.resolve_page_payloads(records_df)) == to_multiset(
        [
            *[make_expected_row(1, EMBEDDED_WARC_RECORD)] * 2,
            make_expected_row(None, EMBEDDED_WARC_RECORD, 1),
            make_expected_row(2, ""),
            make_expected_row(3, ""),
            make_expected_row(-4, large_html),
            make_expected_row(5, large_html, -4),
        ]
    )
    assert len(list(tmp_path.glob("streams/*.warc.gz"))) == len(rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert warc.resolve_page_payloads(
        round_trip(spark.createDataFrame([], PAGE_SCHEMA), tmp_path)
    ).isEmpty()


def test_each_record_becomes_an_indexed_gzip_member(spark, tmp_path):
    blocks = [bytes(range(256)) * n for n in range(200)]
    records = [
        Record.of({"WARC-Type": "resource"}, block).to_bytes() for block in blocks
    ]
    gzipped = gzip.compress(b"".join(records))
    # The last two files are intentionally corrupt.
    files = {
        "a/crawl": gzipped,
        "b/crawl": gzipped[: len(gzipped) // 2],
        "b/junk": b"not gzip",
    }
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)

    output_dir = f"{tmp_path}/out"
    report_df = warc.normalise_archives(
        warc.list_archives(spark, f"{tmp_path}/in"), output_dir
    )
    valid, truncated, invalid = report_df.orderBy("source").collect()
    assert (valid.n_records, valid.damage, invalid.n_records) == (200, None, 0)
    assert 0 < truncated.n_records < 200 and truncated.damage and invalid.damage

    for result in (valid, truncated):
        content = local(result.path).read_bytes()
        index_df = warc.read_index(spark, output_dir).where(
            f"archive = '{local(result.path).name}'"
        )
        members = [
            content[row.offset :][: row.length]
            for row in index_df.orderBy("offset").collect()
        ]
        assert [zlib.decompress(member, 31) for member in members] == records[
            : result.n_records
        ]
        assert b"".join(members) == content
    last_record_df = warc.read_archives(
        index_df.orderBy("offset", ascending=False).limit(1), output_dir
    )
    assert last_record_df.first().payload == blocks[truncated.n_records - 1]
    with pytest.raises(FileExistsError):
        warc.normalise_archives(report_df, output_dir)


def test_parses_folded_and_mixed_case_headers():
    (record,) = read_records(
        io.BytesIO(b"WARC/1.0\nNote: a\n b\ncontent-LENGTH: 2\n\nhi\n\n")
    )
    assert (record.fields["note"], record.payload) == ("a b", b"hi")
