"""Jobs that run each operator on a full table in a corpus folder.

The folder contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as ``<name>.parquet``.
Jobs that write files use a scratch folder unless an output folder is given.
"""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from rowtide.llm import warc
from rowtide.llm.decontamination import find_leaks
from rowtide.llm.language import LanguageProfiles
from rowtide.llm.language_model import train_and_score
from rowtide.llm.mixing import mixing_decisions
from rowtide.llm.quality import QualityModel
from rowtide.llm.rows import in_fold, repartition_if_small
from rowtide.llm.secret_scan import PATTERNS, find_secrets
from rowtide.llm.simhash import near_duplicate_groups
from rowtide.llm.token_shards import ids_checksum, read_token_shards, write_token_shards
from rowtide.workspace import create_scratch_dir, scratch_scope

TOKENIZER_NAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
MIN_QUALITY = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_reference_sql(name: str) -> str:
    """Read the DuckDB reference query in ``<name>.sql``, which is not designed to scale."""
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def export_tokens(
    docs: DataFrame, folder: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write ``docs`` as token shards, then read them back and return per-document metadata.

    The default tokenizer is ``TOKENIZER_NAME`` in the ``$TOKENIZER_DIR`` folder.
    """
    spark = docs.sparkSession
    folder = folder or f"{create_scratch_dir(spark, 'tokens')}/shards"
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_shards(docs, folder, tokenizer_file, EOS_TOKEN_ID)
    return read_token_shards(spark, folder).select(
        "doc_id", "start", "n_tokens", ids_checksum("ids").alias("ids_crc32")
    )


def token_shards(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Tokenize all documents into indexed ORC shards, then read back and checksum the token ids."""
    return export_tokens(read_table(spark, data_dir, "documents"), folder)


def warc_archives(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to seekable WARC archives, then read them back and summarise each page."""
    folder = folder or create_scratch_dir(spark, "archives")
    pages = read_table(spark, data_dir, "pages")
    with scratch_scope():
        warc.normalise_archives(
            warc.write_archives(pages, create_scratch_dir(spark, "streams")), folder
        )
    return warc.resolve_page_payloads(
        warc.read_archives(warc.read_index(spark, folder), folder)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by linking SimHash fingerprints within Hamming distance 3."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that each document contains, and their positions."""
    return find_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a line quality classifier on 80% of the labels, and score all documents."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(5, 0)
    model = QualityModel.learn(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.assess("text").alias("it")
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "it.score",
        f"CAST(it.score >= {MIN_QUALITY}D AS int) AS predicted",
        "it.good_share",
        "size(it.lines) AS n_lines",
        "size(filter(it.lines, good -> good < 0.5)) AS n_bad_lines",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language profiles on 75% of the documents, and predict every document's language."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(4, 2)
    profiles = LanguageProfiles.learn(docs.where(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), profiles.identify("text").alias("it")
    )
    return predictions.select("doc_id", "held_out", "it.*")


def raked_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance tokens across sources, languages and topics, and return the sampling decisions."""
    return mixing_decisions(_read_documents(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of known-pattern spans."""
    spans_sql = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')".format
    count_sql = (
        "CAST(size(filter(spans, it -> it.kind = '{0}')) AS long) AS n_{0}".format
    )
    known_spans_sql = spans_sql("filter(spans, it -> it.kind != 'random')")
    return find_secrets(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *map(count_sql, PATTERNS),
        f"sha2({known_spans_sql}, 256) AS base_sha256",
        f"{spans_sql('spans')} AS spans",
        count_sql("random"),
    )


def ngram_scores(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a trigram model on 80% of the documents, and score all documents."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(5, 1)
    model, scores = train_and_score(
        docs, ~held_out, folder or create_scratch_dir(spark, "ngrams")
    )
    return scores.selectExpr(
        "doc_id",
        "NOT learned AS held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"))
