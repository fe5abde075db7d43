"""Build token shards from raw documents: filter, deduplicate, decontaminate, mix and tokenise.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory, and processes
the full output of the previous stage.
"""

from pyspark.sql import DataFrame, SparkSession

from rowtide.llm.decontamination import drop_contaminated
from rowtide.llm.jobs import export_tokens, read_table
from rowtide.llm.language import LanguageProfiles, filter_known_languages
from rowtide.llm.mixing import sample_mixture
from rowtide.llm.rows import repartition_if_small
from rowtide.llm.simhash import drop_near_duplicates
from rowtide.workspace import materialize


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that match none of the languages labelled in the corpus."""
    docs = repartition_if_small(docs)
    return filter_known_languages(docs, LanguageProfiles.learn(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to balance the mix of sources, languages and topics."""
    return sample_mixture(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, shard_folder: str | None = None
) -> DataFrame:
    """Write the token shards and return each document's shard location and checksum."""
    return export_tokens(docs, shard_folder)


STAGES = [
    ("language_id", filter_by_language),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, shard_folder: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, saving each result as Parquet.

    Token shards are written to ``shard_folder``, which defaults to a scratch directory.
    """
    *filter_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(write_stage(spark, docs, sf_dir, shard_folder))
