from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from rowtide.llm import tokenizing
from rowtide.llm.jobs import EOS_TOKEN_ID, TOKENIZER_NAME, export_tokens
from rowtide.llm.token_shards import OrcLayout, read_token_shards, write_token_shards
from rowtide.llm.tokenizing import Encoder
from tests.llm.support import TextGenerator, make_corpus, edge_case_rows
from tests.support import to_multiset, capture_task_metrics

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "　",
    "\x85",
    "'s",
    "the",
    "é",
    "東",
    "7",
    "<",
    "!",
]
TEXTS = st.lists(
    st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=3)
).map("".join)


@pytest.fixture(scope="module")
def tokenizer_file(tokenizer_dir):
    return str(tokenizer_dir / TOKENIZER_NAME)


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(tokenizer_dir, monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 2000)
    tokenizer_json = (tokenizer_dir / name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @given(st.lists(TEXTS, min_size=1, max_size=6))
    @settings(max_examples=300, deadline=None, database=None)
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]

    assert_token_ids_match()


def test_edge_case_rows_round_trip_in_order(spark, odd_docs, tokenizer_file, tmp_path):
    manifest_rows = (
        export_tokens(odd_docs, f"{tmp_path}/shards").orderBy("start").collect()
    )
    shard_rows = (
        read_token_shards(spark, f"{tmp_path}/shards").orderBy("start").collect()
    )

    encode = Tokenizer.from_file(tokenizer_file).encode
    expected = [
        (row[0], [*encode(row[1] or "").ids, EOS_TOKEN_ID]) for row in edge_case_rows()
    ]
    assert to_multiset([(row.doc_id, row.ids) for row in shard_rows]) == to_multiset(
        expected
    )
    doc_ids = [row.doc_id for row in shard_rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    start_offsets = accumulate((len(row.ids) for row in shard_rows), initial=0)
    assert manifest_rows == [
        (row.doc_id, start, len(row.ids), crc32(np.array(row.ids, "<u4")))
        for row, start in zip(shard_rows, start_offsets)
    ]
    orc_table = pa.concat_tables(
        map(orc.read_table, sorted(tmp_path.glob("shards/ids/*.orc")))
    )
    assert orc_table["ids"].to_pylist() == [row.ids for row in shard_rows]


def test_empty_corpus_returns_no_rows(no_docs):
    assert export_tokens(no_docs).collect() == []


def test_stripes_are_read_in_parallel_and_pruned_by_metadata(
    spark, tokenizer_file, tmp_path
):
    generator = TextGenerator()
    shards_dir = f"{tmp_path}/shards"
    docs_df = make_corpus(spark, [(2 * n, generator.line(60)) for n in range(6000)])
    layout = OrcLayout(stripe_bytes=2**16, rows_per_index_entry=1000)
    write_token_shards(
        docs_df, shards_dir, tokenizer_file, EOS_TOKEN_ID, shards=1, layout=layout
    )

    (path,) = tmp_path.glob("shards/ids/*.orc")
    assert orc.ORCFile(path).nstripes > 2
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", path.stat().st_size // 4)
    partitions_df = (
        read_token_shards(session, shards_dir)
        .selectExpr("spark_partition_id()")
        .distinct()
    )
    assert partitions_df.count() > 2

    for doc_id, max_rows in [(5000, 1 + 1000), (5001, 1)]:
        with capture_task_metrics(spark) as metrics:
            read_token_shards(spark, shards_dir).where(f"doc_id = {doc_id}").collect()
        assert (
            metrics.read <= max_rows
        ), "only a Bloom filter can rule out an id between two others"
