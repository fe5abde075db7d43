import math
from collections import Counter, defaultdict
from functools import cache
from zlib import crc32

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from rowtide.llm import split_contexts
from rowtide.llm.arrays import unique_columns
from rowtide.llm.elias_fano import EliasFano
from rowtide.llm.jobs import ngram_scores, read_reference_sql
from rowtide.llm.language_model import NgramModel, train_and_score
from rowtide.llm.packing import BlockCodec, pack_matrix, unpack_matrix
from rowtide.llm.trie import CODEBOOK, quantise
from tests.llm.support import (
    TextGenerator,
    make_corpus,
    edge_case_rows,
    with_conflicting_columns,
)

NUMBERS = st.lists(st.integers(0, 40) | st.integers(0, 2**50), max_size=300)


class ReferenceModel:
    """Dictionary-based n-gram model with interpolated absolute discounting."""

    def __init__(self, texts, order, discount=0.9, stored=float):
        self.order = order
        self.discount = discount
        self.stored = stored
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.followers[history[start:]][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }

    def steps(self, text):
        tokens = (b"", *(text or "").encode().lower().split(), b"")
        return [
            (tokens[max(n - self.order + 1, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def chance(self, history, token):
        counts = self.followers[history]
        if not history:
            return (counts[token] + 0.5) / (
                self.totals.get((), 0) + 0.5 * (len(counts) + 1)
            )
        lower_order_prob = self.chance(history[1:], token)
        if not counts:
            return lower_order_prob
        total = self.totals[history]
        discounted_prob = (
            self.stored((counts[token] - self.discount) / total)
            if token in counts
            else 0
        )
        return (
            discounted_prob
            + self.stored(self.discount * len(counts) / total) * lower_order_prob
        )

    def score(self, text):
        return sum(math.log10(min(self.chance(*step), 1)) for step in self.steps(text))


@cache
def quantise_round_trip(value):
    return CODEBOOK[quantise(np.array([value]))[0]]


@given(NUMBERS, NUMBERS)
@settings(deadline=None, database=None)
def test_elias_fano_round_trips_and_finds_successors(values, extra_targets):
    values, targets = np.sort(np.array(values, np.int64)), np.array(
        values + extra_targets, np.int64
    )
    encoded = EliasFano(EliasFano.encode(values))
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    positions, is_match = encoded.successor(targets)
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_match.tolist() == np.isin(targets, values).tolist()
    start, stop = len(values) // 3, len(values) // 2
    positions, is_match = encoded.successor(targets, start, np.full(len(targets), stop))
    assert (
        positions.tolist()
        == (start + np.searchsorted(values[start:stop], targets)).tolist()
    )
    assert is_match.tolist() == np.isin(targets, values[start:stop]).tolist()


def test_elias_fano_handles_large_gaps_and_dense_buckets():
    values = np.concatenate([np.arange(1001), 2**40 + np.arange(1001) * 3])
    encoded = EliasFano(EliasFano.encode(values))
    indices = np.arange(len(values))
    assert np.array_equal(encoded[indices], values)
    assert np.array_equal(encoded.successor(values + 1)[0], indices + 1)


def test_elias_fano_meets_bits_per_value_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 200_000 * 2**10, 200_000))
    encoded = EliasFano.encode(values)
    assert 8 * len(encoded) / len(values) < 2.1 + 10
    assert np.array_equal(EliasFano(encoded)[np.arange(len(values))], values)


@given(NUMBERS)
@settings(deadline=None, database=None)
def test_pack_matrix_round_trips(values):
    rows = [values, values[::-1]]
    assert unpack_matrix(pack_matrix(np.array(rows, np.int64))).tolist() == rows


@pytest.mark.parametrize("sizes", [[], [1, 2], [600, 700], [3, 600, 1, 512, 511]])
def test_block_codec_round_trips_large_and_small_blocks(sizes):
    matrix = np.arange(3 * sum(sizes)).reshape(3, -1) ** 2
    codec = BlockCodec(3, np.dtype(np.uint32), rising=True)
    assert np.array_equal(
        codec.join(pa.table(codec.cut(matrix, np.array(sizes, int)))), matrix
    )


@given(
    st.lists(st.tuples(*[st.integers(0, 3) | st.integers(0, 2**58)] * 3), max_size=30)
)
@settings(deadline=None, database=None)
def test_unique_columns_sorts_ngrams_lexicographically_with_large_ids(grams):
    columns = np.array(grams, np.uint64).reshape(-1, 3).T
    unique_indices, inverse = unique_columns(columns)
    assert [grams[i] for i in unique_indices] == sorted(set(grams))
    assert [grams[i] for i in unique_indices[inverse]] == grams


def test_quantised_probabilities_sum_to_one():
    generator = TextGenerator()
    model = ReferenceModel(
        [generator.text() for _ in range(30)], 3, stored=quantise_round_trip
    )
    for history, _ in model.steps(generator.line(30)):
        tokens = [*model.followers[()], b"unknown"]
        assert sum(model.chance(history, token) for token in tokens) == pytest.approx(
            1, abs=0.04
        )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_match_reference_model_on_edge_cases(
    spark_at_scale, tmp_path, monkeypatch, order
):
    monkeypatch.setattr(split_contexts, "_WORDS_PER_SHARD", 2)
    generator = TextGenerator()
    rows = [
        *edge_case_rows(),
        *((n, generator.text(), None, "ab"[n % 2]) for n in range(100, 300)),
    ]
    rows.append((300, "again and " * 5000, None, "a"))
    docs = with_conflicting_columns(make_corpus(spark_at_scale, rows))
    model, scores = train_and_score(
        docs, col("source") == "a", f"{tmp_path}/model", order
    )
    assert len(model.split.longer) >= order - 2

    reference = ReferenceModel(
        [row[1] for row in rows if row[3] == "a"], order, stored=quantise_round_trip
    )
    expected = sorted((str(row[0]), reference.score(row[1])) for row in rows)
    actual = sorted((str(row.doc_id), row.score) for row in scores.collect())
    assert [doc_id for doc_id, _ in actual] == [doc_id for doc_id, _ in expected]
    assert [score for _, score in actual] == pytest.approx(
        [score for _, score in expected]
    )


def test_trigrams_of_skewed_context_are_balanced_across_shards(spark, tmp_path):
    texts = [" ".join(f"of the {n}-{k}" for k in range(100)) for n in range(300)]
    model = NgramModel.train(make_corpus(spark, texts), f"{tmp_path}/model")
    shards = (
        pa.ipc.open_file(path).get_batch(0)
        for path in tmp_path.glob("model/shards/*.arrow")
    )
    trigram_counts = [
        len(EliasFano(shard["words2"].values.to_numpy())) for shard in shards
    ]
    assert len(trigram_counts) == model.shards and max(trigram_counts) < 1.2 * np.mean(
        trigram_counts
    )


def test_saved_model_scores_new_texts_after_being_moved(spark, tmp_path):
    texts = ["the cat sat on the mat", "the dog sat on the cat"]
    NgramModel.train(make_corpus(spark, texts), f"{tmp_path}/first")
    (tmp_path / "first").rename(tmp_path / "moved")
    new_texts = ["The cat sat on the dog", "dog the on sat cat the", "zebra"]
    model = NgramModel.open(spark, f"{tmp_path}/moved")
    scores = model.score(make_corpus(spark, new_texts)).orderBy("doc_id")
    reference = ReferenceModel(texts, 3, stored=quantise_round_trip)
    assert [row.score for row in scores.collect()] == pytest.approx(
        list(map(reference.score, new_texts))
    )


def test_model_trained_on_empty_corpus_returns_zero_log_probability(
    spark, no_docs, tmp_path
):
    model, scores = train_and_score(no_docs, lit(True), f"{tmp_path}/model")
    assert scores.collect() == []
    assert model.score(make_corpus(spark, ["a b"])).collect() == [(0, 3, 0, 0.0, 0.0)]


def test_ngram_scores_matches_reference_sql_and_beats_unigrams_on_held_out_texts(
    spark, sample_dir
):
    documents = pd.read_parquet(f"{sample_dir}/documents.parquet")
    documents["learn"] = [crc32(str(n).encode()) % 5 != 1 for n in documents.doc_id]
    expected = duckdb.from_df(documents).query(
        "documents", read_reference_sql("unigram_scores")
    )
    actual = ngram_scores(spark, sample_dir).orderBy("doc_id").toPandas()
    pd.testing.assert_frame_equal(
        actual[expected.columns], expected.order("doc_id").df(), rtol=1e-9
    )
    assert actual.held_out.tolist() == (~documents.sort_values("doc_id").learn).tolist()
    assert (actual.score > actual.base_score)[actual.held_out].mean() > 0.7
