import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowtide.llm import decontamination, latent
from rowtide.llm.arrays import splitmix64
from rowtide.llm.decontamination import (
    LeakThresholds,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from rowtide.llm.jobs import benchmark_leaks, read_table
from rowtide.llm.latent import LatentSpace
from rowtide.llm.svd import randomised_svd
from rowtide.llm.text import code_points, words
from tests.llm.support import (
    SYLLABLES,
    TextGenerator,
    collect_by_id,
    make_corpus,
    edge_case_rows,
)
from tests.support import to_multiset

BENCHMARK_SCHEMA = "item_id long, text string, answer string"


def leaked_pairs(result):
    return set(
        map(tuple, result.selectExpr("doc_id", "explode(leaks.item_id)").collect())
    )


@given(st.lists(st.integers(0, 4)), st.lists(st.integers(0, 4)))
def test_lcs_length_matches_dynamic_programming_reference(a, b):
    table = np.zeros((len(a) + 1, len(b) + 1), int)
    for i, j in np.ndindex(len(a), len(b)):
        table[i + 1, j + 1] = max(
            table[i, j] + (a[i] == b[j]), table[i, j + 1], table[i + 1, j]
        )
    assert lcs_length(a, b) == table[-1, -1]


def test_randomised_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(1)
    dense = (
        rng.normal(size=(300, 40)) * 0.7 ** np.arange(40) @ rng.normal(size=(40, 40))
    )
    rows = [(list(range(40)), row.tolist()) for row in dense]
    matrix = spark.createDataFrame(rows, "columns array<int>, values array<float>")
    values, vectors = randomised_svd(matrix.repartition(3), width=40, rank=5)
    _, exact_values, exact_vectors = np.linalg.svd(dense)
    assert values == pytest.approx(exact_values[:5], rel=1e-3)
    assert np.abs(exact_vectors[:5] @ vectors) == pytest.approx(np.eye(5), abs=0.01)


def test_fit_uses_all_benchmark_passages(spark):
    items = [" ".join(f"i{m}w{n}" for n in range(20)) for m in range(12)]
    docs = make_corpus(spark, [TextGenerator().text()])
    space = LatentSpace.fit(docs, make_corpus(spark, items), rank=16, fit_passages=4)
    (passages,) = latent.passages(words(*code_points(pa.array(items))))
    assert np.linalg.norm(space.embed(passages), axis=1) == pytest.approx(1, abs=0.01)


def test_fit_uses_all_corpus_passages(spark):
    texts = [" ".join(f"d{m}w{n}" for n in range(20)) for m in range(12)]
    queries = make_corpus(spark, ["one short question of its own"])
    space = LatentSpace.fit(make_corpus(spark, texts), queries, rank=16, fit_passages=4)
    (passages,) = latent.passages(words(*code_points(pa.array(texts))))
    assert np.linalg.norm(space.embed(passages), axis=1) == pytest.approx(1, abs=0.01)


def test_fit_learns_dominant_corpus_topic_absent_from_benchmark(spark):
    items = [" ".join(f"i{m}w{n}" for n in range(5)) for m in range(200)]
    topic = "this footer closes every page"
    space = LatentSpace.fit(
        make_corpus(spark, [topic] * 50), make_corpus(spark, items), rank=16
    )
    (passages,) = latent.passages(words(*code_points(pa.array([topic]))))
    assert abs(space.embed(passages)[0, 0]) == pytest.approx(1, abs=0.01)


def test_randomised_svd_handles_skewed_and_duplicate_column_indices(spark):
    rng = np.random.default_rng(2)
    columns = rng.zipf(1.5, (3000, 6)) % 50
    values = rng.normal(size=columns.shape) * (rng.random(columns.shape) < 0.8)
    dense = np.zeros((len(columns), 60))
    np.add.at(dense, (np.arange(len(columns))[:, None], columns), values)
    rows = list(zip(columns.tolist(), values.tolist()))
    matrix = spark.createDataFrame(rows, "columns array<int>, values array<float>")
    actual, _ = randomised_svd(matrix.repartition(2), width=60, rank=45)
    assert actual == pytest.approx(
        np.linalg.svd(dense, compute_uv=False)[:45], rel=1e-3
    )


def test_latent_space_matches_dense_tfidf_reference(spark):
    generator = TextGenerator(seed=7)
    sizes = (0, 1, 15, 16, 17, 32, 33, 48, 49, 384, 385, 400, 401, 800)
    texts = [
        *(" ".join(generator.words(size)) for size in sizes),
        "echo " * 70,
        "tick tock " * 20,
    ]
    items = [" ".join(generator.words(size)) for size in (9, 40)]

    def count_terms(texts):
        terms = [
            words(*code_points(pa.array([text]))).hashes % latent.NUM_TERMS
            for text in texts
        ]
        terms = [ids.astype(int) for ids in terms if len(ids)]
        windows = [
            ids[n : n + 32]
            for ids in terms
            for n in range(0, max(len(ids) - 16, 1), 16)
        ]
        return np.array(
            [np.bincount(ids, minlength=latent.NUM_TERMS) for ids in windows]
        )

    def to_tfidf(counts):
        weights = (counts > 0) * (1 + np.log(counts.clip(1))) * idf
        return weights / np.linalg.norm(weights, axis=1, keepdims=True)

    text_counts = count_terms(texts)
    item_counts = count_terms(items)
    idf = np.log((len(text_counts) + 2) / ((text_counts > 0).sum(axis=0) + 1))
    shares = [(text_counts, 0.1), (item_counts, 0.9)]
    matrix = np.vstack(
        [to_tfidf(counts) * (share / len(counts)) ** 0.5 for counts, share in shares]
    )
    space = LatentSpace.fit(
        make_corpus(spark, texts),
        make_corpus(spark, items),
        len(matrix),
        fit_passages=7,
    )

    assert space.idf == pytest.approx(idf, rel=1e-6)
    projected = matrix @ space.basis
    eigenvalues = np.linalg.eigvalsh(matrix @ matrix.T)[::-1]
    assert projected.T @ projected == pytest.approx(np.diag(eigenvalues), abs=1e-6)
    (passages,) = latent.passages(words(*code_points(pa.array(texts))))
    assert space.embed(passages) == pytest.approx(
        to_tfidf(text_counts) @ space.basis, abs=1e-5
    )


def test_overlapping_passages_store_each_word_once(spark):
    passage_table = latent._build_passage_table(
        make_corpus(spark, [" ".join(TextGenerator().words(1600))])
    )
    num_passages, num_bytes = passage_table.selectExpr(
        "sum(size)", "sum(octet_length(passages))"
    ).first()
    assert num_passages == 99 and num_bytes <= 2.1 * 1600


def test_overlapping_passages_look_up_each_word_once():
    stats = Counter()

    class CountingBasis(np.ndarray):
        def take(self, terms, **kwargs):
            stats["lookups"] += terms.size
            return np.asarray(self).take(terms, **kwargs)

    basis = np.ones((latent.NUM_TERMS, 2), np.float32).view(CountingBasis)
    (passages,) = latent.passages(
        words(*code_points(pa.array([" ".join(TextGenerator().words(1600))])))
    )
    assert LatentSpace(np.ones(latent.NUM_TERMS, np.float32), basis).embed(
        passages
    ).shape == (99, 2)
    assert 1600 <= stats["lookups"] <= 1.05 * 1600


def test_pruning_low_norm_vectors_preserves_all_similar_pairs():
    rng = np.random.default_rng(4)
    vectors, query_vectors = (
        rng.normal(size=(n, 3)) * rng.random((n, 1)) for n in (400, 300)
    )
    norms, query_norms = (
        np.linalg.norm(matrix, axis=1) for matrix in (vectors, query_vectors)
    )
    unit_queries = query_vectors / query_norms[:, None]
    thresholds = rng.uniform(-0.1, 0.9, len(query_vectors))
    queries = decontamination._QueryPassages(
        np.arange(len(query_vectors)), unit_queries, query_norms, thresholds
    )
    rows, columns, cosines = map(np.concatenate, zip(*queries.near(vectors, norms)))
    projections = vectors @ unit_queries.T
    exact = projections / np.maximum(norms[:, None], query_norms)
    is_similar = (projections >= thresholds * query_norms) & (exact >= thresholds)
    assert sorted(zip(rows, columns)) == list(zip(*np.nonzero(is_similar)))
    assert cosines == pytest.approx(exact[rows, columns])


def test_word_hashes_match_position_weighted_reference_for_any_length():
    tokens = ["a", "été", "語", "b2", "abcde" * 14_000, "x" * 255, "xy" * 128]
    tokens += [f"w{n:04}" for n in range(7000)]
    weights = (splitmix64(np.arange(256)) | 1).tolist()
    sums = [
        sum(weights[n % 256] * ord(char) for n, char in enumerate(word)) % 2**64
        for word in tokens
    ]
    actual = words(*code_points(pa.array(["", ", ".join(tokens).upper()])))
    assert actual.hashes.tolist() == splitmix64(np.array(sums, np.uint64)).tolist()


def test_benchmark_leaks_finds_all_verbatim_copies_with_few_extra_matches(
    spark, sample_dir
):
    def read_normalised(name):
        rows = read_table(spark, sample_dir, name).collect()
        return [
            (row[0], " ".join(re.findall(r"[^\W_]+", row.text.lower()))) for row in rows
        ]

    items = read_normalised("benchmark")
    expected = {
        (n, m)
        for n, text in read_normalised("documents")
        for m, item in items
        if item in text
    }
    actual = leaked_pairs(benchmark_leaks(spark, sample_dir))
    assert expected and expected <= actual and len(actual) <= 1.05 * len(expected)


def test_retrieval_has_high_recall_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 60_000)
    generator = TextGenerator(seed=3)
    items = [generator.words(generator.random.randint(12, 90)) for _ in range(300)]
    texts = []
    for item in items[:150]:
        paraphrase = [
            generator.words(1)[0] if generator.random.random() < 0.25 else word
            for word in item
        ]
        texts.append(
            [
                *generator.words(generator.random.randint(0, 40)),
                *paraphrase,
                *generator.words(20),
            ]
        )
    texts += [generator.words(100) for _ in range(150)]
    expected = {
        (n, m)
        for n, text in enumerate(texts)
        for m, item in enumerate(items)
        if lcs_length(item, text) >= LeakThresholds.min_overlap * len(item)
    }

    rows = [(m, " ".join(item), None) for m, item in enumerate(items)]
    docs = make_corpus(spark, map(" ".join, texts))
    actual = leaked_pairs(
        find_leaks(docs, spark.createDataFrame(rows, BENCHMARK_SCHEMA))
    )
    assert len(expected) > 140
    assert len(actual & expected) >= 0.97 * len(expected)
    assert sum(n != m for n, m in actual) <= 1


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = "Which river flows through the old capital before it reaches the northern sea coast?"
    paraphrase = (
        "Say what river runs through the old town until it meets the northern sea."
    )
    filler = TextGenerator().text(20)
    texts = [
        f"{filler} {middle} {filler}"
        for middle in (paraphrase, f"{paraphrase} It is Blue Vorn.")
    ]
    docs = make_corpus(
        spark, [*texts, f"{filler} {question.upper()}", "Blue Vorn", filler]
    )
    result = find_leaks(
        docs, spark.createDataFrame([(9, question, "Blue Vorn")], BENCHMARK_SCHEMA)
    )

    leaks = collect_by_id(result, "leaks")
    assert {
        n: [leak.has_answer for leak in doc_leaks]
        for n, doc_leaks in leaks.items()
        if doc_leaks
    } == {
        1: [True],
        2: [False],
    }
    assert "northern sea" in texts[1][leaks[1][0].start : leaks[1][0].end]


def test_flags_excerpt_of_long_item(spark):
    generator = TextGenerator()
    item = generator.words(400)
    docs = make_corpus(
        spark,
        [f"{generator.text()} {' '.join(item[n : n + 30])}" for n in (0, 105, 370)],
    )
    result = find_leaks(
        docs, spark.createDataFrame([(1, " ".join(item), None)], BENCHMARK_SCHEMA)
    )
    assert leaked_pairs(result) == {(0, 1), (1, 1), (2, 1)}


def test_flags_short_excerpt_of_common_words(spark):
    generator = TextGenerator(seed=11)
    common = generator.random.choices(SYLLABLES["north"], k=LeakThresholds.min_run)
    item = [
        *(f"before{n}" for n in range(20)),
        *common,
        *(f"after{n}" for n in range(20)),
    ]
    texts = [
        [*generator.words(n), *common, *generator.words(40 - n)] for n in range(41)
    ]
    texts += [
        [*generator.words(20), *common[1:]],
        *(generator.words(200) for _ in range(40)),
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item), None)], BENCHMARK_SCHEMA)
    docs = make_corpus(spark, map(" ".join, texts))
    space = LatentSpace.fit(docs, benchmark)
    assert leaked_pairs(find_leaks(docs, benchmark, space=space)) == {
        (n, 1) for n in range(41)
    }
    assert set(
        collect_by_id(drop_contaminated(docs, benchmark, space=space), "text")
    ) == set(range(41, 82))


def test_finds_all_verbatim_runs_regardless_of_cosine_similarity(monkeypatch):
    monkeypatch.setattr(latent, "_PASSAGES_PER_STEP", 7)
    monkeypatch.setattr(decontamination, "_QUERIES_PER_STEP", 3)
    items = [
        [f"i{size}w{n}" for n in range(size)] for size in (0, 4, 5, 12, 13, 33, 3, 150)
    ]
    generator = TextGenerator()
    texts = []
    expected = []
    for m, item in enumerate(items):
        for start in range(max(len(item) - LeakThresholds.min_run, 0) + 1):
            run = item[start : start + LeakThresholds.min_run]
            texts += [
                [*generator.words(start), *run, *generator.words(start % 5)],
                run[:-1],
                run[-1:],
            ]
            expected += [
                [(m, " ".join(run))] * (len(item) >= LeakThresholds.min_words),
                [],
                [],
            ]

    table = pa.table(
        {"item_id": range(8), "text": [*map(" ".join, items)], "answer": [""] * 8}
    )
    zero_space = LatentSpace(
        np.ones(latent.NUM_TERMS, np.float32),
        np.zeros((latent.NUM_TERMS, 1), np.float32),
    )
    texts = [*map(" ".join, texts)]
    actual = decontamination._LeakSearcher(zero_space, table, LeakThresholds()).search(
        pa.array(texts)
    )
    for text, leaks, runs in zip(texts, actual.to_pylist(), expected, strict=True):
        assert [leak["item_id"] for leak in leaks] == [m for m, _ in runs]
        assert all(
            run in text[leak["start"] : leak["end"]]
            for leak, (_, run) in zip(leaks, runs)
        )


def test_ignores_coincidental_word_overlap(spark):
    generator = TextGenerator(seed=5)
    common = [word for word in generator.words(400) if word in SYLLABLES["north"]][:14]
    rare = [f"{word}x" for word in generator.words(14)]
    scattered = [
        word for rare_word in rare for word in (rare_word, *generator.words(40))
    ]
    injected = [
        [*generator.words(45), *tokens, *generator.words(45)]
        for tokens in (common, rare, scattered)
    ]
    docs = make_corpus(
        spark, [*map(" ".join, injected), *(generator.text(30) for _ in range(60))]
    )
    items = [(m, " ".join(item), None) for m, item in enumerate([common, rare])]
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)

    no_cosine_filter = LeakThresholds(min_cosine=-2)
    result = find_leaks(
        docs, benchmark, no_cosine_filter, LatentSpace.fit(docs, benchmark, rank=8)
    )
    assert to_multiset(
        result.selectExpr("doc_id", "explode(leaks.item_id)")
    ) == to_multiset([(0, 0), (1, 1)])


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    rows = edge_case_rows()
    long_doc_suffix_item = (2, rows[11][1][-200:], "")
    items = [
        (None, rows[0][1], None),
        *[long_doc_suffix_item] * 2,
        (3, None, None),
        (4, "x", ""),
    ]
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    expected_flags = [row[1] in (rows[0][1], rows[11][1]) for row in rows]

    flags = find_leaks(odd_docs, benchmark).select("doc_id", "contaminated")
    assert to_multiset(flags) == to_multiset(
        [(row[0], flag) for row, flag in zip(rows, expected_flags)]
    )
    clean_docs = drop_contaminated(odd_docs, benchmark)
    assert clean_docs.columns == odd_docs.columns
    assert to_multiset(clean_docs.select(clean_docs.columns[:4])) == to_multiset(
        [row for row, flag in zip(rows, expected_flags) if not flag]
    )


def test_empty_benchmark_flags_no_documents(spark):
    result = find_leaks(
        make_corpus(spark, ["some words"]), spark.createDataFrame([], BENCHMARK_SCHEMA)
    )
    assert result.collect() == [(0, False, [])]
