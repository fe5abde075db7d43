from itertools import product

import numpy as np
import pytest

from rowtide.llm.crf import ChainCrf
from rowtide.llm.jobs import line_quality
from rowtide.llm.quality import QualityModel
from tests.llm.support import TextGenerator, make_corpus

LABEL_SCHEMA = "doc_id long, quality int"


def enumerate_labellings(model, features):
    """Return all label sequences for a single chain and their probabilities."""
    paths = np.array(list(product([0, 1], repeat=len(features))))
    transition_scores = model.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    weights = np.exp(paths @ (features @ model.weights) + transition_scores)
    return paths, weights / weights.sum()


def test_crf_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 6, 2, 4])
    model = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(13, 3))
    chains = (
        enumerate_labellings(model, chain)
        for chain in np.split(features, np.cumsum(lengths)[:-1])
    )
    expected = np.concatenate([probs @ paths for paths, probs in chains])
    assert model.marginals(features, lengths) == pytest.approx(expected)


def test_crf_fit_maximises_regularised_log_likelihood():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20, 4, 2))
    labels = rng.integers(0, 2, (20, 4))
    fitted = ChainCrf.fit(features.reshape(-1, 2), labels.ravel(), np.full(20, 4))

    def objective(parameters):
        model = ChainCrf(parameters[:2], parameters[2:].reshape(2, 2))
        probs = [
            enumerate_labellings(model, x)[1][y @ [8, 4, 2, 1]]
            for x, y in zip(features, labels)
        ]
        return np.log(probs).sum() - parameters @ parameters / 2

    optimum = np.append(fitted.weights, fitted.transitions)
    assert all(
        objective(optimum + delta) < objective(optimum)
        for delta in rng.normal(0, 0.05, (20, 6))
    )


def test_detects_low_quality_lines_from_document_level_labels(spark):
    generator = TextGenerator()

    def make_junk_line():
        return " ".join(f"{word.upper()}$$" for word in generator.words(20))

    def make_low_quality_text():
        return f"{generator.text(1)}\n{make_junk_line()}\n{make_junk_line()}"

    texts = [
        generator.text(5) if n % 3 else make_low_quality_text() for n in range(150)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 3 > 0)) for n in range(150)], LABEL_SCHEMA
    )
    model = QualityModel.learn(
        make_corpus(spark, texts), labels, max_documents=120, max_lines=450
    )

    lines = [
        generator.line(30),
        make_junk_line(),
        make_junk_line(),
        generator.line(30),
        generator.line(10),
    ]
    (result,) = (
        make_corpus(spark, ["\n".join(lines)]).select(model.assess("text")).first()
    )
    assert [prob > 0.5 for prob in result.lines] == [True, False, False, True, True]
    assert result.good_share == pytest.approx(
        np.average(result.lines, weights=list(map(len, lines)))
    )
    long_doc = make_corpus(
        spark,
        [
            "\n".join(
                generator.line(15) if n % 50 else make_junk_line()
                for n in range(20_000)
            )
        ],
    )
    probs = np.array(long_doc.select(model.assess("text")["lines"]).first()[0]).reshape(
        -1, 50
    )
    assert (probs.argmin(axis=1) == 0).all()


def test_per_class_recall_is_high_on_held_out_documents(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")
    predictions = (
        line_quality(spark, sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert (predictions.predicted == predictions.quality).groupby(
        predictions.quality
    ).mean().min() >= 0.9


@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 1)],
        [(1, 1), (2**63 - 1, 1), (3, 0), (5, 0), (5, 1), (None, 1), (6, None)],
    ],
)
def test_scores_edge_case_rows_regardless_of_labels(spark, odd_docs, no_docs, labels):
    model = QualityModel.learn(odd_docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    scored = odd_docs.select("text", model.assess("text")["score"]).collect()
    assert len(scored) == odd_docs.count()
    assert all(0 <= score <= 1 if text else score == 0 for text, score in scored)
    assert no_docs.select(model.assess("text")).collect() == []
