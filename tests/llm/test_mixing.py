import random

import pytest
from pyspark.sql.functions import left, lit

from rowtide.llm import mixing
from rowtide.llm.mixing import Margin, Mixture, sample_mixture, mixing_decisions
from tests.llm.support import collect_by_id, make_corpus
from tests.support import to_multiset

CELL_SCHEMA = "cell array<string>, tokens long"


def probabilities(spark, mixture, cells):
    raked = mixture.rake(spark.createDataFrame(list(cells.items()), CELL_SCHEMA))
    return {tuple(cell): probability for cell, probability in raked.collect()}


def test_sample_matches_all_target_margins(spark):
    rng, rows = random.Random(0), []
    for n in range(12_000):
        source = rng.choice("aaaabbc")
        lang = rng.choice(["x", "x", "y"] if source == "a" else ["x", "y", None])
        rows.append((n, f"{rng.choice('ppq')} " * rng.randint(1, 20), lang, source))
    targets = {
        "source": {"a": 0.4, "b": 0.35, "c": 0.25},
        "lang": {"x": 0.45, "y": 0.35},
        "topic": {"p": 0.5, "q": 0.5},
    }
    mixture = Mixture(
        {name: Margin(shares) for name, shares in targets.items()}, token_share=0.4
    )
    docs = make_corpus(spark, rows)
    topic = left("text", lit(1))
    result = mixing_decisions(docs, mixture, topic).toPandas()

    token_budget = 0.4 * result.n_tokens.sum()
    for weights, tolerance in [(result.probability, 1e-4), (result.selected, 0.02)]:
        for name, shares in targets.items():
            actual_shares = (result.n_tokens * weights).groupby(
                result[name]
            ).sum() / token_budget
            assert actual_shares.to_dict() == pytest.approx(shares, abs=tolerance)
    sampled = sample_mixture(docs.repartition(5), mixture, topic)
    assert sorted(collect_by_id(sampled, "text")) == sorted(
        result.doc_id[result.selected]
    )


@pytest.mark.parametrize("max_local_cells", [mixing.MAX_LOCAL_CELLS, 0])
def test_local_and_distributed_raking_preserve_odds_ratio(
    spark, monkeypatch, max_local_cells
):
    monkeypatch.setattr(mixing, "MAX_LOCAL_CELLS", max_local_cells)
    cells = {("a", "x"): 800, ("a", None): 200, ("b", "x"): 100, ("b", None): 100}
    uniform = Mixture(
        dict.fromkeys("st", Margin(exponent=0)), token_share=0.1, tolerance=1e-3
    )
    sampled_tokens = {
        cell: p * cells[cell]
        for cell, p in probabilities(spark, uniform, cells).items()
    }
    assert sampled_tokens == pytest.approx(dict(zip(cells, [40, 20, 20, 40])), rel=1e-3)


def test_undersized_level_is_fully_sampled_and_shortfall_is_redistributed(spark):
    cells = {("tiny",): 10, ("big",): 690, ("mid",): 200, ("unwanted",): 100}
    margin = Margin({"tiny": 0.6, "big": 0.3, "mid": 0.1})
    actual = probabilities(spark, Mixture({"source": margin}, token_share=0.41), cells)
    assert actual == pytest.approx(dict(zip(cells, [1, 300 / 690, 0.5, 0])), abs=1e-6)


def test_last_margin_takes_precedence_when_margins_conflict(spark):
    mixture = Mixture(
        {"s": Margin({"a": 0.9}), "t": Margin({"x": 0.2})}, token_share=0.5
    )
    actual = probabilities(spark, mixture, {("a", "x"): 100, ("b", "y"): 100})
    assert actual == pytest.approx({("a", "x"): 0.2, ("b", "y"): 0.8})


def test_documents_with_same_keyword_share_topic(spark):
    docs = make_corpus(spark, ["Rivers and rivers meet lakes", "On RIVERS", "a b c"])
    topics = collect_by_id(mixing_decisions(docs), "topic")
    assert topics[0] == topics[1] is not None and topics[2] is None


def test_sample_matches_mixing_decisions_on_edge_cases(odd_docs, no_docs):
    decisions = mixing_decisions(odd_docs)
    assert decisions.where("probability BETWEEN 0 AND 1").count() == odd_docs.count()
    sampled = sample_mixture(odd_docs)
    assert sampled.columns == odd_docs.columns
    assert to_multiset(sampled.select("doc_id")) == to_multiset(
        decisions.where("selected").select("doc_id")
    )
    assert mixing_decisions(no_docs).collect() == []


def test_margin_rejects_shares_summing_above_one():
    with pytest.raises(ValueError, match="shares"):
        Margin({"a": 0.7, "b": 0.7})
