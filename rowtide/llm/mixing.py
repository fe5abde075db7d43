"""Corpus sampling that meets target token shares on several margins at once.

Documents are grouped into cells, one per combination of levels such as source, language and topic.
Raking, or iterative proportional fitting (Deming and Stephan, 1940), scales the cell weights to each
margin in turn until convergence. A weight, capped at 1, is a document's sampling probability.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from rowtide.llm.arrays import sequence_indices
from rowtide.llm.rows import row_key, unique_column_name
from rowtide.llm.tasks import map_texts
from rowtide.llm.text import code_points, words
from rowtide.operators.skew import lookup_join
from rowtide.workspace import materialize

NUM_TOPICS = 8

MAX_LOCAL_CELLS = 200_000
"""Maximum number of cells to rake on the driver. Larger inputs use Spark, with the same result."""

_KEY_WORD_LETTERS = 5
_WEIGHT_RANGE = 1e100


@dataclass(frozen=True)
class Margin:
    """Target shares for the levels of one column. Null counts as a level.

    ``shares`` sets fixed shares for some levels. The others split the remainder in proportion to
    their token counts raised to ``exponent``: 1 keeps their proportions, and 0 makes them equal.
    """

    shares: Mapping[str, float] = field(default_factory=dict)
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.shares.values(), default=0) < 0
            or sum(self.shares.values()) > 1 + 1e-9
        ):
            raise ValueError("shares must not be negative or add up to more than 1")


@dataclass(frozen=True)
class Mixture:
    """Target ``margins`` for a sample containing ``token_share`` of all tokens.

    Sampling is without replacement. A level with too few tokens for its share is kept in full, and
    the shortfall is distributed proportionally across the margin's other levels. If the margins
    conflict, fitting stops after ``max_sweeps`` with the last margin satisfied.
    """

    margins: Mapping[str, Margin]
    token_share: float = 0.6
    tolerance: float = 1e-5
    max_sweeps: int = 200
    seed: int = 0

    def calibrate(self, doc_stats: DataFrame) -> DataFrame:
        """Sum the documents' ``n_tokens`` by ``cell`` and apply :meth:`rake`."""
        cells = doc_stats.groupBy("cell").agg(F.sum("n_tokens").alias("tokens"))
        return self.rake(materialize(cells))

    def draws(self, doc_key: Column, probability: Column) -> Column:
        """Return whether a document is sampled. Hashing keeps this stable across partitioning and retries."""
        uniform = shiftrightunsigned(xxhash64(lit(self.seed), doc_key), 11) / 2**53
        return uniform < probability

    def rake(self, cells: DataFrame) -> DataFrame:
        """Fit the sampling ``probability`` of each ``cell`` (an array of levels) from its ``tokens``."""
        levels = materialize(self._targets(cells))
        for axis in range(len(self.margins)):
            targets = levels.where(col("axis") == axis).selectExpr(
                "level", f"target AS t{axis}"
            )
            cells = lookup_join(
                cells.withColumn("level", _level_join_key(axis)), targets, ["level"]
            )
        cells = materialize(cells.drop("level"))
        fit = (
            self._rake_in_memory
            if cells.count() <= MAX_LOCAL_CELLS
            else self._rake_in_spark
        )
        return fit(cells).selectExpr("cell", "least(weight, 1D) AS probability")

    def _targets(self, cells: DataFrame) -> DataFrame:
        """Compute the ``target`` token count for each ``level`` on each ``axis``."""
        exploded = cells.select(posexplode("cell").alias("axis", "name"), "tokens")
        levels = materialize(
            exploded.groupBy("axis", "name").agg(F.sum("tokens").alias("tokens"))
        )
        margins = list(self.margins.values())
        fixed_share = _value_for_axis(
            [_build_share_map(margin.shares)[col("name")] for margin in margins]
        )
        tempered = F.pow(
            "tokens", _value_for_axis([margin.exponent for margin in margins])
        )
        free_weight = when(fixed_share.isNull() & (col("tokens") > 0), tempered)
        remainder = _value_for_axis(
            [max(1 - sum(margin.shares.values()), 0) for margin in margins]
        )
        free_totals, totals = self._sums(levels, free_weight, col("tokens"))
        share = coalesce(
            fixed_share,
            try_divide(remainder * free_weight, _value_for_axis(free_totals)),
            lit(0.0),
        )

        # Newton's method on each margin's total, which is piecewise linear in its scale.
        budget = scales = self.token_share * totals
        while True:
            uncapped = share * _value_for_axis(scales)
            target = least(uncapped, col("tokens"))
            allocated, slope = self._sums(
                levels, target, when(uncapped < col("tokens"), share)
            )
            under_budget = (budget - allocated > 1e-9 * budget) & (slope > 0)
            if not under_budget.any():
                return levels.select(
                    "axis", array("name").alias("level"), target.alias("target")
                )
            scales = scales + np.divide(
                budget - allocated, slope, np.zeros_like(slope), where=under_budget
            )

    def _sums(self, levels: DataFrame, *columns: Column) -> np.ndarray:
        """Sum each of ``columns`` by axis."""
        sums = np.zeros((len(columns), len(self.margins)))
        for axis, *axis_sums in (
            levels.groupBy("axis").agg(*map(F.sum, columns)).collect()
        ):
            sums[:, axis] = [value or 0 for value in axis_sums]
        return sums

    def _rake_in_memory(self, cells: DataFrame) -> DataFrame:
        axes = range(len(self.margins))
        table = cells.withColumns(
            {f"l{axis}": col("cell")[axis] for axis in axes}
        ).toArrow()
        tokens = table["tokens"].to_numpy()
        weights = np.ones(len(table))
        level_columns = (table[f"l{axis}"].combine_chunks() for axis in axes)
        level_codes = [
            column.dictionary_encode("encode").indices.to_numpy()
            for column in level_columns
        ]
        for _ in range(self.max_sweeps):
            max_error = 0.0
            for axis, codes in enumerate(level_codes):
                level_totals = np.bincount(codes, tokens * np.minimum(weights, 1))[
                    codes
                ]
                ratio = np.divide(
                    table[f"t{axis}"],
                    level_totals,
                    np.ones(len(level_totals)),
                    where=level_totals > 0,
                )
                weights = np.minimum(weights * ratio, _WEIGHT_RANGE)
                max_error = np.abs(ratio - 1).max(initial=max_error)
            if max_error <= self.tolerance:
                break
        fitted = pa.table({"cell": table["cell"], "weight": weights})
        return cells.sparkSession.createDataFrame(
            fitted, "cell array<string>, weight double"
        )

    def _rake_in_spark(self, cells: DataFrame) -> DataFrame:
        cells = cells.withColumn("weight", lit(1.0))
        for _ in range(self.max_sweeps):
            cells = cells.withColumn("gap", lit(0.0))
            for axis in range(len(self.margins)):
                cells = cells.withColumn("level", _level_join_key(axis))
                level_totals = cells.groupBy("level").agg(
                    expr("sum(tokens * least(weight, 1)) AS held")
                )
                ratio = expr(f"if(held > 0, t{axis} / held, 1)")
                updates = {
                    "weight": least(col("weight") * ratio, lit(_WEIGHT_RANGE)),
                    "gap": greatest("gap", F.abs(ratio - 1)),
                }
                joined = lookup_join(cells, level_totals, ["level"])
                cells = materialize(joined.withColumns(updates).drop("held", "level"))
            if cells.where(col("gap") > self.tolerance).isEmpty():
                break
        return cells


BALANCED = Mixture(
    {
        "source": Margin(exponent=0.5),
        "lang": Margin(exponent=0.7),
        "topic": Margin(exponent=0.5),
    }
)
"""Flattens all three margins so that no large source, language or topic dominates the sample."""


def mixing_decisions(
    docs: DataFrame, mixture: Mixture = BALANCED, topic: Column | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, levels, ``n_tokens``, ``probability`` and ``selected`` flag.

    Tokens are words. A text with no tokens does not affect the fit and gets its cell's probability.
    Rows with the same ID and text share one random draw.

    Without ``topic`` labels, documents are assigned to ``NUM_TOPICS`` buckets by the hash of their
    keyword: the most frequent word of at least five letters. If there is none, the topic is null.
    """
    doc_stats = materialize(
        docs.select(row_key().alias("document"), *_cell_and_token_count(mixture, topic))
    )
    return lookup_join(doc_stats, mixture.calibrate(doc_stats), ["cell"]).select(
        "document.doc_id",
        *(col("cell")[axis].alias(name) for axis, name in enumerate(mixture.margins)),
        "n_tokens",
        "probability",
        mixture.draws(col("document"), col("probability")).alias("selected"),
    )


def sample_mixture(
    docs: DataFrame, mixture: Mixture = BALANCED, topic: Column | None = None
) -> DataFrame:
    """Return the rows that :func:`mixing_decisions` selects, with all their original columns."""
    cell, n_tokens = _cell_and_token_count(mixture, topic)
    cell_col = unique_column_name(docs, "cell")
    probability_col = unique_column_name(docs, "probability")
    probabilities = mixture.calibrate(docs.select(cell, n_tokens)).toDF(
        cell_col, probability_col
    )
    weighted = lookup_join(
        docs.withColumn(cell_col, cell), probabilities, [cell_col], salt_by=[row_key()]
    )
    return weighted.where(mixture.draws(row_key(), col(probability_col))).drop(
        cell_col, probability_col
    )


def _cell_and_token_count(
    mixture: Mixture, topic: Column | None
) -> tuple[Column, Column]:
    """Build the ``cell`` and ``n_tokens`` column expressions for a document."""
    text_stats = map_texts(_tokens_and_topics, "n_tokens long, topic int", "text")
    topic = text_stats["topic"] if topic is None else topic
    levels = (topic if name == "topic" else col(name) for name in mixture.margins)
    cell = array(*(level.cast("string") for level in levels))
    return cell.alias("cell"), text_stats["n_tokens"].alias("n_tokens")


def _level_join_key(axis: int) -> Column:
    """Return a cell's level on one axis, wrapped in an array to make the join null-safe."""
    return F.slice("cell", axis + 1, 1)


def _value_for_axis(values: Sequence[Column | float] | np.ndarray) -> Column:
    return array(*(lit(value).cast("double") for value in values))[col("axis")]


def _build_share_map(shares: Mapping[str, float]) -> Column:
    entries = (
        lit(part)
        for name, share in shares.items()
        for part in (str(name), float(share))
    )
    return create_map(*entries).cast("map<string, double>")


def _tokens_and_topics(texts: pa.Array) -> pa.Array:
    tokens = words(*code_points(texts))
    text_word_keys = sequence_indices(tokens.per_text) << 32 | (
        tokens.hashes >> 32
    ).view(np.int64)
    keys, counts = np.unique(
        text_word_keys[tokens.lengths >= _KEY_WORD_LETTERS], return_counts=True
    )
    top_keywords = np.zeros(len(texts), np.int64)
    np.maximum.at(top_keywords, keys >> 32, counts << 32 | keys & (2**32 - 1))
    topics = pa.array(top_keywords % NUM_TOPICS, pa.int32(), mask=top_keywords == 0)
    return pa.StructArray.from_arrays(
        [pa.array(tokens.per_text), topics], ["n_tokens", "topic"]
    )
