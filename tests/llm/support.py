"""Helpers for building small test corpora. All text is synthetic."""

import random
from itertools import accumulate, product

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "north": ["ka", "ri", "to", "mu", "se", "lin", "var", "ok"],
    "south": ["zé", "bou", "ña", "qui", "ade", "gör", "ph", "yw"],
}

RESULT_COLUMNS = [
    *("document", "Document_", "fingerprint", "leader", "score", "it", "leaks", "cell"),
    *(
        "probability",
        "selected",
        "n_tokens",
        "block",
        "learn",
        "ids",
        "shard",
        "spans",
        "good",
    ),
]
"""Column names used by operators that may collide with input columns."""


class TextGenerator:
    """Generates text in a synthetic language, with word frequencies that follow Zipf's law."""

    def __init__(self, language="north", seed=0):
        self.random = random.Random(seed)
        syllables = SYLLABLES[language]
        self._words = [
            "".join(word) for n in (1, 2, 3, 4) for word in product(syllables, repeat=n)
        ]
        self._weights = list(
            accumulate(1 / rank for rank in range(3, len(self._words) + 3))
        )

    def words(self, count):
        return self.random.choices(self._words, cum_weights=self._weights, k=count)

    def line(self, word_count):
        return " ".join(self.words(word_count)).capitalize() + "."

    def text(self, lines=3):
        return "\n".join(self.line(self.random.randint(8, 40)) for _ in range(lines))


def edge_case_rows():
    """Return rows covering nulls in every column, blank and long texts, and duplicate IDs and rows."""
    generator = TextGenerator(seed=7)
    text = generator.text()
    other_text = generator.text()
    return [
        (1, text, "north", "a"),
        (1, text, "north", "a"),
        (1, other_text, "north", None),
        (None, text, None, "b"),
        (None, None, None, None),
        (2, None, "north", "a"),
        (3, "", "north", "a"),
        (4, " \t\r\n\x0b\x0c ", "south", "b"),
        (5, "x", None, "b"),
        (
            6,
            "ÉCOLE İstanbul 東京タワー 😀\x00\x1c   <|endoftext|> 'll\n\n",
            "south",
            "a",
        ),
        (-(2**63), "12 34 !!", "north", "a"),
        (2**63 - 1, generator.text(lines=4000), "north", "b"),
        (7, "y" * 300_000, "south", "b"),
    ]


def make_corpus(spark, rows):
    """Create a documents DataFrame from strings or tuples. Omitted trailing columns are null."""
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded = [(*row, None, None)[:4] for row in records]
    return spark.createDataFrame(
        spark.sparkContext.parallelize(padded, 3), DOCUMENT_SCHEMA
    )


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"map('own', 1) AS {name}" for name in RESULT_COLUMNS)
    )


def collect_by_id(result, column):
    return dict(result.select("doc_id", column).collect())
