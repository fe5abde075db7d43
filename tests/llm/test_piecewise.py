from itertools import groupby

import numpy as np
import pytest

from rowtide.llm import piecewise
from rowtide.llm.arrays import splitmix64
from rowtide.llm.piecewise import (
    compare_versions,
    fingerprint_similarity,
    piecewise_hash,
)
from tests.llm.support import TextGenerator, make_corpus, edge_case_rows
from tests.support import to_multiset


def reference_fingerprint(text):
    """Compute the context-triggered piecewise hash one byte at a time."""
    window, windows = 0, []
    for byte in text.encode():
        window = window >> 8 | byte << 48
        windows.append(window)
    rolling_hashes = splitmix64(np.array(windows, np.uint64)).tolist()

    def compute_signature(block_size):
        sums = [0]
        for position, value in enumerate(rolling_hashes, 1):
            sums[-1] += value
            if value < 2**64 // block_size and position < len(rolling_hashes):
                sums.append(0)
        if len(sums) > 64:
            first_index = {total: n for n, total in reversed([*enumerate(sums)])}
            runs = groupby(
                enumerate(sums),
                lambda pair: pair[0] if first_index[pair[1]] == pair[0] else None,
            )
            sums = [sum(total for _, total in run) for _, run in runs]
        return (
            "".join(piecewise._BASE64[total % 64] for total in sums)
            if rolling_hashes
            else ""
        )

    block_size = next(3 << n for n in range(64) if (3 << n) * 64 >= len(rolling_hashes))
    while (
        block_size > 3
        and sum(value < 2**64 // block_size for value in rolling_hashes[:-1]) < 32
    ):
        block_size //= 2
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def test_fingerprints_match_reference_on_edge_cases(odd_docs, no_docs):
    hashed = compare_versions(odd_docs, {"self": "text"})
    expected = [
        (row[0], reference_fingerprint(row[1] or ""), 1.0) for row in edge_case_rows()
    ]
    assert to_multiset(
        hashed.select("doc_id", "fingerprint", "near_self")
    ) == to_multiset(expected)
    assert no_docs.select(piecewise_hash("text")).collect() == []


def test_similarity_decreases_with_larger_edits(spark):
    generator, rows = TextGenerator(), []
    for num_lines in range(5, 200, 5):
        text = generator.text(num_lines)
        other = generator.text(num_lines)
        middle = len(text) // 2
        edited = f"New. {text[:middle]}!{text[middle:]}"
        rows.append((text, edited, text[:middle] + other[middle:], other))
    versions = spark.createDataFrame(
        rows, "text string, touched string, half string, other string"
    )
    scores = compare_versions(
        versions, {name: name for name in versions.columns[1:]}
    ).toPandas()
    assert scores.near_touched.min() > 0.85
    assert 0.4 < scores.near_half.mean() < 0.6
    assert scores.near_other.max() < 0.2


def test_last_character_of_long_text_affects_fingerprint(spark):
    text = TextGenerator().text(3000)
    docs = make_corpus(spark, [text + suffix for suffix in "abcd"])
    assert docs.select(piecewise_hash("text")).distinct().count() > 1


def test_repetitive_prefix_does_not_dominate_similarity(spark):
    generator, rows = TextGenerator(), []
    for _ in range(60):
        prefix = f"{generator.line(5)}\n" * 100
        body = generator.text(50)
        other = generator.text(50)
        rows.append(
            (prefix + body, f"{prefix}{body[:2000]}!{body[2000:]}", prefix + other)
        )
    versions = spark.createDataFrame(rows, "text string, touched string, other string")
    scores = compare_versions(
        versions, {name: name for name in versions.columns[1:]}
    ).toPandas()
    assert scores.near_other.max() < 0.35
    assert scores.near_touched.min() > 0.85
    assert scores.fingerprint.tolist() == [*map(reference_fingerprint, scores.text)]


@pytest.mark.parametrize(
    ("first", "second", "expected"),
    [
        ("3:abcd:ef", "3:abxd:gh", 0.75),
        ("3:abcd:ef", "6:eg:h", 0.5),
        ("3:abcd:abcd", "12:abcd:abcd", 0.0),
        ("3::", "3:a:a", 0.0),
        ("3::", None, None),
    ],
)
def test_compares_only_signatures_with_same_block_size(spark, first, second, expected):
    pair = spark.createDataFrame([(first, second)], "a string, b string")
    assert pair.select(
        fingerprint_similarity("a", "b"), fingerprint_similarity("b", "a")
    ).first() == (expected, expected)
