"""Tests for secret scanning. All credentials in this module are fake."""

import random
import re
from hashlib import sha256

import pytest

from rowtide.llm import randomness
from rowtide.llm.jobs import secret_spans
from rowtide.llm.randomness import ALPHABETS, randomness_p_value, infer_encoding
from rowtide.llm.secret_scan import find_secrets
from tests.llm.support import (
    TextGenerator,
    collect_by_id,
    make_corpus,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset

KEYWORD_PATTERN = "(password|passwd|secret|token|api_?key)"
SECRET_PATTERNS = [
    (
        "assign",
        rf"""(?ai){KEYWORD_PATTERN}["']?\x20*[:=]\x20*["']?([\w+/.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def random_token(rng, encoding, length):
    return "".join(rng.choices(ALPHABETS[encoding], k=length))


def find_random_spans(spark, texts, **kwargs):
    spans_by_id = collect_by_id(
        find_secrets(make_corpus(spark, texts), **kwargs), "spans"
    )
    return [
        [
            text[span.start : span.end]
            for span in spans_by_id[n]
            if span.kind == "random"
        ]
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("statistic", "freedom", "tail"),
    [(3.841, 1, 0.05), (9.210, 2, 0.01), (24.996, 15, 0.05)],
)
def test_chi_squared_tail_matches_tabulated_values(statistic, freedom, tail):
    assert randomness.chi_squared_tail(statistic, freedom) == pytest.approx(
        tail, rel=1e-3
    )


@pytest.mark.parametrize("encoding", ALPHABETS)
def test_p_values_are_calibrated_on_random_strings(encoding):
    rng = random.Random(0)
    assert infer_encoding(random_token(rng, encoding, 2000)) == encoding
    p_values = [
        randomness_p_value(random_token(rng, encoding, 40), encoding)
        for _ in range(2000)
    ]
    assert 0.02 < sum(p < 0.05 for p in p_values) / 2000 < 0.09


def test_each_randomness_test_detects_its_target_pattern():
    ascending = list(range(16)) * 4
    assert randomness.symbol_uniformity_p_value(ascending, 16) == 1
    assert randomness.symbol_uniformity_p_value([1, 9, 9, 1] * 8, 16) < 1e-6
    assert (
        randomness.class_uniformity_p_value(
            "abcdefghijklmnopqrstuvwxyz", ALPHABETS["base62"]
        )
        < 1e-6
    )
    assert randomness.runs_p_value(ascending, 16) < 1e-6
    assert randomness.serial_correlation_p_value(ascending) < 1e-6


def test_known_patterns_match_regex_reference_on_edge_cases(spark, tmp_path):
    edge_case_texts = [
        "😀 Password : 'hunter22' token=short secret=token=abcdef APIKEY\"=a.b/c+d",
        "token=x token=abcdef; toKen=abcdefg ſecret=abcdefg token\t=abcdefg",
        f"AKIA{'Z' * 15} xAKIAAKIA{'7' * 12}y {'a' * 23} G{'0f' * 12}G api_key={'9c' * 20}",
    ]
    rows = [
        *edge_case_rows(),
        *enumerate(edge_case_texts, 100),
        (200, "z " * 200_000 + edge_case_texts[2]),
    ]
    with_conflicting_columns(make_corpus(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )

    def build_expected_row(doc_id, text):
        spans = sorted(
            (match.start(), pattern_index, kind, match.end())
            for pattern_index, (kind, pattern, group, min_length) in enumerate(
                SECRET_PATTERNS
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        serialised = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        counts = (serialised.count(spec[0]) for spec in SECRET_PATTERNS)
        return doc_id, *counts, sha256(serialised.encode()).hexdigest(), serialised

    result = secret_spans(spark, str(tmp_path)).collect()
    actual = [
        (*row[:5], re.sub(r"random:\d+:\d+,?", "", row.spans).rstrip(","))
        for row in result
    ]
    assert to_multiset(actual) == to_multiset(
        [build_expected_row(*row[:2]) for row in rows]
    )


def test_detects_random_tokens_and_ignores_long_identifiers(spark):
    generator, rng = TextGenerator(), random.Random(1)
    keys = [
        random_token(rng, encoding, n)
        for encoding in ALPHABETS
        for n in range(32, 64, 2)
    ]
    non_secrets = [
        "AbstractSingletonProxyFactoryBeanDefinition",
        "pneumonoultramicroscopicsilicovolcanoconiosis",
        "usr/local/share/applications/settings",
        "test_that_the_parser_reads_2_lines",
        "0123456789abcdef0123456789abcdef0123456789abcdef",
        "31415926535897932384626433",
        "=" * 30 + "-" * 30,
    ]
    detected = find_random_spans(
        spark,
        [
            f"{generator.text()} {token} {generator.text()}"
            for token in keys + non_secrets
        ],
    )
    assert sum(spans == [key] for spans, key in zip(detected, keys)) >= 0.93 * len(keys)
    assert not any(detected[len(keys) :])


def test_detects_short_keys(spark):
    generator, rng = TextGenerator(), random.Random(3)
    keys = [random_token(rng, "base62", n) for n in range(16, 20) for _ in range(25)]
    non_secrets = [
        "internationalisation",
        "responsibilities",
        "well-known-author",
        "4111111111111111",
    ]
    detected = find_random_spans(
        spark,
        [
            f"{generator.text()} {token} {generator.text()}"
            for token in keys + non_secrets
        ],
    )
    assert sum(spans == [key] for spans, key in zip(detected, keys)) >= 0.93 * len(keys)
    assert not any(detected[len(keys) :])


def test_detects_keys_inside_paths(spark):
    generator, rng = TextGenerator(), random.Random(4)
    templates = [
        ("hooks/my-team/{}/send_message", encoding) for encoding in ALPHABETS
    ] * 10
    templates += [("usr/local/share/applications/settings/{}", "hex")] * 20
    keys = [random_token(rng, encoding, 40) for _, encoding in templates]
    paths = [template.format(key) for (template, _), key in zip(templates, keys)]
    paths += [
        "hooks/my-team/AbstractSingletonProxyFactoryBeanDefinition/release_notes_and_history"
    ]
    detected = find_random_spans(
        spark, [f"{generator.text()} {path} {generator.text()}" for path in paths]
    )
    assert sum(spans == [key] for spans, key in zip(detected, keys)) >= 0.93 * len(keys)
    assert not detected[-1]


def test_false_discovery_control_suppresses_tokens_in_hex_dumps(spark):
    rng = random.Random(2)
    dumps = [
        " ".join(random_token(rng, "hex", 2) for _ in range(200)) for _ in range(100)
    ]
    dump_texts = [f"{dump} {random_token(rng, 'hex', 20)}" for dump in dumps]
    prose_text = f"{TextGenerator().text(20)} {random_token(rng, 'hex', 64)}"
    assert (
        sum(map(len, find_random_spans(spark, dump_texts, false_discovery_rate=1))) > 90
    )
    *dump_spans, prose_spans = find_random_spans(spark, [*dump_texts, prose_text])
    assert prose_spans and not any(dump_spans)


def test_empty_corpus_returns_no_rows(no_docs):
    assert find_secrets(no_docs).collect() == []
