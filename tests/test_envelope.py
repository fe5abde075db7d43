"""Tests for CDC envelope decoding and validation. The malformed lines are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.operators.conform import validate_lines, validate_table_lines, conform
from rowtide.sources.envelope import (
    ALL_FIELDS,
    decode,
    explode_images,
    may_belong_to,
    select_tables,
    decode_well_formed,
)
from rowtide.tables import CHARGEBACK, TABLES, TableSpec
from tests.support import lines, payload

VALID_PAYLOAD = payload(1, after={"id": 1, "text": "a"})

ENVELOPE_CASES = [
    (VALID_PAYLOAD, None),
    (f" \t{VALID_PAYLOAD}\r\n", None),
    (VALID_PAYLOAD.replace('"before": null', '"before": [1, {"a": 2}]'), None),
    (VALID_PAYLOAD.replace('"seq": 1', f'"seq": {-(2**63)}'), None),
    (None, "not_json"),
    ("", "not_json"),
    ("null", "not_json"),
    (f"[{VALID_PAYLOAD}]", "not_json"),
    (VALID_PAYLOAD[:-1], "not_json"),
    (VALID_PAYLOAD + VALID_PAYLOAD, "not_json"),
    (f"{VALID_PAYLOAD},{VALID_PAYLOAD}", "not_json"),
    (f"{VALID_PAYLOAD}]}}", "not_json"),
    (f"{VALID_PAYLOAD} trailing", "not_json"),
    (VALID_PAYLOAD.replace('"', "'"), "not_json"),
    (VALID_PAYLOAD.replace('"a"', "NaN"), "not_json"),
    (VALID_PAYLOAD.replace('"a"', '"a",'), "not_json"),
    (VALID_PAYLOAD.replace('"a"', '"a\tb"'), "not_json"),
    (VALID_PAYLOAD.replace('"a"', '"a\n, "b": 1'), "not_json"),
    (VALID_PAYLOAD.replace('"seq": 1', '"seq": 01'), "not_json"),
    ("{}", "bad_envelope"),
    (VALID_PAYLOAD.replace('"shop"', "5"), "bad_envelope"),
    (VALID_PAYLOAD.replace('"table"', '"Table"'), "bad_envelope"),
    (VALID_PAYLOAD.replace('"seq": 1', '"seq": "1"'), "bad_envelope"),
    (VALID_PAYLOAD.replace('"seq": 1', '"seq": 1.0'), "bad_envelope"),
    (VALID_PAYLOAD.replace('"seq": 1', f'"seq": {2**63}'), "bad_envelope"),
    (VALID_PAYLOAD.replace('"c"', '"C"'), "unknown_op"),
    (VALID_PAYLOAD.replace('"c"', "null"), "unknown_op"),
    (VALID_PAYLOAD.replace('"c"', '"u"'), "missing_image"),
    (payload(1, after='{"id": 1}'), "missing_image"),
]

PATCHES = st.text('{}[]",:\\ \n1x', max_size=2)
EDITS = st.tuples(st.integers(0, len(VALID_PAYLOAD)), st.integers(0, 3), PATCHES)

VALID_CASTS = [
    ("chargebackId", 2**53 + 1, 2**53 + 1),
    ("merchantId", "-007", -7),
    ("refundMode", -(2**31), -(2**31)),
    ("amount", "-999999999.99", Decimal("-999999999.99")),
    ("amount", 12, Decimal(12)),
    ("createdDate", "2024-01-01T20:00:00Z", datetime(2024, 1, 2, 1)),
    ("createdDate", "2009-07-01T00:00:00Z", datetime(2009, 7, 1, 6)),
    ("createdDate", "2024-03-10T02:30:00", datetime(2024, 3, 10, 2, 30)),
    (
        "createdDate",
        "1969-12-31T23:59:59.9999999999",
        datetime(1969, 12, 31, 23, 59, 59),
    ),
    ("remarks", "", ""),
    ("remarks", 10**50, str(10**50)),
    ("remarks", ' "é"\n\0' * 20_000, ' "é"\n\0' * 20_000),
]

INVALID_CASTS = {
    "merchantId": ["", " 1", "1\n", "+1", "1.0", "1e3", "١", 2**63],
    "refundMode": [2**31],
    "amount": ["1000000000.00", "1.005", ".5", "5.", "1,5", "NaN"],
    "createdDate": [
        "2023-02-29T00:00:00",
        "2024-01-01 00:00:00",
        "2024-01-01T24:00:00",
        "2024-01-01T00:00:60",
        "2024-01-01T00:00:00+05:00",
        "2024-01-01T00:00:00.",
        "0000-01-01T00:00:00",
        1700000000,
    ],
}


def make_chargeback_insert(**fields):
    return payload(1, after={"chargebackId": 1, **fields}, table="chargeback")


def in_order(df):
    return df.orderBy("line_id").collect()


@pytest.mark.parametrize("fields", [(), ["id", "text"], ALL_FIELDS])
def test_decode_requires_single_strict_json_object_with_complete_envelope(
    spark, fields
):
    decoded = in_order(
        decode(lines(spark, [text for text, _ in ENVELOPE_CASES]), fields)
    )
    assert [(row.payload, row.reason) for row in decoded] == ENVELOPE_CASES


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(EDITS, min_size=150, max_size=150))
def test_json_validation_matches_python_parser_on_fuzzed_lines(spark, edits):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    fuzzed = [
        VALID_PAYLOAD[:pos] + patch + VALID_PAYLOAD[pos + length :]
        for pos, length, patch in edits
    ]
    for row in decode(lines(spark, fuzzed), ALL_FIELDS).collect():
        assert (row.reason != "not_json") == is_json_object(row.payload), row.payload


def test_valid_values_are_cast_exactly(spark):
    feed_df = lines(
        spark, [make_chargeback_insert(**{name: raw}) for name, raw, _ in VALID_CASTS]
    )
    typed_rows = in_order(
        conform(validate_table_lines(feed_df, CHARGEBACK), CHARGEBACK, ["line_id"])
    )
    assert len(typed_rows) == len(VALID_CASTS)
    for row, (name, _, expected) in zip(typed_rows, VALID_CASTS):
        assert row[name] == expected


def test_rejects_values_requiring_lossy_or_lenient_casts(spark):
    cases = [(name, raw) for name, values in INVALID_CASTS.items() for raw in values]
    validated = in_order(
        validate_lines(
            lines(spark, [make_chargeback_insert(**{n: v}) for n, v in cases]), TABLES
        )
    )
    assert [(row.reason, row.bad_column) for row in validated] == [
        ("bad_value", n) for n, _ in cases
    ]


def test_reports_first_validation_failure_in_either_image(spark):
    key = {"chargebackId": 1}
    payloads = [
        payload(1, {**key, "refundMode": "x"}, {**key, "amount": "x"}, "chargeback"),
        payload(2, {**key, "amount": "x"}, {"CHARGEBACKID": 1}, "chargeback"),
        payload(3, {"amount": "x"}, key, "chargeback").replace(
            '"op": "u"', '"op": "c"'
        ),
        payload(4, None, {"amount": "x"}, "undeclared"),
        payload(5, None, {**key, "merchantID": "x"}, "chargeback"),
    ]
    validated = in_order(validate_lines(lines(spark, payloads), TABLES))
    assert [(row.reason, row.bad_column) for row in validated] == [
        ("bad_value", "amount"),
        ("null_key", None),
        *[(None, None)] * 3,
    ]


def test_operations_explode_into_changelog_rows(spark):
    old, new = {"id": 1}, {"id": 2}
    feed_df = lines(
        spark, [payload(1, None, new), payload(2, old, new), payload(3, old, None)]
    )
    rows = (
        explode_images(decode_well_formed(feed_df, ALL_FIELDS))
        .orderBy("seq", "sub")
        .collect()
    )
    assert [(row.seq, row.sub, row.row_kind, row.image["id"]) for row in rows] == [
        (1, 1, "+I", "2"),
        (2, 0, "-U", "1"),
        (2, 1, "+U", "2"),
        (3, 0, "-D", "1"),
    ]


def test_name_patterns_require_full_match(spark):
    names = ["a", "b", "ab", "A", "a\n", " b"]
    feed_df = decode_well_formed(
        lines(spark, [payload(1, after={}, db=name) for name in names])
    )
    assert [row.db for row in in_order(select_tables(feed_df, "a|b", "not.s"))] == [
        "a",
        "b",
    ]


def test_text_prefilter_drops_only_lines_from_other_tables(spark):
    expected = [
        VALID_PAYLOAD,
        VALID_PAYLOAD.replace("notes", "n\\u006ftes"),
        None,
        "heartbeat",
        VALID_PAYLOAD[:28],
    ]
    feed_df = lines(spark, [*expected, payload(1, after={}, table="notes_old")])
    assert [
        row.payload for row in in_order(feed_df.where(may_belong_to("notes")))
    ] == expected


@pytest.mark.parametrize(
    "types",
    [
        {"a": "int"},
        {"id": "double"},
        *({"id": "int", name: "int"} for name in ("ID", "dbid", "a.b")),
    ],
)
def test_rejects_invalid_table_specs(types):
    with pytest.raises(ValueError):
        TableSpec("bad", "id", types)
