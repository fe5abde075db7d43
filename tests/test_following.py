"""Tests that schema evolution preserves every field and rejected lines never alter the target."""

from datetime import datetime
from decimal import Decimal
from itertools import batched

import pytest

from rowtide.operators import evolve
from rowtide.sinks.quarantine import Quarantine
from rowtide.sinks.target import ParquetTarget
from rowtide.sources.registry import Source
from rowtide.streaming.replicate import LineWriter
from tests.support import NOTES, to_multiset, lines, payload

NOTES_WITH_PRICE = NOTES.with_types({"size": "int", "price": "decimal(4,2)"})


@pytest.fixture
def target(spark, tmp_path):
    return ParquetTarget(spark, tmp_path, NOTES_WITH_PRICE)


def apply(spark, target, images, batch_size=100, evolve_schema=True):
    """Insert ``images`` and return each stored row's non-null fields and the rejection reasons."""
    quarantine = Quarantine(spark)
    writer = LineWriter(target, quarantine, [Source(2, "shop")], evolve_schema)
    for batch in batched(
        (payload(n, after=image) for n, image in enumerate(images)), batch_size
    ):
        writer.write(lines(spark, batch))
    fields = [target.spec.followed.get(name, name) for name in target.spec.columns]
    rows = target.read().orderBy("id").collect()
    stored_rows = [
        {name: value for name, value in zip(fields, row) if value is not None}
        for row in rows
    ]
    return stored_rows, to_multiset(quarantine.read().select("reason"))


def test_rejected_lines_do_not_modify_target(spark, target):
    drifted_fields = {"ghost": 1, "size": 2**40, "price": "123.456"}
    extra_fields = {f"junk{n}": n for n in range(5000)}
    images = [
        drifted_fields,
        {"id": 2, **drifted_fields, "price": "x"},
        {"id": 3, **extra_fields},
        {"id": 4},
    ]
    reasons = to_multiset([("null_key",), ("bad_value",), ("too_many_fields",)])
    assert apply(spark, target, images) == ([{"id": 4}], reasons)
    assert target.spec == NOTES_WITH_PRICE


def test_quarantines_only_lines_exceeding_field_limit(spark, target, monkeypatch):
    monkeypatch.setattr(evolve, "MAX_FOLLOWED_FIELDS", 2)
    images = [{"id": key, name: "x"} for key, name in enumerate("abca")]
    images[2]["size"] = 2**40
    assert apply(spark, target, images) == (
        [*images[:2], images[3]],
        to_multiset([("too_many_fields",)]),
    )
    assert target.spec.types == {**NOTES_WITH_PRICE.types, "a": "string", "b": "string"}


@pytest.mark.parametrize("batch_size", [1, 2, 3])
def test_types_and_values_are_independent_of_batch_size(spark, target, batch_size):
    images = [
        {
            "id": 1,
            "price": "1.5",
            "at": "2024-01-01T20:00:00Z",
            "fee": "0.10",
            "v": "1.10",
            "n": 7,
        },
        {
            "id": 2,
            "price": "1.234",
            "at": "2024-01-01T20:00:00.9",
            "fee": "-12.00",
            "v": "1.5",
        },
        {"id": 3, "price": "123", "at": "soon", "n": "07"},
    ]
    assert apply(spark, target, images, batch_size)[0] == [
        {"id": 1, "price": 1.5, "at": datetime(2024, 1, 2, 1), "fee": Decimal("0.1")}
        | {"v": "1.10", "n": "7"},
        {"id": 2, "price": Decimal("1.234"), "at": datetime(2024, 1, 1, 20), "fee": -12}
        | {"v": "1.5"},
        {"id": 3, "price": 123, "at": "soon", "n": "07"},
    ]
    assert target.spec.types == NOTES_WITH_PRICE.types | {
        "price": "decimal(19,3)",
        "at": "timestamp_ntz",
        "fee": "decimal(22,2)",
        **dict.fromkeys(["n", "v", "at_text"], "string"),
    }
