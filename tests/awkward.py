"""A small edge-case dataset with key collisions, ties, nulls and late-arriving data.

All values are synthetic, including the phone numbers, identity numbers and the deliberately
corrupted lines.
"""

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product

from rowtide.tables import API_LOGS, CHARGEBACK, REFUND_REQUESTS, TABLES, TRANSACTION
from tests.support import make_change

HOT_KEY = 7
KEYS = [*range(-2, 40), 2**53 + 1, 2**63 - 1, -(2**63)]
START = datetime(2024, 5, 14, 12)
NEW_YORK_DST_GAP = datetime(2024, 3, 10, 2, 30)

SOURCES = [
    {"dbId": 1, "db": "pay_cards", "start_seq": 20, "dump_seq": 150},
    {"dbId": 2, "db": "pay_core", "start_seq": 40, "dump_seq": None},
    {"dbId": 4, "db": "pay_shard_01", "start_seq": -5, "dump_seq": 0},
]

_VALUES_BY_TYPE = {
    "bigint": [1, 2, HOT_KEY, HOT_KEY, 11, 999, 2**63 - 1],
    "int": [0, 1, 2, 2, 2, 2, 3, -(2**31)],
    "decimal(11,2)": [
        Decimal(text) for text in ("5", "5", "5", "0", "-0.01", "999999999.99")
    ],
    "timestamp_ntz": [
        *(
            NEW_YORK_DST_GAP + timedelta(seconds=offset)
            for offset in (0, 0, 600, 1201, 3600)
        ),
        datetime(2009, 7, 1),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2024, 5, 14, 23, 59, 59),
    ],
    "string": ["", " ", 'it\'s "quoted"', "two\nlines", "café", "café", "\U0001f4b3"],
}
_TEXT_BY_NAME = {
    "currency": ["PKR", "PKR", "PKR", " pkr ", "", "\tPKR", "uſd"],
    "status": ["OPEN", "OPEN", " open", "Review ", "revıew", "WON", ""],
    "mobileNo": ["01", "01", "01", "02", "03", "04", "é", "", "00000000000"],
    "cnic": ["a", "b", *[""] * 9],
    "ResponseCode": ["0000", "0000", "0000 ", "0", "0014", ""],
    "payment_ids": ["7", " 7, 7,007 ,,x", "1,2,\t3", "9" * 19, "-1", "٧", "", " , "],
    "Response": [
        '{"latencyMs": 12}',
        ' {"latencyMs": 9223372036854775807}\n',
        '{"latencyMs": 9223372036854775808}',
        '{"latencyMs": "12"}',
        '{"latencyMs": 1.0}',
        '{"LatencyMs": 3, "inner": {"latencyMs": 4}}',
        '{"latencyMs": 5}{}',
        '[{"latencyMs": 6}]',
        "<reply/>",
    ],
}
_DB_NAMES = ["pay_core"] * 6 + ["pay_shard_01", "pay_cards", "PAY_CORE", "pay_core\n"]
_INVALID_VALUES = [
    "",
    "12 ",
    "+1",
    "1.005",
    "1e3",
    2**63,
    2**31,
    "1234567890.00",
    "2023-02-29T00:00:00",
]


def generate_edge_case_tables(seed=0):
    rng = random.Random(seed)
    return {
        "source_dbs": SOURCES,
        "change_lines": _lines(rng, 900),
        "transaction_changes": generate_edge_case_changes(rng, TRANSACTION),
        "api_log_changes": generate_edge_case_changes(rng, API_LOGS),
        "chargeback_changes": generate_edge_case_changes(rng, CHARGEBACK),
        "refund_changes": generate_edge_case_changes(rng, REFUND_REQUESTS),
        "transaction_dump": _random_table(rng, TRANSACTION),
        **{f"wh_{spec.name}": _random_table(rng, spec) for spec in TABLES},
    }


def generate_edge_case_changes(rng, spec, count=300):
    """Generate a shuffled change log.

    Includes duplicates, unpaired update images, primary key changes and out-of-order commit times.
    """
    rows, latest = [], {}
    for seq in range(-10, count):
        db_id, key = rng.choice([1, 1, 1, 2, 3]), _random_key(rng)
        old = latest.get((db_id, key)) or _random_row(rng, spec, key)
        new = _mutate_row(rng, spec, old)
        latest[db_id, new[spec.key]] = new
        kinds = rng.choice([["+I"]] * 4 + [["-U", "+U"]] * 6 + [["-D"], ["-U"], ["+U"]])
        ts = _random_timestamp(rng, seq)
        rows += [
            make_change(seq, kind, db_id, ts, **(old if "-" in kind else new))
            for kind in kinds
        ]
    rows += rng.choices(rows, k=count // 5)
    rng.shuffle(rows)
    return rows


def _random_key(rng):
    return HOT_KEY if rng.random() < 1 / 3 else rng.choice(KEYS)


def _random_timestamp(rng, seq):
    """Return a time on a five-minute boundary or a microsecond after, to test exact thresholds."""
    step = seq + rng.choice([0, 0, 0, -6, 6, -600])
    return START + timedelta(minutes=5 * step, microseconds=rng.choice([0, 0, 0, 1]))


def _random_row(rng, spec, key):
    def random_value(name, dtype):
        choices = _TEXT_BY_NAME.get(name) if dtype == "string" else None
        return (
            None
            if rng.random() < 0.12
            else rng.choice(choices or _VALUES_BY_TYPE[dtype])
        )

    return {
        **{name: random_value(name, dtype) for name, dtype in spec.types.items()},
        spec.key: key,
    }


def _mutate_row(rng, spec, row):
    other = _random_row(rng, spec, _random_key(rng))
    mutation_rate = rng.choice([0, 0.1, 0.6])
    return {
        name: other[name] if rng.random() < mutation_rate else row[name] for name in row
    }


def _random_table(rng, spec):
    """Generate rows, about a third of them near-duplicates of a settled row, created minutes apart."""
    template = {
        **_random_row(rng, spec, HOT_KEY),
        "mobileNo": "01",
        "merchantID": 1,
        "amount": Decimal(5),
    }
    template["status"] = 2 if spec.types.get("status") == "int" else "OPEN"
    rows = []
    for key, db_id in rng.sample(list(product(KEYS, (1, 2, 3, 4))), 140):
        row = _random_row(rng, spec, key)
        if rng.random() < 1 / 3:
            row = {**template, spec.key: key, "createdDate": row["createdDate"]}
        rows.append({**row, "dbId": db_id})
    return rows


def _lines(rng, count):
    rows = []
    for line_id in rng.sample(range(3 * count), count):
        seq = rng.randrange(-10, 300)
        ts = _random_timestamp(rng, seq) if rng.random() < 0.97 else NEW_YORK_DST_GAP
        rows.append(
            {
                "line_id": line_id,
                "batch_id": rng.randrange(count // 2),
                "message_key": rng.choice([None, "", str(_random_key(rng))]),
                "committed_at": ts,
                "received_at": ts
                + timedelta(seconds=rng.choice([-1, 0, 0, 1, 1800, 86400])),
                "payload": _random_payload(rng, seq),
            }
        )
    return rows


def _random_payload(rng, seq):
    spec = rng.choice(TABLES)
    old = _random_row(rng, spec, _random_key(rng))
    envelope = {
        "db": rng.choice(_DB_NAMES),
        "table": rng.choice([spec.name] * 9 + [spec.name.title(), f"{spec.name}_old"]),
        "seq": seq,
        "op": rng.choice("ccuud"),
        "before": _random_image(rng, old),
        "after": _random_image(rng, _mutate_row(rng, spec, old)),
        "origin": {"db": "pay_core", "table": "chargeback"},
    }
    if rng.random() < 0.08:
        envelope[rng.choice(list(envelope))] = rng.choice(
            [None, 1.5, "U", [], 2**63, "{}"]
        )
    text = json.dumps(envelope, ensure_ascii=rng.random() < 0.5)
    edge_cases = [
        None,
        "",
        "[]",
        text[:-1],
        text + text,
        f"\t{text}\n",
        text.replace("k", "\\u006b"),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.1 else text


def _random_image(rng, row):
    def serialize(value):
        if isinstance(value, datetime):
            return value.isoformat() + rng.choice(["", "Z", ".9999999", ".5Z"])
        quoted = isinstance(value, Decimal) or value is not None and rng.random() < 0.1
        return str(value) if quoted else value

    image = {name: serialize(value) for name, value in row.items()}
    if rng.random() < 0.12:
        image[rng.choice(list(image))] = rng.choice([None, *_INVALID_VALUES])
    if rng.random() < 0.2:
        image[rng.choice(["reasonCode", "CREATEDDATE", "a.b"])] = rng.choice(
            [None, "x", 1]
        )
    return image
