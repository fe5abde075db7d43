"""Source table specs and the change feed and target schemas derived from them."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from hashlib import sha256

from rowtide.functions.sql import Schema
from rowtide.functions.values import is_supported_type

DB_ID = "dbId"
"""Identifies a row's source database, so that keys from different databases do not collide."""

SERVER_ZONE = "Asia/Karachi"
"""The time zone in which the source databases display timestamps."""

OLD, NEW = 0, 1
"""Values of ``sub``: the before image and after image of a changed row."""

LOG_ORDER = ("seq", "sub")
"""Sort order of change rows within one database."""

LINE_ORDER = (*LOG_ORDER, "line_id")
"""Sort order of rows decoded from text. A later line overrides one at the same log position."""

CHANGE_ID = (DB_ID, *LOG_ORDER)
"""Unique key of a change row. Rows that share it are duplicates."""

CHANGE_HEADER: Schema = {
    "seq": "bigint",
    "sub": "int",
    "row_kind": "string",
    DB_ID: "bigint",
    "committed_at": "timestamp_ntz",
}

COLUMN_NAME_PATTERN = re.compile("[A-Za-z][A-Za-z0-9_]*")
"""Valid column names. A source field that does not match is stored under a sanitized name."""

RESERVED_NAMES = (*CHANGE_HEADER, "line_id", "rows_applied")
"""Metadata columns added alongside the declared columns."""


@dataclass(frozen=True)
class TableSpec:
    """A source table: its name, primary key and typed columns in declared order.

    ``followed`` maps the columns added by schema evolution to their source fields.
    """

    name: str
    key: str
    types: Schema
    followed: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.key not in self.types:
            raise ValueError(
                f"{self.name}: the key {self.key} is not a declared column"
            )
        if invalid := [
            name for name in self.types if not COLUMN_NAME_PATTERN.fullmatch(name)
        ]:
            raise ValueError(f"{self.name}: unsupported column names {invalid}")
        if unsupported := {
            dtype for dtype in self.types.values() if not is_supported_type(dtype)
        }:
            raise ValueError(f"{self.name}: unsupported types {sorted(unsupported)}")
        names = [name.lower() for name in (*self.types, *RESERVED_NAMES)]
        if duplicates := {name for name in names if names.count(name) > 1}:
            raise ValueError(
                f"{self.name}: repeated or reserved names {sorted(duplicates)}"
            )

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def row_id(self) -> list[str]:
        """The columns that form the target table's unique key."""
        return [self.key, DB_ID]

    @property
    def target_schema(self) -> Schema:
        return {**self.types, DB_ID: "bigint"}

    @property
    def change_schema(self) -> Schema:
        return {**CHANGE_HEADER, **self.types}

    def with_types(self, types: Schema) -> "TableSpec":
        """Return a copy with the given column types, appending any columns that are new."""
        return replace(self, types={**self.types, **types})

    def columns_of(self, source_field: str) -> list[str]:
        """Return the columns that schema evolution added for a source field, oldest first."""
        return [
            column for column, source in self.followed.items() if source == source_field
        ]

    def with_field(
        self, source_field: str, dtype: str, suffix: str = ""
    ) -> "TableSpec":
        """Return a copy with a new column for an arbitrarily named source field.

        The column name is the field name plus ``suffix``. If that name is invalid or already in use
        (ignoring case), it is sanitized and a hash of it is appended.
        """
        column = source_field + suffix
        used = {*map(str.lower, (*self.types, *RESERVED_NAMES))}
        while not COLUMN_NAME_PATTERN.fullmatch(column) or column.lower() in used:
            stem = re.sub(
                "^(?![A-Za-z])", "f_", re.sub("[^A-Za-z0-9]+", "_", column).strip("_")
            )
            column = f"{stem}_{sha256(column.encode()).hexdigest()[:6]}"
        source_fields = {**self.followed, column: source_field}
        return replace(
            self, types={**self.types, column: dtype}, followed=source_fields
        )


# The payment service's four tables. Spelling and case match the source and differ between tables.

TRANSACTION = TableSpec(
    name="transaction",
    key="transactionID",
    types={
        "transactionID": "bigint",
        "ACR": "string",
        "amount": "decimal(11,2)",
        "codeOTP": "string",
        "createdDate": "timestamp_ntz",
        "mobileNo": "string",
        "status": "int",
        "transactionType": "int",
        "updatedDate": "timestamp_ntz",
        "userKey": "string",
        "merchantID": "bigint",
        "operatorID": "bigint",
        "productID": "bigint",
        "transactionPeriod": "string",
        "processed": "int",
        "action": "int",
        "accountId": "string",
        "integrationId": "string",
        "productReference": "string",
        "acknowledge": "int",
        "refund": "int",
        "currency": "string",
        "merchantUrl": "string",
        "paymentToken": "string",
        "transactionStatusID": "string",
        "cnic": "string",
        "sessionId": "string",
        "isDirectPay": "int",
        "auto_recon_flag": "int",
        "payableAmount": "decimal(11,2)",
        "feeAmount": "decimal(11,2)",
        "feeAppliedState": "int",
        "orderPrefix": "string",
        "credentials": "bigint",
    },
)

API_LOGS = TableSpec(
    name="api_logs",
    key="logId",
    types={
        "logId": "bigint",
        "action": "int",
        "createdDate": "timestamp_ntz",
        "platform": "int",
        "transaction_transactionID": "bigint",
        "comments": "string",
        "recursion_recursionID": "bigint",
        "ResponseCode": "string",
        "Response": "string",
    },
)

CHARGEBACK = TableSpec(
    name="chargeback",
    key="chargebackId",
    types={
        "chargebackId": "bigint",
        "merchantId": "bigint",
        "operatorId": "bigint",
        "transactionId": "bigint",
        "amount": "decimal(11,2)",
        "createdDate": "timestamp_ntz",
        "updatedDate": "timestamp_ntz",
        "status": "string",
        "remarks": "string",
        "refundMode": "int",
        "approvalExpiry": "timestamp_ntz",
        "operatorComments": "string",
        "merchantComments": "string",
        "operatorfile": "string",
        "merchantfile": "string",
    },
)

REFUND_REQUESTS = TableSpec(
    name="refund_requests",
    key="id",
    types={
        "id": "bigint",
        "mobileNo": "string",
        "transactionId": "bigint",
        "referenceNumber": "string",
        "status": "int",
        "createdDate": "timestamp_ntz",
        "cnic": "string",
        "amount": "decimal(11,2)",
        "payment_ids": "string",
        "isPartial": "int",
        "updatedDate": "timestamp_ntz",
        "merchantId": "bigint",
        "operatorId": "bigint",
        "payableAmount": "decimal(11,2)",
        "chargedAmount": "decimal(11,2)",
        "payableRefund": "decimal(11,2)",
        "feeAmount": "decimal(11,2)",
        "feeAppliedState": "int",
        "mode": "string",
        "refundUserKey": "string",
        "chargebackId": "bigint",
        "isManualRefund": "int",
        "userKey": "string",
        "currency": "string",
    },
)

TABLES = (TRANSACTION, API_LOGS, CHARGEBACK, REFUND_REQUESTS)


@dataclass(frozen=True)
class ForeignKey:
    """An unenforced foreign key that references a parent row in the same database."""

    child: TableSpec
    column: str
    parent: TableSpec


FOREIGN_KEYS = (
    ForeignKey(API_LOGS, "transaction_transactionID", TRANSACTION),
    ForeignKey(CHARGEBACK, "transactionId", TRANSACTION),
    ForeignKey(REFUND_REQUESTS, "transactionId", TRANSACTION),
    ForeignKey(REFUND_REQUESTS, "chargebackId", CHARGEBACK),
)
