"""Payment service codes and column expressions shared by the payment reports."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, translate, trim

from rowtide.tables import TableSpec

# Payment statuses. For a refund, PAID means "paid out".
PAID = 2
FAILED = 3
# The operator's response code for a successful call.
SUCCESS_CODE = "0000"
# Stored by the service when the payer's phone number is unknown.
PLACEHOLDER_PHONE = "00000000000"
# Statuses of an unresolved chargeback.
OPEN_DISPUTE_STATUSES = ("OPEN", "REVIEW")

TOTAL_TYPE = "decimal(21,2)"


def is_paid() -> Column:
    """Return whether the row's ``status`` is ``PAID``."""
    return col("status") == PAID


def has_payer() -> Column:
    """Return whether the row's ``mobileNo`` is neither empty nor the placeholder."""
    return ~col("mobileNo").isin("", PLACEHOLDER_PHONE)


def status_text(spec: TableSpec) -> Column:
    """Return the row's ``status`` as a string, or its ``ResponseCode`` for operator calls."""
    return col("status" if "status" in spec.types else "ResponseCode").cast("string")


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only; ``upper`` would also convert Unicode look-alikes."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def normalise_code(code: Column | str) -> Column:
    """Trim a currency or status code and uppercase its ASCII letters."""
    return ascii_upper(trim(code))


def cast_to_total_type(amount: Column | str) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def money_sum(amount: Column | str) -> Column:
    """Sum the amounts in a group, returning 0 if there are none."""
    return cast_to_total_type(F.sum(amount))
