"""Statistical tests of whether a string is drawn uniformly from its encoding's alphabet."""

import math
import re
import string
from collections import Counter
from collections.abc import Sequence

# Ordered from the smallest alphabet to the largest. Symbols are listed by digit value.
ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "lower_base32": string.ascii_lowercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that contains every symbol in ``token``.

    Returns None if no alphabet matches, or if the token consists only of numbers and plain words
    (optionally joined by separators), since those show no sign of being encoded.
    """
    symbols = set(token)
    encodings = (
        name for name, alphabet in ALPHABETS.items() if symbols.issubset(alphabet)
    )
    is_plain = all(
        re.fullmatch("[0-9]*|[A-Za-z][a-z]*", s) for s in re.split("[+/_-]", token)
    )
    return None if is_plain else next(encodings, None)


def randomness_p_value(token: str, encoding: str) -> float:
    """Run all randomness tests and return the smallest p-value, with the Sidak correction."""
    alphabet = ALPHABETS[encoding]
    values = list(map(alphabet.index, token))
    p_values = [
        symbol_uniformity_p_value(values, len(alphabet)),
        class_uniformity_p_value(token, alphabet),
        runs_p_value(values, len(alphabet)),
        serial_correlation_p_value(values),
    ]
    return 1 - (1 - min(p_values)) ** len(p_values)


def symbol_uniformity_p_value(values: Sequence[int], num_symbols: int) -> float:
    """Return the p-value of the chi-squared test that all symbols are equally likely."""
    sum_squares = sum(count**2 for count in Counter(values).values())
    return chi_squared_tail(
        sum_squares * num_symbols / len(values) - len(values), num_symbols - 1
    )


def class_uniformity_p_value(token: str, alphabet: str) -> float:
    """Return the chi-squared p-value for the counts of uppercase, lowercase and other symbols.

    With so few classes, the test can reject even short strings.
    """
    observed, sizes = (
        Counter((c.isupper(), c.islower()) for c in s) for s in (token, alphabet)
    )
    expected = {kind: len(token) * size / len(alphabet) for kind, size in sizes.items()}
    statistic = sum(
        (observed[kind] - count) ** 2 / count for kind, count in expected.items()
    )
    return chi_squared_tail(statistic, len(expected) - 1)


def runs_p_value(values: Sequence[int], num_symbols: int) -> float:
    """Return the p-value of the Wald-Wolfowitz runs test, split at the alphabet's midpoint."""
    is_high = [2 * value >= num_symbols for value in values]
    expected_transitions = (
        2 * sum(is_high) * (len(is_high) - sum(is_high)) / len(is_high)
    )
    variance = expected_transitions * (expected_transitions - 1) / (len(is_high) - 1)
    if variance <= 0:
        return 0.5 ** (len(is_high) - 1)
    transitions = sum(a != b for a, b in zip(is_high, is_high[1:]))
    return math.erfc(abs(transitions - expected_transitions) / math.sqrt(2 * variance))


def serial_correlation_p_value(values: Sequence[int]) -> float:
    """Return the p-value of Knuth's serial correlation test on adjacent symbols."""
    n, total = len(values), sum(values)
    denominator = n * math.sumprod(values, values) - total**2
    if denominator == 0:
        return 0.0
    correlation = (
        n * math.sumprod(values, [*values[1:], values[0]]) - total**2
    ) / denominator
    variance = n * (n - 3) / ((n + 1) * (n - 1) ** 2)
    return math.erfc(abs(correlation + 1 / (n - 1)) / math.sqrt(2 * variance))


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Return the exact upper-tail probability, using the finite series for integer ``dof``."""
    if statistic <= 0:
        return 1.0
    half = statistic / 2
    powers = (k / 2 for k in range(dof % 2, dof, 2))
    series = sum(
        math.exp(k * math.log(half) - half - math.lgamma(k + 1)) for k in powers
    )
    return min(series + (math.erfc(math.sqrt(half)) if dof % 2 else 0.0), 1.0)
