"""Credential detection in text using regular expressions and randomness tests.

Three patterns match well-known formats. In addition, every long run of encoding symbols is a
candidate and is graded by the tests in :mod:`rowtide.llm.randomness`. Short strings of ordinary
text pass those tests more often than long ones, and a corpus contains a great many of them. To
control false positives, each candidate is paired with decoys: samples of the rest of its document
with the same length and alphabet. Within each stratum (encoding and length bucket), the decoys of
the whole corpus give an empirical null distribution of grades, and the Benjamini-Hochberg procedure
selects the grades to report.

A run that matches no encoding or is not random as a whole, such as a path, is split at its
separators, and its parts become candidates.
"""

import math
import re
from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    create_map,
    expr,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from rowtide.llm.randomness import ALPHABETS, randomness_p_value, infer_encoding
from rowtide.llm.tasks import map_texts
from rowtide.workspace import materialize

# Maps each kind to (pattern, minimum length of its last group). Shorter matches are dropped.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = (*PATTERNS, "random")

MIN_SYMBOLS = 16
"""Minimum candidate length. On shorter strings, the tests struggle to tell keys from names."""

_CANDIDATE, *_PARTS = (
    f"([A-Za-z0-9{separators}]{{{MIN_SYMBOLS},}})={{0,2}}"
    for separators in ("+/_-", "_-", "+/", "")
)
_WORD_PATTERN = r"[+/_-]?(?<![A-Za-z0-9])[A-Za-z][a-z]{2,}(?![A-Za-z0-9])[+/_-]?"
_NUM_DECOYS = 4
_GRADES_PER_DECADE = 10
_WORST_GRADE = 12 * _GRADES_PER_DECADE
_LENGTH_BUCKETS_PER_DOUBLING = 2
_SHORT_TOKEN_LENGTH = 20

_SPAN_FIELDS = {"start": pa.int64(), "kind": pa.int32(), "end": pa.int64()}
_TESTED_SPAN_FIELDS = {
    **_SPAN_FIELDS,
    "stratum": pa.string(),
    "grade": pa.int32(),
    "decoys": pa.list_(pa.int32()),
}
_FINDINGS_TYPE = pa.struct(
    {
        "matches": pa.list_(pa.struct(_SPAN_FIELDS)),
        "tested": pa.list_(pa.struct(_TESTED_SPAN_FIELDS)),
    }
)


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, miss_rate: float = 0.001
) -> DataFrame:
    """Scan each document for credentials and return its ``doc_id`` and ``spans``.

    ``spans`` lists ``(kind, start, end)`` sorted by start and kind. Offsets are in code points and
    ``end`` is exclusive. Spans of different kinds may overlap. Null and empty texts have no spans.

    At most about ``false_discovery_rate`` of the ``random`` spans are false positives. Regardless
    of the decoys, a candidate is dropped if it is less random than all but ``miss_rate`` of random
    strings. When there are no decoys, this is the only criterion.
    """
    scanned = map_texts(
        partial(_scan_texts, _p_value_to_grade(miss_rate)),
        from_arrow_type(_FINDINGS_TYPE),
        "text",
    )
    findings = materialize(
        docs.select("doc_id", scanned.alias("it")).select("doc_id", "it.*")
    )
    thresholds = _compute_grade_thresholds(
        findings.select(inline("tested")), false_discovery_rate
    )
    threshold_map = create_map(*(lit(value) for row in thresholds for value in row))
    threshold_map = threshold_map.cast("map<string, int>")
    accepted = F.filter(
        "tested",
        lambda span: span.grade
        <= least(threshold_map[span.stratum], lit(_p_value_to_grade(miss_rate))),
    )
    random_spans = transform(
        accepted, lambda span: span.dropFields("stratum", "grade", "decoys")
    )
    spans = transform(
        sort_array(concat("matches", random_spans)),
        lambda span: struct(
            lit(list(KINDS))[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return findings.select("doc_id", spans.alias("spans"))


def _compute_grade_thresholds(
    tested: DataFrame, false_discovery_rate: float
) -> list[tuple[str, int]]:
    """Return the highest grade to report for each stratum, or -1 if none qualifies.

    Encodings and length buckets give at most a few hundred strata, so collecting them is safe.
    """
    counts = (
        tested.selectExpr(
            "stratum", "posexplode(array_prepend(decoys, grade)) AS (decoy, grade)"
        )
        .groupBy("stratum", "grade")
        .agg(
            expr("count_if(decoy = 0) AS candidates"),
            expr("count_if(decoy > 0) AS decoys"),
        )
    )
    stratum_window = Window.partitionBy("stratum")

    def cumulative_fraction(count_col: str) -> Column:
        running_total = F.sum(count_col).over(stratum_window.orderBy("grade"))
        return running_total / greatest(F.sum(count_col).over(stratum_window), lit(1))

    p_value = cumulative_fraction("decoys")
    rank = cumulative_fraction("candidates")
    accepted_grade = when(
        p_value <= false_discovery_rate * rank, col("grade")
    ).otherwise(-1)
    return (
        counts.select("stratum", accepted_grade.alias("grade"))
        .groupBy("stratum")
        .max("grade")
        .collect()
    )


def _scan_texts(passing: int, texts: pa.Array) -> pa.Array:
    """Return the pattern matches and graded candidates of each text.

    Arrow's regex engine prefilters the texts, so Python only scans the few that match a pattern.
    """
    findings = [{"matches": [], "tested": []} for _ in range(len(texts))]
    for kind, (pattern, min_length) in enumerate(PATTERNS.values()):
        for row in _find_matching_rows(texts, pattern):
            findings[row]["matches"] += [
                {"start": match.start(), "kind": kind, "end": match.end()}
                for match in re.finditer(pattern, texts[row].as_py(), re.ASCII)
                if len(match.groups()[-1]) >= min_length
            ]
    for row in _find_matching_rows(texts, _CANDIDATE):
        findings[row]["tested"] = list(_test_candidates(texts[row].as_py(), passing))
    return pa.array(findings, _FINDINGS_TYPE)


def _find_matching_rows(texts: pa.Array, pattern: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def _test_candidates(text: str, passing: int) -> Iterator[dict]:
    @cache
    def get_decoy_source(encoding: str) -> str:
        return re.sub(
            f"[^{re.escape(ALPHABETS[encoding])}]+", "", re.sub(_CANDIDATE, "", text)
        )

    offset = 0
    for span_start, span_end, token, encoding, grade in _candidates(text, passing):
        num_starts = len(get_decoy_source(encoding)) - len(token) + 1
        starts = (
            [(offset + n * len(token)) % num_starts for n in range(_NUM_DECOYS)]
            if num_starts > 0
            else []
        )
        offset += _NUM_DECOYS * len(token)
        decoys = (
            get_decoy_source(encoding)[start : start + len(token)] for start in starts
        )
        yield {
            "start": span_start,
            "kind": KINDS.index("random"),
            "end": span_end,
            "stratum": f"{encoding}/{_length_bucket(len(token))}",
            "grade": grade,
            "decoys": [
                _p_value_to_grade(randomness_p_value(decoy, encoding))
                for decoy in decoys
            ],
        }


class _Candidate(NamedTuple):
    start: int
    end: int
    token: str
    encoding: str
    grade: int


def _candidates(text: str, passing: int) -> Iterator[_Candidate]:
    """Yield each run that matches an encoding, and the parts of runs with no ``passing`` grade."""
    for run in re.finditer(_CANDIDATE, text):
        if candidate := _grade_candidate(run):
            yield candidate
        if not run[1].isalnum() and (candidate is None or candidate.grade > passing):
            yield from _parts(run, passing)


def _parts(run: re.Match, passing: int) -> Iterator[_Candidate]:
    """Split a run at plain words and separators, and yield non-overlapping candidates.

    A key may itself contain either set of separators (``+/`` or ``_-``), so every split is tried.
    When parts overlap, the longest one with a ``passing`` grade is preferred.
    """
    masked = re.sub(_WORD_PATTERN, lambda word: " " * len(word[0]), run[0])
    matches = {m.span(): m for pattern in _PARTS for m in re.finditer(pattern, masked)}
    parts = filter(
        None,
        (_grade_candidate(m, run.start()) for m in matches.values() if m[1] != run[1]),
    )
    covered = bytearray(len(masked))
    for part in sorted(parts, key=lambda p: (p.grade > passing, -len(p.token))):
        span = slice(part.start - run.start(), part.end - run.start())
        if not any(covered[span]):
            covered[span] = b"\1" * (part.end - part.start)
            yield part


def _grade_candidate(match: re.Match, offset: int = 0) -> _Candidate | None:
    if (encoding := infer_encoding(match[1])) is None:
        return None
    grade = _p_value_to_grade(randomness_p_value(match[1], encoding))
    return _Candidate(
        offset + match.start(), offset + match.end(), match[1], encoding, grade
    )


def _length_bucket(length: int) -> int:
    """Return the log-scale bucket for a token length.

    Short tokens get their own bucket so that they do not set the threshold for longer ones.
    """
    return (
        0
        if length < _SHORT_TOKEN_LENGTH
        else int(_LENGTH_BUCKETS_PER_DOUBLING * math.log2(length))
    )


def _p_value_to_grade(p_value: float) -> int:
    """Convert a p-value to an integer grade on a log scale, where 0 is the most random."""
    return min(
        int(-_GRADES_PER_DECADE * math.log10(max(p_value, 1e-300))), _WORST_GRADE
    )
