"""Detect credentials in text by pattern matching and proximity.

Matches from strong detectors are always reported. Weak detectors match values that are also common in
harmless text, such as usernames, high-entropy strings and addresses. Their matches are reported only
when an interval join finds a complementary match nearby in the same paragraph: an identifier or
endpoint needs a secret, and a secret needs an identifier or endpoint.

Paragraphs never span documents, so the join runs locally on each document and needs no shuffle.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollwatch.llm.batches import with_computed_columns

# Maximum number of characters between two linked matches.
MAX_PAIR_DISTANCE = 200
PLACEHOLDER = "[REDACTED]"

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, linked: boolean, match_start: long>>"
_PARAGRAPH_BREAK = re.compile(r"\n[ \t\r]*\n")
_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_VALUE_PATTERN = r"(?P<part>[A-Za-z0-9+/_.=-]+)"


class Detector(NamedTuple):
    """A detection rule. The ``part`` capture group of ``pattern`` must meet the minimum length and entropy."""

    kind: str
    role: str
    pattern: str
    min_length: int = 1
    min_entropy: float = 0.0


class DetectorMatch(NamedTuple):
    """The offsets of a detector match, in code points; ``end`` is exclusive."""

    start: int
    end: int
    match_start: int
    detector: Detector


STRONG_DETECTORS = (
    Detector(
        "assign",
        "secret",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        6,
    ),
    Detector("access", "identifier", r"(?P<part>AKIA[A-Z0-9]{16,})"),
    Detector("hex", "secret", r"(?P<part>[0-9a-f]{24,})"),
)
WEAK_DETECTORS = (
    Detector(
        "passphrase",
        "secret",
        rf"(?i:(?:\b|_)(?:pass(?:word|wd|phrase)?|pwd|pin|secret|key)){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
        3,
    ),
    Detector("url_password", "secret", r"://[^\s/:@]*:(?P<part>[^\s/@]+)@"),
    Detector(
        "random", "secret", r"(?P<part>[A-Za-z0-9+/]{32,}={0,2})", min_entropy=4.2
    ),
    Detector("key_id", "identifier", r"\b(?P<part>A(?:SIA|IDA|ROA)[A-Z0-9]{16})\b"),
    Detector(
        "account",
        "identifier",
        rf"(?i:(?:\b|_)(?:user(?:name)?|login|(?:client|key|account)_?id)){_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}",
    ),
    Detector("url", "endpoint", r"""\b(?P<part>[a-z][a-z0-9+]{1,15}://[^\s"'<>]+)"""),
    Detector(
        "host",
        "endpoint",
        rf"(?i:(?:\b|_)(?:host(?:name)?|server|endpoint)){_ASSIGNMENT_PATTERN}(?P<part>[\w-]+(?:\.[\w-]+)+)",
    ),
    Detector("socket", "endpoint", r"\b(?P<part>(?:\d{1,3}\.){3}\d{1,3}:\d{2,5})\b"),
)

# Texts with no strong match or secret candidate have nothing to report, so a linear-time prefilter skips them.
_PREFILTER_PATTERN = "|".join(
    detector.pattern.replace("?P<part>", "?:")
    for detector in STRONG_DETECTORS + WEAK_DETECTORS
    if detector in STRONG_DETECTORS or detector.role == "secret"
)


def find_credentials(docs: DataFrame, reach: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of each credential match in ``text``.

    Offsets are zero-based, in code points, and cover the value but not the key it is assigned to;
    ``match_start`` is the start of the full match, including the key. Spans are sorted by start, then
    by detector order, and may overlap. ``linked`` is true if a complementary match was found. Null or
    empty text has no spans. All rows and columns are preserved, except that an existing ``spans``
    column is replaced.
    """
    return with_computed_columns(
        docs,
        col("text"),
        lambda texts: [_find_batch_spans(texts, reach)],
        _SPANS_SCHEMA,
    )


def redact_credentials(
    docs: DataFrame, reach: int = MAX_PAIR_DISTANCE, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace credentials in ``text`` with ``placeholder``, merging overlapping or adjacent spans. Nulls stay null."""
    return with_computed_columns(
        docs,
        col("text"),
        partial(_redact, reach=reach, placeholder=placeholder),
        "text string",
    )


def credential_spans(text: str, reach: int = MAX_PAIR_DISTANCE) -> list[dict]:
    """Return the credential spans in a single text."""
    strong_matches = [
        match
        for detector in STRONG_DETECTORS
        for match in _find_matches(text, detector)
    ]
    strong_spans = {(match.start, match.end) for match in strong_matches}
    weak_matches = [
        match
        for detector in WEAK_DETECTORS
        for match in _find_matches(text, detector)
        if (match.start, match.end) not in strong_spans
    ]
    matches = sorted(strong_matches + weak_matches, key=lambda match: match.start)

    paragraph_bounds = [
        0,
        *(separator.end() for separator in _PARAGRAPH_BREAK.finditer(text)),
        len(text) + 1,
    ]
    secrets = [match for match in matches if match.detector.role == "secret"]
    non_secrets = [match for match in matches if match.detector.role != "secret"]
    linked_matches = {
        *_filter_by_proximity(secrets, non_secrets, paragraph_bounds, reach),
        *_filter_by_proximity(non_secrets, secrets, paragraph_bounds, reach),
    }
    return [
        {
            "kind": match.detector.kind,
            "start": match.start,
            "end": match.end,
            "linked": match in linked_matches,
            "match_start": match.match_start,
        }
        for match in matches
        if match in linked_matches or match.detector in STRONG_DETECTORS
    ]


def _find_matches(text: str, detector: Detector) -> Iterator[DetectorMatch]:
    for match in re.finditer(detector.pattern, text, re.ASCII):
        value = match["part"]
        if (
            len(value) >= detector.min_length
            and _entropy(value) >= detector.min_entropy
        ):
            yield DetectorMatch(*match.span("part"), match.start(), detector)


def _entropy(value: str) -> float:
    """Return the Shannon entropy in bits per character."""
    return sum(
        count / len(value) * math.log2(len(value) / count)
        for count in Counter(value).values()
    )


def _filter_by_proximity(
    matches: list[DetectorMatch],
    candidates: list[DetectorMatch],
    paragraph_bounds: list[int],
    reach: int,
) -> Iterator[DetectorMatch]:
    """Yield the matches that have a candidate within ``reach`` characters in the same paragraph.

    This is an interval semi-join. ``candidates`` must be sorted by start offset.
    """
    starts = [candidate.start for candidate in candidates]
    running_max_ends = list(
        accumulate((candidate.end for candidate in candidates), max)
    )
    for match in matches:
        paragraph_index = bisect_right(paragraph_bounds, match.start)
        candidate_count = bisect_left(
            starts, min(match.end + reach + 1, paragraph_bounds[paragraph_index])
        )
        if candidate_count and running_max_ends[candidate_count - 1] >= max(
            match.start - reach, paragraph_bounds[paragraph_index - 1]
        ):
            yield match


def _find_batch_spans(texts: pa.Array, reach: int) -> list[list[dict]]:
    prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
    return [
        credential_spans(texts[row].as_py(), reach) if should_scan else []
        for row, should_scan in enumerate(prefilter_mask)
    ]


def _redact(texts: pa.Array, reach: int, placeholder: str) -> list[list[str | None]]:
    redacted = texts.to_pylist()
    for row, spans in enumerate(_find_batch_spans(texts, reach)):
        clean_segments, position = [], 0
        for span in spans:
            if span["start"] > position or not clean_segments:
                clean_segments.append(redacted[row][position : span["start"]])
            position = max(position, span["end"])
        if spans:
            redacted[row] = placeholder.join(
                [*clean_segments, redacted[row][position:]]
            )
    return [redacted]
