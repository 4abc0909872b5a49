"""Tests for credential detection and redaction. All keys, passwords and addresses are fake."""

import random
import re

import pytest

from rollwatch.llm.credentials import (
    MAX_PAIR_DISTANCE,
    credential_spans,
    find_credentials,
    redact_credentials,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import records, collect_sorted_tuples

KEY_ID = "AKIA" + "MADEUP0123456789"
RANDOM = "q7Zr2Lw9Xk4Vb8Nt1Mh6Gy3Jd5Sf0PcU/aE+oIxB"
HEX = "0123456789abcdef" * 2


def found(text: str) -> list[tuple]:
    return [
        (span["kind"], text[span["start"] : span["end"]])
        for span in credential_spans(text)
    ]


def expected_strong_spans(text: str, assign_group: int = 2) -> list[tuple]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span(assign_group))
        for m in re.finditer(assign_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            f"a checksum {RANDOM} of user=ann\n\nnothing",
            [("random", RANDOM), ("account", "ann")],
        ),
        (f"a checksum {RANDOM}", []),
        ("user=ann at https://db.example.com and 10.0.0.1:5432", []),
        (f"{KEY_ID}\n{RANDOM}", [("access", KEY_ID), ("random", RANDOM)]),
        (f"{KEY_ID}\n\n{RANDOM}", [("access", KEY_ID)]),
        (f"{RANDOM}\n \n{KEY_ID}", [("access", KEY_ID)]),
        (
            KEY_ID + " " * MAX_PAIR_DISTANCE + RANDOM,
            [("access", KEY_ID), ("random", RANDOM)],
        ),
        (KEY_ID + " " * (MAX_PAIR_DISTANCE + 1) + RANDOM, [("access", KEY_ID)]),
        (RANDOM + " " * (MAX_PAIR_DISTANCE + 1) + KEY_ID, [("access", KEY_ID)]),
        (
            "DB_HOST=db.example.com DB_PWD=abc1",
            [("host", "db.example.com"), ("passphrase", "abc1")],
        ),
        (
            "pg://ann:pw1@db.example.com/x",
            [("url", "pg://ann:pw1@db.example.com/x"), ("url_password", "pw1")],
        ),
        (f'🙂 Token = "{HEX}"', [("assign", HEX), ("hex", HEX)]),
        ("password=short toKen=abcdefgh".replace("K", "\N{KELVIN SIGN}"), []),
    ],
)
def test_weak_spans_require_nearby_complementary_span(text, expected):
    assert found(text) == expected


def test_strong_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "password",
        "API_KEY",
        "apikey",
        "Secret",
        "=",
        " : ",
        '"',
        "abc",
        "12345",
    ]
    fragments += ["AKIA", KEY_ID, HEX[:12], "é🙂", " ", "\n"]
    texts = (
        ["".join(rng.choices(fragments, k=25)) for _ in range(1_500)]
        + EDGE_CASE_TEXTS
        + ["lo " * 400_000 + KEY_ID]
    )
    rows = records(
        find_credentials(
            with_conflicting_columns(documents(spark, enumerate(texts)), "spans")
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        spans = [(span["kind"], span["start"], span["end"]) for span in row["spans"]]
        assert [
            span for span in spans if span[0] in ("assign", "access", "hex")
        ] == expected_strong_spans(row["text"] or "")


def test_redaction_merges_overlapping_spans_and_preserves_other_texts(spark):
    secret_rows = [
        (None, f"{KEY_ID} é token='x{HEX}-y' end"),
        (9, "login: ann pin=1234"),
    ] * 2
    expected_rows = [
        (None, "[REDACTED] é token='[REDACTED]' end"),
        (9, "login: [REDACTED] pin=[REDACTED]"),
    ] * 2
    redacted_df = redact_credentials(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), *secret_rows])
    )
    assert collect_sorted_tuples(redacted_df) == collect_sorted_tuples(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), *expected_rows])
    )
