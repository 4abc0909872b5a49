"""Tests for numeric, text and date column expressions, using NumPy and ``csv`` as references."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rollwatch.functions import dates, text
from rollwatch.functions.numbers import percent_change, round_scaled
from tests.awkward import csv_line
from tests.support import day, make_df


@pytest.fixture
def apply(spark):
    """Provide a function that evaluates a column expression on each value, preserving input order."""

    def evaluate(expression, values, data_type="string"):
        df = make_df(
            spark, {"id": "int", "value": data_type}, enumerate(values)
        ).repartition(2)
        return (
            df.select("id", expression(col("value")).alias("result"))
            .toArrow()
            .sort_by("id")[1]
            .to_pylist()
        )

    return evaluate


@pytest.mark.parametrize("places", [1, 2])
def test_rounding_matches_numpy(apply, places):
    values = np.arange(-20_000, 20_001) / 1000
    assert (
        apply(lambda value: round_scaled(value, places), values, "double")
        == np.round(values, places).tolist()
    )


def test_rounding_normalizes_negative_zero(apply):
    assert (
        str(apply(lambda value: round_scaled(value, 2), [-0.001], "double")) == "[0.0]"
    )


def test_percent_change_is_null_for_zero_or_null_base(apply):
    changes = apply(
        lambda base: percent_change(lit(799.0), base),
        [800.0, 0.0, None, -800.0],
        "double",
    )
    assert changes == [-0.12, None, None, -199.88]


def test_csv_fields_round_trips_csv_module_quoting(apply):
    rng = random.Random(5)
    tokens = ["a", "é", " ", ",", '"', '""', "\\", "#", "𝔘", "\t"]
    rows = [
        ["".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in range(4)]
        for _ in range(3000)
    ]
    rows.append(['"quoted", ' * 50_000, "after a very long field"])
    assert apply(text.csv_fields, map(csv_line, rows)) == rows


def test_numeric_parsers_accept_only_plain_decimal_notation(apply):
    malformed = [
        "",
        "-",
        ".",
        "1e3",
        " 1",
        "1 ",
        "1\n",
        "1,000",
        "1d",
        "NaN",
        "Infinity",
        "0x10",
        "１２",
    ]
    malformed += ["--1", "1-", "1.2.3", "9" * 400, None]
    assert apply(text.plain_decimal, ["12", "-0.50", "+7.", ".5"]) == [
        12.0,
        -0.5,
        7.0,
        0.5,
    ]
    assert apply(text.plain_integer, ["12", "-12.00", "+3", str(2**63 - 1)]) == [
        12,
        -12,
        3,
        2**63 - 1,
    ]
    assert set(apply(text.plain_decimal, malformed)) == {None}
    assert set(
        apply(
            text.plain_integer,
            [*malformed, "12.5", "12.000000000000000000001", str(2**63)],
        )
    ) == {None}


@pytest.mark.parametrize(
    ("form", "valid", "invalid"),
    [
        (
            dates.ISO_FORMAT,
            "2024-02-29",
            ["2026-02-29", "2024-2-29", "2024-02-29T00", "0000-01-01", "29-02-2024"],
        ),
        (
            dates.COMPACT_FORMAT,
            "20240229",
            ["20260229", "20241301", "202402290", "00000101", "2024022"],
        ),
        (dates.LEGACY_FORMAT, "29FEB2024", ["31NOV2025", "29Feb2024", "29XYZ2024"]),
        (
            dates.LONG_LABEL_FORMAT,
            "29-Feb-2024",
            ["30-Feb-2024", "29-February-2024", "9-Feb-2024"],
        ),
    ],
)
def test_dates_parse_strictly_and_round_trip(apply, form, valid, invalid):
    assert apply(lambda value: dates.parse_date(value, form), [valid]) == [
        day("2024-02-29")
    ]
    assert apply(
        lambda value: dates.date_label(value, form), [day("2024-02-29")], "date"
    ) == [valid]
    assert set(
        apply(lambda value: dates.parse_date(value, form), [*invalid, "", None])
    ) == {None}
