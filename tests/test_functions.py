"""Tests for strict parsing, date helpers and record hashing."""

import hashlib
from datetime import date, datetime
from decimal import Decimal

import pytest

from meterlake.functions.dates import is_in_dates, utc_date
from meterlake.functions.hashing import record_hash
from meterlake.functions.parsing import parse_as, parse_json, parse_timestamp
from meterlake.session import overriding
from tests.comparing import rows_of

PARSE_CASES = {
    "double": {" -1.5e2 ": -150.0, ".5": 0.5, "5.": 5.0}
    | dict.fromkeys(["1d", "NaN", "1e999", ".", "1\n", "", None]),
    "boolean": {"TRUE": True, "fAlse": False}
    | dict.fromkeys(["yes", "1", "t", " true", None]),
    "date": {"2024-02-29": date(2024, 2, 29)}
    | dict.fromkeys(["2025-02-29", "2025", "2025-1-1", " 2025-01-01"]),
    "decimal(12,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        " 12e1 ": Decimal(120),
        "1e-999999999": Decimal(0),
        "0e99": Decimal(0),
        "9999999999.994": Decimal("9999999999.99"),
        "9999999999.995": None,
        "$3": None,
    },
}


def evaluate_expression(spark, expression, inputs):
    df = spark.createDataFrame([(text,) for text in inputs], "text string")
    return dict(rows_of(df.select("text", expression)))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("data_type", PARSE_CASES)
def test_parse_as_accepts_only_strict_formats(spark, data_type, ansi):
    with overriding(spark, {"spark.sql.ansi.enabled": ansi}):
        assert (
            evaluate_expression(
                spark, parse_as("text", data_type), PARSE_CASES[data_type]
            )
            == PARSE_CASES[data_type]
        )


def test_parse_timestamp_defaults_to_utc(spark):
    expected = {
        "2025-03-09": datetime(2025, 3, 9),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T23:00:00.25-03:00": datetime(2025, 3, 10, 2, 0, 0, 250_000),
        "2025-03-09T02:30": None,
        "2025-03-09T02:30:00 UTC": None,
    }
    assert evaluate_expression(spark, parse_timestamp("text"), expected) == expected


def test_utc_date_rolls_over_at_midnight_including_before_epoch(spark):
    expected = {
        "1969-12-31T23:59:59.9": date(1969, 12, 31),
        "2025-01-01T00:00:00": date(2025, 1, 1),
    }
    assert (
        evaluate_expression(spark, utc_date(parse_timestamp("text")), expected)
        == expected
    )


def test_parse_json_rejects_nonstandard_syntax_and_trailing_content(spark):
    invalid = [
        '["a"] x',
        '["a"]["b"]',
        '["a"],["b"]',
        '["a"]]',
        "['a']",
        '["a",]',
        "[NaN]",
        '{"a": 1}',
        "null",
        "",
    ]
    invalid += ['["a"],null] junk', '["a"],["0"]] junk']
    expected = {' ["a", null, 1] ': ["a", None, "1"], "[]": []} | dict.fromkeys(invalid)
    assert (
        evaluate_expression(spark, parse_json("text", "array<string>"), expected)
        == expected
    )


@pytest.mark.parametrize(
    "chosen", [[], [None], [date(2025, 1, 1)], [date(2025, 1, 1), None]]
)
def test_is_in_dates_is_null_safe(spark, chosen):
    days = [date(2025, 1, 1), date(2025, 1, 2), None]
    df = spark.createDataFrame([(day,) for day in days], "day date")
    assert rows_of(df.select("day", is_in_dates("day", chosen))) == [
        (day, day in chosen) for day in days
    ]


@pytest.mark.parametrize(
    ("number", "written"),
    [
        (12.0, "12.0"),
        (0.00095, "0.00095"),
        (1e7, "10000000.0"),
        (0.1 + 0.2, "0.30000000000000004"),
    ],
)
def test_record_hash_uses_canonical_string_of_each_field(spark, number, written):
    types = {
        "name": "string",
        "gap": "string",
        "flag": "boolean",
        "day": "date",
        "number": "double",
    }
    df = spark.createDataFrame(
        [("é", None, True, date(2025, 7, 1), number)],
        ", ".join(map(" ".join, types.items())),
    )
    expected = hashlib.sha256(f"é||∅||true||2025-07-01||{written}".encode()).hexdigest()
    assert df.select(record_hash(types)).first()[0] == expected
