"""Test parsing, CSV splitting and rounding against pure Python reference implementations."""

import csv
import math
import re
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support.awkward import NUMBER_TEXTS
from tests.support.rows import csv_line
from tillhouse.functions import csv_fields, measures, parsing
from tillhouse.functions.sql import is_in, literal
from tillhouse.sources.tables import from_records

# Each example triggers a Spark job, so batch many values into a few examples.
hypothesis_settings = settings(
    max_examples=12, deadline=None, derandomize=True, database=None
)

NUMBER_PATTERN = r"[+-]?([0-9]{1,20}\.?[0-9]{0,8}|\.[0-9]{1,8})([eE][+-]?[0-9]{1,3})?"
number_texts = st.from_regex(NUMBER_PATTERN, fullmatch=True) | st.text(
    "0159.+-eEfdN ,\t\n", max_size=6
)
amounts = st.decimals("-9999999999999999.99", "9999999999999999.99", places=2)
divisors = amounts | st.sampled_from([Decimal(0), Decimal(8)])

CSV_PARSE_EXPRS = (csv_fields.is_well_quoted("text"), csv_fields.split_fields("text"))


def evaluate(spark, texts, *expressions):
    df = from_records(spark, [{"text": text} for text in texts], {"text": "string"})
    results = df.selectExpr(*expressions).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in results]


def round_half_away_from_zero(value: Fraction, places: int) -> Fraction:
    rounded = Fraction(math.floor(abs(value) * 10**places + Fraction(1, 2)), 10**places)
    return rounded if value >= 0 else -rounded


@hypothesis_settings
@given(st.lists(number_texts, min_size=60, max_size=60))
@example(NUMBER_TEXTS)
@example(
    ["2.99999999999999999999999999", "9999999999999999.995", "0" * 30 + "5.5", "7\n"]
)
def test_numeric_parsing_matches_python(spark, texts):
    int_expr = f"try_cast({parsing.to_bigint('text')} AS int)"
    results = evaluate(
        spark, texts, parsing.to_double("text"), parsing.to_decimal("text"), int_expr
    )
    for text, result in zip(texts, results):
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            assert result == (None, None, None), text
            continue
        value = Fraction(Decimal(text))
        rounded = round_half_away_from_zero(value, 2)
        truncated = math.trunc(value)
        assert result == (
            float(text) if math.isfinite(float(text)) else None,
            rounded if abs(rounded) < 10**16 else None,
            truncated if -(2**31) <= truncated < 2**31 else None,
        ), text


def test_extreme_exponents_do_not_hang_or_raise(spark):
    texts = ["1e-999999999", "0e999999999", "1e999999999", "1e-99999999999999"]
    results = evaluate(
        spark, texts, parsing.to_decimal("text"), parsing.to_bigint("text")
    )
    assert results == [(0, 0), (0, 0), (None, None), (0, 0)]


def test_day_first_date_parsing_is_strict(spark):
    nonexistent_dates = ["31-02-2024", "29-02-1900", "01-01-0000"]
    invalid = [*nonexistent_dates, "1-1-2024", "01-01-2024 ", "01-01-2024\n", "", None]
    results = evaluate(
        spark, ["29-02-2024", *invalid], parsing.to_day_first_date("text")
    )
    assert results == [date(2024, 2, 29), *[None] * len(invalid)]


def test_timestamp_parsing_preserves_microseconds_and_rejects_offsets(spark):
    texts = [
        "2024-03-31 02:30:00",
        "2024-01-01T10:00:00.1234567891",
        "2024-01-01T10:00:00+01:00",
    ]
    assert evaluate(spark, texts, parsing.to_iso_timestamp("text")) == [
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 1, 1, 10, 0, 0, 123456),
        None,
    ]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a", \\é😀', max_size=5), min_size=2, max_size=4), min_size=60
    )
)
@example([['"' * 50_000, "," * 50_000], ['a"'] * 30_000])
def test_csv_fields_round_trip(spark, records):
    lines = [csv_line(record) for record in records]
    results = evaluate(spark, lines, *CSV_PARSE_EXPRS)
    assert results == [(True, record) for record in records]


@hypothesis_settings
@given(st.lists(st.text('a",', min_size=1, max_size=8), min_size=100))
def test_detects_malformed_csv_quoting(spark, lines):
    results = evaluate(spark, lines, *CSV_PARSE_EXPRS)
    for line, (is_valid, fields) in zip(lines, results):
        assert is_valid == bool(
            re.fullmatch(r'(("([^"]|"")*"|[^",]*),)+', line + ",")
        ), line
        assert not is_valid or fields == next(csv.reader([line]))


@pytest.mark.parametrize("places", [1, 2])
@hypothesis_settings
@given(st.lists(st.tuples(amounts, divisors), min_size=60))
@example([(Decimal("4999999.99"), Decimal(10**9)), (Decimal("-2.01"), Decimal(2))])
def test_ratios_are_rounded_exactly_once(spark, places, pairs):
    records = [{"a": a, "b": b} for a, b in pairs]
    df = from_records(spark, records, dict.fromkeys("ab", "decimal(38,2)"))
    results = df.selectExpr(measures.rounded_ratio("a", "b", places)).collect()
    quotients = [Fraction(a) / Fraction(b) if b else None for a, b in pairs]
    expected = [
        None if q is None else float(round_half_away_from_zero(q, places))
        for q in quotients
    ]
    assert [value for (value,) in results] == expected


@pytest.mark.parametrize(
    ("achieved", "target", "band"),
    [
        ("100", "100", "On Target"),
        ("99.99", "100", "Near Target"),
        ("0.24", "0.30", "Near Target"),
        ("79.99", "100", "Below Target"),
        ("-100", "-100", "On Target"),
        ("100", "0", "Below Target"),
        ("100", "int(NULL)", "Below Target"),
    ],
)
def test_performance_bands(spark, achieved, target, band):
    assert evaluate(spark, [""], measures.performance_band(achieved, target)) == [band]


def test_sql_literals_escape_quotes_and_variable_substitution(spark):
    text = 'it\'s \\ ${env:HOME} 100% "é"\n'
    results = evaluate(spark, [text, None], literal(text), is_in("text", [text, None]))
    assert results == [(text, True)] * 2
    assert evaluate(spark, [text], is_in("text", [])) == [False]
