"""Unit tests that check column expressions against expected values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from stockroom.functions import delimited, text, times, uris, variants
from stockroom.functions.numbers import to_int, non_negative_units
from stockroom.operators.validation import infer_bson_type
from stockroom.sources.addresses import redact_uri
from tests.support import make_df


@pytest.fixture
def check(spark):
    def assert_expression_results(
        expression, expected: dict, input_type: str = "string"
    ) -> None:
        input_df = make_df(
            spark, f"value {input_type}", [(value,) for value in expected]
        )
        results = (
            input_df.select(expression(F.col("value"))).toArrow().column(0).to_pylist()
        )
        assert dict(zip(expected, results)) == expected

    return assert_expression_results


def test_to_int_truncates_numeric_strings_toward_zero(check):
    valid = {
        " 7 ": 7,
        "+5": 5,
        "007": 7,
        "12.7": 12,
        "-3.9": -3,
        ".5": 0,
        "12.": 12,
        "\t4\n": 4,
    }
    boundaries = {
        "2147483647.9": 2147483647,
        "-2147483648": -2147483648,
        "0.99999999999999999999": 0,
    }
    invalid = dict.fromkeys(
        ["abc", "", ".", "+", "1e3", "1,450", "7 pcs", "1 2", "2147483648", "١٢", None]
    )
    check(lambda value: to_int(value, StringType()), valid | boundaries | invalid)


def test_to_int_returns_null_on_overflow(check):
    check(
        lambda value: to_int(value, LongType()),
        {5: 5, 2**31: None, 2**32 + 9: None},
        "bigint",
    )
    doubles = {2.9: 2, -2.9: -2, 1e30: None, float("inf"): None, float("nan"): None}
    check(lambda value: to_int(value, DoubleType()), doubles, "double")


def test_non_negative_units_fills_nulls_before_clamping_to_zero(check):
    check(
        lambda value: non_negative_units(value, 25),
        {None: 25, -5: 0, 0: 0, 3: 3},
        "int",
    )


def test_timestamps_are_parsed_as_iso_8601_and_formatted_in_utc(check):
    valid = {
        "2026-01-02T10:20:00+05:30": "2026-01-02T04:50:00Z",
        " 2026-01-02 10:20:00.987 ": "2026-01-02T10:20:00Z",
        "2026-01-02T10:20": "2026-01-02T10:20:00Z",
        "2026-01-02": "2026-01-02T00:00:00Z",
        "2026-02": "2026-02-01T00:00:00Z",
        "2026": "2026-01-01T00:00:00Z",
    }
    invalid = [
        "2026-02-30",
        "2026-01-02T24:00:00",
        "02/01/2026",
        "10:20:00",
        "T10:20",
        "now",
        "12345",
        "",
    ]
    check(
        lambda value: times.format_iso(times.to_timestamp(value, StringType())),
        valid | dict.fromkeys(invalid),
    )


def test_parse_iso_accepts_only_the_document_timestamp_format(check):
    expected = {
        "2026-01-02T10:20:00Z": True,
        "2026-01-02": False,
        "2026-02-30T10:20:00Z": False,
        None: False,
    }
    check(lambda value: times.parse_iso(value).isNotNull(), expected)


def test_parse_accepts_only_well_formed_json(check):
    well_formed = ['{"a":1}', " [] ", "null", '{"a":1,"a":2}', '"}]]"']
    # The malformed strings are synthetic test data.
    malformed = [
        "",
        '{"a":1',
        '{"a":1} x',
        "{}{}",
        "{}}",
        "[]]",
        "{},{}",
        "{'a':1}",
        "[1,]",
        "NaN",
        None,
    ]
    expected = dict.fromkeys(well_formed, True) | dict.fromkeys(malformed, False)
    check(lambda value: variants.parse(value).isNotNull(), expected)


def test_infers_bson_types_from_json_values(check):
    expected = {
        "null": "null",
        "true": "bool",
        '"37"': "string",
        "[1]": "array",
        "-2147483648": "int",
        "2147483648": "long",
        "123456789012345678901234567890": "long",
        "4.0": "double",
        "1e2": "double",
        '{"$date":"2026-01-05T10:00:00.5Z"}': "date",
        '{"$date":"2026-01-05"}': "object",
        '{"$date":"2026-01-05T10:00:00Z","x":1}': "object",
    }
    check(lambda value: infer_bson_type(variants.parse(value)), expected)


def test_prices_round_half_up_to_two_decimal_places(check):
    numbers = {
        "1.005": Decimal("1.01"),
        "-2.675": Decimal("-2.68"),
        "1e2": Decimal("100.00"),
        "1e17": None,
    }
    check(
        lambda value: variants.as_price(variants.parse(value)),
        numbers | {'"749"': None, "true": None},
    )
    numeric_strings = {
        '"749"': Decimal("749.00"),
        '"7.125"': Decimal("7.13"),
        '"2e3"': None,
    }
    check(
        lambda value: variants.as_price_lenient(variants.parse(value)),
        numbers | numeric_strings,
    )


def test_csv_split_preserves_commas_in_quoted_fields(check):
    expected = {
        "a, b,": ["a", " b", ""],
        '"1,450",x': ["1,450", "x"],
        ',"say ""hi""",""': ["", 'say "hi"', ""],
        '5" nail,"open': ['5" nail', '"open'],
        '"' + "long," * 50_000 + '"': ["long," * 50_000],
    }
    check(delimited.cells, expected)


def test_blank_lines_and_line_endings_are_dropped(check):
    check(
        text.non_blank_lines,
        {"a\r\n\r\n \t\n b \n": ["a", " b "], "a\rb": ["a\rb"], "": []},
    )


def test_distinct_words_lowercases_tokenizes_and_deduplicates(check):
    check(
        text.distinct_words,
        {" CRÊPE\tTee, crêpe ": ["crêpe", "tee,"], "a\xa0b": ["a\xa0b"], " ": []},
    )


def test_uri_redaction_matches_between_spark_and_python(check):
    # These are dummy credentials.
    expected = {
        "HTTPS://user:p@ss@host:1/a@b.csv?token=x#top": "HTTPS://host:1/a@b.csv",
        "az://box/a.csv?sig=x": "az://box/a.csv",
        "https://host?next=ftp://u@h": "https://host",
        "/srv/a@b.csv": "/srv/a@b.csv",
    }
    check(uris.without_secrets, expected)
    assert {uri: redact_uri(uri) for uri in expected} == expected
