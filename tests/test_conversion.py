"""Tests for converting raw strings to typed values. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import create_df
from tillhouse.functions.conversion import convert


def convert_texts(spark, texts, sql_type, date_formats=()):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", convert("text", sql_type, date_formats)).collect())


def with_rejected_inputs(accepted, *rejected):
    return {**accepted, **dict.fromkeys([None, "", "   ", *rejected])}


def test_string_conversion_trims_only_ascii_spaces(spark):
    expected = with_rejected_inputs(
        {" a b ": "a b", "\ta\r": "\ta\r", "\u00a0": "\u00a0", "007": "007"}
    )
    assert convert_texts(spark, expected, "string") == expected


def test_parses_integers(spark):
    expected = with_rejected_inputs(
        {
            " 17 ": 17,
            "017": 17,
            "+17": 17,
            "-0": 0,
            "-2147483648": -(2**31),
            "0" * 40 + "1": 1,
        },
        *("17.0", "1e2", "R17", "17\r", "\t17", "1 7", "+", "\u0661", "2147483648"),
    )
    assert convert_texts(spark, expected, "int") == expected


def test_row_ids_support_full_bigint_range(spark):
    expected = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), str(2**63): None}
    assert convert_texts(spark, expected, "bigint") == expected


def test_parses_decimals(spark):
    accepted = {
        ".2": "0.2",
        "5.": "5",
        "1.2E+02": "120",
        "5.e-1": "0.5",
        "1.23455": "1.2346",
        "-0.00005": "-0.0001",
        "0." + "3" * 60: "0.3333",
        "0" * 50 + "1": "1",
        "1" + "0" * 50 + "e-50": "1",
        "99999999999999.99994": "99999999999999.9999",
        "0e999": "0",
        "1e-9999999999": "0",
    }
    expected = with_rejected_inputs(
        {text: Decimal(value) for text, value in accepted.items()},
        *(
            "1,020.50",
            "$9.5",
            "(4.1)",
            "20%",
            "NaN",
            "Infinity",
            "1.5\r",
            ".",
            "e3",
            "1e",
            "1d",
        ),
        *(
            "99999999999999.99995",
            "1e14",
            "1e999999999",
            "1e2147483647",
            "1e99999999999",
        ),
    )
    assert convert_texts(spark, expected, "decimal(18,4)") == expected


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.decimals(-999, 999, places=5), min_size=20))
def test_decimals_round_half_away_from_zero(spark, numbers):
    expected = {
        format(number, format_spec): number.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for number in numbers
        for format_spec in "fe"
    }
    assert convert_texts(spark, expected, "decimal(5,2)") == expected


def test_parses_dates(spark):
    expected = with_rejected_inputs(
        {
            **dict.fromkeys(
                ["3/7/2015", " 03/07/2015 ", "2015-03-07"], date(2015, 3, 7)
            ),
            "2/29/2016": date(2016, 2, 29),
            "1582-10-10": date(1582, 10, 10),
            "1/1/0001": date.min,
            "9999-12-31": date.max,
        },
        *(
            "2/29/2015",
            "13/1/2015",
            "3/7/15",
            "2015-3-7",
            "2015-03",
            "20150307",
            "0000-01-01",
        ),
        *("2015-03-07 10:00", "2015-03-07\n", "today"),
    )
    assert convert_texts(spark, expected, "date") == expected


def test_parses_additional_date_formats(spark):
    expected = dict.fromkeys(["20150307", "07.03.2015", "3/7/2015"], date(2015, 3, 7))
    expected = with_rejected_inputs(expected, "20151307", "07.03.2015 late")
    assert (
        convert_texts(spark, expected, "date", ["yyyyMMdd", "dd.MM.yyyy"]) == expected
    )


def test_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="No conversion"):
        convert("text", "binary")
