"""Strict parsing of integers, flags and dates, and safe quoting."""

from datetime import date

import pytest

from tests.builders import make_df
from warmtrail.functions.parsing import (
    integer_pattern,
    parse_date,
    parse_flag,
    parse_integer,
)
from warmtrail.functions.sql import identifier, literal, matches
from warmtrail.session import session_settings

INTEGER_CASES = {
    "7": 7,
    "+7": 7,
    "-2": -2,
    "000000000000001": 1,
    "2147483647": 2**31 - 1,
    "-2147483648": -(2**31),
    **dict.fromkeys(["2147483648", " 7", "7 ", "7\n", "7.0", "", "-", "٣", None]),
}
FLAG_CASES = {
    "true": True,
    "TRUE": True,
    "fAlSe": False,
    **dict.fromkeys(["yes", "1", "t", " true", "true\n", "falſe", "", None]),
}
DATE_CASES = {
    "20/09/2013": date(2013, 9, 20),
    "5/9/2013": date(2013, 9, 5),
    "29/2/2000": date(2000, 2, 29),
    "1/1/0001": date(1, 1, 1),
    "10/10/1582": date(1582, 10, 10),
    **dict.fromkeys(
        ["29/2/1900", "31/04/2013", "0/1/2013", "1/1/13", "1/1/0000", "1/1/20130"]
    ),
    **dict.fromkeys(["2013-09-20", "1/9/2013 ", "001/9/2013", "", None]),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "parse, expected",
    [
        (parse_integer, INTEGER_CASES),
        (parse_flag, FLAG_CASES),
        (parse_date, DATE_CASES),
    ],
)
def test_parsers_accept_only_strict_formats(spark, parse, expected, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = make_df(spark, zip(expected), "text string")
        assert dict(df.selectExpr("text", parse("text")).collect()) == expected


@pytest.mark.parametrize("bits", [32, 64])
def test_integer_pattern_enforces_bounds_at_every_digit(spark, bits):
    limit = 2 ** (bits - 1)
    boundary_values = {
        limit + step * 10**power for power in range(20) for step in range(-3, 4)
    }
    texts = [
        f"{sign}{abs(n)}"
        for n in boundary_values
        for sign in ("", "+", "-", "00", "-0")
    ]
    result_df = make_df(spark, zip(texts), "text string").selectExpr(
        "text", matches("text", integer_pattern(bits))
    )
    assert dict(result_df.collect()) == {
        text: -limit <= int(text) < limit for text in texts
    }


def test_literals_and_identifiers_escape_special_characters(spark):
    values = [
        "it's",
        "back\\slash\\n",
        "${env:HOME}",
        "\x00\n",
        "é📶",
        "",
        0.1,
        1e-30,
        -3,
        date.min,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).selectExpr(f"1 AS {identifier('a`b. c')}").columns == [
        "a`b. c"
    ]
