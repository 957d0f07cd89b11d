"""Strict parsers for values stored as text. Each returns null for invalid input.

Spark's casts are too lenient for stored data: they accept ``yes`` as a boolean and ``' 7 '`` as
a number. These parsers do not depend on the session's ANSI mode or time parser policy.
"""

from warmtrail.functions.sql import Sql, matches

FLAG_PATTERN = "(?i:true|false)"
_DATE_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"


def integer_pattern(bits: int) -> str:
    """Build a regex for an optional sign and ASCII digits whose value fits in ``bits`` bits."""
    max_value = 2 ** (bits - 1) - 1
    digits = str(max_value)
    shorter_pattern = f"[0-9]{{1,{len(digits) - 1}}}"
    same_length_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    magnitude = "|".join([shorter_pattern, *same_length_patterns, digits])
    return f"(?:[+-]?0*(?:{magnitude})|-0*{max_value + 1})(?![0-9])"


def parse_integer(text: Sql) -> Sql:
    """Parse a 32-bit integer written as an optional sign and ASCII digits."""
    return f"IF({matches(text, '[+-]?[0-9]+')}, try_cast({text} AS int), NULL)"


def parse_flag(text: Sql) -> Sql:
    """Parse ``true`` or ``false`` as a boolean, ignoring ASCII case."""
    return f"IF({matches(text, FLAG_PATTERN)}, try_cast({text} AS boolean), NULL)"


def parse_date(text: Sql) -> Sql:
    """Parse a valid calendar date in day/month/year format with a four-digit year."""
    day = f"substring_index({text}, '/', 1)"
    month = f"substring_index(substring_index({text}, '/', 2), '/', -1)"
    year = f"substring_index({text}, '/', -1)"
    iso_date = f"concat_ws('-', {year}, {month}, {day})"
    return f"IF({matches(text, _DATE_PATTERN)}, try_cast({iso_date} AS date), NULL)"
